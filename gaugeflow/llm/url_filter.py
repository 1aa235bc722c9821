"""URL allow and block rules, with blocks propagated to the aliases of blocked URLs.

Redirects and canonical links mark two URLs as the same resource. Each connected component of these
edges is a set of aliases; blocking one blocks all that have no matching rule of their own.
Variants of a URL normalize to a single node, so only pages that point elsewhere enter the graph.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    trim,
    when,
)

from gaugeflow.llm.components import connected_components
from gaugeflow.llm.expressions import let, sanitize_text, temp_column_name
from gaugeflow.llm.tables import Workspace, broadcast_if_small, join_annotation
from gaugeflow.llm.urls import extract_host, normalize_url, extract_path, resolve_url
from gaugeflow.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Matches a host and each of its parent domains. Domain names are at most 253 characters long.
_DOMAIN_SUFFIX_PATTERN = r"(?s)(?<![^.])(?=(.{1,253}+)\z)"

# Comments and scripts are matched too, so that tags inside them are skipped.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict string, host string, path string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from ``html`` as ``source``, ``target``."""
    tags = regexp_extract_all(sanitize_text("html"), lit(_LINK_OR_META_PATTERN), 1)
    tag = col("tag")
    is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
        "refresh"
    )
    refresh_target = regexp_extract(
        _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1
    )
    link = when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh, refresh_target
    )
    link = trim(replace(link, lit("&amp;"), lit("&")))
    return (
        pages.select(col("url").alias("source"), explode(tags).alias("tag"))
        .filter(tag.rlike("(?i)canonical|refresh"))
        .select(
            "source",
            let(link, lambda href: resolve_url(col("source"), href)).alias("target"),
        )
        .dropna()
    )


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` to rows with a ``url``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest rule wins, and allow rules win ties.
    ``links`` has ``source`` and ``target``, from ``extract_alias_links``, crawler redirects or both.

    A directly matching rule always takes precedence, so an explicit allow overrides an inherited
    block and stops it from propagating through that URL. A URL with no matching rule is blocked if
    a rule blocks any of its aliases, the first of which is ``blocked_alias``; otherwise it is allowed.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. Duplicate rows
    get the same verdict. Links with a null endpoint and rules without a host or a known verdict are
    ignored; a rule without a path covers its whole host.

    Verdicts are computed on the distinct URLs only. A page is then shuffled at most once, and only
    if a rule or an inherited block may apply to it.
    """
    url = col("url").cast("string")
    with Workspace(pages.sparkSession, "aliases") as workspace:
        links = workspace.store(
            links.select("source", "target").filter("source != target")
        )
        endpoints = links.select(explode(array("source", "target")).alias("url"))
        urls = workspace.store(endpoints.union(pages.select(url)).distinct())
        rule_matches = workspace.store(
            _match_rules(urls, workspace.store(_normalize_rules(rules)))
        )
        aliases = urls.join(
            _find_blocked_nodes(rule_matches, links, workspace),
            normalize_url(url) == col("node"),
        )
        inherited = aliases.join(rule_matches, "url", "left_anti").withColumn(
            "verdict", lit(BLOCK)
        )
        verdicts = rule_matches.unionByName(inherited, allowMissingColumns=True)
        annotation = struct("rule", "verdict", "blocked_alias").alias("note")
        decisions = materialize(verdicts.select("url", annotation), "url-decisions")

    decision_col = temp_column_name()
    decision = col(decision_col)
    new_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": decision["rule"],
        "verdict": coalesce(decision["verdict"], lit(ALLOW)),
        "blocked_alias": decision["blocked_alias"],
    }
    return (
        join_annotation(pages, decisions, decision_col, on="url")
        .withColumns(new_columns)
        .drop(decision_col)
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1)
    return regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    domain = extract_host(concat(lit("://"), "host"))
    return valid_rules.select(
        "verdict", domain.alias("domain"), sanitize_text("path").alias("prefix")
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` for each ``url`` with a match."""
    url = col("url")
    domains = regexp_extract_all(extract_host(url), lit(_DOMAIN_SUFFIX_PATTERN), 1)
    candidates = urls.select(
        "url", extract_path(url).alias("path"), explode(domains).alias("domain")
    )
    rule = concat("domain", "prefix")
    domain_matches = candidates.join(
        broadcast_if_small(rules, octet_length(rule) + len(BLOCK)), "domain"
    )
    priority = struct(
        length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    matches_by_url = domain_matches.filter(
        col("path").startswith(col("prefix"))
    ).groupBy("url")
    return matches_by_url.agg(F.max(priority).alias("best")).select(
        "url", "best.rule", "best.verdict"
    )


def _find_blocked_nodes(
    rule_matches: DataFrame, links: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each ``node`` connected to a blocked URL, and the first such URL as ``blocked_alias``."""
    allowed = rule_matches.filter(col("verdict") == ALLOW).select("url")
    for endpoint in ("source", "target"):
        links = links.join(allowed.toDF(endpoint), endpoint, "left_anti")
    edges = links.select(
        *(
            normalize_url(col(endpoint)).alias(endpoint)
            for endpoint in ("source", "target")
        )
    )
    components = connected_components(edges, workspace)

    seeds = rule_matches.filter(col("verdict") == BLOCK).withColumn(
        "node", normalize_url(col("url"))
    )
    blocked_roots = workspace.store(
        seeds.join(components, "node", "left")
        .groupBy(coalesce("component", "node").alias("component"))
        .agg(F.min("url").alias("blocked_alias"))
    )
    return (
        components.join(blocked_roots, "component")
        .select("node", "blocked_alias")
        .union(blocked_roots)
    )
