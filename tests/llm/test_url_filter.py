"""Tests for URL filter rules, alias resolution and connected components."""

from __future__ import annotations

import random
from urllib.parse import urljoin

from pyspark.sql.functions import col, lit

from gaugeflow.llm import queries
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.tables import Workspace
from gaugeflow.llm.url_filter import extract_alias_links, filter_urls, create_rule_table
from gaugeflow.llm.urls import resolve_url
from tests.compare import assert_matches_sql, assert_same_rows
from tests.feeds import get_physical_plan
from tests.llm.plain import components

PAGES_SCHEMA = "page_id long, url string, html string"
RULES = [
    ("block", "bad.test", "/"),
    ("allow", "bad.test", "/fine"),
    ("allow", "good.test", None),
]


def make_canonical_link(url: str) -> str:
    return f"<LINK href='{url}' REL=canonical>"


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(10)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(n, 999) for n in range(100, 200)]
        + [(500, 500)]
    )
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(130)]
    roots = components({node for edge in edges for node in edge}, edges)
    with Workspace(spark, "test") as workspace:
        edges_df = spark.createDataFrame(
            [*edges, edges[0], (None, 1)], "a long, b long"
        )
        assert_same_rows(
            connected_components(edges_df, workspace),
            [p for p in roots.items() if p[0] != p[1]],
        )


def test_blocks_propagate_to_aliases_but_not_through_allowlisted_urls(
    spark, no_broadcasts
):
    meta_refresh = (
        '<meta http-equiv="Refresh" content="0; URL=//b.test/next?a=1&amp;b=2">'
    )
    cases = [
        ("http://a.test/start", meta_refresh, "block"),
        (
            "https://www.b.test/next/?a=1&utm_source=x&b=2#top",
            make_canonical_link("http://m.bad.test/x"),
            "block",
        ),
        ("http://c.test/mirror", None, "block"),
        ("http://bad.test/spam", make_canonical_link("http://good.test/page"), "block"),
        ("http://good.test/page", make_canonical_link("http://bad.test/spam"), "allow"),
        ("http://d.test/copy", make_canonical_link("http://good.test/page"), "allow"),
        ("http://bad.test/fine/1", "", "allow"),
        (
            "http://notbad.test/",
            f"<!-- {make_canonical_link('http://bad.test/')} -->",
            "allow",
        ),
        ("http://e.test/1", make_canonical_link("2"), "allow"),
        ("http://e.test/2", make_canonical_link("/1"), "allow"),
        (None, make_canonical_link("http://bad.test/"), "allow"),
        ("bad.test/x", make_canonical_link("http://bad.test/"), "allow"),
    ]
    pages = spark.createDataFrame(
        [(n, url, html) for n, (url, html, _) in enumerate(cases)] * 2, PAGES_SCHEMA
    )
    pages = pages.withColumns({"verdict": lit(1), "node": lit(2), "source": lit(3)})
    redirects = spark.createDataFrame(
        [("http://a.test/start", "http://c.test/mirror")],
        "source string, target string",
    )
    verdicts = filter_urls(
        pages,
        create_rule_table(spark, RULES),
        extract_alias_links(pages).union(redirects),
    )
    assert_same_rows(
        verdicts.select("page_id", "verdict"),
        [(n, case[2]) for n, case in enumerate(cases)] * 2,
    )
    assert verdicts.filter("page_id = 2").first().blocked_alias == "http://m.bad.test/x"


def test_plan_has_one_sort_merge_join_and_no_python_udfs(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    hosts = ["bad.test", "good.test", "other.test"]
    pages = spark.createDataFrame(
        [(n, f"http://{h}/", h) for n, h in enumerate(hosts)], PAGES_SCHEMA
    )
    verdicts = filter_urls(
        pages, create_rule_table(spark, RULES), extract_alias_links(pages)
    )
    plan = get_physical_plan(verdicts)
    assert plan.count("SortMergeJoin") == 1 and "Python" not in plan
    expected = list(zip(hosts, ["block", "allow", "allow"]))
    assert_same_rows(verdicts.select("html", "verdict"), expected)


def test_resolve_url_matches_urljoin_for_http_links(spark):
    base_url = "https://a.test/b/c/d?q=1"
    links = [
        "e",
        "../e?x=../y",
        "./",
        "..",
        "/e/./f",
        "../../../e",
        "//z.test/e",
        "?r=2",
        "http://z.test",
    ]
    df = spark.createDataFrame(
        [(link,) for link in [*links, "mailto:x"]], "link string"
    )
    actual = [
        row[0] for row in df.select(resolve_url(lit(base_url), col("link"))).collect()
    ]
    assert actual == [*(urljoin(base_url, link) for link in links), None]


def test_handles_empty_input_and_no_rules(spark):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    assert (
        filter_urls(
            pages, create_rule_table(spark, []), extract_alias_links(pages)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, corpus_dir, tmp_path):
    urls = [
        None,
        "",
        "org/",
        "x://ORG/",
        "http://a.org",
        "http://a.org?x=/",
        "http://borg/",
        "://a.com/de/",
    ]
    urls += [
        "http://Example.org/en/10",
        "http://xexample.org/es/",
        "http://a.org:80/",
        "http://É.com/FR/",
    ]
    edge_cases_df = spark.createDataFrame(
        [(-n, url, None) for n, url in enumerate(urls, 1)], PAGES_SCHEMA
    )
    queries.table(spark, corpus_dir, "pages").union(edge_cases_df).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    verdicts = queries.url_verdicts(spark, str(tmp_path))
    assert_matches_sql(
        verdicts.drop("verdict", "blocked_alias"), queries.URL_RULES_SQL, tmp_path
    )
    expected = [(host + path, verdict) for verdict, host, path in queries.URL_RULES]
    assert_same_rows(
        verdicts.select("rule", "verdict").distinct(), [*expected, (None, "allow")]
    )
