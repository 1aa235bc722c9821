"""Extract the main text of web pages using wrappers inferred from all pages of each host.

Each task aggregates its pages into one wrapper per host, and the per-task wrappers are merged in a
salted two-stage aggregation. This shuffles no pages and avoids skew, even if one host has a third
of all pages. Each page is then matched against its host's wrapper, whose slots distinguish content
from template text.

Hosts with more layouts than a wrapper can hold get the same statistics from ``part_counts``, which
also counts the distinct articles that contain each block.
"""

from __future__ import annotations

from collections.abc import Container, Iterator
from functools import lru_cache, partial
from itertools import takewhile
from statistics import median_low
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow.llm import batches, part_counts, wrappers
from gaugeflow.llm.expressions import sanitize_text, temp_column_name
from gaugeflow.llm.html_tokens import ARTICLE, FURNITURE, tokenize
from gaugeflow.llm.tables import (
    ID_BYTES,
    Workspace,
    broadcast_if_small,
    is_small,
    split_by_bloom_filter,
    join_annotation,
)
from gaugeflow.llm.urls import extract_host
from gaugeflow.llm.wrappers import (
    ARTICLES_PER_FIXED_TEXT,
    HEADING_TAGS,
    MIX,
    PROSE_TAGS,
    Part,
)
from gaugeflow.storage import materialize

_WRAPPER_FIELDS = "host string, wrapper string, is_partial boolean"
_PAGE_FIELDS = f"page long, source long, parts array<struct<{part_counts.PART_FIELDS}>>"
_MERGE_SALTS = 256
_PARTS_IN_MEMORY = 50_000
_CACHED_WRAPPERS = 128

_CONTAINER_TAGS = ("div", "form", "main", "section", "article")
# Template text keeps a small weight to handle hosts whose pages all contain the same article.
_TEMPLATE_TEXT_WEIGHT = 0.01
_HEADLINE_BONUS = 4
# A container without a headline needs this share of the enclosing score to count as the article.
_MIN_BODY_SHARE = 0.4
_MIN_PROSE_SHARE = 0.2
# Shorter paragraphs between the headline and the body are treated as bylines or dates.
_MIN_LEAD_CHARS = 100


class SiteTables(NamedTuple):
    """Materialized tables that describe the hosts of a set of pages."""

    wrappers: DataFrame
    """One row per ``host`` with ``wrapper`` (parsed by ``wrappers.from_json``) and ``is_partial``."""
    layouts: DataFrame
    """Counts of all parts for hosts with partial wrappers."""
    recurrences: DataFrame
    """Blocks that appear in the same slot in several articles of a host."""
    pages: DataFrame
    """Parts and block hashes of each page, stored to avoid parsing it again."""


def infer_wrappers(pages: DataFrame) -> SiteTables:
    """Compute the wrappers and counts for all hosts in a single pass over the pages.

    Pages without a host belong to no site and get no wrapper.
    """

    def merge_wrappers(wrapper_batches, settle: bool):
        aggregator = _HostWrapperAggregator(settle)
        for row in (row for batch in wrapper_batches for row in batch.to_pylist()):
            wrapper = wrappers.from_json(row["wrapper"])
            wrapper.is_partial = row["is_partial"]
            if rows := aggregator.add(row["host"], wrapper):
                yield pa.RecordBatch.from_pylist(rows)
        if rows := aggregator.release():
            yield pa.RecordBatch.from_pylist(rows)

    parsed = materialize(
        _extract_parts_and_wrappers(_select_pages_with_host(pages)), "page-parts"
    )
    host_wrappers = parsed.where("wrapper IS NOT NULL").select(
        "host", "wrapper", "is_partial"
    )
    salt = pmod(xxhash64("wrapper"), lit(_MERGE_SALTS))
    for partition_keys, settle in ((["host", salt], False), (["host"], True)):
        sorted_wrappers = host_wrappers.repartition(
            *partition_keys
        ).sortWithinPartitions("host", "wrapper")
        host_wrappers = sorted_wrappers.mapInArrow(
            partial(merge_wrappers, settle=settle), _WRAPPER_FIELDS
        )
    host_wrappers = materialize(host_wrappers, "wrappers")
    page_parts = parsed.where("page IS NOT NULL")
    layouts = part_counts.count_layouts(
        _filter_to_partial_hosts(page_parts, host_wrappers)
    )
    return SiteTables(
        host_wrappers, layouts, part_counts.count_recurrences(page_parts), page_parts
    )


def extract_main_text(pages: DataFrame, sites: SiteTables) -> DataFrame:
    """Add ``text`` (the page's article, one block per line) and its length ``n_chars``.

    The article is the element marked up as one or, failing that, the element containing most of
    the text that varies across the host's pages. The output excludes menus, elements marked up as
    boilerplate, records such as reader comments, blocks outside the main prose that appear in three
    distinct articles, and paragraphs that open or close every article of the host. Duplicates of an
    article count once. Parts missing from ``sites`` and pages without a wrapper are evaluated using
    only the page itself. ``pages`` may differ from the pages used to infer ``sites``.

    Null, empty and boilerplate-only pages produce empty text. Duplicate rows each get their text.
    """

    def extract_batch(*columns: pa.Array):
        load_wrapper = lru_cache(_CACHED_WRAPPERS)(wrappers.from_json)
        texts = []
        for html, host, wrapper_json, layout, recurring_blocks in zip(
            *(c.to_pylist() for c in columns)
        ):
            page = _parse_page(html)
            article_counts = (
                part_counts.count_articles_by_position(page, host, recurring_blocks)
                if recurring_blocks
                else {}
            )
            if layout:
                part_counts.apply_layout(page, host, layout)
            elif wrapper_json:
                wrappers.match(page, load_wrapper(wrapper_json))
            texts.append(_extract_page_text(page, article_counts))
        return texts, list(map(len, texts))

    with Workspace(pages.sparkSession, "new-pages") as workspace:
        pages_with_host, page_parts = _select_pages_with_host(pages), sites.pages
        input_keys, known_keys = (
            df.select("page").distinct() for df in (pages_with_host, page_parts)
        )
        new_keys = workspace.store(
            workspace.store(input_keys).join(known_keys, "page", "left_anti")
        )
        if not new_keys.isEmpty():
            candidate_pages, _ = split_by_bloom_filter(
                pages_with_host, new_keys, "page"
            )
            page_parts = page_parts.union(
                workspace.store(
                    _extract_parts_and_wrappers(candidate_pages).where(
                        "page IS NOT NULL"
                    )
                )
            )
        layouts = part_counts.build_layout_annotations(
            _filter_to_partial_hosts(page_parts, sites.wrappers), sites.layouts
        )
        recurrences = part_counts.build_recurrence_annotations(
            page_parts, sites.recurrences
        )

    host_col, wrapper_col, layout_col, recurrence_col = temp_cols = [
        temp_column_name() for _ in range(4)
    ]
    wrapper_lookup = sites.wrappers.select(
        col("host").alias(host_col), col("wrapper").alias(wrapper_col)
    )
    wrapper_lookup = broadcast_if_small(
        wrapper_lookup, octet_length(host_col) + octet_length(wrapper_col)
    )
    annotated = _join_page_annotation(
        pages, layouts, layout_col, part_counts.LAYOUT_BYTES
    )
    annotated = _join_page_annotation(
        annotated, recurrences, recurrence_col, part_counts.RECURRENCE_BYTES
    )
    joined = annotated.join(
        wrapper_lookup, extract_host(col("url")) == col(host_col), "left"
    )
    output_schema = "text string, n_chars long"
    extracted = batches.with_computed_columns(
        joined,
        extract_batch,
        output_schema,
        sanitize_text("html"),
        *map(col, temp_cols),
    )
    return extracted.drop(*temp_cols)


def _select_pages_with_host(pages: DataFrame) -> DataFrame:
    html = sanitize_text("html").alias("html")
    host = extract_host(col("url")).alias("host")
    return pages.select(html, host, _page_key().alias("page")).where("host != ''")


def _extract_parts_and_wrappers(pages_with_host: DataFrame) -> DataFrame:
    """Return two kinds of rows: the parts of each page, and each task's wrapper for each host."""
    schema = StructType.fromDDL(f"{_WRAPPER_FIELDS}, {_PAGE_FIELDS}")
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(page_batches):
        aggregator = _HostWrapperAggregator(settle=False)
        for columns in batches.iter_text_slices(page_batches):
            rows = []
            for html, host, page_key in zip(
                *(column.to_pylist() for column in columns)
            ):
                page = _parse_page(html)
                article_hash = _hash_article(page)
                parts = part_counts.build_part_rows(page, host)
                rows.append(
                    {
                        "host": host,
                        "page": page_key,
                        "source": article_hash >> 1,
                        "parts": parts,
                    }
                )
                for part in page.walk():
                    if part.filling:
                        part.blocks, part.filling.sources = [], [article_hash >> 32]
                rows += aggregator.add(host, page)
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)
        yield pa.RecordBatch.from_pylist(aggregator.release(), arrow_schema)

    return pages_with_host.mapInArrow(parse_partition, schema)


def _filter_to_partial_hosts(
    page_parts: DataFrame, host_wrappers: DataFrame
) -> DataFrame:
    partial_hosts = host_wrappers.where("is_partial").select("host")
    return page_parts.join(
        broadcast_if_small(partial_hosts, octet_length("host")), "host"
    )


def _page_key() -> Column:
    return xxhash64(extract_host(col("url")), sanitize_text("html"))


def _join_page_annotation(
    pages: DataFrame, page_annotations: DataFrame, output_col: str, entry_bytes: int
) -> DataFrame:
    """Add each page's annotation as ``output_col``, shuffling only if too large to broadcast."""
    join_key = temp_column_name()
    keyed_pages = pages.withColumn(join_key, _page_key())
    page_annotations = page_annotations.withColumnRenamed("page", join_key)
    if is_small(page_annotations, ID_BYTES + entry_bytes * F.size("note")):
        return keyed_pages.join(
            broadcast(page_annotations.withColumnRenamed("note", output_col)),
            join_key,
            "left",
        ).drop(join_key)
    return join_annotation(keyed_pages, page_annotations, output_col, join_key).drop(
        join_key
    )


def _parse_page(html: str) -> Part:
    return wrappers.build_wrapper(tokenize(html), 0)


class _HostWrapperAggregator:
    """Merges wrappers by host in bounded memory. Input sorted by host produces one row per host."""

    def __init__(self, settle: bool):
        self._settle = settle
        self._held: dict[str, Part] = {}
        self._sizes: dict[str, int] = {}
        self._total = 0

    def add(self, host: str, wrapper: Part) -> list[dict]:
        """Merge a wrapper into its host's aggregate and return any rows flushed to free memory."""
        flushed_rows = (
            self.release()
            if host not in self._held and self._total > _PARTS_IN_MEMORY
            else []
        )
        if self._held.setdefault(host, wrapper) is not wrapper:
            wrappers.generalize(self._held[host], wrapper)
        size = wrappers.prune(self._held[host])
        self._total += size - self._sizes.get(host, 0)
        self._sizes[host] = size
        return flushed_rows

    def release(self) -> list[dict]:
        """Flush all buffered wrappers and return them as rows."""
        buffered, self._held, self._sizes, self._total = self._held, {}, {}, 0
        for wrapper in buffered.values() if self._settle else ():
            for part in wrapper.walk():
                if part.filling:
                    part.filling.settle(part.instances)
        return [
            {
                "host": host,
                "wrapper": wrappers.to_json(wrapper),
                "is_partial": wrapper.is_partial,
            }
            for host, wrapper in buffered.items()
        ]


def _extract_page_text(page: Part, article_counts: dict[int, int]) -> str:
    _find_fallback_container(page)
    article_parts = _find_article_parts(page)
    slots = _select_article_slots(article_parts)
    template_positions = _find_template_positions(slots, article_parts, article_counts)
    blocks = (
        (position, text)
        for slot in slots
        for position, text in slot.blocks
        if position not in template_positions and not slot.filling.is_constant(text)
    )
    return "\n".join(text for _, text in sorted(blocks))


def _hash_article(page: Part) -> int:
    """Return a hash shared by duplicates of an article, regardless of surrounding ads and comments.

    The longest text on a page may be a notice, so the hash also covers the headings or, if there
    are none, the paragraphs.
    """
    fallback_container = _find_fallback_container(page)
    article_parts = _find_article_parts(page)
    slots = _select_article_slots(article_parts)
    main_slots = sorted(slots, key=_score_content)[-1:]
    if fallback_container:
        fallback_container.purpose = FURNITURE
    identifying_slots = (
        _filter_slots_within_tags(slots, article_parts, HEADING_TAGS[:2])
        or _filter_slots_within_tags(slots, article_parts, ["p"])
        or slots
    )
    texts = (
        text for slot in [*main_slots, *identifying_slots] for _, text in slot.blocks
    )
    return xxhash.xxh3_64_intdigest("\n".join(texts).encode())


def _select_article_slots(article_parts: list[Part]) -> list[Part]:
    all_slots, prose_slots = (
        [
            slot
            for part in article_parts
            for slot in _iter_content_slots(part, include_records)
        ]
        for include_records in (True, False)
    )
    # Treat records as comments or teasers unless they make up nearly all of the article.
    has_enough_prose = sum(map(_score_content, prose_slots)) >= _MIN_PROSE_SHARE * sum(
        map(_score_content, all_slots)
    )
    return prose_slots if has_enough_prose else all_slots


def _filter_slots_within_tags(
    slots: list[Part], article_parts: list[Part], tags: Container[str]
) -> list[Part]:
    """Return the slots nested in an element with one of the given tags."""
    elements = (
        node for part in article_parts for node in part.walk() if node.tag in tags
    )
    descendant_ids = {id(node) for element in elements for node in element.walk()}
    return [slot for slot in slots if id(slot) in descendant_ids]


def _find_fallback_container(page: Part) -> Part | None:
    """On a boilerplate-only page, return the best container with a heading and paragraphs.

    The container's ``purpose`` is cleared in place so that it is treated as content.
    """
    content_parts = list(_iter_content_parts(page))
    if any(part.purpose == ARTICLE for part in content_parts) or _score_content(page):
        return None
    boilerplate_parts = (
        child
        for part in content_parts
        for child in part.children
        if _is_boilerplate(child)
    )
    candidates = (
        part
        for part in boilerplate_parts
        if part.tag in _CONTAINER_TAGS
        and {"h2", "p"} <= {node.tag for node in part.walk()}
    )
    if container := max(
        candidates,
        key=lambda candidate: sum(map(_score_content, candidate.children)),
        default=None,
    ):
        container.purpose = ""
    return container


def _find_template_positions(
    slots: list[Part], article_parts: list[Part], article_counts: dict[int, int]
) -> set[int]:
    """Return the positions of blocks whose text recurs, such as notices and rotating ads."""
    main_slot = max(slots, key=_score_content, default=None)
    # If the main slot is fixed, the host's pages are duplicates, so recurrence is uninformative.
    if not article_counts or main_slot is None or main_slot.filling.is_fixed:
        return set()
    mix_nodes = (
        node for part in article_parts for node in part.walk() if node.label == MIX
    )
    main_mix = next(
        mix for mix in mix_nodes if any(node is main_slot for node in mix.walk())
    )
    prose_parts = (child for child in main_mix.children if child.label in PROSE_TAGS)
    headline_slots = _filter_slots_within_tags(
        slots, article_parts, ["h1"]
    ) or _filter_slots_within_tags(slots[:1], article_parts, ["h2"])
    prose_ids = {
        id(node) for part in [*prose_parts, *headline_slots] for node in part.walk()
    }

    # Edited versions of this article share its lead and captions, so count them as one article.
    main_counts, headline_counts = (
        [
            article_counts.get(position, 1)
            for slot in slot_group
            for position, _ in slot.blocks
        ]
        for slot_group in ([main_slot], headline_slots)
    )
    n_versions = min(median_low(main_counts), *(headline_counts or main_counts))

    def is_template_candidate(slot: Part) -> bool:
        # Headings and quotations can legitimately recur, so they must be identical on most pages.
        is_constant = slot.filling.variants == 1 and 2 * slot.pages > main_slot.pages
        return is_constant or id(slot) not in prose_ids

    return {
        position
        for slot in filter(is_template_candidate, slots)
        for position, _ in slot.blocks
        if article_counts.get(position, 1) - n_versions + 1 >= ARTICLES_PER_FIXED_TEXT
    }


def _find_article_parts(page: Part) -> list[Part]:
    """Return the article body along with any headline and lead paragraphs that precede it."""
    body = _find_article_body(page)
    if any(part.tag == "h1" for part in body.walk()):
        return [body]
    include_lead = body.purpose != ARTICLE
    intro_parts: list[Part] = []
    for part in takewhile(lambda part: part is not body, _iter_content_parts(page)):
        if part.tag == "h1":
            intro_parts = [part]
        elif part.tag in HEADING_TAGS:
            include_lead = False
        elif (
            intro_parts
            and include_lead
            and part.tag == "p"
            and _score_content(part) >= _MIN_LEAD_CHARS
        ):
            intro_parts.append(part)
    return [*intro_parts, body]


def _find_article_body(page: Part) -> Part:
    """Return the declared article unless it is a teaser, else the deepest top-scoring container."""
    if declared_article := _select_best_candidate(
        [part for part in _iter_content_parts(page) if part.purpose == ARTICLE]
    ):
        if not declared_article.children or _is_body_candidate(declared_article, page):
            return declared_article
    body = page
    while (
        (best_child := _select_best_candidate(body.children))
        and best_child.label != MIX
        and not best_child.repeated
    ):
        if not _is_body_candidate(best_child, body):
            break
        body = best_child
    return body


def _is_body_candidate(part: Part, ancestor: Part) -> bool:
    return bool(_find_headlines(part)) or _score_content(
        part
    ) >= _MIN_BODY_SHARE * _score_content(ancestor)


def _select_best_candidate(parts: list[Part]) -> Part | None:
    """Return the part most likely to contain the article, boosting parts that have a headline."""

    def score_candidate(part: Part) -> float:
        headlines = _find_headlines(part)
        text_score = _score_content(part) - sum(map(_score_content, headlines))
        return text_score * _HEADLINE_BONUS if headlines else text_score

    return max(
        (part for part in parts if not _is_boilerplate(part)),
        key=score_candidate,
        default=None,
    )


def _score_content(part: Part) -> float:
    """Score a part by its average non-link text length per page. Repeated records count once."""
    if slot_stats := part.filling:
        chars_per_page = (slot_stats.chars - slot_stats.link_chars) / part.pages
        return (
            chars_per_page * _TEMPLATE_TEXT_WEIGHT
            if slot_stats.is_fixed
            else chars_per_page
        )
    if _is_boilerplate(part):
        return 0.0
    total = sum(map(_score_content, part.children))
    return total * part.pages / part.instances if _is_record(part) else total


def _is_header(part: Part) -> bool:
    return any(word in part.label for word in ("header", "banner", "masthead"))


def _is_boilerplate(part: Part) -> bool:
    """Return whether a part is marked up as boilerplate.

    Non-header containers that hold both a headline and a paragraph are exempt.
    """
    if part.purpose != FURNITURE:
        return False
    if part.tag not in _CONTAINER_TAGS or _is_header(part):
        return True
    return not {"h1", "p"} <= {node.tag for node in part.walk()}


def _is_record(part: Part) -> bool:
    """Return whether a part is a repeated entry with several fields, such as a comment or teaser."""
    if not part.repeated or part.tag not in ("article", "div"):
        return False
    nodes = list(part.walk())
    n_fields = sum(1 for node in nodes if node.filling)
    return n_fields > 1 and not any(node.tag in HEADING_TAGS[:3] for node in nodes)


def _iter_content_parts(part: Part) -> Iterator[Part]:
    """Yield a part and its descendants in document order, skipping boilerplate subtrees."""
    if not _is_boilerplate(part):
        yield part
        for child in part.children:
            yield from _iter_content_parts(child)


def _find_headlines(part: Part, tag: str = "h1") -> list[Part]:
    return [node for node in _iter_content_parts(part) if node.tag == tag]


def _find_title_headings(header: Part) -> list[Part]:
    """Return the ``h1`` headings in a header, falling back to its ``h2`` headings."""
    h1_headings, h2_headings = (
        [
            heading
            for child in header.children
            for heading in _find_headlines(child, tag)
        ]
        for tag in HEADING_TAGS[:2]
    )
    return h1_headings or h2_headings


def _iter_content_slots(
    part: Part, include_records: bool, parent_tag: str = ""
) -> Iterator[Part]:
    """Yield the text slots under a part, skipping boilerplate and menus."""
    if part.filling:
        if not part.filling.is_menu or parent_tag in HEADING_TAGS:
            yield part
    elif _is_boilerplate(part):
        # An article's header is boilerplate except for its headline.
        for headline in _find_title_headings(part) if _is_header(part) else ():
            yield from _iter_content_slots(headline, include_records)
    elif include_records or not _is_record(part):
        for child in part.children:
            yield from _iter_content_slots(
                child, include_records, parent_tag if part.label == MIX else part.tag
            )
