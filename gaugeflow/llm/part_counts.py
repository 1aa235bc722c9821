"""Compute exact per-site statistics for page parts with Spark and join them back to the pages.

A wrapper must fit in a single task's memory. These tables need not, because each page receives only
the rows for its own parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    flatten,
    inline,
    struct,
)

from gaugeflow.llm.html_tokens import FURNITURE
from gaugeflow.llm.tables import broadcast_if_small
from gaugeflow.llm.wrappers import (
    ARTICLES_PER_FIXED_TEXT,
    CONTAINER_TAGS,
    HEADING_TAGS,
    MIX,
    SlotStats,
    Part,
)
from gaugeflow.storage import materialize

PART_FIELDS = (
    "path long, repeated boolean, instances long, chars long, link_chars long,"
    " texts array<long>, ends array<long>"
)
LAYOUT_BYTES = 80
RECURRENCE_BYTES = 16


def build_part_rows(page: Part, host: str) -> list[tuple]:
    """Return a row matching the ``PART_FIELDS`` schema for each element and slot of a page."""
    rows = []
    for part, path, unindexed_path in _iter_parts_with_paths(page, host):
        slot_values = 0, 0, [], []
        if slot_stats := part.filling:
            text_hashes = list({_hash(text, unindexed_path) for _, text in part.blocks})
            slot_values = (
                slot_stats.chars,
                slot_stats.link_chars,
                text_hashes,
                slot_stats.constants,
            )
        rows.append((path, part.repeated, part.instances, *slot_values))
    return rows


def count_layouts(pages: DataFrame) -> DataFrame:
    """Aggregate (``source``, ``parts``) rows into a materialized table of counts per ``path``."""
    parts = pages.select("source", inline("parts"))
    totals = parts.groupBy("path").agg(
        F.count("*").alias("pages"),
        count_distinct("source").alias("sources"),
        F.max("repeated").alias("repeated"),
        *(F.sum(name).alias(name) for name in ("instances", "chars", "link_chars")),
    )
    text_hashes = parts.select("path", explode("texts").alias("text"))
    variants = text_hashes.groupBy("path").agg(count_distinct("text").alias("variants"))
    # A constant text appears on every page, so any single page supplies all the candidates.
    candidates = parts.groupBy("path").agg(
        F.count("*").alias("n"), F.min("ends").alias("ends")
    )
    candidates = candidates.select("path", explode("ends").alias("text"), "n")
    grouped_ends = parts.select("path", explode("ends").alias("text")).groupBy(
        "path", "text"
    )
    common_texts = grouped_ends.agg(F.count("*").alias("n")).join(
        candidates, ["path", "text", "n"]
    )
    constants = common_texts.groupBy("path").agg(
        collect_list("text").alias("constants")
    )
    counts = totals.join(variants, "path", "left").join(constants, "path", "left")
    return materialize(counts, "layouts")


def count_recurrences(pages: DataFrame) -> DataFrame:
    """Materialize the number of ``articles`` for each ``text`` hash that recurs in its slot."""
    text_hashes = pages.select("source", explode(flatten("parts.texts")).alias("text"))
    counts = text_hashes.groupBy("text").agg(count_distinct("source").alias("articles"))
    return materialize(
        counts.filter(col("articles") >= ARTICLES_PER_FIXED_TEXT), "recurrences"
    )


def build_layout_annotations(pages: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build each page's ``note`` for ``apply_layout`` from (``page``, ``parts``) rows."""
    paths = pages.select("page", explode("parts.path").alias("path"))
    return _collect_counts_by_page(paths, layouts, "path", LAYOUT_BYTES)


def build_recurrence_annotations(pages: DataFrame, recurrences: DataFrame) -> DataFrame:
    """Build each page's ``note`` for ``count_articles_by_position`` from (``page``, ``parts``) rows."""
    text_hashes = pages.select("page", explode(flatten("parts.texts")).alias("text"))
    return _collect_counts_by_page(text_hashes, recurrences, "text", RECURRENCE_BYTES)


def count_articles_by_position(
    page: Part, host: str, annotation: Iterable[dict]
) -> dict[int, int]:
    """Map each recurring block's position to the number of articles with that text in that slot."""
    article_counts = {row["text"]: row["articles"] for row in annotation}
    return {
        position: count
        for part, _, unindexed_path in _iter_parts_with_paths(page, host)
        for position, text in part.blocks
        if (count := article_counts.get(_hash(text, unindexed_path)))
    }


def apply_layout(page: Part, host: str, annotation: Iterable[dict]) -> None:
    """Update a page's parts in place with the host-wide counts for their paths."""
    counts_by_path = {row["path"]: row for row in annotation}
    for part, path, _ in list(_iter_parts_with_paths(page, host)):
        if not (row := counts_by_path.get(path)):
            continue
        part.repeated, part.pages, part.instances = (
            row["repeated"],
            row["pages"],
            row["instances"],
        )
        if part.filling:
            part.filling = SlotStats(
                row["chars"], row["link_chars"], [], [], row["constants"] or []
            )
            part.filling.conclude(row["instances"], row["variants"], row["sources"])


def _collect_counts_by_page(
    keys: DataFrame, counts: DataFrame, join_key: str, row_bytes: int
) -> DataFrame:
    """Join ``keys`` to ``counts`` and materialize each ``page`` with its matching rows as ``note``."""
    matched_df = keys.join(broadcast_if_small(counts, row_bytes), join_key)
    annotations_df = matched_df.groupBy("page").agg(
        collect_set(struct(*counts.columns)).alias("note")
    )
    return materialize(annotations_df, "page-notes")


def _iter_parts_with_paths(page: Part, host: str) -> Iterator[tuple[Part, int, int]]:
    """Yield each element or slot that can contain main text, with two hashes of its path.

    The first hash distinguishes siblings that share a key. The second, unindexed hash does not.
    """
    stack = [(page, _hash(host), _hash(host))]
    while stack:
        part, path, unindexed_path = stack.pop()
        yield part, path, unindexed_path
        sibling_counts: Counter[str] = Counter()
        for child in _iter_ungrouped_children(part):
            if child.purpose == FURNITURE and all(
                p.tag not in HEADING_TAGS[:2] for p in child.walk()
            ):
                continue
            segment = f"{child.label} {child.purpose}"
            sibling_counts[segment] += 1
            is_menu = (
                part.label in CONTAINER_TAGS
                and bool(child.filling)
                and child.filling.is_menu
            )
            child_path = _hash(f"{segment} {sibling_counts[segment]} {is_menu}", path)
            stack.append((child, child_path, _hash(segment, unindexed_path)))


def _iter_ungrouped_children(part: Part) -> Iterator[Part]:
    """Yield a part's children, flattening group and mix nodes because they vary between pages."""
    for child in part.children:
        if child.label == MIX or child.is_group:
            yield from _iter_ungrouped_children(child)
        else:
            yield child


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
