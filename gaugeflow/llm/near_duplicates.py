"""Find groups of near-duplicate documents using bottom-k MinHash sketches.

1. A single hash function maps a document's word shingles to 64-bit values; the ``k`` smallest form
   its sketch. Identical sets are deduplicated, so exact copies add no cost to later steps.
2. An inverted index of the sketch values generates candidate pairs. With prefix filtering, a sketch
   is indexed only under its rarest values: one more than it could fail to share with a match. This
   keeps boilerplate out of the posting lists without losing any pair that would pass step 3.
3. The ``k`` smallest values across two sketches are a sample of the union of their sets. Pairs
   that share too little of this sample are dropped.
4. The remaining pairs are verified on their full sets, and the resulting edges are grouped into
   connected components.

Oversized (``crowded``) posting lists are never expanded into all pairs. Their documents are indexed
on their full sets instead, which makes the bound in step 2 exact and much tighter. Each document is
first compared only with the leader (most central member) of each of its lists, and then with the
members that are still in another component and that the bound cannot rule out. A large group of
edited copies therefore costs only a few comparisons per member.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from gaugeflow.llm import batches
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.expressions import doc_id, sanitize_text
from gaugeflow.llm.tables import (
    ID_BYTES,
    Workspace,
    join_on_doc_id,
    anti_join_on_doc_id,
)
from gaugeflow.storage import materialize

_DIGEST_BYTES = 16
_LINKS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and candidate search settings for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    """Minimum Jaccard similarity for two shingle sets to count as near duplicates."""
    sketch_size: int = 64
    miss_chance: float = 1e-7
    """False-negative probability for a pair exactly at the threshold; it drops quickly above it."""
    list_limit: int = 8
    """Longer posting lists are treated as oversized. This affects performance, not results."""

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError("threshold must be in (0, 1], and the sizes at least 1")
        if self.sketch_overlap < 1:
            raise ValueError(
                "the sketch is too small for this threshold and chance of a miss"
            )

    @property
    def sketch_overlap(self) -> int:
        """Minimum number of values that a pair must share in a full sketch of its union.

        A true near-duplicate pair falls short with probability at most ``miss_chance``.
        """
        k, p = self.sketch_size, self.threshold
        probabilities = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return sum(
            cumulative <= self.miss_chance for cumulative in accumulate(probabilities)
        )

    def reached(self, overlap: Column, union_size: Column) -> Column:
        """Return whether ``overlap / union_size`` meets the threshold, using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap.cast("long") * ratio.denominator
            >= union_size.cast("long") * ratio.numerator
        )

    def plausible(self, overlap: Column, union_size: Column) -> Column:
        """Return whether two sketches with this overlap could belong to near duplicates."""
        return (overlap >= self.sketch_overlap) | self.reached(overlap, union_size)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one
    shingle forms a single shingle. ``component_id`` is the smallest id in the connected component,
    and ``kept`` is true for the document with that id.

    Null, empty and blank texts have no shingles and no edges. Rows with a null id also have no
    edges; they are kept and their component is null. Rows that share an id are treated as versions
    of one document, which gets the edges of all of them. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(doc_id(), "text")
    with Workspace(
        spark, "near-duplicates"
    ) as workspace, batches.limit_arrow_batch_size(spark):
        doc_sketches = workspace.store(
            _with_shingles(texts, similarity, similarity.sketch_size)
        )
        valid_sketches = doc_sketches.filter("size > 0 AND doc_id IS NOT NULL")
        distinct_sketches = workspace.store(
            valid_sketches.groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                *(first(c).alias(c) for c in ("size", "values")),
            )
            .withColumn("set_id", monotonically_increasing_id())
        )
        canonical_ids = distinct_sketches.select(
            "digest", col("doc_id").alias("original")
        )
        exact_duplicates = valid_sketches.join(canonical_ids, "digest").filter(
            "doc_id != original"
        )
        edges = _find_duplicate_edges(
            texts, distinct_sketches, similarity, workspace
        ).union(exact_duplicates.select("doc_id", "original"))
        shingle_counts = doc_sketches.select("doc_id", col("size").alias("n_shingles"))
        groups = _with_component(
            shingle_counts, _compute_components(edges, workspace)
        ).select("doc_id", "n_shingles", col("component").alias("component_id"))
        is_kept = col("doc_id").eqNullSafe(col("component_id"))
        return materialize(groups, "duplicate-groups").withColumn("kept", is_kept)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each group of near duplicates.

    If several rows have that id, one row is kept per distinct text. All rows with a null id are
    kept. See ``find_near_duplicates`` for other edge cases.
    """
    groups = find_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(
        id_counts.filter("NOT kept OR count > 1"), "duplicate-ids"
    )
    unique_docs = anti_join_on_doc_id(docs, duplicate_ids)
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    distinct_versions = join_on_doc_id(docs, repeated_ids, ID_BYTES).dropDuplicates(
        ["doc_id", "text"]
    )
    return unique_docs.unionByName(distinct_versions)


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    vocabulary, word_ids, offsets = batches.split_words(pc.ascii_lower(texts))
    word_hashes = batches.hash_strings(vocabulary)[word_ids]
    ngram_hashes = [word_hashes]
    for length in range(1, shingle_words):
        ngram_hashes.append(
            batches.chain_hashes(ngram_hashes[-1][:-1], word_hashes[length:])
        )
    sets = []
    for start, end in pairwise(offsets.tolist()):
        extra_words = min(shingle_words, max(end - start, 1)) - 1
        hashes = np.sort(
            ngram_hashes[extra_words][start : end - extra_words].view(np.int64)
        )
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def _with_shingles(
    texts: DataFrame, similarity: SimilarityConfig, max_values: int | None
) -> DataFrame:
    """Replace ``text`` with the ``size``, ``digest`` and smallest ``values`` of its shingle set."""

    def shingle_batch(text_batch: pa.Array):
        sets = _compute_shingle_sets(text_batch, similarity.shingle_words)
        digests = [xxhash.xxh3_128_digest(hashes) for hashes in sets]
        return (
            [len(hashes) for hashes in sets],
            digests,
            [hashes[:max_values] for hashes in sets],
        )

    output_schema = "size long, digest binary, values array<long>"
    return batches.with_computed_columns(
        texts, shingle_batch, output_schema, sanitize_text()
    ).drop("text")


def _find_duplicate_edges(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return id pairs with the same connectivity as the similarity graph of the distinct sets."""
    postings = _build_postings(sketches.select("set_id", "size", "values"), workspace)
    postings = workspace.store(
        postings.filter(similarity.plausible(col("rest"), col("size")))
    )
    list_lengths = workspace.store(
        postings.groupBy("value").count().filter("count > 1")
    )
    shared_postings = postings.join(list_lengths, "value")
    is_oversized = col("count") > similarity.list_limit

    pairs = _generate_short_list_pairs(
        shared_postings.filter(~is_oversized), similarity
    )
    pairs = workspace.store(
        _filter_by_estimated_similarity(pairs, sketches, similarity)
    )
    candidates = pairs.select(
        explode(array("one", "other")).alias("set_id"), lit(False)
    )
    candidates = candidates.union(
        shared_postings.filter(is_oversized).select("set_id", lit(True))
    )
    candidates = (
        candidates.toDF("set_id", "flag")
        .groupBy("set_id")
        .agg(F.max("flag").alias("crowded"))
    )
    candidates = workspace.store(
        candidates.join(sketches.select("set_id", "doc_id", "digest"), "set_id")
    )
    sets = workspace.store(_recompute_shingle_sets(texts, candidates, similarity))
    if candidates.filter("crowded").isEmpty():
        return _verified(pairs, sets, similarity)

    exact_postings = _build_postings(
        sets.filter("crowded").select("set_id", "doc_id", "size", "values"), workspace
    )
    exact_postings = workspace.store(
        exact_postings.filter(similarity.reached(col("rest"), col("size")))
    )
    pairs = pairs.union(_generate_leader_pairs(exact_postings, similarity, workspace))
    components = _compute_components(_verified(pairs, sets, similarity), workspace)
    remaining_pairs = _generate_cross_component_pairs(
        workspace.store(_with_component(exact_postings, components)),
        similarity,
        workspace,
    )
    return components.union(
        _verified(remaining_pairs, sets.filter("crowded"), similarity)
    )


def _build_postings(sets: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one posting for each value that a set shares with another set, adding ``rest``.

    ``rest`` counts this value plus the set's more frequent values. It is an upper bound on the
    overlap with any set for which this is the rarest shared value.
    """
    postings = sets.withColumn("value", explode("values")).drop("values")
    shared_values = workspace.store(
        postings.groupBy("value").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "value")
    ranked = postings.join(shared_values, "value").withColumn(
        "rest", row_number().over(frequency_window)
    )
    return ranked.drop("count")


def _generate_short_list_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate candidate pairs of similarly sized sets from posting lists of bounded length."""
    members = sort_array(collect_list(struct("size", "set_id")))
    posting_lists = postings.groupBy("value").agg(members.alias("members"))
    exploded = posting_lists.select(
        "members", posexplode("members").alias("index", "large")
    )
    pairs = exploded.select(
        "large", explode(F.slice("members", 1, col("index"))).alias("small")
    )
    pairs = pairs.filter(similarity.reached(col("small.size"), col("large.size")))
    return pairs.select("small.set_id", "large.set_id").toDF("one", "other").distinct()


def _join_shingle_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``<side>_doc`` and ``<side>_values`` for the sides ``one`` and ``other``."""
    for side in ("one", "other"):
        side_sets = sets.select("set_id", "doc_id", "values").toDF(
            side, f"{side}_doc", f"{side}_values"
        )
        pairs = pairs.join(side_sets, side)
    return pairs


def _filter_by_estimated_similarity(
    pairs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs with enough overlap in the bottom-k sketch of their union."""
    union_values = sort_array(array_union("one_values", "other_values"))
    union_sketch = F.slice(union_values, 1, similarity.sketch_size)
    shared_values = array_intersect(
        array_intersect("one_values", "other_values"), union_sketch
    )
    is_candidate = similarity.plausible(size(shared_values), size(union_sketch))
    return (
        _join_shingle_sets(pairs, sketches).filter(is_candidate).select("one", "other")
    )


def _recompute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute the candidates' full shingle sets, which is far cheaper than storing all sets."""
    candidates = candidates.withColumnRenamed("digest", "wanted")
    candidate_texts = join_on_doc_id(texts, candidates, 2 * ID_BYTES + _DIGEST_BYTES)
    versions = _with_shingles(candidate_texts, similarity, None)
    fields = struct("doc_id", "crowded", "size", "values")
    matching_version = max_by(fields, col("digest") == col("wanted"))
    return (
        versions.groupBy("set_id")
        .agg(matching_version.alias("set"))
        .select("set_id", "set.*")
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the document ids of the pairs whose exact Jaccard similarity meets the threshold."""
    overlap = size(array_intersect("one_values", "other_values"))
    meets_threshold = similarity.reached(
        overlap, size("one_values") + size("other_values") - overlap
    )
    return (
        _join_shingle_sets(pairs, sets)
        .filter(meets_threshold)
        .select("one_doc", "other_doc")
    )


def _can_meet_threshold(similarity: SimilarityConfig) -> Column:
    """Return whether the overlap bound from ``rest`` and ``other_rest`` can meet the threshold."""
    max_overlap = least("rest", "other_rest")
    return similarity.reached(
        max_overlap, col("size") + col("other_size") - max_overlap
    )


def _generate_leader_pairs(
    postings: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Pair each list member with the leader, the set with the smallest share of rarer values."""
    member = struct(
        (col("rest") / col("size")).alias("centrality"),
        col("size").alias("other_size"),
        col("rest").alias("other_rest"),
        col("set_id").alias("other"),
    )
    leaders = postings.groupBy("value").agg(F.max(member).alias("leader"))
    pairs = postings.join(workspace.store(leaders.select("value", "leader.*")), "value")
    pairs = pairs.filter(
        (col("set_id") != col("other")) & _can_meet_threshold(similarity)
    )
    return pairs.select(col("set_id").alias("one"), "other").distinct()


def _generate_cross_component_pairs(
    postings: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Generate the candidate pairs that could still merge two components.

    At least one side of such a pair is outside the largest component in its posting list, so only
    those postings are used as probes. Each probe first selects the set sizes it could match, then
    joins only to members of those sizes.
    """
    component_counts = postings.groupBy("value", "component").count()
    largest_components = component_counts.groupBy("value").agg(
        max_by("component", "count").alias("largest")
    )
    size_buckets = postings.groupBy("value", col("size").alias("other_size"))
    size_buckets = workspace.store(
        size_buckets.agg(F.max("rest").alias("other_rest")).join(
            largest_components, "value"
        )
    )
    minority_postings = postings.join(size_buckets, "value").filter(
        "component != largest"
    )
    probes = minority_postings.filter(_can_meet_threshold(similarity))
    members = postings.select("value", "set_id", "size", "rest", "component").toDF(
        "value", "other", "other_size", "other_rest", "other_component"
    )
    pairs = probes.drop("other_rest").join(members, ["value", "other_size"])
    pairs = pairs.filter("component != other_component").filter(
        _can_meet_threshold(similarity)
    )
    ordered_ids = least("set_id", "other").alias("one"), greatest(
        "set_id", "other"
    ).alias("other")
    return pairs.select(*ordered_ids).distinct()


def _compute_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute connected components after reducing each bounded edge partition to star graphs."""
    edges = workspace.store(edges.toDF("one", "other"))
    n_partitions = edges.count() // _LINKS_PER_TASK + 1
    star_edges = edges.repartition(n_partitions).mapInArrow(
        _reduce_to_local_stars, "node long, root long"
    )
    return connected_components(star_edges, workspace)


def _reduce_to_local_stars(link_batches):
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns])
        for batch in link_batches
    ]
    if not edge_arrays:
        return
    nodes, indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
    src, dst = indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    yield pa.record_batch([nodes, nodes[roots]], names=["node", "root"])


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))
