"""Document quality classifier: an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Features are binary indicators of hashed word and word-shape unigrams and bigrams. Each is scaled by
its log-count ratio between high- and low-quality documents, the vector is L2-normalized, and a
linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008).

Feature counts cover all labelled documents, while the SVM is trained on a bounded sample. The model
has a fixed size, so scoring takes one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from gaugeflow.llm import batches
from gaugeflow.llm.expressions import doc_id, sanitize_text
from gaugeflow.llm.tables import ID_BYTES, Workspace, join_on_doc_id

# Word shapes use separate hash buckets to avoid collisions with the far more numerous words.
_WORD_BUCKETS = 2**18
_SHAPE_BUCKETS = 2**14
NUM_FEATURES = _WORD_BUCKETS + _SHAPE_BUCKETS

# A word shape keeps punctuation and collapses each run of letters or digits to one character.
_SHAPE_REPLACEMENTS = (
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{N}+", "0"),
)
_REPEAT_SHAPES = 8
# Weights are averaged over the cross-validation folds. Out-of-fold margins calibrate the scores.
_NUM_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights per feature; the log odds are ``slope * margin + intercept``."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        features, offsets = _extract_features(texts)
        parent_indices = batches.offsets_to_parent_indices(offsets)
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(parent_indices, values * values, len(texts)))
        margins = np.bincount(
            parent_indices, values * self.weights[features], len(texts)
        )
        return _sigmoid(
            self.slope * margins / np.where(norms > 0, norms, 1) + self.intercept
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_fit_rows: int = 10_000,
    cost: float = 1.0,
    smoothing: float = 1.0,
) -> QualityModel:
    """Train on the documents that have a ``label`` of 1 (high quality) or 0 in ``labels``.

    The SVM is fitted on at most ``max_fit_rows`` rows, sampled by a hash of ``doc_id``. ``cost`` is
    the SVM's C parameter, which weighs the hinge loss against regularization.

    Labels that are null, lack an id or conflict are ignored, and duplicate labels count once. Null
    text is treated as empty. Unless both classes are present, every text gets the same score: the
    smoothed fraction of positive labels.
    """
    labels = (
        labels.select(doc_id(), col("label").cast("int"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    label_ranges = labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )

    def join_texts(doc_labels: DataFrame) -> DataFrame:
        texts = docs.select(doc_id(), sanitize_text().alias("text"))
        return join_on_doc_id(texts, doc_labels, ID_BYTES + 1)

    with Workspace(docs.sparkSession, "labels") as workspace:
        labels = workspace.store(label_ranges.filter("label = top").drop("top"))
        labels = workspace.store(
            labels.join(docs.select(doc_id()), "doc_id", "left_semi")
        )
        counts = _count_features_by_class(join_texts(labels)) + smoothing
        sampled_labels = workspace.store(
            labels.orderBy(xxhash64("doc_id")).limit(max_fit_rows)
        )
        sample = batches.with_computed_columns(
            join_texts(sampled_labels),
            _extract_feature_arrays,
            "features binary",
            col("text"),
        )
        sample = workspace.store(
            sample.select(xxhash64("doc_id").alias("lot"), "label", "features")
        )
        sample = sample.limit(max_fit_rows).toArrow().sort_by("lot")
    feature_rows = [
        np.frombuffer(row.as_buffer(), np.int32) for row in sample["features"]
    ]
    return _fit(counts, feature_rows, sample["label"].to_numpy(), cost, smoothing)


def score_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The score depends only on the text. Null text is treated as empty and scored as having no
    features. Rows are scored independently, so ids may be null or duplicated.
    """
    scored = batches.with_computed_columns(
        docs, lambda texts: [model.scores(texts)], "score double", sanitize_text()
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signed_labels: np.ndarray,
    cost: float,
    *,
    tolerance: float = 0.1,
    max_sweeps: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit linear SVM weights and bias to sparse (features, values) vectors labelled +1 or -1."""
    weights, bias = np.zeros(NUM_FEATURES), 0.0
    duals = np.zeros(len(vectors))
    hessian_diag = [float(values @ values) + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(max_sweeps):
        max_gradient = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            features, values = vectors[row]
            gradient = signed_labels[row] * (weights.take(features) @ values + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
                - duals[row]
            )
            if step:
                max_gradient = max(max_gradient, abs(gradient))
                duals[row] += step
                weights[features] += step * signed_labels[row] * values
                bias += step * signed_labels[row]
        if max_gradient < tolerance:
            break
    return weights, bias


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array with per-text offsets."""
    vocabulary, word_ids, offsets = batches.split_words(texts)
    shapes = vocabulary
    for pattern, replacement in _SHAPE_REPLACEMENTS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    base_keys = batches.offsets_to_parent_indices(offsets) * NUM_FEATURES
    is_same_text = base_keys[1:] == base_keys[:-1]
    word_hashes = batches.hash_strings(pc.utf8_lower(vocabulary))[word_ids]
    shape_hashes = batches.hash_strings(shapes)[word_ids]
    # Use the repeat count as the shape of consecutive repeats, so it also works for unseen words.
    positions = np.arange(len(word_ids))
    is_repeat = np.append(False, is_same_text & (word_ids[1:] == word_ids[:-1]))[
        : len(word_ids)
    ]
    repeat_counts = positions - np.maximum.accumulate(np.where(is_repeat, 0, positions))
    shape_hashes[is_repeat] = np.minimum(repeat_counts[is_repeat], _REPEAT_SHAPES)

    keys = []
    for hashes, bucket_offset, num_buckets in (
        (word_hashes, 0, _WORD_BUCKETS),
        (shape_hashes, _WORD_BUCKETS, _SHAPE_BUCKETS),
    ):
        bigrams = batches.chain_hashes(hashes[:-1], hashes[1:])
        keys.append(
            base_keys + bucket_offset + (hashes.view(np.int64) & num_buckets - 1)
        )
        keys.append(
            (
                base_keys[1:]
                + bucket_offset
                + (bigrams.view(np.int64) & num_buckets - 1)
            )[is_same_text]
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * NUM_FEATURES)
    return (keys % NUM_FEATURES).astype(np.int32), offsets


def _extract_feature_arrays(texts: pa.Array) -> list[pa.Array]:
    return [batches.to_binary_array(*_extract_features(texts))]


def _count_features_by_class(labelled_docs: DataFrame) -> np.ndarray:
    """Return the document frequency of each feature in each class."""

    def count_partition(text_batches):
        counts = np.zeros(2 * NUM_FEATURES, np.int64)
        for texts, labels in batches.iter_text_slices(text_batches):
            features, offsets = _extract_features(texts)
            np.add.at(
                counts,
                np.repeat(labels.to_numpy(), np.diff(offsets)) * NUM_FEATURES
                + features,
                1,
            )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_indices, counts[nonzero_indices]], names=["cell", "n"]
        )

    partial_counts = labelled_docs.select("text", "label").mapInArrow(
        count_partition, "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * NUM_FEATURES)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(2, NUM_FEATURES)


def _fit(
    counts: np.ndarray,
    feature_rows: list[np.ndarray],
    labels: np.ndarray,
    cost: float,
    smoothing: float,
) -> QualityModel:
    totals = counts.sum(axis=1, keepdims=True)
    log_neg, log_pos = np.log(counts / totals)
    ratios = np.where(counts.sum(axis=0) > 2 * smoothing, log_pos - log_neg, 0).astype(
        np.float32
    )
    if len(set(labels)) < 2:
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        return QualityModel(ratios, np.zeros_like(ratios), 0.0, float(np.log(odds)))

    # Use leave-one-out (LOO) counts so training rows are scaled the same way as unseen text.
    loo_log_neg, loo_log_pos = np.log(np.maximum(counts - 1, smoothing) / totals)
    in_multiple_docs = counts.sum(axis=0) > 2 * smoothing + 1
    loo_ratios = (
        np.stack([log_pos - loo_log_neg, loo_log_pos - log_neg]) * in_multiple_docs
    ).astype(np.float32)
    vectors = []
    for features, label in zip(feature_rows, labels):
        values = loo_ratios[label][features]
        vectors.append((features, values / (np.linalg.norm(values) or 1)))

    folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
    mean_weights = np.zeros(NUM_FEATURES, np.float32)
    margins = np.zeros(len(feature_rows))
    for fold in range(_NUM_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        weights, _ = dual_coordinate_descent(
            [vectors[i] for i in train_indices], 2 * labels[train_indices] - 1, cost
        )
        mean_weights += weights / _NUM_FOLDS
        for row in np.flatnonzero(folds == fold):
            features, values = vectors[row]
            margins[row] = weights[features] @ values
    return QualityModel(ratios, mean_weights, *_calibrate(margins, labels))


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept using Newton's method."""
    num_pos = labels.sum()
    targets = np.where(
        labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
