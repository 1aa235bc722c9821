"""Byte-level BPE encoding and decoding, with shared passages deduplicated before encoding.

Content-defined chunking with a rolling hash splits a passage the same way wherever it occurs.
Chunks that appear in multiple documents across the corpus are encoded once and joined back to those
documents. A chunk boundary may fall inside a token, so the text around each boundary is then
re-encoded in expanding windows until the result exactly matches the existing tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    size,
    struct,
)

from gaugeflow.llm import batches
from gaugeflow.llm.expressions import doc_id, sanitize_text, temp_column_name
from gaugeflow.llm.tables import ID_BYTES, Workspace, join_on_doc_id, join_annotation
from gaugeflow.llm.tokens import (
    TOKEN_DTYPE,
    WordEncoder,
    distribute_encoder,
    find_word_starts,
)
from gaugeflow.storage import materialize

_WINDOW_BYTES = 32
_KEY_BYTES = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
# A token layout stores, for each text byte, the id of the token starting there or this sentinel.
_INSIDE_TOKEN = -1


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    chunk_bytes: int = 512,
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``ids``, exactly as the tokenizer encodes the whole text, without added special tokens.

    Also adds ``n_tokens``, ``n_reused_bytes`` (bytes covered by shared chunks) and, if
    ``with_decoded`` is set, ``decoded`` (the ids decoded back to text). ``chunk_bytes`` is the mean
    chunk size.

    Null text is treated as empty and produces no tokens. Rows with a null or duplicate ``doc_id``
    are still encoded correctly but may reuse fewer chunks.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path, lossless=True)

    def encode_batch(texts: pa.Array, shared_chunks: pa.Array):
        data, offsets = batches.flatten_bytes(texts)
        boundaries = _find_chunk_boundaries(data, offsets, chunk_bytes)
        ids_by_key = dict(
            zip(*(field.to_pylist() for field in shared_chunks.flatten().flatten()))
        )
        cached_ids = pa.array(
            map(ids_by_key.get, _keys(data, boundaries)), pa.large_binary()
        )
        is_new = cached_ids.is_null()
        encoded = get_encoder().encode(
            *batches.flatten_bytes(
                batches.to_binary_array(data, boundaries).filter(is_new)
            )
        )
        chunk_ids = pc.replace_with_mask(
            cached_ids, is_new, batches.to_binary_array(*encoded)
        )

        layout = _build_token_layout(
            get_encoder(), batches.flatten_bytes(chunk_ids)[0].view(TOKEN_DTYPE)
        )
        _repair_chunk_boundaries(
            get_encoder(), layout, data, offsets, np.setdiff1d(boundaries, offsets)
        )
        starts = np.flatnonzero(layout != _INSIDE_TOKEN)
        ids = layout[starts].astype(TOKEN_DTYPE)
        id_offsets = np.searchsorted(starts, offsets)

        reused_offsets = batches.lengths_to_offsets(
            np.diff(boundaries) * ~is_new.to_numpy(zero_copy_only=False)
        )
        columns = [
            batches.to_binary_array(ids, id_offsets),
            np.diff(id_offsets),
            np.diff(reused_offsets[np.searchsorted(boundaries, offsets)]),
        ]
        return (
            [*columns, _decode_texts(get_encoder(), ids, id_offsets)]
            if with_decoded
            else columns
        )

    chunks_col = temp_column_name()
    annotated_docs = join_annotation(
        docs, _encode_shared_chunks(docs, get_encoder, chunk_bytes), chunks_col
    )
    fields = (
        "ids binary, n_tokens long, n_reused_bytes long"
        + ", decoded string" * with_decoded
    )
    return batches.with_computed_columns(
        annotated_docs, encode_batch, fields, sanitize_text(), col(chunks_col)
    ).drop(chunks_col)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column, including special tokens.

    Null is treated as an empty sequence and unknown ids are skipped. Invalid UTF-8, such as from
    a sequence truncated mid-character, becomes replacement characters.
    """
    get_encoder = distribute_encoder(df.sparkSession, tokenizer_path, lossless=True)

    def decode_batch(packed_ids: pa.Array):
        data, offsets = batches.flatten_bytes(packed_ids)
        if (offsets % TOKEN_DTYPE.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        ids = data.view(TOKEN_DTYPE)
        in_vocab = ids < len(get_encoder().token_bytes)
        offsets = batches.lengths_to_offsets(in_vocab)[offsets // TOKEN_DTYPE.itemsize]
        return [_decode_texts(get_encoder(), ids[in_vocab], offsets)]

    return batches.with_computed_columns(
        df, decode_batch, "decoded string", coalesce("ids", lit(b""))
    )


def _encode_shared_chunks(
    docs: DataFrame, get_encoder: Callable[[], WordEncoder], chunk_bytes: int
) -> DataFrame:
    """Return a row per document that has shared chunks, with their keys and ids in ``note``."""

    def extract_chunk_keys(texts: pa.Array):
        data, offsets = batches.flatten_bytes(texts)
        boundaries = _find_chunk_boundaries(data, offsets, chunk_bytes)
        meets_min_size = np.diff(boundaries) >= _WINDOW_BYTES
        parent_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        return parent_indices[meets_min_size], pa.array(
            _keys(data, boundaries), pa.binary()
        ).filter(meets_min_size)

    def encode_assigned_chunks(text_batches):
        for texts, assigned_keys in batches.iter_text_slices(text_batches):
            data, offsets = batches.flatten_bytes(texts)
            boundaries = _find_chunk_boundaries(data, offsets, chunk_bytes)
            keys = pa.array(_keys(data, boundaries), pa.binary())
            chunk_indices = pc.index_in(
                assigned_keys.flatten().unique(), keys
            ).drop_null()
            chunks = batches.to_binary_array(data, boundaries).take(chunk_indices)
            ids = batches.to_binary_array(
                *get_encoder().encode(*batches.flatten_bytes(chunks))
            )
            yield pa.record_batch(
                [keys.take(chunk_indices), ids.cast(pa.binary())], names=["key", "ids"]
            )

    texts = docs.select(doc_id(), sanitize_text().alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    with Workspace(docs.sparkSession, "chunks") as workspace:
        occurrences = workspace.store(
            batches.flat_map_documents(texts, extract_chunk_keys, "key binary")
        )
        doc_id_ranges = occurrences.groupBy("key").agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
        )
        assignments = doc_id_ranges.filter("doc_id < last").groupBy("doc_id")
        assignments = workspace.store(
            assignments.agg(collect_list("key").alias("keys"))
        )
        row_bytes = ID_BYTES + _KEY_BYTES * size("keys")
        source_docs = join_on_doc_id(texts, assignments, row_bytes).select(
            "text", "keys"
        )
        encoded_chunks = source_docs.mapInArrow(
            encode_assigned_chunks, "key binary, ids binary"
        )
        doc_chunks = occurrences.join(
            workspace.store(encoded_chunks.dropDuplicates(["key"])), "key"
        )
        chunks_by_doc = doc_chunks.groupBy("doc_id").agg(
            collect_set(struct("key", "ids")).alias("note")
        )
        return materialize(chunks_by_doc, "shared-chunks")


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, mean_bytes: int
) -> np.ndarray:
    """Return the sorted chunk boundaries of flattened texts, including the text boundaries."""
    # Gear hash: each byte's contribution shifts left one bit per later byte and drops out after 32.
    rolling_hashes = _GEAR_TABLE[data]
    for shift in (1, 2, 4, 8, 16):
        rolling_hashes[shift:] += rolling_hashes[:-shift] << np.uint32(shift)
    candidates = np.flatnonzero(rolling_hashes < 2**32 // mean_bytes)
    text_starts = offsets[np.searchsorted(offsets, candidates, "right") - 1]
    candidates = candidates[
        (candidates - text_starts >= _WINDOW_BYTES) & (data[candidates] & 0xC0 != 0x80)
    ]
    return np.union1d(
        candidates[np.diff(candidates, prepend=0) >= _WINDOW_BYTES], offsets
    )


def _keys(data: np.ndarray, boundaries: np.ndarray) -> list[bytes]:
    view = memoryview(data)
    return [
        xxhash.xxh3_128_digest(view[start:end])
        for start, end in pairwise(boundaries.tolist())
    ]


def _build_token_layout(encoder: WordEncoder, ids: np.ndarray) -> np.ndarray:
    starts = batches.lengths_to_offsets(
        pc.binary_length(encoder.token_bytes).to_numpy()[ids]
    )
    layout = np.full(starts[-1], _INSIDE_TOKEN, np.int32)
    layout[starts[:-1]] = ids
    return layout


def _repair_chunk_boundaries(
    encoder: WordEncoder,
    layout: np.ndarray,
    data: np.ndarray,
    offsets: np.ndarray,
    boundaries: np.ndarray,
) -> None:
    """Re-encode a window around each chunk boundary, updating ``layout`` in place until stable.

    Windows end at word boundaries, which no token can cross, so a matching window also matches the
    encoding of the whole text.
    """
    word_starts = find_word_starts(data, offsets)
    # One window covers all chunk boundaries within a word, regardless of its length.
    boundaries = boundaries[
        np.unique(np.searchsorted(word_starts, boundaries, "right"), return_index=True)[
            1
        ]
    ]
    radius = 1
    while len(boundaries):
        text_end_indices = np.searchsorted(offsets, boundaries)
        start_indices = np.maximum(np.searchsorted(word_starts, boundaries) - radius, 0)
        end_indices = np.minimum(
            np.searchsorted(word_starts, boundaries, "right") + radius - 1,
            len(word_starts) - 1,
        )
        positions, window_offsets = batches.ranges(
            np.maximum(word_starts[start_indices], offsets[text_end_indices - 1]),
            np.minimum(word_starts[end_indices], offsets[text_end_indices]),
        )
        window_layout = _build_token_layout(
            encoder, encoder.encode(data[positions], window_offsets)[0]
        )
        has_changed = np.logical_or.reduceat(
            window_layout != layout[positions], window_offsets[:-1]
        )
        layout[positions] = window_layout
        boundaries = boundaries[has_changed]
        radius = 2 * radius


def _decode_texts(
    encoder: WordEncoder, ids: np.ndarray, offsets: np.ndarray
) -> list[str]:
    data, token_offsets = batches.flatten_bytes(encoder.token_bytes.take(ids))
    texts = batches.to_binary_array(data, token_offsets[offsets])
    return [text.decode(errors="replace") for text in texts.to_pylist()]
