"""Run a public BPE tokenizer inside Spark tasks, encoding each distinct word once.

Token ids are serialized as little-endian unsigned 32-bit integers, the layout of training shards.
Read them with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import cached_property, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gaugeflow.llm import batches

TOKEN_DTYPE = np.dtype("<u4")

# Cells per cache slot for a word's bytes and for its token ids, including the length prefixes.
_WORD_CELLS, _ID_CELLS = 24, 12
# The Latin, Greek and Cyrillic letters lie below this code point.
_ALPHABETS_END = 0x500
_IS_BOUNDARY_PUNCTUATION = np.isin(np.arange(256), list(b",.;:!?#$%&*)"))
# Used to check that splitting at find_word_starts() boundaries preserves a tokenizer's output.
_PROBE_TEXT = "It's  a test,\n\n\tof 12.5 words. Été  ends "


def get_tokenizer_path(name: str) -> str:
    """Return a tokenizer's path in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return sorted byte positions in UTF-8 texts that no token crosses, including all ``offsets``.

    These tokenizers' split patterns always break before ASCII whitespace that follows a
    non-whitespace character, and between a letter and punctuation.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # Non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    after_visible = (prev1 > 0x20) & (prev2 != 0xC2) & (prev3 - np.uint8(0xE1) > 2)
    after_letter = (prev1 | 0x20) - np.uint8(ord("a")) < 26
    is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    is_boundary = np.append(
        is_space & after_visible | _IS_BOUNDARY_PUNCTUATION[data] & after_letter, True
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """A fixed-size, direct-mapped cache of token ids for short words; collisions evict old entries.

    Backed by flat arrays. A slot takes 48 bytes if ids fit in 16 bits, far less than a dict entry.
    """

    def __init__(self, max_token_id: int, slots: int = 2**20):
        self._words = np.zeros((slots, _WORD_CELLS), np.uint8).view(np.uint64)
        self._ids = np.zeros((slots, _ID_CELLS), np.min_scalar_type(max_token_id))

    def ids_of(self, words: pa.Array, encode: Callable[[bytes], bytes]) -> pa.Array:
        """Return the packed token ids of each word, calling ``encode`` on cache misses."""
        word_rows = _to_padded_rows(*batches.flatten_bytes(words), _WORD_CELLS)
        keys = word_rows.view(np.uint64)
        slots = (reduce(batches.chain_hashes, keys.T) % len(self._words)).astype(
            np.int64
        )
        is_hit = (self._words[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached_ids, cached_offsets = _from_padded_rows(self._ids[slots[hits]])
        new_ids = pa.array(
            map(encode, words.take(misses).to_pylist()), pa.large_binary()
        )

        data, offsets = batches.flatten_bytes(new_ids)
        id_rows = _to_padded_rows(
            data.view(TOKEN_DTYPE), offsets // TOKEN_DTYPE.itemsize, _ID_CELLS
        )
        cacheable = np.flatnonzero(
            (word_rows[misses, 0] < _WORD_CELLS) & (id_rows[:, 0] < _ID_CELLS)
        )
        target_slots, first = np.unique(slots[misses[cacheable]], return_index=True)
        self._words[target_slots], self._ids[target_slots] = (
            keys[misses[cacheable[first]]],
            id_rows[cacheable[first]],
        )

        id_arrays = [
            batches.to_binary_array(cached_ids.astype(TOKEN_DTYPE), cached_offsets),
            new_ids,
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.append(hits, misses), kind="stable")
        )


def _to_padded_rows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a length-prefixed, zero-padded row per item. A length of ``width`` marks overflow."""
    lengths = np.minimum(np.diff(offsets), width)
    rows = sliding_window_view(np.pad(values, (1, width)), width)[offsets[:-1]]
    rows *= np.arange(width) <= lengths[:, None]
    rows[:, 0] = lengths
    return rows


def _from_padded_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = rows[:, 1:]
    return values[np.arange(values.shape[1]) < rows[:, :1]], batches.lengths_to_offsets(
        rows[:, 0]
    )


class WordEncoder:
    """Encodes word by word with a bounded cache, producing the same ids as whole-text encoding."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache = WordCache(max(self.tokenizer.get_vocab().values()))
        # An alphabetic word is a single pre-token that is normalized per character, so it can go
        # straight to the BPE merges. That is three times as fast as the full tokenizer pipeline.
        letters = "".join(filter(str.isalpha, map(chr, range(_ALPHABETS_END))))
        letters = "".join(
            letter for letter in letters if self._normalized(letter).isalpha()
        )
        self._plain_word = re.compile(f" ?[{letters}]+")
        self._spelling = {ord(letter): self._prepared(letter) for letter in letters}
        self._spelling[ord(" ")] = self._prepared(" a").removesuffix(
            self._prepared("a")
        )
        self._merge = self.tokenizer.model.tokenize

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode flattened UTF-8 texts and return the token ids and per-text offsets."""
        starts = find_word_starts(data, offsets)
        words = batches.to_binary_array(data, starts).dictionary_encode()
        ids_by_word = self._cache.ids_of(words.dictionary, self._encode_word)
        ids, byte_offsets = batches.flatten_bytes(ids_by_word.take(words.indices))
        return (
            ids.view(TOKEN_DTYPE),
            byte_offsets[np.searchsorted(starts, offsets)] // TOKEN_DTYPE.itemsize,
        )

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Lookup table from token id to raw bytes for a byte-level vocabulary."""
        # Printable bytes map to themselves; the rest map to code points starting at 256.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))
        vocabulary = self.tokenizer.get_vocab()
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        table = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            is_added = token_id in added_tokens
            table[token_id] = (
                token.encode()
                if is_added
                else token.translate(to_byte).encode("latin-1")
            )
        return pa.array(table, pa.large_binary())

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if self._plain_word.fullmatch(text):
            ids = [token.id for token in self._merge(text.translate(self._spelling))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _normalized(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _prepared(self, text: str) -> str:
        pre_tokens = self.tokenizer.pre_tokenizer.pre_tokenize_str(
            self._normalized(text)
        )
        return "".join(pre_token for pre_token, _ in pre_tokens)


def distribute_encoder(
    spark: SparkSession, tokenizer_path: str, *, lossless: bool = False
) -> Callable[[], WordEncoder]:
    """Broadcast a ``tokenizers`` JSON file and return a function that tasks call to get an encoder.

    Raises ValueError if tokens may span words or, with ``lossless``, do not decode to the input.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    probe_encoder = WordEncoder(definition)
    ids = probe_encoder.encode(*batches.flatten_bytes(pa.array([_PROBE_TEXT])))[
        0
    ].tolist()
    if ids != probe_encoder.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids:
        raise ValueError(
            f"{tokenizer_path} does not encode words independently of each other"
        )
    if lossless and probe_encoder.tokenizer.decode(ids) != _PROBE_TEXT:
        raise ValueError(f"{tokenizer_path} is not a lossless byte-level tokenizer")
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> WordEncoder:
        # Workers reuse broadcast values across tasks, so the word cache is reused as well.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(state["definition"])
        return state["encoder"]

    return get_encoder
