"""Order MinHash (Marçais et al., 2019): fingerprints whose similarity tracks edit distance.

Standard MinHash ignores the order of k-mers. Here each k-mer is tagged with its occurrence number,
so repeats count, and each fingerprint slot hashes several minimal k-mers in text order, so moving
a passage changes the slots that span it.

The hash function for slot ``j`` is a shared 32-bit hash rotated by ``j / slots`` of its range. One
sort therefore serves all slots: a slot's minimal k-mers are those that follow its offset on the
hash ring. All steps are array expressions within a single row, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gaugeflow.llm.expressions import (
    WORD_PATTERN,
    let,
    sanitize_text,
    hash_ngrams,
    with_struct_fields,
)

_SYMBOL_PATTERNS = {"word": WORD_PATTERN, "character": "(?s)."}

# Pack a 32-bit hash and a text position into one long, which sorts much faster than a struct.
_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1


def with_fingerprint(
    docs: DataFrame,
    *,
    text: str = "text",
    output: str = "fingerprint",
    unit: str = "word",
    kmer_length: int = 2,
    tuple_length: int = 2,
    slots: int = 64,
) -> DataFrame:
    """Add ``output``, an array of ``slots`` integers that is identical for identical texts.

    A k-mer is a sequence of ``kmer_length`` units ("word" or "character"); a shorter text forms a
    single k-mer. Null text is treated as empty, and all texts with no units share one fingerprint.
    Rows are processed independently, so ids may be null or duplicated. Each text costs O(n log n).
    """
    if unit not in _SYMBOL_PATTERNS or min(kmer_length, tuple_length, slots) < 1:
        raise ValueError(
            "unit must be 'word' or 'character', and all lengths at least 1"
        )

    def hash_kmers(tokens: Column) -> Column:
        is_short = size(tokens) < kmer_length
        single_kmer = array(xxhash64(tokens))
        return when(is_short, single_kmer).otherwise(hash_ngrams(tokens, kmer_length))

    def compute_signature(kmers: Column) -> Column:
        return let(
            _build_hash_ring(kmers),
            lambda ring: _compute_slot_hashes(kmers, ring, tuple_length, slots),
        )

    tokens = regexp_extract_all(sanitize_text(text), lit(_SYMBOL_PATTERNS[unit]), 0)
    return with_struct_fields(
        docs, struct(let(let(tokens, hash_kmers), compute_signature).alias(output))
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of slots, from 0 to 1, in which two fingerprints match."""
    matches = array_remove(zip_with(left, right, lambda x, y: x == y), False)
    return size(matches) / size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string with eight hexadecimal digits per slot."""
    hex_slots = transform(
        fingerprint, lambda slot: F.hex(slot.cast("long").bitwiseAND(2**32 - 1))
    )
    return array_join(transform(hex_slots, lambda slot: lpad(slot, 8, "0")), "")


def _pack_hash_and_position(hash32: Column, position: Column) -> Column:
    return shiftleft(hash32.cast("long"), _POSITION_BITS).bitwiseOR(
        position.cast("long")
    )


def _unpack_hash(packed: Column) -> Column:
    return shiftright(packed, _POSITION_BITS)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK)


def _indices_where(items: Column, predicate) -> Column:
    return F.filter(sequence(lit(0), size(items) - 1), predicate)


def _build_hash_ring(kmers: Column) -> Column:
    """Hash each (k-mer, occurrence number), pack it with its position and sort ascending."""

    def hash_with_occurrences(sorted_kmers: Column) -> Column:
        def is_run_end(index: Column) -> Column:
            return ~_unpack_hash(sorted_kmers[index]).eqNullSafe(
                _unpack_hash(get(sorted_kmers, index + 1))
            )

        def number_occurrences(run_ends: Column) -> Column:
            def enumerate_run(run_end: Column, run_index: Column) -> Column:
                run_length = run_end - coalesce(get(run_ends, run_index - 1), lit(-1))
                return when(run_length == 1, array(lit(1))).otherwise(
                    sequence(lit(1), run_length)
                )

            return flatten(transform(run_ends, enumerate_run))

        return zip_with(
            sorted_kmers,
            let(_indices_where(sorted_kmers, is_run_end), number_occurrences),
            lambda kmer, occurrence: _pack_hash_and_position(
                F.hash(_unpack_hash(kmer), occurrence), _unpack_position(kmer)
            ),
        )

    packed_kmers = sort_array(
        transform(
            kmers,
            lambda kmer, position: _pack_hash_and_position(F.hash(kmer), position),
        )
    )
    return sort_array(let(packed_kmers, hash_with_occurrences))


def _compute_slot_hashes(
    kmers: Column, ring: Column, tuple_length: int, slots: int
) -> Column:
    # Sort the slot offsets into the ring, marking them with a sentinel position no text reaches.
    offsets = [
        (slot * 2**32 // slots - 2**31) << _POSITION_BITS | _POSITION_MASK
        for slot in range(slots)
    ]
    ring_with_offsets = sort_array(concat(ring, lit(offsets)))

    def find_offset_indices(entries: Column) -> Column:
        return _indices_where(
            entries, lambda index: _unpack_position(entries[index]) == _POSITION_MASK
        )

    def hash_slot(index: Column, slot: Column) -> Column:
        min_entries = [
            ring[(index - slot + step) % size(ring)] for step in range(tuple_length)
        ]
        positions = sort_array(
            array(*(_unpack_position(entry).cast("int") for entry in min_entries))
        )
        return F.hash(slot, transform(positions, lambda position: kmers[position]))

    return transform(let(ring_with_offsets, find_offset_indices), hash_slot)
