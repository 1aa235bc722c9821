"""Naive reference implementations of the operators, and synthetic text generators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba re ti on an ul mo ker sen dal vi ton el por is na".split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words from a vocabulary large enough to avoid accidental n-gram repeats."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(seed: int, num_sentences: int, words_per_sentence: int = 10) -> str:
    """Generate a single line of synthetic sentences."""
    words = generate_words(seed, num_sentences * words_per_sentence)
    sentences = (
        words[i : i + words_per_sentence]
        for i in range(0, len(words), words_per_sentence)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def documents(spark, texts):
    """Build a documents DataFrame from (doc_id, text) tuples or bare texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words((text or "").translate(_LOWER))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def find_near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Group near-duplicate documents by the exact pairwise Jaccard similarity of their shingles."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return [
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in components(shingle_sets, edges).items()
    ]


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    key_pattern = "password|passwd|secret|token|api_?key"
    assignment = rf"""({key_pattern})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment, text, re.I | re.A)
        if m[2][5:]
    ]
    spans += [
        ("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m[0][19:]
    ]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if m[0][23:]]
    return sorted(spans, key=lambda span: span[1])
