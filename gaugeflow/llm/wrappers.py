"""Wrapper induction: union-free regular expressions over the token streams of a site's pages.

Based on RoadRunner (Crescenzi et al., 2001). A wrapper is a sequence of tags, text slots, optional
parts and repeated groups, without alternation. It is built from one page and generalized by
aligning it with the next page or with another wrapper:

- where texts differ, the slot records that it varies;
- where one side has more copies of a run of tags, the run becomes a repeated group;
- anything else present on only one side becomes optional.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import xxhash

from gaugeflow.llm.html_tokens import FURNITURE, OpenToken, TextToken

SLOT, MIX = "#text", "#mix"
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Prose elements can appear in any order, so they form a "mix": a repeated group of optional members.
PROSE_TAGS = frozenset(
    [SLOT, *HEADING_TAGS, *"blockquote dl figure ol p pre ul".split()]
)

CONTAINER_TAGS = ("div", "td")
_MAX_PERIOD = 4
# A wrapper over these limits is marked partial, and its site falls back to ``part_counts``.
_MAX_WIDTH = 48
_MAX_PARTS = 1000
_SKETCH_SIZE = 32
ARTICLES_PER_FIXED_TEXT = 3
_ARTICLES_PER_CONSTANT = 8
_MAX_LINK_SHARE = 0.7
# Headings of comment and related-article sections in English, German, French and Spanish.
_APPENDIX_HEADING = re.compile(
    r"(?i)[\W\d]*(?:(?:reader )?comments?|replies|leave a (?:comment|reply)|kommentare?"
    r"|commentaires?|comentarios?|related(?: articles| posts| stories)?)[\W\d]*"
)


@dataclass
class SlotStats:
    """Statistics about the texts observed in a slot."""

    chars: int
    link_chars: int
    texts: list[int]
    """K-minimum-values (KMV) sketch of the slot's distinct texts."""
    sources: list[int]
    """KMV sketch of the distinct articles whose pages filled the slot."""
    constants: list[int]
    """Hashes of the texts that start or end a run of the slot's blocks on every page."""
    variants: int = 0
    """Approximate number of distinct texts."""
    is_fixed: bool = False
    """Whether the slot's texts tend to recur across articles. An individual text may not."""

    @property
    def is_menu(self) -> bool:
        """Whether most of the slot's text is inside links."""
        return self.link_chars > _MAX_LINK_SHARE * self.chars

    def is_constant(self, text: str) -> bool:
        """Return whether ``text`` is on every page among varying blocks. Requires wrapper stats."""
        return self.variants > len(self.constants) > 0 and _hash(text) in self.constants

    def absorb(self, other: SlotStats, same_page: bool) -> None:
        """Merge another slot's statistics into this one."""
        combine = set.union if same_page else set.intersection
        self.constants = sorted(combine(set(self.constants), other.constants))[
            :_SKETCH_SIZE
        ]
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.texts = sorted({*self.texts, *other.texts})[:_SKETCH_SIZE]
        self.sources = sorted({*self.sources, *other.sources})[:_SKETCH_SIZE]

    def settle(self, num_blocks: int) -> None:
        """Finalize the statistics once all blocks are merged, and clear the sketches."""
        self.conclude(
            num_blocks,
            int(_estimate_distinct_count(self.texts)),
            _estimate_distinct_count(self.sources),
        )
        self.texts, self.sources = [], []

    def conclude(self, num_blocks: int, num_variants: int, num_sources: float) -> None:
        """Classify the slot from its counts of blocks, distinct texts and distinct sources."""
        self.variants = num_variants
        self.is_fixed = num_variants * ARTICLES_PER_FIXED_TEXT <= num_sources
        # Near-duplicate articles also share first and last blocks, but most of their blocks recur.
        if num_sources < _ARTICLES_PER_CONSTANT or 2 * num_variants < num_blocks:
            self.constants = []


@dataclass
class Part:
    """A node in a wrapper tree: an element, a group or a text slot."""

    label: str
    purpose: str = ""
    children: list[Part] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    instances: int = 1
    filling: SlotStats | None = None
    blocks: list[tuple[int, str]] = field(default_factory=list)
    """In a single-page wrapper, the (position, text) pairs of a slot."""
    is_partial: bool = False
    """At the root, whether parts were pruned, in which case any part may be undercounted."""

    @property
    def tag(self) -> str:
        """The element's tag name without its class."""
        return self.label.partition(".")[0]

    @property
    def key(self) -> tuple[str, str]:
        """The alignment key. Only parts with equal keys can be aligned."""
        return self.label, self.purpose

    @property
    def is_group(self) -> bool:
        """Whether this is a sequence of parts that repeats as a unit."""
        return self.label.startswith("(")

    def walk(self) -> Iterator[Part]:
        """Yield this part and all its descendants, depth first."""
        stack = [self]
        while stack:
            part = stack.pop()
            yield part
            stack += part.children

    def __str__(self) -> str:
        """Format as a regular expression, such as ``<ul>(<li>(#text)+</li>)+</ul>``."""
        body = "".join(map(str, self.children))
        if self.filling:
            body = "#fixed" if self.filling.is_fixed else SLOT
        elif self.label != MIX and not self.is_group:
            body = f"<{self.label}>{body}</{self.tag}>"
        quantifier = (
            ("*" if self.repeated else "?") if self.optional else "+" * self.repeated
        )
        return f"({body}){quantifier}" if quantifier else body


class _Leaf(NamedTuple):
    """A text token, with its enclosing element if that element has no other content."""

    opening: OpenToken | None
    place: int
    token: TextToken


def build_wrapper(
    tokens: Iterable[OpenToken | TextToken | None], page_hash: int
) -> Part:
    """Build the wrapper for a single page, collapsing repeated parts."""
    stack: list[tuple[OpenToken, list]] = [(OpenToken("page", ""), [])]
    for position, token in enumerate(tokens):
        if isinstance(token, OpenToken):
            stack.append((token, []))
        elif isinstance(token, TextToken):
            stack[-1][1].append(_Leaf(None, position, token))
        else:
            open_token, content = stack.pop()
            if (
                len(content) == 1
                and isinstance(content[0], _Leaf)
                and not content[0].opening
            ):
                stack[-1][1].append(
                    _Leaf(open_token, content[0].place, content[0].token)
                )
            elif content or open_token.purpose:
                stack[-1][1].append(
                    Part(*open_token, _build_children(content, page_hash))
                )
    return Part("page", children=_build_children(stack[0][1], page_hash))


def generalize(wrapper: Part, sample: Part, *, same_page: bool = False) -> None:
    """Generalize ``wrapper`` in place to cover ``sample``, which must not be reused afterwards."""
    wrapper.is_partial |= sample.is_partial
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper.instances += sample.instances
    wrapper.pages += 0 if same_page else sample.pages
    if wrapper.filling:
        wrapper.filling.absorb(sample.filling, same_page)
        wrapper.blocks += sample.blocks
        return
    pairs = _align_children(wrapper, sample)
    for wrapper_child, sample_child in pairs:
        if wrapper_child and sample_child:
            generalize(wrapper_child, sample_child, same_page=same_page)
        else:
            (wrapper_child or sample_child).optional = True
    wrapper.children = [
        wrapper_child or sample_child for wrapper_child, sample_child in pairs
    ]


def match(page: Part, wrapper: Part) -> None:
    """Copy the wrapper's statistics to a page's parts; unmatched parts keep their own counts."""
    page.optional, page.repeated = wrapper.optional, wrapper.repeated or page.repeated
    page.pages, page.instances, page.filling = (
        wrapper.pages,
        wrapper.instances,
        wrapper.filling,
    )
    pairs = _align_children(page, wrapper)
    page.children = [page_child for page_child, _ in pairs if page_child]
    for page_child, wrapper_child in pairs:
        if page_child and wrapper_child:
            match(page_child, wrapper_child)


def prune(wrapper: Part) -> int:
    """Prune an oversized wrapper to its most frequent parts and return its size."""
    parts = list(wrapper.walk())
    if len(parts) <= _MAX_PARTS and all(
        len(part.children) <= _MAX_WIDTH for part in parts
    ):
        return len(parts)
    wrapper.is_partial = True
    top_part_ids = set(
        map(id, sorted(parts, key=lambda part: -part.pages)[:_MAX_PARTS])
    )
    for part in wrapper.walk():
        top_child_ids = set(
            map(id, sorted(part.children, key=lambda child: -child.pages)[:_MAX_WIDTH])
        )
        part.children = [
            child
            for child in part.children
            if id(child) in top_part_ids & top_child_ids
        ]
    return len(top_part_ids)


def to_json(wrapper: Part) -> str:
    """Serialize a wrapper to JSON, omitting page text."""

    def serialize(part: Part) -> list:
        counts = part.optional, part.repeated, part.pages, part.instances
        stats = part.filling and list(vars(part.filling).values())
        return [
            part.label,
            part.purpose,
            list(map(serialize, part.children)),
            *counts,
            stats,
        ]

    return json.dumps(serialize(wrapper), separators=(",", ":"))


def from_json(text: str) -> Part:
    """Deserialize a wrapper written by ``to_json``."""

    def deserialize(values: list) -> Part:
        label, purpose, children, *counts, stats = values
        return Part(
            label,
            purpose,
            list(map(deserialize, children)),
            *counts,
            stats and SlotStats(*stats),
        )

    return deserialize(json.loads(text))


def _hash(text: str) -> int:
    return xxhash.xxh32_intdigest(text.encode())


def _estimate_distinct_count(smallest_hashes: list[int]) -> float:
    if len(smallest_hashes) < _SKETCH_SIZE:
        return len(smallest_hashes)
    return (_SKETCH_SIZE - 1) * 2**32 / smallest_hashes[-1]


def _get_signature(part: Part) -> tuple:
    """Return the keys of a part and its children, to distinguish siblings with the same tag."""
    child_groups = (c.children if c.label == MIX else [c] for c in part.children)
    return part.key, *(
        (c.key, c.filling and c.filling.is_menu)
        for group in child_groups
        for c in group
    )


def _merge_leaves_into_slot(leaves: list[_Leaf], page_hash: int) -> Part:
    """Merge a run of similar leaves into one slot in their element. Most of a page is such runs."""
    count, open_token = len(leaves), leaves[0].opening
    texts, link_chars = zip(*(leaf.token for leaf in leaves))
    hashes = list(map(_hash, texts))
    sketch = sorted(set(hashes))[:_SKETCH_SIZE]
    boundary_hashes = sorted({hashes[0], hashes[-1]})
    stats = SlotStats(
        sum(map(len, texts)), sum(link_chars), sketch, [page_hash], boundary_hashes
    )
    blocks = [(leaf.place, leaf.token.text) for leaf in leaves]
    slot = Part(SLOT, instances=count, filling=stats, blocks=blocks)
    if not open_token:
        return slot
    mix = Part(MIX, children=[slot], repeated=True, instances=count)
    return Part(*open_token, [mix], repeated=count > 1, instances=count)


def _build_children(content: list[Part | _Leaf], page_hash: int) -> list[Part]:
    """Build an element's children, marking a trailing section such as "Comments" as boilerplate."""
    min_heading_level = len(HEADING_TAGS)
    for index in reversed(range(len(content))):
        item = content[index]
        tag = item.opening.label[:2] if isinstance(item, _Leaf) and item.opening else ""
        if tag in HEADING_TAGS[:min_heading_level]:
            min_heading_level = HEADING_TAGS.index(tag)
            if min_heading_level and _APPENDIX_HEADING.fullmatch(item.token.text):
                appendix = Part("aside", FURNITURE, _folded(content[index:], page_hash))
                return [*_folded(content[:index], page_hash), appendix]
    return _folded(content, page_hash)


def _folded(content: list[Part | _Leaf], page_hash: int) -> list[Part]:
    def get_group_key(item: Part | _Leaf):
        # Adjacent containers without a class may serve different purposes, so don't merge them here.
        is_text = isinstance(item, _Leaf) and (
            not item.opening or item.opening.label not in CONTAINER_TAGS
        )
        return item.opening if is_text else id(item)

    runs = (list(run) for _, run in groupby(content, get_group_key))
    siblings = [
        run[0] if isinstance(run[0], Part) else _merge_leaves_into_slot(run, page_hash)
        for run in runs
    ]
    parts: list[Part] = []
    for is_prose, run in groupby(siblings, lambda part: part.tag in PROSE_TAGS):
        parts += [_build_mix(run)] if is_prose else run
    if len(parts) > 1:
        parts = _fold_tandem_repeats(parts)
    return parts if len(parts) <= _MAX_WIDTH else [_build_mix(parts)]


def _build_mix(parts: Iterable[Part]) -> Part:
    members: dict[tuple[str, str], Part] = {}
    for part in parts:
        if (existing := members.setdefault(part.key, part)) is not part:
            generalize(existing, part, same_page=True)
    for member in members.values():
        member.optional, member.repeated = len(members) > 1, False
    return Part(MIX, children=list(members.values()), repeated=True)


def _build_group(parts: list[Part]) -> Part:
    label = f"({' '.join(part.label for part in parts)})"
    return Part(
        label, children=parts, pages=parts[0].pages, instances=parts[0].instances
    )


def _fold_tandem_repeats(parts: list[Part]) -> list[Part]:
    """Collapse consecutive runs of siblings with the same signatures into a repeated group."""
    signatures = list(map(_get_signature, parts))
    folded, start = [], 0
    while start < len(parts):
        unit, end = parts[start], start + 1
        for period in range(1, _MAX_PERIOD + 1):
            pattern = signatures[start : start + period]
            if signatures[start + period : start + 2 * period] == pattern:
                group = _build_group(parts[start : start + period])
                end = start + period
                while signatures[end : end + period] == pattern:
                    generalize(
                        group, _build_group(parts[end : end + period]), same_page=True
                    )
                    end += period
                unit = group if period > 1 else group.children[0]
                unit.repeated = True
                break
        folded.append(unit)
        start = end
    return folded


def _group_matching_runs(parts: list[Part], other_parts: list[Part]) -> list[Part]:
    """Group the runs that occur once in ``parts`` but are repeated groups in ``other_parts``."""
    labels = {other.label for other in other_parts if other.is_group}
    if not labels:
        return parts
    regrouped, start = [], 0
    while start < len(parts):
        runs = (
            _build_group(parts[start : start + period])
            for period in range(2, _MAX_PERIOD + 1)
        )
        group = next((run for run in runs if run.label in labels), None)
        regrouped.append(group or parts[start])
        start += len(group.children) if group else 1
    return regrouped


def _align_children(
    left_parent: Part, right_parent: Part
) -> list[tuple[Part | None, Part | None]]:
    """Align the children of two parts into pairs, using None where a child has no counterpart."""
    if left_parent.label == MIX:
        unmatched = {child.key: child for child in right_parent.children}
        pairs = [
            (child, unmatched.pop(child.key, None)) for child in left_parent.children
        ]
        return pairs + [(None, child) for child in unmatched.values()]
    if [child.key for child in left_parent.children] == [
        child.key for child in right_parent.children
    ]:
        return list(zip(left_parent.children, right_parent.children))
    left = _group_matching_runs(left_parent.children, right_parent.children)
    right = _group_matching_runs(right_parent.children, left_parent.children)

    # Longest common subsequence of keys, weighted by the Jaccard similarity of the signatures.
    left_signatures, right_signatures = (
        [set(_get_signature(p)) for p in side] for side in (left, right)
    )
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if left[i].key == right[j].key:
                left_signature = left_signatures[i]
                right_signature = right_signatures[j]
                weight = len(left_signature & right_signature) / len(
                    left_signature | right_signature
                )
                scores[i][j] = max(scores[i][j], scores[i + 1][j + 1] + weight)
    pairs, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        only_left = i < len(left) and scores[i][j] == scores[i + 1][j]
        only_right = not only_left and scores[i][j] == scores[i][j + 1]
        pairs.append((None if only_right else left[i], None if only_left else right[j]))
        i, j = i + (not only_right), j + (not only_left)
    return pairs
