"""Tokenize HTML, however malformed, into a well-nested stream of block tags and text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

FURNITURE, ARTICLE = "furniture", "article"

# Block-level elements, which break the flow of text. All others are inline and emit no token.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul
    """.split())
_BREAK_TAGS = frozenset(["br", "hr"])
# Elements that contain code, form controls or fallback content rather than page text.
_IGNORED_TAGS = frozenset("""
    audio button canvas iframe noscript object script select style svg template textarea title video
    """.split())
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in classes, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset("""
    banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    footer header masthead menu modal nav navbar navigation newsletter notice pagination popup
    related replies reply share sidebar social subscribe widget
    """.split())
# Inline elements whose content is dropped if they are hidden or marked as ads.
_INLINE_CONTAINER_TAGS = frozenset(["ins", "small", "span"])
# Classes with these prefixes (e.g. "has-sidebar") describe the layout, not the element itself.
_LAYOUT_PREFIXES = ("has-", "with-", "no-", "category-", "tag-")
# Beyond the first limit, generic containers without a purpose are flattened: they split the text
# but emit no tokens. Beyond the second, so is an element whose tag and purpose match an ancestor
# that is also beyond that limit. This bounds the nesting depth of any page.
_MAX_CONTAINER_DEPTH = 60
_MAX_REPEAT_DEPTH = 100
_GENERIC_CONTAINER_TAGS = frozenset(["center", "div", "section"])

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (/?)([A-Za-z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class OpenToken(NamedTuple):
    """The start of a block element; ``label`` is its tag plus its first class or its id."""

    label: str
    purpose: str


class TextToken(NamedTuple):
    """A block of decoded, whitespace-normalized text and its number of characters inside links."""

    text: str
    link_chars: int


CLOSE_TOKEN = None


def tokenize(html: str) -> Iterator[OpenToken | TextToken | None]:
    """Yield the tokens of an HTML page.

    Every ``OpenToken`` has a matching ``CLOSE_TOKEN``, and unmatched end tags are ignored.
    """
    stack = _OpenElementStack()
    text_buffer: list[str] = []
    link_chars, in_link = 0, False
    for text, is_end_tag, tag, attributes in _iter_tags(html):
        if text:
            text_buffer.append(unescape(text))
            link_chars += in_link * len(text_buffer[-1].strip())
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        if tag is not None and tag not in _BLOCK_TAGS and tag not in _BREAK_TAGS:
            continue
        if text_buffer:
            if block := " ".join("".join(text_buffer).split()):
                yield TextToken(block, min(link_chars, len(block)))
            text_buffer, link_chars = [], 0
        if is_end_tag and stack.counts[tag]:
            in_link, closed_tag = False, None
            while closed_tag != tag:
                closed_tag = stack.tags[-1]
                yield from stack.end()
        elif not is_end_tag and tag in _BLOCK_TAGS:
            while stack.tags and stack.tags[-1] in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                yield from stack.end()
            open_token = (
                _build_open_token(tag, attributes)
                if attributes
                else _PLAIN_OPEN_TOKENS[tag]
            )
            yield from stack.start(tag, open_token)
    while stack.tags:
        yield from stack.end()


class _OpenElementStack:
    """Stack of open elements. Flattened elements emit no tokens but still consume their end tags."""

    def __init__(self) -> None:
        self.tags: list[str] = []
        self.counts: Counter[str] = Counter()
        self._has_tokens: list[bool] = []
        self._kinds: list[tuple[str, str]] = []

    def start(self, tag: str, open_token: OpenToken) -> list[OpenToken]:
        """Push an element and return its open token, unless the element is flattened."""
        kind = tag, open_token.purpose
        should_flatten = len(self._kinds) >= _MAX_CONTAINER_DEPTH and (
            (tag in _GENERIC_CONTAINER_TAGS and not open_token.purpose)
            or kind in self._kinds[_MAX_REPEAT_DEPTH:]
        )
        self.tags.append(tag)
        self.counts[tag] += 1
        self._has_tokens.append(not should_flatten)
        if should_flatten:
            return []
        self._kinds.append(kind)
        return [open_token]

    def end(self) -> list[None]:
        """Pop the innermost element and return its close token, unless it was flattened."""
        self.counts[self.tags.pop()] -= 1
        if not self._has_tokens.pop():
            return []
        self._kinds.pop()
        return [CLOSE_TOKEN]


def _iter_tags(html: str) -> Iterator[tuple[str, bool, str | None, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each piece of markup.

    ``tag`` is empty for comments and ``None`` at the end of the page.
    """
    position, unclosed_tags = 0, set()
    while markup := _MARKUP_PATTERN.search(html, position):
        slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        yield html[position : markup.start()], bool(slash), tag, attributes
        position = markup.end()
        if slash or attributes.endswith("/") or tag in unclosed_tags:
            continue
        if _is_ignored_element(tag, attributes):
            if end_tag := _find_end_tag(tag, html, position):
                position = end_tag.start()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    yield html[position:], False, None, ""


def _is_ignored_element(tag: str, attributes: str) -> bool:
    if tag in _INLINE_CONTAINER_TAGS and attributes:
        return _build_open_token(tag, attributes, _ADVERT_WORDS).purpose == FURNITURE
    return tag in _IGNORED_TAGS


def _find_end_tag(tag: str, html: str, position: int) -> re.Match | None:
    """Find the end tag of the element whose content starts at ``position``.

    Nesting is tracked only for inline containers.
    """
    depth = 1
    for tag_match in re.compile(rf"(?i)<(/?){tag}\b").finditer(html, position):
        depth += -1 if tag_match[1] else tag in _INLINE_CONTAINER_TAGS
        if depth == 0:
            return tag_match
    return None


def _build_open_token(
    tag: str, attributes: str, boilerplate_words: frozenset[str] = _BOILERPLATE_WORDS
) -> OpenToken:
    attr_values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role")
    ).split()
    words = re.findall(
        "[a-z]+", " ".join(n for n in names if not n.startswith(_LAYOUT_PREFIXES))
    )
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    if is_hidden or tag in _BOILERPLATE_TAGS or not boilerplate_words.isdisjoint(words):
        purpose = FURNITURE
    else:
        purpose = (
            ARTICLE
            if tag == "article" or attr_values.get("itemprop") == "articlebody"
            else ""
        )
    return OpenToken(
        f"{tag}.{re.sub('[0-9]+', '', names[0])}" if names else tag, purpose
    )


_PLAIN_OPEN_TOKENS = {tag: _build_open_token(tag, "") for tag in _BLOCK_TAGS}
