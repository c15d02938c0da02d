"""Parses an HTML page into blocks of visible text, each with its position in the DOM tree."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s
    samp small span strike strong sub sup time tt u var""".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "article blockquote div li main ol p pre section table ul".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Classes that mark an inline element as an ad. Block-level ads are left to the block classifier, which never sees
# inline elements on their own.
_INLINE_AD_CLASSES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_INVISIBLE_TAG_PATTERN = re.compile(
    rf"<(/?)({'|'.join(sorted(_INVISIBLE_TAGS))})\b", re.IGNORECASE
)


class Element:
    """A DOM element. ``classes`` holds the lowercase tokens of each name in its id, class and role attributes."""

    def __init__(
        self,
        tag: str,
        classes: list[tuple[str, ...]],
        parent: "Element | None",
        hidden: bool = False,
    ):
        self.tag, self.classes, self.parent = tag, classes, parent or self
        self.plain_chars, self.has_title = 0, tag == "h1"
        self.hidden = hidden or bool(parent and parent.hidden)
        self.linked = tag == "a" or bool(parent and parent.linked)
        self.block = parent.block if parent and tag in _INLINE_TAGS else self
        self.depth = parent.depth + 1 if parent else 0


class Block(NamedTuple):
    """The text between two block boundaries, with the number of elements closed and opened since the previous block."""

    text: str
    element: Element
    link_chars: int
    left: int
    entered: int


class _BlockParser(HTMLParser):
    def __init__(self, unclosed: set[str]):
        super().__init__()
        self._unclosed = unclosed
        self.blocks: list[Block] = []
        self._top = Element("page", [], None)
        self._open = Counter()
        self._pieces, self._link_chars = [], 0
        self._last_depth = self._lowest_depth = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            elif tag == "hr":
                self._end_block()
            return
        attributes = dict(attrs)
        names = (
            " ".join(
                attributes.get(name) or "" for name in ("id", "class", "role")
            ).split()
            if attrs
            else ()
        )
        classes = [
            tuple(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", name)))
            for name in names
        ]
        style = attributes.get("style") or ""
        hidden = (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(style))
        )
        if tag in _INLINE_TAGS:
            hidden = hidden or not _INLINE_AD_CLASSES.isdisjoint(map(str.lower, names))
        elif tag not in _INVISIBLE_TAGS:
            while tag in _PROSE_TAGS and any(
                self._open[unclosed_tag] for unclosed_tag in self._unclosed
            ):
                self._leave()
            self._end_block()
            while self._top.block.tag in (
                "p",
                "head",
            ) or self._top.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._leave()
        self._top = Element(tag, classes, self._top, hidden)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._top.block.tag in _HEADING_TAGS:
            tag = self._top.block.tag
        if self._open[tag]:
            # A misnested inline end tag does not close block elements that were opened inside it.
            while (
                not (tag in _INLINE_TAGS and self._top.tag not in _INLINE_TAGS)
                and self._leave() != tag
            ):
                pass

    def handle_data(self, data: str) -> None:
        if not self._top.hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._top.linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # The base class raises on unknown marked sections; browsers treat them as comments.
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        while self._top.depth:
            self._leave()
        self._end_block()

    def _leave(self) -> str:
        element = self._top
        if element.block is element:
            self._end_block()
        element.parent.plain_chars += element.plain_chars
        element.parent.has_title |= element.has_title and not element.hidden
        self._open[element.tag] -= 1
        self._top = element.parent
        self._lowest_depth = min(self._lowest_depth, self._top.depth)
        return element.tag

    def _end_block(self) -> None:
        if self._top.hidden or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._top.block
            link_chars = min(self._link_chars, len(text))
            element.plain_chars += len(text) - link_chars
            depth_changes = (
                self._last_depth - self._lowest_depth,
                element.depth - self._lowest_depth,
            )
            self.blocks.append(Block(text, element, link_chars, *depth_changes))
            self._last_depth = self._lowest_depth = element.depth
        self._pieces, self._link_chars = [], 0


def parse_blocks(html: str | None) -> list[Block]:
    """Return the non-empty text blocks in document order, with character references decoded and whitespace collapsed.

    Scripts, styles, comments, form controls, hidden elements and inline ads are skipped. Malformed markup is parsed
    leniently: an unclosed button or similar element ends at the next paragraph, heading or container.
    An unclosed script or style consumes the rest of the page, as in a browser.
    """
    tag_balance = Counter()
    for slash, tag in _INVISIBLE_TAG_PATTERN.findall(html or ""):
        tag_balance[tag.lower()] += -1 if slash else 1
    parser = _BlockParser(unclosed=set(+tag_balance))
    parser.feed(html or "")
    parser.close()
    return parser.blocks


def get_ancestor_ranges(blocks: list[Block]) -> dict[Element, list[int]]:
    """Map each element that contains a block to the half-open index range of its blocks, outermost element first."""
    ranges = {}
    for index, block in enumerate(blocks):
        element, new_ranges = block.element, {}
        while element not in ranges and element not in new_ranges:
            new_ranges[element], element = [index, 0], element.parent
        ranges.update(reversed(new_ranges.items()))
        ranges[block.element][1] = index + 1
    for element, (_, end) in reversed(ranges.items()):
        ranges[element.parent][1] = max(ranges[element.parent][1], end)
    return ranges
