"""Parse an HTML page into leaf blocks: runs of text uninterrupted by block-level tags."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# HTML element categories: inline, void (no content) and hidden (content is not rendered).
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "iframe noscript script select style svg template textarea title".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe an element's topic or features rather than its role.
_IGNORED_NAME_PATTERN = re.compile(r"(?<!\S)(?:tag|category|has|with|no)-\S+")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Used to truncate numeric character references. Eight digits already exceed the Unicode range,
# and int() rejects strings with thousands of digits.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
_MAX_DEPTH = 256
FRAME_PREFIX = "frame:"


@dataclass(slots=True, eq=False)
class Element:
    """A node in the parsed HTML tree.

    ``path`` holds the tags of the element and its ancestors, plus their dot-prefixed name tokens.
    A *frame* is an element that contains a headline and most of the page's text. Its markers get
    ``FRAME_PREFIX`` so that a frame named ``sidebar-layout`` is not mistaken for a sidebar.
    """

    tag: str
    names: str = ""
    parent: Element | None = None
    depth: int = 0
    is_link: bool = False
    unlinked_chars: int = 0
    has_headline: bool = False
    below_headline: int = 0
    below_bulk: int = 0
    path: frozenset[str] = frozenset()


@dataclass(slots=True)
class Block:
    """A leaf text block.

    ``shared_depth`` is the depth of its lowest common ancestor with the previous block.
    """

    text: str
    element: Element
    link_share: float
    shared_depth: int


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = self._holder = Element("page")
        self._elements = [self._open]
        self._pieces: list[str] = []
        self._linked_chars = self._shared_depth = self._unshown_depth = 0
        self._unshown_tag = ""

    def handle_starttag(self, tag, attrs):
        if self._unshown_depth:
            self._unshown_depth += tag == self._unshown_tag
        elif tag in _HIDDEN_TAGS:
            self._unshown_tag, self._unshown_depth = tag, 1
        elif tag == "br":
            self.handle_data(" ")
        else:
            if tag not in _INLINE_TAGS:
                self._end_block()
                self._end_implied(_IMPLIED_END_TAGS.get(tag, ()))
            if tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
                self._enter(tag, _extract_names(attrs) if attrs else "")

    def handle_endtag(self, tag):
        if self._unshown_depth:
            self._unshown_depth -= tag == self._unshown_tag
            return
        if tag not in _INLINE_TAGS and tag != "br":
            self._end_block()
        element = self._open
        while element.parent and element.tag != tag:
            element = element.parent
        if element.parent:
            self._leave(element)

    def handle_data(self, data):
        if self._unshown_depth or not self._pieces and data.isspace():
            return
        if (
            not self._pieces
            or self._open.depth < self._holder.depth
            and not data.isspace()
        ):
            self._holder = self._open
        self._pieces.append(data)
        self._linked_chars += len(data) * self._open.is_link

    def parse_marked_section(self, i, report=1):
        """Treat marked sections as bogus comments, since the base class raises on unknown ones."""
        return self.parse_bogus_comment(i)

    def close(self):
        # Discard a trailing unterminated tag or comment so it is not emitted as text.
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()
        root, *elements = self._elements
        for element in reversed(elements):
            element.parent.unlinked_chars += element.unlinked_chars
            element.parent.has_headline |= element.has_headline
        for element in elements:
            parent = element.parent
            has_most_text = 2 * element.unlinked_chars > root.unlinked_chars
            is_block_level = element.tag not in _INLINE_TAGS
            element.below_headline = (
                0 if element.has_headline else parent.below_headline + is_block_level
            )
            element.below_bulk = (
                0 if has_most_text else parent.below_bulk + is_block_level
            )
            is_frame = has_most_text and element.has_headline
            element.path = _extend_path(
                parent.path, element.tag, element.names, is_frame
            )

    def _enter(self, tag: str, names: str) -> None:
        parent = self._open if self._open.depth < _MAX_DEPTH else self._open.parent
        self._open = Element(
            tag, names, parent, parent.depth + 1, parent.is_link or tag == "a"
        )
        self._open.has_headline = tag == "h1"
        self._elements.append(self._open)

    def _leave(self, element: Element) -> None:
        self._open = element.parent
        if not self._pieces:
            self._shared_depth = min(self._shared_depth, self._open.depth)

    def _end_implied(self, tags_to_close: set[str]) -> None:
        element = self._open
        while (
            element.tag in _INLINE_TAGS
            or element.tag == "p"
            or element.tag in tags_to_close
        ):
            if element.tag not in _INLINE_TAGS:
                self._leave(element)
            element = element.parent

    def _end_block(self) -> None:
        if not self._pieces:
            return
        raw_text = "".join(self._pieces)
        if text := " ".join(raw_text.split()):
            link_share = self._linked_chars / len(raw_text)
            self._holder.unlinked_chars += round(len(text) * (1 - link_share))
            self.blocks.append(
                Block(text, self._holder, link_share, self._shared_depth)
            )
            self._shared_depth = self._open.depth
        self._pieces, self._linked_chars = [], 0


def find_block_container(element: Element) -> Element:
    """Return the element if it is block-level, otherwise its nearest block-level ancestor."""
    while element.tag in _INLINE_TAGS:
        element = element.parent
    return element


def _extract_names(attributes: list[tuple[str, str | None]]) -> str:
    names = []
    for key, value in attributes:
        if value and key in _NAMING_ATTRIBUTES:
            names.append(value)
        elif (
            key == "hidden"
            or key == "style"
            and _DISPLAY_NONE_PATTERN.search(value or "")
        ):
            names.append("hidden")
    return " ".join(names)


@lru_cache(maxsize=4096)
def _extend_path(
    path: frozenset[str], tag: str, names: str, is_frame: bool
) -> frozenset[str]:
    words = _NAME_WORD_PATTERN.findall(_IGNORED_NAME_PATTERN.sub("", names))
    markers = [tag, *(f".{word.lower()}" for word in words)]
    return path.union(FRAME_PREFIX * is_frame + marker for marker in markers)
