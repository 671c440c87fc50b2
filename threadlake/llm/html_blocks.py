"""Parse the visible text of an HTML page into blocks, each with its DOM path."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr", "caption"},
    "tbody": {"td", "th", "tr", "caption", "thead", "tbody"},
    "tfoot": {"td", "th", "tr", "caption", "thead", "tbody"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_ADVERT_CLASS = re.compile(
    r"(?<!\S)(ads?|adsby\w+|advert\w*|sponsored)\b", re.IGNORECASE
)
_WORD_CHARACTER = re.compile(r"\w")
_LINK_DENSITY_THRESHOLD = 0.8


@dataclass(eq=False)
class Element:
    """A block-level element. ``path`` identifies its chain of tags and classes/IDs from the root."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    path: int


@dataclass
class Block:
    """Text between two block boundaries or line breaks, with whitespace collapsed.

    ``is_menu`` flags an ``li`` or ``div`` with high link density, or a row containing only links.
    """

    element: Element
    text: str
    link_share: float
    is_menu: bool


@dataclass
class Page:
    """A parsed page: elements (parents before children) and text blocks in document order."""

    elements: list[Element] = field(
        default_factory=lambda: [Element("body", {}, None, 0)]
    )
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse a page, tolerating malformed HTML. Inline markup does not end a block."""
    parser = _PageParser()
    # A trailing tag flushes buffered text. Calling close() would emit truncated markup as text.
    parser.feed(html.removeprefix("\ufeff") + "<br>")
    parser.end_block()
    return parser.page


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    hidden: bool
    linked: bool


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open = [_OpenTag("", self.page.elements[0], hidden=False, linked=False)]
        self._depths: dict[str, list[int]] = {}
        self._paths: dict[tuple, int] = {}
        self._begin_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].hidden:
                self.end_block()
            return
        if tag in _BLOCK_TAGS:
            while (current_tag := self._open[-1].element.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(current_tag)

        attributes = dict(attrs)
        _, element, hidden, in_link = self._open[-1]
        if tag in _BLOCK_TAGS and not hidden:
            self.end_block()
            path_key = (element.path, tag, _class_or_id(attributes))
            path_id = self._paths.setdefault(path_key, len(self._paths) + 1)
            element = Element(tag, attributes, element, path_id)
            self.page.elements.append(element)
        hidden = hidden or _is_skipped(tag, attributes)
        self._links += "href" in attributes and not hidden
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(
            _OpenTag(tag, element, hidden, in_link or "href" in attributes)
        )

    def handle_endtag(self, tag: str) -> None:
        if not self._depths.get(tag):
            return
        depth = self._depths[tag][-1]
        if self._open[depth - 1].element is not self._open[-1].element:
            self.end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        _, _, hidden, in_link = self._open[-1]
        if not hidden:
            self._pieces.append(data)
            if in_link:
                self._linked += len(" ".join(data.split()))
            elif _WORD_CHARACTER.search(data):
                self._has_own_words = True

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; some versions of ``HTMLParser`` would raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the current text block and start a new one."""
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1].element
            link_density = self._linked / len(text)
            is_menu_item = link_density > _LINK_DENSITY_THRESHOLD and element.tag in (
                "li",
                "div",
            )
            is_link_row = (
                self._links > 1
                and not self._has_own_words
                and element.tag not in HEADING_TAGS
            )
            self.page.blocks.append(
                Block(element, text, link_density, is_menu_item or is_link_row)
            )
        self._begin_block()

    def _begin_block(self) -> None:
        self._pieces: list[str] = []
        self._links, self._linked, self._has_own_words = 0, 0, False


def _class_or_id(attributes: dict[str, str | None]) -> str:
    """Return the class, falling back to the ID with leading and trailing digits stripped."""
    return attributes.get("class") or (attributes.get("id") or "").strip("0123456789")


def _is_skipped(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether an element is non-text, hidden or an inline ad."""
    return bool(
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or _HIDING_STYLE.search(attributes.get("style") or "")
        or (
            tag not in _BLOCK_TAGS
            and _ADVERT_CLASS.search(attributes.get("class") or "")
        )
    )
