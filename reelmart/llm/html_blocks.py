"""Parse HTML into a tree of block-level elements and their text blocks.

The parser accepts any input and infers omitted end tags much as a browser does. It runs in time
linear in the page size, even for deeply nested or malformed markup.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Standard HTML elements, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_PROSE_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Start tag -> (tags it implicitly closes, scope tags that prevent this if opened more recently).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?: !--(?: -?> | .*?(?:--!?>|\Z) )
           | (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# CSS classes of inline ads, which are embedded in the text and have no block of their own.
_INLINE_ADVERT = re.compile(
    r"(?<!\S)(?:ads?|adverts?|advertisement|sponsored)(?![a-z0-9])"
)
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


class Element(NamedTuple):
    """A block-level element. ``parent`` is the enclosing element's index, which is always lower."""

    tag: str
    parent: int
    classes: str = ""
    id: str = ""
    role: str = ""


class Block(NamedTuple):
    """A contiguous run of text. ``unlinked`` holds the same text without its anchor text."""

    element: int
    text: str
    unlinked: str


@dataclass
class Page:
    """A parsed page, with elements and blocks in document order. Element 0 is the body."""

    title: str = ""
    elements: list[Element] = field(default_factory=lambda: [Element("body", 0)])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Extract the visible text of ``html``, decoding entities and collapsing whitespace."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(html, position):
        start, end = markup.span()
        if start > position:
            parser.add_text(html[position:start])
        position = end
        is_end_tag, name, attributes = markup.groups()
        if not name or (tag := name.lower()) in _DOCUMENT_TAGS:
            continue
        if is_end_tag:
            parser.close(tag)
        elif attributes.endswith("/") and (
            tag in _RAW_TEXT_ENDS or tag in _NON_PROSE_TAGS
        ):
            continue
        elif tag in _RAW_TEXT_ENDS:
            position = _RAW_TEXT_ENDS[tag].search(html, end).start()
            if tag == "title" and not parser.page.title:
                parser.page.title = _collapse_whitespace(
                    [_decode_entities(html[end:position])]
                )
        else:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.page


class _OpenElement(NamedTuple):
    tag: str
    element: int
    is_hidden: bool = False
    is_link: bool = False


class _BlockParser:
    """Tracks the stack of open elements and buffers text between block boundaries."""

    def __init__(self) -> None:
        self.page = Page()
        self._stack = [_OpenElement("body", 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._unlinked: list[str] = []

    def add_text(self, raw: str) -> None:
        if raw and not self._stack[-1].is_hidden:
            self._parts.append(_decode_entities(raw))
            if not self._stack[-1].is_link:
                self._unlinked.append(self._parts[-1])

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := _collapse_whitespace(self._parts):
            has_links = len(self._unlinked) < len(self._parts)
            unlinked = _collapse_whitespace(self._unlinked) if has_links else text
            self.page.blocks.append(Block(self._stack[-1].element, text, unlinked))
        self._parts, self._unlinked = [], []

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if self._parts and (is_block or tag in ("br", "hr")):
            self.end_block()
        if tag in _VOID_TAGS:
            return
        if is_block:
            self._imply_ends(tag)
        elif tag == "a" and self._depths[tag]:
            self.close(tag)
        (_, element, is_hidden, is_link), element_attrs = self._stack[-1], ()
        if attributes:
            parsed_attrs = {
                name: a + b + c
                for name, a, b, c in _ATTRIBUTE.findall(attributes.lower())
            }
            element_attrs = (
                parsed_attrs.get("class", ""),
                parsed_attrs.get("id", ""),
                parsed_attrs.get("role", ""),
            )
            is_hidden |= "hidden" in parsed_attrs or bool(
                _HIDDEN_STYLE.search(parsed_attrs.get("style", ""))
            )
            is_hidden |= tag in ("span", "ins") and bool(
                _INLINE_ADVERT.search(element_attrs[0])
            )
            is_link |= tag == "a" and "href" in parsed_attrs
        if is_block:
            self.page.elements.append(Element(tag, element, *element_attrs))
            element = len(self.page.elements) - 1
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, element, is_hidden or tag in _NON_PROSE_TAGS, is_link)
        )

    def close(self, tag: str) -> None:
        if self._parts and tag in _BLOCK_TAGS:
            self.end_block()
        if self._stack[-1].tag == tag:
            self._depths[self._stack.pop().tag].pop()
        elif depth := self._innermost(
            *(HEADING_TAGS if tag in HEADING_TAGS else [tag])
        ):
            open_element = self._stack[depth]
            # A misnested formatting end tag, as in <b><p></b>, does not close the block.
            is_formatting = not (
                tag in _BLOCK_TAGS or open_element.is_hidden or open_element.is_link
            )
            if not is_formatting or open_element.element == self._stack[-1].element:
                self._close_from(depth)

    def _imply_ends(self, tag: str) -> None:
        parent_tag = self.page.elements[self._stack[-1].element].tag
        closes_heading = parent_tag in HEADING_TAGS and (
            tag == "p" or tag in HEADING_TAGS
        )
        if closes_heading or parent_tag == "p":
            self.close(parent_tag)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(*tags_to_close)) > self._innermost(
                *scope_tags
            ):
                self._close_from(depth)

    def _innermost(self, *tags: str) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_from(self, depth: int) -> None:
        if self._stack[depth - 1].element != self._stack[-1].element:
            self.end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()


def _decode_entities(raw: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", raw)) if "&" in raw else raw


def _collapse_whitespace(parts: list[str]) -> str:
    return " ".join("".join(parts).split())
