"""Parse HTML into leaf blocks: the runs of text between block tags, each with its ancestors.

Parsing is single-pass and linear-time. Unclosed and unmatched tags are tolerated, as in browsers.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple, Self

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul
    """.split())
# Void elements, plus the document-level wrappers (html, head, body), which are treated the same.
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Raw-text elements, whose content is not markup, and elements whose content is not page text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_IGNORED_CONTENT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !--(?: -?> | .*? (?:-->|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.S | re.X,
)

# Truncate numeric character references: eight digits already exceed the Unicode range, and int()
# rejects strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*", re.ASCII)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``block`` is the index of the nearest block element, which may be itself."""

    number: int
    tag: str
    attributes: str
    parent: int
    block: int
    in_link: bool
    is_mute: bool


class Block(NamedTuple):
    """A leaf block: its normalised text, link density and the index of its enclosing element."""

    text: str
    link_share: float
    element: int


@dataclass
class Page:
    """A parsed page: its elements (parents first, root at index 0) and blocks in document order."""

    elements: list[Element] = field(
        default_factory=lambda: [Element(0, "", "", 0, 0, False, False)]
    )
    blocks: list[Block] = field(default_factory=list)

    @classmethod
    def parse(cls, html: str) -> Self:
        """Parse any string as HTML. One ``br`` becomes a space, and two in a row end a block.

        A ``pre`` element is a single block, even if each of its lines is a ``div``.
        """
        parser, position = _PageParser(cls()), 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                parser.add_text(html[position : match.start()])
            position = match.end()
            slash, tag, attributes = match.groups()
            if slash:
                parser.end(tag.lower())
            elif tag and (raw_text_end := _RAW_TEXT_END_PATTERNS.get(tag.lower())):
                is_self_closing = attributes.endswith("/")
                position = (
                    position
                    if is_self_closing
                    else raw_text_end.search(html, position).start()
                )
            elif tag:
                parser.start(tag.lower(), attributes)
        parser.add_text(html[position:])
        parser.end_block()
        return parser.page


class _PageParser:
    """Tracks the stack of open elements and the current block while a page is parsed."""

    def __init__(self, page: Page):
        self.page = page
        self._stack = page.elements[:1]
        self._depths = defaultdict(list)
        self._runs: list[tuple[str, Element]] = []
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        if not self._stack[-1].is_mute:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._runs.append((text, self._stack[-1]))
            self._after_break &= raw_text.isspace()

    def end_block(self) -> None:
        runs, self._runs, self._after_break = self._runs, [], False
        if visible_runs := [
            (len(run), element) for run, element in runs if run and not run.isspace()
        ]:
            text = " ".join("".join(run for run, _ in runs).split())
            link_chars = sum(size for size, element in visible_runs if element.in_link)
            first = visible_runs[0][1]
            last = visible_runs[-1][1]
            enclosing_index = first.number if first is last else first.block
            self.page.blocks.append(
                Block(
                    text,
                    link_chars / sum(size for size, _ in visible_runs),
                    enclosing_index,
                )
            )

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def start(self, tag: str, attributes: str) -> None:
        elements = self.page.elements
        is_pre_line = tag == "div" and bool(self._depths["pre"])
        if is_pre_line:
            self.add_text(" ")
        elif tag in BLOCK_TAGS:
            self.end_block()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := elements[self._stack[-1].block].tag
            ) == "p" or open_tag in implied_end_tags:
                self._close_from(self._depths[open_tag][-1])
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self.add_text(" ")
            self._after_break = True
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag not in BLOCK_TAGS
            and tag != "a"
        ):
            return
        parent, index = self._stack[-1], len(elements)
        block_index = index if tag in BLOCK_TAGS and not is_pre_line else parent.block
        in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
        is_ignored = parent.is_mute or tag in _IGNORED_CONTENT_TAGS
        elements.append(
            Element(
                index, tag, attributes, parent.number, block_index, in_link, is_ignored
            )
        )
        self._depths[tag].append(len(self._stack))
        self._stack.append(elements[-1])

    def end(self, tag: str) -> None:
        depths = self._depths.get(tag)
        element = self._stack[depths[-1]] if depths else None
        if tag == "p" or element and element.block == element.number:
            self.end_block()
        elif element and tag == "div":
            self.add_text(" ")
        if not element:
            return
        contains_open_block = element.block != self._stack[-1].block
        if (
            tag in BLOCK_TAGS
            or tag in _IGNORED_CONTENT_TAGS
            or tag == "a"
            or not contains_open_block
        ):
            self._close_from(depths[-1])
