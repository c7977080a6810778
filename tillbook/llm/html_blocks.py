"""Parse an HTML page into its visible text blocks in linear time."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# HTML elements, grouped by how they affect text flow.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in (
        "iframe",
        "noframes",
        "noscript",
        "script",
        "style",
        "textarea",
        "title",
    )
}
# The open elements that each start tag implicitly closes when their end tag is omitted.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*_HEADING_TAGS, "p"], _HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, spanning the blocks from index ``first`` to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    depth: int = 0
    first: int = 0
    end: int = 0
    is_hidden: bool = False
    in_link: bool = False
    outer_block: "Element | None" = None

    @property
    def block(self) -> "Element":
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self.outer_block or self


@dataclass(frozen=True, slots=True)
class Block:
    """Text between two block boundaries, with entities decoded and whitespace collapsed.

    Attributes:
        element: The innermost element that contains all of the text.
        link_share: Link density, the fraction of characters inside links.
        distance: The distance from the previous block in the DOM tree.
    """

    text: str
    element: Element
    link_share: float
    distance: int

    @property
    def tag(self) -> str:
        """The tag of the enclosing block-level element."""
        return self.element.block.tag

    @property
    def is_heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.tag in _HEADING_TAGS

    @property
    def ends_sentence(self) -> bool:
        """Whether the text ends with terminal punctuation or a closing quote."""
        return self.text[-1] in ".!?…。\"”'’"


@dataclass
class Page:
    """A parsed page: its title, and its elements and blocks in document order."""

    title: str = ""
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse any string as HTML, tolerating missing and unmatched end tags as browsers do."""
    parser, position = _PageParser(), 0
    while match := _MARKUP.search(source, position):
        parser.text(source[position : match.start()])
        position = match.end()
        is_end_tag = match[1]
        tag = (match[2] or "").lower()
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TEXT_END and not match[3].endswith("/"):
            end_match = _RAW_TEXT_END[tag].search(source, position)
            if tag == "title" and not parser.page.title:
                parser.page.title = " ".join(
                    _decode(source[position : end_match.start()]).split()
                )
            position = end_match.end()
        elif tag and tag not in _RAW_TEXT_END:
            parser.start(tag, match[3])
    parser.text(source[position:])
    return parser.finish()


def _decode(text: str) -> str:
    return html.unescape(_OVERLONG_REFERENCE.sub("�", text)) if "&" in text else text


class _PageParser:
    def __init__(self) -> None:
        self._top = Element("", {})
        self.page = Page(elements=[self._top])
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder: Element | None = None
        self._characters = self._linked = self._least_depth = 0
        self._after_break = False

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            self._flush()
            while (
                enclosing_tag := self._top.block.tag
            ) == "p" or enclosing_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(enclosing_tag)
        elif tag == "a":
            self.end("a")
        if tag in _VOID_TAGS or (tag in _HIDDEN_TAGS and raw_attributes.endswith("/")):
            return

        attributes = {
            k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(raw_attributes)
        }
        parent = self._top
        self._top = Element(
            tag,
            attributes,
            parent,
            depth=parent.depth + (tag in _BLOCK_TAGS),
            first=len(self.page.blocks),
            is_hidden=parent.is_hidden or _is_hidden(tag, attributes),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            outer_block=None if tag in _BLOCK_TAGS else parent.block,
        )
        self.page.elements.append(self._top)
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
        while self._open[tag] and self._close() != tag:
            pass

    def text(self, raw_text: str) -> None:
        if not raw_text or self._top.is_hidden:
            return
        text = _decode(raw_text)
        self._pieces.append(text)
        if n_chars := len(text.strip()):
            self._holder = (
                self._top if self._holder in (None, self._top) else self._top.block
            )
            self._characters += n_chars
            self._linked += n_chars * self._top.in_link
            self._after_break = False

    def finish(self) -> Page:
        self._flush()
        while self._top:
            self._close()
        return self.page

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self._flush()
        self._pieces.append(" ")
        self._after_break = True

    def _close(self) -> str:
        element = self._top
        if element.block is element:
            self._flush()
            self._least_depth = min(self._least_depth, element.depth - 1)
        element.end = len(self.page.blocks)
        self._open[element.tag] -= 1
        self._top = element.parent
        return element.tag

    def _flush(self) -> None:
        if element := self._holder:
            blocks = self.page.blocks
            prev_depth = blocks[-1].element.depth if blocks else 0
            distance = prev_depth + element.depth - 2 * self._least_depth
            text = " ".join("".join(self._pieces).split())
            blocks.append(
                Block(text, element, self._linked / self._characters, distance)
            )
            self._least_depth = element.depth
        self._pieces, self._holder = [], None
        self._characters = self._linked = 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if not attributes or tag in ("html", "body"):
        return tag in _HIDDEN_TAGS
    return (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
