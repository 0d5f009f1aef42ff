"""Split an HTML page into text blocks in linear time, even if the markup is malformed."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Matches a comment, non-content element, tag or declaration. Unterminated ones extend to the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# Truncate numeric references: int() rejects thousands of digits, and eight digits already exceed any code point.
_NUMERIC_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Block-level elements delimit text blocks; void elements have no content.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table td th tr ul
    """.split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset(["button", "select", "svg"])

# Maps each element with an optional end tag to the open elements that its start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """An HTML element spanning ``blocks[start:stop]``. ``names`` holds its class, id, role and itemprop tokens."""

    tag: str
    attributes: str
    depth: int
    names: frozenset[str]
    start: int
    stop: int = 0
    hidden: bool = False


class Page:
    """A parsed page: text ``blocks`` in document order and non-empty block-level ``elements`` in post-order."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False
        pos = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            if match[2]:
                self._end(match[3].lower())
            elif match[3]:
                self._start(match[3].lower(), match[4])
        self._add_text(html[pos:])
        self._finish_block()
        while self._open:
            self._pop()

    def _add_text(self, raw: str) -> None:
        if not (self._open and self._open[-1].hidden):
            text = unescape(
                _NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw
            )
            self._parts.append(text)
            self._after_break = self._after_break and not text.strip()
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(text.split()))

    def _finish_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(Block(text, self._link_chars))
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._finish_block()
            self._end("p")
            if self._open and self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        elif tag == "br" and self._after_break:
            self._finish_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self._end("a")
        if tag not in _VOID_TAGS and not (
            tag in _CONTROL_TAGS and raw_attributes.endswith("/")
        ):
            names, hidden = (
                _parse_attributes(raw_attributes)
                if raw_attributes
                else (frozenset(), False)
            )
            hidden = (
                hidden
                or tag in _CONTROL_TAGS
                or bool(self._open and self._open[-1].hidden)
            )
            self._open.append(
                Element(
                    tag,
                    raw_attributes,
                    len(self._open),
                    names,
                    len(self.blocks),
                    hidden=hidden,
                )
            )
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. An inline tag never closes a block-level element."""
        while self._open_tags[tag]:
            if tag not in _BLOCK_TAGS and self._open[-1].tag in _BLOCK_TAGS:
                self._open_tags[tag] = 0
            elif self._pop().tag == tag:
                return

    def _pop(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] = max(0, self._open_tags[element.tag] - 1)
        if element.tag in _BLOCK_TAGS:
            self._finish_block()
            element.stop = len(self.blocks)
            if element.stop > element.start:
                self.elements.append(element)
        return element


def _parse_attributes(raw_attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's lowercased class, id, role and itemprop tokens, and whether it is hidden."""
    attributes = {
        name.lower(): value
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    label = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = frozenset(word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label))
    return names, "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
