"""Parse a web page into a sequence of leaf blocks and their ancestor elements.

A leaf block is a run of text and inline markup between two block-level tags. Like a browser, the parser tolerates
missing and unmatched end tags, mixed case, and truncated pages. A named inline element that appears between
blocks, as ads often do, is treated as the element of the block it contains.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import pairwise

# Element categories, following the HTML standard.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol option p pre search section
    select summary table tbody td tfoot th thead tr ul""".split()
)
TEXT_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist noscript object svg template video".split()
)
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "script",
    "style",
    "textarea",
    "title",
)
# Maps a start tag to the open elements it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_NEVER_HIDDEN_TAGS = VOID_TAGS | {"body", "html"}
_NON_CONTAINER_TAGS = VOID_TAGS | NON_RENDERED_TAGS | {"head", "html"}
_OPTIONAL_END_TAGS = TEXT_TAGS.union(IMPLICITLY_CLOSED_BY)
_ATTRIBUTES_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES_PATTERN}>?(?P<content>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
            | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
            | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHARREF_RE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its block range and character counts. `names` holds its class, id, role and itemprop."""

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"
    first_block: int = 0
    end_block: int = 0
    chars: int = 0
    link_chars: int = 0
    prose_chars: int = 0
    open_namesakes: int = 0

    @property
    def container(self) -> "Element":
        """The enclosing region: the parent for text elements and unnamed divs, otherwise the element itself."""
        is_plain = self.tag in TEXT_TAGS or self.tag == "div" and not self.names
        return self.parent if is_plain else self


@dataclass(slots=True, eq=False)
class Block:
    """A leaf block's text, with entities decoded and whitespace collapsed, and its link character count."""

    text: str
    link_chars: int
    element: Element


class Page:
    """A parsed page with its `title`, its `elements` in document order, and its visible `blocks`."""

    def __init__(self, html: str):
        self.title = ""
        self.blocks = []
        self.elements = [Element("body", (), None)]
        self._current = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        self._holder: Element | None = None
        # The current hidden element: its tag, its nearest block-level element (possibly itself), and nesting depth.
        self._hidden_tag = None
        self._hidden_in = None
        self._hidden_depth = 0

        position = int(html.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"))
        for markup in _MARKUP_RE.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            raw_tag, content, closing, tag, attributes = markup.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw_tag and raw_tag.lower() == "title":
                self.title = self.title or " ".join(_decode_entities(content).split())
        self._add_text(html[position:])
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.end_block = max(element.parent.end_block, element.end_block)

    def joints(self) -> list[int]:
        """Return a flag per block: 1 if it has the same container as the previous block, else 0."""
        containers = [None, *(block.element.container for block in self.blocks)]
        return [int(previous is current) for previous, current in pairwise(containers)]

    def _add_text(self, text: str) -> None:
        if not self._hidden_depth:
            self._parts.append(_decode_entities(text))
            if self._parts[-1] and not self._parts[-1].isspace():
                self._holder = self._current
            if self._in_link:
                self._link_chars += len(self._parts[-1].strip())

    def _end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            element = self._holder
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(text, link_chars, element))
            element.end_block = len(self.blocks)
            element.chars += len(text)
            element.link_chars += link_chars
            element.container.prose_chars += len(text) - link_chars
        self._parts, self._link_chars, self._holder = [], 0, None

    def _start(self, tag: str, attributes: str) -> None:
        names, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._close()
            if tag not in VOID_TAGS and tag != "body":
                self._enter(tag, names)
        elif tag == "br":
            self._add_text(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag not in _NON_CONTAINER_TAGS and not attributes.endswith("/"):
            is_standalone = (
                self._holder is not self._current
                and self._current.tag not in _OPTIONAL_END_TAGS
            )
            if is_standalone and (names or "-" in tag):
                self._enter(tag, (*names, tag) if "-" in tag else names)
            else:
                self._current.open_namesakes += tag == self._current.tag

        if self._hidden_depth:
            self._hidden_depth += tag == self._hidden_tag
        elif (
            (is_hidden or tag in NON_RENDERED_TAGS)
            and tag not in _NEVER_HIDDEN_TAGS
            and not attributes.endswith("/")
        ):
            self._hidden_tag, self._hidden_in, self._hidden_depth = (
                tag,
                self._current,
                1,
            )

    def _end(self, tag: str) -> None:
        if self._hidden_depth and tag == self._hidden_tag:
            self._hidden_depth -= 1
        if tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self._end_block()
            remaining = max(self._open[tag] - 1, 0)
            while self._open[tag] > remaining:
                self._close()
        elif tag == self._current.tag and self._current.open_namesakes:
            self._current.open_namesakes -= 1
        elif (
            tag == self._current.tag
            or self._current.tag == "p"
            and tag == self._current.parent.tag
        ):
            if self._current.tag == "p":
                self._end("p")
            in_link = self._in_link
            self._close()
            self._in_link = in_link

    def _enter(self, tag: str, names: tuple[str, ...]) -> None:
        self._current = Element(tag, names, self._current, len(self.blocks))
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self) -> None:
        if self._current is self._hidden_in:
            self._hidden_depth = 0
        self._open[self._current.tag] -= 1
        self._current, self._in_link = self._current.parent, False


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's names (class, id, role and itemprop tokens) and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE_RE.findall(attributes)}
    names = " ".join(
        values[name].strip("\"'")
        for name in ("class", "id", "role", "itemprop")
        if name in values
    )
    is_hidden = (
        "hidden" in values
        or "style" in values
        and bool(_HIDDEN_STYLE_RE.search(values["style"]))
    )
    return tuple(names.split()), is_hidden


def _decode_entities(text: str) -> str:
    # Truncate numeric references to stay under Python's int conversion limit. Eight digits already exceed Unicode.
    return unescape(_NUMERIC_CHARREF_RE.sub(r"&#\1", text)) if "&" in text else text
