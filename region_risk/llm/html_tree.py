"""A lenient HTML parser that builds an element tree and groups visible text into blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Inline formatting elements, whose end tags do not close a block.
_INLINE_TAGS = set("b big code em font i s small span strike strong tt u".split())
# Elements that have no end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain code, controls or fallback content rather than body text.
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe label noembed noframes noscript object option script "
    "select style svg template textarea title video".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# As in browsers, elements nested deeper than this become siblings, which bounds ancestor traversal.
_MAX_DEPTH = 256
# Character references far outside the Unicode range, which may exceed Python's int digit limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``names`` holds its class, id and role attribute values."""

    tag: str
    parent: "Element | None"
    names: str = ""
    is_hidden: bool = False
    in_link: bool = False
    holder: "Element | None" = None

    @property
    def block(self) -> "Element":
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self.holder or self


@dataclass(slots=True)
class TextBlock:
    """A contiguous block of text, stored as (containing element, text) fragments."""

    element: Element
    pieces: list[tuple[Element, str]] = field(default_factory=list)


class ParsedPage(HTMLParser):
    """A page parsed into ``elements`` (parents first) and text ``blocks``, in document order.

    Missing and unmatched end tags are tolerated. Parsing is iterative, so any nesting depth works.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("html", None)]
        self.blocks: list[TextBlock] = []
        self._open = [self.elements[0]]
        self._n_open = Counter()
        self._block: TextBlock | None = None
        self._after_break = False
        self.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html))
        has_truncated_markup = self.rawdata.startswith("<") and len(self.rawdata) > 1
        if not has_truncated_markup:
            self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        if tag in _BLOCK_TAGS:
            self._block = None
            for unclosed_tag in (
                "p",
                *(HEADINGS if tag == "p" or tag in HEADINGS else ()),
            ):
                if self._n_open[unclosed_tag] and not any(
                    map(self._n_open.get, _IGNORED_TAGS)
                ):
                    self.handle_endtag(unclosed_tag)
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        element = Element(
            tag,
            self._open[min(len(self._open), _MAX_DEPTH) - 1],
            names=" ".join(
                attributes[name]
                for name in ("class", "id", "role")
                if name in attributes
            ),
            is_hidden=parent.is_hidden
            or tag in _IGNORED_TAGS
            or bool(attributes)
            and _is_hidden(attributes),
            in_link=parent.in_link or tag == "a" and "href" in attributes,
            holder=None if tag in _BLOCK_TAGS else parent.block,
        )
        self.elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            # As in browsers, treat an unmatched </br> or </p> as an empty element.
            if tag == "br":
                self._line_break()
            elif tag == "p" and not self._open[-1].is_hidden:
                self._block = None
            return
        if tag in _INLINE_TAGS and self._end_around_block(tag):
            return
        while True:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._block = None
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_hidden or self._block is None and data.isspace():
            return
        if self._block is None:
            self._block = TextBlock(element.block)
            self.blocks.append(self._block)
        self._block.pieces.append((element, data))
        self._after_break = self._after_break and data.isspace()

    def _line_break(self) -> None:
        """Treat a ``<br>`` as whitespace, and end the block on a second consecutive one."""
        self.handle_data(" ")
        if self._after_break:
            self._block = None
        self._after_break = True

    def _end_around_block(self, tag: str) -> bool:
        """Close only the inline element if it contains an open block. Return True if it did."""
        for offset in range(1, min(len(self._open), _MAX_DEPTH)):
            if self._open[-offset].tag == tag:
                if self._open[-offset].block is self._open[-1].block:
                    return False
                del self._open[-offset]
                self._n_open[tag] -= 1
                return True
        return False

    def _end_implied(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        if not any(self._n_open[tag] for tag in tags_to_close):
            return
        stop_tags = tags_to_close | scope_tags
        nearest = next(
            element for element in reversed(self._open) if element.tag in stop_tags
        )
        if nearest.tag in tags_to_close:
            self.handle_endtag(nearest.tag)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
