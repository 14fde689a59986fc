"""Extract the main text of web pages by scoring their DOM elements.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
a weight that decays per level. Each ancestor's score is then discounted by its link density.
The top-scoring container is selected, along with siblings that appear to continue the article.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from region_risk.llm.arrays import slice_by_bytes
from region_risk.llm.html_tree import HEADINGS, Element, ParsedPage

# Tags and class/id/role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus foot footer gdpr header login masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply respond "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# A container that starts with one of these headings is boilerplate.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"\W*(?:\d+ |readers?'? )?(?:comments?|responses|replies|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|advertisement|sponsored)[\W\d]*",
    re.IGNORECASE,
)
# Tags and tokens that indicate article content.
_ARTICLE_TAGS = {"article", "main"}
_ARTICLE_WORDS = {
    "article",
    "body",
    "content",
    "entry",
    "main",
    "post",
    "story",
    "text",
}
# Names containing these tokens describe a layout or topic (e.g. "has-sidebar") and are ignored.
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}
# Paragraph-level, list and table-part elements, which cannot be the article container.
_NON_CONTAINER_TAGS = HEADINGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary tbody tfoot "
    "th thead tr ul".split()
)
# Article elements that can be named "header" without being the page header.
_HEADING_AND_ROW_TAGS = HEADINGS | {"th", "thead", "tr"}

_ANCESTOR_WEIGHTS = [1, 1 / 2, 1 / 6, 1 / 9, 1 / 12]
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_MAX_LINK_DENSITY = 0.5
_PROSE_LINK_DENSITY = 0.25
_PROSE_CHARS = 80
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class _Paragraph(NamedTuple):
    element: Element
    text: str
    n_linked: int

    @property
    def points(self) -> float:
        n_commas = sum(map(self.text.count, ",،、，"))
        return min(len(self.text) / 25, 1) + min(len(self.text) / 100, 3) + n_commas


def extract_main_text(html: Column) -> Column:
    """Extract a page's article text, removing markup, menus, ads, forms, notices and comments.

    Character references are decoded. Each block becomes one line with normalized whitespace, in
    document order. One ``<br>`` becomes a space, and two end the block. Null, empty and
    boilerplate-only pages return an empty string. Malformed markup and invalid encoding are
    tolerated, and pages are never truncated. Score ties go to the first container in the page.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for row_slice in slice_by_bytes(pages):
                texts = [
                    _ScoredPage(page or "").article()
                    for page in pages[row_slice].to_pylist()
                ]
                yield pa.array(texts, pa.string())

    return arrow_udf(extract_batches, "string")(make_valid_utf8(html.cast("string")))


class _ScoredPage:
    """A page's non-boilerplate paragraphs and the scores of their containers."""

    def __init__(self, html: str):
        page = ParsedPage(html)
        self.elements = page.elements
        self.paragraphs = list(_iter_paragraphs(page, _find_boilerplate(page)))
        self.n_paragraphs = Counter()
        self.n_chars = Counter()
        self.n_linked = Counter()
        self.points = Counter()
        self.own_points = Counter()
        self.headed = set()
        for paragraph in self.paragraphs:
            self.n_paragraphs[paragraph.element] += 1
            self.n_chars[paragraph.element] += len(paragraph.text)
            self.n_linked[paragraph.element] += paragraph.n_linked
            points = paragraph.points
            parent = next(_candidate_containers(paragraph.element))
            self.own_points[parent] += points
            if paragraph.element.tag == "h1":
                self.headed.add(parent)
            for container, weight in zip(
                _candidate_containers(paragraph.element), _ANCESTOR_WEIGHTS
            ):
                self.points[container] += weight * points
        for counts in self.n_paragraphs, self.n_chars, self.n_linked:
            _add_to_ancestors(counts, self.elements)

    def article(self) -> str:
        if not self.paragraphs:
            return ""
        top_candidate = max(self.points, key=self._score)
        if (
            not _has_article_marker(top_candidate)
            and self._link_density(top_candidate) > _MAX_LINK_DENSITY
        ):
            return ""
        selected = self._with_siblings(top_candidate)
        for element in self.elements:
            if element.parent in selected and not self._is_link_list(element):
                selected.add(element)
        return "\n".join(
            paragraph.text
            for paragraph in self.paragraphs
            if paragraph.element in selected
        )

    def _link_density(self, element: Element) -> float:
        return self.n_linked[element] / max(self.n_chars[element], 1)

    def _score(self, element: Element) -> float:
        """Score a container, discounted by its link density.

        Paragraphs alongside an ``<h1>`` count twice, and an article marker doubles the total.
        """
        points = self.points[element] + (
            self.own_points[element] if element in self.headed else 0
        )
        return (
            points
            * (1 - self._link_density(element))
            * (2 if _has_article_marker(element) else 1)
        )

    def _is_link_list(self, element: Element) -> bool:
        is_list = element.tag in ("div", "ol", "section", "table", "ul")
        return is_list and self._link_density(element) > _MAX_LINK_DENSITY

    def _whole_article(self, top_candidate: Element) -> Element:
        """Expand the top candidate to its enclosing ``<article>`` or to wrappers adding no text."""
        root = next(
            (
                node
                for node in _candidate_containers(top_candidate)
                if node.tag == "article"
            ),
            top_candidate,
        )
        while root.parent and self.n_chars[root.parent] == self.n_chars[root]:
            if root.tag in _ARTICLE_TAGS:
                break
            root = root.parent
        return root

    def _with_siblings(self, top_candidate: Element) -> set[Element]:
        """Return the article root and the siblings that continue the article.

        A sibling qualifies if it looks like prose, has the same tag and names, or has high-scoring
        paragraphs at the same depth. The depth check excludes reader comments, which are nested
        deeper in their own containers.
        """
        root = self._whole_article(top_candidate)
        depth = list(_self_and_ancestors(top_candidate)).index(root)
        points_at_depth = Counter()
        for container, points in self.own_points.items():
            points_at_depth[
                next(islice(_self_and_ancestors(container), depth, None), None)
            ] += points
        last_text = {paragraph.element: paragraph.text for paragraph in self.paragraphs}

        def is_continuation(sibling: Element) -> bool:
            if self._link_density(sibling) > _PROSE_LINK_DENSITY:
                return False
            matches_root = (sibling.tag, sibling.names) == (root.tag, root.names)
            points = points_at_depth[sibling]
            meets_threshold = points >= _SIBLING_SHARE * self.points[top_candidate]
            if root.tag in _ARTICLE_TAGS:
                return (
                    sibling.tag == "h1"
                    or meets_threshold
                    and (matches_root or _has_article_marker(sibling))
                )
            if sibling.tag in _NON_CONTAINER_TAGS:
                ends_sentence = last_text.get(sibling, "").endswith((".", "!", "?"))
                is_long = self.n_chars[sibling] >= _PROSE_CHARS
                return sibling.tag in HEADINGS or ends_sentence or is_long
            are_single_paragraphs = (
                self.n_paragraphs[root] == self.n_paragraphs[sibling] == 1
            )
            if matches_root and (
                root.names or root.tag == "section" or are_single_paragraphs
            ):
                return True
            return meets_threshold and (
                matches_root
                or _has_article_marker(sibling)
                or points >= _SIBLING_POINTS
            )

        siblings = (node for node in self.elements[1:] if node.parent is root.parent)
        return {root, *filter(is_continuation, siblings)}


def _find_boilerplate(page: ParsedPage) -> set[Element]:
    """Find menus, headers, footers, ads, forms, notices and comments, including their descendants.

    Boilerplate markers are ignored on a wrapper that contains the headline and most of the page's
    text. Within an article, headings in its own header and table header rows count as content, and
    a name that only repeats a heading, such as "related-work", is treated as an anchor.
    """
    n_chars, n_headlines = Counter(), Counter()
    for block in page.blocks:
        n_chars[block.element] += sum(len(text) for _, text in block.pieces)
        n_headlines[block.element] += block.element.tag == "h1"
    _add_to_ancestors(n_chars, page.elements)
    _add_to_ancestors(n_headlines, page.elements)
    headline_chars = sum(
        n_chars[element] for element in page.elements if element.tag == "h1"
    )
    wrapper_threshold = (n_chars[page.elements[0]] + headline_chars) / 2

    boilerplate = set()
    in_article = set()
    in_article_header = set()
    boilerplate_sections, anchors = _classify_by_headings(page)
    for element in page.elements[1:]:
        parent = element.parent
        if parent in in_article or _has_article_marker(element):
            in_article.add(element)
        markers = (
            set()
            if element in anchors and parent in in_article
            else _boilerplate_markers(element)
        )
        if parent in in_article_header and not markers:
            if element.tag not in HEADINGS:
                boilerplate.add(element)
                in_article_header.add(element)
        elif (
            parent in boilerplate
            or element in boilerplate_sections
            and not n_headlines[element]
        ):
            boilerplate.add(element)
        elif markers and element.tag not in ("body", "html", "main"):
            is_article_header = markers == {"header"} and element in in_article
            is_wrapper = n_headlines[element] and n_chars[element] > wrapper_threshold
            if not is_wrapper and not (
                is_article_header and element.tag in _HEADING_AND_ROW_TAGS
            ):
                boilerplate.add(element)
                if is_article_header:
                    in_article_header.add(element)
    return boilerplate


def _classify_by_headings(page: ParsedPage) -> tuple[set[Element], set[Element]]:
    """Return containers that start with a boilerplate heading (e.g. "3 comments"), and anchors.

    An anchor is a heading, an element inside it or the section it starts, whose name tokens
    exactly match the heading's words.
    """
    seen = set()
    boilerplate_sections = set()
    anchors = set()
    for block in page.blocks:
        new_containers = list(
            takewhile(
                lambda node: node not in seen, _candidate_containers(block.element)
            )
        )
        seen.update(new_containers)
        if block.element.tag not in HEADINGS:
            continue
        title = "".join(text for _, text in block.pieces)
        if _BOILERPLATE_HEADING_PATTERN.fullmatch(title):
            boilerplate_sections.update(
                node for node in new_containers[:1] if node.tag in ("div", "section")
            )
        elif (title_tokens := _tokenize_names(title)) - _BOILERPLATE_WORDS:
            sections = [node for node in new_containers[:1] if node.tag == "section"]
            candidates = {
                block.element,
                *sections,
                *(element for element, _ in block.pieces),
            }
            anchors.update(
                node
                for node in candidates
                if _tokenize_names(node.names) == title_tokens
            )
    return boilerplate_sections, anchors


def _boilerplate_markers(element: Element) -> set[str]:
    """Return the tag and name tokens that mark the element as boilerplate.

    Code blocks are exempt, since a class such as "comment" is syntax highlighting there.
    """
    if element.block.tag == "pre":
        return set()
    return (_tokenize_names(element.names) & _BOILERPLATE_WORDS) | (
        {element.tag} & _BOILERPLATE_TAGS
    )


def _iter_paragraphs(
    page: ParsedPage, boilerplate: set[Element]
) -> Iterator[_Paragraph]:
    for block in page.blocks:
        fragments = [
            (element, text)
            for element, text in block.pieces
            if element not in boilerplate
        ]
        if text := " ".join("".join(text for _, text in fragments).split()):
            link_text = " ".join(
                "".join(text for element, text in fragments if element.in_link).split()
            )
            yield _Paragraph(block.element, text, len(link_text))


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _candidate_containers(element: Element | None) -> Iterator[Element]:
    """Yield possible article containers among the element and its ancestors, innermost first."""
    return (
        node
        for node in _self_and_ancestors(element)
        if not node.holder and node.tag not in _NON_CONTAINER_TAGS
    )


def _add_to_ancestors(counts: Counter, elements: list[Element]) -> None:
    for element in reversed(elements[1:]):
        if element in counts:
            counts[element.parent] += counts[element]


def _has_article_marker(element: Element) -> bool:
    if element.tag in ("body", "html"):
        return False
    return element.tag in _ARTICLE_TAGS or not _ARTICLE_WORDS.isdisjoint(
        _tokenize_names(element.names)
    )


def _tokenize_names(names: str) -> set[str]:
    """Split class names and ids such as ``site-footer`` or ``adSlot`` into lowercase tokens."""
    tokens = set()
    for name in names.split():
        name_tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
        if _QUALIFIERS.isdisjoint(name_tokens):
            tokens |= name_tokens
    return tokens
