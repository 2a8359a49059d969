"""Parse an HTML page into lines of visible text, each classified by its markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Line labels derived from markup: boilerplate, prose within the marked article, or neither.
FURNITURE, PROSE, UNMARKED = "f", "p", "u"

# HTML tags grouped by how they affect text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
PROSE_TAGS = set(
    "article blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
LANDMARK_TAGS = set("aside dialog footer form header menu nav".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | LANDMARK_TAGS
    | set(
        """address body br center details div dl fieldset figure hgroup hr html legend main ol section
    summary table tbody tfoot thead tr ul""".split()
    )
)
SIBLING_CLOSED_TAGS = set("dd dt li td th tr".split())

# ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup promo
    related share sidebar sponsor sponsored subscribe""".split()
)
# Words after which a class name only describes a layout, as in "has-sidebar".
LAYOUT_WORDS = set("category has no tag with without".split())

MENU_LINK_SHARE = 0.8

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Region(IntEnum):
    """The content region indicated by the markup, ordered from least to most specific."""

    PAGE = 0
    MAIN = 1
    ARTICLE = 2


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    region: Region = Region.PAGE
    invisible: bool = False
    furniture: str = ""
    running_text: bool = False
    link: bool = False
    first_line: int = 0


class Page(NamedTuple):
    """A page's non-empty text blocks in order, and a string with one label character per block.

    ``headline_spans`` holds the ``[first, end)`` line range of each ancestor of the headline,
    innermost first. It is empty if the page marks its article or has no headline.
    """

    lines: list[str]
    kinds: str
    headline_spans: list[list[int]]


def parse_page(html: str) -> Page:
    """Extract and classify the visible text of a page.

    Character references are decoded, whitespace is collapsed and malformed markup is tolerated. If
    the page marks an article or a main region, everything outside it is labelled as boilerplate.
    """
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_line()
    parser.close_elements(1)
    content_region = max(
        (region for _, region, kind in parser.lines if kind != FURNITURE), default=0
    )
    kinds = (
        kind if region == content_region else FURNITURE
        for _, region, kind in parser.lines
    )
    spans = [] if content_region == Region.ARTICLE else parser.headline_spans
    return Page([text for text, _, _ in parser.lines], "".join(kinds), spans)


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[tuple[str, Region, str]] = []
        self.headline_spans: list[list[int]] = []
        self._around_headline = 0
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._holder = self._open[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].invisible:
            self.end_line()
            if tag != "br":
                self.handle_endtag("p")
            if tag in SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
                self.handle_endtag(tag)
        if tag not in VOID_TAGS:
            element = _open_element(self._open[-1], tag, dict(attrs), len(self.lines))
            is_headline = tag == "h1" and not (element.furniture or element.invisible)
            if is_headline and not self._around_headline:
                self._around_headline = len(self._open)
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self.close_elements(depth)
        elif tag in BLOCK_TAGS and not self._open[-1].invisible:
            self.end_line()

    def close_elements(self, depth: int) -> None:
        """Close all but the outermost ``depth`` elements."""
        while len(self._open) > depth:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS and not self._open[-1].invisible:
                self.end_line()
            if len(self._open) < self._around_headline:
                self._around_headline = len(self._open)
                self.headline_spans.append([element.first_line, len(self.lines)])

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.invisible:
            return
        if not data.isspace():
            if element.furniture != self._holder.furniture:
                self.end_line()
            self._holder = element
            self._linked += _count_alphanumeric(data) if element.link else 0
        self._parts.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(start)

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append((text, self._holder.region, self._kind_of(text)))
        self._parts, self._linked = [], 0

    def _kind_of(self, text: str) -> str:
        mostly_links = (
            self._linked and self._linked >= MENU_LINK_SHARE * _count_alphanumeric(text)
        )
        if self._holder.furniture:
            return FURNITURE
        if self._holder.region != Region.ARTICLE:
            return FURNITURE if mostly_links else UNMARKED
        return PROSE if self._holder.running_text and not mostly_links else UNMARKED


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))


def _open_element(
    parent: _Element, tag: str, attributes: dict[str, str | None], first_line: int
) -> _Element:
    region = _classify_region(tag, attributes)
    boilerplate = parent.furniture or _boilerplate_marker(tag, attributes, region)
    is_headline = (
        tag == "h1" and boilerplate == "header" and parent.region == Region.ARTICLE
    )
    style = (attributes.get("style") or "").replace(" ", "")
    return _Element(
        tag,
        max(region, parent.region),
        parent.invisible
        or tag in INVISIBLE_TAGS
        or "hidden" in attributes
        or "display:none" in style,
        "" if is_headline or region == Region.MAIN else boilerplate,
        tag in PROSE_TAGS or parent.running_text and tag not in BLOCK_TAGS,
        parent.link or tag == "a" and "href" in attributes,
        first_line,
    )


def _classify_region(tag: str, attributes: dict[str, str | None]) -> Region:
    role = attributes.get("role")
    if "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
        return Region.ARTICLE
    return Region.MAIN if "main" in (tag, role) else Region.PAGE


def _boilerplate_marker(
    tag: str, attributes: dict[str, str | None], region: Region
) -> str:
    """Return the tag, role or keyword that marks an element as boilerplate, or an empty string."""
    if tag in LANDMARK_TAGS:
        return tag
    if attributes.get("role") in BOILERPLATE_ROLES:
        return attributes["role"]
    if tag in ("html", "body"):
        return ""
    keywords = BOILERPLATE_WORDS if region == Region.PAGE else {"comment"}
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        for word in map(str.lower, _WORD.findall(name)):
            if word in LAYOUT_WORDS:
                break
            if word in keywords:
                return word
    return ""
