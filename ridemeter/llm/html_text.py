"""Main-text extraction from web pages using text-to-tag ratios.

The standard library's HTML parser splits a page into lines, one per text block. A line's ratio is its number
of plain-text characters per tag; link text counts as markup, as does text in elements marked as boilerplate
(menus, adverts, comments, etc.). The ratios are smoothed with a Gaussian kernel and thresholded into two
clusters. The high-density cluster determines the content region: the container whose own paragraphs hold
most of the cluster's text, plus adjacent blocks that continue it. Within the region, headings and short
paragraphs are kept despite their low ratios.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ridemeter.llm.batches import iter_binary_values
from ridemeter.llm.columns import utf8
from ridemeter.llm.workers import configure_workers

# Tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p pre blockquote".split())
CONTAINER_TAGS = frozenset("html body main article section div td center form".split())
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "address caption dd details dl dt fieldset figcaption figure hgroup hr li ol summary table tbody tfoot th"
        " thead tr ul".split()
    )
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional in HTML.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
# Words that suppress a keyword match: names like "has-sidebar" or "tag-social" do not describe the element's role.
QUALIFIERS = frozenset("and category has no tag with without".split())

SMOOTHING_SIGMA = 1.0
# Weights for lines outside the page's marked article and outside the headline's container, respectively.
UNMARKED_WEIGHT = 0.02
NO_HEADLINE_WEIGHT = 0.2
# A line above this link density is treated as a link list, unless it is the headline or between paragraphs.
MAX_LINK_DENSITY = 0.7
MAX_HEADLINE_DISTANCE = 3
PARSER_CHUNK_CHARS = 1 << 16


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    parent: Element | None
    first_line: int
    end_line: int = 0
    classes: str | None = None
    furniture: bool = False
    is_header: bool = False
    unseen: bool = False
    # Whether this element marks the article, and the nearest enclosing element that does.
    marks_article: bool = False
    article: Element | None = None
    in_header: bool = False
    # The nearest multi-line container, which may be this element itself.
    home: Element | None = None


@dataclass(slots=True)
class Line:
    text: str
    link_chars: int
    tags: int
    element: Element


def _find_boilerplate_keywords(attributes: dict[str, str | None]) -> set[str]:
    keywords = set()
    for name in " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if words.isdisjoint(QUALIFIERS):
            keywords |= words & BOILERPLATE_KEYWORDS
    return keywords


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


class HtmlLineParser(HTMLParser):
    """Parses HTML into lines, tolerating missing, misplaced and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("html", None, 0)]
        self._open = self.elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0
        self._in_link = self._after_break = False

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(
                    text,
                    min(self._link_chars, len(text)),
                    max(self._tags, 1),
                    self._open[-1],
                )
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0

    def _close_last(self) -> str:
        if self._open[-1].tag in BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
            self._in_link = False
        element = self._open.pop()
        element.end_line = len(self.lines)
        self._open_tags[element.tag] -= 1
        return element.tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag in BLOCK_TAGS
            and not self._open[-1].unseen
            or tag == "br"
            and self._after_break
        ):
            self._end_line()
        if tag in BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_last()
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in VOID_TAGS:
            self._open_element(tag, dict(attrs))

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        if tag == "a":
            self._in_link = "href" in attributes
        is_page_level = tag in ("html", "body", "main")
        # A heading's id is derived from its text, so it does not indicate the heading's role.
        check_keywords = attributes and not is_page_level and tag not in HEADING_TAGS
        keywords = _find_boilerplate_keywords(attributes) if check_keywords else set()
        is_inline_boilerplate = tag not in BLOCK_TAGS and bool(keywords)
        is_ignored = (
            tag in IGNORED_TAGS
            or is_inline_boilerplate
            or not is_page_level
            and _is_hidden(attributes)
        )
        if tag in BLOCK_TAGS or is_ignored or self._open_tags[tag]:
            keywords |= {tag} & BOILERPLATE_TAGS
            element = Element(
                tag,
                self._open[-1],
                len(self.lines),
                unseen=is_ignored or self._open[-1].unseen,
            )
            element.classes = attributes.get("class")
            element.furniture, element.is_header = bool(keywords), keywords == {
                "header"
            }
            roles = (tag, attributes.get("role"), attributes.get("itemprop"))
            element.marks_article = not {"article", "main", "articleBody"}.isdisjoint(
                roles
            )
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._close_last() != tag:
                pass
        elif tag == "p" and not self._open[-1].unseen:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._link_chars += self._in_link * len(data.strip())
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises an error on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def read(self, html: str) -> list[Line]:
        # Truncate numeric references: Python rejects ints with thousands of digits, and eight exceed any code point.
        html = re.sub("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*", r"&#\1", html)
        for start in range(0, len(html), PARSER_CHUNK_CHARS):
            self.feed(html[start : start + PARSER_CHUNK_CHARS])
        # If the page was truncated mid-tag, close() would emit the incomplete markup as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._end_line()
        while self._open:
            self._close_last()
        _propagate_flags(self.elements)
        return self.lines


def _propagate_flags(elements: list[Element]) -> None:
    """Clear the boilerplate flag on page wrappers, then propagate flags from parents to children."""
    wrappers = set()
    for element in reversed(elements[1:]):
        is_landmark = (
            element.is_header
            or element.tag in BOILERPLATE_TAGS
            and element.tag != "form"
        )
        if element.tag in ("main", "h1") or element in wrappers and not is_landmark:
            element.furniture = False
            wrappers.add(element.parent)
    elements[0].home = elements[0]
    for element in elements[1:]:
        parent = element.parent
        is_multiline_container = (
            element.tag in CONTAINER_TAGS and element.end_line - element.first_line > 1
        )
        element.home = (
            element if is_multiline_container or element.marks_article else parent.home
        )
        is_article_header = element.is_header and parent.article is not None
        element.furniture = (
            parent.furniture or element.furniture and not is_article_header
        )
        element.in_header = parent.in_header or is_article_header
        is_nested_marker = (
            parent.article is not None
            and parent.article.tag == "article" != element.tag
        )
        element.article = (
            element
            if element.marks_article and not is_nested_marker
            else parent.article
        )


def smooth(ratios: np.ndarray, sigma: float = SMOOTHING_SIGMA) -> np.ndarray:
    """Smooth the ratios with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the two-way split that minimizes within-cluster variance."""
    sorted_values = np.sort(values)
    if sorted_values[0] == sorted_values[-1]:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return sorted_values[separation.argmax() + 1]


def _is_boilerplate(line: Line) -> bool:
    return (
        line.element.furniture
        or line.element.in_header
        and line.element.tag not in HEADING_TAGS
    )


def _is_nested_div(element: Element) -> bool:
    return element.tag == "div" and element.home is not element


def _is_link_heavy(line: Line) -> bool:
    return line.link_chars > MAX_LINK_DENSITY * len(line.text)


def _find_headline(lines: list[Line]) -> int | None:
    """Return the line index of the longest ``h1``, which is more likely the article title than the site name."""
    headings = [i for i, line in enumerate(lines) if line.element.tag == "h1"]
    candidates = [i for i in headings if not _is_boilerplate(lines[i])]
    return max(candidates, key=lambda i: len(lines[i].text), default=None)


def _weighted_char_counts(lines: list[Line], headline_idx: int | None) -> np.ndarray:
    """Return each line's plain-text length, down-weighted outside the marked article or headline container."""
    plain_counts = [
        0 if _is_boilerplate(line) else len(line.text) - line.link_chars
        for line in lines
    ]
    char_counts = np.array(plain_counts, float)
    in_article = np.array([line.element.article is not None for line in lines], bool)
    if char_counts[in_article].any():
        char_counts[~in_article] *= UNMARKED_WEIGHT
    if headline_idx is not None:
        headline_container = lines[headline_idx].element.home
        if any(
            line.element.tag == "p"
            for line in lines[headline_idx : headline_container.end_line]
        ):
            char_counts[
                [line.element.home is not headline_container for line in lines]
            ] *= NO_HEADLINE_WEIGHT
    return char_counts


def _classify_by_density(
    lines: list[Line], char_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the lines that reach the density threshold with and without smoothing."""
    # The square root prevents one very long paragraph from forming the high-density cluster by itself.
    ratios = np.sqrt(char_counts / [line.tags for line in lines])
    smoothed = smooth(ratios)
    threshold = min(cluster_threshold(smoothed), smoothed[char_counts > 0].max())
    return smoothed >= threshold, ratios >= threshold


def _find_content_container(lines: list[Line], content_chars: np.ndarray) -> Element:
    """Return the container with the most high-density text, or the enclosing element if it is only a section."""
    cluster = [
        (lines[i].element, content_chars[i]) for i in np.flatnonzero(content_chars)
    ]
    chars_by_container = Counter()
    for element, char_count in cluster:
        chars_by_container[element.home] += char_count
    best = max(chars_by_container, key=chars_by_container.get)
    if best.article and best.article.tag == "article":
        return best.article
    if best.parent is None:
        return best
    signature = (best.parent, best.tag, best.classes)
    has_similar_sibling = (
        sum(
            (other.parent, other.tag, other.classes) == signature
            for other in chars_by_container
        )
        > 1
    )
    has_sibling_paragraph = any(
        element.tag == "p" and element.parent is best.parent for element, _ in cluster
    )
    is_section = (
        has_similar_sibling
        and (best.classes or best.tag == "section")
        or has_sibling_paragraph
    )
    return best.parent if is_section else best


def _iter_adjacent_blocks(
    lines: list[Line], container: Element, step: int
) -> Iterator[tuple[Element, range]]:
    """Yield (parent, line range) for each outermost block before (-1) or after (1) a container, nearest first."""
    ancestors, element = set(), container
    while element := element.parent:
        ancestors.add(element)
    block = range(container.first_line, container.end_line)
    while 0 <= (line_idx := block.stop if step > 0 else block.start - 1) < len(lines):
        element = lines[line_idx].element
        block = range(line_idx, line_idx + 1)
        while element not in ancestors:
            element, block = element.parent, range(element.first_line, element.end_line)
        yield element, block


def _find_continuation_lines(
    lines: list[Line], container: Element, is_dense: np.ndarray, step: int
) -> list[int]:
    """Return indices of lines that continue a container's text in one direction, up to the last dense block.

    Boilerplate and blocks of mostly links or small divs are skipped; only siblings can continue past them.
    """
    parent = container.parent
    span = (container.first_line, container.end_line)
    while parent.parent and (parent.first_line, parent.end_line) == span:
        parent = parent.parent
    candidates, n_accepted, interrupted = [], 0, False
    for block_parent, block in _iter_adjacent_blocks(lines, container, step):
        if interrupted and block_parent is not parent:
            break
        content = [i for i in block if not _is_boilerplate(lines[i])]
        body = [i for i in content if lines[i].element.tag not in HEADING_TAGS]
        prose = [i for i in body if not _is_link_heavy(lines[i])]
        prose = [
            i for i in prose if is_dense[i] or not _is_nested_div(lines[i].element)
        ]
        if (
            not content
            or body
            and 2 * len(prose) <= len(body)
            and not _has_consecutive_dense_lines(prose, is_dense)
        ):
            interrupted = True
            continue
        candidates += content
        if is_dense[prose].any():
            n_accepted, interrupted = len(candidates), False
    return candidates[:n_accepted]


def _has_consecutive_dense_lines(line_indices: list[int], is_dense: np.ndarray) -> bool:
    """Return whether the given lines include two consecutive dense lines."""
    return bool((np.diff([i for i in line_indices if is_dense[i]]) == 1).any())


def _find_content_region(
    lines: list[Line],
    content_chars: np.ndarray,
    is_dense: np.ndarray,
    headline_idx: int | None,
) -> list[int]:
    container = _find_content_container(lines, content_chars)
    start, end, adjacent = container.first_line, container.end_line, []
    if container.tag in ("html", "body"):
        # The content has no wrapper element, so extend the cluster over adjacent paragraphs and headings.
        start, end = np.flatnonzero(content_chars)[[0, -1]] + (0, 1)
        while end < len(lines) and lines[end].element.tag in PROSE_TAGS:
            end += 1
        while start and lines[start - 1].element.tag in PROSE_TAGS:
            start -= 1
    elif container.tag != "article":
        adjacent = [
            i
            for step in (-1, 1)
            for i in _find_continuation_lines(lines, container, is_dense, step)
        ]
    region = sorted([*adjacent, *range(start, end)])
    # The headline may be just above the text or its container, separated by a byline or similar.
    if any(
        headline_idx in range(first - MAX_HEADLINE_DISTANCE, first)
        for first in (region[0], start)
    ):
        region = sorted({headline_idx, *region})
    return [i for i in region if not _is_boilerplate(lines[i])]


def extract_article_text(html: str) -> str:
    """Return a page's article as whitespace-normalized text blocks separated by blank lines."""
    lines = HtmlLineParser().read(html.removeprefix("\N{BYTE ORDER MARK}"))
    headline_idx = _find_headline(lines)
    char_counts = _weighted_char_counts(lines, headline_idx)
    if not char_counts.any():
        return ""
    in_cluster, is_dense = _classify_by_density(lines, char_counts)
    if headline_idx is not None:
        # The headline indicates where the text begins but not where it ends, so also classify without it.
        is_dense |= _classify_by_density(lines, _weighted_char_counts(lines, None))[1]
    region = _find_content_region(
        lines, char_counts * in_cluster, is_dense, headline_idx
    )

    # If the article is mostly paragraphs, treat bare divs between them as site boilerplate.
    div_indices = {i for i in region if _is_nested_div(lines[i].element)}
    if 2 * char_counts[list(div_indices)].sum() < char_counts[region].sum():
        region = [i for i in region if i not in div_indices]
    text_indices = {i for i in region if not _is_link_heavy(lines[i])}
    span = range(min(text_indices, default=0), max(text_indices, default=0))
    selected = (
        i
        for i in region
        if i in text_indices
        or lines[i].element.tag in (PROSE_TAGS if i in span else {"h1"})
    )
    return "\n\n".join(lines[i].text for i in selected)


def extract_main_text(
    pages_df: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add a column with the main text of each full HTML page, without a shuffle.

    Pages that are null, empty or have no article produce an empty string. Rows are processed independently,
    so duplicates are preserved and empty input gives empty output. Other columns pass through unchanged,
    including nulls; an existing ``output_col`` is overwritten.
    """
    configure_workers(pages_df.sparkSession)

    @arrow_udf("string")
    def extract_text_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_article_text(page.decode(errors="replace"))
                for page in iter_binary_values(pages)
            ],
            pa.string(),
        )

    return pages_df.withColumn(output_col, extract_text_udf(utf8(html_col)))
