"""Main text extraction from web pages using the line-block distribution (Chen, 2010).

With its markup stripped, a page is a list of lines in which the article is a dense region of long
lines. Summing line lengths over a sliding window gives a text density that rises sharply where the
article starts and drops to zero where it ends. Pages are often minified, so lines are derived from
the block structure rather than from line breaks in the source.
"""

import html
import math
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from itertools import accumulate, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from portcullis.llm.batches import limit_batch_bytes, values
from portcullis.llm.documents import utf8_bytes

# Matches comments, non-prose elements, declarations, and tags. Any of them may be truncated.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
    | <[!?][^>]*>?
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z]{2})")

# HTML tags grouped by their role in the page layout.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    """address blockquote br caption dd dl dt figcaption figure hr li ol p pre summary table td th
    tr ul""".split()
)
_CONTAINER_TAGS = set(
    "article aside body center details dialog div footer form header main nav section".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
_WRAPPER_TAGS = set("article div form section table td".split())
# Keywords in a class, id or role that indicate boilerplate, and names that indicate an article.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget""".split()
)
_ARTICLE_NAME_PATTERN = re.compile(
    r"(article|entry|post|story)([-_]?(body|content|text))?"
)
_MAIN_ROLE_PATTERN = re.compile(r"""\srole\s*=\s*["']?main\b""", re.IGNORECASE)
# Page-level boilerplate, which indicates that its parent wraps the page and not just an article.
_FRAME_NAME_PATTERN = re.compile("footer|header|masthead|nav|sidebar", re.IGNORECASE)
_LAYOUT_PREFIXES = ("has-", "no-", "with-", "category-", "tag-")
# Number of blank lines inserted at each boundary of a block container outside an article.
_GAP_LINES = 3


@dataclass
class _Element:
    tag: str
    offset: int
    first_line: int
    furniture: bool = False
    in_article: bool = False
    holds_blocks: bool = False
    parent_offset: int = -1
    end_line: float = math.inf
    is_main: bool = False
    is_page: bool = False


class _Line(NamedTuple):
    text: str
    link_chars: int
    in_article: bool
    is_title: bool
    number: int = -1


def _get_element_names(tag: str, attrs: dict[str, str]) -> set[str]:
    """Return an element's lowercased names, plus hyphenated forms of any camelCase names."""
    name_attrs = ["class", "role", "itemprop"]
    # Skip multi-word heading ids, which are anchors generated from the heading text.
    if tag not in _HEADING_TAGS or attrs.get("id", "").isalpha():
        name_attrs.append("id")
    raw_names = " ".join(attrs.get(attr, "") for attr in name_attrs)
    return set(
        f"{raw_names} {_CAMEL_CASE_BOUNDARY.sub('-', raw_names)}".lower().split()
    )


def _classify_element(tag: str, attributes: str, in_content: bool) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_article)`` based on an element's tag and attributes."""
    if tag in ("html", "body", "main"):
        return False, False
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = _get_element_names(tag, attrs) if attrs else ()
    semantic_names = [name for name in names if not name.startswith(_LAYOUT_PREFIXES)]
    words = {
        tag,
        *(word for name in semantic_names for word in re.findall("[a-z]+", name)),
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get(
        "style", ""
    ).lower().replace(" ", "")
    is_page_header = "header" in words and not in_content
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or is_page_header
        or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
    return is_boilerplate, tag == "article" or any(
        map(_ARTICLE_NAME_PATTERN.fullmatch, names)
    )


class _MarkupStripper:
    """Parse HTML into lines of text, tolerating unclosed tags and duplicate closing tags.

    Elements are identified by their offset in the page. Those in ``wrapper_offsets`` are not
    classified as boilerplate, regardless of their names. ``around_titles`` collects the offsets of
    the ancestors of titles that were dropped as boilerplate.
    """

    def __init__(self, page: str, wrapper_offsets: Container[int] = ()):
        self.lines: list[_Line] = []
        self.gaps: set[int] = set()
        self.containers: list[_Element] = []
        self.around_titles: set[int] = set()
        self._wrappers = wrapper_offsets
        self._open = [_Element("", -1, 0)]
        self._depths = Counter()
        self._pieces, self._link_chars = [], 0
        position = 0
        for match in _MARKUP_PATTERN.finditer(page):
            self._add_text(page[position : match.start()])
            position = match.end()
            if match["end"]:
                self._close(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"], match.start())
        self._add_text(page[position:])
        self._end_line()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].furniture:
            self._pieces.append(
                html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
            )
            self._link_chars += len(text.strip()) if self._depths["a"] else 0

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            in_article = self._open[-1].in_article
            is_title = self._depths["h1"] > 0
            self.lines.append(
                _Line(text, self._link_chars, in_article, is_title, len(self.lines))
            )
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str, offset: int) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self._end_line()
            if tag != "br":
                self._close("p")
                if tag == self._open[-1].tag and tag in ("li", "td"):
                    self._close(tag)
                self._open[-1].holds_blocks = True
        if (
            tag in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        parent = self._open[-1]
        in_content = parent.in_article or self._depths["main"] > 0
        # Inside code, a class such as "comment" is only used for syntax highlighting.
        is_code_span = tag == "span" and (self._depths["pre"] or self._depths["code"])
        is_boilerplate, in_article = _classify_element(
            tag, "" if is_code_span else attributes, in_content
        )
        is_boilerplate &= not (tag in _WRAPPER_TAGS and offset in self._wrappers)
        # By HTML convention, a nested article is a user comment.
        is_boilerplate |= tag == "article" and self._depths[tag] > 0
        # <main> does not inherit the flag: some sites wrap the page in a form or never close a menu.
        is_boilerplate |= parent.furniture and tag != "main"
        if tag == "h1" and is_boilerplate:
            ancestor_offsets = (element.offset for element in reversed(self._open))
            self.around_titles.update(
                takewhile(lambda pos: pos not in self.around_titles, ancestor_offsets)
            )
        in_article |= parent.in_article
        element = _Element(tag, offset, len(self.lines), is_boilerplate, in_article)
        if is_boilerplate:
            parent.is_page |= parent.tag != "section" and bool(
                _FRAME_NAME_PATTERN.search(tag + attributes)
            )
        elif tag in _CONTAINER_TAGS or tag == "td":
            element.parent_offset, element.is_page = parent.offset, tag == "body"
            element.is_main = tag == "main" or bool(
                _MAIN_ROLE_PATTERN.search(attributes)
            )
            self.containers.append(element)
        self._open.append(element)
        self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self._end_line()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            element = self._open.pop()
            element.end_line = len(self.lines)
            self._depths[element.tag] -= 1
            is_block_container = element.holds_blocks and (
                element.tag in _CONTAINER_TAGS or element.tag == "td"
            )
            if (
                is_block_container
                and not element.furniture
                and not self._open[-1].in_article
            ):
                self.gaps.update((element.first_line, len(self.lines)))


def _has_declared_article(lines: list[_Line]) -> bool:
    """Check whether the markup declares an article that is not just a teaser.

    Declared articles count as teasers if the title is separate from them and is followed by at
    least twice as much non-link text as they contain.
    """
    article_chars = sum(len(line.text) for line in lines if line.in_article)
    title_indices = [i for i, line in enumerate(lines) if line.is_title]
    if not title_indices or any(
        line.in_article for i in title_indices for line in lines[i : i + 2]
    ):
        return article_chars > 0
    lines_from_title = takewhile(
        lambda line: not line.in_article, lines[title_indices[0] :]
    )
    return (
        article_chars > 0
        and sum(len(line.text) - line.link_chars for line in lines_from_title)
        < 2 * article_chars
    )


def _iter_weighted_lines(parsed: _MarkupStripper) -> Iterator[tuple[_Line, int]]:
    """Yield each line with its weight, which is its length or 0 if it is not content.

    Content is the declared article or, if there is none, the lines that are not mostly links. A
    title is grouped with the line that follows it.
    """
    lines = parsed.lines
    has_article = _has_declared_article(lines)
    attach_title = False
    for i, (line, next_line) in enumerate(zip(lines, lines[1:] + lines[-1:])):
        if i in parsed.gaps and not attach_title:
            yield from [(_Line("", 0, False, False), 0)] * _GAP_LINES
        is_prose = 2 * line.link_chars < len(line.text)
        attach_title = line.is_title and is_prose and not next_line.is_title
        in_article = line.in_article or (attach_title and next_line.in_article)
        yield line, len(line.text) if (in_article if has_article else is_prose) else 0


def _find_dense_regions(
    lengths: list[int], window: int, min_chars: int
) -> Iterator[range]:
    """Yield the line ranges where the window sum stays above zero and reaches the threshold."""
    prefix_sums = list(accumulate(lengths + [0] * window, initial=0))
    window_sums = [
        prefix_sums[line + window] - prefix_sums[line]
        for line in range(len(lengths) + 1)
    ]
    threshold = min(min_chars, max(window_sums))
    start, reached_threshold = None, False
    for line, block_length in enumerate(window_sums):
        if block_length == 0:
            if reached_threshold:
                yield range(start, line)
            start, reached_threshold = None, False
        else:
            reached_threshold |= block_length >= threshold
            if start is None and lengths[line]:
                start = line


def _find_main_container(
    parsed: _MarkupStripper, line_number: int
) -> tuple[int, float]:
    """Return the start and end lines of the container of an undeclared article at ``line_number``.

    The container is the main element, or else the outermost element below page level. A top-level
    section is merged with its sibling sections.
    """
    ancestors = [
        elem
        for elem in parsed.containers
        if elem.first_line <= line_number < elem.end_line
    ]
    inside_page = list(takewhile(lambda elem: not elem.is_page, reversed(ancestors)))
    candidates = [elem for elem in ancestors if elem.is_main] or inside_page
    if not candidates:
        return line_number, line_number
    parts = [container := candidates[-1]]
    if container.tag == "section" and not container.is_main:
        sections = (elem for elem in parsed.containers if elem.tag == "section")
        parts = [
            elem for elem in sections if elem.parent_offset == container.parent_offset
        ]
    return parts[0].first_line, parts[-1].end_line


def _extract_dense_text(
    parsed: _MarkupStripper, window: int, min_chars: int, min_size_ratio: float
) -> str:
    lines = list(_iter_weighted_lines(parsed))
    lengths = [length for _, length in lines]
    spans = _find_dense_regions(lengths, window, min_chars)
    sizes = {span: sum(lengths[span.start : span.stop]) for span in spans}
    if not sizes:
        return ""
    min_size = min_size_ratio * max(sizes.values())
    title_spans = [span for span in sizes if any(lines[i][0].is_title for i in span)]
    large_spans = [span for span, size in sizes.items() if size >= min_size]
    first_span = max(title_spans, key=sizes.get, default=large_spans[0])
    start, stop = first_span.start, max(first_span.stop, large_spans[-1].stop)
    if not _has_declared_article(parsed.lines):
        longest_lines = {
            span: lines[max(span, key=lengths.__getitem__)][0] for span in sizes
        }
        container_start, container_end = _find_main_container(
            parsed, longest_lines[first_span].number
        )
        for span, longest_line in longest_lines.items():
            if (
                container_start <= longest_line.number < container_end
                and not longest_line.in_article
            ):
                start, stop = min(start, span.start), max(stop, span.stop)
    return "\n".join(line.text for line, _ in lines[start:stop] if line.text)


def extract_page_text(
    page: str, window: int = 3, min_chars: int = 120, min_share: float = 0.5
) -> str:
    """Extract the main text of a single page; see :func:`extract_main_text`."""
    parsed = _MarkupStripper(page)
    text = _extract_dense_text(parsed, window, min_chars, min_share)
    if not parsed.around_titles or any(line.is_title for line in parsed.lines):
        return text
    # Apparent boilerplate that contains every title and most of the text is an article wrapper.
    fallback_text = _extract_dense_text(
        _MarkupStripper(page, parsed.around_titles), window, min_chars, min_share
    )
    return (
        fallback_text if len(fallback_text) >= max(min_chars, 2 * len(text)) else text
    )


def extract_main_text(
    pages: DataFrame, window: int = 3, min_chars: int = 120, min_share: float = 0.5
) -> DataFrame:
    """Extract the article in each row's ``html`` into ``text``, one block per line. No shuffle.

    A region is dense if ``window`` of its lines contain at least ``min_chars`` characters, or the
    page's maximum if that is lower. The text runs from the first to the last dense region with at
    least ``min_share`` of the largest region's characters, so tied regions are all kept. If a
    region has a title, the text starts there. If no article is declared, the text also includes
    every dense region in the starting region's main container, regardless of size. Character
    references are decoded, and whitespace within a block is collapsed to single spaces.

    Pages are never truncated. Null, empty or boilerplate-only pages produce an empty string. All
    rows, including duplicates, and all columns are preserved; an existing ``text`` is overwritten.
    """
    if window < 1 or not 0 <= min_share <= 1:
        raise ValueError("window must be positive and min_share between 0 and 1")

    @arrow_udf("string")
    def extract_text_udf(raw_pages: pa.Array) -> pa.Array:
        decoded = (
            raw_page.decode("utf-8-sig", "replace") for raw_page in values(raw_pages)
        )
        texts = [
            extract_page_text(page, window, min_chars, min_share) for page in decoded
        ]
        return pa.array(texts, pa.string())

    limit_batch_bytes(pages.sparkSession)
    return pages.withColumn("text", extract_text_udf(utf8_bytes("html")))
