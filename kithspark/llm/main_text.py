"""Extract the main text of web pages using text-to-tag ratios.

Main content has a high text-to-tag ratio. Each line's ratio is weighted by markup hints, the ratios are
smoothed with a Gaussian kernel, and a threshold splits them into two clusters. The content region spans
the elements that contain the high cluster, which preserves an article's short paragraphs, links and
headings, and extends back to its headline. Within the region, only elements explicitly marked as
boilerplate are dropped, such as a ``nav``, a form or a block named exactly "ad".
"""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithspark.llm.html_lines import HEADING_TAGS, Line, LineParser

# Weights for text inside a link, inside an element whose name suggests boilerplate, inside a layout
# element, or outside the most specific element that the page marks as its content.
LINK_WEIGHT = 0.05
HINTED_WEIGHT = 0.3
LAYOUT_WEIGHT = 0.2
UNDECLARED_WEIGHT = 0.00001

_SENTENCE_END = re.compile(r"""[.!?…。！？]["'”’»)\]]*(?: |\Z)""")
_COMMENTS_TITLE = re.compile(
    r"(?i)(?:\d+ (?:comments?|responses?|repl(?:y|ies))|comments|leave a (?:comment|reply))"
    r"""(?: (?:on|to) ["“].*| \(\d+\)|:)?"""
)


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the values with a Gaussian kernel truncated at three ``sigma`` on each side."""
    radius = int(3 * sigma) + 1
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def high_cluster(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values in the upper of two clusters, with the lower centroid fixed at zero."""
    mask = values > 0
    while (next_mask := mask & (values >= values[mask].mean() / 2)).sum() < mask.sum():
        mask = next_mask
    return mask


def text_to_tag_ratio(line: Line) -> float:
    """Return the line's characters per tag, down-weighting link text."""
    return (len(line.plain) + LINK_WEIGHT * (len(line.text) - len(line.plain))) / max(
        line.n_tags, 1
    )


def _is_prose(line: Line) -> bool:
    is_sentence = len(line.plain) > 60 or _SENTENCE_END.search(line.plain) is not None
    return is_sentence and line.element.block not in HEADING_TAGS


def _is_menu_item(line: Line) -> bool:
    element = line.element
    has_links = line.plain != line.text
    return (
        has_links
        and element.block != "p"
        and not element.in_article
        and not re.search(r"\w", line.plain)
    )


def _find_article_wrappers(lines: list[Line], layout_parents: list[int]) -> set[int]:
    """Return the layout elements that wrap the article, such as a page-wide form, including the root (0).

    These are the element with a headline and the most text, plus its ancestors. If an article lies
    outside every layout element, only the root is returned.
    """
    text_lengths = Counter()
    titled_layouts = set()
    weights = [1.0]
    for line in lines:
        element = line.element
        if not element.layout and element.in_article:
            return {0}
        text_lengths[element.layout] += len(line.plain)
        if element.block in ("h1", "h2") or element.in_article:
            titled_layouts.add(element.layout)
    for parent in layout_parents[1:]:
        weights.append(
            weights[parent] * (LAYOUT_WEIGHT if parent in titled_layouts else 1)
        )
    wrappers = [
        max(
            sorted(titled_layouts | {0}),
            key=lambda layout: text_lengths[layout] * weights[layout],
        )
    ]
    while wrappers[-1]:
        wrappers.append(layout_parents[wrappers[-1]])
    return set(wrappers)


def _find_comment_section(lines: list[Line], is_candidate: list[bool]) -> range:
    """Return the line range from a title like "3 responses" that follows prose to the end of its container."""
    n_prose = 0
    for i, line in enumerate(lines):
        container = line.element.container
        # Outside a heading, a match after only one paragraph is more likely part of a byline.
        opens_block = n_prose > 1 and container > lines[i - 1].element.container
        is_title = opens_block or n_prose > 0 and line.element.block in HEADING_TAGS
        if is_title and is_candidate[i] and _COMMENTS_TITLE.fullmatch(line.text):
            # Elements are numbered in document order, so a lower id means the line is outside this container.
            outside_indices = (
                j
                for j in range(i, len(lines))
                if lines[j].element.container < container
            )
            return range(i, next(outside_indices, len(lines)))
        n_prose = (
            0
            if line.element.block == "h1"
            else n_prose + (is_candidate[i] and _is_prose(line))
        )
    return range(0)


def compute_markup_weights(lines: list[Line], layout_parents: list[int]) -> np.ndarray:
    """Return a weight for each line's ratio; lines marked as non-article content get 0."""
    wrappers = _find_article_wrappers(
        [line for line in lines if not line.element.is_foreign], layout_parents
    )
    prose_hint_ids = {
        0,
        *(
            line.element.hinted
            for line in lines
            if line.element.hinted and _is_prose(line)
        ),
    }
    elements = [line.element for line in lines]
    is_candidate = [
        not e.is_foreign and e.layout in wrappers and e.hinted in prose_hint_ids
        for e in elements
    ]
    weights = np.array(
        [
            keep * (HINTED_WEIGHT if e.hinted else 1.0)
            for e, keep in zip(elements, is_candidate)
        ]
    )
    weights[_find_comment_section(lines, is_candidate)] = 0

    # Most specific first: an article with a headline and body, any article or main element, the whole page.
    full_articles = {e.container for e in elements if e.in_article and e.block == "h1"}
    full_articles &= {e.container for e in elements if e.block not in HEADING_TAGS}
    specificity = np.array(
        [(e.container in full_articles) + (e.in_main or e.in_article) for e in elements]
    )
    return weights * np.where(
        specificity < specificity[weights > 0].max(initial=0), UNDECLARED_WEIGHT, 1
    )


def _select_content_region(
    lines: list[Line], weights: np.ndarray, dense_mask: np.ndarray
) -> list[Line]:
    """Return the lines spanning all containers with a dense line, extended back to a preceding headline."""
    dense_containers = {
        line.element.container for line, is_dense in zip(lines, dense_mask) if is_dense
    }
    lines = [line for line, weight in zip(lines, weights) if weight]
    is_content = [
        line.element.container in dense_containers and not _is_menu_item(line)
        for line in lines
    ]
    content_indices = np.flatnonzero(is_content).tolist()
    if not content_indices:
        return []
    start, block_tags = content_indices[0], [line.element.block for line in lines]
    if (
        block_tags[start] not in HEADING_TAGS
        and "h1" not in block_tags[start : content_indices[-1]]
    ):
        start = max((i for i in range(start) if block_tags[i] == "h1"), default=start)
    region = lines[start : content_indices[-1] + 1]
    return [
        line
        for line in region
        if line.element.container in dense_containers or not _is_menu_item(line)
    ]


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Extract a page's main text: one block per line, in document order, with whitespace collapsed."""
    parser = LineParser(html)
    lines = parser.lines
    weights = compute_markup_weights(parser.lines, parser.enclosing)
    if not weights.any():
        return ""
    ratios = weights * [text_to_tag_ratio(line) for line in lines]
    # Let smoothing boost a short sentence next to content, but cap labels and lines with extra markup.
    is_uncapped = (weights == 1) & [
        line.n_tags <= 2 and _is_prose(line) for line in lines
    ]
    dense_mask = high_cluster(
        np.minimum(smoothed(ratios, sigma), np.where(is_uncapped, np.inf, 2 * ratios))
    )
    return "\n".join(
        line.text for line in _select_content_region(lines, weights, dense_mask)
    )


def with_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """Replace the ``html`` column with ``text``, without a shuffle. An existing ``text`` is overwritten.

    All rows are kept, including duplicates, and empty input gives empty output. The text is empty for
    null, empty and boilerplate-only pages. Pages are never truncated, malformed markup is parsed on a
    best-effort basis, and invalid character references become U+FFFD. Regions of equal density are all
    kept. ``sigma`` is the standard deviation of the smoothing kernel, in lines.
    """
    if sigma <= 0:
        raise ValueError(f"sigma must be positive, not {sigma}")

    @F.arrow_udf("string")
    def extract_main_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py() or "", sigma) for html in html_batch],
            pa.string(),
        )

    return pages.withColumn("text", extract_main_text_udf("html")).drop("html")
