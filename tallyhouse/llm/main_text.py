"""Main text extraction from web pages using tag-path ratios.

An article's paragraphs share a few root-to-leaf tag paths, and those paths contain long, punctuated text. Text length
and punctuation are summed per path, converted to ratios, and fused into one score. Smoothing over neighbouring paths
boosts the article's headings, lists and quotations, and a threshold selects the paths whose blocks are kept (based on
Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios", CIKM 2013). Pages are independent, so there is no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import partial
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_python_strings, make_text_udf
from tallyhouse.llm.html_blocks import (
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    TextBlock,
    ParsedPage,
    TagPath,
)

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination search login
    header masthead banner topbar footer contentinfo copyright byline tags
    sidebar side aside complementary widget related recommended share sharing social
    notice alert cookie cookies consent dialog modal popup newsletter subscribe signup
    ad ads advert adverts advertisement advertising promo sponsor sponsored
    comment comments reply replies responses discussion""".split()
)
_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?…。，、；：！？।،؟]")

# Score multipliers for paths inside an article element, and in the container that holds the page title.
_ARTICLE_WEIGHT, _TITLE_WEIGHT = 4, 3
# Fraction of a container's score propagated to others in the same article, and to its parent and child containers.
_ARTICLE_SMOOTHING, _PAGE_SMOOTHING = 0.6, 0.2
# A title is kept if a selected block follows within this many blocks, which allows for a date or byline in between.
_MAX_TITLE_DISTANCE = 3
_MAX_LINK_DENSITY = 0.6


def extract_main_text(pages: DataFrame, threshold: float = 0.45) -> DataFrame:
    """Add ``text``: the article in each page's ``html``, without menus, notices, adverts, forms, code or comments.

    Character references are decoded, whitespace within a block is collapsed, and each block becomes one line.
    A path is kept if its smoothed score is at least ``threshold`` times the highest score. The text is empty if the
    HTML is null or has no article. Rows are processed independently, so ids and duplicates do not affect the result.
    """
    return pages.withColumn(
        "text",
        make_text_udf(partial(_extract_main_text_batch, threshold), "string")(
            F.col("html")
        ),
    )


def _extract_main_text_batch(threshold: float, pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_page_text(html, threshold) for html in to_python_strings(pages)],
        pa.string(),
    )


def extract_page_text(html: str, threshold: float = 0.45) -> str:
    """Extract the main text from a single HTML page."""
    page = ParsedPage(html)
    layout = _PageLayout(page)
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        if block.path not in layout.furniture:
            blocks_by_path[block.path].append(block)
    link_heavy_paths = {
        path for path, blocks in blocks_by_path.items() if _is_mostly_links(*blocks)
    }
    scores = _smooth_scores(
        {path: _compute_fused_score(blocks) for path, blocks in blocks_by_path.items()},
        layout,
    )
    min_score = threshold * max(scores.values(), default=0)
    selected = [
        scores.get(block.path, 0) >= min_score > 0
        and not (block.path in link_heavy_paths and _is_mostly_links(block))
        for block in page.blocks
    ]
    for i, (path, _, _) in enumerate(page.blocks):
        if path.tag == "h1" and (
            path in layout.article or path not in layout.furniture
        ):
            selected[i] = any(selected[i : i + _MAX_TITLE_DISTANCE + 1])
    return "\n".join(block.text for block, keep in zip(page.blocks, selected) if keep)


class _PageLayout:
    """Structural classification of a page's tag paths.

    ``furniture`` is the set of boilerplate paths. ``article`` maps a path to its enclosing article, if any. ``box``
    maps a path to its container: the innermost element used for page layout rather than for structuring body text.
    """

    def __init__(self, page: ParsedPage):
        char_counts = Counter()
        block_counts = Counter(block.path for block in page.blocks)
        for block in page.blocks:
            char_counts[block.path] += len(block.text) - block.linked_chars
        title_or_main_paths = {
            path for path in page.paths if path.tag in ("h1", "main")
        }
        for path in reversed(page.paths):
            char_counts[path.parent] += char_counts[path]
            if path in title_or_main_paths:
                title_or_main_paths.add(path.parent)
        compound_paths = {path.parent for path in page.paths} | {
            path for path in block_counts if block_counts[path] > path.elements
        }
        cells = [path for path in page.paths if path.tag == "td"]
        layout_tables = {cell.parent.parent for cell in cells if cell in compound_paths}
        compound_paths.update(
            cell for cell in cells if cell.parent.parent in layout_tables
        )
        title_parents = {
            path.parent
            for path in page.paths
            if path.tag == "h1" and path.parent.parent
        }

        self.furniture = set()
        self.article = {}
        self.box = {}
        for path in page.paths:
            has_boilerplate_marker = (
                path.tag in _BOILERPLATE_TAGS
                or not _BOILERPLATE_NAMES.isdisjoint(path.names)
            )
            is_page_wrapper = (
                path in title_or_main_paths
                and 2 * char_counts[path] > char_counts[None]
            )
            if (
                path.parent in self.furniture
                or has_boilerplate_marker
                and not is_page_wrapper
            ):
                self.furniture.add(path)
            if path.parent in self.article or path.tag == "article":
                self.article[path] = self.article.get(path.parent, path)
            # Inside an article, plain divs act as paragraphs. Outside it, sections and table cells act as containers.
            if path in self.article or self.box.get(path.parent) in title_parents:
                is_plain_div = (
                    path.tag == "div"
                    and path not in compound_paths
                    and (path.elements > 1 or not path.is_named)
                )
                is_body_text = path.tag in TEXT_BLOCK_TAGS or is_plain_div
            else:
                is_body_text = path.tag in TEXT_BLOCK_TAGS and not (
                    path.tag in ("td", "section") and path in compound_paths
                )
            self.box[path] = self.box[path.parent] if is_body_text else path


def _smooth_scores(
    fused_scores: dict[TagPath, float], layout: _PageLayout
) -> dict[TagPath, float]:
    """Combine each path's score with the others in its container and a fraction of those in related containers."""
    box_scores = Counter()
    title_boxes = {layout.box[path] for path in fused_scores if path.tag == "h1"}
    for path, score in fused_scores.items():
        box = layout.box[path]
        weight = (_ARTICLE_WEIGHT if path in layout.article else 1) * (
            _TITLE_WEIGHT if box in title_boxes else 1
        )
        # Normalize by element count: an article is one container, while comments and teasers are many with one path.
        box_scores[box] += weight * score / box.elements

    neighbour_scores = Counter()
    article_scores = Counter()
    for box in dict.fromkeys(layout.box.values()):
        if parent_box := layout.box.get(box.parent):
            neighbour_scores[box] += _PAGE_SMOOTHING * box_scores[parent_box]
            neighbour_scores[parent_box] += _PAGE_SMOOTHING * box_scores[box]
        if box in layout.article:
            article_scores[layout.article[box]] += _ARTICLE_SMOOTHING * box_scores[box]
    smoothed_scores = {
        box: max(score + neighbour_scores[box], article_scores[layout.article.get(box)])
        for box, score in box_scores.items()
    }
    return {path: smoothed_scores[layout.box[path]] for path in fused_scores}


def _compute_fused_score(blocks: list[TextBlock]) -> float:
    """Score a path by its non-link text length, weighted by its text and punctuation per block."""
    text = "".join(block.text for block in blocks)
    num_chars = len(text) - sum(block.linked_chars for block in blocks)
    num_punctuation = len(_PUNCTUATION_PATTERN.findall(text))
    return (
        num_chars
        * log2(2 + num_chars / len(blocks))
        * log2(2 + num_punctuation / len(blocks))
    )


def _is_mostly_links(*blocks: TextBlock) -> bool:
    return (
        sum(
            block.linked_chars - _MAX_LINK_DENSITY * len(block.text) for block in blocks
        )
        > 0
    )
