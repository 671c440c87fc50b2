"""Extract the main text of a web page using tag path ratios.

Article text is concentrated in a few tag paths with long, well-punctuated text, while menus and
notices spread short text over many paths (Wu, Li, Hu and Wu, "Web news extraction via path ratios",
2013). The features of each path are combined into a score, which is smoothed so that an article's
short blocks inherit the score of its paragraphs. Blocks are then filtered by a threshold.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame

from threadlake.llm.frames import text_or_empty, with_computed_columns
from threadlake.llm.html_blocks import HEADING_TAGS, Block, Element, Page, parse_page
from threadlake.llm.html_roles import MIN_CONTENT_WEIGHT, role_weights

_PUNCTUATION = ",.;:!?，。；：！？、،؟।"
# Elements whose text belongs to the text flow of their parent.
_FLOW_TAGS = HEADING_TAGS | {"p", "pre"}
_CONDITIONAL_FLOW_TAGS = {
    "blockquote",
    "dd",
    "dl",
    "figure",
    "li",
    "ol",
    "section",
    "ul",
}
_OPENING_BONUS = 3


def extract_main_text(
    pages: DataFrame, html_col: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Add the main ``text`` of each full HTML page and its length in code points, ``n_chars``.

    Blocks are kept if their smoothed score is at least ``threshold`` times the page's maximum.
    They are joined by newlines, with character references decoded and whitespace collapsed. The
    text is empty if the page is null, empty or has no article. Duplicate rows are processed
    independently, and no shuffle is required.
    """

    def extract_batch(htmls: pa.Array) -> dict:
        texts = [main_text(html, threshold) for html in htmls.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_computed_columns(
        pages, text_or_empty(html_col), "text string, n_chars long", extract_batch
    )


def main_text(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single HTML page."""
    page = parse_page(html)
    weights = role_weights(page)
    scores = _smooth_scores(page, path_scores(page, weights), weights)
    min_score = threshold * max(scores, default=0)
    keep_mask = [bool(score) and score >= min_score for score in scores]
    return "\n".join(block.text for block in _drop_orphan_headings(page, keep_mask))


def path_scores(page: Page, weights: dict[Element, float]) -> dict[int, float]:
    """Score each tag path by the geometric mean of four ratios.

    The ratios are non-link text length and punctuation count, each per block and per parent
    element. Reader comments can be longer in total than the article, but they are spread over many
    parents. The paths of the paragraphs that follow the title are boosted.
    """
    char_counts = Counter()
    punct_counts = Counter()
    block_counts = Counter()
    parents = defaultdict(set)
    candidate_blocks = [block for block in page.blocks if weights[block.element]]
    for block in candidate_blocks:
        path, non_link_ratio = block.element.path, 1 - block.link_share
        char_counts[path] += non_link_ratio * len(block.text)
        punct_counts[path] += non_link_ratio * sum(map(block.text.count, _PUNCTUATION))
        block_counts[path] += 1
        parents[path].add(block.element.parent)

    def score_path(path: int) -> float:
        totals = (char_counts[path], 1 + punct_counts[path])
        counts = (block_counts[path], len(parents[path]))
        return prod(total / count for total in totals for count in counts) ** (1 / 4)

    scores = {path: score_path(path) for path in block_counts}
    return scores | {
        path: scores[path] * _OPENING_BONUS
        for path in _find_lead_paths(candidate_blocks, scores)
    }


def _find_lead_paths(blocks: list[Block], scores: dict[int, float]) -> set[int]:
    """Return the paths of the lead paragraph and of later sections under the same title.

    The title is the last ``h1`` before the top-scoring path, and the lead is the first paragraph
    after it. A lead that scores far lower and is separated from the top path by a menu is treated
    as the site's tagline and ignored.
    """
    elements = [block.element for block in blocks]
    h1_indices = [i for i, element in enumerate(elements) if element.tag == "h1"]
    if not h1_indices:
        return set()
    best_idx = max(range(len(elements)), key=lambda i: scores[elements[i].path])
    title_idx = max((i for i in h1_indices if i <= best_idx), default=h1_indices[0])
    lead_idx = next(
        (i for i in range(title_idx, len(elements)) if elements[i].tag == "p"), None
    )
    if lead_idx is None:
        return set()
    lead = elements[lead_idx]
    section = elements[lead_idx].parent
    has_low_score = _OPENING_BONUS * scores[lead.path] < scores[elements[best_idx].path]
    if has_low_score and any(block.is_menu for block in blocks[lead_idx:best_idx]):
        return set()

    title_parent = elements[title_idx].parent
    if title_parent.tag in ("header", "hgroup"):
        title_parent = title_parent.parent
    if section.parent is not title_parent:
        return {lead.path}
    paragraphs = (
        el
        for el in elements[lead_idx:]
        if el.tag == "p" and el.parent.parent is title_parent
    )
    return {el.path for el in paragraphs if el.parent.tag == section.tag}


def _drop_orphan_headings(page: Page, keep_mask: list[bool]) -> Iterator[Block]:
    """Yield the selected blocks, skipping subheadings whose parent lost all of its body text."""
    keep_flags = defaultdict(set)
    for block, keep in zip(page.blocks, keep_mask):
        if block.element.tag not in HEADING_TAGS:
            keep_flags[block.element].add(keep)
    for element in page.elements[:0:-1]:
        keep_flags[element.parent] |= keep_flags[element]
    for i, block in enumerate(compress(page.blocks, keep_mask)):
        is_subheading = i and block.element.tag in HEADING_TAGS - {"h1"}
        if not (is_subheading and keep_flags[block.element.parent] == {False}):
            yield block


def _smooth_scores(
    page: Page, scores: dict[int, float], weights: dict[Element, float]
) -> list[float]:
    """Raise each block's score to the highest score of its enclosing containers.

    A heading can also inherit the score of the text right after it. Link menus always score zero.
    """
    element_scores = _container_scores(page, scores, weights)
    for element in page.elements[1:]:
        if element.parent is not page.elements[0] or element.tag != "div":
            element_scores[element] = max(
                element_scores[element], element_scores[element.parent]
            )

    smoothed, next_score = [], 0.0
    for block in reversed(page.blocks):
        element = block.element
        if block.is_menu or not weights[element]:
            smoothed.append(0.0)
        elif element.tag in HEADING_TAGS:
            smoothed.append(
                max(
                    element_scores[element],
                    next_score * (weights[element] > MIN_CONTENT_WEIGHT),
                )
            )
            next_score = 0.0
        else:
            smoothed.append(next_score := element_scores[element])
    return smoothed[::-1]


def _container_scores(
    page: Page, scores: dict[int, float], weights: dict[Element, float]
) -> dict[Element, float]:
    """Return the highest block score in each container.

    Containers without a class or ID share a path regardless of their purpose, so the path's score
    is scaled by their text length relative to the longest. Siblings with a class or ID and the same
    path share their highest score, since some pages use the same wrapper for every paragraph, list
    and quotation.
    """
    containers = _find_containers(page)
    text_lengths = Counter()
    max_lengths = Counter()
    for block in page.blocks:
        key = (containers[block.element], block.element.path)
        text_lengths[key] += len(block.text)
        max_lengths[block.element.path] = max(
            max_lengths[block.element.path], text_lengths[key]
        )

    max_scores = defaultdict(float)
    for element in (block.element for block in page.blocks):
        container = containers[element]
        score = scores.get(element.path, 0) * weights[element]
        if not _has_class_or_id(container):
            score *= (
                text_lengths[container, element.path] / max_lengths[element.path]
            ) ** 0.75
        max_scores[container] = max(max_scores[container], score)

    named_containers = list(filter(_has_class_or_id, max_scores))
    sibling_scores = defaultdict(float)
    for el in named_containers:
        sibling_scores[el.parent, el.path] = max(
            sibling_scores[el.parent, el.path], max_scores[el]
        )
    return max_scores | {
        el: sibling_scores[el.parent, el.path] for el in named_containers
    }


def _has_class_or_id(element: Element) -> bool:
    return bool(element.attributes.keys() & {"class", "id"})


def _find_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its enclosing article, or else to the container of its text flow."""
    root = page.elements[0]
    parents = {element.parent for element in page.elements}
    wrapper_parents = {
        element.parent for element in parents - {None} if element.tag == "div"
    }
    containers = {root: root}
    for element in page.elements[1:]:
        parent_container = containers[element.parent]
        parent = element.parent
        is_paragraph_div = (
            element.tag == "div"
            and parent is not root
            and parent not in wrapper_parents
        )
        is_plain = (
            element.tag in _CONDITIONAL_FLOW_TAGS or is_paragraph_div
        ) and not element.attributes
        inherits_container = (
            parent_container.tag == "article" or element.tag in _FLOW_TAGS or is_plain
        )
        containers[element] = parent_container if inherits_container else element
    return containers
