"""Weight HTML elements as main content, peripheral content or boilerplate from their markup."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import dropwhile

from threadlake.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Weight for text that counts only when surrounded by higher-scoring content.
MIN_CONTENT_WEIGHT = 0.01
_OUTSIDE_ARTICLE_WEIGHT = 0.2

# Boilerplate indicators: tags, ARIA roles, and keywords in classes and IDs.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright discussion foot footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# A boilerplate keyword may have a position prefix (as in "topnav") and a container suffix.
_POSITION_WORDS = "bottom left main page right site sub top".split()
_CONTAINER_WORDS = (
    "area bar block box container links list section slot wrap wrapper".split()
)
_BOILERPLATE_NAME = re.compile(
    f"(?:{'|'.join(_POSITION_WORDS)})?(?:{'|'.join(sorted(_BOILERPLATE_WORDS))})(?:{'|'.join(_CONTAINER_WORDS)})?"
)
# Generic words with no topical meaning: "share-buttons" is boilerplate, "market-share" is not.
_LAYOUT_WORDS = frozenset(_POSITION_WORDS + _CONTAINER_WORDS) | frozenset(
    "article articles body button buttons card content cta entry form icons inline inner item "
    "items module panel post posts stories text thread title tools unit".split()
)
_COMMENT_WORDS = frozenset("comment comments replies reply".split())
_NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
_MAX_LABEL_WORDS = 2
_MAX_BYLINE_WORDS = 8


def role_weights(page: Page) -> dict[Element, float]:
    """Weight each element: 0 in boilerplate (menus, forms), below 1 outside a marked-up article."""
    root = page.elements[0]
    wrappers = _find_article_wrappers(page)
    weights = {root: 1.0}
    priorities = {root: 0}
    user_comments = _find_user_comments(page)
    article_elements = _find_article_elements(page, wrappers)
    headings = _find_leading_headings(page)
    for element in page.elements[1:]:
        parent, names = element.parent, _tokenize_attributes(element)
        words = {word for name in names for word in name}
        if element in article_elements:
            names = [
                name
                for name in names
                if _is_generic_name(element, name, headings.get(element))
            ]
        priorities[element] = max(priorities[parent], _content_priority(element))
        is_nested_article = (
            element.tag == "article" and priorities[parent] == priorities[element]
        )
        likely_boilerplate = (
            is_nested_article
            or element in user_comments
            or _looks_like_boilerplate(element, names)
        )
        weights[element] = weights[parent]
        if (
            element.tag in _BOILERPLATE_TAGS
            or element.attributes.get("role") in _BOILERPLATE_ROLES
        ):
            weights[element] = 0
        elif likely_boilerplate and element not in wrappers:
            weights[element] = 0
        elif "header" in words | {element.tag} and element not in wrappers:
            weights[element] *= 0 if parent is root else MIN_CONTENT_WEIGHT

    content_elements = [
        block.element for block in page.blocks if weights[block.element]
    ]
    max_priority = max((priorities[element] for element in content_elements), default=0)
    has_title = any(
        element.tag == "h1" and priorities[element] == max_priority
        for element in content_elements
    )
    outside_weight = MIN_CONTENT_WEIGHT if has_title else _OUTSIDE_ARTICLE_WEIGHT
    return {
        element: weight * (1 if priorities[element] == max_priority else outside_weight)
        for element, weight in weights.items()
    }


def _content_priority(element: Element) -> int:
    """Return 2 for an ``article``, 1 for a ``main`` tag or role, and 0 otherwise."""
    if element.tag == "article":
        return 2
    return int(element.tag == "main" or element.attributes.get("role") == "main")


def _looks_like_boilerplate(element: Element, names: list[list[str]]) -> bool:
    is_form_or_hidden = (
        element.tag == "form" or element.attributes.get("aria-hidden") == "true"
    )
    return is_form_or_hidden or any(
        _BOILERPLATE_NAME.fullmatch(word) for name in names for word in name
    )


def _is_generic_name(
    element: Element, name_words: list[str], heading_words: list[str] | None
) -> bool:
    """Return whether a name has only boilerplate and layout words and is not the heading's slug."""
    id_words = _tokenize_name(element.attributes.get("id") or "")
    if name_words == heading_words and (
        name_words == id_words or element.tag == "section"
    ):
        return False
    return all(
        word in _LAYOUT_WORDS or _BOILERPLATE_NAME.fullmatch(word)
        for word in name_words
    )


def _find_article_elements(page: Page, wrappers: set[Element]) -> set[Element]:
    """Return the descendants of an article or its innermost wrapper.

    If that wrapper is the body, only its sections and headings (and their descendants) qualify.
    """
    root, article_elements = page.elements[0], set()
    innermost_wrappers = wrappers - {element.parent for element in wrappers}
    for element in page.elements[1:]:
        parent = element.parent
        is_candidate = (
            parent is not root
            or element.tag == "section"
            or element.tag in HEADING_TAGS
        )
        if (
            parent in article_elements
            or parent.tag == "article"
            or (parent in innermost_wrappers and is_candidate)
        ):
            article_elements.add(element)
    return article_elements


def _find_leading_headings(page: Page) -> dict[Element, list[str]]:
    """Map each element to the words of its leading heading, if any.

    A heading such as "3 Comments" introduces user comments, so it is ignored unless it has sibling
    paragraphs.
    """
    headings = {}
    paragraph_parents = {
        block.element.parent for block in page.blocks if block.element.tag == "p"
    }
    for block in page.blocks:
        element, words = block.element, []
        if element.tag in HEADING_TAGS:
            words = _tokenize_name(block.text)
            if (
                _COMMENT_WORDS.intersection(words)
                and element.parent not in paragraph_parents
            ):
                words = []
        while element and element not in headings:
            headings[element] = words
            element = element.parent
    return headings


def _tokenize_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _tokenize_attributes(element: Element) -> list[list[str]]:
    """Tokenize each ``class``, ``id`` and ``itemprop`` value, and the ``aria-label`` if short."""
    keys = ("class", "id", "itemprop")
    names = " ".join(element.attributes.get(key) or "" for key in keys).split()
    label_words = (element.attributes.get("aria-label") or "").split()
    names += [" ".join(label_words)] if 0 < len(label_words) <= _MAX_LABEL_WORDS else []
    return [
        _tokenize_name(name)
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
    ]


def _find_user_comments(page: Page) -> set[Element]:
    """Detect user comments by structure: consecutive divs, each with a short byline and then text.

    Only divs after the first paragraph following the title qualify, so an article made up entirely
    of such divs is preserved.
    """
    after_title = dropwhile(lambda block: block.element.tag != "h1", page.blocks)
    blocks = list(dropwhile(lambda block: block.element.tag != "p", after_title))
    first_index, last_index = {}, {}
    for index, block in enumerate(blocks):
        first_index.setdefault(block.element, index)
        last_index[block.element] = index
    for element in page.elements[:0:-1]:
        if element in first_index:
            first_index[element.parent] = min(
                first_index[element], first_index.get(element.parent, len(blocks))
            )
            last_index[element.parent] = max(
                last_index[element], last_index.get(element.parent, 0)
            )

    divs_with_byline = {
        (element.path, start): element
        for element, start in first_index.items()
        if element.tag == "div"
        and _is_byline(blocks[start], blocks[last_index[element]])
    }
    lead_paragraph_paths = {
        element.path for element, start in first_index.items() if start == 0
    }
    user_comments = set()
    for element in divs_with_byline.values():
        next_div = divs_with_byline.get((element.path, last_index[element] + 1))
        if next_div and element.path not in lead_paragraph_paths:
            user_comments |= {element, next_div}
    return user_comments


def _is_byline(first_block: Block, last_block: Block) -> bool:
    """Return whether an element's first block looks like an author byline for its last block."""
    return (
        first_block.element.path != last_block.element.path
        and {first_block.element.tag, last_block.element.tag} <= {"div", "p"}
        and first_block.text.count(" ") < _MAX_BYLINE_WORDS
        and not first_block.text.endswith((".", "!", "?"))
    )


def _find_article_wrappers(page: Page) -> set[Element]:
    """Return the elements that enclose the article, regardless of class or ID."""
    prose_lengths = Counter()
    subtree_tags = defaultdict(set)
    for block in page.blocks:
        if block.element.tag not in HEADING_TAGS:
            prose_lengths[block.element] += len(block.text) * (1 - block.link_share)
    for element in page.elements[:0:-1]:
        subtree_tags[element] |= {element.tag} & {"main", "article", "h1"}
        subtree_tags[element.parent] |= subtree_tags[element]
        prose_lengths[element.parent] += prose_lengths[element]
    return {
        element
        for element, tags in subtree_tags.items()
        if "main" in tags
        or (
            "h1" in tags
            and (
                "article" in tags
                or 2 * prose_lengths[element] > prose_lengths[page.elements[0]]
            )
        )
    }
