"""Markup heuristics that locate a page's main content when cross-page comparison is inconclusive."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import pairwise

from coppice.llm.dom import (
    ARTICLE,
    ASIDE,
    FURNITURE,
    MAIN,
    Element,
    Page,
    normalize_line,
)

_MAX_LINK_SHARE = 0.8
# Generic container tags. Any other element without a class or id, such as a list or a table, counts as body text.
_BOXES = ("div", "section")
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")
# Headings of comment threads and related-article lists. A bare "Comments" may be a section of the article itself.
_ASIDE_HEADING = re.compile(
    r"(\d+|readers?'?) (comments?|replies|responses?)|comments ?\(\d+\)|(leave|post) a (comment|reply)"
    r"|related (articles|posts|stories)|you (may|might) also like",
    re.IGNORECASE,
)


def find_boilerplate_elements(page: Page, template: set[Element]) -> set[Element]:
    """Return the elements to remove, starting from the `template` elements found by the site style tree.

    Adds elements marked up as navigation, ads, comments and similar, link-heavy containers, and everything outside the
    article. The body text of an explicitly declared article is kept even if it repeats across the host's pages.
    """
    heading_asides = _find_asides_by_heading(page)
    asides = page.branches(
        lambda element: element.part == ASIDE or element in heading_asides
    )
    declared = _find_declared_articles(
        [element for element in page.elements if element not in asides]
    )
    articles = declared or _find_titled_content(page, template | asides)
    inside = page.branches(articles.__contains__)
    ancestors = _with_ancestors(articles)

    def is_page_chrome(element: Element) -> bool:
        if element in ancestors:
            return False
        if element.part == FURNITURE:
            return not (declared and "header" in element.label)
        return (
            not declared
            and element.label != "prose"
            and element.link_chars > _MAX_LINK_SHARE * element.chars
        )

    outside = set(page.elements) - inside
    return (
        template - _find_body_elements(page, declared)
        | asides
        | page.branches(is_page_chrome)
        | outside
    )


def _find_asides_by_heading(page: Page) -> set[Element]:
    """Return containers that start with a comments or related-articles heading, unless they hold the title or article."""
    headings = {
        line[0][0]
        for line in page.lines
        if line
        and line[0][0].tag in _SUBHEADINGS
        and _ASIDE_HEADING.fullmatch(normalize_line([text for _, text in line]))
    }
    if not headings:
        return set()
    parents = {
        parent
        for parent, child in pairwise(page.elements)
        if child in headings and child.parent is parent
    }
    main_elements = (
        element
        for element in page.elements
        if element.tag == "h1" or element.part in (ARTICLE, MAIN)
    )
    return {parent for parent in parents if parent.tag in _BOXES} - _with_ancestors(
        main_elements
    )


def _find_declared_articles(elements: list[Element]) -> set[Element]:
    """Return the article with the page title (else the longest) and matching siblings, falling back to `MAIN`."""
    with_title = _with_ancestors(element for element in elements if element.tag == "h1")
    for part in (ARTICLE, MAIN):
        if candidates := [element for element in elements if element.part == part]:
            return _with_matching_siblings(
                max(
                    candidates,
                    key=lambda element: (element in with_title, element.chars),
                ),
                candidates,
            )
    return set()


def _find_titled_content(page: Page, removed: set[Element]) -> set[Element]:
    """Return the innermost element with a title and most of the remaining text, plus matching siblings, or the root."""
    char_counts = Counter()
    for line in page.lines:
        for element, text in line:
            char_counts[element] += len(text.strip()) * (element not in removed)
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]
    with_title = _with_ancestors(
        element.parent
        for element in page.elements
        if element.tag == "h1" and char_counts[element]
    )
    candidates = [
        element
        for element in page.elements
        if element in with_title and 2 * char_counts[element] > char_counts[None]
    ]
    return _with_matching_siblings(
        candidates[-1] if candidates else page.elements[0], page.elements
    )


def _find_body_elements(page: Page, articles: set[Element]) -> set[Element]:
    """Return the articles, the nested containers holding most of their text, and the plain blocks directly in those."""
    element_to_article = {article: article for article in articles}
    for element in page.elements:
        if article := element_to_article.get(element.parent):
            is_plain_block = (
                element.label in ("prose", element.tag) and element.tag not in _BOXES
            )
            if is_plain_block or 2 * element.chars > article.chars:
                element_to_article[element] = article
    return set(element_to_article)


def _with_matching_siblings(
    target: Element, candidates: Iterable[Element]
) -> set[Element]:
    return {
        element
        for element in candidates
        if element.parent is target.parent and element.label == target.label
    }


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
