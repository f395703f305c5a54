"""A lenient HTML parser for text extraction that produces a tree of block elements and the text in document order."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html import unescape
from itertools import pairwise

from xxhash import xxh3_64_intdigest

# Tag categories, based on the HTML standard.
_SKIPPED_CONTENT_TAGS = "script|style|title|textarea|noscript|template|iframe|svg"
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd tr".split())
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside caption center details dialog div dl fieldset figcaption figure footer form header hgroup "
    "legend main menu nav ol search section summary table tbody td tfoot th thead ul".split()
)
_LINE_BREAK_TAGS = frozenset(["br", "hr"])
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Other block tags only close an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Page parts inferred from markup. ASIDE never contains the article, while FURNITURE (boilerplate) may wrap it.
MAIN = "main"
ARTICLE = "article"
ASIDE = "aside"
FURNITURE = "furniture"
_PART_BY_TAG_OR_ROLE = {
    "main": MAIN,
    "article": ARTICLE,
    **dict.fromkeys(
        "nav aside footer dialog navigation complementary contentinfo alertdialog".split(),
        ASIDE,
    ),
    **dict.fromkeys(
        "header form menu search button select video audio banner menubar alert".split(),
        FURNITURE,
    ),
}
# Keywords that commonly identify these parts in class names and IDs.
_ASIDE_WORDS = frozenset(
    "comment commentlist comments disqus replies related recommended teaser".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies copyright footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# Ignore state, modifier and taxonomy classes, which do not describe an element's role, and article header classes.
_IGNORED_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:(?:has|no|is|tag|category)|(?:post|entry|article|story)(?=[-_]+header))[-_]\S*"
    r"|with(?:out)?[-_]\S*|(?<![a-z])[a-z]+[-_](?:open|closed|enabled)\b"
)

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:({_SKIPPED_CONTENT_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_LETTERS = re.compile("[a-z]+")
_SERIAL = re.compile("(?<=[-_])[0-9]+|[0-9]{4,}")


class Element:
    """A block element. `key` hashes its DOM path and is stable across pages that share a template along that path.

    Plain paragraphs, headings and list items under the same parent share one key, since their count varies by page.
    """

    __slots__ = (
        "tag",
        "label",
        "part",
        "parent",
        "key",
        "children",
        "chars",
        "link_chars",
        "nested",
    )

    def __init__(self, tag: str, label: str, part: str | None, parent: Element | None):
        self.tag = tag
        self.label = label
        self.part = part
        self.parent = parent
        self.children: dict[str, int] = {}
        self.key = self.chars = self.link_chars = self.nested = 0
        if parent:
            sibling_idx = parent.children[label] = (
                1 if label == "prose" else parent.children.get(label, 0) + 1
            )
            self.key = fingerprint(f"{parent.key} {label} {sibling_idx}")


class Page:
    """A parsed page. `elements` lists the blocks, parents first, and `lines` holds each line's (element, text) pairs.

    An element's `chars` and `link_chars` count the characters in its entire subtree.
    """

    def __init__(self, html: str):
        self.elements = [Element("", "", None, None)]
        self.lines: list[list[tuple[Element, str]]] = [[]]
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._link_in = None

        tokens = _MARKUP.split(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        self._text(tokens[0])
        for closing, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars

    def branches(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements that match `predicate` and all their descendants."""
        selected = set()
        for element in self.elements:
            if element.parent in selected or predicate(element):
                selected.add(element)
        return selected

    def _text(self, text: str) -> None:
        chars = len(text.strip())
        if chars or self.lines[-1]:
            self.lines[-1].append((self._current, text))
            self._current.chars += chars
            self._current.link_chars += chars if self._link_in else 0

    def _break_line(self) -> None:
        if self.lines[-1]:
            self.lines.append([])

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IGNORED_TAGS:
            return
        if tag in _LINE_BREAK_TAGS:
            return self._break_line()
        label, part = _classify_element(tag, attributes)
        if tag in _BLOCK_TAGS:
            self._break_line()
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
        if tag in _BLOCK_TAGS or part and not attributes.endswith("/"):
            self._current = Element(tag, label, part, self._current)
            self.elements.append(self._current)
            self._open_tags[tag] += 1
        elif tag == self._current.tag:
            self._current.nested += 1
        if tag == "a" and "href" in attributes.lower():
            self._link_in = self._current

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_in = None
        if tag in _BLOCK_TAGS:
            self._break_line()
        if tag == self._current.tag and self._current.nested:
            self._current.nested -= 1
        elif self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open_tags[closed.tag] -= 1
        if self._link_in is closed:
            self._link_in = None
        return closed.tag


def fingerprint(text: str) -> int:
    return xxh3_64_intdigest(text.encode(errors="replace")) >> 1


def normalize_line(text_nodes: list[str]) -> str:
    """Join text nodes into a line, decoding HTML character references and collapsing whitespace."""
    return " ".join("".join(map(unescape, text_nodes)).split())


def _extract_class_words(class_names: str) -> list[str]:
    """Split non-ignored class names into words, adding joined bigrams so that `side-bar` also yields `sidebar`."""
    words = _LETTERS.findall(_IGNORED_CLASS_PATTERN.sub("", class_names))
    return [*words, *map("".join, pairwise(words))]


def _classify_element(tag: str, attributes: str) -> tuple[str, str | None]:
    """Return an element's label, with serial numbers normalized, and the page part inferred from its markup."""
    part = _PART_BY_TAG_OR_ROLE.get(tag)
    if not attributes or tag == "a" and attributes.count("=") == 1:
        return "prose" if tag in _PROSE_TAGS else tag, part

    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{attr_values.get('class', '')} {'' if tag in _PROSE_TAGS else attr_values.get('id', '')}".strip()
    names = _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
    words = _extract_class_words(names)
    part = _PART_BY_TAG_OR_ROLE.get(attr_values.get("role", "").lower(), part)
    if "hidden" in attr_values or _INVISIBLE.search(
        attr_values.get("style", "").lower()
    ):
        part = FURNITURE
    elif tag in _BLOCK_TAGS and part != MAIN and not _ASIDE_WORDS.isdisjoint(words):
        part = ASIDE
    elif not part and not _BOILERPLATE_WORDS.isdisjoint(words):
        part = FURNITURE
    elif attr_values.get("itemprop", "").lower() == "articlebody":
        part = ARTICLE
    return (
        f"{tag} {_SERIAL.sub('0', names)}"
        if names
        else "prose" if tag in _PROSE_TAGS else tag
    ), part
