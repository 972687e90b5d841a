"""Tokenize a web page into a flat sequence of block-level tags and the text blocks between them."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from blottermap.llm.html_markup import EndTag, StartTag, tokenize_markup

# HTML element categories. Non-block elements are treated as inline and do not create word boundaries.
PROSE_TAGS = frozenset("blockquote br dd dt figcaption h1 h2 h3 h4 h5 h6 p pre".split())
SECTION_TAGS = frozenset(
    "article aside dialog footer form header main menu nav section".split()
)
LAYOUT_TAGS = frozenset(
    """address body caption center details div dl fieldset figure hgroup hr html legend li ol summary table tbody td
    tfoot th thead tr ul""".split()
)
BLOCK_TAGS = PROSE_TAGS | SECTION_TAGS | LAYOUT_TAGS
CONTAINER_TAGS = SECTION_TAGS | {"center", "div"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
IGNORED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)

# Boilerplate indicators: the tag name, the ARIA role, or a word in the class or id attribute.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu modal nav navbar navigation newsletter notice popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())

# Score multiplier for text that contains or follows the title. A byline of a few short blocks may separate the two.
TITLE_BONUS = 5
BYLINE_CHARS = 80
MIN_BLOCK_CHARS = 25

SPACE_RUN = re.compile(r"[\t\n\v\f\r][ \t\n\v\f\r]*| [ \t\n\v\f\r]+")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Token(NamedTuple):
    """A block-level tag (with empty ``text``), or a text block with its enclosing element and ``container``.

    ``region`` is ``inside`` or ``outside`` the page's main landmark. If there is none, it is ``dense`` within the span
    of the container with the most prose, and ``sparse`` elsewhere.
    """

    tag: str
    text: str
    container: int
    is_mostly_links: bool
    region: str = ""

    @property
    def n_words(self) -> int:
        return self.text.count(" ") + 1 if self.text else 0


def tokenize(html: str, use_landmarks: bool = True) -> list[Token]:
    """Tokenize a page, decoding character references and collapsing each run of ASCII whitespace to one space.

    Hidden content is dropped, as are elements marked as boilerplate, since they can appear in the middle of an
    article. If ``use_landmarks`` is false, all sections are treated as plain ``div`` elements.
    """
    page = _PageParser(html)
    dropped = [
        elem
        for elem in page.marked
        if elem.mark == "unread" or use_landmarks and page.is_furniture(elem)
    ]
    is_dropped = page.covered_by(dropped)

    tokens, positions = [], []
    retained = (
        (pos, fragment)
        for pos, fragment in enumerate(page.pieces)
        if not is_dropped[pos]
    )
    for is_text, group in groupby(retained, lambda item: bool(item[1].text)):
        for block in [list(group)] if is_text else ([tag] for tag in group):
            pos, first = block[0]
            raw_text = "".join([fragment.text for _, fragment in block])
            text = SPACE_RUN.sub(" ", raw_text).strip(" ")
            if text or not is_text:
                tag = (
                    first.tag
                    if use_landmarks or first.tag not in SECTION_TAGS
                    else "div"
                )
                link_chars = sum(
                    [len(fragment.text) for _, fragment in block if fragment.is_link]
                )
                tokens.append(
                    Token(tag, text, first.container, 2 * link_chars > len(raw_text))
                )
                positions.append(pos)

    if article := use_landmarks and page.main_landmark(is_dropped):
        regions = (
            "inside" if article.start <= pos < article.end else "outside"
            for pos in positions
        )
    else:
        densest_span = _find_densest_span(tokens)
        regions = (
            "dense" if index in densest_span else "sparse"
            for index in range(len(tokens))
        )
    return [token._replace(region=region) for token, region in zip(tokens, regions)]


def _find_densest_span(tokens: list[Token]) -> range:
    """Return the span of the container with the most direct text, from its title or first block to its last block."""
    spans = {}
    char_counts = Counter()
    titled_containers = set()
    title_index, chars_since_title = 0, math.inf
    for index, token in enumerate(tokens):
        if not token.text:
            continue
        if token.tag == "h1":
            title_index, chars_since_title = index, 0
        if not token.is_mostly_links:
            start = spans[token.container].start if token.container in spans else index
            if chars_since_title <= BYLINE_CHARS:
                start = min(start, title_index)
                titled_containers.add(token.container)
            spans[token.container] = range(start, index + 1)
            char_counts[token.container] += len(token.text)
        if token.tag != "h1":
            chars_since_title += max(len(token.text), MIN_BLOCK_CHARS)
    best = max(
        spans,
        key=lambda c: char_counts[c] * (TITLE_BONUS if c in titled_containers else 1),
        default=None,
    )
    return spans.get(best, range(0))


class _Fragment(NamedTuple):
    tag: str
    text: str = ""
    container: int = 0
    is_link: bool = False


@dataclass(slots=True)
class _Element:
    """An element spanning fragments ``[start, end)``. ``block`` is its own or nearest enclosing block-level tag."""

    name: str
    block: str
    mark: str | None
    container: int
    start: int
    end: int = 0


class _PageParser:
    """Parses a page into fragments (``pieces``) and classified elements (``marked``). Accepts malformed markup."""

    def __init__(self, html: str):
        self.pieces: list[_Fragment] = []
        self.marked: list[_Element] = []
        self._open = [_Element("", "body", None, 0, 0)]
        self._containers: dict[tuple[int, str], int] = {}
        self._depth = Counter()
        for item in tokenize_markup(html):
            match item:
                case StartTag(name, attributes):
                    self._start(name, attributes)
                case EndTag(name):
                    self._end(name)
                case text:
                    self._add_text(text)
        while len(self._open) > 1:
            self._end(self._open[-1].name)
        self._chars_before = [
            0,
            *accumulate(len(fragment.text) for fragment in self.pieces),
        ]
        self._titles_before = [
            0,
            *accumulate(fragment.tag in ("h1", "main") for fragment in self.pieces),
        ]

    def is_furniture(self, element: _Element) -> bool:
        """Return whether an element is boilerplate.

        Names such as ``has-sidebar`` can mislead, so they are ignored on elements that contain a title and more than a
        third of the text.
        """
        if element.mark != "named furniture":
            return element.mark == "furniture"
        n_chars = self._chars_before[element.end] - self._chars_before[element.start]
        return not (self._has_title(element) and 3 * n_chars > self._chars_before[-1])

    def covered_by(self, elements: list[_Element]) -> list[int]:
        """Count how many of ``elements`` contain each fragment."""
        deltas = [0] * (len(self.pieces) + 1)
        for element in elements:
            deltas[element.start] += 1
            deltas[element.end] -= 1
        return list(accumulate(deltas))

    def main_landmark(self, is_dropped: list[int]) -> _Element | None:
        """Return the longest article landmark, falling back to the longest main landmark.

        A landmark qualifies only if its title-weighted length exceeds a third of the retained non-link text.
        """
        texts = (
            "" if dropped or fragment.is_link else fragment.text
            for fragment, dropped in zip(self.pieces, is_dropped)
        )
        offsets = [0, *accumulate(len(text.strip()) for text in texts)]

        def score(element: _Element) -> int:
            return (offsets[element.end] - offsets[element.start]) * (
                TITLE_BONUS if self._has_title(element) else 1
            )

        candidates = [
            elem
            for elem in self.marked
            if elem.mark in ("article", "main") and 3 * score(elem) > offsets[-1]
        ]
        return max(
            candidates,
            key=lambda elem: (elem.mark == "article", score(elem)),
            default=None,
        )

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            if tag != "br" and self._depth["p"]:
                self._end("p")
            if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].block == tag:
                self._end(tag)
            self.pieces.append(_Fragment(tag))
        if tag not in VOID_TAGS:
            block = tag if tag in BLOCK_TAGS else self._open[-1].block
            container = self._enter_container(tag, attributes.get("class"))
            self._open.append(
                _Element(
                    tag, block, self._mark(tag, attributes), container, len(self.pieces)
                )
            )
            self._depth[tag] += 1

    def _end(self, tag: str) -> None:
        target_depth = self._depth[tag] - 1
        if target_depth < 0 and tag in BLOCK_TAGS:
            self.pieces.append(_Fragment(tag))
        while self._depth[tag] > target_depth >= 0:
            element = self._open.pop()
            element.end = len(self.pieces)
            self._depth[element.name] -= 1
            if element.mark:
                self.marked.append(element)
            if element.name in BLOCK_TAGS:
                self.pieces.append(_Fragment(element.name))

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        if text and parent.name not in IGNORED_TAGS:
            self.pieces.append(
                _Fragment(parent.block, text, parent.container, self._depth["a"] > 0)
            )

    def _has_title(self, element: _Element) -> bool:
        return self._titles_before[element.end] > self._titles_before[element.start]

    def _enter_container(self, tag: str, class_names: str | None) -> int:
        """Return the container ID for a new element's text.

        Sibling containers with the same class share an ID, as do sibling sections without a class. A table cell that
        holds paragraphs becomes a container itself.
        """
        parent, new_id = self._open[-1], len(self.pieces)
        if tag in PROSE_TAGS and parent.name == "td":
            parent.container = parent.start
        if tag not in CONTAINER_TAGS:
            return parent.container
        sibling_key = class_names or (tag if tag == "section" else None)
        return (
            self._containers.setdefault((parent.start, sibling_key), new_id)
            if sibling_key
            else new_id
        )

    def _mark(self, tag: str, attributes: dict[str, str]) -> str | None:
        if tag in ("html", "body"):
            return None
        role, words = attributes.get("role"), set()
        if attributes and not self._depth["pre"] + self._depth["code"]:
            class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
            words = {word.lower() for word in NAME_WORD.findall(class_and_id)}
        if (
            tag in IGNORED_TAGS
            or "hidden" in attributes
            or HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            return "unread"
        if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
            return "furniture"
        if "main" in (tag, role):
            return "main"
        if tag == "header" or "header" in words:
            return (
                None
                if self._depth["article"] + self._depth["main"] or words & ARTICLE_WORDS
                else "furniture"
            )
        if tag == "form" or words & BOILERPLATE_WORDS:
            return "named furniture"
        return "article" if "article" in (tag, role) else None
