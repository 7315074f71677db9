"""Parse an HTML page into a flat list of text blocks, each with its enclosing block elements.

The parser makes a single linear-time pass and tolerates malformed markup.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Elements that end a block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is not readable page text.
_SKIPPED_TAGS = (
    "script style title textarea noscript template iframe svg select button".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tag names and class, id or role tokens that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus
    foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply respond responses share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
# Tag names and class, id or role tokens that mark an element as the article.
_ARTICLE_WORDS = frozenset("article content entry main post story".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*)
         (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_SKIPPED_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:\s|=|$)|display\s*:\s*none|aria-hidden=.true""", re.IGNORECASE
)


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """A block-level element containing the blocks with indices in ``[first, end)``.

    ``boxes`` is the ``div`` nesting depth of its text. Among the element and its ancestors,
    ``article`` is the one marked as the article, and ``fence`` is the nearest one marked as
    boilerplate (``in_furniture``) or as a form or page header (``in_frame``).
    """

    tag: str
    parent: Element | None = None
    first: int = 0
    end: int = 0
    depth: int = 0
    boxes: int = 0
    in_furniture: bool = False
    in_frame: bool = False
    article: Element | None = None
    fence: Element | None = None

    @property
    def is_suspect(self) -> bool:
        return self.in_furniture or self.in_frame

    def holds(self, block_index: int) -> bool:
        return self.first <= block_index < self.end

    def encloses(self, other: Element) -> bool:
        return self.depth <= other.depth and self.holds(other.first)


@dataclass(eq=False, slots=True)
class Block:
    """The text between two block boundaries. ``link_density`` is the fraction of it inside links."""

    number: int
    text: str
    words: int
    link_density: float
    element: Element
    parent: Element

    def is_fenced_off(self, container: Element) -> bool:
        """Check whether the block is inside boilerplate that does not also enclose ``container``."""
        return self.element.fence is not None and not self.element.fence.encloses(
            container
        )


@dataclass
class Page:
    """A parsed page: its ``<title>``, and its blocks and block elements in document order."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks, tolerating malformed markup."""
    return _BlockParser().read(html)


class _BlockParser:
    """Accumulates the text between block boundaries while tracking a stack of open block elements."""

    def __init__(self) -> None:
        root = Element("")
        self._open = [root, root]
        self._open_tags = Counter()
        self._page = Page(elements=[root])
        self._blocks = self._page.blocks
        self._parts: list[str] = []
        self._linked_chars, self._in_link = 0, False

    def read(self, html: str) -> Page:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                self._end_block()
                if closing_slash:
                    self._close(tag)
                elif tag != "hr":
                    self._start(tag, attributes)
            elif tag == "a":
                self._in_link = not closing_slash and "href" in attributes.lower()
            elif tag == "br":
                self._parts.append(" ")
            elif (
                tag in _SKIPPED_END_TAG_PATTERNS
                and not closing_slash
                and not attributes.endswith("/")
            ):
                end_tag = _SKIPPED_END_TAG_PATTERNS[tag].search(html, position)
                if tag == "title" and not self._page.title:
                    self._page.title = " ".join(
                        _safe_unescape(html[position : end_tag.start()]).split()
                    )
                position = end_tag.end()
        self._add_text(html[position:])
        self._end_block()
        for element in self._open:
            element.end = len(self._blocks)
        return self._page

    def _add_text(self, raw: str) -> None:
        text = _safe_unescape(raw)
        self._parts.append(text)
        if self._in_link:
            self._linked_chars += sum(map(len, text.split()))

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            parent, element = self._open[-2:]
            self._blocks.append(
                Block(
                    len(self._blocks), text, len(words), link_density, element, parent
                )
            )
        self._parts, self._linked_chars = [], 0

    def _close(self, tag: str) -> None:
        self._in_link = False
        while self._open_tags[tag]:
            element = self._open.pop()
            element.end = len(self._blocks)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            self._close(self._open[-1].tag)
        parent = self._open[-1]
        attributes = "" if tag == "body" else attributes
        tokens = {tag, *_tokenize_attributes(attributes)}
        is_boilerplate = bool(
            tokens & _BOILERPLATE_WORDS or _HIDDEN_PATTERN.search(attributes)
        )
        is_article = bool(tokens & _ARTICLE_WORDS)
        # Forms and page headers are usually boilerplate, but may also wrap the article.
        is_frame = (
            tag == "form" or "header" in tokens and not (parent.article or is_article)
        )
        element = Element(
            tag,
            parent=parent,
            first=len(self._blocks),
            depth=parent.depth + 1,
            boxes=parent.boxes + (tag == "div"),
            in_furniture=parent.in_furniture or is_boilerplate,
            in_frame=is_frame or parent.in_frame and not is_article,
            article=parent.article,
        )
        element.fence = element if is_boilerplate or is_frame else parent.fence
        # An ``<article>`` element takes precedence over any class name inside it.
        if is_article and not (parent.article and parent.article.tag == "article"):
            element.article = element
        self._page.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1


def _safe_unescape(raw: str) -> str:
    try:
        return unescape(raw)
    except (
        ValueError
    ):  # Raised for a numeric reference with thousands of digits; keep the raw text.
        return raw


def _tokenize_attributes(attributes: str) -> list[str]:
    """Split class, id and role values into lowercase tokens, skipping state names like ``has-sidebar``."""
    return [
        word.lower()
        for value in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
        for name in "".join(value).split()
        if not name.startswith(_STATE_PREFIXES)
        for word in _NAME_WORD_PATTERN.findall(name)
    ]
