"""Parse a web page into text blocks, each linked to its position in the element tree.

Parsing is linear in the page size and tolerates malformed HTML: unclosed and unmatched tags are
handled roughly as they are in browsers.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements grouped by their role in the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id or role keywords that label an element as content or boilerplate.
CONTENT, BOILERPLATE = 1, -1
_TAG_LABELS = dict.fromkeys(("article", "main"), CONTENT) | dict.fromkeys(
    ("aside", "dialog", "footer", "form", "header", "menu", "nav", "search"),
    BOILERPLATE,
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disclaimer"
    " discussion foot footer gdpr header legal login masthead menu menubar modal nav navbar"
    " navigation newsletter notice pager pagination popup promo recommended related replies reply"
    " respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar"
    " topbar widget".split()
)
# Class names with these prefixes (e.g. "has-sidebar") describe the page, not the element.
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())

_MARKUP_PATTERN = re.compile(
    rf"""<(?: ({_RAW_TEXT_TAGS}) (?=[\s/>]) .*? (?: </\1(?=[\s/>])[^>]*>? | \Z )
        | (/?) ([a-z][^\s/>]*) ( (?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )* ) >?
        | !-- (?: -?> | .*? (?: --!?> | \Z ) )
        | [!?/] [^>]* >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# No valid code point needs more than eight digits, and int() rejects thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``mark`` is its own markup label; ``plain`` is its non-link text length."""

    tag: str
    parent: Element | None
    depth: int = 0
    mark: int = 0
    hidden: bool = False
    linked: bool = False
    plain: int = 0
    box: Element | None = None


@dataclass(slots=True)
class Block:
    text: str
    box: Element
    link_share: float


class Page:
    """A parsed page, with its ``elements`` in document order and its non-empty text ``blocks``."""

    def __init__(self, source: str):
        self._top = Element("", None)
        self._top.box = self._top
        self.elements, self.blocks = [self._top], []
        self._open_tags = Counter()
        self._pieces = []
        self._linked = 0

        parts = _MARKUP_PATTERN.split(source.lstrip("﻿"))
        self._add_text(parts[0])
        tags_and_texts = zip(parts[2::5], parts[3::5], parts[4::5], parts[5::5])
        for closing, tag, attributes, text in tags_and_texts:
            if closing:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if self._top.hidden:
            return
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._top.linked:
            self._linked += len(text.strip())

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._linked, len(text))
            self._top.box.plain += len(text) - link_chars
            self.blocks.append(Block(text, self._top.box, link_chars / len(text)))
        self._pieces, self._linked = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._top.box.tag
            ) == "p" or open_tag in _CLOSED_BY_SIBLING.get(tag, ()):
                self._close(open_tag)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self._close(tag)
        if tag in _VOID_TAGS or tag in _SKIPPED_TAGS and attributes.endswith("/"):
            return

        parent = self._top
        label = _TAG_LABELS.get(tag, 0)
        hidden = tag in _SKIPPED_TAGS
        in_link = parent.linked
        if attributes and tag not in ("html", "body"):
            values = {
                name.lower(): value
                for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            in_link = in_link or tag == "a" and "href" in values
            hidden |= "hidden" in values or bool(
                _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
            )
            if tag in _BLOCK_TAGS and label != BOILERPLATE:
                label = _label_from_attributes(values) or label
        hidden = hidden or parent.hidden
        self._top = element = Element(
            tag, parent, parent.depth + 1, label, hidden, in_link
        )
        element.box = element if tag in _BLOCK_TAGS else parent.box
        self.elements.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while self._open_tags.get(tag):
            element = self._top
            if element.box is element:
                # The end tag of an inline element does not close blocks opened inside it.
                if tag not in _BLOCK_TAGS and not (element.hidden or element.linked):
                    return
                self._end_block()
            self._top = element.parent
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                return


def _label_from_attributes(attributes: dict[str, str]) -> int:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = set()
    for name in names.split():
        parts = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if parts and parts[0] not in _MODIFIER_WORDS:
            words.update(parts)
    return (
        BOILERPLATE
        if words & _BOILERPLATE_WORDS
        else CONTENT if words & _CONTENT_WORDS else 0
    )
