"""Extract visible text from HTML as one line per block, with flags derived from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Bit flags that a line inherits from its enclosing elements.
IN_ARTICLE = 1
PROSE = 2
BOILERPLATE = 4
NAMED_BOILERPLATE = 8
IN_NAMED_WRAPPER = 16
_ARTICLE_HEADER = 32
_INVISIBLE = 64


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML element categories.
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_INVISIBLE_TAGS = _name_set("audio canvas datalist object svg template video")
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _name_set(
    "blockquote caption dd dt figcaption li p pre td th"
)
_BOILERPLATE_TAGS = _name_set("aside button dialog footer header menu nav select")
_BLOCK_TAGS = _PROSE_TAGS | _name_set(
    "address article aside body br center details dialog div dl fieldset figure footer form "
    "header hr legend main menu nav ol option section summary table tr ul"
)
_IMPLICITLY_CLOSED_TAGS = _name_set("dd dt li option td th tr")

# Keywords in a class, id or role attribute that indicate boilerplate.
_COMMENT_WORDS = _name_set("comment commentlist comments disqus replies reply respond")
_BOILERPLATE_WORDS = _COMMENT_WORDS | _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar"
)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|hidden|id|role|style", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_FLAG = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}


class Page(NamedTuple):
    title: str
    lines: list[str]
    marks: bytes


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


def _element_flags(name: str, attributes: str, flags: int) -> int:
    """Return the flags for an element's content, given the `flags` inherited from its parent."""
    words: set[str] = set()
    if _RELEVANT_ATTRIBUTE.search(attributes):
        attrs = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
        if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
            flags |= _INVISIBLE
        identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        words = {
            word.lower()
            for word in _NAME_WORD.findall(_LAYOUT_FLAG.sub("", identifiers))
        }

    if name == "main":
        return flags & _INVISIBLE | IN_ARTICLE
    if name == "article":
        if flags & NAMED_BOILERPLATE:
            flags = flags & ~NAMED_BOILERPLATE | IN_NAMED_WRAPPER
        return flags | (BOILERPLATE if words & _COMMENT_WORDS else IN_ARTICLE)
    if name in _INVISIBLE_TAGS:
        return flags | _INVISIBLE
    if name == "header" or "header" in words:
        page_header_flag = BOILERPLATE if name == "header" else NAMED_BOILERPLATE
        flags |= _ARTICLE_HEADER if flags & IN_ARTICLE else page_header_flag
    elif name in _BOILERPLATE_TAGS or words & _COMMENT_WORDS:
        flags |= BOILERPLATE
    # Some sites wrap the whole page in a form, so it is as weak a signal as a keyword match.
    if name == "form" or words & _BOILERPLATE_WORDS:
        flags |= NAMED_BOILERPLATE
    if name in _HEADING_TAGS:
        # Within an article header, only headings count as article content.
        flags &= ~_ARTICLE_HEADER
    return flags | PROSE if name in _PROSE_TAGS else flags


class _PageParser:
    """Track the stack of open elements, tolerating missing or unmatched end tags."""

    def __init__(self):
        self.lines: list[str] = []
        self.marks = bytearray()
        self._open = [("", 0)]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._line_marks = 0

    def add_text(self, text: str) -> None:
        flags = self._open[-1][1]
        if not flags & _INVISIBLE:
            if flags != self._line_marks:
                self.end_line()
                self._line_marks = flags
            self._pieces.append(unescape(text))

    def end_line(self) -> None:
        if self._pieces and (line := _normalize_whitespace("".join(self._pieces))):
            self.lines.append(line)
            self.marks.append(
                BOILERPLATE if self._line_marks & _ARTICLE_HEADER else self._line_marks
            )
        self._pieces.clear()

    def start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
            if name != "br":
                self.end("p")
        if name in _IMPLICITLY_CLOSED_TAGS and self._open[-1][0] == name:
            self.end(name)
        is_self_closing = (
            name in _VOID_TAGS or attributes.endswith("/") and name not in _BLOCK_TAGS
        )
        if not is_self_closing and name not in ("html", "body"):
            self._open.append(
                (name, _element_flags(name, attributes, self._open[-1][1]))
            )
            self._depths[name] += 1

    def end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
        depth = self._depths[name]
        while depth and self._depths[name] == depth:
            self._depths[self._open.pop()[0]] -= 1


def parse_page(html: str) -> Page:
    """Parse HTML into a `Page`, decoding character references and collapsing whitespace in lines."""
    parser, title, pos = _PageParser(), "", 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        is_end_tag, name, attributes = markup.groups("")
        name = name.lower()
        if is_end_tag:
            parser.end(name)
        elif name in _RAW_TEXT_TAGS:
            pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).start()
            if name == "title" and not title:
                title = _normalize_whitespace(unescape(html[markup.end() : pos]))
        elif name:
            parser.start(name, attributes)
    parser.add_text(html[pos:])
    parser.end_line()
    return Page(title, parser.lines, bytes(parser.marks))
