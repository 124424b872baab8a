"""Parse HTML into text lines, one per block, each with flags derived from the markup."""

import re
from collections import Counter
from html import unescape

# Line flags, in order: marked up as boilerplate, inside an article element, inside the page's
# main content, prose, and consisting only of links.
FURNITURE = 1
ARTICLE = 2
MAIN = 4
PROSE = 8
LINK = 16

# Definite boilerplate. Not set for forms or names like "sidebar-left", which may wrap a whole page.
CERTAIN = 32

# HTML elements grouped by role.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption".split()
)
_BOILERPLATE_BLOCKS = frozenset("nav header footer aside form menu dialog".split())
_BOILERPLATE_TAGS = _BOILERPLATE_BLOCKS.union(
    "button select label svg canvas audio video".split()
)
_BLOCK_TAGS = _PROSE_TAGS.union(
    _BOILERPLATE_BLOCKS,
    "html body main article section div ul ol dl table caption tr figure hr br".split(),
    "address center details summary fieldset hgroup".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SELF_ENDING_TAGS = frozenset("li dt dd td th tr".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_CLASS_ID_ROLE_ATTRIBUTE = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(
    r"""(?:[^"']|"[^"]*+"|'[^']*+')*?\s(?:hidden(?![\w-])|style=["'][^"']*?display:\s*none)""",
    re.IGNORECASE,
)
# Truncate to eight digits, already beyond the Unicode range; thousands would make `unescape` fail.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Keywords in class names, ids and roles that commonly indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation
    menu breadcrumb breadcrumbs header masthead footer contentinfo sidebar complementary widget
    related share social cookie cookies consent notice newsletter subscribe popup modal comment
    comments reply replies""".split()
)
_MAIN_CONTENT_KEYWORDS = frozenset("main content article post entry story".split())
_MODIFIERS = frozenset("has with no without".split())


def extract_text_lines(html: str) -> tuple[list[str], list[int]]:
    """Return the visible lines in order, unescaped with whitespace collapsed, and their flags."""
    parser = _ParserState()
    parts = _MARKUP.split(html)
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag and closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_line()
    return parser.lines, parser.flags


def _content_flags(tag: str, attributes: str, parent_flags: int) -> int:
    """Compute the flags for an element's content.

    `main` resets inherited flags, since its ancestors cannot be boilerplate. Inside an article, a
    header holds the headline and is kept, while a nested article is treated as a comment or teaser.
    """
    if tag in ("html", "body", "main"):
        return MAIN * (tag == "main")
    words, standalone_words = _extract_attribute_words(attributes)
    boilerplate_markers = words & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    if parent_flags & ARTICLE:
        definite_markers = boilerplate_markers - {"header"}
        boilerplate_markers = {tag} & {"article"}
    else:
        definite_markers = boilerplate_markers & (standalone_words | {tag} - {"form"})
    flags = (
        ARTICLE * (tag == "article")
        | PROSE * (tag in _PROSE_TAGS)
        | LINK * (tag == "a")
    )
    flags |= FURNITURE * bool(boilerplate_markers) | MAIN * bool(
        words & _MAIN_CONTENT_KEYWORDS and tag in _BLOCK_TAGS
    )
    if definite_markers or _HIDDEN.match(attributes):
        flags |= FURNITURE | CERTAIN
    return parent_flags | flags


def _extract_attribute_words(attributes: str) -> tuple[set[str], set[str]]:
    """Return the words in short class, id and role names, and those that form a whole name."""
    words, standalone_words = set(), set()
    for name in (
        " ".join(_CLASS_ID_ROLE_ATTRIBUTE.findall(attributes)).split()
        if attributes
        else ()
    ):
        parts = [part.lower() for part in _NAME_PARTS.findall(name)]
        if len(parts) <= 3 and _MODIFIERS.isdisjoint(parts):
            words.update(parts)
        if len(parts) == 1:
            standalone_words.update(parts)
    return words, standalone_words


class _ParserState:
    """Tracks the stack of open elements, their content flags and the lines parsed so far."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.flags: list[int] = []
        self._stack, self._open = [("", 0)], Counter()
        self._pieces: list[tuple[str, int]] = []

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self._pop("p")
            if tag in _SELF_ENDING_TAGS and self._stack[-1][0] == tag:
                self._pop(tag)
        if tag in _VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        self._stack.append((tag, _content_flags(tag, attributes, self._stack[-1][1])))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._pop(tag)

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
        self._pieces.append((text, self._stack[-1][1]))

    def end_line(self) -> None:
        """Flush the line with the flags common to all its text, dropping inline boilerplate."""
        if not self._pieces:
            return
        common_flags = FURNITURE | CERTAIN | ARTICLE | MAIN | PROSE | LINK
        for text, flags in self._pieces:
            common_flags &= flags if text.strip() else common_flags
        exclude_mask = (FURNITURE | CERTAIN) & ~common_flags
        line_text = "".join(
            text for text, flags in self._pieces if not flags & exclude_mask
        )
        if line := " ".join(line_text.split()):
            self.lines.append(line)
            self.flags.append(
                common_flags & ~PROSE if common_flags & LINK else common_flags
            )
        self._pieces = []

    def _pop(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with its unclosed descendants."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._open[self._stack.pop()[0]] -= 1
