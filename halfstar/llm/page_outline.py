"""Extract the text blocks of an HTML page and hash the subtree of each block element.

The parser tolerates malformed markup as a browser does, and runs in one pass without recursion.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Bit flags for an element's semantic role, inferred from its markup.
PLAIN, ARTICLE, MAIN, CONTENT, TITLE, HEADER, FURNITURE, SILENT = (
    1 << n for n in range(8)
)

BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
BREAK_TAGS = frozenset(("br", "hr", "body", "html"))
HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Maps elements with an optional end tag to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr", "tbody", "tfoot"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr", "tbody", "tfoot"}),
}
TAG_ROLES = {
    "article": ARTICLE,
    "main": MAIN,
    "h1": TITLE,
    "header": HEADER,
    **dict.fromkeys(("aside", "dialog", "footer", "form", "menu", "nav"), FURNITURE),
    **dict.fromkeys(
        ("audio", "button", "canvas", "select", "svg", "template", "video"), SILENT
    ),
}
# Words in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog foot footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Words indicating that a name describes the page, not the element, e.g. has-sidebar or tag-social.
QUALIFIER_WORDS = frozenset("category has layout no open tag with without".split())
CONTENT_NAMES = frozenset("article content entry main main-content post story".split())

MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z)) | [!?][^>]*>?
           | (?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s/>])
             .*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
           | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*)
             (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
IRREGULAR_WHITESPACE_PATTERN = re.compile(r"\s(?:\s+|(?<! ))")
# Truncate to eight digits, already past the Unicode range, since int() rejects very long strings.
DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    """An HTML element spanning the text blocks from ``first`` to ``end`` (exclusive).

    ``kind`` is a grouping key shared by similar siblings, ``own_chars`` counts characters outside
    links and child elements, and ``holds`` is a bitmask of all descendant roles. ``digest`` hashes
    tags and text but not attributes, so a menu's hash is the same whichever item is highlighted.
    """

    tag: str
    role: int
    kind: tuple
    first: int
    end: int = 0
    own_chars: int = 0
    holds: int = 0
    digest: int = 0


@dataclass
class Outline:
    """Non-empty text ``blocks`` in document order, and their enclosing elements in post-order."""

    blocks: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_outline(html: str) -> Outline:
    """Parse a page, decoding HTML entities and collapsing and trimming each block's whitespace."""
    parser, position = _OutlineParser(), 0
    for token in MARKUP_PATTERN.finditer(html):
        if token.start() > position:
            parser.add_text(html[position : token.start()])
        position = token.end()
        _, slash, tag, attributes = token.groups()
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(html[position:])
    while parser.stack:
        parser.pop()
    return parser.outline


class _OutlineParser:
    def __init__(self) -> None:
        self.outline = Outline()
        self.open_tags = Counter()
        self.stack = [(Element("", PLAIN, (), 0), xxhash.xxh3_64(), PLAIN)]
        self.run = []
        self.run_link_chars = 0
        self.in_link = False

    def add_text(self, text: str) -> None:
        _, _, open_roles = self.stack[-1]
        if not open_roles & SILENT:
            if "&" in text:
                text = unescape(DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
            self.run.append(text)
            self.run_link_chars += len(text) * self.in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = True
        elif tag in BREAK_TAGS:
            self._end_block()
        elif tag in BLOCK_TAGS:
            self._end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self.stack[-1][0].tag, ()):
                self.pop()
            self._push(tag, _classify_element(tag, attributes), attributes)
        elif tag in TAG_ROLES and not attributes.endswith("/"):
            self._push(tag, SILENT, attributes)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.open_tags[tag]:
            while self.pop().tag != tag:
                pass
        elif tag in BLOCK_TAGS or tag in BREAK_TAGS:
            self._end_block()

    def pop(self) -> Element:
        element, hasher, open_roles = self.stack[-1]
        if not open_roles & SILENT:
            self._end_block()
        self.stack.pop()
        self.open_tags[element.tag] -= 1
        element.end, digest = len(self.outline.blocks), hasher.digest()
        if element.end > element.first:
            element.digest = int.from_bytes(digest, "big", signed=True)
            self.outline.elements.append(element)
            for parent, parent_hasher, _ in self.stack[-1:]:
                parent.holds |= element.holds | element.role
                parent_hasher.update(digest)
        return element

    def _push(self, tag: str, role: int, attributes: str) -> None:
        parent, _, open_roles = self.stack[-1]
        if role == HEADER:
            role = PLAIN if open_roles & (ARTICLE | MAIN) else FURNITURE
        sibling_key = (len(self.stack), parent.first, tag, attributes)
        element = Element(tag, role, sibling_key, len(self.outline.blocks))
        self.stack.append(
            (element, xxhash.xxh3_64(f"<{tag}>".encode()), open_roles | role)
        )
        self.open_tags[tag] += 1

    def _end_block(self) -> None:
        if self.run and (
            text := IRREGULAR_WHITESPACE_PATTERN.sub(" ", "".join(self.run)).strip()
        ):
            element, hasher, _ = self.stack[-1]
            hasher.update(f"{text}\n".encode())
            element.own_chars += max(len(text) - self.run_link_chars, 0)
            self.outline.blocks.append(text)
            self.outline.link_chars.append(self.run_link_chars)
        self.run, self.run_link_chars = [], 0


def _classify_element(tag: str, attributes: str) -> int:
    role = TAG_ROLES.get(tag, PLAIN)
    if not attributes or role in (MAIN, FURNITURE) or tag in HEADING_TAGS:
        return role
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return FURNITURE
    if attrs.get("role") in ("article", "main"):
        return TAG_ROLES[attrs["role"]]
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    word_sets = [
        {word.lower() for word in NAME_WORD_PATTERN.findall(name)} for name in names
    ]
    words = set().union(
        *(word_set for word_set in word_sets if word_set.isdisjoint(QUALIFIER_WORDS))
    )
    if not words.isdisjoint(BOILERPLATE_WORDS):
        return FURNITURE
    if role == PLAIN and "header" in words:
        return HEADER
    return CONTENT if role == PLAIN and not CONTENT_NAMES.isdisjoint(names) else role
