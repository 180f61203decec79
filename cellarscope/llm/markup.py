"""Parse an HTML page into text blocks and the element subtrees that span them."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_digest

# HTML elements, grouped by how they affect text extraction.
RAW_TAGS = "script style title textarea noscript iframe noembed noframes".split()
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote caption figcaption".split()
)
BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
WIDGET_TAGS = set("button select label svg canvas audio video object template".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | set(
        "html body main article section div center address details summary fieldset figure hgroup"
        " ul ol dl table tr br hr".split()
    )
)

# Words in a class, id or role that mark an element as boilerplate, and words that negate them.
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner"
    " nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search"
    " header masthead footer contentinfo copyright sidebar aside complementary widget related"
    " cookie cookies consent notice alert popup modal dialog newsletter subscribe signup login"
    " share sharing social comment comments reply replies".split()
)
NEGATING_WORDS = set("has with without no category tag".split())

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({"|".join(RAW_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)
    | \Z""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Character references far outside the Unicode range, with too many digits for ``unescape``.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Each start tag implicitly closes the listed open elements. Any block tag closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th")}


class Subtree(NamedTuple):
    """A block element that contains text.

    Attributes:
        start, stop: The index range of the page's blocks that the element spans.
        digest: A hash of its tag, its text and its children's digests. Attributes are excluded
            because the same menu marks a different link as active on each page.
        kind: ``article``, ``main`` or ``furniture`` (boilerplate) based on the markup, else empty.
    """

    tag: str
    start: int
    stop: int
    digest: int
    kind: str

    def holds(self, other: "Subtree") -> bool:
        """Return whether this subtree contains all blocks of ``other``."""
        return self.start <= other.start and other.stop <= self.stop


class ParsedPage:
    """Lenient HTML parser that accepts any string and closes unclosed elements.

    Attributes:
        blocks: The runs of text between block tags or line breaks, with character references
            decoded and whitespace collapsed. Scripts, styles and controls are skipped.
        link_shares: Link density of each block: the fraction of its text inside links.
        subtrees: The block elements that contain text, in post-order (children first).
    """

    def __init__(self, html: str):
        self.blocks = []
        self.link_shares = []
        self.subtrees = []
        self._stack = [("", "", 0, [])]
        self._open = Counter()
        self._text = []
        self._link_chars = 0
        self._in_link = False
        self._muted = 0
        html = _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html)
        position = 0
        for token in _TOKEN.finditer(html):
            if token.start() > position and not self._muted:
                self._text.append(unescape(html[position : token.start()]))
                self._link_chars += self._in_link and len(self._text[-1].strip())
            position = token.end()
            _, is_end_tag, tag, attributes = token.groups()
            if tag and is_end_tag:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._end_block()
        while len(self._stack) > 1:
            self._close()

    def _start_tag(self, tag: str, attributes: str) -> None:
        kind = _classify_element(tag, attributes)
        if tag in BLOCK_TAGS:
            self._end_block()
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._stack[-1][0] == implied_end_tag:
                    self._close()
        elif kind != "furniture" or attributes.endswith("/"):
            self._in_link |= tag == "a"
            return
        if tag not in VOID_TAGS:
            self._stack.append((tag, kind, len(self.blocks), [tag.encode()]))
            self._open[tag] += 1
            self._muted += tag not in BLOCK_TAGS

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if tag in BLOCK_TAGS or tag == "a":
            self._in_link = False
        if self._open[tag]:
            while self._close() != tag:
                pass

    def _end_block(self) -> None:
        block = " ".join("".join(self._text).split())
        if block:
            self.blocks.append(block)
            self.link_shares.append(self._link_chars / len(block))
            self._stack[-1][3].append(block.encode())
        self._text, self._link_chars = [], 0

    def _close(self) -> str:
        tag, kind, start, content = self._stack.pop()
        self._open[tag] -= 1
        self._muted -= tag not in BLOCK_TAGS
        if start < len(self.blocks):
            digest = xxh3_64_digest(b"\0".join(content))
            self._stack[-1][3].append(digest)
            digest_int = int.from_bytes(digest, "big", signed=True)
            self.subtrees.append(
                Subtree(tag, start, len(self.blocks), digest_int, kind)
            )
        return tag


def _classify_element(tag: str, attributes: str) -> str:
    if tag in BOILERPLATE_TAGS or tag in WIDGET_TAGS:
        return "furniture"
    kind = tag if tag in ("article", "main") else ""
    if not attributes or tag in ("html", "body"):
        return kind
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or _HIDDEN.search(values.get("style", "")):
        return "furniture"
    # Ignore heading ids: they are usually slugs of the heading text and do not indicate its role.
    hint_attributes = (
        ("class", "role") if tag[1:].isdigit() else ("class", "role", "id")
    )
    for name in " ".join(
        values.get(attribute, "") for attribute in hint_attributes
    ).split():
        words = {word.lower() for word in _WORD.findall(name)}
        if words & BOILERPLATE_WORDS and not words & NEGATING_WORDS:
            return "furniture"
    return values["role"] if values.get("role") in ("article", "main") else kind
