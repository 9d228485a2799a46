"""Parse the visible text of an HTML page into blocks annotated with markup features."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Block roles, ordered from boilerplate (FURNITURE) to the strongest content signal.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related share sharing sidebar social sponsor sponsored subscribe".split()
)
# These override a boilerplate keyword: a name such as "has-sidebar" describes a layout or topic, not the element.
_QUALIFIER_KEYWORDS = frozenset("category has no tag with without".split())
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """The words between two block-level tags.

    ``slot`` is a hash of the enclosing tags and classes. ``is_linked`` is true if the block is mostly link text.
    """

    slot: int
    words: list[str]
    role: int
    is_linked: bool


class _Element(NamedTuple):
    tag: str
    block_tag: str
    role: int
    slot: int
    is_hidden: bool


def page_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order, with character references decoded. Tolerates malformed HTML."""
    parser = _BlockParser()
    # Outside XML, marked sections are comments, but HTMLParser rejects those it does not recognize.
    parser.feed(html.replace("<![", "<! ["))
    # A truncated page leaves either a partial tag or text in the buffer. Flush it only if it is text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        HTMLParser.__init__(self)
        self.blocks: list[Block] = []
        self._open = [_Element("", "", UNMARKED, 0, False)]
        self._n_open = Counter()
        self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if is_block:
            self.end_block()
            enclosing_tag = self._open[-1].block_tag
            if (
                enclosing_tag == "p"
                or enclosing_tag == tag
                and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.handle_endtag(enclosing_tag)
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        role = self._role(tag, attributes)
        is_hidden = (
            parent.is_hidden
            or tag in _HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_INVISIBLE_STYLE.search(attributes.get("style") or ""))
            or (not is_block and role == FURNITURE != parent.role)
        )
        if is_block:
            slot = zlib.crc32(f"/{tag}.{attributes.get('class')}".encode(), parent.slot)
            self._open.append(_Element(tag, tag, role, slot, is_hidden))
        else:
            self._open.append(
                _Element(tag, parent.block_tag, parent.role, parent.slot, is_hidden)
            )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self.end_block()
        while self._n_open[tag] and (
            tag not in _INLINE_TAGS or self._open[-1].tag in _INLINE_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._text.append(data)
            self._linked += len(data.strip()) * (1 if self._n_open["a"] else -1)

    def end_block(self) -> None:
        if self._text:
            if words := "".join(self._text).split():
                self.blocks.append(
                    Block(
                        self._open[-1].slot,
                        words,
                        self._open[-1].role,
                        self._linked > 0,
                    )
                )
            self._text, self._linked = [], 0

    def _role(self, tag: str, attributes: dict) -> int:
        parent = self._open[-1]
        if tag == "main" or attributes.get("role") == "main":
            return max(MAIN, parent.role)
        if tag == "h1" and parent.tag == "header" and self._open[-2].role == ARTICLE:
            return ARTICLE
        if (
            parent.role == FURNITURE
            or tag in _BOILERPLATE_TAGS
            or attributes
            and _has_boilerplate_name(tag, attributes)
        ):
            return FURNITURE
        return (
            ARTICLE
            if tag == "article" or attributes.get("itemprop") == "articleBody"
            else parent.role
        )


def _has_boilerplate_name(tag: str, attributes: dict) -> bool:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    word_sets = (
        {word.lower() for word in _NAME_PART_PATTERN.findall(name)} for name in names
    )
    return tag not in ("html", "body") and any(
        words & _BOILERPLATE_KEYWORDS and not words & _QUALIFIER_KEYWORDS
        for words in word_sets
    )
