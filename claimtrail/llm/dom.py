"""Parse a web page into a tree of boxes and their text blocks in a single pass that tolerates malformed HTML.

A *box* is a layout element, such as a div or table cell, or any block element with a class or id. Plain paragraphs,
headings and list items belong to their enclosing box, so an article is a single node regardless of length.
A box is identified by its path from the root. Boxes with the same path across a site's pages map to one site tree node.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Bit flags for `Box.marks`: the box contains the page title, or its tag or role marks it as article or main content.
TITLE, ARTICLE, MAIN = 1, 2, 4
LANDMARK = ARTICLE | MAIN
# Boilerplate signals: a boilerplate tag or role, a form, a boilerplate class or id, or a keyword in a class or id.
DECLARED, FORM, NAMED, HINTED = 8, 16, 32, 64
# VARYING: boilerplate whose text differs between pages. SINGLE: no sibling box has the same label.
VARYING, SINGLE = 128, 256

# HTML tags, grouped by how they affect layout and text.
_LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section".split()
)
_LIST_AND_TABLE_TAGS = frozenset("dl ol table td th tr ul".split())
_FLOW_TAGS = frozenset(
    "address blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li p pre summary".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | _LIST_AND_TABLE_TAGS | _FLOW_TAGS
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Start tag -> (open tags it implicitly closes, ancestor tags that limit the scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, ARIA roles and class or id keywords that identify main content or boilerplate.
_LANDMARKS = {"article": ARTICLE, "main": MAIN}
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_DYNAMIC_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts comment commentlist comments disqus promo replies reply
    respond sponsor sponsored""".split()
)
_BOILERPLATE_WORDS = _DYNAMIC_BOILERPLATE_WORDS | frozenset(
    """aside banner breadcrumb breadcrumbs consent cookie cookies copyright crumbs discussion foot footer gdpr header
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup related share sharing side
    sidebar signup social subscribe toolbar topbar widget""".split()
)
# Words that only describe position or shape. `ad-slot` is just an advert, whereas `ad-hoc` may be something else.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container entry form inline inner item left links
    list main outer page panel post posts reader right section site slot thread top unit user wrap wrapper""".split()
)
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
# A class containing one of these words, such as `has-sidebar`, is a modifier and does not identify the element.
_QUALIFIERS = frozenset(
    "category closed disabled enabled free has no open tag with without".split()
)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}


def name_hash(name: str, seed: int = 0) -> int:
    """Return a hash of `name` that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(name.encode(errors="replace"), seed) >> 1


class _Element(NamedTuple):
    label: str
    named: bool
    hidden: bool
    marks: int
    is_header: bool


def _tokenize_attribute_names(attribute: str) -> list[set[str]]:
    """Split each name in a class or id attribute into lowercase tokens, skipping names that contain a qualifier."""
    token_sets = [
        {word.lower() for word in _NAME_WORD.findall(name)}
        for name in attribute.split()
    ]
    return [tokens for tokens in token_sets if _QUALIFIERS.isdisjoint(tokens)]


def _is_boilerplate_name(name: set[str]) -> bool:
    return (
        bool(name & _BOILERPLATE_WORDS) and name - _BOILERPLATE_WORDS <= _LAYOUT_WORDS
    )


@lru_cache(maxsize=2**12)
def _parse_element(tag: str, attributes: str) -> _Element:
    """Parse and classify a start tag. The label omits digits because ids such as `post-17` differ on every page."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # A subheading's id just repeats its text, and so do most section ids.
    classes, ids = _tokenize_attribute_names(
        attrs.get("class", "")
    ), _tokenize_attribute_names("" if tag in _SUBHEADINGS else attrs.get("id", ""))
    ids = [name for name in ids if tag != "section" or _is_boilerplate_name(name)]
    words = set().union(*classes, *ids)
    role = attrs.get("role", "").lower()
    semantic_matches = {tag} & _BOILERPLATE_TAGS | {role} & _BOILERPLATE_ROLES
    keyword_matches = words & _BOILERPLATE_WORDS
    signals = {
        DECLARED: semantic_matches,
        FORM: tag == "form",
        NAMED: any(map(_is_boilerplate_name, classes + ids))
        or any(name & _DYNAMIC_BOILERPLATE_WORDS for name in classes),
        HINTED: keyword_matches,
        VARYING: words & _DYNAMIC_BOILERPLATE_WORDS,
    }
    flags = (
        sum(flag for flag, signal in signals.items() if signal)
        | _LANDMARKS.get(tag, 0)
        | _LANDMARKS.get(role, 0)
    )
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE.search(attrs.get("style", ""))
    )
    return _Element(
        label=".".join([tag, *sorted(words)]),
        named=bool(role or flags or attrs.get("class") and tag not in _SUBHEADINGS),
        hidden=bool(hidden) or tag in _NON_TEXT_TAGS,
        marks=flags,
        is_header=semantic_matches | keyword_matches == {"header"},
    )


@dataclass(slots=True, eq=False)
class Box:
    """A layout box. `number` is its index in the page; `in_landmark` is true if it or an ancestor is a landmark."""

    node: int
    parent: Box | None
    number: int = 0
    depth: int = 1
    label: str = ""
    marks: int = 0
    in_landmark: bool = False
    children: Counter = field(default_factory=Counter)

    @property
    def style(self) -> int:
        """Layout fingerprint: a hash of the distinct child box labels, in order."""
        return name_hash(" ".join(self.children))


class Block(NamedTuple):
    """A text block with its enclosing box and the approximate number of characters inside links."""

    box: Box
    text: str
    linked: int


class _OpenElement(NamedTuple):
    tag: str
    box: Box
    hidden: bool


class Page:
    """A parsed page, with `boxes` ordered parents first and text `blocks` in reading order."""

    def __init__(self, html: str) -> None:
        self.boxes, self.blocks = [Box(0, None)], []
        # Stack of open elements, plus their depths indexed by tag to avoid scanning the stack.
        self._stack = [_OpenElement("", self.boxes[0], False)]
        self._open = defaultdict(list)
        self._pieces, self._linked = [], 0
        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            (slash, tag, attributes), position = match.groups(), match.end()
            if not tag:
                continue
            tag = tag.lower()
            if slash:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        self._add_text(html[position:])
        self._end_block()
        for box in self.boxes[1:]:
            box.marks |= SINGLE if box.parent.children[box.label] == 1 else 0

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].hidden:
            self._pieces.append(
                unescape(
                    _DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
                )
            )
            self._linked += (
                len(self._pieces[-1].strip())
                if self._open["a"] and not self._open["h1"]
                else 0
            )

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join(
                "".join(self._pieces).replace(_BYTE_ORDER_MARK, "").split()
            ):
                self.blocks.append(
                    Block(self._stack[-1].box, text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "a":
            self._end("a")
        elif tag in _BLOCK_TAGS:
            self._end("p")
            if tag in _IMPLIED_END_TAGS:
                tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
                depth = max(
                    (
                        self._open[other][-1]
                        for other in tags_to_close | scope_tags
                        if self._open[other]
                    ),
                    default=0,
                )
                if self._stack[depth].tag in tags_to_close:
                    self._end(self._stack[depth].tag)
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            return

        element, (_, box, hidden) = _parse_element(tag, attributes), self._stack[-1]
        # Outside an article, lists and tables are likely to be layout; inside, they are part of the text.
        if (
            tag in _LAYOUT_TAGS
            or tag in _BLOCK_TAGS
            and element.named
            or tag in _LIST_AND_TABLE_TAGS
            and not box.in_landmark
        ):
            box = self._add_box(box, element)
        self._open[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, box, hidden or element.hidden))

    def _add_box(self, parent: Box, element: _Element) -> Box:
        parent.children[element.label] += 1
        node = name_hash(
            f"{element.label} {parent.children[element.label]}", parent.node
        )
        # An article's header contains its title, so treat it as content rather than boilerplate.
        flags = (
            element.marks & LANDMARK
            if element.is_header and parent.in_landmark
            else element.marks
        )
        in_landmark = parent.in_landmark or bool(flags & LANDMARK)
        self.boxes.append(
            Box(
                node,
                parent,
                len(self.boxes),
                parent.depth + 1,
                element.label,
                flags,
                in_landmark,
            )
        )
        return self.boxes[-1]

    def _end(self, tag: str) -> None:
        """Close the innermost `tag` and any unclosed elements inside it."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed = self._stack.pop()
            self._open[closed.tag].pop()
            closed.box.marks |= TITLE if closed.tag == "h1" else 0
            if closed.tag == tag:
                return
