"""Parse an HTML page into a sequence of tokens: block element starts, block element ends and the text between them.

Each token is a hash of its content and its ancestor path, so the same tag or text under a different
path produces a different token. Common cases of malformed HTML are repaired as a browser would.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements, grouped into prose and layout tags.
_PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary th ul".split()
)
_TABLE_TAGS = frozenset("table tbody tfoot thead tr".split())
_CONTAINER_TAGS = set(
    "article aside center details dialog div fieldset footer form header main menu nav section td".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _TABLE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes. ``p`` is handled separately.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar""".split()
)
# Words that only describe shape or position. A name is classified by its last word that is not in this set.
_LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box btn button buttons container content form holder icons inner item items left
    link links list main module outer panel posts right section slot stories text thread tools top unit widget wrap
    wrapper""".split()
)
# Leading captions of comment, ad and related-content sections, in English, German, French and Spanish.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments?|replies|leave a (?:comment|reply)|kommentare|commentaires|comentarios"
    r"|advertisement|sponsored|anzeige|werbung|publicité|publicidad|related (?:articles|posts|stories))"
    r"(?: \(\d+\))?:?",
    re.IGNORECASE,
)
_HEADER_NAMES = ("header", "site-header")
_LANDMARK_TAGS = ("article", "main", "h1")

_NON_TEXT_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe|svg|select|button|object|video|audio|canvas"
_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|({_NON_TEXT_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_A-Z]\S*")
_WORD = re.compile("[a-z]+")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_TITLE = re.compile(r"<title(?=[\s>])[^<>]*>([^<]*)", re.IGNORECASE)
_LONG_CHAR_REF = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block element spanning token indices ``first`` through ``last``."""

    tag: str
    name: str
    role: int
    parent: Element | None
    first: int
    last: int = 0
    marked: bool = False
    furniture: bool = False
    anchor: frozenset[str] = frozenset()
    suspect: Element | None = None
    box: Element | None = None
    article: Element | None = None

    @property
    def is_header(self) -> bool:
        """Whether this is a site or article header."""
        return self.tag == "header" or (
            self.tag in _CONTAINER_TAGS and self.name in _HEADER_NAMES
        )


@dataclass(eq=False)
class Block:
    """Whitespace-normalized text between two block tags. ``links`` is the number of characters inside links."""

    place: int
    text: str
    links: int
    element: Element

    @property
    def is_anchored(self) -> bool:
        """Whether this is a heading whose id, or container id, is derived from its text, as in authored sections."""
        anchors = (
            (self.element.anchor, self.element.box.anchor)
            if self.element.tag in HEADING_TAGS
            else ()
        )
        return any(
            anchor and anchor.issubset(_WORD.findall(self.text.lower()))
            for anchor in anchors
        )


class _ElementAttributes(NamedTuple):
    """An element's first class or id, the words in its id, and the boilerplate signals in its attributes."""

    name: str = ""
    anchor: frozenset[str] = frozenset()
    hidden: bool = False
    named: bool = False
    mentioned: bool = False


class Page:
    """A parsed HTML page, with ``tokens``, ``elements`` and ``blocks`` in document order.

    An element's ``box`` is its closest layout container and its ``article`` is the closest ``article``
    or ``main``; either can be the element itself. ``furniture`` is true if its markup, or an ancestor's,
    identifies it as boilerplate. A name that only contains a boilerplate keyword, like ``share-price``,
    is inconclusive: such a ``div`` is recorded as the ``suspect`` of its subtree. The names of headings
    and inline elements are never used as boilerplate signals. ``headlines`` holds the ``h1`` blocks
    outside boilerplate, plus any other heading that matches the page title.
    """

    def __init__(self, source: str):
        root = Element("", "", 0, None, 0)
        root.box = root
        self.tokens = [root.role]
        self.elements = [root]
        self.blocks = []
        self._current, self._open_tags = root, Counter()
        self._pieces = []
        self._links = 0
        self._in_link = False
        self._muting_tag, self._muted = "", 0
        parts = _MARKUP_PATTERN.split(source)
        self._pieces.append(_unescape_html(parts[0]))
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._read_tag(tag.lower(), closing, attributes)
            if text and not self._muted:
                self._pieces.append(_unescape_html(text))
                self._links += len(self._pieces[-1].strip()) if self._in_link else 0
        self._end_block()
        while self._current:
            self._close()
        self.title = (
            " ".join(_unescape_html(title_match[1]).split())
            if (title_match := _TITLE.search(source))
            else ""
        )
        self._settle_furniture()
        self.headlines = self._find_headlines()

    @property
    def headline_place(self) -> int:
        """Token index of the headline matching the title, falling back to the longest headline, or 0 if none."""
        best = max(
            self.headlines,
            key=lambda block: (self._in_title(block.text), len(block.text)),
            default=None,
        )
        return best.place if best else 0

    def _read_tag(self, tag: str, closing: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self._end_block()
            if closing:
                while self._open_tags[tag] and self._close() != tag:
                    pass
            elif tag != "hr":
                self._open(tag, attributes)
        elif tag == "a":
            self._in_link = not closing and "href" in attributes.lower()
        elif tag == "br":
            self._pieces.append(" ")
        elif self._muted:
            if tag == self._muting_tag:
                self._muted += -1 if closing else 1
        elif (
            attributes
            and tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and _parse_attributes(attributes).hidden
        ):
            self._muting_tag, self._muted = tag, 1

    def _open(self, tag: str, attributes: str) -> None:
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        parent = self._current
        attrs = _parse_attributes(attributes) if attributes else _ElementAttributes()
        path_hash = _hash_token(f"{tag}.{attrs.name}", parent.role)
        is_marked = (
            attrs.hidden or tag == "form" or (attrs.named and tag not in HEADING_TAGS)
        )
        element = Element(
            tag,
            attrs.name,
            path_hash,
            parent,
            len(self.tokens),
            marked=is_marked,
            anchor=attrs.anchor,
        )
        element.suspect = (
            element if attrs.mentioned and tag == "div" else parent.suspect
        )
        element.box = element if tag in _CONTAINER_TAGS else parent.box
        element.article = element if tag in ("article", "main") else parent.article
        self.tokens.append(path_hash)
        self.elements.append(element)
        self._current = element
        self._open_tags[tag] += 1

    def _close(self) -> str:
        element = self._current
        element.last, self._current = len(self.tokens), element.parent
        self.tokens.append(element.role + 1)
        self._open_tags[element.tag] -= 1
        self._in_link = self._in_link and element.tag not in _CONTAINER_TAGS
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(
                    len(self.tokens), text, min(self._links, len(text)), self._current
                )
            )
            self.tokens.append(_hash_token(text, self._current.role) + 2)
        self._pieces, self._links, self._muted = [], 0, 0

    def _settle_furniture(self) -> None:
        """Classify elements as boilerplate by finalizing ``furniture`` and ``suspect``.

        A marked element that contains a landmark and most of the text is a layout wrapper, not boilerplate.
        A container that starts with a boilerplate caption is marked unless it contains a landmark.
        A container named after its own heading is not treated as suspected boilerplate.
        """
        char_counts = [0] * len(self.tokens)
        landmark_counts = [0] * len(self.tokens)
        first_blocks = {}
        for block in self.blocks:
            char_counts[block.place] = len(block.text) - block.links
            first_blocks.setdefault(block.element.box, block)
        for tag in _LANDMARK_TAGS:
            if landmark := next(
                (element for element in self.elements if element.tag == tag), None
            ):
                landmark_counts[landmark.first] = 1
        char_counts = list(accumulate(char_counts))
        landmark_counts = list(accumulate(landmark_counts))
        for container, block in first_blocks.items():
            is_leading = (
                container.parent
                and char_counts[block.place - 1] == char_counts[container.first]
            )
            if (
                is_leading
                and landmark_counts[container.last]
                == landmark_counts[container.first - 1]
                and _BOILERPLATE_CAPTION_PATTERN.fullmatch(block.text)
            ):
                container.marked = True
        anchored_containers = {
            container
            for container, block in first_blocks.items()
            if container.suspect is container and block.is_anchored
        }
        for element in self.elements[1:]:
            parent = element.parent
            start = element.first - 1
            end = element.last
            is_wrapper = (
                landmark_counts[end] > landmark_counts[start]
                and 2 * (char_counts[end] - char_counts[start]) > char_counts[-1]
            )
            has_boilerplate_tag = element.tag in _BOILERPLATE_TAGS or element.is_header
            element.furniture = (
                parent.furniture
                or has_boilerplate_tag
                or (element.marked and not is_wrapper)
            )
            if (
                element.suspect is not element
                or is_wrapper
                or element in anchored_containers
            ):
                element.suspect = parent.suspect

    def _find_headlines(self) -> list[Block]:
        """Return the headline blocks.

        A heading does not inherit its header's boilerplate flag if the header belongs to an article,
        or if the header is nested and the heading is a prefix of the page title.
        """
        headings = [block for block in self.blocks if block.element.tag in HEADING_TAGS]
        for block in headings:
            header = block.element.parent
            if header.is_header and (
                header.article
                or (header.parent.parent and self._opens_title(block.text))
            ):
                block.element.furniture = header.parent.furniture
        content_headings = (block for block in headings if not block.element.furniture)
        return [
            block
            for block in content_headings
            if (block.element.tag == "h1" and not block.element.suspect)
            or self._in_title(block.text)
        ]

    def _in_title(self, text: str) -> bool:
        """Check whether ``text`` is a prefix or suffix of the title and at least a third of its length.

        A title is usually the headline with the site name before or after it.
        """
        return 3 * len(text) >= len(self.title) and (
            self.title.startswith(text) or self.title.endswith(text)
        )

    def _opens_title(self, text: str) -> bool:
        return self._in_title(text) and self.title.startswith(text)


def _unescape_html(text: str) -> str:
    """Decode HTML character references.

    Long numeric references are truncated to eight digits, which is already out of range, because
    references with thousands of digits fail to parse.
    """
    return html.unescape(_LONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _hash_token(content: str, parent_hash: int) -> int:
    """Hash ``content`` seeded with ``parent_hash``, reserving the two low bits for the token type (start, end or text)."""
    return (
        xxhash.xxh3_64_intdigest(content.encode(errors="replace"), parent_hash)
        >> 3
        << 2
    )


def _parse_attributes(attributes: str) -> _ElementAttributes:
    """Parse a tag's attributes. Numeric name suffixes are stripped because they tend to vary between pages."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _STATE_CLASS.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    ).split()
    word_lists = [
        _WORD.findall(variant.lower())
        for name in names
        for variant in {name, _CAMEL_CASE_BOUNDARY.sub(" ", name)}
    ]
    boilerplate_matches = [
        words for words in word_lists if not _BOILERPLATE_WORDS.isdisjoint(words)
    ]
    return _ElementAttributes(
        name=re.sub(r"[-_]\d+$", "", names[0].lower()) if names else "",
        anchor=frozenset(_WORD.findall(values.get("id", "").lower())),
        hidden="hidden" in values
        or bool(_HIDDEN_STYLE.search(values.get("style", ""))),
        named=any(
            [word for word in words if word not in _LAYOUT_WORDS][-1]
            in _BOILERPLATE_WORDS
            for words in boilerplate_matches
        ),
        mentioned=bool(boilerplate_matches),
    )
