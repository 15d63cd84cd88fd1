"""Parse an HTML page into blocks of visible text, annotated with features from the markup."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tags by role: elements not rendered as text, void elements, boilerplate, layout containers,
# potential whole-page wrappers, headings, and all tags that start a new block.
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
LAYOUT_TAGS = frozenset("article body div main td".split())
WRAPPER_TAGS = frozenset("div form section".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (BOILERPLATE_TAGS | LAYOUT_TAGS | HEADING_TAGS).union(
    "address blockquote br caption center dd details dl dt fieldset figcaption figure header "
    "hgroup hr legend li ol p pre section summary table th tr ul".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate, respectively: boilerplate, a header, a header that
# belongs to the article, and a name that only describes the content ("has-sidebar", "tag-cookies").
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe".split()
)
HEADER_WORDS = frozenset("header masthead topbar".split())
ARTICLE_WORDS = frozenset("article content entry post story".split())
QUALIFIER_WORDS = frozenset("category has no tag with without".split())

BLOCKS_TYPE = (
    "array<struct<text: string, slot: bigint, furniture: boolean, in_article: boolean, "
    "heading: boolean, link: boolean, nearness: int>>"
)

LINK_DENSITY_THRESHOLD = 0.8

_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBERS = re.compile(r"[-_]\d+|\d{3,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A run of text between block-level tags.

    ``slot`` is a hash of the DOM path (tags and classes), shared by pages with the same template.
    ``furniture`` is true if the markup identifies the block as boilerplate.
    ``nearness`` is the depth of the innermost layout container that also contains the headline.
    """

    text: str
    slot: int
    furniture: bool
    in_article: bool
    heading: bool
    link: bool
    nearness: int


def split_into_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Treat marked sections as comments, as browsers do. Shorten oversized numeric character
    # references, since the standard library rejects integers with thousands of digits.
    parser.feed(
        re.sub(
            r"&#\d{99,}", "&#9999999", html.removeprefix("\ufeff").replace("<![", "<!")
        )
    )
    parser.close()
    return parser.blocks()


@dataclass(slots=True, eq=False)
class _Element:
    tag: str = ""
    parent: "_Element | None" = None
    depth: int = 0
    slot: int = 0
    hidden: bool = False
    marked: bool = False
    furniture: bool = False
    in_article: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = _Element()
        self._open = [root]
        self._boxes = [root]
        self._all_boxes = [root]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._found: list[tuple[str, _Element, bool]] = []

    def handle_starttag(self, tag, attrs):
        is_block = tag in BLOCK_TAGS
        if is_block and not self._open[-1].hidden:
            self._end_block()
        if tag in VOID_TAGS:
            return
        while is_block and self._boxes[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
            self.handle_endtag(self._boxes[-1].tag)
        parent, attributes = self._boxes[-1], dict(attrs)
        is_boilerplate = _is_boilerplate(
            tag, attributes, parent.in_article, self._open_tags["main"] > 0
        )
        is_hidden = (
            self._open[-1].hidden
            or _is_hidden(tag, attributes)
            or (is_boilerplate and not is_block)
        )
        element = _Element(tag, parent, parent.depth + 1, hidden=is_hidden)
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            selector = f"{tag}.{_NUMBERS.sub('', attributes.get('class') or '')}"
            element.slot = zlib.crc32(selector.encode(), parent.slot)
            element.marked = is_boilerplate
            element.in_article = tag == "article" or parent.in_article
            self._boxes.append(element)
            self._all_boxes.append(element)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS and not self._open[-1].hidden:
            self._end_block()
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._boxes[-1]:
                self._end_block()
                self._boxes.pop()
            if element.tag == tag:
                break

    def handle_data(self, data):
        if not self._open[-1].hidden:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._found.append(
                    (
                        text,
                        self._boxes[-1],
                        self._linked >= LINK_DENSITY_THRESHOLD * len(text),
                    )
                )
            self._parts, self._linked = [], 0

    def blocks(self) -> list[Block]:
        self._end_block()
        wrappers = self._wrappers()
        for element in self._all_boxes[1:]:
            is_boilerplate = element.marked and element not in wrappers
            element.furniture = element.tag != "main" and (
                is_boilerplate or element.parent.furniture
            )
        shared_depths = self._nearness()
        return [
            Block(
                text,
                element.slot,
                element.furniture,
                element.in_article,
                element.tag in HEADING_TAGS,
                is_link,
                shared_depths[element],
            )
            for text, element, is_link in self._found
        ]

    def _wrappers(self) -> set[_Element]:
        """Return the page wrappers: containers with an ``<h1>`` and most of the non-link text.

        Their own tag, class, id or role never makes them boilerplate.
        """
        char_counts: Counter[_Element] = Counter()
        for text, element, is_link in self._found:
            char_counts[element] += 0 if is_link else len(text)
        h1_containers = {
            element for _, element, _ in self._found if element.tag == "h1"
        }
        for element in self._all_boxes[:0:-1]:
            char_counts[element.parent] += char_counts[element]
            if element in h1_containers:
                h1_containers.add(element.parent)
        threshold = char_counts[self._all_boxes[0]] / 2
        return {
            element
            for element in h1_containers
            if element.tag in WRAPPER_TAGS and char_counts[element] > threshold
        }

    def _nearness(self) -> dict[_Element | None, int]:
        """Map each element to the depth of the innermost layout container shared with the headline.

        The headline is the longest ``<h1>``, falling back to the first ``<h2>``.
        """
        candidates = [
            (text, node) for text, node, _ in self._found if not node.furniture
        ]
        h1_headings = sorted(
            (h for h in candidates if h[1].tag == "h1"), key=lambda h: -len(h[0])
        )
        _, element = (
            h1_headings or [h for h in candidates if h[1].tag == "h2"] or [("", None)]
        )[0]
        shared_depths: dict[_Element | None, int] = {None: 0}
        while element:
            if element.tag in LAYOUT_TAGS and not element.parent.in_article:
                shared_depths[element] = element.depth
            element = element.parent
        for element in self._all_boxes:
            shared_depths.setdefault(element, shared_depths[element.parent])
        return shared_depths


def _is_hidden(tag: str, attributes: dict) -> bool:
    style = attributes.get("style")
    return (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
    )


def _is_boilerplate(
    tag: str, attributes: dict, in_article: bool, in_main: bool
) -> bool:
    """Return whether an element's tag, class, id or role marks it as boilerplate.

    A nested ``<article>`` is treated as a reader comment, and a header outside the main content as
    the site header.
    """
    if tag in BOILERPLATE_TAGS or (tag == "article" and in_article):
        return True
    words = {tag}
    if attributes and tag not in ("html", "body", "main"):
        for name in " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role")
        ).split():
            name_words = {word.lower() for word in _NAME_WORDS.findall(name)}
            words |= set() if name_words & QUALIFIER_WORDS else name_words
    in_content = in_article or in_main or words & ARTICLE_WORDS
    return bool(words & BOILERPLATE_WORDS or (words & HEADER_WORDS and not in_content))
