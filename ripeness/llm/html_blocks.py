"""Split an HTML page into text blocks annotated with features from the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Elements whose content is excluded from the page text.
_INVISIBLE_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas select textarea button".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_BLOCK_TAGS = frozenset(_HEADING_LEVELS) | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Elements with optional end tags, mapped to the open siblings they implicitly close.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, ARIA roles, and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies share
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Words in class names such as `has-sidebar` that describe a layout or topic rather than the element itself.
_MODIFIER_WORDS = frozenset("category has layout no tag with without".split())


@dataclass(frozen=True, slots=True)
class Block:
    """Text between two block boundaries.

    `heading` is the heading level, or 0 for other text. `prominence` is 2 inside an article, 1 elsewhere in the main
    area, and 0 otherwise. `is_furniture` flags boilerplate. `wrapper` is the index of the nearest element flagged for
    being a form or for its class or id, since such elements may also wrap a whole page. It is 0 if there is no such
    element, or if a tag or role explicitly marks the block as boilerplate.
    """

    text: str
    link_chars: int
    heading: int
    is_furniture: bool
    wrapper: int
    prominence: int


class _Element(NamedTuple):
    """An open element and the features its text inherits from it and its ancestors."""

    tag: str = ""
    is_unseen: bool = False
    is_link: bool = False
    heading: int = 0
    is_furniture: bool = False
    wrapper: int = 0
    prominence: int = 0
    block_tag: str = ""


def split_into_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in page order, with entities decoded and whitespace collapsed. Accepts malformed HTML."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._elements = 0
        self._follows_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._pieces.append(" ")
            if self._follows_break:
                self.end_block()
            self._follows_break = True
        elif tag in _BLOCK_TAGS:
            self.end_block()
            if self._open[-1].block_tag == "p":
                self._close("p")
            if self._open[-1].block_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(self._open[-1].block_tag)
        if tag not in _VOID_TAGS:
            self._elements += 1
            self._open.append(
                _make_child_element(self._open[-1], self._elements, tag, dict(attrs))
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            self._follows_break &= data.isspace()
            if element.is_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class fails on unknown section names."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment that would otherwise be emitted as text."""
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            features = (
                element.heading,
                element.is_furniture,
                element.wrapper,
                element.prominence,
            )
            self.blocks.append(Block(text, self._link_chars, *features))
        self._pieces, self._link_chars, self._follows_break = [], 0, False

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        while True:
            if self._pieces and self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return


def _make_child_element(
    parent: _Element, element_index: int, tag: str, attributes: dict[str, str | None]
) -> _Element:
    role = attributes.get("role")
    is_hidden = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    is_article = (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    )
    is_main = tag == "main" or role == "main"
    words = (
        set()
        if is_main or tag in ("html", "body")
        else _extract_attribute_words(attributes)
    )
    is_explicit_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or (tag == "header" and not parent.prominence)
    )
    has_boilerplate_word = not words.isdisjoint(_BOILERPLATE_WORDS) or (
        "header" in words and not parent.prominence
    )
    is_boilerplate = is_explicit_boilerplate or has_boilerplate_word or tag == "form"
    in_boilerplate = parent.is_furniture and not is_main
    is_unambiguous = (
        is_main or is_explicit_boilerplate or (in_boilerplate and not parent.wrapper)
    )
    is_block = tag in _BLOCK_TAGS
    return _Element(
        tag,
        is_unseen=parent.is_unseen
        or tag in _INVISIBLE_TAGS
        or is_hidden
        or (is_boilerplate and not is_block),
        is_link=parent.is_link or (tag == "a" and "href" in attributes),
        heading=_HEADING_LEVELS.get(tag, 0) if is_block else parent.heading,
        is_furniture=in_boilerplate or (is_boilerplate and is_block),
        wrapper=(
            0 if is_unambiguous else element_index if is_boilerplate else parent.wrapper
        ),
        prominence=max(parent.prominence, 2 * is_article, is_main),
        block_tag=tag if is_block or tag in _INVISIBLE_TAGS else parent.block_tag,
    )


def _extract_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    words = set()
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        parts = [
            part.lower() for part in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
        ]
        if _MODIFIER_WORDS.isdisjoint(parts):
            words.update(parts)
    return words
