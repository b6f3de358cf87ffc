"""Split an HTML page into text lines, one per block, and classify each by its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Page zones, from least likely (boilerplate) to most likely to be the main content.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | set(
    "p li dt dd pre blockquote td th caption figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS | set(
    """address article aside body center details dialog div dl fieldset figure footer form header
    hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav select svg template".split()
)
# Blocks that are implicitly closed by the start of a sibling.
SIBLING_TAGS = frozenset("li dt dd td th".split())

BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Class or id keywords that indicate boilerplate, and prefixes of layout-only names to ignore.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup
    promo related share sidebar social sponsor sponsored subscribe widget""".split()
)
LAYOUT_PREFIXES = (
    "has-",
    "with-",
    "no-",
    "is-",
    "tag-",
    "category-",
    "layout-",
    "content-side",
)
# Link density (share of characters in links) at which an unmarked line counts as a menu or teaser.
MENU_LINK_SHARE = 0.8

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript)(?=[\s/>])[^>]*+>?(.*?)(?:</\1[^>]*+>?|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]+|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python raises on integers with thousands of digits, which aren't valid code points anyway.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Line(NamedTuple):
    """A block's text, its zone, and whether it comes from a prose element."""

    text: str
    zone: int
    is_prose: bool


class _OpenElement(NamedTuple):
    tag: str
    zone: int
    block: str
    block_zone: int
    is_link: bool = False


def _is_boilerplate(attributes: dict[str, str]) -> bool:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    names = " ".join(name for name in names if not name.startswith(LAYOUT_PREFIXES))
    return (
        attributes.get("role") in BOILERPLATE_ROLES
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
        or not BOILERPLATE_KEYWORDS.isdisjoint(re.findall("[a-z]+", names))
    )


def _classify_zone(tag: str, raw_attributes: str, parent_zone: int) -> int:
    """Return an element's zone. An article's header holds its title, so counts as article text."""
    if tag in BOILERPLATE_TAGS and not (tag == "header" and parent_zone == ARTICLE):
        return FURNITURE
    if tag not in BLOCK_TAGS or tag in ("html", "body"):
        return parent_zone
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes.lower())
    }
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, MAIN)
    if (
        parent_zone == FURNITURE
        or attributes
        and tag not in HEADINGS
        and _is_boilerplate(attributes)
    ):
        return FURNITURE
    return (
        ARTICLE
        if tag == "article" or attributes.get("itemprop") == "articlebody"
        else parent_zone
    )


def _open_element(tag: str, attributes: str, parent: _OpenElement) -> _OpenElement:
    """Build an element's parser state. Blocks reset the link flag to contain unclosed links."""
    zone = _classify_zone(tag, attributes, parent.zone)
    if tag in BLOCK_TAGS:
        return _OpenElement(tag, zone, tag, zone)
    is_link = parent.is_link or tag == "a" and "href" in attributes.lower()
    return _OpenElement(tag, zone, parent.block, parent.block_zone, is_link)


def _normalize_text(fragments: list[str]) -> str:
    decoded = (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", fragment))
        for fragment in fragments
    )
    return " ".join("".join(decoded).split())


def extract_page_lines(page: str) -> tuple[str, list[Line]]:
    """Return a page's title, and its non-empty lines with entities decoded and whitespace collapsed.

    Lines end at block boundaries and ``<br>``. An end tag closes all elements up to its matching
    start tag, or is ignored if unmatched. A block closes an open paragraph, and a tag truncated by
    the end of the page is dropped.
    """
    title = ""
    lines = []
    fragments = []
    link_fragments = []
    stack = [_OpenElement("", UNMARKED, "", UNMARKED)]
    open_counts = Counter()

    def flush_line() -> None:
        if fragments and (text := _normalize_text(fragments)):
            block = stack[-1].block
            zone = stack[-1].block_zone
            is_link_dense = len(
                _normalize_text(link_fragments)
            ) >= MENU_LINK_SHARE * len(text)
            is_menu = is_link_dense and zone == UNMARKED and block != "h1"
            lines.append(
                Line(text, FURNITURE if is_menu else zone, block in PROSE_TAGS)
            )
        fragments.clear()
        link_fragments.clear()

    def close_element(tag: str) -> None:
        remaining = open_counts[tag] - 1
        while 0 <= remaining < open_counts[tag]:
            if stack[-1].tag in BLOCK_TAGS:
                flush_line()
            open_counts[stack.pop().tag] -= 1

    leading_text, *parts = _MARKUP.split(page)
    fragments.append(leading_text)
    for raw_tag, raw_text, is_end_tag, tag, attributes, text in zip(*[iter(parts)] * 6):
        tag = tag and tag.lower()
        if raw_tag and raw_tag.lower() == "title":
            title = title or raw_text
        elif tag in BLOCK_TAGS or tag == "br":
            flush_line()
        if is_end_tag:
            close_element(tag)
        elif (
            tag
            and tag not in VOID_TAGS
            and not (tag == "svg" and attributes.endswith("/"))
        ):
            if tag in BLOCK_TAGS:
                close_element("p")
            if tag in SIBLING_TAGS and stack[-1].block in SIBLING_TAGS:
                close_element(stack[-1].block)
            stack.append(_open_element(tag, attributes, stack[-1]))
            open_counts[tag] += 1
        if text and stack[-1].zone == stack[-1].block_zone:
            fragments.append(text)
            if stack[-1].is_link:
                link_fragments.append(f"{text} ")
    flush_line()
    return title, lines
