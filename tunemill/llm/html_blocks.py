"""Parse an HTML page into leaf text blocks, with features derived from each block's ancestors and text."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from statistics import mode

# Every alternative can also end at the end of input, so malformed markup is scanned only once.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|select|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# Truncate numeric character references: eight digits already exceed the Unicode range, and thousands of digits would
# hit Python's integer string conversion limit.
_SURPLUS_DIGITS = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""\shidden(?:\s|=|\Z)|display\s*:\s*none|aria-hidden=["']?true""", re.IGNORECASE
)
_BOILERPLATE_PHRASE = re.compile(
    "©|cookie|subscribe|advertis|sponsored|rights reserved|privacy|sign in|log in|reply|comment"
)

# HTML elements that begin a block of text, and those that may be closed by a sibling instead of an end tag.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS - {"button"},
}
_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Common keywords in tag, class, id and role names, grouped by the type of page section they indicate.
_HINT_WORDS = {
    "comment": "comment comments reply replies respond responses discussion thread feedback reviews",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion banner",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer legal copyright",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar topbar tags links",
    "aside": "aside sidebar side rail widget related recommended popular trending teaser share social complementary",
    "form": "form button newsletter subscribe signup login search",
    "footer": "footer foot bottom contentinfo colophon",
    "header": "header head masthead logo brand top byline meta",
    "content": "article main content post entry story body text prose",
}
_HINTS = {word: hint for hint, words in _HINT_WORDS.items() for word in words.split()}
_BOILERPLATE_HINTS = frozenset(_HINT_WORDS) - {"content", "header"} | {"hidden"}


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    hints: frozenset[str]
    parent: _Element | None
    own_blocks: int = 0
    chars: int = 0
    plain_chars: int = 0
    holds_title: bool = False
    opening: str = ""
    pull: float = 0.0
    under_title: bool = False
    below_core: int | None = None
    nearest_hint: str = "none"
    all_tags: frozenset[str] = frozenset()
    all_hints: frozenset[str] = frozenset()


@dataclass(slots=True)
class _Leaf:
    text: str
    plain_chars: int
    element: _Element


@dataclass(slots=True)
class Block:
    """A block's normalised text, its feature names, and whether the previous block has the same parent and hints."""

    text: str
    features: list[str]
    follows_sibling: bool


def extract_blocks(html: str) -> list[Block]:
    """Return all non-empty blocks of a page in document order. Unclosed and unmatched tags are tolerated.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` counts as whitespace, and two in a
    row end a block. Scripts, styles, comments and other markup that a browser does not render as text are skipped.
    """
    elements, leaves = _parse(_SURPLUS_DIGITS.sub(r"&#\1", html))
    _propagate_tags_and_hints(elements, leaves)
    _mark_content_depth(elements, leaves)
    most_common_tag = mode(
        [leaf.element.tag for leaf in leaves if leaf.element.below_core == 1][::-1]
        or [None]
    )
    has_content_hint = any(leaf.element.nearest_hint == "content" for leaf in leaves)
    blocks, zone, previous = [], "before", None
    for leaf in leaves:
        element, text, container = leaf.element, leaf.text, _get_container(leaf.element)
        zone = (
            "inside"
            if element.below_core is not None
            else "before" if zone == "before" else "after"
        )
        depth_or_zone = min(element.below_core, 3) if zone == "inside" else zone
        features = [
            f"leaf={element.tag}",
            f"place={depth_or_zone}",
            f"leaf={element.tag},place={depth_or_zone}",
            f"nearest={element.nearest_hint},page_names_content={has_content_hint}",
            f"nearest={element.nearest_hint},zone={zone}",
            f"furniture={not _BOILERPLATE_HINTS.isdisjoint(element.all_hints)}",
            f"usual_tag={element.tag == most_common_tag},place={depth_or_zone}",
            f"beside_title={container.holds_title},under_title={container.under_title},zone={zone}",
            f"opening={container.opening},under_title={container.under_title}",
            f"container_share={4 * container.plain_chars // (elements[0].plain_chars + 1)}",
            f"container_linked={round(4 - 4 * container.plain_chars / container.chars)}",
            f"linked={round(3 - 3 * leaf.plain_chars / len(text))}",
            f"words={min(text.count(' ').bit_length(), 7)}",
            f"sentence={text[-1] in '.!?。'}",
            f"stock_phrase={len(text) < 400 and bool(_BOILERPLATE_PHRASE.search(text.lower()))}",
            *(f"in={tag}" for tag in element.all_tags),
            *(f"hint={hint}" for hint in element.all_hints),
        ]
        blocks.append(Block(text, features, (container, element.all_hints) == previous))
        previous = container, element.all_hints
    return blocks


def _parse(html: str) -> tuple[list[_Element], list[_Leaf]]:
    current = _Element("body", frozenset(), None)
    elements, leaves, open_tags = [current], [], Counter()
    parts, link_chars, in_link, after_break, position = [], 0, False, False, 0

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(parts).split()):
            leaves.append(_Leaf(text, max(0, len(text) - link_chars), current))
        parts.clear()
        link_chars = 0

    def close_tag(tag: str) -> None:
        nonlocal current, in_link
        in_link = in_link and tag not in _CLOSED_BY
        while open_tags[tag]:
            closed, current = current.tag, current.parent
            open_tags[closed] -= 1
            if closed == tag:
                break

    for markup in _MARKUP.finditer(html):
        if text := html[position : markup.start()]:
            parts.append(unescape(text))
            link_chars += len(parts[-1]) if in_link else 0
            after_break = after_break and text.isspace()
        position, tag = markup.end(), (markup[3] or "").lower()
        if tag == "a":
            in_link = not markup[2]
        elif tag == "hr" or (tag == "br" and after_break):
            flush_block()
        elif tag == "br":
            parts.append(" ")
            after_break = True
        elif tag in _BLOCK_TAGS:
            flush_block()
            if markup[2]:
                close_tag(tag)
                continue
            while tag in _CLOSED_BY.get(current.tag, ()):
                close_tag(current.tag)
            current = _Element(tag, _extract_hints(tag, markup[4]), current)
            elements.append(current)
            open_tags[tag] += 1
    parts.append(unescape(html[position:]))
    flush_block()
    return elements, leaves


def _extract_hints(tag: str, attributes: str) -> frozenset[str]:
    words = [
        tag,
        *(
            part.lower()
            for name in _NAME_ATTRIBUTES.findall(attributes)
            for part in _NAME_PART.findall(name)
        ),
    ]
    hints = frozenset(_HINTS[word] for word in words if word in _HINTS)
    return hints | {"hidden"} if _HIDDEN.search(attributes) else hints


def _get_container(element: _Element) -> _Element:
    """Return a block's container: the element's parent, or the element itself if it has several blocks or is the root."""
    return element.parent if element.own_blocks == 1 and element.parent else element


def _propagate_tags_and_hints(elements: list[_Element], leaves: list[_Leaf]) -> None:
    """Propagate tags and hints to descendants.

    An element containing the title and most of the text is treated as a page wrapper, regardless of its name.
    """
    for leaf in leaves:
        leaf.element.own_blocks += 1
        leaf.element.chars += len(leaf.text)
        leaf.element.plain_chars += leaf.plain_chars
        # A link-only heading refers to the site or another article, so it is not the page title.
        leaf.element.holds_title = leaf.element.tag == "h1" and leaf.plain_chars > 0
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.plain_chars += element.plain_chars
        element.parent.holds_title |= element.holds_title
    for element in elements[1:]:
        parent = element.parent
        is_wrapper = (
            element.holds_title and 2 * element.plain_chars > elements[0].plain_chars
        )
        hints = element.hints & {"content"} if is_wrapper else element.hints
        element.all_hints = parent.all_hints | hints
        element.all_tags = (
            parent.all_tags
            if is_wrapper and not hints
            else parent.all_tags | {element.tag}
        )
        element.nearest_hint = min(
            hints - {"content"} or hints or [parent.nearest_hint]
        )


def _mark_content_depth(elements: list[_Element], leaves: list[_Leaf]) -> None:
    """Find the main content container and record each descendant's depth relative to it.

    Containers are scored by the non-link text closest to them. Paragraphs are weighted above other text, and a
    container that opens with or just after the title gets a large boost. Text is down-weighted inside boilerplate
    and under a label such as a commenter's name.
    """
    title_indices = (
        index
        for index, leaf in enumerate(leaves)
        if leaf.element.tag == "h1" and leaf.plain_chars
    )
    title_containers = {
        _get_container(leaf.element)
        for index in title_indices
        for leaf in leaves[index : index + 2]
    }
    for leaf in leaves:
        element, container = leaf.element, _get_container(leaf.element)
        is_label = element.tag == "div" and len(leaf.text) < 40
        container.opening = container.opening or ("label" if is_label else element.tag)
        weight = (
            leaf.plain_chars
            * (2 if element.tag == "p" else 1)
            * (0.2 if container.opening == "label" else 1)
        )
        if not _BOILERPLATE_HINTS.isdisjoint(element.all_hints):
            weight /= 1000
        container.pull += weight
        if container.parent:
            container.parent.pull += weight / 5
    max(
        elements,
        key=lambda element: element.pull * (5 if element in title_containers else 1),
    ).below_core = 0
    for element in elements[1:]:
        element.under_title = element in title_containers or element.parent.under_title
        if element.parent.below_core is not None:
            element.below_core = element.parent.below_core + 1
