"""Web pages as trees of block elements with the text that stands in them."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

#: Elements that only style or link text inside a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are no text of the page. Without an end tag they reach to its end, as in browsers.
RAW = "script|style|noscript|template|title|textarea|iframe"
#: The same, but only up to an end tag of their own; without one they are elements like any other.
HIDDEN = "svg|select|button|object"
#: Elements that leave the head of a page open; any other ends it, as its end tag is optional.
HEAD = frozenset("base link meta".split())
#: Elements that end an open element of the second set when they begin.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
_HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}

_INSIDE = r"[^<]++|<(?!/?\2[\s/>])"  # of a hidden element, up to the next tag of its name
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    rf"|<({HIDDEN})(?=[\s/>])[^>]*>(?:{_INSIDE}|<\2[\s/>](?:{_INSIDE})*+</\2\s*>)*+</\2\s*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[a-z/!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    tag: str
    parent: int  # place of the parent in the list of elements; -1 for the root
    names: list[str] = field(default_factory=list)  # words of its class, id and role
    chars: int = 0  # of text, its own and below
    linked: int = 0  # of these, inside links


@dataclass
class Page:
    """Elements in page order, parents before children, and text blocks as (element, text)."""

    elements: list[Element]
    blocks: list[tuple[int, str]]


def read_page(source: str) -> Page:
    elements, blocks, stack = [Element("#page", -1)], [], [0]
    still_open: Counter[str] = Counter()  # spares a search of the stack for what is not in it
    pieces: list[str] = []
    linked, in_link, in_head, end = 0, False, False, 0

    def close_from(depth: int) -> None:
        still_open.subtract(elements[i].tag for i in stack[depth:])
        del stack[depth:]

    def close_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append((stack[-1], text))
                elements[stack[-1]].chars += len(text)
                elements[stack[-1]].linked += min(linked, len(text))
            pieces.clear()
        linked = 0

    for token in _TOKEN.finditer(source):
        if token.start() > end:
            pieces.append(source[end : token.start()])
            linked += in_link * (token.start() - end)
        end = token.end()
        tag = (token[4] or "").lower()
        if not tag:
            continue
        if tag == "head" or in_head and tag in HEAD:
            in_head = tag != "head" or not token[3]
            continue
        in_head = False
        if tag in INLINE:
            if tag == "a":
                in_link = not token[3]
            elif tag == "br":
                pieces.append(" ")
            continue
        close_block()
        if token[3]:
            for depth in range(len(stack) - 1, 0, -1) if still_open[tag] else ():
                if elements[stack[depth]].tag == tag:
                    close_from(depth)
                    break
            continue
        stops = {"p"} | ENDS.get(tag, set()) | _HOLDS.get(tag, set())
        for depth in range(len(stack) - 1, 0, -1) if any(still_open[t] for t in stops) else ():
            open_tag = elements[stack[depth]].tag
            if open_tag == "p" or open_tag in ENDS.get(tag, ()):
                close_from(depth)
                break
            if open_tag in _HOLDS.get(tag, ()) or tag not in ENDS:
                break
        names = [part.lower() for m in _NAMES.finditer(token[5]) for part in _PART.findall(m[1] or m[2] or m[3] or "")]
        elements.append(Element(tag, stack[-1], names))
        if tag not in VOID and not token[5].endswith("/"):
            stack.append(len(elements) - 1)
            still_open[tag] += 1
            in_link = False
    pieces.append(source[end:])
    close_block()
    for i in range(len(elements) - 1, 0, -1):
        above = elements[elements[i].parent]
        above.chars += elements[i].chars
        above.linked += elements[i].linked
    return Page(elements, blocks)
