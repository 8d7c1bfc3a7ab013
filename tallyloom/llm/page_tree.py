"""Parse possibly malformed HTML into a tree of block elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements grouped by how they render: block-level, void, or not part of the body text.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements that may omit their end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {"p": _BLOCK_TAGS, "li": {"li"}, "tr": {"tr"}} | dict.fromkeys(
    HEADINGS, HEADINGS | {"p"}
)
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numbers this large are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Node:
    """A block element, or a text node if ``tag`` is empty. Counts are aggregated over its subtree.

    Nodes are listed in document order, so the slice from ``index`` to ``end`` (exclusive) is this node's subtree.
    """

    tag: str
    names: str
    parent: Node | None
    index: int
    end: int
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    linked: bool
    unseen: bool


def parse_page(html: str) -> list[Node]:
    """Parse a page into nodes, starting with the body. Inline formatting tags such as ``<b>`` are unwrapped."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    builder.close()
    builder.end_run()
    for node in reversed(builder.nodes[1:]):
        parent = node.parent
        parent.end = max(parent.end, node.end)
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.tag)
        parent.links += node.links
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", "", None, 0, 1)]
        self._open = [_OpenElement("", self.nodes[0], False, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._links = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._void(tag)
            return
        while (
            tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block.tag, ())
            and not self._open[-1].unseen
        ):
            self.handle_endtag(self._open[-1].block.tag)
        _, block, in_link, is_hidden = self._open[-1]
        attributes = dict(attrs)
        is_hidden = (
            is_hidden
            or tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
        if not is_hidden and (tag in _BLOCK_TAGS or "-" in tag):
            self.end_run()
            block = self._add(
                tag,
                " ".join(filter(None, map(attributes.get, ("class", "id", "role")))),
            )
        elif not is_hidden and tag == "a" and "href" in attributes:
            in_link = True
            self._links += 1
        self._open.append(_OpenElement(tag, block, in_link, is_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1].block is not self._open[-2].block:
                self.end_run()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._link_chars += self._open[-1].linked and len(" ".join(data.split()))
            self._after_break &= data.isspace()

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if text := " ".join("".join(self._parts).split()):
            text_node = self._add("", "")
            text_node.text, text_node.chars, text_node.link_chars = (
                text,
                len(text),
                self._link_chars,
            )
            text_node.tags = text_node.links = self._links
        self._parts, self._link_chars, self._links = [], 0, 0

    def _void(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace, and consecutive ``<br>`` tags or an ``<hr>`` as a paragraph break."""
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_run()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True

    def _add(self, tag: str, names: str) -> Node:
        self.nodes.append(
            Node(tag, names, self._open[-1].block, len(self.nodes), len(self.nodes) + 1)
        )
        return self.nodes[-1]
