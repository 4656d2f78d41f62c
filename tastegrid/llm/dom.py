"""HTML parsing into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from tastegrid.llm.page_marks import BOILERPLATE_MARKERS, name_tokens

# Block-level elements, void elements (no end tag), and elements whose content is not rendered as page text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Container elements that group blocks rather than hold inline text.
GROUPING_TAGS = frozenset("article body div html main section".split())
INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
TEXT = "#text"


@dataclass
class Node:
    """A text block, or an element with `tokens` from its class, id and role. Parents precede their children."""

    tag: str
    parent: int
    tokens: frozenset[str] = frozenset()
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    node: int
    is_unseen: bool
    is_link: bool


def parse_html(html: str) -> list[Node]:
    """Parse possibly malformed HTML into nodes in document order. The root comes first and is its own parent."""
    builder = _TreeBuilder()
    # HTMLParser rejects unknown marked sections, whereas browsers treat them as comments.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    builder.end_block()
    return builder.nodes


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    """Return whether an element is hidden or its content is not rendered as page text."""
    if tag in NON_TEXT_TAGS or "hidden" in attributes:
        return True
    return bool(INVISIBLE_STYLE.search(attributes.get("style") or ""))


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("html", 0)]
        self._open = [_OpenElement("", 0, False, False)]
        self._n_open = Counter()
        self._parts, self._link_chars = [], 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag == "a" and self._open[-1].tag == "a":
            self.handle_endtag("a")
        attr_map = dict(attributes)
        tokens = name_tokens(tag, attr_map)
        is_block = tag in BLOCK_TAGS or self._is_loose_furniture(tag, tokens)
        if is_block:
            self._make_way_for(tag)
        parent = self._open[-1]
        is_hidden = _is_hidden(tag, attr_map)
        if tag in VOID_TAGS or not (
            is_block or tag == "a" or is_hidden or self._n_open[tag]
        ):
            return
        node = parent.node
        if is_block and not (is_hidden or parent.is_unseen):
            node = len(self.nodes)
            self.nodes.append(Node(tag, parent.node, tokens))
        self._open.append(
            _OpenElement(
                tag,
                node,
                is_hidden or parent.is_unseen,
                parent.is_link or "href" in attr_map,
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen and (self._parts or data.strip()):
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].is_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.nodes.append(
                Node(
                    TEXT,
                    self._open[-1].node,
                    text=text,
                    link_chars=min(self._link_chars, len(text)),
                )
            )
        self._parts, self._link_chars = [], 0

    def _is_loose_furniture(self, tag: str, tokens: frozenset[str]) -> bool:
        """Return whether inline boilerplate, such as `<span class="ad">`, sits between blocks and counts as a block."""
        if (
            BOILERPLATE_MARKERS.isdisjoint(tokens)
            or tag in VOID_TAGS
            or self._n_open["pre"]
        ):
            return False
        return self.nodes[self._open[-1].node].tag in GROUPING_TAGS and not self._parts

    def _make_way_for(self, tag: str) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close_innermost()
        if not self._open[-1].is_unseen:
            self.end_block()

    def _close_innermost(self) -> str:
        if self._open[-1].node != self._open[-2].node:
            self.end_block()
        tag = self._open.pop().tag
        self._n_open[tag] -= 1
        return tag
