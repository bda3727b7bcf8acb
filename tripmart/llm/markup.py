"""Parse possibly malformed HTML into a tree of visible elements, without recursion."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

TEXT_TAG = "#text"

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
# Start tag -> (open tags it implicitly closes, container tags that limit the scope of the search).
_AUTO_CLOSE_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("ol", "ul", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
# Character references that exceed the Unicode range and possibly Python's integer parsing limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


class Node:
    """An element or text node. Counts and flags are populated by `extraction`."""

    text = names = role = ""
    is_link = furniture = wraps_main = wraps_article = wraps_title = False
    chars = link_chars = tags = link_tags = paragraphs = 0
    density = density_sum = 0.0
    landmark: Node | None = None

    def __init__(self, tag: str, parent: Node | None) -> None:
        self.tag, self.parent = tag, parent
        self.children: list[Node] = []

    def path(self) -> Iterator[Node]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


def parse(html: str) -> list[Node]:
    """Return the visible nodes in document order, starting with the root `body` node."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERSIZED_CHAR_REF.sub("\ufffd", html.replace("\0", "").removeprefix("\ufeff"))
    )
    # Avoid flushing an unterminated trailing tag or comment as text.
    if not builder.rawdata.startswith("<"):
        builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        # Stack of open (tag, node) pairs, and their depths by tag. Invisible elements have no node.
        self._open: list[tuple[str, Node | None]] = [("body", self.nodes[0])]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if self._depths["p"] and tag not in INLINE_TAGS and tag not in _SKIPPED_TAGS:
            if tag == "hr" or tag not in _VOID_TAGS:
                self._end(("p",), _SKIPPED_TAGS)
        if tag in _AUTO_CLOSE_RULES:
            self._end(*_AUTO_CLOSE_RULES[tag])
        attributes, node = dict(attrs), None
        if (
            self._open[-1][1]
            and tag not in _SKIPPED_TAGS
            and not (attributes and _is_hidden(attributes))
        ):
            node = self._add(tag)
            if attributes:
                node.names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".strip()
                node.role = (attributes.get("role") or "").lower()
                node.is_link = tag == "a" and "href" in attributes
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        self._end(HEADING_TAGS if tag in HEADING_TAGS else (tag,), ())

    def handle_data(self, data: str) -> None:
        if self._open[-1][1]:
            node = self._add(TEXT_TAG)
            node.text, node.chars = data, len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` sections as comments, as browsers do. The base class raises on most."""
        return self.parse_bogus_comment(i, report)

    def _add(self, tag: str) -> Node:
        node = Node(tag, self._open[-1][1])
        node.parent.children.append(node)
        self.nodes.append(node)
        return node

    def _end(self, tags, scope_tags) -> None:
        """Close the innermost open element in `tags` and its descendants, if it is in scope."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop()[0]].pop()

    def _innermost(self, tags) -> int:
        depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                depth = max(depth, depths[-1])
        return depth


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    return (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )
