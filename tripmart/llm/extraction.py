"""Extract the main text of web pages by composite text density.

An element's density is its characters per tag, scaled by how few links it has relative to the page.
The article is the element with the highest sum of child densities. The minimum density on the path
from the body to that element is used as a threshold: siblings must reach it to be included, and
link lists inside the article are dropped if they fall below it.

See Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from tripmart.llm.markup import HEADING_TAGS, INLINE_TAGS, TEXT_TAG, Node, parse
from tripmart.llm.tasks import compute_columns, to_utf8_bytes

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie
    cookies footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related share sharing sidebar social sponsor sponsored subscribe
    widget""".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply".split()
)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# Tags that appear within an article but are never its root element.
_CONTENT_TAGS = (
    INLINE_TAGS
    | HEADING_TAGS
    | {TEXT_TAG, *"blockquote dd dl dt figure li ol p pre ul".split()}
)
_LANDMARK_TAGS = ("article", "main")
_HINT_WEIGHT = 2


def extract_main_text(
    pages: DataFrame, keep: Sequence[str] = ("page_id", "url")
) -> DataFrame:
    """Extract the article from each page's `html`; return the `keep` columns, `text` and `n_chars`.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace within a block is collapsed to one
    space, and blocks (`br` also ends one) are joined with newlines in document order.

    A null page, or one without an article, produces empty text. Malformed markup is repaired as in
    a browser, with no limit on length or nesting depth. No shuffle is required.
    """

    def extract(html: bytes) -> tuple:
        text = html_to_main_text(html.decode(errors="replace"))
        return text, len(text)

    result_schema = "text string, n_chars long"
    return compute_columns(
        pages, keep, [to_utf8_bytes("html")], result_schema, lambda: extract
    )


def html_to_main_text(html: str) -> str:
    nodes = parse(html)
    _mark_boilerplate(nodes)
    _compute_node_counts(nodes)
    candidates = [
        n
        for n in nodes
        if n.tag not in _CONTENT_TAGS and n.density_sum and not n.furniture
    ]
    if not candidates:
        return ""
    best = max(candidates, key=_score_candidate)
    threshold = min(node.density for node in best.path())
    text = "".join(
        chunk
        for node in _select_article_nodes(best, threshold)
        for chunk in _iter_text(node, threshold)
    )
    return "\n".join(
        filter(None, (" ".join(block.split()) for block in text.split("\0")))
    )


def _mark_boilerplate(nodes: list[Node]) -> None:
    """Flag boilerplate nodes, ignoring labels such as `has-sidebar` on the article's wrappers."""
    for node in reversed(nodes[1:]):
        node.wraps_main |= node.tag == "main" or node.role == "main"
        node.wraps_article |= node.tag == "article"
        node.wraps_title |= node.tag == "h1"
        node.paragraphs += node.tag == "p"
        node.parent.wraps_main |= node.wraps_main
        node.parent.wraps_article |= node.wraps_article
        node.parent.wraps_title |= node.wraps_title
        node.parent.paragraphs += node.paragraphs
    for node in nodes[1:]:
        is_landmark = node.tag in _LANDMARK_TAGS or node.role in _LANDMARK_TAGS
        node.landmark = node if is_landmark else node.parent.landmark
        node.furniture = (
            node.parent.furniture
            or node.tag != TEXT_TAG
            and _is_boilerplate(node, nodes[0])
        )


def _is_boilerplate(node: Node, body: Node) -> bool:
    words = {word.lower() for word in _NAME_PART.findall(node.names)}
    matches_tag_or_role = (
        node.tag in _BOILERPLATE_TAGS or node.role in _BOILERPLATE_ROLES
    )
    if (
        not (
            matches_tag_or_role or words & _BOILERPLATE_WORDS or words & _COMMENT_WORDS
        )
        or node.wraps_main
    ):
        return False
    if node.wraps_title and node.parent.landmark:
        return False
    if node.tag in _BOILERPLATE_TAGS - {"form"}:
        return True
    has_most_paragraphs = 2 * node.paragraphs > body.paragraphs
    if words & _COMMENT_WORDS:
        return not (node.wraps_title and (node.wraps_article or has_most_paragraphs))
    return node.wraps_title + node.wraps_article + has_most_paragraphs < 2


def _compute_node_counts(nodes: list[Node]) -> None:
    """Aggregate counts bottom-up and compute densities, treating boilerplate as link text."""
    for node in reversed(nodes[1:]):
        if node.furniture or node.is_link:
            node.link_chars = node.chars
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + (node.tag != TEXT_TAG)
        node.parent.link_tags += node.link_tags + node.is_link
    page_link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in nodes:
        node.density = composite_density(node, page_link_ratio)
        if node.parent:
            node.parent.density_sum += node.density


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag scaled by the log inverse link ratio, or 0 for link-only nodes."""
    chars = node.chars
    tags = max(node.tags, 1)
    non_link_chars = node.chars - node.link_chars
    if not non_link_chars:
        return 0.0
    inverse_link_ratio = chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    base = math.log(
        chars / non_link_chars * node.link_chars + page_link_ratio * chars + math.e + 1
    )
    return chars / tags * math.log(1 + inverse_link_ratio, base)


def _score_candidate(node: Node) -> tuple[bool, float]:
    """Score a candidate by its density sum, weighted by markup hints.

    Candidates within a landmark that contains the title always rank first. A title or landmark
    alone only boosts the score. Lists of containers with links, such as comments, are penalised.
    """
    children = [child for child in node.children if child.chars]
    is_listing = len(children) > 2 and all(
        c.link_tags and c.tag not in _CONTENT_TAGS for c in children[1:]
    )
    hints = node.wraps_title + (node.landmark is not None) - 2 * is_listing
    return (
        bool(node.landmark and node.landmark.wraps_title),
        node.density_sum * _HINT_WEIGHT**hints,
    )


def _select_article_nodes(best: Node, threshold: float) -> list[Node]:
    """Return the best candidate along with its title and similarly structured sibling sections."""
    if best.landmark and best.landmark.tag == "article":
        best = best.landmark
    # Walk up through wrappers that add no non-link text.
    while (
        best.parent
        and not _is_landmark(best)
        and _count_non_link_chars(best.parent) == _count_non_link_chars(best)
    ):
        best = best.parent
    if not best.parent or _is_landmark(best):
        return [best]

    selected, accept_title = [], not best.wraps_title
    can_match_siblings = best.names or best.tag == "section"
    accept_content = best.landmark or not best.wraps_title and best.parent.parent
    for node in best.parent.children:
        accept_title &= node is not best
        is_title = (
            accept_title
            and (node.wraps_title or node.tag in HEADING_TAGS)
            and not node.furniture
        )
        is_similar = can_match_siblings and (node.tag, node.names) == (
            best.tag,
            best.names,
        )
        is_dense = node.density >= threshold or not node.link_chars
        if (
            node is best
            or is_title
            or is_dense
            and (is_similar or accept_content and node.tag in _CONTENT_TAGS)
        ):
            selected.append(node)
    return selected


def _is_landmark(node: Node) -> bool:
    return node.landmark is node


def _count_non_link_chars(node: Node) -> int:
    return node.chars - node.link_chars


def _iter_text(root: Node, threshold: float) -> Iterator[str]:
    """Yield the text under `root` in document order, with a NUL at each block boundary."""
    stack: list[Node | None] = [root]
    while stack:
        node = stack.pop()
        if node is None:
            yield "\0"
        elif node.tag == TEXT_TAG:
            yield node.text
        else:
            if node.tag not in INLINE_TAGS:
                yield "\0"
                stack.append(None)
            if not node.furniture and (
                node is root or not _is_link_list(node, threshold)
            ):
                stack.extend(reversed(node.children))


def _is_link_list(node: Node, threshold: float) -> bool:
    if (
        node.tag not in ("div", "ol", "section", "ul")
        or node.paragraphs
        or node.wraps_title
    ):
        return False
    return (
        node.link_tags > 1
        and node.link_chars > _count_non_link_chars(node)
        and node.density < threshold
    )
