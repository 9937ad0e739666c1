"""Compute the composite text density of DOM nodes and select the main content."""

import re
from collections import defaultdict
from collections.abc import Container, Iterator
from math import e, log

from pairsignal.llm.html.dom import ARTICLE_HEADER_MARKER, HEADING_TAGS, Node
from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PARAGRAPH_TAGS = HEADING_TAGS | {"#text", "p"}
# Elements that are always part of a larger text.
_FRAGMENT_TAGS = _PARAGRAPH_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol pre table tbody tfoot thead tr ul".split()
)
# A block with multiple links is a link list if they make up more than this fraction of its text.
_LINK_LIST_THRESHOLD = 0.7
# Density sum multiplier for the headline's parent, so that a short article outranks its comment section.
_HEADLINE_WEIGHT = 3
# Matches the full heading of a comment section, in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ |(?:reader|user)s?'? )?(?:comments?|replies|kommentare|commentaires|comentarios)(?: ?\(\d+\))?:?"
    r"|\d+ (?:reply|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_COMMENTS_MARKER = frozenset({"replies"})


def compute_densities(nodes: list[Node]) -> None:
    """Set each node's subtree counts, ``density`` and ``density_sum`` (the sum of its children's densities).

    Boilerplate text is counted as link text, which suppresses its density.
    """
    _propagate_boilerplate(nodes)
    _mark_comments(nodes)
    for node in reversed(nodes[1:]):
        if node.furniture:
            node.link_chars, node.link_tags = node.chars, node.tags
        parent = nodes[node.parent]
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + (node.tag != "#text")
        parent.link_tags += node.link_tags
    page_link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in nodes:
        node.density = composite_density(node, page_link_ratio)
        if node.parent >= 0:
            nodes[node.parent].density_sum += node.density


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, penalised by the node's link ratio relative to the whole page."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    base = log(
        node.chars / max(node.chars - node.link_chars, 1) * link_chars
        + page_link_ratio * node.chars
        + e
    )
    return (
        node.chars
        / tags
        * log(node.chars / link_chars * tags / max(node.link_tags, 1), base)
    )


def mark_content(nodes: list[Node]) -> None:
    """Set ``is_content`` on the nodes that belong to the article. Densities must already be computed.

    The content root is derived from the node with the highest weighted density sum, and the threshold is the
    minimum density on the path from that node to the body. Within the root, only boilerplate and link lists at or
    below the threshold are excluded, so short paragraphs are kept. A node adjacent to the path is included if it
    is the article's headline, or if it has the same tag and class as its sibling on the path and meets the
    threshold. The latter handles articles split across several containers.
    """
    weights = {
        node.parent: _HEADLINE_WEIGHT
        for node in nodes
        if _is_headline(node) and node.parent
    }
    path = [
        max(
            range(len(nodes)),
            key=lambda node_idx: nodes[node_idx].density_sum * weights.get(node_idx, 1),
        )
    ]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    threshold = min(nodes[node_idx].density for node_idx in path)
    path = path[_find_content_root_index(nodes, path) :]
    selected = {path[0], *_find_sibling_content(nodes, path, threshold)}
    for node_idx, node in enumerate(nodes):
        is_sparse_list = _is_link_list(node) and node.density <= threshold
        is_inherited = (
            node_idx > 0 and nodes[node.parent].is_content and not is_sparse_list
        )
        node.is_content = not node.furniture and (node_idx in selected or is_inherited)


def _is_link_list(node: Node) -> bool:
    return (
        node.tag not in _PARAGRAPH_TAGS
        and node.link_tags > 1
        and node.link_chars > _LINK_LIST_THRESHOLD * node.chars
    )


def _find_content_root_index(nodes: list[Node], path: list[int]) -> int:
    """Return the content root's position in ``path``. The densest node may cover only part of the article."""
    tags = [nodes[node_idx].tag for node_idx in path]
    if "article" in tags:
        return tags.index("article")
    pos = next(pos for pos, tag in enumerate(tags) if tag not in _FRAGMENT_TAGS)
    while pos + 2 < len(path) and not _has_headline(nodes, path[pos]):
        if not _count_children(nodes, path[pos + 1], HEADING_TAGS | {"p"}):
            break
        pos += 1
    return pos


def _find_sibling_content(
    nodes: list[Node], path: list[int], threshold: float
) -> Iterator[int]:
    needs_headline = not _has_headline(nodes, path[0])
    for node_idx in path[:-1]:
        node = nodes[node_idx]
        for sibling_idx in nodes[node.parent].children:
            sibling = nodes[sibling_idx]
            if (
                sibling_idx != node_idx
                and (sibling.tag, sibling.style) == (node.tag, node.style)
                and sibling.density >= threshold
            ):
                # With no class to match on, require multiple paragraphs to distinguish content from a notice.
                if node.style or _count_children(nodes, sibling_idx, {"p"}) > 1:
                    yield sibling_idx
            if needs_headline and sibling_idx < node_idx:
                yield from (
                    idx
                    for idx in (sibling_idx, *sibling.children * (node.parent > 0))
                    if _is_headline(nodes[idx])
                )


def _is_headline(node: Node) -> bool:
    return node.tag == "h1" and node.link_chars < node.chars


def _has_headline(nodes: list[Node], node_idx: int) -> bool:
    candidates = (
        idx
        for child in nodes[node_idx].children
        for idx in (child, *nodes[child].children)
    )
    return any(
        nodes[idx].tag == "h1" and not nodes[idx].furniture for idx in candidates
    )


def _count_children(nodes: list[Node], node_idx: int, tags: Container[str]) -> int:
    return sum(
        nodes[child].tag in tags and not nodes[child].furniture
        for child in nodes[node_idx].children
    )


def _propagate_boilerplate(nodes: list[Node]) -> None:
    """Propagate boilerplate markers to descendants, except from page wrappers or to article headings."""
    for node_idx in _find_page_wrappers(nodes):
        nodes[node_idx].furniture = frozenset()
    in_article = [False] * len(nodes)
    in_article_header = [False] * len(nodes)
    for node_idx, node in enumerate(nodes[1:], 1):
        in_article[node_idx] = in_article[node.parent] or node.tag in (
            "article",
            "main",
        )
        if (
            node.furniture == ARTICLE_HEADER_MARKER
            or node.furniture == {"header"}
            and in_article[node_idx]
        ):
            node.furniture, in_article_header[node_idx] = (
                frozenset(),
                node.tag not in HEADING_TAGS,
            )
        elif in_article_header[node.parent]:
            in_article_header[node_idx] = node.tag not in HEADING_TAGS
            node.furniture = (
                ARTICLE_HEADER_MARKER if node.tag == "#text" else node.furniture
            )
        node.furniture = node.furniture or nodes[node.parent].furniture


def _mark_comments(nodes: list[Node]) -> None:
    """Mark reader comments that have no identifying class, id or role.

    Comments must follow a headline and a paragraph in the page or enclosing article. They are detected as nested
    ``article`` elements, as recommended by the HTML standard, or by a comment section heading.
    """
    nearest_article = [0] * len(nodes)
    seen_tags = defaultdict(set)
    for node_idx, node in enumerate(nodes[1:], 1):
        parent_article = nearest_article[node.parent]
        nearest_article[node_idx] = (
            node_idx if node.tag == "article" else parent_article
        )
        is_nested = (
            node.tag == "article"
            and parent_article > 0
            and seen_tags[parent_article] >= {"h1", "p"}
        )
        if (
            is_nested
            or seen_tags[0] >= {"h1", "p"}
            and _has_comments_heading(nodes, node)
        ):
            node.furniture = _COMMENTS_MARKER
        node.furniture = node.furniture or nodes[node.parent].furniture
        if node.link_chars < node.chars and not node.furniture:
            for scope in (0, parent_article):
                seen_tags[scope].add(nodes[node.parent].tag)


def _has_comments_heading(nodes: list[Node], node: Node) -> bool:
    if (
        not node.children
        or (first_child := nodes[node.children[0]]).tag not in HEADING_TAGS
        or first_child.tag == "h1"
    ):
        return False
    return any(
        _COMMENTS_HEADING_PATTERN.fullmatch(nodes[child].text)
        for child in first_child.children
    )


def _find_page_wrappers(nodes: list[Node]) -> list[int]:
    """Nodes that are named like furniture, yet hold the headline and most of the text outside other furniture."""
    chars = [node.chars for node in nodes]
    candidates = []
    subtree_tags = [{node.tag} & {"h1", "main", "p"} for node in nodes]
    for node_idx in range(len(nodes) - 1, 0, -1):
        node, tags = nodes[node_idx], subtree_tags[node_idx]
        if node.furniture:
            if node.tag in ("aside", "footer", "header", "nav") or not tags > {"p"}:
                continue
            candidates.append(node_idx)
        chars[node.parent] += chars[node_idx]
        subtree_tags[node.parent] |= tags
    return [node_idx for node_idx in candidates if 2 * chars[node_idx] > chars[0]]
