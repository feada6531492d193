"""Detect reader comments by heading or structure when no tag, id or class identifies them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

from wattmill.llm.html_names import HEADINGS
from wattmill.llm.html_tree import Node

# Common comment thread headings, and byline dates and verbs, in English, German, French and Spanish.
_THREAD_HEADING_PATTERN = re.compile(
    r"(\d+ |no |one |reader |user )?(comments?|kommentare?|commentaires?|comentarios?)( ?\(?\d+\)?)? ?:?"
    r"|\d+ (repl(y|ies)|responses?)|(add|leave|post) a (comment|reply)",
    re.IGNORECASE,
)
_BYLINE_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}|\d \w+ ago\b"
    r"|\b(says|wrote|sagt|schrieb|dit|écrit|dice|escribió) ?:?$",
    re.IGNORECASE,
)
_POST_TAGS = frozenset({"article", "div", "li", "section"})
_OUTLINE_TAGS = frozenset({"h1", "h2", "h3", "figcaption"})
_MAX_BYLINE_CHARS = 80


def find_reader_comments(nodes: list[Node]) -> set[Node]:
    """Return the nodes that are comment threads or individual reader posts.

    Comments follow the article, so only nodes after the first paragraph following the last headline are considered.
    Posts are not flagged on a page that contains nothing else.
    """
    headline_idx = max(
        (idx for idx, node in enumerate(nodes) if node.tag in ("h1", "main")), default=0
    )
    paragraph_idx = next(
        (idx for idx in range(headline_idx, len(nodes)) if _is_paragraph(nodes[idx])),
        len(nodes),
    )
    candidates = set(nodes[paragraph_idx + 1 :])
    boundary_runs = _find_boundary_runs(nodes)
    section_nodes, byline_posts = set(), set()
    for node in nodes:
        if len(node.children) > 1:
            section_nodes.update(_iter_comment_section(node, candidates, boundary_runs))
            byline_posts.update(
                _find_posts_with_bylines(node, candidates, boundary_runs)
            )
    return section_nodes | (
        byline_posts - _find_nodes_between_paragraphs(nodes)
        if byline_posts
        else byline_posts
    )


def _is_paragraph(node: Node) -> bool:
    return len(node.text) > _MAX_BYLINE_CHARS and node.parent.tag not in HEADINGS


def _find_boundary_runs(nodes: list[Node]) -> dict[Node, tuple[Node, Node]]:
    """Map each node that contains text to its first and last text runs."""
    boundary_runs = {}
    for node in reversed(nodes[1:]):
        if node.text:
            boundary_runs[node] = node, node
        if node in boundary_runs:
            boundary_runs[node.parent] = (
                boundary_runs[node][0],
                boundary_runs.get(node.parent, boundary_runs[node])[1],
            )
    return boundary_runs


def _iter_comment_section(
    parent: Node, candidates: set[Node], boundary_runs: dict
) -> Iterator[Node]:
    """Yield a heading such as "3 comments" and its siblings up to the next heading of the same or a higher level."""
    level = None
    for node in parent.children:
        if (
            node.tag in HEADINGS
            and node in boundary_runs
            and node in candidates
            and node.tag <= (level or node.tag)
        ):
            level = (
                node.tag
                if _THREAD_HEADING_PATTERN.fullmatch(boundary_runs[node][0].text)
                else None
            )
        if level:
            yield node


def _find_posts_with_bylines(
    parent: Node, candidates: set[Node], boundary_runs: dict
) -> list[Node]:
    """Return the children of `parent` that look like reader posts.

    Children are grouped by tag and first class. A group matches if it has at least two members and each is prose that
    starts or ends with a byline.
    """

    def group_key(node: Node) -> tuple[str, ...]:
        return node.tag, *(node.attributes.get("class") or "").split()[:1]

    def is_post(node: Node) -> bool:
        first, last = boundary_runs[node]
        is_prose = first is not last and 2 * node.link_chars < node.chars
        return (
            node in candidates
            and is_prose
            and (_is_byline(first, may_be_link=True) or _is_byline(last))
        )

    blocks = [
        node
        for node in parent.children
        if node.tag in _POST_TAGS and node in boundary_runs
    ]
    posts = list(filter(is_post, blocks))
    block_counts = Counter(map(group_key, blocks))
    post_counts = Counter(map(group_key, posts))
    return [
        node
        for node in posts
        if block_counts[group_key(node)] == post_counts[group_key(node)] > 1
    ]


def _is_byline(run: Node, may_be_link: bool = False) -> bool:
    if (
        run.chars > _MAX_BYLINE_CHARS
        or run.parent.tag in _OUTLINE_TAGS
        or run.text.endswith((".", "!", "?"))
    ):
        return False
    return may_be_link and run.links > 0 or bool(_BYLINE_PATTERN.search(run.text))


def _find_nodes_between_paragraphs(nodes: list[Node]) -> set[Node]:
    """Find nodes between two paragraphs under the same heading.

    These are article content, such as a timeline, even when they are structured like comments.
    """
    enclosed = set()
    for node in nodes:
        prev_idx = None
        for idx, child in enumerate(node.children):
            if node in enclosed:
                enclosed.add(child)
            elif child.tag in HEADINGS:
                prev_idx = None
            elif child.tag == "p" and child.chars > _MAX_BYLINE_CHARS:
                enclosed.update(
                    () if prev_idx is None else node.children[prev_idx + 1 : idx]
                )
                prev_idx = idx
    return enclosed
