"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, weighted to penalise link text. Content nodes have many dense children, so
the node with the largest sum of child densities is selected as the main content node. The minimum density on the path
from the body to that node is the threshold for including additional content.

Density alone cannot distinguish a long reader comment or a notice from an article. Elements whose tag, role, id or
class marks them as boilerplate are therefore pruned first, along with comments detected by their heading or bylines.
"""

from __future__ import annotations

import math
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from wattmill.llm.arrays import as_strings
from wattmill.llm.html_names import (
    COMMENT_WORDS,
    BOILERPLATE_WORDS,
    HEADINGS,
    get_element_names,
)
from wattmill.llm.html_threads import find_reader_comments
from wattmill.llm.html_tree import Node, parse_page

# Tags that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "form", "menu", "nav"})
_PROSE_TAGS = HEADINGS | {"p", "blockquote", "pre"}
_SECTION_TAGS = _PROSE_TAGS | {"section", "li", "dd"}
# A single line with no markup tying it to the article is treated as a notice if it is shorter than this fraction of
# the main content node's longest line.
_NOTICE_RATIO = 0.3


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Apply `main_text` to each page's `html` and return `page_id`, `url`, `text` and `n_chars`.

    Null or empty HTML yields an empty string. Null ids, null URLs and duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows. Each page is parsed in full within its input partition, without a shuffle.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, as_strings(html_batch)), pa.string())

    text = arrow_udf(extract, "string")(col("html").cast("string"))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line.

    Ties for the main content node are resolved in favour of the first, outermost node.
    """
    nodes = parse_page(html)
    link_ratio = max(nodes[0].link_chars, 1) / max(nodes[0].chars, 1)
    nodes = _prune_nodes(nodes, _find_boilerplate(nodes))
    nodes = _prune_nodes(nodes, find_reader_comments(nodes))
    density = {node: _composite_density(node, link_ratio) for node in nodes}
    density_sums = {node: sum(map(density.get, node.children)) for node in nodes}
    path = [max(nodes, key=density_sums.get)]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(map(density.get, path))

    content_nodes = {path[0], *_find_article_siblings(path, nodes, density, threshold)}
    for node in nodes:
        if node.parent in content_nodes and not (
            density[node] < threshold and _is_link_list(node)
        ):
            content_nodes.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in content_nodes)


def _composite_density(node: Node, link_ratio: float) -> float:
    """Compute a node's composite text density, clamping denominators to at least 1 to avoid division by zero."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    link_penalty = (
        node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
        + link_ratio * node.chars
    )
    text_to_link_ratio = (
        node.chars / max(node.link_chars, 1) * n_tags / max(node.links, 1)
    )
    return (
        node.chars
        / n_tags
        * math.log(text_to_link_ratio, math.log(link_penalty + math.e))
    )


def _find_article_siblings(
    path: list[Node], nodes: list[Node], density: dict, threshold: float
) -> list[Node]:
    """Find siblings of the nodes in `path` that also belong to the article, regardless of the main content's length.

    `path` runs from the main content node up to the body.
    """
    markup_levels = [
        level for level, node in enumerate(path) if _has_article_markup(node)
    ]
    article_levels = [level for level in markup_levels if path[level].tag == "article"]
    # If the main content node is a single prose block, list or table, the article extends at least to its parent.
    top_level = max(
        min(article_levels or markup_levels, default=0),
        int(path[0].tag in _PROSE_TAGS | {"ul", "ol", "table"}),
    )

    n_lines = {node: int(bool(node.text)) for node in nodes}
    max_line_chars = {node: len(node.text) for node in nodes}
    prose_nodes = set()
    for node in reversed(nodes[1:]):
        n_lines[node.parent] += n_lines[node]
        max_line_chars[node.parent] = max(
            max_line_chars[node.parent], max_line_chars[node]
        )
        if (
            node in prose_nodes
            or node.tag in _SECTION_TAGS
            and node.chars > 2 * node.link_chars
        ):
            prose_nodes.update((node, node.parent))

    siblings = []
    for level, (path_child, ancestor) in enumerate(pairwise(path), 1):
        for node in ancestor.children:
            if node is path_child or _is_link_list(node):
                continue
            is_prose = node.tag == "h1" or level == 1 and node.tag in _PROSE_TAGS
            is_section = not markup_levels and node in prose_nodes
            # A heading alone can push a short section's density below the threshold set by a longer peer section.
            is_peer = is_section and (
                node.tag == "section" or level == 1 and node.tag == path_child.tag
            )
            is_notice = (
                not is_section
                and n_lines[node] == 1
                and node.chars < _NOTICE_RATIO * max_line_chars[path[0]]
            )
            if (
                level <= top_level
                or is_prose
                or is_peer
                or density[node] >= threshold
                and not is_notice
            ):
                siblings.append(node)
    return siblings


def _has_article_markup(node: Node) -> bool:
    return node.tag in ("article", "main") or node.attributes.get("role") == "main"


def _is_link_list(node: Node) -> bool:
    return (
        bool(node.tag)
        and node.tag not in _PROSE_TAGS
        and node.links > 1
        and 2 * node.link_chars > node.chars
    )


def _find_boilerplate(nodes: list[Node]) -> set[Node]:
    """Find elements whose tag or attributes mark them as boilerplate, excluding wrappers around the article."""
    wrappers = set()
    for node in reversed(nodes):
        if (
            node in wrappers
            or node.tag in ("h1", "main", "article")
            or node.attributes.get("role") == "main"
        ):
            wrappers.add(node.parent)
    half_page_chars = nodes[0].chars / 2

    boilerplate, article_nodes = set(), set()
    for node in nodes[1:]:
        if not node.tag:
            continue
        if node.parent in article_nodes or node.tag in ("article", "main"):
            article_nodes.add(node)
        names = get_element_names(node.tag, node.attributes)
        is_boilerplate = node.tag in _BOILERPLATE_TAGS or names & BOILERPLATE_WORDS
        is_page_header = "header" in names and node not in article_nodes
        is_wrapper = (
            node in wrappers or node.tag == "main"
        ) and node.chars > half_page_chars
        if (is_boilerplate or is_page_header) and (
            not is_wrapper or names & {"aside", *COMMENT_WORDS}
        ):
            boilerplate.add(node)
    return boilerplate


def _prune_nodes(nodes: list[Node], excluded: set[Node]) -> list[Node]:
    """Remove the `excluded` nodes and their descendants from the tree, and recompute the subtree counts."""
    if not excluded:
        return nodes
    retained = {nodes[0]: None}
    for node in nodes[1:]:
        if node.parent in retained and node not in excluded:
            retained[node] = None
    for node in reversed(retained):
        if node.tag:
            node.children = [child for child in node.children if child in retained]
            node.chars = sum(child.chars for child in node.children)
            node.link_chars = sum(child.link_chars for child in node.children)
            node.tags = sum(child.tags + bool(child.tag) for child in node.children)
            node.links = sum(child.links for child in node.children)
    return list(retained)
