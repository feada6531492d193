"""Parse HTML into a tree of block elements and *text runs*, the spans of text between block boundaries."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from wattmill.llm.html_names import (
    COMMENT_WORDS,
    HEADINGS,
    get_element_names,
    is_inline_boilerplate,
)

# HTML element categories: block-level, void (no content) and non-content (not rendered as text).
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_ARTICLE_START_TAGS = frozenset({"article", "h1", "main"})

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAG_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """An HTML element, or a text run if `tag` is empty. Counts are aggregated over all descendants."""

    tag: str
    parent: Node | None = None
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Node] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse `html` and return all nodes in document order, starting with the body.

    Missing end tags are inferred and unmatched end tags are ignored.
    """
    builder = _TreeBuilder()
    # HTMLParser raises on unknown marked sections, so treat them as comments, as browsers do.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    builder.end_run()
    for node in reversed(builder.nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.links += node.links
    return builder.nodes


class _TreeBuilder(HTMLParser):
    """Build a node for each block element and count inline elements in their enclosing text run.

    Inline boilerplate has no node to prune later, so its text is suppressed during parsing. Unless the element holds
    reader comments, suppression stops at the start of an article, which implies it was a wrapper or was never closed.
    """

    def __init__(self):
        super().__init__()
        self.nodes = [Node("body")]
        self._open: list[tuple[str, Node, bool]] = [("body", self.nodes[0], False)]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._counts: Counter[str] = Counter()
        self._muted_depth = 0
        self._mutes_comments = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_run()
        if tag in _BLOCK_TAGS:
            self._close({"p"}, _NON_CONTENT_TAGS)
        if tag in _IMPLIED_END_TAG_RULES:
            self._close(*_IMPLIED_END_TAG_RULES[tag])
        if tag in _VOID_TAGS:
            self._counts["tags"] += 1
            return
        _, block, skip_content = self._open[-1]
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        skip_content = skip_content or is_hidden or tag in _NON_CONTENT_TAGS
        if not skip_content and tag in _BLOCK_TAGS:
            block = self._add(Node(tag, block, attributes))
        elif not skip_content:
            self._counts["tags"] += 1
            self._counts["links"] += tag == "a"
            self._mute_if_furniture(tag, attributes)
        if tag in _ARTICLE_START_TAGS and not self._mutes_comments:
            self._muted_depth = 0
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, block, skip_content))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close(HEADINGS if tag in HEADINGS else {tag}, ())
            self.end_run()
        else:
            self._close({tag}, ())

    def handle_data(self, data: str) -> None:
        if not (self._open[-1][2] or self._muted_depth):
            self._pieces.append(data)
            if self._depths.get("a"):
                self._counts["link_chars"] += len(" ".join(data.split()))

    def end_run(self) -> None:
        _, block, skip_content = self._open[-1]
        if not skip_content and (self._pieces or self._counts):
            text = " ".join("".join(self._pieces).split())
            if text or self._counts:
                self._add(Node("", block, text=text, chars=len(text), **self._counts))
            self._pieces.clear()
            self._counts.clear()

    def close(self) -> None:
        super().close()
        while self._open[-1][2]:
            self._pop()

    def _mute_if_furniture(self, tag: str, attributes: dict[str, str | None]) -> None:
        names = get_element_names(tag, attributes)
        if not self._muted_depth and is_inline_boilerplate(tag, names):
            self._muted_depth, self._mutes_comments = len(self._open), bool(
                names & COMMENT_WORDS
            )

    def _close(self, tags: set[str], scope_tags: set[str]) -> None:
        """Close the innermost open element in `tags` and its open descendants, unless any is in `scope_tags`."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._pop()

    def _pop(self) -> None:
        if self._open[-1][0] in _BLOCK_TAGS:
            self.end_run()
        self._depths[self._open.pop()[0]].pop()
        if len(self._open) == self._muted_depth:
            self._muted_depth = 0

    def _innermost(self, tags: set[str]) -> int:
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def _add(self, node: Node) -> Node:
        node.parent.children.append(node)
        self.nodes.append(node)
        return node
