"""Classify HTML elements as boilerplate based on their tag, role, id and classes."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import lru_cache

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Keywords in roles, ids, classes and custom tags that indicate boilerplate.
ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
COMMENT_WORDS = frozenset({"comment", "comments"})
BOILERPLATE_WORDS = frozenset(
    """alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer masthead menu
    modal nav navbar navigation newsletter notice pagination popup related replies reply share sidebar social subscribe
    widget""".split()
).union(ADVERT_WORDS, COMMENT_WORDS)

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as `category-social`, `has-comments` and `sidebar-layout` describe a topic or a nearby element,
# not the element itself.
_MODIFIER_LABEL_PATTERN = re.compile(
    r"(category|has|no|tag|with|without) .*|.* (disabled|enabled|layout)"
)


def get_element_names(tag: str, attributes: Mapping[str, str | None]) -> set[str]:
    """Return the tag plus the words in the element's custom tag name, role, id, classes and microdata.

    Headings use only their role and classes, since a heading's id just repeats its text.
    """
    attribute_names = (
        ("role", "class") if tag in HEADINGS else ("role", "id", "class", "itemprop")
    )
    labels = " ".join(filter(None, map(attributes.get, attribute_names))).split()
    return {tag}.union(
        *map(_tokenize_label, [tag, *labels] if _is_custom_tag(tag) else labels)
    )


def is_inline_boilerplate(tag: str, names: set[str]) -> bool:
    """Return whether an inline element is boilerplate.

    Standard tags are matched only against ad keywords: a `comment` span is syntax highlighting, not a reader comment.
    """
    return not names.isdisjoint(
        BOILERPLATE_WORDS if _is_custom_tag(tag) else ADVERT_WORDS
    )


def _is_custom_tag(tag: str) -> bool:
    return "-" in tag


@lru_cache(maxsize=4096)
def _tokenize_label(label: str) -> tuple[str, ...]:
    words = tuple(map(str.lower, _WORD_PATTERN.findall(label)))
    return () if _MODIFIER_LABEL_PATTERN.fullmatch(" ".join(words)) else words
