"""Rule-based detection of personal data (PII) and candidate identifiers. All scans run in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone")
# Matches every text that contains a base span or a candidate.
MENTION_PREFILTER_PATTERN = r"[0-9@_]|\S\.\S|(?i:[ \[(]dot[ \])])"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OBFUSCATED_EMAIL_PATTERN = (
    r"(?<![\w.+-])[\w.+-]+(?i: ?[ \[(]at[ \])] ?[\w-]+(?: ?[ \[(]dot[ \])] ?[\w-]+)+)"
)
_CODE_PATTERN = (
    r"(?:\([0-9]+\) ?|(?<![\w./-]))[\w./-]*?[0-9][\w./-]*(?:(?<=[0-9]) [0-9][\w./-]*)*"
)
_HANDLE_PATTERN = r"(?<![\w-])(?:@\w|[\w-]*?(?:_|\w\.\w))[\w.-]*"
_CANDIDATE_PATTERN = re.compile(
    "|".join([_OBFUSCATED_EMAIL_PATTERN, _CODE_PATTERN, _HANDLE_PATTERN])
)
# Shorter tokens, such as `12` or `e.g`, have no distinctive format and are treated as ordinary words.
_MIN_CANDIDATE_CHARACTERS = 4


def base_spans(text: str) -> list[Span]:
    """Return the email, IP, card and phone spans in `text` as (kind, start, end), sorted by start and then kind.

    Matches of each kind are leftmost and non-overlapping. An invalid match is dropped without trying a shorter one.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[1])


def find_candidates(
    text: str, known_spans: Iterable[Span]
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each code, handle or obfuscated email address outside `known_spans`."""
    cursor = 0
    for _, start, end in [*known_spans, ("", len(text), len(text))]:
        for match in _CANDIDATE_PATTERN.finditer(text, cursor, start):
            token = match[0].strip("./-")
            if sum(map(str.isalnum, token)) >= _MIN_CANDIDATE_CHARACTERS:
                token_start = match.start() + match[0].index(token)
                yield token_start, token_start + len(token)
        cursor = max(cursor, end)


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each of the sorted `spans` with `[KIND]`, repeating for any new base spans that masking exposes."""
    while spans:
        parts, cursor = [], 0
        for kind, start, end in spans:
            if end > cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
                cursor = end
        text = "".join(parts) + text[cursor:]
        spans = base_spans(text)
    return text


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning outward from each @. A left-to-right search would be quadratic on long words."""
    prev_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(prev_end, text.rfind("@", prev_end, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
            prev_end = domain.end()


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    """Return whether `match` has 12 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
