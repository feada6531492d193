"""Tests for PII rules against reference regexes, and for bootstrapping from context cues. All PII is synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.support import (
    assert_same_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_documents,
    tuples_of,
)
from wattmill.llm.pii import BootstrapConfig, find_personal_data, mask_personal_data
from wattmill.llm.pii_rules import KINDS, base_spans, find_candidates, mask_spans
from wattmill.llm.queries import personal_data


def passes_luhn(digits):
    return (
        sum(
            int("0246813579"[int(d)] if position % 2 else d)
            for position, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 9 <= len(digits) <= 15),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def test_linear_scans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@@..-_ +(a0é٣",
        "a@b.c",
        "1.2.3",
        "255",
        "256",
        "0007",
        "+1 555",
        "4111 1111 1111 1111",
        "000000",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    assert list(map(base_spans, texts)) == list(map(plain_spans, texts))


@pytest.mark.parametrize("part", ["a", "7", "1 ", "a@", "+1 ", "a.", "(1"])
def test_long_repetitive_input_is_scanned_in_linear_time(part):
    assert (
        base_spans(part * 300_000) == []
        and len(list(find_candidates(part * 300_000, []))) <= 1
    )


def test_masking_leaves_no_rule_matches():
    text = "From 10.0.0.5 4111111111111111 to +4915112345678@mail.example.com."
    assert mask_spans(text, base_spans(text)) == "From [IP] [CARD] to [EMAIL]."


def make_bootstrap_texts():
    """Build texts where seeds yield the cue `call`, whose matches yield `fax to`, which matches one more number."""
    seeds = [f"Call: +1 (555) 010-000{n} {generate_text(5, n)}" for n in range(5)]
    first_cue_texts = [f"{generate_text(5, n)} call 555-020{n}." for n in range(3)]
    second_cue_texts = [
        f"{generate_text(4, n)} fax to 555-020{n}" for n in (0, 1, 2, 9)
    ]
    common_word_texts = [
        f"the 10.0.0.{n} and the cat and the dog" for n in range(6)
    ] + ["the 1234567 steps"]
    duplicate_seed_texts = ["ref +1 (555) 010-0009"] * 30 + [
        "ref 7654321",
        "ref 7654322",
    ]
    return [
        *seeds,
        *first_cue_texts,
        *second_cue_texts,
        "Without a cue, 555 0201!",
        *common_word_texts,
        *duplicate_seed_texts,
    ]


@pytest.mark.parametrize("iterations, more", [(1, set()), (3, {"555-0209"})])
def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(
    spark, iterations, more
):
    texts = make_bootstrap_texts()
    detections = tuples_of(
        find_personal_data(documents(spark, texts), BootstrapConfig(iterations))
    )
    discovered = [
        (texts[doc_id], span)
        for doc_id, spans in detections
        for span in spans
        if span["kind"] == "identifier"
    ]
    values = {text[span["start"] : span["end"]] for text, span in discovered}
    assert values == {"555-0200", "555-0201", "555-0202", "555 0201", *more}
    assert all(0.8 <= span["confidence"] < 1 for _, span in discovered)
    for doc_id, spans in detections:
        assert [
            tuple(span.values())[:3] for span in spans if span["kind"] in KINDS
        ] == plain_spans(texts[doc_id])


def find_discovered_spans(spark, texts):
    """Return the document ID, value and confidence of each span discovered in one bootstrap iteration."""
    detections = tuples_of(
        find_personal_data(documents(spark, texts), BootstrapConfig(1))
    )
    discovered = [
        (doc_id, span)
        for doc_id, spans in detections
        for span in spans
        if span["kind"] == "identifier"
    ]
    return sorted(
        (doc_id, texts[doc_id][span["start"] : span["end"]], span["confidence"])
        for doc_id, span in discovered
    )


def test_duplicate_non_pii_text_containing_cue_does_not_affect_discovery(spark):
    texts = [
        "call 555-0200",
        "Please call us",
        *(f"call +1 (555) 010-00{n:02}" for n in range(20)),
    ]
    duplicates = ["Please call us"] * 3000 + [
        f"{generate_text(5, n)}. Please call us. {generate_text(5, -n)}"
        for n in range(3000)
    ]
    assert (
        find_discovered_spans(spark, texts + duplicates)
        == find_discovered_spans(spark, texts)
        == [(0, "555-0200", round(20 / 21.2, 6))]
    )


def test_distinct_non_pii_words_lower_confidence_of_prefix_and_suffix_cues(spark):
    cues = {"call {}": 4, "{} is mine": 3, "the {}": 5, "{} and so": 5, "a {}": 200}
    texts = [cue.format(f"555-020{n}") for n, cue in enumerate(cues)]
    for cue, n_words in cues.items():
        texts += [cue.format(f"10.0.0.{n}") for n in range(20)] + [
            cue.format("x" * (n + 1)) for n in range(n_words)
        ]
    assert find_discovered_spans(spark, texts) == [
        (0, "555-0200", round(20 / 24.2, 6)),
        (1, "555-0201", round(20 / 23.2, 6)),
    ]


def test_trusted_cue_detects_handles_and_obfuscated_emails_but_short_codes_only_in_context(
    spark,
):
    values = ["jane_doe", "@janed", "jane at example dot com", "4821", "j.q.public"]
    texts = [
        *(f"contact {value}." for value in values),
        "Ask jane_doe",
        "It weighs 4821 grams",
        "contact us",
    ]
    texts += [f"contact user{n}@mail.example" for n in range(10)]
    assert [row[:2] for row in find_discovered_spans(spark, texts)] == [
        *enumerate(values),
        (5, "jane_doe"),
    ]


def test_trusted_cue_detects_plain_word_only_if_rare(spark):
    texts = [
        *["é 🙂 contact Janedoe now"] * 3,
        "contact us",
        *(f"contact user{n}@mail.example" for n in range(10)),
    ]
    texts += [f"{generate_text(8, n)} us" for n in range(11_000)]
    assert [row[:2] for row in find_discovered_spans(spark, texts)] == [
        (n, "Janedoe") for n in range(3)
    ]


def test_masking_changes_only_pii_spans_in_edge_case_rows(spark):
    pii_rows = [
        (None, "🙂 é a@b.example"),
        (50, generate_text(30_000, "long") + " 10.1.2.3"),
        *[(51, "+44 20 7946 0000")] * 2,
    ]
    masked_rows = [
        (None, "🙂 é [EMAIL]"),
        (50, generate_text(30_000, "long") + " [IP]"),
        *[(51, "[PHONE]")] * 2,
    ]
    docs_df = documents(spark, make_edge_case_rows() + pii_rows)
    result_df = mask_personal_data(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        result_df.select("doc_id", "text"), make_edge_case_rows() + masked_rows
    )


def test_sample_corpus_without_cues_yields_only_base_spans(spark, medium_tables):
    expected = []
    for doc_id, text in read_sample_documents(medium_tables):
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in plain_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, KINDS),
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(personal_data(spark, medium_tables), expected)


def test_empty_input_returns_no_rows(spark):
    assert tuples_of(find_personal_data(documents(spark, []))) == []
