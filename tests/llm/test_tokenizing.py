"""Tests that per-word encoding produces the same token IDs as encoding whole texts with `tokenizers`."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import load_reference_encoder, make_edge_case_rows
from wattmill.llm import tokenizing
from wattmill.llm.tokenizing import TextEncoder, vocabulary_path


def generate_boundary_texts():
    """Generate random texts from characters that exercise pre-token boundaries."""
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r.,'!_<1aBsÉéßµ×÷İſı\u00a0\u0301\u2003\x1c語",
        "'ll",
        "'re",
        "word",
        "Élan",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]


def encode_texts(encoder, texts):
    batches = [
        pa.record_batch({"text": pa.array(chunk, pa.string())})
        for chunk in (texts[:2], texts[2:9], texts[9:])
    ]
    return [
        ids[start:end].tolist()
        for _, ids, offsets in encoder.encode(batches)
        for start, end in pairwise(offsets)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_despite_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_BYTES", 1000)
    assert tokenizing._WordTokenCache(
        Tokenizer.from_file(vocabulary_path(name))
    ).by_words
    texts = [text for _, text in make_edge_case_rows()] + generate_boundary_texts()
    assert encode_texts(TextEncoder(vocabulary_path(name), 7), texts) == list(
        map(load_reference_encoder(name, 7), texts)
    )


@pytest.mark.parametrize(
    "options",
    [{"use_regex": False, "add_prefix_space": False}, {"add_prefix_space": True}],
)
def test_unsupported_pre_tokenizer_falls_back_to_whole_text_encoding(tmp_path, options):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(**options)
    tokenizer.save(str(tmp_path / "other.json"))
    texts = generate_boundary_texts()[:300]
    expected = [[*tokenizer.encode(text).ids, 0] for text in texts]
    assert encode_texts(TextEncoder(str(tmp_path / "other.json"), 0), texts) == expected
