"""Encode text with the `tokenizers` library, caching the token ids of each distinct word per task."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wattmill.llm.arrays import (
    Batches,
    as_strings,
    split_bytes,
    flatten_bytes,
    slice_batches,
)

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2**22
_MAX_KNOWN_BYTES = 2**26
_BYTES_PER_ENTRY = 110
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x130)]))
)
_is_latin_word = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch
_PROBE = f"It's 12.5, or  so.\n\n  Two\twords, {_LATIN_LETTERS}... x ,y\n(z).\nThe endOfIt,\n "
_PROBE += " ".join(f"a{mark}b" for mark in string.punctuation)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encode text using a tokenizer definition that is read on the driver and serialised with each task.

    `end_id` is the only special token added. Special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id

    def largest_id(self) -> int:
        return max(self.end_id, *self._tokenizer().get_vocab().values())

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch slice with the concatenated token ids of its `text` values and their row offsets."""
        cache = _WordTokenCache(self._tokenizer())
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            boundaries = (
                _find_word_boundaries(data, offsets) if cache.by_words else offsets
            )
            ids, id_offsets = cache.ids_of(split_bytes(data, boundaries))
            id_offsets = id_offsets[np.searchsorted(boundaries, offsets)]
            yield batch, np.insert(
                ids, id_offsets[1:], self.end_id
            ), id_offsets + np.arange(len(offsets))

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


class _WordTokenCache:
    """Per-task cache of token ids by word, cleared when it exceeds its memory limit.

    The library spends most of its time tracking offsets during normalisation and pre-tokenisation. A word of Latin
    letters is a single pre-token that can be mapped character by character, so it is passed directly to the tokenizer's
    model. `by_words` indicates whether the tokenizer supports this fast path; if not, whole texts are encoded.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._ids: dict[bytes, bytes] = {}
        self._size = 0
        self._spelling = {
            ord(letter): "".join(self._parts(letter)) for letter in _LATIN_LETTERS
        }
        self._spelling[ord(" ")] = "".join(self._parts(" a")).removesuffix("a")
        data, offsets = flatten_bytes(pa.array([_PROBE]))
        words = as_strings(split_bytes(data, _find_word_boundaries(data, offsets)))
        pre_tokens = [
            (
                [word.translate(self._spelling)]
                if _is_latin_word(word)
                else self._parts(word)
            )
            for word in words
        ]
        has_custom_tokens = any(
            not token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.by_words = (
            sum(pre_tokens, []) == self._parts(_PROBE) and not has_custom_tokens
        )

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._size > _MAX_KNOWN_BYTES:
            self._ids, self._size = {}, 0
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(False).tolist()
        packed_ids = [
            ids or self._learn(word)
            for word, ids in zip(unique_words, map(self._ids.get, unique_words))
        ]
        data, offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(encoded.indices)
        )
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _parts(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _learn(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self.by_words and _is_latin_word(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed_ids = self._ids[word] = array("I", ids).tobytes()
        self._size += len(word) + len(packed_ids) + _BYTES_PER_ENTRY
        return packed_ids


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are pre-token boundaries for a word-splitting tokenizer, regardless of wider context.

    Boundaries fall before a space adjacent to a visible character, before a newline that follows a visible character,
    after a newline between two visible characters, and before punctuation that follows a letter. Only ASCII and
    U+00C0 to U+00FF are considered.
    """
    # In UTF-8, U+00C0 to U+00FF have the lead byte 0xC3. All are letters except U+00D7 and U+00F7.
    starts_accented = data == 0xC3
    ends_accented = np.roll(starts_accented, 1)
    is_visible = (
        (data > ord(" ")) & (data <= ord("~")) | starts_accented | ends_accented
    )
    is_letter = ((data | 32) >= ord("a")) & (
        (data | 32) <= ord("z")
    ) | ends_accented & ((data | 32) != 0xB7)
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_punctuation = (
        is_visible & ~is_letter & (data < 128) & ((data < ord("0")) | (data > ord("9")))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space | is_newline)[1:] & is_visible[:-1] | is_punctuation[
        1:
    ] & is_letter[:-1]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
