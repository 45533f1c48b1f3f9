"""Encode text to token ids with a ``tokenizers`` file, caching ids per word in each task when that is lossless."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.batches import (
    find_strings,
    lengths_to_offsets,
    from_utf8_buffers,
    to_utf8_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_WORDS_AT_ONCE = 256
_MAX_REMEMBERED_BYTES = 16 * 1024**2
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

_WORD_TERMINATORS = '\n!"#$%&)*,.:;?'
_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# UTF-8 lead bytes of characters that cannot be whitespace. Unicode spaces start with C2 or E1 to E3.
_BEGINS_WORD = _ALPHANUMERIC | np.array(
    [byte > 0xC2 and not 0xE1 <= byte <= 0xE3 for byte in range(256)]
)

# A word guaranteed to be a single pre-token: an optional space followed by Latin, Greek or Cyrillic letters.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-џ]+\z"
# Byte-level vocabularies map the unprintable bytes, in order, to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of byte-level pre-token boundaries that hold in any context.

    The latter occur before a space that starts a word, between a word and its punctuation, and after a single newline.
    """
    begins_word = _BEGINS_WORD.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & begins_word[1:]
    terminators = np.flatnonzero(
        np.isin(data[1:], list(_WORD_TERMINATORS.encode()), kind="sort")
    )
    is_boundary[1 + terminators[_ALPHANUMERIC[data[terminators]]]] = True
    is_boundary[2:-1] |= (
        (data[:-2] > 0x20)
        & (data[:-2] < 0x7F)
        & (data[1:-1] == ord("\n"))
        & begins_word[2:]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


@dataclass
class TextEncoder:
    """A tokenizer that is serialized to tasks as its JSON ``definition``, so executors need no copy of the file."""

    definition: str

    def __post_init__(self):
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load a ``tokenizers`` file, defaulting to ``DEFAULT_VOCABULARY`` in the TOKENIZER_DIR directory."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_text(encoding="utf-8")
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if not self._is_wordwise:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        data, offsets = to_utf8_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = from_utf8_buffers(data, boundaries).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(offsets)), ids.values
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_wordwise(self) -> bool:
        """Whether this is a plain byte-level tokenizer, whose tokens never span the word boundaries in ``encode``."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                self._tokenizer.token_to_id(byte) is not None
                for byte in ByteLevel.alphabet()
            )
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or token.content.isalpha()
                for token in added
            )
            and all(
                token.content.isascii()
                and set(token.content).isdisjoint(f" {_WORD_TERMINATORS}")
                for token in added
            )
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. Cache misses are tokenized, then cached if within the size limit."""
        matches = find_strings(words, self._words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_idx = np.flatnonzero((cache_idx < 0) & is_plain)
        mixed_idx = np.flatnonzero((cache_idx < 0) & ~is_plain)
        miss_idx = np.concatenate([plain_idx, mixed_idx])
        cache_idx[miss_idx] = len(self._words) + np.arange(len(miss_idx))

        misses = words.take(miss_idx)
        ids = np.array(
            self._merge(misses[: len(plain_idx)])
            + self._split_and_merge(misses[len(plain_idx) :]),
            np.uint32,
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            to_utf8_buffers(misses)[1]
        )
        all_words = pa.concat_arrays([self._words, misses])
        all_ids = pa.concat_arrays(
            [self._ids, pa.ListArray.from_arrays(token_offsets, ids)]
        )
        if all_words.nbytes + all_ids.nbytes <= _MAX_REMEMBERED_BYTES:
            self._words, self._ids = all_words, all_ids
        return all_ids.take(cache_idx)

    def _merge(self, words: pa.Array) -> list[int]:
        """Return the concatenated token ids of plain words, calling the model directly at less than half the cost."""
        data, offsets = to_utf8_buffers(words)
        chars = _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        return [
            token.id
            for start, end in pairwise(offsets.tolist())
            for token in tokenize(chars[start:end])
        ]

    def _split_and_merge(self, words: pa.Array) -> list[int]:
        """Return the concatenated token ids of arbitrary words, using the full tokenizer pipeline."""
        ids = []
        for batch in batched(words.to_pylist(), _WORDS_AT_ONCE):
            ids += self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).ids
        return ids
