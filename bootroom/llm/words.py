"""Word tokenization and shingling for UTF-8 text.

Unless an operator specifies otherwise, A-Z is lowercased and words are split on ASCII whitespace.
A shingle is a word n-gram. A text with fewer words than the shingle size yields one shingle, and
a text with no words yields none.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from bootroom.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    row_indices,
    run_offsets,
    mix64,
    to_binary,
)

SHINGLE_WORDS = 5
SPACE = ord(" ")


def make_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_TABLE = make_translation_table(b" \t\n\v\f\r")


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text i has ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(cls, data: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> "Words":
        """Split ``data`` into words at the ``starts`` offsets and dictionary-encode them."""
        encoded = to_binary(data, np.append(starts, len(data))).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as ``bytes`` objects."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word in the texts. Each distinct word is hashed once."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE) -> Words:
    """Apply ``translation_table`` to the texts' bytes and split on spaces."""
    data, offsets = from_binary(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != SPACE
    after_boundary = np.append(True, ~in_word)
    after_boundary[offsets] = True
    is_start = in_word & after_boundary[:-1]
    word_offsets = np.searchsorted(np.flatnonzero(is_start), offsets)
    return Words.cut(data[in_word], np.flatnonzero(is_start[in_word]), word_offsets)


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's 64-bit shingle hashes in text order, and the per-text offsets."""
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, shingle_size), 0)
    padded = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], padded_lengths - lengths), 0
    )
    rolling_hashes = np.zeros(max(len(padded) - shingle_size + 1, 0), np.uint64)
    for i in range(shingle_size):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[i : i + len(rolling_hashes)]
    counts = np.maximum(padded_lengths - shingle_size + 1, 0)
    return mix64(
        rolling_hashes[concat_ranges(lengths_to_offsets(padded_lengths)[:-1], counts)]
    ), lengths_to_offsets(counts)


def hashed_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets."""
    hashes, offsets = shingle_hashes(texts, shingle_size)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    run_starts = run_offsets(row_indices(offsets), hashes)[:-1]
    return hashes[run_starts], np.searchsorted(run_starts, offsets)


def shingle_set(text: bytes, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return one text's shingles as word tuples, for exact comparisons unaffected by hash collisions."""
    words = text.lower().split()
    return set(zip(*(words[i:] for i in range(min(shingle_size, len(words))))))
