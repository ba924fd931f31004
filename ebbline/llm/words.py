"""Dictionary-encoded words for a batch of texts, so each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbline.llm.arrays import (
    binary_array,
    combine_hashes,
    concat_lists,
    lengths_to_offsets,
    row_numbers,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words, given the offset of each text's first word."""
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def expand(self, lists: pa.Array) -> pa.Array:
        """Given one list per distinct word, concatenate the lists for each text's words."""
        return concat_lists(lists.take(self.codes), self.offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, tab, LF, VT, FF and CR), dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    return Words.of(
        parts.flatten().filter(is_word), lengths_to_offsets(is_word)[parts.offsets]
    )


def split_texts_at(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> Words:
    """Split texts before each byte offset in ``split_points``, preserving all bytes."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[split_points] = is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    segments = binary_array(data, starts).view(pa.large_string())
    return Words.of(segments, np.searchsorted(starts, offsets))


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and start position of each word n-gram within a text."""
    rows = row_numbers(offsets)
    n_windows = max(len(hashes) - n + 1, 0)
    starts = np.flatnonzero(rows[:n_windows] == rows[n - 1 : n - 1 + n_windows])
    width = 1
    # The hashes of two adjacent or overlapping windows combine into a hash of their full span.
    while width < n:
        step = min(width, n - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    return hashes[starts], rows[starts], starts
