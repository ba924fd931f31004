"""Word n-gram sets, MinHash LSH banding, and exact pairwise Jaccard similarity."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ebbline.llm.arrays import (
    combine_hashes,
    hash_strings,
    list_array,
    list_view,
    lengths_to_offsets,
    row_numbers,
)
from ebbline.llm.words import hash_ngrams, split_words

# The set-by-n-gram incidence matrix is built in chunks of this many cells.
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at similarity ``threshold``.

        More rows reduce false positives but require more bands, so ``max_hashes`` caps the total.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall_at(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give recall {recall} at {threshold}."
        )

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, sets: pa.Array) -> pa.Array:
        """Return one hash per band for each set, seeded by band number. Sets must be non-empty."""
        ngrams, offsets = list_view(sets)
        # The n-grams are already hashed, so an odd multiplier suffices as a random permutation.
        ngrams = ngrams.astype(np.uint32)
        seeds = np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        multipliers = combine_hashes(seeds, seeds).astype(np.uint32) | np.uint32(1)
        signatures = np.array(
            [np.minimum.reduceat(ngrams * m, offsets[:-1]) for m in multipliers]
        )
        hashes = seeds[: self.bands, None]
        for row in signatures.reshape(self.rows, self.bands, len(sets)):
            hashes = combine_hashes(hashes, row)
        return list_array(
            hashes.T.ravel().view(np.int64), np.arange(len(sets) + 1) * self.bands
        )


def ngram_sets(texts: pa.Array, n: int) -> pa.Array:
    """Return each text's distinct word n-grams as sorted 64-bit hashes.

    A text with fewer than ``n`` words, including an empty one, is hashed as a single n-gram.
    """
    words = split_words(texts)
    hashes = hash_strings(words.distinct)[words.codes]
    ngrams, rows, _ = hash_ngrams(hashes, words.offsets, n)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    sets = []
    for row in range(len(texts)):
        if offsets[row] == offsets[row + 1]:
            word_hash_bytes = hashes[
                words.offsets[row] : words.offsets[row + 1]
            ].tobytes()
            sets.append(
                np.array([xxhash.xxh3_64_intdigest(word_hash_bytes)], np.uint64)
            )
        else:
            sorted_ngrams = np.sort(ngrams[offsets[row] : offsets[row + 1]])
            sets.append(
                sorted_ngrams[np.append(True, sorted_ngrams[1:] != sorted_ngrams[:-1])]
            )
    return list_array(
        np.concatenate(sets).view(np.int64), lengths_to_offsets([len(s) for s in sets])
    )


def fingerprints(sets: pa.Array) -> list[bytes]:
    """Return a 128-bit fingerprint for each set."""
    ngrams, offsets = list_view(sets)
    return [
        xxhash.xxh3_128_digest(ngrams[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]


def jaccard_similarities(
    sets: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each set in ``left`` to every other set in ``right``.

    Intersection sizes are a product of incidence matrices over n-grams shared by at least two sets.
    """
    ngrams, offsets = list_view(sets)
    order = np.argsort(ngrams)
    is_duplicate = ngrams[order[1:]] == ngrams[order[:-1]]
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    shared = equals_prev | equals_next
    rows = row_numbers(offsets)[order[shared]]
    columns = np.cumsum(~equals_prev[shared]) - 1

    intersections = np.zeros((len(left), len(right)))
    chunk_width = math.ceil(_MATRIX_CELLS / len(sets))
    for first_col in range(0, columns.max(initial=-1) + 1, chunk_width):
        start, end = np.searchsorted(columns, [first_col, first_col + chunk_width])
        matrix = np.zeros((len(sets), columns[end - 1] + 1 - first_col), np.float32)
        matrix[rows[start:end], columns[start:end] - first_col] = 1
        intersections += matrix[left] @ matrix[right].T
    sizes = np.diff(offsets)
    return intersections / (sizes[left, None] + sizes[right] - intersections)
