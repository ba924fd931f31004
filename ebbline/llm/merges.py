"""Exact byte-pair encoding (BPE): merge the lowest-rank pair first, taking the leftmost on ties."""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from ebbline.llm.arrays import byte_view, list_array

# Prefix that marks a word as an added token. This byte never occurs in valid UTF-8.
ADDED_TOKEN_MARK = b"\xff"

# Words up to this many bytes are batched into matrices; longer ones are merged singly with a heap.
_MATRIX_WIDTH = 48

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_INVISIBLE = [byte for byte in range(256) if byte not in _VISIBLE]
_BYTE_TO_CHAR = [
    chr(0x100 + _INVISIBLE.index(b) if b in _INVISIBLE else b) for b in range(256)
]
_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(_BYTE_TO_CHAR)}


def token_bytes(token: str) -> bytes:
    """Convert a byte-level token to raw bytes, falling back to UTF-8 encoding for other text."""
    try:
        return bytes(map(_CHAR_TO_BYTE.__getitem__, token))
    except KeyError:
        return token.encode()


class MergeTable:
    """Merge rules of a byte-level BPE model with an optional end-of-word suffix."""

    def __init__(self, config: dict):
        model = config["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError(
                f"Only BPE models without {', '.join(unsupported)} are supported."
            )
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        if not all(char in vocab and char + suffix in vocab for char in _BYTE_TO_CHAR):
            raise ValueError("The vocabulary must have a token for every byte.")
        self._byte_ids = np.array([vocab[char] for char in _BYTE_TO_CHAR])
        self._last_byte_ids = np.array([vocab[char + suffix] for char in _BYTE_TO_CHAR])
        self._added_ids = {
            ADDED_TOKEN_MARK + token["content"].encode(): token["id"]
            for token in config["added_tokens"]
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._rules = {
            vocab[left] << 32 | vocab[right]: (rank, vocab[left + right])
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._rules), np.int64)
        # Pairs without a rule get index -1, which selects a sentinel row with the lowest priority.
        self._ranks, self._merged_ids = np.array(
            [*self._rules.values(), (len(merges), -1)]
        ).T

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the list of token ids for each word. Every word must be non-empty."""
        data, offsets = byte_view(words)
        symbols = self._byte_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_byte_ids[data[last_indices]]
        lengths = np.diff(offsets)
        unbatched_rows = np.flatnonzero(
            (lengths > _MATRIX_WIDTH) | (data[offsets[:-1]] == ADDED_TOKEN_MARK[0])
        )
        lengths[unbatched_rows] = 0

        def encode_word(row: int) -> list[int]:
            span = slice(offsets[row], offsets[row + 1])
            added_id = self._added_ids.get(data[span].tobytes())
            return (
                self._merge_by_heap(symbols[span].tolist())
                if added_id is None
                else [added_id]
            )

        rows = [unbatched_rows]
        id_lists = [
            pa.array(
                [encode_word(row) for row in unbatched_rows], pa.large_list(pa.int32())
            )
        ]
        for finished_rows, matrix in self._merge_by_matrix(symbols, offsets, lengths):
            list_offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
            rows.append(finished_rows)
            id_lists.append(list_array(matrix.astype(np.int32).ravel(), list_offsets))
        order = np.empty(len(words), np.int64)
        order[np.concatenate(rows)] = np.arange(len(words))
        return pa.concat_arrays(id_lists).take(order)

    def _merge_by_matrix(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and token ids of fully merged words.

        Each iteration applies one merge per row, shrinking the matrix by one column.
        """
        max_width = lengths.max(initial=0)
        rows = np.empty(0, np.int64)
        matrix = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            rows = np.concatenate([rows, new_rows])
            matrix = np.concatenate(
                [matrix, symbols[offsets[new_rows, None] + np.arange(width)]]
            )
            if width == 1:
                yield rows, matrix
                return
            pairs = matrix[:, :-1] << 32 | matrix[:, 1:]
            rules = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            row_indices = np.arange(len(rows))
            best_cols = self._ranks[rules].argmin(axis=1)
            merged_ids = self._merged_ids[rules[row_indices, best_cols]]
            can_merge = merged_ids >= 0
            yield rows[~can_merge], matrix[~can_merge]
            matrix[row_indices, best_cols + 1] = merged_ids
            keep_mask = (np.arange(width) != best_cols[:, None]) & can_merge[:, None]
            rows = rows[can_merge]
            matrix = matrix[keep_mask].reshape(-1, width - 1)

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one word of any length in O(n log n). Symbols removed by a merge are set to -1."""
        end = len(symbols)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))

        def get_rule(left: int) -> tuple[int, int] | None:
            if left < 0 or symbols[left] < 0 or next_index[left] == end:
                return None
            return self._rules.get(symbols[left] << 32 | symbols[next_index[left]])

        heap = sorted((rule, left) for left in range(end) if (rule := get_rule(left)))
        while heap:
            rule, left = heapq.heappop(heap)
            if get_rule(left) != rule:
                continue
            right = next_index[left]
            symbols[left], symbols[right] = rule[1], -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for pos in (prev_index[left], left):
                if rule := get_rule(pos):
                    heapq.heappush(heap, (rule, pos))
        return [symbol for symbol in symbols if symbol >= 0]
