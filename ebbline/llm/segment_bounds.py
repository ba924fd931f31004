"""Exact top-k inner product search in one block, pruned by segment statistics (Hwang et al., 2012).

Over a segment of length n, the squared distance between two vectors is at least
n((mean - mean')^2 + (sd - sd')^2). A vector's segment means and standard deviations, scaled by
sqrt(n), therefore form a summary that preserves its norm and never overestimates distances. Since
2 dot(q, x) = |q|^2 + |x|^2 - distance^2, the inner product of two summaries is an upper bound on
that of the vectors. Shorter segments give a tighter bound at a higher cost.
"""

from typing import NamedTuple

import numpy as np

_QUERY_ROWS, _CANDIDATE_ROWS = 256, 2048
_NO_SCORE = np.iinfo(np.int64).min
# Upper bounds are padded by this fraction of |q||x|, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9


class Hits(NamedTuple):
    """Query and candidate row indices with their scores, plus the number of pairs scored."""

    queries: np.ndarray
    candidates: np.ndarray
    scores: np.ndarray
    n_scored: int


def segment_lengths(dimensions: int) -> list[int]:
    """Return segment lengths from the full vector down to 2, dividing by 4 at each level."""
    lengths = [max(dimensions, 1)]
    while lengths[-1] > 2:
        lengths.append(max(2, -(-lengths[-1] // 4)))
    return lengths


def summarise_segments(vectors: np.ndarray, length: int) -> np.ndarray:
    """Summarise each vector over segments of size ``length``, zero-padding the last segment."""
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    statistics = np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(
        length
    )
    return np.column_stack(
        [statistics, np.linalg.norm(padded, axis=1) * np.sqrt(_BOUND_TOLERANCE)]
    )


def search_block(
    queries: np.ndarray, candidates: np.ndarray, barred: np.ndarray, k: int
) -> Hits:
    """Return the top ``k`` candidates for each integer query, excluding row ``barred[query]``.

    Ties go to the lower row index. Candidates are scanned in order, so a later one must exceed the
    current k-th score; it is scored only if its upper bounds allow that at every resolution.
    """
    lengths = segment_lengths(queries.shape[1])
    levels = [
        (summarise_segments(queries, n), summarise_segments(candidates, n))
        for n in lengths
    ]
    top_indices = np.full((len(queries), k), -1)
    top_scores = np.full((len(queries), k), _NO_SCORE)
    n_scored = 0
    for query_start in range(0, len(queries), _QUERY_ROWS):
        query_slice, start = slice(query_start, query_start + _QUERY_ROWS), 0
        while start < len(candidates):
            # Start with small batches to get a pruning threshold before most bounds are tested.
            candidate_slice = slice(start, start + min(start + k, _CANDIDATE_ROWS))
            is_eligible = (
                np.arange(*candidate_slice.indices(len(candidates)))
                != barred[query_slice, None]
            )
            rows, columns = _prune_candidates(
                [(left[query_slice], right[candidate_slice]) for left, right in levels],
                is_eligible,
                top_scores[query_slice, -1],
            )
            scores = _pair_inner_products(
                queries[query_slice], candidates[candidate_slice], rows, columns
            )
            _update_top_k(
                top_indices[query_slice],
                top_scores[query_slice],
                rows,
                columns + start,
                scores,
            )
            start = candidate_slice.stop
            n_scored = n_scored + len(rows)
    rows, ranks = np.nonzero(top_indices >= 0)
    return Hits(rows, top_indices[rows, ranks], top_scores[rows, ranks], n_scored)


def search_wide_block(
    queries: np.ndarray, candidates: np.ndarray, barred: np.ndarray, k: int
) -> Hits:
    """Search like :func:`search_block`, using Python integers for scores that may overflow int64.

    Floating-point products give a lower and upper bound on each score. A candidate is scored
    exactly unless ``k`` others are guaranteed to outrank it.
    """
    float_candidates = candidates.astype(float)
    norms = np.linalg.norm(float_candidates, axis=1)
    indices = np.arange(len(candidates))
    rows = []
    top_indices = []
    top_scores = []
    n_scored = 0
    for row, query in enumerate(queries.astype(float)):
        eligible = indices[indices != barred[row]]
        if len(eligible) > k:
            approx = (float_candidates @ query)[eligible]
            error = _BOUND_TOLERANCE * np.linalg.norm(query) * norms[eligible]
            eligible = eligible[approx + error >= np.partition(approx - error, -k)[-k]]
        scores = candidates[eligible].astype(object) @ queries[row].astype(object)
        top_k = np.argsort(-scores, kind="stable")[:k]
        rows.extend([row] * len(top_k))
        top_indices.extend(eligible[top_k])
        top_scores.extend(scores[top_k])
        n_scored += len(eligible)
    return Hits(
        np.array(rows, int),
        np.array(top_indices, int),
        np.array(top_scores, object),
        n_scored,
    )


def _prune_candidates(
    levels: list[tuple[np.ndarray, np.ndarray]],
    is_eligible: np.ndarray,
    kth_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the pairs whose upper bounds still allow them into the top k.

    While many pairs remain, one dense matrix product is cheaper than gathering individual pairs.
    """
    min_scores = kth_scores + 1.0
    for left, right in levels:
        if 32 * np.count_nonzero(is_eligible) > is_eligible.size:
            is_eligible &= left @ right.T >= min_scores[:, None]
        else:
            rows, columns = np.nonzero(is_eligible)
            is_eligible[rows, columns] = (
                _pair_inner_products(left, right, rows, columns) >= min_scores[rows]
            )
    return np.nonzero(is_eligible)


def _pair_inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows), left.dtype)
    batch_size = (1 << 17) // left.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def _update_top_k(
    top_indices: np.ndarray,
    top_scores: np.ndarray,
    rows: np.ndarray,
    indices: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge newly scored candidates into each query's top k, in place."""
    is_better = scores > top_scores[rows, -1]
    rows = np.concatenate(
        [np.repeat(np.arange(len(top_indices)), top_indices.shape[1]), rows[is_better]]
    )
    indices = np.concatenate([top_indices.ravel(), indices[is_better]])
    scores = np.concatenate([top_scores.ravel(), scores[is_better]])
    order = np.lexsort((indices, ~scores, rows))
    row_starts = np.searchsorted(rows[order], np.arange(len(top_indices)))
    top_k = order[row_starts[:, None] + np.arange(top_indices.shape[1])]
    top_indices[:], top_scores[:] = indices[top_k], scores[top_k]
