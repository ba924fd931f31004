"""Tests for top-k vector search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from ebbline.llm.jobs import nearest_vectors
from ebbline.llm.jobs_sql import NEAREST_VECTORS
from ebbline.llm.segment_bounds import search_block, segment_lengths, summarise_segments
from ebbline.llm.vector_search import top_inner_products
from ebbline.sources.literals import literal_table
from tests.support import assert_same_rows


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in candidates.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    return rows


def test_upper_bounds_hold_and_tighten_at_each_level():
    vectors = np.random.default_rng(1).integers(-500, 500, (50, 64))
    summaries = [summarise_segments(vectors, length) for length in segment_lengths(64)]
    bounds = [summary @ summary.T for summary in summaries]
    assert segment_lengths(64) == [64, 16, 4, 2]
    assert (np.diff(bounds, axis=0) < 1e-3).all() and (
        bounds[-1] >= vectors @ vectors.T
    ).all()


@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 40), st.integers(1, 9)),
        elements=st.integers(-2, 2),
    ),
    st.sampled_from([1, 500_000_001]),
)
def test_search_block_ranks_exactly_with_ties_and_large_scores(vectors, scale):
    vectors = vectors * scale + 1
    hits = search_block(vectors, vectors, np.arange(len(vectors)), k=3)
    vectors_by_id = dict(enumerate(vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(
            vectors_by_id, vectors_by_id, 3
        )
    ]
    assert list(zip(*hits[:3])) == expected


def test_search_block_prunes_most_pairs_of_smooth_vectors():
    random_walks = np.random.default_rng(2).integers(-9, 10, (5_000, 64)).cumsum(axis=1)
    assert (
        search_block(random_walks[:40], random_walks, np.arange(40), k=10).n_scored
        < 0.05 * 40 * 5_000
    )


def test_nearest_vectors_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{small_dir}/embeddings.parquet'"
        )
        expected = connection.sql(NEAREST_VECTORS).fetchall()
    result_df = nearest_vectors(spark, small_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(result_df, expected)


def test_small_blocks_with_duplicate_vectors_match_brute_force(spark):
    vectors = np.random.default_rng(3).integers(-5, 6, (300, 6))
    vectors[::3] = 5
    vectors_by_id = dict(enumerate(vectors.tolist()))
    vectors_df = literal_table(
        spark, vectors_by_id.items(), "vec_id long, embedding array<long>"
    )
    result_df = top_inner_products(vectors_df, vectors_df, k=4, block_values=700)
    assert_same_rows(result_df, brute_force_top_k(vectors_by_id, vectors_by_id, 4))


@pytest.mark.parametrize("size", [0, 1, 12])
def test_invalid_vectors_are_excluded(spark, make_corpus, size):
    valid_rows = [(0, [1.0, -0.0001]), (-100, [0.5]), (2, []), (3, [0.5, 0.0, 9.0])]
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf], [3e38]]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0]),
        *zip(range(100, 600, 100), invalid_vectors),
    ][:size]
    quantised = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_rows[:size]
    }
    queries = {
        vec_id: vector for vec_id, vector in quantised.items() if vec_id % 100 == 0
    }
    result_df = nearest_vectors(spark, make_corpus(embeddings=rows))
    assert_same_rows(result_df, brute_force_top_k(queries, quantised, 10))


def test_large_norm_vector_is_both_query_and_candidate(spark, make_corpus):
    rows = [
        (0, [0.5, 0.25]),
        (1, [0.25, 0.5]),
        (100, [4e6, 1.0]),
        (2, [0.0, -(2.0**53)]),
    ]
    result_df = nearest_vectors(spark, make_corpus(embeddings=rows))
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 100, 512 * 4_096_000_000 + 256 * 1024),
        (0, 2, 1, 2 * 512 * 256),
        (0, 3, 2, None),
        (100, 1, 0, 512 * 4_096_000_000 + 256 * 1024),
        (100, 2, 1, 256 * 4_096_000_000 + 512 * 1024),
        (100, 3, 2, None),
    ]


@pytest.mark.parametrize("k", [2, 200])
def test_scores_overflowing_int64_are_null_but_ranked_exactly(spark, k):
    rng = np.random.default_rng(4)
    scales = rng.choice([1, 2**31, 2**61], (120, 1))
    vectors = rng.integers(-2, 3, (120, 3)) * scales + rng.integers(-1, 2, (120, 3))
    edge_cases = [[1, 1], [2**63 - 1], [2**63 - 1, 1], [-(2**63)], [-(2**63), -1], []]
    vectors_by_id = dict(enumerate(vectors.tolist() + edge_cases))
    vectors_df = literal_table(
        spark, vectors_by_id.items(), "vec_id long, embedding array<long>"
    )
    result_df = top_inner_products(vectors_df, vectors_df, k=k, block_values=100 * k)
    assert sorted(map(tuple, result_df.collect())) == [
        (*hit, score if -(2**63) <= score < 2**63 else None)
        for *hit, score in brute_force_top_k(vectors_by_id, vectors_by_id, k)
    ]
