"""Tests for bin plans against per-item and exhaustive packing, and layouts against the tokenizer."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbline.llm.bin_plans import best_fit_decreasing, plan_bins, reduce_by_dominance
from ebbline.llm.jobs import PACKING_TOKENIZER, packed_sequences, packing_layout
from ebbline.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_to_sequences,
)
from ebbline.llm.tables import tokenizer_file
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows

CAPACITY = 20


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))


def token_ids(text: str | None) -> list[int]:
    return [*library().encode(text or "", add_special_tokens=False).ids, 0]


def expand_bin_patterns(patterns) -> list[list[int]]:
    return [
        [length for length, count in pattern.items for _ in range(count)]
        for pattern in patterns
        for _ in range(pattern.bins)
    ]


@cache
def fewest_bins(items: tuple[int, ...], loads: tuple[int, ...] = ()) -> int:
    if not items:
        return len(loads)
    placements = [
        (*loads[:i], load + items[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
        if load + items[0] <= CAPACITY
    ]
    return min(
        fewest_bins(items[1:], tuple(sorted(placement))) for placement in placements
    )


def assert_valid_layout(layout: list, rows: list[tuple]) -> int:
    """Assert that chunks match the tokenizer and sequences have no gaps; return the sequence count."""
    expected = []
    for doc_id, text in rows:
        ids = np.array(token_ids(text), "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    assert_same_rows([(*row[:4], row.ids_crc32) for row in layout], expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(layout, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(length <= 2048 for length in sequence_lengths.values())
    return len(sequence_lengths)


@settings(max_examples=400)
@given(st.lists(st.integers(3, 12) | st.integers(1, CAPACITY), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_patterns, remaining_counts = reduce_by_dominance(
        np.bincount(items, minlength=CAPACITY + 1)
    )
    remaining_items = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(sum(expand_bin_patterns(fixed_patterns), remaining_items)) == sorted(
        items
    )
    assert all(
        sum(bin_items) <= CAPACITY for bin_items in expand_bin_patterns(fixed_patterns)
    )
    assert len(expand_bin_patterns(fixed_patterns)) + fewest_bins(
        tuple(remaining_items)
    ) == fewest_bins(tuple(sorted(items)))


@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + item <= CAPACITY), default=0
        )
        loads = [
            *(Counter(loads) - Counter([best_fit_load])).elements(),
            best_fit_load + item,
        ]
    planned_bins = expand_bin_patterns(
        best_fit_decreasing(np.bincount(items, minlength=CAPACITY + 1))
    )
    assert sorted(map(sum, planned_bins)) == sorted(loads)
    assert sorted(sum(planned_bins, [])) == sorted(items)


def test_dominance_reduction_matches_textbook_example():
    items = [99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]
    fixed_patterns, _ = reduce_by_dominance(np.bincount(items, minlength=101))
    assert expand_bin_patterns(fixed_patterns) == [[99], [94, 6]]


def test_plan_size_is_bounded_for_a_trillion_items():
    patterns = plan_bins({length: 10**10 + length**3 for length in range(1, 129)}, 128)
    assert len(patterns) < 4 * 128
    with pytest.raises(ValueError, match="between 1 and 128"):
        plan_bins({129: 1}, 128)


def test_sample_sequence_count_is_near_lower_bound(spark, small_dir):
    layout = packed_sequences(spark, small_dir).collect()
    num_sequences = assert_valid_layout(
        layout, read_sample_rows(small_dir, "documents", "doc_id", "text")
    )
    assert num_sequences <= sum(row.length for row in layout) // 2048 + 2


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows("a " * 2047, "a " * 2048), []], ids=["odd", "empty"]
)
def test_layout_is_valid_for_edge_case_rows(spark, rows):
    assert_valid_layout(packing_layout(documents(spark, rows)).collect(), rows)


def test_sequences_preserve_token_ids_and_are_independent_of_partitioning(spark):
    rows = [(doc_id, generate_text(doc_id % 20, doc_id % 20)) for doc_id in range(60)]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), tokenizer_file(PACKING_TOKENIZER), 32
    )
    assigned_df = assign_to_sequences(chunks_df, 32)
    assert_same_rows(assign_to_sequences(chunks_df.repartition(3), 32), assigned_df)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
    }
    for chunk in assigned_df.collect():
        sequence = sequences[chunk.sequence_id]
        actual_ids = np.frombuffer(sequence.ids, "<u4")[chunk.offset :][: chunk.length]
        assert (
            actual_ids.tolist() == token_ids(rows[chunk.doc_id][1])[chunk.start :][:32]
        )
        assert chunk.offset in sequence.offsets
