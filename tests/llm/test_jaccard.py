"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from ebbline.llm import joins
from ebbline.llm.components import connected_components
from ebbline.llm.jaccard import JaccardJoin, JoinSettings
from ebbline.llm.jobs import near_duplicate_classes
from ebbline.llm.minhash import Banding, ngram_sets
from ebbline.sources.literals import literal_table
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, settings


def brute_force_similar_pairs(rows: list[tuple]) -> dict[tuple[int, int], float]:
    """Return the 5-gram Jaccard similarity of every ID pair that scores at least 0.8."""
    ngrams_by_doc = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted({row for row in rows if row[0] is not None}):
        words = (text or "").encode().split()
        ngrams_by_doc[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
        for ngram in ngrams_by_doc[doc_id]:
            inverted_index[ngram].append(doc_id)
    intersection_sizes = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    similarities = {
        (a, b): n / (len(ngrams_by_doc[a]) + len(ngrams_by_doc[b]) - n)
        for (a, b), n in intersection_sizes.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def reference_connected_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    edges = brute_force_similar_pairs(rows)
    ids = {doc_id for doc_id, _ in rows} - {None}
    roots = reference_connected_components(ids, edges)
    degrees = Counter(node for pair in edges for node in pair)
    canonical_ids = reference_connected_components(
        ids, [pair for pair, similarity in edges.items() if similarity == 1]
    )
    return [
        (doc_id, roots[doc_id], degrees[doc_id], canonical_ids[doc_id])
        for doc_id in ids
    ]


@pytest.fixture(scope="module")
def crowded_rows() -> list[tuple]:
    """Exact duplicates, near-duplicates around the threshold, an edit chain and a shared passage."""
    base_text = generate_text(1, 200)
    edit_chain = [generate_text(2, 200)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    texts = [
        *[base_text] * 40,
        *(replace_random_words(base_text, i, 1 + i % 6) for i in range(90)),
        *[replace_random_words(base_text, 500, 2)] * 3,
        *edit_chain,
        *(f"{generate_text(3, 70)} {generate_text(100 + i, 5 + i)}" for i in range(30)),
        generate_text(4, 44),
        generate_text(4, 54),
    ]
    random.Random(5).shuffle(texts)
    return make_edge_case_rows(*texts)


@pytest.fixture(scope="module")
def crowded_join(spark, crowded_rows) -> JaccardJoin:
    """A join with a block size small enough to split every group across many tiles."""
    return JaccardJoin(documents(spark, crowded_rows), JoinSettings(block_rows=12))


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.99999, 160) == Banding(bands=29, rows=5)
    assert Banding(28, 5).recall_at(0.8) < 0.99999 > Banding(160 // 6, 6).recall_at(0.8)
    with pytest.raises(ValueError, match="cannot give"):
        Banding.for_recall(0.1, 0.999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    word_lists = [[f"{pair_id}-{i}" for i in range(104)] for pair_id in range(1_000)]
    texts = pa.array(
        [" ".join(part) for words in word_lists for part in (words[:-10], words[10:])]
    )
    banding = Banding(bands=6, rows=5)
    hashes = np.array(banding.band_hashes(ngram_sets(texts, 5)).to_pylist())
    collisions = hashes[::2] == hashes[1::2]
    assert collisions.mean() == pytest.approx(0.8**5, abs=0.02)
    assert collisions.any(axis=1).mean() == pytest.approx(
        banding.recall_at(0.8), abs=0.03
    )


def test_sample_clusters_match_brute_force(spark, small_dir):
    rows = read_sample_rows(small_dir, "documents", "doc_id", "text")
    assert_same_rows(near_duplicate_classes(spark, small_dir), reference_clusters(rows))


def test_groups_spanning_many_tiles_count_each_edge_exactly_once(
    crowded_join, crowded_rows
):
    assert_same_rows(crowded_join.classes(), reference_clusters(crowded_rows))


def test_pairs_returns_edges_between_canonical_documents(crowded_join, crowded_rows):
    canonical_ids = {row[-1] for row in reference_clusters(crowded_rows)}
    similarities = brute_force_similar_pairs(crowded_rows)
    edges = [
        (*pair, similarity)
        for pair, similarity in similarities.items()
        if {*pair} <= canonical_ids
    ]
    assert 0.8 in [similarity for *_, similarity in edges]
    assert_same_rows(crowded_join.pairs(), edges)


def test_deduplication_keeps_one_row_per_cluster(
    spark, crowded_join, crowded_rows, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
    retained_ids = {
        class_id for _, class_id, *_ in reference_clusters(crowded_rows)
    } | {None}
    expected_df = documents(
        spark, {row for row in crowded_rows if row[0] in retained_ids}
    )
    assert crowded_join.deduplicated().columns == expected_df.columns
    assert_same_rows(crowded_join.deduplicated(), expected_df)


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the row count of each tile that a join verifies."""
    original_tiles, sizes = JaccardJoin._tiles, []

    def record_tile_sizes(join, candidates):
        grouped = original_tiles(join, candidates)
        sizes.extend(size for *_, size in grouped.count().collect())
        return grouped

    monkeypatch.setattr(JaccardJoin, "_tiles", record_tile_sizes)
    return sizes


def test_skips_comparing_documents_that_only_share_a_passage(spark, tile_sizes):
    unique_suffixes = [
        " ".join(f"own{doc_id}x{i}" for i in range(30)) for doc_id in range(5_000)
    ]
    rows = [
        (doc_id, f"{generate_text(1, 100)} {suffix}")
        for doc_id, suffix in enumerate(unique_suffixes)
    ]
    pairs_df = JaccardJoin(
        documents(spark, [*rows, (-1, f"{rows[7][1]} more")])
    ).pairs()
    assert_same_rows(pairs_df, [(-1, 7, 126 / 127)])
    assert tile_sizes == [2]


def test_counts_edges_in_large_cluster_without_pairwise_comparison(spark, tile_sizes):
    base_text = generate_text(1, 150)
    rows = [
        (doc_id, replace_random_words(base_text, doc_id, 1)) for doc_id in range(20_000)
    ]
    outliers = [
        (-1, replace_random_words(base_text, -1, 3)),
        (-2, replace_random_words(base_text, -2, 12)),
    ]
    clusters = (
        JaccardJoin(documents(spark, outliers + rows))
        .classes()
        .toPandas()
        .set_index("doc_id")
    )
    outlier_neighbors = [
        doc_id
        for doc_id, text in rows
        if brute_force_similar_pairs([outliers[0], (doc_id, text)])
    ]
    expected_degrees = Counter(outlier_neighbors) + Counter(
        dict.fromkeys(range(20_000), 19_999)
    )
    assert clusters.n_links.to_dict() == {
        -2: 0,
        -1: len(outlier_neighbors),
        **expected_degrees,
    }
    assert clusters.class_id.value_counts().to_dict() == {-1: 20_001, -2: 1}
    assert sum(tile_sizes) < 3 * len(rows)


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin(documents(spark, [])).classes().collect() == []


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (7, 7),
        (950, 950),
    ]
    roots_df = connected_components(literal_table(spark, edges, "a long, b long"))
    star_rows = [(node, 500) for node in (*range(501, 800), 900)]
    assert_same_rows(roots_df, [*((node, 0) for node in range(1, 200)), *star_rows])


def test_lookup_spreads_skewed_join_key_across_tasks(spark):
    skewed_df = spark.range(3_000).withColumn(
        "key", when(col("id") > 9, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(5).select(
        col("id").alias("key"), (col("id") + 100).alias("value")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = joins.look_up(skewed_df, lookup_df, "key", "id").withColumn(
            "task", spark_partition_id()
        )
        result = result.toPandas()
    assert len(result) == 3_000
    assert ((result.value == result.key + 100) == (result.key < 5)).all()
    assert result.task.value_counts().max() < len(result) / 2
