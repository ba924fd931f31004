"""Candidate verification for a similarity join, partitioned into tiles of bounded size.

Candidates are partitioned into *blocks* so that those sharing band hashes mostly fall in the same
block. A *tile* is either one block or the members of two blocks that share a band hash, and is
verified by a single task. Each pair belongs to exactly one tile, no matter how many bands it
shares. A skewed bucket is split across many tiles instead of being truncated or sent to one task.

A group too large for one block would need a quadratic number of tiles, so its n-gram sets are first
compared with a *pivot*: the n-grams present in the majority of them. Any two sets close enough to
the pivot provably meet the threshold. They form a *clique*, which needs no internal comparisons.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    pmod,
    size,
    when,
    xxhash64,
)

from ebbline.llm.arrays import list_view
from ebbline.llm.joins import look_up, shuffle_partitions
from ebbline.llm.minhash import jaccard_similarities
from ebbline.sources.workspace import checkpoint

_MIN_BLOCK_ROWS = 100
_ROUNDING_TOLERANCE = 1e-6


def assign_blocks(candidates: DataFrame, max_rows: int, max_ngrams: int) -> DataFrame:
    """Group candidates by ``clique``, falling back to ``home``, and split each group into blocks.

    Adds ``block``, its index ``slot`` among the group's ``blocks``, and the group's ``first_id``
    and ``all_copies``. Blocks are smaller when there are few candidates, so that even a single
    group is spread across all tasks.
    """
    keep_cols = ["id", "copies", "size", "bands", "home", "clique"]
    keyed = checkpoint(
        candidates.select(*keep_cols, _coalesce_clique("home").alias("group"))
    )
    rows_per_task = max(keyed.count() / shuffle_partitions(keyed), _MIN_BLOCK_ROWS)
    block_fraction = col("size") / max_ngrams + 1 / min(max_rows, rows_per_task)
    group_stats = keyed.groupBy("group").agg(
        ceil(F.sum(block_fraction)).alias("blocks"),
        F.min("id").alias("first_id"),
        F.sum("copies").alias("all_copies"),
    )
    slot = pmod(xxhash64("id"), "blocks")
    block_cols = {"slot": slot, "block": xxhash64("group", slot)}
    return checkpoint(
        look_up(keyed, group_stats, "group", "id").withColumns(block_cols)
    )


def find_cliques(ngram_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each ``id`` with its ``clique``, or null if it has none.

    The pivot for each ``home`` is computed from its first block. If two sets are missing m and m'
    of the pivot's p n-grams and have e and e' extra ones, their similarity is at least
    (p - m - m') / (p + e + e'). This meets the threshold t if each set individually satisfies
    m + t e < (1 - t) p / 2. The choice of pivot therefore affects only the cost, never the result.
    """
    schema = f"home {dict(ngram_sets.dtypes)['home']}, pivot array<long>, clique binary"
    pivots = (
        ngram_sets.filter(col("slot") == 0)
        .groupBy("home")
        .applyInArrow(_compute_pivot, schema)
    )
    pivot_size = size("pivot")
    n_shared = size(array_intersect("ngrams", "pivot"))
    distance = pivot_size - n_shared + threshold * (size("ngrams") - n_shared)
    is_close = distance + _ROUNDING_TOLERANCE < (1 - threshold) * pivot_size / 2
    clique = when(is_close, col("clique")).alias("clique")
    return look_up(ngram_sets, pivots, "home", "id").select("id", clique)


def group_into_tiles(
    block_assignments: DataFrame, ngram_sets: DataFrame
) -> GroupedData:
    """Group candidates' ``ngrams`` by tile, replicating each once per block it is compared with."""
    # Blocks in the same family are never paired. A family is a clique's blocks, or one other block.
    family = _coalesce_clique("block").alias("family")
    bucket_blocks = checkpoint(
        block_assignments.select(
            "id", "block", family, explode("bands").alias("bucket")
        )
        .groupBy("bucket", "family", "block")
        .agg(collect_list("id").alias("ids"))
    )
    other_blocks = bucket_blocks.drop("ids").toDF("bucket", "other_family", "other")
    comparisons = (
        bucket_blocks.join(other_blocks.drop("other").distinct(), "bucket")
        .filter(col("family") != col("other_family"))
        .join(other_blocks, ["bucket", "other_family"])
        .groupBy("block", "other")
        .agg(array_distinct(flatten(collect_list("ids"))).alias("ids"))
        .select(explode("ids").alias("id"), "other")
        .union(block_assignments.filter(isnull("clique")).select("id", "block"))
    )
    tile_rows = (
        ngram_sets.select("id", "ngrams")
        .join(block_assignments, "id")
        .join(comparisons, "id")
    )
    return tile_rows.select(
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        *("block", "id", "copies", "bands", "ngrams"),
    ).groupBy("low", "high")


def find_similar_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the tile's similar pairs and their ``similarity``, with ``left_id`` < ``right_id``."""
    tile = tile.sort_by("id")
    left, right, similarity = _verify_candidate_pairs(tile, threshold)
    return pa.table(
        {
            "left_id": tile["id"].take(np.minimum(left, right)),
            "right_id": tile["id"].take(np.maximum(left, right)),
            "similarity": similarity,
        }
    )


def aggregate_similar_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Return ``root`` and ``n_links`` for each ``id`` that has a match in the tile.

    ``root`` is the smallest id in its connected component within the tile, and ``n_links`` is the
    sum of its neighbours' ``copies``.
    """
    tile = tile.sort_by("id")
    left, right, _ = _verify_candidate_pairs(tile, threshold)
    rows = np.concatenate([left, right])
    neighbours = np.concatenate([right, left])
    n_links = np.bincount(
        rows, tile["copies"].to_numpy()[neighbours], len(tile)
    ).astype(np.int64)
    roots = np.arange(len(tile))
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, roots[rows], roots[neighbours])
        roots = roots[roots]
    ids, linked = tile["id"], np.flatnonzero(n_links)
    return pa.table(
        {
            "id": ids.take(linked),
            "root": ids.take(roots[linked]),
            "n_links": n_links[linked],
        }
    )


def _verify_candidate_pairs(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices and similarities of the pairs that share a band and meet the threshold."""
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    bands = list_view(tile["bands"].combine_chunks())[0].reshape(len(tile), -1)
    is_candidate = (bands[left, None] == bands[right]).any(axis=2)
    is_candidate &= (blocks[left, None] != blocks[right]) | (left[:, None] < right)
    similarity = jaccard_similarities(tile["ngrams"].combine_chunks(), left, right)
    matches = np.nonzero(is_candidate & (similarity >= threshold))
    return left[matches[0]], right[matches[1]], similarity[matches]


def _compute_pivot(block: pa.Table) -> pa.Table:
    """Compute the pivot: the n-grams present in more than half of the block's rows.

    The clique id is a hash of the pivot, so ``home`` groups with the same pivot share a clique.
    """
    ngrams, doc_freq = np.unique(
        list_view(block["ngrams"].combine_chunks())[0], return_counts=True
    )
    pivot = ngrams[2 * doc_freq > len(block)]
    return pa.table(
        {
            "home": block["home"][:1],
            "pivot": [pivot],
            "clique": [xxhash.xxh3_128_digest(pivot)],
        }
    )


def _coalesce_clique(fallback_col: str) -> Column:
    return coalesce("clique", col(fallback_col).cast("string").cast("binary"))
