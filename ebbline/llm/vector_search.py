"""Exact top-k search by integer inner product, for query sets too large to broadcast.

Queries and candidates are each hash-partitioned into blocks by id, so duplicate vectors do not
cause skew. Each task searches one pair of blocks and returns at most 2k rows per query: the top k
regular candidates, and the top k of those whose scores may overflow 64 bits.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from ebbline.llm.arrays import list_view
from ebbline.llm.segment_bounds import search_block, search_wide_block
from ebbline.llm.tasks import distribute_package

# Below this squared norm, no inner product can overflow 64 bits.
_MAX_SQUARED_NORM = 9.2e18
_CARRY_TYPE = pa.decimal128(38, 0)


def quantize(
    vectors: DataFrame,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize each vector component x to the integer floor(``scale`` * x).

    Drops null vectors and those with a component that is null, non-finite or outside the int64
    range after scaling. Returns only the id and vector columns.
    """
    scaled = transform(vector_col, lambda x: x.cast("double") * scale)
    # A null component makes the predicate null, and NaN compares greater than any number.
    fits_int64 = forall(scaled, lambda x: (x >= -(2.0**63)) & (x < 2.0**63))
    return vectors.filter(fits_int64).select(
        id_col, transform(scaled, lambda x: floor(x)).alias(vector_col)
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_values: int = 1 << 21,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, candidate id and ``score``.

    Both inputs must be in the format returned by :func:`quantize`. A query never matches its own
    id, and ties go to the smaller id. Shorter vectors are zero-padded. Rows with a null id are
    dropped, and the rest are deduplicated by id, keeping the minimum vector. If there are fewer
    than ``k`` candidates, all are returned. Each block holds about ``block_values`` components.

    Ranking uses the exact inner products regardless of magnitude. ``score`` is null if it overflows
    64 bits.
    """
    spark = queries.sparkSession
    inputs = [
        df.select(col(id_col).alias("id"), col(vector_col).alias("vector")).dropna()
        for df in (queries, candidates)
    ]
    sizes = [df.agg(F.sum(F.size("vector") + k)).first()[0] or 1 for df in inputs]
    n_rows, n_columns = (math.ceil(size / block_values) for size in sizes)
    n_columns = max(
        n_columns, math.ceil(spark.sparkContext.defaultParallelism / n_rows)
    )

    def assign_tiles(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ):
        return (
            df.groupBy("id")
            .agg(F.min("vector").alias("vector"))
            .withColumn(block_col, pmod(xxhash64("id"), n_blocks))
            .withColumn(replica_col, explode(sequence(lit(0), lit(n_replicas - 1))))
            .withColumn("is_query", lit(block_col == "row"))
        )

    tiles = assign_tiles(inputs[0], "row", n_rows, "column", n_columns).unionByName(
        assign_tiles(inputs[1], "column", n_columns, "row", n_rows)
    )
    distribute_package(spark)
    id_type = dict(tiles.dtypes)["id"]
    hits = tiles.groupBy("row", "column").applyInArrow(
        lambda tile: _search_tile(tile, k),
        f"query_id {id_type}, id {id_type}, carry decimal(38, 0), rest long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        desc("carry"), desc("rest"), "id"
    )
    ranked = hits.select(
        "query_id",
        row_number().over(rank_window).alias("rank"),
        col("id").alias(id_col),
        when(col("carry") == 0, col("rest")).alias("score"),
    )
    return ranked.filter(col("rank") <= k)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("id")
    values, offsets = list_view(tile["vector"].combine_chunks())
    lengths = np.diff(offsets)
    vectors = np.zeros((len(tile), lengths.max(initial=1)), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values

    is_query = tile["is_query"].to_numpy()
    is_wide = np.square(vectors, dtype=float).sum(axis=1) >= _MAX_SQUARED_NORM

    def search(
        query_mask: np.ndarray, candidate_mask: np.ndarray, wide: bool
    ) -> pa.Table:
        query_ids = tile["id"].filter(query_mask)
        candidate_ids = tile["id"].filter(candidate_mask)
        self_indices = (
            pc.index_in(query_ids, candidate_ids.combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        search_fn = search_wide_block if wide else search_block
        hits = search_fn(vectors[query_mask], vectors[candidate_mask], self_indices, k)
        pairs = {
            "query_id": query_ids.take(hits.queries),
            "id": candidate_ids.take(hits.candidates),
        }
        return pa.table(pairs | _split_scores(hits.scores))

    width_groups = [(is_wide == wide, wide) for wide in np.unique(is_wide)]
    return pa.concat_tables(
        search(is_query & left, ~is_query & right, left_wide or right_wide)
        for (left, left_wide), (right, right_wide) in product(
            width_groups, width_groups
        )
    )


def _split_scores(scores: np.ndarray) -> dict[str, pa.Array]:
    """Split each score into ``carry`` * 2**64 + ``rest``, with zero carry if it fits in int64."""
    if scores.dtype != object:
        return {
            "carry": pa.repeat(pa.scalar(0, _CARRY_TYPE), len(scores)),
            "rest": pa.array(scores),
        }
    carry = (scores + 2**63) // 2**64
    return {
        "carry": pa.array(carry, _CARRY_TYPE),
        "rest": pa.array(scores - carry * 2**64, pa.int64()),
    }
