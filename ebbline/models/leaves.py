"""Scoring with a tree ensemble stored as a table of leaves.

Each leaf is a rectangle, ``low < charge <= high`` on both charges, and a row's margin is the sum of
``leaf_value`` over all leaves that contain it. A range join would compare every row with every
leaf. Instead, the leaf boundaries define a grid, and each row is mapped to a cell by binary search
to look up its margin. The input rows are never aggregated, so the same code also scores streaming
DataFrames.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    nanvl,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from ebbline.functions.numbers import finite_or_null
from ebbline.functions.outcomes import margin_to_probability
from ebbline.models.examples import is_scorable
from ebbline.operators.intervals import with_bucket_index
from ebbline.sources.workspace import checkpoint

AXES = ("monthly", "total")

# Within these limits the full grid is precomputed and broadcast (at most 32 MB).
MAX_GRID_LEAVES = 100_000
MAX_GRID_CELLS = 4_000_000

_COARSE_CUTS = 127
_SALT_BUCKETS = 16
_MARGIN_TYPE = "decimal(18,6)"
_MARGIN_SCALE = 10**6


def score_with_leaves(
    df: DataFrame, leaves: DataFrame, max_cells: int = MAX_GRID_CELLS
) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction`` to rows with typed charges.

    All three are null if either charge is missing. A row that matches no leaf has margin 0.
    """
    bound_cols = [f"{axis}_{bound}" for axis in AXES for bound in ("low", "high")]
    leaves = leaves.select(*bound_cols, "leaf_value").filter(
        "monthly_low < monthly_high AND total_low < total_high"
    )
    model = leaves.limit(MAX_GRID_LEAVES + 1).toArrow()
    cuts = {axis: _cuts(model[f"{axis}_low"], model[f"{axis}_high"]) for axis in AXES}
    cell_count = (len(cuts["monthly"]) + 1) * (len(cuts["total"]) + 1)
    if model.num_rows <= MAX_GRID_LEAVES and cell_count <= max_cells:
        joined, margin = _look_up_in_grid(df, model, cuts)
    else:
        joined, margin = _join_coarse_cells(df, leaves)

    margin = when(is_scorable(), margin).cast(_MARGIN_TYPE)
    return joined.select(*df.columns, margin.alias("margin")).withColumns(
        {
            "probability": margin_to_probability(col("margin")),
            "prediction": (col("margin") > 0).cast("double"),
        }
    )


def _cuts(*edges) -> np.ndarray:
    """Return the sorted, distinct, finite cut points. Zero is added so the result is never empty."""
    values = np.concatenate([[0.0], *map(np.asarray, edges)])
    return np.unique(values[np.isfinite(values)])


def _with_cell(df: DataFrame, cuts: dict[str, np.ndarray]) -> DataFrame:
    for axis in AXES:
        df = with_bucket_index(
            df, f"_{axis}", finite_or_null(col(f"{axis}_charges")), cuts[axis]
        )
    return df


def _look_up_in_grid(
    df: DataFrame, model: pa.Table, cuts: dict[str, np.ndarray]
) -> tuple[DataFrame, Column]:
    """Broadcast join the precomputed cell margins, stored as one array per monthly charge bucket."""
    grid = _cell_margins(model, cuts)
    margins = (
        pa.array(grid.ravel()).cast(pa.decimal128(19, 0)).view(pa.decimal128(18, 6))
    )
    offsets = pa.array(np.arange(0, grid.size + 1, grid.shape[1]), pa.int32())
    lookup = pa.table(
        {
            "_monthly": pa.array(range(len(grid)), pa.int32()),
            "_margins": pa.ListArray.from_arrays(offsets, margins),
        }
    )
    lookup = broadcast(df.sparkSession.createDataFrame(lookup))
    return _with_cell(df, cuts).join(lookup, "_monthly", "left"), get(
        "_margins", "_total"
    )


def _cell_margins(model: pa.Table, cuts: dict[str, np.ndarray]) -> np.ndarray:
    """Compute each cell's margin in millionths, using prefix sums over a 2D difference array."""

    def signed_bounds(axis: str) -> list[tuple[np.ndarray, int]]:
        first = np.searchsorted(cuts[axis], model[f"{axis}_low"], side="right")
        last = np.searchsorted(cuts[axis], model[f"{axis}_high"], side="left")
        return [(first, 1), (last + 1, -1)]

    values = np.asarray(
        pc.multiply(model["leaf_value"], _MARGIN_SCALE).cast(pa.int64())
    )
    deltas = np.zeros([len(cuts[axis]) + 2 for axis in AXES], np.int64)
    for monthly_idx, monthly_sign in signed_bounds("monthly"):
        for total_idx, total_sign in signed_bounds("total"):
            np.add.at(
                deltas, (monthly_idx, total_idx), monthly_sign * total_sign * values
            )
    return deltas.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]


def _join_coarse_cells(df: DataFrame, leaves: DataFrame) -> tuple[DataFrame, Column]:
    """Build a coarser grid in Spark and equi-join on it, for models too large to broadcast.

    Each cell stores the sum of the leaves that fully cover it, and lists leaves with a boundary in
    it to be checked per row. The join is salted against skew, as many rows can share the same charges.
    """
    probabilities = [(i + 1) / (_COARSE_CUTS + 1) for i in range(_COARSE_CUTS)]
    quantiles = leaves.approxQuantile(
        [f"{axis}_high" for axis in AXES], probabilities, 0.001
    )
    cuts = {axis: _cuts(edges) for axis, edges in zip(AXES, quantiles)}

    leaf_cells, is_interior = leaves, lit(True)
    for axis in AXES:
        first, last = f"_{axis}_first", f"_{axis}_last"
        high = nanvl(f"{axis}_high", lit(np.inf))
        leaf_cells = with_bucket_index(
            leaf_cells, first, col(f"{axis}_low"), cuts[axis]
        )
        leaf_cells = with_bucket_index(leaf_cells, last, high, cuts[axis])
        leaf_cells = leaf_cells.withColumn(f"_{axis}", explode(sequence(first, last)))
        is_interior &= (col(f"_{axis}") > col(first)) & (col(f"_{axis}") < col(last))
    cells = checkpoint(
        leaf_cells.groupBy("_monthly", "_total").agg(
            F.sum(when(is_interior, col("leaf_value"))).alias("_covering"),
            collect_list(when(~is_interior, struct(*leaves.columns))).alias("_edged"),
        )
    )

    def add_if_inside(margin: Column, leaf: Column) -> Column:
        is_inside = lit(True)
        for axis in AXES:
            charge = col(f"{axis}_charges")
            is_inside &= (leaf[f"{axis}_low"] < charge) & (
                charge <= leaf[f"{axis}_high"]
            )
        return when(
            is_inside, (margin + leaf["leaf_value"]).cast(_MARGIN_TYPE)
        ).otherwise(margin)

    salted_cells = cells.withColumn("_salt", explode(lit(list(range(_SALT_BUCKETS)))))
    salted_df = _with_cell(df, cuts).withColumn(
        "_salt", spark_partition_id() % _SALT_BUCKETS
    )
    base_margin = coalesce("_covering", lit(0)).cast(_MARGIN_TYPE)
    return (
        salted_df.join(salted_cells, ["_monthly", "_total", "_salt"], "left"),
        coalesce(aggregate("_edged", base_margin, add_if_inside), base_margin),
    )
