"""Ranks and running totals over groups of any size.

A window function processes each group in a single task. These operators instead range-partition
the rows, process each partition independently, and add an offset for the preceding partitions.
The offset table has at most one row per shuffle partition, so it can always be broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from ebbline.sources.workspace import checkpoint


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order, which should have no ties."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("_size").over(Window.orderBy("_range")) - col("_size")
    offsets_df = (
        partitioned_df.groupBy("_range")
        .agg(count("*").alias("_size"), F.min("_id").alias("_first_id"))
        .select("_range", (preceding_count + 1 - col("_first_id")).alias("_shift"))
    )
    rank = col("_id") + col("_shift")
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, rank.alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add running totals within each group, up to and including the current row.

    ``totals`` maps output column names to non-null amounts. The order should have no ties within
    a group.
    """
    # Range boundaries are sampled, so checkpoint to keep them stable when the result is reused.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_key = struct(*group_by) if group_by else lit(0)
    offsets_df = _partition_offsets(partitioned_df, group_key, totals)
    window = (
        Window.partitionBy("_range", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    has_offset = col("_group") == group_key
    running_totals = {
        name: F.sum(amount).over(window)
        + when(has_offset, col(f"_carry.{name}")).otherwise(0)
        for name, amount in totals.items()
    }
    joined_df = partitioned_df.join(broadcast(offsets_df), "_range", "left")
    return joined_df.withColumns(running_totals).select(*df.columns, *totals)


def _partition_offsets(
    df: DataFrame, group_key: Column, totals: Mapping[str, Column | str]
) -> DataFrame:
    """Compute the totals from preceding range partitions for each partition's first group.

    Only the first group can have started in an earlier partition.
    """
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals_df = df.groupBy("_range", group_key.alias("_group")).agg(
        *(F.sum(amount).alias(name) for name, amount in totals.items())
    )
    offset = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals)
    )
    return (
        subtotals_df.withColumns(
            {"_carry": offset, "_earlier": count("*").over(preceding_window)}
        )
        .filter(col("_earlier") > 0)
        .select("_range", "_group", "_carry")
    )
