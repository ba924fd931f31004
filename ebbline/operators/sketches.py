"""Approximate profiles. Each takes one scan and shuffles only fixed-size, mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    grouping,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from ebbline.functions.numbers import finite_or_null, sum_or_zero
from ebbline.operators.reshape import aggregate_into_rows, with_field_placeholders

# Number of intermediate groups in the two-stage merge, which keeps any single task from merging a
# sketch from every input partition.
_MERGE_GROUPS = 256

# Quantile summaries can only be merged in one stage, so cap the number of tasks producing them.
_MAX_QUANTILE_TASKS = 10_000


def quantiles(
    df: DataFrame,
    fields: Sequence[str],
    percentiles: Sequence[int],
    group_by: Sequence[str],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of each field's finite values per group, within ``rank_error``."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def build_aggregates(name: str) -> list[Column]:
        return [
            lit(name).alias("field_name"),
            count(name).alias("value_count"),
            percentile_approx(name, probabilities, math.ceil(1 / rank_error)).alias(
                "quantile"
            ),
        ]

    finite_df = df.select(
        *group_by, *(finite_or_null(col(name)).alias(name) for name in fields)
    )
    return (
        aggregate_into_rows(
            finite_df.coalesce(_MAX_QUANTILE_TASKS),
            map(build_aggregates, fields),
            group_by,
        )
        .withColumn("pct", lit(list(percentiles)))
        .select(
            *group_by,
            "field_name",
            "value_count",
            inline(arrays_zip("pct", "quantile")),
        )
        .select(*group_by, "field_name", "pct", "value_count", "quantile")
    )


def distinct_counts(
    df: DataFrame, fields: Sequence[str], period_col: str, lg_nom_entries: int = 14
) -> DataFrame:
    """Estimate each field's distinct count per non-null period, and overall with a null period.

    A theta sketch retains the smallest hashes: it is exact up to ``2 ** lg_nom_entries`` values,
    has a standard error of 0.8% beyond that at the default size, and is unaffected by row order or
    duplicates. Values are hashed first because the sketch would ignore empty strings.
    """

    def build_sketch(name: str) -> Column:
        hashed = when(isnotnull(name), xxhash64(name))
        return struct(
            count(name).alias("values"),
            theta_sketch_agg(hashed, lg_nom_entries).alias("sketch"),
        ).alias(name)

    sketches_df = (
        _with_merge_group(df)
        .groupBy(period_col, "_group")
        .agg(*map(build_sketch, fields))
    )
    merged_sketch = theta_union_agg("summary.sketch", lg_nom_entries)
    return (
        with_field_placeholders(
            sketches_df.unpivot(period_col, list(fields), "field_name", "summary"),
            fields,
        )
        .groupingSets(
            [["field_name", period_col], ["field_name"]], "field_name", period_col
        )
        .agg(
            sum_or_zero("summary.values").alias("value_count"),
            theta_sketch_estimate(merged_sketch).alias("distinct_estimate"),
            (grouping(period_col) == 1).alias("is_overall"),
        )
        .filter(col("is_overall") | isnotnull(period_col))
        .drop("is_overall")
    )


def frequent_values(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find every value with a frequency of at least ``min_share``, and none below half of that.

    Counts come from Misra-Gries sketches sized for an error below a quarter of ``min_share``. The
    filter threshold is midway between the two bounds.
    """
    max_items_tracked = lit(math.ceil(15 / min_share))
    top_k = lit(math.ceil(2 / min_share) + 1)

    def build_aggregates(name: str) -> list[Column]:
        sketch = call_function(
            "approx_top_k_accumulate", col(name).cast("string"), max_items_tracked
        )
        return [
            lit(name).alias("field_name"),
            count("*").alias("rows"),
            sketch.alias("sketch"),
        ]

    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_values = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        aggregate_into_rows(
            _with_merge_group(df), map(build_aggregates, fields), ["_group"]
        )
        .groupBy("field_name")
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select(
            "field_name",
            "rows",
            inline(top_values).alias("field_value", "row_estimate"),
        )
        .filter(isnotnull("field_value"))
        .filter(col("row_estimate") >= 0.75 * min_share * col("rows"))
        .drop("rows")
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
