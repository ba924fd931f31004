"""Churn by customer segment."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    get,
    grouping_id,
    inline,
    lit,
    row_number,
    when,
)

from ebbline.functions.numbers import band, finite_or_null, sum_or_zero
from ebbline.functions.outcomes import (
    churn_counts,
    churn_rate,
    has_churned,
    summed_churn_counts,
)
from ebbline.operators.crosstabs import value_patterns
from ebbline.operators.reshape import value_counts


def churn_cube(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute churn and monthly revenue for every subset of ``fields``.

    ``rolled_up`` is the grouping ID. The input is pre-aggregated at the finest grain, so the
    cube's fan-out does not multiply the raw rows.
    """
    charge = finite_or_null(col("monthly_charges"))
    aggregated_df = df.groupBy(*fields).agg(
        *churn_counts(),
        F.sum(charge).alias("monthly_revenue"),
        F.sum(when(has_churned(), charge)).alias("lost_revenue"),
    )
    revenue_cols = ("monthly_revenue", "lost_revenue")
    return (
        aggregated_df.cube(*fields)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *summed_churn_counts(),
            *(sum_or_zero(name).alias(name) for name in revenue_cols),
        )
        .select(
            "rolled_up", *fields, "row_count", "churned", churn_rate(), *revenue_cols
        )
    )


def churn_by_bands(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Compute churn grouped by banded numeric fields, labeling each band with its lower bound."""
    bands = [
        band(col(name), width).try_cast("bigint").alias(name)
        for name, width in widths.items()
    ]
    return df.groupBy(*bands).agg(*churn_counts()).select("*", churn_rate())


def find_frequent_segments(
    df: DataFrame,
    fields: Sequence[str],
    max_conditions: int = 3,
    min_support_pct: float = 1,
) -> DataFrame:
    """Find all conjunctions of ``field=value`` conditions with support of ``min_support_pct`` or more.

    A conjunction can only be frequent if each of its conditions is (the Apriori property), and a
    field has at most ``100 / min_support_pct`` frequent values. Rows are aggregated into patterns
    of condition IDs before the conjunctions are enumerated.
    """
    fields = sorted(fields)
    is_frequent = col("row_count") * 100 >= df.count() * min_support_pct
    conditions = sorted(
        value_counts(df, fields).filter(is_frequent).drop("row_count").collect()
    )

    def encode_field(field: str) -> Column:
        text = col(field).cast("string")
        condition_ids = {
            value: idx for idx, (name, value) in enumerate(conditions) if name == field
        }
        matches = (when(text == value, idx) for value, idx in condition_ids.items())
        return coalesce(*matches, lit(None).cast("int"))

    # Shorter conjunctions pad their unused slots with the index of a trailing -1 sentinel.
    sentinel_index = len(fields)
    slots = [f"slot_{i}" for i in range(max_conditions)]
    combinations_sql = ", ".join(
        f"struct({', '.join(map(str, indices + (sentinel_index,) * (max_conditions - size)))})"
        for size in range(1, max_conditions + 1)
        for indices in combinations(range(len(fields)), size)
    )
    labels = lit([f"{name}={value}" for name, value in conditions]).cast(
        "array<string>"
    )
    segment = concat_ws(" & ", *(get(labels, slot) for slot in slots))
    return (
        value_patterns(df, [*map(encode_field, fields), lit(-1)])
        .select("*", inline(expr(f"array({combinations_sql})")).alias(*slots))
        .select(
            *(get("pattern", slot).alias(slot) for slot in slots),
            "row_count",
            "churned",
        )
        .groupBy(*slots)
        .agg(*summed_churn_counts())
        .filter(is_frequent)
        .dropna()
        .select(segment.alias("segment"), "row_count", "churned", churn_rate())
    )


def top_segments_by_churn_rate(segments_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` segments ranked by churn rate, with larger segments first on ties."""
    order_by = (desc("churn_rate"), desc("row_count"), "segment")
    rank = row_number().over(Window.orderBy(*order_by))
    return (
        segments_df.orderBy(*order_by)
        .limit(top_n)
        .select(rank.alias("segment_rank"), "*")
    )
