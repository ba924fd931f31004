"""Crosstabs of categorical fields against each other and against the outcome.

Results are in long format, which supports fields of any cardinality and keeps null distinct from
the string "null" (``DataFrame.crosstab`` merges the two).
"""

from collections.abc import Sequence
from itertools import combinations
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sqrt,
)

from ebbline.functions.numbers import exact_product, safe_divide, sum_or_zero
from ebbline.functions.outcomes import (
    churn_counts,
    churn_rate,
    outcome_counts,
    summed_churn_counts,
)
from ebbline.operators.reshape import unpivot_fields, with_field_placeholders


def outcome_crosstabs(
    df: DataFrame, fields: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Cross-tabulate each field against the outcome in a single scan.

    A ``weight`` of -1 retracts a row, which lets a streaming job update its counts.
    """
    weighted = df.withColumn("_weight", lit(1) if weight is None else weight)
    return (
        unpivot_fields(weighted, fields, keep=["churn", "_weight"])
        .groupBy("field_name", "field_value")
        .agg(*outcome_counts(col("_weight")))
    )


def rate_intervals(
    df: DataFrame, fields: Sequence[str], confidence: float
) -> DataFrame:
    """Return the churn rate and its Wilson score interval for each value of each field."""
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    count = col("row_count")
    churned = col("churned")
    centre = (churned + z**2 / 2) / (count + z**2)
    half_width = (
        z * sqrt(churned / count * (count - churned) + z**2 / 4) / (count + z**2)
    )
    return _churn_by_value(df, fields).select(
        "*",
        churn_rate(),
        greatest(centre - half_width, lit(0.0)).alias("rate_low"),
        least(centre + half_width, lit(1.0)).alias("rate_high"),
    )


def value_patterns(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Return each distinct combination of ``values`` as an array, with ``row_count`` and ``churned``.

    There are far fewer patterns than customers, so exploding the result is cheap. It is repartitioned
    across all cores because adaptive query execution sizes tasks by input and ignores fan-out.
    """
    names = [f"_value_{i}" for i in range(len(values))]
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        num_cores, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        df.groupBy(*(value.alias(name) for value, name in zip(values, names)))
        .agg(*churn_counts())
        .select(array(*names).alias("pattern"), "row_count", "churned")
        .repartition(num_partitions, "pattern")
    )


def pair_crosstabs(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Cross-tabulate every pair of fields, with ``row_count`` and ``churned`` in each cell."""
    fields = sorted(fields)
    index_pairs = ", ".join(
        f"({a}, {b})" for a, b in combinations(range(len(fields)), 2)
    )
    names = lit(fields)
    return (
        value_patterns(df, [col(name).cast("string") for name in fields])
        .select("*", inline(expr(f"array({index_pairs})")).alias("a", "b"))
        .withColumns({"value_a": get("pattern", "a"), "value_b": get("pattern", "b")})
        .groupBy("a", "b", "value_a", "value_b")
        .agg(*summed_churn_counts())
        .withColumns({"field_a": get(names, "a"), "field_b": get(names, "b")})
        .select("field_a", "field_b", "value_a", "value_b", "row_count", "churned")
    )


def rank_by_association(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Rank fields by association with churn, reporting Pearson's chi-square and Cramer's V."""
    total, total_churned = df.agg(*churn_counts()).first()
    base_rate = total_churned / max(total, 1)
    variance = base_rate * (1 - base_rate)

    # Observed minus expected churners, scaled by the total row count to keep it an integer.
    observed = exact_product(col("churned"), lit(total))
    residual = (observed - exact_product(col("row_count"), lit(total_churned))).cast(
        "double"
    )
    term = safe_divide(F.pow(residual / max(total, 1), 2), col("row_count") * variance)
    # Round so floating-point summation order cannot break ties. The window has one row per field.
    phi_squared = col("chi_square") / max(total, 1)
    rank_window = Window.orderBy(F.round(phi_squared, 13).desc(), "field_name")
    return (
        with_field_placeholders(_churn_by_value(df, fields), fields)
        .groupBy("field_name")
        .agg(
            F.count("row_count").alias("level_count"),
            sum_or_zero(term).alias("chi_square"),
        )
        .withColumn("cramers_v", sqrt(phi_squared))
        .withColumn("driver_rank", row_number().over(rank_window))
    )


def _churn_by_value(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    unpivoted = unpivot_fields(df, fields, keep=["churn"])
    return unpivoted.groupBy("field_name", "field_value").agg(*churn_counts())
