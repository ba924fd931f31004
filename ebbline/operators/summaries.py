"""Descriptive statistics. Only partial aggregates are shuffled, never input rows."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    sqrt,
    stddev_samp,
    when,
)
from pyspark.sql.types import StructField

from ebbline.functions.numbers import (
    finite_or_null,
    parse_double,
    safe_divide,
    sum_or_zero,
)
from ebbline.operators.reshape import (
    aggregate_into_rows,
    value_counts,
    with_field_placeholders,
)
from ebbline.schema import CATEGORY_FIELDS, OUTCOMES


def value_shares(df: DataFrame, field: str) -> DataFrame:
    """Return the ``row_count`` and ``share`` of rows for each value of a field, including null."""
    counts = df.groupBy(field).agg(count("*").alias("row_count"))
    total = counts.agg(F.sum("row_count")).scalar()
    return counts.withColumn("share", safe_divide("row_count", total))


def describe(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the count, mean, standard deviation, min and max as one typed row per field.

    String fields get both a numeric min/max over their parseable values and a lexicographic one.
    ``DataFrame.describe`` mixes the two, and reports "999.9" as greater than "8000".
    """
    string_fields = {name for name, data_type in df.dtypes if data_type == "string"}
    categorical_fields = [
        name for name in fields if name in string_fields & {"churn", *CATEGORY_FIELDS}
    ]
    other_fields = [name for name in fields if name not in categorical_fields]
    summaries = (
        [_describe_rows(df, other_fields, string_fields)] if other_fields else []
    )
    if categorical_fields:
        summaries.append(_describe_categories(df, categorical_fields))
    return reduce(DataFrame.unionByName, summaries)


def describe_by_outcome(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Summarize the finite values of numeric fields for both outcomes, even if one has no rows."""

    def build_stats(outcome: str, name: str) -> list[Column]:
        value = when(col("churn") == outcome, col(name))
        return [
            lit(outcome).alias("churn"),
            lit(name).alias("field_name"),
            count(value).alias("value_count"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("stddev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        ]

    finite_df = df.select(
        "churn", *(finite_or_null(col(name)).alias(name) for name in fields)
    )
    return aggregate_into_rows(
        finite_df,
        (build_stats(outcome, name) for outcome in OUTCOMES for name in fields),
    )


def schema_report(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Report each field's position, name, type and null count at each stage, in a single scan.

    Each stage is a struct column of its fields, and is null for rows dropped by that stage.
    """
    stages_df = df.select(*(record.alias(name) for name, record in stages.items()))

    def build_stats(stage: str, field_no: int, field: StructField) -> list[Column]:
        is_null = isnotnull(stage) & col(stage)[field.name].isNull()
        return [
            lit(stage).alias("stage"),
            lit(field_no).alias("field_no"),
            lit(field.name).alias("field_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count_if(is_null).alias("null_count"),
        ]

    return aggregate_into_rows(
        stages_df,
        (
            build_stats(stage.name, field_no, field)
            for stage in stages_df.schema
            for field_no, field in enumerate(stage.dataType, start=1)
        ),
    )


def _describe_rows(
    df: DataFrame, fields: Sequence[str], string_fields: Collection[str]
) -> DataFrame:
    """Compute summary statistics directly from the input rows.

    String min/max are aggregated separately because they would disable code generation for the
    other aggregates.
    """
    numeric_cols = {
        f"_number_{name}": finite_or_null(
            parse_double(col(name)) if name in string_fields else col(name)
        )
        for name in fields
    }

    def build_numeric_stats(name: str) -> list[Column]:
        value = col(f"_number_{name}")
        return [
            lit(name).alias("field_name"),
            count(name).alias("value_count"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("stddev"),
            F.min(value).alias("min_number"),
            F.max(value).alias("max_number"),
        ]

    def build_string_stats(name: str) -> list[Column]:
        null_string = lit(None).cast("string")
        return [
            lit(name).alias("field_name"),
            (F.min(name) if name in string_fields else null_string).alias("min_text"),
            (F.max(name) if name in string_fields else null_string).alias("max_text"),
        ]

    numeric_stats = aggregate_into_rows(
        df.withColumns(numeric_cols), map(build_numeric_stats, fields)
    )
    return numeric_stats.join(
        aggregate_into_rows(df, map(build_string_stats, fields)), "field_name"
    )


def _describe_categories(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute summary statistics from value counts to avoid reprocessing repeated strings."""
    counts = value_counts(df, fields)
    value = finite_or_null(parse_double(col("field_value")))
    weight = when(value.isNotNull(), col("row_count"))
    mean = (F.sum(weight * value) / F.sum(weight)).alias("mean")
    field_means = broadcast(counts.groupBy("field_name").agg(mean))
    sum_of_squares = F.sum(weight * F.pow(value - col("mean"), 2))
    return (
        with_field_placeholders(counts.join(field_means, "field_name"), fields)
        .groupBy("field_name")
        .agg(
            sum_or_zero("row_count").alias("value_count"),
            F.max("mean").alias("mean"),
            sqrt(safe_divide(sum_of_squares, F.sum(weight) - 1)).alias("stddev"),
            F.min(value).alias("min_number"),
            F.max(value).alias("max_number"),
            F.min("field_value").alias("min_text"),
            F.max("field_value").alias("max_text"),
        )
    )
