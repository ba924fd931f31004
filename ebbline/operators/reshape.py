"""Reshaping helpers for processing many fields or statistics in a single scan."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct

from ebbline.sources.literals import literal_table


def unpivot_fields(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``fields`` to ``field_name`` and string ``field_value``, retaining ``keep``."""
    field_structs = [
        struct(
            lit(name).alias("field_name"), col(name).cast("string").alias("field_value")
        )
        for name in fields
    ]
    return df.select(*keep, inline(array(*field_structs)))


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each ``field_name`` and non-null ``field_value``."""
    values_df = unpivot_fields(df, fields).dropna()
    return values_df.groupBy("field_name", "field_value").agg(
        count("*").alias("row_count")
    )


def with_field_placeholders(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a null placeholder row per ``field_name`` so every field appears after grouping."""
    placeholders_df = literal_table(df.sparkSession, zip(fields), "field_name string")
    return df.unionByName(placeholders_df, allowMissingColumns=True)


def aggregate_into_rows(
    df: DataFrame, row_exprs: Iterable[Sequence[Column]], group_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate once and explode the results into multiple rows per group.

    Each entry of ``row_exprs`` holds the aliased aggregate expressions for one output row. Without
    ``group_by``, all output rows are returned even if the input is empty.
    """
    aggregates = array(*(struct(*columns) for columns in row_exprs))
    return (
        df.groupBy(*group_by)
        .agg(aggregates.alias("_rows"))
        .select(*group_by, inline("_rows"))
    )


def with_column_no_pushdown(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add a column while blocking predicate pushdown, for expensive expressions filtered later.

    Catalyst pushes a filter below a projection by inlining the expression once per reference. It
    does not push a filter below the generator that produces the column.
    """
    return df.withColumn(output_col, explode(array(value)))
