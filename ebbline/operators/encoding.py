"""Categorical indexing by descending frequency, starting at 0, with ties broken by code point.

This matches ``StringIndexer``, but fitting that estimator collects every distinct value, which is
infeasible for free-text fields such as ``payment_method``. Large indexes stay distributed here.
"""

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    desc,
    get,
    lit,
    row_number,
    when,
)

from ebbline.operators.ordering import with_running_totals
from ebbline.operators.reshape import value_counts
from ebbline.sources.workspace import checkpoint

# Fields up to this cardinality are encoded inline during the scan; larger ones require a join.
MAX_INLINE_VALUES = 500


def category_index(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and ``value_index`` for each non-null ``field_value`` of each field."""
    ranked = with_running_totals(
        value_counts(df, fields),
        _frequency_order(),
        {"value_index": lit(1)},
        ["field_name"],
    )
    return ranked.withColumn("value_index", (col("value_index") - 1).cast("int"))


def most_frequent_values(
    df: DataFrame, fields: Sequence[str], limit: int
) -> dict[str, dict[str, int]]:
    """Return each field's ``limit`` most frequent values with their row counts, in index order.

    For limits up to 1,000, Spark applies the limit in each task before the window shuffle.
    """
    rank = row_number().over(
        Window.partitionBy("field_name").orderBy(*_frequency_order())
    )
    top_values = (
        value_counts(df, fields).withColumn("rank", rank).filter(col("rank") <= limit)
    )
    counts = {name: {} for name in fields}
    for row in sorted(top_values.collect(), key=lambda row: row["rank"]):
        counts[row["field_name"]][row["field_value"]] = row["row_count"]
    return counts


def encode(
    df: DataFrame,
    reference_df: DataFrame,
    fields: Sequence[str],
    row_key: str = "row_id",
    max_inline: int = MAX_INLINE_VALUES,
) -> tuple[DataFrame, dict[str, int]]:
    """Add a double ``<field>_index`` column to ``df`` per field, using indexes from ``reference_df``.

    Also returns each field's cardinality in ``reference_df``, which is the index assigned to
    null and unseen values.
    """
    encoded, cardinalities = df, {}
    for name, values in most_frequent_values(
        reference_df, fields, max_inline + 1
    ).items():
        if len(values) <= max_inline:
            cardinalities[name] = len(values)
            encoded = _with_value_index(encoded, name, list(values), f"{name}_index")
        else:
            index_df = checkpoint(
                category_index(reference_df, [name]).select(
                    "field_value", "value_index"
                )
            )
            cardinalities[name] = index_df.count()
            hot_values = list(most_frequent_values(df, [name], max_inline)[name])
            encoded = _join_index(encoded, name, index_df, hot_values, row_key)
            encoded = encoded.fillna(cardinalities[name], [f"{name}_index"])
    return encoded, cardinalities


def _join_index(
    df: DataFrame, field: str, index_df: DataFrame, hot_values: list[str], row_key: str
) -> DataFrame:
    """Join a field to a large index while avoiding data skew.

    Indexes for the most frequent values are collected up front. Rows with those values or with null
    get evenly distributed join keys that never match.
    """
    hot_lookup = dict(index_df.filter(col("field_value").isin(hot_values)).collect())
    hot_indexes = lit([hot_lookup.get(value) for value in hot_values]).cast(
        "array<int>"
    )
    hot_position = col("_hot_position").cast("int")
    join_key = coalesce(
        when(
            hot_position == len(hot_values), concat(lit("="), col(field).cast("string"))
        ),
        F.hash(row_key).cast("string"),
    )
    value_index = coalesce(get(hot_indexes, hot_position), "value_index")
    return (
        _with_value_index(df, field, hot_values, "_hot_position")
        .join(index_df, join_key == concat(lit("="), "field_value"), "left")
        .select(*df.columns, value_index.cast("double").alias(f"{field}_index"))
    )


def _with_value_index(
    df: DataFrame, input_col: str, labels: list[str], output_col: str
) -> DataFrame:
    """Add each value's index in ``labels``, or ``len(labels)`` for null and unseen values."""
    return StringIndexerModel.from_labels(
        labels, input_col, output_col, "keep"
    ).transform(df)


def _frequency_order() -> list[Column]:
    return [desc("row_count"), asc("field_value")]
