"""Per-field distribution drift between two tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from ebbline.functions.numbers import band, safe_divide, sum_or_zero
from ebbline.operators.reshape import unpivot_fields, with_field_placeholders


def distribution_drift(
    baseline: DataFrame,
    current: DataFrame,
    fields: Sequence[str],
    bin_widths: Mapping[str, int],
) -> DataFrame:
    """Return each field's bin count, total variation ``distance`` and row count in unseen bins.

    Fields in ``bin_widths`` use fixed-width bins and the rest one bin per value; null is its own bin.
    """
    lower_bounds = {name: band(col(name), width) for name, width in bin_widths.items()}
    bin_labels = {name: _band_label(col(name)) for name in bin_widths}

    def count_by_bin(df: DataFrame, count_col: str) -> DataFrame:
        bins = unpivot_fields(
            df.withColumns(lower_bounds).withColumns(bin_labels), fields
        )
        return bins.groupBy("field_name", "field_value").agg(
            count("*").alias(count_col)
        )

    bins = (
        count_by_bin(baseline, "before")
        .unionByName(count_by_bin(current, "now"), allowMissingColumns=True)
        .groupBy("field_name", "field_value")
        .agg(sum_or_zero("before").alias("before"), sum_or_zero("now").alias("now"))
    )
    freq_diff = safe_divide("before", lit(baseline.count())) - safe_divide(
        "now", lit(current.count())
    )
    return (
        with_field_placeholders(bins, fields)
        .groupBy("field_name")
        .agg(
            count("before").alias("bin_count"),
            (F.sum(F.abs(freq_diff)) / 2).alias("distance"),
            sum_or_zero(when(col("before") == 0, col("now"))).alias("unseen_rows"),
        )
    )


def _band_label(lower_bound: Column) -> Column:
    """Format a bin label. Integers format much faster than doubles, which only outliers need."""
    return coalesce(
        lower_bound.try_cast("bigint").cast("string"), lower_bound.cast("string")
    )
