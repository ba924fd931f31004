"""Bucketing of numeric values by sorted cut points."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def with_bucket_index(
    df: DataFrame, output_col: str, value: Column, cuts: Sequence[float]
) -> DataFrame:
    """Add a bucket index: the number of ``cuts`` strictly below ``value``, or null for null input.

    ``cuts`` must be finite and increasing. ``Bucketizer`` runs the binary search in the JVM. Its
    buckets are left-closed while these intervals are right-closed, so values and cuts are negated.
    """
    negated_splits = [
        -math.inf,
        *(0.0 - float(cut) for cut in reversed(cuts)),
        math.inf,
    ]
    bucketizer = Bucketizer(
        splits=negated_splits, inputCol="_mirrored", outputCol="_bucket"
    )
    bucketed_df = bucketizer.transform(
        df.withColumn("_mirrored", 0.0 - value.cast("double"))
    )
    return bucketed_df.select(
        *df.columns, (len(cuts) - col("_bucket").cast("int")).alias(output_col)
    )
