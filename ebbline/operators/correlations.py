"""Pearson correlations for multiple field pairs in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    covar_pop,
    get,
    inline,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    when,
)

from ebbline.functions.numbers import finite_or_null, safe_divide


def pearson(a: Column, b: Column) -> Column:
    """Correlate two double columns over rows where both are non-null; null if either is constant."""
    a, b = when(b.isNotNull(), a), when(a.isNotNull(), b)
    # Min and max detect a constant exactly; its variance, merged across tasks, can be slightly above 0.
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return when(
        both_vary,
        finite_or_null(safe_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))),
    )


def correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``field_a``, ``field_b``, ``pair_count`` and ``correlation`` per group and pair.

    Each pair uses only rows where both values are finite; ``DataFrame.stat.corr`` treats nulls as
    zero. If either field is constant the correlation is null, whereas ``corr`` fails in ANSI mode.
    Without ``group_by``, every pair is returned even if the input is empty.
    """
    fields = dict.fromkeys(name for pair in pairs for name in pair)
    numeric_df = df.select(
        *group_by, *(finite_or_null(col(name)).alias(name) for name in fields)
    )
    pair_structs = array(
        *(
            struct(
                lit(i).alias("pair_no"), col(name_a).alias("a"), col(name_b).alias("b")
            )
            for i, (name_a, name_b) in enumerate(pairs)
        )
    )
    paired_df = numeric_df.select(*group_by, inline(pair_structs))
    if not group_by:
        placeholders = df.sparkSession.range(0, len(pairs), numPartitions=1).toDF(
            "pair_no"
        )
        paired_df = paired_df.unionByName(placeholders, allowMissingColumns=True)

    names = get(lit([list(pair) for pair in pairs]), col("pair_no").cast("int"))
    return (
        paired_df.groupBy(*group_by, "pair_no")
        .agg(
            names[0].alias("field_a"),
            names[1].alias("field_b"),
            count_if(isnotnull("a") & isnotnull("b")).alias("pair_count"),
            pearson(col("a"), col("b")).alias("correlation"),
        )
        .drop("pair_no")
    )
