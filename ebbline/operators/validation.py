"""Data quality checks that validate records against their documented constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from ebbline.functions.numbers import is_finite, sum_or_zero
from ebbline.functions.outcomes import has_churned
from ebbline.functions.text import is_blank
from ebbline.operators.cleaning import typed_total
from ebbline.operators.latest import drop_null_customer_ids
from ebbline.operators.reshape import aggregate_into_rows, value_counts
from ebbline.schema import RECORD_FIELDS, RETAINED
from ebbline.sources.workspace import checkpoint

# Maximum number of allowed values to check inline during the scan; above this, use a join.
MAX_INLINE_DOMAIN = 2_000

# Broadcasting this many 8-byte hashes takes about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000

_NULL, _BLANK, _INVALID, _VALID = range(4)
_COUNT_COLUMNS = ("null_count", "blank_count", "invalid_count", "valid_count")


def validate_fields(
    df: DataFrame, domains: DataFrame, max_inline: int = MAX_INLINE_DOMAIN
) -> DataFrame:
    """Count the null, blank, invalid and valid values in each field.

    A value is invalid if ``domains`` (``field_name``, ``allowed_value``) lists its field but not
    the value, or if it is a negative or non-finite tenure or monthly charge, or an uncastable total.
    """
    domains = domains.filter(col("field_name").isin(*RECORD_FIELDS))
    domain_entries = (
        domains.select("field_name", "allowed_value").limit(max_inline + 1).collect()
    )
    if len(domain_entries) <= max_inline:
        return _count_validation_statuses(df, domain_entries)

    out_of_domain_count = coalesce("strangers", lit(0))
    return (
        _count_validation_statuses(df, [])
        .join(_count_out_of_domain_values(df, domains), "field_name", "left")
        .withColumn("invalid_count", col("invalid_count") + out_of_domain_count)
        .withColumn("valid_count", col("valid_count") - out_of_domain_count)
        .drop("strangers")
    )


def find_duplicate_keys(
    df: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return duplicate customer IDs with row counts, distinct record counts and outcome conflicts.

    Candidates are first found by ID hash. If there are few, as expected, a broadcast semi join
    drops all other rows during the scan. Neither path uses a join that shuffles all of a customer's
    rows to one task.
    """
    df = drop_null_customer_ids(df).withColumn("id_hash", xxhash64("customer_id"))
    duplicate_hashes = checkpoint(
        df.groupBy("id_hash").count().filter("count > 1").drop("count")
    )
    if duplicate_hashes.count() <= max_broadcast:
        df = df.join(broadcast(duplicate_hashes), "id_hash", "left_semi")
    distinct_records = df.groupBy(*RECORD_FIELDS).agg(
        count("*").alias("copies"), F.max("row_id").alias("row_id")
    )
    is_retained = col("churn").eqNullSafe(RETAINED)
    customer_stats = distinct_records.groupBy("customer_id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("distinct_records"),
        (bool_or(has_churned()) & bool_or(is_retained)).alias("outcome_conflict"),
        F.max("row_id").alias("last_row_id"),
    )
    return customer_stats.filter(col("row_count") > 1)


def _count_validation_statuses(
    df: DataFrame, domain_entries: Sequence[tuple[str, str]]
) -> DataFrame:
    statuses = df.select(
        *(
            _validation_status(
                df, name, [value for field, value in domain_entries if field == name]
            ).alias(name)
            for name in RECORD_FIELDS
        )
    )

    def build_status_counts(name: str) -> list[Column]:
        counts = (
            count_if(col(name) == status).alias(alias)
            for status, alias in enumerate(_COUNT_COLUMNS)
        )
        return [lit(name).alias("field_name"), *counts]

    return aggregate_into_rows(statuses, map(build_status_counts, RECORD_FIELDS))


def _count_out_of_domain_values(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Count the otherwise valid values that are out of domain, for each field in ``domains``.

    Values are pre-aggregated, so the join has one row per distinct value and no hot keys.
    """
    prevalidated_df = df.select(
        *(
            when(_validation_status(df, name) == _VALID, col(name)).alias(name)
            for name in RECORD_FIELDS
        )
    )
    allowed_df = domains.withColumnRenamed("allowed_value", "field_value")
    domain_fields = [
        name for (name,) in domains.select("field_name").distinct().collect()
    ]
    return (
        value_counts(prevalidated_df, domain_fields)
        .join(allowed_df, ["field_name", "field_value"], "left_anti")
        .groupBy("field_name")
        .agg(sum_or_zero("row_count").alias("strangers"))
    )


def _validation_status(
    df: DataFrame, name: str, allowed_values: Sequence[str] = ()
) -> Column:
    value = col(name)
    status = when(value.isNull(), _NULL)
    if dict(df.dtypes)[name] == "string":
        status = status.when(is_blank(value), _BLANK)
    if allowed_values:
        status = status.when(~value.cast("string").isin(*allowed_values), _INVALID)
    if name in ("tenure", "monthly_charges"):
        status = status.when((value < 0) | ~is_finite(value), _INVALID)
    if name == "total_charges":
        status = status.when(typed_total().isNull(), _INVALID)
    return status.otherwise(_VALID)
