"""Customer profiling jobs: counts, summary statistics, crosstabs and correlations."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, stddev_samp, when

from ebbline.functions.numbers import finite_or_null
from ebbline.functions.outcomes import churn_label, has_outcome
from ebbline.operators.cleaning import total_or_null, clean, drop_unbilled, typed_total
from ebbline.operators.correlations import correlations, pearson
from ebbline.operators.crosstabs import outcome_crosstabs, pair_crosstabs
from ebbline.operators.reshape import aggregate_into_rows, unpivot_fields
from ebbline.operators.sketches import quantiles
from ebbline.operators.summaries import describe, describe_by_outcome, value_shares
from ebbline.schema import (
    ADD_ON_FIELDS,
    AMOUNT_FIELDS,
    CATEGORY_FIELDS,
    CHARGE_FIELDS,
    OUTCOMES,
    PROFILE_FIELDS,
    RECORD_FIELDS,
)
from ebbline.sources.tables import read_table
from ebbline.sources.workspace import job_folder, publish

# Column pairs used in the correlation analysis.
CORRELATED_PAIRS = (
    ("monthly_charges", "total_charges"),
    ("senior_citizen", "monthly_charges"),
    ("senior_citizen", "total_charges"),
)
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

_NEGLIGIBLE_CORRELATION = 1e-9
_STATISTICS = {
    "count": count,
    "mean": avg,
    "stddev": stddev_samp,
    "min": F.min,
    "max": F.max,
}


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billed customers by churn outcome, keeping nonstandard spellings as separate values.

    Returns one row per ``churn`` value, including null, so the shares sum to 1.
    """
    return value_shares(
        drop_unbilled(read_table(spark, data_dir, "subscribers")), "churn"
    )


def describe_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of every raw field.

    Useful as an initial data quality check: out-of-range amounts appear in ``min_number`` and
    ``max_number``, and blanks and unexpected strings in ``min_text`` and ``max_text``.
    """
    return describe(read_table(spark, data_dir, "subscribers"), RECORD_FIELDS)


def total_charges_stages(raw_df: DataFrame) -> DataFrame:
    """Summarize ``total_charges`` as raw text, with the unbilled marker nulled, and as a decimal."""
    stages = raw_df.select(
        col("total_charges").alias("raw"),
        total_or_null().alias("blanked"),
        typed_total().alias("typed"),
    )
    return describe(stages, stages.columns).withColumnRenamed("field_name", "stage")


def describe_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for ``total_charges`` at each cleaning stage.

    Returns one row per ``stage``. Numeric statistics are identical for "raw" and "blanked" because
    the unbilled marker is non-numeric. Any differences in "typed" come from rounding and overflow.
    """
    return total_charges_stages(read_table(spark, data_dir, "subscribers"))


def charges_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly and total charges for retained and churned customers.

    Always returns four rows. A customer missing one charge is still included for the other.
    """
    return describe_by_outcome(
        _read_cleaned_subscribers(spark, data_dir), CHARGE_FIELDS
    )


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of tenure and both charges per outcome.

    Unlike the mean, min and max, percentiles are robust to outliers. Each ``quantile`` is an
    observed value with a rank error of at most 0.05% of the row count.
    """
    labelled_df = _read_cleaned_subscribers(spark, data_dir).filter(has_outcome())
    return quantiles(labelled_df, AMOUNT_FIELDS, PERCENTILES, ["churn"])


def service_combinations(raw_df: DataFrame) -> DataFrame:
    """Return distinct add-on and outcome combinations for billed customers, before recoding."""
    return drop_unbilled(raw_df).select(*ADD_ON_FIELDS, "churn").distinct()


def distinct_service_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observed combination of the six add-ons and the outcome.

    Values are not recoded, so inconsistencies remain visible, such as one add-on being active while
    another is marked "No internet service".
    """
    return service_combinations(read_table(spark, data_dir, "subscribers"))


def churn_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each of the eight profile fields against the outcome in the cleaned data.

    Returns one row per field and value, including null, with counts of customers who were retained
    (``no_count``), churned (``yes_count``) or have a missing or invalid outcome (``other_count``).
    """
    return outcome_crosstabs(_read_cleaned_subscribers(spark, data_dir), PROFILE_FIELDS)


def field_pair_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate every pair of categorical fields to show their interactions.

    Returns one row per field pair and value pair observed in the cleaned data. This reveals effects
    that single-field crosstabs miss, such as one limited to a particular contract type.
    """
    return pair_crosstabs(_read_cleaned_subscribers(spark, data_dir), CATEGORY_FIELDS)


def charge_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between monthly charges, total charges and senior status.

    Each Pearson coefficient uses the ``pair_count`` cleaned rows that have both values, and
    indicates how collinear the two features are.
    """
    return correlations(_read_cleaned_subscribers(spark, data_dir), CORRELATED_PAIRS)


def correlation_matrix_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of all numeric fields and the outcome per contract type.

    Returns ten rows per contract, with churned encoded as 1 and retained as 0. Grouping by contract
    controls for confounding, since longer contracts are associated with longer tenure.
    """
    fields = sorted(["churn", "senior_citizen", *AMOUNT_FIELDS])
    encoded_df = _read_cleaned_subscribers(spark, data_dir).withColumn(
        "churn", churn_label()
    )
    matrix = correlations(
        encoded_df, list(combinations(fields, 2)), group_by=["contract"]
    )
    correlation = col("correlation")
    is_negligible = F.abs(correlation) < _NEGLIGIBLE_CORRELATION
    return matrix.withColumn(
        "correlation", when(is_negligible, 0.0).otherwise(correlation)
    )


def profile_report(cleaned_df: DataFrame) -> DataFrame:
    """Build a long-format report of outcome counts, crosstabs, charge statistics and correlations.

    Scans the input twice: once for the crosstabs and once to aggregate all other metrics together.
    """
    crosstabs = (
        unpivot_fields(cleaned_df.filter(has_outcome()), PROFILE_FIELDS, keep=["churn"])
        .groupBy("churn", "field_name", "field_value")
        .agg(lit("rows").alias("measure"), count("*").alias("amount"))
    )

    def build_metric(amount: Column, *labels: str | None) -> list[Column]:
        columns = [
            *(lit(label).cast("string") for label in labels),
            amount.cast("double"),
        ]
        return [
            column.alias(name)
            for column, name in zip(columns, crosstabs.columns, strict=True)
        ]

    metrics = [
        build_metric(pearson(col(a), col(b)), None, a, b, "corr")
        for a, b in CORRELATED_PAIRS
    ]
    for outcome in OUTCOMES:
        matches_outcome = col("churn") == outcome
        metrics.append(
            build_metric(count_if(matches_outcome), outcome, "churn", None, "rows")
        )
        metrics += [
            build_metric(
                agg_fn(when(matches_outcome, col(name))), outcome, name, None, measure
            )
            for name in CHARGE_FIELDS
            for measure, agg_fn in _STATISTICS.items()
        ]
    finite_columns = {
        name: finite_or_null(col(name)) for name in ("senior_citizen", *CHARGE_FIELDS)
    }
    return crosstabs.union(
        aggregate_into_rows(cleaned_df.withColumns(finite_columns), metrics)
    )


def attrition_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the descriptive statistics of the churn analysis as a single report.

    Each row holds one metric in ``amount``, identified by ``measure``: "rows" for an outcome or
    crosstab cell count, a statistic name for a charge, or "corr" for the correlation between
    ``field_name`` and ``field_value``.
    """
    job_dir = job_folder(spark, "attrition_profile_report", output_dir)
    return publish(
        profile_report(_read_cleaned_subscribers(spark, data_dir)), f"{job_dir}/report"
    )


def _read_cleaned_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_table(spark, data_dir, "subscribers"))
