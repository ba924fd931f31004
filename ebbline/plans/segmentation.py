"""Segmentation jobs: churn by categorical field, segment, charge band and tenure."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.functions.outcomes import has_outcome
from ebbline.models.exact_tree import grow_tree
from ebbline.models.examples import charge_examples
from ebbline.operators.crosstabs import rank_by_association, rate_intervals
from ebbline.operators.segments import (
    churn_by_bands,
    churn_cube,
    top_segments_by_churn_rate,
    find_frequent_segments,
)
from ebbline.operators.survival import retention_curve
from ebbline.schema import BAND_WIDTHS, CATEGORY_FIELDS, CHARGE_FIELDS
from ebbline.sources.tables import read_table

CUBE_FIELDS = ("contract", "internet_service", "payment_method")


def churn_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical fields by the strength of their association with churn.

    Fields are ranked by ``chi_square``. ``cramers_v`` normalizes it to a 0-1 scale that is
    comparable across tables of different sizes.
    """
    return rank_by_association(_read_known_outcomes(spark, data_dir), CATEGORY_FIELDS)


def churn_rate_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute the churn rate and its Wilson confidence interval for each categorical value.

    A wide interval indicates that the rate is based on a small sample and may be unreliable.
    """
    return rate_intervals(
        _read_known_outcomes(spark, data_dir), CATEGORY_FIELDS, confidence
    )


def segment_churn_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of churn and lost revenue by contract, internet service and payment method.

    ``rolled_up`` is a grouping ID bitmask that distinguishes subtotals from nulls in the data: 4
    for all contracts, 2 for all internet services and 1 for all payment methods, so 7 is the grand
    total.
    """
    return churn_cube(_read_known_outcomes(spark, data_dir), CUBE_FIELDS)


def riskiest_segments(
    spark: SparkSession, data_dir: str, how_many: int = 20
) -> DataFrame:
    """Return the segments with the highest churn rates among those with at least 1% of customers.

    A ``segment`` combines up to three categorical values, such as
    "contract=Month-to-month & partner=No". The minimum support excludes groups too small for a
    campaign or a reliable churn rate.
    """
    return top_segments_by_churn_rate(
        find_frequent_segments(_read_known_outcomes(spark, data_dir), CATEGORY_FIELDS),
        how_many,
    )


def charge_band_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate over a grid of monthly and total charge bands.

    Bands are labelled by their lower bound, and outliers are not clipped. The grid shows the
    relationship that models trained on these two features need to learn.
    """
    examples = charge_examples(read_table(spark, data_dir, "subscribers"))
    grid = churn_by_bands(examples, {name: BAND_WIDTHS[name] for name in CHARGE_FIELDS})
    return grid.withColumnsRenamed(
        {"monthly_charges": "monthly_band", "total_charges": "total_band"}
    )


def tenure_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Kaplan-Meier retention curve over months of tenure for each contract type.

    Returns one row per observed contract and tenure. Unlike a plain churn rate, ``survival``
    accounts for right-censoring: recent customers have had less time to churn.
    """
    return retention_curve(_read_known_outcomes(spark, data_dir), ["contract"])


def segment_tree(spark: SparkSession, data_dir: str, depth: int = 3) -> DataFrame:
    """Fit a shallow, interpretable decision tree that segments customers by their charges.

    Returns one row per node. At node ``k``, rows with ``split_field`` at or below ``threshold`` go
    to node ``2k`` and the rest to ``2k + 1``. Both columns are null for leaf nodes.
    """
    examples = charge_examples(read_table(spark, data_dir, "subscribers"))
    return grow_tree(examples, CHARGE_FIELDS, depth)


def _read_known_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers").filter(has_outcome())
