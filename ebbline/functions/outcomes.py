"""Column expressions for churn outcomes, labels and predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, greatest, lit, log1p, when

from ebbline.functions.numbers import safe_divide
from ebbline.schema import CHURNED, OUTCOMES, RETAINED

OUTCOME_COUNT_COLUMNS = ("no_count", "yes_count", "other_count")
CONFUSION_CELLS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)


def has_outcome() -> Column:
    """Check whether ``churn`` exactly matches one of the two valid outcomes."""
    return col("churn").isin(*OUTCOMES)


def has_churned() -> Column:
    """Check whether ``churn`` is exactly "Yes". Null-safe: a missing outcome returns false."""
    return col("churn").eqNullSafe(CHURNED)


def churn_label() -> Column:
    """Encode ``churn`` as 1.0 for "Yes", 0.0 for "No" and null otherwise."""
    return when(has_outcome(), has_churned().cast("double"))


def outcome_counts(weight: Column | int = 1) -> list[Column]:
    """Return optionally weighted count aggregates for "No", "Yes" and all other outcomes."""
    retained = col("churn").eqNullSafe(RETAINED)
    conditions = (retained, has_churned(), ~retained & ~has_churned())
    return [
        F.sum(when(condition, weight).otherwise(0)).alias(name)
        for name, condition in zip(OUTCOME_COUNT_COLUMNS, conditions)
    ]


def churn_counts() -> list[Column]:
    """Return the ``row_count`` and ``churned`` aggregates."""
    return [count("*").alias("row_count"), count_if(has_churned()).alias("churned")]


def summed_churn_counts() -> list[Column]:
    """Return aggregates that roll up :func:`churn_counts` to a coarser grain."""
    return [F.sum("row_count").alias("row_count"), F.sum("churned").alias("churned")]


def churn_rate() -> Column:
    """Compute the churn rate as ``churned / row_count``."""
    return safe_divide("churned", "row_count").alias("churn_rate")


def margin_to_probability(margin: Column) -> Column:
    """Convert a boosted model's margin to a churn probability."""
    return 1 / (1 + exp(-2 * margin.cast("double")))


def margin_log_loss(margin: Column) -> Column:
    """Compute ``-ln(margin_to_probability(margin))``, finite even if the probability underflows."""
    exponent = -2 * margin.cast("double")
    return greatest(exponent, lit(0.0)) + log1p(exp(-F.abs(exponent)))


def confusion_cells(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregates for the four confusion matrix counts."""
    return [
        count_if(predicted & actual).alias("true_positives"),
        count_if(predicted & ~actual).alias("false_positives"),
        count_if(~predicted & actual).alias("false_negatives"),
        count_if(~predicted & ~actual).alias("true_negatives"),
    ]


def confusion_accuracy() -> Column:
    """Compute accuracy from the columns produced by :func:`confusion_cells`."""
    correct = col("true_positives") + col("true_negatives")
    incorrect = col("false_positives") + col("false_negatives")
    return safe_divide(correct, correct + incorrect).alias("accuracy")
