"""Scoring and evaluation jobs for the deployed model, stored in the ``model_leaves`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, desc

from ebbline.functions.numbers import sum_or_zero
from ebbline.models.calibration import calibrate
from ebbline.models.examples import charge_examples, with_typed_charges
from ebbline.models.leaves import score_with_leaves
from ebbline.operators.evaluation import (
    best_campaign_cutoffs,
    confusion_matrix,
    errors_by_segment,
    lift_table,
    quality_metrics,
    threshold_sweep,
)
from ebbline.operators.latest import latest_per_customer
from ebbline.operators.ordering import with_rank
from ebbline.schema import CHARGE_FIELDS, PROFILE_FIELDS
from ebbline.sources.tables import read_table
from ebbline.sources.workspace import job_folder, publish


def deployed_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a score for every open account, or null if either charge is unusable.

    ``margin`` is the sum of the leaf values matching the account's two charges. A positive margin
    predicts churn, and ``probability`` is the margin mapped to the range 0 to 1.
    """
    scores = _score_with_deployed_model(
        read_table(spark, data_dir, "open_accounts"), data_dir
    ).select("row_id", "customer_id", "margin", "probability", "prediction")
    return publish(
        scores, f"{job_folder(spark, 'deployed_model_scores', output_dir)}/scores"
    )


def predicted_churner_call_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all predicted churners, ranked by descending risk and then monthly charges.

    The retention team calls in ``call_rank`` order. Customers are deduplicated to their last loaded
    row, so each is called once.
    """
    output_cols = ["customer_id", "contract", "monthly_charges", "probability"]
    churners = _scored_customers(spark, data_dir, "contract").filter(col("margin") > 0)
    order_by = [desc("margin"), desc("monthly_charges"), asc("customer_id")]
    calls = with_rank(
        churners.select(*output_cols, "margin"), order_by, "call_rank"
    ).drop("margin")
    return publish(
        calls, f"{job_folder(spark, 'predicted_churner_call_list', output_dir)}/calls"
    )


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate churner counts and monthly revenue loss by contract and internet service.

    Customers are deduplicated to their last loaded row and weighted by churn probability.
    The forecast covers only the ``scored_accounts``.
    """
    segment_fields = ("contract", "internet_service")
    expected_loss = col("probability") * col("monthly_charges")
    return (
        _scored_customers(spark, data_dir, *segment_fields)
        .groupBy(*segment_fields)
        .agg(
            count("*").alias("accounts"),
            count("probability").alias("scored_accounts"),
            sum_or_zero("probability").alias("expected_churners"),
            sum_or_zero(expected_loss).alias("expected_monthly_loss"),
        )
    )


def deployed_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's confusion matrix on customers with a known outcome."""
    return confusion_matrix(_scored_examples(spark, data_dir))


def deployed_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, the majority-class baseline, precision, recall, exact ROC AUC and log loss.

    Returns one row covering customers with a known outcome. A good ROC AUC with a poor log loss
    means that the model still ranks customers well but is poorly calibrated.
    """
    return quality_metrics(_scored_examples(spark, data_dir))


def deployed_model_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at every threshold, giving the points of the ROC and PR curves.

    Returns one row per distinct margin, treating scores at or above it as positive. Use it to
    choose a threshold for a target recall or call volume.
    """
    return threshold_sweep(_scored_examples(spark, data_dir))


def deployed_model_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift, cumulative gains and predicted versus observed churn by risk decile.

    Decile 1 has the highest risk. ``lift`` is a decile's churn rate divided by the overall rate,
    and ``captured_share`` is the cumulative share of churners up to and including that decile.
    """
    return lift_table(_scored_examples(spark, data_dir))


def deployed_model_segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per profile field value to find underperforming segments.

    Reasonable overall accuracy can hide a segment in which the model misses most churners.
    """
    return errors_by_segment(_scored_examples(spark, data_dir), PROFILE_FIELDS)


def deployed_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each open account's churn probability to the observed churn rate at its margin.

    The deployed model was built for different prices, so its ranking is more reliable than its
    probabilities. The calibration is non-decreasing in the margin, which preserves that ranking.
    """
    accounts = _score_with_deployed_model(
        read_table(spark, data_dir, "open_accounts"), data_dir
    )
    margins = accounts.select("row_id", "customer_id", "margin")
    return calibrate(
        margins, _scored_examples(spark, data_dir), "calibrated_probability"
    )


def retention_campaign_cutoffs(
    spark: SparkSession,
    data_dir: str,
    offer_costs: Sequence[int] = (10, 25, 50, 75, 100),
    months_saved: int = 3,
) -> DataFrame:
    """Find the score threshold that maximizes net gain for each retention offer cost.

    Campaigns are backtested on customers with a known outcome. ``months_saved`` is the assumed
    average number of additional monthly bills paid by a churner who receives the offer.
    """
    return best_campaign_cutoffs(
        _scored_examples(spark, data_dir), offer_costs, months_saved
    )


def _score_with_deployed_model(rows: DataFrame, data_dir: str) -> DataFrame:
    leaves = read_table(rows.sparkSession, data_dir, "model_leaves")
    return score_with_leaves(with_typed_charges(rows), leaves)


def _scored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _score_with_deployed_model(
        charge_examples(read_table(spark, data_dir, "subscribers")), data_dir
    )


def _scored_customers(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    accounts = read_table(spark, data_dir, "open_accounts")
    latest_df = latest_per_customer(
        accounts.select("row_id", "customer_id", *fields, *CHARGE_FIELDS)
    )
    return _score_with_deployed_model(latest_df, data_dir)
