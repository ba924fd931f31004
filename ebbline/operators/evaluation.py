"""Evaluation metrics for binary classification scores.

Scored rows have a ``label`` of 0 or 1 and a ``prediction`` or a ``margin``. Ranking metrics are
exact: they are computed from cumulative row counts over the distinct margins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from ebbline.functions.numbers import safe_divide, sum_or_zero
from ebbline.functions.outcomes import (
    confusion_accuracy,
    confusion_cells,
    margin_log_loss,
    margin_to_probability,
)
from ebbline.operators.ordering import with_running_totals
from ebbline.operators.reshape import aggregate_into_rows, unpivot_fields
from ebbline.sources.literals import literal_table
from ebbline.sources.workspace import checkpoint


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each observed combination of ``label`` and ``prediction``."""
    return scored_df.groupBy("label", "prediction").agg(count("*").alias("row_count"))


def confusion_with_accuracy(scored_df: DataFrame) -> DataFrame:
    """Return all four confusion matrix cells, including empty ones, with accuracy in percent."""
    is_correct = (col("label") == col("prediction")).cast("double")

    def build_cell(label: float, prediction: float) -> list[Column]:
        in_cell = (col("label") == label) & (col("prediction") == prediction)
        return [
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            count_if(in_cell).alias("row_count"),
            (avg(is_correct) * 100).alias("accuracy_pct"),
        ]

    classes = (0.0, 1.0)
    return aggregate_into_rows(
        scored_df, (build_cell(a, b) for a in classes for b in classes)
    )


def errors_by_segment(scored_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and accuracy for each value of each field."""
    predictions_df = scored_df.withColumn("flagged", col("prediction") == 1)
    return (
        unpivot_fields(predictions_df, fields, keep=["label", "flagged"])
        .groupBy("field_name", "field_value")
        .agg(*confusion_cells(col("label") == 1, col("flagged")))
        .select("*", confusion_accuracy())
    )


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute the confusion matrix per ``cutoff``, treating margins at or above it as positive."""
    margins_df = _cumulative_counts_by_margin(scored_df)
    sums = (F.sum(name).alias(name) for name in ("positives", "negatives"))
    totals = margins_df.agg(struct(*sums)).scalar()
    return margins_df.select(
        col("margin").alias("cutoff"),
        "true_positives",
        "false_positives",
        (totals["positives"] - col("true_positives")).alias("false_negatives"),
        (totals["negatives"] - col("false_positives")).alias("true_negatives"),
    )


def quality_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row of accuracy, majority baseline, precision, recall, ROC AUC and log loss."""
    margin = col("margin")
    positives = col("positives")
    negatives = col("negatives")
    n_positives = sum_or_zero(positives)
    n_negatives = sum_or_zero(negatives)
    true_positives = sum_or_zero(when(margin > 0, positives))
    false_positives = sum_or_zero(when(margin > 0, negatives))
    row_count = n_positives + n_negatives
    # Each negative forms a concordant pair with every positive at a higher margin; ties count half.
    concordant_pairs = F.sum(negatives * (col("true_positives") - positives / 2))
    loss = F.sum(
        positives * margin_log_loss(margin) + negatives * margin_log_loss(-margin)
    )
    return _cumulative_counts_by_margin(scored_df).agg(
        row_count.alias("row_count"),
        safe_divide(true_positives + n_negatives - false_positives, row_count).alias(
            "accuracy"
        ),
        safe_divide(greatest(n_positives, n_negatives), row_count).alias(
            "majority_accuracy"
        ),
        safe_divide(true_positives, true_positives + false_positives).alias(
            "churn_precision"
        ),
        safe_divide(true_positives, n_positives).alias("churn_recall"),
        safe_divide(concordant_pairs, n_positives.cast("double") * n_negatives).alias(
            "roc_auc"
        ),
        safe_divide(loss, row_count).alias("log_loss"),
    )


def lift_table(scored_df: DataFrame, tie_breaker: str = "row_id") -> DataFrame:
    """Compute churn count, mean probability, lift and cumulative gain per descending decile."""
    deciles_df = (
        _counts_by_decile_and_margin(scored_df, tie_breaker)
        .groupBy("decile")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("positives").alias("churned"),
            (
                F.sum(col("rows") * margin_to_probability(col("margin")))
                / F.sum("rows")
            ).alias("mean_probability"),
        )
    )
    # These unpartitioned windows process at most ten rows.
    running_window = Window.orderBy("decile")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_churned = F.sum("churned").over(full_window)
    base_rate = total_churned / F.sum("row_count").over(full_window)
    return deciles_df.select(
        "*",
        safe_divide(col("churned") / col("row_count"), base_rate).alias("lift"),
        safe_divide(F.sum("churned").over(running_window), total_churned).alias(
            "captured_share"
        ),
    )


def best_campaign_cutoffs(
    scored_df: DataFrame, offer_costs: Sequence[int], months_saved: int
) -> DataFrame:
    """Find the margin cutoff that maximizes net gain for each offer cost.

    Every customer at or above ``cutoff`` gets the offer, and each churner among them pays
    ``months_saved`` more monthly bills on average. If no cutoff is profitable, the result has
    zero ``offers``, zero ``net_gain`` and a null ``cutoff``.
    """
    is_churned = col("label") == 1
    churner_charge = when(is_churned, col("monthly_charges").try_cast("decimal(12,2)"))
    margins_df = scored_df.groupBy("margin").agg(
        count("*").alias("rows"),
        count_if(is_churned).alias("churners"),
        sum_or_zero(churner_charge).alias("bills"),
    )
    totals = {
        "offers": "rows",
        "churners_reached": "churners",
        "bills_reached": "bills",
    }
    net_gain = col("bills_reached") * months_saved - col("offers") * col("offer_cost")
    campaign = struct(
        "net_gain", col("margin").alias("cutoff"), "offers", "churners_reached"
    )
    no_campaign_df = literal_table(
        scored_df.sparkSession,
        ((cost, 0, 0, 0) for cost in offer_costs),
        "offer_cost int, net_gain int, offers bigint, churners_reached bigint",
    )
    return (
        with_running_totals(margins_df, [desc("margin")], totals)
        .withColumn("offer_cost", explode(lit(list(offer_costs))))
        .withColumn("net_gain", net_gain.cast("decimal(24,2)"))
        .filter(col("net_gain") > 0)
        .unionByName(no_campaign_df, allowMissingColumns=True)
        .groupBy("offer_cost")
        .agg(F.max(campaign).alias("best"))
        .select("offer_cost", "best.*")
    )


def _cumulative_counts_by_margin(scored_df: DataFrame) -> DataFrame:
    """Count positives and negatives per margin, with running totals in descending margin order."""
    counts_df = scored_df.groupBy("margin").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    totals = {"true_positives": "positives", "false_positives": "negatives"}
    return with_running_totals(counts_df, [desc("margin")], totals)


def _counts_by_decile_and_margin(scored_df: DataFrame, tie_breaker: str) -> DataFrame:
    """Return ``decile``, ``margin``, ``rows`` and ``positives`` without sorting the full table.

    Rows with the same margin share a decile unless they span a decile boundary. At most nine
    margins can do so, and only their rows are ranked individually.
    """
    margins_df = _cumulative_counts_by_margin(scored_df).withColumn(
        "rows", expr("positives + negatives")
    )
    margins_df = margins_df.withColumn(
        "start", expr("true_positives + false_positives - rows")
    )
    row_count = margins_df.agg(sum_or_zero("rows")).first()[0]

    def get_decile(position: Column) -> Column:
        decile_index = call_function("div", position * 10, lit(max(row_count, 1)))
        return (decile_index + 1).cast("int")

    start = col("start")
    spans_boundary = get_decile(start) != get_decile(start + col("rows") - 1)
    tie_offsets = dict(
        margins_df.filter(spans_boundary).select("margin", "start").collect()
    )
    single_decile_df = margins_df.filter(~spans_boundary).select(
        get_decile(start).alias("decile"), "margin", "rows", "positives"
    )
    if not tie_offsets:
        return single_decile_df

    tied_df = scored_df.filter(col("margin").isin(*tie_offsets)).select(
        "margin", tie_breaker, "label"
    )
    ranked_df = with_running_totals(
        checkpoint(tied_df), [tie_breaker], {"rank": lit(1)}, ["margin"]
    )
    tie_offset = coalesce(
        *(when(col("margin") == m, pos) for m, pos in tie_offsets.items())
    )
    return single_decile_df.unionByName(
        ranked_df.select(
            get_decile(tie_offset + col("rank") - 1).alias("decile"),
            "margin",
            lit(1).alias("rows"),
            col("label").cast("bigint").alias("positives"),
        )
    )
