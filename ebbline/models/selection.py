"""Comparing, tuning and backtesting the two-charge models.

Held-out rows are aggregated into cells using the training set's bins, so a model is evaluated on a
few thousand weighted cells instead of on every row. Independent fits run concurrently.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from ebbline.concurrency import run_concurrently
from ebbline.functions.numbers import safe_divide, sum_or_zero
from ebbline.functions.splits import assign_fold
from ebbline.models.ensembles import TrainingSet, TreeClassifier, boosted_trees
from ebbline.schema import CHARGE_FIELDS
from ebbline.sources.literals import literal_table
from ebbline.sources.workspace import checkpoint, job_folder, publish


def compare_models(
    train_df: DataFrame, test_df: DataFrame, classifiers: Mapping[str, TreeClassifier]
) -> DataFrame:
    """Return test metrics for each classifier and for a majority-class baseline."""
    training_set = TrainingSet(train_df)
    test_cells = checkpoint(training_set.binning.count_cells(test_df))
    models = run_concurrently(
        train_df.sparkSession,
        (partial(training_set.fit, clf) for clf in classifiers.values()),
    )
    predictions = {
        name: model.score_cells(test_cells) for name, model in zip(classifiers, models)
    }
    is_majority_churn = training_set.cells.agg(
        2 * _rows(col("label") == 1) > _rows()
    ).first()[0]
    predictions["majority"] = test_cells.withColumn(
        "prediction", lit(float(is_majority_churn))
    )

    churned = col("label") == 1
    predicted_churn = col("prediction") == 1
    results = (
        cells.agg(
            lit(name).alias("model_name"),
            _rows().alias("test_rows"),
            _rows(churned).alias("test_churners"),
            _rows(predicted_churn & churned).alias("true_positives"),
            _rows(predicted_churn & ~churned).alias("false_positives"),
            safe_divide(_rows(predicted_churn == churned), _rows()).alias("accuracy"),
        )
        for name, cells in predictions.items()
    )
    return reduce(DataFrame.unionByName, results)


def loss_curve(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return training and test log loss per boosting round, flagging the lowest test loss."""
    training_set = TrainingSet(train_df)
    model = training_set.fit(boosted_trees())
    splits = (training_set.cells, checkpoint(training_set.binning.count_cells(test_df)))
    row_counts = [cells.agg(_rows()).first()[0] for cells in splits]
    train_losses, test_losses = map(model.staged_log_loss, splits)
    best_idx = None if None in test_losses else test_losses.index(min(test_losses))
    return literal_table(
        train_df.sparkSession,
        (
            (round_idx + 1, *row_counts, *losses, round_idx == best_idx)
            for round_idx, losses in enumerate(zip(train_losses, test_losses))
        ),
        "round_no int, train_rows bigint, test_rows bigint, "
        "train_loss double, test_loss double, is_best boolean",
    )


def cross_validate_depth(
    examples: DataFrame, depths: Sequence[int], num_folds: int
) -> DataFrame:
    """Return boosted-tree validation accuracy per depth and fold, with folds grouped by customer.

    The depth with the most correct predictions is marked as chosen; ties go to the smaller depth.
    """
    spark = examples.sparkSession
    fold_col = assign_fold(col("customer_id"), num_folds).alias("fold")
    df = _materialise_partitioned(
        examples.select(*CHARGE_FIELDS, "label", fold_col), "fold"
    )

    def evaluate_fold(fold: int) -> list[tuple]:
        training_set = TrainingSet(df.filter(col("fold") != fold))
        held_out = checkpoint(
            training_set.binning.count_cells(df.filter(col("fold") == fold))
        )

        def evaluate_depth(depth: int) -> tuple:
            scored = training_set.fit(boosted_trees(depth)).score_cells(held_out)
            is_correct = col("label") == col("prediction")
            return depth, fold, *scored.agg(_rows(), _rows(is_correct)).first()

        return run_concurrently(
            spark, (partial(evaluate_depth, depth) for depth in depths)
        )

    per_fold = run_concurrently(
        spark, (partial(evaluate_fold, fold) for fold in range(num_folds))
    )
    results = sorted(result for fold_results in per_fold for result in fold_results)
    num_correct = {
        depth: sum(result[-1] for result in results if result[0] == depth)
        for depth in depths
    }
    best_depth = max(sorted(depths), key=num_correct.get)
    schema = "max_depth int, fold int, fold_rows bigint, correct_rows bigint"
    return literal_table(spark, results, schema).withColumns(
        {
            "accuracy": safe_divide("correct_rows", "fold_rows"),
            "is_chosen": col("max_depth") == best_depth,
        }
    )


def backtest(examples: DataFrame, period_col: str) -> DataFrame:
    """Add each period's ``probability`` from boosted trees fitted on all earlier periods.

    ``period_col`` names a date column. The first period has no training data and is excluded.
    """
    df = _materialise_partitioned(examples, period_col)
    periods = sorted(start for (start,) in df.select(period_col).distinct().collect())

    def score_period(start: date) -> DataFrame:
        model = TrainingSet(df.filter(col(period_col) < start)).fit(boosted_trees())
        return model.score(df.filter(col(period_col) == start)).select(
            *df.columns, "probability"
        )

    scored = run_concurrently(
        df.sparkSession, (partial(score_period, start) for start in periods[1:])
    )
    empty_df = df.withColumn("probability", lit(None).cast("double")).limit(0)
    return reduce(DataFrame.unionByName, scored, empty_df)


def _materialise_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Materialise ``df`` partitioned by ``partition_col``, so each fit can use partition pruning."""
    return publish(
        df, job_folder(df.sparkSession, f"examples-by-{partition_col}"), [partition_col]
    )


def _rows(condition: Column | None = None) -> Column:
    """Sum cell weights to get the underlying row count, optionally filtered by ``condition``."""
    weight = col("weight")
    return sum_or_zero(weight if condition is None else when(condition, weight))
