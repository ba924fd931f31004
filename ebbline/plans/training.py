"""Jobs that train churn models, evaluate them on held-out customers and score accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ebbline.functions.periods import period_start
from ebbline.models.deployment import compare_with_deployed, leaf_table
from ebbline.models.ensembles import (
    ChurnModel,
    TrainingSet,
    TreeClassifier,
    boosted_trees,
    random_forest,
)
from ebbline.models.examples import (
    charge_examples,
    is_scorable,
    labelled,
    split_by_customer,
    with_typed_charges,
)
from ebbline.models.leaves import score_with_leaves
from ebbline.models.linear import Scorecard, logistic_coefficients
from ebbline.models.selection import (
    backtest,
    compare_models,
    cross_validate_depth,
    loss_curve,
)
from ebbline.operators.latest import latest_updates
from ebbline.schema import CHARGE_FIELDS, CUSTOMER_FIELDS
from ebbline.sources.literals import literal_table
from ebbline.sources.tables import read_table
from ebbline.sources.workspace import job_folder, publish


def boosted_trees_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on the two charge features and score the held-out customers.

    The data is split by customer. Each test row is returned with its true ``label``, the churn
    ``probability`` and the ``prediction``, which is 1 when the probability exceeds 0.5.
    """
    scored_df = _score_holdout(
        _read_charge_examples(spark, data_dir), CHARGE_FIELDS, boosted_trees()
    )
    return scored_df.select(
        "row_id", *CHARGE_FIELDS, "label", "probability", "prediction"
    )


def random_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out customers with a random forest; ``votes`` sums the per-tree probabilities."""
    scored_df = _score_holdout(
        _read_charge_examples(spark, data_dir), CHARGE_FIELDS, random_forest()
    )
    output_cols = ["label", "votes", "probability", "predicted_churn"]
    return scored_df.select("row_id", *CHARGE_FIELDS, *output_cols)


def all_field_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out customers with a random forest trained on all 19 customer fields.

    This shows how much signal the charge-only models miss. Bins are fitted on the training rows
    only, and rows with missing, rare or unseen values are never dropped.
    """
    examples_df = labelled(read_table(spark, data_dir, "subscribers"))
    scored_df = _score_holdout(examples_df, CUSTOMER_FIELDS, random_forest())
    return scored_df.select("row_id", "label", "probability", "prediction")


def score_accounts(accounts_df: DataFrame, model_path: str) -> DataFrame:
    """Score accounts with a saved charge-only model. Scores are null if a charge is missing."""
    scored_df = ChurnModel.load(model_path).score(with_typed_charges(accounts_df))
    return scored_df.select(
        "row_id",
        "customer_id",
        is_scorable().alias("scorable"),
        when(is_scorable(), col("probability")).alias("probability"),
        when(is_scorable(), col("predicted_churn")).alias("predicted_churn"),
    )


def score_open_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train boosted trees on all labelled data, save the model and publish open account scores.

    Scoring uses the saved ``model``, which can be reused with :func:`score_accounts`. All accounts
    are included; those missing either charge are not ``scorable`` and have null scores.
    """
    folder = job_folder(spark, "score_open_accounts", output_dir)
    TrainingSet(_read_charge_examples(spark, data_dir)).fit(boosted_trees()).save(
        f"{folder}/model"
    )
    scored_df = score_accounts(
        read_table(spark, data_dir, "open_accounts"), f"{folder}/model"
    )
    return publish(scored_df, f"{folder}/scores")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosted trees, a random forest and a majority-class baseline on one holdout set.

    The classes are imbalanced because most customers are retained, so accuracy is only meaningful
    relative to the "majority" baseline, which always predicts the most frequent class.
    """
    classifiers = {"boosted_trees": boosted_trees(), "random_forest": random_forest()}
    return compare_models(
        *split_by_customer(_read_charge_examples(spark, data_dir)), classifiers
    )


def deployed_versus_retrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retrained boosted trees with the deployed model on the same holdout set."""
    train_df, test_df = split_by_customer(_read_charge_examples(spark, data_dir))
    retrained_model = TrainingSet(train_df).fit(boosted_trees())
    return compare_with_deployed(
        test_df, read_table(spark, data_dir, "model_leaves"), retrained_model
    )


def shadow_model_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margins of retrained boosted trees and the deployed model per scorable account.

    ``flagged_by`` identifies which model predicts churn. The values "deployed" and "new" mark
    accounts whose prediction would change if the deployed model were replaced.
    """
    model = TrainingSet(_read_charge_examples(spark, data_dir)).fit(boosted_trees())
    accounts_df = with_typed_charges(
        read_table(spark, data_dir, "open_accounts")
    ).filter(is_scorable())
    deployed_df = score_with_leaves(
        accounts_df, read_table(spark, data_dir, "model_leaves")
    ).select(
        "row_id", "customer_id", *CHARGE_FIELDS, col("margin").alias("deployed_margin")
    )
    deployed_flag = col("deployed_margin") > 0
    new_flag = col("margin") > 0
    flagged_by = (
        when(deployed_flag & new_flag, "both")
        .when(deployed_flag, "deployed")
        .when(new_flag, "new")
    )
    return model.score(deployed_df).select(
        *("row_id", "customer_id", "deployed_margin", "margin", "probability"),
        flagged_by.otherwise("neither").alias("flagged_by"),
    )


def retrained_model_leaves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train boosted trees on all labelled data and publish them as a new ``model_leaves`` table.

    Placing this table in a data folder replaces the deployed model for all jobs and streams.
    """
    model = TrainingSet(_read_charge_examples(spark, data_dir)).fit(boosted_trees())
    folder = job_folder(spark, "retrained_model_leaves", output_dir)
    return publish(leaf_table(spark, model), f"{folder}/model_leaves.parquet")


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test loss per boosting iteration, to show where overfitting begins.

    The loss is the ensemble's mean log loss at that iteration. ``is_best`` marks the optimal
    number of trees.
    """
    return loss_curve(*split_by_customer(_read_charge_examples(spark, data_dir)))


def cross_validated_depth(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (2, 5, 10),
    folds: int = 3,
) -> DataFrame:
    """Tune the depth of the boosted trees using cross-validation instead of a single split.

    Returns one row per depth and fold, with that fold's accuracy after training on the others.
    """
    return cross_validate_depth(_read_charge_examples(spark, data_dir), depths, folds)


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's latest record per quarter with trees trained on earlier quarters.

    This simulates production performance, exposing drift from price and product changes that a
    random split would hide. The first quarter is used for training only.
    """
    updates_df = read_table(spark, data_dir, "subscriber_updates").select(
        "update_id",
        "as_of",
        "customer_id",
        "churn",
        *CHARGE_FIELDS,
        period_start("as_of", "quarter").alias("quarter_start"),
    )
    examples_df = charge_examples(latest_updates(updates_df, per=["quarter_start"]))
    passthrough_cols = ["update_id", "quarter_start", "label"]
    scored_df = backtest(
        examples_df.select(*passthrough_cols, *CHARGE_FIELDS), "quarter_start"
    )
    return scored_df.select(*passthrough_cols, "probability")


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of churn on the two charge features as an interpretable baseline.

    Each ``coefficient`` is the change in the log odds of churn per unit increase in that charge.
    """
    return logistic_coefficients(_read_charge_examples(spark, data_dir), CHARGE_FIELDS)


def field_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 19 customer fields by a random forest's impurity-based feature importance.

    Importances sum to 1 and are split among correlated fields, such as tenure and total charges.
    """
    examples_df = labelled(read_table(spark, data_dir, "subscribers"))
    forest = TrainingSet(examples_df, CUSTOMER_FIELDS).fit(random_forest()).ensemble
    importances = dict(
        zip(CUSTOMER_FIELDS, forest.featureImportances.toArray().tolist())
    )
    ranked_fields = sorted(CUSTOMER_FIELDS, key=lambda name: (-importances[name], name))
    return literal_table(
        spark,
        (
            (name, importances[name], rank)
            for rank, name in enumerate(ranked_fields, start=1)
        ),
        "field_name string, importance double, importance_rank int",
    )


def churn_reasons_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing fields for each open account predicted to churn.

    The score comes from an additive scorecard on all 19 fields, so ``contribution`` is the exact
    amount that the field adds to the account's log odds relative to the average customer.
    """
    scorecard = Scorecard.fit(
        labelled(read_table(spark, data_dir, "subscribers")), CUSTOMER_FIELDS
    )
    accounts_df = with_typed_charges(read_table(spark, data_dir, "open_accounts"))
    return scorecard.reasons(accounts_df, keep=["row_id", "customer_id"])


def _read_charge_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_examples(read_table(spark, data_dir, "subscribers"))


def _score_holdout(
    examples_df: DataFrame, feature_cols: Sequence[str], classifier: TreeClassifier
) -> DataFrame:
    train_df, test_df = split_by_customer(examples_df)
    return TrainingSet(train_df, feature_cols).fit(classifier).score(test_df)
