"""Tests for binning, aggregated training data, model persistence and export on small ensembles."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from ebbline.models.binning import Binning
from ebbline.models.deployment import compare_with_deployed, leaf_table
from ebbline.models.ensembles import (
    ChurnModel,
    TrainingSet,
    boosted_trees,
    random_forest,
)
from ebbline.models.examples import charge_examples, labelled
from ebbline.models.leaves import score_with_leaves
from ebbline.models.linear import Scorecard
from ebbline.schema import CHARGE_FIELDS, CUSTOMER_FIELDS
from ebbline.sources.tables import read_table
from tests.support import assert_same_rows, log_loss


@pytest.fixture(scope="module")
def examples(spark, small_dir):
    df = charge_examples(read_table(spark, small_dir, "subscribers"))
    return df.select("row_id", *CHARGE_FIELDS, "label")


@pytest.fixture(scope="module")
def training(examples):
    return TrainingSet(examples)


@pytest.fixture(scope="module")
def model(training):
    return training.fit(boosted_trees(max_depth=3, trees=3))


def test_bins_have_approximately_equal_frequency(training, examples):
    binned_pdf = training.binning.apply(examples).toPandas()
    for column in training.binning.columns:
        frequencies = binned_pdf[column].value_counts(normalize=True)
        assert list(frequencies) == pytest.approx([1 / 32] * 32, rel=0.25)


def test_edge_case_rows_are_assigned_valid_bins(spark, tiny_dir, odd_dir):
    binning = Binning.fit(
        labelled(read_table(spark, tiny_dir, "subscribers")), CUSTOMER_FIELDS
    )
    edge_case_df = labelled(read_table(spark, odd_dir, "subscribers"))
    binned_pdf = binning.apply(edge_case_df).toPandas()
    assert len(binned_pdf) == edge_case_df.count()
    for name in CUSTOMER_FIELDS:
        assert binned_pdf[f"{name}_bin"].between(0, binning.size(name) - 1).all()


def test_boosting_on_aggregated_data_matches_row_level_boosting(
    training, model, examples
):
    features_df = training.binning.assembler().transform(
        training.binning.apply(examples)
    )
    expected_df = (
        boosted_trees(max_depth=3, trees=3).fit(features_df).transform(features_df)
    )
    assert_same_rows(
        model.score(examples).select("row_id", "probability"),
        expected_df.select("row_id", vector_to_array("probability")[1]),
    )


def test_forest_is_independent_of_partitioning(training, examples):
    forest = random_forest(max_depth=3, trees=4)
    repartitioned = TrainingSet(examples.repartition(5))
    assert_same_rows(
        repartitioned.fit(forest).score(examples), training.fit(forest).score(examples)
    )


def test_forest_scores_in_session_with_observed_metrics(spark, odd_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    df = labelled(read_table(session, odd_dir, "subscribers"))
    forest = TrainingSet(df, CUSTOMER_FIELDS).fit(random_forest(max_depth=1, trees=2))
    assert forest.score(df).where("probability BETWEEN 0 AND 1").count() == df.count()


def test_saved_model_scores_identically_as_churn_model_and_pipeline_model(
    model, examples, tmp_path
):
    path = f"{tmp_path}/model"
    model.save(path)
    assert_same_rows(ChurnModel.load(path).score(examples), model.score(examples))
    pipeline_df = PipelineModel.load(path).transform(examples)
    assert_same_rows(
        pipeline_df.select(
            "row_id", vector_to_array("probability")[1], "predicted_churn"
        ),
        model.score(examples).select("row_id", "probability", "predicted_churn"),
    )


def test_final_staged_loss_matches_prediction_log_loss(training, model, examples):
    scored_pdf = model.score(examples).toPandas()
    expected = log_loss(scored_pdf.label, scored_pdf.probability)
    assert model.staged_log_loss(training.cells)[-1] == pytest.approx(expected)


def test_exported_leaves_reproduce_model_scores(spark, model, examples, small_dir):
    leaves_df = leaf_table(spark, model)
    assert leaves_df.dtypes == read_table(spark, small_dir, "model_leaves").dtypes
    assert sorted(leaf.leaf_id for leaf in leaves_df.collect()) == list(
        range(leaves_df.count())
    )
    actual_pdf = score_with_leaves(examples, leaves_df).orderBy("row_id").toPandas()
    expected_pdf = model.score(examples).orderBy("row_id").toPandas()
    assert np.allclose(
        actual_pdf.probability, expected_pdf.probability, rtol=0, atol=1e-6
    )


def test_compare_with_deployed_counts_discordant_predictions(
    spark, model, examples, small_dir
):
    def is_correct(scored_df):
        pdf = scored_df.orderBy("row_id").toPandas()
        return pdf.label == pdf.prediction

    leaves_df = read_table(spark, small_dir, "model_leaves")
    old_correct = is_correct(score_with_leaves(examples, leaves_df))
    new_correct = is_correct(model.score(examples))
    num_regressed = (old_correct & ~new_correct).sum()
    num_improved = (new_correct & ~old_correct).sum()
    z_score = (num_improved - num_regressed) / np.sqrt(num_improved + num_regressed)
    assert tuple(
        compare_with_deployed(examples, leaves_df, model).first()
    ) == pytest.approx(
        (
            len(old_correct),
            old_correct.mean(),
            new_correct.mean(),
            num_regressed,
            num_improved,
            z_score,
        )
    )


def test_scorecard_points_are_mean_centred(spark, odd_dir):
    df = labelled(read_table(spark, odd_dir, "subscribers"))
    scored_pdf = Scorecard.fit(df, ["contract", "monthly_charges"]).score(df).toPandas()
    assert np.stack(scored_pdf.points).mean(axis=0) == pytest.approx([0, 0], abs=1e-9)
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.label.mean(), abs=0.005
    )


def test_boosted_probability_is_sigmoid_of_twice_the_margin(model, examples):
    scored_pdf = model.score(examples).toPandas()
    assert np.allclose(scored_pdf.probability, 1 / (1 + np.exp(-2 * scored_pdf.margin)))


@pytest.fixture(scope="module")
def many_equal_rows(spark):
    """Build a 150,000-row training set with six feature/label combinations and a 1/3 churn rate."""
    charges = [(col("id") % 3 * 10.0).alias(name) for name in CHARGE_FIELDS]
    label = (col("id") < 50_000).cast("double").alias("label")
    return TrainingSet(spark.range(150_000).select(*charges, label))


def test_forest_trains_on_unit_weight_rows_for_large_table(
    many_equal_rows, monkeypatch
):
    forest = random_forest(max_depth=1, trees=2)
    fit_inputs = []
    original_fit = forest.fit
    monkeypatch.setattr(
        forest,
        "fit",
        lambda df, params: fit_inputs.append(df) or original_fit(df, params),
    )
    many_equal_rows.fit(forest)
    assert_same_rows(
        fit_inputs[0].groupBy("label", "weight").count(),
        [(0.0, 1, 100_000), (1.0, 1, 50_000)],
    )


def test_forest_row_limit_preserves_label_proportions(many_equal_rows):
    instances_df = many_equal_rows.instances(
        many_equal_rows.binning.assembler().transform, 9_000
    )
    counts = dict(instances_df.groupBy("label").sum("weight").collect())
    assert counts == pytest.approx({0.0: 6_000, 1.0: 3_000}, abs=3)
