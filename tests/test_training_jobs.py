"""Test the output rows and holdout accuracy of training jobs with production hyperparameters."""

import numpy as np
import pytest

from ebbline.models.examples import with_typed_charges
from ebbline.models.leaves import score_with_leaves
from ebbline.plans import training
from ebbline.plans.shared_sql import (
    LABELLED_EXAMPLES,
    KNOWN_OUTCOMES,
    IS_SCORABLE,
    latest,
    typed,
)
from ebbline.plans.shared_sql import with_model_scores as with_deployed_margin
from ebbline.schema import CUSTOMER_FIELDS
from ebbline.sources.tables import read_table
from tests import odd_tables
from tests.odd_tables import with_row_ids, record, update
from tests.support import assert_same_rows, log_loss, roc_area, run_sql, sql_frame

CUSTOMER_HASH = "coalesce(('0x' || left(md5(customer_id), 4))::INT, 0)"
IS_TEST = f"{CUSTOMER_HASH} % 10 >= 7"


def assert_rows_are(actual_pdf, sql: str, data_dir: str) -> None:
    columns, expected_rows = run_sql(sql, data_dir)
    assert_same_rows(
        zip(*(actual_pdf[name].tolist() for name in columns)), expected_rows
    )


@pytest.fixture(scope="module")
def boosted(spark, small_dir):
    return training.boosted_trees_holdout(spark, small_dir).toPandas()


@pytest.fixture(scope="module")
def forest(spark, small_dir):
    scored = training.random_forest_holdout(spark, small_dir).toPandas()
    return scored.assign(prediction=scored.predicted_churn.map({"No": 0.0, "Yes": 1.0}))


@pytest.mark.parametrize("model, least_area", [("boosted", 0.74), ("forest", 0.75)])
def test_charge_only_models_beat_majority_class_baseline(
    request, small_dir, model, least_area
):
    scored = request.getfixturevalue(model)
    sql = f"SELECT row_id, monthly_charges, total_charges, label FROM {LABELLED_EXAMPLES} WHERE {IS_TEST}"
    assert_rows_are(scored, sql, small_dir)
    assert (scored.prediction == (scored.probability > 0.5)).all()
    assert roc_area(scored.label, scored.probability) >= least_area
    assert (scored.prediction == scored.label).mean() > 1 - scored.label.mean()


def test_forest_votes_are_summed_over_fifty_trees(forest):
    assert np.allclose(forest.votes, 50 * forest.probability)


def test_model_comparison_matches_individual_models(spark, small_dir, boosted, forest):
    def compute_metrics(model_name, pdf):
        flagged = pdf.prediction == 1
        churned = pdf.label == 1
        counts = (
            len(pdf),
            churned.sum(),
            (flagged & churned).sum(),
            (flagged & ~churned).sum(),
        )
        return model_name, *map(int, counts), float((flagged == churned).mean())

    assert_same_rows(
        training.model_comparison(spark, small_dir),
        [
            compute_metrics("boosted_trees", boosted),
            compute_metrics("random_forest", forest),
            compute_metrics("majority", forest.assign(prediction=0.0)),
        ],
    )


def test_loss_curve_ends_at_holdout_loss(spark, small_dir, boosted):
    curve = (
        training.boosting_loss_curve(spark, small_dir).toPandas().set_index("round_no")
    )
    [(row_count,)] = run_sql(f"SELECT count(*) FROM {LABELLED_EXAMPLES}", small_dir)[1]
    assert list(curve.index) == list(range(1, 21))
    assert set(zip(curve.train_rows, curve.test_rows)) == {
        (row_count - len(boosted), len(boosted))
    }
    assert curve.test_loss[20] == pytest.approx(
        log_loss(boosted.label, boosted.probability)
    )
    assert curve.train_loss[20] < curve.train_loss[1]
    assert list(curve.index[curve.is_best]) == [curve.test_loss.idxmin()]
    assert 0.35 < curve.test_loss.min() < 0.55


def test_cross_validation_holds_out_every_row_once(spark, small_dir):
    result = training.cross_validated_depth(spark, small_dir).toPandas()
    folds = f"SELECT {CUSTOMER_HASH} % 3 AS fold, count(*) AS fold_rows FROM {LABELLED_EXAMPLES} GROUP BY fold"
    assert_rows_are(
        result, f"SELECT *, unnest([2, 5, 10]) AS max_depth FROM ({folds})", small_dir
    )
    assert result.accuracy.between(0.74, 0.86).all()
    best_depth = result.groupby("max_depth").correct_rows.sum().idxmax()
    assert (result.is_chosen == (result.max_depth == best_depth)).all()


def test_all_field_model_meets_higher_auc_threshold(spark, small_dir):
    scored = training.all_field_model(spark, small_dir).toPandas()
    sql = f"SELECT row_id, (churn = 'Yes')::DOUBLE AS label FROM {KNOWN_OUTCOMES} WHERE {IS_TEST}"
    assert_rows_are(scored, sql, small_dir)
    assert roc_area(scored.label, scored.probability) >= 0.83


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    test_ids = set(
        sql_frame(f"SELECT row_id FROM subscribers WHERE {IS_TEST}", odd_dir).row_id
    )
    tables = odd_tables.generate_tables()
    for row in tables["subscribers"]:
        if row["row_id"] in test_ids:
            row["churn"] = {"Yes": "No", "No": "Yes"}.get(row["churn"])
    flipped = training.all_field_model(spark, odd_tables.write_tables(tmp_path, tables))
    assert_same_rows(
        flipped.drop("label"), training.all_field_model(spark, odd_dir).drop("label")
    )


def test_every_open_account_is_scored_or_marked_unscorable(spark, odd_dir, tmp_path):
    scores = training.score_open_accounts(spark, odd_dir, str(tmp_path)).toPandas()
    sql = f"SELECT row_id, coalesce({IS_SCORABLE}, false) AS scorable FROM {typed('open_accounts')}"
    assert_rows_are(scores, sql, odd_dir)
    assert (scores.probability.between(0, 1) == scores.scorable).all()
    assert (scores.predicted_churn.notna() == scores.scorable).all()
    assert ((scores.predicted_churn == "Yes") == (scores.probability > 0.5)).all()


@pytest.fixture(scope="module")
def open_scores(spark, small_dir):
    scores = training.score_open_accounts(spark, small_dir).where("scorable").toPandas()
    return scores.set_index("row_id").probability.sort_index()


def test_open_account_scores_match_churn_rate_and_fall_with_total_charges(
    small_dir, open_scores
):
    [(row_count, churn_rate)] = run_sql(
        f"SELECT count(*), avg(label) FROM {LABELLED_EXAMPLES}", small_dir
    )[1]
    totals_sql = f"SELECT row_id, total_charges::DOUBLE FROM {typed('open_accounts')}"
    totals = sql_frame(totals_sql, small_dir)
    assert row_count >= 5_000
    assert open_scores.mean() == pytest.approx(churn_rate, abs=0.08)
    assert open_scores.corr(totals.set_index("row_id").iloc[:, 0]) < -0.3


def test_shadow_model_matches_open_account_scores(spark, small_dir, open_scores):
    shadow = (
        training.shadow_model_margins(spark, small_dir).toPandas().sort_values("row_id")
    )
    deployed_sql = f"""SELECT row_id, customer_id, margin AS deployed_margin
        FROM {with_deployed_margin(typed("open_accounts"))} WHERE {IS_SCORABLE}"""
    assert_rows_are(shadow, deployed_sql, small_dir)
    assert np.allclose(shadow.probability, open_scores)
    assert np.allclose(shadow.probability, 1 / (1 + np.exp(-2 * shadow.margin)))
    flags = np.array(["neither", "new", "deployed", "both"])
    deployed_flagged = shadow.deployed_margin > 0
    shadow_flagged = shadow.margin > 0
    assert (shadow.flagged_by == flags[2 * deployed_flagged + shadow_flagged]).all()


def test_retrained_leaves_reproduce_source_model_scores(spark, small_dir, open_scores):
    accounts = with_typed_charges(read_table(spark, small_dir, "open_accounts"))
    scored = score_with_leaves(
        accounts, training.retrained_model_leaves(spark, small_dir)
    )
    scores = scored.dropna(subset="margin").orderBy("row_id").toPandas().probability
    assert np.allclose(scores, open_scores, rtol=0, atol=1e-5)


def test_retrained_model_is_evaluated_on_holdout(spark, small_dir, boosted):
    comparison = training.deployed_versus_retrained(spark, small_dir).first()
    sql = f"""SELECT avg(((margin > 0) = (label = 1))::INT)
        FROM {with_deployed_margin(LABELLED_EXAMPLES)} WHERE {IS_TEST}"""
    accuracies = (
        run_sql(sql, small_dir)[1][0][0],
        (boosted.label == boosted.prediction).mean(),
    )
    assert comparison[:3] == pytest.approx((len(boosted), *accuracies))


def test_backtest_auc_beats_chance_in_every_quarter(spark, small_dir):
    quarters = (
        training.out_of_time_backtest(spark, small_dir)
        .toPandas()
        .groupby("quarter_start")
    )
    assert len(quarters) == 3
    for _, quarter_pdf in quarters:
        assert len(quarter_pdf) >= 1_000
        assert roc_area(quarter_pdf.label, quarter_pdf.probability) >= 0.55


def test_backtest_trains_only_on_earlier_quarters(spark, make_tables):
    """High charges predict churn in Q1, but retention in the larger sample that follows."""
    timestamps = ["2025-03-31 23:59"] * 4 + ["2025-04-01"] * 12 + ["2025-11-05"] * 2
    updates = [
        update(
            i,
            as_of,
            customer_id=str(i),
            monthly_charges=(20.0, 90.0)[i % 2],
            churn=("No", "Yes")[(i + (i >= 4)) % 2],
        )
        for i, as_of in enumerate(timestamps)
    ]
    superseded = update(-1, "2025-04-01", customer_id="4")
    invalid = [
        update(50, timestamps[5], customer_id=None),
        update(51, timestamps[5], total_charges="N/A"),
    ]
    data_dir = make_tables(
        subscriber_updates=[*updates, updates[5], superseded, *invalid]
    )
    scored = training.out_of_time_backtest(spark, data_dir).toPandas()

    quarter = "date_trunc('quarter', as_of)::DATE"
    latest_per_quarter = typed(
        latest("subscriber_updates", per=f"customer_id, {quarter}")
    )
    sql = f"""SELECT update_id, {quarter} AS quarter_start FROM {latest_per_quarter}
        WHERE {IS_SCORABLE} AND as_of >= '2025-04-01'"""
    assert_rows_are(scored, sql, data_dir)
    is_correct = (scored.probability > 0.5) == scored.label
    assert list(is_correct.groupby(scored.quarter_start).mean()) == [0, 1]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_logistic_coefficients_maximise_likelihood(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = sql_frame(
        f"SELECT 1, monthly_charges, total_charges, label FROM {LABELLED_EXAMPLES}",
        data_dir,
    )
    x = pdf.to_numpy(float)[:, :3]
    y = pdf.label.to_numpy()
    weights = np.zeros(3)
    for _ in range(100):
        p = np.exp(-np.logaddexp(0, -x @ weights))
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (y - p))
    fitted = training.logistic_baseline(spark, data_dir).toPandas()
    assert list(fitted.term) == ["intercept", "monthly_charges", "total_charges"]
    assert list(fitted.coefficient) == pytest.approx(weights, rel=1e-7)
    assert set(fitted.row_count) == {len(pdf)}


@pytest.fixture
def contract_decides(make_tables):
    """Create tables where only month-to-month contracts churn and no other field is predictive."""
    rows = [
        record(contract=contract, churn=churn, gender=gender, tenure=tenure)
        for contract, churn in [
            ("Month-to-month", "Yes"),
            ("Two year", "No"),
            (None, "No"),
        ]
        for gender in ("Female", "Male", None)
        for tenure in (None, *range(10))
    ]
    accounts = [
        record(contract="Month-to-month", total_charges=" "),
        record(contract="Two year"),
    ]
    return make_tables(
        subscribers=with_row_ids(rows), open_accounts=with_row_ids(accounts)
    )


def test_predictive_field_has_highest_feature_importance(spark, contract_decides):
    ranking = training.field_importance(spark, contract_decides).toPandas()
    assert sorted(ranking.field_name) == sorted(CUSTOMER_FIELDS)
    assert list(ranking.importance_rank) == list(range(1, 20))
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.field_name[0] == "contract"


def test_predictive_field_is_top_churn_reason(spark, contract_decides):
    reasons = training.churn_reasons_per_account(spark, contract_decides)
    top_reasons = reasons.where("reason_rank = 1").select(
        "row_id", "field_name", "field_value"
    )
    assert_same_rows(top_reasons, [(1, "contract", "Month-to-month")])


@pytest.mark.parametrize(
    "job, rows",
    [
        (training.boosted_trees_holdout, 0),
        (training.all_field_model, 0),
        (training.model_comparison, 3),
        (training.boosting_loss_curve, 20),
        (training.deployed_versus_retrained, 1),
        (training.retrained_model_leaves, 20),
        (training.churn_reasons_per_account, 0),
    ],
)
def test_empty_input_warns_without_failing(spark, empty_dir, job, rows):
    with pytest.warns(UserWarning, match="No labelled rows"):
        assert len(job(spark, empty_dir).collect()) == rows
