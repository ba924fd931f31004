"""Tests for the CLI, including an end-to-end run of the study."""

from functools import partial

import pytest

from ebbline import cli
from ebbline.jobs import JOBS
from ebbline.models.ensembles import TrainingSet, boosted_trees
from ebbline.models.examples import charge_examples
from ebbline.plans.shared_sql import PARSED_LINES, IS_SCORABLE, cleaned, typed
from ebbline.plans.study import REPORTS
from ebbline.schema import PROFILE_FIELDS
from ebbline.sources.tables import read_table
from tests.odd_tables import csv_line, record, update, write_export
from tests.support import assert_matches_sql, assert_same_rows, run_sql

RECORDS = f"(FROM {PARSED_LINES} WHERE well_formed)"


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_study_runs_end_to_end(spark, run, small_dir, tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    files_sql = "SELECT file_name, list(raw_line ORDER BY line_no) FROM subscriber_lines GROUP BY 1"
    for name, lines in run_sql(files_sql, small_dir)[1]:
        (export_dir / name).write_text("\n".join(lines), encoding="utf-8")
    output = run("study", export_dir, "--output-dir", tmp_path / "out")
    assert {*REPORTS, *PROFILE_FIELDS} <= {*output.split()}

    def read_result(name: str):
        return spark.read.parquet(f"{tmp_path}/out/{name}")

    assert_matches = partial(assert_matches_sql, data_dir=small_dir)
    assert_matches(
        read_result("row_count"), f"SELECT count(*) AS row_count FROM {RECORDS}"
    )
    outcomes_sql = (
        f"SELECT churn, count(*) AS row_count FROM {cleaned(RECORDS)} GROUP BY churn"
    )
    assert_matches(read_result("outcome_counts").drop("share"), outcomes_sql)

    matrix = read_result("confusion_matrix").toPandas()
    label_counts_sql = f"""SELECT churn = 'Yes', count(*) FROM {typed(RECORDS)}
        WHERE churn IN ('No', 'Yes') AND {IS_SCORABLE} GROUP BY 1"""
    for label, count in run_sql(label_counts_sql, small_dir)[1]:
        assert (
            abs(matrix.row_count[matrix.label == label].sum() - 0.3 * count)
            <= 2 * count**0.5
        )
    num_correct = matrix.row_count[matrix.label == matrix.prediction].sum()
    assert list(matrix.accuracy_pct) == pytest.approx(
        [100 * num_correct / matrix.row_count.sum()] * 4
    )
    assert matrix.accuracy_pct[0] >= 72
    assert (
        read_result("predicted_churners").count()
        == matrix.row_count[matrix.prediction == 1].sum()
    )


def test_list_shows_every_job_with_description(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert descriptions.keys() == JOBS.keys()


def test_run_prints_preview_and_saves_full_result(spark, run, odd_dir, tmp_path):
    output = run(
        "run", "outcome_counts", odd_dir, "--rows", 2, "--save", tmp_path / "counts"
    )
    assert "top 2 rows" in output
    saved_df = spark.read.parquet(f"{tmp_path}/counts")
    assert_same_rows(saved_df, JOBS["outcome_counts"](spark, odd_dir))


def test_run_rejects_output_dir_for_job_without_output_tables(run, odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="--save"):
        run("run", "outcome_counts", odd_dir, "--output-dir", tmp_path)


def test_scores_accounts_with_saved_model(spark, run, odd_dir, tmp_path):
    examples = charge_examples(read_table(spark, odd_dir, "subscribers"))
    TrainingSet(examples).fit(boosted_trees(max_depth=1, trees=1)).save(
        f"{tmp_path}/model"
    )
    run("score", tmp_path / "model", odd_dir, "--save", tmp_path / "scores")
    scored_df = spark.read.parquet(f"{tmp_path}/scores").where(
        "probability BETWEEN 0 AND 1"
    )
    scorable_sql = f"SELECT row_id FROM {typed('open_accounts')} WHERE {IS_SCORABLE}"
    assert_matches_sql(scored_df.select("row_id"), scorable_sql, odd_dir)


def test_sql_queries_cleaning_stages_case_insensitively(run, odd_dir):
    query = (
        "SELECT typeof(max(Total_Charges)) FROM subscribers_recoded WHERE CHURN = 'No'"
    )
    assert "decimal(6,2)" in run("sql", odd_dir, query)


def test_individual_jobs_run_on_published_exports(spark, run, tmp_path):
    rows = [record(tenure=i, churn=("No", "Yes")[i % 3 == 0]) for i in range(45)]
    write_export(tmp_path / "exports", "june.csv", ["cut,short", *map(csv_line, rows)])
    run("publish", tmp_path / "exports", tmp_path / "data")
    run("run", "churn_crosstabs", tmp_path / "data", "--save", tmp_path / "crosstabs")
    gender_df = spark.read.parquet(f"{tmp_path}/crosstabs").where(
        "field_name = 'gender'"
    )
    assert_same_rows(gender_df, [("gender", "Female", 30, 15, 0)])

    def read_row_ids(name: str, outcome: str) -> list[int]:
        listing_df = spark.read.parquet(
            f"{tmp_path}/data/first_{name}_by_outcome.parquet"
        )
        return sorted(
            row.row_id for row in listing_df.collect() if row.churn == outcome
        )

    assert read_row_ids("charges", "Yes") == [1, 4, 7, 10, 13]
    assert read_row_ids("profiles", "No") == [
        row_id for row_id in range(1, 31) if row_id % 3 != 1
    ]


def test_history_supports_as_of_queries_and_lists_expired_batches(
    run, make_tables, tmp_path
):
    data_dir = make_tables(
        subscriber_updates=[update(1, "2025-02-01", contract="Two year")]
    )
    for _ in range(3):
        run("run", "subscriber_history", data_dir, "--output-dir", tmp_path / "history")
    assert "Two year" in run("as-of", tmp_path / "history", "2025-02-01")
    assert "Two year" not in run("as-of", tmp_path / "history", "2025-01-31 23:59")
    assert run("expired", tmp_path / "history").count("/changes/batch-") == 2
