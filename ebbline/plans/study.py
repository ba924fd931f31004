"""End-to-end attrition study, from a folder of CSV exports to an evaluated model."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, struct

from ebbline.concurrency import run_concurrently
from ebbline.functions.splits import TEST, TRAIN, assign_split
from ebbline.models.ensembles import TrainingSet, boosted_trees
from ebbline.models.examples import charge_examples
from ebbline.operators.cleaning import audit_counts, clean
from ebbline.operators.correlations import correlations
from ebbline.operators.crosstabs import outcome_crosstabs
from ebbline.operators.evaluation import confusion_with_accuracy
from ebbline.operators.lines import well_formed_records
from ebbline.operators.summaries import describe, describe_by_outcome, value_shares
from ebbline.plans.browsing import outcome_listings, register_stage_views
from ebbline.plans.cleaning import raw_and_typed_schema_report
from ebbline.plans.profiling import (
    CORRELATED_PAIRS,
    service_combinations,
    total_charges_stages,
)
from ebbline.schema import CHARGE_FIELDS, PROFILE_FIELDS, RECORD_FIELDS
from ebbline.sources.exports import read_export_lines
from ebbline.sources.workspace import job_folder, publish

# Report tables written alongside ``loaded`` and ``confusion_matrix``, in display order, mapped
# to their sort expressions.
REPORTS = {
    "stage_schemas": ("field_no", "stage"),
    "first_rows": ("row_id",),
    "row_count": ("row_count",),
    "field_summaries": ("field_name",),
    "total_charges_stages": ("stage",),
    "cleaning_audit": ("loaded_rows",),
    "outcome_counts": ("-row_count",),
    "service_combinations": ("churn",),
    "first_profiles_by_outcome": ("row_id",),
    "crosstabs": ("-no_count", "-yes_count"),
    "charges_by_outcome": ("churn", "field_name"),
    "first_charges_by_outcome": ("churn", "row_id"),
    "correlations": ("field_a", "field_b"),
    "test_scores": ("row_id",),
    "predicted_churners": ("-probability", "row_id"),
}


def run_study(
    spark: SparkSession, exports_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, clean, profile, train and evaluate, then return the confusion matrix with accuracy.

    The exports are parsed once and written to Parquet, so the reports read only the columns they
    need. Reports run concurrently with model training. The cleaning stages remain available as the
    SQL views ``study_raw``, ``study_typed`` and ``study_recoded``.
    """
    folder = job_folder(spark, "attrition_study", output_dir)
    loaded = publish(read_study_records(spark, exports_dir), f"{folder}/loaded")
    register_stage_views(loaded, prefix="study")
    tasks = [
        partial(_train_and_evaluate, loaded, folder),
        partial(_write_profile_reports, loaded, folder),
    ]
    confusion_df, _ = run_concurrently(spark, tasks)
    return confusion_df


def read_study_records(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Read well-formed export records with their source location, ``row_id`` and split.

    The train/test split (``side``) is derived from the file name and line number, so it does not
    depend on the cluster or on which other files are present.
    """
    records_df = well_formed_records(read_export_lines(spark, exports_dir))
    split_col = assign_split(struct("file_name", "line_no"))
    return records_df.withColumnRenamed("line_id", "row_id").withColumn(
        "side", split_col
    )


def read_study_reports(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a title and sorted DataFrame per report of a completed study, one per crosstab."""
    for name, sort_exprs in REPORTS.items():
        report_df = spark.read.parquet(f"{folder}/{name}").orderBy(
            *map(expr, sort_exprs)
        )
        if name == "crosstabs":
            for field in PROFILE_FIELDS:
                crosstab_df = report_df.filter(col("field_name") == field).drop(
                    "field_name"
                )
                yield f"{name} of {field}", crosstab_df.withColumnRenamed(
                    "field_value", field
                )
        else:
            yield name, report_df


def _write_profile_reports(loaded: DataFrame, folder: str) -> None:
    cleaned_df = clean(loaded)
    reports = {
        "stage_schemas": raw_and_typed_schema_report(loaded),
        "first_rows": loaded.orderBy("row_id").limit(5),
        "row_count": loaded.agg(count("*").alias("row_count")),
        "field_summaries": describe(loaded, RECORD_FIELDS),
        "total_charges_stages": total_charges_stages(loaded),
        "cleaning_audit": loaded.agg(*audit_counts()),
        "outcome_counts": value_shares(cleaned_df, "churn"),
        "service_combinations": service_combinations(loaded),
        "crosstabs": outcome_crosstabs(cleaned_df, PROFILE_FIELDS),
        "charges_by_outcome": describe_by_outcome(cleaned_df, CHARGE_FIELDS),
        "correlations": correlations(cleaned_df, CORRELATED_PAIRS),
        **outcome_listings(cleaned_df),
    }
    write_tasks = (
        partial(publish, df, f"{folder}/{name}") for name, df in reports.items()
    )
    run_concurrently(loaded.sparkSession, write_tasks)


def _train_and_evaluate(loaded: DataFrame, folder: str) -> DataFrame:
    input_df = loaded.select("row_id", "side", "customer_id", *CHARGE_FIELDS, "churn")
    examples_df = charge_examples(input_df)
    split_col = col("side")
    model = TrainingSet(examples_df.filter(split_col == TRAIN)).fit(boosted_trees())
    scored_df = publish(
        model.score(examples_df.filter(split_col == TEST)), f"{folder}/test_scores"
    )
    publish(scored_df.filter("prediction = 1"), f"{folder}/predicted_churners")
    return publish(confusion_with_accuracy(scored_df), f"{folder}/confusion_matrix")
