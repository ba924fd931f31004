"""Jobs that clean the raw subscriber data and report data quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from ebbline.operators.cleaning import (
    NO_INTERNET,
    audit_counts,
    clean,
    conversion_losses,
    drop_unbilled,
    recode_no_internet,
    is_billed,
    typed_total,
)
from ebbline.operators.repairs import suggest_amount_repairs, suggest_spelling_repairs
from ebbline.operators.summaries import schema_report
from ebbline.operators.validation import find_duplicate_keys, validate_fields
from ebbline.schema import ADD_ON_FIELDS, CATEGORY_FIELDS, RECORD_FIELDS
from ebbline.sources.tables import read_table
from ebbline.sources.workspace import job_folder, publish

CLEANED_VIEW = "cleaned_subscribers"


def clean_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish billed customers with the total cast to decimal and two add-on fields recoded.

    Also writes a one-row ``cleaning_audit`` and registers the ``cleaned_subscribers`` temp view.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    job_dir = job_folder(spark, "clean_subscribers", output_dir)
    publish(subscribers.agg(*audit_counts()), f"{job_dir}/cleaning_audit")
    cleaned_df = publish(clean(subscribers), f"{job_dir}/cleaned")
    cleaned_df.createOrReplaceTempView(CLEANED_VIEW)
    return cleaned_df


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of audit counts covering each step of cleaning ``total_charges``.

    Counts the loaded, kept and unbilled rows, the null or empty totals before and after filtering,
    and the remaining totals that become null when cast.
    """
    return read_table(spark, data_dir, "subscribers").agg(*audit_counts())


def raw_and_typed_schema_report(raw_df: DataFrame) -> DataFrame:
    """Build the schema report for the "raw" and "typed" stages."""
    raw_record = struct(*RECORD_FIELDS)
    typed_record = when(
        is_billed(), raw_record.withField("total_charges", typed_total())
    )
    return schema_report(raw_df, {"raw": raw_record, "typed": typed_record})


def stage_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's type and null count, as loaded ("raw") and after casting ("typed").

    Nulls in the typed ``total_charges`` are amounts that failed to cast.
    """
    return raw_and_typed_schema_report(read_table(spark, data_dir, "subscribers"))


def decimal_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals that are silently nulled or altered by the cast to two decimal places.

    Returns each affected row with its original string. ``problem`` is "not_a_number", "too_large"
    or "rounded". Formatting-only differences (padding, trailing zeros, exponents) are not reported.
    """
    billed_df = drop_unbilled(read_table(spark, data_dir, "subscribers"))
    return conversion_losses(billed_df.select("row_id", "customer_id", "total_charges"))


def recode_service_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six add-on fields with "No internet service" as "No", and how many each row changed.

    Cleaning does this in two fields only. Doing it in all six keeps the lack of an internet line,
    which ``internet_service`` records anyway, from being counted seven times. No row is dropped.
    """
    changed_count = sum(
        col(name).eqNullSafe(NO_INTERNET).cast("int") for name in ADD_ON_FIELDS
    )
    flags = read_table(spark, data_dir, "subscribers").select(
        "row_id", *ADD_ON_FIELDS, changed_count.alias("changed_fields")
    )
    return recode_no_internet(flags, ADD_ON_FIELDS)


def field_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, invalid and valid values in each field of the update feed.

    Values outside ``field_domains``, negative tenures, negative or non-finite monthly charges, and
    totals that cannot be cast are invalid. The four counts for each field sum to the feed's row
    count.
    """
    updates = read_table(spark, data_dir, "subscriber_updates")
    return validate_fields(updates, read_table(spark, data_dir, "field_domains"))


def repeated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with more than one row and report whether their rows conflict.

    If ``distinct_records`` is 1, the rows are harmless exact duplicates. ``outcome_conflict`` flags
    customers recorded as both churned and retained, which produces contradictory training labels.
    """
    return find_duplicate_keys(read_table(spark, data_dir, "subscribers"))


def suggested_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for spelling variants and formatted totals, with affected row counts.

    No data is modified. The report is for deciding whether to correct the source.
    """
    subscribers = read_table(spark, data_dir, "subscribers")
    domains = read_table(spark, data_dir, "field_domains")
    spelling_repairs = suggest_spelling_repairs(
        subscribers, [*CATEGORY_FIELDS, "churn"], domains
    )
    return spelling_repairs.unionByName(
        suggest_amount_repairs(subscribers, "total_charges")
    )
