"""Streaming jobs that maintain each customer's latest record and crosstabs over those records.

The latest record takes precedence no matter how late it arrives, so there is no watermark. State is
kept in the Parquet table itself rather than in the streaming state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from ebbline.functions.outcomes import OUTCOME_COUNT_COLUMNS
from ebbline.operators.cleaning import recode_no_internet, is_billed
from ebbline.operators.crosstabs import outcome_crosstabs
from ebbline.operators.latest import (
    UPDATE_ORDER,
    drop_null_customer_ids,
    latest_updates,
)
from ebbline.schema import PROFILE_FIELDS, RECORD_DDL, RECORD_FIELDS
from ebbline.sources.batches import BatchTable
from ebbline.sources.tables import stream_table
from ebbline.sources.upserts import UpsertTable
from ebbline.sources.workspace import job_folder
from ebbline.streaming.job import StreamJob

_VERSION_DDL = "update_id bigint, as_of timestamp_ntz"
_PROFILE_TEXT_FIELDS = ("customer_id", *PROFILE_FIELDS, "churn")


class CurrentSubscribers(StreamJob):
    """Upserts the feed into a table of each customer's latest record and earliest ``as_of``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{RECORD_DDL}, {_VERSION_DDL}, first_as_of timestamp_ntz"
        table_path = f"{folder}/subscribers"
        self.table = UpsertTable(
            spark,
            table_path,
            schema,
            "customer_id",
            self._merge,
            aligned=True,
            unique=True,
        )

    def writers(self, source_df: DataFrame) -> dict[str, DataStreamWriter]:
        records_df = drop_null_customer_ids(source_df).select(
            *RECORD_FIELDS, "update_id", "as_of", col("as_of").alias("first_as_of")
        )
        return {"upserts": records_df.writeStream.foreachBatch(self.table.upsert)}

    def result(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _merge(records_df: DataFrame) -> DataFrame:
        """Return each customer's latest record and earliest ``as_of`` in a single aggregation.

        With partial aggregation, each task shuffles only one row per customer.
        """
        record_struct = struct(*records_df.drop("customer_id", "first_as_of").columns)
        return (
            records_df.groupBy("customer_id")
            .agg(
                max_by(record_struct, struct(*UPDATE_ORDER)).alias("latest"),
                F.min("first_as_of").alias("first_as_of"),
            )
            .select("customer_id", "latest.*", "first_as_of")
        )


class CurrentCrosstabs(StreamJob):
    """Maintains crosstabs of the profile fields over each customer's latest record.

    Counts are updated incrementally: for the customers in a micro-batch, the previous records are
    subtracted and the records after the upsert are added.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        text_ddl = ", ".join(f"{name} string" for name in _PROFILE_TEXT_FIELDS)
        counts_ddl = ", ".join(f"{name} bigint" for name in OUTCOME_COUNT_COLUMNS)
        profile_ddl = f"{text_ddl}, billed boolean, {_VERSION_DDL}"
        self._profiles = UpsertTable(
            spark, f"{folder}/profiles", profile_ddl, "customer_id", latest_updates
        )
        self._counts = BatchTable(
            spark,
            f"{folder}/crosstabs",
            f"field_name string, field_value string, {counts_ddl}",
        )

    def writers(self, source_df: DataFrame) -> dict[str, DataStreamWriter]:
        profiles_df = recode_no_internet(drop_null_customer_ids(source_df)).select(
            *(col(name).cast("string") for name in _PROFILE_TEXT_FIELDS),
            is_billed().alias("billed"),
            "update_id",
            "as_of",
        )
        return {"counts": profiles_df.writeStream.foreachBatch(self._revise)}

    def result(self) -> DataFrame:
        return self._counts.read_latest()

    def _revise(self, profiles_df: DataFrame, batch_id: int) -> None:
        self._profiles.upsert(profiles_df, batch_id)
        before_df, after_df = self._profiles.revision(batch_id)
        changes_df = (
            before_df.withColumn("sign", lit(-1))
            .unionByName(after_df.withColumn("sign", lit(1)))
            .filter("billed")
        )
        counts_df = (
            outcome_crosstabs(changes_df, PROFILE_FIELDS, weight=col("sign"))
            .unionByName(self._counts.read_latest(before=batch_id))
            .groupBy("field_name", "field_value")
            .agg(*(F.sum(name).alias(name) for name in OUTCOME_COUNT_COLUMNS))
            .filter(greatest(*OUTCOME_COUNT_COLUMNS) > 0)
        )
        self._counts.commit(counts_df, batch_id)


def stream_current_subscribers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each customer's latest record from the live feed.

    The table starts empty. A late-arriving older record never overwrites a newer one, but can
    update ``first_as_of``, the timestamp of the customer's earliest record.
    """
    job = CurrentSubscribers(
        spark, job_folder(spark, "stream_current_subscribers", output_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "subscriber_updates"))


def stream_churn_crosstabs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the eight churn crosstabs as customer records change.

    Each customer is counted once, by their latest record, and is excluded while it is unbilled.
    """
    job = CurrentCrosstabs(
        spark, job_folder(spark, "stream_churn_crosstabs", output_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "subscriber_updates"))
