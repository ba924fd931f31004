"""Streaming monitors for the update feed: daily charges, deployed model accuracy and churn alerts.

Redelivered updates are deduplicated and late updates are never dropped, so there is no watermark.
A late update is merged into the stored metrics for its event-time day or month.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, sqrt, var_pop, when
from pyspark.sql.streaming import DataStreamWriter

from ebbline.functions.numbers import finite_or_null, safe_divide
from ebbline.functions.outcomes import (
    CONFUSION_CELLS,
    confusion_accuracy,
    confusion_cells,
    has_churned,
    has_outcome,
)
from ebbline.functions.periods import period_start
from ebbline.models.examples import charge_examples, with_typed_charges
from ebbline.models.leaves import score_with_leaves
from ebbline.operators.latest import drop_null_customer_ids
from ebbline.sources.batches import BatchTable
from ebbline.sources.tables import read_table, stream_table
from ebbline.sources.workspace import job_folder
from ebbline.streaming.job import StreamJob
from ebbline.streaming.seen import SeenIds

LATE_AFTER_HOURS = 24


class _FeedMonitor(StreamJob):
    """Deduplicates updates by ``update_id`` and commits one output batch per micro-batch."""

    table_name: str
    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = BatchTable(spark, f"{folder}/{self.table_name}", self.schema)
        self._seen = SeenIds(spark, f"{folder}/seen", "update_id")

    @abstractmethod
    def _facts(self, updates_df: DataFrame) -> DataFrame:
        """Filter to the relevant updates and select ``update_id`` plus the required columns."""

    @abstractmethod
    def _batch(self, facts_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to commit for a micro-batch of deduplicated facts."""

    def writers(self, source_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            self.table_name: self._facts(source_df).writeStream.foreachBatch(
                self._publish
            )
        }

    def _publish(self, facts_df: DataFrame, batch_id: int) -> None:
        new_facts_df = self._seen.first_deliveries(facts_df, batch_id)
        self._table.commit(self._batch(new_facts_df, batch_id), batch_id)


class _PeriodReport(_FeedMonitor):
    """Metrics per calendar period. The table is small, so each batch writes a full snapshot."""

    table_name = "figures"
    keys: tuple[str, ...]

    @abstractmethod
    def _figures(self) -> list[Column]:
        """Return the aggregate expressions that compute a period's metrics from its facts."""

    @abstractmethod
    def _merged_figures(self) -> list[Column]:
        """Return aggregates that merge a period's stored and new metrics (at most two rows)."""

    def _batch(self, facts_df: DataFrame, batch_id: int) -> DataFrame:
        new_df = facts_df.groupBy(*self.keys).agg(*self._figures())
        stored_df = self._table.read_latest(before=batch_id)
        return (
            stored_df.unionByName(new_df)
            .groupBy(*self.keys)
            .agg(*self._merged_figures())
        )


class DailyCharges(_PeriodReport):
    """Tracks total and late update counts and monthly charge statistics per day and outcome."""

    keys = ("as_of_date", "outcome")
    schema = (
        "as_of_date date, outcome string, update_count bigint, late_count bigint, charges bigint, "
        "mean_monthly double, squared_deviations double, min_monthly double, max_monthly double"
    )

    def result(self) -> DataFrame:
        stddev = sqrt(safe_divide("squared_deviations", col("charges") - 1))
        return self._table.read_latest().select(
            *self.keys,
            "update_count",
            "late_count",
            "mean_monthly",
            stddev.alias("stddev_monthly"),
            "min_monthly",
            "max_monthly",
        )

    def _facts(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.select(
            "update_id",
            col("as_of").cast("date").alias("as_of_date"),
            when(has_outcome(), col("churn")).otherwise("other").alias("outcome"),
            expr(f"sent_at > as_of + INTERVAL {LATE_AFTER_HOURS} HOURS").alias("late"),
            finite_or_null(col("monthly_charges")).alias("monthly"),
        )

    def _figures(self) -> list[Column]:
        return [
            count("*").alias("update_count"),
            count_if("late").alias("late_count"),
            count("monthly").alias("charges"),
            avg("monthly").alias("mean_monthly"),
            (var_pop("monthly") * count("monthly")).alias("squared_deviations"),
            F.min("monthly").alias("min_monthly"),
            F.max("monthly").alias("max_monthly"),
        ]

    def _merged_figures(self) -> list[Column]:
        """Merge metrics using the parallel variance algorithm of Chan, Golub and LeVeque (1979)."""
        charge_count = F.sum("charges")
        mean_delta = F.max("mean_monthly") - F.min("mean_monthly")
        between_group_ss = safe_divide(
            mean_delta * mean_delta * F.min("charges") * F.max("charges"), charge_count
        )
        return [
            F.sum("update_count").alias("update_count"),
            F.sum("late_count").alias("late_count"),
            charge_count.alias("charges"),
            safe_divide(
                F.sum(col("mean_monthly") * col("charges")), charge_count
            ).alias("mean_monthly"),
            (F.sum("squared_deviations") + between_group_ss).alias(
                "squared_deviations"
            ),
            F.min("min_monthly").alias("min_monthly"),
            F.max("max_monthly").alias("max_monthly"),
        ]


class MonthlyAccuracy(_PeriodReport):
    """Tracks the monthly confusion matrix and accuracy of the model defined by ``leaves``."""

    keys = ("month_start",)
    schema = "month_start date, " + ", ".join(
        f"{name} bigint" for name in CONFUSION_CELLS
    )

    def __init__(self, spark: SparkSession, folder: str, leaves: DataFrame):
        super().__init__(spark, folder)
        self._leaves = leaves

    def result(self) -> DataFrame:
        return self._table.read_latest().select("*", confusion_accuracy())

    def _facts(self, updates_df: DataFrame) -> DataFrame:
        return score_with_leaves(charge_examples(updates_df), self._leaves).select(
            "update_id",
            period_start("as_of", "month").alias("month_start"),
            has_churned().alias("churned"),
            (col("margin") > 0).alias("flagged"),
        )

    def _figures(self) -> list[Column]:
        return confusion_cells(col("churned"), col("flagged"))

    def _merged_figures(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in CONFUSION_CELLS]


class ChurnAlerts(_FeedMonitor):
    """Appends an alert for each active-customer update where the ``leaves`` model predicts churn.

    Updates are scored before deduplication, so only the IDs that trigger an alert are stored.
    """

    table_name = "alerts"
    schema = (
        "update_id bigint, customer_id string, as_of timestamp_ntz, probability double"
    )

    def __init__(self, spark: SparkSession, folder: str, leaves: DataFrame):
        super().__init__(spark, folder)
        self._leaves = leaves

    def result(self) -> DataFrame:
        return self._table.read()

    def _facts(self, updates_df: DataFrame) -> DataFrame:
        active_df = with_typed_charges(
            drop_null_customer_ids(updates_df).filter(~has_churned())
        )
        return (
            score_with_leaves(active_df, self._leaves)
            .filter(col("margin") > 0)
            .select("update_id", "customer_id", "as_of", "probability")
        )

    def _batch(self, facts_df: DataFrame, batch_id: int) -> DataFrame:
        return facts_df


def stream_daily_charges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor daily feed volume, lateness and charges, updating past days as late data arrives.

    Returns one row per ``as_of`` date and outcome. An update is late if ``sent_at`` is more than
    24 hours after its event time, ``as_of``.
    """
    job = DailyCharges(spark, job_folder(spark, "stream_daily_charges", output_dir))
    return job.catch_up(stream_table(spark, data_dir, "subscriber_updates"))


def stream_monthly_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the deployed model's monthly confusion matrix as outcomes arrive.

    A drop in accuracy, for example after a price increase, signals that the model needs retraining.
    """
    leaves = read_table(spark, data_dir, "model_leaves")
    job = MonthlyAccuracy(
        spark, job_folder(spark, "stream_monthly_accuracy", output_dir), leaves
    )
    return job.catch_up(stream_table(spark, data_dir, "subscriber_updates"))


def stream_churn_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming update where an active customer is predicted to churn.

    Alerts are never duplicated or retracted. A customer can have several, one per update.
    """
    leaves = read_table(spark, data_dir, "model_leaves")
    job = ChurnAlerts(
        spark, job_folder(spark, "stream_churn_alerts", output_dir), leaves
    )
    return job.catch_up(stream_table(spark, data_dir, "subscriber_updates"))
