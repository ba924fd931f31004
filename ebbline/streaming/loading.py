"""Incremental ingestion of exports, either as whole files or as a stream of lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if
from pyspark.sql.streaming import DataStreamWriter

from ebbline.operators.lines import (
    HEADER,
    LOADED,
    MALFORMED,
    RECORD_STATUSES,
    triage_lines,
)
from ebbline.schema import CLEANED_DDL, RECORD_FIELDS
from ebbline.sources.batches import BatchTable
from ebbline.sources.exports import EXPORT_FILE, ExportFile, list_exports, read_lines
from ebbline.sources.literals import literal_table
from ebbline.sources.tables import stream_table
from ebbline.sources.workspace import job_folder
from ebbline.streaming.job import StreamJob

_SOURCE_LOCATION_COLUMNS = ("file_name", "line_no")
_QUARANTINE_REASON_COLUMNS = ("raw_line", "field_count", "bad_field")
_CLASSIFIED_LINES_DDL = (
    "file_name string, line_no bigint, raw_line string, field_count int, bad_field string, "
    f"{CLEANED_DDL}, status string"
)
_COUNT_COLUMNS = tuple(f"{status}_count" for status in ("record", *RECORD_STATUSES))
_LEDGER_DDL = "file_name string, header_ok boolean, " + ", ".join(
    f"{c} bigint" for c in _COUNT_COLUMNS
)


class ExportLoader:
    """Loads each export file exactly once into a cleaned table, a quarantine table and a ledger.

    Each batch first records its input files. Their lines are then parsed and written once,
    partitioned by status; the cleaned and quarantine tables are two of those partitions. Commits
    are idempotent per batch, so a run interrupted between writes is completed by the next run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._arrivals = BatchTable(spark, f"{folder}/arrivals", EXPORT_FILE)
        self._lines = BatchTable(spark, f"{folder}/lines", _CLASSIFIED_LINES_DDL)
        self._ledger = BatchTable(spark, f"{folder}/ledger", _LEDGER_DDL)

    def load(self, inbox: str) -> None:
        """Finish any interrupted batch, then load new files. Files must arrive atomically."""
        started_batches = self._arrivals.committed()
        for batch_id in sorted(
            started_batches.keys() - self._ledger.committed().keys()
        ):
            self._load_batch(batch_id)
        files_df = literal_table(
            self._spark, list_exports(self._spark, inbox), EXPORT_FILE
        )
        new_files_df = files_df.join(self._arrivals.read(), "path", "left_anti").select(
            *files_df.columns
        )
        if not new_files_df.isEmpty():
            batch_id = max(started_batches, default=-1) + 1
            self._arrivals.commit(new_files_df.coalesce(1), batch_id)
            self._load_batch(batch_id)

    def cleaned(self) -> DataFrame:
        """Return the cleaned records with their source file and line number."""
        return self._lines.read_partition(f"status={LOADED}").select(
            *_SOURCE_LOCATION_COLUMNS, *RECORD_FIELDS
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their source location and rejection reason."""
        return self._lines.read_partition(f"status={MALFORMED}").select(
            *_SOURCE_LOCATION_COLUMNS, *_QUARANTINE_REASON_COLUMNS
        )

    def ledger(self) -> DataFrame:
        """Return header validity and record counts by status per file, including empty files."""
        return (
            self._ledger.read()
            .groupBy("file_name")
            .agg(
                bool_and("header_ok").alias("header_ok"),
                *(F.sum(c).alias(c) for c in _COUNT_COLUMNS),
            )
        )

    def _load_batch(self, batch_id: int) -> None:
        files_df = self._arrivals.read_batch(batch_id)
        if not self._lines.folder_of(batch_id):
            lines_df = read_lines(
                self._spark, [ExportFile(*row) for row in files_df.collect()]
            )
            self._lines.commit(
                triage_lines(lines_df.drop("line_id")), batch_id, ["status"]
            )
        # Read the committed lines back so the counts reflect what was actually written.
        written_df = self._lines.read_batch(batch_id).select("file_name", "status")
        status = col("status")
        ledger_df = (
            written_df.unionByName(files_df, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                (count_if(status == HEADER) > 0).alias("header_ok"),
                count_if(status.isin(*RECORD_STATUSES)).alias("record_count"),
                *(
                    count_if(status == name).alias(f"{name}_count")
                    for name in RECORD_STATUSES
                ),
            )
        )
        self._ledger.commit(ledger_df, batch_id)


def load_new_exports(spark: SparkSession, inbox: str, output_dir: str) -> DataFrame:
    """Load the files in ``inbox`` not yet ingested into ``output_dir`` and return the ledger."""
    loader = ExportLoader(spark, output_dir)
    loader.load(inbox)
    return loader.ledger()


class LineCleaner(StreamJob):
    """Parses and cleans each export line once, in a stateless query with an exactly-once sink."""

    def writers(self, source_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = (
            triage_lines(source_df).writeStream.format("parquet").partitionBy("status")
        )
        return {"lines": writer.option("path", f"{self.folder}/lines")}

    def result(self) -> DataFrame:
        """Return the cleaned records."""
        return self._lines(LOADED).select("line_id", *RECORD_FIELDS)

    def quarantine(self) -> DataFrame:
        """Return the malformed lines."""
        return self._lines(MALFORMED).select(
            "line_id", *_SOURCE_LOCATION_COLUMNS, *_QUARANTINE_REASON_COLUMNS
        )

    def _lines(self, status: str) -> DataFrame:
        reader = self.spark.read.schema(f"line_id bigint, {_CLASSIFIED_LINES_DDL}")
        return reader.parquet(f"{self.folder}/lines").filter(col("status") == status)


def stream_csv_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream export lines into the cleaned table and quarantine the malformed ones.

    Applies the same cleaning rules as the batch jobs. Each line is processed exactly once across
    restarts with the same ``output_dir``.
    """
    job = LineCleaner(spark, job_folder(spark, "stream_csv_clean", output_dir))
    return job.catch_up(stream_table(spark, data_dir, "subscriber_lines"))
