"""Readers for the provider's tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ebbline.schema import RECORD_DDL
from ebbline.sources.workspace import escape_glob, find_paths

TABLE_SCHEMAS = {
    "subscribers": f"row_id bigint, {RECORD_DDL}",
    "open_accounts": f"row_id bigint, {RECORD_DDL.removesuffix(', churn string')}",
    "subscriber_updates": (
        f"update_id bigint, as_of timestamp_ntz, sent_at timestamp_ntz, {RECORD_DDL}"
    ),
    "subscriber_lines": "line_id bigint, file_name string, line_no bigint, raw_line string",
    "model_leaves": (
        "leaf_id bigint, tree_no int, monthly_low double, monthly_high double, "
        "total_low double, total_high double, leaf_value decimal(9,6)"
    ),
    "field_domains": "field_name string, allowed_value string",
    "retention_offers": (
        "offer_id bigint, customer_id string, offered_at timestamp_ntz, offer string, "
        "cost decimal(6,2), accepted boolean"
    ),
}

_BATCH_BYTES_PER_CORE = 256 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return bool(find_paths(spark, data_dir, f"{name}.parquet"))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    # The file source rejects a path to a single file but accepts a glob that matches it.
    pattern = f"{escape_glob(data_dir)}/{name}[.]parquet"
    return _file_stream_reader(spark).schema(TABLE_SCHEMAS[name]).parquet(pattern)


def _file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in micro-batches sized to the cluster.

    Files of any age are accepted. By default, Spark ignores files more than a week older than the
    newest one, which could skip late-arriving copies.
    """
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
