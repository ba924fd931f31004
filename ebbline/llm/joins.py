"""Join helpers for skewed keys and for wide rows that carry full document text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_set, explode, pmod, xxhash64

# At most about 100 MB as a hash table of integer ids.
MAX_BROADCAST_IDS = 2_000_000


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def look_up(
    rows: DataFrame, table: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Left-join a lookup ``table`` with one row per ``key``, salting the join to handle skew.

    Rows are salted by ``salt_by``, and each lookup row is replicated only for the salts that occur,
    so a rare key needs one copy and a hot key at most one per shuffle partition. ``rows`` is
    scanned twice, the first time only for its key and salt.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(salt_by), shuffle_partitions(rows)))
    entries = (
        salted.groupBy(key).agg(collect_set("_salt").alias("_salt")).join(table, key)
    )
    replicated = entries.withColumn("_salt", explode("_salt"))
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count ``ids`` and add a broadcast hint if they fit, to avoid shuffling document text."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
