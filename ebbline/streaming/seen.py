"""Stream deduplication by ID, for duplicates that can arrive arbitrarily late."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr, isnull, shiftright

from ebbline.sources.upserts import UpsertTable


class SeenIds:
    """A bitmap of the integer IDs seen so far, stored as a Parquet table of 64-bit words.

    ``dropDuplicates`` would keep one state entry per ID indefinitely, since no watermark can safely
    expire them, and has no map-side aggregation to absorb a burst of duplicates. In the bitmap,
    sequential IDs take about one bit each, and a batch only looks up the words it touches.
    """

    def __init__(self, spark: SparkSession, folder: str, id_column: str):
        self._id = id_column
        self._words = UpsertTable(
            spark, folder, "word bigint, bits bigint", "word", self._merge
        )

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's IDs and return one row per ID not seen in an earlier batch.

        Rows with the same ID must be exact duplicates. Replaying a batch returns the same rows.
        """
        self._words.upsert(batch_df.select(self._word(), self._bit()), batch_id)
        previous_bitmap_df, _ = self._words.revision(batch_id)
        return (
            batch_df.distinct()
            .select("*", self._word())
            .join(previous_bitmap_df, "word", "left")
            .filter(isnull("bits") | (col("bits").bitwiseAND(self._bit()) == 0))
            .select(*batch_df.columns)
        )

    def _word(self) -> Column:
        return shiftright(self._id, 6).alias("word")

    def _bit(self) -> Column:
        return expr(f"shiftleft(1L, int({self._id} & 63))").alias("bits")

    @staticmethod
    def _merge(bitmap_df: DataFrame) -> DataFrame:
        return bitmap_df.groupBy("word").agg(bit_or("bits").alias("bits"))
