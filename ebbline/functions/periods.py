"""Calendar period expressions for timezone-naive timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc


def period_start(timestamp_col: str, period: str) -> Column:
    """Return the first day of the "month" or "quarter", regardless of the session time zone."""
    return trunc(col(timestamp_col).cast("date"), period)
