"""Calendar periods for timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(timestamp_col: str) -> Column:
    """Truncate the timestamp to the first day of its month."""
    return F.trunc(F.col(timestamp_col).cast("date"), "month")


def week_start(timestamp_col: str) -> Column:
    """Truncate the timestamp to the Monday of its week."""
    return F.trunc(F.col(timestamp_col).cast("date"), "week")
