"""Calendar days of instants, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp; null stays null."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")))
