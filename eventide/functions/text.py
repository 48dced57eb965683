"""Text of message payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def payload_text(value: Column) -> Column:
    """Bytes read as UTF-8; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(value.cast("string"))
