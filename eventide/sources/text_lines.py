"""Warehouse extracts read as raw text lines."""

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as column ``value``.

    Lines end at ``\\n`` only, so a trailing ``\\r`` stays in the line; no
    header is skipped and nothing is split or trimmed.
    """
    return spark.read.option("lineSep", "\n").text(path)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Lines already stored one per row in a Parquet ``value`` column."""
    return spark.read.parquet(path).select("value")
