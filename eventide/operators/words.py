"""Word counts of text records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import payload_text
from eventide.operators.records import distinct_records
from eventide.schemas import RECORD_KEY


def words(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Words of each text split at every space U+0020, dropping empty pieces.

    Tabs and other white space stay inside words; words compare exactly
    (case, accents and Unicode composition count).
    """
    pieces = texts.select(F.explode(F.split(F.col(text_col), " ", -1)).alias("word"))
    return pieces.where(F.col("word") != F.lit(""))


def word_counts(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each distinct word; hot words are combined map-side."""
    return words(texts, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def record_word_counts(records: DataFrame) -> DataFrame:
    """Word counts over the values of the distinct records of one batch."""
    texts = distinct_records(records.select(*RECORD_KEY, "value")).select(
        payload_text(F.col("value")).alias("text")
    )
    return word_counts(texts)
