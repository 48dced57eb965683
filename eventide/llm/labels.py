"""Bounded samples of labelled documents for fitting classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, learn: Column, max_rows: int) -> DataFrame:
    """doc_id, text and label of at most ``max_rows`` labelled documents, chosen by a hash of the id.

    Only rows of ``labels`` for which ``learn`` holds are used; null labels are not.
    The chosen ids are few enough to broadcast, so the documents are not shuffled.
    """
    chosen = (
        labels.where(learn & F.col(label_col).isNotNull())
        .select("doc_id", F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
