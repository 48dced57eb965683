"""Exact copies of documents, found by progressive refinement.

Texts are compared without ASCII white space. Documents are grouped by length,
then by a hash of their first characters, and only the groups that survive both
have their whole text hashed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import numbered, numbered_in, stored
from eventide.sources.tables import read_table

ASCII_SPACE = " \t\n\x0b\f\r"
HEAD_CHARS = 64


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_SPACE, "")


def copies_by_row(rows: DataFrame, *carried: str) -> DataFrame:
    """row, doc_id, keep_id, group_size, kept and the columns ``carried`` of ``rows``, which ``row`` tells apart.

    One row of each group of equal texts is kept: the one with the most characters
    (white space included), then the one with the smallest id, where null comes
    last, then the one with the smallest number.
    """
    bare = without_space(F.col("text"))
    outlines = stored(
        rows.select(
            "row",
            "doc_id",
            F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
            F.char_length(bare).alias("n_bare"),
            F.xxhash64(F.substring(bare, 1, HEAD_CHARS)).alias("head"),
            *carried,
        ),
        "outlines",
    )

    survivors = outlines
    for key in (["n_bare"], ["n_bare", "head"]):
        shared = survivors.groupBy(key).count().where("count > 1")
        survivors = survivors.join(shared, key, "left_semi")

    hashed = stored(
        numbered_in(rows, survivors).select(
            "row",
            "doc_id",
            F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
            F.sha2(bare, 256).alias("digest"),
        ),
        "hashed",
    )
    groups = hashed.groupBy("digest").agg(
        F.min(F.struct((-F.col("n_chars")).alias("rank"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("best"),
        F.count("*").alias("group_size"),
    )
    decided = hashed.join(groups.where("group_size > 1"), "digest").select("row", "best", "group_size")
    alone = F.col("group_size").isNull()
    return outlines.join(decided, "row", "left").select(
        "row",
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("best.row") == F.col("row"))).alias("kept"),
        *carried,
    )


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept.

    Of equal texts the one with the most characters (white space included)
    stays, then the one with the smallest id. Null and blank texts are equal to
    the empty text. Other columns are ignored, whatever their names. Rows with a
    null or repeated id are documents of their own; a null id loses ties. An
    empty table gives an empty result.
    """
    rows = numbered(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    return copies_by_row(rows.select("row", "doc.*")).drop("row")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each document stays, with the hash of its text without white space."""
    docs = read_table(spark, tables_dir, "documents")
    rows = numbered(docs.select("doc_id", "text", F.sha2(without_space(F.col("text")), 256).alias("text_sha256")))
    return copies_by_row(rows.select("row", "doc.*"), "text_sha256").drop("row")
