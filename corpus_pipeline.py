"""Cleaning and packing a text corpus for language-model training, stage by stage.

Every stage numbers the rows that it gets and decides by these numbers, so that
documents with a null or repeated id are judged like all others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.benchmark_index import contamination
from eventide.llm.exact_copies import copies_by_row
from eventide.llm.packing import pack, read_vocabulary, token_pieces
from eventide.llm.quality_model import quality_score, train_quality_model
from eventide.llm.similarity_join import similar_documents
from eventide.llm.storage import numbered, numbered_in, stored
from eventide.sources.tables import read_table

LEAST_QUALITY = 0.7


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them.

    If none has a label, there is nothing to judge by and all stay.
    """
    labels = read_table(spark, tables_dir, "labels")
    if docs.select("doc_id").join(labels, "doc_id", "left_semi").isEmpty():
        return docs
    model = train_quality_model(docs, labels, F.lit(True))
    return docs.where(quality_score(F.col("text"), model) >= LEAST_QUALITY)


def chosen(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """The documents among numbered ``rows`` whose ``row`` is in ``numbers``."""
    return numbered_in(rows, numbers).select("doc.*")


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    rows = numbered(docs)
    return chosen(rows, copies_by_row(rows.select("row", "doc.doc_id", "doc.text")).where("kept"))


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by sharing four fifths of their five-word shingles.

    The one with the smallest id stays; a document without an id only if none of its group has one.
    """
    rows = numbered(docs)
    groups = similar_documents(rows.select(F.col("row").alias("doc_id"), "doc.text"), words=5, percent=80)
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    return chosen(rows, members.groupBy("component_id").agg(first.alias("first")).select("first.row"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no passage of a benchmark item occurs."""
    rows = numbered(docs)
    found = contamination(rows.select(F.col("row").alias("doc_id"), "doc.text"), read_table(spark, tables_dir, "benchmark"))
    return chosen(rows, found.where("n_hit = 0").select(F.col("doc_id").alias("row")))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every token piece of the remaining documents in the training sequences."""
    rows = numbered(docs.select("doc_id", "text"))
    pieces = token_pieces(rows.select(F.col("row").alias("doc_id"), "doc.text"), read_vocabulary())
    placed = pack(stored(pieces, "pieces")).withColumnRenamed("doc_id", "row")
    return placed.join(rows.select("row", "doc.doc_id"), "row").select("doc_id", *placed.drop("row").columns)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", one_of_equal_texts),
    ("n-gram Jaccard join", one_of_similar_texts),
    ("benchmark decontamination", without_benchmark_passages),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table documents; each writes its result, which the next one reads."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
