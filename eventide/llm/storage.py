"""Intermediate tables in the cluster's shared work folder."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and read it back.

    Later steps then read the table instead of computing it again, also after
    executors are lost.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as ``row``, a number that no other row has, and ``doc``, all columns of the row.

    Rows can then be told apart whatever their ids: missing, repeated or neither. Rows
    of files are numbered by their file and their place in it, so nothing is written;
    every read of the files finds the same numbers. Other rows are written to files first.
    """
    file, place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")
    try:
        rows = docs.select(file, place, F.struct("*").alias("doc"))
    except AnalysisException:
        docs = stored(docs, "numbered")
        rows = docs.select(file, place, F.struct("*").alias("doc"))
    files = docs.select(file).distinct().withColumn("number", F.row_number().over(Window.orderBy("file")))
    # One row per file, so small enough to send everywhere.
    numbers = F.broadcast(stored(files, "files"))
    return rows.join(numbers, "file").select((F.shiftleft(F.col("number").cast("long"), 36) + F.col("place")).alias("row"), "doc")


def numbered_in(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """The ``rows`` whose ``row`` is in ``numbers``, which has that column too.

    The numbers are written as one bit each. Spark then knows their size, and can
    send them to where the rows are read even if most rows are wanted, so that texts
    need not move.
    """
    bit = F.expr("shiftleft(1L, cast(row & 63 as int))")
    bits = stored(numbers.groupBy(F.shiftright("row", 6).alias("word")).agg(F.bit_or(bit).alias("bits")), "wanted")
    wanted = (F.shiftright("row", 6) == F.col("word")) & (F.getbit("bits", F.expr("cast(row & 63 as int)")) == 1)
    return rows.join(bits, wanted, "left_semi")
