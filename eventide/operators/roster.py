"""Roster extracts: positional decoding, college filter and the left join.

Lines are split at every U+0001, keeping empty fields. Fields are kept
exactly as written: no trimming, unquoting or null markers, so ``''`` and
``\\N`` are ordinary strings that equal themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide import settings
from eventide.schemas import ROSTER_COLUMNS

JOIN_KEYS = ["team", "college", "region"]
PAIR_CHUNK = 10_000  # rows that one row of the joined counts expands into


def _fields(line_col: str = "value"):
    # A single U+0001 is not special in a regular expression; limit -1 keeps empties.
    return F.split(F.col(line_col), settings.ROSTER_SEPARATOR, -1)


def split_lines(lines: DataFrame) -> DataFrame:
    """Each line with its fields and field count (an empty line has one field).

    The split comes out of a generator, so filters on the fields (field
    count, college) stay above it and each line is split once.
    """
    split = F.struct(_fields().alias("_fields"))
    return lines.select(F.col("value"), F.inline(F.array(split))).select(
        "value", "_fields", F.size("_fields").alias("field_count")
    )


def delimited_decode(lines: DataFrame) -> DataFrame:
    """The seven named fields of every line with at least seven fields; later fields are ignored."""
    split = split_lines(lines).where(F.col("field_count") >= len(ROSTER_COLUMNS))
    return split.select(*[F.get("_fields", i).alias(c) for i, c in enumerate(ROSTER_COLUMNS)])


def rejected_lines(lines: DataFrame, source: str) -> DataFrame:
    """Lines too short to decode, with their source and field count."""
    split = split_lines(lines).where(F.col("field_count") < len(ROSTER_COLUMNS))
    return split.select(
        F.lit(source).alias("source"),
        F.col("value").alias("line"),
        F.col("field_count").cast("int").alias("field_count"),
    )


def college_filter(roster: DataFrame, college: str = settings.ROSTER_COLLEGE) -> DataFrame:
    """Rows whose college equals ``college`` exactly."""
    return roster.where(F.col("college") == F.lit(college))


def left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows paired with every right row of equal team, college and region.

    Returns the left ``year_month`` and the right ``college`` (null when a
    left row has no partner), one row per pair. The month is not a key, so
    matches span months, and repeated rows on either side multiply.

    Both sides are first reduced to one row per key with its row count, so a team
    that is frequent on both sides meets itself once. The pairs of a key are then
    written in chunks of at most PAIR_CHUNK rows, which are spread over the tasks.
    """
    counts = right.groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("_partners"))
    rows = left.groupBy("year_month", *JOIN_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    joined = rows.join(counts, JOIN_KEYS, "left").select(
        "year_month",
        # College is a join key, so a partner's college is the left row's.
        F.when(F.col("_partners").isNotNull(), F.col("college")).alias("college"),
        "team",
        (F.col("_rows") * F.coalesce(F.col("_partners"), F.lit(1))).alias("_pairs"),
    )
    starts = F.sequence(F.lit(0), F.col("_pairs") - 1, F.lit(PAIR_CHUNK))
    chunks = joined.withColumn("_start", F.explode(starts)).repartition("year_month", "team", "_start")
    size = F.least(F.lit(PAIR_CHUNK), F.col("_pairs") - F.col("_start")).cast("int")
    return chunks.select("year_month", "college", F.explode(F.array_repeat(F.lit(True), size)).alias("_pair")).drop("_pair")


def employee_presence(month_end: DataFrame, detail: DataFrame) -> DataFrame:
    """Each employee of a month and college once, with the decoded extracts that list them.

    One carriage return at the end of the id is a line ending, not part of it;
    rows without an id are left out.
    """
    both = month_end.withColumn("_end", F.lit(True)).unionByName(detail.withColumn("_end", F.lit(False)))
    employee = F.regexp_replace("employee_id", r"\r\z", "")
    return (
        both.select("year_month", "college", employee.alias("employee_id"), "_end")
        .where(F.col("employee_id") != "")
        .groupBy("year_month", "college", "employee_id")
        .agg(F.bool_or("_end").alias("in_month_end"), F.bool_or(~F.col("_end")).alias("in_detail"))
    )


def reconciliation(presence: DataFrame) -> DataFrame:
    """Per month and college: employees in both extracts, and in only one of them."""
    end, detail = F.col("in_month_end"), F.col("in_detail")
    return presence.groupBy("year_month", "college").agg(
        F.count_if(end & detail).alias("in_both"),
        F.count_if(~detail).alias("only_month_end"),
        F.count_if(~end).alias("only_detail"),
    )


def match_counts(month_end: DataFrame, detail: DataFrame) -> DataFrame:
    """``month_end`` rows counted per month and join key, with ``partners``, the equal rows in ``detail`` (null without any)."""
    partners = detail.groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("partners"))
    return month_end.groupBy("year_month", *JOIN_KEYS).agg(F.count(F.lit(1)).alias("rows")).join(partners, JOIN_KEYS, "left")


def match_summary(counts: DataFrame) -> DataFrame:
    """Per month and college: rows, rows with a partner, and rows that a left join gives."""
    return counts.groupBy("year_month", "college").agg(
        F.sum("rows").alias("month_end_rows"),
        F.sum(F.when(F.col("partners").isNotNull(), F.col("rows")).otherwise(0)).alias("matched_rows"),
        F.sum(F.col("rows") * F.coalesce("partners", F.lit(1))).alias("joined_rows"),
    )
