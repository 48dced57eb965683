"""The roster job: scan both extracts, decode by position, quarantine short lines, join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from eventide import settings
from eventide.operators import roster
from eventide.sinks.batch_table import BatchTable

REJECTED_LINE_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("line", StringType()),
        StructField("field_count", IntegerType()),
    ]
)
JOINED_SCHEMA = StructType([StructField("year_month", StringType()), StructField("college", StringType())])

UNMATCHED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("year_month", "team", "college", "region")] + [StructField("rows", LongType())]
)
PRESENCE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("year_month", "college", "employee_id")]
    + [StructField(c, BooleanType()) for c in ("in_month_end", "in_detail")]
)


@dataclass
class RosterOutputs:
    rejected: BatchTable
    joined: BatchTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "RosterOutputs":
        return cls(
            rejected=BatchTable(spark, f"{root}/roster_rejected_lines", REJECTED_LINE_SCHEMA),
            joined=BatchTable(spark, f"{root}/roster_join", JOINED_SCHEMA),
        )


def quarantine_short_lines(
    month_end: DataFrame,
    detail: DataFrame,
    table: BatchTable,
    batch: str,
    names: tuple[str, str] = ("roster_month_end", "roster_month_detail"),
) -> DataFrame:
    """Write the lines of both extracts that are too short to decode, and return them."""
    rejected = roster.rejected_lines(month_end, names[0]).unionByName(roster.rejected_lines(detail, names[1]))
    table.create()
    table.append(rejected, batch)
    return table.read()


def run_roster_join(
    month_end: DataFrame,
    detail: DataFrame,
    outputs: RosterOutputs,
    batch: str,
    college: str = settings.ROSTER_COLLEGE,
) -> DataFrame:
    """Decode both extracts, set short lines aside and write the joined rows as a table.

    Short lines are rejected one by one and never fail the job. Returns the
    joined table as written.
    """
    quarantine_short_lines(month_end, detail, outputs.rejected, batch)
    left = roster.college_filter(roster.delimited_decode(month_end), college)
    right = roster.delimited_decode(detail)
    outputs.joined.create()
    outputs.joined.append(roster.left_join(left, right), batch)
    return outputs.joined.read()


def run_match_summary(month_end: DataFrame, detail: DataFrame, outputs: RosterOutputs, unmatched: str, batch: str) -> DataFrame:
    """How many month-end rows find their team in the detail extract, and how many rows joining them gives.

    Short lines are quarantined; month-end rows without a match are written to
    ``unmatched``, equal ones once with their number.
    """
    quarantine_short_lines(month_end, detail, outputs.rejected, batch)
    counts = roster.match_counts(roster.delimited_decode(month_end), roster.delimited_decode(detail))
    BatchTable(month_end.sparkSession, unmatched, UNMATCHED_SCHEMA).append(counts.where("partners is null"), batch)
    return roster.match_summary(counts)


def run_reconciliation(month_end: DataFrame, detail: DataFrame, outputs: RosterOutputs, unmatched: str, batch: str) -> DataFrame:
    """Compare both extracts employee by employee and count the result per month and college.

    Short lines are quarantined; employees found in one extract only are written to ``unmatched``.
    """
    quarantine_short_lines(month_end, detail, outputs.rejected, batch)
    presence = roster.employee_presence(roster.delimited_decode(month_end), roster.delimited_decode(detail))
    only_one = BatchTable(month_end.sparkSession, unmatched, PRESENCE_SCHEMA)
    only_one.append(presence.where("not (in_month_end and in_detail)"), batch)
    return roster.reconciliation(presence)
