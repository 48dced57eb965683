"""What single users do over time: active days, visits, and logins after the sign-up.

A user is the exact text of ``event_subject``; events without a user or a time
are left out. Each user's events are reduced to one row per half hour or per day
before a window or a list sees them, so a very active account stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.dates import utc_date
from eventide.functions.predicates import successful_login, successful_signup
from eventide.operators.envelope import accepted_events
from eventide.operators.metrics import LOGIN_SIGNUP_FIELDS

SESSION_GAP_SECONDS = 30 * 60


def user_events(records: DataFrame, fields: list[str]) -> DataFrame:
    """Accepted events that have a user and a time."""
    return accepted_events(records, fields).where(F.col("event_subject").isNotNull() & F.col("event_time").isNotNull())


def user_sessions(records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits: runs of a user's events in which no two neighbours are more than the gap apart.

    Events in the same slot of the gap's length always share a visit, so only
    the slots of a user are put in order.
    """
    slots = (
        user_events(records, ["event_subject", "event_time", "event_id"])
        .groupBy("event_subject", F.floor(F.unix_seconds("event_time") / gap_seconds).alias("slot"))
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count(F.lit(1)).alias("n"),
            F.collect_set("event_id").alias("kinds"),
        )
    )
    in_order = Window.partitionBy("event_subject").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("starts", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    visits = starts.withColumn("visit", F.sum("starts").over(in_order))
    return (
        visits.groupBy("event_subject", "visit")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("n").alias("events"),
            F.size(F.array_distinct(F.flatten(F.collect_list("kinds")))).cast("long").alias("event_kinds"),
        )
        .drop("visit")
    )


def signup_login_retention(records: DataFrame) -> DataFrame:
    """Per day of first sign-up and number of days after it: users of that day, and those who logged in.

    The day of the sign-up always has a row, later days only if someone logged in.
    """
    day = utc_date(F.col("event_time"))
    users = (
        user_events(records, ["event_subject", *LOGIN_SIGNUP_FIELDS])
        .groupBy("event_subject")
        .agg(F.min(F.when(successful_signup(), day)).alias("cohort_date"), F.collect_set(F.when(successful_login(), day)).alias("days"))
        .where(F.col("cohort_date").isNotNull())
    )
    after = F.filter(F.transform("days", lambda d: F.date_diff(d, F.col("cohort_date"))), lambda n: n >= 0)
    each = users.select("cohort_date", after.alias("after"), F.explode(F.array_union(F.array(F.lit(0)), after)).alias("days_after"))
    counts = each.groupBy("cohort_date", "days_after").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.array_contains("after", F.col("days_after"))).alias("logged_in_users")
    )
    # Every user of a cohort has a row for day 0.
    size = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("cohort_date"))
    return counts.select("cohort_date", "days_after", size.alias("cohort_users"), "logged_in_users")


def active_users(records: DataFrame) -> DataFrame:
    """Per UTC day with events: users active on it, in the 7 days that end with it, and in the 28.

    An active day counts a user in until the day's range is over or the next active
    day takes over, so each range is a running sum over days of who comes and goes.
    """
    ranges = (1, 7, 28)
    days = user_events(records, ["event_subject", "event_time"]).select("event_subject", utc_date(F.col("event_time")).alias("day")).distinct()
    follows = F.lead("day").over(Window.partitionBy("event_subject").orderBy("day"))
    leaves = [F.struct(F.least(F.date_add("day", n), follows).alias("event_date"), *[F.lit(-int(m == n)).alias(f"users_{m}d") for m in ranges]) for n in ranges]
    comes = F.struct(F.col("day").alias("event_date"), *[F.lit(1).alias(f"users_{n}d") for n in ranges])
    moves = days.select(F.array(comes, *leaves).alias("moves")).select(F.inline("moves"))
    by_day = moves.groupBy("event_date").agg(*[F.sum(f"users_{n}d").alias(f"users_{n}d") for n in ranges], F.max("users_1d").alias("any"))
    so_far = Window.orderBy("event_date")  # over one row per day
    counted = by_day.select("event_date", "any", *[F.sum(f"users_{n}d").over(so_far).alias(f"users_{n}d") for n in ranges])
    return counted.where("any = 1").drop("any")
