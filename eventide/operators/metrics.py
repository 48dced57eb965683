"""Daily event metrics over decoded events.

Both aggregates are plain ``groupBy`` aggregations: Spark combines map-side,
so a hot day or kind never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.dates import utc_date
from eventide.functions.predicates import successful_login, successful_signup
from eventide.operators.envelope import accepted_events

EVENT_COUNT_FIELDS = ["event_theme", "event_id", "event_time"]
LOGIN_SIGNUP_FIELDS = [
    "event_id", "event_time", "extend7", "event_target_spare1", "event_target_spare2",
]


def timed_events(events: DataFrame) -> DataFrame:
    """Events that have an event time."""
    return events.where(F.col("event_time").isNotNull())


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Events per UTC day, theme and kind; events without a time are left out.

    Themes and kinds are grouped exactly as decoded, and a null theme or kind
    is a group of its own.
    """
    return (
        timed_events(events)
        .groupBy(utc_date(F.col("event_time")).alias("event_date"), "event_theme", "event_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def daily_login_signup(events: DataFrame) -> DataFrame:
    """Successful logins and sign-ups per UTC day, in one pass.

    Every event counts towards its day, so a day with events but no matches
    gives zeros, and events without a time form the null day.
    """
    return events.groupBy(utc_date(F.col("event_time")).alias("event_date")).agg(
        F.count_if(successful_login()).alias("login_on_num"),
        F.count_if(successful_signup()).alias("sign_up_num"),
    )


def record_event_counts(records: DataFrame) -> DataFrame:
    """``daily_event_counts`` straight from records, decoding only the members it needs."""
    return daily_event_counts(accepted_events(records, EVENT_COUNT_FIELDS))


def record_login_signup(records: DataFrame) -> DataFrame:
    """``daily_login_signup`` straight from records, decoding only the members it needs."""
    return daily_login_signup(accepted_events(records, LOGIN_SIGNUP_FIELDS))


def late_event_summary(records: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC event day: timed events, those that arrived late, and the largest delay.

    An event is late when its record was produced more than
    ``late_after_seconds`` after its event time. The counters take late
    events into their own day; this report shows how far back they reach.
    """
    events = accepted_events(records, ["event_time"], carry=["timestamp"])
    delay = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time"))) / F.lit(1_000_000)
    return (
        timed_events(events)
        .groupBy(utc_date(F.col("event_time")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(delay > F.lit(late_after_seconds)).alias("late_events"),
            F.max(F.floor(delay)).cast("long").alias("max_delay_seconds"),
        )
    )
