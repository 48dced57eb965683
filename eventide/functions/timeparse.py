"""Parsing of event time text.

Accepted forms: ``yyyy-MM-dd``, then ``T`` or one space, then ``HH:mm:ss`` (a
valid calendar date and time of day), an optional fraction of 1 to 6 digits,
and an optional zone ``Z`` or ``+HH:MM`` / ``-HH:MM`` (within the ±18:00 range
of real zone offsets). Text without a zone is UTC; zoned text is converted
to UTC. Anything else parses to null, so callers can tell "absent" (null in,
null out) from "bad" (text in, null out).

The strict pattern is checked first; text that passes is handed to Spark's
own string-to-timestamp cast with an explicit zone (``Z`` added when there
is none), which validates the calendar date and does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text match; \z (not $) so that a trailing line break is rejected.
TIME_TEXT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?\z"
)


def _has_zone(text: Column) -> Column:
    # Only called on text that matched the pattern, whose zone, if any, ends it.
    return (F.substring(text, -1, 1) == F.lit("Z")) | F.substring(text, -6, 1).isin("+", "-")


def parse_event_time(text: Column) -> Column:
    """Timestamp of an accepted time text, else null."""
    zoned = F.when(_has_zone(text), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(TIME_TEXT_PATTERN), zoned.try_cast("timestamp"))


def parse_known_time(text: Column) -> Column:
    """As ``parse_event_time``, also for forms that some senders use: 2026/03/05 10:00:00, 05-03-2026 10:00 and ten digits of seconds."""
    slashed = F.when(text.rlike(r"^\d{4}/\d\d/\d\d \d\d:\d\d:\d\d\z"), F.translate(text, "/", "-"))
    day_first = F.when(
        text.rlike(r"^\d\d-\d\d-\d{4} \d\d:\d\d\z"), F.regexp_replace(text, r"^(\d\d)-(\d\d)-(\d{4}) (.*)$", r"$3-$2-$1 $4:00")
    )
    seconds = F.when(text.rlike(r"^\d{10}\z"), F.timestamp_seconds(text.try_cast("long")))
    return F.coalesce(parse_event_time(F.coalesce(slashed, day_first, text)), seconds)
