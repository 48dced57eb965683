"""Business predicates over decoded events.

Comparisons are exact: case, white space and full-width forms count, and a
null never matches (the predicate is null or false, never true).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide import settings


def successful_login(
    event_id: str = settings.LOGIN_EVENT, success: str = settings.LOGIN_SUCCESS
) -> Column:
    """A login event whose result member ``extend7`` reports success."""
    return (F.col("event_id") == F.lit(event_id)) & (F.col("extend7") == F.lit(success))


def successful_signup(
    event_id: str = settings.SIGNUP_EVENT,
    primary: tuple[str, ...] = settings.SIGNUP_SUCCESS_PRIMARY,
    secondary: tuple[str, ...] = settings.SIGNUP_SUCCESS_SECONDARY,
) -> Column:
    """A sign-up event with a success marker in either target column."""
    marked = F.col("event_target_spare1").isin(*primary) | F.col("event_target_spare2").isin(*secondary)
    return (F.col("event_id") == F.lit(event_id)) & marked
