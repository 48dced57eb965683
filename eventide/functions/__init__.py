"""Column expressions shared by the operators; all are built-in Spark functions."""

from eventide.functions.dates import utc_date
from eventide.functions.predicates import successful_login, successful_signup
from eventide.functions.text import payload_text
from eventide.functions.timeparse import parse_event_time

__all__ = ["utc_date", "successful_login", "successful_signup", "payload_text", "parse_event_time"]
