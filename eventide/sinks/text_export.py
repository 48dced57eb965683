"""Raw lines written as text into a folder named for the run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame


def run_date_today() -> str:
    """Today's UTC date as ``yyyy-MM-dd``."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")


def export_dated_text(lines: DataFrame, base: str, run_date: str | None = None) -> str:
    """Write every line unchanged, one per text line, into ``base/run_date``.

    The folder must not exist yet: an export never replaces an earlier one.
    Returns the folder written.
    """
    path = f"{base.rstrip('/')}/{run_date or run_date_today()}"
    lines.select("value").write.mode("errorifexists").option("lineSep", "\n").text(path)
    return path
