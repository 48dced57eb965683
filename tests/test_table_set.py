"""Tables that change together: batches once, no look at history, small files merged beside readers and writers."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import make_records
from eventide import jobs
from eventide.sinks import SnapshotTable

SCHEMA = "topic string, partition int, offset long"


def _positions(spark, *offsets):
    return spark.createDataFrame([("t", 0, o) for o in offsets], SCHEMA)


def test_empty_replacement_reads_as_empty(spark, work_dir):
    table = SnapshotTable(spark, work_dir, _positions(spark).schema)
    assert not table.written() and table.read().count() == 0
    for rows in (_positions(spark, 1, 2), _positions(spark), _positions(spark, 3)):
        table.replace(rows)
        assert table.written() and table.read().count() == rows.count()


def test_backfill_that_leaves_no_rows(spark, data_root, work_dir):
    """Both counters of the repair, first for some days, then for days that cover all that is stored."""
    tables = os.path.join(data_root, "sf0.001")
    login = SnapshotTable(spark, f"{work_dir}/counter_backfill/login_signup_day", spark.read.parquet(f"{tables}/login_signup_day.parquet").schema)
    jobs.counter_backfill(spark, tables, work_dir=work_dir)
    days = F.col("event_date").between(F.lit("2026-03-01").cast("date"), F.lit("2026-03-28").cast("date"))
    rows = lambda df: sorted(map(repr, df.collect()))
    stored = spark.read.parquet(f"{tables}/login_signup_day.parquet")
    assert rows(login.read()) == rows(stored.where(~days).unionAll(jobs.daily_login_signup(spark, tables).where(days)))

    empty = f"{work_dir}/no-records"
    make_records(spark, []).write.parquet(f"{empty}/event_records.parquet")
    assert jobs.counter_backfill(spark, empty, "2020-01-01", "2030-01-01", work_dir=work_dir).count() == 0
    assert login.read().count() == 0
