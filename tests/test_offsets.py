"""Offset ranges, the ledger and start positions."""

from __future__ import annotations

from conftest import make_records
from eventide.operators import offsets
from eventide.schemas import LEDGER_SCHEMA


def _ledger(spark):
    rows = [
        ("t", 0, "g", 5), ("t", 1, "g", 9), ("t", 2, "g", None),
        ("t", 0, "other", 1), ("u", 0, "g", 3),
    ]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_lookup(spark):
    got = {(r["partition"], r["offset"]) for r in offsets.ledger_lookup(_ledger(spark), "g", "t").collect()}
    assert got == {(0, 5), (1, 9), (2, 0)}
    assert offsets.ledger_lookup(_ledger(spark), "G", "t").count() == 0


def test_ranges_have_gaps_and_copies(spark):
    records = make_records(spark, [(0, 5, "a"), (0, 6, "b"), (0, 8, "c"), (0, 8, "c")], topic="t")
    (row,) = offsets.batch_offset_ranges(records).collect()
    assert (row["from_offset"], row["until_offset"], row["record_count"]) == (5, 9, 3)
    assert offsets.batch_record_count(records).first()[0] == 3
    assert offsets.batch_record_count(records.limit(0)).first()[0] == 0


def test_same_result_as_frame_upsert(spark):
    records = make_records(spark, [(0, 5, "a"), (3, 1, "b")], topic="t")
    out = offsets.ledger_upsert(_ledger(spark), offsets.batch_offset_ranges(records), "g")
    got = {(r["topic"], r["partition"], r["groupid"]): r["offset"] for r in out.collect()}
    assert got[("t", 0, "g")] == 6 and got[("t", 3, "g")] == 2 and len(got) == 6


def test_start_positions_and_resume(spark):
    records = make_records(spark, [(0, 4, "a"), (0, 5, "b"), (0, 9, "c"), (2, 7, "d"), (3, 20, "e")], topic="t")
    starts = {r["partition"]: (r["start_offset"], r["origin"]) for r in
              offsets.start_positions(records, _ledger(spark), "g", "t").collect()}
    assert starts == {0: (5, "ledger"), 1: (9, "ledger"), 2: (0, "ledger"), 3: (20, "earliest")}
    fresh = {r["partition"]: (r["start_offset"], r["origin"]) for r in
             offsets.start_positions(records, _ledger(spark), "new", "t").collect()}
    assert fresh == {0: (10, "latest"), 2: (8, "latest"), 3: (21, "latest")}
    # A group with no stored position starts after the archive: nothing is replayed.
    assert offsets.from_start_positions(records, offsets.start_positions(records, _ledger(spark), "new", "t")).count() == 0
    resumed = offsets.from_start_positions(records, offsets.start_positions(records, _ledger(spark), "g", "t"))
    assert sorted((r["partition"], r["offset"]) for r in resumed.collect()) == [(0, 5), (0, 9), (2, 7), (3, 20)]
    lag = {r["partition"]: (r["end_offset"], r["records_behind"]) for r in
           offsets.consumer_lag(records, offsets.start_positions(records, _ledger(spark), "g", "t")).collect()}
    assert lag == {0: (10, 2), 1: (None, 0), 2: (8, 1), 3: (21, 1)}


def test_subscription_start_offsets(spark, monkeypatch):
    from eventide.streaming import positions

    ledger = spark.createDataFrame([("t", 10, "g", 5), ("t", 2, "g", None), ("gone", 0, "g", 7)], "topic string, partition int, groupid string, offset long")
    records = make_records(spark, [(2, 9, "x"), (3, 1, "x")], topic="t")
    documents = offsets.subscription_start_offsets(ledger, records)
    got = {r["topic"]: r["starting_offsets"] for r in documents.collect()}
    assert got == {"t": '{"t":{"2":0,"3":-2,"10":5}}', "gone": '{"gone":{"0":7}}'}
    monkeypatch.setattr(positions, "read_record_stream", lambda spark, **options: options)
    start = lambda group: positions.resumed_subscription(documents, group, "t", "broker:9092")["starting_offsets"]
    assert (start("g"), start("new")) == (got["t"], "latest")
