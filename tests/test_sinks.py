"""Text round trips and table maintenance."""

from __future__ import annotations

import datetime as dt
from eventide.sinks.text_export import export_dated_text
from eventide.sources import read_text_lines

S = "\u0001"


def test_dated_export_round_trip(spark, work_dir):
    # Made-up extract lines, bad ones included.
    lines = ["a" + S + "b" + S, "", '"quoted' + S + 'line"', "ends in cr\r", "a" + S + "b" + S, "中文" + S + "\\N"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    path = export_dated_text(df, work_dir, "2026-03-05")
    assert path.endswith("/2026-03-05")
    back = sorted(r["value"] for r in read_text_lines(spark, path).collect())
    assert back == sorted(lines)


def test_text_lines_keep_carriage_return(spark, work_dir):
    target = f"{work_dir}/extract.txt"  # a made-up extract file
    with open(target, "wb") as fh:
        fh.write("x\u0001y\r\n\nlast".encode("utf-8"))
    assert [r["value"] for r in read_text_lines(spark, target).collect()] == ["x\u0001y\r", "", "last"]
