from __future__ import annotations

import datetime as dt
import os

import pytest

from eventide.schemas import RECORD_SCHEMA
from eventide.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("work")
    session = build_session(
        "local[4]",
        app_name="eventide-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(work),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def work_dir(tmp_path) -> str:
    return str(tmp_path)


_BASE_TIME = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def make_records(spark, rows, topic: str = "app_events"):
    """Records in the source schema from (partition, offset, value) triples.

    ``value`` may be text (stored as UTF-8), bytes, or None.
    """
    data = []
    for partition, offset, value in rows:
        raw = value.encode("utf-8") if isinstance(value, str) else value
        data.append((None, raw, topic, partition, offset, _BASE_TIME, 0))
    return spark.createDataFrame(data, RECORD_SCHEMA)
