"""Each job with a DuckDB statement beside its code gives the same rows."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

import eventide
import oracle_compare
from eventide import jobs

STATEMENTS = sorted(Path(eventide.__file__).parent.rglob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("statement", STATEMENTS, ids=lambda p: p.stem)
def test_job_matches_statement(spark, data_root, folder, statement):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    job = getattr(jobs, statement.stem)
    assert oracle_compare.diff(job(spark, tables), tables, statement.read_text()) == ""
