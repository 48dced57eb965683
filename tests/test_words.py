"""Word counts split at single spaces."""

from __future__ import annotations

from conftest import make_records
from eventide.operators.words import record_word_counts

COMPOSED = "café"
DECOMPOSED = "café"


def test_words(spark):
    # Made-up text values.
    values = ["a  b ", " a", "", None, "x\ty", f"{COMPOSED} {DECOMPOSED} {COMPOSED} Ünit ünit"]
    records = make_records(spark, [(0, i, v) for i, v in enumerate(values)] + [(0, 0, "a  b ")], topic="text")
    got = {r["word"]: r["count"] for r in record_word_counts(records).collect()}
    assert got == {"a": 2, "b": 1, "x\ty": 1, COMPOSED: 2, DECOMPOSED: 1, "Ünit": 1, "ünit": 1}
