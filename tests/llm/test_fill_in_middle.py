import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from eventide.llm.fill_in_middle import UnitBlocks, document_examples, fill_in_middle, restored


@pytest.mark.parametrize("unit", [None, r"\S+\s*", r"[a-c]+", r"(?s).{1,7}"])
def test_ends_of_units(unit):
    pick = random.Random(5)
    pattern = re.compile(unit) if unit else None
    for size in (0, 1, 7, 8, 9, 63, 64, 65, 500):
        text = "".join(pick.choice("abc  d\n𝄞é") for _ in range(size))
        starts = [m.start() for m in re.finditer(unit or "(?s).", text)]
        blocks = UnitBlocks(text, pattern, block=8)
        assert blocks.n_units == len(starts)
        ends = [0, *starts[1:], len(text)] if starts else [len(text)]
        assert [blocks.end_of(k) for k in range(len(ends))] == ends


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    n, sha = len(text), lambda s: hashlib.sha256(s.encode()).hexdigest()
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return (doc_id, n, "plain", None, None, sha(text), sha(text))
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    spm = h[3] % 100 < 20
    output = f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}" if spm else f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
    return (doc_id, n, "spm" if spm else "psm", a, b - a, sha(output), sha(text))


def test_documents(spark, data_root):
    for part in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root}/{part}/documents.parquet").select("doc_id", "text").collect()
        got = document_examples(spark, f"{data_root}/{part}")
        assert sorted(map(tuple, got.collect())) == sorted(expected(*r) for r in docs)


def test_odd_rows(spark):
    """Texts made up for the test: missing, tiny, with halves of marks, whole marks and characters outside the basic plane."""
    texts = [None, "", "x", "<P", "S>", "<<S", "a<M>b", "𝄞" * 3000, "<P" * 40, ">" * 40]
    rows = [(i, t, "clash") for i in [None, 2**60 + 1, *range(60)] for t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    for unit in (None, r"\S\s*"):
        made = fill_in_middle(docs, unit).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
        assert sorted((str(r.doc_id), r.back) for r in made) == sorted((str(i), t or "") for i, t, _ in rows)
        assert {r.form for r in made} == {"plain", "psm", "spm"}
        assert all(r.form == "plain" for r in made if r.back in ("", "a<M>b"))
    assert fill_in_middle(docs.limit(0)).count() == 0
