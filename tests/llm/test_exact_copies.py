import hashlib
import re
from collections import defaultdict

from eventide.llm.exact_copies import document_copies, exact_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}


def test_decisions_on_odd_rows(spark):
    long = "x y" * 50_000
    rows = [(1, "a b"), (2, "ab"), (3, "a\tb "), (4, None), (5, ""), (6, " \n"), (7, "a b"), (8, long), (9, long + "!"), (10, long), (11, "ba")]
    docs = spark.createDataFrame([(i, t, "en", 7) for i, t in rows], "doc_id long, text string, digest string, group_size int")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies(docs).collect()}
    assert got == expected(rows)


def test_empty_table_and_null_id(spark):
    schema = "doc_id long, text string"
    assert exact_copies(spark.createDataFrame([], schema)).count() == 0
    got = exact_copies(spark.createDataFrame([(None, "a"), (3, "a")], schema)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {(None, 3, 2), (3, 3, 2)}


def test_documents(spark, data_root):
    for part in ("sf0.01", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{part}/documents.parquet").select("doc_id", "text").collect()]
        got = document_copies(spark, f"{data_root}/{part}").collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == expected(rows)
        digests = {i: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", t or "").encode()).hexdigest() for i, t in rows}
        assert {r.doc_id: r.text_sha256 for r in got} == digests and len(got) == len(rows)


def test_one_row_per_document(spark, tmp_path):
    rows = [(None, "a"), (None, "a "), (None, "b"), (3, "a"), (4, "c"), (4, "c"), (4, "d")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = {hashlib.sha256(t.encode()).hexdigest(): t for t in "abcd"}
    got = [(r.doc_id, digest[r.text_sha256], r.keep_id, r.group_size, r.kept) for r in document_copies(spark, str(tmp_path)).collect()]
    want = [
        (None, "a", None, 3, True), (None, "a", None, 3, False), (3, "a", None, 3, False), (None, "b", None, 1, True),
        (4, "c", 4, 2, True), (4, "c", 4, 2, False), (4, "d", 4, 1, True),
    ]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
