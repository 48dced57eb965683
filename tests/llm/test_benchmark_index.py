import hashlib
import re

from eventide.llm.benchmark_index import WINDOW, contamination, document_contamination, find_phrase, index_words
import numpy as np


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    phrases = {}
    for item_id, text in items:
        own = words(text)
        for k in range(max(1, len(own) - WINDOW + 1) if own and item_id is not None else 0):
            phrases.setdefault(tuple(own[k : k + WINDOW]), set()).add(item_id)
    out, sizes = {}, {len(p) for p in phrases}
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(own) - n + 1):
                if ids := phrases.get(tuple(own[k : k + n])):
                    found |= ids
                    hit.update(range(k, k + n))
        out[doc_id] = (len(own), len(hit), sorted(found))
    return out


def test_odd_rows(spark):
    # Texts made up for the test.
    item = "One two three, FOUR five six seven eight nine ten eleven twelve"
    docs = [(1, f"x {item} y"), (2, item.replace("five", "5")), (3, None), (4, ""), (5, "Zé 9"), (6, "a Zé\n9 b " * 3), (7, "one two three four five six"), (8, "seven eight nine ten eleven twelve"), (9, "w " * 60_000 + item), (10, "three FOUR x five six seven eight nine ten eleven twelve")]
    items = [(1, item), (2, item), (3, "zé 9"), (4, None), (5, "!"), (None, "w w"), (12, item), (12, item)]
    got = contamination(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, hits int"), spark.createDataFrame(items, "item_id long, text string"))
    rows = {r.doc_id: r for r in got.collect()}
    assert {k: (r.n_words, r.n_hit, r["items"]) for k, r in rows.items()} == expected(docs, items)
    assert rows[10].near_items == [1, 2, 12] and rows[2].near_items == []


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r.n_hit for r in contamination(one, none.withColumnRenamed("doc_id", "item_id")).collect()] == [0]


def test_near_phrase():
    postings = {0: np.array([5, 50]), 1: np.array([7, 51]), 2: np.array([8, 52])}
    assert [x.tolist() for x in find_phrase(postings, (0, 1, 2), 2)] == [[5, 50], [1, 0]]
    assert index_words("A-b C1\x00é") == [b"a", b"b", b"c1", "é".encode()]


def test_documents(spark, data_root):
    for part in ("sf0.01", "odd"):
        read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{data_root}/{part}/{name}.parquet").select(key, "text").collect()]
        rows = document_contamination(spark, f"{data_root}/{part}").collect()
        want = expected(read("documents", "doc_id"), read("benchmark", "item_id"))
        sha = lambda ids: hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == {k: (n, h, len(i), sha(i), h > 0) for k, (n, h, i) in want.items()}
        assert any(r.contaminated for r in rows)
