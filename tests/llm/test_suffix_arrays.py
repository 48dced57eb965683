import hashlib
import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from repeats import repeated

from eventide.llm import suffix_arrays
from eventide.llm.passages import copied_documents
from eventide.llm.suffix_arrays import common_prefixes, document_byte_repeats, remove_repeated_bytes, suffix_array


def expected(rows):
    docs = [(i, (t or "").encode()) for i, t in rows]
    gone = repeated(docs, 50)
    spans = lambda mask: sum(b and not a for a, b in zip([False, *mask], mask))
    return {i: (len(b), sum(gone[i]), spans(gone[i]), bytes(x for x, g in zip(b, gone[i]) if not g)) for i, b in docs}


@pytest.mark.parametrize("symbols", [1, 2, 3, 200])
def test_suffix_array(symbols):
    pick = np.random.default_rng(symbols)
    for n in (1, 2, 3, 7, 60, 900):
        for text in (pick.integers(0, symbols, n), np.tile(pick.integers(0, symbols, 9), n // 9 + 1)):
            order = suffix_array(text)
            assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:].tolist())
            got = common_prefixes(text, order, np.full(len(text), len(text)))[order]
            own = text.tolist()
            for a, b, length in zip(order, order[1:], got[1:]):
                assert own[a : a + length] == own[b : b + length] and (a + length == len(own) or b + length == len(own) or own[a + length] != own[b + length])


def test_memory_of_a_shard():
    """As many made-up passages as are compared at once take little memory."""
    letters = np.random.default_rng(1).integers(97, 100, (suffix_arrays.SHARD_BYTES // 80, 80), np.uint8)
    pieces = [row.tobytes() for row in letters]
    tracemalloc.start()
    suffix_arrays.resolve_bytes(pieces, np.arange(len(pieces)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6


def test_copies_among_rows_that_share_an_id(spark):
    """Made-up texts: the second document has a copy and a text of its own."""
    base, other = "ab c" * 30, "xyz " * 30
    rows = [(1, base), (2, base), (2, other), (3, base), (3, base), (4, other), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in copied_documents(docs).collect()) == [3, 4]
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeated_bytes(docs).collect()) == [(1, 0), (2, 0), (2, 120), (3, 120), (3, 120), (4, 120), (5, 0)]


def odd_rows():
    """Texts made up for the test: copies, edited copies, shared lines, repetition, zero bytes."""
    pick = random.Random(4)
    letters = lambda n: "".join(pick.choice("abc é\x00\n") for _ in range(n))
    base, line = letters(700), letters(54)
    rows = [(1, None), (2, ""), (3, base), (4, base), (5, "a" * 400), (6, "a" * 49), (7, "a" * 50), (8, "é" * 25), (9, "xé" * 40)]
    for k in range(20, 60):
        at = pick.randrange(600)
        rows.append((k, base[:at] + letters(k % 9) + base[at + k % 7 :]))
    rows += [(k, letters(k) + line + letters(k % 40)) for k in range(60, 120)]
    return [*rows, (121, letters(300_000) + line)]


def results(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()}


def test_odd_rows(spark, monkeypatch):
    rows = odd_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, piece string").repartition(5)
    assert results(remove_repeated_bytes(docs)) == expected(rows)
    monkeypatch.setattr(suffix_arrays, "BYTES", replace(suffix_arrays.BYTES, split_above=20))
    assert results(remove_repeated_bytes(docs)) == expected(rows)
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_documents(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()]
    want = {i: (*found, hashlib.sha256(kept).hexdigest()) for i, (*found, kept) in expected(rows).items()}
    assert {r.doc_id: tuple(r)[1:] for r in document_byte_repeats(spark, f"{data_root}/odd").collect()} == want
