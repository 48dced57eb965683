import hashlib
import random
import re
from dataclasses import replace

import numpy as np
from repeats import repeated

from eventide.llm import suffix_automaton
from eventide.llm.suffix_automaton import SuffixAutomaton, document_word_repeats, remove_repeated_words


def expected(rows):
    docs = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    gone = repeated(docs, 50)
    return {i: (len(w), sum(gone[i]), " ".join(x for x, g in zip(w, gone[i]) if not g)) for i, w in docs}


def odd_rows():
    """Texts made up for the test: copies, edited copies, shared passages, repetition."""
    pick = random.Random(5)
    word = lambda: pick.choice("ab cd é f! \x1cg h\xa0i j k".split(" ")) + str(pick.randrange(12))
    base, passage = [word() for _ in range(400)], [word() for _ in range(60)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, " ".join(base)), (5, "\n".join(base)), (6, "same " * 300), (7, "same " * 49), (8, "same " * 50)]
    for k in range(20, 70):
        edited = list(base)
        for _ in range(k % 5):
            edited[pick.randrange(400)] = word()
        rows.append((k, " ".join(edited)))
    rows += [(k, " ".join([word() for _ in range(20)] + passage[: 45 + k % 16] + [word() for _ in range(k % 40)])) for k in range(70, 140)]
    return [*rows, (141, " ".join(word() for _ in range(60_000)) + " " + " ".join(passage))]


def results(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in df.collect()}


def test_odd_rows(spark, monkeypatch):
    rows = odd_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, anchor string").repartition(5)
    assert results(remove_repeated_words(docs)) == expected(rows)
    monkeypatch.setattr(suffix_automaton, "WORDS", replace(suffix_automaton.WORDS, split_above=20))
    assert results(remove_repeated_words(docs)) == expected(rows)
    assert remove_repeated_words(docs.limit(0)).count() == 0


def test_automaton_owners():
    automaton = SuffixAutomaton()
    automaton.add(list("abcbc"), 3)
    automaton.add(list("xbcbcy"), 5)
    assert automaton.owners(list("zbcbcyabc"), 3).tolist() == [-1, 3, 3, 5, -1, -1, 3]


def test_documents(spark, data_root):
    for part in ("sf0.01", "odd"):
        rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{part}/documents.parquet").select("doc_id", "text").collect()]
        want = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, (n, gone, kept) in expected(rows).items()}
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in document_word_repeats(spark, f"{data_root}/{part}").collect()} == want
