import random

from tokenizers import Tokenizer

from eventide.llm.token_counts import TokenCounter, document_lengths, read_vocabulary, token_counts


def expected(texts):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_counts_with_and_without_known_pieces():
    """Random texts made up for the test, of white space, marks, digits and letters of old and new scripts."""
    pick = random.Random(3)
    signs = [*"ab'stll 09.!\n\t  ", " ", "\u0085", "\x1c", "é", "中", "Ж", "²", "½", "ก", "́", "՘", "꟎", "𞤀", "<|endoftext|>", " the", "'re"]
    texts = ["".join(pick.choices(signs, k=pick.randrange(40))) for _ in range(4000)]
    counter = TokenCounter(read_vocabulary(), {" the": 1, "a": 1})
    want = expected(texts)
    assert [counter.count(t) for t in texts] == want == [counter.count(t) for t in texts]


def test_odd_rows(spark):
    """Rows made up for the test: no text, no id, the same id twice, an id that no floating-point number holds."""
    texts = [None, "", " ", "x" * 200_000, "word " * 50_000, "a<|endoftext|>b", "𝄞"]
    rows = [(i, t, 9) for i in (None, 5, 5, 2**60 + 1) for t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    want = [(i, len((t or "").encode()), n) for (i, t, _), n in zip(rows, expected(texts) * 4)]
    vocabulary = read_vocabulary()
    assert sorted(map(repr, map(tuple, token_counts(docs, vocabulary).collect()))) == sorted(map(repr, want))
    assert token_counts(docs.limit(0), vocabulary).count() == 0


def test_documents(spark, data_root):
    for part in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root}/{part}/documents.parquet").select("doc_id", "text").collect()
        want = {r.doc_id: (len((r.text or "").encode()), n, n > 1024) for r, n in zip(docs, expected([r.text for r in docs]))}
        assert {r.doc_id: tuple(r)[1:] for r in document_lengths(spark, f"{data_root}/{part}").collect()} == want
