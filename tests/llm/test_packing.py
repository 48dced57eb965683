import os
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from eventide.llm.packing import CAPACITY, best_fit, crossover, pack, packed_documents, read_vocabulary, token_bytes, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def assert_gapless(rows):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= CAPACITY
    return len(sequences)


def test_cached_words_equal_whole_texts():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    # Texts made up for the test.
    for text in ["It's  O'Neil's\t42nd\x0b café café ́x ab<|endoftext|>cd <|startoftext|>", "ΑΣ σ b c\x1cd\x85e", "", "a\n\n...b'll !!?​", "日本語 テスト İI ﬁ"]:
        assert np.frombuffer(token_bytes(text, read_vocabulary()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_documents(spark, data_root):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for part in ("sf0.001", "odd"):
        docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/{part}/documents.parquet").collect()}
        rows = packed_documents(spark, f"{data_root}/{part}").collect()
        own = defaultdict(list)
        for r in rows:
            own[r.doc_id].append(r)
        total = 0
        for doc_id, text in docs.items():
            ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
            total += len(ids)
            pieces = [ids[k : k + CAPACITY] for k in range(0, len(ids), CAPACITY)]
            expected = [(k, k * CAPACITY, len(p), crc32(np.array(p, "<u4").tobytes())) for k, p in enumerate(pieces)]
            assert [(r.piece, r.start, r.length, r.ids_crc32) for r in sorted(own[doc_id], key=lambda r: r.piece)] == expected
        assert assert_gapless(rows) <= 1.01 * total / CAPACITY + 1


def test_odd_pieces(spark):
    schema = "doc_id long, piece int, length long, id string"
    rows = [(None, 0, 5, "a"), (1, 0, 4096, "b"), (1, 0, 4096, "b"), *((k, 0, 3000, "c") for k in range(2, 9000))]
    got = pack(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == len(rows) and assert_gapless({(r.doc_id, r.piece): r for r in got}.values()) == 8999
    assert pack(spark.createDataFrame([], schema)).count() == 0
    assert token_pieces(spark.createDataFrame([], "doc_id long, text string"), read_vocabulary()).count() == 0


def test_crossover_keeps_every_item_once():
    random = np.random.default_rng(3)
    sizes = random.integers(1, 60, 200).tolist()
    mother, father = (best_fit(best_fit([], order[:80], sizes, 100), order[80:], sizes, 100) for order in (random.permutation(200).tolist() for _ in range(2)))
    child = crossover(mother, father, sizes, 100, random)
    assert sorted(i for own in child for i in own) == list(range(200)) and all(sum(sizes[i] for i in own) <= 100 for own in child)
