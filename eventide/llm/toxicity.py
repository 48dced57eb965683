"""Toxic sentences, learnt from labels of whole documents.

A document is toxic if one of its sentences is: the sentence probabilities are
combined by noisy-or, and the word weights behind them are fitted so that the
result agrees with the documents' labels. Afterwards the sentence scores show
where the offending passages are.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.labels import fold, labelled_texts
from eventide.sources.tables import read_table

SENTENCE_ENDS, STEMS, SLOTS, SAMPLE_ROWS = ".!?\n", (4, 6), 1 << 18, 6_000
#: Byte by byte: sentence ends become line ends, other ASCII marks spaces, capitals small letters.
PLAIN = bytes.maketrans(
    (string.punctuation + string.ascii_uppercase).encode(),
    ("".join("\n" if c in SENTENCE_ENDS else " " for c in string.punctuation) + string.ascii_lowercase).encode(),
)


def sentence_words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the words of a text and of their stems, and how many each sentence has.

    The first STEMS bytes of a word stand for its stem, so that inflected and
    compound words share what is learnt.
    """
    slots: list[int] = []
    lengths = []
    for sentence in (text or "").encode("utf-8", "replace").translate(PLAIN).split(b"\n"):
        words = sentence.split()
        pieces = words + [w[:n] for n in STEMS for w in words if len(w) > n]
        slots.extend(map(crc32, pieces))
        lengths.append(len(pieces))
    return np.array(slots, np.int64) % SLOTS, np.array(lengths, np.int64)


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of the given lengths, of which some may be 0."""
    ends = np.cumsum(lengths)
    total = np.concatenate(([0.0], np.cumsum(values)))
    return total[ends] - total[ends - lengths]


@dataclass
class SentenceModel:
    weights: np.ndarray
    bias: float

    def sentence_scores(self, slots: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + sums(self.weights[slots], lengths), -30, 30)))


def noisy_or(scores: np.ndarray) -> float:
    return float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum()))


def fit_sentence_model(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 120, rate: float = 0.15, sparse: float = 2e-4, least_docs: int = 3) -> SentenceModel:
    """Fit word weights by gradient steps on the documents' likelihood.

    Words in fewer than ``least_docs`` documents keep weight 0; ``sparse`` pulls
    the others towards it. Without documents every sentence scores almost 0.
    """
    model = SentenceModel(np.zeros(SLOTS), -6.0)
    if not len(bags):
        return model
    seen = np.zeros(SLOTS, np.int64)
    for own, _ in bags:
        seen[np.unique(own)] += 1
    known = [seen[own] >= least_docs for own, _ in bags]
    lengths = np.concatenate([sums(k, b[1]).astype(np.int64) for k, b in zip(known, bags)])
    sentences = np.array([len(b[1]) for b in bags])
    used, slots = np.unique(np.concatenate([b[0][k].astype(np.int32) for k, b in zip(known, bags)]), return_inverse=True)
    weights, bias = np.zeros(len(used)), -6.0
    m, v = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(bias + sums(weights[slots], lengths), -30, 30)))
        clean = np.exp(sums(np.log1p(-p), sentences))  # probability that no sentence is toxic
        pull = np.where(labels > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = np.repeat(pull, sentences) * p / len(bags)
        g = np.append(np.bincount(slots, np.repeat(slope, lengths), len(used)), slope.sum())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        step = rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-6)
        weights = weights - step[:-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparse / (np.sqrt(v[:-1] / (1 - 0.99**t)) + 1e-6), 0)
        bias -= step[-1]
    model.weights[used], model.bias = weights, float(bias)
    return model


def train_toxicity_model(docs: DataFrame, labels: DataFrame, learn: Column, max_rows: int = SAMPLE_ROWS) -> SentenceModel:
    """Fit the model on at most ``max_rows`` labelled documents of ``docs``."""

    def bag(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            bags = [sentence_words(t) for t in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "label": part["label"], "slots": [b[0].astype("<i4").tobytes() for b in bags], "lengths": [b[1].astype("<i4").tobytes() for b in bags]})

    sample = labelled_texts(docs, labels, "toxic", learn, max_rows)
    rows = sorted(tuple(r) for r in sample.mapInPandas(bag, "doc_id long, label int, slots binary, lengths binary").collect())
    return fit_sentence_model([tuple(np.frombuffer(part, "<i4") for part in r[2:]) for r in rows], np.array([r[1] for r in rows]))


def toxicity_scores(docs: DataFrame, model: SentenceModel, flag_at: float = 0.5) -> DataFrame:
    """doc_id, score and offending of every document.

    ``score`` is the noisy-or of its sentence scores; ``offending`` lists the
    sentences that score ``flag_at`` or more as (start, length, score), in bytes
    of the text's UTF-8 form. Null and empty texts have one empty sentence.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    def judge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local = SentenceModel(weights.value, bias)
        for part in parts:
            scores, found = [], []
            for text in part["text"]:
                own = local.sentence_scores(*sentence_words(text))
                scores.append(noisy_or(own))
                found.append([])
                if len(flagged := np.flatnonzero(own >= flag_at)):
                    raw = (text or "").encode("utf-8", "replace").translate(PLAIN).split(b"\n")
                    sizes = np.array([len(s) for s in raw])
                    starts = np.cumsum(sizes + 1) - sizes - 1
                    found[-1] = [(int(starts[k]), int(sizes[k]), float(own[k])) for k in flagged]
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": scores, "offending": found})

    schema = "doc_id long, score double, offending array<struct<start: long, length: long, score: double>>"
    return docs.select("doc_id", "text").mapInPandas(judge, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = train_toxicity_model(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )
