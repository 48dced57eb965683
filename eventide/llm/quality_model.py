"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text is cut into bins. Shallow trees, boosted in turn over
one feature after the other and then over the most useful pairs of features, add
up to one lookup table per feature and pair. A score is the sum of the table
entries of a text's bins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.labels import fold, labelled_texts
from eventide.sources.tables import read_table

FEATURES = (
    "log_words", "word_length", "distinct_words", "repeated_words", "repeated_lines", "line_words",
    "upper", "digits", "marks", "symbols", "non_ascii", "spaces",
)
BYTE_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "marks": b".,;:!?'\"()-", "symbols": b"#$%&*+/<=>@[\\]^_`{|}~", "non_ascii": bytes(range(128, 256)), "spaces": b" \t\n\r"}
CLASS_OF_BYTE = np.array([[b in members for members in BYTE_CLASSES.values()] for b in range(256)], float)
SAMPLE_ROWS = 20_000


def text_features(text: str | None) -> list[float]:
    """The features of one whole text, in the order of FEATURES; null and blank texts have zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, lines = len(words), [line for line in raw.split(b"\n") if line.strip()]
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ CLASS_OF_BYTE / len(raw)
    neighbours = sum(map(bytes.__eq__, words, words[1:]))
    return [np.log1p(n), len(raw) / n, len(set(words)) / n, neighbours / n, 1 - len(set(lines)) / len(lines), n / len(lines), *shares]


@dataclass
class AdditiveModel:
    """Bin edges per feature, and lookup tables for single features and for pairs."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        at = self.bins(x)
        total = np.full(len(x), self.intercept)
        for k, table in enumerate(self.tables):
            total += table[at[:, k]]
        for (a, b), table in self.pairs.items():
            total += table[at[:, a], at[:, b]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Best place to cut a row of bins in two, and what it gains."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if not len(left_g):
        return 0.0, 0
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    at = int(np.argmax(gains))
    return float(gains[at]), at + 1


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree of up to three leaves over one feature's bins, as one value per bin."""
    cuts = [_best_cut(g, h)[1]]
    sides = [(_best_cut(g[: cuts[0]], h[: cuts[0]]), 0), (_best_cut(g[cuts[0] :], h[cuts[0] :]), cuts[0])]
    (gain, at), start = max(sides)
    cuts = sorted({0, *cuts, *([start + at] if gain > 0 else []), len(g)})
    out = np.zeros(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1.0)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree over a grid of two features: a cut in the first, then one in the second on either side."""
    cut = _best_cut(g.sum(1), h.sum(1))[1]
    out = np.zeros(g.shape)
    for rows in (slice(0, cut), slice(cut, None)):
        side_g, side_h = g[rows].sum(0), h[rows].sum(0)
        at = _best_cut(side_g, side_h)[1]
        for columns in (slice(0, at), slice(at, None)):
            out[rows, columns] = side_g[columns].sum() / (side_h[columns].sum() + 1.0)
    return out


def fit_additive_model(x: np.ndarray, y: np.ndarray, max_bins: int = 32, rounds: int = 150, n_pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Fit the model to features ``x`` and labels ``y`` (0 or 1).

    Without rows every score is 0.5; with one label only, scores follow its share.
    """
    if not len(y):
        return AdditiveModel([np.empty(0)] * x.shape[1], tables=[np.zeros(1)] * x.shape[1])
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, max_bins + 1)[1:-1])) for column in x.T]
    prior = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(prior / (1 - prior))), [np.zeros(len(e) + 1) for e in edges])
    at, total = model.bins(x), np.full(len(y), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            g, h = slopes()
            step = rate * _tree(np.bincount(at[:, k], g, len(table)), np.bincount(at[:, k], h, len(table)))
            table += step
            total += step[at[:, k]]

    def grid(pair: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        shape = tuple(len(model.tables[k]) for k in pair)
        cell = at[:, pair[0]] * shape[1] + at[:, pair[1]]
        return tuple(np.bincount(cell, s, shape[0] * shape[1]).reshape(shape) for s in slopes())

    def use(pair: tuple[int, int]) -> float:
        g, h = grid(pair)
        step = _pair_tree(g, h)
        return float((2 * step * g - step * step * h).sum())

    for pair in sorted(combinations(range(x.shape[1]), 2), key=use, reverse=True)[:n_pairs]:
        model.pairs[pair] = np.zeros([len(model.tables[k]) for k in pair])
    for _ in range(rounds // 2):
        for pair, table in model.pairs.items():
            step = rate * _pair_tree(*grid(pair))
            table += step
            total += step[at[:, pair[0]], at[:, pair[1]]]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, learn: Column, max_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit the model on at most ``max_rows`` labelled documents of ``docs``."""

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"doc_id": part["doc_id"], "label": part["label"], "x": [text_features(t) for t in part["text"]]})

    sample = labelled_texts(docs, labels, "quality", learn, max_rows)
    rows = sorted(tuple(r) for r in sample.mapInPandas(measure, "doc_id long, label int, x array<double>").collect())
    return fit_additive_model(np.array([r[2] for r in rows]).reshape(-1, len(FEATURES)), np.array([r[1] for r in rows], float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The probability that a text is good; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES))))

    return score(text)


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with a column quality_score, the probability that a text is good; null texts count as empty."""
    return docs.withColumn("quality_score", quality_score(F.col("text"), model))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the labels of the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels"), ~held_out)
    scored = quality_scores(docs, model).withColumnRenamed("quality_score", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
