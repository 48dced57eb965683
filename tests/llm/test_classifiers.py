import numpy as np
import pytest

from eventide.llm.quality_model import FEATURES, document_quality, fit_additive_model, quality_scores, text_features
from eventide.llm.toxicity import document_toxicity, fit_sentence_model, noisy_or, sentence_words, toxicity_scores

ODD = [(1, None, 3), (2, "", 3), (3, " \n\n", 3), (4, "a" * 300_000, 3), (5, "é😀 \x00 b.", 3), (5, "é😀 \x00 b.", 3), (None, "x", None)]


def ranking(scores, labels):
    """Share of pairs of a good and a bad row that the scores put in the right order."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2


@pytest.mark.parametrize(("job", "label", "least"), [(document_quality, "quality", 0.97), (document_toxicity, "toxic", 0.95)])
def test_held_out_ranking(spark, data_root, job, label, least):
    tables = f"{data_root}/sf0.1"
    rows = job(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where(f"held_out and {label} is not null").toPandas()
    assert ranking(rows["score"].to_numpy(), rows[label].to_numpy()) >= least
    assert ((rows["predicted"] == rows[label]).mean()) >= 0.95


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).normal(size=(4000, 4))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = fit_additive_model(x[:3000], y[:3000])
    assert (0, 1) in model.pairs and ranking(model.score(x[3000:]), y[3000:]) > 0.95


def test_sentence_model_finds_the_sentence():
    # Sentences made up for the test.
    texts = [f"word{k % 7} here. {'you vile thing' if k % 4 == 0 else 'you nice thing'}! end{k % 5}" for k in range(400)]
    model = fit_sentence_model([sentence_words(t) for t in texts], np.array([k % 4 == 0 for k in range(400)]))
    scores = [model.sentence_scores(*sentence_words(t)) for t in texts[:2]]
    assert scores[0].argmax() == 1 and noisy_or(scores[0]) > 0.9 and noisy_or(scores[1]) < 0.1


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score int")
    empty = fit_additive_model(np.empty((0, len(FEATURES))), np.empty(0))
    assert [r.quality_score for r in quality_scores(docs, empty).collect()] == [0.5] * len(ODD)
    assert text_features(None) == text_features(" \n") and np.isfinite(text_features("a" * 300_000)).all()
    got = toxicity_scores(docs, fit_sentence_model([], np.empty(0))).collect()
    assert len(got) == len(ODD) and all(0 <= r.score < 0.5 for r in got)
    assert toxicity_scores(docs.limit(0), fit_sentence_model([], np.empty(0))).count() == 0


def test_odd_tables(spark, data_root):
    n = spark.read.parquet(f"{data_root}/odd/documents.parquet").count()
    assert document_quality(spark, f"{data_root}/odd").count() == document_toxicity(spark, f"{data_root}/odd").count() == n
