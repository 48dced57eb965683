from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm.storage import numbered


def test_stages(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, tables).cache()
        assert after.columns == docs.columns and 0 < after.count() < before.count(), name
        assert after.join(before, "doc_id", "left_anti").isEmpty()
        if name == "quality classifier":
            kept = after.join(labels, "doc_id").agg(F.avg("quality")).first()[0]
            assert kept > 0.97
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, tables)
    assert packed.select("doc_id").distinct().count() == before.count()


def test_run(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 4096


def test_documents_without_ids(spark, data_root, tmp_path):
    """Texts made up for the test; the benchmark passage too."""
    words = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    passage = words("item", 12)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    near = words("near", 100)
    rows = [
        (None, words("a", 30)), (None, words("b", 30)), (None, words("c", 5000)), (None, words("d", 30)), (8, words("d", 30)),
        (None, words("e", 30)), (None, words("e", 30)), (None, near), (None, near + " end"), (None, "so " + passage), (9, words("f", 30)),
    ]
    docs = spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, place int").repartition(3)
    left = []
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        left.append({r.place for r in docs.collect()})
    equal, similar, clean = left
    assert equal - {5, 6} == {0, 1, 2, 4, 7, 8, 9, 10} and len(equal) == 9
    assert equal - similar in ({7}, {8}) and similar < equal
    assert clean == similar - {9}
    packed = corpus_pipeline.STAGES[4][1](spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed if r.piece == 0 and r.doc_id) == [8, 9]
    assert sum(r.piece == 0 for r in packed) == len(clean)
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    assert all(a[0] != b[0] or a[1] + a[2] == b[1] for a, b in zip(places, places[1:]))


def test_texts_stay_where_they_are_read(spark):
    """Most rows are wanted, and as plain numbers they would be too many to send to the texts."""
    rows = numbered(spark.range(60_000).selectExpr("id AS doc_id", "concat('text ', id) AS text"))
    wanted = rows.where("doc.doc_id % 3 > 0")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        found = corpus_pipeline.chosen(rows, wanted)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in found.collect()) == [k for k in range(60_000) if k % 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_repeated_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "d e f"), (2, "d e f"), (2, "d e f"), (3, "g h i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stage in (corpus_pipeline.one_of_equal_texts, corpus_pipeline.one_of_similar_texts):
        assert sorted(r.doc_id for r in stage(spark, docs, "").collect()) == [1, 2, 3]


def test_own_quality_column_stays(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("quality_score", F.lit("own"))
    good = corpus_pipeline.good_quality(spark, docs, tables)
    assert good.columns == docs.columns
    assert {r.quality_score for r in good.select("quality_score").distinct().collect()} == {"own"}


def test_without_labels_all_documents_stay(spark, tmp_path):
    spark.createDataFrame([(5, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "a b c"), (None, None)], "doc_id long, text string")
    assert corpus_pipeline.good_quality(spark, docs, str(tmp_path)).count() == 2
