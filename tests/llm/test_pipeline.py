"""The corpus pipeline stage by stage on the smallest stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_remove_copies(spark, small_tables, tmp_folder):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, docs, small_tables).write.parquet(f"{tmp_folder}/{number}")
        docs = spark.read.parquet(f"{tmp_folder}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            assert docs.join(before, "doc_id", "left_anti").count() == 0, name
        if name == "exact dedup":
            assert docs.groupBy(F.lower("text")).count().where("count > 1").count() == 0
    assert docs.count() == before.count()
    assert docs.where("n_tokens <> size(ids) OR n_tokens = 0").count() == 0


def test_stages_on_odd_rows(spark, small_tables):
    # Made-up documents: repeated rows, repeated and missing ids, and columns named like those used inside.
    words = [f"word{i}" for i in range(60)]
    near = " ".join([*words[:58], "other", "end"])
    rows = [(1, " ".join(words)), (1, " ".join(words)), (2, " ".join(words).upper()), (2, near), (3, near), (3, near), (None, near), (None, "No id here"), (None, "no ID here"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", 0, "x", "y", 7) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, digest string, key string, copies int")
    exact = corpus_pipeline.drop_exact_copies(spark, docs, small_tables)
    assert exact.columns == docs.columns
    left = sorted(((r["doc_id"], (r["text"] or "").lower()) for r in exact.collect()), key=str)
    assert left == sorted([(2, " ".join(words)), (3, near), (None, "no id here"), (5, "")], key=str)
    kept = corpus_pipeline.drop_near_copies(spark, exact, small_tables)
    assert {(r["doc_id"], (r["text"] or "").lower()) for r in kept.collect()} == {(2, " ".join(words)), (None, "no id here"), (5, "")}
    mixed = corpus_pipeline.mix(spark, docs, small_tables)
    assert mixed.columns == docs.columns and mixed.where("doc_id IS NULL").count() == 3
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, docs.where("false"), small_tables)
        assert empty.count() == 0, name
    assert corpus_pipeline.keep_good_documents(spark, docs, small_tables).columns == docs.columns
