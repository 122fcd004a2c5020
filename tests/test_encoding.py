"""Repeatable ids for terms and statement rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from rdfsplit.operators import sketches
from rdfsplit.operators.tagging import tag_triples

TRIPLES = [
    ("x:a", "x:p", "x:b"),
    ("x:a", "x:p", "x:b"),
    ("x:b", "x:q", '"5"'),
    ("x:b", "x:q", '"5"^^<x:int>'),
    ("x:c", "http://e/cdm#demography", "x:a"),
    ("_:n", "x:p", "x:c"),
]


def test_heavy_objects_bounds(spark):
    objs = ["hot"] * 300 + ["warm"] * 9 + [f"o{i}" for i in range(700)]
    df = spark.createDataFrame([("s", "p", o) for o in objs], "subject string, predicate string, object string")
    got = {r["term"]: r["approx_n"] for r in sketches.heavy_objects(df.repartition(4), share=0.01, k=50).collect()}
    m = len(objs)
    assert "hot" in got and abs(got["hot"] - 300) <= m / 51
    assert "warm" not in got or 9 >= 0.009 * m


def test_approx_distinct_terms_close(spark):
    df = spark.range(20000).select(
        F.concat(F.lit("s"), (F.col("id") % 5000).cast("string")).alias("subject"),
        F.lit("p").alias("predicate"),
        F.concat(F.lit("o"), F.col("id").cast("string")).alias("object"),
    )
    est = sketches.approx_distinct_terms(df).first()["approx_terms"]
    assert abs(est - 25000) / 25000 < 0.02
