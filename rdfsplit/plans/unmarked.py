"""Score subjects that look like patient records but carry no valid marker.

A subject whose marker predicate is misspelt or missing silently loses its
record: it is not a root, so its statements go to another patient or to no
one. This job learns what a root's own statements look like and scores
every other subject by that likeness.

Features come only from a subject's own statements, never from the text of
its IRI: a token per predicate it uses, per predicate and kind of object (IRI,
blank node or literal), and per object of the type predicate. Marker
statements themselves are left out, since they define the label. The number
of tokens is set by the schema and not by the number of records, so every
token is a feature. A logistic regression is fitted on them; the fitted
pipeline is saved beside the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfsplit import DEFAULT_MARKER
from rdfsplit.functions import terms
from rdfsplit.operators.tagging import find_roots
from rdfsplit.plans.statement_reports import statements
from rdfsplit.session import fresh_output_path

TYPE_PREDICATE = "http://ehr.example.org/cdm#type"


@dataclass
class UnmarkedScores:
    scores: DataFrame
    model: PipelineModel
    model_path: str


def subject_tokens(triples: DataFrame, marker: str = DEFAULT_MARKER, type_predicate: str = TYPE_PREDICATE) -> DataFrame:
    """``subject, tokens``: the statement-shape tokens of every subject."""
    o, p = F.col("object"), F.col("predicate")
    kind = F.when(terms.is_literal(o), "literal").when(terms.is_blank(o), "blank").otherwise("iri")
    tokens = F.array(
        F.concat(F.lit("p "), p),
        F.concat(F.lit("pk "), p, F.lit(" "), kind),
        F.when(p == type_predicate, F.concat(F.lit("type "), o)),
    )
    ordinary = terms.tag(p, marker) == "Ordinary"
    shapes = triples.select("subject", F.explode(F.when(ordinary, F.array_compact(tokens)).otherwise(F.array(F.lit("")))).alias("token"))
    found = shapes.groupBy("subject").agg(F.collect_set("token").alias("tokens"))
    return found.select("subject", F.array_remove("tokens", "").alias("tokens"))


def score_unmarked(triples: DataFrame, model_path: str, marker: str = DEFAULT_MARKER) -> UnmarkedScores:
    """Fit on every subject (label: is a root) and score the subjects that are not roots.

    The fitted pipeline is saved to ``model_path`` and scoring uses the saved
    copy, which is what a later scoring run would load. The features are
    written once, beside the model.
    """
    roots = find_roots(triples, marker).select(F.col("root").alias("subject"), F.lit(1.0).alias("label"))
    data = subject_tokens(triples, marker).join(roots, "subject", "left").select(
        "subject", "tokens", F.coalesce(F.col("label"), F.lit(0.0)).alias("label")
    )
    data.write.parquet(f"{model_path}-features")
    data = data.sparkSession.read.parquet(f"{model_path}-features")
    # Every token is a feature: the vocabulary holds as many as there are.
    n_tokens = data.select(F.explode("tokens")).distinct().count()
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="tokens", outputCol="features", binary=True, vocabSize=max(1, n_tokens)),
            LogisticRegression(maxIter=50, regParam=0.01, standardization=False),
        ]
    )
    pipeline.fit(data).write().save(model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(data.where(F.col("label") == 0.0))
    scores = scored.select("subject", vector_to_array("probability")[1].alias("score"))
    return UnmarkedScores(scores, model, model_path)


def detect_unmarked_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the non-root subjects of ``nt_lines``; the model is saved beside them."""
    folder = fresh_output_path(spark, "unmarked")
    result = score_unmarked(statements(spark, tables_dir), f"{folder}/model")
    result.scores.write.parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")
