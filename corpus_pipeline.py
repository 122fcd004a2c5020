"""Prepare a corpus of documents for training a language model.

Low-quality documents go first, then exact and near copies; what is left is
mixed to the sources' weights and encoded. Every stage takes all documents its
predecessor kept and is written before the next one reads it, so a lost
executor costs a stage's tasks and never the stages before.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfsplit.llm import bpe, exact_owners, mixing, ngram_join, quality
from rdfsplit.session import Scratch, delete_path
from rdfsplit.sources.tables import table_path

MIN_QUALITY = 0.3


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` has it."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def _drop(docs: DataFrame, dropped: DataFrame, **keys: Column) -> DataFrame:
    """Drop the rows whose ``keys`` are listed in ``dropped``; nulls equal nulls."""
    listed = dropped.select(*keys).distinct().alias("dropped")
    return docs.join(listed, reduce(and_, [key.eqNullSafe(F.col(f"dropped.{name}")) for name, key in keys.items()]), "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the model fitted on the stored quality labels scores under 0.3."""
    return quality.good_documents(docs, quality.train_from_tables(spark, tables_dir), MIN_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of all with the same text: the one with the largest id.

    Rows that repeat this id, or that all lack one, are reduced to any of them.
    """
    owners = Scratch(spark, "copies").materialize(exact_owners.exact_owners(docs), "owners")
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase), 256)
    left = _drop(docs, owners.where("NOT kept AND keep_id IS NOT NULL"), doc_id=docs["doc_id"], text_sha256=digest)
    repeated = owners.where("kept OR keep_id IS NULL").groupBy("text_sha256").count().where("count > 1")
    if repeated.isEmpty():
        return left
    name = _free_name(docs, "digest")
    left = left.withColumn(name, digest)
    once = left.join(repeated.select(F.col("text_sha256").alias(name)), name, "left_semi").dropDuplicates([name])
    return _drop(left, repeated, text_sha256=left[name]).unionByName(once).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by shared word n-grams.

    Documents are told apart by their texts, which the stage before made
    unique; their ids may be null or repeat.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    groups = ngram_join.ngram_components(spark, keyed, id_column="key").select("key", "component_id").distinct()
    members = Scratch(spark, "near").materialize(keyed.select("doc_id", "key").join(groups, "key"), "members")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    stay = members.groupBy("component_id").agg(F.min(order)["key"].alias("stays"))
    return _drop(docs, members.join(stay, "component_id").where("key <> stays"), key=F.xxhash64(docs["text"]))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document comes as often as the mix takes its words, rounded to whole
    documents; documents without words come once.
    """
    taken = mixing.mix_sources(spark, docs).where("doc_id IS NOT NULL")
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / F.col("size") + 0.5)).cast("int")
    name = _free_name(docs, "copies")
    planned = taken.groupBy("doc_id").agg(F.max(copies).alias(name))
    times = F.coalesce(name, F.lit(1))
    repeated = docs.join(planned, "doc_id", "left").where(times > 0)
    return repeated.withColumn(name, F.explode(F.sequence(F.lit(1), times))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, their number, and the digest of the text they decode to."""
    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = bpe.decode_ids(bpe.encode_texts(spark, docs, vocabulary), vocabulary)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("text", 256).alias("text_sha256"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the encoded corpus."""
    work = Scratch(spark, "corpus")
    docs, last = spark.read.parquet(table_path(tables_dir, "documents")), None
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = work.materialize(stage(spark, docs, tables_dir), "stage")
        if last:
            delete_path(spark, last)
        last = f"{work.root}/{number:04d}-stage"
    return docs
