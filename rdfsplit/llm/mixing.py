"""Mix sources to target weights with Sainte-Laguë apportionment.

A source's documents are dealt over shards and laid end to end in a seeded
order; the words of a shard are cut into blocks of equal size. Blocks are
allocated like seats, to the highest quotients target / (2k + 1): first to the
sources, then to each source's shards. A shard with a quota beyond its number
of blocks repeats them. Everything is a DataFrame expression; no task sees
more than one shard, or one row per shard of a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rdfsplit.session import Scratch
from rdfsplit.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Add ``number`` (1 for the first source by code point, null last) and ``target`` to (source, source_size).

    The weights repeat in that order and share out the total size. A target
    stops at ``max_repeats`` times its source; what is left over is shared
    again by weight. That is the same as one price per unit of weight at which
    the capped targets add up to the total: the largest of the prices found
    by assuming that the k most easily capped sources are at their caps.
    """
    everything = Window.partitionBy(F.lit(0))
    named = sources.withColumn("number", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") - 1) % len(weights) + 1)
    ranked = named.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))
    earlier = everything.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    priced = ranked.withColumn("price", (F.sum("source_size").over(everything) - capped) / open_weight)
    target = F.least("most", F.col("weight") * F.max("price").over(everything))
    return priced.select("source", "source_size", "number", target.alias("target"))


def apportion(parties: DataFrame, group: Column | str, votes: str, seats: str, order: str) -> DataFrame:
    """Add ``quota``: the seats each party gets of its group's ``seats`` by the Sainte-Laguë method.

    Rounding the exact shares of half a seat per party less than all seats
    gives seats that are won for certain; only the few quotients between that
    and the same bound above are ranked. Ties go to the smaller ``order``.
    """
    own = Window.partitionBy(group)
    n, total = F.count(F.lit(1)).over(own), F.sum(votes).over(own)
    share = F.when(total > 0, F.col(votes) / total).otherwise(0.0)
    bounded = parties.withColumns({"_share": share, "_half": n / 2})
    bounded = bounded.withColumns(
        {
            "_won": F.floor(F.greatest(F.col(seats) - F.col("_half"), F.lit(0.0)) * F.col("_share") + 0.5),
            "_most": F.floor((F.col(seats) + F.col("_half")) * F.col("_share") + 0.5),
        }
    ).withColumn("_left", F.col(seats) - F.sum("_won").over(own))
    ks = F.when(F.col("_most") > F.col("_won"), F.sequence("_won", F.col("_most") - 1))
    asked = bounded.withColumn("_k", F.explode_outer(ks))
    rank = F.row_number().over(own.orderBy((F.col(votes) / (2 * F.col("_k") + 1)).desc_nulls_last(), order, "_k"))
    gained = (F.col("_k").isNotNull() & (rank <= F.col("_left"))).cast("bigint")
    keys = [c for c in parties.columns]
    counted = asked.withColumn("_gained", gained).groupBy(*keys, "_won").agg(F.sum("_gained").alias("_gained"))
    return counted.select(*keys, (F.col("_won") + F.col("_gained")).alias("quota"))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    block_words: int = 16,
    shard_words: int = 1 << 16,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Decide how many words of each document a mix of the corpus's own size takes.

    Returns one row per input row: the id, ``size`` (words of the text, 0 if
    null), ``source_size``, ``target`` of its source, and ``taken``, repeats
    counted, never more than ``max_repeats`` times the size. A source's taken
    words differ from its target by a few blocks per shard.

    A null source is a source of its own. Rows without words take nothing.
    Equal rows may swap places but the set of results is the same on every
    run. Other columns are ignored.
    """
    work = Scratch(spark, "mix")
    sizes = work.materialize(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        ),
        "sizes",
    )
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    everything = Window.partitionBy(F.lit(0))
    sources = sources.withColumn("blocks", F.round(F.sum("target").over(everything) / block_words).cast("bigint"))
    sources = work.materialize(
        apportion(sources, F.lit(0), "target", "blocks", "number").withColumnRenamed("quota", "source_quota"), "sources"
    ).drop("blocks")

    n_shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)).cast("bigint")
    key = F.xxhash64(F.lit(seed), "id", "size")
    dealt = sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        "id", "size", "source_size", "target", "number", "source_quota", key.alias("key")
    )
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("key"), n_shards))
    shards = dealt.groupBy("number", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, "number", "shard_size", "source_quota", "shard")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("shard_size") / block_words)).cast("bigint")
    quota = F.least("quota", blocks * max_repeats)
    shards = shards.select(
        "number", "shard", F.floor(quota / blocks).alias("rounds"), (F.pmod(quota, blocks) * block_words).alias("cut")
    )
    before = Window.partitionBy("number", "shard").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    part = F.greatest(F.lit(0), F.least("size", F.col("cut") - F.col("start")))
    return placed.join(shards, ["number", "shard"]).select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        F.col("target").cast("double").alias("target"),
        (F.col("rounds") * F.col("size") + part).cast("bigint").alias("taken"),
    )


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every stored document when the sources weigh 5, 2 and 1 in turn."""
    return mix_sources(spark, spark.read.parquet(table_path(tables_dir, "documents")))
