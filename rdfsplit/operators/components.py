"""Connected components of a link table, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfsplit.session import Scratch, delete_path


def connected_components(work: Scratch, links: DataFrame) -> DataFrame:
    """Give every vertex of ``links`` (a, b, of one orderable type) the smallest vertex it reaches.

    Alternates two steps until the links are stars around the smallest vertex
    of each component: every vertex ties its larger neighbours to its smallest
    one, then its smaller neighbours. The number of links never grows, a round
    is a partially aggregated minimum and a join that Spark can split for a
    hot vertex, and components settle in a number of rounds that grows with
    the logarithm of their size. Links with a null end or equal ends are
    ignored. Returns (id, component); vertices without links are absent.
    """
    ends = [F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")]
    current = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(*ends).distinct()
    seen = None
    last = None
    while True:
        table, state = work.materialize_stats(current, "links", size=F.xxhash64("v", "u") % 1000003)
        if last is not None:
            delete_path(work.spark, last)
        last = f"{work.root}/{work._n:04d}-links"
        if state == seen or state[0] == 0:
            return table.select(F.col("v").alias("id"), F.col("u").alias("component")).unionByName(
                table.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct()
            )
        seen = state
        both = table.select("v", "u").unionByName(table.select(F.col("u").alias("v"), F.col("v").alias("u")))
        nearest = both.groupBy("v").agg(F.min("u").alias("m")).select(F.col("v").alias("hub"), F.least("v", "m").alias("m"))
        large = (
            table.select(F.col("u").alias("hub"), F.col("v").alias("far"))
            .join(nearest, "hub")
            .select(F.col("far").alias("v"), F.col("m").alias("u"))
            .distinct()
        )
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        tied = large.join(least, "v")
        current = (
            tied.select(F.col("u").alias("v"), F.col("m").alias("u"))
            .where("v <> u")
            .unionByName(least.select("v", F.col("m").alias("u")))
            .distinct()
        )
