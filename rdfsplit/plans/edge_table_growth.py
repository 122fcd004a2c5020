"""Add new deliveries to a stored edge table without renumbering what is there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfsplit import DEFAULT_MARKER
from rdfsplit.operators import encoding, graph
from rdfsplit.operators.tagging import tag_triples
from rdfsplit.plans.statement_reports import statements
from rdfsplit.session import Scratch, fresh_output_path, refuse_existing
from rdfsplit.sources import tables


def known_ids(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """``term, id`` of every term of the stored tables: its smallest id among the edges, else in the registry."""
    ends = F.array(F.struct(F.col("subject").alias("term"), F.col("src").alias("id")), F.struct(F.col("object").alias("term"), F.col("dst").alias("id")))
    used = edges.select(F.inline(ends)).select("term", F.lit(0).alias("source"), "id")
    listed = roots.select(F.col("root").alias("term"), F.lit(1).alias("source"), F.col("root_id").alias("id"))
    first = F.min(F.struct("source", "id")).alias("first")
    return used.unionByName(listed).where("term IS NOT NULL AND id IS NOT NULL").groupBy("term").agg(first).select("term", "first.id")


def extend_tables(scratch: Scratch, edges: DataFrame, roots: DataFrame, triples: DataFrame, marker: str = DEFAULT_MARKER) -> tuple[DataFrame, DataFrame]:
    """The edge table and root registry with the statements ``triples`` added.

    Stored edges stay as they are, without placeholder rows and copies of a
    row. Every new statement becomes an edge, repeats included. Known terms
    keep their ids; new terms and edges are numbered from above the highest
    stored id, by their text alone, so that a rerun gives the same ids.
    """
    highest = edges.agg(F.max(F.greatest("src", "dst")), F.max("edge_id")).first()
    top_vertex = max(-1, *(x for x in (highest[0], roots.agg(F.max("root_id")).first()[0]) if x is not None), -1)
    top_edge = -1 if highest[1] is None else highest[1]

    old = graph.clean_edges(edges)
    tagged = scratch.materialize(tag_triples(triples, marker), "statements")
    looked_up = scratch.materialize(encoding.distinct_terms(tagged).join(known_ids(old, roots), "term", "left"), "terms")
    fresh = encoding.assign_vertex_ids(looked_up.where("id IS NULL")).withColumn("id", F.col("id") + F.lit(top_vertex + 1))
    vertices = scratch.materialize(looked_up.where("id IS NOT NULL").unionByName(fresh), "vertices")
    new = encoding.encode_edges(tagged, vertices).withColumn("edge_id", F.col("edge_id") + F.lit(top_edge + 1))
    new = scratch.materialize(new, "edges")
    added = encoding.roots_of_edges(new).join(roots.select("root_id"), "root_id", "left_anti")
    return old.select(*new.columns).unionByName(new), roots.select("root_id", "root").unionByName(added)


def extend_edge_table_job(edges: DataFrame, roots: DataFrame, triples: DataFrame, edges_path: str, roots_path: str, marker: str = DEFAULT_MARKER) -> None:
    """Write the extended tables as Parquet; refuses to run if either output exists."""
    spark = edges.sparkSession
    refuse_existing(spark, edges_path, roots_path)
    scratch = Scratch(spark, "extend")
    all_edges, all_roots = extend_tables(scratch, edges, roots, triples, marker)
    all_edges.write.parquet(edges_path)
    all_roots.write.parquet(roots_path)
    scratch.cleanup()


def extend_edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored edge table with all statements of the stored extracts added."""
    folder = fresh_output_path(spark, "extended")
    extend_edge_table_job(
        tables.edge_rows(spark, tables_dir), tables.root_rows(spark, tables_dir), statements(spark, tables_dir), f"{folder}/edges", f"{folder}/roots"
    )
    return spark.read.parquet(f"{folder}/edges")
