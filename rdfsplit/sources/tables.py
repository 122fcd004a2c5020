"""Readers for the stored tables a deployment keeps as Parquet.

* ``nt_lines``  delivered N-Triples lines: ``file_name, line_no, value,
                extracted_at, received_at``.
* ``edge_rows`` an edge table left by an encode run: ``src, dst, subject,
                predicate, object, tag, edge_id``.
* ``root_rows`` a root registry: ``root_id, root``.
* ``nq_lines``  exported entity files: ``file_name, line``.

Each reader selects its columns by name so that the Parquet scan reads only
those, and later filters push down into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ("file_name", "line_no", "value", "extracted_at", "received_at")
EDGE_COLUMNS = ("src", "dst", "subject", "predicate", "object", "tag", "edge_id")
ROOT_COLUMNS = ("root_id", "root")
NQ_COLUMNS = ("file_name", "line")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def nt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "nt_lines", LINE_COLUMNS)


def edge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_rows", EDGE_COLUMNS)


def root_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "root_rows", ROOT_COLUMNS)


def nq_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "nq_lines", NQ_COLUMNS)


def real_edges(edges: DataFrame) -> DataFrame:
    """Edge rows without placeholders (rows with a null src, dst or edge_id)."""
    return edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("edge_id").isNotNull())
