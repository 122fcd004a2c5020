"""Small inputs with answers written by hand."""

from __future__ import annotations

import datetime

from rdfsplit import DEFAULT_MARKER
from rdfsplit.functions import terms
from rdfsplit.operators import graph, lines
from rdfsplit.plans import entity_reports
from rdfsplit.streaming import jobs
from tests.helpers import lines_df


def test_dot_and_comment_end_a_blank_label(spark):
    got = lines.parse_triples(lines_df(spark, ["<a:s> <a:p> _:b1.#comment", "<a:s> <a:p> _:b.1 ."])).collect()
    assert sorted(r["object"] for r in got) == ["_:b.1", "_:b1"]


def test_predicate_keeps_its_brackets(spark):
    df = spark.createDataFrame([("a:s", "_:p", "a:o")], "s string, p string, o string")
    assert df.select(terms.ntriples_line(df.s, df.p, df.o)).first()[0] == "<a:s> <_:p> <a:o> ."


def test_missing_term_is_no_second_term(spark):
    rows = [(0, 1, "a:s", "a:p", "a:o", "Ordinary", 1), (0, 1, "a:s", "a:p", None, "Ordinary", 2)]
    edges = spark.createDataFrame(rows, "src long, dst long, subject string, predicate string, object string, tag string, edge_id long")
    assert graph.validate_edge_table(edges, DEFAULT_MARKER).first()["n_shared_ids"] == 0


def test_dedup_passes_a_line_on_once(spark, tmp_folder):
    schema = "file_name string, line_no long, value string, extracted_at timestamp, received_at timestamp"
    for day in (1, 2, 3):
        at = datetime.datetime(2024, 1, day)
        spark.createDataFrame([("f", 1, "same", at, at), ("f", 2, f"new {day}", at, at)], schema).coalesce(1).write.mode("append").parquet(f"{tmp_folder}/in")
    jobs.start_dedup(jobs.read_deliveries(spark, f"{tmp_folder}/in"), f"{tmp_folder}/out", f"{tmp_folder}/state").awaitTermination()
    assert spark.read.parquet(f"{tmp_folder}/out").count() == 4


def test_reach_summary_counts_roots_at_the_nearest_distance(spark):
    reach = [("t", "r3", 1), ("t", "r2", 1), ("t", "r1", 4), ("u", "r1", 2), ("u", "r2", 3)]
    got = entity_reports._reach_summary(spark.createDataFrame(reach, "term string, root string, hops int"))
    assert sorted(map(tuple, got.collect())) == [("t", 3, 1, 2, "r2"), ("u", 2, 2, 1, "r1")]
