"""Groups, withdrawals, observations and repaired exports on small graphs with answers written by hand.

All names, values and faults are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from rdfsplit.functions import terms
from rdfsplit.plans import jobs
from rdfsplit.plans.partition import label_statements
from rdfsplit.plans.patient_records import VOCABULARY, linked_groups, observation_table, without_roots
from rdfsplit.session import Scratch

from .helpers import norm, triples_df

MARKER = f"{VOCABULARY}demography"


def patients(*names):
    return [(n, MARKER, f"_:d{n}") for n in names]


def groups(spark, triples):
    scratch = Scratch(spark, "test")
    return {r["root"]: (r["group_root"], r["group_size"]) for r in linked_groups(scratch, label_statements(scratch, triples_df(spark, triples))).collect()}


def test_groups_follow_chains_and_cycles(spark):
    chain = [f"c{i:03d}" for i in range(100)]
    triples = patients(*chain, "x", "y", "z", "alone", "s", "t") + [(a, "knows", b) for a, b in zip(chain[1:], chain, strict=False)]
    # A cycle, one link of it from deep inside a record; the alone one links to itself; s and t only share a term.
    triples += [("x", "visit", "e"), ("e", "seen", "_:n"), ("_:n", "child", "y"), ("y", "knows", "z"), ("z", "knows", "x"), ("z", "knows", "x")]
    triples += [("alone", "knows", "alone"), ("s", "at", "clinic"), ("t", "at", "clinic"), ("nobody", "knows", "s"), ("nobody", "knows", "t")]
    expected = {c: ("c000", 100) for c in chain} | dict.fromkeys("xyz", ("x", 3)) | {n: (n, 1) for n in ("alone", "s", "t")}
    assert groups(spark, triples) == expected
    assert groups(spark, []) == {}


GRAPH = patients("a", "b", "c") + [
    ("a", "at", "clinic"), ("b", "visit", "e"), ("e", "at", "clinic"), ("clinic", "name", '"North"'), ("clinic", "name", '"North"'),
    ("a", "has", "secret"), ("secret", "of", "detail"), ("b", "knows", "a"), ("a", "knows", "c"), ("c", "note", '"x"'), ("stray", "of", "b"),
]


def test_withdrawal_erases_only_what_nobody_else_reaches(spark):
    leaving = spark.createDataFrame([("a",), ("a",), ("clinic",), ("nowhere",)], "root string")
    quads, unknown = without_roots(Scratch(spark, "test"), triples_df(spark, GRAPH), leaving)
    assert sorted(map(tuple, quads.collect())) == sorted(
        [(*p, p[0]) for p in patients("b", "c")]
        + [("b", "visit", "e", "b"), ("e", "at", "clinic", "b"), ("clinic", "name", '"North"', "b"), ("clinic", "name", '"North"', "b"), ("c", "note", '"x"', "c")]
    )
    assert {r["root"] for r in unknown.collect()} == {"clinic", "nowhere"}


def test_withdrawal_of_nobody_changes_nothing(spark):
    scratch = Scratch(spark, "test")
    quads, unknown = without_roots(scratch, triples_df(spark, GRAPH), spark.createDataFrame([], "root string"))
    owned = label_statements(scratch, triples_df(spark, GRAPH)).quads().where("graph IS NOT NULL")
    assert sorted(quads.collect()) == sorted(owned.collect()) and unknown.isEmpty()


def test_observations_keep_every_row(spark):
    v = VOCABULARY
    is_one = (f"{v}type", f"{v}Observation")
    triples = patients("p") + [
        ("p", f"{v}hasEncounter", "e1"), ("e1", f"{v}start", '"2020-02-03T04:05:06Z"^^<t>'), ("e1", f"{v}start", '"2021-01-01T00:00:00Z"'),
        ("e1", f"{v}hasObservation", "o1"), ("e2", f"{v}hasObservation", "o1"), ("o1", *is_one), ("o1", *is_one), ("o1", f"{v}code", "lab/7"),
        ("o1", f"{v}value", '"-4.50"^^<t>'), ("o1", f"{v}value", '"9"'), ("o1", f"{v}unit", '"m\\"g"@en'),
        ("e1", f"{v}hasObservation", "o2"), ("o2", *is_one), ("o2", f"{v}value", '"1e5"'),
        ("e3", f"{v}hasObservation", "o3"), ("e3", f"{v}start", '"2020-02-30T00:00:00Z"'), ("o3", *is_one), ("o3", f"{v}value", "positive"),
        ("o4", *is_one), ("o5", f"{v}type", f"{v}Encounter"), ("o5", f"{v}value", '"3"'), ("e1", f"{v}hasObservation", "o5"),
    ]
    scratch = Scratch(spark, "test")
    got = observation_table(label_statements(scratch, triples_df(spark, triples)), scratch)
    began = datetime.datetime(2020, 2, 3, 4, 5, 6)
    assert sorted((tuple(norm(x) for x in r) for r in got.collect()), key=str) == [
        ("o1", "p", "e1", began, "lab/7", "-4.50", 'm\\"g', -4.5),
        ("o2", "p", "e1", began, None, "1e5", None, None),
        ("o3", None, "e3", None, None, "positive", None, None),
        ("o4", None, None, None, None, None, None, None),
    ]


REPAIRS = {
    '<s> <p> "a" .>  <g> .': '<s> <p> "a" <g> .',
    '<s> <p> "a"@en.> <g> .': '<s> <p> "a"@en <g> .',
    '<s> <p> "a .> b"^^<t> .> <g> .': '<s> <p> "a .> b"^^<t> <g> .',
    "<s> <p> <o> .>  <g> .": "<s> <p> <o> <g> .",
    "_:b.1 <p> <_:x.y .>  <g> .": "_:b.1 <p> _:x.y <g> .",
    "<s> <p> <_:x.>\t<g> . # note": "<s> <p> _:x <g> .",
    "<s> <p> _:x  <g>.": "<s> <p> _:x <g> .",
    '<s> <p> "é \\" \\u00e9 "@de-CH <g> .': '<s> <p> "é \\" \\u00e9 "@de-CH <g> .',
    '<s> <p> "dose>  <g> .': None, "<s> <p> _:x .> <g> .": None, "<s> <p> <o> .": None, "<s> <p> <o> <g>": None, "": None, "# comment": None,
}


def test_repair_restores_and_settles(spark, tmp_folder):
    files = spark.createDataFrame([(f"{i % 3}.nq", line) for i, line in enumerate(REPAIRS)] + [("0.nq", "<s> <p> <o> .>  <g> .")], "file_name string, line string")
    fixed = files.select("line", terms.repaired_quad_line(F.col("line")).alias("fixed"))
    assert {r["line"]: r["fixed"] for r in fixed.collect()} == REPAIRS
    again = fixed.where("fixed IS NOT NULL").select("fixed", terms.repaired_quad_line(F.col("fixed")).alias("twice"), terms.parse_quad(F.col("fixed"))["ok"].alias("ok"))
    assert all(r["ok"] and r["fixed"] == r["twice"] for r in again.collect())
    out = jobs.repair_entity_files(spark, files, f"{tmp_folder}/out").collect()
    assert sorted(r["line"] for r in out) == sorted([x for x in REPAIRS.values() if x] + ["<s> <p> <o> <g> ."])
    assert {r["file_name"] for r in out} == {"0.nq", "1.nq", "2.nq"}
    aside = spark.read.parquet(f"{tmp_folder}/out/set_aside").collect()
    assert sorted(r["line"] for r in aside) == sorted(k for k, x in REPAIRS.items() if x is None)
    with pytest.raises(FileExistsError):
        jobs.repair_entity_files(spark, files, f"{tmp_folder}/out")
