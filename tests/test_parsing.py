"""Line classification, statement parsing, tagging and naming."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rdfsplit.functions import terms
from rdfsplit.operators import lines
from rdfsplit.operators.tagging import find_roots, tag_triples

from .helpers import lines_df, triples_df

TAB = "\t"

# Made-up lines for the test, many malformed on purpose.
# (line, expected object or None when the line is not a statement)
PARSE_CASES = [
    ("<x:s> <x:p> <x:o> .", "x:o"),
    ('<x:s> <x:p> "1"^^<x:int> .', '"1"^^<x:int>'),
    ('<x:s> <x:p> "a" .', '"a"'),
    ('<x:s> <x:p> "a"@en .', '"a"@en'),
    ('<x:s> <x:p> "a"@de-CH .', '"a"@de-CH'),
    ('<x:s> <x:p> "a > b"^^<x:str> .', '"a > b"^^<x:str>'),
    ("<x:s> <x:p> <x:o>.", "x:o"),
    ("<x:s> <x:p> _:b .", "_:b"),
    ("<x:s> <x:p> _:b.", "_:b"),
    ("<x:s> <x:p> _:a.b.c .", "_:a.b.c"),
    ("<x:s> <x:p> <x:o> <x:g> .", "x:o"),
    ("<x:s> <x:p> <x:o> _:g .", "x:o"),
    (f'<x:s> <x:p> "a{TAB}b"^^<x:str> .', '"a\\tb"^^<x:str>'),
    ('<x:s> <x:p> "q\\"uote\\\\" .', '"q\\"uote\\\\"'),
    ('<x:s> <x:p> "x" . # checked', '"x"'),
    ("<x:s> <x:p> <x:o> .\r", "x:o"),
    (f"  <x:s>{TAB}<x:p>  <x:o> {TAB}.", "x:o"),
    ('<x:s> <x:p> "µg 日本 résumé" .', '"µg 日本 résumé"'),
    ("<x:s> <x:p>", None),
    ("s p o .", None),
    ('<x:s> <x:p> "unterminated .', None),
    ("<x s> <x:p> <x:o> .", None),
    ("<x:s> <x:p> <x:o> . junk", None),
    ("<x:s> <x:p> <x:o>", None),
    ('<x:s> <x:p> "a"^^x:int .', None),
]


@pytest.mark.parametrize("line,obj", PARSE_CASES)
def test_parse_line(spark, line, obj):
    got = lines.parse_triples(lines_df(spark, [line]), "drop").collect()
    if obj is None:
        assert got == []
    else:
        assert len(got) == 1 and got[0]["object"] == obj
        assert got[0]["subject"] == "x:s" and got[0]["predicate"] == "x:p"


def test_blank_subject(spark):
    got = lines.parse_triples(lines_df(spark, ["_:b <x:p> <x:o> ."]), "drop").collect()
    assert [tuple(r) for r in got] == [("_:b", "x:p", "x:o")]


def test_line_kinds_partition_the_table(spark):
    values = ["", "   ", "\t\r", "# comment", "  # indented", "<x:s> <x:p> <x:o> .", "garbage", "<x:s> <x:p>"]
    kinds = [r["kind"] for r in lines.classify_lines(lines_df(spark, values)).collect()]
    assert kinds == ["skip"] * 5 + ["statement", "malformed", "malformed"]
    mal = lines.malformed_lines(lines_df(spark, values)).collect()
    assert sorted(r["value"] for r in mal) == ["<x:s> <x:p>", "garbage"]
    kept = lines.drop_blank_lines(lines_df(spark, values)).collect()
    assert len(kept) == 3


def test_error_mode_fails_on_malformed(spark):
    with pytest.raises(Exception, match="malformed"):
        lines.parse_triples(lines_df(spark, ["# fine", "not a statement"]), "error").collect()
    ok = lines.parse_triples(lines_df(spark, ["# fine", "", "<a:s> <a:p> <a:o> ."]), "error").collect()
    assert len(ok) == 1


def test_huge_literal_with_escapes(spark):
    body = 'ab\\"c\\\\' * 60000
    line = f'<x:s> <x:p> "{body}"@en .'
    got = lines.parse_triples(lines_df(spark, [line]), "error").collect()
    assert got[0]["object"] == f'"{body}"@en'


def test_repeated_lines_stay_repeated(spark):
    got = lines.parse_triples(lines_df(spark, ["<a:s> <a:p> <a:o> ."] * 3), "drop").count()
    assert got == 3


@pytest.mark.parametrize(
    "predicate,tag",
    [
        ("http://example.org/cdm#demography", "Patient"),
        ("http://example.com/v2/cdm#demography", "Patient"),
        ("http://example.org/xcdm#demography", "Ordinary"),
        ("http://example.org/cdm#Demography", "Ordinary"),
        ("http://example.org/cdm#demography/", "Ordinary"),
        ("urn:x\\cdm#demography", "Patient"),
        ("cdm#demography", "Patient"),
    ],
)
def test_tag(spark, predicate, tag):
    df = tag_triples(triples_df(spark, [("s", predicate, "o")]))
    assert df.first()["tag"] == tag


def test_find_roots_distinct_and_exact(spark):
    t = [
        ("A", "http://e/cdm#demography", "a"),
        ("A", "http://e/v2/cdm#demography", "a2"),
        ("B", "http://e/cdm#Demography", "b"),
        ("_:c", "http://e/cdm#demography", "c"),
    ]
    assert sorted(r["root"] for r in find_roots(triples_df(spark, t)).collect()) == ["A", "_:c"]


@pytest.mark.parametrize(
    "root,name",
    [
        ("http://example.org/patient/1", "1.nq"),
        ("http://example.com/person/1/", "1.nq"),
        ("http://example.org/people#7", "people#7.nq"),
        ("http://example.org/person/P2///", "P2.nq"),
        ("plain", "plain.nq"),
    ],
)
def test_entity_file_name(spark, root, name):
    got = spark.createDataFrame([(root,)], "g string").select(terms.entity_file_name(F.col("g"))).first()[0]
    assert got == name


def test_render_and_parse_quads(spark):
    df = triples_df(spark, [("x:s", "x:p", '"a b"@en'), ("_:b", "x:p", "x:o")]).withColumn("graph", F.lit("x:g"))
    rendered = df.select(terms.nquads_line(F.col("subject"), F.col("predicate"), F.col("object"), F.col("graph")).alias("line"))
    got = sorted(r["line"] for r in rendered.collect())
    assert got == ['<x:s> <x:p> "a b"@en <x:g> .', "_:b <x:p> <x:o> <x:g> ."]
    back = rendered.select(terms.parse_quad(F.col("line")).alias("q")).select("q.*").collect()
    assert all(r["ok"] for r in back)
    assert sorted((r["subject"], r["object"], r["graph"]) for r in back) == [("_:b", "x:o", "x:g"), ("x:s", '"a b"@en', "x:g")]


def test_old_export_lines_are_not_valid_quads(spark):
    bad = ['<x:s> <x:p> "a" .>  <x:g> .', "<x:s> <x:p> <_:b .>  <x:g> .", "<x:s> <x:p> <x:o>  <x:g> ."]
    df = spark.createDataFrame([(b,) for b in bad], "line string")
    oks = [r["ok"] for r in df.select(terms.parse_quad(F.col("line")).alias("q")).select("q.ok").collect()]
    assert oks == [False, False, True]
    graphs = [r[0] for r in df.select(terms.graph_of_line(F.col("line"))).collect()]
    assert graphs == ["x:g", "x:g", "x:g"]


def test_literal_kinds(spark):
    objs = ['"a"', '"a"@en-GB', '"1"^^<http://t/dt#int>', '"x\\"^^<y>"', '"a"@EN']
    df = spark.createDataFrame([(o,) for o in objs], "o string")
    got = df.select(terms.literal_kind(F.col("o")), terms.literal_qualifier(F.col("o"))).collect()
    assert [tuple(r) for r in got] == [
        ("plain", None),
        ("lang", "en-GB"),
        ("typed", "http://t/dt#int"),
        ("plain", None),
        ("lang", "EN"),
    ]
