"""Physical plans: JVM-side expressions, pruned scans, no cartesian products."""

from __future__ import annotations

import contextlib
import io

from rdfsplit.operators.lines import parse_triples
from rdfsplit.plans import statement_reports as stmt_q
from rdfsplit.sources import tables


def _plan(df) -> str:
    return _explain(df)


def _explain(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_parse_reads_only_the_value_column_and_runs_regex_once(spark, small_tables):
    df = parse_triples(tables.nt_lines(spark, small_tables), "drop")
    plan = _plan(df)
    assert "ReadSchema: struct<value:string>" in plan
    assert plan.count("regexp_replace(") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_have_no_python_udf_or_cartesian_product(spark, small_tables):
    for fn in (stmt_q.term_kind_profile, stmt_q.duplicate_triples, stmt_q.marker_near_misses, stmt_q.latest_delivery_lines):
        plan = _plan(fn(spark, small_tables))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, small_tables):
    df = tables.nt_lines(spark, small_tables).where("file_name = 'x'").select("value")
    text = _explain(df)
    assert "PushedFilters: [IsNotNull(file_name), EqualTo(file_name,x)]" in text
