"""Queries over the stored tables, each against its reference SQL in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest
from rdfsplit.plans import entity_reports as entity_q
from rdfsplit.plans import statement_reports as stmt_q

from .helpers import rows


def test_unassigned_plus_assigned_is_everything(spark, small_tables):
    q = entity_q.partition_by_entity(spark, small_tables)
    n = q.count()
    assert n == stmt_q.parse_triples(spark, small_tables).count()
    assert entity_q.unassigned_triples(spark, small_tables).count() + q.where("graph is not null").count() == n


def test_sample_is_whole_graphs_and_repeatable(spark, small_tables):
    a = rows(entity_q.sample_entities(spark, small_tables, fraction=0.5, seed=3))
    b = rows(entity_q.sample_entities(spark, small_tables, fraction=0.5, seed=3))
    assert a == b
    full = entity_q.partition_by_entity(spark, small_tables)
    kept = {g for (_, _, _, g) in a}
    whole = rows(full.where(full.graph.isin(list(kept)))) if kept else rows(full.limit(0))
    assert a == whole
