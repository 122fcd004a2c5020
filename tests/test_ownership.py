"""Ownership labelling against small graphs and a plain breadth-first search."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rdfsplit.operators import graph as graph_ops
from rdfsplit.operators import ownership
from rdfsplit.plans.partition import label_statements
from rdfsplit.session import Scratch

from .helpers import brute_force_owners, triples_df

D = "http://e/cdm#demography"
P = "http://e/p"


def _triples(spec: str):
    out = []
    for part in spec.split(";"):
        s, p, o = part.split()
        out.append((s, D if p == "d" else P, o))
    return out


def _owners(spark, triples, **kw):
    part = label_statements(Scratch(spark, "t"), triples_df(spark, triples), with_leaves=True, **kw)
    got = {r["term"]: (r["root"], r["depth"]) for r in part.owners.collect()}
    per_root = {}
    for r in part.quads().collect():
        per_root[r["graph"] or "-"] = per_root.get(r["graph"] or "-", 0) + 1
    return got, per_root


SMALL_GRAPHS = [
    ("A d a; a p x; x p y", {"A": ("A", 0), "a": ("A", 1), "x": ("A", 2), "y": ("A", 3)}, {"A": 3}),
    (
        "A d a; B d b; a p x; B p x; x p y",
        {"A": ("A", 0), "B": ("B", 0), "a": ("A", 1), "b": ("B", 1), "x": ("B", 1), "y": ("B", 2)},
        {"A": 2, "B": 3},
    ),
    (
        "A d a; B d b; A p x; B p x; x p y",
        {"A": ("A", 0), "B": ("B", 0), "a": ("A", 1), "b": ("B", 1), "x": ("A", 1), "y": ("A", 2)},
        {"A": 3, "B": 2},
    ),
    ("A d a; B d b; A p B", {"A": ("A", 0), "B": ("B", 0), "a": ("A", 1), "b": ("B", 1)}, {"A": 2, "B": 1}),
    ("A d a; a p x; x p a; x p x; x p A", {"A": ("A", 0), "a": ("A", 1), "x": ("A", 2)}, {"A": 5}),
    ("A d a; z p A; z p w", {"A": ("A", 0), "a": ("A", 1)}, {"A": 1, "-": 2}),
    ("A d a; A d a; A d b", {"A": ("A", 0), "a": ("A", 1), "b": ("A", 1)}, {"A": 3}),
    ("x p y", {}, {"-": 1}),
]


@pytest.mark.parametrize("spec,owners,sizes", SMALL_GRAPHS)
def test_small_graphs(spark, spec, owners, sizes):
    got, per_root = _owners(spark, _triples(spec))
    assert got == owners
    assert per_root == sizes


def test_tie_goes_to_smallest_iri_not_id(spark):
    t = [(".../11", D, "a"), (".../2", D, "b"), (".../11", P, "x"), (".../2", P, "x")]
    got, _ = _owners(spark, t)
    assert got["x"] == (".../11", 1)


def test_empty_input(spark):
    got, per_root = _owners(spark, [])
    assert got == {} and per_root == {}


def test_long_chain_and_cap(spark):
    chain = [("A", D, "v0")] + [(f"v{i}", P, f"v{i + 1}") for i in range(150)]
    got, _ = _owners(spark, chain)
    assert got["v150"] == ("A", 151)
    capped, _ = _owners(spark, chain, max_depth=2)
    assert capped == {"A": ("A", 0), "v0": ("A", 1), "v1": ("A", 2)}


def test_cap_of_one_leaves_chain_tail_unassigned(spark):
    got, per_root = _owners(spark, _triples("A d a; a p x; x p y"), max_depth=1)
    assert got == {"A": ("A", 0), "a": ("A", 1)}
    assert per_root == {"A": 2, "-": 1}


def test_literals_are_owned_leaves(spark):
    got, _ = _owners(spark, [("A", D, "a"), ("a", P, '"42"^^<t:int>'), ("a", P, '"x"@en')])
    assert got['"42"^^<t:int>'] == ("A", 2)


def test_id_path_with_root_id_zero(spark):
    edges = spark.createDataFrame(
        [
            (0, 1, "A", D, "a", "Patient", 10),
            (1, 2, "a", P, "x", "Ordinary", 11),
            (3, 2, "B", P, "x", "Ordinary", 12),
            (3, 4, "B", D, "b", "Patient", 13),
            (None, None, None, None, None, None, None),
        ],
        "src long, dst long, subject string, predicate string, object string, tag string, edge_id long",
    )
    roots = spark.createDataFrame([(0, "z:A"), (3, "a:B"), (99, "stale")], "root_id long, root string")
    owners = graph_ops.propagate_ownership(Scratch(spark, "ids"), edges, roots)
    got = {r["id"]: (r["root_id"], r["depth"]) for r in owners.collect()}
    # x is reached by both roots at depth 2 via a, and at depth 1 from B: B is nearer.
    assert got == {0: (0, 0), 1: (0, 1), 2: (3, 1), 3: (3, 0), 4: (3, 1)}
    quads = graph_ops.assign_edges(edges, owners)
    assert sorted(tuple(r) for r in quads.collect()) == [(0, 10, 1, 0), (1, 11, 2, 0), (3, 12, 2, 3), (3, 13, 4, 3)]


graphs = st.lists(
    st.tuples(
        st.sampled_from([f"n{i}" for i in range(12)]),
        st.sampled_from(["d", "p", "q"]),
        st.sampled_from([f"n{i}" for i in range(12)] + ['"lit"']),
    ),
    max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graphs)
def test_matches_breadth_first_search(spark, spec):
    triples = [(s, D if p == "d" else P + p, o) for s, p, o in spec]
    roots = {s for s, p, _ in triples if p == D}
    want = brute_force_owners(triples, roots)
    got, _ = _owners(spark, triples)
    assert got == want


def test_result_does_not_depend_on_partitioning(spark):
    triples = _triples("A d a; B d b; A p x; B p x; x p y; y p z; z p x; b p y")
    one, _ = _owners(spark, triples)
    df = triples_df(spark, triples).repartition(7)
    part = label_statements(Scratch(spark, "t"), df, with_leaves=True)
    other = {r["term"]: (r["root"], r["depth"]) for r in part.owners.collect()}
    assert one == other


def test_per_root_reach_lists_every_nearest_path(spark):
    triples = _triples("A d a; B d b; A p x; B p y; y p x; x p z")
    part = label_statements(Scratch(spark, "t"), triples_df(spark, triples), with_leaves=True, per_root=True)
    got = sorted((r["term"], r["root"], r["depth"]) for r in part.owners.collect())
    assert ("x", "A", 1) in got and ("x", "B", 2) in got and ("z", "B", 3) in got
    assert not any(t == "B" and r == "A" for t, r, _ in got)


def _quad_key(r):
    return (r["subject"], r["predicate"], r["object"], r["graph"] or "")


def test_update_switches_to_contracted_graph_on_long_chains(spark):
    chain = [("r", "c0")] + [(f"c{i}", f"c{i + 1}") for i in range(40)] + [("s", "c20")]
    links = spark.createDataFrame(chain, "src string, dst string")
    seeds = spark.createDataFrame([("r", 0, "r", None), ("s", 0, "s", None)], "v string, depth int, root string, root_id long")
    out = ownership.update_labels(Scratch(spark, "t"), links, seeds, None, plain_rounds=2)
    got = {r["v"]: (r["root"], r["depth"]) for r in out.collect()}
    assert got["c19"] == ("r", 20)
    assert got["c20"] == ("s", 1)
    assert got["c40"] == ("s", 21)
    assert len(got) == 43
