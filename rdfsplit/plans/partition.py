"""Partition statements by entity, keyed on the terms themselves.

This is what the encode, label and export jobs compute together, in one job
and without numbering terms: parse the lines, find the roots, label every
term with its owner and give each statement the owner of its subject.

Strings are valid join keys for DataFrames, so no dictionary encoding is
needed. The parsed statements are written once to the run's scratch folder
and read three times (roots, edges, final join), each read pruned to the
columns it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfsplit import DEFAULT_MARKER
from rdfsplit.functions import terms
from rdfsplit.operators import ownership
from rdfsplit.operators.lines import parse_triples
from rdfsplit.operators.tagging import find_roots
from rdfsplit.session import Scratch


@dataclass
class EntityPartition:
    """The statements, the roots and the owners of one labelled graph.

    ``statements``: ``subject, predicate, object`` (repeats kept).
    ``roots``: ``root``.
    ``owners``: ``term, root, depth`` for every owned term, literals included
    only when ``with_leaves`` was requested.
    """

    statements: DataFrame
    roots: DataFrame
    owners: DataFrame

    def quads(self) -> DataFrame:
        """Every statement with ``graph``: its subject's owner, or null."""
        owner = self.owners.select(F.col("term").alias("subject"), F.col("root").alias("graph"))
        return self.statements.join(owner, "subject", "left").select("subject", "predicate", "object", "graph")


def label_statements(
    scratch: Scratch,
    statements: DataFrame,
    marker: str = DEFAULT_MARKER,
    *,
    with_leaves: bool = False,
    per_root: bool = False,
    max_depth: int | None = None,
    materialize: bool = True,
) -> EntityPartition:
    """Label the terms of a statement table with their owning roots."""
    st = statements.select("subject", "predicate", "object")
    if materialize:
        st = scratch.materialize(st, "statements")
    # Used by several steps of the labelling: written once.
    roots = scratch.materialize(find_roots(st, marker), "roots")
    seeds = roots.select(F.col("root").alias("v"), "root", F.lit(None).cast("long").alias("root_id"))
    links = st.where(~terms.is_literal(F.col("object"))).select(
        F.col("subject").alias("src"), F.col("object").alias("dst")
    )
    leaf_links = None
    if with_leaves:
        leaf_links = st.where(terms.is_literal(F.col("object"))).select(
            F.col("subject").alias("src"), F.col("object").alias("dst")
        )
    labels = ownership.propagate_ownership(
        scratch, links, seeds, leaf_links=leaf_links, per_root=per_root, max_depth=max_depth
    )
    owners = labels.select(F.col("v").alias("term"), "root", "depth")
    return EntityPartition(st, roots, owners)


def partition_by_entity(
    scratch: Scratch, lines: DataFrame, marker: str = DEFAULT_MARKER, on_malformed: str = "drop"
) -> DataFrame:
    """Every parsed statement of a line table with the IRI of its owner.

    Returns ``subject, predicate, object, graph``; ``graph`` is null for
    statements whose subject no root reaches.
    """
    statements = parse_triples(lines, on_malformed)
    return label_statements(scratch, statements, marker).quads()
