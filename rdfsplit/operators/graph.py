"""Operators on a stored, id-encoded edge table and its root registry.

The edge table has ``src, dst, subject, predicate, object, tag, edge_id``;
the registry ``root_id, root``. Placeholder rows (a null ``src``, ``dst`` or
``edge_id``) are ignored everywhere. Rows that share an ``edge_id`` are
copies of one edge and count once.

Ownership on ids follows the same rules as on terms: roots are the
registered ids that occur in the edge table (whatever the tags say), ties go
to the smallest root IRI, never to the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfsplit.functions import terms
from rdfsplit.operators import ownership
from rdfsplit.session import Scratch
from rdfsplit.sources.tables import real_edges


def clean_edges(edges: DataFrame) -> DataFrame:
    """Non-placeholder edges, one row per ``edge_id``."""
    return real_edges(edges).dropDuplicates(["edge_id"])


def vertex_ids(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids (``id``) occurring as ``src`` or ``dst``."""
    return real_edges(edges).select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def build_graph(edges: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(seeded, links)`` of an edge table.

    ``seeded``: ``id, root_id, root`` per vertex; a registered root seeds
    itself (``root_id = id``), every other vertex has nulls.
    ``links``: ``src, dst, edge_id``, one per edge.
    """
    reg = roots.select(F.col("root_id").alias("id"), F.col("root_id"), F.col("root"))
    seeded = vertex_ids(edges).join(reg, "id", "left").select("id", "root_id", "root")
    links = clean_edges(edges).select("src", "dst", "edge_id")
    return seeded, links


def registered_roots(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Registry rows whose id is a vertex of the edge table, as seeds ``v, root, root_id``."""
    reg = roots.select(F.col("root_id").alias("v"), "root", "root_id").dropDuplicates(["v"])
    return reg.join(vertex_ids(edges).withColumnRenamed("id", "v"), "v", "left_semi")


def propagate_ownership(
    scratch: Scratch,
    edges: DataFrame,
    roots: DataFrame,
    *,
    max_depth: int | None = None,
    broadcast_bytes: int = ownership.DEFAULT_BROADCAST_BYTES,
    on_round=None,
) -> DataFrame:
    """``id, root_id, root, depth`` for every owned vertex of an edge table.

    Edges to literal objects only lead to leaves, so they are labelled in a
    final step rather than searched.
    """
    e = real_edges(edges)
    # An edge whose object text is missing still links two ids: it is searched like any other.
    literal = F.coalesce(terms.is_literal(F.col("object")), F.lit(False))
    inner = e.where(~literal).select("src", "dst")
    # A literal target is a leaf only if its id appears nowhere else in the graph (in a
    # consistent table that is always so); other literal edges are searched as well.
    inner_ids = inner.select(F.explode(F.array("src", "dst")).alias("dst")).unionByName(
        e.select(F.col("src").alias("dst"))
    ).distinct()
    lit_edges = e.where(literal).select("src", "dst")
    leaf_links = lit_edges.join(inner_ids, "dst", "left_anti")
    links = inner.unionByName(lit_edges.join(inner_ids, "dst", "left_semi"))
    # The seeds are used by several steps of the labelling: written once.
    seeds = scratch.materialize(registered_roots(edges, roots), "roots")
    labels = ownership.propagate_ownership(
        scratch,
        links,
        seeds,
        leaf_links=leaf_links,
        max_depth=max_depth,
        broadcast_bytes=broadcast_bytes,
        on_round=on_round,
    )
    return labels.select(F.col("v").alias("id"), "root_id", "root", "depth")


def assign_edges(edges: DataFrame, owners: DataFrame) -> DataFrame:
    """Id quads ``src, edge_id, dst, root_id``: edges whose source has an owner."""
    own = owners.select(F.col("id").alias("src"), "root_id")
    return clean_edges(edges).select("src", "edge_id", "dst").join(own, "src").select("src", "edge_id", "dst", "root_id")


def attach_owners(edges: DataFrame, id_quads: DataFrame) -> DataFrame:
    """``subject, predicate, object, edge_id, root_id``: every edge, owner or null."""
    q = id_quads.select("edge_id", "root_id")
    return (
        clean_edges(edges)
        .select("subject", "predicate", "object", "edge_id")
        .join(q, "edge_id", "left")
        .select("subject", "predicate", "object", "edge_id", "root_id")
    )


def resolve_graph_names(attached: DataFrame, roots: DataFrame) -> DataFrame:
    """``subject, predicate, object, graph``: the owner id replaced by its IRI."""
    names = roots.select("root_id", F.col("root").alias("graph")).dropDuplicates(["root_id"])
    return attached.join(names, "root_id", "left").select("subject", "predicate", "object", "graph")


def reconcile_counts(edges: DataFrame, id_quads: DataFrame) -> DataFrame:
    """One row: edges in, owned quads out, and the edges left unassigned."""
    joined = clean_edges(edges).select("edge_id").join(id_quads.select("edge_id", "root_id"), "edge_id", "left")
    counts = joined.agg(F.count(F.lit(1)).alias("n_edges"), F.count("root_id").alias("n_assigned"))
    return counts.select("n_edges", "n_assigned", (F.col("n_edges") - F.col("n_assigned")).alias("n_unassigned"))


def validate_edge_table(edges: DataFrame, marker: str) -> DataFrame:
    """One row of consistency counts for a stored edge table."""
    placeholder = F.col("src").isNull() | F.col("dst").isNull() | F.col("edge_id").isNull()
    counts = edges.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(placeholder).alias("n_placeholder"),
        F.count_if(~placeholder & ~F.col("tag").eqNullSafe(terms.tag(F.col("predicate"), marker))).alias("n_bad_tag"),
    )
    real = real_edges(edges)
    pairs = real.select(F.col("subject").alias("term"), F.col("src").alias("id")).unionByName(
        real.select(F.col("object").alias("term"), F.col("dst").alias("id"))
    ).distinct()

    def n_keys_repeated(df: DataFrame, key: str, metric: str) -> DataFrame:
        per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("k"))
        return per_key.where("k > 1").agg(F.lit(metric).alias("metric"), F.count(F.lit(1)).alias("value"))

    metrics = (
        counts.select(F.explode(F.map_from_arrays(F.array(*(F.lit(c) for c in counts.columns)), F.array(*counts.columns))))
        .select(F.col("key").alias("metric"), "value")
        .unionByName(n_keys_repeated(pairs, "term", "n_split_terms"))
        .unionByName(n_keys_repeated(pairs.where("term IS NOT NULL"), "id", "n_shared_ids"))
        .unionByName(n_keys_repeated(real, "edge_id", "n_repeated_edge_ids"))
    )
    order = ["n_rows", "n_placeholder", "n_bad_tag", "n_split_terms", "n_shared_ids", "n_repeated_edge_ids"]
    return metrics.groupBy().pivot("metric", order).agg(F.first("value")).select(*order)


def reconcile_root_registry(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """``root_id, root, status``: missing, stale and renamed registry entries."""
    implied = (
        real_edges(edges)
        .where(F.col("tag") == "Patient")
        .select(F.col("src").alias("root_id"), F.col("subject").alias("implied"))
        .distinct()
    )
    implied_ids = implied.select("root_id").distinct()
    reg = roots.select("root_id", "root")
    missing = implied.join(reg, "root_id", "left_anti").select(
        "root_id", F.col("implied").alias("root"), F.lit("missing").alias("status")
    )
    stale = reg.join(implied_ids, "root_id", "left_anti").select("root_id", "root", F.lit("stale").alias("status"))
    renamed = (
        reg.join(implied, "root_id")
        .groupBy("root_id", "root")
        .agg(F.count_if(F.col("implied") == F.col("root")).alias("same"))
        .where("same = 0")
        .select("root_id", "root", F.lit("renamed").alias("status"))
    )
    return missing.unionByName(stale).unionByName(renamed)
