"""Ownership labelling: every vertex gets its nearest root.

A vertex is owned by the root that reaches it along subject-to-object edges
in the fewest hops, never passing through another root; among equally near
roots the smallest root IRI in binary string order wins (ids never break a
tie). A root owns itself at depth 0.

How it runs on Spark
--------------------
A plain level-by-level search needs one Spark round per hop, and patient
records contain revision chains hundreds of hops long. The labelling
therefore works on a contracted graph:

1. **Chains.** A vertex with exactly one distinct predecessor can only be
   reached through it, so its label is its predecessor's label plus one.
   Pointer jumping resolves every such vertex to the nearest ancestor that
   has zero or several predecessors (its *anchor*) and the distance to it,
   in log2(chain length) rounds.
2. **Core.** Edges into the remaining (core) vertices are re-rooted at the
   anchor of their source with the summed length, and labels are relaxed
   over this small weighted graph (Bellman-Ford style): each round joins
   only the vertices whose label improved with their out-edges, keeps the
   best candidate per vertex and merges it into the label table.
3. **Expand.** Chain vertices take their anchor's label plus their distance.

Labels compare as ``(depth, root IRI, root id)``, so ties are decided the same
way whatever the order in which candidates arrive. Relaxation only ever
improves a label, which is also what keeps the labelling correct when it is
resumed with more edges or roots (see ``plans.incremental``).

Every round writes its state under the session's checkpoint folder, which
cuts the lineage and survives the loss of executors. The driver only learns
row counts and sizes. A frontier is broadcast only when its measured size
is below ``broadcast_bytes``; larger ones are joined with a shuffle and
adaptive skew handling. Hot keys (vertices with millions of in-edges, roots with millions
of out-edges) are absorbed by map-side partial aggregation of the
``groupBy`` steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rdfsplit.session import Scratch

# A frontier is broadcast to every task only when its rows, as measured
# while it was written, hold at most this many bytes.
DEFAULT_BROADCAST_BYTES = 64 << 20
LABEL = ("depth", "root", "root_id")


def _label(prefix: str = "") -> Column:
    return F.struct(*(F.col(prefix + c).alias(c) for c in LABEL))


def best_labels(cands: DataFrame, per_root: bool) -> DataFrame:
    """The best candidate per vertex (or per vertex and root)."""
    if per_root:
        return cands.groupBy("v", "root").agg(F.min("depth").alias("depth"), F.min("root_id").alias("root_id"))
    return cands.groupBy("v").agg(F.min(_label()).alias("b")).select("v", "b.*")


def _row_bytes() -> Column:
    """An upper estimate of a frontier row's size in a broadcast table."""
    return F.octet_length(F.col("v").cast("string")) + F.coalesce(F.octet_length("root"), F.lit(0)) + F.lit(32)


def _merge(scratch: Scratch, labels: DataFrame | None, cands: DataFrame, per_root: bool, name: str):
    """Merge candidate labels into the label table in one aggregation.

    Old labels and candidates are unioned and grouped by vertex (or vertex
    and root): one shuffle, with map-side combining of repeated candidates.
    Returns the new table (``changed`` marks improved labels), the number
    of changed labels and their size in bytes.
    """
    new = cands.select("v", *LABEL, F.lit(False).alias("old"))
    both = new if labels is None else labels.select("v", *LABEL, F.lit(True).alias("old")).unionByName(new)
    if per_root:
        agg = both.groupBy("v", "root").agg(
            F.min(F.when(F.col("old"), F.col("depth"))).alias("d0"),
            F.min(F.when(~F.col("old"), F.col("depth"))).alias("d1"),
            F.min("root_id").alias("root_id"),
        )
        better = F.col("d1").isNotNull() & (F.col("d0").isNull() | (F.col("d1") < F.col("d0")))
        out = agg.select(
            "v",
            F.when(better, F.col("d1")).otherwise(F.col("d0")).alias("depth"),
            "root",
            "root_id",
            better.alias("changed"),
        )
    else:
        agg = both.groupBy("v").agg(
            F.min(F.when(F.col("old"), _label())).alias("l0"),
            F.min(F.when(~F.col("old"), _label())).alias("l1"),
        )
        better = F.col("l1").isNotNull() & (F.col("l0").isNull() | (F.col("l1") < F.col("l0")))
        out = agg.select(
            "v", F.when(better, F.col("l1")).otherwise(F.col("l0")).alias("l"), better.alias("changed")
        ).select("v", "l.*", "changed")
    table, (n, size) = scratch.materialize_stats(out, name, F.col("changed"), _row_bytes())
    return table, n, size


def relax_rounds(
    scratch: Scratch,
    edges: DataFrame,
    cands: DataFrame,
    labels: DataFrame | None = None,
    *,
    per_root: bool = False,
    max_depth: int | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    on_round=None,
    max_rounds: int | None = None,
) -> tuple[DataFrame, int]:
    """Relax labels over weighted edges until no label improves or ``max_rounds`` pass.

    ``edges`` has ``src, dst, w``; ``cands`` and ``labels`` have
    ``v, depth, root, root_id``. Returns the label table (with ``changed``
    marking the labels the last round improved) and the number of them;
    0 means the labels are final. ``on_round(i, table)`` is called with the
    label table written by each completed round.
    """
    if max_depth is not None:
        cands = cands.where(F.col("depth") <= max_depth)
    table, n, size = _merge(scratch, labels, cands, per_root, "labels-0")
    rounds = 0
    while n > 0 and (max_rounds is None or rounds < max_rounds):
        if on_round is not None:
            on_round(rounds, table)
        rounds += 1
        frontier = table.where("changed").select(F.col("v").alias("src"), *LABEL)
        if size <= broadcast_bytes:
            frontier = F.broadcast(frontier)
        nxt = edges.join(frontier, "src").select(
            F.col("dst").alias("v"), (F.col("depth") + F.col("w")).alias("depth"), "root", "root_id"
        )
        if max_depth is not None:
            nxt = nxt.where(F.col("depth") <= max_depth)
        table, n, size = _merge(scratch, table.drop("changed"), nxt, per_root, f"labels-{rounds}")
    return table, n


def relax(scratch: Scratch, edges: DataFrame, cands: DataFrame, labels: DataFrame | None = None, **kw) -> DataFrame:
    """Relax labels until no label improves; returns the final label table."""
    return relax_rounds(scratch, edges, cands, labels, **kw)[0]


def update_labels(
    scratch: Scratch,
    links: DataFrame,
    cands: DataFrame,
    labels: DataFrame | None,
    *,
    plain_rounds: int = 6,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Improve ``labels`` with new candidates over unit-length ``links`` (``src, dst``).

    Most updates settle within a few rounds of plain relaxation. When one
    does not (a long chain arrived), the labels reached so far, which are
    upper bounds of the final ones, are finished on the contracted graph:
    chains are resolved by pointer jumping, every core edge is relaxed once
    from its anchor's current label, the core is relaxed to a fixpoint and
    chain vertices take their anchor's label plus their distance. Roots
    (depth 0) always stay in the core.
    """
    unit = links.select("src", "dst", F.lit(1).alias("w"))
    table, n = relax_rounds(scratch, unit, cands, labels, broadcast_bytes=broadcast_bytes, max_rounds=plain_rounds)
    current = table.select("v", *LABEL)
    if n == 0:
        return current
    e = links.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    e = scratch.materialize(e, "edges")
    chains, core_edges = contract_chains(scratch, e, current.where(F.col("depth") == 0).select("v"))
    core_now = current.join(chains.select("v"), "v", "left_anti")
    start = core_edges.join(core_now.withColumnRenamed("v", "src"), "src").select(
        F.col("dst").alias("v"), (F.col("depth") + F.col("w")).alias("depth"), "root", "root_id"
    )
    core = relax(scratch, core_edges, start, core_now, broadcast_bytes=broadcast_bytes).select("v", *LABEL)
    expanded = chains.join(core.withColumnRenamed("v", "anchor"), "anchor").select(
        "v", (F.col("depth") + F.col("w")).alias("depth"), "root", "root_id"
    )
    return scratch.materialize(core.unionByName(expanded), "labels-final")


def _jump(ptr: DataFrame) -> DataFrame:
    """One pointer-doubling step: unresolved vertices take their target's pointer."""
    todo = ptr.where(~F.col("done"))
    timed = "since" in ptr.columns
    hop = ptr.select(
        F.col("v").alias("a"),
        F.col("a").alias("a2"),
        F.col("w").alias("w2"),
        F.col("done").alias("done2"),
        *([F.col("since").alias("since2")] if timed else []),
    )
    moved = todo.join(hop, "a").select(
        "v",
        F.col("a2").alias("a"),
        (F.col("w") + F.col("w2")).alias("w"),
        F.col("done2").alias("done"),
        *([F.greatest("since", "since2").alias("since")] if timed else []),
    )
    return ptr.where("done").unionByName(moved)


def contract_chains(scratch: Scratch, edges: DataFrame, anchors: DataFrame, jumps_per_round: int = 2):
    """Split a graph into chain vertices and a weighted core graph.

    ``edges`` holds distinct ``src, dst`` pairs without self-loops;
    ``anchors`` (column ``v``) are vertices that must stay in the core, such
    as the seeds of a search. Returns ``(chains, core_edges)``: chains are
    ``v, anchor, w`` for every vertex with a single predecessor that leads to
    an anchor ``w`` hops up, and core edges are ``src, dst, w`` between core
    vertices. Vertices on predecessor cycles with no way in are unreachable
    and left out of both.

    Each written round applies ``jumps_per_round`` doubling steps (the plan
    reuses the shuffle they share), so a chain of length L takes about
    log2(L) / jumps_per_round rounds. The loop stops when a round resolves
    nothing: while a chain with an anchor remains, every doubling step
    resolves at least one of its vertices.

    Edges may carry ``since``, the batch they arrived in; chains and core
    edges then carry the batch that completed them.
    """
    since = ["since"] if "since" in edges.columns else []
    indeg = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("k"), F.min("src").alias("p"), *(F.min(c).alias(c) for c in since))
    single = (
        indeg.where(F.col("k") == 1)
        .select(F.col("dst").alias("v"), F.col("p").alias("a"), *since)
        .join(anchors.select("v"), "v", "left_anti")
    )
    first = single.join(single.select(F.col("v").alias("a"), F.lit(True).alias("a_single")), "a", "left").select(
        "v", "a", F.lit(1).cast("int").alias("w"), F.col("a_single").isNull().alias("done"), *since
    )
    ptr, n = scratch.materialize_count(first, "chains-0", ~F.col("done"))
    prev = None
    step_no = 0
    while n > 0 and n != prev:
        prev = n
        step_no += 1
        nxt = ptr
        for _ in range(jumps_per_round):
            nxt = _jump(nxt)
        ptr, n = scratch.materialize_count(nxt, f"chains-{step_no}", ~F.col("done"))
    chains = ptr.where("done").select("v", F.col("a").alias("anchor"), "w", *since)
    into_core = edges.join(ptr.select(F.col("v").alias("dst")), "dst", "left_anti")
    via = into_core.join(
        ptr.select(
            F.col("v").alias("src"), F.col("a").alias("anchor"), F.col("w").alias("w0"), "done", *(F.col(c).alias("since0") for c in since)
        ),
        "src",
        "left",
    )
    core = (
        via.where(F.col("done").isNull() | F.col("done"))
        .select(
            F.coalesce("anchor", "src").alias("src"),
            "dst",
            (F.coalesce(F.col("w0"), F.lit(0)) + 1).alias("w"),
            *(F.greatest(c, "since0").alias(c) for c in since),
        )
        .groupBy("src", "dst", *since)
        .agg(F.min("w").alias("w"))
    )
    core = scratch.materialize(core, "core-edges")
    return chains, core


def _merge_history(scratch: Scratch, labels: DataFrame | None, cands: DataFrame, name: str):
    """Merge candidates into a label history: of each vertex, the labels better than all that held before them."""
    new = cands.select("v", "since", "depth", "root", F.lit(False).alias("old"))
    both = new if labels is None else labels.select("v", "since", "depth", "root", F.lit(True).alias("old")).unionByName(new)
    label = F.struct("depth", "root")
    best = both.groupBy("v", "since").agg(F.min(label).alias("l"), F.min(F.when(F.col("old"), label)).alias("l0"))
    earlier = Window.partitionBy("v").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    out = (
        best.withColumn("before", F.min("l").over(earlier))
        .where(F.col("before").isNull() | (F.col("l") < F.col("before")))
        .select("v", "since", "l.*", (F.col("l0").isNull() | (F.col("l") < F.col("l0"))).alias("changed"))
    )
    table, (n, size) = scratch.materialize_stats(out, name, F.col("changed"), _row_bytes())
    return table, n, size


def label_history(
    scratch: Scratch,
    links: DataFrame,
    seeds: DataFrame,
    labels: DataFrame | None,
    *,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """The labels of every vertex after each of several batches, in one search.

    ``links``: ``src, dst, since``; ``seeds``: ``v, since, root``, where
    ``since`` numbers the batch that brought the edge or root, from 0;
    edges known before have -1. ``labels`` are the labels (``v, depth,
    root``) before batch 0.

    A path exists from the latest ``since`` of its edges and its root on, and
    labels only improve with time. So a vertex's history is the list of its
    labels by ``since``, each better than the one before, and the label after
    batch ``t`` is the last with ``since <= t``. Relaxation keeps that list
    instead of a single label. Returns ``v, since, depth, root``.
    """
    e = links.where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(F.min("since").alias("since"))
    e = scratch.materialize(e, "edges")
    start = seeds.select("v", "since", F.lit(0).alias("depth"), "root")
    anchors = seeds.select("v")
    if labels is not None:
        anchors = anchors.unionByName(labels.where(F.col("depth") == 0).select("v"))
    chains, core_edges = contract_chains(scratch, e, anchors.distinct())

    def follow(frontier: DataFrame) -> DataFrame:
        return core_edges.withColumnRenamed("since", "added").join(frontier.withColumnRenamed("v", "src"), "src").select(
            F.col("dst").alias("v"), F.greatest("since", "added").alias("since"), (F.col("depth") + F.col("w")).alias("depth"), "root"
        )

    core = None
    if labels is not None:
        core = labels.join(chains.select("v"), "v", "left_anti").select("v", F.lit(-1).alias("since"), "depth", "root")
        start = start.unionByName(follow(core))
    core, n, size = _merge_history(scratch, core, start, "history-0")
    rounds = 0
    while n > 0:
        rounds += 1
        frontier = core.where("changed").drop("changed")
        core, n, size = _merge_history(
            scratch, core, follow(F.broadcast(frontier) if size <= broadcast_bytes else frontier), f"history-{rounds}"
        )
    core = core.select("v", "since", "depth", "root")
    expanded = (
        chains.withColumnRenamed("since", "added")
        .join(core.withColumnRenamed("v", "anchor"), "anchor")
        .groupBy("v", F.greatest("since", "added").alias("since"))
        .agg(F.min(F.struct((F.col("depth") + F.col("w")).alias("depth"), "root")).alias("l"))
        .select("v", "since", "l.*")
    )
    return scratch.materialize(core.unionByName(expanded), "history")


def shortest_labels(
    scratch: Scratch,
    edges: DataFrame,
    seeds: DataFrame,
    *,
    per_root: bool = False,
    max_depth: int | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    on_round=None,
) -> DataFrame:
    """Best ``(depth, root, root_id)`` label of every vertex reachable from a seed.

    ``edges``: ``src, dst`` (duplicates and self-loops allowed).
    ``seeds``: ``v, root, root_id``, each at depth 0.
    With ``per_root`` the result has one row per (vertex, root) that reaches
    it, with that root's fewest hops; otherwise one row per vertex.
    """
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    e = scratch.materialize(e.select("src", "dst").distinct(), "edges")
    seeds = seeds.select("v", "root", "root_id")
    chains, core_edges = contract_chains(scratch, e, seeds.select("v").distinct())
    start = seeds.select("v", F.lit(0).alias("depth"), "root", "root_id")
    core = relax(
        scratch,
        core_edges,
        start,
        per_root=per_root,
        max_depth=max_depth,
        broadcast_bytes=broadcast_bytes,
        on_round=on_round,
    ).drop("changed")
    expanded = chains.join(core.withColumnRenamed("v", "anchor"), "anchor").select(
        "v", (F.col("depth") + F.col("w")).alias("depth"), "root", "root_id"
    )
    if max_depth is not None:
        expanded = expanded.where(F.col("depth") <= max_depth)
    return core.select("v", *LABEL).unionByName(expanded)


def extend_to_leaves(labels: DataFrame, leaf_edges: DataFrame, per_root: bool = False, max_depth=None) -> DataFrame:
    """Label the targets of ``leaf_edges`` (vertices with no out-edges) one hop on."""
    hop = leaf_edges.select("src", F.col("dst").alias("v")).join(labels.withColumnRenamed("v", "src"), "src")
    cands = hop.select("v", (F.col("depth") + 1).alias("depth"), "root", "root_id")
    if max_depth is not None:
        cands = cands.where(F.col("depth") <= max_depth)
    return labels.select("v", *LABEL).unionByName(best_labels(cands, per_root).select("v", *LABEL))


def propagate_ownership(
    scratch: Scratch,
    links: DataFrame,
    roots: DataFrame,
    *,
    leaf_links: DataFrame | None = None,
    per_root: bool = False,
    max_depth: int | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    on_round=None,
) -> DataFrame:
    """Owner of every vertex reachable from a root.

    ``links``: ``src, dst`` edges whose targets may have out-edges.
    ``leaf_links``: optional ``src, dst`` edges whose targets never have
    out-edges (literal objects); they are labelled in one final step
    instead of taking part in the search.
    ``roots``: ``v, root, root_id``. Edges into a root are ignored, so no
    search passes through another root. Returns ``v, depth, root, root_id``.
    """
    inner = links.join(roots.select(F.col("v").alias("dst")), "dst", "left_anti")
    labels = shortest_labels(
        scratch,
        inner,
        roots,
        per_root=per_root,
        max_depth=max_depth,
        broadcast_bytes=broadcast_bytes,
        on_round=on_round,
    )
    if leaf_links is not None:
        leaves = leaf_links.join(roots.select(F.col("v").alias("dst")), "dst", "left_anti")
        labels = extend_to_leaves(labels, leaves, per_root, max_depth)
    return labels
