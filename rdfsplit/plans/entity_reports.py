"""Jobs over the entity partition of ``nt_lines``: sizes, overlaps, lookups.

Every job labels the graph once (see ``operators.ownership``) and derives
its report with joins and aggregations on the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rdfsplit import DEFAULT_MARKER
from rdfsplit.functions import terms
from rdfsplit.operators import ownership, sketches
from rdfsplit.operators.lines import parse_triples
from rdfsplit.operators.tagging import find_roots
from rdfsplit.plans.partition import EntityPartition, label_statements
from rdfsplit.plans.statement_reports import CLASSIFIED_LINES_SQL, ROOTS_CTE_SQL, statements
from rdfsplit.session import Scratch
from rdfsplit.sources import tables

HOT_PATIENT = "http://ehr.example.org/patient/P0000000017"
LARGEST_COUNT = 10
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7


def _labelled(
    spark: SparkSession, tables_dir: str, purpose: str, *, with_leaves=False, per_root=False, marker=DEFAULT_MARKER
) -> EntityPartition:
    scratch = Scratch(spark, purpose)
    return label_statements(scratch, statements(spark, tables_dir), marker, with_leaves=with_leaves, per_root=per_root)


def partition_by_entity(spark: SparkSession, tables_dir: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Every statement with ``graph``, the IRI of its subject's owner (or null)."""
    return _labelled(spark, tables_dir, "partition", marker=marker).quads()


def unassigned_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements whose subject no root reaches."""
    return partition_by_entity(spark, tables_dir).where(F.col("graph").isNull()).select("subject", "predicate", "object")


def orphan_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unassigned statements grouped by subject."""
    return unassigned_triples(spark, tables_dir).groupBy("subject").agg(
        F.count(F.lit(1)).alias("n_statements"), F.count_distinct("predicate").alias("n_predicates")
    )


def entity_lookup(spark: SparkSession, tables_dir: str, root: str = HOT_PATIENT) -> DataFrame:
    """All statements owned by one root, repeats included."""
    q = partition_by_entity(spark, tables_dir)
    return q.where(F.col("graph") == F.lit(root)).select("subject", "predicate", "object")


def predicate_usage_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements per (root, predicate) in each named graph."""
    q = partition_by_entity(spark, tables_dir).where(F.col("graph").isNotNull())
    return q.groupBy(F.col("graph").alias("root"), "predicate").agg(F.count(F.lit(1)).alias("n_statements"))


def format_nquads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owned statements rendered as N-Quads lines, the owner as graph term."""
    q = partition_by_entity(spark, tables_dir).where(F.col("graph").isNotNull())
    line = terms.nquads_line(F.col("subject"), F.col("predicate"), F.col("object"), F.col("graph"))
    return q.select("subject", "predicate", "object", "graph", line.alias("line"))


def name_entity_files(spark: SparkSession, tables_dir: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    """``graph, file_name`` for every root."""
    roots = find_roots(statements(spark, tables_dir), marker)
    return roots.select(F.col("root").alias("graph"), terms.entity_file_name(F.col("root")).alias("file_name"))


def file_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roots whose file name is shared with at least one other root."""
    named = name_entity_files(spark, tables_dir)
    per_name = named.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_roots")).where("n_roots > 1")
    return named.join(per_name, "file_name").select("file_name", F.col("graph").alias("root"), "n_roots")


def entity_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per root: owned statement rows, owned terms (itself included), greatest depth."""
    part = _labelled(spark, tables_dir, "sizes", with_leaves=True)
    return _sizes(part)


def _sizes(part: EntityPartition) -> DataFrame:
    st = part.statements.select("subject").join(
        part.owners.select(F.col("term").alias("subject"), "root"), "subject"
    ).groupBy("root").agg(F.count(F.lit(1)).alias("n_statements"))
    owned = part.owners.groupBy("root").agg(
        F.count(F.lit(1)).alias("n_terms"), F.max("depth").cast("int").alias("max_depth")
    )
    return owned.join(st, "root", "left").select(
        "root", F.coalesce("n_statements", F.lit(0)).alias("n_statements"), "n_terms", "max_depth"
    )


def approx_entity_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of statements per root."""
    q = partition_by_entity(spark, tables_dir).where(F.col("graph").isNotNull())
    sizes = q.groupBy("graph").agg(F.count(F.lit(1)).alias("n_statements"))
    return sketches.approx_size_quantiles(sizes, "n_statements")


def largest_entities(spark: SparkSession, tables_dir: str, k: int = LARGEST_COUNT) -> DataFrame:
    """The ``k`` roots with the most owned statements (a top-k report)."""
    sizes = entity_sizes(spark, tables_dir)
    top = sizes.orderBy(F.desc("n_statements"), F.asc("root")).limit(k)
    # The top-k is taken per task first; this window only numbers the k rows kept.
    rank = F.row_number().over(Window.orderBy(F.desc("n_statements"), F.asc("root")))
    return top.select(rank.alias("rank"), "root", "n_statements")


def ownership_depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owned terms per distance from their root; depth 0 counts the roots."""
    part = _labelled(spark, tables_dir, "depths", with_leaves=True)
    return part.owners.groupBy(F.col("depth").cast("int").alias("depth")).agg(F.count(F.lit(1)).alias("n_terms"))


def multi_root_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (term, root) such that the root reaches the term without entering another root."""
    part = _labelled(spark, tables_dir, "reach", with_leaves=True, per_root=True)
    return part.owners.select("term", "root", F.col("depth").cast("int").alias("hops"))


def _reach_summary(reach: DataFrame) -> DataFrame:
    """Per term: roots reaching it, nearest distance, roots at that distance and the winner."""
    by_hops = reach.groupBy("term", "hops").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("root"))
    # Distances are distinct within a term, so the smallest struct is that of the nearest roots.
    summary = by_hops.groupBy("term").agg(
        F.sum("n").alias("n_roots"), F.min(F.struct("hops", "n", "root")).alias("nearest")
    )
    return summary.select(
        "term",
        "n_roots",
        F.col("nearest.hops").alias("min_hops"),
        F.col("nearest.n").alias("n_at_min"),
        F.col("nearest.root").alias("owner"),
    )


def contested_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that two or more roots reach at the same nearest distance."""
    s = _reach_summary(multi_root_reach(spark, tables_dir))
    return s.where(F.col("n_at_min") >= 2).select(
        "term", F.col("min_hops").alias("depth"), F.col("n_at_min").alias("n_roots"), "owner"
    )


def shared_vertex_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms reached by two or more roots: how many, how near, who owns them."""
    s = _reach_summary(multi_root_reach(spark, tables_dir))
    return s.where(F.col("n_roots") >= 2).select("term", "n_roots", "min_hops", "owner")


def roots_linked_to_roots(spark: SparkSession, tables_dir: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Statements linking one root to a different root, counted per (source, predicate, target)."""
    st = statements(spark, tables_dir)
    roots = find_roots(st, marker)
    linked = (
        st.join(roots.select(F.col("root").alias("subject")), "subject", "left_semi")
        .join(roots.select(F.col("root").alias("object")), "object", "left_semi")
        .where(F.col("subject") != F.col("object"))
    )
    return linked.groupBy(
        F.col("subject").alias("source_root"), "predicate", F.col("object").alias("target_root")
    ).agg(F.count(F.lit(1)).alias("n_statements"))


def entity_closure(spark: SparkSession, tables_dir: str, root: str = HOT_PATIENT) -> DataFrame:
    """Everything reachable from one root, through other roots too, with its fewest hops."""
    scratch = Scratch(spark, "closure")
    st = scratch.materialize(statements(spark, tables_dir).select("subject", "object"), "statements")
    src = st.select(F.col("subject").alias("v")).where(F.col("v") == F.lit(root)).limit(1)
    seeds = src.select("v", F.col("v").alias("root"), F.lit(None).cast("long").alias("root_id"))
    links = st.where(~terms.is_literal(F.col("object"))).select(
        F.col("subject").alias("src"), F.col("object").alias("dst")
    )
    leaves = st.where(terms.is_literal(F.col("object"))).select(
        F.col("subject").alias("src"), F.col("object").alias("dst")
    )
    labels = ownership.shortest_labels(scratch, links, seeds)
    labels = ownership.extend_to_leaves(labels, leaves)
    return labels.select(F.col("v").alias("term"), F.col("depth").cast("int").alias("hops"))


def late_delivery_impact(spark: SparkSession, tables_dir: str, late_after: str = "24 hours") -> DataFrame:
    """Statements whose owner changed because of rows that arrived more than ``late_after`` after extraction.

    The graph is labelled without the late rows and with all of them. Only
    subjects whose owner differs meet the statements again. ``n_rows`` counts
    the statement's rows that were not late; rows without an extraction time
    never are.
    """
    scratch = Scratch(spark, "late")
    late = F.coalesce(F.col("received_at") > F.col("extracted_at") + F.expr(f"INTERVAL {late_after}"), F.lit(False))
    rows = tables.nt_lines(spark, tables_dir).withColumn("late", late)
    st = scratch.materialize(parse_triples(rows, "drop", keep=("late",)), "statements")
    in_time = st.where("NOT late").select("subject", "predicate", "object")
    before, after = (label_statements(scratch, t, materialize=False).owners for t in (in_time, st))
    moved = after.select(F.col("term").alias("subject"), F.col("root").alias("graph_with_late")).join(
        before.select(F.col("term").alias("subject"), F.col("root").alias("graph_without_late")), "subject", "left"
    ).where(~F.col("graph_with_late").eqNullSafe(F.col("graph_without_late")))
    return in_time.join(moved, "subject").groupBy(
        "subject", "predicate", "object", "graph_without_late", "graph_with_late"
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def sample_entities(
    spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Complete named graphs of a random sample of roots (a sampling report).

    Each root is kept with probability ``fraction``, decided by a seeded
    hash of its IRI, so the same seed gives the same sample on any cluster
    and the kept graphs are complete.
    """
    q = partition_by_entity(spark, tables_dir).where(F.col("graph").isNotNull())
    u = (F.xxhash64(F.lit(seed), F.col("graph")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / float(1 << 53)
    return q.where(u < fraction).select("subject", "predicate", "object", "graph")


# Reference SQL (DuckDB). The recursive query lists, per term, every root
# that reaches it with its fewest hops (never entering another root); the
# owner is the pair (hops, root IRI) that sorts first. It shares no method
# with the contracted-graph labelling above.
REACH_CTE_SQL = f"""{CLASSIFIED_LINES_SQL}, {ROOTS_CTE_SQL},
edges AS (SELECT DISTINCT subject AS src, object AS dst FROM st WHERE object NOT IN (SELECT root FROM roots)),
reach AS (
  WITH RECURSIVE r(term, root, hops) USING KEY (term, root) AS (
    SELECT root, root, 0 FROM roots
    UNION
    SELECT e.dst, r.root, min(r.hops + 1) FROM r JOIN edges e ON e.src = r.term
    WHERE NOT EXISTS (SELECT 1 FROM recurring.r x WHERE x.term = e.dst AND x.root = r.root)
    GROUP BY e.dst, r.root)
  SELECT term, root, hops FROM r),
owner AS (SELECT term, arg_min(root, (hops, root)) AS root, min(hops) AS depth FROM reach GROUP BY term),
quads AS (SELECT st.subject, st.predicate, st.object, owner.root AS graph FROM st LEFT JOIN owner ON st.subject = owner.term)"""

_RENDER = "CASE WHEN starts_with({0}, '\"') OR starts_with({0}, '_:') THEN {0} ELSE '<' || {0} || '>' END"

PARTITION_BY_ENTITY_SQL = f"WITH {REACH_CTE_SQL} SELECT subject, predicate, object, graph FROM quads"
UNASSIGNED_TRIPLES_SQL = f"WITH {REACH_CTE_SQL} SELECT subject, predicate, object FROM quads WHERE graph IS NULL"
ORPHAN_SUBJECTS_SQL = f"""WITH {REACH_CTE_SQL}
SELECT subject, count(*) AS n_statements, count(DISTINCT predicate) AS n_predicates
FROM quads WHERE graph IS NULL GROUP BY subject"""
ENTITY_LOOKUP_SQL = f"""WITH {REACH_CTE_SQL}
SELECT subject, predicate, object FROM quads WHERE graph = '{HOT_PATIENT}'"""
PREDICATE_USAGE_PER_ENTITY_SQL = f"""WITH {REACH_CTE_SQL}
SELECT graph AS root, predicate, count(*) AS n_statements FROM quads WHERE graph IS NOT NULL GROUP BY ALL"""
FORMAT_NQUADS_SQL = f"""WITH {REACH_CTE_SQL}
SELECT subject, predicate, object, graph,
       {_RENDER.format('subject')} || ' <' || predicate || '> ' || {_RENDER.format('object')} || ' '
       || {_RENDER.format('graph')} || ' .' AS line
FROM quads WHERE graph IS NOT NULL"""
NAME_ENTITY_FILES_SQL = f"""WITH {CLASSIFIED_LINES_SQL}, {ROOTS_CTE_SQL}
SELECT root AS graph, split_part(rtrim(root, '/'), '/', -1) || '.nq' AS file_name FROM roots"""
FILE_NAME_COLLISIONS_SQL = f"""WITH {CLASSIFIED_LINES_SQL}, {ROOTS_CTE_SQL},
named AS (SELECT root, split_part(rtrim(root, '/'), '/', -1) || '.nq' AS file_name FROM roots),
shared AS (SELECT file_name, count(*) AS n_roots FROM named GROUP BY file_name HAVING count(*) > 1)
SELECT file_name, root, n_roots FROM named JOIN shared USING (file_name)"""
ENTITY_SIZES_SQL = f"""WITH {REACH_CTE_SQL},
sizes AS (
  SELECT o.root, (SELECT count(*) FROM st JOIN owner x ON st.subject = x.term WHERE x.root = o.root) AS n_statements,
         count(*) AS n_terms, max(o.depth) AS max_depth
  FROM owner o GROUP BY o.root)
SELECT root, n_statements, n_terms, max_depth FROM sizes"""
LARGEST_ENTITIES_SQL = f"""WITH {REACH_CTE_SQL},
sizes AS (SELECT x.root, count(*) AS n_statements FROM st JOIN owner x ON st.subject = x.term GROUP BY x.root)
SELECT CAST(row_number() OVER (ORDER BY n_statements DESC, root) AS INTEGER) AS rank, root, n_statements
FROM sizes ORDER BY rank LIMIT 10"""
OWNERSHIP_DEPTH_HISTOGRAM_SQL = f"WITH {REACH_CTE_SQL} SELECT depth, count(*) AS n_terms FROM owner GROUP BY depth"
MULTI_ROOT_REACH_SQL = f"WITH {REACH_CTE_SQL} SELECT term, root, hops FROM reach"
_NEAREST_SQL = """nearest AS (SELECT term, min(hops) AS d, count(*) AS n_all FROM reach GROUP BY term),
at_min AS (SELECT r.term, count(*) AS n_roots, min(r.root) AS owner FROM reach r JOIN nearest n
           ON r.term = n.term AND r.hops = n.d GROUP BY r.term)"""
CONTESTED_VERTICES_SQL = f"""WITH {REACH_CTE_SQL}, {_NEAREST_SQL}
SELECT a.term, n.d AS depth, a.n_roots, a.owner FROM at_min a JOIN nearest n USING (term) WHERE a.n_roots >= 2"""
SHARED_VERTEX_SUMMARY_SQL = f"""WITH {REACH_CTE_SQL}, {_NEAREST_SQL}
SELECT n.term, n.n_all AS n_roots, n.d AS min_hops, a.owner FROM nearest n JOIN at_min a USING (term) WHERE n.n_all >= 2"""
ROOTS_LINKED_TO_ROOTS_SQL = f"""WITH {CLASSIFIED_LINES_SQL}, {ROOTS_CTE_SQL}
SELECT subject AS source_root, predicate, object AS target_root, count(*) AS n_statements
FROM st WHERE subject IN (SELECT root FROM roots) AND object IN (SELECT root FROM roots) AND subject <> object
GROUP BY ALL"""
ENTITY_CLOSURE_SQL = f"""WITH {CLASSIFIED_LINES_SQL},
edges AS (SELECT DISTINCT subject AS src, object AS dst FROM st),
closure AS (
  WITH RECURSIVE r(term, hops) USING KEY (term) AS (
    SELECT DISTINCT subject, 0 FROM st WHERE subject = '{HOT_PATIENT}'
    UNION
    SELECT e.dst, min(r.hops + 1) FROM r JOIN edges e ON e.src = r.term
    WHERE NOT EXISTS (SELECT 1 FROM recurring.r x WHERE x.term = e.dst)
    GROUP BY e.dst)
  SELECT term, hops FROM r)
SELECT term, hops FROM closure"""
LATE_DELIVERY_IMPACT_SQL = f"""WITH in_time AS (
  WITH nt_lines AS (SELECT * FROM main.nt_lines WHERE extracted_at IS NULL OR received_at <= extracted_at + INTERVAL 24 HOURS),
  {REACH_CTE_SQL.strip()}
  SELECT subject, predicate, object, graph, count(*) AS n_rows FROM quads GROUP BY ALL),
everything AS (WITH {REACH_CTE_SQL} SELECT DISTINCT subject, graph FROM quads)
SELECT i.subject, i.predicate, i.object, i.graph AS graph_without_late, e.graph AS graph_with_late, i.n_rows
FROM in_time i JOIN everything e ON i.subject = e.subject WHERE i.graph IS DISTINCT FROM e.graph"""
ENTITY_FILE_LINES_SQL = f"""WITH {REACH_CTE_SQL}
SELECT split_part(rtrim(graph, '/'), '/', -1) || '.nq' AS file_name,
       {_RENDER.format('subject')} || ' <' || predicate || '> ' || {_RENDER.format('object')} || ' '
       || {_RENDER.format('graph')} || ' .' AS line
FROM quads WHERE graph IS NOT NULL"""
