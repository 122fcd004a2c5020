"""Jobs that write and read files: table round trips, entity files, exports.

Outputs go to fresh folders below the session's checkpoint root (shared by
all executors); each function returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfsplit.functions import terms
from rdfsplit.plans import jobs
from rdfsplit.plans.edge_table_reports import EDGE_CTE_SQL
from rdfsplit.plans.entity_reports import ENTITY_FILE_LINES_SQL, REACH_CTE_SQL, partition_by_entity
from rdfsplit.plans.statement_reports import BLANK_RE2, LITERAL_RE2
from rdfsplit.session import Scratch, fresh_output_path
from rdfsplit.sources import entity_files, tables, textio


# ------------------------------------------------------------ round trips


def edge_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-placeholder edge rows, stored as tab-separated text and read back."""
    path = fresh_output_path(spark, "edges")
    textio.write_edge_table(tables.real_edges(tables.edge_rows(spark, tables_dir)), path)
    return textio.read_edge_table(spark, path)


def root_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The root registry, stored as two-field text and read back."""
    path = fresh_output_path(spark, "roots")
    textio.write_root_table(tables.root_rows(spark, tables_dir), path)
    return textio.read_root_table(spark, path)


def id_quad_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id quads of the stored graph, stored as four-field text and read back."""
    edges, roots = tables.edge_rows(spark, tables_dir), tables.root_rows(spark, tables_dir)
    quads = jobs.label_edges(Scratch(spark, "quads"), edges, roots)
    path = fresh_output_path(spark, "id_quads")
    textio.write_id_quads(quads, path)
    return textio.read_id_quads(spark, path)


# ----------------------------------------------------------- entity files


def write_entity_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported lines of ``nq_lines`` written as one sorted file per name, read back."""
    path = fresh_output_path(spark, "entities")
    entity_files.write_entity_files(tables.nq_lines(spark, tables_dir), path)
    return entity_files.read_entity_files(spark, path)


def parse_entity_lines(files: DataFrame) -> DataFrame:
    """``file_name, ok, subject, predicate, object, graph`` of exported lines."""
    q = terms.parse_quad(F.col("line"))
    return files.select("file_name", "line", q.alias("q")).select(
        "file_name", "line", F.col("q.ok").alias("ok"), "q.subject", "q.predicate", "q.object", "q.graph"
    )


def valid_quads(files: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Valid quads of exported lines; invalid lines optionally quarantined with their file."""
    parsed = parse_entity_lines(files)
    if quarantine_path:
        parsed.where(~F.col("ok")).select("file_name", "line").write.parquet(quarantine_path)
    return parsed.where("ok").select("file_name", "subject", "predicate", "object", "graph")


def read_entity_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid quads of an older export; invalid lines go to a quarantine table."""
    return valid_quads(tables.nq_lines(spark, tables_dir), fresh_output_path(spark, "quarantine"))


def read_entity_folder(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid quads of an entity folder on disk."""
    return valid_quads(entity_files.read_entity_files(spark, path), quarantine_path)


def repair_entity_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older export's lines restored to valid N-Quads and written as entity files; returns the files."""
    return jobs.repair_entity_files(spark, tables.nq_lines(spark, tables_dir), fresh_output_path(spark, "repaired"))


def validate_entity_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exported line: whether it is a valid quad and whether its file name fits its graph (null without a graph)."""
    parsed = parse_entity_lines(tables.nq_lines(spark, tables_dir))
    g = terms.graph_of_line(F.col("line"))
    name_ok = F.col("file_name") == terms.entity_file_name(g)
    return parsed.select("file_name", "line", F.col("ok").alias("valid"), name_ok.alias("name_ok"))


def export_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per graph: distinct quads in the older export, in a fresh partition, and in both."""
    old = valid_quads(tables.nq_lines(spark, tables_dir)).select("subject", "predicate", "object", "graph").distinct()
    new = (
        partition_by_entity(spark, tables_dir)
        .where(F.col("graph").isNotNull())
        .select("subject", "predicate", "object", "graph")
        .distinct()
    )
    both = old.withColumn("o", F.lit(1)).join(
        new.withColumn("n", F.lit(1)), ["subject", "predicate", "object", "graph"], "full_outer"
    )
    return both.groupBy("graph").agg(
        F.count("o").alias("n_old"), F.count("n").alias("n_new"), F.count_if(F.col("o").isNotNull() & F.col("n").isNotNull()).alias("n_common")
    )


# ------------------------------------------------------------------- jobs


def label_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the labelling job on the stored tables; returns the id quads it published."""
    out = fresh_output_path(spark, "id_quads")
    counts = jobs.label_graph_job(
        spark,
        tables.table_path(tables_dir, "edge_rows"),
        tables.table_path(tables_dir, "root_rows"),
        out,
        fmt="parquet",
    )
    print(f"label_graph: {counts.n_edges} edges in, {counts.n_assigned} quads out, {counts.n_unassigned} unassigned")
    return textio.read_id_quads(spark, out)


def export_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label the stored tables, then write one N-Quads file per root; returns the files."""
    quads = fresh_output_path(spark, "id_quads")
    edges = tables.table_path(tables_dir, "edge_rows")
    roots = tables.table_path(tables_dir, "root_rows")
    jobs.label_graph_job(spark, edges, roots, quads, fmt="parquet")
    out = fresh_output_path(spark, "entities")
    return jobs.export_entities_job(spark, edges, roots, quads, out, fmt="parquet")


def split_into_entity_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines to one N-Quads file per root; returns the written files."""
    result = jobs.split_into_entity_files(spark, tables.nt_lines(spark, tables_dir), fresh_output_path(spark, "split"))
    print(
        f"split_into_entity_files: {result.n_statements} statements, {result.n_assigned} assigned, "
        f"{result.n_unassigned} unassigned, {result.n_malformed} malformed lines"
    )
    return entity_files.read_entity_files(spark, result.entities)


def entity_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of a fresh split: lines and graphs per entity file."""
    result = jobs.split_into_entity_files(spark, tables.nt_lines(spark, tables_dir), fresh_output_path(spark, "split"))
    return spark.read.parquet(f"{result.folder}/manifest")


def entity_file_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and lines of every file of a fresh split, largest first in size.

    Sizes are taken from the files as written (UTF-8 lines plus their line
    breaks), to plan storage and spot the file that dominates export time.
    """
    result = jobs.split_into_entity_files(spark, tables.nt_lines(spark, tables_dir), fresh_output_path(spark, "split"))
    files = entity_files.read_entity_files(spark, result.entities)
    return files.groupBy("file_name").agg(
        F.sum(F.octet_length("line") + 1).cast("long").alias("n_bytes"), F.count(F.lit(1)).alias("n_lines")
    )


def merge_entity_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert a fresh split into a copy of the older export; returns the merged folder's lines."""
    old_folder = fresh_output_path(spark, "old-export")
    entity_files.write_entity_files(tables.nq_lines(spark, tables_dir), old_folder)
    new = jobs.split_into_entity_files(spark, tables.nt_lines(spark, tables_dir), fresh_output_path(spark, "split"))
    return jobs.merge_entity_folders(spark, old_folder, new.entities)


def incremental_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply ``nt_lines`` one UTC day of deliveries at a time; returns the final assignment."""
    from rdfsplit.plans.incremental import incremental_partition as run

    return run(spark, tables.nt_lines(spark, tables_dir), fresh_output_path(spark, "incremental-state"))


def ownership_changes_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day of ``nt_lines``: statements added, statements moved, roots touched."""
    from rdfsplit.plans.incremental import ownership_changes_by_delivery as run

    return run(spark, tables.nt_lines(spark, tables_dir), fresh_output_path(spark, "incremental-state"))


# reference SQL -------------------------------------------------------------

_ROUNDTRIP_EDGES_SQL = """SELECT src, dst, subject, predicate, object, tag, edge_id FROM edge_rows
WHERE src IS NOT NULL AND dst IS NOT NULL AND edge_id IS NOT NULL"""
EDGE_TABLE_ROUNDTRIP_SQL = _ROUNDTRIP_EDGES_SQL
ROOT_TABLE_ROUNDTRIP_SQL = "SELECT root_id, root FROM root_rows"
WRITE_ENTITY_FILES_SQL = "SELECT file_name, line FROM nq_lines"

# An exported line in RE2: subject, predicate, object, graph IRI, final dot.
QUAD_RE2 = (
    r'^\s*(?:<([^\s<>"]*)>|(' + BLANK_RE2 + r'))\s*<([^\s<>"]*)>\s*(?:<([^\s<>"]*)>|('
    + BLANK_RE2 + "|" + LITERAL_RE2 + r'))\s*<([^\s<>"]*)>\s*(\.)\s*(?:#.*)?$'
)
_QUADS_CTE_SQL = f"""nq AS (
  SELECT file_name, line, g.dot = '.' AS ok, g.si || g.sb AS subject, g.p AS predicate, g.oi || g.ol AS object, g.g AS graph
  FROM (SELECT *, regexp_extract(line, '{QUAD_RE2}', ['si', 'sb', 'p', 'oi', 'ol', 'g', 'dot']) AS g FROM nq_lines))"""
READ_ENTITY_FILES_SQL = f"WITH {_QUADS_CTE_SQL} SELECT file_name, subject, predicate, object, graph FROM nq WHERE ok"
_FAULTY_QUAD_RE2 = (
    r'^\s*(?:<([^\s<>"]*)>|(' + BLANK_RE2 + r'))\s*<([^\s<>"]*)>\s*(?:<(' + BLANK_RE2 + r')\s*\.>|(?:<([^\s<>"]*)>|('
    + LITERAL_RE2 + r'))(?:\s*\.>)?|(' + BLANK_RE2 + r'))\s*<([^\s<>"]*)>\s*(\.)\s*(?:#.*)?$'
)
REPAIR_ENTITY_EXPORTS_SQL = f"""WITH nq AS (
  SELECT file_name, regexp_extract(line, '{_FAULTY_QUAD_RE2}', ['si', 'sb', 'p', 'ob', 'oi', 'ol', 'op', 'g', 'dot']) AS g FROM nq_lines),
parts AS (SELECT file_name, g.si || g.sb AS s, g.p AS p, g.ob || g.oi || g.ol || g.op AS o, g.g AS g FROM nq WHERE g.dot = '.')
SELECT file_name, CASE WHEN starts_with(s, '_:') THEN s ELSE '<' || s || '>' END || ' <' || p || '> '
       || CASE WHEN starts_with(o, '_:') OR starts_with(o, '"') THEN o ELSE '<' || o || '>' END || ' <' || g || '> .' AS line
FROM parts"""
_GRAPH_OF_LINE_SQL = "CASE WHEN regexp_matches(line, '<([^<>]*)>\\s*\\.\\s*$') THEN regexp_extract(line, '<([^<>]*)>\\s*\\.\\s*$', 1) END"
VALIDATE_ENTITY_FILES_SQL = f"""WITH {_QUADS_CTE_SQL}
SELECT file_name, line, ok AS valid,
       file_name = split_part(rtrim({_GRAPH_OF_LINE_SQL}, '/'), '/', -1) || '.nq' AS name_ok
FROM nq"""
EXPORT_DIFF_SQL = f"""WITH {REACH_CTE_SQL}, {_QUADS_CTE_SQL},
old AS (SELECT DISTINCT subject, predicate, object, graph FROM nq WHERE ok),
new AS (SELECT DISTINCT subject, predicate, object, graph FROM quads WHERE graph IS NOT NULL),
both_ AS (SELECT coalesce(o.graph, n.graph) AS graph, o.subject IS NOT NULL AS in_old, n.subject IS NOT NULL AS in_new
          FROM old o FULL OUTER JOIN new n
          ON o.subject = n.subject AND o.predicate = n.predicate AND o.object = n.object AND o.graph = n.graph)
SELECT graph, count(*) FILTER (WHERE in_old) AS n_old, count(*) FILTER (WHERE in_new) AS n_new,
       count(*) FILTER (WHERE in_old AND in_new) AS n_common
FROM both_ GROUP BY graph"""
_RENDER_SQL = "CASE WHEN starts_with({0}, '\"') OR starts_with({0}, '_:') THEN {0} ELSE '<' || {0} || '>' END"
EXPORT_ENTITIES_SQL = f"""WITH {EDGE_CTE_SQL}
SELECT split_part(rtrim(r.root, '/'), '/', -1) || '.nq' AS file_name,
       {_RENDER_SQL.format('e.subject')} || ' <' || e.predicate || '> ' || {_RENDER_SQL.format('e.object')} || ' '
       || {_RENDER_SQL.format('r.root')} || ' .' AS line
FROM e JOIN quads q USING (edge_id) JOIN (SELECT DISTINCT ON (root_id) * FROM root_rows) r ON q.root_id = r.root_id
WHERE e.subject IS NOT NULL AND e.predicate IS NOT NULL AND e.object IS NOT NULL"""
ENTITY_FILE_MANIFEST_SQL = f"""WITH files AS ({ENTITY_FILE_LINES_SQL})
SELECT file_name, count(*) AS n_lines,
       count(DISTINCT regexp_extract(line, '<([^<>]*)>\\s*\\.\\s*$', 1)) AS n_graphs
FROM files GROUP BY file_name"""
MERGE_ENTITY_EXPORTS_SQL = f"""WITH new AS ({ENTITY_FILE_LINES_SQL}),
new_graphs AS (SELECT DISTINCT regexp_extract(line, '<([^<>]*)>\\s*\\.\\s*$', 1) AS g FROM new),
old AS (SELECT file_name, line, {_GRAPH_OF_LINE_SQL} AS g FROM nq_lines)
SELECT file_name, line FROM new
UNION ALL
SELECT file_name, line FROM old WHERE g IS NULL OR g NOT IN (SELECT g FROM new_graphs)"""
ENTITY_FILE_BYTES_SQL = f"""WITH files AS ({ENTITY_FILE_LINES_SQL})
SELECT file_name, sum(octet_length(encode(line)) + 1)::BIGINT AS n_bytes, count(*) AS n_lines FROM files GROUP BY file_name"""
