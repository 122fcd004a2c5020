"""Jobs over the delivered line table ``nt_lines``: parsing, profiles, ids.

Each function takes a session and the folder holding the stored tables and
returns a DataFrame; none of them collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rdfsplit import DEFAULT_MARKER
from rdfsplit.functions import terms
from rdfsplit.operators import encoding, lines, sketches
from rdfsplit.operators.tagging import find_roots as _find_roots
from rdfsplit.operators.tagging import tag_triples as _tag_triples
from rdfsplit.sources import tables

OVERSIZED_LITERAL_CHARS = 65536
HOT_VERTEX_COUNT = 20


def statements(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Statements of ``nt_lines``; malformed lines dropped, repeats kept."""
    return lines.parse_triples(tables.nt_lines(spark, tables_dir), "drop", keep=keep)


def parse_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements(spark, tables_dir)


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.drop_blank_lines(tables.nt_lines(spark, tables_dir))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.quarantine_malformed_lines(tables.nt_lines(spark, tables_dir))


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.malformed_line_report(tables.nt_lines(spark, tables_dir))


def tag_triples(spark: SparkSession, tables_dir: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    return _tag_triples(statements(spark, tables_dir), marker)


def find_roots(spark: SparkSession, tables_dir: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    return _find_roots(statements(spark, tables_dir), marker)


def distinct_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements(spark, tables_dir).distinct()


def duplicate_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements that occur in two or more rows, with their row count ``n``."""
    return (
        statements(spark, tables_dir)
        .groupBy("subject", "predicate", "object")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def term_kind_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per predicate: statement rows whose object is an IRI, a blank node or a literal."""
    o = F.col("object")
    return statements(spark, tables_dir).groupBy("predicate").agg(
        F.count_if(~terms.is_literal(o) & ~terms.is_blank(o)).alias("n_iri"),
        F.count_if(terms.is_blank(o)).alias("n_blank"),
        F.count_if(terms.is_literal(o)).alias("n_literal"),
    )


def literal_datatype_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal objects counted by form: plain, per language tag, per datatype."""
    lit = statements(spark, tables_dir).where(terms.is_literal(F.col("object")))
    return (
        lit.select(terms.literal_kind(F.col("object")).alias("kind"), terms.literal_qualifier(F.col("object")).alias("qualifier"))
        .groupBy("kind", "qualifier")
        .agg(F.count(F.lit(1)).alias("n_literals"))
    )


def marker_near_misses(spark: SparkSession, tables_dir: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Predicates that look like the marker but are not; their subjects lose their record."""
    st = statements(spark, tables_dir)
    word = marker.split("#")[-1].lower()
    stripped = F.lower(F.rtrim(F.col("predicate"), F.lit("/")))
    near = st.where((terms.tag(F.col("predicate"), marker) == "Ordinary") & stripped.endswith(word))
    roots = _find_roots(st, marker).select(F.col("root").alias("subject"), F.lit(True).alias("is_root"))
    per_subject = near.groupBy("predicate", "subject").agg(F.count(F.lit(1)).alias("n")).join(roots, "subject", "left")
    return per_subject.groupBy("predicate").agg(
        F.sum("n").cast("long").alias("n_statements"),
        F.count(F.lit(1)).alias("n_subjects"),
        F.count_if(F.col("is_root").isNull()).alias("n_subjects_not_root"),
    )


def oversized_literals(spark: SparkSession, tables_dir: str, limit: int = OVERSIZED_LITERAL_CHARS) -> DataFrame:
    """Statements whose literal object is longer than ``limit`` code points."""
    st = statements(spark, tables_dir, keep=("file_name", "line_no", "received_at"))
    n = F.char_length(F.col("object")).cast("long")
    return st.where(terms.is_literal(F.col("object")) & (n > limit)).select(
        "file_name", "line_no", "received_at", "subject", "predicate", n.alias("n_chars")
    )


def hot_vertices(spark: SparkSession, tables_dir: str, k: int = HOT_VERTEX_COUNT) -> DataFrame:
    """The ``k`` objects in the most statement rows, ranked (a top-k report)."""
    counts = statements(spark, tables_dir).groupBy(F.col("object").alias("term")).agg(
        F.count(F.lit(1)).alias("n_statements")
    )
    top = counts.orderBy(F.desc("n_statements"), F.asc("term")).limit(k)
    # The top-k is taken per task first; this window only numbers the k rows kept.
    rank = F.row_number().over(Window.orderBy(F.desc("n_statements"), F.asc("term")))
    return top.select(rank.alias("rank"), "term", "n_statements")


def distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.distinct_terms(statements(spark, tables_dir))


def assign_vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoding.assign_vertex_ids(encoding.distinct_terms(statements(spark, tables_dir)))


def assign_edge_ids(spark: SparkSession, tables_dir: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    return encoding.assign_edge_ids(_tag_triples(statements(spark, tables_dir), marker))


def encode_edges(spark: SparkSession, tables_dir: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    return encoding.encode_edges(_tag_triples(statements(spark, tables_dir), marker))


def ntriples_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements rendered as canonical N-Triples lines and parsed again.

    The second parse must give back the first one's terms; the rendered
    line is returned beside them.
    """
    rendered = statements(spark, tables_dir).select(
        terms.ntriples_line(F.col("subject"), F.col("predicate"), F.col("object")).alias("value")
    )
    return lines.parse_triples(rendered, "error", keep=("value",)).select(
        "subject", "predicate", "object", F.col("value").alias("line")
    )


def blank_node_scope_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank-node labels used in more than one extract file.

    Blank-node labels are read as one node across all files of a read, so a
    label reused by two extract files joins two unrelated records. One row
    per such label: how many files use it and in how many statement rows.
    """
    st = statements(spark, tables_dir, keep=("file_name",))
    uses = st.select("file_name", F.explode(F.array("subject", "object")).alias("label")).where(
        terms.is_blank(F.col("label"))
    )
    per_file = uses.groupBy("label", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").cast("long").alias("n_uses"))
        .where(F.col("n_files") > 1)
    )


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct terms, to size dictionaries before encoding."""
    return sketches.approx_distinct_terms(statements(spark, tables_dir))


def approx_hot_vertices(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Objects in at least ``share`` of statement rows, found in one bounded-memory pass."""
    return sketches.heavy_objects(statements(spark, tables_dir), share)


def latest_delivery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each extract file's latest delivery, exact copies kept once."""
    nt = tables.nt_lines(spark, tables_dir)
    latest = nt.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return nt.join(latest, ["file_name", "received_at"], "left_semi").dropDuplicates(
        ["file_name", "line_no", "received_at"]
    ).select(*tables.LINE_COLUMNS)


# Reference SQL (DuckDB over views named after the stored tables). The
# statement grammar is the same as the Spark parser's, written for RE2,
# which has no possessive quantifiers or lookahead.
BLANK_RE2 = r'_:[^\s<>"]*[^\s<>".]'
LITERAL_RE2 = r'"(?:[^"\\]|\\.)*"(?:\^\^<[^\s<>"]*>|@[A-Za-z]+(?:-[A-Za-z0-9]+)*)?'
STATEMENT_RE2 = (
    r'^\s*(?:<([^\s<>"]*)>|(' + BLANK_RE2 + r'))\s*<([^\s<>"]*)>\s*(?:<([^\s<>"]*)>|('
    + BLANK_RE2 + "|" + LITERAL_RE2 + r'))\s*(?:(?:<[^\s<>"]*>|' + BLANK_RE2 + r')\s*)?(\.)\s*(?:#.*)?$'
)
SKIPPABLE_SQL = "(ltrim(value, ' ' || chr(9) || chr(13)) = '' OR starts_with(ltrim(value, ' ' || chr(9) || chr(13)), '#'))"
CLASSIFIED_LINES_SQL = f"""
classified AS (
  SELECT *, CASE WHEN g.dot = '.' THEN 'statement' WHEN {SKIPPABLE_SQL} THEN 'skip' ELSE 'malformed' END AS kind,
         g.si || g.sb AS subject, g.p AS predicate, replace(g.oi || g.ol, chr(9), '\\t') AS object
  FROM (SELECT *, regexp_extract(value, '{STATEMENT_RE2}', ['si', 'sb', 'p', 'oi', 'ol', 'dot']) AS g FROM nt_lines)
),
st AS (SELECT file_name, line_no, received_at, subject, predicate, object FROM classified WHERE kind = 'statement')"""
TAG_SQL = "CASE WHEN split_part(split_part(predicate, '/', -1), '\\', -1) = 'cdm#demography' THEN 'Patient' ELSE 'Ordinary' END"
ROOTS_CTE_SQL = f"roots AS (SELECT DISTINCT subject AS root FROM st WHERE {TAG_SQL} = 'Patient')"

PARSE_TRIPLES_SQL = f"WITH {CLASSIFIED_LINES_SQL} SELECT subject, predicate, object FROM st"
DROP_BLANK_LINES_SQL = f"SELECT file_name, line_no, value, extracted_at, received_at FROM nt_lines WHERE NOT {SKIPPABLE_SQL}"
QUARANTINE_MALFORMED_LINES_SQL = (
    f"WITH {CLASSIFIED_LINES_SQL} SELECT file_name, line_no, value, received_at FROM classified WHERE kind = 'malformed'"
)
MALFORMED_LINE_REPORT_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT file_name, count(*) AS n_rows, count(*) FILTER (WHERE kind = 'skip') AS n_skipped,
       count(*) FILTER (WHERE kind = 'statement') AS n_statements, count(*) FILTER (WHERE kind = 'malformed') AS n_malformed
FROM classified GROUP BY file_name"""
TAG_TRIPLES_SQL = f"WITH {CLASSIFIED_LINES_SQL} SELECT subject, predicate, object, {TAG_SQL} AS tag FROM st"
FIND_ROOTS_SQL = f"WITH {CLASSIFIED_LINES_SQL}, {ROOTS_CTE_SQL} SELECT root FROM roots"
DISTINCT_TRIPLES_SQL = f"WITH {CLASSIFIED_LINES_SQL} SELECT DISTINCT subject, predicate, object FROM st"
DUPLICATE_TRIPLES_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT subject, predicate, object, count(*) AS n FROM st GROUP BY ALL HAVING count(*) >= 2"""
TERM_KIND_PROFILE_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT predicate,
       count(*) FILTER (WHERE NOT starts_with(object, '"') AND NOT starts_with(object, '_:')) AS n_iri,
       count(*) FILTER (WHERE starts_with(object, '_:')) AS n_blank,
       count(*) FILTER (WHERE starts_with(object, '"')) AS n_literal
FROM st GROUP BY predicate"""
LITERAL_DATATYPE_PROFILE_SQL = f"""WITH {CLASSIFIED_LINES_SQL},
lit AS (SELECT regexp_extract(object, '^"(?:[^"\\\\]|\\\\.)*"(.*)$', 1) AS suffix FROM st WHERE starts_with(object, '"'))
SELECT CASE WHEN starts_with(suffix, '^^') THEN 'typed' WHEN starts_with(suffix, '@') THEN 'lang' ELSE 'plain' END AS kind,
       CASE WHEN starts_with(suffix, '^^') THEN suffix[4:-2] WHEN starts_with(suffix, '@') THEN suffix[2:] END AS qualifier,
       count(*) AS n_literals
FROM lit GROUP BY ALL"""
MARKER_NEAR_MISSES_SQL = f"""WITH {CLASSIFIED_LINES_SQL}, {ROOTS_CTE_SQL},
near AS (SELECT * FROM st WHERE {TAG_SQL} = 'Ordinary' AND ends_with(lower(rtrim(predicate, '/')), 'demography'))
SELECT predicate, count(*) AS n_statements, count(DISTINCT subject) AS n_subjects,
       count(DISTINCT subject) FILTER (WHERE subject NOT IN (SELECT root FROM roots)) AS n_subjects_not_root
FROM near GROUP BY predicate"""
OVERSIZED_LITERALS_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT file_name, line_no, received_at, subject, predicate, CAST(length(object) AS BIGINT) AS n_chars
FROM st WHERE starts_with(object, '"') AND length(object) > 65536"""
HOT_VERTICES_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, object) AS INTEGER) AS rank, object AS term, count(*) AS n_statements
FROM st GROUP BY object ORDER BY rank LIMIT 20"""
DISTINCT_TERMS_SQL = f"WITH {CLASSIFIED_LINES_SQL} SELECT subject AS term FROM st UNION SELECT object FROM st"
LATEST_DELIVERY_LINES_SQL = """
SELECT DISTINCT n.file_name, n.line_no, n.value, n.extracted_at, n.received_at FROM nt_lines n
JOIN (SELECT file_name, max(received_at) AS received_at FROM nt_lines GROUP BY file_name) l USING (file_name, received_at)"""
_RENDER_SQL = "CASE WHEN starts_with({0}, '\"') OR starts_with({0}, '_:') THEN {0} ELSE '<' || {0} || '>' END"
NTRIPLES_ROUNDTRIP_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT subject, predicate, object,
       {_RENDER_SQL.format('subject')} || ' <' || predicate || '> ' || {_RENDER_SQL.format('object')} || ' .' AS line
FROM st"""
BLANK_NODE_SCOPE_REPORT_SQL = f"""WITH {CLASSIFIED_LINES_SQL},
uses AS (SELECT file_name, subject AS label FROM st WHERE starts_with(subject, '_:')
         UNION ALL SELECT file_name, object FROM st WHERE starts_with(object, '_:'))
SELECT label, count(DISTINCT file_name) AS n_files, count(*) AS n_uses FROM uses
GROUP BY label HAVING count(DISTINCT file_name) > 1"""
