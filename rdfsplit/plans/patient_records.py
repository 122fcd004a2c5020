"""Jobs on whole patient records: groups of linked patients, withdrawals, observations as a table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfsplit import DEFAULT_MARKER
from rdfsplit.functions import terms
from rdfsplit.operators import ownership
from rdfsplit.operators.components import connected_components
from rdfsplit.operators.lines import parse_triples
from rdfsplit.operators.tagging import find_roots
from rdfsplit.plans.entity_reports import HOT_PATIENT, REACH_CTE_SQL
from rdfsplit.plans.partition import EntityPartition, label_statements
from rdfsplit.plans.statement_reports import statements
from rdfsplit.session import Scratch, fresh_output_path, refuse_existing
from rdfsplit.sources import entity_files, tables

VOCABULARY = "http://ehr.example.org/cdm#"


def linked_groups(scratch: Scratch, part: EntityPartition) -> DataFrame:
    """Group the roots whose records link to each other, directly or through others.

    A statement in one root's record with another root as its object links the
    two, both ways. Returns ``root``, ``group_root`` (the smallest IRI of the
    group) and ``group_size``; a root without links is a group of one.
    """
    # Few objects are roots: they are picked before the statements meet their owners.
    to_roots = part.statements.select("subject", "object").join(part.roots.select(F.col("root").alias("object")), "object", "left_semi").distinct()
    owner = part.owners.select(F.col("term").alias("subject"), F.col("root").alias("a"))
    links = to_roots.join(owner, "subject").select("a", F.col("object").alias("b"))
    groups = connected_components(scratch, links).select(F.col("id").alias("root"), "component")
    grouped = part.roots.join(groups, "root", "left").select("root", F.coalesce("component", "root").alias("group_root"))
    sizes = grouped.groupBy("group_root").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_root").select("root", "group_root", "group_size")


def group_linked_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every patient root of the stored extracts."""
    scratch = Scratch(spark, "groups")
    return linked_groups(scratch, label_statements(scratch, statements(spark, tables_dir)))


def without_roots(scratch: Scratch, triples: DataFrame, withdrawn: DataFrame, marker: str = DEFAULT_MARKER) -> tuple[DataFrame, DataFrame]:
    """Split statements into records as if the ``withdrawn`` roots (``root``) had left.

    What only they reach is erased; terms that another root reaches go to the
    nearest remaining one. Withdrawn roots stay roots for the search, so nobody
    inherits a record by linking to its patient. A term in the record of a
    remaining root is reached by it, so of the objects there only withdrawn
    roots themselves must be erased, and one labelling from the remaining roots
    is enough.

    Returns the quads (repeats kept) and the listed IRIs that are no root.
    """
    st = scratch.materialize(triples.select("subject", "predicate", "object"), "statements")
    roots = scratch.materialize(find_roots(st, marker), "roots")
    leaving = scratch.materialize(withdrawn.select("root").distinct(), "withdrawn")
    staying = roots.join(leaving, "root", "left_anti")
    links = st.where(~terms.is_literal(F.col("object"))).select(F.col("subject").alias("src"), F.col("object").alias("dst"))
    inner = links.join(roots.select(F.col("root").alias("dst")), "dst", "left_anti")
    seeds = staying.select(F.col("root").alias("v"), "root", F.lit(None).cast("long").alias("root_id"))
    owner = ownership.shortest_labels(scratch, inner, seeds).select(F.col("v").alias("subject"), F.col("root").alias("graph"))
    erased = roots.join(leaving, "root", "left_semi").select(F.col("root").alias("object"))
    quads = st.join(erased, "object", "left_anti").join(owner, "subject").select("subject", "predicate", "object", "graph")
    return quads, leaving.join(roots, "root", "left_anti")


@dataclass
class Withdrawal:
    """Where a split without withdrawn patients wrote its outputs."""

    folder: str
    n_unknown: int

    @property
    def entities(self) -> str:
        return f"{self.folder}/entities"

    @property
    def quads(self) -> str:
        return f"{self.folder}/quads"


def split_without_roots(spark: SparkSession, raw_lines: DataFrame, withdrawn: DataFrame, folder: str, marker: str = DEFAULT_MARKER) -> Withdrawal:
    """Write the records of all patients but the ``withdrawn`` ones (``root``).

    Writes, below ``folder``: ``quads`` (Parquet), ``entities`` (one N-Quads
    file per file name) and ``unknown`` (listed IRIs that are no root). Refuses
    to run if ``folder`` exists. Malformed lines are left out.
    """
    refuse_existing(spark, folder)
    scratch = Scratch(spark, "withdrawal")
    quads, unknown = without_roots(scratch, parse_triples(raw_lines, "drop"), withdrawn, marker)
    quads.write.parquet(f"{folder}/quads")
    unknown.write.parquet(f"{folder}/unknown")
    scratch.cleanup()
    q = spark.read.parquet(f"{folder}/quads")
    line = terms.nquads_line(*(F.col(c) for c in ("subject", "predicate", "object", "graph")))
    entity_files.write_entity_files(q.select(terms.entity_file_name(F.col("graph")).alias("file_name"), line.alias("line")), f"{folder}/entities")
    return Withdrawal(folder, spark.read.parquet(f"{folder}/unknown").count())


def withdraw_patients(spark: SparkSession, tables_dir: str, withdrawn: tuple[str, ...] = (HOT_PATIENT,)) -> DataFrame:
    """The stored extracts as patient records without the ``withdrawn`` patients."""
    listed = spark.createDataFrame([(w,) for w in withdrawn], "root string")
    done = split_without_roots(spark, tables.nt_lines(spark, tables_dir), listed, fresh_output_path(spark, "withdrawal"))
    print(f"withdraw_patients: {len(withdrawn)} listed, {done.n_unknown} of them no root")
    return spark.read.parquet(done.quads)


def observation_table(part: EntityPartition, scratch: Scratch, vocabulary: str = VOCABULARY) -> DataFrame:
    """One row per observation with its patient, encounter, time, code and value.

    All parts are gathered in one aggregation: a statement counts for its
    subject, or for its object where it hangs an observation on an encounter.
    Of several candidates for a column the smallest counts; a missing part is
    null and never costs the row. ``started_at`` and ``number`` are null where
    the text is no UTC time or plain number.
    """
    about = {name: F.lit(vocabulary + name) for name in ("type", "code", "value", "unit", "start", "hasObservation", "Observation")}
    predicate = F.col("predicate")

    def smallest(name: str, column: str = "object"):
        return F.min(F.when(predicate == about[name], F.col(column)))

    wanted = part.statements.where(predicate.isin([about[n] for n in ("type", "code", "value", "unit", "start", "hasObservation")]))
    facts = wanted.groupBy(F.when(predicate == about["hasObservation"], F.col("object")).otherwise(F.col("subject")).alias("term")).agg(
        F.max((predicate == about["type"]) & (F.col("object") == about["Observation"])).alias("is_observation"),
        smallest("hasObservation", "subject").alias("encounter"), smallest("start").alias("start"),
        *(smallest(n).alias(n) for n in ("code", "value", "unit")),
    )
    facts = scratch.materialize(facts, "facts")
    starts = facts.where("start IS NOT NULL").select(F.col("term").alias("encounter"), terms.literal_text(F.col("start")).alias("began"))
    owners = part.owners.select("term", F.col("root").alias("patient"))
    found = facts.where("is_observation").drop("start").join(owners, "term", "left").join(starts, "encounter", "left")
    value = terms.literal_text(F.col("value"))
    utc = F.col("began").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z")
    return found.select(
        F.col("term").alias("observation"), "patient", "encounter",
        F.when(utc, F.try_to_timestamp("began", F.lit("yyyy-MM-dd'T'HH:mm:ssX"))).alias("started_at"),
        terms.literal_text(F.col("code")).alias("code"), value.alias("value"), terms.literal_text(F.col("unit")).alias("unit"),
        F.when(value.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), value.try_cast("double")).alias("number"),
    )


def build_observation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All observations of the stored extracts as a flat table."""
    scratch = Scratch(spark, "observations")
    return observation_table(label_statements(scratch, statements(spark, tables_dir)), scratch)


# Reference SQL -------------------------------------------------------------

GROUP_LINKED_PATIENTS_SQL = f"""WITH {REACH_CTE_SQL},
links AS (SELECT DISTINCT graph AS a, object AS b FROM quads WHERE graph <> object AND object IN (SELECT root FROM roots)),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
  WITH RECURSIVE r(root, other) AS (SELECT root, root FROM roots UNION SELECT r.root, l.b FROM r JOIN both_ways l ON r.other = l.a)
  SELECT root, min(other) AS group_root, count(*) AS group_size FROM r GROUP BY root)
SELECT root, group_root, group_size FROM reached"""

WITHDRAW_PATIENTS_SQL = f"""WITH {REACH_CTE_SQL},
gone AS (SELECT root FROM roots WHERE root = '{HOT_PATIENT}'),
staying AS (SELECT term, arg_min(root, (hops, root)) AS graph FROM reach WHERE root NOT IN (SELECT root FROM gone) GROUP BY term),
erased AS (SELECT root AS term FROM gone UNION
  SELECT term FROM reach WHERE root IN (SELECT root FROM gone) AND term NOT IN (SELECT term FROM staying) AND NOT starts_with(term, '"'))
SELECT st.subject, st.predicate, st.object, s.graph FROM st JOIN staying s ON st.subject = s.term
WHERE st.subject NOT IN (SELECT term FROM erased) AND st.object NOT IN (SELECT term FROM erased)"""

_TEXT_SQL = """CASE WHEN starts_with({0}, '"') THEN regexp_extract({0}, '(?s)^"((?:[^"\\\\]|\\\\.)*)"', 1) ELSE {0} END"""
BUILD_OBSERVATION_TABLE_SQL = f"""WITH {REACH_CTE_SQL},
named AS (SELECT subject, substr(predicate, {len(VOCABULARY) + 1}) AS p, object, graph FROM quads WHERE starts_with(predicate, '{VOCABULARY}')),
obs AS (SELECT subject AS o, min(graph) AS patient FROM named WHERE p = 'type' AND object = '{VOCABULARY}Observation' GROUP BY subject),
part AS (SELECT subject AS o, min(object) FILTER (p = 'code') AS code, min(object) FILTER (p = 'value') AS value,
                min(object) FILTER (p = 'unit') AS unit, min(object) FILTER (p = 'start') AS start FROM named GROUP BY subject),
enc AS (SELECT object AS o, min(subject) AS encounter FROM named WHERE p = 'hasObservation' GROUP BY object),
flat AS (SELECT o, patient, encounter, {_TEXT_SQL.format('e.start')} AS start, {_TEXT_SQL.format('part.code')} AS code,
                {_TEXT_SQL.format('part.value')} AS value, {_TEXT_SQL.format('part.unit')} AS unit
         FROM obs LEFT JOIN part USING (o) LEFT JOIN enc USING (o) LEFT JOIN part e ON e.o = enc.encounter)
SELECT o AS observation, patient, encounter,
       CASE WHEN regexp_full_match(start, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\dZ') THEN try_strptime(start, '%Y-%m-%dT%H:%M:%SZ') END AS started_at,
       code, value, unit, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) END AS number
FROM flat"""
