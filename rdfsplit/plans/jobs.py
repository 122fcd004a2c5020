"""The jobs users run: encode, label, export, and the whole split.

Each job has a DataFrame core and a path-based entry point. Entry points
refuse to run when an output already exists, and publish an output only
when it is complete (written under a staging name, then renamed).

* ``encode_graph_job``  extract files -> edge table and root table (text).
* ``label_graph_job``   edge and root tables -> id quads of owned edges;
                        resumable: a rerun with the same arguments continues
                        after the last completed round.
* ``export_entities_job`` edge table, roots and id quads -> one N-Quads file
                        per root.
* ``split_into_entity_files`` raw line table -> all of the above in one
                        folder, with a quarantine of malformed lines, the
                        counts of statements in, assigned and unassigned,
                        and a manifest of the entity files.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfsplit import DEFAULT_MARKER
from rdfsplit.functions import terms
from rdfsplit.operators import encoding, graph, lines
from rdfsplit.session import Scratch, checkpoint_root, path_exists, refuse_existing
from rdfsplit.sources import entity_files, textio

ON_UNASSIGNED = ("drop", "error")


@dataclass
class LabelCounts:
    """Edges in, owned quads out, and the difference."""

    n_edges: int
    n_assigned: int
    tables_reused: int = 0
    tables_computed: int = 0

    @property
    def n_unassigned(self) -> int:
        return self.n_edges - self.n_assigned


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(conf)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not publish {src} as {dst}")


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    """A stored table as tab-separated text (``fmt='text'``) or Parquet."""
    if fmt == "parquet":
        return spark.read.parquet(path).select(*schema.fieldNames())
    if fmt == "text":
        return textio.read_tsv(spark, path, schema)
    raise ValueError("fmt must be 'text' or 'parquet'")


def _at_least(df: DataFrame, partitions: int | None) -> DataFrame:
    if partitions and df.rdd.getNumPartitions() < partitions:
        return df.repartition(partitions)
    return df


# ---------------------------------------------------------------- encode


def encode_statements(statements: DataFrame, marker: str = DEFAULT_MARKER) -> tuple[DataFrame, DataFrame]:
    """Edge table and root table of a statement table."""
    return encoding.encode_graph(statements, marker)


def encode_graph_job(
    spark: SparkSession,
    input_path: str,
    edges_path: str,
    roots_path: str,
    min_partitions: int = 1,
    marker: str = DEFAULT_MARKER,
    on_malformed: str = "drop",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read every extract file below ``input_path`` and write the edge and root tables.

    Malformed lines are dropped (and written to ``quarantine_path`` with
    their file when given) or, with ``on_malformed='error'``, fail the job.
    Returns the edge table as written.
    """
    outputs = [edges_path, roots_path] + ([quarantine_path] if quarantine_path else [])
    refuse_existing(spark, *outputs)
    raw = textio.read_ntriples_lines(spark, input_path, min_partitions)
    scratch = Scratch(spark, "encode")
    if quarantine_path:
        lines.malformed_lines(raw).select("file_name", "value").write.parquet(quarantine_path)
    statements = scratch.materialize(lines.parse_triples(raw, on_malformed), "statements")
    edges, _ = encode_statements(statements, marker)
    edges = scratch.materialize(edges, "edges")
    textio.write_edge_table(edges, edges_path)
    textio.write_root_table(encoding.roots_of_edges(edges), roots_path)
    scratch.cleanup()
    return textio.read_edge_table(spark, edges_path)


# ----------------------------------------------------------------- label


def label_edges(scratch: Scratch, edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Id quads ``src, edge_id, dst, root_id`` of the edges whose source has an owner."""
    owners = graph.propagate_ownership(scratch, edges, roots)
    return graph.assign_edges(edges, owners)


def input_state(spark: SparkSession, *paths: str) -> str:
    """A digest of the files below the input paths: their names, sizes and modification times."""
    files = spark.read.format("binaryFile").load(list(paths))
    one = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return str(tuple(files.agg(F.count(F.lit(1)), F.sum(one)).first()))


def label_state_dir(spark: SparkSession, *args: str) -> str:
    """The progress folder of a labelling run, fixed by its arguments and the state of its inputs."""
    key = hashlib.sha1("\x00".join(args).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/rdfsplit-label-state-{key}"


def label_graph_job(
    spark: SparkSession,
    edges_path: str,
    roots_path: str,
    quads_path: str,
    partitions: int | None = None,
    state_dir: str | None = None,
    on_round=None,
    fmt: str = "text",
) -> LabelCounts:
    """Label a stored edge table and write the id quads of owned edges.

    Progress is kept below ``state_dir`` (by default the checkpoint root), in
    a folder named after the arguments and the state of the input files: every
    round's tables are committed there, and a rerun over unchanged inputs
    reuses them and continues after the last completed round. Changed inputs
    start anew. Every run writes its quads to a place of its own and renames
    them to ``quads_path`` only when complete. A progress
    folder this run created is removed after publishing; one left by an
    earlier, stopped run is kept for its owner to remove.
    ``on_round(i, table)`` is called after each completed relaxation round.
    Input tables are tab-separated text, or Parquet with ``fmt='parquet'``.
    """
    refuse_existing(spark, quads_path)
    inputs = input_state(spark, edges_path, roots_path)
    state = label_state_dir(spark, edges_path, roots_path, quads_path, inputs)
    if state_dir:
        state = f"{state_dir.rstrip('/')}/{state.rsplit('-', 1)[-1]}"
    fresh_state = not path_exists(spark, state)
    edges = _at_least(_read(spark, edges_path, textio.EDGE_SCHEMA, fmt), partitions)
    roots = _read(spark, roots_path, textio.ROOT_SCHEMA, fmt)
    scratch = Scratch(spark, "label", state_dir=state)
    quads = label_edges_resumable(scratch, edges, roots, on_round)
    staged = f"{state}/id-quads-{uuid.uuid4().hex[:12]}"
    textio.write_id_quads(quads, staged)
    written = textio.read_id_quads(spark, staged)
    counts = LabelCounts(graph.clean_edges(edges).count(), written.count(), scratch.reused, scratch.computed)
    _rename(spark, staged, quads_path)
    if fresh_state and state_dir is None:
        # Progress made by this run is no longer needed once the quads are published.
        scratch.cleanup()
    return counts


def label_edges_resumable(scratch: Scratch, edges: DataFrame, roots: DataFrame, on_round=None) -> DataFrame:
    owners = graph.propagate_ownership(scratch, edges, roots, on_round=on_round)
    return scratch.materialize(graph.assign_edges(edges, owners), "id-quads-table")


# ---------------------------------------------------------------- export


def entity_lines(attached: DataFrame, roots: DataFrame, on_unassigned: str = "drop") -> DataFrame:
    """``file_name, line`` of every owned edge; unowned edges dropped or fatal.

    With ``on_unassigned='error'`` the job fails before anything is written
    when some statement has no owner (found by a one-row probe).
    """
    if on_unassigned not in ON_UNASSIGNED:
        raise ValueError(f"on_unassigned must be one of {ON_UNASSIGNED}")
    if on_unassigned == "error":
        orphan = attached.where(F.col("root_id").isNull()).select("subject").limit(1).collect()
        if orphan:
            raise ValueError(f"statement without owner: subject {orphan[0]['subject']}")
    named = graph.resolve_graph_names(attached.where(F.col("root_id").isNotNull()), roots)
    # A row whose term text is missing cannot be written as a line; it is left out.
    complete = F.col("subject").isNotNull() & F.col("predicate").isNotNull() & F.col("object").isNotNull()
    return nquad_lines(named.where(complete & F.col("graph").isNotNull()))


def nquad_lines(quads: DataFrame) -> DataFrame:
    """``file_name, line`` for quads ``subject, predicate, object, graph``."""
    g = F.col("graph")
    line = terms.nquads_line(F.col("subject"), F.col("predicate"), F.col("object"), g)
    return quads.select(terms.entity_file_name(g).alias("file_name"), line.alias("line"))


def export_entities_job(
    spark: SparkSession,
    edges_path: str,
    roots_path: str,
    quads_path: str,
    output_path: str,
    partitions: int | None = None,
    on_unassigned: str = "drop",
    fmt: str = "text",
) -> DataFrame:
    """Write one sorted N-Quads file per root; returns the files read back.

    Edge and root tables are tab-separated text, or Parquet with
    ``fmt='parquet'``; the id quads are the text the labelling job wrote.
    """
    refuse_existing(spark, output_path)
    edges = _read(spark, edges_path, textio.EDGE_SCHEMA, fmt)
    roots = _read(spark, roots_path, textio.ROOT_SCHEMA, fmt)
    quads = textio.read_id_quads(spark, quads_path)
    write_entities(Scratch(spark, "export"), edges, roots, quads, output_path, partitions, on_unassigned)
    return entity_files.read_entity_files(spark, output_path)


def write_entities(
    scratch: Scratch,
    edges: DataFrame,
    roots: DataFrame,
    quads: DataFrame,
    output_path: str,
    partitions: int | None = None,
    on_unassigned: str = "drop",
    manifest_path: str | None = None,
) -> None:
    """Write the entity files of labelled edges and, if asked for, their manifest.

    The lines are kept in ``scratch`` while both are written: opening one
    small file per root again would cost more than all other steps. The
    scratch folder is removed at the end.
    """
    out = scratch.materialize(entity_lines(graph.attach_owners(edges, quads), roots, on_unassigned), "entity-lines")
    entity_files.write_entity_files(out, output_path, partitions)
    if manifest_path:
        entity_file_manifest(out).write.parquet(manifest_path)
    scratch.cleanup()


# ------------------------------------------------------------ whole chain


@dataclass
class SplitResult:
    """Where a split wrote its outputs and what it counted."""

    folder: str
    n_statements: int
    n_assigned: int
    n_unassigned: int
    n_malformed: int

    @property
    def entities(self) -> str:
        return f"{self.folder}/entities"


def split_into_entity_files(
    spark: SparkSession,
    raw_lines: DataFrame,
    folder: str,
    marker: str = DEFAULT_MARKER,
    partitions: int | None = None,
    on_unassigned: str = "drop",
) -> SplitResult:
    """Raw extract lines to a folder with one N-Quads file per root.

    ``raw_lines`` has ``file_name, line_no, value`` (more columns are
    kept in the quarantine). Writes, below ``folder``: ``quarantine``
    (malformed lines with file name and line number), ``edges`` and
    ``roots`` (the encoded tables), ``id_quads``, ``entities`` (one file
    per root) and ``manifest``.
    """
    refuse_existing(spark, folder)
    scratch = Scratch(spark, "split")
    # One parse of every line: statements and malformed lines come out of the same pass.
    keep = tuple(c for c in raw_lines.columns if c != "value")
    tagged = lines.split_statements_and_malformed(raw_lines, keep)
    # Only the quarantine needs the text and position of a line; a statement is its three terms.
    for c in (*keep, "value"):
        tagged = tagged.withColumn(c, F.when(F.col("kind") == lines.MALFORMED, F.col(c)))
    tagged = scratch.materialize(tagged, "lines")
    tagged.where(F.col("kind") == lines.MALFORMED).select(*keep, "value").write.parquet(f"{folder}/quarantine")
    n_malformed = spark.read.parquet(f"{folder}/quarantine").count()
    statements = tagged.where(F.col("kind") == lines.STATEMENT).select("subject", "predicate", "object")
    # The later steps read each column they need many times, so they get the tables as Parquet.
    edges_path, roots_path = scratch.path("edges"), scratch.path("roots")
    encode_statements(statements, marker)[0].write.parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    encoding.roots_of_edges(edges).write.parquet(roots_path)
    textio.write_edge_table(edges, f"{folder}/edges")
    textio.write_root_table(spark.read.parquet(roots_path), f"{folder}/roots")
    counts = label_graph_job(
        spark, edges_path, roots_path, f"{folder}/id_quads", partitions, state_dir=f"{scratch.root}/label", fmt="parquet"
    )
    quads = textio.read_id_quads(spark, f"{folder}/id_quads")
    roots = spark.read.parquet(roots_path)
    write_entities(scratch, edges, roots, quads, f"{folder}/entities", partitions, on_unassigned, f"{folder}/manifest")
    return SplitResult(folder, counts.n_edges, counts.n_assigned, counts.n_unassigned, n_malformed)


def entity_file_manifest(files: DataFrame) -> DataFrame:
    """Per file: its lines (repeats included) and the distinct graphs among them."""
    g = terms.graph_of_line(F.col("line"))
    return files.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct(g).alias("n_graphs"))


# ---------------------------------------------------------------- repair


def repair_entity_files(spark: SparkSession, files: DataFrame, folder: str, partitions: int | None = None) -> DataFrame:
    """Restore the lines of an old export (``file_name, line``) to valid N-Quads.

    Writes, below ``folder``: ``entities`` (one file per file name) and
    ``set_aside`` (lines that cannot be restored, with their file name).
    Refuses to run if ``folder`` exists. Returns the restored files.
    """
    refuse_existing(spark, folder)
    scratch = Scratch(spark, "repair")
    both = scratch.materialize(files.select("file_name", "line", terms.repaired_quad_line(F.col("line")).alias("repaired")), "lines")
    both.where("repaired IS NULL").select("file_name", "line").write.parquet(f"{folder}/set_aside")
    restored = both.where("repaired IS NOT NULL").select("file_name", F.col("repaired").alias("line"))
    entity_files.write_entity_files(restored, f"{folder}/entities", partitions)
    scratch.cleanup()
    return entity_files.read_entity_files(spark, f"{folder}/entities")


# ----------------------------------------------------------------- merge


def merged_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every new line plus the old lines whose graph no new line has."""
    new_graphs = new.select(terms.graph_of_line(F.col("line")).alias("g")).where(F.col("g").isNotNull()).distinct()
    old_g = old.select("file_name", "line", terms.graph_of_line(F.col("line")).alias("g"))
    kept = old_g.join(new_graphs, "g", "left_anti").select("file_name", "line")
    return new.select("file_name", "line").unionByName(kept)


def upsert_entity_folder(spark: SparkSession, folder: str, new_folder: str) -> DataFrame:
    """Merge the entity files of ``new_folder`` into ``folder`` in place.

    Graphs present in the new export replace their old lines; other old
    files stay untouched. Only files whose content changes are rewritten:
    their merged content is written whole to a staging folder first, then
    each one atomically replaces its old file (a rename), so readers see
    either the old or the new file, never a half-merged one. Files left
    with no line become empty. Returns the lines of the touched files.

    An export has one small file per root, and opening them costs more than
    their lines. Both folders are therefore read once, into tables below the
    checkpoint folder, and every step works on those.
    """
    scratch = Scratch(spark, "merge")
    old = scratch.materialize(entity_files.read_entity_files(spark, folder), "old-lines")
    new = scratch.materialize(entity_files.read_entity_files(spark, new_folder), "new-lines")
    new_graphs = new.select(terms.graph_of_line(F.col("line")).alias("g")).where(F.col("g").isNotNull()).distinct()
    touched_old = (
        old.select("file_name", terms.graph_of_line(F.col("line")).alias("g")).join(new_graphs, "g", "left_semi")
        .select("file_name")
    )
    touched = scratch.materialize(new.select("file_name").unionByName(touched_old).distinct(), "touched")
    # Kept apart from the other tables, as the caller gets it.
    rewrite = Scratch(spark, "merged").materialize(merged_lines(old, new).join(touched, "file_name", "left_semi"), "lines")
    staging = f"{folder.rstrip('/')}/_merge-{uuid.uuid4().hex[:12]}"
    entity_files.write_entity_files(rewrite, staging)
    entity_files.write_empty_files(touched.join(rewrite, "file_name", "left_anti"), staging)
    entity_files.publish_files(spark, staging, folder)
    scratch.cleanup()
    return rewrite


def merge_entity_folders(spark: SparkSession, old_folder: str, new_folder: str) -> DataFrame:
    """Upsert ``new_folder`` into ``old_folder``; returns the whole merged folder."""
    upsert_entity_folder(spark, old_folder, new_folder)
    return entity_files.read_entity_files(spark, old_folder)
