"""Structured Streaming jobs over deliveries of extract lines.

Input is a stream of line rows (``file_name, line_no, value, extracted_at,
received_at``), for example Parquet files landing in a folder
(``read_deliveries``). Every job keeps its progress in a checkpoint
location, so a restart resumes after the last committed micro-batch.

Sinks are written per micro-batch into a folder named after the batch id
and replaced whole when a batch is replayed, so replays never duplicate
rows. Rows are counted however late they arrive: aggregations keep their
state without a watermark (the state is one row per root, per hour, or per
distinct line), so no late row is ever dropped.

* ``start_parse``              statements out, malformed lines quarantined.
* ``start_find_roots``         roots with the time they were first seen.
* ``start_dedup``              distinct lines with their first delivery.
* ``start_malformed_by_hour``  rows and malformed rows per extraction hour.
* ``start_entity_partition``   the incremental owner assignment, with its
                               changed statements, per-root counts and,
                               optionally, the per-root N-Quads folder kept
                               current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rdfsplit import DEFAULT_MARKER
from rdfsplit.functions import terms
from rdfsplit.operators import lines as line_ops
from rdfsplit.plans.incremental import IncrementalPartition
from rdfsplit.plans.jobs import nquad_lines
from rdfsplit.sources import entity_files

LINE_SCHEMA = "file_name string, line_no bigint, value string, extracted_at timestamp, received_at timestamp"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_deliveries(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet delivery files of ``folder``, oldest first."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def spread_lines(stream: DataFrame) -> DataFrame:
    """Deal the lines of each micro-batch to all cores, for jobs that parse them.

    A delivery file is often a single Parquet row group, which one task reads.
    Parsing costs far more than reading, so it must not stay in that task.
    """
    return stream.repartition(stream.sparkSession.sparkContext.defaultParallelism)


def batch_name(batch_id: int) -> str:
    return f"{int(batch_id):010d}"


def _start(df: DataFrame, fn, checkpoint: str, mode: str = "append", available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _start_keyed(df: DataFrame, fn, checkpoint: str, **kw) -> StreamingQuery:
    """Start a job that keeps state by key: in RocksDB, in at most one store per core.

    Every micro-batch commits every store, however few keys it touches, so
    more stores than cores only add to the time of a batch. RocksDB keeps
    the state on the executors' disks, so a store may outgrow their memory.
    A started query keeps the settings it was started with, and its
    checkpoint keeps the number of stores.
    """
    spark = df.sparkSession
    stores = min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism)
    settings = {STATE_STORE: ROCKSDB, PARTITIONS: str(max(1, stores))}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return _start(df, fn, checkpoint, mode="update", **kw)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _per_batch(path: str):
    """Write each micro-batch into its own folder, replaced when replayed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_name(batch_id)}")

    return write


# ------------------------------------------------------------------ parse


def start_parse(stream: DataFrame, out: str, quarantine: str, checkpoint: str, **kw) -> StreamingQuery:
    """Parse lines as they land: statements to ``out``, malformed lines to ``quarantine``."""
    keep = ("file_name", "line_no", "received_at")
    tagged = line_ops.split_statements_and_malformed(spread_lines(stream), keep)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        name = batch_name(batch_id)
        batch.where(F.col("kind") == line_ops.STATEMENT).select(*keep, "subject", "predicate", "object").write.mode(
            "overwrite"
        ).parquet(f"{out}/batch={name}")
        batch.where(F.col("kind") == line_ops.MALFORMED).select("file_name", "line_no", "value", "received_at").write.mode(
            "overwrite"
        ).parquet(f"{quarantine}/batch={name}")
        batch.unpersist()

    return _start(tagged, write, checkpoint, **kw)


def parsed_statements(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("file_name", "line_no", "received_at", "subject", "predicate", "object")


# ------------------------------------------------------------------ roots


def start_find_roots(stream: DataFrame, out: str, checkpoint: str, marker: str = DEFAULT_MARKER, **kw) -> StreamingQuery:
    """Roots as they appear, with the earliest delivery time of a marker statement."""
    st = line_ops.parse_triples(spread_lines(stream.select("value", "received_at")), "drop", keep=("received_at",))
    roots = st.where(terms.tag(F.col("predicate"), marker) == "Patient").groupBy(F.col("subject").alias("root")).agg(
        F.min("received_at").alias("first_seen")
    )
    return _start_keyed(roots, _per_batch(out), checkpoint, **kw)


def roots_first_seen(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).groupBy("root").agg(F.min("first_seen").alias("first_seen"))


# ------------------------------------------------------------------ dedup


def start_dedup(stream: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Each distinct (file, line number, text) passed on once, with its first delivery time.

    The lines passed so far are keyed state, so a micro-batch looks up its own
    lines only and costs the same however long the history is. The state holds
    every distinct line: it is kept in RocksDB, on the executors' disks, not in
    their memory.
    """
    # The time of a micro-batch is one value for all its rows and is kept for a replay: a line whose first
    # and last batch are the same is new.
    seen = stream.withColumn("batch_time", F.current_timestamp()).groupBy("file_name", "line_no", "value").agg(
        F.min("received_at").alias("first_received"), F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch")
    )
    new = seen.where("first_batch = last_batch").drop("first_batch", "last_batch")
    return _start_keyed(new, _per_batch(out), checkpoint, **kw)


def first_deliveries(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).groupBy("file_name", "line_no", "value").agg(
        F.min("first_received").alias("first_received")
    )


# -------------------------------------------------------- malformed by hour


def start_malformed_by_hour(stream: DataFrame, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Delivered and malformed rows per whole UTC hour of extraction time."""
    timed = stream.where(F.col("extracted_at").isNotNull()).select("extracted_at", "value")
    c = line_ops.classify_lines(spread_lines(timed))
    hourly = c.groupBy(F.window("extracted_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("kind") == line_ops.MALFORMED).alias("n_malformed")
    )
    out_df = hourly.select(F.col("w.start").alias("window_start"), "n_rows", "n_malformed")
    return _start_keyed(out_df, _per_batch(out), checkpoint, **kw)


def malformed_by_hour(spark: SparkSession, out: str) -> DataFrame:
    """Latest counts per window (counts only grow, so the latest is the largest)."""
    return spark.read.parquet(out).groupBy("window_start").agg(
        F.max("n_rows").alias("n_rows"), F.max("n_malformed").alias("n_malformed")
    )


# --------------------------------------------------------------- entities


def _rewrite_files(spark: SparkSession, inc: IncrementalPartition, changes: DataFrame, folder: str, name: str) -> None:
    """Rewrite the entity files that a batch touched; leave all others alone."""
    graphs = changes.select(F.col("graph").alias("g")).unionByName(changes.select(F.col("old_graph").alias("g")))
    touched = graphs.where(F.col("g").isNotNull()).select(terms.entity_file_name(F.col("g")).alias("file_name")).distinct()
    current = nquad_lines(inc.assignment().where(F.col("graph").isNotNull()))
    rewrite = current.join(touched, "file_name", "left_semi")
    staging = f"{folder.rstrip('/')}/_batch-{name}-{uuid.uuid4().hex[:8]}"
    entity_files.write_entity_files(rewrite, staging)
    staged = entity_files.read_entity_files(spark, staging).select("file_name").distinct()
    entity_files.write_empty_files(touched.join(staged, "file_name", "left_anti"), staging)
    entity_files.publish_files(spark, staging, folder)


def start_entity_partition(
    stream: DataFrame,
    state_dir: str,
    checkpoint: str,
    files_folder: str | None = None,
    marker: str = DEFAULT_MARKER,
    **kw,
) -> StreamingQuery:
    """Keep every statement's owner current as lines land.

    Each micro-batch is applied to an ``IncrementalPartition`` in
    ``state_dir``: its changed statements (new ones and those whose owner
    moved) are kept as that batch's updates, and the per-root counts are
    updated from them. With ``files_folder``, the N-Quads files of the
    touched roots are rewritten after each batch and swapped in atomically.
    A replayed batch is not applied twice, and its file rewrite is
    idempotent.
    """
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        inc = IncrementalPartition(spark, state_dir, marker)
        name = batch_name(batch_id)
        changes = inc.apply_lines(name, batch.select("value"))
        if changes is None:
            changes = inc.changes(name)
        if files_folder and changes is not None:
            _rewrite_files(spark, inc, changes, files_folder, name)

    return _start(spread_lines(stream.select("value")), apply, checkpoint, **kw)
