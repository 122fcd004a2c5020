"""Session helpers: the shared scratch folder and lineage cuts.

Iterative jobs cut their lineage by writing intermediate tables as Parquet
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so a lost executor never takes a needed
intermediate result with it, and a written table gives the optimizer real
sizes and column pruning for the next round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when the session has none."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder shared by all executors"
        )
    return base.rstrip("/")


class Scratch:
    """A folder of intermediate tables for one job run.

    By default every run gets a fresh folder below the checkpoint root, so
    concurrent or repeated runs never see each other's files.

    With ``state_dir`` the folder is fixed and the run is resumable: tables
    are named by their position in the run, and a table whose write was
    committed (it has Spark's ``_SUCCESS`` marker) is read back instead of
    recomputed. A deterministic job restarted after a stop therefore replays
    its completed rounds from storage and carries on from the first round
    that had not finished.
    """

    def __init__(self, spark: SparkSession, purpose: str, root: str | None = None, state_dir: str | None = None):
        self.spark = spark
        if state_dir:
            self.root = state_dir.rstrip("/")
        else:
            base = root.rstrip("/") if root else checkpoint_root(spark)
            self.root = f"{base}/rdfsplit-{purpose}-{uuid.uuid4().hex[:12]}"
        self.resumable = bool(state_dir)
        self.reused = 0
        self.computed = 0
        self._n = 0

    def path(self, name: str) -> str:
        self._n += 1
        return f"{self.root}/{self._n:04d}-{name}"

    def cleanup(self) -> None:
        """Remove this run's folder of intermediate tables.

        Call it only once nothing read from them is still needed, that is
        after the job's outputs are written elsewhere.
        """
        delete_path(self.spark, self.root)

    def _done(self, target: str) -> bool:
        return self.resumable and path_exists(self.spark, f"{target}/_SUCCESS")

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame reading it back."""
        target = self.path(name)
        if self._done(target):
            self.reused += 1
        else:
            df.write.mode("overwrite" if self.resumable else "errorifexists").parquet(target)
            self.computed += 1
        return self.spark.read.schema(df.schema).parquet(target)

    def materialize_count(self, df: DataFrame, name: str, where: Column | None = None) -> tuple[DataFrame, int]:
        """Write ``df`` and count its rows (or those matching ``where``) in the same job."""
        out, stats = self.materialize_stats(df, name, where)
        return out, stats[0]

    def materialize_stats(
        self, df: DataFrame, name: str, where: Column | None = None, size: Column | None = None
    ) -> tuple[DataFrame, tuple[int, int]]:
        """Write ``df``; return it with the count and the summed ``size`` of the rows matching ``where``.

        Both figures are observed while the table is written, so they cost
        no extra pass.
        """
        keep = where if where is not None else F.lit(True)
        metrics = [
            F.count_if(keep).alias("n"),
            F.coalesce(F.sum(F.when(keep, size if size is not None else F.lit(0))), F.lit(0)).alias("bytes"),
        ]
        target = self.path(name)
        if self._done(target):
            self.reused += 1
            out = self.spark.read.schema(df.schema).parquet(target)
            r = out.agg(*metrics).first()
            return out, (int(r["n"]), int(r["bytes"]))
        obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
        df.observe(obs, *metrics).write.mode("overwrite" if self.resumable else "errorifexists").parquet(target)
        self.computed += 1
        got = obs.get
        return self.spark.read.schema(df.schema).parquet(target), (int(got["n"]), int(got["bytes"]))


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A folder path that does not exist yet, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/rdfsplit-out-{uuid.uuid4().hex[:12]}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf).exists(hpath)


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Raise when any output path already exists; jobs never overwrite."""
    for p in paths:
        if path_exists(spark, p):
            raise FileExistsError(f"output already exists: {p}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this process created (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
