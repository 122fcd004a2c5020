"""Count the tokens of every document in flat token files without an index.

A flat file holds the ids of all documents one after the other, each ended by
a separator id. Files are read in blocks by many tasks; a vectorised search
finds the separators of a block. A document may span any number of blocks: the
number of separators and the last separator before a block come from a prefix
scan over one small row per block. With these two numbers every block lists
its own documents in a second read, so a single large file is spread over all
tasks and no list of separators is ever moved.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def _as_bytes(width: int):
    def run(batches):
        for batch in batches:
            rows = [np.asarray(x.values if x.is_valid else [], f"<u{width}").tobytes() for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["value"])

    return run


def write_flat_tokens(encoded: DataFrame, folder: str, separator: int, width: int = 2) -> None:
    """Write the token ids (``ids``: array<int>) of all rows to flat files, a separator after each row.

    Spark's text writer puts the separator's bytes after each row and nothing else.
    """
    mark = separator.to_bytes(width, "little").decode("latin-1")
    rows = encoded.select("ids").mapInArrow(_as_bytes(width), "value binary").selectExpr("cast(value AS string) AS value")
    rows.write.option("encoding", "ISO-8859-1").option("lineSep", mark).text(folder)


def _separators(path: str, first: int, length: int, separator: int, width: int) -> tuple[np.ndarray, int]:
    """Positions of a block's separators and of its end in the file, counted in tokens."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as f:
        raw = f.read_at(length, first)
    ids = np.frombuffer(raw, f"<u{width}", len(raw) // width)
    return np.flatnonzero(ids == separator) + first // width, first // width + len(ids)


def _summaries(separator: int, width: int):
    """How many separators each block holds, and the position of its last one."""

    def run(batches):
        for batch in batches:
            found = [_separators(*block.values(), separator, width)[0] for block in batch.to_pylist()]
            counts = pa.array([len(at) for at in found], pa.int64())
            last = pa.array([int(at[-1]) if len(at) else None for at in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts, last], names=["path", "first", "bytes", "n", "last"])

    return run


def _documents(separator: int, width: int):
    """The documents that end in each block, given how many ended before it and where the open one starts."""

    def run(batches):
        for batch in batches:
            for path, first, length, before, opened, is_last in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ends, stop = _separators(path, first, length, separator, width)
                n = len(ends)
                # The file's end closes what follows its last separator.
                if is_last and stop > (ends[-1] + 1 if n else opened):
                    ends = np.append(ends, stop)
                starts = np.append(opened, ends[:-1] + 1)[: len(ends)]
                number = np.arange(len(ends))
                arrays = [pa.repeat(path.rsplit("/", 1)[-1], len(ends)), *(pa.array(x.astype(np.int64)) for x in (before + number, starts, ends - starts)), pa.array(number < n)]
                yield pa.RecordBatch.from_arrays(arrays, names=["file", "document", "start", "n_tokens", "ended"])

    return run


def document_spans(spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find the documents of all files below ``folder``, ids stored as little-endian numbers of ``width`` bytes.

    Returns ``file``, ``document`` (number in the file, from 0), ``start`` (its
    first token), ``n_tokens`` without the separator, and ``ended``, false for
    tokens after a file's last separator. Two separators in a row hold a
    document of 0 tokens; an empty file or folder has none; bytes after the last
    whole id are ignored. A row of ``write_flat_tokens`` with null ids is a
    document of 0 tokens.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    size = block_bytes // width * width
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(size).cast("bigint"))).alias("first"))
    blocks = blocks.select("path", "first", F.least(F.lit(size), F.col("length") - F.col("first")).cast("bigint").alias("bytes"))
    # The library that reads the blocks wants three slashes after a local scheme.
    blocks = blocks.withColumn("path", F.regexp_replace("path", "^file:/+", "file:///")).repartition("path", "first")
    found = blocks.mapInArrow(_summaries(separator, width), "path string, first bigint, bytes bigint, n bigint, last bigint")

    ordered = Window.partitionBy("path").orderBy("first")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "path", "first", "bytes",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"),
        F.lead("first").over(ordered).isNull().alias("is_last"),
    )
    return carried.repartition("path", "first").mapInArrow(
        _documents(separator, width), "file string, document bigint, start bigint, n_tokens bigint, ended boolean"
    )
