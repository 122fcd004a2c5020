"""Find passages that repeat within or across documents.

Two kinds are found: whole paragraphs, also with small changes, and runs of
words that stand elsewhere word by word, wherever they begin and end.

Every paragraph (a line of text) has a MinHash signature that is cut into
bands. Paragraphs that meet in a band are compared by the exact Jaccard
similarity of their five-word shingles, and the links form components, of
which one paragraph stays.

With 16 bands of 3 values, two paragraphs at the threshold of 0.75 meet with
a probability of 0.9998, and those that share little hardly ever do.

Runs are found by fingerprints of all windows of consecutive words, across
line breaks. A first pass finds the windows that occur more than once; a second
one lists only their places. Every window has an anchor, the smallest
fingerprint of a few consecutive words inside it. Neighbouring windows mostly
share theirs and equal windows always do, so the places are shuffled as
stretches of one anchor, once, and not window by window. Places that follow
each other here and in the text that has them first are one run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rdfsplit.llm import tokens
from rdfsplit.llm.ngram_join import id_map, in_map, link_sets
from rdfsplit.session import Scratch, delete_path
from rdfsplit.sources.tables import table_path

BANDS, ROWS = 16, 3
SHINGLE = 5
WINDOWS_PER_BUCKET = 1 << 22
ANCHOR_WORDS = 8


def _lines(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row of each line, its number in the text, word fingerprints, words of each line) of slices."""
    for first, _, raw, offsets in tokens.text_slices(texts):
        breaks = np.flatnonzero(raw == 10) + 1
        cuts = np.unique(np.concatenate([offsets, breaks]))
        if len(cuts) < 2:
            continue
        words, counts = tokens.word_hashes(raw, cuts)
        row = np.searchsorted(offsets, cuts[:-1], "right") - 1
        yield row + first, np.arange(len(row)) - np.searchsorted(row, row), words, counts


def _paragraphs(texts: pa.Array, min_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (row, number in the text, first word, words, shingles, set sizes, set ids) of all long enough paragraphs."""
    for row, number, words, counts in _lines(texts):
        before = np.cumsum(counts) - counts
        before -= before[np.searchsorted(row, row)]
        long = counts >= min_words
        grams, sizes = tokens.shingle_sets(words[np.repeat(long, counts)], counts[long], SHINGLE)
        yield row[long], number[long], before[long], counts[long], grams, sizes, tokens.set_ids(grams, sizes)


def _describe(min_words: int):
    def run(batches):
        for batch in batches:
            for row, number, before, words, grams, sizes, sids in _paragraphs(batch.column(1), min_words):
                numbers = [pa.array(x.astype(np.int32)) for x in (number, before, words, sizes)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *numbers, pa.array(sids), *tokens.signature_arrays(grams, sizes, sids)], names=["id", "paragraph", "first_word", "n_words", "size", "sid", *tokens.SIGNATURE])

    return run


def _band_keys(min_words: int):
    """(band key, set id, size) of every distinct paragraph of a slice."""
    salts = np.random.default_rng(23).integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)

    def run(batches):
        for batch in batches:
            for *_, grams, sizes, sids in _paragraphs(batch.column(1), min_words):
                if not len(sids):
                    continue
                once = np.zeros(len(sids), bool)
                once[np.unique(sids, return_index=True)[1]] = True
                grams, sizes, sids = grams[np.repeat(once, sizes)], sizes[once], sids[once]
                starts = np.cumsum(sizes) - sizes
                for band in salts:
                    key = np.full(len(sids), band[0] ^ band[-1])
                    for salt in band:
                        x = grams * salt
                        key = tokens.mix(key * np.uint64(31) + np.minimum.reduceat(x ^ (x >> np.uint64(32)), starts))
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(sids), pa.array(sizes.astype(np.int32))], names=["gram", "sid", "size"])

    return run


def _contents(min_words: int, documents, sets):
    """Shingles (sid, fragment, grams) of the wanted paragraphs of wanted documents."""

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(in_map(batch.column(0), documents.value)))
            for *_, grams, sizes, sids in _paragraphs(batch.column(1), min_words):
                good = in_map(pa.array(sids), sets.value)
                grams, sizes, sids = grams[np.repeat(good, sizes)], sizes[good], sids[good]
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(grams.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(sids), pa.array(np.zeros(len(sids), np.int32)), lists], names=["sid", "fragment", "grams"])

    return run


def repeated_paragraphs(spark: SparkSession, docs: DataFrame, min_words: int = 20, percent: int = 75, id_column: str = "doc_id", text_column: str = "text", work: Scratch | None = None) -> DataFrame:
    """List every paragraph of ``min_words`` or more that has a near copy anywhere.

    Returns the document's id, ``paragraph`` (its number in the text, from 0,
    empty lines counted), ``first_word`` (words of the text before it),
    ``n_words``, ``first_doc_id`` (smallest document id
    of its component), ``n_copies`` (paragraphs in the component) and
    ``kept``, true for the first paragraph of the component.

    Null and blank texts have no paragraphs; documents with a null id are left
    out, as no result could name them. Repeated rows count as copies of each
    other. Other columns are ignored. Intermediate tables go to ``work``.
    """
    work = work or Scratch(spark, "passages")
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text")).where("id IS NOT NULL")
    found = work.materialize(docs.mapInArrow(_describe(min_words), f"id bigint, paragraph int, first_word int, n_words int, size int, sid bigint, {tokens.SIGNATURE_SCHEMA}"), "paragraphs")
    keys = work.materialize(docs.mapInArrow(_band_keys(min_words), "gram bigint, sid bigint, size int"), "bands")
    bands = f"{work.root}/{work._n:04d}-bands"
    shared = keys.groupBy("gram").agg(F.min("sid").alias("x"), F.max("sid").alias("y")).where("x <> y").select("gram")
    entries = work.materialize(keys.join(shared, "gram").distinct().withColumn("rest", F.col("size")), "entries")
    delete_path(spark, bands)
    used = f"{work.root}/{work._n:04d}-entries"

    def pieces_of(asked: DataFrame) -> DataFrame:
        owners = work.materialize(found.groupBy("sid").agg(F.min("id").alias("id")).join(asked, "sid"), "owners")
        maps = [spark.sparkContext.broadcast(id_map(owners.select(F.col(c).alias("id")))) for c in ("id", "sid")]
        return work.materialize(docs.mapInArrow(_contents(min_words, *maps), "sid bigint, fragment int, grams array<bigint>"), "fragments")

    groups = link_sets(work, entries, found.select("sid", *tokens.SIGNATURE), pieces_of, percent, prefixes=False).withColumnRenamed("id", "sid")
    delete_path(spark, used)
    placed = found.join(groups, "sid", "left").withColumn("part", F.coalesce("component", "sid"))
    first = F.min(F.struct("id", "paragraph")).alias("first")
    parts = placed.groupBy("part").agg(first, F.count(F.lit(1)).alias("n_copies")).where("n_copies > 1")
    return placed.join(parts, "part").select(
        F.col("id").alias(id_column), "paragraph", "first_word", "n_words", F.col("first.id").alias("first_doc_id"), "n_copies",
        ((F.col("id") == F.col("first.id")) & (F.col("paragraph") == F.col("first.paragraph"))).alias("kept"),
    )


def _windows(texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (row, first word, its paragraph, fingerprint, anchor) of all windows of n words that lie in one text."""
    for row, number, words, counts in _lines(texts):
        if len(words) < n:
            continue
        row, number = np.repeat(row, counts), np.repeat(number, counts)
        inside = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :])
        first = inside - np.searchsorted(row, row[inside])
        yield row[inside], first, number[inside], tokens.mix(tokens.window_sums(words, n)[inside]).view(np.int64), _anchors(words, n)[inside]


def _packed_windows(n: int, buckets: int):
    """The windows of a slice, one row per bucket; one that the slice has more often comes twice.

    The bucket and the low half of a fingerprint tell windows apart well enough for a filter.
    """

    def run(batches):
        for batch in batches:
            for *_, grams, _ in _windows(batch.column(0), n):
                grams, count = np.unique(grams, return_counts=True)
                grams = np.repeat(grams, np.minimum(count, 2))
                bucket = (grams >> 33) % buckets
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                packed = [x.tobytes() for x in np.split(grams[order].astype(np.uint32), cuts[1:])] if len(cuts) else []
                yield pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts].astype(np.int32)), pa.array(packed, pa.binary())], names=["bucket", "grams"])

    return run


def _repeated_windows(group: pd.DataFrame) -> pd.DataFrame:
    grams, count = np.unique(np.frombuffer(b"".join(group["grams"]), np.uint32), return_counts=True)
    return pd.DataFrame({"id": grams[count > 1].astype(np.int64)})


def _anchors(words: np.ndarray, n: int) -> np.ndarray:
    """The smallest fingerprint of ``ANCHOR_WORDS`` words (or all, if fewer) within the n words from each word on."""
    size = min(ANCHOR_WORDS, n)
    inner = tokens.mix(tokens.window_sums(words, size)).view(np.int64)
    smallest = inner[: len(words) - n + 1].copy()
    for k in range(1, n - size + 1):
        np.minimum(smallest, inner[k : k + len(smallest)], out=smallest)
    return smallest


def _places(n: int, repeated):
    """The windows that the map of repeated ones lets through, as stretches of consecutive ones with one anchor and paragraph."""

    def run(batches):
        for batch in batches:
            for row, first, number, grams, anchors in _windows(batch.column(2), n):
                hit = in_map(pa.array(grams), repeated.value)
                row, first, number, grams, anchors = (x[hit] for x in (row, first, number, grams, anchors))
                if not len(row):
                    continue
                new = np.append(True, (np.diff(row) != 0) | (np.diff(first) != 1) | (np.diff(number) != 0) | (np.diff(anchors) != 0))
                cuts = np.flatnonzero(new)
                at = pa.array(row[cuts])
                lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(row)), pa.int32()), pa.array(grams))
                arrays = [pa.array(anchors[cuts]), batch.column(0).take(at), batch.column(1).take(at), pa.array(first[cuts].astype(np.int32)), pa.array(number[cuts].astype(np.int32)), lists]
                yield pa.RecordBatch.from_arrays(arrays, names=["anchor", "row", "id", "start", "paragraph", "grams"])

    return run


def repeated_runs(spark: SparkSession, docs: DataFrame, min_words: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """List every run of ``min_words`` (64 at most) or more words that stands at more than one place.

    Line breaks count as any white space, so a run may be part of a line or
    span several. Returns the columns of :func:`repeated_paragraphs`:
    ``paragraph`` is the line in which the run begins, ``first_doc_id`` the
    smallest id of a document with these words, ``n_copies`` the most places
    that any ``min_words`` words of the run have, and ``kept`` is true at the
    first place. A run ends where the words go on differently at the first
    place; the next one then overlaps it by less than ``min_words`` words.

    Null ids and texts, repeated rows and other columns are treated as there.
    Words are compared by 64-bit fingerprints.
    """
    work = Scratch(spark, "runs")
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text")).where("id IS NOT NULL")
    # A word takes two characters at least.
    most = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] / 2
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(most / WINDOWS_PER_BUCKET))
    packed = docs.select("text").mapInArrow(_packed_windows(min_words, buckets), "bucket int, grams binary")
    repeated = work.materialize(packed.groupBy("bucket").applyInPandas(_repeated_windows, "id bigint"), "windows")
    wanted = spark.sparkContext.broadcast(id_map(repeated))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "id", "text")
    stretches = numbered.mapInArrow(_places(min_words, wanted), "anchor bigint, row bigint, id bigint, start int, paragraph int, grams array<bigint>")

    # Up to the runs of one anchor, everything happens in the partition of the anchor.
    places = stretches.repartition(buckets, "anchor").select("anchor", "row", "id", "start", "paragraph", F.posexplode("grams").alias("at", "gram"))
    alike = Window.partitionBy("anchor", "gram")
    found = places.withColumn("word", F.col("start") + F.col("at")).select(
        "anchor", "row", "id", "word", "paragraph", F.min(F.struct("id", "row", "word")).over(alike).alias("first"), F.count(F.lit(1)).over(alike).alias("copies")
    ).where("copies > 1")
    placed = found.select(
        "anchor", "row", "id", "word", "paragraph", "copies", F.col("first.id").alias("first_id"), F.col("first.row").alias("first_row"),
        (F.col("word") - F.col("first.word")).alias("shift"),
    )
    same = ["row", "id", "first_row", "first_id", "shift"]
    order = Window.partitionBy("anchor", *same).orderBy("word")
    pieces = placed.withColumn("run", F.col("word") - F.row_number().over(order)).groupBy("anchor", *same, "run").agg(
        F.min("paragraph").alias("paragraph"), F.min("word").alias("word"), F.count(F.lit(1)).alias("n"), F.max("copies").alias("copies")
    )
    # Pieces without a gap are one run: all have as many words before them in the group, less their place.
    before = F.coalesce(F.sum("n").over(Window.partitionBy(*same).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = pieces.drop("run").withColumn("run", F.col("word") - before).groupBy(*same, "run")
    return runs.agg(
        F.min("paragraph").alias("paragraph"), F.min("word").alias("first_word"),
        (F.sum("n") + min_words - 1).cast("int").alias("n_words"), F.max("copies").alias("n_copies"),
    ).select(
        F.col("id").alias(id_column), "paragraph", "first_word", "n_words", F.col("first_id").alias("first_doc_id"), "n_copies",
        ((F.col("row") == F.col("first_row")) & (F.col("shift") == 0)).alias("kept"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated paragraphs and runs of words of all stored documents; a paragraph copied word by word is listed as both."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    work = Scratch(spark, "passages")
    paragraphs = Scratch(spark, "paragraphs").materialize(repeated_paragraphs(spark, docs, work=work), "found")
    work.cleanup()
    return paragraphs.unionByName(repeated_runs(spark, docs))
