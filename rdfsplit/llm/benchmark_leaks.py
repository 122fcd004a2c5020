"""Find benchmark text inside documents by winnowing.

Texts are word sequences. Of every ten consecutive words, winnowing keeps the
five-word run with the smallest fingerprint. Two equal stretches of ten words
keep the same run, so joining the kept runs of documents and benchmark items
meets every shared stretch. Each meeting is then extended word by word, and
only stretches that really are equal count.

Items of fewer than ten words are looked for as a whole.

Documents are read once. A bit map of the benchmark's fingerprints, whose size
is bounded whatever the benchmark's, keeps all other runs out of the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rdfsplit.llm import tokens
from rdfsplit.llm.ngram_join import id_map, in_map
from rdfsplit.session import Scratch
from rdfsplit.sources.tables import table_path

STRETCH = 10
RUN = 5
CHOICES = STRETCH - RUN + 1
#: Words before a kept run, and in all, that a stretch around it can take.
BEFORE = STRETCH - RUN
AROUND = BEFORE + STRETCH
#: Tasks over which the documents that share a run are spread.
SPREAD = 16


def _letters() -> np.ndarray:
    """ASCII digits and letters and all bytes above ASCII as they are, everything else as a space."""
    t = np.full(256, 32, np.uint8)
    for first, end in ((48, 58), (65, 91), (97, 123), (128, 256)):
        t[first:end] = np.arange(first, end)
    return t


class _Texts:
    """The words of a slice of texts: fingerprints, the text of each word, and the words left from it on."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray):
        self.words, self.counts = tokens.word_hashes(_letters()[raw], offsets)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)
        self.begin = np.cumsum(self.counts) - self.counts
        at = np.arange(len(self.words))
        self.number = at - self.begin[self.text]
        self.left = self.counts[self.text] - self.number

    def runs(self, n: int) -> np.ndarray:
        """Fingerprints of the n words from each word on."""
        return tokens.mix(tokens.window_sums(self.words, n) + np.uint64(n)).view(np.int64)

    def kept_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """First words and fingerprints of the smallest run of every stretch."""
        runs, size = self.runs(RUN), len(self.words)
        if size < STRETCH:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        stretches = np.flatnonzero(self.left >= STRETCH)
        smallest = runs[stretches]
        for k in range(1, CHOICES):
            smallest = np.minimum(smallest, runs[stretches + k])
        kept = np.zeros(size, bool)
        for k in range(CHOICES):
            kept[stretches[runs[stretches + k] == smallest] + k] = True
        at = np.flatnonzero(kept)
        return at, runs[at]

    def around(self, at: np.ndarray, blank: int) -> pa.Array:
        """The packed fingerprints of the words around a run; ``blank`` beyond the text."""
        place = at[:, None] + np.arange(-BEFORE, STRETCH)
        inside = (place >= self.begin[self.text[at]][:, None]) & (place < (at + self.left[at])[:, None])
        packed = np.where(inside, self.words[np.clip(place, 0, len(self.words) - 1)], np.uint64(blank))
        return pa.array([row.tobytes() for row in packed], pa.binary())


def _item_runs(batches):
    """(item, text id, fingerprint, its words, words around) of items; short ones have a single run, without words around."""
    for batch in batches:
        for first, end, raw, offsets in tokens.text_slices(batch.column(1)):
            t = _Texts(raw, offsets)
            same = np.zeros(end - first, np.uint64)
            full = t.counts > 0
            if full.any():
                same[full] = tokens.run_hashes(t.words, t.begin[full]) + t.counts[full].astype(np.uint64)
            at, runs = t.kept_runs()
            short = np.flatnonzero(full & (t.counts < STRETCH))
            whole = np.zeros(len(short), np.int64)
            for n in np.unique(t.counts[short]):
                of_size = t.counts[short] == n
                whole[of_size] = t.runs(n)[t.begin[short[of_size]]]
            rows = np.concatenate([t.text[at], short])
            around = pa.concat_arrays([t.around(at, 1), pa.nulls(len(short), pa.binary())])
            columns = [
                batch.column(0).take(pa.array(rows + first)), pa.array(same.view(np.int64)[rows]), pa.array(np.concatenate([runs, whole])),
                pa.array(np.concatenate([np.full(len(at), RUN), t.counts[short]]).astype(np.int32)), around,
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["item", "same", "run", "size", "around"])


def _document_runs(wanted, sizes: list[int]):
    """A row for every document (its number of words) and one for every run that the map lets through."""

    def run(batches):
        for batch in batches:
            for first, end, raw, offsets in tokens.text_slices(batch.column(2)):
                t = _Texts(raw, offsets)
                own = [batch.column(c).slice(first, end - first) for c in (0, 1)]
                empty = [pa.nulls(end - first, kind) for kind in (pa.int64(), pa.int32(), pa.binary())]
                yield pa.RecordBatch.from_arrays([*own, pa.array(t.counts.astype(np.int64)), *empty], names=names)
                at, runs = t.kept_runs()
                found = [(at, runs, RUN)]
                for n in sizes:
                    at = np.flatnonzero(t.left >= n)
                    found.append((at, t.runs(n)[at], n))
                for at, runs, n in found:
                    hit = in_map(pa.array(runs), wanted.value)
                    at, rows = at[hit], pa.array(t.text[at[hit]])
                    around = t.around(at, 0) if n == RUN else pa.nulls(len(at), pa.binary())
                    columns = [own[0].take(rows), own[1].take(rows), pa.array(t.number[at]), pa.array(runs[hit]), pa.array(np.full(len(at), n, np.int32)), around]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["row", "id", "words", "run", "size", "around"]
    return run


def _extend(batches):
    """Meetings of two runs to the equal stretch around them: (row, text id, first word, end)."""
    for batch in batches:
        first, size = batch.column(2).to_numpy().copy(), batch.column(3).to_numpy()
        end, keep = first + size, np.ones(len(first), bool)
        long = np.flatnonzero(batch.column(5).is_valid().to_numpy(zero_copy_only=False))
        if len(long):
            mine, other = (np.frombuffer(b"".join(batch.column(c).take(pa.array(long)).to_pylist()), np.uint64).reshape(-1, AROUND) for c in (4, 5))
            equal = mine == other
            before = np.minimum.accumulate(equal[:, BEFORE - 1 :: -1], 1).sum(1)
            after = np.minimum.accumulate(equal[:, BEFORE:], 1).sum(1)
            keep[long] = (after >= RUN) & (before + after >= STRETCH)
            first[long], end[long] = first[long] - before, first[long] + after
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(first), pa.array(end)], names=["row", "same", "first", "end"]).filter(pa.array(keep))


def benchmark_leaks(
    spark: SparkSession, docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Count the words of each document that belong to benchmark text, and name the items.

    Words are runs of ASCII letters and digits and of characters above ASCII,
    with A-Z lowered. A word is hit when it lies in ten consecutive words that
    an item has too, or in a whole item of fewer words.

    Returns one row per document: its id, ``n_words``, ``n_hit`` and ``items``
    (distinct ids of the items found, as sorted strings). Null and wordless
    texts have no words and no items; items without words are never found, and
    hits of an item with a null id count without being named. Repeated
    documents are returned as often as they come, null ids included. Copies of
    an item are compared once and all named. Other columns are ignored.
    """
    work = Scratch(spark, "leaks")
    listed = items.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("string").alias("text"))
    tests = work.materialize(listed.mapInArrow(_item_runs, "item string, same bigint, run bigint, size int, around binary"), "items")
    runs = work.materialize(tests.select("same", "run", "size", "around").distinct(), "item-runs")
    wanted = spark.sparkContext.broadcast(id_map(runs.select(F.col("run").alias("id"))))
    sizes = sorted(r["size"] for r in runs.where("around IS NULL").select("size").distinct().collect())

    given = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    read = work.materialize(given.mapInArrow(_document_runs(wanted, sizes), f"row bigint, id {kind}, words bigint, run bigint, size int, around binary"), "documents")

    # A passage that a third of all documents hold is met in many tasks.
    spread = runs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))).withColumnRenamed("around", "other")
    asked = read.where("run IS NOT NULL").withColumn("part", F.pmod(F.xxhash64("row"), F.lit(SPREAD)).cast("int"))
    met = asked.join(spread, ["run", "size", "part"]).select("row", "same", F.col("words").alias("first"), "size", "around", "other")
    found = met.mapInArrow(_extend, "row bigint, same bigint, first bigint, end bigint").distinct()
    before = F.max("end").over(Window.partitionBy("row").orderBy("first", "end", "same").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("first", F.coalesce(before, F.lit(0))))
    hits = found.withColumn("new", new).groupBy("row").agg(F.sum("new").alias("n_hit"), F.array_sort(F.collect_set("same")).alias("found"))
    hits = work.materialize(hits, "hits")

    # Documents with the same findings share one list of names.
    members = tests.select("same", "item").distinct()
    named = hits.select("found").distinct().select("found", F.explode("found").alias("same")).join(members, "same")
    named = named.groupBy("found").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return (
        read.where("run IS NULL").join(hits.join(named, "found"), "row", "left")
        .select(F.col("id").alias(id_column), F.col("words").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark text in all stored documents."""
    docs, items = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark"))
    return benchmark_leaks(spark, docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
