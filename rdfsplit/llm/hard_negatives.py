"""Mine hard negatives with an inverted multi-index.

Every vector is cut into two halves. Each half has its own small codebook, and
a vector lies in the cell of its two nearest codes. For an anchor, the highest
score that a cell can hold is the sum of two half bounds: the score of the
code plus the anchor's length times the radius of the code. A heap walks the
cells from the highest sum down, and the walk ends as soon as no cell that is
left can change the answer, so answers are exact whatever the codebooks are.

The vectors are dealt into shards of bounded size. Every anchor is answered in
every shard, and the short lists of all shards are merged, so a label or a
group of copies with a third of all rows is spread like any other.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rdfsplit.llm.vectors import fit_centres, matrices, squares, whole_vectors
from rdfsplit.session import Scratch
from rdfsplit.sources.tables import table_path

#: The codebooks are fitted on at most so many vectors; all vectors are indexed.
SAMPLE_ROWS = 16384
#: Vectors of a shard, which one task holds in memory.
SHARD_ROWS = 1 << 17
SCORES_AT_ONCE = 1 << 21


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Yield (first[i] + second[j], i, j) from the highest sum down, one heap entry per open row."""
    a, b = np.argsort(-first), np.argsort(-second)
    first, second, a, b = first[a].tolist(), second[b].tolist(), a.tolist(), b.tolist()
    heap = [(-first[0] - second[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, a[i], b[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


class MultiIndex:
    """The cells of one shard."""

    def __init__(self, books: tuple[np.ndarray, np.ndarray], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        x = vectors.astype(np.float64)
        half = books[0].shape[1]
        # As many codes as leave about 64 vectors to a cell.
        k = max(1, math.isqrt(len(x) // 64))
        self.books = tuple(b[:k] for b in books)
        sides = (x[:, :half], x[:, half:])
        distances = [squares(s, b) for s, b in zip(sides, self.books, strict=True)]
        codes = [d.argmin(1) for d in distances]
        self.radii = []
        for d, code, book in zip(distances, codes, self.books, strict=True):
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, code, np.sqrt(d[np.arange(len(x)), code]))
            self.radii.append(radius)
        cell = codes[0] * len(self.books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[order], np.arange(len(self.books[0]) * len(self.books[1]) + 1)).tolist()
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]
        self.longest = float(np.sqrt((x * x).sum(1)).max())

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Upper bounds of the half scores with every code; minus infinity for a code without vectors."""
        half = self.books[0].shape[1]
        slack = 1e-9 * np.linalg.norm(queries, axis=1, keepdims=True) * self.longest + 1e-6
        return tuple(
            q @ book.T + np.linalg.norm(q, axis=1, keepdims=True) * radius + slack
            for q, book, radius in zip((queries[:, :half], queries[:, half:]), self.books, self.radii, strict=True)
        )

    def scores(self, queries: np.ndarray):
        """A function of a cell that returns the exact whole-number scores of all queries there, worked out once."""
        known: dict[int, np.ndarray] = {}
        exact = np.linalg.norm(queries, axis=1).max() * self.longest < 2.0**53

        def of(cell: int) -> np.ndarray:
            if cell not in known:
                x = self.x[self.starts[cell] : self.starts[cell + 1]]
                known[cell] = (queries @ x.T).astype(np.int64) if exact else queries.astype(np.int64) @ x.astype(np.int64).T
            return known[cell]

        return of


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores with their ids; of equal ones the smallest ids."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _walk(index: MultiIndex, cells, scores_in, number: int, anchor: int, label: int, windows: list[tuple[int | None, int | None]], same: bool, k: int):
    """The best k rows of every score window, certified by the bounds of the cells that were not visited."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
    width, waiting, rows, enough = len(index.books[1]), [], 0, 256

    def visit():
        scores = np.concatenate([scores_in(c)[number] for c in waiting])
        spans = [slice(index.starts[c], index.starts[c + 1]) for c in waiting]
        ids = np.concatenate([index.ids[s] for s in spans])
        fits = (np.concatenate([index.labels[s] for s in spans]) == label) == same
        fits &= ids != anchor
        scores, ids = scores[fits], ids[fits]
        for w, (low, high) in enumerate(windows):
            inside = np.ones(len(scores), bool) if low is None else (scores >= low) & (scores <= high)
            found[w] = _best(np.append(found[w][0], scores[inside]), np.append(found[w][1], ids[inside]), k)

    for bound, i, j in cells:
        if rows >= enough:
            visit()
            waiting, rows, enough = [], 0, enough * 2
            if all((len(s) == k and s[-1] > bound) or (low is not None and bound < low) for (s, _), (low, _) in zip(found, windows, strict=True)):
                return found
        if bound == -np.inf:
            break
        cell = i * width + j
        if index.starts[cell] < index.starts[cell + 1]:
            waiting.append(cell)
            rows += index.starts[cell + 1] - index.starts[cell]
    if waiting:
        visit()
    return found


def _answer(books, same: bool, k: int, low: int, high: int):
    """Rows of a shard (kind 0), then the anchors that ask it (kind 1), to (anchor, point, point score, found row, score)."""

    def answers(index: MultiIndex, asked: pa.RecordBatch):
        ids, labels = (asked.column(c).to_numpy() for c in (2, 3))
        points = asked.column(5).to_pylist()
        (_, queries), = matrices(asked.column(4))
        queries = queries.astype(np.float64)
        step = max(1, min(64, SCORES_AT_ONCE // len(index.ids)))
        out = []
        for at in range(0, len(ids), step):
            part = queries[at : at + step]
            scores_in, (first, second) = index.scores(part), index.bounds(part)
            for n in range(len(part)):
                # low and high are percentages of the point's score, rounded inwards.
                own = points[at + n] or [None]
                windows = [(None, None) if p is None else (-(-low * p["score"] // 100), high * p["score"] // 100) for p in own]
                found = _walk(index, cells_by_bound(first[n], second[n]), scores_in, n, ids[at + n], labels[at + n], windows, same, k)
                for p, (scores, rows) in zip(own, found, strict=True):
                    if len(rows):
                        point = (None, None) if p is None else (p["id"], p["score"])
                        out.append((ids[at + n], *point, rows, scores))
        if out:
            times = [len(r[3]) for r in out]
            alone = [pa.array([r[c] for r in out], pa.int64()).take(pa.array(np.repeat(np.arange(len(out)), times))) for c in range(3)]
            yield pa.RecordBatch.from_arrays(
                [*alone, *(pa.array(np.concatenate([r[c] for r in out])) for c in (3, 4))], names=["anchor", "point", "point_score", "id", "score"]
            )

    def run(batches):
        shard, held, index = None, [], None
        for batch in batches:
            key = batch.column(0).to_numpy().astype(np.int64) * 2 + batch.column(1).to_numpy()
            cuts = np.flatnonzero(np.diff(key, prepend=-1)).tolist()
            for start, end in zip(cuts, [*cuts[1:], len(key)], strict=True):
                number, kind = divmod(int(key[start]), 2)
                part = batch.slice(start, end - start)
                if kind == 0:
                    if number != shard:
                        shard, held = number, []
                    (_, x), = matrices(part.column(4))
                    held.append((part.column(2).to_numpy().copy(), part.column(3).to_numpy().copy(), x.copy()))
                    index = None
                elif number == shard:
                    if index is None:
                        index = MultiIndex(books, *(np.concatenate(c) for c in zip(*held, strict=True)))
                        held = []
                    yield from answers(index, part)

    return run


def _clean(scale: int):
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], whole_vectors(batch.column(3), scale)], names=["id", "label", "asked", "vector"])

    return run


def _mine(spark: SparkSession, work: Scratch, rows: DataFrame, n: int, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """Hard negatives among ``n`` vectors of one length."""
    sample = rows.select("vector", F.xxhash64("id", "vector").alias("h")).orderBy("h").limit(SAMPLE_ROWS).select("vector").toArrow()
    (_, x), = matrices(sample.column("vector").combine_chunks())
    half = x.shape[1] // 2
    k = max(1, min(len(x), math.isqrt(SHARD_ROWS // 64)))
    books = tuple(fit_centres(side.astype(np.float64), k, seed) for seed, side in enumerate((x[:, :half], x[:, half:])))
    shards = max(math.ceil(n / SHARD_ROWS), min(2 * spark.sparkContext.defaultParallelism, math.ceil(n / 1024)))
    dealt = rows.select(
        (F.monotonically_increasing_id() % shards).cast("int").alias("shard"), F.lit(0).alias("kind"), "id", "label", "vector",
        F.lit(None).cast("array<struct<id:bigint,score:bigint>>").alias("points"),
    )

    def ask(anchors: DataFrame, same: bool, count: int) -> DataFrame:
        asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("kind"), "id", "label", "vector", "points")
        met = dealt.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "kind")
        found = met.mapInArrow(_answer(books, same, count, low, high), "anchor bigint, point bigint, point_score bigint, id bigint, score bigint")
        order = Window.partitionBy("anchor", "point", "point_score").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    # An id that comes twice asks once.
    anchors = rows.where("asked").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    nearest = ask(anchors.withColumn("points", F.lit(None).cast("array<struct<id:bigint,score:bigint>>")), True, positives)
    points = nearest.groupBy(F.col("anchor").alias("id")).agg(F.collect_set(F.struct("id", "score")).alias("points"))
    return ask(work.materialize(anchors.join(points, "id"), "anchors"), False, negatives)


def hard_negatives(
    spark: SparkSession, vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of another label.

    ``anchor`` is a condition on the rows of ``vectors`` that picks the
    anchors. Components are multiplied by ``scale`` and rounded down, and
    scores are exact whole-number inner products. A negative's score lies
    between ``low`` and ``high`` percent of the positive's. Higher scores come
    first, then smaller ids.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score), with up to ``negatives`` rows per anchor and positive.

    Rows with a null id or (whole-number) label take no part, nor do vectors
    that are null, empty, or hold a null, non-finite or huge component.
    Vectors of different lengths never meet. Copies of a vector under other
    ids are rows like any other; a row that repeats an id is not "another" row
    for that id. Other columns are ignored.
    """
    work = Scratch(spark, "negatives")
    given = vectors.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("asked"), F.col(vector_column).alias("vector"),
    ).where("id IS NOT NULL AND label IS NOT NULL")
    rows = given.mapInArrow(_clean(scale), "id bigint, label bigint, asked boolean, vector binary").where("length(vector) > 0")
    rows = work.materialize(rows, "vectors")
    lengths = rows.groupBy(F.length("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.count_if("asked").alias("asked")).collect()
    found = [
        _mine(spark, work, rows.where(F.length("vector") == r["length"]), r["n"], positives, negatives, low, high) for r in lengths if r["n"] > 1 and r["asked"]
    ]
    none = spark.createDataFrame([], "anchor bigint, point bigint, point_score bigint, id bigint, score bigint, rank int")
    return reduce(DataFrame.unionByName, found, none).select(
        F.col("anchor").alias("anchor_id"), F.col("point").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("point_score").alias("positive_score"), F.col("score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth stored embedding; every seventh one carries the next label, as mislabelled rows do."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(spark, vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)
