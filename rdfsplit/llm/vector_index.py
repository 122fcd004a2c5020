"""Near-duplicate vectors by an inverted index with product quantisation.

Vectors lie in coarse lists around k-means centres; what is left of a vector
after its centre is coded per subspace. A query looks into its nearest lists,
finds distances to the coded vectors by table look-up, and compares exactly
where the distance less the known coding error is within reach.

A list further away than the reach cannot hold a link and is never looked
into. Of the others, the nearest ``probes`` are; with all of them, no link is
lost whatever the sample that the centres were fitted on. Two vectors are
linked when either finds the other.

Lists are cut into parts of bounded size. A task holds one part and streams
the queries that ask it, so a list or label with a third of all vectors is
spread over tasks.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfsplit.llm.vectors import fit_centres, float_vectors, matrices, squares
from rdfsplit.operators.components import connected_components
from rdfsplit.session import Scratch
from rdfsplit.sources.tables import table_path

SAMPLE_ROWS = 16384
MAX_LISTS = 1024
SUBSPACES, CODES = 8, 32
#: Nearest lists that a query looks into. On evenly spread vectors, where lists help least, 16 find
#: over 0.99 of the pairs right at a cosine of 0.93, and all from 0.97 on.
PROBES = 16
PART_ROWS = 2048
QUERIES_AT_ONCE = 512
_SLACK = 1e-5


def _unit(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision; all have one length."""
    (_, x), = matrices(column, np.float32)
    x = x.astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class Quantiser:
    """Coarse centres and the residual codes of each subspace."""

    def __init__(self, sample: np.ndarray, lists: int, reach: float):
        # Centres within reach of each other stand in one group of near copies, which a single list shall hold.
        centres = fit_centres(sample, lists, 1)
        close, alone = squares(centres, centres) < reach * reach, []
        for i in range(len(centres)):
            if not close[i, alone].any():
                alone.append(i)
        self.centres = centres[alone]
        rest = sample - self.centres[squares(sample, self.centres).argmin(1)]
        self.cuts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [fit_centres(rest[:, c], CODES, 2 + i) for i, c in enumerate(self.cuts)]

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, subspace codes and coding error of each vector."""
        near = squares(x, self.centres).argmin(1)
        rest = x - self.centres[near]
        codes = np.stack([squares(rest[:, c], b).argmin(1) for c, b in zip(self.cuts, self.books, strict=True)], 1)
        for i, (c, b) in enumerate(zip(self.cuts, self.books, strict=True)):
            rest[:, c] -= b[codes[:, i]]
        return near, codes.astype(np.uint8), np.linalg.norm(rest, axis=1)

    def probes(self, x: np.ndarray, reach: float, most: int | None) -> list[np.ndarray]:
        """The ``most`` nearest lists of those whose cell comes within ``reach`` of each vector."""
        d = squares(x, self.centres)
        near = d.argmin(1)
        apart = np.sqrt(squares(self.centres, self.centres))[near]
        inside = d - d[np.arange(len(x)), near][:, None] <= 2 * (reach + _SLACK) * apart + _SLACK
        inside[np.arange(len(x)), near] = True
        if most is not None and most < len(self.centres):
            inside &= d <= np.partition(d, most - 1, axis=1)[:, most - 1 : most]
        return [np.flatnonzero(row) for row in inside]

    def distances(self, x: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Distances of queries to the coded vectors of one list, by table look-up."""
        rest, total = x - self.centres[at], np.zeros((len(x), len(codes)))
        for i, (c, b) in enumerate(zip(self.cuts, self.books, strict=True)):
            total += squares(rest[:, c], b)[:, codes[:, i]]
        return np.sqrt(total)


def _clean(batches):
    """(id, label, embedding) with the embedding as packed floats, null when it cannot be compared."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), float_vectors(batch.column(2))], names=["id", "label", "vector"])


def _index(quantiser: Quantiser, reach: float, most: int | None):
    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.slice(at, 2048)
                x = _unit(part.column(1))
                near, codes, error = quantiser.encode(x)
                arrays = [*part.columns, pa.array(near.astype(np.int32)), pa.array([c.tobytes() for c in codes]), pa.array(error),
                          pa.array([p.astype(np.int32) for p in quantiser.probes(x, reach, most)], pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(arrays, names=["rid", "vector", "label", "copies", "list", "codes", "error", "probes"])

    return run


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node reachable from each of ``n`` nodes over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


class _Part:
    """The vectors of one part of a list, ready to be asked."""

    def __init__(self, batches: list[pa.RecordBatch]):
        rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        self.ids, self.lists, self.copies, self.error = (rows.column(c).to_numpy() for c in ("rid", "list", "copies", "error"))
        self.x = _unit(rows.column("vector"))
        self.codes = np.frombuffer(b"".join(rows.column("codes").to_pylist()), np.uint8).reshape(len(rows), -1)
        probes = rows.column("probes")
        self.probed = set(zip(np.repeat(np.arange(len(rows)), np.diff(probes.offsets)).tolist(), probes.flatten().to_pylist(), strict=True))


def _answer(quantiser: Quantiser, cosine: float, reach: float, part: _Part, asked: pa.RecordBatch):
    """Rows (vector, copies linked, smallest vector it hangs on) of both sides."""
    x, qid, at, copies = _unit(asked.column("vector")), *(asked.column(c).to_numpy() for c in ("rid", "list", "copies"))
    close = quantiser.distances(x, part.lists[0], part.codes) <= reach + part.error + _SLACK
    q, i = np.nonzero(close & (qid[:, None] != part.ids))
    exact = np.einsum("ij,ij->i", x[q], part.x[i]) >= cosine
    q, i = q[exact], i[exact]
    if not len(q):
        return
    ids, node = np.unique(np.concatenate([qid, part.ids]), return_inverse=True)
    mine, other = node[q], node[len(qid) + i]
    n = np.bincount(mine, part.copies[i], len(ids))
    # A vector that does not look into the list of the one that found it would miss the link.
    missed = np.array([pair not in part.probed for pair in zip(i.tolist(), at[q].tolist(), strict=True)])
    n += np.bincount(other[missed], copies[q[missed]], len(ids))
    root = ids[_forest(mine, other, len(ids))]
    keep = (n > 0) | (root != ids)
    yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(n[keep].astype(np.int64)), pa.array(root[keep])], names=["rid", "n", "root"])


def _compare(quantiser: Quantiser, cosine: float, reach: float):
    """Rows sorted by cell, the vectors of a part (kind 0) before its queries (kind 1)."""

    def run(batches):
        cell, held, part = None, [], None
        for batch in batches:
            cells, kinds = (batch.column(c).to_numpy() for c in ("cell", "kind"))
            cuts = np.flatnonzero(np.append(True, (np.diff(cells) != 0) | (np.diff(kinds) != 0))).tolist()
            for start, end in zip(cuts, [*cuts[1:], len(batch)], strict=True):
                if kinds[start] == 0:
                    if cells[start] != cell:
                        cell, held = cells[start], []
                    held.append(batch.slice(start, end - start))
                    part = None
                elif cells[start] == cell:
                    part = part or _Part(held)
                    held = []
                    for at in range(start, end, QUERIES_AT_ONCE):
                        yield from _answer(quantiser, cosine, reach, part, batch.slice(at, min(QUERIES_AT_ONCE, end - at)))

    return run


def _links(work: Scratch, classes: DataFrame, n: int, cosine: float, probes: int | None) -> DataFrame:
    """Links (rid, n, root) between the ``n`` distinct vectors of one length."""
    sample = classes.select("vector", F.xxhash64("rid").alias("h")).orderBy("h").limit(SAMPLE_ROWS).select("vector").toArrow()
    reach = float(np.sqrt(2 - 2 * cosine))
    quantiser = Quantiser(_unit(sample.column("vector").combine_chunks()), min(MAX_LISTS, max(1, round(n**0.5 / 2)), sample.num_rows), reach)

    indexed = work.materialize(
        classes.select("rid", "vector", "label", "copies").mapInArrow(
            _index(quantiser, reach, probes),
            "rid bigint, vector binary, label string, copies bigint, list int, codes binary, error double, probes array<int>",
        ),
        "index",
    )
    members = indexed.groupBy("label", F.col("list").alias("asked")).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))
    # Written, so that its real size decides whether vectors must be shuffled to meet it.
    members = work.materialize(members, "members")
    held = indexed.withColumn("asked", F.col("list")).join(members, ["label", "asked"]).select(
        F.xxhash64("label", "asked", F.pmod(F.xxhash64("rid"), F.col("parts")).cast("int")).alias("cell"), F.lit(0).alias("kind"),
        "rid", "vector", "list", "copies", "codes", "error", "probes",
    )
    queries = indexed.withColumn("asked", F.explode("probes")).join(members, ["label", "asked"])
    queries = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.xxhash64("label", "asked", "part").alias("cell"), F.lit(1).alias("kind"), "rid", "vector", "list", "copies",
        F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("double").alias("error"), F.lit(None).cast("array<int>").alias("probes"),
    )
    met = held.unionByName(queries).repartition("cell").sortWithinPartitions("cell", "kind")
    return work.materialize(met.mapInArrow(_compare(quantiser, cosine, reach), "rid bigint, n bigint, root bigint"), "found")


def near_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label", probes: int | None = PROBES) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    Every vector looks into its ``probes`` nearest lists; with None into all
    that can hold a link, which finds every one.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    to it), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept``, true for that smallest one.

    Null labels, and vectors that are null, empty, zero or hold a null or
    non-finite component, link with nothing. Vectors of different lengths do
    not link; each length has its own index. Equal vectors are compared once
    and all counted. Rows with a null id are returned without links. Other
    columns are ignored.
    """
    work = Scratch(spark, "vectors")
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("string").alias("label"),
                          F.col(vector_column).cast("array<float>").alias("embedding"))
    rows = work.materialize(rows.mapInArrow(_clean, "id bigint, label string, vector binary"), "vectors")
    usable = rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    alone = rows.select(F.col("id").alias(id_column), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    classes = work.materialize(usable.groupBy("label", "vector").agg(F.min("id").alias("rid"), F.count(F.lit(1)).alias("copies")), "classes")
    lengths = classes.groupBy(F.length("vector").alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()
    if not lengths:
        return alone
    # A single vector of its length has nothing to be compared with.
    tables = [_links(work, classes.where(F.length("vector") == r["length"]), r["n"], cosine, probes) for r in lengths if r["n"] > 1]
    found = reduce(DataFrame.unionByName, tables, spark.createDataFrame([], "rid bigint, n bigint, root bigint"))

    groups = connected_components(work, found.select(F.col("rid").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("rid").agg(F.sum("n").alias("n"))
    linked = classes.join(counts, "rid", "left").join(groups.withColumnRenamed("id", "rid"), "rid", "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "rid").alias("part")
    )
    named = rows.join(linked, ["label", "vector"], "left")
    part = F.when(F.col("id").isNotNull(), F.coalesce("part", "id"))
    return named.select(
        F.col("id").alias(id_column),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n", F.lit(0))).cast("bigint").alias("n_links"),
        part.alias("component_id"),
        F.coalesce(F.col("id") == part, F.lit(False)).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all stored embeddings."""
    return near_vectors(spark, spark.read.parquet(table_path(tables_dir, "embeddings")))
