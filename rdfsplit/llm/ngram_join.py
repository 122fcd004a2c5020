"""Exact Jaccard join of documents on word n-grams, by vertical partitioning.

All n-grams get one global order, from rare to frequent. Two sets that are
similar enough must share an n-gram among the first ones of both (the prefix),
so only those can propose a pair. The global order is then cut into fragments:
the overlap of a proposed pair is counted in each fragment on its own, and the
partial counts are summed per pair.

Groups of thousands of near copies do not produce all their pairs. Each set is
first compared with one other set per shared prefix n-gram; the links found
join most of a group, and only pairs across the groups that remain are then
proposed and counted, all of them. Components are therefore exact.

Texts that share a passage but little else would propose each other once per
n-gram of it. N-grams that stand in the same sets therefore propose as one, and
each set has a signature of a few hundred bits that bounds from below in how
many n-grams two sets differ. Pairs that differ in too many are never listed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfsplit.llm import tokens
from rdfsplit.operators.components import connected_components
from rdfsplit.session import Scratch, delete_path
from rdfsplit.sources.tables import table_path

#: At most so many frequent n-grams are sent to the tasks (9 bytes each). The
#: list only decides the order of n-grams, never which pairs are found.
FREQUENT_LIMIT = 1 << 20
#: N-grams in so many sets of one task count as candidates for that list.
LOCAL_REPEATS = 3
COUNT_WINDOW = 1 << 22
ENTRIES_PER_BUCKET = 1 << 20
#: Bits of the map that tells tasks which texts are wanted (16 MB at most).
MAP_BITS = 1 << 27
FRAGMENTS = 4


def _text_sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, n-grams, set sizes, set ids) over slices of a batch whose column 1 is the text."""
    for first, end, raw, offsets in tokens.text_slices(batch.column(1)):
        grams, sizes = tokens.shingle_sets(*tokens.word_hashes(raw, offsets), n)
        yield first, end, grams, sizes, tokens.set_ids(grams, sizes)


def _describe_sets(n: int):
    """Rows (kind 0: doc id, set id, size, signature) and (kind 1: n-gram, sets it was seen in by this task)."""

    def frequent(parts: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(parts), return_counts=True)
        many = counts >= LOCAL_REPEATS
        none = [pa.nulls(many.sum(), pa.int64())] * tokens.SIGNATURE_WORDS
        return rows(1, grams[many].view(np.int64), counts[many], np.zeros(many.sum(), np.int64), none)

    def rows(kind: int, a, b, c, signature) -> pa.RecordBatch:
        arrays = [pa.array(np.full(len(b), kind, np.int32)), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.int64())]
        return pa.RecordBatch.from_arrays(arrays + signature, names=["kind", "id", "value", "size", *tokens.SIGNATURE])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for first, end, grams, sizes, ids in _text_sets(batch, n):
                yield rows(0, batch.column(0).slice(first, end - first), ids, sizes, tokens.signature_arrays(grams, sizes, ids))
                once = np.zeros(len(ids), bool)
                once[np.unique(ids, return_index=True)[1]] = True
                held.append(grams[np.repeat(once, sizes)])
                size += len(held[-1])
                if size >= COUNT_WINDOW:
                    yield frequent(held)
                    held, size = [], 0
        if held:
            yield frequent(held)

    return run


def _frequent_ngrams(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, sorted, and the binary logarithm of their counts."""
    counts = described.where("kind = 1").groupBy("id").agg(F.sum("value").alias("n"))
    classed = counts.select("id", F.floor(F.log2("n")).cast("int").alias("level"))
    levels = {r["level"]: r["count"] for r in classed.groupBy("level").count().collect()}
    lowest, total = 64, 0
    for level in sorted(levels, reverse=True):
        total += levels[level]
        if total > FREQUENT_LIMIT:
            break
        lowest = level
    got = classed.where(F.col("level") >= lowest).toArrow()
    grams = got.column("id").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return grams[order], got.column("level").to_numpy().astype(np.uint8)[order]


def _levels(grams: np.ndarray, frequent: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """0 for a rare n-gram, else its frequency level."""
    if not len(frequent):
        return np.zeros(len(grams), np.uint8)
    at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
    return np.where(frequent[at] == grams, levels[at], 0).astype(np.uint8)


def _prefix_entries(n: int, percent: int, buckets: int, frequent):
    """Pack (n-gram, set id, size, n-grams from here on) of every set's prefix into one row per bucket and slice."""

    def run(batches):
        for batch in batches:
            for first, _, grams, sizes, ids in _text_sets(batch, n):
                once = np.zeros(len(ids), bool)
                once[np.unique(ids, return_index=True)[1]] = True
                once &= sizes > 0
                keep = np.repeat(once, sizes)
                grams, sizes, ids = grams[keep], sizes[once], ids[once]
                if not len(ids):
                    continue
                owner = np.repeat(np.arange(len(ids)), sizes)
                level = _levels(grams, *frequent.value)
                order = np.lexsort((grams, level, owner)) if level.any() else np.arange(len(grams))
                grams, level = grams[order], level[order]
                position = np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                inside = position <= np.repeat(sizes - (percent * sizes + 99) // 100, sizes)
                grams, level, owner, position = grams[inside], level[inside], owner[inside], position[inside]
                bucket = (grams >> np.uint64(33)).astype(np.int64)
                # A frequent n-gram's entries are dealt over all buckets; they are kept whatever else is there.
                bucket = np.where(level > 0, bucket + ids[owner] % buckets, bucket) % buckets
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                packed = {"bucket": bucket[order][cuts].astype(np.int32)}
                columns = {"grams": grams, "ids": ids[owner], "sizes": sizes[owner].astype(np.int32), "rests": (sizes[owner] - position).astype(np.int32), "levels": level}
                for name, values in columns.items():
                    packed[name] = [x.tobytes() for x in np.split(values[order], cuts[1:])]
                yield pa.RecordBatch.from_pydict(packed)

    return run


def _shared_entries(group: pd.DataFrame) -> pd.DataFrame:
    """Unpack a bucket, drop copies, and keep the n-grams that several sets have (or that are frequent)."""
    kinds = {"grams": np.int64, "ids": np.int64, "sizes": np.int32, "rests": np.int32, "levels": np.uint8}
    grams, ids, sizes, rests, levels = (np.frombuffer(b"".join(group[k]), kind) for k, kind in kinds.items())
    order = np.lexsort((ids, grams))
    grams, ids = grams[order], ids[order]
    new_gram = np.diff(grams, prepend=~grams[:1]) != 0
    new = new_gram | (np.diff(ids, prepend=0) != 0)
    order, grams, ids = order[new], grams[new], ids[new]
    first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
    count = np.diff(np.append(first, len(grams)))
    keep = (np.repeat(count, count) > 1) | (levels[order] > 0)
    order = order[keep]
    return pd.DataFrame({"gram": grams[keep], "sid": ids[keep], "size": sizes[order], "rest": rests[order]})


def id_map(ids: DataFrame) -> np.ndarray:
    """A bit for the low end of every id; a bounded filter that may let further ids through."""
    n = ids.count()
    bits = min(MAP_BITS, max(1 << 10, 1 << (16 * n).bit_length()))
    at = F.col("id").bitwiseAND(F.lit(bits - 1))
    words = ids.select(F.shiftright(at, 5).alias("word"), F.expr("shiftleft(1L, cast(id & 31 as int))").alias("bit"))
    got = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(bits // 32, np.uint32)
    out[got.column("word").to_numpy()] = got.column("bits").to_numpy().astype(np.uint32)
    return out


def in_map(ids: pa.Array, bits: np.ndarray) -> np.ndarray:
    """Which ids the map lets through; nulls never."""
    low = ids.fill_null(0).to_numpy() & (len(bits) * 32 - 1)
    hit = (bits[low >> 5] >> (low & 31).astype(np.uint32) & np.uint32(1)).astype(bool)
    return hit & ids.is_valid().to_numpy(zero_copy_only=False)


def _fragment_rows(n: int, frequent, wanted):
    """The sets of wanted documents, cut along the global order: (set id, fragment, n-grams)."""

    def run(batches):
        wanted_bits = wanted.value
        for batch in batches:
            batch = batch.filter(pa.array(in_map(batch.column(0), wanted_bits)))
            for *_, grams, sizes, sids in _text_sets(batch, n):
                level = _levels(grams, *frequent.value)
                cut = np.where(level > 0, FRAGMENTS, (grams >> np.uint64(40)) % np.uint64(FRAGMENTS)).astype(np.int64)
                key = np.repeat(np.arange(len(sids)), sizes) * (FRAGMENTS + 1) + cut
                order = np.argsort(key, kind="stable")
                starts = np.flatnonzero(np.diff(key[order], prepend=-1))
                owner, fragment = np.divmod(key[order][starts], FRAGMENTS + 1)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(starts, len(grams)), pa.int32()), pa.array(grams[order].view(np.int64))
                )
                arrays = [pa.array(sids[owner]), pa.array(fragment.astype(np.int32)), lists]
                yield pa.RecordBatch.from_arrays(arrays, names=["sid", "fragment", "grams"])

    return run


def _similar_pairs(pairs: DataFrame, pieces: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose Jaccard similarity reaches the threshold, counted per fragment."""
    left = pieces.select(F.col("sid").alias("a"), "fragment", F.col("grams").alias("grams_a"))
    right = pieces.select(F.col("sid").alias("b"), "fragment", F.col("grams").alias("grams_b"))
    partial = (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .select("a", "b", "size_a", "size_b", "fragment", F.size(F.array_intersect("grams_a", "grams_b")).alias("overlap"))
    )
    # A set may come several times: it counts once.
    once = partial.groupBy("a", "b", "size_a", "size_b", "fragment").agg(F.max("overlap").alias("overlap"))
    summed = once.groupBy("a", "b", "size_a", "size_b").agg(F.sum("overlap").alias("overlap"))
    similar = 100 * F.col("overlap") >= percent * (F.col("size_a") + F.col("size_b") - F.col("overlap"))
    return summed.where(similar).select("a", "b")


def _total(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)


def link_sets(
    work: Scratch, entries: DataFrame, signatures: DataFrame, pieces_of: Callable[[DataFrame], DataFrame], percent: int, prefixes: bool
) -> DataFrame:
    """Components (id, component) of the sets that are similar and share an entry.

    ``entries`` are (gram, sid, size, rest): each set under every key that may
    propose it, with the most it can share if this is the first key in common.
    ``signatures`` has each set's signature (sid and ``tokens.SIGNATURE``) at
    least once; rows with nulls are ignored. ``pieces_of`` gives the contents
    (sid, fragment, grams) of a table of set ids. ``prefixes`` tells that the
    keys are all n-grams of the sets' prefixes, so that their number bounds
    what a pair can share.
    """
    signed = signatures.where(F.col(tokens.SIGNATURE[0]).isNotNull()).groupBy("sid").agg(*(F.max(s).alias(s) for s in tokens.SIGNATURE))
    signed = work.materialize(signed, "signatures")

    def side(name: str) -> list[Column]:
        return [F.col(s).alias(f"{s}_{name}") for s in tokens.SIGNATURE]

    def may_match(apart: Column, sizes: Column) -> Column:
        """Whether sets that differ in ``apart`` n-grams or more can reach the threshold."""
        return apart * (100 + percent) <= sizes * (100 - percent)

    apart = _total(F.bit_count(F.col(f"{s}_a").bitwiseXOR(F.col(f"{s}_b"))) for s in tokens.SIGNATURE)
    close = may_match(apart, F.col("size_a") + F.col("size_b"))

    def join_similar(pairs: DataFrame, known: DataFrame | None = None) -> DataFrame:
        """Components of the similar ones among ``pairs`` and of the links known before."""
        asked = pairs.select(F.col("a").alias("sid")).union(pairs.select("b")).distinct()
        links = _similar_pairs(pairs, pieces_of(asked), percent)
        contents = f"{work.root}/{work._n:04d}-fragments"
        found = connected_components(work, links if known is None else known.unionByName(links))
        delete_path(work.spark, contents)
        return found

    # Each set against one other. Every key names the set with the most and commonest keys: in a group of
    # copies with different changes, that is the one nearest to all others. A set is compared with the
    # one that most of its keys name, and for prefixes only if that is no chance meeting. What this
    # leaves out is found below.
    common = entries.groupBy("gram").count()
    central = entries.join(common, "gram").groupBy("sid", "size").agg(F.sum("count").alias("score"))
    hubs = (
        entries.select("gram", "sid").join(central, "sid").groupBy("gram").agg(F.max(F.struct("score", "sid", "size")).alias("hub"))
    )
    near = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    hub_pairs = (
        entries.join(hubs, "gram")
        .select(F.col("hub.sid").alias("a"), F.col("sid").alias("b"), F.col("hub.size").alias("size_a"), F.col("size").alias("size_b"))
        .where(F.col("a") != F.col("b"))
        .where(near)
        .groupBy("a", "b", "size_a", "size_b")
        .count()
        .where(F.col("count") * 50 > F.col("size_b") if prefixes else F.lit(True))
        .groupBy("b", "size_b")
        .agg(F.max_by(F.struct("a", "size_a"), F.struct("count", "a")).alias("hub"))
        .select("hub.a", "b", "hub.size_a", "size_b")
        .join(signed.select(F.col("sid").alias("a"), *side("a")), "a")
        .join(signed.select(F.col("sid").alias("b"), *side("b")), "b")
        .where(close)
        .select("a", "b", "size_a", "size_b")
    )
    hub_pairs = work.materialize(hub_pairs, "pairs")
    groups = join_similar(hub_pairs)

    # All pairs across the groups found so far. The first key that a pair shares must leave both sets
    # enough to reach the threshold. That bounds the other set's size by a key's reach; the smaller set of
    # a pair meets the bound only near its start. Frequent n-grams stand at the end of most sets, so they
    # hardly propose anything. The same bounds are first applied to whole groups.
    reach = F.floor(((100 + percent) * F.col("rest") - percent * F.col("size")) / percent).cast("int")
    grouped = entries.join(groups, entries["sid"] == groups["id"], "left").select(
        "gram", "sid", "size", reach.alias("reach"), F.coalesce("component", "sid").alias("part")
    )
    # Keys with the same sets become one, with each set's longest reach. Should two lists of sets have the
    # same digest, their keys become one as well, which only proposes more.
    lists = grouped.groupBy("gram").agg(
        F.min("part").alias("x"), F.max("part").alias("y"), F.bit_xor(F.xxhash64("sid")).alias("members"),
        F.max(F.when(F.col("reach") >= F.col("size"), F.col("reach"))).alias("longest"),
    ).where("x <> y AND longest IS NOT NULL")
    grouped = (
        grouped.join(lists.select("gram", "members", "longest"), "gram")
        .where("size <= longest")
        .groupBy(F.col("members").alias("gram"), "sid", "size", "part")
        .agg(F.max("reach").alias("reach"))
        .join(signed, "sid")
    )
    grouped = work.materialize(grouped, "parts")
    early = grouped.where("reach >= size")

    def bounds(keys: DataFrame, side: int) -> DataFrame:
        return keys.groupBy("gram", F.col("part").alias(f"part{side}")).agg(
            F.min("size").alias(f"low{side}"), F.max("size").alias(f"high{side}"), F.max("reach").alias(f"reach{side}"),
            *(F.bit_and(s).alias(f"{s}_all{side}") for s in tokens.SIGNATURE),
            *(F.bit_or(s).alias(f"{s}_any{side}") for s in tokens.SIGNATURE),
        )

    def lacking(x: int, y: int) -> Column:
        """Bits that all sets of one side have and none of the other."""
        return _total(F.bit_count(F.col(f"{s}_all{x}").bitwiseAND(F.bitwise_not(f"{s}_any{y}"))) for s in tokens.SIGNATURE)

    lengths = (F.col("low1") <= F.col("high2")) & (F.col("high1") * 100 >= F.col("low2") * percent)
    across = (
        bounds(early, 1)
        .join(bounds(grouped, 2), "gram")
        .where((F.col("part1") != F.col("part2")) & lengths & (F.col("reach1") >= F.col("low2")) & (F.col("reach2") >= F.col("low1")))
        .where(may_match(lacking(1, 2) + lacking(2, 1), F.col("high1") + F.col("high2")))
        .select("gram", "part1", "part2", "low2", "reach2")
    )
    a = early.select("gram", F.col("part").alias("part1"), F.col("sid").alias("a"), F.col("size").alias("size_a"), F.col("reach").alias("reach_a"), *side("a"))
    b = grouped.select("gram", F.col("part").alias("part2"), F.col("sid").alias("b"), F.col("size").alias("size_b"), F.col("reach").alias("reach_b"), *side("b"))
    ordered = (F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b")))
    remaining = (
        across.join(a, ["gram", "part1"])
        .where("reach_a >= low2 AND reach2 >= size_a")
        .join(b, ["gram", "part2"])
        .where(near & ordered & (F.col("reach_a") >= F.col("size_b")) & (F.col("reach_b") >= F.col("size_a")) & close)
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )
    if prefixes:
        # Long sets fill their signatures. Beyond both prefixes a pair can share no more than the larger set's remainder.
        needed = F.ceil(percent * (F.col("size_a") + F.col("size_b")) / (100 + percent))
        beyond = F.ceil(percent * F.greatest("size_a", "size_b") / 100) - 1
        remaining = (
            work.materialize(remaining, "proposed")
            .join(entries.select(F.col("sid").alias("a"), "gram"), "a")
            .join(entries.select(F.col("sid").alias("b"), "gram"), ["b", "gram"])
            .groupBy("a", "b", "size_a", "size_b")
            .count()
            .where(F.col("count") + beyond >= needed)
            .select("a", "b", "size_a", "size_b")
        )
    remaining, n_remaining = work.materialize_count(remaining, "pairs")
    if n_remaining:
        stars = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
        groups = join_similar(remaining, stars)
    return groups


def ngram_components(
    spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5, percent: int = 75
) -> DataFrame:
    """Group documents whose sets of n-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest id reachable by links, itself included.

    Null and blank texts have an empty set and link with nothing; a text of
    fewer than n words has its whole sequence as its only shingle. Equal texts
    always share a component. A repeated row counts as a document of its own.
    Rows with a null id are returned, but no id is taken from them. Other
    columns are ignored. Shingles are compared by 64-bit fingerprints.
    """
    work = Scratch(spark, "ngrams")
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    described = work.materialize(
        docs.mapInArrow(_describe_sets(n), f"kind int, id bigint, value bigint, size bigint, {tokens.SIGNATURE_SCHEMA}"), "sets"
    )
    sets = described.where("kind = 0").select("id", F.col("value").alias("sid"), F.col("size").cast("int").alias("size"))
    frequent = spark.sparkContext.broadcast(_frequent_ngrams(described))

    total = sets.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    share = (100 - percent) / 100
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(total * share / ENTRIES_PER_BUCKET))
    packed = docs.mapInArrow(
        _prefix_entries(n, percent, buckets, frequent),
        "bucket int, grams binary, ids binary, sizes binary, rests binary, levels binary",
    )
    entries = work.materialize(
        packed.groupBy("bucket").applyInPandas(_shared_entries, "gram bigint, sid bigint, size int, rest int"), "entries"
    )

    usable = sets.where("id IS NOT NULL AND size > 0")

    def pieces_of(asked: DataFrame) -> DataFrame:
        """One document stands for each set; only the sets of such documents are shuffled, never texts."""
        owners = work.materialize(usable.groupBy("sid").agg(F.min("id").alias("id")).join(asked, "sid").select("id"), "owners")
        wanted = spark.sparkContext.broadcast(id_map(owners))
        found = docs.mapInArrow(_fragment_rows(n, frequent, wanted), "sid bigint, fragment int, grams array<bigint>")
        return work.materialize(found, "fragments")

    signatures = described.where("kind = 0").select(F.col("value").alias("sid"), *tokens.SIGNATURE)
    groups = link_sets(work, entries, signatures, pieces_of, percent, prefixes=True)

    labelled = sets.join(groups.withColumnRenamed("id", "sid"), "sid", "left").select(
        "id", "sid", "size", F.when(F.col("size") > 0, F.coalesce("component", "sid")).alias("part")
    )
    smallest = labelled.where("part IS NOT NULL").groupBy("part").agg(F.min("id").alias("least_id"))
    return labelled.join(smallest, "part", "left").select(
        F.col("id").alias(id_column),
        F.col("size").cast("bigint").alias("n_shingles"),
        F.when(F.col("size") > 0, F.when(F.col("id").isNotNull(), F.col("least_id"))).otherwise(F.col("id")).alias("component_id"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all stored documents that share three quarters of their five-word shingles."""
    return ngram_components(spark, spark.read.parquet(table_path(tables_dir, "documents")))
