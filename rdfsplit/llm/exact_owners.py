"""Exact de-duplication of whole texts with compressed radix tries.

Every task first folds its own copies in a trie, so a text repeated in a third
of all rows leaves a task once. The distinct texts are then partitioned by
length and content hash, and each partition inserts the full strings into a
trie whose terminal nodes keep the largest id and the number of rows. A trie
that outgrows its memory bound hands on its largest subtree; such partial
owners are merged in the last aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfsplit.sources.tables import table_path

#: Bytes of edge labels that a trie holds before it hands on a subtree.
TRIE_BYTES = 48 << 20
_BATCH_BYTES = 4 << 20


class Node:
    """A trie node; ``count`` is 0 unless a text ends here."""

    __slots__ = ("children", "count", "owner")

    def __init__(self):
        self.children: dict[int, tuple[bytes, Node]] = {}
        self.owner: int | None = None
        self.count = 0


def _shared_length(label: bytes, key: bytes, at: int) -> int:
    """Length of the common start of ``label`` and ``key[at:]``, which differ somewhere."""
    low, high = 0, min(len(label), len(key) - at)
    while low < high:
        mid = (low + high + 1) // 2
        if label[low:mid] == key[at + low : at + mid]:
            low = mid
        else:
            high = mid - 1
    return low


class OwnerTrie:
    """Maps byte strings to the largest id and the number of rows seen for each."""

    def __init__(self):
        self.root = Node()
        self.held = 0

    def insert(self, key: bytes, owner: int | None, count: int = 1) -> None:
        node, at = self.root, 0
        while at < len(key):
            edge = node.children.get(key[at])
            if edge is None:
                leaf = Node()
                node.children[key[at]] = (key[at:], leaf)
                self.held += len(key) - at
                node = leaf
                break
            label, child = edge
            if not key.startswith(label, at):
                n = _shared_length(label, key, at)
                middle = Node()
                middle.children[label[n]] = (label[n:], child)
                node.children[key[at]] = (label[:n], middle)
                label, child = label[:n], middle
            node, at = child, at + len(label)
        node.count += count
        if owner is not None and (node.owner is None or owner > node.owner):
            node.owner = owner

    def take(self, only: int | None = None) -> Iterator[tuple[bytes, int | None, int]]:
        """Remove and yield all texts, or those that start with the byte ``only``."""
        if only is None:
            top, self.root, self.held = [(b"", self.root)], Node(), 0
        else:
            top = [self.root.children.pop(only)]
        while top:
            start, node = top.pop()
            if only is not None:
                self.held -= 0 if not node.count else len(start)
            if node.count:
                yield start, node.owner, node.count
            top.extend((start + label, child) for label, child in node.children.values())


def _subtree_size(node: Node) -> int:
    size, todo = 0, [node]
    while todo:
        for label, child in todo.pop().children.values():
            size += len(label)
            todo.append(child)
    return size


def _spill(trie: OwnerTrie) -> Iterator[tuple[bytes, int | None, int]]:
    """Hand on the largest subtree below the root."""
    sizes = {k: len(label) + _subtree_size(child) for k, (label, child) in trie.root.children.items()}
    largest = max(sizes, key=sizes.get)
    left = trie.held - sizes[largest]
    yield from trie.take(largest)
    trie.held = left


def _rows(found: Iterator[tuple[bytes, int | None, int]], with_text: bool) -> Iterator[pa.RecordBatch]:
    names = ["text", "length", "digest", "owner", "copies"] if with_text else ["digest", "owner", "copies"]
    kinds = {"text": pa.binary(), "length": pa.int64(), "digest": pa.binary(), "owner": pa.int64(), "copies": pa.int64()}

    def batch(rows):
        columns = dict(zip(("text", "length", "digest", "owner", "copies"), zip(*rows, strict=True), strict=True))
        return pa.RecordBatch.from_arrays([pa.array(columns[n], kinds[n]) for n in names], names=names)

    rows, size = [], 0
    for text, owner, copies in found:
        rows.append((text if with_text else b"", len(text), hashlib.sha256(text).digest(), owner, copies))
        size += len(text) + 64
        if size >= _BATCH_BYTES:
            yield batch(rows)
            rows, size = [], 0
    if rows:
        yield batch(rows)


def _normal(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lowered; bytes.lower leaves all others as they are."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _fold_copies(batches):
    """(id, text) rows to one row per distinct text of this task."""
    trie = OwnerTrie()
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            trie.insert(_normal(text.as_py()), doc_id.as_py())
            if trie.held > TRIE_BYTES:
                yield from _rows(_spill(trie), True)
    yield from _rows(trie.take(), True)


def _merge_owners(batches):
    """Distinct texts with partial owners to one owner per text of this partition."""
    trie = OwnerTrie()
    for batch in batches:
        for text, owner, copies in zip(*(batch.column(i) for i in range(3)), strict=True):
            trie.insert(text.as_py(), owner.as_py(), copies.as_py())
            if trie.held > TRIE_BYTES:
                yield from _rows(_spill(trie), False)
    yield from _rows(trie.take(), False)


def _digests(batches):
    for batch in batches:
        digests = [hashlib.sha256(_normal(t.as_py())).digest() for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], names=["id", "digest"])


def exact_owners(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find for every row the one that stays of all rows with the same text.

    Texts are the same when identical after lowering A-Z. Returns one row per
    input row: the id, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the lowered text.

    A null text counts as empty. A null id is never kept while the group has
    another; a group of null ids has a null ``keep_id`` and keeps none. Rows
    repeated whole are all counted and share ``kept``. Other columns are
    ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    distinct = rows.mapInArrow(_fold_copies, "text binary, length bigint, digest binary, owner bigint, copies bigint")
    owners = (
        distinct.repartition("length", "digest")
        .select("text", "owner", "copies")
        .mapInArrow(_merge_owners, "digest binary, owner bigint, copies bigint")
        .groupBy("digest")
        .agg(F.max("owner").alias("keep_id"), F.sum("copies").alias("group_size"))
    )
    return (
        rows.mapInArrow(_digests, "id bigint, digest binary")
        .join(owners, "digest")
        .select(
            F.col("id").alias(id_column),
            "keep_id",
            "group_size",
            F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner of every stored document's text."""
    return exact_owners(spark.read.parquet(table_path(tables_dir, "documents")))
