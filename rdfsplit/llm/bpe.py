"""Byte-level BPE encoding and decoding with a word transducer.

The words that the corpus uses most are merged once on the driver and compiled
into a minimal acyclic automaton: words share their beginnings and endings,
and the number of words passed on the way to a word's end is its place in a
table of token ids. The automaton is one file that the workers of an executor
map into memory together. Words that it lacks are merged exactly where they
occur, so the lexicon changes speed and never ids.
"""

from __future__ import annotations

import heapq
import json
import os
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfsplit.llm.tokens import mix, run_hashes
from rdfsplit.session import checkpoint_root
from rdfsplit.sources.tables import table_path

LEXICON_WORDS = 1 << 16
#: Words with so many uses in one slice of text are reported for the corpus count.
LOCAL_USES = 6
#: Characters that a task cuts and encodes at once.
_SLICE_CHARS = 1 << 21
_LONG_WORD = 64
_OTHER, _LETTER, _NUMBER, _SPACE = 0, 1, 2, 3
_NONE = np.iinfo(np.int64).max
_tables: dict[str, np.ndarray] = {}


def _character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    if "kinds" not in _tables:
        kinds = np.zeros(0x110000, np.uint8)
        every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "." for c in range(0x110000))
        for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
            for m in regex.finditer(pattern, every):
                kinds[m.start() : m.end()] = kind
        _tables["kinds"] = kinds
    return _tables["kinds"]


def word_starts(chars: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where byte-level BPE cuts consecutive texts into words before merging.

    ``chars`` are code points and ``begins`` the starts of non-empty texts. A
    word is a run of letters, of numbers or of other marks with one space
    before it, or a run of white space without the character that leads the
    next word. The endings 's 't 'm 'd 're 've 'll are words when nothing but
    a letter, a number or a line break comes before them.
    """
    kinds = _character_kinds()[chars]
    first = np.zeros(len(chars), bool)
    first[begins] = True
    start = first.copy()
    start[1:] |= kinds[1:] != kinds[:-1]
    led = np.flatnonzero(start & ~first & (kinds != _SPACE))
    led = led[kinds[led - 1] == _SPACE]
    start[led - 1] = True
    start[led] = chars[led - 1] != 32

    marks = np.flatnonzero((chars[:-1] == 39) & start[:-1] & (kinds[1:] == _LETTER) & ~first[1:]) if len(chars) > 1 else np.zeros(0, int)
    if len(marks):
        padded = np.append(chars, [0, 0])
        inside = np.append(~first, [False, False])
        one, two = padded[marks + 1], np.where(inside[marks + 2], padded[marks + 2], 0)
        single = np.isin(one, [ord(c) for c in "stmd"])
        double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        start[marks[single | double] + 1] = False
        rest = np.concatenate([marks[single] + 2, marks[double] + 3])
        start[rest[rest < len(chars)]] = True
    return np.flatnonzero(start)


def distinct_words(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words of the texts, the number of each word in order, and the words of each text."""
    joined = "".join(texts)
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([0, *map(len, texts)])
    if not len(chars):
        return [], np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    starts = word_starts(chars, ends[:-1][np.diff(ends) > 0])
    hashes = run_hashes(mix(chars.astype(np.uint64) + np.uint64(1)), starts)
    _, where, number = np.unique(hashes, return_index=True, return_inverse=True)
    stops = np.append(starts[1:], len(chars))
    words = [joined[a:b].encode() for a, b in zip(starts[where].tolist(), stops[where].tolist(), strict=True)]
    return words, number, np.diff(np.searchsorted(starts, ends))


class Vocabulary:
    """Token bytes, merges and special tokens of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            data = json.load(f)
        # Printable characters stand for their own byte, the others follow from 256 on.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in set(own)]
        to_byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}
        ids = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.bytes[i] = token.encode() if token in self.special else bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.single = [ids[next(c for c, v in to_byte.items() if v == b)] for b in range(256)]


class Merger:
    """Merges many words at once: every round merges the lowest-ranked, leftmost pair of each word."""

    def __init__(self, single: list[int], merges: dict[tuple[int, int], tuple[int, int]]):
        self.single, self.merges = np.array(single), merges
        keys = np.array([a << 32 | b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks, self.made = (np.array([m[i] for m in merges.values()], np.int64)[order] for i in (0, 1))
        self.by_rank = np.zeros(len(keys), np.int64)
        self.by_rank[self.ranks] = self.made

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], _NONE)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each non-empty word."""
        found: list = [None] * len(words)
        short = []
        for i, w in enumerate(words):
            if len(w) > _LONG_WORD:
                found[i] = np.array(_merge_long(self.single[np.frombuffer(w, np.uint8)].tolist(), self.merges))
            else:
                short.append(i)
        if not short:
            return found
        which = np.array(short)
        ids = self.single[np.frombuffer(b"".join(words[i] for i in short), np.uint8)]
        sizes = np.array([len(words[i]) for i in short])
        rank = np.full(len(ids), _NONE)
        rank[:-1] = self._rank(ids[:-1], ids[1:])
        rank[np.cumsum(sizes) - 1] = _NONE
        while len(which):
            starts = np.cumsum(sizes) - sizes
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == _NONE
            if done.any():
                for i, a, n in zip(which[done].tolist(), starts[done].tolist(), sizes[done].tolist(), strict=True):
                    found[i] = ids[a : a + n]
                keep = np.repeat(~done, sizes)
                ids, rank = ids[keep], rank[keep]
                which, sizes, lowest = which[~done], sizes[~done], lowest[~done]
                if not len(which):
                    break
                starts = np.cumsum(sizes) - sizes
            hits = np.flatnonzero(rank == np.repeat(lowest, sizes))
            owner = np.searchsorted(starts, hits, "right") - 1
            at = hits[np.diff(owner, prepend=-1) != 0]
            ids[at] = self.by_rank[lowest]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            ids, rank, sizes = ids[keep], rank[keep], sizes - 1
            starts = np.cumsum(sizes) - sizes
            last = at == starts + sizes - 1
            rank[at[last]] = _NONE
            rank[at[~last]] = self._rank(ids[at[~last]], ids[at[~last] + 1])
            inner = at[at > starts]
            rank[inner - 1] = self._rank(ids[inner - 1], ids[inner])
        return found


def _merge_long(ids: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """The same for one word of any length, with a heap over a linked list."""
    n = len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(merges[p][0], i, p) for i, p in enumerate(zip(ids, ids[1:], strict=False)) if p in merges]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if ids[i] < 0 or j >= n or (ids[i], ids[j]) != pair:
            continue
        ids[i], ids[j] = merges[pair][1], -1
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right < n and (p := (ids[left], ids[right])) in merges:
                heapq.heappush(heap, (merges[p][0], left, p))
    return [i for i in ids if i >= 0]


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """Build the minimal automaton of the words and lay it out as one block of bytes.

    Words are added in order, so a branch is final once a later word leaves
    it; it is then replaced by an equal branch built before, if there is one.
    """
    register: dict[tuple, list] = {}
    path = [[False, []]]
    words = sorted(w for w in entries if w)

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            node = path.pop()
            node = register.setdefault((node[0], tuple((k, id(c)) for k, c in node[1])), node)
            path[-1][1][-1][1] = node

    last = b""
    for word in words:
        same = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(same)
        for b in word[same:]:
            path[-1][1].append([b, child := [False, []]])
            path.append(child)
        path[-1][0] = True
        last = word
    close(0)

    order, place, todo = [], {}, [path[0]]
    while todo:
        node = todo.pop()
        if id(node) not in place:
            place[id(node)] = len(order)
            order.append(node)
            todo.extend(c for _, c in node[1])
    below: dict[int, int] = {}

    def count(node) -> int:
        """Words that end at or below a node."""
        if id(node) not in below:
            below[id(node)] = node[0] + sum(count(c) for _, c in node[1])
        return below[id(node)]

    edges = []
    for state, node in enumerate(order):
        passed = int(node[0])
        for b, child in node[1]:
            edges.append((state << 8 | b, place[id(child)], passed))
            passed += count(child)
    lists = [entries[w] for w in words]
    keys, targets, skips = zip(*edges, strict=True) if edges else ((), (), ())
    parts = [keys, targets, skips, [n[0] for n in order], np.cumsum([0, *map(len, lists)]), list(chain.from_iterable(lists))]
    arrays = [np.asarray(p, np.int32) for p in parts]
    return b"".join([np.array([*map(len, arrays)], np.int32).tobytes(), *(a.tobytes() for a in arrays)])


class Lexicon:
    """Looks words up in a compiled lexicon that is mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.int32, "r")
        cuts = np.cumsum([6, *data[:6]])
        self.keys, self.targets, self.skips, self.final, self.starts, self.ids = (
            data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)
        )

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the table of ids, or -1; all words take a step at a time."""
        place = np.full(len(words), -1)
        if not len(self.keys) or not words:
            return place
        sizes = np.array([*map(len, words)])
        raw = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        alive, state, passed, step = np.arange(len(words)), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), 0
        while len(alive):
            ended = sizes[alive] == step
            good = ended & (self.final[state] == 1)
            place[alive[good]] = passed[good]
            alive, state, passed = alive[~ended], state[~ended], passed[~ended]
            wanted = state << 8 | raw[starts[alive] + step]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            there = self.keys[edge] == wanted
            edge = edge[there]
            alive, passed = alive[there], passed[there] + self.skips[edge]
            state, step = self.targets[edge].astype(np.int64), step + 1
        return place


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start : start + size]`` of all rows."""
    shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return values[shift + np.arange(len(shift))]


def _text_slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts (null: empty) of about two million characters, and the row of the first."""
    held, size, first = [], 0, 0
    for i, text in enumerate(column):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= _SLICE_CHARS:
            yield first, held
            held, size, first = [], 0, i + 1
    if held:
        yield first, held


def _count_words(batches):
    """Words that a slice of text uses several times, with their uses."""
    for batch in batches:
        for _, texts in _text_slices(batch.column(0)):
            words, number, _ = distinct_words(texts)
            uses = np.bincount(number, minlength=len(words))
            often = [i for i in np.flatnonzero(uses >= LOCAL_USES).tolist() if len(words[i]) <= _LONG_WORD]
            columns = [pa.array([words[i] for i in often], pa.binary()), pa.array(uses[often], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "uses"])


def frequent_words(docs: DataFrame, text_column: str = "text", limit: int = LEXICON_WORDS) -> list[bytes]:
    """The words used most in all texts (at most ``limit``)."""
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    counts = texts.mapInArrow(_count_words, "word binary, uses bigint").groupBy("word").agg(F.sum("uses").alias("uses"))
    return [bytes(r["word"]) for r in counts.orderBy(F.desc("uses"), "word").limit(limit).collect()]


def _share_file(spark: SparkSession, content: bytes) -> str:
    """Write a file to the shared checkpoint folder, have executors fetch it, and return its name."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(content))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode_texts(spark: SparkSession, docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text: (id, ids: array<int>).

    Special tokens written out in a text become their own id, as the file
    defines them. Null texts are empty and have no tokens. Null ids and
    repeated rows are encoded like any other; other columns are ignored.
    """
    words = frequent_words(docs, text_column)
    single, merges, special = vocabulary.single, vocabulary.merges, dict(vocabulary.special)
    merged = Merger(single, merges).merge(words)
    name = _share_file(spark, compile_lexicon({w: ids.tolist() for w, ids in zip(words, merged, strict=True)}))
    tables = spark.sparkContext.broadcast((single, merges))
    cut = regex.compile("(" + "|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True)) + ")") if special else None

    def run(batches):
        lexicon, merger = Lexicon(SparkFiles.get(name)), Merger(*tables.value)

        def plain_ids(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            """Ids of texts without special tokens, and the number of ids of each text."""
            words, number, per_text = distinct_words(texts)
            place = lexicon.find(words)
            new = np.flatnonzero(place < 0)
            merged = merger.merge([words[i] for i in new.tolist()])
            ids = np.concatenate([lexicon.ids, *merged])
            starts, sizes = lexicon.starts[place].astype(np.int64), lexicon.starts[place + 1] - lexicon.starts[place]
            sizes[new] = [*map(len, merged)]
            starts[new] = len(lexicon.ids) + np.cumsum(sizes[new]) - sizes[new]
            ends = np.cumsum(np.append(0, sizes[number]))[np.cumsum(np.append(0, per_text))]
            return gather(ids, starts[number], sizes[number]).astype(np.int32), np.diff(ends)

        def all_ids(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            """The same where special tokens may occur: they are cut out and put back by their id."""
            parts = [cut.split(t) if cut and any(s in t for s in special) else [t] for t in texts]
            flat = [*chain.from_iterable(parts)]
            if len(flat) == len(texts):
                return plain_ids(texts)
            ids, sizes = plain_ids(["" if p in special else p for p in flat])
            pieces = np.split(ids, np.cumsum(sizes)[:-1])
            pieces = [np.array([special[p]], np.int32) if p in special else x for p, x in zip(flat, pieces, strict=True)]
            ends = np.cumsum([0, *map(len, pieces)])[np.cumsum([0, *map(len, parts)])]
            return np.concatenate(pieces), np.diff(ends)

        for batch in batches:
            for first, texts in _text_slices(batch.column(1)):
                ids, sizes = all_ids(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), lists], names=["id", "ids"])

    rows_in = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows_in.mapInArrow(run, "id bigint, ids array<int>").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id") -> DataFrame:
    """Add the decoded ``text`` to (id, ids); bytes that are not UTF-8 become replacement characters."""
    table = np.frombuffer(b"".join(vocabulary.bytes), np.uint8)
    sizes = np.array([*map(len, vocabulary.bytes)])
    starts = np.cumsum(sizes) - sizes

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                lists = part.column(1)
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                raw = gather(table, starts[ids], sizes[ids]).tobytes()
                ends = np.append(0, np.cumsum(sizes[ids]))[np.append(0, np.cumsum(counts))].tolist()
                texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(texts, pa.string())], names=["id", "ids", "text"])

    out = encoded.select(F.col(id_column).cast("bigint").alias("id"), "ids").mapInArrow(run, "id bigint, ids array<int>, text string")
    return out.withColumnRenamed("id", id_column)


def round_trip_digests(spark: SparkSession, docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode and decode texts; return the token count and the digests of ids and decoded text."""
    vocabulary = Vocabulary(vocabulary_path)
    decoded = decode_ids(encode_texts(spark, docs, vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of every stored document; the vocabulary's folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(spark, spark.read.parquet(table_path(tables_dir, "documents")), os.path.join(folder, "byte_bpe_50k.json"))
