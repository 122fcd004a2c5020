"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of 64 words. Each passage is encoded from its
own characters and words; a gated attention layer, learnt from document labels
alone, weighs the passages, and the weighted sum is scored. One bad passage
can therefore decide a long document, and every passage of every text counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfsplit.llm import tokens
from rdfsplit.sources.tables import table_path

PASSAGE_WORDS = 64
#: Byte classes: white space, a-z, A-Z, digits, sentence marks, other ASCII, line ends, above ASCII.
CLASSES = 8
N_FEATURES = CLASSES * CLASSES + 4
HIDDEN, ATTENTION = 24, 12


def _class_table() -> np.ndarray:
    t = np.full(256, 5, np.uint8)
    t[128:], t[97:123], t[65:91], t[48:58] = 7, 1, 2, 3
    t[[ord(c) for c in " \t\x0b\x0c"]] = 0
    t[[ord(c) for c in ".,;:'\"?!-"]] = 4
    t[[10, 13]] = 6
    return t


def passage_features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of consecutive texts, and the number of passages of each text (at least one)."""
    words, counts = tokens.word_hashes(raw, offsets)
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first_passage = np.cumsum(passages) - passages
    total = int(passages.sum())
    text_of_word = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    word_passage = first_passage[text_of_word] + number // PASSAGE_WORDS
    out = np.zeros((total, N_FEATURES), np.float32)

    # Passage of each byte: that of the latest word begun, or the text's first one.
    space = np.isin(raw, np.array([9, 10, 11, 12, 13, 32], np.uint8))
    begins = ~space
    begins[1:] &= space[:-1]
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    begins[text_starts] = ~space[text_starts]
    latest = np.cumsum(begins) - 1
    byte_text = np.repeat(np.arange(len(counts)), np.diff(offsets))
    before = latest < (np.cumsum(counts) - counts)[byte_text]
    byte_passage = np.where(before, first_passage[byte_text], word_passage[np.maximum(latest, 0)] if len(words) else 0)

    kinds = _class_table()[raw].astype(np.int64)
    pair = kinds * CLASSES + np.roll(kinds, -1)
    inside = np.ones(len(raw), bool)
    inside[offsets[1:][np.diff(offsets) > 0] - 1] = False
    square = CLASSES * CLASSES
    seen = np.bincount(byte_passage[inside] * square + pair[inside], minlength=total * square).reshape(total, square)
    length = np.maximum(1, seen.sum(1, keepdims=True))
    out[:, :square] = np.sqrt(seen / length)

    in_passage = np.bincount(word_passage, minlength=total)
    keys = np.sort((word_passage.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    different = np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=total)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (word_passage[1:] == word_passage[:-1])
    out[:, square] = different / np.maximum(1, in_passage)
    out[:, square + 1] = np.bincount(word_passage[again], minlength=total) / np.maximum(1, in_passage)
    out[:, square + 2] = np.log1p(in_passage) / 4
    out[:, square + 3] = length[:, 0] / np.maximum(1, in_passage) / 10
    return out, passages


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention over passages and a logistic score, fitted with Adam."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        shape = {"enc": (N_FEATURES, HIDDEN), "enc0": (HIDDEN,), "v": (HIDDEN, ATTENTION), "u": (HIDDEN, ATTENTION), "w": (ATTENTION,), "out": (HIDDEN,), "out0": (1,)}
        self.p = {k: (rng.normal(0, s[0] ** -0.5, s) if not k.endswith("0") else np.zeros(s)).astype(np.float64) for k, s in shape.items()}
        self.mean, self.scale = np.zeros(N_FEATURES), np.ones(N_FEATURES)

    def _forward(self, x, sizes):
        p = self.p
        starts = np.cumsum(sizes) - sizes
        x = np.clip((x - self.mean) / self.scale, -6, 6)
        h = np.tanh(x @ p["enc"] + p["enc0"])
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        e = (t * g) @ p["w"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return x, h, t, g, a, z, _sigmoid(z @ p["out"] + p["out0"])

    def score(self, x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag of ``sizes`` consecutive passages."""
        return self._forward(x, sizes)[-1]

    def _gradients(self, x, sizes, y):
        p = self.p
        x, h, t, g, a, z, s = self._forward(x, sizes)
        ds = (s - y) / len(y)
        out = {"out": z.T @ ds, "out0": ds.sum(keepdims=True)}
        dz = np.repeat(ds[:, None] * p["out"], sizes, axis=0)
        da = (dz * h).sum(1)
        starts = np.cumsum(sizes) - sizes
        de = a * (da - np.repeat(np.add.reduceat(a * da, starts), sizes))
        out["w"] = (t * g).T @ de
        dt, dg = de[:, None] * p["w"] * g * (1 - t * t), de[:, None] * p["w"] * t * g * (1 - g)
        out["v"], out["u"] = h.T @ dt, h.T @ dg
        dh = (a[:, None] * dz + dt @ p["v"].T + dg @ p["u"].T) * (1 - h * h)
        out["enc"], out["enc0"] = x.T @ dh, dh.sum(0)
        return out

    def fit(self, x: np.ndarray, sizes: np.ndarray, y: np.ndarray, epochs: int = 30, rate: float = 0.01, seed: int = 3) -> AttentionModel:
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-3
        rng, starts, step = np.random.default_rng(seed), np.cumsum(sizes) - sizes, 0
        m1, m2 = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for epoch in range(epochs):
            now = rate * (1 - epoch / epochs) + 1e-4
            for bags in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
                rows = np.concatenate([np.arange(starts[b], starts[b] + sizes[b]) for b in bags])
                step += 1
                for k, d in self._gradients(x[rows], sizes[bags], y[bags]).items():
                    d = d + 1e-5 * self.p[k]
                    m1[k] = 0.9 * m1[k] + 0.1 * d
                    m2[k] = 0.999 * m2[k] + 0.001 * d * d
                    self.p[k] -= now * m1[k] / (1 - 0.9**step) / (np.sqrt(m2[k] / (1 - 0.999**step)) + 1e-8)
        return self


def _encode(batches):
    """(label, text) rows to (label, number of passages, features)."""
    for batch in batches:
        for first, end, raw, offsets in tokens.text_slices(batch.column(1)):
            x, sizes = passage_features(raw, offsets)
            parts = np.split(x, np.cumsum(sizes)[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array([p.tobytes() for p in parts], pa.binary())], names=["label", "features"]
            )


def fit_quality(labelled: DataFrame, rows: int = 8000) -> AttentionModel:
    """Fit a model on ``labelled`` (key, text, label 0/1), using at most ``rows`` of them.

    The sample is the rows with the smallest hash of ``key``, so it is
    repeatable; rows with a null key or label are not used. Without any rows
    the model scores everything 0.5.
    """
    keys = labelled.where("key IS NOT NULL AND label IN (0, 1)")
    chosen = keys.select("key").orderBy(F.xxhash64("key"), "key").limit(rows).distinct()
    sample = keys.join(F.broadcast(chosen), "key").select(F.col("label").cast("int").alias("label"), "text")
    table = sample.mapInArrow(_encode, "label int, features binary").toArrow()
    model = AttentionModel()
    if not table.num_rows:
        model.p = {k: np.zeros_like(v) for k, v in model.p.items()}
        return model
    bags = sorted(zip(table.column("label").to_pylist(), table.column("features").to_pylist(), strict=True))
    x = [np.frombuffer(f, np.float32).reshape(-1, N_FEATURES) for _, f in bags]
    return model.fit(np.concatenate(x).astype(np.float64), np.array([len(f) for f in x]), np.array([y for y, _ in bags], float))


def quality_score(model: AttentionModel):
    """A column function: the score (0 to 1) of a whole text; a null text scores as an empty one."""

    def score(texts: pd.Series) -> pd.Series:
        column = pa.array(texts, pa.string(), from_pandas=True)
        parts = [model.score(*passage_features(raw, offsets)) for *_, raw, offsets in tokens.text_slices(column)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return F.pandas_udf(score, "double")


def good_documents(docs: DataFrame, model: AttentionModel, minimum: float, text_column: str = "text") -> DataFrame:
    """Keep the rows whose whole text scores ``minimum`` or more; a null text scores as an empty one.

    Rows pass through in slices of about a megabyte of text with all their
    columns, so a task holds little whatever the length of the texts.
    """
    at = docs.columns.index(text_column)

    def run(batches):
        for batch in batches:
            for first, end, raw, offsets in tokens.text_slices(batch.column(at)):
                good = model.score(*passage_features(raw, offsets)) >= minimum
                yield batch.slice(first, end - first).filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)


def held_out(column: str = "doc_id"):
    """Whether a document is kept out of training: a fifth of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 5 == 0, F.lit(False))


def train_from_tables(spark: SparkSession, tables_dir: str) -> AttentionModel:
    """Fit on the stored quality labels of documents that are not held out."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    texts = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    chosen = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(8000)
    return fit_quality(texts.join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").alias("key"), "text", "label"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every stored document, with the decision at 0.3."""
    score = quality_score(train_from_tables(spark, tables_dir))
    scored = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", score("text").alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
