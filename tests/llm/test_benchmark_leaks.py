"""Benchmark text in documents against a plain search for every window of ten words."""

from __future__ import annotations

import re

import numpy as np

from rdfsplit.llm import benchmark_leaks

RNG = np.random.default_rng(6)


def sentence(n: int, words: int = 300) -> str:
    return " ".join(f"w{i}é" if i % 5 == 0 else f"Word{i}" for i in RNG.integers(0, words, n))


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    windows = []
    for item, text in items:
        w = words_of(text)
        windows += [(item, w[i : i + 10]) for i in range(max(1, len(w) - 9)) if w]
    out = []
    for i, text, *_ in docs:
        w, hit, found = words_of(text), set(), set()
        for item, window in windows:
            for at in range(len(w) - len(window) + 1):
                if w[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(item)
        out.append((i, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=str)


def test_leaks_equal_a_plain_search(spark):
    texts = [sentence(n) for n in (10, 11, 14, 25, 60, 9, 4, 1)] + [None, "", "...", "same same same same same same same same same same same", "ab cd"]
    items = [(i, t) for i, t in enumerate(texts)] + [(100, texts[3]), (7, texts[3].upper()), (None, sentence(12))]
    docs = []
    for i in range(60):
        parts = []
        for _ in range(3):
            w = (items[int(RNG.integers(0, len(items)))][1] or "").split(" ")
            a = int(RNG.integers(0, max(1, len(w) - 8)))
            parts += [sentence(int(RNG.integers(0, 20))), ("\n" if i % 2 else ", ").join(w[a : a + int(RNG.integers(5, 40))])]
        docs.append((i, "; ".join(parts)))
    docs += [(60, None), (61, ""), (62, " ".join(["same"] * 30)), (63, texts[4]), (63, texts[4]), (None, texts[3]), (64, sentence(4000) + " " + texts[4] + " " + sentence(10))]
    df = spark.createDataFrame([(*d, "r", 5) for d in docs], "doc_id long, text string, row string, run int")
    tests = spark.createDataFrame([(*t, "s") for t in items], "item_id long, text string, same string")
    got = benchmark_leaks.benchmark_leaks(spark, df, tests)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain(docs, items)
    none = benchmark_leaks.benchmark_leaks(spark, df, tests.where("false")).collect()
    assert len(none) == len(docs) and not any(r["n_hit"] or r["items"] for r in none)
    assert benchmark_leaks.benchmark_leaks(spark, df.where("false"), tests).count() == 0


def test_texts_of_few_different_words(spark):
    # Made up: runs repeat inside every stretch, so many have equal fingerprints.
    items = [(i, sentence(12 + i, 2)) for i in range(4)]
    docs = [(i, sentence(80, 2)) for i in range(30)]
    got = benchmark_leaks.benchmark_leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain(docs, items)
