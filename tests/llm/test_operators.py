"""Every operator against a plain version on small rows made up here, odd rows included."""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rdfsplit.llm import bpe, exact_owners, licenses, mixing, ngram_join, passages, quality, separators, site_style, vector_index

RNG = np.random.default_rng(1)
VOCABULARY = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(400)]


def sentence(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, n))


def changed(text: str, n: int) -> str:
    words = text.split(" ")
    for i in RNG.choice(len(words), n, replace=False):
        words[i] = "changed"
    return " ".join(words)


BASE = sentence(120)
TEXTS = [None, "", " \n\t", "one two", "ONE two", "three", BASE, BASE.upper(), BASE, *(changed(BASE, k) for k in (1, 2, 3, 4, 5, 6, 8)),
         *(sentence(60) for _ in range(12)), *(f"{sentence(30)}\n{BASE}\n{sentence(25)}" for _ in range(3)), sentence(5000), "a" * 30000]
DOCS = [(i, t, "s", i) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    # Further columns carry names that the operators use inside.
    return spark.createDataFrame(DOCS, "doc_id long, text string, sid string, size long")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def components(sets):
    part = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if similar(a, b):
                    part[i] = part[j] = min(part[i], part[j])
    return part


def test_paragraphs_that_share_a_passage_are_not_compared_pair_by_pair(spark, monkeypatch):
    # Made up: 60 paragraphs with 30 words in common and 30 of their own, and a near copy of the first.
    shared = " ".join(f"common{i}" for i in range(30))
    rows = [(d, f"{shared} " + " ".join(f"own{d}x{i}" for i in range(30))) for d in range(60)]
    rows.append((60, rows[0][1] + " end"))
    compared = []
    count_shared = ngram_join._similar_pairs

    def recorded(pairs, *args):
        compared.extend((r["size_a"], r["size_b"]) for r in pairs.collect())
        return count_shared(pairs, *args)

    monkeypatch.setattr(ngram_join, "_similar_pairs", recorded)
    got = passages.repeated_paragraphs(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["first_doc_id"], r["n_copies"]) for r in got} == {(0, 0, 2), (60, 0, 2)}
    assert len(compared) <= 2


def test_ngram_components_equal_all_pairs(spark, docs, no_docs):
    sets = {i: shingles(t) for i, t, *_ in DOCS}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.ngram_components(spark, docs).collect()}
    part = components(sets)
    assert got == {i: (len(s), part[i]) for i, s in sets.items()}
    assert ngram_join.ngram_components(spark, no_docs).count() == 0


def test_large_group_of_near_copies_is_one_component(spark):
    rows = [(i, changed(BASE, 2)) for i in range(300)] + [(None, BASE), (7, BASE)]
    got = ngram_join.ngram_components(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 302
    assert {r["component_id"] for r in got if r["doc_id"] is not None} == {0}


def test_repeated_paragraphs_equal_all_pairs(spark, docs, no_docs):
    paragraphs = {(i, k): shingles(p) for i, t, *_ in DOCS for k, p in enumerate((t or "").split("\n")) if len(p.split()) >= 20}
    expected = {a for a, s in paragraphs.items() if any(a != b and similar(s, o) for b, o in paragraphs.items())}
    got = passages.repeated_paragraphs(spark, docs).collect()
    assert {(r["doc_id"], r["paragraph"]) for r in got} == expected
    assert sum(r["kept"] for r in got) == len({r["first_doc_id"] for r in got})
    assert passages.repeated_paragraphs(spark, no_docs).count() == 0


def test_repeated_runs_cover_all_repeated_words(spark, docs, no_docs):
    copied = sentence(45).split(" ")
    # Made up: a passage of short lines, parts of it inside longer lines, and an overlap one word too short.
    rows = [(i, t) for i, t, *_ in DOCS] + [
        (100, "\n".join(" ".join(copied[i : i + 6]) for i in range(0, 45, 6))), (101, f"{sentence(70)} {' '.join(copied[3:40])} {sentence(70)}"),
        (102, f"{sentence(9)}\n{' '.join(copied[20:])} {sentence(30)}"), (103, f"{sentence(50)} {' '.join(copied[:19])} end"), (None, " ".join(copied)),
    ]
    places = defaultdict(list)
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(t))
        for k in range(len(words) - 19 if i is not None else 0):
            places[tuple(words[k : k + 20])].append((i, k))
    expected = {(i, k + j) for at in places.values() if len(at) > 1 for i, k in at for j in range(20)}
    got = passages.repeated_runs(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["first_word"] + j) for r in got for j in range(r["n_words"])} == expected
    firsts = {(min(at)[0], min(at)[1] + j) for at in places.values() if len(at) > 1 for j in range(20)}
    assert {(r["doc_id"], r["first_word"] + j) for r in got if r["kept"] for j in range(r["n_words"])} == firsts
    assert {(r["doc_id"], r["paragraph"], r["first_word"], r["n_words"]) for r in got} >= {(101, 0, 70, 37), (102, 1, 9, 25)}
    assert passages.repeated_runs(spark, no_docs).count() == 0


def test_exact_owners(spark, docs, no_docs):
    groups = defaultdict(list)
    for i, t, *_ in DOCS:
        groups[lowered(t)].append(i)
    for r in exact_owners.exact_owners(docs).collect():
        text = lowered(DOCS[r["doc_id"]][1])
        own = groups[text]
        assert tuple(r)[1:] == (max(own), len(own), r["doc_id"] == max(own), hashlib.sha256(text.encode()).hexdigest())
    assert exact_owners.exact_owners(no_docs).count() == 0


def test_owner_trie_splits_prefixes_and_spills_without_loss():
    keys = [b"", b"a", b"ab", b"abc", b"abd", b"b" * 50, b"b" * 49 + b"c", b"ab", b""]
    trie = exact_owners.OwnerTrie()
    for i, k in enumerate(keys):
        trie.insert(k, i)
    found = [*exact_owners._spill(trie), *trie.take()]
    assert sorted(found) == sorted((k, max(i for i, x in enumerate(keys) if x == k), keys.count(k)) for k in set(keys))


def test_mix_keeps_targets_and_bounds(spark):
    rows = [(i, sentence(int(RNG.integers(0, 90))), (None, "b", "a", "é", "big")[i % 5 if i % 2 else 4]) for i in range(800)]
    df = spark.createDataFrame([*rows, (900, None, "a")], "doc_id long, text string, source string")
    got = mixing.mix_sources(spark, df).collect()
    source = {i: s for i, _, s in rows} | {900: "a"}
    assert len(got) == 801 and all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in got:
        taken[source[r["doc_id"]]] += r["taken"]
        size[source[r["doc_id"]]] += r["size"]
        target[source[r["doc_id"]]] = r["target"]
    # Weights 5, 2, 1, 5, 2 for a, b, big, é and null; reshare until no source is above three times its size.
    weight, left, expected = {"a": 5, "b": 2, "big": 1, "é": 5, None: 2}, sum(size.values()), {}
    while len(expected) < 5:
        rest = {s: w for s, w in weight.items() if s not in expected}
        over = [s for s in rest if left * rest[s] / sum(rest.values()) > 3 * size[s]]
        for s in over or rest:
            expected[s] = 3 * size[s] if over else left * rest[s] / sum(rest.values())
        left -= sum(3 * size[s] for s in over)
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 80 for s in taken)
    assert sorted(got) == sorted(mixing.mix_sources(spark, df.repartition(7)).collect())
    assert mixing.mix_sources(spark, df.where("false")).count() == 0


def test_bpe_equals_the_tokenizers_library(spark, docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["it's I'LL we'll 've''s", "  two  spaces \n\n x ", "<|endoftext|>a <|endoftext|>", "12３ ½ Ⅷ 日本語 😀 é", "!" * 900 + "a\x85b​c　d", "x 'sam 'll\n'd"]
    df = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    library = Tokenizer.from_file(path)
    vocabulary = bpe.Vocabulary(path)
    decoded = {r["doc_id"]: (r["ids"], r["text"]) for r in bpe.decode_ids(bpe.encode_texts(spark, df, vocabulary), vocabulary).collect()}
    for i, text in df.collect():
        assert decoded[i] == (library.encode(text or "", add_special_tokens=False).ids, text or "")
    assert bpe.encode_texts(spark, no_docs, vocabulary).count() == 0


def test_flat_token_files(spark, tmp_folder):
    lists = [[1, 2], [], [3] * 11, [4, 5, 6]]
    separators.write_flat_tokens(spark.createDataFrame([(x,) for x in lists], "ids array<int>").coalesce(1), f"{tmp_folder}/a", 50256)
    got = separators.document_spans(spark, f"{tmp_folder}/a", 50256, block_bytes=6).orderBy("start").collect()
    assert [r["n_tokens"] for r in got] == [len(x) for x in lists]
    assert [r["document"] for r in got] == [0, 1, 2, 3] and all(r["ended"] for r in got)


def test_flat_tokens_in_blocks_of_any_size(spark, tmp_folder):
    rng = np.random.default_rng(5)
    files = {"one": rng.integers(0, 4, 300), "tail": np.array([7, 1, 2]), "ends": np.array([1, 0]), "only": np.array([0, 0, 0]), "none": np.array([], int)}
    os.makedirs(f"{tmp_folder}/flat")
    for name, ids in files.items():
        with open(f"{tmp_folder}/flat/{name}", "wb") as f:
            f.write(ids.astype("<u2").tobytes() + (b"x" if name == "tail" else b""))
    expected = set()
    for name, ids in files.items():
        start = 0
        for document, end in enumerate([*np.flatnonzero(ids == 0), len(ids)]):
            if end < len(ids) or end > start:
                expected.add((name, document, int(start), int(end - start), bool(end < len(ids))))
            start = end + 1
    for block in (2, 6, 64, 1 << 20):
        got = separators.document_spans(spark, f"{tmp_folder}/flat", 0, block_bytes=block).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    separators.write_flat_tokens(spark.createDataFrame([], "ids array<int>"), f"{tmp_folder}/empty", 0)
    assert separators.document_spans(spark, f"{tmp_folder}/empty", 0).count() == 0


def test_license_places(spark, no_docs):
    texts = [None, "", "MIT License, mit-license", "xmit license cc\nBY", "the gnu General-Public\tlicense and cc by", "mit licenseé"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:6] for r in licenses.find_licenses(df).collect()}
    assert got == {
        0: (0, 0, None, None, ""), 1: (0, 0, None, None, ""), 2: (4, 2, 0, 2, "mit"), 3: (4, 1, 2, 2, "cc-by"),
        4: (8, 2, 1, 6, "cc-by,gpl"), 5: (2, 0, None, None, ""),
    }
    notice = spark.createDataFrame([(1, "Permission is hereby granted, free of charge, to any person obtaining a copy of the software")], "doc_id long, text string")
    assert licenses.find_licenses(notice).first()["labels"] == "mit"
    assert licenses.find_licenses(no_docs).count() == 0


def test_license_blocks_equal_all_blocks(spark):
    # Made up: a notice with words put in between so that it spans 60 words, at any place in the text, and twice.
    notice = "permission is hereby granted free of charge to any person obtaining a copy of this software".split()
    wide = " ".join(w + " x y z" * (i < 14) for i, w in enumerate(notice))
    texts = [f"{'q ' * k}{wide}{' q' * 50}" for k in range(0, 40, 3)] + [f"{wide}{' q' * 90} {' '.join(notice)}", "licensed under CC BY", "licensed under CC BY-NC"]
    got = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in got[:-2]:
        words = texts[r["doc_id"]].split()
        share = {i: len(set(words[i : i + 64]) & set(notice)) / len(set(notice)) for i, w in enumerate(words) if w in notice}
        assert {b["first_word"]: b["share"] for b in r["blocks"]} == {i: s for i, s in share.items() if s >= 0.8}
        assert (r["labels"], r["score"]) == ("mit", 1.0)
    assert [r["labels"] for r in got[-2:]] == ["cc-by", "cc-by,cc-by-nc"]


def test_vectors_equal_all_pairs(spark):
    base = RNG.normal(size=(12, 16))
    rows = [(i, (base[i % 12] + RNG.normal(size=16) * 0.12).tolist(), i % 3) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, None, 1), (302, [0.0] * 16, 1), (303, [float("nan")] * 16, 1), (304, rows[0][1], None), (305, [], 2), (306, [1.0, None] * 8, 2)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_index.near_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    x = np.array([r[1] for r in rows[:301]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:301]])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label) & ~np.eye(301, dtype=bool)
    part = np.arange(301)
    for _ in range(301):
        part = np.minimum(part, np.where(linked, part, 999).min(1))
    assert got == {i: (int(linked[i].sum()), int(part[i])) for i in range(301)} | {i: (0, i) for i in range(301, 307)}


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, i / 100, 0.0], 1) for i in range(4)] + [(10 + i, [1.0, i / 100], 1) for i in range(3)] + [(20, [1.0], 1), (21, [2.0] * 5, 1), (22, [2.0] * 5, 1)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_index.near_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert got == {i: (3, 0) for i in range(4)} | {i: (2, 10) for i in range(10, 13)} | {20: (0, 20), 21: (1, 21), 22: (1, 21)}


def test_main_text(spark):
    page = ('<html><head><title>T</title><script>var a="<p>x</p>";</script></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div>'
            "<article><h1>Head &amp; line</h1><p>First <b>bo</b>ld<br>line<p>Second&nbsp; one<div class='comments'>me too</div></article><footer>f</footer></body>")
    pages = [(1, "http://a.b/c", page), (2, None, None), (3, "http://a.b/d", "")]
    plain = [(10 + i, "http://c.d/x", f"<div><p>Same words on each page</p></div><div id=t><p>{sentence(9)}</p></div>") for i in range(8)]
    got = {r["page_id"]: r["text"] for r in site_style.extract_main_text(spark, spark.createDataFrame(pages + plain, "page_id long, url string, html string")).collect()}
    assert (got[1], got[2], got[3]) == ("Head & line\nFirst bold line\nSecond one", "", "")
    assert all(got[i] == re.search(r"id=t><p>(.*)</p>", h)[1] for i, _, h in plain)


def test_main_text_weighs_blocks_inside_and_outside_articles(spark):
    # Made-up pages: a repeated notice without a telling class inside the article, and main text after a short teaser.
    own = [(sentence(8), sentence(30), sentence(12)) for _ in range(12)]
    pages = [(i, "http://e.f/x", f"<article><p>{a}</p><p>Read our terms</p><ul><li class=promo><p>Buy {i}</p><li>{c}</ul></article><div><p>{b}</p><p>All rights reserved</p></div>")
             for i, (a, b, c) in enumerate(own)]
    got = {r["page_id"]: r["text"] for r in site_style.extract_main_text(spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{a}\n{c}\n{b}" for i, (a, b, c) in enumerate(own)}


LAYOUTS = {
    # Made-up pages; each has "Main words here" as its only main text.
    "names around": '<div class="layout no-sidebar"><div id="x" class="page has-menu"><article><p>Main words here</p></article></div></div>',
    "set aside by name": '<div class="menu-wrapper"><main><p>Main words here</p></main></div>',
    "form around": '<body><form id="all"><div class="top">' + "<article><p>Main words here</p></article></div><label>Name</label></form>",
    "drawings": '<article><svg viewBox="0"/><p>Main words here</p><svg><text>a</text></svg><object data="x"></article>',
    "unclosed": '<nav>Home</nav><article><object data="x"><p>Main words here</p></article><footer>End</footer>',
    "comments": '<article><p>Main words here</p></article><div class="comments"><article class="comment"><p>First!</p></article><article><p>Me too</p></article></div>',
    "only comment": '<p>Main words here</p><div class="comment-list"><article class="comment-body"><p>First!</p></article></div>',
    "aside": '<article><p>Main words here</p></article><aside><article><p>Teaser</p></article></aside><div class="sidebar">Side</div>',
    "long names": "<article>" + "".join(f'<div class="{"c" * 300}{i}">' for i in range(3)) + "<p>Main words here</p></div></div></div></article>",
}


def test_main_text_of_common_layouts(spark):
    pages = [(i, f"http://{i}.example/x", h, "a", 1) for i, h in enumerate(LAYOUTS.values())] + [(90, None, None, "b", 2), (90, None, None, "b", 2)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, host string, low int")
    got = site_style.extract_main_text(spark, df)
    assert {name: text for name, text in zip(LAYOUTS, [r["text"] for r in got.orderBy("page_id").collect()], strict=False)} == dict.fromkeys(LAYOUTS, "Main words here")
    assert got.count() == len(pages) and site_style.extract_main_text(spark, df.where("false")).count() == 0


def test_large_sites_give_the_same_texts(spark, monkeypatch):
    pages = [(i, f"http://{i % 3}.m/x", f"<div><p>{sentence(7)}</p><p>All on site {i % 3}</p><p>Everywhere</p></div>", None, None) for i in range(60)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, block long, importance double")
    small = site_style.extract_main_text(spark, df).collect()
    monkeypatch.setattr(site_style, "BROADCAST_BLOCKS", 0)
    assert sorted(site_style.extract_main_text(spark, df).collect()) == sorted(small)
    assert not any("site" in r["text"] or "Everywhere" in r["text"] for r in small)


def test_changed_copies_and_small_sites_keep_their_text(spark):
    lines = [sentence(9) for _ in range(6)] + [sentence(40)]
    copies = [(i, "http://i.j/x", f"<h1>Copy {i}</h1>" + "".join(f"<p>{x}</p>" for x in lines)) for i in range(30)]
    pair = [(100 + i, "http://k.l/x", f"<p>{lines[0]}</p><p>{sentence(20)}</p>") for i in range(2)]
    got = {r["page_id"]: r["text"] for r in site_style.extract_main_text(spark, spark.createDataFrame(copies + pair, "page_id long, url string, html string")).collect()}
    assert all(got[i] == "\n".join([f"Copy {i}", *lines]) for i in range(30))
    assert all(lines[0] in got[100 + i] for i in range(2))


def test_copies_of_a_page_keep_their_text(spark):
    lines = [sentence(9) for _ in range(10)]
    copies = [(i, "http://g.h/x", "".join(f"<p>{x}</p>" for x in lines)) for i in range(50)]
    got = site_style.extract_main_text(spark, spark.createDataFrame(copies, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in got] == ["\n".join(lines)] * 50


def test_quality_model_learns_from_passages(spark):
    # Made-up junk: one passage of shouted words inside ordinary text.
    good = [(f"g{i}", sentence(150), 1) for i in range(80)]
    bad = [(f"b{i}", sentence(70) + " " + " ".join(w.upper() + "!!" for w in sentence(64).split()), 0) for i in range(80)]
    model = quality.fit_quality(spark.createDataFrame(good[:60] + bad[:60] + [(None, "x", 1), ("n", "x", None)], "key string, text string, label int"))
    score = quality.quality_score(model)
    df = spark.createDataFrame(good[60:] + bad[60:] + [("e", None, None), ("f", "", None)], "key string, text string, label int")
    got = df.select("key", "label", score("text").alias("s")).collect()
    assert all((r["s"] >= 0.5) == bool(r["label"]) for r in got if r["label"] is not None)
    assert got[-1]["s"] == got[-2]["s"] and 0 <= got[-1]["s"] <= 1
    assert df.where("false").select(score("text")).count() == 0
