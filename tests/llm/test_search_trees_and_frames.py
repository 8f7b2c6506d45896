"""Ranked search, quality classifier and fill-in-the-middle against plain versions on made-up rows."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from tablecraft.llm import boosted_trees, fill_in_middle, lexical_search, quality_classifier
from tablecraft.llm.seekable_text import SeekableText, store

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LONG = "\n".join(" ".join(f"w{i * i % 97}é" for i in range(k, k + 50)) for k in range(0, 40_000, 50))
#: Made-up texts: missing, empty, blank, marks inside, no last line feed, repeated, very long.
TEXTS = [None, "", " \n\n", "One-two ÉCOLE_x2\x7fend", "a <P> mark", "one\ntwo\nthree", "one\ntwo\nthree\n", "one\ntwo\nthree\n",
         "😀 smile\n語\n\nlast", LONG, LONG + "\n"]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark):
    chance = random.Random(5)
    texts = TEXTS + [" ".join(chance.choice("abcdefghij") * chance.choice((1, 1, 2)) for _ in range(chance.randrange(1, 40)))
                     for _ in range(150)]
    # Columns named like the operators' own ones.
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score long, stored string").repartition(3)


def plain_search(texts, items, k):
    found = {i: TERM.findall(lower(t)) for i, t in texts.items()}
    n_docs, n_all = sum(map(bool, found.values())), sum(map(len, found.values()))
    out = []
    for item, text in items.items():
        scores = []
        for i, terms in found.items():
            m, total = 25 + 75 * len(terms) * n_docs // max(n_all, 1), 0
            for t in TERM.findall(lower(text)):
                df = sum(t in x for x in found.values())
                tf = terms.count(t)
                total += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            scores.append((-total, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1) if s]
    return out


@pytest.mark.parametrize("query_bytes", [32_000_000, 8])
def test_search_equals_scoring_every_document(spark, docs, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    items = {1: "A bb bb c", 2: "école É", 3: "", 4: None, 5: "nowhere", 6: "a b c d e f g h i j", 7: "W4é x2 one"}
    table = spark.createDataFrame([*items.items(), (1, "A bb bb c")], "item_id long, text string")
    got = lexical_search.search(docs, table, k=4)
    want = plain_search({r.doc_id: r.text for r in docs.collect()}, items, 4)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_search_of_empty_tables(docs):
    none = docs.limit(0)
    queries = docs.where("doc_id = 3").withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(none, queries).isEmpty()
    assert lexical_search.search(docs, queries.limit(0)).isEmpty()


def test_stopping_accumulators_loses_no_document():
    chance = np.random.default_rng(1)
    for _ in range(200):
        n_rows, n_terms = 40, 8
        terms, rows = np.nonzero(chance.random((n_terms, n_rows)) < np.linspace(0.05, 0.9, n_terms)[:, None])
        impacts = chance.integers(0, 50, len(rows))
        starts = np.searchsorted(terms, np.arange(n_terms + 1))
        peaks = np.array([impacts[terms == t].max(initial=0) for t in range(n_terms)])
        weights = chance.integers(1, 100, n_terms) * np.arange(n_terms, 0, -1) ** 3
        block = lexical_search.Postings(starts, rows, impacts, peaks, n_rows)
        totals = np.bincount(rows, weights[terms] * impacts, n_rows).astype(int)
        got = dict(zip(*map(np.ndarray.tolist, lexical_search.accumulate(block, np.arange(n_terms), weights, 3, 0)), strict=True))
        assert all(totals[r] == s for r, s in got.items())
        third = sorted(totals)[-3]
        assert {r for r in range(n_rows) if totals[r] >= max(third, 1)} <= got.keys()


def test_trees_learn_an_interaction_and_walk_like_a_plain_loop():
    chance = np.random.default_rng(2)
    x = chance.random((4000, 3)).round(2)
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.3)).astype(int)
    trees = boosted_trees.train(x[:3000], y[:3000])
    scores = trees.scores(x[3000:])
    assert ((scores > 0.5) == y[3000:]).mean() > 0.97
    for row, score in zip(x[3000:3020], scores, strict=False):
        total = trees.start
        for f, t, v in zip(trees.feature, trees.threshold, trees.value, strict=True):
            node = 0
            for _ in range(trees.depth):
                node = 2 * node + (2 if row[f[node]] > t[node] else 1)
            total += v[node]
        assert math.isclose(score, 1 / (1 + math.exp(-total)))


def test_classifier_on_held_out_rows_and_odd_texts(spark, docs):
    chance = random.Random(3)
    made = [(i, " ".join(chance.choice(("lorem", "ipsum", "dolor.")) + "#$" * (i % 4 == 0) for _ in range(60)), int(i % 4 > 0))
            for i in range(1000, 2200)]
    table = spark.createDataFrame(made, "doc_id long, text string, quality int")
    described = quality_classifier.text_statistics(docs.select("doc_id", "text").union(table.select("doc_id", "text")))
    trees = quality_classifier.learn(described.where("doc_id % 5 != 0"), table.select("doc_id", "quality"), "quality")
    scores = {r.doc_id: r.score for r in quality_classifier.with_scores(described, trees).collect()}
    assert all((scores[i] >= 0.3) == good for i, _, good in made if i % 5 == 0)
    assert len(scores) == described.count() and all(0 <= s <= 1 for s in scores.values())
    unlabelled = quality_classifier.learn(described, table.limit(0), "quality")
    assert {r.score for r in quality_classifier.with_scores(described, unlabelled).collect()} == {0.5}
    assert quality_classifier.with_scores(described.limit(0), trees).isEmpty()


@pytest.mark.parametrize("frame_bytes", [1, 7, 1 << 16])
def test_stored_texts_open_at_every_line(frame_bytes):
    for text in TEXTS[1:9]:
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        stored = SeekableText(store([text.encode()[:3], text.encode()[3:]], frame_bytes))
        assert (stored.n_lines, stored.n_chars) == (len(lines), len(text))
        for k in range(len(lines) + 1):
            head = "".join(lines[:k])
            assert stored.end_of_line(k) == (len(head.encode()), len(head))
        for a in range(0, stored.n_bytes, 3):
            assert b"".join(stored.read(a, a + 5)) == text.encode()[a:a + 5]
        assert all(stored.find(x) == text.encode().find(x) for x in (b"<P>", b"two", b"\nt", b"t"))


def test_middle_moves_and_comes_back(docs):
    rows = fill_in_middle.with_digests(fill_in_middle.fill_in_middle(fill_in_middle.store_texts(docs))).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()
        h1, h2, _, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        a, b = sorted(h % (len(lines) + 1) for h in (h1, h2))
        p, m, s = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        if not text or "<P>" in text:
            form, sizes, out = "plain", (None, None), text
        elif h4 % 100 < 50:
            form, sizes, out = "spm", (len(p), len(m)), f"<S>{s}<P>{p}<M>{m}"
        else:
            form, sizes, out = "psm", (len(p), len(m)), f"<P>{p}<S>{s}<M>{m}"
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (len(lines), form, *sizes)
        assert (r.output_sha256, r.restored_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (out, text))


def test_held_out_ids_follow_their_checksum(spark):
    ids = spark.range(200).select("id", quality_classifier._held_out("id").alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in ids)
