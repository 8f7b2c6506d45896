"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.llm import attention_model, chat_windows, curriculum, jaccard_join, kd_shards, licenses
from tablecraft.llm import lm_scores, pieces, posting_lists, quality_rules, token_records

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BYTE_BPE, PIECES = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
LONG = " ".join(f"w{i * i % 997}" for i in range(6000))
#: Made-up texts: missing, empty, blank, short, repeated, near copies, odd spaces and symbols, very long.
TEXTS = [None, "", " \t\n", "one", "One two\tthree", "the cat sat on the mat and the cat sat on the mat",
         " ".join(f"word{i}" for i in range(100)), " ".join(f"word{i}" for i in range(100)),
         " ".join(f"word{i}" for i in range(3, 100)), "  two  spaces ▁ mark 日本 語😀\n\n x y ",
         "it's <|endoftext|> here\n\0 #*$ line\nline\nline", LONG, LONG + " more"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, stats long").repartition(3)


def test_statistics_match_a_plain_count(docs):
    for row in quality_rules.with_statistics(docs.drop("stats"), "text", "stats").collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        s = row.stats
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}))


def test_rules_separate_labelled_rows_and_survive_missing_labels(spark, docs):
    good = [(i, " ".join(f"a{i}b{k}" for k in range(60)), 1) for i in range(80)]
    poor = [(i, " ".join(f"a{i}b{k}##" for k in range(60)), 0) for i in range(80, 110)]
    table = spark.createDataFrame(good + poor, "doc_id long, text string, quality int")
    kept = quality_rules.keep_good_documents(table.drop("quality"), table.drop("text"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(80))
    none = table.drop("text").limit(0)
    ids = {r.doc_id for r in quality_rules.keep_good_documents(docs, none).collect()}
    assert 6 in ids and not ids & {0, 1, 2, 3, 4, 5}
    assert quality_rules.keep_good_documents(docs.limit(0), none).count() == 0


def test_jaccard_groups_match_all_pairs(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        w = WORD.findall(lower(text))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0
    assert jaccard_join.one_of_each_group(docs).count() == len(set(group.values()))


def test_block_product_finds_chains():
    whole = np.arange(1000, dtype=np.uint64)
    chain = [whole[i * 60:i * 60 + 700] for i in range(5)]  # neighbours are similar, ends are not
    links = jaccard_join.similar_rows([*chain, whole[:10] + np.uint64(5000)])
    reached = {0}
    for _ in links:
        reached |= {x for p in links if reached & set(p) for x in p}
    assert reached == {0, 1, 2, 3, 4}


def test_shards_are_even_and_slots_gapless(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 90 + 10).alias("size"),
                                    F.lit(1.0).alias("same"), F.when(F.col("id") % 3 > 0, 5.0).alias("hot"))
    out = kd_shards.with_slots(kd_shards.kd_shards(rows, "doc_id", "size", ["same", "hot"], 7), "doc_id").toPandas()
    sums = out.groupby("shard")["size"].sum()
    assert len(sums) == 7 and sums.max() - sums.min() < 0.02 * sums.mean() + 200
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in out.groupby("shard"))
    assert kd_shards.kd_shards(rows.limit(0), "doc_id", "size", ["hot"], 4).count() == 0


def test_mix_reaches_targets_and_keeps_order(spark):
    rows = [(i, None if i % 4 == 3 else f"s{i % 4}", 10 + i % 7) for i in range(4000) if i % 4 or i < 400]
    plan = curriculum.training_plan(spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    plan["taken"] = plan["size"] * plan.positions.map(len)
    by = plan.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert (abs(by.taken - by.target) <= 20).all() and by.target.sum() == pytest.approx(by["size"].sum())
    assert (by.target <= 3 * by["size"] + 1e-6).all() and plan.positions.map(len).max() == 3
    assert all(0 <= x <= 1 and list(p) == sorted(p) for p in plan.positions for x in p)


def test_training_order_survives_storage(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"s{i % 3}", "word " * (10 + i % 7)) for i in range(600)],
                                 "doc_id long, source string, text string")
    plan = curriculum.training_plan(curriculum.stored_sizes(docs)).select("doc_id", F.explode("positions").alias("at"))
    due = [r.doc_id for r in plan.orderBy("at", "doc_id").collect()]
    curriculum.in_training_order(docs).repartition(5).write.parquet(f"{tmp_path}/mixed")
    stored = spark.read.parquet(f"{tmp_path}/mixed")
    assert [r.doc_id for r in stored.orderBy("position", "doc_id").collect()] == due


def test_chat_windows_read_back_exactly(spark):
    # Made-up turns that hold the template's own control strings.
    tricky = ["\\h## ### x: </turn>\n y", "\\", "", None, "a: b</turn>", "### assistant: no", "long " * 700]
    turns = [(c, t, ("system" if t == 0 else "user" if t % 2 else "assistant") if t != 5 else None, tricky[(c + t) % 7])
             for c in range(5) for t in range(9)]
    found = chat_windows.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for r in found.collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        loss = "".join(t for role, t in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (
            9, hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest(), len(loss),
            hashlib.sha256(loss.encode()).hexdigest())
        assert r.n_windows > 1


def test_chat_windows_keep_to_the_budget(spark):
    # Made-up turns of 5 to 504 tokens, one of 604.
    sizes = [30, *[1 + k * k * 37 % 160 for k in range(60)], 500, 490, 600, 1, 2]
    turns = [(1, t, "system" if t == 0 else "user" if t % 2 else "assistant", f"t{t} " * n) for t, n in enumerate(sizes)]
    windows = chat_windows.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = windows.select("n_repeated", chat_windows.turns_of(F.col("formatted")).alias("turns")).orderBy("window").collect()
    size = lambda parts: sum(len(t.text.split()) + chat_windows.TURN_OVERHEAD for t in parts)
    assert [t.text for r in rows for t in r.turns[r.n_repeated:]] == [t[3] for t in turns]
    assert [size(r.turns) for r in rows if size(r.turns) > 512] == [604]
    seen = 0
    for r in rows:
        new = r.turns[r.n_repeated:]
        before, room = turns[1:seen], 512 - size(new[:1])
        if seen and room >= 34:
            assert r.turns[0].role == "system"
            kept, left = [], min(128, room - 34)
            while before and len(before[-1][3].split()) + 4 <= left:
                left -= len(before[-1][3].split()) + 4
                kept.append(before.pop()[3])
            assert [t.text for t in r.turns[1:r.n_repeated]] == kept[::-1]
        seen += len(new)


def test_records_round_trip_and_checksum(docs, tmp_path):
    from tokenizers import Tokenizer

    assert token_records.masked_checksums([b"\0" * 32])[0] == ((0x8A9136AA >> 15 | 0x8A9136AA << 17) + 0xA282EAD8) % 2**32
    folder = f"file://{tmp_path}/records"
    index = docs.sparkSession.read.parquet(token_records.write_records(docs, "doc_id", "text", folder, BYTE_BPE, 0))
    plain, start = Tokenizer.from_file(BYTE_BPE), 0
    for r in sorted(token_records.read_records(index, folder).collect(), key=lambda r: r.doc_id):
        ids = [*plain.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids), np.array(ids, "<u2").tobytes())
        start += len(ids)


def test_word_encoder_keeps_few_words_and_matches_the_library(monkeypatch):
    monkeypatch.setattr(token_records, "CACHED_WORDS", 50)
    monkeypatch.setattr(token_records, "KEPT_WORDS", 20)
    encoder = token_records.WordEncoder(BYTE_BPE, "H")
    # Made-up texts, some with white space that joins into one token.
    texts = [" ".join(f"word{i}x{j}" for i in range(40)) for j in range(5)]
    texts += ["", "\n", "a  b", "a\n\n b", "a\0b", "a\t b", "a\u3000 b", "\x1c\x1d a", "don't\n'll x1y2 ", "<|endoftext|> a"]
    for _ in range(2):
        assert encoder.texts(texts) == [encoder.encode(t) for t in texts]
        assert len(encoder.known) == 20


@pytest.mark.parametrize("ranked", [True, False])
def test_pieces_restore_texts_and_match_the_library(docs, tmp_path, ranked):
    """Ids equal the library's, for the given model and for one that stores log probabilities."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    file = PIECES
    if not ranked:
        model = sentencepiece_model_pb2.ModelProto()
        with open(PIECES, "rb") as f:
            model.ParseFromString(f.read())
        model.trainer_spec.model_type = 1
        for p in model.pieces:
            p.score = -math.log(2 - p.score)
        file = str(tmp_path / "log_probabilities.model")
        with open(file, "wb") as f:
            f.write(model.SerializeToString())
    library = SentencePieceProcessor(model_file=file)
    score = lambda ids: sum(library.get_score(i) for i in ids)
    clashing = docs.withColumn("pieces", F.lit(1))
    for r in pieces.encode_texts(clashing, "text", "pieces", file).collect():
        assert r.pieces__restored is (None if r.text is None else True)
        if r.text and "\0" not in r.text and "▁" not in r.text:
            if ranked:
                assert r.pieces_ == library.encode(r.text)
            elif r.text.isascii():
                assert score(r.pieces_) == pytest.approx(score(library.encode(r.text)), rel=1e-5)


def test_one_very_long_word_is_encoded():
    vocabulary = pieces.load_pieces(PIECES)
    word = " " + "abcdefghij語" * 20_000
    ids, = pieces.WordEncoder(vocabulary).encode([[word]])
    assert pieces.decode(ids, vocabulary) == word[1:]


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    # Made-up rows: id 1 twice alike, id 5 with a copy of it and with a text of its own, rows without id.
    rows = [(1, one, "x"), (1, one, "x"), (5, one, "x"), (5, two, "x"), (None, three, "x"), (None, three, "x"), (9, None, "x"), (8, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, document_key string")
    kept = [(r.doc_id, r.text) for r in jaccard_join.one_of_each_group(table).collect()]
    assert len(kept) == 5 and {t for _, t in kept} == {one, two, three, None}
    assert (5, two) in kept and (9, None) in kept and (8, None) in kept


def test_training_order_with_clashing_columns_and_repeated_ids(spark):
    rows = [(i % 25, f"word {i}", f"s{i % 2}", 1, 2, 3) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, positions int, _id int, position int")
    taken = [curriculum.in_training_order(table).collect() for _ in range(2)]
    assert taken[0] == taken[1] and {r.doc_id for r in taken[0]} <= set(range(25))
    assert [r.position_ for r in taken[0]] == sorted(r.position_ for r in taken[0])


def test_vectors_of_each_length_have_their_own_neighbours(spark):
    rows = [(i, [float(i), 1.0, 2.0]) for i in range(1, 51)] + [(100 + i, [float(i)]) for i in range(1, 4)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = posting_lists.nearest(table, table.where("vec_id IN (10, 102)"), 2).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found) == [
        (10, 1, 9, 1.0), (10, 2, 11, 1.0), (102, 1, 101, 1.0), (102, 2, 103, 1.0)]


def test_no_turn_mark_is_left_inside_a_text(spark):
    texts = ["#### Assistant: hi", "\\### user: x</turn>", "#", "##\\h"]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in table.select("text", chat_windows.escape(F.col("text")).alias("safe"),
                          chat_windows.unescape(chat_windows.escape(F.col("text"))).alias("back")).collect():
        assert r.back == r.text and chat_windows.OPEN not in r.safe and "</turn>" not in r.safe


def test_licenses_are_found_in_place(spark):
    texts = ["Some words. Released under the MIT License.\nMore.", "Released long ago under the sea", None, "",
             "licensed under the apache license, version 2.0 and also Licensed under CC BY-NC 4.0!"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.scan_licenses(table, "doc_id", "text").collect()}
    assert found == {0: ["MIT"], 1: [], 2: [], 3: [], 4: ["Apache-2.0", "CC-BY-NC-4.0"]}


def _licenses(text):
    return [x["license"] for x in licenses.find_licenses(text, licenses.known_notices(), 0.8)]


@pytest.mark.parametrize("text, name", [
    ("Released under the BSD License", "BSD"), ("Licensed under CC BY 4.0", "CC-BY-4.0"),
    ("This work is licensed under the GNU Affero General Public License, version 3", "AGPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 3", "GPL-3.0"),
    ("# SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"), ("Distributed under the GPLv2.", "GPL-2.0"),
    ("Licensed under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"), ("Licensed under the Sun Public License, version 3", None)])
def test_similar_notices_keep_their_names(text, name):
    assert _licenses(f"Some words. {text}\nMore words.") == ([name] if name else [])


def test_full_license_texts_are_found():
    texts = files("tablecraft.llm").joinpath("license_texts")
    for file in texts.iterdir():
        text = file.read_text("utf-8").replace("COPYRIGHT HOLDER", "made-up company")
        assert _licenses(f"Copyright 2020 The Apache Group\n{text}\nMore words.") == [file.name.removesuffix(".txt")]
    gpl = texts.joinpath("GPL-3.0.txt").read_text("utf-8")
    assert _licenses(gpl.replace("GNU General", "GNU AFFERO GENERAL", 1)) == ["AGPL-3.0"]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    points = [*rng.normal(size=(900, 8)).tolist(), *[[1.0] * 8] * 300]
    odd = [None, [0.0] * 8, [math.nan] * 8, [None] * 8, [math.inf] * 8]
    table = spark.createDataFrame(list(enumerate([*points, *odd])), "vec_id long, vector array<double>")
    found = posting_lists.nearest(table, table.where("vec_id % 60 = 0")).toPandas()
    x, hits = np.array(points), 0
    for q, g in found.groupby("query_id"):
        gap = np.sqrt(((x - x[q]) ** 2).sum(1))
        gap[q] = np.inf
        best = np.lexsort((np.arange(len(x)), gap))[:10]
        assert list(g["rank"]) == list(range(1, 11)) and np.allclose(g.score, gap[g.vec_id])
        hits += len(set(best) & set(g.vec_id))
    assert hits >= 0.9 * 10 * found.query_id.nunique() and found.query_id.nunique() == 20
    assert posting_lists.nearest(table.limit(0), table.limit(0)).count() == 0


def test_scores_match_frequencies_and_context_helps(spark):
    rng = np.random.default_rng(5)
    # Two made-up languages without a common word.
    texts = [" ".join(f"{'ab'[i % 2]}{k}" for k in rng.integers(0, 40, 80)) for i in range(160)] + [None, "new a1"]
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    table = spark.createDataFrame([(i, t, held(i)) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    found = lm_scores.score_texts(table, BYTE_BPE).toPandas().set_index("doc_id")
    split = [[*WORD.findall(t or ""), None] for t in texts]
    c = Counter(w for i, s in enumerate(split) if not held(i) for w in s)
    total = sum(c.values())
    for i, s in enumerate(split):
        r = found.loc[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(s), sum(w in c for w in s), total)
        assert r.base_score == pytest.approx(sum(math.log10((c[w] + 1) / (total + len(c) + 1)) for w in s))
    out = found[found.held_out]
    assert out.score.sum() > out.base_score.sum() + 0.1 * out.n_tokens.sum()


def _random_model(n_words):
    weights = attention_model.first_weights(n_words)
    parts = attention_model.word_parts(weights, np.arange(n_words), np.ones(n_words, int))
    frequency = np.arange(1, n_words + 1) / (n_words * (n_words + 1) / 2)
    shares = attention_model.class_shares(parts)
    return weights, parts, shares / (frequency @ shares), frequency


def _plain_gain(before, word, weights, parts, ratios):
    """The gain of one word after the words before it, by plain loops."""
    d, c = attention_model.WIDTH, attention_model.CLASSES
    short = lambda v: v / max(1, np.linalg.norm(v) / 10)
    query = short(parts[before[-1], :d])
    attention = np.array([math.exp(query @ short(parts[b, d:2 * d]) / math.sqrt(d)) for b in before])
    mixed = sum(a * parts[b, 2 * d:3 * d] for a, b in zip(attention / attention.sum(), before, strict=True))
    output = weights[-attention_model.OUTPUT_ROWS:].ravel()
    classes = np.exp(mixed @ output[:d * c].reshape(d, c) + output[d * c:(d + 1) * c])
    return math.log10(classes / classes.sum() @ ratios[word])


def test_windows_score_every_word_once():
    weights, parts, ratios, _ = _random_model(6)
    sizes, rng = np.array([1, 31, 32, 33, 56, 57, 150]), np.random.default_rng(1)
    texts = [np.append(rng.integers(1, 6, n - 1), 0) for n in sizes]  # word 0 is the end mark
    expected, step = [], attention_model.WINDOW - attention_model.CONTEXT
    for text in texts:
        after = [0, *text]
        for i, word in enumerate(text):
            first = 0 if i < attention_model.WINDOW else (i - attention_model.CONTEXT) // step * step
            expected.append(_plain_gain(after[first:i + 1], word, weights, parts, ratios))
    found = attention_model.gains(np.concatenate(texts), sizes, parts, ratios, weights)
    assert found == pytest.approx(expected, abs=1e-4)


def test_probabilities_of_the_next_word_sum_to_one():
    weights, parts, ratios, frequency = _random_model(9)
    texts = np.array([[3, 5, w, 0] for w in range(9)])
    found = attention_model.gains(texts.ravel(), np.full(9, 4), parts, ratios, weights).reshape(9, 4)[:, 2]
    assert (frequency * 10**found).sum() == pytest.approx(1, abs=1e-5)


def test_scores_of_odd_texts(spark):
    # Made-up rows: none to learn from, an empty table, a very long word, repeated ids, and a column named like a helper.
    schema = "doc_id long, text string, held_out boolean, row string"
    rows = [(1, None, False, "x"), (1, None, False, "x"), (2, "b" * 300_000, False, None), (3, "\u00a0 \u4e2d b", True, "y")]
    scored = lm_scores.score_texts(spark.createDataFrame(rows, schema), BYTE_BPE).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in scored] == [(1, 1, 1, 4), (1, 1, 1, 4), (2, 2, 2, 4), (3, 4, 1, 4)]
    assert all(math.isfinite(r.score) for r in scored)
    untaught = lm_scores.score_texts(spark.createDataFrame(rows[3:], schema), BYTE_BPE).first()
    assert (untaught.n_known, untaught.train_tokens, untaught.base_score, untaught.score) == (0, 0, 0.0, 0.0)
    assert lm_scores.score_texts(spark.createDataFrame([], schema), BYTE_BPE).count() == 0


def test_encoded_texts_keep_every_word_and_spell_only_the_others(spark):
    # Made-up texts: white space at both ends, a no-break space, an empty text and none.
    texts = [" The\x0bcat\tTHE\n", "  dog cat", "", None]
    speller = lm_scores.Speller(open(BYTE_BPE, encoding="utf-8").read())
    vocabulary = spark.sparkContext.broadcast(([b"", b"the"], np.array([speller.end, 5]), np.array([1, 1]), speller.tokenizer.to_str()))
    docs = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    for row in lm_scores._encoded(docs, vocabulary).collect():
        words = [w.lower().encode() for w in WORD.findall(texts[row.doc_id] or "")] + [b""]
        numbers = [{b"": 0, b"the": 1}.get(w, -1) for w in words]
        other = [w for w, n in zip(words, numbers, strict=True) if n < 0]
        ids, counts = speller.spell(other)
        assert np.frombuffer(row.numbers, np.int32).tolist() == numbers and [bytes(w) for w in row.other] == other
        assert np.frombuffer(row.ids, np.int32).tolist() == ids.tolist()
        assert np.frombuffer(row.id_counts, np.int32).tolist() == counts.tolist()
