"""Corpus operators against brute force on small rows with nulls, empty texts, repeats and clashing column names."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcela.llm import bpe, exact, katz, language, packing, quality, repeats, simhash, token_files, tokens, vectors
from parcela.llm.batches import first_by_hash
from parcela.llm.graph import connected_components
from parcela.llm.queries import word_tokenizer

SCHEMA = "doc_id bigint, text string, id string, n bigint, _id int, word string"


def _docs(spark, texts):
    """Documents numbered from 0, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", None, None, "y") for k, t in enumerate(texts)], SCHEMA)


def _made_up(n=60, seed=3):
    """Invented texts with exact copies, a shared passage, odd signs, nulls and empty ones."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma,", "delta.", "épsilon", "zeta", "eta", "theta", "iota", "kappa", "lambda", "MU"]
    passage = " ".join(rng.choice(words) for _ in range(50))
    out = [" ".join(rng.choice(words) + rng.choice(["", "s", "!", "x1"]) for _ in range(rng.randint(1, 90)))
           for _ in range(n)]
    out[5] = out[4]
    out[7] += " " + passage
    out[9] = passage + "\n" + out[9]
    return out + [None, "", "  \n ", passage, passage, "\x1c one\xa0two", "<|endoftext|> it's 12"]


@pytest.fixture(scope="module")
def texts():
    return _made_up()


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(word_tokenizer())
    t.no_truncation()
    t.no_padding()
    return lambda texts: [e.ids for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def test_encoding_equals_the_library(spark, texts, library):
    rows = sorted(tokens.encode(_docs(spark, texts), word_tokenizer()).collect(), key=lambda r: r.doc_id)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == library(texts)


def test_long_words_merge_the_same_way(library):
    rng = random.Random(1)
    odd = ["".join(rng.choice("thean ") for _ in range(n)).replace(" ", "") for n in (3, 50, 99, 101, 5000)] + ["a" * 999]
    found = bpe.WordBpe(word_tokenizer(), cache_size=2).encode([x.encode() for x in odd])
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == library(odd)


def test_token_files_give_back_every_id(spark, texts, library, tmp_path):
    folder = str(tmp_path / "files")
    token_files.write_token_files(tokens.encode(_docs(spark, texts), word_tokenizer()), folder)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.doc_id)
    wanted, start = library(texts), 0
    for row, ids in zip(rows, wanted, strict=True):
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.start == start
        start += len(ids)


def test_code_lengths_stay_in_bounds():
    lengths = token_files.code_lengths(np.array([2 ** k for k in range(40)] + [0]))
    assert lengths.max() == 16 and lengths[-1] == 0 and sum(2.0 ** -int(n) for n in lengths[:-1]) == 1


def test_packing_is_gapless_and_tight(spark, texts, library):
    rows = packing.pack(_docs(spark, texts), word_tokenizer(), capacity=64).collect()
    sizes = {k: len(ids) + 1 for k, ids in enumerate(library(texts))}
    assert Counter({k: sum(r.length for r in rows if r.doc_id == k) for k in sizes}) == Counter(sizes)
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert len(bins) <= math.ceil(sum(sizes.values()) / 64) + 2


@pytest.mark.parametrize("digest", [exact.content_hash, lambda t: F.substring(exact.content_hash(t), 1, 0)])
def test_exact_groups_even_where_hashes_collide(spark, texts, digest):
    rows = exact.exact_groups(_docs(spark, texts), digest=digest).collect()
    groups = {}
    for k, t in enumerate(texts):
        groups.setdefault(t or "", []).append(k)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {
        k: (g[0], len(g), k == g[0]) for g in groups.values() for k in g}
    kept = exact.drop_exact_copies(_docs(spark, texts), keep_largest=True)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(g[-1] for g in groups.values())


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark, texts):
    rows = simhash.fingerprints(_docs(spark, texts)).collect()
    assert {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows} == {k: _fingerprint(t) for k, t in enumerate(texts)}


def _components(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_fingerprints_link_exactly(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for k in range(160):
        flips = rng.sample(range(64), rng.choice([1, 2, 3]))
        prints.append(prints[rng.randrange(len(prints))] ^ sum(1 << b for b in flips))
    prints = list(dict.fromkeys(prints))
    array = np.array(prints, dtype=np.uint64)
    rows = zip(range(len(prints)), array.view(np.int64).tolist(), simhash._segment_counts(array).view(np.int64).tolist())
    links = simhash.near_links(spark.createDataFrame(list(rows), "id bigint, fingerprint bigint, counts bigint"))
    near = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert [found.get(k, k) for k in range(len(prints))] == _components(len(prints), near)


def test_repeated_windows_go_and_nothing_else(spark, texts):
    length = 12
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[k:k + length]) for w in split for k in range(len(w) - length + 1))
    rows = repeats.remove_repeats(_docs(spark, texts), length=length, filter_bits=10).collect()
    assert len(rows) == len(texts) and sum(r.n_removed for r in rows) > 100
    for row in rows:
        words = split[row.doc.doc_id]
        gone = {k + j for k in range(len(words) - length + 1) if seen[tuple(words[k:k + length])] > 1 for j in range(length)}
        assert row.text.encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert row.n_removed == len(gone) and row.n_words == len(words)


def test_word_model_counts_and_sums_to_one(spark, texts):
    learn = F.col("doc_id") % 3 != 0
    rows = {r.doc_id: r for r in katz.score_texts(_docs(spark, texts), learn).collect()}
    split = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for k, ws in enumerate(split) if k % 3 for w in ws)
    total = sum(counts.values())
    for k, ws in enumerate(split):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws)
        assert math.isclose(rows[k].base_score, base, abs_tol=1e-9)
        assert (rows[k].n_tokens, rows[k].n_known) == (len(ws), sum(counts[w] > 0 for w in ws))
    # one history: what a word seen in training gets and what all unseen ones share
    one = spark.createDataFrame([(1, "a a b"), (2, "a"), (3, "b"), (4, "")], "doc_id bigint, text string")
    scores = {r.doc_id: 10 ** r.score for r in katz.score_texts(one).collect()}
    assert 0 < scores[1] < scores[2] and sum(scores.values()) < 1


@pytest.mark.parametrize("common, crowd", [(0, 50_000), (7, 3), (60_000, 50_000), (60_000, 3)])
def test_word_model_counts_the_pairs_of_every_word(spark, texts, monkeypatch, common, crowd):
    monkeypatch.setattr(katz, "COMMON", common)
    monkeypatch.setattr(katz, "CROWD", crowd)
    found = {r.doc_id: r.score for r in katz.score_texts(_docs(spark, texts), F.col("doc_id") % 3 != 0).collect()}
    split = [[None, *(t or "").encode().lower().split(), None] for t in texts]
    pairs = Counter(p for k, ws in enumerate(split) if k % 3 for p in zip(ws, ws[1:]))
    words = Counter(w for k, ws in enumerate(split) if k % 3 for w in ws[1:])
    mass = sum(words.values()) + 0.5 * (len(words) + 1)
    cut = katz.discounts(np.array([list(pairs.values()).count(r) for r in range(1, 7)]))
    held = {p: n * (cut[n] if n < 6 else 1) / (words[p[0]] + 0.5) for p, n in pairs.items()}
    after = {h: [w for g, w in pairs if g == h] for h in words}

    def chance(h, w):
        if (h, w) in pairs:
            return held[h, w]
        seen = after.get(h, [])
        return (1 - sum(held[h, x] for x in seen)) / (1 - sum(words[x] + 0.5 for x in seen) / mass) * (words[w] + 0.5) / mass

    for k, ws in enumerate(split):
        assert math.isclose(found[k], sum(math.log10(chance(*p)) for p in zip(ws, ws[1:])), abs_tol=1e-6)


def test_one_repeated_pair_is_spread_over_sections(spark, monkeypatch):
    monkeypatch.setattr(katz, "CROWD", 1000)
    pairs, most = katz._pairs, []

    def watched(*args):
        found = pairs(*args)
        most.append(found.agg(F.max("size")).first()[0])
        return found

    monkeypatch.setattr(katz, "_pairs", watched)
    docs = spark.createDataFrame([(1, "same " * 20_000)], "doc_id bigint, text string")
    assert katz.score_texts(docs).first().n_tokens == 20_001
    assert most[0] < 5000


def test_discounts_are_between_zero_and_one():
    for n in ([0] * 6, [900, 300, 150, 90, 60, 40], [1, 0, 0, 0, 0, 9]):
        assert all(0 < d < 1 for d in katz.discounts(np.array(n))[1:])


def test_languages_of_held_out_texts(spark):
    # syllables that stand for three invented languages
    parts = {"aa": ["ka", "mo", "ri"], "bb": ["sch", "über", "ung"], "cc": ["ción", "los", "que"]}
    rng = random.Random(2)
    rows = [(k, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for k, lang in enumerate(list(parts) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !!", None), (902, "漢字" * 60, None)],
                                 "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs, use=F.col("doc_id") % 2 == 0)).collect()}
    assert all(found[k].lang_pred == lang and not found[k].rejected for k, _, lang in rows)
    assert [found[k].lang_pred for k in (900, 901)] == ["und", "und"]
    assert all(found[k].rejected for k in (900, 901, 902))


def test_quality_of_held_out_texts(spark):
    rng = random.Random(4)
    words = ["some", "plain", "words", "that", "read", "well"]
    good = [" ".join(rng.choices(words, k=40)) + "." for _ in range(60)]
    bad = [" | ".join(rng.choices(words, k=40)).upper() for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(good + bad), (500, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(0, 120, 2)] + [(500, None)], "doc_id bigint, quality int")
    found = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert all((found[k] > 0.5) == (k < 60) for k in range(120)) and 0 <= found[500] <= 1


def test_near_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(150, 64))
    every = np.vstack([base, base[:50] + rng.normal(size=(50, 64)) * 0.25, base[:10]])
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(every)]
    odd = [(900, None), (901, [0.0] * 64), (902, [float("nan")] * 64), (903, [None] * 64), (904, [1.0])]
    docs = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r for r in vectors.near_vectors(docs).collect()}
    units = every / np.linalg.norm(every, axis=1, keepdims=True)
    near = (units @ units.T >= 0.9).sum(1) - 1
    links = np.array([found[k].n_links for k in range(len(every))])
    assert (links <= near).all() and links.sum() >= 0.9 * near.sum()
    assert all(found[k].n_links == 0 and found[k].kept for k, _ in odd)


def test_vectors_that_share_a_code_by_chance_make_no_pair(spark):
    signs = np.random.default_rng(8).integers(-2**63, 2**63 - 1, size=(200, 2))
    rows = [(k, 0, int(a), int(b)) for k, (a, b) in enumerate(signs)] + [(200, 0, int(signs[7, 0]), int(signs[7, 1]) ^ 5)]
    codes = spark.createDataFrame(rows, "id bigint, code bigint, s0 bigint, s1 bigint")
    assert [tuple(r) for r in vectors.meeting_pairs(codes, max_signs=30, max_bits=22).collect()] == [(7, 200)]


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, quality int")
    token_files.write_token_files(tokens.encode(docs, word_tokenizer()), os.path.join(tmp_path, "none"))
    for found in (exact.exact_groups(docs), simhash.simhash_components(docs), repeats.remove_repeats(docs),
                  packing.pack(docs, word_tokenizer()), katz.score_texts(docs), language.keep_identified(docs),
                  quality.score(docs, quality.train(docs, docs)), token_files.read_token_files(spark, f"{tmp_path}/none"),
                  vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>"))):
        assert found.count() == 0


def test_first_by_hash_is_the_plain_ranking(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 10 > 0, "many").otherwise("few").alias("g"))
    plain = F.row_number().over(Window.partitionBy("g").orderBy(F.xxhash64("id"), "id"))
    expected = rows.withColumn("k", plain).where("k <= 500")
    assert sorted(first_by_hash(rows, "g", 500).collect()) == sorted(expected.collect())
