"""The corpus jobs over whole tables, against plain Python, and the pipeline from end to end."""

from __future__ import annotations

import hashlib
import math
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from parcela.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, odd):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def ids(docs):
    library = Tokenizer.from_file(queries.word_tokenizer())
    library.no_truncation()
    library.no_padding()
    return {d: library.encode(t, add_special_tokens=False).ids for d, t in docs.items()}


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _packed(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_exact_copies(spark, odd, docs):
    groups = defaultdict(list)
    for d, t in docs.items():
        groups[t].append(d)
    want = {(d, max(g), len(g), d == max(g), _sha(t.encode())) for t, g in groups.items() for d in g}
    assert {tuple(r) for r in queries.exact_copies(spark, odd).collect()} == want


def test_repeated_passages(spark, odd, docs):
    words = {d: WORD.findall(t) for d, t in docs.items()}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = set()
    for d, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(35)}
        want.add((d, len(w), len(gone), _sha(" ".join(x for k, x in enumerate(w) if k not in gone).encode())))
    assert {tuple(r)[:4] for r in queries.remove_repeated_passages(spark, odd).collect()} == want


def test_encoded_documents(spark, odd, docs, ids):
    decode = Tokenizer.from_file(queries.word_tokenizer()).decode
    want = {(d, len(x), _sha(_packed(x)), _sha(decode(x, skip_special_tokens=False).encode())) for d, x in ids.items()}
    assert {tuple(r)[:4] for r in queries.encode_documents(spark, odd).collect()} == want


def test_token_id_files(spark, odd, ids):
    want, start = set(), 0
    for d in sorted(ids):
        closed = [*ids[d], 2]
        want.add((d, start, len(closed), zlib.crc32(_packed(closed))))
        start += len(closed)
    assert {tuple(r)[:4] for r in queries.token_id_files(spark, odd).collect()} == want


def test_packed_sequences(spark, odd, ids):
    pieces = {(r.doc_id, r.piece): r for r in queries.packed_sequences(spark, odd).collect()}
    want = {(d, k // 2048): (k, x[k:k + 2048]) for d, x in ((d, [*x, 0]) for d, x in ids.items()) for k in range(0, len(x), 2048)}
    assert pieces.keys() == want.keys()
    ends = defaultdict(int)
    for key, r in sorted(pieces.items(), key=lambda p: (p[1].sequence_id, p[1].offset)):
        start, own = want[key]
        assert (r.start, r.length, r.ids_crc32, r.offset) == (start, len(own), zlib.crc32(_packed(own)), ends[r.sequence_id])
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048 and len(ends) <= 1.01 * sum(ends.values()) / 2048 + 1


def test_language_model_scores(spark, odd, docs):
    # A-Z only: other letters keep their case
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {d: [*WORD.findall(t.translate(lower)), None] for d, t in docs.items()}
    held = {d: zlib.crc32(str(d).encode()) % 5 == 1 for d in docs}
    seen = Counter(w for d, t in tokens.items() if not held[d] for w in t)
    total, types = sum(seen.values()), len(seen)
    gain = 0
    for r in queries.language_model_scores(spark, odd).collect():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(w in seen for w in own), total)
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (types + 1))) for w in own)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        gain += r.held_out * (r.score - r.base_score)
    assert gain > 0


def test_pipeline_keeps_one_of_each_text_and_packs_it_whole(spark, odd, docs):
    pieces = corpus_pipeline.run(spark, odd).toPandas()
    kept = [docs[d] for d in pieces.doc_id.unique()]
    assert 0.5 * len(set(docs.values())) < len(kept) == len(set(kept))
    assert pieces.groupby("doc_id").piece.apply(lambda p: sorted(p) == list(range(len(p)))).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
    assert not pieces.duplicated(["sequence_id", "offset"]).any()
