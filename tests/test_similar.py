"""Nearest documents against all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from parcela.plans import corpus


def _plain(counts, k):
    out = []
    for a, x in counts.items():
        near = sorted((sum((x[t] - y[t]) ** 2 for t in x.keys() | y.keys()), b) for b, y in counts.items() if b != a)
        out += [(a, rank, b, d**0.5) for rank, (d, b) in enumerate(near[:k], 1)]
    return sorted(out)


def _same(found, counts, k):
    got = sorted(tuple(r) for r in found.collect())
    want = _plain(counts, k)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert [g[3] for g in got] == pytest.approx([w[3] for w in want])


def test_speeches(spark, sf0001):
    counts = defaultdict(Counter)
    for r in corpus.speech_terms(spark, sf0001).collect():
        counts[r.speech_id][r.term] = r.n
    _same(corpus.speech_distances_top(spark, sf0001), counts, 5)
