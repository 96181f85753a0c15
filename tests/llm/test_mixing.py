"""Source mix: targets, cheapest flow and the words taken of each document."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from parcela.llm import mixing, queries


def test_targets_stop_at_three_times_the_size():
    assert mixing.fair_targets(60, [30, 30], [1, 2]) == [20, 40]
    assert mixing.fair_targets(101, [1, 100], [50, 1]) == [3, 98]
    assert mixing.fair_targets(0, [0, 0], [1, 2]) == [0, 0]
    assert mixing.fair_targets(0, [], []) == []


@pytest.mark.parametrize("seed", range(12))
def test_flow_is_the_cheapest(seed):
    """Against every possible flow of a few words."""
    rng = random.Random(seed)
    supply = [rng.randint(0, 2) for _ in range(3)]
    members = [sorted(rng.sample(range(3), rng.randint(1, 3))) for _ in supply]
    quotas = [rng.randint(0, 3) for _ in range(3)]

    def cost(given):
        return sum(sum(k // n for k in range(x)) if n else 0 for x, n in zip(given, supply))

    best = None
    for choice in itertools.product(*[itertools.product(range(4), repeat=len(m)) for m in members]):
        got = [0, 0, 0]
        for m, x in zip(members, choice):
            for s, n in zip(m, x):
                got[s] += n
        given = [sum(x) for x in choice]
        if all(g <= q for g, q in zip(got, quotas)) and all(g <= 3 * n for g, n in zip(given, supply)):
            rank = (-sum(got), cost(given))
            best = rank if best is None or rank < best else best
    flow = mixing.route(supply, members, quotas)
    got = [sum(f.get(s, 0) for f in flow) for s in range(3)]
    assert all(g <= q for g, q in zip(got, quotas)) and all(n >= 0 for f in flow for n in f.values())
    assert (-sum(got), cost([sum(f.values()) for f in flow])) == best


def test_overlapping_sources_meet_their_targets(spark):
    rng = random.Random(5)
    rows = [(k % 90, rng.choice([None, 0, 1, 5, 40, 300]), rng.choice([["a"], ["a", "b"], ["b", None], [None], ["c", "a", "c"], [], None]), "x")
            for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, size int, source array<string>, taken_by string")
    weights = {"a": 1, "b": 6, "c": 2, None: 3}
    found, sources = mixing.mix(docs, F.col("source"), lambda names: {s: weights[s] for s in names})
    goal = {r.name: r.target for r in sources.collect()}
    assert list(goal) == ["a", "b", "c", None] and sum(goal.values()) == pytest.approx(sum(r[1] or 0 for r in rows if r[2]))
    got = dict.fromkeys(goal, 0)
    out = found.collect()
    for r in out:
        assert 0 <= r.taken <= 3 * (r["size"] or 0) and r.taken == sum(r.taken_for)
        for s, n in zip(sorted(set(r.source or []), key=lambda x: (x is None, x or "")), r.taken_for, strict=True):
            got[s] += n
    assert len(out) == len(rows) and all(abs(got[s] - goal[s]) <= 1 for s in goal)
    again = mixing.mix(docs.repartition(5), F.col("source"), lambda names: {s: weights[s] for s in names})[0]
    assert sorted(map(str, again.collect())) == sorted(map(str, out))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, size int, source string")
    assert mixing.mix(docs, F.array("source"), lambda names: {})[0].count() == 0


def test_job_on_all_rows(spark, odd, sf0001):
    for root in (odd, sf0001):
        docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source").collect()
        sizes = {}
        for r in docs:
            n = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
            sizes[r.source] = sizes.get(r.source, 0) + n
        names = sorted(sizes, key=lambda x: (x is None, x or ""))
        goal = mixing.fair_targets(sum(sizes.values()), [sizes[s] for s in names], [1 + k % 3 for k in range(len(names))])
        goal = dict(zip(names, goal))
        found = queries.source_mix(spark, root).collect()
        assert len(found) == len(docs) and all(0 <= r.taken <= 3 * r["size"] for r in found)
        taken = {}
        for r in found:
            taken.setdefault((r.source_size, r.target), []).append(r.taken)
        wanted = {}
        for s in names:
            wanted[sizes[s], goal[s]] = wanted.get((sizes[s], goal[s]), 0) + goal[s]
        assert {k: pytest.approx(sum(v), abs=3) for k, v in taken.items()} == wanted
