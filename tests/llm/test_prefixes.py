"""Prefix tree of conversations against a plain recursive count."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcela.llm import prefixes, queries

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _plain(turns, rebuild):
    """The tree from rows ``(conv_id, turn, role, text)``, by adding every conversation to all its openings."""
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(rows)] for c, rows in own.items()}
    if rebuild:
        taken = {c: zlib.crc32(str(c).encode()) % 4 for c in own}
        own = {c: own.get(c - c % 20, [])[:taken[c]] + rows[taken[c]:] for c, rows in own.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, rows in own.items():
        for d in range(len(rows) + 1):
            members[tuple(rows[:d])].append(c)
            if d:
                children[tuple(rows[:d - 1])].add(tuple(rows[:d]))

    def count(node):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves, saved = (0 if children[node] else 1), (len(members[node]) - 1) * words
        for child in children[node]:
            below = count(child)
            leaves, saved = leaves + below[0], saved + below[1]
        ends = ",".join(str(c) for c in sorted(members[node]) if len(own[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    out = []
    if own:
        count(())
    return sorted(out, key=lambda r: r[:2])


def _rows(found):
    return sorted((tuple(r) for r in found.select(*NODE).collect()), key=lambda r: r[:2])


def _made_up(n=150, seed=1):
    """Invented chat turns: few different texts, many equal conversations, a long one, ties, nulls and empty texts."""
    rng = random.Random(seed)
    rows = []
    for c in range(n):
        if c % 3 == 0:
            rows += [(c, 0, "user", "hello there"), (c, 1, "assistant", "hi")]
        else:
            rows += [(c, t, rng.choice(["user", None]), rng.choice(["a b c", "a", "", None, "x\ty \x1c"])) for t in range(rng.randint(1, 6))]
    rows += [(200, t, "user", f"step {t // 50}") for t in range(120)] + [(201, t, "user", f"step {t // 50}") for t in range(90)]
    rows += [(202, None, "user", "b"), (202, 0, "user", "b"), (202, 0, "user", "a"), (202, 0, "user", "a")]
    rows += [(None, 0, "user", "nobody's")]
    rng.shuffle(rows)
    return rows


SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("turns_per_slice", [30, 250_000])
def test_tree_equals_plain_count(spark, monkeypatch, turns_per_slice):
    rows = _made_up()
    monkeypatch.setattr(prefixes, "SLICE_TURNS", turns_per_slice)
    found = prefixes.turn_sequences(spark.createDataFrame(rows, SCHEMA))
    assert _rows(prefixes.prefix_tree(found)) == _plain(rows, False)
    assert _rows(prefixes.prefix_tree(prefixes.with_shared_openings(found))) == _plain(rows, True)


def test_no_conversations(spark):
    assert prefixes.prefix_tree(prefixes.turn_sequences(spark.createDataFrame([], SCHEMA))).count() == 0
    only = prefixes.turn_sequences(spark.createDataFrame([(7, 0, "user", "a b")], SCHEMA))
    assert _rows(prefixes.prefix_tree(only)) == _plain([(7, 0, "user", "a b")], False)


def test_job_on_all_rows(spark, odd, sf0001):
    for root in (odd, sf0001):
        turns = spark.read.parquet(f"{root}/conversations.parquet").select("conv_id", "turn", "role", "text")
        found = queries.conversation_prefixes(spark, root)
        assert _rows(found) == _plain([tuple(r) for r in turns.collect()], True)
        assert found.where(F.col("depth") == 0).count() == 1
