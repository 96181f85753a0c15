"""Prefix tree of conversations: what they share from their first turn on, and how many tokens that saves.

A node stands for one sequence of opening turns.  The conversations are sorted by their turns and the tree is found by
peeling: from the longest conversation down, those that end at a depth join the nodes that survive from below, the
last turn is stripped off, and what has become equal is merged.  Every node is counted up while it is found.

Each slice of the sorted conversations is peeled in one pass.  Only nodes that reach over a slice's first or last
conversation stay open; they travel on as two paths with what is known of them, and are peeled again together with
those of the other slices, until one slice holds all.  So a turn, an opening or a whole conversation that very many
share is split over as many tasks as it needs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
TURN_BYTES = 16
SLICE_TURNS = 250_000
NOTHING = hashlib.sha256(b"").hexdigest()
_NONE = np.iinfo(np.int64).max
_STATS = ("n", "low", "kids", "leaves", "saved")
_NODE = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
         "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
         "key": pa.binary(), "parent_key": pa.binary()}
_PATH = {"path": pa.binary(), "words": pa.binary(), "stats": pa.binary()}
_ENDS = {"end_key": pa.binary(), "first_id": pa.int64(), "ids": pa.string()}
_SCHEMA = pa.schema(_NODE | _PATH | _ENDS)
_SQL = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string, key binary, parent_key binary, path binary, words binary, "
        "stats binary, end_key binary, first_id bigint, ids string")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: digest and number of words of each conversation's turns, in order.

    ``turns`` has the columns ``conv_id, turn, role, text``.  Null turn numbers come first, and turns with the same
    number are ordered by role and text.  A null role or text is empty.  Rows without ``conv_id`` belong to no
    conversation and are left out.  One conversation's turns travel together, at about 40 bytes each.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"), text.alias("text"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).alias("words"))

    def gathered(part: DataFrame, *order: str) -> DataFrame:
        own = F.sort_array(F.collect_list(F.struct(*order, "digest", "words")))
        return part.groupBy("conv_id").agg(own.alias("turns"))

    folder = scratch_path(turns.sparkSession, "turns")
    gathered(rows, "turn").write.parquet(folder)
    found = turns.sparkSession.read.parquet(folder)
    # texts are only needed where different turns share a number
    tied = F.expr("exists(zip_with(slice(turns, 1, size(turns) - 1), slice(turns, 2, size(turns) - 1), "
                  "(a, b) -> a.turn <=> b.turn and a.digest != b.digest), x -> x)")
    again = found.where(tied).select("conv_id")
    short = "transform(turns, t -> struct(t.digest as digest, t.words as words)) as turns"
    if again.isEmpty():
        return found.selectExpr("conv_id", short)
    ordered = gathered(rows.join(again, "conv_id", "left_semi"), "turn", "role", "text")
    return found.where(~tied).selectExpr("conv_id", short).unionAll(ordered.selectExpr("conv_id", short))


def with_shared_openings(sequences: DataFrame, block: int = 20, longest: int = 3) -> DataFrame:
    """Give conversations an opening in common: the first turns of their block's first conversation replace their own.

    Conversation ``c`` takes ``crc32(c) % (longest + 1)`` turns of conversation ``c - c % block``; all it has if these
    are fewer, and none if there is no such conversation.  As many of its own first turns are dropped.
    """
    first = F.col("conv_id") - F.col("conv_id") % block
    leads = sequences.where(first == F.col("conv_id")).select(
        F.col("conv_id").alias("lead"), F.slice("turns", 1, longest).alias("opening"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)).cast("int")
    joined = sequences.withColumn("lead", first).withColumn("taken", taken).join(leads, "lead", "left")
    return joined.select("conv_id", F.expr(
        "concat(if(opening is null, slice(turns, 1, 0), slice(opening, 1, taken)), "
        "slice(turns, taken + 1, greatest(size(turns) - taken, 0)))").alias("turns"))


@dataclass
class _Paths:
    """Sorted sequences of turns with what is known of nodes along them: ``stats`` by row and depth."""

    turns: np.ndarray
    words: np.ndarray
    sizes: np.ndarray
    row: np.ndarray
    depth: np.ndarray
    stats: dict[str, np.ndarray]

    def __post_init__(self) -> None:
        self.starts = np.cumsum(self.sizes) - self.sizes

    def common(self) -> np.ndarray:
        """Number of turns that each sequence shares with the one before it; -1 for the first."""
        out = np.minimum(self.sizes, np.concatenate([[-1], self.sizes[:-1]]))
        row = np.repeat(np.arange(1, len(out)), out[1:])
        place = np.arange(len(row)) - np.repeat(np.cumsum(out[1:]) - out[1:], out[1:])
        other = (self.turns[self.starts[row] + place] != self.turns[self.starts[row - 1] + place]).any(1)
        np.minimum.at(out, row[other], place[other])
        return out

    def prefix_keys(self, row: int) -> list[bytes]:
        """Digest of the first 0, 1, 2, ... turns of a sequence."""
        state = hashlib.md5()
        out = [state.digest()]
        for turn in self.turns[self.starts[row]:self.starts[row] + self.sizes[row]]:
            state.update(turn.tobytes())
            out.append(state.digest())
        return out


def _batch(columns: dict) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                                       for f in _SCHEMA], schema=_SCHEMA)


def _peel(paths: _Paths, ids: np.ndarray | None, last: bool) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted sequences, deepest first; unless ``last``, those over the first and last one stay open.

    ``ids`` are the conversations' ids, where each sequence is a conversation and not a path of open nodes.
    """
    common, sizes, end = paths.common(), paths.sizes, len(paths.sizes) - 1
    keys: dict[int, list[bytes]] = {}

    def key(row: int, depth: int) -> bytes:
        if row not in keys:
            keys[row] = paths.prefix_keys(row)
        return keys[row][depth]

    order = np.argsort(paths.depth, kind="stable")
    edges = np.searchsorted(paths.depth[order], np.arange(sizes.max() + 2))
    alive = np.zeros(0, dtype=np.int64)
    carried = {c: alive for c in _STATS}
    waiting: dict[str, np.ndarray | list] = {}
    nodes: dict[str, list] = {c: [] for c in _NODE}
    left: dict[int, list] = {0: [], end: []}
    ends: dict[str, list] = {c: [] for c in _ENDS}
    for depth in range(int(sizes.max()), -1, -1):
        new = order[edges[depth]:edges[depth + 1]]
        rows = np.concatenate([alive, paths.row[new]])
        by = np.argsort(rows, kind="stable")
        rows = rows[by]
        starts = np.flatnonzero((common[rows] < depth) & (np.diff(rows, prepend=-1) != 0))
        group = np.empty(len(rows), dtype=np.int64)
        group[by] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))
        now = {c: (np.minimum if c == "low" else np.add).reduceat(np.concatenate([carried[c], paths.stats[c][new]])[by], starts)
               for c in _STATS}
        head = rows[starts]
        open_ = np.zeros(len(head), dtype=bool)
        if not last:
            open_[0] = head[0] == 0
            open_[-1] |= sizes[end] >= depth
        # the nodes one turn deeper learn their parents
        if waiting:
            parent = group[:len(alive)][waiting.pop("closed")]
            known = ~open_[parent]
            nodes["parent_conv_id"] += np.where(known, now["low"][parent], None).tolist()
            nodes["parent_key"] += [None if k else key(int(head[p]), depth) for k, p in zip(known.tolist(), parent.tolist())]
            for c, values in waiting.items():
                nodes[c] += values if isinstance(values, list) else values.tolist()
        text = [NOTHING if ids is not None else None] * len(head)
        if ids is not None:
            ended = np.bincount(group[len(alive):], minlength=len(head))
            for g in np.flatnonzero(ended).tolist():
                own = ids[head[g]:head[g] + ended[g]].tolist()
                joined = ",".join(map(str, own))
                if open_[g]:
                    for c, value in zip(_ENDS, (key(int(head[g]), depth), own[0], joined)):
                        ends[c].append(value)
                else:
                    text[g] = hashlib.sha256(joined.encode()).hexdigest()
        words = paths.words[paths.starts[head] + depth - 1] if depth else np.zeros(len(head), dtype=np.int64)
        for g in np.flatnonzero(open_).tolist():
            left[0 if head[g] == 0 else end].append((depth, *(int(now[c][g]) for c in _STATS)))
        leaves = np.where(now["kids"] == 0, 1, now["leaves"])
        saved = now["saved"] + (now["n"] - 1) * words
        closed = ~open_
        waiting = {"closed": closed, "conv_id": now["low"][closed], "depth": np.full(int(closed.sum()), depth),
                   "n_convs": now["n"][closed], "n_children": now["kids"][closed], "n_leaves": leaves[closed],
                   "saved_tokens": saved[closed], "ends_sha256": [t for t, c in zip(text, closed.tolist()) if c],
                   "key": [None if ids is not None else key(int(h), depth) for h in head[closed]]}
        alive = head
        carried = {"n": np.where(closed, now["n"], 0), "low": np.where(closed, now["low"], _NONE),
                   "kids": closed.astype(np.int64), "leaves": np.where(closed, leaves, 0), "saved": np.where(closed, saved, 0)}
    # the root has no parent
    n = int(waiting.pop("closed").sum())
    for c in ("parent_conv_id", "parent_key"):
        nodes[c] += [None] * n
    for c, values in waiting.items():
        nodes[c] += values if isinstance(values, list) else values.tolist()
    if nodes["conv_id"]:
        yield _batch(nodes)
    if ends["ids"]:
        yield _batch(ends)
    for row, stats in left.items():
        if stats:
            part = slice(paths.starts[row], paths.starts[row] + sizes[row])
            yield _batch({"path": [paths.turns[part].tobytes()], "words": [paths.words[part].astype("<i8").tobytes()],
                          "stats": [np.array(stats, dtype="<i8").tobytes()]})


def _conversations(batch: pa.RecordBatch) -> tuple[_Paths, np.ndarray]:
    """Sequences from rows ``(conv_id, path, words)``; each is a member of the node at its own end."""
    ids = batch.column(0).to_numpy()
    turns = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype="<u8").reshape(-1, 2)
    words = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = np.diff(batch.column(2).offsets.to_numpy()).astype(np.int64)
    none = np.zeros(len(ids), dtype=np.int64)
    return _Paths(turns, words, sizes, np.arange(len(ids)), sizes, {
        "n": none + 1, "low": ids, "kids": none, "leaves": none, "saved": none}), ids


def _open_paths(table: pa.Table) -> _Paths:
    """Sequences from rows ``(path, words, stats)`` of open nodes."""
    path, words, stats = (table.column(c).to_pylist() for c in ("path", "words", "stats"))
    found = [np.frombuffer(s, dtype="<i8").reshape(-1, 1 + len(_STATS)) for s in stats]
    every = np.concatenate(found)
    return _Paths(np.frombuffer(b"".join(path), dtype="<u8").reshape(-1, 2), np.frombuffer(b"".join(words), dtype="<i8"),
                  np.array([len(p) // TURN_BYTES for p in path], dtype=np.int64),
                  np.repeat(np.arange(len(found)), [len(f) for f in found]), every[:, 0],
                  {c: every[:, k] for k, c in enumerate(_STATS, 1)})


def _runs(sizes: np.ndarray, least: int) -> Iterator[slice]:
    """Runs of rows with about ``SLICE_TURNS`` turns together, of ``least`` rows at least."""
    done, at = np.cumsum(sizes + 1), 0
    while at < len(sizes):
        to = max(at + least, int(np.searchsorted(done, (done[at - 1] if at else 0) + SLICE_TURNS, side="right")))
        yield slice(at, min(to, len(sizes)))
        at = to


def _peel_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            for run in _runs(np.diff(batch.column(2).offsets.to_numpy()), 1):
                yield from _peel(*_conversations(batch.slice(run.start, run.stop - run.start)), last=False)


def _peel_open(last: bool):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if last:
            # little is left by then
            batches = list(batches)
        for table in [pa.Table.from_batches(batches)] if last and batches else (pa.Table.from_batches([b]) for b in batches):
            if table.num_rows:
                sizes = np.array([len(p) // TURN_BYTES for p in table.column("path").to_pylist()])
                for run in [slice(0, len(sizes))] if last else _runs(sizes, 8):
                    yield from _peel(_open_paths(table.slice(run.start, run.stop - run.start)), None, last)
    return work


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each key; a key's pieces follow each other and are never held together."""
    before, state = None, None
    for batch in batches:
        keys, values = [], []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != before:
                if state:
                    keys.append(before)
                    values.append(state.hexdigest())
                before, state = key, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "digest": pa.array(values, pa.string())})
    if state:
        yield pa.RecordBatch.from_pydict({"key": pa.array([before], pa.binary()), "digest": [state.hexdigest()]})


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """One row per distinct sequence of opening turns, from the root (depth 0) on.

    ``sequences`` are those of ``turn_sequences``, with one row per ``conv_id``.  A node's members are the
    conversations that start with its turns; ``conv_id`` is the smallest of them and ``parent_conv_id`` that of the
    node one turn shorter.  ``n_convs`` counts members, ``n_children`` nodes one turn longer and ``n_leaves`` those
    in the subtree without any.  ``saved_tokens`` are the words of turns in the subtree that need not be read again
    if each is read once.  ``ends_sha256`` is the SHA-256 of the comma-joined ids of members without further turns,
    in ascending order.  Without conversations there are no nodes.
    """
    spark = sequences.sparkSession
    folder = scratch_path(spark, "prefixes")
    sequences.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t.digest), "")).alias("path"),
                     F.transform("turns", lambda t: t.words).alias("words")).write.parquet(f"{folder}/sequences")
    (spark.read.parquet(f"{folder}/sequences").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
     .mapInArrow(_peel_conversations, _SQL).write.parquet(f"{folder}/nodes/round=0"))
    done, last = 0, False
    while not last:
        paths = spark.read.parquet(f"{folder}/nodes/round={done}").where("path is not null").select("path", "words", "stats")
        size = paths.agg(F.count("*").alias("n"), F.sum(F.length("path") / TURN_BYTES + 1).alias("turns")).first()
        last = size.n <= 8 or size.turns <= 4 * SLICE_TURNS
        dealt = paths.coalesce(1) if last else paths.repartitionByRange(int(size.turns // (4 * SLICE_TURNS)) + 1, "path")
        done += 1
        (dealt.sortWithinPartitions("path").mapInArrow(_peel_open(last), _SQL)
         .write.parquet(f"{folder}/nodes/round={done}"))
    found = spark.read.parquet(f"{folder}/nodes")
    nodes = found.where("conv_id is not null").select(*_NODE)
    pieces = found.where("end_key is not null").select("end_key", "ids", "first_id")
    ends = (pieces.repartition("end_key").sortWithinPartitions("end_key", "first_id").select("end_key", "ids")
            .mapInArrow(_digest_runs, "end_key binary, digest string"))
    ends.write.parquet(f"{folder}/ends")
    ends = spark.read.parquet(f"{folder}/ends")
    late = nodes.where("key is not null")
    nodes = nodes.where("key is null").unionAll(
        late.join(ends, late.key == ends.end_key, "left")
        .withColumn("ends_sha256", F.coalesce("digest", F.lit(NOTHING))).select(*_NODE))
    parents = late.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    columns = [c for c in _NODE if c not in ("key", "parent_key")]
    return nodes.where("parent_key is null").select(columns).unionAll(
        nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("parent"))
        .select(columns))
