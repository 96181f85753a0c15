"""Pack token sequences of documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcela.llm import bpe
from parcela.llm.batches import map_texts
from parcela.session import cut_lineage


def pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids with ``end_id``, cut every ``capacity``.

    A null or blank text is one piece that holds the end id alone.
    """
    end, size = end_id.to_bytes(4, "little"), 4 * capacity

    def work(ids, texts):
        out = [x + end for x in bpe.load(tokenizer).encode(texts)]
        of = [k for k, x in enumerate(out) for _ in range(0, len(x), size)]
        at = [s for x in out for s in range(0, len(x), size)]
        parts = [out[k][s:s + size] for k, s in zip(of, at)]
        return {id_col: ids.take(pa.array(of)), "piece": pa.array([s // size for s in at], pa.int32()),
                "start": pa.array([s // 4 for s in at], pa.int64()),
                "length": pa.array([len(p) // 4 for p in parts], pa.int64()),
                "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64())}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, work,
                     f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def plan_bins(counts: np.ndarray) -> np.ndarray:
    """Place ``counts[n]`` pieces of each length n into bins of capacity ``len(counts) - 1``.

    Returns rows ``(length, first, bin, offset)``: pieces of that length from number ``first`` on go to the bins
    from ``bin`` on, one each, at ``offset``; rows are ordered by length and first.

    Pieces above a third of the capacity go first: from the longest down, each is paired with the longest other
    such piece that fits, so that a bin holds two of them at most.  The shorter pieces then fill the smallest gap
    that takes them, longest first.  All pieces of a length are handled together, so the work follows the
    capacity and not the number of pieces.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    used = np.zeros(capacity + 1, dtype=np.int64)
    gaps: dict[int, list[list[int]]] = {}
    plan, bins = [], 0

    def put(length: int, n: int, first_bin: int, offset: int) -> None:
        plan.append((length, int(used[length]), first_bin, offset))
        used[length] += n
        left[length] -= n

    def free(gap: int, first_bin: int, n: int) -> None:
        if gap:
            gaps.setdefault(gap, []).append([first_bin, n])

    third = capacity // 3
    for length in range(capacity, third, -1):
        while left[length]:
            fits = np.flatnonzero(left[third + 1:min(length, capacity - length) + 1]) + third + 1
            other = int(fits[-1]) if len(fits) else 0
            if other == length and left[length] == 1:
                other = int(fits[-2]) if len(fits) > 1 else 0
            n = int(left[length] // 2 if other == length else min(left[length], left[other]) if other else left[length])
            put(length, n, bins, 0)
            if other:
                put(other, n, bins, length)
            free(capacity - length - other, bins, n)
            bins += n
    for length in range(min(third, capacity), 0, -1):
        while left[length]:
            gap = min((g for g in gaps if g >= length), default=0)
            if not gap:
                n = math.ceil(int(left[length]) / (capacity // length))
                gap, bins = capacity, bins + n
                free(gap, bins - n, n)
            span = gaps[gap][-1]
            n = min(int(left[length]), span[1])
            span[1] -= n
            put(length, n, span[0] + span[1], capacity - gap)
            if not span[1]:
                gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
            free(gap - length, span[0] + span[1], n)
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 4)


def place(parts: DataFrame, keys: list[str], capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, whose ``length`` is 1 to ``capacity``.

    ``keys`` tell pieces apart.  Pieces of a length are interchangeable, so the driver plans on the number of
    pieces per length alone, at most ``capacity`` numbers.  Each piece is then numbered within its length.  The
    numbering runs in hashed sections whose number grows with the square root of the pieces, so that a length
    that most pieces share is spread out.
    """
    n = parts.count()
    sections = max(1, math.isqrt(n))
    parts = parts.withColumn("_section", F.pmod(F.xxhash64(*keys), F.lit(sections)))
    sizes = cut_lineage(parts.groupBy("length", "_section").agg(F.count("*").alias("_n")))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        counts[row.length] = row.n
    plan = plan_bins(counts)
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_section")) - F.col("_n")
    starts = cut_lineage(sizes.select("length", "_section", before.alias("_before")))
    within = F.row_number().over(Window.partitionBy("length", "_section").orderBy(*keys)) - 1
    numbered = parts.withColumn("_within", within).join(starts, ["length", "_section"])
    names = [c for c in parts.columns if c != "_section"]
    numbered = numbered.select(*names, (F.col("_before") + F.col("_within")).alias("_number"))
    bits = 44
    firsts = (plan[:, 0] << bits) + plan[:, 1]

    def work(batches):
        for batch in batches:
            length, number = (batch.column(k).to_numpy() for k in (names.index("length"), len(names)))
            k = np.searchsorted(firsts, (length << bits) + number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(plan[k, 2] + number - plan[k, 1]), pa.array(plan[k, 3])],
                names=[*names, "sequence_id", "offset"])

    schema = numbered.select(*names).schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(work, schema)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Encode documents and pack them: the columns of :func:`pieces` with ``sequence_id`` and ``offset``."""
    parts = cut_lineage(pieces(docs, tokenizer, end_id, capacity, id_col, text_col))
    return place(parts, [id_col, "piece", "ids_crc32"], capacity)
