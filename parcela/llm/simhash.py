"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.batches import map_texts, without
from parcela.llm.graph import connected_components
from parcela.session import cut_lineage


def _fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """64-bit SimHash of each text over shingles of ``shingle`` words, repeats included."""
    out = np.zeros(len(texts), dtype=np.uint64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for k, text in enumerate(texts):
        words = text.lower().split()
        if not words:
            continue
        parts = map(join, zip(*[words[i:] for i in range(shingle)])) if len(words) > shingle else [join(words)]
        hashes = np.fromiter((digest(p, 42) for p in parts), dtype=np.uint64)
        ones = np.zeros(64, dtype=np.int64)
        for at in range(0, len(hashes), 100_000):
            bits = np.unpackbits(hashes[at:at + 100_000].astype(">u8").view(np.uint8)).reshape(-1, 64)
            ones += bits.sum(axis=0, dtype=np.int64)
        out[k] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
    return out


def _segment_counts(prints: np.ndarray) -> np.ndarray:
    """Number of ones in each two-bit segment, packed into the segment's own two bits."""
    return prints - ((prints >> np.uint64(1)) & np.uint64(0x5555555555555555))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, counts)`` of every document.

    A-Z count as lower case; a text of fewer than ``shingle`` words is one shingle, one without words (or null) has
    fingerprint zero.  ``counts`` packs the ones per two-bit segment.
    """
    def work(ids, texts):
        prints = _fingerprints(texts, shingle)
        return {id_col: ids, "fingerprint": pa.array(prints.view(np.int64)),
                "counts": pa.array(_segment_counts(prints).view(np.int64))}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, work, f"`{id_col}` {kind}, fingerprint bigint, counts bigint",
                     limit=500_000)


def _changes(steps: list[int], radius: int) -> list[int]:
    """Up to ``radius`` of the bit changes ``steps`` taken together, as signed numbers."""
    masks = {sum(x) for n in range(radius + 1) for x in combinations(steps, n)}
    return sorted(m - (1 << 64) if m >> 63 else m for m in masks if m < 1 << 64)


# a unit step of one segment's count: 0 and 1 change places, or 1 and 2
COUNT_STEPS = [s << k for k in range(0, 64, 2) for s in (1, 3)]
BIT_STEPS = [1 << k for k in range(64)]


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` between ids of distinct fingerprints that join all those ``max_bits`` or fewer bits apart.

    ``prints`` has one row ``(id, fingerprint, counts)`` per distinct fingerprint; ``max_bits`` is even.

    The Manhattan distance of two vectors of segment counts is a lower bound of the fingerprints' bit distance.
    Two vectors within ``max_bits`` share a grid point half way between them, so a grid join on these points finds
    every vector that has company.  Distinct vectors are joined, of which only a bounded number lies around a grid
    point.  The fingerprints behind them are then tested exactly in the same way with one-bit segments, where the
    two distances agree: fingerprints that share a half-way point are at most ``max_bits`` apart, and each is linked
    to the smallest id around the point.  No step makes all pairs of a dense group.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even")
    radius = max_bits // 2
    steps = F.array(*[F.lit(s).cast("bigint") for s in _changes(COUNT_STEPS, radius)])
    vectors = prints.groupBy("counts").agg(F.count("*").alias("n"))
    company = (vectors.select("counts", "n", F.explode(steps).alias("step"))
               .select("counts", "n", F.col("counts").bitwiseXOR(F.col("step")).alias("point"))
               .groupBy("point").agg(F.sum("n").alias("n"), F.collect_list("counts").alias("counts")).where("n > 1")
               .select(F.explode("counts").alias("counts")).distinct())
    candidates = prints.join(cut_lineage(company), "counts", "left_semi")
    masks = F.array(*[F.lit(m).cast("bigint") for m in _changes(BIT_STEPS, radius)])
    return (candidates.select("id", "fingerprint", F.explode(masks).alias("mask"))
            .select("id", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point"))
            .groupBy("point").agg(F.collect_list("id").alias("ids")).where("size(ids) > 1")
            .select(F.array_min("ids").alias("a"), F.explode("ids").alias("b")).where("a != b").distinct())


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                       max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the smallest id reachable over near fingerprints, one row per row.

    Documents without words have fingerprint zero and are linked like any other.  Rows with a null id get a
    component, but never name one.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    distinct = cut_lineage(prints.groupBy("fingerprint", "counts").agg(F.min(id_col).alias("id")))
    groups = connected_components(near_links(distinct.where("id is not null"), max_bits))
    named = cut_lineage(distinct.join(groups, distinct.id == groups.node, "left")
                        .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     max_bits: int = 2) -> DataFrame:
    """The documents with one of each SimHash component, that with the smallest id, and all their columns."""
    found = simhash_components(docs, id_col, text_col, shingle, max_bits)
    return without(docs, found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("id")), id=docs[id_col])
