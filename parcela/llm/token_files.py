"""Token-id files: documents' ids in canonical Huffman code, readable in independent blocks.

A data set is a folder with two Parquet tables, so that any store Spark writes to will do and a lost task is
simply written again:

* ``code``: one row per id with its code length.  The code is canonical, so the lengths are all it takes.
* ``blocks``: one row per document, in ascending id order over the files: ``part`` and ``start`` (number of the
  part, and of ids before the document in it), ``n_tokens``, ``bits`` (the codes, first bit highest) and
  ``checkpoints`` (bit offset of every 256th id, as little-endian unsigned 32-bit integers).
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.llm import bpe
from parcela.llm.batches import map_texts, slices

LONGEST = 16
EVERY = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code length of each id, at most ``longest`` bits; 0 for ids that never occur (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of more than {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    own = counts[used].astype(np.float64)
    levels, weights = [], own
    for _ in range(longest - 1):
        even = len(weights) // 2 * 2
        packages = weights[0:even:2] + weights[1:even:2]
        both = np.concatenate([own, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(own))
        weights = both[order]
    take = 2 * len(used) - 2
    for single in reversed(levels):
        n = int(single[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    lengths[used[:take]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(codes, order)``: codes count upwards through the ids ordered by length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = np.int64(1) << (LONGEST - lengths[order].astype(np.int64))
    left = np.cumsum(steps) - steps
    codes = np.zeros(len(lengths), dtype=np.int64)
    codes[order] = left >> (LONGEST - lengths[order].astype(np.int64))
    return codes, order


def pack_bits(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray, lengths: np.ndarray):
    """Codes of several documents' ids, each from a fresh byte: ``(buffer, byte starts, bit position of each id)``."""
    width = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(width)])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    bits = ends[edges[1:]] - ends[edges[:-1]]
    starts = np.concatenate([[0], np.cumsum((bits + 7) // 8)])
    at = ends[:-1] + np.repeat(starts[:-1] * 8 - ends[edges[:-1]], sizes)
    value = codes[ids] << (24 - width - (at & 7))
    out = np.zeros(int(starts[-1]) + 3, dtype=np.float64)
    for k in range(3):
        # bits never overlap, so that adding is setting
        out += np.bincount((at >> 3) + k, weights=(value >> (16 - 8 * k)) & 255, minlength=len(out))
    return out.astype(np.uint8), starts, at


def unpack_bits(buffer: np.ndarray, at: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode ``counts[k]`` (1 to 256) ids from each bit position ``at[k]``, all blocks side by side."""
    _, order = canonical_codes(lengths)
    table = np.repeat(order, np.int64(1) << (LONGEST - lengths[order].astype(np.int64))).astype(np.uint32)
    table = np.concatenate([table, np.zeros((1 << LONGEST) - len(table), dtype=np.uint32)])
    padded = np.concatenate([buffer, np.zeros(4, dtype=np.uint8)]).astype(np.uint32)
    window = (padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]
    out = np.zeros(int(counts.sum()), dtype=np.uint32)
    first = np.cumsum(counts) - counts
    rank = np.argsort(-counts, kind="stable")
    at, first, waiting = at[rank].copy(), first[rank], -counts[rank]
    for k in range(int(counts.max(initial=0))):
        n = int(np.searchsorted(waiting, -k, side="left"))
        here = at[:n]
        found = table[(window[here >> 3] >> (8 - (here & 7)).astype(np.uint32)) & 0xFFFF]
        out[first[:n] + k] = found
        at[:n] += lengths[found]
    return out


def write_token_files(encoded: DataFrame, folder: str, id_col: str = "doc_id") -> None:
    """Write ``(doc_id, ids)`` rows (ids as little-endian unsigned 32-bit integers) as a new data set in ``folder``.

    Null ids count as none.  Rows with equal ids of documents lie side by side in any order, null ones first.
    """
    kind = encoded.schema[id_col].dataType.simpleString()
    rows = encoded.select(F.col(id_col).alias("_id"), F.coalesce("ids", F.lit(bytearray())).alias("ids"))

    def halve(batches):
        for batch in batches:
            for part in slices(batch):
                yield narrow(part.column(0), part.column(1).to_pylist())

    _write(rows.mapInArrow(halve, f"_id {kind}, narrow boolean, ids binary"), folder, id_col)


def write_texts(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> None:
    """Encode texts, close each with ``end_id`` if given, and write them as a new data set in ``folder``."""
    end = b"" if end_id is None else end_id.to_bytes(4, "little")
    kind = docs.schema[id_col].dataType.simpleString()
    _write(map_texts(docs, id_col, text_col,
                     lambda ids, texts: narrow(ids, [x + end for x in bpe.load(tokenizer).encode(texts)]),
                     f"_id {kind}, narrow boolean, ids binary"), folder, id_col)


def narrow(ids: pa.Array, tokens: list[bytes]) -> pa.RecordBatch:
    """Documents' ids in two bytes each where all are below 65,536: half the room until the counts are known."""
    own = [np.frombuffer(x, dtype="<u4") for x in tokens]
    small = [bool(len(x) == 0 or x.max() < 65536) for x in own]
    return pa.RecordBatch.from_pydict({
        "_id": ids, "narrow": small, "ids": [(x.astype("<u2") if n else x).tobytes() for x, n in zip(own, small)]})


def _write(rows: DataFrame, folder: str, id_col: str) -> None:
    spark, kind = rows.sparkSession, rows.schema["_id"].dataType.simpleString()
    waiting = folder.rstrip("/") + "/waiting"
    rows.write.option("compression", "zstd").parquet(waiting)
    rows = spark.read.parquet(waiting)

    def widen(batch) -> list[np.ndarray]:
        return [np.frombuffer(x, dtype="<u2" if n else "<u4")
                for x, n in zip(batch.column(2).to_pylist(), batch.column(1).to_pylist())]

    def count(batches):
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, 2, 1_000_000):
                own = np.bincount(np.concatenate(widen(part)))
                if len(own) > len(total):
                    total = np.concatenate([total, np.zeros(len(own) - len(total), dtype=np.int64)])
                total[:len(own)] += own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    found = rows.mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found.id.max()) + 1 if len(found) else 1, dtype=np.int64)
    counts[found.id] = found.n
    lengths = code_lengths(counts)
    codes, _ = canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(k), int(lengths[k])) for k in used], "id bigint, bits int").coalesce(1).write.parquet(
        folder.rstrip("/") + "/code")

    def squeeze(batches):
        number, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, 2, 1_000_000):
                ids = widen(part)
                sizes = np.array([len(x) for x in ids], dtype=np.int64)
                buffer, starts, at = pack_bits(np.concatenate(ids), sizes, codes, lengths)
                edges = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_pydict({
                    id_col: part.column(0), "n_tokens": pa.array(sizes),
                    "bits": [buffer[a:b].tobytes() for a, b in zip(starts, starts[1:])],
                    "checkpoints": [(at[a:b:EVERY] - 8 * s).astype("<u4").tobytes()
                                    for a, b, s in zip(edges, edges[1:], starts)],
                    "part": pa.array(np.full(len(sizes), number), pa.int32()), "start": pa.array(done + edges[:-1])})
                done += int(edges[-1])

    (rows.repartitionByRange("_id").sortWithinPartitions("_id")
     .mapInArrow(squeeze, f"`{id_col}` {kind}, n_tokens bigint, bits binary, checkpoints binary, part int, start bigint")
     .write.option("compression", "none").parquet(folder.rstrip("/") + "/blocks"))


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id", digest: bool = False) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of a data set; ``start`` counts the ids of all documents before it.

    With ``digest`` the last column is ``ids_crc32``, the CRC-32 of the ids, so that they stay in the task.
    """
    code = spark.read.parquet(folder.rstrip("/") + "/code").toPandas()
    lengths = np.zeros(int(code.id.max()) + 1 if len(code) else 1, dtype=np.uint8)
    lengths[code.id] = code.bits
    blocks = spark.read.parquet(folder.rstrip("/") + "/blocks")
    totals = dict(blocks.groupBy("part").agg(F.sum("n_tokens")).collect())
    before, done = {}, 0
    for part in sorted(totals):
        before[part], done = done, done + totals[part]

    def work(batches):
        for batch in batches:
            for part in slices(batch, 4, 1_000_000):
                sizes = part.column(1).to_numpy()
                bits = part.column(4).to_pylist()
                begins = np.cumsum([0, *map(len, bits)])
                marks = [np.frombuffer(x, dtype="<u4").astype(np.int64) + 8 * b
                         for x, b in zip(part.column(5).to_pylist(), begins)]
                many = np.array([len(x) for x in marks], dtype=np.int64)
                at = np.concatenate(marks)
                counts = np.full(len(at), EVERY, dtype=np.int64)
                last = np.cumsum(many)[many > 0] - 1
                counts[last] = (sizes[many > 0] - 1) % EVERY + 1
                ids = unpack_bits(np.frombuffer(b"".join(bits), dtype=np.uint8), at, counts, lengths).astype("<u4")
                ends = np.cumsum(sizes)
                own = [ids[b - n:b].tobytes() for b, n in zip(ends, sizes)]
                starts = part.column(3).to_numpy() + np.array([before[p] for p in part.column(2).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(starts, pa.int64()), part.column(1),
                     pa.array([zlib.crc32(x) for x in own], pa.int64()) if digest else pa.array(own, pa.binary())],
                    names=[id_col, "start", "n_tokens", "ids_crc32" if digest else "ids"])

    kind = blocks.schema[id_col].dataType.simpleString()
    return blocks.select(id_col, "n_tokens", "part", "start", "bits", "checkpoints").mapInArrow(
        work, f"`{id_col}` {kind}, start bigint, n_tokens bigint, " + ("ids_crc32 bigint" if digest else "ids binary"))
