"""Remove word sequences that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.batches import slices
from parcela.llm.hashing import run_hashes, word_hashes
from parcela.session import cut_lineage

FILTER_BITS = 22
# bytes of text that a task hashes at once, at some 40 bytes of memory each
SLICE_BYTES = 250_000


def _starts(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For several texts in one array: where runs of ``length`` words start, and at which word of their text."""
    firsts = np.cumsum(sizes) - sizes
    own = np.arange(int(sizes.sum())) - np.repeat(firsts, sizes)
    at = np.flatnonzero(own + length <= np.repeat(sizes, sizes))
    return at, own[at]


def _masks(hashes: np.ndarray) -> np.ndarray:
    one = np.uint64(1)
    return ((one << (hashes & np.uint64(63))) | (one << ((hashes >> np.uint64(6)) & np.uint64(63)))
            | (one << ((hashes >> np.uint64(12)) & np.uint64(63))))


def _anchor_filter(rows: DataFrame, block: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Filters of the hashes of all reference blocks, and of those blocks that occur more than once.

    Both have ``2 ** bits`` words of 64 bits, whatever the corpus: 64 MB together at 22.
    """
    def index(batches):
        for batch in batches:
            for part in slices(batch, 2, SLICE_BYTES):
                words, sizes = word_hashes(part.column(2).to_pylist())
                at, own = _starts(sizes, block)
                found, n = np.unique(run_hashes(words, block)[at[own % block == 0]], return_counts=True)
                yield pa.RecordBatch.from_pydict({"h": pa.array(found.view(np.int64)), "n": pa.array(n)})

    blocks = rows.mapInArrow(index, "h bigint, n bigint").groupBy("h").agg((F.sum("n") > 1).alias("again"))
    mask = F.expr("shiftleft(1L, cast(h & 63 as int)) | shiftleft(1L, cast(shiftright(h, 6) & 63 as int))"
                  " | shiftleft(1L, cast(shiftright(h, 12) & 63 as int))")
    cells = (blocks.select(F.shiftrightunsigned("h", 64 - bits).cast("int").alias("cell"), mask.alias("m"), "again")
             .groupBy("cell").agg(F.bit_or("m").alias("all"),
                                  F.bit_or(F.when(F.col("again"), F.col("m")).otherwise(0)).alias("twice")))
    out = np.zeros((2, 1 << bits), dtype=np.uint64)
    table = cells.toArrow()
    cell = table.column(0).to_numpy()
    for k in (0, 1):
        out[k, cell] = table.column(k + 1).to_numpy().view(np.uint64)
    return out[0], out[1]


def remove_repeats(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text",
                   filter_bits: int = FILTER_BITS) -> DataFrame:
    """The documents without any ``length`` words in a row that also start elsewhere.

    Returns ``doc``, a struct of all columns but the text, with ``n_words``, ``n_removed`` and ``text``.  Every word goes that is covered by such a window, at each of its places, in the same document too; what is left
    is joined by single spaces.  A null text has no words, and shorter texts than ``length`` words keep them all.
    Rows that repeat an id are documents of their own.

    1. The texts are cut into non-overlapping reference blocks of half a window.  Each window holds a whole one.
    2. Every rolling run of a block's length is looked up among the reference blocks, in a filter of fixed size.
    3. Each hit is extended to all windows that hold it.  Windows are told apart by 96 bits and counted, so that
       exactly those that occur again remain; together they are the maximal repeats.

    The filter only spares windows that can't recur.  It drops nearly all of these up to some tens of millions of
    blocks at 22 bits; past that more windows are counted, and the result is the same.  ``filter_bits`` should grow
    with the executors' memory.
    """
    block = (length + 1) // 2
    kind = docs.schema[id_col].dataType.simpleString()
    whole = docs.select(F.col(id_col).alias("_id"), F.hash(text_col).alias("_tag"),
                        F.coalesce(F.col(text_col).cast("binary"), F.lit(bytearray())).alias("_text"),
                        F.struct(*[docs[c] for c in docs.columns if c != text_col]).alias("doc"))
    rows = whole.drop("doc")
    session = docs.sparkSession.sparkContext
    # mostly zeros while the corpus is small
    anchors = session.broadcast([pa.compress(x.tobytes(), "zstd", asbytes=True) for x in _anchor_filter(rows, block, filter_bits)])
    shift = np.uint64(64 - filter_bits)

    def probe(batches):
        every, twice = (np.frombuffer(pa.decompress(x, 8 << filter_bits, "zstd", asbytes=True), dtype=np.uint64)
                        for x in anchors.value)
        for batch in batches:
            for part in slices(batch, 2, SLICE_BYTES):
                words, sizes = word_hashes(part.column(2).to_pylist())
                at, own = _starts(sizes, block)
                runs = run_hashes(words, block)[at]
                cell, mask = runs >> shift, _masks(runs)
                # a reference block finds itself, so there it takes a second one
                held = np.where(own % block == 0, twice[cell], every[cell]) & mask
                hits = np.zeros(len(words) + 1, dtype=np.int64)
                hits[at + 1] = held == mask
                hits = np.cumsum(hits)
                at, own = _starts(sizes, length)
                near = hits[at + length - block + 1] > hits[at]
                at, own = at[near], own[near]
                doc = np.repeat(np.arange(len(sizes)), sizes)[at]
                yield pa.RecordBatch.from_pydict({
                    "a": pa.array(run_hashes(words, length)[at].view(np.int64)),
                    "b": pa.array((run_hashes(words, length, 1)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    "_id": part.column(0).take(pa.array(doc)), "_tag": part.column(1).take(pa.array(doc)),
                    "at": pa.array(own, pa.int32())})

    windows = rows.mapInArrow(probe, f"a bigint, b int, _id {kind}, _tag int, at int")
    again = cut_lineage(windows.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b"))
    # written before the texts are shuffled, so that the windows' shuffle files are gone by then
    found = cut_lineage(windows.join(again, ["a", "b"]).groupBy("_id", "_tag")
                        .agg(F.collect_set("at").alias("at")).withColumnsRenamed({"_id": "_of", "_tag": "_same"}))

    def cut(batches):
        for batch in batches:
            for part in slices(batch, 1):
                kept, n_words, n_removed = [], [], []
                for text, at in zip(part.column(1).to_pylist(), part.column(2)):
                    words = text.split()
                    n_words.append(len(words))
                    if at.is_valid:
                        edge = np.zeros(len(words) + 1, dtype=np.int64)
                        starts = at.values.to_numpy()
                        np.add.at(edge, starts, 1)
                        np.add.at(edge, starts + length, -1)
                        words = [w for w, gone in zip(words, np.cumsum(edge[:-1]).tolist()) if not gone]
                    n_removed.append(n_words[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_pydict({
                    "doc": part.column(0), "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept).cast(pa.string())})

    joined = whole.join(found, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_tag") == F.col("_same")), "left")
    schema = whole.select("doc").schema.add("n_words", "long").add("n_removed", "long").add("text", "string")
    return joined.select("doc", "_text", "at").mapInArrow(cut, schema)
