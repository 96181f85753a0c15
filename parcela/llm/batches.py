"""Run NumPy or Python work over documents in bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcela.session import scratch_path

SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, column: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose values in ``column`` take about ``limit`` bytes; a longer one is alone."""
    if not batch.num_rows:
        return
    sizes = np.array(batch.column(column).cast(pa.large_binary()).fill_null(b"").buffers()[1], copy=False)
    ends = sizes.view(np.int64)[1:batch.num_rows + 1]
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def chunks(text: bytes, limit: int) -> Iterator[bytes]:
    """Cut a long text into parts of about ``limit`` bytes, after a blank or else between two characters."""
    at = 0
    while len(text) - at > limit:
        to = text.rfind(b" ", at + limit // 2, at + limit) + 1
        if not to:
            to = at + limit
            while text[to] & 0xC0 == 0x80 and to > at + limit - 4:
                to -= 1
        yield text[at:to]
        at = to
    yield text[at:]


def map_texts(docs: DataFrame, id_col: str, text_col: str, work: Callable[..., dict | pa.RecordBatch], schema: str,
              *others: str, limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``work(ids, texts)`` to slices of documents and return its columns, named as in ``schema``.

    A slice holds about ``limit`` bytes of text, or one longer text.

    ``texts`` holds bytes, empty where the text is null.  Only the two named columns are read, and ``others``,
    which ``work`` gets as further Arrow arrays.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(bytearray())).alias("_text"),
                       *[F.col(c).alias(f"_other{k}") for k, c in enumerate(others)])

    def run(batches):
        for batch in batches:
            for part in slices(batch, limit=limit):
                out = work(part.column(0), part.column(1).to_pylist(), *part.columns[2:])
                yield out if isinstance(out, pa.RecordBatch) else pa.RecordBatch.from_pydict(out)

    return rows.mapInArrow(run, schema)


def without(docs: DataFrame, gone: DataFrame, **keys) -> DataFrame:
    """``docs`` without the rows whose ``keys`` (expressions by column of ``gone``) are in ``gone``; null is a value.

    ``gone`` is written first, so that Spark knows its size and shuffles the documents only if it is large.
    """
    folder = scratch_path(docs.sparkSession, "gone")
    gone.select(*[F.col(k).alias(f"_gone_{k}") for k in keys]).distinct().write.parquet(folder)
    left = docs.sparkSession.read.parquet(folder)
    same = F.lit(True)
    for k, value in keys.items():
        same = same & value.eqNullSafe(left[f"_gone_{k}"])
    return docs.join(left, same, "left_anti")


def first_by_hash(rows: DataFrame, group: str, n: int) -> DataFrame:
    """The ``n`` rows of each ``group`` whose ``id`` hashes lowest, with their place ``k`` from 1.

    The range of hashes is cut into 1,024 parts whose rows are counted first.  Only the parts that hold the first
    ``n`` rows are then ranked, each on its own, so that no task sorts a whole group.
    """
    order = F.xxhash64("id")
    rows = rows.withColumn("slot", F.struct(F.col(group).alias("group"), F.shiftright(order, 54).alias("part")))
    sizes = rows.groupBy("slot").agg(F.count("*").alias("own"))
    before = F.sum("own").over(Window.partitionBy("slot.group").orderBy("slot.part")) - F.col("own")
    early = sizes.select("slot", before.alias("before")).where(F.col("before") < n)
    place = F.col("before") + F.row_number().over(Window.partitionBy("slot").orderBy(order, "id"))
    return rows.join(early, "slot").withColumn("k", place).where(F.col("k") <= n).drop("slot", "before")
