"""Streaming upsert of listing snapshots into a keyed table that survives restarts.

Raw listing files are consumed with Structured Streaming.  Each micro-batch
is validated; bad rows go to a quarantine folder, and the latest good
version of each listing in the batch goes to a change folder named after the
batch id.  A replayed batch (after a failure between the write and the offset
commit) finds its committed folders and skips them, so it is idempotent; a
try cut short leaves an uncommitted attempt folder that readers ignore; the
query checkpoint makes a restart resume at the first unprocessed file.  The
keyed table is the per-key maximum by recency, so the order in which batches
arrive, late rows included, does not matter.

Every ``compact_every`` batches the newest compacted base and the change
folders after it are folded into a new base (``base/upto=<batch>``), written
once like a batch.  Readers take the newest committed base and only the
change folders after it, so a read does not grow with the stream's history.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.operators.listings import normalized_sample, recency_key, split_valid
from parcela.sources.tables import SCHEMAS, file_system, path_exists

KEYED_COLUMNS = ["property_id", "sample", "price", "published_at", "ingested_at"]


def _latest(df: DataFrame) -> DataFrame:
    rest = [c for c in KEYED_COLUMNS if c != "property_id"]
    best = F.max(F.struct(recency_key().alias("k"), F.struct(*rest).alias("row"))).alias("b")
    return df.groupBy("property_id").agg(best).select("property_id", "b.row.*").select(*KEYED_COLUMNS)


def _committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The committed ``attempt=...`` folder under ``path``, or None."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("attempt=") and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def _write_once(df: DataFrame, path: str) -> None:
    """Write a batch folder unless it is committed already: a replayed batch holds the same rows, so it is skipped.

    Every try writes a fresh ``attempt=<id>`` folder under ``path``; one left
    by a crash mid-write holds only hidden temporary files, so readers see
    nothing of it and nothing has to be removed.
    """
    if _committed_attempt(df.sparkSession, path) is None:
        df.write.parquet(f"{path}/attempt={uuid.uuid4().hex}")


def apply_batch(batch: DataFrame, batch_id: int, table_dir: str, compact_every: int = 10) -> None:
    """Write one micro-batch: quarantined rows and the batch's latest good row per listing; compact on schedule."""
    good, bad = split_valid(batch)
    _write_once(bad, f"{table_dir}/quarantine/batch={batch_id}")
    changes = _latest(good.withColumn("sample", normalized_sample()).select(*KEYED_COLUMNS))
    _write_once(changes, f"{table_dir}/changes/batch={batch_id}")
    if compact_every and (batch_id + 1) % compact_every == 0:
        _write_once(_keyed(batch.sparkSession, table_dir, upto=batch_id), f"{table_dir}/base/upto={batch_id}")


def run_upsert_stream(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1, compact_every: int = 10):
    """Upsert every listing file available at ``source`` (a folder or glob) and stop; safe to rerun after a crash."""
    return consume_listings(spark, source, checkpoint_dir, lambda df, bid: apply_batch(df, bid, table_dir, compact_every),
                            files_per_batch)


def consume_listings(spark: SparkSession, source: str, checkpoint_dir: str, apply: Callable[[DataFrame, int], None],
                     files_per_batch: int = 1):
    """Hand every listing file at ``source`` that the checkpoint doesn't know yet to ``apply``, batch by batch."""
    stream = (spark.readStream.schema(SCHEMAS["listings"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    q = (stream.writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


_CHANGE_SCHEMA = ("property_id string, sample string, price double, published_at timestamp_ntz, "
                  "ingested_at timestamp_ntz")


def _newest_base(spark: SparkSession, table_dir: str, upto: int | None = None) -> tuple[int, str] | None:
    """(batch id, folder) of the newest committed base, at most ``upto`` when given, or None."""
    fs, p = file_system(spark, f"{table_dir}/base")
    if not fs.exists(p):
        return None
    ids = sorted(int(st.getPath().getName()[len("upto="):]) for st in fs.listStatus(p)
                 if st.isDirectory() and st.getPath().getName().startswith("upto="))
    for i in reversed(ids):
        if upto is None or i <= upto:
            path = _committed_attempt(spark, f"{table_dir}/base/upto={i}")
            if path is not None:
                return i, path
    return None


def _keyed(spark: SparkSession, table_dir: str, upto: int | None = None, schema: str = _CHANGE_SCHEMA,
           latest: Callable[[DataFrame], DataFrame] = _latest) -> DataFrame:
    """Latest row per property_id, as ``latest`` picks it, over the batches up to ``upto`` (all when None)."""
    base = _newest_base(spark, table_dir, None if upto is None else upto - 1)
    changes = spark.read.schema(schema + ", batch bigint, attempt string").parquet(f"{table_dir}/changes")
    if base is not None:
        changes = changes.filter(F.col("batch") > base[0])
    if upto is not None:
        changes = changes.filter(F.col("batch") <= upto)
    rows = changes.drop("batch", "attempt")
    if base is not None:
        rows = rows.unionByName(spark.read.schema(schema).parquet(base[1]))
    return latest(rows)


def read_keyed_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table: latest good row per property_id over all applied batches."""
    return _keyed(spark, table_dir)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantined rows of every applied batch, with their batch id and reason."""
    return spark.read.parquet(f"{table_dir}/quarantine").drop("attempt")
