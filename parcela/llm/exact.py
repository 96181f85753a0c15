"""Exact deduplication by a 128-bit content hash, with the texts of each group compared."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.llm.batches import without
from parcela.session import cut_lineage


def content_hash(text: Column) -> Column:
    """The 16 bytes of a text's MD5."""
    return F.unhex(F.md5(text))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = False,
                 digest: Callable[[Column], Column] = content_hash, carry: list[str] | None = None) -> DataFrame:
    """Group equal texts: ``(doc_id, digest, keep_id, group_size, kept)``, one row per input row.

    ``carry`` names further columns of ``docs`` to return.

    The row with the smallest id of a group stays, or the largest with ``keep_largest``.  Null texts equal empty
    ones.  Rows that repeat an id and its text can't be told apart: all of them are kept or none.  A null id stays
    only where its group has no other.

    Each task first reduces a hash to one row with its smallest and largest text, so a group of any size sends a
    row per task.  The two texts differ only if different texts share a hash; such groups are then regrouped by
    the texts themselves.
    """
    text, carry = F.coalesce(F.col(text_col), F.lit("")), carry or []
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), digest(text).alias("_hash"),
                       *carry)
    best = F.max("_id") if keep_largest else F.min("_id")
    groups = cut_lineage(rows.groupBy("_hash").agg(
        F.count("*").alias("_size"), best.alias("_keep"), (F.min("_text") != F.max("_text")).alias("_mixed"))
        .where("_size > 1"))
    clean, mixed = groups.where("not _mixed").drop("_mixed"), groups.where("_mixed").select("_hash")

    def labelled(part: DataFrame) -> DataFrame:
        keep = F.coalesce("_keep", "_id")
        return part.select(F.col("_id").alias(id_col), F.col("_hash").alias("digest"), keep.alias("keep_id"),
                           F.coalesce("_size", F.lit(1).cast("bigint")).alias("group_size"),
                           keep.eqNullSafe(F.col("_id")).alias("kept"), *carry)

    if mixed.isEmpty():
        return labelled(rows.drop("_text").join(clean, "_hash", "left"))
    shared = rows.join(mixed, "_hash", "left_semi")
    by_text = cut_lineage(shared.groupBy("_hash", "_text").agg(F.count("*").alias("_size"), best.alias("_keep")))
    return labelled(rows.join(mixed, "_hash", "left_anti").drop("_text").join(clean, "_hash", "left")).unionByName(
        labelled(shared.join(by_text, ["_hash", "_text"])))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep_largest: bool = False) -> DataFrame:
    """The documents without exact copies, with all their columns."""
    gone = exact_groups(docs, id_col, text_col, keep_largest).where("not kept").withColumnRenamed(id_col, "id")
    return without(docs, gone, id=docs[id_col], digest=content_hash(F.coalesce(docs[text_col], F.lit(""))))
