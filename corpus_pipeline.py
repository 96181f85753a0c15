"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder of the tables)`` and returns the documents it keeps; the last returns the
packed pieces.  Stages are written before the next one starts, so a restart or a lost executor repeats one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.llm import exact, language, packing, repeats, simhash
from parcela.llm.queries import word_tokenizer
from parcela.session import scratch_path


def identified_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those in none of the known languages."""
    return language.keep_identified(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    return exact.drop_exact_copies(docs, keep_largest=True)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are at most two bits apart."""
    return simhash.drop_near_copies(docs, shingle=3, max_bits=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut 35-word passages that occur again; other documents keep their text as it was."""
    found = repeats.remove_repeats(docs.withColumn("before", F.col("text")))
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("doc.before"))
    size = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("doc.n_chars"))
    new = {"text": text, "n_chars": size.cast(docs.schema["n_chars"].dataType)}
    return found.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2,048 tokens."""
    return packing.pack(docs, word_tokenizer())


STAGES = [
    ("language", identified_languages),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``root``."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
