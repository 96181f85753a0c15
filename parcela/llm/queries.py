"""Corpus jobs with production settings: each takes ``(spark, data folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.llm import (exact, infill, katz, language, mixing, packing, prefixes, quality, repeats, simhash, token_files,
                         tokens, vectors)
from parcela.session import cut_lineage, scratch_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text of every document."""
    return tokens.token_digests(_table(spark, root, "documents"), word_tokenizer())


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids, each closed by id 2, as compressed token files, and read them back."""
    folder = scratch_path(spark, "token-files")
    token_files.write_texts(_table(spark, root, "documents"), folder, word_tokenizer(), end_id=2)
    return token_files.read_token_files(spark, folder, digest=True)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each group of equal texts: the one with the largest id."""
    docs = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    groups = exact.exact_groups(docs.withColumn("sha", F.sha2("text", 256)), keep_largest=True, carry=["sha"])
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it belongs to."""
    found = simhash.simhash_components(_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2,048 tokens."""
    return packing.pack(_table(spark, root, "documents"), word_tokenizer())


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 35-word windows that occur again anywhere."""
    found = repeats.remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _remainder(n: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by models that two thirds of the documents teach."""
    docs = _table(spark, root, "documents")
    model = language.train(docs, use=_remainder(3) != 1)
    return language.identify(docs, model).withColumn("held_out", _remainder(3) == 1).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by labels of four fifths of them."""
    docs = _table(spark, root, "documents")
    model = quality.train(docs, _table(spark, root, "labels").where(_remainder(5) != 0))
    return quality.score(docs, model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Number of near-duplicates of every embedding, and the group it belongs to."""
    return vectors.near_vectors(_table(spark, root, "embeddings"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document, by a model that four fifths of the documents teach."""
    held_out = _remainder(5) == 1
    found = katz.score_texts(_table(spark, root, "documents"), learn=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Tree of the openings that conversations share, each taking some turns from the first of its block of 20."""
    turns = _table(spark, root, "conversations").select("conv_id", "turn", "role", "text")
    return prefixes.prefix_tree(prefixes.with_shared_openings(prefixes.turn_sequences(turns)))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words to take from every document so that the sources share the mix by weights 1, 2, 3, repeating."""
    docs = cut_lineage(_table(spark, root, "documents").select(
        "doc_id", mixing.word_count(F.col("text")).alias("size"), "source"))
    found, sources = mixing.mix(docs, F.array("source"), lambda names: {s: 1 + k % 3 for k, s in enumerate(names)})
    every = found.join(F.broadcast(sources), F.col("source").eqNullSafe(sources.name))
    return every.select("doc_id", "size", "source_size", "target", "taken")


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document cut into prefix, middle and suffix and rearranged, and of what it is restored to."""
    return infill.infill_digests(_table(spark, root, "documents"))
