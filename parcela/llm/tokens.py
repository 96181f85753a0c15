"""Token ids of documents: encoding, decoding and their digests."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame

from parcela.llm import bpe
from parcela.llm.batches import map_texts


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every document: ``(doc_id, n_tokens, ids)``, ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is a word-level BPE file that every executor can read.  A null or blank text has no ids.  Rows
    with a repeated or null ``doc_id`` are encoded like any other.
    """
    def work(ids, texts):
        out = bpe.load(tokenizer).encode(texts)
        return {id_col: ids, "n_tokens": pa.array([len(x) // 4 for x in out], pa.int64()), "ids": out}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, work, f"`{id_col}` {kind}, n_tokens bigint, ids binary")


def decode(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """Text of encoded documents: ``(doc_id, text)``; tokens are joined by spaces, no ids give an empty text."""
    def work(ids, packed):
        return {id_col: ids, "text": [bpe.load(tokenizer).decode(x).decode("utf-8", "replace") for x in packed]}

    kind = encoded.schema[id_col].dataType.simpleString()
    return map_texts(encoded, id_col, "ids", work, f"`{id_col}` {kind}, text string")


def token_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count and SHA-256 of every document's ids, and SHA-256 of the text that they decode to.

    Encodes and decodes in one pass, so that neither ids nor decoded texts leave the task.
    """
    def work(ids, texts):
        coder = bpe.load(tokenizer)
        out = coder.encode(texts)
        return {id_col: ids, "n_tokens": pa.array([len(x) // 4 for x in out], pa.int64()),
                "ids_sha256": [hashlib.sha256(x).hexdigest() for x in out],
                "decoded_sha256": [hashlib.sha256(coder.decode(x)).hexdigest() for x in out]}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, work,
                     f"`{id_col}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
