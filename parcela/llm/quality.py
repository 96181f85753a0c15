"""Text quality by the votes of the nearest labelled documents in a latent-semantic space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.llm.batches import first_by_hash, map_texts
from parcela.llm.hashing import word_hashes

BINS = 1024
_WORD_BINS = 8


def _sign_classes() -> np.ndarray:
    """Letters by case, digits and blanks are one class each, every other ASCII sign is its own."""
    out = np.zeros(256, dtype=np.int64)
    for b in range(128):
        c = chr(b)
        out[b] = 1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 5 if c == "\n" else 4 if c.isspace() else 6 + b
    out[128:] = 1
    return out


_CLASSES = _sign_classes()


def term_counts(texts: list[bytes]) -> np.ndarray:
    """Counts of hashed terms per text: trigrams of sign classes, and words that repeat the one before.

    The terms describe how a text is written, not what about, so they carry over between languages.
    """
    out = np.zeros((len(texts), BINS), dtype=np.float32)
    data = _CLASSES[np.frombuffer(b"\n".join(texts) + b"\n\n\n", dtype=np.uint8)]
    grams = (data[:-2] * 134 + data[1:-1]) * 134 + data[2:]
    bins = ((grams * 2654435761) & 0xFFFFFFFF) % (BINS - _WORD_BINS)
    at = 0
    words, sizes = word_hashes(texts)
    word = 0
    for k, text in enumerate(texts):
        out[k, :BINS - _WORD_BINS] = np.bincount(bins[at:at + len(text)], minlength=BINS - _WORD_BINS)
        at += len(text) + 1
        own = words[word:word + sizes[k]]
        word += sizes[k]
        if len(own) > 1:
            same = int((own[1:] == own[:-1]).sum())
            out[k, BINS - 1], out[k, BINS - 2] = 8 * same, 8 * (len(own) - 1 - same)
    return out


@dataclass
class QualityModel:
    """Projection to the latent space, and unit vectors there with their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of term counts; an empty text is the zero vector."""
        share = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * self.weights
        latent = share @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, texts: list[bytes], block: int = 256) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        out = []
        for at in range(0, len(texts), block):
            cosine = self.embed(term_counts(texts[at:at + block])) @ self.vectors.T
            k = min(self.neighbours, cosine.shape[1])
            near = np.argpartition(cosine, -k, axis=1)[:, -k:]
            # squared twice, so that the closest count most
            weight = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(np.float64) ** 4
            total = weight.sum(1)
            votes = (weight * self.labels[near]).sum(1) / np.maximum(total, 1e-12)
            out.append(np.where(total > 0, votes, self.labels.mean()))
        return np.clip(np.concatenate(out), 0, 1) if out else np.zeros(0)


def train(docs: DataFrame, labels: DataFrame, per_label: int = 4000, dimensions: int = 48, neighbours: int = 15,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on up to ``per_label`` documents with label 0 and as many with label 1, chosen by a hash of their id.

    Null labels are left out; of an id with several labels the smallest counts.  Without any
    label every score is one half.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(
        F.min(label_col).cast("int").alias("label"))
    chosen = first_by_hash(known, "label", per_label).select("id", "label")
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def work(ids, texts, label):
        return {"label": label, "terms": [x.tobytes() for x in term_counts(texts)]}

    rows = map_texts(picked, "id", "text", work, "label int, terms binary", "label").toArrow()
    if not rows.num_rows:
        return QualityModel(np.zeros(BINS), np.zeros((BINS, 1)), np.zeros((0, 1)), np.zeros(0), neighbours)
    counts = np.stack([np.frombuffer(x.as_py(), dtype=np.float32) for x in rows.column("terms")])
    found = (counts > 0).sum(0)
    weights = np.log((1 + len(counts)) / (1 + found)).astype(np.float32) + 1
    share = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * weights
    _, axes = np.linalg.eigh(share.T @ share)
    model = QualityModel(weights, np.ascontiguousarray(axes[:, -dimensions:]), np.zeros(0),
                         rows.column("label").to_numpy().astype(np.float64), neighbours)
    model.vectors = model.embed(counts)
    return model


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` of every document, 0 to 1; an empty or null text gets the share of label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col,
                     lambda ids, texts: {id_col: ids, "score": pa.array(shared.value.score(texts), pa.float64())},
                     f"`{id_col}` {kind}, score double")
