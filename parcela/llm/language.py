"""Language identification by character models with interpolated Kneser-Ney smoothing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.llm.batches import chunks, first_by_hash, map_texts, without
from parcela.llm.exact import content_hash

ORDER = 4
BITS = 12
UNKNOWN = "und"
# scoring takes about 90 bytes of memory for each of text
PART_BYTES = 500_000
_letters: list[np.ndarray] = []


def _letter_codes() -> np.ndarray:
    """12-bit code of each character: its number if small, else folded; 0 for all that aren't letters."""
    if not _letters:
        n = np.arange(0x110000)
        code = np.where(n < 2048, n, 2048 + n % 2048)
        letter = np.fromiter((chr(k).isalpha() for k in range(0x110000)), dtype=bool, count=0x110000)
        _letters.append(np.where(letter, code, 0).astype(np.int64))
    return _letters[0]


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed character 4-grams of all texts in turn, how many each text has, and its number of letters.

    Texts are lower-cased; other signs than letters are one blank between words.
    """
    gap = " " * (ORDER - 1)
    whole = gap + gap.join(t.decode("utf-8", "replace").lower() + " " for t in texts)
    codes = _letter_codes()[np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    sizes = np.fromiter((len(t.decode("utf-8", "replace").lower()) + ORDER for t in texts), np.int64, len(texts))
    doc = np.repeat(np.arange(len(texts)), sizes)
    letter = codes > 0
    first = np.concatenate([[True], doc[1:] != doc[:-1]])
    # of blanks in a row one stays, and none before a text's first word
    seen = np.cumsum(letter)
    before = (seen - letter)[first]
    keep = letter | (np.concatenate([[False], letter[:-1]]) & (seen > before[doc]))
    codes, doc = codes[keep], doc[keep]
    own = np.concatenate([[True], doc[1:] != doc[:-1]]) if len(doc) else np.zeros(0, dtype=bool)
    place = np.arange(len(doc)) - np.maximum.accumulate(np.where(own, np.arange(len(doc)), 0)) if len(doc) else doc
    grams = codes.copy()
    for back in range(1, ORDER):
        grams[back:] |= np.where(place[back:] >= back, codes[:-back], 0) << (BITS * back)
    return grams, np.bincount(doc, minlength=len(texts)), np.bincount(doc[codes > 0], minlength=len(texts))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModel:
    """Per order the sorted n-grams with a log probability per language, and contexts with their log weights."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    unseen: np.ndarray
    limits: np.ndarray | None = None

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each 4-gram's last character given the others, one column per language."""
        out = np.zeros((len(grams), len(self.languages)), dtype=np.float32)
        left = np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            keys, values = self.grams[order - 1]
            wanted = grams[left] & ((1 << (BITS * order)) - 1)
            at, found = _find(keys, wanted)
            out[left[found]] += values[at[found]]
            left, wanted = left[~found], wanted[~found]
            if not len(left):
                return out
            keys, values = self.contexts[order - 1]
            at, found = _find(keys, wanted >> BITS)
            out[left[found]] += values[at[found]]
        out[left] += self.unseen
        return out

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Total log probability per text and language, characters counted, and letters.

        A very long text is scored in parts, each of which starts like a new text.
        """
        if any(len(t) > 2 * PART_BYTES for t in texts):
            parts = [list(chunks(t, PART_BYTES)) for t in texts]
            found = [[sum(x) for x in zip(*[self.score([p]) for p in own])] for own in parts]
            return tuple(np.concatenate(x) for x in zip(*found))
        grams, sizes, letters = _grams(texts)
        if not self.languages:
            return np.zeros((len(texts), 1)), sizes, np.zeros(len(texts), dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        total = np.zeros((len(texts), len(self.languages)))
        some = np.flatnonzero(sizes)
        if len(some):
            total[some] = np.add.reduceat(self.log_probabilities(grams), ends[some], axis=0, dtype=np.float64)
        return total, sizes, letters


def build_model(counts: pd.DataFrame) -> LanguageModel:
    """Interpolated Kneser-Ney models from ``(lang, gram, n)`` counts of character 4-grams."""
    languages = sorted(counts.lang.unique())
    own = []
    for lang in languages:
        part = counts[counts.lang == lang].sort_values("gram")
        levels = [(part.gram.to_numpy(), part.n.to_numpy().astype(np.float64))]
        for order in range(ORDER - 1, 0, -1):
            # lower orders count the different characters that come before
            keys, n = np.unique(levels[0][0] & ((1 << (BITS * order)) - 1), return_counts=True)
            levels.insert(0, (keys, n.astype(np.float64)))
        own.append(levels)
    tables = []
    for levels in own:
        rows = []
        for keys, n in levels:
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)
            contexts, inverse = np.unique(keys >> BITS, return_inverse=True)
            total = np.bincount(inverse, n)
            rows.append((keys, np.maximum(n - discount, 0) / total[inverse], contexts,
                         discount * np.bincount(inverse) / total))
        tables.append(rows)

    def probability(rows: list, order: int, grams: np.ndarray) -> np.ndarray:
        if order == 0:
            return np.full(len(grams), 1 / (1 << BITS))
        keys, share, contexts, weight = rows[order - 1]
        at, found = _find(keys, grams)
        near, known = _find(contexts, grams >> BITS)
        lower = probability(rows, order - 1, grams & ((1 << (BITS * (order - 1))) - 1))
        return np.where(found, share[at], 0) + np.where(known, weight[near], 1) * lower

    grams, contexts = [], []
    for order in range(1, ORDER + 1):
        keys = np.unique(np.concatenate([t[order - 1][0] for t in tables]))
        grams.append((keys, np.log(np.stack([probability(t, order, keys) for t in tables], 1)).astype(np.float32)))
        keys = np.unique(keys >> BITS)
        weights = []
        for t in tables:
            at, found = _find(t[order - 1][2], keys)
            weights.append(np.where(found, t[order - 1][3][at], 1))
        contexts.append((keys, np.log(np.stack(weights, 1)).astype(np.float32)))
    return LanguageModel(languages, grams, contexts, np.full(len(languages), -BITS * np.log(2), dtype=np.float32))


def train(docs: DataFrame, use: Column | None = None, per_language: int = 1500, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on up to ``per_language`` documents of each language, chosen by a hash of their id.

    Rows without a language are left out, and where ``use`` is given, those for which it isn't true.  A fifth of the
    chosen documents sets each language's limit for rejection instead: the mean cross-entropy per character plus
    eight standard deviations, of at least 0.15 each.  Without any text to learn from, the model knows no language and
    takes every text for one without letters.
    """
    rows = docs.where(f"`{lang_col}` is not null").where(F.lit(True) if use is None else use)
    rows = rows.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    chosen = first_by_hash(rows.select("id", "lang"), "lang", per_language)
    picked = rows.join(F.broadcast(chosen.select("id", "k").dropDuplicates(["id"])), "id")

    def count(ids, texts, langs, k):
        names = np.array(langs.to_pylist(), dtype=object)
        out = {"lang": [], "gram": [], "n": []}
        for lang in set(names):
            grams, n = np.unique(_grams([t for t, x in zip(texts, names) if x == lang])[0], return_counts=True)
            out["lang"] += [lang] * len(grams)
            out["gram"].append(grams)
            out["n"].append(n)
        return {"lang": pa.array(out["lang"], pa.string())} | {
            c: pa.array(np.concatenate(out[c]), pa.int64()) for c in ("gram", "n")}

    fit = map_texts(picked.where("k % 5 != 0"), "id", "text", count, "lang string, gram bigint, n bigint", "lang", "k",
                    limit=PART_BYTES)
    counts = fit.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return LanguageModel([], [], [], np.zeros(0), np.zeros(0))
    model = build_model(counts)

    def measure(ids, texts, langs, k):
        total, sizes, _ = model.score(texts)
        own = [model.languages.index(x) if x in model.languages else 0 for x in langs.to_pylist()]
        return {"lang": langs, "bits": pa.array(-total[np.arange(len(own)), own] / np.maximum(sizes, 1)),
                "size": pa.array(sizes, pa.int64())}

    held = map_texts(picked.where("k % 5 = 0"), "id", "text", measure, "lang string, bits double, size bigint", "lang",
                     "k", limit=PART_BYTES)
    spread = {r.lang: r.mean + 8 * max(r.sd or 0, 0.15) for r in held.where("size >= 50").groupBy("lang").agg(
        F.mean("bits").alias("mean"), F.stddev("bits").alias("sd")).collect()}
    model.limits = np.array([spread.get(x, np.inf) for x in model.languages])
    return model


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score, cross_entropy, rejected)`` of every document.

    The language with the lowest cross-entropy per character wins; ``score`` is its probability among the languages.
    A text that is null or has no letter is ``und`` with score 0 and is rejected.  So is one of 50 characters or
    more that its best language explains worse than that language's limit.  Rows with a repeated or null id are judged
    like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(ids, texts):
        model = shared.value
        total, sizes, letters = model.score(texts)
        best, some = total.argmax(1), letters > 0
        top = total[np.arange(len(best)), best]
        entropy = -top / np.maximum(sizes, 1)
        odd = ~some
        if some.any():
            odd |= (sizes >= 50) & (entropy > model.limits[best])
        return {id_col: ids, "lang_pred": [model.languages[b] if s else UNKNOWN for b, s in zip(best, some)],
                "score": pa.array(np.where(some, 1 / np.exp(total - top[:, None]).sum(1), 0)),
                "cross_entropy": pa.array(np.where(some, entropy, np.nan)), "rejected": pa.array(odd)}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, work, f"`{id_col}` {kind}, lang_pred string, score double, "
                                                   "cross_entropy double, rejected boolean", limit=PART_BYTES)


def keep_identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents in a language that the collection's own labels teach, with all their columns.

    Rows that share an id, or have none, are told apart by their text.
    """
    model = train(docs, id_col=id_col, text_col=text_col, lang_col=lang_col)
    digest = content_hash(F.coalesce(docs[text_col], F.lit("")))
    rows = docs.select(F.struct(docs[id_col].alias("id"), digest.alias("digest")).alias("key"), docs[text_col].alias("text"))
    gone = identify(rows, model, "key", "text").where("rejected").select("key.*")
    return without(docs, gone, id=docs[id_col], digest=digest)
