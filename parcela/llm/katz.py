"""Word-pair language model with Katz backoff, counted and evaluated in partitioned tables.

Words are those between ASCII blanks, with A-Z in lower case, and each text is closed by an end token, which is also
the history of its first word.  Pairs seen up to five times are discounted after Good-Turing, and what that leaves
goes to the words not seen after the same history, in proportion to their own count, by a weight that makes each
history sum to one.  Every word and every pair has its exact count, however rare.

All occurrences of a pair meet in one section of the texts' tokens, which counts and looks them up at once.  The
commonest words travel as short numbers with counts that every task knows; other words travel as hashes, and all
occurrences of such a word meet in one section, which counts it too.  This saves space and time only: how many words
are common has no effect on the scores.  Pairs that make up much of the texts are counted beforehand, summed within
each slice first; their occurrences are then spread over all sections, so that none holds a crowd.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.llm.batches import map_texts
from parcela.llm.hashing import mix, word_hashes
from parcela.session import scratch_path

# at most 65,534, so that these words and the end token fit into 16 bits
COMMON = 60_000
CUTOFF = 5
SECTION_TOKENS = 400_000
# bytes of text that a task turns into tokens at once, at some 50 bytes of memory each
SLICE_BYTES = 1_000_000
# a pair is spread over all sections if it occurs so often and makes up a ten-thousandth of the common words' tokens
CROWD = 1000
# the highest bit tells a rare word's hash from the number of a common word
RARE = np.uint64(1 << 63)
_ELSEWHERE = 0xFFFF


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and words per text."""
    return word_hashes([t.lower() for t in texts])


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


@dataclass
class Counts:
    """What every task knows: the common words by hash, and their counts with the end token's.

    ``counts`` holds those in the training texts, ``every`` those in all texts.
    """

    words: np.ndarray
    counts: np.ndarray
    every: np.ndarray

    def tokens(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Every token of the texts, as the number of a common word or a rare word's hash, and tokens per text."""
        hashes, sizes = _words(texts)
        at, common = _find(self.words, hashes)
        token = np.where(common, at.astype(np.uint64), hashes | RARE)
        out = np.full(len(token) + len(sizes), len(self.words), dtype=np.uint64)
        inner = np.ones(len(out), dtype=bool)
        inner[np.cumsum(sizes + 1) - 1] = False
        out[inner] = token
        return out, sizes + 1

    def pairs(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every token of the texts with the one before it, and tokens per text."""
        word, sizes = self.tokens(texts)
        # the end of one text is the history of the next one's first word
        return np.concatenate([np.full(1, len(self.words), np.uint64), word[:-1]]), word, sizes


def _count_words(rows: DataFrame, folder: str) -> tuple[Counts, int, int]:
    """The common words, and the number of tokens and of different tokens in the training texts."""
    def count(ids, texts, learn):
        hashes, sizes = _words(texts)
        found, own = np.unique(hashes, return_inverse=True)
        use = np.repeat(np.array(learn.to_pylist(), dtype=bool), sizes)
        return {"word": pa.array(found.view(np.int64)), "n": pa.array(np.bincount(own[use], minlength=len(found)), pa.int64()),
                "every": pa.array(np.bincount(own, minlength=len(found)), pa.int64())}

    (map_texts(rows, "id", "text", count, "word bigint, n bigint, every bigint", "learn", limit=SLICE_BYTES)
     .groupBy("word").agg(F.sum("n").alias("n"), F.sum("every").alias("every")).write.parquet(folder))
    table = rows.sparkSession.read.parquet(folder)
    top = table.orderBy(F.desc("every"), "word").limit(COMMON).toPandas()
    words = top.word.to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    texts, all_texts = rows.where("learn").count(), rows.count()
    sums = table.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("types")).first()
    known = Counts(words[order], np.append(top.n.to_numpy(dtype=np.int64)[order], texts),
                   np.append(top.every.to_numpy(dtype=np.int64)[order], all_texts))
    return known, sums.n + texts, sums.types + 1


def discounts(types: np.ndarray) -> np.ndarray:
    """Katz discount of counts 0 to 5 from the number of pairs seen 1 to 6 times; index 0 is unused.

    Where there are too few pairs for a ratio between zero and one, half a count is taken off instead.
    """
    out = 1 - 0.5 / np.maximum(np.arange(CUTOFF + 1), 1)
    n = np.concatenate([[0], types.astype(float)])
    tail = (CUTOFF + 1) * n[CUTOFF + 1] / n[1] if n[1] else 1.0
    for r in range(1, CUTOFF + 1):
        if n[r] and tail < 1:
            d = ((r + 1) * n[r + 1] / (n[r] * r) - tail) / (1 - tail)
            out[r] = d if 0 < d < 1 else out[r]
    return out


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """64-bit key of each pair of tokens."""
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _crowds(rows: DataFrame, counts, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, counts in the training texts, histories and words of the pairs with ``least`` occurrences, by key.

    Both words of such a pair occur as often, so only pairs of frequent words are counted.  Rare words are left out:
    the common ones all occur more often, so that a rare one makes up a small part of the texts at most.
    """
    def count(ids, texts, learn):
        known = counts.value
        before, word, sizes = known.pairs(texts)
        use = np.repeat(np.array(learn.to_pylist(), dtype=bool), sizes)
        often = np.append(known.every >= least, False)
        last = np.uint64(len(known.every))
        both = often[np.minimum(before, last)] & often[np.minimum(word, last)]
        found, own = np.unique(before[both] << np.uint64(16) | word[both], return_inverse=True)
        return {"pair": pa.array(found.view(np.int64)), "n": pa.array(np.bincount(own[use[both]], minlength=len(found)), pa.int64()),
                "every": pa.array(np.bincount(own, minlength=len(found)), pa.int64())}

    if (counts.value.every >= least).any():
        found = (map_texts(rows, "id", "text", count, "pair bigint, n bigint, every bigint", "learn", limit=SLICE_BYTES).groupBy("pair")
                 .agg(F.sum("n").alias("n"), F.sum("every").alias("every")).where(F.col("every") >= least).toPandas())
        pair, n = found.pair.to_numpy(dtype=np.int64).view(np.uint64), found.n.to_numpy(dtype=np.int64)
    else:
        pair, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    before, word = pair >> np.uint64(16), pair & np.uint64(0xFFFF)
    keys = _pair_keys(before, word)
    order = np.argsort(keys)
    return keys[order], n[order], before[order], word[order]


_SEEN = [f"m{r}" for r in range(1, CUTOFF + 1)]
_TYPES = [f"n{r}" for r in range(1, CUTOFF + 2)]
_PARTS = ", ".join(["id {}", "size bigint", "known bigint", "own double", "value double", *[f"{c} int" for c in _SEEN],
                    "back array<int>", "rare_back array<bigint>", "history bigint", *[f"{c} bigint" for c in _TYPES],
                    "share double"])


def _pairs(rows: DataFrame, counts, crowds, kind: str, sections: int, mass: float) -> DataFrame:
    """Count pairs of tokens and look each one up, section by section.

    A section holds all tokens of its pairs, as packed arrays from every slice of the texts.  It returns what each
    document's tokens add to its scores, and how many pairs each history has by count, with their words' share.
    Pairs in ``crowds`` go to any section and are looked up there; they are left out of the histories.
    """
    def deal(ids, texts, learn):
        before, word, sizes = counts.value.pairs(texts)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        key = np.where(word < RARE, _pair_keys(before, word), word)
        crowd = np.flatnonzero(_find(crowds.value[0], key)[1])
        # runs of neighbours stay together, so that a text is not spread more than needed
        key[crowd] = mix(crowd.astype(np.uint64) >> np.uint64(6))
        section = ((key & np.uint64(0xFFFFFFFF)) * np.uint64(sections) >> np.uint64(32)).astype(np.min_scalar_type(sections))
        order = np.argsort(section, kind="stable")
        before, word, doc = before[order], word[order], doc[order]
        edges = np.concatenate([[0], np.cumsum(np.bincount(section, minlength=sections))])
        use = np.array(learn.to_pylist(), dtype=bool)
        out = {"section": [], "ids": [], "learn": [], "sizes": [], "common": [], "rare": []}
        for k in np.flatnonzero(np.diff(edges)):
            part = slice(edges[k], edges[k + 1])
            some = np.flatnonzero(np.diff(doc[part], prepend=-1))
            both = np.concatenate([before[part], word[part]])
            short = np.where(both < RARE, both, np.uint64(_ELSEWHERE)).astype("<u2")
            out["section"].append(k)
            out["ids"].append(ids.take(pa.array(doc[part][some])).to_pylist())
            out["learn"].append(use[doc[part][some]].tobytes())
            out["sizes"].append(np.diff(some, append=len(both) // 2).astype("<u4").tobytes())
            out["common"].append(pa.compress(short.view(np.uint8).reshape(-1, 2).T.tobytes(), "zstd", asbytes=True))
            out["rare"].append(both[both >= RARE].astype("<u8").tobytes())
        return {"section": pa.array(out["section"], pa.int32()), "ids": pa.array(out["ids"], pa.list_(ids.type))} | {
            c: pa.array(out[c], pa.binary()) for c in ("learn", "sizes", "common", "rare")}

    def unpack(table: pa.Table):
        before, word, doc, learn, start = [], [], [], [], 0
        for flags, sizes, common, rare in zip(*(table.column(c).to_pylist() for c in ("learn", "sizes", "common", "rare"))):
            sizes = np.frombuffer(sizes, dtype="<u4")
            n = int(sizes.sum())
            planes = np.frombuffer(pa.decompress(common, 4 * n, "zstd", asbytes=True), dtype=np.uint8)
            both = np.ascontiguousarray(planes.reshape(2, -1).T).view("<u2")[:, 0].astype(np.uint64)
            both[both == _ELSEWHERE] = np.frombuffer(rare, dtype="<u8")
            before.append(both[:n])
            word.append(both[n:])
            doc.append(np.repeat(np.arange(start, start + len(sizes), dtype=np.uint32), sizes))
            learn.append(np.frombuffer(flags, dtype=bool))
            start += len(sizes)
        return *(np.concatenate(x) for x in (before, word, doc, learn)), start

    def lists(values: np.ndarray, doc: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
        order = np.argsort(doc, kind="stable")
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[order], np.arange(n + 1)), pa.int32()),
                                        pa.array(values[order].view(np.int64), kind))

    def evaluate(table: pa.Table) -> pa.Table:
        before, word, doc, learn, n = unpack(table)
        use = learn[doc]
        rare = word >= RARE
        times = np.zeros(len(word), dtype=np.int64)
        times[~rare] = counts.value.counts[word[~rare]]
        _, own = np.unique(word[rare], return_inverse=True)
        times[rare] = np.bincount(own[use[rare]], minlength=len(own))[own]
        keys, first, own = np.unique(_pair_keys(before, word), return_index=True, return_inverse=True)
        at, crowd = _find(crowds.value[0], keys)
        seen = np.bincount(own[use], minlength=len(first))
        seen[crowd] = crowds.value[1][at[crowd]]
        count = seen[own]
        alone = np.log10(times + 0.5)
        value = np.where(count > 0, np.log10(np.maximum(count, 1)), alone - math.log10(mass))
        new = count == 0
        common, other = new & (before < RARE), new & (before >= RARE)
        out = {"id": pa.concat_arrays([c.flatten() for c in table.column("ids").chunks]),
               "size": pa.array(np.bincount(doc, minlength=n), pa.int64()),
               "known": pa.array(np.bincount(doc[times > 0], minlength=n), pa.int64()),
               "own": pa.array(np.bincount(doc, alone, n)), "value": pa.array(np.bincount(doc, value, n)),
               "back": lists(before[common], doc[common], n, pa.int32()),
               "rare_back": lists(before[other], doc[other], n, pa.int64())}
        for r, c in enumerate(_SEEN, 1):
            out[c] = pa.array(np.bincount(doc[count == r], minlength=n), pa.int32())
        first, seen = (x[(seen > 0) & ~crowd] for x in (first, seen))
        some, own = np.unique(before[first], return_inverse=True)
        stats = {"history": pa.array(some.view(np.int64))}
        for r, c in enumerate(_TYPES, 1):
            stats[c] = pa.array(np.bincount(own[seen == r], minlength=len(some)), pa.int64())
        stats["share"] = pa.array(np.bincount(own, (times[first] + 0.5) / mass, len(some)), pa.float64())
        both = pa.concat_tables([pa.table(out), pa.table(stats)], promote_options="default")
        return both.select([x.split()[0] for x in _PARTS.split(", ")])

    packed = map_texts(rows, "id", "text", deal, f"section int, ids array<{kind}>, learn binary, sizes binary, "
                                                 "common binary, rare binary", "learn", limit=SLICE_BYTES)
    return packed.groupBy("section").applyInArrow(evaluate, _PARTS.format(kind))


def score_texts(docs: DataFrame, learn: Column | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` of every document.

    The model learns from the rows for which ``learn`` is true, or all.  ``score`` is the log10 probability of the
    text with its end token; ``base_score`` that of single words with half a count added.  ``n_known`` counts the
    tokens that the training texts hold.  A null or blank text is an end token alone.  Rows that share an id, null
    included, are added up.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.lit(True) if learn is None else learn, F.lit(False)).alias("learn"))
    folder = scratch_path(spark, "language-model")
    known, total, types = _count_words(rows, f"{folder}/words")
    counts = spark.sparkContext.broadcast(known)
    mass = total + 0.5 * (types + 1)

    crowds = spark.sparkContext.broadcast(_crowds(rows, counts, max(CROWD, int(known.every.sum()) // 10_000)))
    _pairs(rows, counts, crowds, kind, max(24, total // SECTION_TOKENS), mass).write.parquet(f"{folder}/pairs")
    parts = spark.read.parquet(f"{folder}/pairs")

    _, times, before, word = crowds.value
    crowded = [(int(h), *[int(n == r) for r in range(1, CUTOFF + 2)], float((known.counts[w] + 0.5) / mass))
               for n, h, w in zip(times, before, word) if n]
    own = ["history", *_TYPES, "share"]
    histories = parts.where("history is not null").select(own).unionAll(
        spark.createDataFrame(crowded, parts.select(own).schema))
    n = histories.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _TYPES]).first()
    discount = discounts(np.array(n))
    # what the discounts take from a history's pairs, over the share of the words not seen after it
    left = sum((F.sum(c) * float(r * (1 - discount[r])) for r, c in enumerate(_TYPES[:CUTOFF], 1)), F.lit(0.5))
    weights = histories.groupBy("history").agg(F.log10(left / F.greatest(1 - F.sum("share"), F.lit(1e-12))).alias("weight"))
    common = weights.where("history >= 0").toPandas()
    weight = np.full(len(known.counts), math.log10(0.5))
    weight[common.history.to_numpy(dtype=np.int64)] = common.weight

    def resolve(batches):
        for batch in batches:
            back = batch.column(1)
            of = np.repeat(np.arange(len(back)), np.diff(back.offsets.to_numpy()))
            yield pa.RecordBatch.from_pydict({"id": batch.column(0), "size": batch.column(2), "known": batch.column(3),
                                              "own": batch.column(4), "score": pa.array(
                batch.column(5).to_numpy() + np.bincount(of, weight[back.flatten().to_numpy()], len(back)))})

    # a token's own count as a word stands for its count as a history: a text has each of its tokens once as either
    value = sum((F.col(c) * float(np.log10(discount[r])) for r, c in enumerate(_SEEN, 1)), F.col("value") - F.col("own"))
    texts = parts.where("history is null")
    rare = (texts.select("id", F.explode("rare_back").alias("history")).join(weights.where("history < 0"), "history", "left")
            .select("id", F.lit(0), F.lit(0), F.lit(0.0), F.coalesce("weight", F.lit(math.log10(0.5)))))
    every = (texts.select("id", "back", "size", "known", "own", value.alias("value"))
             .mapInArrow(resolve, f"id {kind}, size bigint, known bigint, own double, score double").unionAll(rare))
    return every.groupBy("id").agg(
        F.sum("size").alias("n_tokens"), F.sum("known").alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.sum("own") - F.sum("size") * math.log10(mass)).alias("base_score"),
        F.sum("score").alias("score")).withColumnRenamed("id", id_col)
