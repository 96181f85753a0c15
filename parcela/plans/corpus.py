"""Corpus jobs over the speeches: terms, n-grams, sentiment, associations, distances, clusters, topics."""

from __future__ import annotations

import math
import uuid

from pyspark.ml.clustering import LDA, BisectingKMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcela.operators import corpus as co
from parcela.operators.similar import distances_within, nearest_documents
from parcela.plans.common import table
from parcela.session import cut_lineage, scratch_path

#: default suffix rules (suffix, replacement) for merging inflected forms
SUFFIX_RULES = [("es", ""), ("s", ""), ("mente", "")]
#: function words that all parties use alike
PARTY_STOP_WORDS = ["que", "los", "del", "las", "por", "con", "una"]


def _speeches(spark, root):
    return table(spark, root, "speeches")


def term_table(spark: SparkSession, root: str, stop_words=co.STOP_WORDS) -> DataFrame:
    return co.term_document(_speeches(spark, root), "speech_id", "text", stop_words)


def speech_terms(spark: SparkSession, root: str, stop_words=co.STOP_WORDS) -> DataFrame:
    """Term-document table: (speech_id, term, n) of the normalised speech text."""
    return term_table(spark, root, stop_words)


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Corpus word counts and the number of speeches holding each word."""
    return co.word_frequencies(_speeches(spark, root), "speech_id", "text")


def ngram_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Counts of word bigrams and trigrams over the speeches."""
    speeches = _speeches(spark, root)
    both = co.ngram_counts(speeches, "text", 2).unionAll(co.ngram_counts(speeches, "text", 3))
    return both.select(F.col("n").cast("int"), "ngram", "count")


def speech_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Words per speech beside its speaker, party and year."""
    s = _speeches(spark, root)
    return s.select("speech_id", "speaker", "party", "year", co.whitespace_tokens(F.col("text")).alias("words"))


def top_terms(spark: SparkSession, root: str, k: int = 15, stop_words=co.STOP_WORDS) -> DataFrame:
    """The k most frequent normalised terms."""
    return co.top_terms(term_table(spark, root, stop_words), k)


def term_associations(spark: SparkSession, root: str, term: str | None = None, min_corr: float = 0.72,
                      stop_words=co.STOP_WORDS) -> DataFrame:
    """Terms whose per-speech counts correlate with a chosen term (default: the most frequent term)."""
    tdm = cut_lineage(term_table(spark, root, stop_words))
    if term is None:
        top = co.top_terms(tdm, 1).first()
        term = top["term"] if top else ""
    n_docs = _speeches(spark, root).count()
    return co.term_associations(tdm, n_docs, "speech_id", term, min_corr)


def speech_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Eight emotion and two polarity counts per speech from the lexicon."""
    return co.lexicon_counts(_speeches(spark, root), "speech_id", "text", table(spark, root, "emotion_lexicon"))


def emotion_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each emotion's share of all emotion counts in the corpus."""
    sc = speech_sentiment(spark, root)
    tot = sc.agg(*[F.sum(e).alias(e) for e in co.EMOTIONS])
    long = tot.select(F.explode(F.array(*[F.struct(F.lit(e).alias("emotion"),
                                                   F.coalesce(F.col(e), F.lit(0)).cast("long").alias("total"))
                                          for e in co.EMOTIONS])).alias("e")).select("e.*")
    all8 = sum(F.coalesce(F.col(e), F.lit(0)) for e in co.EMOTIONS)
    grand = tot.select(all8.alias("g")).first()["g"]
    return long.withColumn("share", F.col("total") / F.lit(float(grand)) if grand else F.lit(None).cast("double"))


def sentiment_trajectory(spark: SparkSession, root: str, window_share: float = 0.1,
                         low_pass: int = 3) -> DataFrame:
    """Polarity (positive - negative) over the corpus order of years, smoothed two ways.

    Speeches are first averaged per year, so the series is bounded by the
    number of periods however large the corpus; those without a year are the last period.  ``rolling`` is the centred
    mean over ``window_share`` of the periods; ``low_pass`` keeps the first
    cosine (DCT-II) coefficients of the series.  Both are scaled to [-1, 1].
    """
    sc = speech_sentiment(spark, root).join(_speeches(spark, root).select("speech_id", "year"), "speech_id")
    per = sc.groupBy("year").agg(
        F.avg(F.col("positive") - F.col("negative")).alias("polarity"), F.count("*").alias("speeches"))
    per = cut_lineage(per)
    n = per.count()
    schema = "period int, year int, speeches bigint, polarity double, rolling double, low_pass double"
    if n == 0:
        return spark.createDataFrame([], schema)
    # the series has one row per period, so a window over the whole of it stays small
    order = Window.orderBy(F.col("year").asc_nulls_last())
    whole = Window.partitionBy()
    half = max(1, math.ceil(window_share * n)) // 2
    kk = min(low_pass, n)
    t = F.col("period").cast("double") + 0.5
    x = F.col("polarity")
    s = per.withColumn("period", (F.row_number().over(order) - 1).cast("int"))
    s = s.withColumn("rolling", F.avg(x).over(order.rowsBetween(-half, half)))
    # first kk DCT-II coefficients of the series, then the inverse transform that keeps only them
    for k in range(kk):
        s = s.withColumn(f"_c{k}", F.sum(x * F.cos(F.lit(math.pi * k / n) * t)).over(whole))
    lp = F.col("_c0") / n
    for k in range(1, kk):
        lp = lp + F.lit(2.0 / n) * F.col(f"_c{k}") * F.cos(F.lit(math.pi * k / n) * t)
    s = s.withColumn("low_pass", lp)

    def scale(c: str):
        lo, hi = F.min(c).over(whole), F.max(c).over(whole)
        return F.when(hi == lo, F.lit(0.0)).otherwise(F.lit(2.0) * (F.col(c) - lo) / (hi - lo) - 1)

    return s.select("period", F.col("year").cast("int"), "speeches", "polarity", scale("rolling").alias("rolling"),
                    scale("low_pass").alias("low_pass"))


def speech_distances(spark: SparkSession, root: str, stop_words=co.STOP_WORDS) -> DataFrame:
    """Euclidean distance between the term-count vectors of every pair of speeches by the same speaker."""
    speeches = _speeches(spark, root).select("speech_id", "speaker").filter(F.col("speaker").isNotNull())
    out = distances_within(speeches, term_table(spark, root, stop_words), "speech_id", "speaker")
    return out.select(F.col("a").alias("speech_a"), F.col("b").alias("speech_b"), "distance")


def speech_distances_top(spark: SparkSession, root: str, k: int = 5, stop_words=co.STOP_WORDS) -> DataFrame:
    """The ``k`` nearest speeches of every speech in the whole corpus, by Euclidean distance between term counts."""
    return nearest_documents(term_table(spark, root, stop_words), "speech_id", k)


def count_vectors(spark: SparkSession, root: str, stop_words=co.STOP_WORDS) -> tuple[DataFrame, DataFrame]:
    """``(speech_id, features)``, sparse term counts of the speeches that have terms, and ``(term, index)``."""
    counts = cut_lineage(term_table(spark, root, stop_words))
    terms = co.number_terms(counts)
    size = max(1, terms.count())

    @F.udf(VectorUDT())
    def sparse(entries):
        return Vectors.sparse(size, [(e["index"], float(e["n"])) for e in entries])

    entries = F.sort_array(F.collect_list(F.struct("index", "n")))
    vectors = counts.join(terms, "term").groupBy("speech_id").agg(entries.alias("entries"))
    return cut_lineage(vectors.select("speech_id", sparse("entries").alias("features"))), terms


def speech_clusters(spark: SparkSession, root: str, k: int = 4, seed: int = 1) -> DataFrame:
    """Top-down bisecting k-means of the speeches' term-count vectors."""
    vec, _ = count_vectors(spark, root)
    model = BisectingKMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select("speech_id", F.col("cluster").cast("int"))


def speech_topics(spark: SparkSession, root: str, k: int = 3, top: int = 10, seed: int = 1,
                  max_iter: int = 20) -> DataFrame:
    """LDA topics of the speeches and the top terms of each with their weights."""
    vec, terms = count_vectors(spark, root)
    model = LDA(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(vec)
    t = model.describeTopics(top).select(F.col("topic").cast("int"),
                                         F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "z"))
    t = t.select("topic", (F.col("pos") + 1).cast("int").alias("rank"), F.col("z.termIndices").alias("index"),
                 F.col("z.termWeights").alias("weight"))
    # k times top rows
    return terms.join(F.broadcast(t), "index").select("topic", "rank", "term", "weight")


def party_terms(spark: SparkSession, root: str, top: int = 20, stop_words=PARTY_STOP_WORDS) -> DataFrame:
    """The terms that set each party's speeches apart from those of all other parties; speeches without one are left out."""
    speeches = _speeches(spark, root).filter(F.col("party").isNotNull())
    return co.distinguishing_terms(co.term_document(speeches, "party", "text", stop_words), "party", top)


def stemmed_term_counts(spark: SparkSession, root: str, rules=SUFFIX_RULES, stop_words=co.STOP_WORDS) -> DataFrame:
    """Corpus term counts after merging inflected forms by suffix rules."""
    totals = term_table(spark, root, stop_words).groupBy("term").agg(F.sum("n").alias("total"))
    stems = totals.withColumn("stem", co.stem_expr(F.col("term"), list(rules)))
    return stems.groupBy("stem").agg(F.sum("total").alias("total"), F.count("*").alias("forms"))


def speech_corpus_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The corpus job: per-speech lengths, term counts, cluster, dominant topic and sentiment, exported as tables.

    The term table, top terms, associations of the leading term, topic terms
    and the per-speech report with its sentiment are written as CSV folders under ``out_dir``
    (a fresh run folder; default in the shared checkpoint folder); the per-speech
    report is returned.
    """
    out_dir = scratch_path(spark, "speech-corpus-report") if out_dir is None else \
        f"{out_dir.rstrip('/')}/speech-corpus-report-{uuid.uuid4().hex}"
    lengths = speech_lengths(spark, root)
    tdm = cut_lineage(term_table(spark, root))
    terms = tdm.groupBy("speech_id").agg(F.sum("n").alias("terms"), F.count("*").alias("distinct_terms"))
    sent = speech_sentiment(spark, root)
    clusters = speech_clusters(spark, root)
    vec, _ = count_vectors(spark, root)
    lda = LDA(k=3, seed=1, maxIter=20, featuresCol="features").fit(vec)
    dist = lda.transform(vec).select("speech_id", vector_to_array("topicDistribution").alias("d"))
    dom = dist.select("speech_id", (F.array_position("d", F.array_max("d")) - 1).cast("int").alias("topic"))
    report = (lengths.join(terms, "speech_id", "left").join(clusters, "speech_id", "left")
              .join(dom, "speech_id", "left").join(sent, "speech_id", "left")
              .withColumn("polarity", F.col("positive") - F.col("negative")))
    term_associations(spark, root).write.option("header", True).csv(f"{out_dir}/associations")
    speech_topics(spark, root).write.option("header", True).csv(f"{out_dir}/topic_terms")
    co.top_terms(tdm, 100).write.option("header", True).csv(f"{out_dir}/top_terms")
    tdm.write.option("header", True).csv(f"{out_dir}/term_document")
    report.write.option("header", True).csv(f"{out_dir}/speeches")
    return report


# ---------------------------------------------------------------------------
# DuckDB statements of the same results

_STOPS = ", ".join(f"'{w}'" for w in dict.fromkeys(co.STOP_WORDS))
_TERMS_CTE = f"""WITH tok AS (
  SELECT speech_id, unnest(string_split_regex(trim(regexp_replace(lower(coalesce(text, '')), '[\\pP\\pN]', '', 'g')),
                                              '\\s+')) AS term FROM speeches),
tdm AS (SELECT speech_id, term, count(*) AS n FROM tok
        WHERE term <> '' AND term NOT IN ({_STOPS}) AND length(term) >= 3 GROUP BY 1, 2)"""

SPEECH_TERMS_SQL = f"{_TERMS_CTE} SELECT speech_id, term, n FROM tdm"

TOP_TERMS_SQL = f"""{_TERMS_CTE},
tot AS (SELECT term, sum(n) AS total FROM tdm GROUP BY term)
SELECT (row_number() OVER (ORDER BY total DESC, term))::INT AS rank, term, total FROM tot
ORDER BY total DESC, term LIMIT 15
"""

STEMMED_TERM_COUNTS_SQL = f"""{_TERMS_CTE},
tot AS (SELECT term, sum(n) AS total FROM tdm GROUP BY term),
st AS (SELECT term, total, CASE
    WHEN suffix(term, 'mente') AND length(term) - 5 >= 3 THEN left(term, length(term) - 5)
    WHEN suffix(term, 'es') AND length(term) - 2 >= 3 THEN left(term, length(term) - 2)
    WHEN suffix(term, 's') AND length(term) - 1 >= 3 THEN left(term, length(term) - 1)
    ELSE term END AS stem FROM tot)
SELECT stem, sum(total) AS total, count(*) AS forms FROM st GROUP BY stem
"""

PARTY_TERMS_SQL = f"""
WITH tok AS (
  SELECT party, unnest(string_split_regex(trim(regexp_replace(lower(coalesce(text, '')), '[\\pP\\pN]', '', 'g')),
                                          '\\s+')) AS term FROM speeches WHERE party IS NOT NULL),
a AS (SELECT party, term, count(*) AS n FROM tok
      WHERE length(term) >= 3 AND term NOT IN ({', '.join(f"'{w}'" for w in PARTY_STOP_WORDS)}) GROUP BY 1, 2),
x AS (SELECT party, term, n, sum(n) OVER (PARTITION BY term) - n AS others, sum(n) OVER (PARTITION BY party) AS c,
             sum(n) OVER () AS every FROM a),
s AS (SELECT *, round(2 * (n * ln(n / (c * (n + others) / every)) + CASE WHEN others = 0 THEN 0 ELSE
                 others * ln(others / ((every - c) * (n + others) / every)) END), 6) AS score
      FROM x WHERE n * (every - c) > others * c)
SELECT party, (row_number() OVER (PARTITION BY party ORDER BY score DESC, term))::INT AS rank, term, n,
       others::BIGINT AS n_others, score
FROM s QUALIFY rank <= 20
"""

SPEECH_LENGTHS_SQL = """
SELECT speech_id, speaker, party, year, len(regexp_extract_all(coalesce(text, ''), '\\S+'))::BIGINT AS words
FROM speeches
"""

WORD_FREQUENCIES_SQL = """
WITH w AS (SELECT speech_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '[\\pL\\pN]+')) AS word
           FROM speeches)
SELECT word, count(*) AS n, count(DISTINCT speech_id) AS docs FROM w GROUP BY word
"""

NGRAM_FREQUENCIES_SQL = """
WITH w AS (SELECT regexp_extract_all(lower(coalesce(text, '')), '[\\pL\\pN]+') AS ws FROM speeches),
g AS (SELECT unnest(list_transform(range(1, len(ws)), lambda i: ws[i] || ' ' || ws[i + 1])) AS ngram
      FROM w WHERE len(ws) >= 2
      UNION ALL
      SELECT unnest(list_transform(range(1, len(ws) - 1), lambda i: ws[i] || ' ' || ws[i + 1] || ' ' || ws[i + 2]))
      FROM w WHERE len(ws) >= 3)
SELECT len(string_split(ngram, ' '))::INT AS n, ngram, count(*) AS count FROM g GROUP BY ngram
"""

_CATS = ["anger", "anticipation", "disgust", "fear", "joy", "sadness", "surprise", "trust", "negative", "positive"]
SPEECH_SENTIMENT_SQL = f"""
WITH w AS (SELECT DISTINCT speech_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '\\pL+')) AS word
           FROM speeches),
lex AS (SELECT DISTINCT word, category FROM emotion_lexicon),
c AS (SELECT speech_id, {', '.join(f"count(*) FILTER (category = '{c}') AS {c}" for c in _CATS)}
      FROM w JOIN lex USING (word) GROUP BY speech_id)
SELECT s.speech_id, {', '.join(f'coalesce({c}, 0) AS {c}' for c in _CATS)}
FROM speeches s LEFT JOIN c USING (speech_id)
"""

EMOTION_SHARES_SQL = f"""
WITH sc AS ({SPEECH_SENTIMENT_SQL}),
t AS (SELECT {', '.join(f'sum({c}) AS {c}' for c in _CATS[:8])} FROM sc),
l AS (SELECT emotion, total FROM t UNPIVOT (total FOR emotion IN ({', '.join(_CATS[:8])})))
SELECT emotion, total::BIGINT AS total, total / nullif(sum(total) OVER (), 0) AS share FROM l
"""
