"""Corpus analytics as Spark jobs: tokens, n-grams, term-document counts and their statistics.

Documents stay sparse throughout: a term-document table has one row per
(document, term) with a count, and every statistic (totals, correlations,
distances) is computed from sums over that table with joins on the document
or term key, never from a dense matrix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcela.functions.geo import let
from parcela.session import cut_lineage

#: maximal runs of Unicode letters and digits
WORD = r"[\p{L}\p{N}]+"
#: maximal runs of Unicode letters
LETTERS = r"\p{L}+"

#: default stop words removed before counting terms (common Spanish function words)
STOP_WORDS = ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por", "un", "para",
              "con", "no", "una", "su", "al", "lo", "como", "más", "pero", "sus", "le", "ya", "o",
              "este", "si", "porque", "esta", "entre", "cuando", "muy", "sin", "sobre", "también", "me",
              "hasta", "hay", "donde", "quien", "desde", "todo", "nos", "durante", "todos", "uno", "les",
              "ni", "contra", "otros", "ese", "eso", "ante", "ellos", "e", "esto", "mi", "antes",
              "algunos", "qué", "unos", "yo", "otro", "otras", "otra", "él", "tanto", "esa", "estos",
              "mucho", "quienes", "nada", "muchos", "cual", "poco", "ella", "estar", "estas", "algunas",
              "algo", "nosotros"]


def words(text: Column, pattern: str = WORD) -> Column:
    """Array of the lower-cased words of a text, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(f"({pattern})"), 1)


def ngrams_of(tokens: Column, n: int) -> Column:
    """Consecutive n-word strings of a token array; none when there are fewer than n words."""
    def body(t):
        k = F.size(t) - n + 1
        # shifted copies of the array, joined element-wise
        shifted = [F.slice(t, F.lit(j + 1), F.greatest(k, F.lit(0))) for j in range(n)]
        grams = shifted[0]
        for sh in shifted[1:]:
            grams = F.zip_with(grams, sh, lambda a, b: F.concat(a, F.lit(" "), b))
        return F.when(k > 0, grams).otherwise(F.array().cast("array<string>"))
    return let(tokens, body)


def ngram_counts(df: DataFrame, text: str, n: int, contains: str | None = None) -> DataFrame:
    """(n, ngram, count) over all rows; optionally only n-grams containing a substring."""
    grams = ngrams_of(words(F.col(text)), n)
    if contains is not None:
        grams = F.filter(grams, lambda g: g.contains(contains))
    g = df.select(F.explode(grams).alias("ngram"))
    return g.groupBy("ngram").agg(F.count("*").alias("count")).select(F.lit(n).alias("n"), "ngram", "count")


def word_frequencies(df: DataFrame, key: str, text: str) -> DataFrame:
    """word, n = occurrences, docs = documents containing it."""
    w = df.select(key, F.explode(words(F.col(text))).alias("word"))
    per_doc = w.groupBy("word", key).agg(F.count("*").alias("c"))
    return per_doc.groupBy("word").agg(F.sum("c").alias("n"), F.count("*").alias("docs"))


def normalize(text: Column, stop_words=STOP_WORDS) -> Column:
    """Lower case; Unicode punctuation and digits removed; stop words removed as whole tokens; spaces collapsed.

    Returns the array of remaining tokens.
    """
    t = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\p{P}\p{N}]", "")
    toks = F.filter(F.split(F.trim(t), r"\s+"), lambda w: w != "")
    stops = F.array(*[F.lit(s) for s in dict.fromkeys(stop_words)])
    return F.filter(toks, lambda w: ~F.array_contains(stops, w))


def term_document(df: DataFrame, key: str, text: str, stop_words=STOP_WORDS, min_len: int = 3) -> DataFrame:
    """Term-document counts: (key, term, n) for terms of at least ``min_len`` code points."""
    toks = df.select(key, F.explode(normalize(F.col(text), stop_words)).alias("term"))
    toks = toks.filter(F.length("term") >= min_len)
    return toks.groupBy(key, "term").agg(F.count("*").alias("n"))


def top_terms(tdm: DataFrame, k: int) -> DataFrame:
    """rank, term, total for the k most frequent terms (ties by term)."""
    totals = tdm.groupBy("term").agg(F.sum("n").alias("total"))
    top = totals.orderBy(F.desc("total"), F.asc("term")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total"), F.asc("term")))) \
        .select(F.col("rank").cast("int"), "term", "total")


def term_associations(tdm: DataFrame, n_docs: int, key: str, term: str, min_corr: float) -> DataFrame:
    """Terms whose counts correlate with ``term``'s at or above ``min_corr`` across ``n_docs`` documents.

    Pearson r with zeros included, from sparse sums:
    r = (N Sxy - Sx Sy) / sqrt((N Sxx - Sx^2)(N Syy - Sy^2)); Sxy needs only
    the documents that hold the chosen term.  The chosen term's two sums are
    scalars brought to the driver.
    """
    stats = tdm.groupBy("term").agg(F.sum("n").cast("double").alias("s"),
                                    F.sum(F.col("n") * F.col("n")).cast("double").alias("ss"))
    x = stats.filter(F.col("term") == term).first()
    if x is None:
        return stats.select("term", F.lit(None).cast("double").alias("r")).limit(0)
    chosen = tdm.filter(F.col("term") == term).select(key, F.col("n").alias("x"))
    cross = tdm.join(chosen, key).groupBy("term").agg(F.sum(F.col("n") * F.col("x")).cast("double").alias("sxy"))
    t = stats.filter(F.col("term") != term).join(cross, "term", "left").fillna(0.0, ["sxy"])
    N, sx, sxx = float(n_docs), float(x["s"]), float(x["ss"])
    num = F.lit(N) * F.col("sxy") - F.lit(sx) * F.col("s")
    den = F.sqrt(F.lit(N * sxx - sx * sx) * (F.lit(N) * F.col("ss") - F.col("s") ** 2))
    r = F.when(den > 0, num / den)
    return t.select("term", r.alias("r")).filter(F.col("r") >= min_corr)


def distinguishing_terms(counts: DataFrame, group: str, top: int) -> DataFrame:
    """The ``top`` terms that set each group apart from all others, from ``(group, term, n)``.

    The score is the log-likelihood ratio of the term's counts inside and outside the group against those expected if
    both used it alike; only terms that the group uses relatively more count.  Scores are rounded to six decimals, and
    ties go to the smaller term.  Returns ``group, rank, term, n, n_others, score``.
    """
    counts = cut_lineage(counts)
    inside = counts.groupBy(group).agg(F.sum("n").alias("_c"))
    everywhere = counts.groupBy("term").agg(F.sum("n").alias("_t"))
    every = counts.agg(F.sum("n").alias("_all"))
    rows = counts.join(inside, group).join(everywhere, "term").join(F.broadcast(every)).select(
        group, "term", "n", (F.col("_t") - F.col("n")).alias("n_others"), "_c", (F.col("_all") - F.col("_c")).alias("_d"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "n_others", "_c", "_d")}
    rows = rows.filter(wide["n"] * wide["_d"] > wide["n_others"] * wide["_c"])

    def part(seen: str, size: str) -> Column:
        expected = F.col(size) * (F.col("n") + F.col("n_others")) / (F.col("_c") + F.col("_d"))
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / expected)).otherwise(0.0)

    score = F.round(2 * (part("n", "_c") + part("n_others", "_d")), 6)
    best = Window.partitionBy(group).orderBy(F.desc("score"), "term")
    return (rows.withColumn("score", score).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
            .select(group, "rank", "term", "n", "n_others", "score"))


def number_terms(counts: DataFrame) -> DataFrame:
    """``(term, index)``: every term numbered from 0 without gaps, the commonest first.

    The terms are sorted over all tasks and numbered within each; only the sizes of the parts meet in one place.
    """
    totals = counts.groupBy("term").agg(F.sum("n").alias("_total")).orderBy(F.desc("_total"), "term")
    # Spark's own number holds the part in its upper 31 bits and the row within it below
    rows = cut_lineage(totals).select("term", F.monotonically_increasing_id().alias("_id")).withColumn("_part", F.shiftright("_id", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inner = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return cut_lineage(rows.join(F.broadcast(starts), "_part").select("term", (inner + F.col("_start")).cast("int").alias("index")))


def whitespace_tokens(text: Column) -> Column:
    """Number of white-space-separated tokens (0 for an empty or blank text)."""
    return F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(\S+)"), 1)).cast("long")


EMOTIONS = ["anger", "anticipation", "disgust", "fear", "joy", "sadness", "surprise", "trust"]
POLARITIES = ["negative", "positive"]


def lexicon_counts(df: DataFrame, key: str, text: str, lexicon: DataFrame) -> DataFrame:
    """key plus one count per emotion and polarity: distinct letter-words of a document, each counted once
    per distinct lexicon category it has."""
    from parcela.operators.spatial import broadcast_if_small
    lex = broadcast_if_small(lexicon.select("word", "category").distinct(), 1_000_000)
    w = df.select(key, F.explode(F.array_distinct(words(F.col(text), LETTERS))).alias("word"))
    hits = w.join(lex, "word").groupBy(key).pivot("category", EMOTIONS + POLARITIES).count()
    out = df.select(key).join(hits, key, "left")
    return out.select(key, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in EMOTIONS + POLARITIES])


def stem_expr(term: Column, rules: list[tuple[str, str]], min_stem: int = 3) -> Column:
    """Apply the rule with the longest suffix that ends the term and leaves at least ``min_stem`` characters."""
    out = term
    # shorter suffixes first, so the longest applicable one is the outermost choice
    for suffix, repl in sorted(rules, key=lambda r: len(r[0])):
        keep = F.length(term) - len(suffix)
        ok = term.endswith(suffix) & (keep >= min_stem)
        out = F.when(ok, F.concat(term.substr(F.lit(1), keep), F.lit(repl))).otherwise(out)
    return out
