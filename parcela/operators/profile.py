"""Profiling of a table: missing values, distributions, levels and column agreement.

Every profile is one or two aggregations over the whole table.  Statistics
that the next step needs as constants (quartiles, bounds, totals) are single
rows brought to the driver; anything per value or per row stays distributed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcela.operators.listings import normalized_sample
from parcela.operators.quantile import group_quantiles, quantiles


def _null_count(c: str) -> Column:
    return F.sum(F.col(c).isNull().cast("long"))


def missing_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """split (all/train/test), column, missing, rows, share; ``sample`` normalised."""
    per = df.groupBy(normalized_sample().alias("split")).agg(
        F.count("*").alias("_rows"), *[_null_count(c).alias(c) for c in columns])
    allrow = per.agg(F.sum("_rows").alias("_rows"), *[F.sum(c).alias(c) for c in columns]) \
        .withColumn("split", F.lit("all"))
    splits = per.filter(F.col("split").isin("train", "test")).unionByName(allrow)
    # a split without rows still reports its columns
    base = df.sparkSession.createDataFrame([("all",), ("train",), ("test",)], "split string")
    splits = base.join(splits, "split", "left")
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("missing")) for c in columns]))
    long = splits.select("split", F.coalesce("_rows", F.lit(0)).alias("rows"), stack.alias("s"))
    return long.select("split", "s.column", F.coalesce("s.missing", F.lit(0)).cast("long").alias("missing"),
                       F.col("rows").cast("long").alias("rows"),
                       F.try_divide(F.col("s.missing"), F.col("rows")).alias("share"))


def missingness_correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """column_a, column_b, r: Pearson correlation of null indicators over all rows, constant ones left out.

    One pass computes the indicator sums and pairwise co-occurrence counts;
    that single row (bounded by the number of columns squared) is turned into
    correlations on the driver.
    """
    ind = {c: F.col(c).isNull().cast("long") for c in columns}
    aggs = [F.count("*").alias("_n")] + [F.sum(ind[c]).alias(f"s_{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j in range(i + 1, len(columns)):
            aggs.append(F.sum(ind[a] * ind[columns[j]]).alias(f"p_{i}_{j}"))
    row = df.agg(*aggs).first()
    n = float(row["_n"])
    s = [float(row[f"s_{i}"] or 0) for i in range(len(columns))]
    keep = [i for i in range(len(columns)) if 0 < s[i] < n]
    out = []
    for i in keep:
        for j in keep:
            if i == j:
                r = 1.0
            else:
                sij = float(row[f"p_{min(i, j)}_{max(i, j)}"] or 0)
                r = (n * sij - s[i] * s[j]) / math.sqrt((n * s[i] - s[i] ** 2) * (n * s[j] - s[j] ** 2))
            out.append((columns[i], columns[j], r))
    return df.sparkSession.createDataFrame(out, "column_a string, column_b string, r double")


def split_rows(df: DataFrame) -> DataFrame:
    """Each row once under split 'all' and once under its own normalised sample."""
    return df.withColumn("split", F.explode(F.array(F.lit("all"), normalized_sample())))


def long_values(df: DataFrame, keys: list[str], columns: list[str], dtype: str = "double") -> DataFrame:
    """Unpivot ``columns`` into (keys..., column, value) with the value cast to ``dtype``."""
    return df.select(*keys, *[F.col(c).cast(dtype).alias(c) for c in columns]).unpivot(
        keys, columns, "column", "value")


def summary_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """split, column, n, mean, sd, min, q25, median, q75, max over non-null values (exact quartiles)."""
    long = long_values(split_rows(df), ["split"], columns).filter(F.col("split").isin("all", "train", "test"))
    stats = long.groupBy("split", "column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = group_quantiles(long, ["split", "column"], F.col("value"), [0.25, 0.5, 0.75])
    spark = df.sparkSession
    grid = spark.createDataFrame([(s, c) for s in ("all", "train", "test") for c in columns],
                                 "split string, column string")
    out = grid.join(stats, ["split", "column"], "left").join(quartiles, ["split", "column"], "left")
    return out.select("split", "column", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean",
                      F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "min",
                      F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"),
                      "max")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """value_1, value_2, n, share: frequencies of one or two columns cast to string, null its own value."""
    total = df.count()
    c2 = F.col(columns[1]).cast("string") if len(columns) > 1 else F.lit(None).cast("string")
    g = df.groupBy(F.col(columns[0]).cast("string").alias("value_1"), c2.alias("value_2")).agg(
        F.count("*").alias("n"))
    return g.withColumn("share", F.col("n") / F.lit(float(total)) if total else F.lit(None).cast("double"))


def column_agreement(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """column_a, column_b, both (rows with both non-null), equal, share = equal / both."""
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.sum(both.cast("long")).alias(f"b{i}"),
                 F.sum((both & (F.col(a).cast("double") == F.col(b).cast("double"))).cast("long")).alias(f"e{i}")]
    row = df.agg(*aggs)
    items = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                      F.coalesce(F.col(f"b{i}"), F.lit(0)).alias("both"),
                      F.coalesce(F.col(f"e{i}"), F.lit(0)).alias("equal")) for i, (a, b) in enumerate(pairs)]
    out = row.select(F.explode(F.array(*items)).alias("p")).select("p.*")
    return out.withColumn("share", F.try_divide(F.col("equal"), F.col("both")))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """bin 1..bins, lower, upper, n; equal-width, left-closed, maximum in the last bin; mean and median repeated."""
    v = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    st = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.avg("v").alias("mean")).first()
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if st["lo"] is None:
        return grid.select("bin", *[F.lit(None).cast("double").alias(c) for c in ("lower", "upper")],
                           F.lit(0).cast("long").alias("n"),
                           *[F.lit(None).cast("double").alias(c) for c in ("mean", "median")])
    lo, hi, median = st["lo"], st["hi"], quantiles(v, "v", [0.5])[0]
    width = (hi - lo) / bins
    b = F.lit(1) if width == 0 else F.least(F.floor((F.col("v") - lo) / width).cast("int") + 1, F.lit(bins))
    counts = v.groupBy(b.alias("bin")).agg(F.count("*").alias("n"))
    out = grid.join(counts, "bin", "left")
    return out.select("bin", (F.lit(lo) + (F.col("bin") - 1) * width).alias("lower"),
                      (F.lit(lo) + F.col("bin") * width).alias("upper"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      F.lit(st["mean"]).alias("mean"), F.lit(median).alias("median"))


def boxplot_stats(df: DataFrame, column: str) -> DataFrame:
    """q1, median, q3, lower_whisker, upper_whisker, outliers, n (1.5 IQR fences)."""
    v = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    q1, med, q3 = quantiles(v, "v", [0.25, 0.5, 0.75])
    if q1 is None:
        return df.sparkSession.createDataFrame(
            [(None, None, None, None, None, 0, 0)],
            "q1 double, median double, q3 double, lower_whisker double, upper_whisker double, "
            "outliers bigint, n bigint")
    iqr = q3 - q1
    lo_f, hi_f = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    inside = (F.col("v") >= lo_f) & (F.col("v") <= hi_f)
    return v.agg(F.lit(q1).alias("q1"), F.lit(med).alias("median"), F.lit(q3).alias("q3"),
                 F.min(F.when(F.col("v") >= lo_f, F.col("v"))).alias("lower_whisker"),
                 F.max(F.when(F.col("v") <= hi_f, F.col("v"))).alias("upper_whisker"),
                 F.sum((~inside).cast("long")).alias("outliers"), F.count("*").alias("n"))


def kernel_density(df: DataFrame, column: str, points: int = 512, bins_per_h: int = 40) -> DataFrame:
    """point, x, density: Gaussian KDE on an evenly spaced grid from min - 3h to max + 3h.

    Bandwidth h = 0.9 min(sd, IQR / 1.34) n^(-1/5).  Values are first counted on
    a fine grid of width h / ``bins_per_h`` (their mean kept per bin), and each
    bin only reaches grid points within 8 h, where the kernel is not
    negligible; both keep every density far inside 1% of the largest.
    """
    v = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    st = v.agg(F.count("*").alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo"),
               F.max("v").alias("hi")).first()
    spark = df.sparkSession
    schema = "point int, x double, density double"
    n = st["n"]
    if not n or st["sd"] is None:
        return spark.createDataFrame([], schema)
    q1, q3 = quantiles(v, "v", [0.25, 0.75])
    iqr = q3 - q1
    spread = min(st["sd"], iqr / 1.34) if iqr > 0 else st["sd"]
    h = 0.9 * spread * n ** (-0.2)
    if not h > 0:
        return spark.createDataFrame([], schema)
    x0 = st["lo"] - 3 * h
    step = (st["hi"] + 3 * h - x0) / (points - 1)
    delta = h / bins_per_h
    binned = v.groupBy(F.floor((F.col("v") - x0) / delta).alias("b")).agg(
        F.count("*").alias("c"), F.avg("v").alias("m"))
    reach = 8 * h
    first = F.greatest(F.ceil((F.col("m") - reach - x0) / step), F.lit(0)).cast("int")
    last = F.least(F.floor((F.col("m") + reach - x0) / step), F.lit(points - 1)).cast("int")
    pairs = binned.select("c", "m", F.explode(F.sequence(first, F.greatest(last, first))).alias("point")) \
        .filter(F.col("point") <= last)
    x = F.lit(x0) + F.col("point") * step
    z = (x - F.col("m")) / h
    contrib = F.col("c") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    dens = pairs.groupBy("point").agg(F.sum(contrib).alias("s"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    out = grid.join(dens, "point", "left")
    return out.select("point", (F.lit(x0) + F.col("point") * step).alias("x"),
                      (F.coalesce("s", F.lit(0.0)) / (n * h)).alias("density"))


def level_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """column, levels (distinct non-null values as stored), kind constant/binary/continuous."""
    long = long_values(df, [], columns, "string").filter(F.col("value").isNotNull())
    lv = long.distinct().groupBy("column").agg(F.count("*").alias("levels"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(lv, "column", "left").withColumn("levels", F.coalesce("levels", F.lit(0)).cast("long"))
    kind = F.when(F.col("levels") <= 1, "constant").when(F.col("levels") == 2, "binary").otherwise("continuous")
    return out.withColumn("kind", kind)


def near_zero_variance(df: DataFrame, columns: list[str], ratio: float = 19.0, unique_pct: float = 10.0) -> DataFrame:
    """column, freq_ratio (top count / second count), unique_pct, nzv.

    Top and second counts are two grouped maxima over the (column, value)
    counts, so no column's values are ever sorted in one task.
    """
    counts = long_values(df, [], columns, "string").filter(F.col("value").isNotNull()) \
        .groupBy("column", "value").agg(F.count("*").alias("c"))
    top = counts.groupBy("column").agg(F.max(F.struct("c", "value")).alias("t"), F.count("*").alias("distinct"),
                                       F.sum("c").alias("nn"))
    second = counts.join(top.select("column", F.col("t.value").alias("_tv")), "column") \
        .filter(F.col("value") != F.col("_tv")).groupBy("column").agg(F.max("c").alias("c2"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    out = names.join(top, "column", "left").join(second, "column", "left")
    fr = F.try_divide(F.col("t.c"), F.col("c2"))
    up = F.try_divide(100.0 * F.col("distinct"), F.col("nn"))
    nzv = (F.coalesce(F.col("distinct"), F.lit(0)) <= 1) | (F.coalesce(fr > ratio, F.lit(False)) & (up <= unique_pct))
    return out.select("column", fr.alias("freq_ratio"), up.alias("unique_pct"),
                      F.coalesce(nzv, F.lit(False)).alias("nzv"))


def constant_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """column, dropped: all values null, or all non-null values equal."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(c).alias(f"mn{i}"), F.max(c).alias(f"mx{i}")]
    row = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column"),
                      (F.col(f"mn{i}").isNull() | (F.col(f"mn{i}") == F.col(f"mx{i}"))).alias("dropped"))
             for i, c in enumerate(columns)]
    return row.select(F.explode(F.array(*items)).alias("p")).select("p.*")


def approx_percentiles(df: DataFrame, by: str, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """by, column, p (1..99), value: approximate percentiles per group, rank error within n / accuracy."""
    probs = [p / 100 for p in range(1, 100)]
    long = long_values(df, [by], columns).filter(F.col("value").isNotNull())
    g = long.groupBy(by, "column").agg(F.percentile_approx("value", probs, accuracy).alias("q"))
    return g.select(by, "column", F.posexplode("q").alias("i", "value")).select(
        by, "column", (F.col("i") + 1).cast("int").alias("p"), "value")


