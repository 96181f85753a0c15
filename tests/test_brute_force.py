"""Queries without a SQL statement, checked against pandas / numpy computations on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from parcela.plans import corpus, profiling
from parcela.plans.common import current
from parcela.sources.tables import LISTING_COLUMNS


def _current_pdf(spark, root):
    return current(spark, root).toPandas()


def test_missingness_correlation_matches_pandas(spark, sf001):
    cur = _current_pdf(spark, sf001)
    ind = cur[LISTING_COLUMNS].isna().astype(float)
    ind = ind.loc[:, ind.std() > 0]
    want = ind.corr()
    got = profiling.missingness_correlation(spark, sf001).toPandas()
    assert len(got) == want.shape[0] ** 2
    for r in got.itertuples():
        assert r.r == pytest.approx(want.loc[r.column_a, r.column_b], abs=1e-9)


def test_near_zero_variance_matches_pandas(spark, sf001):
    cur = _current_pdf(spark, sf001)
    got = profiling.near_zero_variance(spark, sf001).toPandas().set_index("column")
    for c in LISTING_COLUMNS:
        v = cur[c].dropna().astype(str)
        counts = v.value_counts()
        fr = counts.iloc[0] / counts.iloc[1] if len(counts) > 1 else None
        up = 100.0 * len(counts) / len(v) if len(v) else None
        nzv = len(counts) <= 1 or (fr is not None and fr > 19 and up <= 10)
        row = got.loc[c]
        assert bool(row["nzv"]) == nzv, c
        if fr is None:
            assert pd.isna(row["freq_ratio"])
        else:
            assert row["freq_ratio"] == pytest.approx(fr)


def test_price_quantiles_approx_rank_error(spark, sf001):
    cur = _current_pdf(spark, sf001)
    got = profiling.price_quantiles_approx(spark, sf001).toPandas()
    for (ptype, col), g in got.groupby(["property_type", "column"]):
        vals = np.sort(cur.loc[cur["property_type"] == ptype, col].dropna().to_numpy())
        n = len(vals)
        for r in g.itertuples():
            assert r.value in set(vals)
            lo = np.searchsorted(vals, r.value, "left")
            hi = np.searchsorted(vals, r.value, "right")
            target = r.p / 100 * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _dense_terms(spark, root):
    tdm = corpus.speech_terms(spark, root).toPandas()
    ids = corpus.table(spark, root, "speeches").select("speech_id", "speaker").toPandas()
    m = tdm.pivot_table(index="speech_id", columns="term", values="n", fill_value=0)
    return m.reindex(ids["speech_id"], fill_value=0), ids


def test_term_associations_match_dense_correlation(spark, sf0001):
    m, _ = _dense_terms(spark, sf0001)
    term = m.sum().sort_values(ascending=False).index[0]
    got = corpus.term_associations(spark, sf0001, term=term, min_corr=0.3).toPandas().set_index("term")
    x = m[term].to_numpy(float)
    want = {}
    for t in m.columns:
        if t == term:
            continue
        y = m[t].to_numpy(float)
        if y.std() == 0:
            continue
        r = np.corrcoef(x, y)[0, 1]
        if r >= 0.3:
            want[t] = r
    assert set(got.index) == set(want)
    for t, r in want.items():
        assert got.loc[t, "r"] == pytest.approx(r, abs=1e-9)


def test_speech_distances_match_dense(spark, sf0001):
    m, ids = _dense_terms(spark, sf0001)
    got = corpus.speech_distances(spark, sf0001).toPandas()
    speaker = dict(zip(ids["speech_id"], ids["speaker"]))
    want = {}
    for a in m.index:
        for b in m.index:
            if a < b and speaker[a] == speaker[b]:
                want[(a, b)] = math.sqrt(((m.loc[a] - m.loc[b]) ** 2).sum())
    assert len(got) == len(want)
    for r in got.itertuples():
        assert r.distance == pytest.approx(want[(r.speech_a, r.speech_b)], abs=1e-9)


def test_listing_upz_fill_keeps_known_codes(spark, sf001):
    from parcela.plans import enrichment
    z = enrichment.listing_upz_fill(spark, sf001).toPandas()
    zones = enrichment.listing_zones(spark, sf001).toPandas()
    first = zones[zones["level"] == "upz"].dropna(subset=["code"]).groupby("property_id")["code"].min()
    known = z.set_index("property_id").join(first.rename("orig"), how="inner")
    assert (known["upz_code"] == known["orig"]).all() and not known["filled"].any()


def test_sentiment_trajectory_matches_numpy(spark, sf001):
    sc = corpus.speech_sentiment(spark, sf001).toPandas()
    years = corpus.table(spark, sf001, "speeches").select("speech_id", "year").toPandas()
    # speeches without a year are the last period
    d = sc.merge(years, on="speech_id").fillna({"year": 9999})
    d["p"] = d["positive"] - d["negative"]
    per = d.groupby("year").agg(polarity=("p", "mean"), speeches=("p", "size")).sort_index()
    x = per["polarity"].to_numpy()
    n, half, kk = len(x), max(1, math.ceil(0.1 * len(x))) // 2, min(3, len(x))
    roll = np.array([x[max(0, i - half):i + half + 1].mean() for i in range(n)])
    t = np.arange(n) + 0.5
    coef = [np.sum(x * np.cos(np.pi * k * t / n)) for k in range(kk)]
    lp = coef[0] / n + sum(2 / n * coef[k] * np.cos(np.pi * k * t / n) for k in range(1, kk))

    def scale(v):
        return np.zeros_like(v) if v.max() == v.min() else 2 * (v - v.min()) / (v.max() - v.min()) - 1

    got = corpus.sentiment_trajectory(spark, sf001).toPandas().sort_values("period")
    assert list(got["year"].fillna(9999)) == [int(y) for y in per.index]
    assert list(got["speeches"]) == list(per["speeches"])
    np.testing.assert_allclose(got["polarity"], x, rtol=1e-9)
    np.testing.assert_allclose(got["rolling"], scale(roll), rtol=1e-9, atol=1e-12)
    np.testing.assert_allclose(got["low_pass"], scale(lp), rtol=1e-9, atol=1e-12)


def test_speech_clusters_cover_every_speech_with_terms(spark, sf001):
    got = corpus.speech_clusters(spark, sf001, k=4).toPandas()
    vec, _ = corpus.count_vectors(spark, sf001)
    ids = set(vec.select("speech_id").toPandas()["speech_id"])
    assert set(got["speech_id"]) == ids and got["speech_id"].is_unique
    assert 1 <= got["cluster"].nunique() <= 4 and got["cluster"].between(0, 3).all()


def test_speech_topics_rank_distinct_vocabulary_terms(spark, sf001):
    got = corpus.speech_topics(spark, sf001, k=3, top=10).toPandas()
    _, terms = corpus.count_vectors(spark, sf001)
    vocab = [r.term for r in terms.collect()]
    assert sorted(got["topic"].unique()) == [0, 1, 2]
    assert set(got["term"]) <= set(vocab)
    for _, t in got.groupby("topic"):
        t = t.sort_values("rank")
        assert list(t["rank"]) == list(range(1, 11)) and t["term"].is_unique
        assert (t["weight"] > 0).all() and (t["weight"] <= 1).all()
        assert (t["weight"].diff().dropna() <= 1e-15).all()
