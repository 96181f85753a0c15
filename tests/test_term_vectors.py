"""Numbered terms, and the clusters and topics that are built on them."""

from __future__ import annotations

from collections import Counter

from parcela.operators import corpus as co
from parcela.plans import corpus


def test_terms_are_numbered_without_gaps_from_the_commonest(spark):
    rows = [(k % 50, f"t{k % 97}", 1 + k % 97) for k in range(5000)]
    numbers = {r.term: r["index"] for r in co.number_terms(spark.createDataFrame(rows, "doc int, term string, n long").repartition(7)).collect()}
    total = Counter()
    for _, term, n in rows:
        total[term] += n
    assert [t for t, _ in sorted(numbers.items(), key=lambda x: x[1])] == sorted(total, key=lambda t: (-total[t], t))
    assert sorted(numbers.values()) == list(range(97))


def test_vectors_hold_the_counts_of_each_speech(spark, odd):
    vectors, terms = corpus.count_vectors(spark, odd)
    names = {r["index"]: r.term for r in terms.collect()}
    found = {(r.speech_id, names[int(i)], int(n)) for r in vectors.collect() for i, n in zip(r.features.indices, r.features.values)}
    assert found == {(r.speech_id, r.term, r.n) for r in corpus.speech_terms(spark, odd).collect()}


def test_clusters_cover_all_speeches_and_beat_one_cluster(spark, sf001):
    vectors, _ = corpus.count_vectors(spark, sf001)
    points = {r.speech_id: r.features.toArray() for r in vectors.collect()}
    clusters = {r.speech_id: r.cluster for r in corpus.speech_clusters(spark, sf001).collect()}
    assert clusters.keys() == points.keys() and set(clusters.values()) <= set(range(4))

    def cost(groups):
        return sum(((g - g.mean(axis=0)) ** 2).sum() for g in groups)

    import numpy as np
    own = [np.array([points[s] for s, c in clusters.items() if c == k]) for k in set(clusters.values())]
    assert cost(own) < 0.95 * cost([np.array(list(points.values()))])


def test_topics_name_distinct_terms_by_falling_weight(spark, sf001):
    topics = corpus.speech_topics(spark, sf001).toPandas().sort_values(["topic", "rank"])
    assert len(topics) == 30 and not topics.duplicated(["topic", "term"]).any()
    assert topics.groupby("topic").weight.apply(lambda w: w.is_monotonic_decreasing and w.between(0, 1).all()).all()
