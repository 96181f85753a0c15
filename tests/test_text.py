"""Text extractors on hand-worked strings, including the odd cases they must get right."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from parcela.operators import corpus as co


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_ngrams_short_rows_have_none(spark):
    df = spark.createDataFrame([("uno",), ("uno dos tres",), ("",)], "t string")
    got = sorted((r["ngram"], r["count"]) for r in co.ngram_counts(df, "t", 2).collect())
    assert got == [("dos tres", 1), ("uno dos", 1)]


def test_normalize_keeps_accents_and_drops_digits(spark):
    df = spark.createDataFrame([("¡Canción, cancion 2024! de la Paz.\nfin",)], "t string")
    assert df.select(co.normalize(F.col("t"))).first()[0] == ["canción", "cancion", "paz", "fin"]


@pytest.mark.parametrize("term,stem", [("casas", "casa"), ("meses", "mes"), ("rapidamente", "rapida"),
                                       ("res", "res"), ("gas", "gas")])
def test_stems(spark, term, stem):
    rules = [("es", ""), ("s", ""), ("mente", "")]
    assert _apply(spark, lambda c: co.stem_expr(c, rules), [term]) == [stem]
