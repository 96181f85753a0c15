"""Cascaded imputation, modes, outliers and binning on hand-worked groups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from parcela.operators.profile import kernel_density


def test_kernel_density_close_to_exact(spark):
    import math
    vals = [float(v) for v in [1, 2, 2, 3, 7, 7.5, 8, 20]]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = kernel_density(df, "v").orderBy("point").collect()
    n = len(vals)
    mean = sum(vals) / n
    sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    q = sorted(vals)

    def qt(p):
        h = (n - 1) * p
        lo = math.floor(h)
        return q[lo] + (h - lo) * (q[min(lo + 1, n - 1)] - q[lo])

    h = 0.9 * min(sd, (qt(0.75) - qt(0.25)) / 1.34) * n ** -0.2
    exact = [sum(math.exp(-0.5 * ((r["x"] - v) / h) ** 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
             for r in rows]
    top = max(exact)
    assert len(rows) == 512
    assert all(abs(r["density"] - e) <= 0.01 * top for r, e in zip(rows, exact))
    assert rows[0]["x"] == pytest.approx(min(vals) - 3 * h)
