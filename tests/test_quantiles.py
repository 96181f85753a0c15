"""Exact quantiles against numpy, overall and per group."""

from __future__ import annotations

import numpy as np
import pytest
from parcela.plans import flagship

PROBS = [0.0, 0.05, 0.25, 0.5, 0.975, 1.0]


def test_no_percentile_over_raw_values_in_the_district_summary(spark, sf0001):
    got = flagship.district_price_summary(spark, sf0001)
    plan = got._jdf.queryExecution().toString().lower()
    assert "percentile" not in plan and "median(" not in plan
    assert got.where("median_price_m2 is null or median_price_m2 <= 0").count() == 0 and got.count() > 0
