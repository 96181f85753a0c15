"""Jobs in steps leave the files of their result, not those of the steps before it."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from parcela.plans import enrichment
from parcela.session import ensure_checkpoint_dir, last_stored_kept, stored


def _folders(spark):
    return {p.name for p in Path(urlparse(ensure_checkpoint_dir(spark)).path).glob("stored-*")}


def test_nested_steps_keep_what_the_outer_ones_need(spark):
    before = _folders(spark)
    with last_stored_kept(spark):
        first = stored(spark.range(3))
        with last_stored_kept(spark):
            second = stored(stored(first.select((F.col("id") * 2).alias("id"))).where("id > 0"))
        assert len(_folders(spark) - before) == 2
        out = stored(first.union(second))
    assert len(_folders(spark) - before) == 1
    assert sorted(r.id for r in out.collect()) == [0, 1, 2, 2, 4]


def test_stratum_map_keeps_only_its_rows(spark, sf0001):
    before = _folders(spark)
    out = enrichment.neighbourhood_stratum_map(spark, sf0001)
    assert len(_folders(spark) - before) == 1
    assert out.count() == out.select("property_id").distinct().count() > 0
