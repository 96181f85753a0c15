"""Staged load and the streaming upsert: validation, de-duplication, restart safety."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parcela.operators.listings import current_listings, split_valid, staged_listings
from parcela.plans import staging
from parcela.sources.tables import SCHEMAS, read_staged, read_table
from parcela.streaming.upsert import KEYED_COLUMNS, apply_batch, read_keyed_table, run_upsert_stream


def test_validation_reasons(spark):
    rows = [("a", "train", 5e8, -74.1, 4.6, 1.0), ("b", " TEST ", None, -74.1, 4.6, 1.0),
            ("c", "train", None, -74.1, 4.6, 1.0), ("d", "train", 5e8, 4.6, -74.1, 1.0),
            ("e", "train", 2.0, -74.1, 4.6, 1.0), ("f", "test", None, -74.1, 4.6, -1.0), ("g", "otro", 1e9, -74.1, 4.6, 1.0)]
    df = spark.createDataFrame(rows, "property_id string, sample string, price double, lon double, lat double, "
                                     "bathrooms double")
    for c in ["surface_total", "surface_covered"]:
        df = df.withColumn(c, F.lit(None).cast("double"))
    for c in ["bedrooms", "rooms"]:
        df = df.withColumn(c, F.lit(None).cast("int"))
    good, bad = split_valid(df)
    assert sorted(r[0] for r in good.select("property_id").collect()) == ["a", "b"]
    reasons = {r["property_id"]: r["reason"] for r in bad.collect()}
    assert set(reasons) == {"c", "d", "e", "f", "g"} and reasons["d"] == "coordinates outside the map window"


def test_staged_load_one_row_per_listing_and_rerun_replaces(spark, sf001):
    out = tempfile.mkdtemp(prefix="parcela-test-stage-")
    a = staging.listings_load(spark, sf001, out)
    n1 = a.count()
    b = staging.listings_load(spark, sf001, out)
    assert b.count() == n1 == b.select("property_id").distinct().count()
    # readers see one current version, not the two runs appended
    assert read_staged(spark, f"{out}/listings").count() == n1
    assert b.filter(F.col("versions") < 1).count() == 0
    assert set(b.select("sample").distinct().toPandas()["sample"]) <= {"train", "test"}


def _batch_answer(spark, root):
    good, _ = split_valid(read_table(spark, root, "listings"))
    return staged_listings(good).select(*KEYED_COLUMNS)


@pytest.mark.parametrize("compact_every", [10, 2])
def test_stream_restart_equals_batch(spark, sf001, compact_every):
    # split the listings into several files; run the stream on the first files, stop, then add the rest
    work = tempfile.mkdtemp(prefix="parcela-test-stream-")
    src = f"{work}/source"
    raw = read_table(spark, sf001, "listings").withColumn("_part", F.xxhash64("property_id", "ingested_at") % 4)
    for i in range(4):
        raw.filter(F.abs(F.col("_part")) == i).drop("_part").coalesce(1).write.mode("overwrite") \
            .parquet(f"{work}/staging{i}")
    import glob
    import shutil
    os.makedirs(src)
    files = [glob.glob(f"{work}/staging{i}/*.parquet")[0] for i in range(4)]
    for i, f in enumerate(files[:2]):
        shutil.copy(f, f"{src}/part{i}.parquet")
    run_upsert_stream(spark, src, f"{work}/table", f"{work}/ckpt", compact_every=compact_every)
    # replay of an already applied batch changes nothing; then the remaining files arrive
    run_upsert_stream(spark, src, f"{work}/table", f"{work}/ckpt", compact_every=compact_every)
    for i, f in enumerate(files[2:], start=2):
        shutil.copy(f, f"{src}/part{i}.parquet")
    run_upsert_stream(spark, src, f"{work}/table", f"{work}/ckpt", compact_every=compact_every)
    got = read_keyed_table(spark, f"{work}/table")
    if compact_every == 2:
        assert glob.glob(f"{work}/table/base/upto=3/attempt=*/_SUCCESS")
    want = _batch_answer(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_current_listing_prefers_later_then_priced(spark):
    schema = SCHEMAS["listings"]
    import datetime as dt
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    base = {f.name: None for f in schema.fields}
    rows = []
    for pid, ing, pub, price in [("x", t1, t1, 9.0), ("x", t2, t1, None), ("x", t2, t1, 5.0), ("y", t1, t1, None)]:
        r = dict(base, property_id=pid, ingested_at=ing, published_at=pub, price=price, sample="train")
        rows.append(tuple(r[f.name] for f in schema.fields))
    cur = {r["property_id"]: r["price"] for r in current_listings(spark.createDataFrame(rows, schema)).collect()}
    assert cur == {"x": 5.0, "y": None}


def test_uncommitted_attempt_is_left_in_place_and_ignored(spark, sf0001):
    # a try cut short by a crash leaves an attempt folder holding only hidden temporary files
    table = f"{tempfile.mkdtemp(prefix='parcela-test-attempt-')}/table"
    os.makedirs(f"{table}/changes/batch=0/attempt=crashed/_temporary/0")
    raw = read_table(spark, sf0001, "listings")
    apply_batch(raw, 0, table, compact_every=0)
    apply_batch(raw, 0, table, compact_every=0)  # a replay of the committed batch writes nothing
    attempts = sorted(os.listdir(f"{table}/changes/batch=0"))
    assert len(attempts) == 2 and "attempt=crashed" in attempts
    got = read_keyed_table(spark, table)
    want = _batch_answer(spark, sf0001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
