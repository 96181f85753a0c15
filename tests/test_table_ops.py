"""Table-shaping operators, readers and reprojection on small hand-made rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from parcela.operators import layers as ly
from parcela.plans import enrichment
from parcela.sources.tables import read_listings_csv


def test_reproject_points(spark):
    df = spark.createDataFrame([(-8254374.051, 517944.331, 3857), (-74.1, 4.6, 4326),
                                (92334.879, 109320.965, ly.CITY_GRID_SRID)], "x double, y double, srid int")
    got = [(r["lon"], r["lat"]) for r in ly.reproject_points(df).collect()]
    assert got[0] == pytest.approx((-74.1503037085287, 4.647667757650823))
    assert got[1] == (-74.1, 4.6)
    assert got[2] == pytest.approx((-74.14659167, 4.680486111), abs=1e-7)


def test_csv_round_trip_with_free_text(spark):
    # invented listing text for the test, with quotes, commas and a line break
    d = tempfile.mkdtemp(prefix="parcela-csv-")
    with open(os.path.join(d, "l.csv"), "w", encoding="utf-8") as fh:
        fh.write("property_id,sample,city,operation_type,property_type,price,surface_total,surface_covered,rooms,"
                 "bedrooms,bathrooms,lon,lat,title,description,published_at,ingested_at\n")
        fh.write('a1,train,Bogotá D.C,Venta,Casa,5e8,NA,80,3,2,1,-74.1,4.6,"Casa, grande","dice ""hola""\n'
                 'y sigue",2024-01-01 00:00:00,2024-01-02 00:00:00\n')
    row = read_listings_csv(spark, os.path.join(d, "l.csv")).first()
    assert row["surface_total"] is None and row["title"] == "Casa, grande"
    assert row["description"] == 'dice "hola"\ny sigue'


def test_neighbourhood_stratum_map_runs(spark, sf0001):
    out = enrichment.neighbourhood_stratum_map(spark, sf0001)
    assert out.count() == out.select("property_id").distinct().count()
