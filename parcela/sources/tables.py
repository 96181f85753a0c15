"""Declared schemas and readers for the project's tables.

Every table is read with a declared schema so that a changed file fails
loudly instead of silently changing types, and so that Parquet column pruning
and filter pushdown apply from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
#: line: parts -> vertices
LINE = T.ArrayType(T.ArrayType(POINT))
#: polygon: parts -> rings (outer first, then holes) -> vertices
POLY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))
TAGS = T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                 T.StructField("value", T.StringType())]))


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
TS = T.TimestampNTZType()

CRIME_OFFENCES = ["homicidios", "lesiones", "hurto_personas", "hurto_residencias", "hurto_comercio",
                  "hurto_autos", "hurto_motos", "hurto_bicicletas", "hurto_celulares",
                  "delitos_sexuales", "violencia_intrafamiliar"]
CRIME_YEARS = [2018, 2019, 2020, 2021]

SCHEMAS: dict[str, T.StructType] = {
    "listings": _schema(
        ("property_id", S), ("sample", S), ("city", S), ("operation_type", S), ("property_type", S),
        ("price", D), ("surface_total", D), ("surface_covered", D), ("rooms", I), ("bedrooms", I),
        ("bathrooms", D), ("lon", D), ("lat", D), ("title", S), ("description", S),
        ("published_at", TS), ("ingested_at", TS)),
    "blocks": _schema(
        ("block_id", L), ("block_code", S), ("stratum", I), ("appraisal_commercial", D),
        ("appraisal_cadastral", D), ("land_group", S), ("built_area_residential", D),
        ("snapshot_date", T.DateType()), ("geometry", POLY)),
    "places": _schema(
        ("place_id", L), ("kind", S), ("name", S), ("srid", I), ("x", D), ("y", D),
        ("geometry", POLY), ("tags", TAGS)),
    "bike_lanes": _schema(("lane_id", L), ("name", S), ("geometry", LINE)),
    "trees": _schema(("tree_id", L), ("upz_code", S), ("species", S), ("height_m", D),
                     ("lon", D), ("lat", D)),
    "speeches": _schema(("speech_id", L), ("speaker", S), ("year", I), ("party", S), ("text", S)),
    "boundaries": _schema(
        ("boundary_id", L), ("level", S), ("code", S), ("name", S), ("parent_code", S),
        ("public_space_m2", D), ("green_space_m2", D), ("street_lights", I), ("geometry", POLY)),
    "crime_stats": _schema(("district_code", S), ("district_name", S),
                           *[(f"{o}_{y}", D) for o in CRIME_OFFENCES for y in CRIME_YEARS]),
    "emotion_lexicon": _schema(("word", S), ("category", S)),
}

LISTING_COLUMNS = [f.name for f in SCHEMAS["listings"].fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one project table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read listings exported as header CSV with free text (quoted, ``NA`` missing).

    ``multiLine`` is on because descriptions hold line breaks; it keeps each
    file in one split, so large exports should be many files.
    """
    return (spark.read.schema(SCHEMAS["listings"])
            .option("header", True).option("nullValue", "NA").option("escape", '"')
            .option("multiLine", True).csv(path))


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Newest committed ``version=...`` folder of a staged table, or None."""
    fs, p = file_system(spark, table_dir)
    if not fs.exists(p):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()
                   and st.getPath().getName().startswith("version="))
    for name in reversed(names):
        if path_exists(spark, f"{table_dir.rstrip('/')}/{name}/_SUCCESS"):
            return f"{table_dir.rstrip('/')}/{name}"
    return None


def stage_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Write a new version of a staged table (Parquet, nested columns included) and read it back.

    Each run writes a fresh ``version=<time>-<id>`` folder and readers take the
    newest committed one, so a rerun replaces what readers see without
    deleting or appending to earlier output; old versions are left to the
    owner's retention policy.
    """
    import datetime as dt
    import uuid
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{table_dir.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_staged(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of a staged table written by :func:`stage_table`."""
    path = latest_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.parquet(path)
