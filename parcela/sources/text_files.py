"""A folder that text files keep arriving in, loaded into a table: every file once, however often the load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcela.sources.tables import read_staged, stage_table

_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def _texts(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema("file string, text string").parquet(f"{table_dir}/texts")


def load_new_files(spark: SparkSession, folder: str, table_dir: str, files_per_batch: int = 100_000) -> None:
    """Append the text of all files in ``folder`` that earlier runs haven't loaded to the table in ``table_dir``.

    The manifest of loaded files is the stream's checkpoint, beside the table; the table's own log names the batches
    that count.  A run that breaks off therefore neither loses nor doubles a file when it is repeated.  A file counts
    as loaded by its path: one that is changed later is not read again, and one that arrives with an old date is.
    """
    files = (spark.readStream.format("binaryFile").schema(_FILE).option("maxFileAge", "36500d")
             .option("maxFilesPerTrigger", files_per_batch).load(folder))
    # bytes that aren't UTF-8 become replacement characters, so that one bad file doesn't stop all others
    texts = files.select(F.element_at(F.split("path", "/"), -1).alias("file"),
                         F.make_valid_utf8(F.col("content").cast("string")).alias("text"))
    (texts.writeStream.format("parquet").option("path", f"{table_dir}/texts")
     .option("checkpointLocation", f"{table_dir}/manifest").trigger(availableNow=True).start().awaitTermination())
    # Spark reads no row from an empty file: it is in the manifest only, one line of JSON for each file
    lines = spark.read.text(f"{table_dir}/manifest/sources/0").filter(F.col("value").startswith("{"))
    path = F.url_decode(F.replace(F.get_json_object("value", "$.path"), F.lit("+"), F.lit("%2B")))
    names = lines.select(F.element_at(F.split(path, "/"), -1).alias("file")).distinct()
    stage_table(names.join(_texts(spark, table_dir), "file", "left_anti"), f"{table_dir}/empty")


def read_loaded_files(spark: SparkSession, table_dir: str, metadata: DataFrame) -> DataFrame:
    """``metadata`` and ``text`` of every loaded file; both sides are matched on the column ``file``.

    A file that the metadata doesn't name has nulls there, until a later version of the metadata names it.
    """
    empty = read_staged(spark, f"{table_dir}/empty").select("file", F.lit("").alias("text"))
    return _texts(spark, table_dir).unionAll(empty).join(metadata, "file", "left")
