"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "parcela", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    On a cluster the master and sizing come from spark-submit; ``master`` and
    ``shuffle_partitions`` are for local runs and tests.
    """
    b = (SparkSession.builder.appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if master:
        # small local tables: let adaptive coalescing keep about one partition per core instead of
        # merging every shuffle under 1 MB into one task; large shuffles still follow the advisory size
        b = (b.master(master).config("spark.driver.memory", "8g")
             .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only for local runs.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that folder is
    used as is.  Only a local-mode session without any setting gets a fresh
    folder of its own, since a machine-local folder is useless on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running parcela jobs")
    path = tempfile.mkdtemp(prefix="parcela-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Frames made inside drop their shuffle files as soon as their action ends.

    Spark otherwise keeps them on the executors' disks until the driver collects garbage.  For frames whose
    result is stored and read from there: one that is run again shuffles again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def rows_one_by_one(spark: SparkSession) -> Iterator[None]:
    """Actions inside hand Python workers one row at a time, for rows of several megabytes each."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def joined_where_they_are(spark: SparkSession) -> Iterator[None]:
    """Joins inside take rows that were repartitioned by some of the join's keys as they lie.

    Spark otherwise shuffles both sides again by all keys, as some might hold too many rows.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def cut_lineage(df: DataFrame, spread: bool = False) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used between the stages of iterative jobs (imputation cascades, fold loops)
    so that plans do not grow with the number of stages and a lost executor
    only recomputes from the last written stage.

    With ``spread``, a result in fewer partitions than the cluster has cores
    (a small table after adaptive coalescing) is dealt round-robin over that
    many partitions and written again, so model fits that read it many times
    run on every core.  A large result keeps its partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    with shuffle_files_freed(df.sparkSession):
        out = df.select("*").checkpoint(eager=True)
    if spread:
        cores = df.sparkSession.sparkContext.defaultParallelism
        if out.rdd.getNumPartitions() < cores:
            out = out.repartition(cores).checkpoint(eager=True)
    return out


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for staged output."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


#: per thread, the folders stored inside each open :func:`last_stored_kept`
_open = threading.local()


@contextmanager
def last_stored_kept(spark: SparkSession) -> Iterator[None]:
    """Of the frames that :func:`stored` writes inside, only the last one keeps its files; the others are removed.

    For jobs in steps that store their result last, so that nothing read later needs the steps before it.
    """
    outer, own = getattr(_open, "folders", None), []
    _open.folders = own
    try:
        yield
    finally:
        _open.folders = outer
    if outer is not None:
        outer += own[-1:]
    for folder in own[:-1]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the shared checkpoint folder and read from there.

    Like :func:`cut_lineage`, for frames as long as the listings: packed by column they take a small part of the disk
    that a checkpoint's rows do.
    """
    path = scratch_path(df.sparkSession, "stored")
    with shuffle_files_freed(df.sparkSession):
        df.write.parquet(path)
    if getattr(_open, "folders", None) is not None:
        _open.folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], DataFrame]) -> DataFrame:
    """The frame that ``make`` builds, :func:`stored`; what was stored on the way to it is removed."""
    with last_stored_kept(spark):
        return stored(make())
