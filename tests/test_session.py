"""Lineage cuts: results stay right and the session's own settings come back."""

from pyspark.sql import functions as F

from parcela.session import cut_lineage, shuffle_files_freed

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_cut_lineage_keeps_rows_and_column_references(spark):
    counts = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    cut = cut_lineage(counts)
    assert sorted(cut.collect()) == sorted(counts.collect())
    assert cut.where(counts.k == 2).first()["count"] == 14


def test_shuffle_files_freed_restores_the_setting_and_frames_run_again(spark):
    before = spark.conf.get(CLEANUP)
    with shuffle_files_freed(spark):
        assert spark.conf.get(CLEANUP) == "true"
        counts = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()
    assert spark.conf.get(CLEANUP) == before
    assert sorted(counts.collect()) == sorted(counts.collect())


def test_large_rows_reach_python_one_by_one(spark):
    """Rows of several megabytes must not be gathered into one batch."""
    import pyarrow as pa

    from parcela.session import rows_one_by_one

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    with rows_one_by_one(spark):
        got = spark.range(0, 5, 1, 1).mapInArrow(sizes, "n bigint").collect()
    assert [r.n for r in got] == [1] * 5
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
