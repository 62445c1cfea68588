"""Writing tables with one folder per value."""

from pathlib import Path

from pyspark.sql import functions as F

from barcast.sources import parquet_sink


def test_many_small_folders_are_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(300).select(F.timestamp_seconds(F.col("id") * 60).alias("time"), "id")
    parquet_sink.write_many_folders(rows, f"{scratch_dir}/out")
    files = list(Path(scratch_dir, "out").glob("time=*/part-*.parquet"))
    assert len(files) == 300
    assert len({file.name.split("-")[1] for file in files}) == 3
    written = parquet_sink.read_partitioned(spark, f"{scratch_dir}/out", rows.schema).select("time", "id")
    assert written.exceptAll(rows).isEmpty()


def test_a_table_without_rows_is_written(spark, scratch_dir):
    parquet_sink.write_many_folders(spark.createDataFrame([], "time timestamp, id long"), f"{scratch_dir}/out")
    assert Path(scratch_dir, "out", "_SUCCESS").exists()
