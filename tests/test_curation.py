"""Typing of raw lines.  The lines here are made up."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from barcast.operators.curation import latest_per_key, valid_lines
from barcast.schemas import MEASURES


def test_fields_are_typed_once(spark):
    fields = "feed_id long, time string, open string, close string, high string, low string, volume string, ingested_at timestamp"
    raw = spark.createDataFrame([(1, "60000", " 1.5", "NaN", "2", "", "3e1", None), (1, "60000", "n/a", "1", "1", "1", "1", None)], fields)
    found = valid_lines(raw)
    assert [tuple(r) for r in found.collect()] == [(1, 60000, 1.5, None, 2.0, None, 30.0, None)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line]


def test_deduplicated_bars_are_sorted_once_for_the_day_windows(spark):
    rows = spark.range(100).select(
        F.lit(1).cast("long").alias("feed_id"), (F.col("id") % 50 * 60_000).alias("time_ms"),
        *[F.col("id").cast("double").alias(c) for c in MEASURES], F.timestamp_seconds("id").alias("ingested_at"),
    )
    kept = latest_per_key(rows, "ingested_at")
    latest_first = Window.partitionBy("feed_id", "day").orderBy(F.col("time_ms").desc())
    windows = kept.withColumn("place", F.row_number().over(latest_first))
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert sum("Sort [" in line for line in plan.splitlines()) == 1
    assert {(r["time_ms"] // 60_000, r["close"], r["place"]) for r in windows.collect()} == {(k, k + 50.0, 50 - k) for k in range(50)}
