"""Late lines in batches, and tables named after coins.  All bars here are made up."""

import pytest
from pyspark.sql import functions as F

from barcast.plans import named_tables

T0 = 1609459200000
HOUR = 3_600_000


def lines(spark, rows):
    """Raw lines from (feed, hour of the bar, hour of arrival); a null hour is a bad time."""
    table = spark.createDataFrame(rows, "feed_id long, bar_hour int, arrival_hour int")
    time = F.coalesce((F.lit(T0) + F.col("bar_hour") * HOUR).cast("string"), F.lit("n/a"))
    prices = {c: F.col("arrival_hour").cast("string") for c in ("open", "close", "high", "low", "volume")}
    arrival = F.timestamp_millis(F.lit(T0) + F.col("arrival_hour") * HOUR)
    return table.withColumns({"time": time, **prices, "ingested_at": arrival}).drop("bar_hour", "arrival_hour")


def test_named_tables_are_read_by_path_and_never_replaced(spark, scratch_dir):
    feeds = spark.createDataFrame([(1, 1, "csv"), (2, 1, "json"), (3, 9, "json")], "feed_id long, pair_id long, format string")
    pairs = spark.createDataFrame([(1, "abc")], "pair_id long, base string")
    rows = spark.range(1, 4).selectExpr(
        "'tree' as model", "id as feed_id", "timestamp '2021-01-01 00:01:00' as time", "float(1) as close",
        "float(2) as future", "float(3) as prediction", "float(null) as error_pct",
    )
    out = f"{scratch_dir}/out"
    named = named_tables.with_names(rows, feeds, pairs)
    coins = named_tables.write_named(named, out)
    assert {(r.feed_id, r.table_name, r.future_name) for r in named_tables.read_named(spark, out, coins).collect()} == {
        (1, "valid_tree_spark", "ABC_future"), (2, "ABC_tree_spark", "ABC_future"), (3, "UNLISTED_tree_spark", "UNLISTED_future"),
    }
    table = spark.read.parquet(f"{out}/coin=ABC/feed_id=2/table_name=ABC_tree_spark")
    assert table.columns == ["close", "ABC_future", "Predictions", "Error_%", "time"]
    with pytest.raises(FileExistsError):
        named_tables.write_named(named, out)
