"""Validation tables under the table and column names that older readers expect.

Those readers open one table per model and coin and look for columns named after the
coin.  Each feed keeps tables of its own, at
``<out>/coin=<COIN>/feed_id=<feed>/table_name=<table>``, partitioned by bar time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.plans.forecast import forecast
from barcast.runtime import cut_lineage, join_small, path_exists
from barcast.sources import parquet_sink, tables

# How the table names of each model end; CSV feeds start them with "valid", JSON feeds
# with the coin.
TABLE_ENDINGS = {"linear": "_lr_spark", "tree": "_tree_spark"}
CSV_PREFIX = "valid"
PREDICTION, ERROR = "Predictions", "Error_%"
# The coin of a feed whose pair is not listed.
NO_COIN = "UNLISTED"


def _future(coin: str) -> str:
    return f"{coin}_future"


def with_names(validations: DataFrame, feeds: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add each row's ``coin`` (the base currency of the feed's pair, in upper case) and
    ``table_name``."""
    coins = join_small(feeds.select("feed_id", "pair_id", "format"), pairs.select("pair_id", "base"), "pair_id", "left")
    coins = coins.select("feed_id", "format", F.coalesce(F.upper("base"), F.lit(NO_COIN)).alias("coin"))
    start = F.when(F.col("format") == "csv", F.lit(CSV_PREFIX)).otherwise(F.col("coin"))
    endings = F.create_map(*[F.lit(text) for item in TABLE_ENDINGS.items() for text in item])
    return join_small(validations, coins, "feed_id").withColumn("table_name", F.concat(start, endings[F.col("model")]))


def write_named(named: DataFrame, out: str) -> list[str]:
    """Write the tables of ``with_names`` below ``out`` and return the coins.

    Columns are named after the coin, so each coin is a write of its own; there are no more
    of them than listed currencies.  An existing ``out`` is refused before anything is written.
    """
    if path_exists(named.sparkSession, out):
        raise FileExistsError(f"{out} already exists")
    named = cut_lineage(named)
    coins = sorted(row["coin"] for row in named.select("coin").distinct().toLocalIterator())
    for coin in coins:
        part = named.where(F.col("coin") == coin).select(
            "feed_id", "table_name", "time", "close", F.col("future").alias(_future(coin)),
            F.col("prediction").alias(PREDICTION), F.col("error_pct").alias(ERROR),
        )
        parquet_sink.write_many_folders(part, f"{out}/coin={coin}", ("feed_id", "table_name", "time"))
    return coins


def read_named(spark: SparkSession, out: str, coins: list[str]) -> DataFrame:
    """All tables below ``out`` in one scan: table_name, feed_id, future_name (the name of
    the coin's column), time, close, future, prediction, error_pct."""
    values = ", ".join(f"`{name}` float" for name in ("close", *map(_future, coins), PREDICTION, ERROR))
    schema = f"{values}, coin string, feed_id long, table_name string, time timestamp"
    rows = spark.read.schema(schema).parquet(out) if coins else spark.createDataFrame([], schema)
    futures = [F.col(f"`{_future(coin)}`") for coin in coins] or [F.lit(None).cast("float")]
    return rows.select(
        "table_name", "feed_id", F.concat("coin", F.lit("_future")).alias("future_name"), "time", "close",
        F.coalesce(*futures).alias("future"), F.col(PREDICTION).alias("prediction"), F.col(f"`{ERROR}`").alias("error_pct"),
    )


def source_named_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write both validation tables of every feed under the names older readers use, and
    return the written rows."""
    named = with_names(forecast(spark, root).validations(), tables.feeds(spark, root), tables.pairs(spark, root))
    return read_named(spark, out, write_named(named, out))
