"""Access to the input tables, stored as one Parquet data set per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from barcast.runtime import join_small


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bar_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV lines: feed_id, the six text fields, ingested_at."""
    return read_table(spark, root, "bar_rows")


def bar_docs(spark: SparkSession, root: str) -> DataFrame:
    """Delivered JSON envelope documents: doc_id, feed_id, path, received_at, body."""
    return read_table(spark, root, "bar_docs")


def feeds(spark: SparkSession, root: str) -> DataFrame:
    """The feed manifest: one row per source feed."""
    return read_table(spark, root, "feeds")


def pairs(spark: SparkSession, root: str) -> DataFrame:
    """Trading pairs."""
    return read_table(spark, root, "pairs")


def feed_symbols(spark: SparkSession, root: str) -> DataFrame:
    """feed_id, pair_id, symbol (the pair's), format, venue, for every feed."""
    f = feeds(spark, root).select("feed_id", "pair_id", "format", "venue")
    p = pairs(spark, root).select("pair_id", "symbol")
    return join_small(f, p, "pair_id", "left")
