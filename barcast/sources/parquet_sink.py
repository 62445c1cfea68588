"""Parquet sinks for validation tables, and reading them back."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.runtime import cut_lineage

FOLDERS_PER_TASK = 100


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str] = ("time",), mode: str = "errorifexists"
) -> None:
    """Write ``df`` as Parquet with one folder per value of ``by``.

    The default mode refuses an existing path, so a second run cannot silently replace
    or mix with the first.  Rows of one folder are gathered, but adaptive execution splits a
    folder too large for one task into files.
    """
    df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(path)


def write_many_folders(df: DataFrame, path: str, by: Sequence[str] = ("time",), mode: str = "errorifexists") -> None:
    """``write_partitioned`` for a table of many folders with a few rows each.

    Making a folder and its file takes far longer than writing such rows, so each task gets
    about ``FOLDERS_PER_TASK`` folders, however few bytes they hold.
    """
    rows = cut_lineage(df)
    tasks = math.ceil(rows.select(*by).distinct().count() / FOLDERS_PER_TASK)
    rows.repartition(max(1, tasks), *by).write.mode(mode).partitionBy(*by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet folder with a declared schema, partition columns
    included, so partition values are typed by the schema (a time with milliseconds
    stays a timestamp) instead of inferred."""
    return spark.read.schema(schema).parquet(path)


def partition_counts(spark: SparkSession, path: str, schema: T.StructType, by: str = "time") -> DataFrame:
    """Rows per partition folder of a written table."""
    return read_partitioned(spark, path, schema).groupBy(by).agg(F.count(F.lit(1)).cast("long").alias("rows"))
