"""Bar CSV files: per-feed data sets with a header line.

Files are laid out by the feed's manifest path: ``<root>/path=<feeds.path>/part-*.csv``
(the partition value is the manifest path, so a scan recovers ``feed_id`` by joining
the manifest on it).  Writers set blank trimming off so raw text survives exactly, and
null is written as an empty field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.schemas import BAR_FIELDS, TYPED_CSV
from barcast.runtime import join_small

_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_feed_files(
    lines: DataFrame, feeds: DataFrame, dest: str, columns: Sequence[str] = BAR_FIELDS,
    mode: str = "errorifexists",
) -> None:
    """Write each feed's rows as CSV with a header, in a folder named by its manifest
    path.  ``lines`` needs feed_id and ``columns``; ``feeds`` feed_id and path."""
    manifest = feeds.select("feed_id", "path")
    rows = join_small(lines, manifest, "feed_id").select("path", *columns)
    (
        rows.hint("rebalance", "path")
        .write.mode(mode)
        .options(**_WRITE_OPTIONS)
        .partitionBy("path")
        .csv(dest)
    )


def _with_feed_id(spark: SparkSession, scanned: DataFrame, feeds: DataFrame) -> DataFrame:
    manifest = feeds.select("feed_id", "path")
    return join_small(scanned, manifest, "path")


def scan_strings(
    spark: SparkSession, src: str, feeds: DataFrame, columns: Sequence[str] = BAR_FIELDS
) -> DataFrame:
    """Scan bar CSV files with their header ``columns``, every column as text.

    An empty field reads as null; all other text (blanks, NaN, junk) is kept exactly.
    ``feed_id`` comes from the manifest path each file was written under.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (*columns, "path")])
    scanned = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(src)
    )
    return _with_feed_id(spark, scanned, feeds).select("feed_id", *columns)


class HeaderMismatch(ValueError):
    """A CSV file whose header does not name exactly the expected columns."""


def scan_by_header(
    spark: SparkSession, src: str, feeds: DataFrame, schema: T.StructType = TYPED_CSV
) -> DataFrame:
    """Scan bar CSV files whose header may list the columns in any order, matching
    columns by header name and casting them to ``schema``.

    The first line of every file is its header: it is the first row of the file's
    split at offset 0.  Headers are checked to be a permutation of the schema's names;
    otherwise the scan fails before any row is loaded, so columns can never shift.
    Lines are parsed with Spark's CSV line parser.
    """
    names = [f.name for f in schema.fields]
    k = len(names)
    text = spark.read.text(src).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("path"),
        F.monotonically_increasing_id().alias("_id"),
    )
    headers = (
        text.where(F.col("start") == 0)
        .groupBy("file")
        .agg(F.min_by("value", "_id").alias("header"), F.min("_id").alias("_hid"))
        .withColumn("_h", F.split(F.col("header"), ","))
    )
    expected = F.array_sort(F.array(*[F.lit(n) for n in names]))
    bad = headers.where(
        (F.size("_h") != k) | (F.array_sort(F.transform("_h", lambda x: F.trim(x))) != expected)
    )
    wrong = bad.select("file", "header").limit(5).collect()
    if wrong:
        raise HeaderMismatch(
            "CSV header does not match the expected columns "
            f"{names}: " + "; ".join(f"{r['file']}: {r['header']!r}" for r in wrong)
        )
    string_schema = ", ".join(f"_c{i} string" for i in range(k))
    body = join_small(text, headers.select("file", "_hid", "_h"), "file").where(
        (F.col("start") != 0) | (F.col("_id") != F.col("_hid"))
    )
    parsed = body.select(
        "path", "_h", F.from_csv(F.col("value"), string_schema, {"nullValue": ""}).alias("r")
    )
    cols = []
    for f in schema.fields:
        picked = F.lit(None).cast("string")
        for i in range(k):
            picked = F.when(F.trim(F.col("_h")[i]) == F.lit(f.name), F.col(f"r._c{i}")).otherwise(picked)
        cols.append(picked.cast(f.dataType).alias(f.name))
    out = parsed.select("path", *cols)
    return _with_feed_id(spark, out, feeds).select("feed_id", *names)


def export_bars(bars: DataFrame, dest: str) -> None:
    """Write bars as one CSV folder per feed (``feed_id=<id>``) with the header
    time,open,close,high,low,volume, replacing any earlier output.  Doubles are written
    in their shortest exact decimal form and read back to the same value.  A feed too large
    for one task is written as several files of its folder."""
    rows = bars.select(
        "feed_id", F.col("time_ms").alias("time"), "open", "close", "high", "low", "volume"
    )
    (
        rows.hint("rebalance", "feed_id")
        .write.mode("overwrite")
        .options(**_WRITE_OPTIONS)
        .partitionBy("feed_id")
        .csv(dest)
    )


def read_exported(spark: SparkSession, src: str) -> DataFrame:
    """Read an export back: typed columns plus feed_id from the folder name."""
    schema = T.StructType([*TYPED_CSV.fields, T.StructField("feed_id", T.LongType())])
    df = spark.read.schema(schema).option("header", "true").option("nullValue", "").csv(src)
    return df.select("feed_id", F.col("time").alias("time_ms"), "open", "close", "high", "low", "volume")
