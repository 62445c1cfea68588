"""The bar tables every series job starts from: curated CSV bars, envelope bars and
their union.

Valid CSV lines and envelope elements are unioned *before* de-duplication, so the
unified table costs one shuffle (by feed and day) and the series windows downstream
reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.functions.numeric import epoch_ms_to_timestamp
from barcast.operators.curation import latest_per_key, parse_lines, quarantine, valid_lines
from barcast.runtime import join_small
from barcast.schemas import ENVELOPE_BAR, MEASURES
from barcast.sources import envelopes, tables
from barcast.sources.parquet_sink import read_partitioned, write_partitioned
from barcast.sources.single_document import scan_document

# Tie-break among rows of one feed and minute that arrived at the same instant.
TIEBREAK = (*MEASURES, "doc_id", "pos")


def _csv_candidates(raw: DataFrame) -> DataFrame:
    return (
        valid_lines(raw)
        .select(
            "feed_id",
            "time_ms",
            *MEASURES,
            F.col("ingested_at").alias("arrival"),
            F.lit(None).cast("long").alias("doc_id"),
            F.lit(None).cast("int").alias("pos"),
            F.lit("csv").alias("_src"),
        )
    )


def _json_candidates(docs: DataFrame) -> DataFrame:
    return (
        envelopes.flatten(docs)
        .where(F.col("time_ms").isNotNull())
        .select(
            "feed_id",
            "time_ms",
            *MEASURES,
            F.col("received_at").alias("arrival"),
            "doc_id",
            "pos",
            F.lit("json").alias("_src"),
        )
    )


def arrivals(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Every valid CSV line and every envelope element with a time, as they arrived."""
    return _csv_candidates(lines).unionByName(_json_candidates(docs))


def bar_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals of both input tables."""
    return arrivals(tables.bar_rows(spark, root), tables.bar_docs(spark, root))


def _finish(spark: SparkSession, root: str, kept: DataFrame) -> DataFrame:
    symbols = tables.feed_symbols(spark, root).select("feed_id", "symbol", "format")
    out = join_small(kept, symbols, "feed_id", "left")
    return out.withColumn("time", epoch_ms_to_timestamp(F.col("time_ms")))


def curated_bars_df(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """Curated CSV bars with the day bucket and ``arrival`` (= ingested_at), from raw
    ``lines`` or, without them, from the table of raw lines."""
    lines = tables.bar_rows(spark, root) if lines is None else lines
    return _finish(spark, root, latest_per_key(_csv_candidates(lines), "arrival", TIEBREAK))


def envelope_bars_df(spark: SparkSession, root: str) -> DataFrame:
    """Envelope bars with the day bucket and ``arrival`` (= received_at)."""
    kept = latest_per_key(_json_candidates(tables.bar_docs(spark, root)), "arrival", TIEBREAK)
    return _finish(spark, root, kept)


def unified_bars_df(spark: SparkSession, root: str) -> DataFrame:
    """Bars of both formats, one row per feed and minute, the latest arrival winning.

    Columns: feed_id, day, time_ms, time, symbol, format, measures, arrival.
    """
    return _finish(spark, root, latest_per_key(bar_arrivals(spark, root), "arrival", TIEBREAK))


def curated_bars(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV bar lines as one typed, validated, de-duplicated table keyed by feed and
    minute (the latest ingested line wins)."""
    return curated_bars_df(spark, root).select(
        "feed_id", "symbol", "time_ms", "time", *MEASURES, F.col("arrival").alias("ingested_at")
    )


def _stored(bars: DataFrame, out: str) -> DataFrame:
    """``bars`` written as Parquet with one folder per symbol, and read back."""
    write_partitioned(bars, out, ("symbol",))
    return read_partitioned(bars.sparkSession, out, bars.schema).select(*bars.columns)


def load_curated_bars(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the raw CSV lines: curated bars go to ``<out>/bars``, one folder per symbol,
    and every rejected line to ``<out>/quarantine``.  Returns the written bars."""
    bad_line_quarantine(spark, root).write.parquet(f"{out}/quarantine")
    return _stored(curated_bars(spark, root), f"{out}/bars")


def load_envelope_bars(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the bars of the JSON documents to ``<out>/bars``, one folder per symbol, and
    return the written bars.  Documents that cannot be read whole give no bars; they are set
    aside with the reason in ``<out>/quarantine``."""
    judged = envelopes.with_fault(tables.bar_docs(spark, root))
    judged.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    return _stored(envelope_bars(spark, root), f"{out}/bars")


def load_quarantine(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write every raw CSV line that curation rejects to ``out`` and return the written lines."""
    bad_line_quarantine(spark, root).write.parquet(out)
    return spark.read.parquet(out)


def bad_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every raw CSV line that curation rejects, untouched, with the reason."""
    return quarantine(tables.bar_rows(spark, root))


def numeric_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every raw CSV line typed, with a flag for lines that do not parse."""
    return parse_lines(tables.bar_rows(spark, root))


def envelope_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every JSON envelope document's results array."""
    return envelopes.flatten(tables.bar_docs(spark, root))


def envelope_bars(spark: SparkSession, root: str) -> DataFrame:
    """One typed bar per JSON feed and minute, the latest delivery winning."""
    return envelope_bars_df(spark, root).select(
        "feed_id", "symbol", "time_ms", "time", *MEASURES, F.col("arrival").alias("received_at")
    )


def unified_bars(spark: SparkSession, root: str) -> DataFrame:
    """One long bar table over both source formats."""
    return unified_bars_df(spark, root).select(
        "feed_id", "symbol", "format", "time_ms", "time", *MEASURES, "arrival"
    )


def envelope_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """The merged schema JSON envelope documents infer to, one row per leaf path."""
    return envelopes.infer_schema(tables.bar_docs(spark, root))


def bar_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every bar with the time it was valid, so that a past forecast can
    be repeated on what was known then.

    An arrival starts a version when it changes a measure.  Of different values that
    arrive at the same instant, the one that de-duplication keeps counts.
    """
    values = F.struct(*MEASURES)
    bar = Window.partitionBy("feed_id", "time_ms")
    at_once = Window.partitionBy("feed_id", "time_ms", "arrival").orderBy(*[F.col(c).desc_nulls_last() for c in TIEBREAK])
    in_order = bar.orderBy("arrival")
    rows = bar_arrivals(spark, root).withColumn("_place", F.row_number().over(at_once)).where("_place = 1")
    rows = rows.select("feed_id", "time_ms", *MEASURES, "arrival", F.lag(values).over(in_order).alias("_before"))
    # A struct of nulls equals another one, but not the missing row before the first.
    starts = rows.where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    return starts.select(
        "feed_id", "time_ms", F.row_number().over(in_order).alias("version"), *MEASURES,
        F.col("arrival").alias("known_from"), F.lead("arrival").over(in_order).alias("known_to"),
    )


def load_documents(spark: SparkSession, docs: DataFrame, out: str) -> DataFrame:
    """Load the bars of all whole documents to ``<out>/bars`` and set every other
    document aside, untouched and with the reason, in ``<out>/quarantine``, which is
    returned.  Nothing is taken from a document that is broken, and none stops the job."""
    judged = envelopes.with_fault(docs)
    judged.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    envelopes.flatten(judged.where(F.col("reason").isNull())).write.parquet(f"{out}/bars")
    return spark.read.parquet(f"{out}/quarantine")


def load_single_document(spark: SparkSession, path: str, out: str, element: T.StructType = ENVELOPE_BAR) -> DataFrame:
    """Load the bars of one JSON document, however large it is, to ``out``, and return the
    written rows: ``pos`` and the fields of ``element``, with ``time`` as ``time_ms``.  A file
    that is not one complete JSON object raises ValueError and leaves no output."""
    scan_document(spark, path, element).withColumnRenamed("time", "time_ms").write.parquet(out)
    return spark.read.parquet(out)
