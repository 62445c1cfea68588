"""Data-quality reports over raw lines, envelope documents and bars.

All of them are aggregations with map-side combining (or per-day windows), so they
scale with the data and are unaffected by a hot feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numeric import utc_day
from barcast.functions.text import field_status, time_status
from barcast.operators import series
from barcast.schemas import BAR_FIELDS, DAY_MS, MEASURES, MINUTE_MS
from barcast.sources.envelopes import BOM, without_bom
from barcast.schemas import ENVELOPE


def _status(c: str) -> Column:
    return time_status(F.col(c)) if c == "time" else field_status(F.col(c))


def field_counts(raw: DataFrame) -> DataFrame:
    """Per feed and raw CSV column: NaN, null/empty and otherwise unparseable fields,
    plus the feed's line count.  Malformed text never raises."""
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c in BAR_FIELDS:
        s = _status(c)
        aggs += [
            F.count_if(s == "nan").alias(f"{c}__nan"),
            F.count_if(s == "null").alias(f"{c}__null"),
            F.count_if(s == "bad").alias(f"{c}__bad"),
        ]
    per_feed = raw.groupBy("feed_id").agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__nan`, `{c}__null`, `{c}__bad`" for c in BAR_FIELDS)
    return per_feed.selectExpr(
        "feed_id",
        "lines",
        f"stack({len(BAR_FIELDS)}, {stacked}) AS (column_name, nan_count, null_count, bad_count)",
    )


def input_shape(raw: DataFrame, docs: DataFrame) -> DataFrame:
    """Per feed: raw lines, documents, flattened elements, and the 6 bar columns."""
    lines = raw.groupBy("feed_id").agg(F.count(F.lit(1)).alias("raw_lines"))
    sizes = docs.select(
        "feed_id",
        F.coalesce(F.size(F.from_json(without_bom(F.col("body")), ENVELOPE)["results"]), F.lit(0)).alias("k"),
    )
    sizes = sizes.select("feed_id", F.greatest("k", F.lit(0)).alias("k"))
    documents = sizes.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("k").alias("elements")
    )
    out = lines.join(documents, "feed_id", "full")
    return out.select(
        "feed_id",
        F.coalesce("raw_lines", F.lit(0)).cast("long").alias("raw_lines"),
        F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
        F.coalesce("elements", F.lit(0)).cast("long").alias("elements"),
        F.lit(len(BAR_FIELDS)).alias("columns"),
    )


def duplicate_lines(parsed_valid: DataFrame) -> DataFrame:
    """Per feed, over valid parsed lines: lines, exact repeats (equal in every field
    including ingested_at), distinct times, times with conflicting versions, and lines
    that de-duplication does not keep.

    The lines are partitioned once by (feed_id, time_ms); the nested aggregations all
    reuse that partitioning and only the per-time summary moves again.
    """
    vals = [*MEASURES]
    by_time = parsed_valid.repartition("feed_id", "time_ms")
    versions = by_time.groupBy("feed_id", "time_ms", *vals, "ingested_at").agg(
        F.count(F.lit(1)).alias("c")
    )
    per_version = versions.groupBy("feed_id", "time_ms", *vals).agg(
        F.sum("c").alias("c"), F.count(F.lit(1)).alias("distinct_lines")
    )
    per_time = per_version.groupBy("feed_id", "time_ms").agg(
        F.sum("c").alias("lines"),
        F.sum("distinct_lines").alias("distinct_lines"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_time.groupBy("feed_id").agg(
        F.sum("lines").cast("long").alias("lines"),
        (F.sum("lines") - F.sum("distinct_lines")).cast("long").alias("exact_repeats"),
        F.count(F.lit(1)).cast("long").alias("keys"),
        F.count_if(F.col("versions") >= 2).cast("long").alias("conflicting_keys"),
        (F.sum("lines") - F.count(F.lit(1))).cast("long").alias("superseded"),
    )


def deliveries(docs: DataFrame) -> DataFrame:
    """Per JSON feed: documents, distinct paths, repeated and revised deliveries, empty
    documents, bodies with a byte-order mark, and the largest delay after the end of
    the day a document covers (whole hours, rounded down)."""
    doc = F.from_json(without_bom(F.col("body")), ENVELOPE)
    rows = docs.select(
        "feed_id",
        "path",
        "received_at",
        F.sha2(F.col("body"), 256).alias("h"),
        F.col("body").startswith(BOM).alias("bom"),
        doc["results"].alias("results"),
    ).select(
        "feed_id", "path", "received_at", "h", "bom",
        F.size("results").alias("k"),  # null for a document that cannot be read
        F.array_max(F.col("results.time")).alias("last_ms"),
    )
    earlier = (
        Window.partitionBy("feed_id", "path")
        .orderBy(F.unix_micros("received_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    same = Window.partitionBy("feed_id", "path", "h")
    rows = rows.select(
        "*", F.min("h").over(earlier).alias("_least"), F.max("h").over(earlier).alias("_most"),
        F.min(F.unix_micros("received_at")).over(same).alias("_first"),
    )
    repeated = F.unix_micros("received_at") > F.col("_first")
    revised = F.coalesce((F.col("_least") != F.col("h")) | (F.col("_most") != F.col("h")), F.lit(False))
    day_end_ms = (F.floor(F.col("last_ms") / DAY_MS) + 1) * DAY_MS
    delay_h = F.floor((F.unix_micros("received_at") - day_end_ms * 1000) / F.lit(3_600_000_000))
    return rows.groupBy("feed_id").agg(
        F.count(F.lit(1)).cast("long").alias("documents"),
        F.countDistinct("path").cast("long").alias("paths"),
        F.count_if(repeated).cast("long").alias("repeated"),
        F.count_if(revised).cast("long").alias("revised"),
        F.count_if(F.col("k") == 0).cast("long").alias("empty"),
        F.count_if("bom").cast("long").alias("with_bom"),
        F.max(F.when(F.col("k") > 0, delay_h)).cast("long").alias("max_delay_hours"),
    )


def ohlc_violations(bars: DataFrame) -> DataFrame:
    """Bars whose prices contradict each other; a rule with a null input is not broken."""
    o, c, h, l, v = (F.col(x) for x in MEASURES)
    rules = {
        "high_below_low": h < l,
        "open_outside": (o > h) | (o < l),
        "close_outside": (c > h) | (c < l),
        "non_positive": (o <= 0) | (c <= 0) | (h <= 0) | (l <= 0),
        "negative_volume": v < 0,
    }
    out = bars.select(
        "feed_id", "time_ms", *MEASURES,
        *[F.coalesce(r, F.lit(False)).alias(n) for n, r in rules.items()],
    )
    broken = F.lit(False)
    for n in rules:
        broken = broken | F.col(n)
    return out.where(broken)


def lateness(parsed_valid: DataFrame) -> DataFrame:
    """Per feed and UTC day of the bar: valid lines, lines over an hour and over a day
    late (after the end of their minute), and the largest lateness in whole seconds."""
    late_us = F.unix_micros("ingested_at") - (F.col("time_ms") + MINUTE_MS) * 1000
    rows = parsed_valid.select(
        "feed_id",
        utc_day(F.col("time_ms")).alias("day"),
        late_us.alias("late_us"),
    )
    return rows.groupBy("feed_id", "day").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(F.col("late_us") > 3_600_000_000).cast("long").alias("late_hour"),
        F.count_if(F.col("late_us") > 86_400_000_000).cast("long").alias("late_day"),
        F.floor(F.max("late_us") / F.lit(1_000_000)).cast("long").alias("max_lateness_s"),
    )


def gaps(bars: DataFrame) -> DataFrame:
    """Every run of missing minutes between consecutive bars of a feed."""
    return _missing_between(series.previous_in_series(bars.select("feed_id", "time_ms"), "time_ms", "prev"))


def _missing_between(rows: DataFrame) -> DataFrame:
    """The runs of missing minutes between the bars at ``prev`` and ``time_ms``."""
    rows = rows.where(F.col("time_ms") - F.col("prev") > MINUTE_MS)
    return rows.select(
        "feed_id",
        F.timestamp_millis(F.col("prev") + MINUTE_MS).alias("gap_start"),
        F.timestamp_millis(F.col("time_ms") - MINUTE_MS).alias("gap_end"),
        (F.floor((F.col("time_ms") - F.col("prev") - 2 * MINUTE_MS) / MINUTE_MS) + 1)
        .cast("long")
        .alias("missing_minutes"),
    )


def day_gaps(bars: DataFrame) -> DataFrame:
    """What ``gaps_of_days`` needs of each feed's days: the first and last bar, and the bars
    around every run of missing minutes between them.  ``bars`` has whole days."""
    in_day = Window.partitionBy("feed_id", "day").orderBy("time_ms")
    rows = bars.select("feed_id", "day", "time_ms", F.lag("time_ms").over(in_day).alias("prev"))
    around = F.when(F.col("time_ms") - F.col("prev") > MINUTE_MS, F.struct("prev", "time_ms"))
    return rows.groupBy("feed_id", "day").agg(
        F.min("time_ms").alias("first_ms"), F.max("time_ms").alias("last_ms"), F.collect_list(around).alias("around")
    )


def gaps_of_days(days: DataFrame) -> DataFrame:
    """The table ``gaps`` from the day summaries of ``day_gaps``."""
    before = F.lag("last_ms").over(Window.partitionBy("feed_id").orderBy("day"))
    nights = days.select("feed_id", before.alias("prev"), F.col("first_ms").alias("time_ms"))
    return _missing_between(nights.unionByName(days.select("feed_id", F.inline("around"))))


def coverage(bars: DataFrame, clean: DataFrame) -> DataFrame:
    """Per feed: first and last bar, bars present, span and missing minutes, coverage,
    and the cleaned bar count."""
    per_feed = bars.groupBy("feed_id", "symbol").agg(
        F.min("time_ms").alias("first_ms"),
        F.max("time_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("bars"),
    )
    cleaned = clean.groupBy("feed_id").agg(F.count(F.lit(1)).alias("cleaned_bars"))
    out = per_feed.join(cleaned, "feed_id", "left")
    span = F.floor((F.col("last_ms") - F.col("first_ms")) / MINUTE_MS) + 1
    return out.select(
        "feed_id",
        "symbol",
        F.timestamp_millis("first_ms").alias("first_time"),
        F.timestamp_millis("last_ms").alias("last_time"),
        F.col("bars").cast("long").alias("bars"),
        span.cast("long").alias("span_minutes"),
        (span - F.col("bars")).cast("long").alias("missing_minutes"),
        (F.col("bars") / span).alias("coverage"),
        F.coalesce("cleaned_bars", F.lit(0)).cast("long").alias("cleaned_bars"),
    )
