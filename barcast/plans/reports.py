"""Data-quality and coverage reports over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.numeric import utc_day
from barcast.operators import quality
from barcast.operators.curation import parse_lines
from barcast.plans import bars as bar_tables
from barcast.plans.forecast import cleaned
from barcast.runtime import join_small
from barcast.sources import tables


def input_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the raw input per feed (lines, documents, elements)."""
    return quality.input_shape(tables.bar_rows(spark, root), tables.bar_docs(spark, root))


def nan_text_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV feed and column: NaN, missing and unparseable raw fields."""
    return quality.field_counts(tables.bar_rows(spark, root)).select(
        "feed_id",
        "column_name",
        F.col("nan_count").cast("long"),
        F.col("null_count").cast("long"),
        F.col("bad_count").cast("long"),
    )


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV feed: repeated raw lines and minutes delivered in conflicting versions."""
    valid = parse_lines(tables.bar_rows(spark, root)).where("valid").drop("valid")
    return quality.duplicate_lines(valid)


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per JSON feed: how its documents were delivered (empty, repeated, revised, late)."""
    return quality.deliveries(tables.bar_docs(spark, root))


def ohlc_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose prices contradict each other."""
    return quality.ohlc_violations(bar_tables.unified_bars_df(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per CSV feed and day: how late raw lines arrived after their minute."""
    valid = parse_lines(tables.bar_rows(spark, root)).where("valid")
    return quality.lateness(valid)


def gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Every run of missing minutes inside each feed's bars."""
    return quality.gaps(bar_tables.unified_bars_df(spark, root))


def minute_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: span, bars present, minutes missing, and cleaned bars."""
    b = bar_tables.unified_bars_df(spark, root)
    return quality.coverage(b, cleaned(b))


def _per_feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """feed_id, raw lines, documents, unified bars, first/last bar, cleaned bars, n."""
    raw = tables.bar_rows(spark, root).groupBy("feed_id").agg(F.count(F.lit(1)).alias("raw_lines"))
    docs = tables.bar_docs(spark, root).groupBy("feed_id").agg(F.count(F.lit(1)).alias("documents"))
    b = bar_tables.unified_bars_df(spark, root)
    bars = b.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("bars"),
        F.min("time_ms").alias("first_ms"),
        F.max("time_ms").alias("last_ms"),
    )
    clean = cleaned(b).groupBy("feed_id").agg(F.count(F.lit(1)).alias("cleaned"))
    out = raw.join(docs, "feed_id", "full").join(bars, "feed_id", "full").join(clean, "feed_id", "full")
    return out.select(
        "feed_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("raw_lines", "documents", "bars", "cleaned")],
        "first_ms",
        "last_ms",
    )


def feed_manifest_check(spark: SparkSession, root: str) -> DataFrame:
    """Check the feed manifest against its data: symbol in the path, format, raw rows,
    bars, and whether all bars lie within the feed's listing period."""
    f = tables.feeds(spark, root)
    p = tables.pairs(spark, root).select("pair_id", "symbol")
    counts = _per_feed_counts(spark, root)
    m = join_small(f, p, "pair_id", "left").join(counts, "feed_id", "left")
    last = F.regexp_extract(F.col("path"), r"([^/]*)/?$", 1)
    path_symbol = F.lower(
        F.when(F.col("format") == "csv", F.regexp_replace(last, r"(?i)\.csv$", "")).otherwise(last)
    )
    raw_lines = F.coalesce("raw_lines", F.lit(0))
    documents = F.coalesce("documents", F.lit(0))
    format_ok = (
        F.when(
            F.col("format") == "csv",
            F.lower(F.col("path")).endswith(".csv") & (documents == 0),
        )
        .when(F.col("format") == "json", F.col("path").endswith("/") & (raw_lines == 0))
        .otherwise(F.lit(False))
    )
    first_ts = F.timestamp_millis("first_ms")
    last_ts = F.timestamp_millis("last_ms")
    bars = F.coalesce("bars", F.lit(0))
    in_listing = (bars == 0) | (
        (first_ts >= F.col("listed_at"))
        & (F.col("delisted_at").isNull() | (last_ts <= F.col("delisted_at")))
    )
    return m.select(
        "feed_id",
        path_symbol.alias("path_symbol"),
        F.coalesce(path_symbol == F.lower(F.col("symbol")), F.lit(False)).alias("symbol_ok"),
        format_ok.alias("format_ok"),
        (raw_lines + documents).cast("long").alias("raw_rows"),
        bars.cast("long").alias("bars"),
        F.coalesce(in_listing, F.lit(False)).alias("in_listing"),
    )


def pair_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per trading pair: feeds, venues, raw lines, bars, cleaned bars, feeds long enough
    to model, and the pair's share of all bars."""
    f = tables.feeds(spark, root).select("feed_id", "pair_id", "venue")
    p = tables.pairs(spark, root).select("pair_id", "symbol")
    b = bar_tables.unified_bars_df(spark, root)
    c = cleaned(b)
    raw = tables.bar_rows(spark, root).groupBy("feed_id").agg(F.count(F.lit(1)).alias("raw_lines"))
    bars = b.groupBy("feed_id").agg(F.count(F.lit(1)).alias("bars"))
    clean = c.groupBy("feed_id").agg(F.count(F.lit(1)).alias("cleaned"), F.max("n").alias("n"))
    per_feed = (
        f.join(raw, "feed_id", "left").join(bars, "feed_id", "left").join(clean, "feed_id", "left")
    )
    per_pair = per_feed.groupBy("pair_id").agg(
        F.count(F.lit(1)).cast("long").alias("feeds"),
        # The venue set of one pair is a handful of codes, so collecting it is bounded
        # and keeps this to one shuffle (a distinct count would add a second).
        F.size(F.collect_set("venue")).cast("long").alias("venues"),
        F.coalesce(F.sum("raw_lines"), F.lit(0)).cast("long").alias("raw_lines"),
        F.coalesce(F.sum("bars"), F.lit(0)).cast("long").alias("bars"),
        F.coalesce(F.sum("cleaned"), F.lit(0)).cast("long").alias("cleaned"),
        F.count_if(F.coalesce(F.col("n"), F.lit(0)) >= 90).cast("long").alias("modelled_feeds"),
    )
    # The grand total is one number, computed by a global aggregate.
    total = bars.agg(F.sum("bars")).first()[0]
    out = join_small(per_pair, p, "pair_id", "left")
    return out.select(
        "pair_id", "symbol", "feeds", "venues", "raw_lines", "bars", "cleaned", "modelled_feeds",
        F.try_divide(F.col("bars"), F.lit(total).cast("long")).alias("share"),
    )


def cross_venue_join(spark: SparkSession, root: str) -> DataFrame:
    """Feeds of the same pair joined on bar time, the smallest feed_id fixing the rows."""
    f = tables.feeds(spark, root).select("feed_id", "pair_id")
    p = tables.pairs(spark, root).select("pair_id", F.col("symbol").alias("pair_symbol"))
    base = f.groupBy("pair_id").agg(F.min("feed_id").alias("base_feed_id"))
    others = (
        f.join(base, "pair_id")
        .where(F.col("feed_id") != F.col("base_feed_id"))
        .select("pair_id", "base_feed_id", F.col("feed_id").alias("other_feed_id"))
        .join(p, "pair_id", "left")
    )
    c = cleaned(bar_tables.unified_bars_df(spark, root)).select("feed_id", "time_ms", "close")
    base_rows = join_small(
        c.withColumnRenamed("feed_id", "base_feed_id").withColumnRenamed("close", "base_close"),
        others.select("pair_symbol", "base_feed_id", "other_feed_id"),
        "base_feed_id",
    )
    other_rows = c.select(
        F.col("feed_id").alias("other_feed_id"), "time_ms", F.col("close").alias("other_close")
    )
    out = base_rows.join(other_rows, ["other_feed_id", "time_ms"], "left")
    return out.select("pair_symbol", "base_feed_id", "other_feed_id", "time_ms", "base_close", "other_close")


def venue_price_spread_of(bars: DataFrame, feeds: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per trading pair and minute quoted by two or more venues: how far apart their
    closes are.

    ``bars`` holds one row per feed and minute (feed_id, time_ms, close); ``feeds`` maps
    feed_id to pair_id and venue; ``pairs`` gives the symbol.  A null or NaN close is no quote.
    A venue with several feeds of the pair counts once in ``venues`` and each of its
    quotes counts in ``quotes``.  ``rel_spread`` is (max - min) / max of the closes, so a
    zero close next to a real one gives 1.0; it is null when every close is 0.

    The grouping key is (pair, minute): even a pair holding a large share of all bars
    spreads over every minute of the year, and the aggregate combines map-side.
    """
    quoted = join_small(
        bars.where(F.col("close").isNotNull() & ~F.isnan("close")).select("feed_id", "time_ms", "close"),
        feeds.select("feed_id", "pair_id", "venue"),
        "feed_id",
    )
    per_minute = quoted.groupBy("pair_id", "time_ms").agg(
        # The venue set of one pair is a handful of codes, so collecting it is bounded
        # and keeps this to one shuffle (a distinct count would add a second).
        F.size(F.collect_set("venue")).cast("long").alias("venues"),
        F.count(F.lit(1)).cast("long").alias("quotes"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    ).where(F.col("venues") >= 2)
    out = join_small(per_minute, pairs.select("pair_id", "symbol"), "pair_id", "left")
    spread = F.col("max_close") - F.col("min_close")
    return out.select(
        "pair_id", "symbol", "time_ms", "venues", "quotes", "min_close", "max_close",
        spread.alias("spread"),
        F.try_divide(spread, F.when(F.col("max_close") != 0, F.col("max_close"))).alias("rel_spread"),
    )


def venue_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """Spread of closes across venues per pair and minute, over the de-duplicated bars of
    both formats, to flag a venue quoting off-market prices before it reaches the
    models."""
    return venue_price_spread_of(
        bar_tables.unified_bars_df(spark, root), tables.feeds(spark, root), tables.pairs(spark, root)
    )


def daily_candles(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars rolled up into one bar per feed and UTC day: first open, last close,
    highest high, lowest low, summed volume and the number of bars.  Nulls are skipped
    and values are taken as they are."""
    bars = bar_tables.unified_bars_df(spark, root)
    having = lambda c: F.when(F.col(c).isNotNull(), F.col("time_ms"))
    return bars.groupBy("feed_id", "symbol", utc_day(F.col("time_ms")).alias("day")).agg(
        F.min_by("open", having("open")).alias("open"), F.max_by("close", having("close")).alias("close"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def feed_freshness(spark: SparkSession, root: str, as_of: str | None = None, max_silence_hours: int = 48) -> DataFrame:
    """Per feed of the manifest how long ago its last bar arrived, with an alert for a
    listed feed that has been silent for more than ``max_silence_hours``.

    ``as_of`` (UTC) defaults to the latest arrival of any line or document.  A feed that
    never had a bar is silent since its listing.
    """
    if as_of is None:
        latest = tables.bar_rows(spark, root).select(F.max("ingested_at").alias("t")).unionByName(
            tables.bar_docs(spark, root).select(F.max("received_at").alias("t"))
        )
        now = F.lit(latest.select(F.unix_micros(F.max("t"))).first()[0]).cast("long")
    else:
        now = F.unix_micros(F.lit(f"{as_of}+00:00").cast("timestamp"))
    arrivals = bar_tables.bar_arrivals(spark, root).where(F.unix_micros("arrival") <= now)
    last = arrivals.groupBy("feed_id").agg(F.max("arrival").alias("last_arrival"))
    feeds = join_small(tables.feeds(spark, root), tables.pairs(spark, root).select("pair_id", "symbol", "status"), "pair_id", "left")
    hour = 3_600_000_000
    gone = (F.unix_micros("delisted_at") <= now) | (F.col("status") == "delisted")
    listing = F.when(F.coalesce(gone, F.lit(False)), "delisted").when(F.unix_micros("listed_at") > now, "upcoming").otherwise("listed")
    silence = now - F.unix_micros(F.coalesce("last_arrival", "listed_at"))
    return feeds.join(last, "feed_id", "left").select(
        "feed_id", "symbol", listing.alias("listing"), "last_arrival",
        F.floor((now - F.unix_micros("last_arrival")) / hour).cast("long").alias("silent_hours"),
        F.coalesce((listing == "listed") & (silence > max_silence_hours * hour), F.lit(False)).alias("alert"),
    )
