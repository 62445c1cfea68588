"""Per-series window operators, partitioned so that no series runs in a single task.

A series is the bars of one key (by default ``feed_id``) ordered by ``time_ms``.  The
reference semantics are those of a row-ordered table: a position is a row number,
back-fill takes the next present value at any distance, and the label is the close a
fixed number of *rows* later.

The naive form, one window per series, puts a whole series into one task, and one
series may hold a large share of all rows.  Here every step works per (key, day):

- the bars of a day are numbered and back-filled locally;
- a small summary per (key, day) (row count, first present value and last present
  position of every measure) is scanned per key to give each day its row offset and
  the value that fills its trailing gaps from later days;
- the summary is joined back on (key, day), which keeps the day partitioning.

Labels need the row ``horizon`` positions ahead, which may lie in any later day.  They
are computed on blocks of consecutive positions: each block also receives the first
``horizon`` rows of the next block (a halo), so ``lead`` inside the block is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.curation import day_bucket
from barcast.runtime import stored
from barcast.schemas import DEFAULT_HORIZON, MEASURES

# Rows per position block for label windows; a block holds at most BLOCK + horizon rows.
POSITION_BLOCK = 4096

KEY = ("feed_id",)


def _with_day(bars: DataFrame) -> DataFrame:
    if "day" in bars.columns:
        return bars
    return bars.withColumn("day", day_bucket(F.col("time_ms")))


def _day_windows(bars: DataFrame, key: Sequence[str], fill: Sequence[str]) -> DataFrame:
    """Local row number (``_lrn``) and back-filled values (``_f_<c>``) inside each day.

    A single descending order serves both: the running ``last`` over it is the next
    present value, and the ascending row number is count - descending row number.
    """
    part = [*key, "day"]
    wd = Window.partitionBy(*part).orderBy(F.col("time_ms").desc())
    run = wd.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*part)
    return bars.select(
        "*",
        (F.count(F.lit(1)).over(whole) - F.row_number().over(wd)).alias("_lrn"),
        *[F.last(c, ignorenulls=True).over(run).alias(f"_f_{c}") for c in fill],
    )


def _day_summary(local: DataFrame, key: Sequence[str], fill: Sequence[str]) -> DataFrame:
    """Per (key, day): row count, first present value and last present local position
    of each filled column, then the day's row offset, the carry-in from later days and
    the series' cleaned length ``n``.  One row per day, so this table is about 1/1,440
    of the bars."""
    part = [*key, "day"]
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    for c in fill:
        aggs.append(F.max(F.when(F.col("_lrn") == 0, F.col(f"_f_{c}"))).alias(f"_first_{c}"))
        aggs.append(F.max(F.when(F.col(c).isNotNull(), F.col("_lrn"))).alias(f"_last_{c}"))
    days = local.groupBy(*part).agg(*aggs)

    wd = Window.partitionBy(*key).orderBy(F.col("day").desc())
    later = wd.rowsBetween(Window.unboundedPreceding, -1)
    upto = wd.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*key)
    # One select per window stage, so all columns share one Window operator.
    days = days.select(
        "*",
        (F.sum("_cnt").over(whole) - F.sum("_cnt").over(upto)).alias("_offset"),
        F.sum("_cnt").over(whole).alias("n_bars"),
        *[F.last(f"_first_{c}", ignorenulls=True).over(later).alias(f"_carry_{c}") for c in fill],
    )
    days = days.select(
        "*",
        *[F.max(F.col("_offset") + F.col(f"_last_{c}")).over(whole).alias(f"_lastpos_{c}") for c in fill],
    )
    if fill:
        lastpos = [F.col(f"_lastpos_{c}") for c in fill]
        any_missing = F.lit(False)
        for p in lastpos:
            any_missing = any_missing | p.isNull()
        n = F.when(any_missing, F.lit(0)).otherwise(F.array_min(F.array(*lastpos)) + 1)
    else:
        n = F.col("n_bars")
    keep = [*part, "_offset", "n_bars", n.cast("long").alias("n")] + [f"_carry_{c}" for c in fill]
    return days.select(*keep)


def index_by_time(bars: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Add ``pos``, the 0-based rank by ``time_ms`` within the series, and ``n_bars``,
    the series' row count.  Times must be unique within a series.  A gap of missing
    minutes does not skip positions."""
    bars = _with_day(bars)
    local = _day_windows(bars, key, ())
    summary = _day_summary(local, key, ())
    joined = local.join(summary, [*key, "day"])
    return joined.withColumn("pos", (F.col("_offset") + F.col("_lrn")).cast("long")).drop(
        "_lrn", "_offset", "n"
    )


def backfill(
    bars: DataFrame, key: Sequence[str] = KEY, cols: Sequence[str] = MEASURES
) -> DataFrame:
    """The cleaned series.

    Every null in ``cols`` takes the value of the same column in the nearest later row
    of the series where it is present, at any distance; then rows where any of ``cols``
    is still null (necessarily a trailing run) are dropped.  No rows are added for
    absent minutes, so a filled value is a later bar's price.  Adds ``pos`` (0-based
    rank among kept rows) and ``n`` (kept row count); a series with a column null
    throughout keeps no rows.
    """
    bars = _with_day(bars)
    # The day-windowed rows feed both the summary and the join back; materialising them
    # once keeps the upstream scan and shuffle from running for each branch.
    local = stored(_day_windows(bars, key, cols))
    summary = _day_summary(local, key, cols)
    joined = local.join(summary, [*key, "day"])
    out = joined.withColumn("pos", (F.col("_offset") + F.col("_lrn")).cast("long"))
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(f"_f_{c}"), F.col(f"_carry_{c}")))
    out = out.where(F.col("pos") < F.col("n"))
    drop = ["_lrn", "_offset", "n_bars"] + [f"_f_{c}" for c in cols] + [f"_carry_{c}" for c in cols]
    return out.drop(*drop)


def label_future(
    clean: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    key: Sequence[str] = KEY,
    value: str = "close",
    label: str = "future",
) -> DataFrame:
    """Add ``label``: ``value`` of the row ``horizon`` positions later in the series.

    Rows without such a row (the last ``horizon`` of each series) are dropped.  Works
    on blocks of ``POSITION_BLOCK`` consecutive positions, each with a halo of the next
    block's first ``horizon`` rows.  ``clean`` needs ``pos`` (dense from 0) and ``n``.
    """
    block = max(POSITION_BLOCK, 2 * horizon)
    cols = [c for c in clean.columns if c != label]
    base = clean.select(*cols).withColumn("_blk", F.floor(F.col("pos") / block))
    halo = (
        base.where(F.pmod(F.col("pos"), F.lit(block)) < horizon)
        .withColumn("_blk", F.col("_blk") - 1)
        .withColumn("_halo", F.lit(True))
    )
    rows = base.withColumn("_halo", F.lit(False)).unionByName(halo)
    w = Window.partitionBy(*key, "_blk").orderBy("pos")
    return (
        rows.withColumn(label, F.lead(value, horizon).over(w))
        .where(~F.col("_halo") & (F.col("pos") <= F.col("n") - horizon - 1))
        .drop("_blk", "_halo")
    )


def _in_pool(horizon: int) -> Column:
    return (F.col("n") >= 3 * horizon) & (F.col("pos") <= F.col("n") - 2 * horizon - 1)


def training_pool(labelled: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Labelled rows the models may train on: all but the last ``horizon`` labelled rows,
    for series long enough (``n >= 3 * horizon``) to fill both windows."""
    return labelled.where(_in_pool(horizon))


def outside_pool(labelled: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """The labelled rows that ``training_pool`` leaves."""
    return labelled.where(~_in_pool(horizon))


def latest_rows(clean: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """The rows that the scoring and evaluation windows and their labels lie in: the last
    ``3 * horizon`` of each series.  Taken before labelling, they spare all others."""
    return clean.where(F.col("pos") >= F.col("n") - 3 * horizon)


def scoring_window(labelled: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """The last ``horizon`` rows of the training pool, whose closes are scored."""
    return labelled.where(
        (F.col("n") >= 3 * horizon)
        & F.col("pos").between(F.col("n") - 3 * horizon, F.col("n") - 2 * horizon - 1)
    )


def evaluation_window(labelled: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """The last ``horizon`` labelled rows of each series, on which forecasts are reported."""
    return labelled.where(
        (F.col("n") >= 3 * horizon)
        & F.col("pos").between(F.col("n") - 2 * horizon, F.col("n") - horizon - 1)
    )


def head_rows(clean: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` rows of every series (a preview); needs ``pos``."""
    return clean.where(F.col("pos") < k)


def previous_in_series(
    bars: DataFrame, value: str = "time_ms", out: str = "prev", key: Sequence[str] = KEY
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the series by time (null for the
    first row).  Computed per (key, day); the first row of a day takes the last value of
    the nearest earlier day from a per-day summary."""
    bars = _with_day(bars)
    part = [*key, "day"]
    w = Window.partitionBy(*part).orderBy("time_ms")
    local = bars.withColumn("_lag", F.lag(value).over(w))
    days = bars.groupBy(*part).agg(F.max_by(value, "time_ms").alias("_last"))
    wd = Window.partitionBy(*key).orderBy("day")
    days = days.select(*part, F.lag("_last").over(wd).alias("_carry"))
    return (
        local.join(days, part)
        .withColumn(out, F.coalesce(F.col("_lag"), F.col("_carry")))
        .drop("_lag", "_carry")
    )
