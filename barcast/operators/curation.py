"""Validation, quarantine and de-duplication of raw CSV bar lines.

A raw line is valid when its time is digits only (epoch milliseconds) and each of the
five measures is null, empty, NaN (any case) or a decimal number, all after trimming.
Valid lines are typed; NaN and empty fields become null.  Among valid lines of the same
feed and minute the latest ingested one wins.  Invalid lines are never dropped
silently: they go to a quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.text import (
    DECIMAL_PATTERN,
    DIGITS_PATTERN,
    strip_blanks,
)
from barcast.schemas import BAR_FIELDS, DAY_MS, MEASURES


def day_bucket(time_ms: Column) -> Column:
    """The UTC day a bar time falls in, as days since the epoch.

    Series work is partitioned by (feed_id, day): a day holds at most 1,440 minute
    bars, so no partition grows with the length of a series.
    """
    return F.floor(time_ms / F.lit(DAY_MS))


def _trimmed(raw: DataFrame) -> DataFrame:
    """Trim every raw field once; later expressions read the trimmed copies."""
    return raw.select(
        "*", *[strip_blanks(F.col(c)).alias(f"_t_{c}") for c in BAR_FIELDS]
    )


def _measure(c: str) -> Column:
    """The trimmed field as a double when it is a decimal number, else null."""
    t = F.col(f"_t_{c}")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def _measure_ok(c: str) -> Column:
    """The field is null, empty, NaN or a decimal number (its ``_v_`` value is set)."""
    t = F.col(f"_t_{c}")
    return t.isNull() | (t == F.lit("")) | F.col(f"_v_{c}").isNotNull() | (F.lower(t) == F.lit("nan"))


def _time_ms() -> Column:
    t = F.col("_t_time")
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))


def _classified(raw: DataFrame) -> DataFrame:
    """Raw lines with typed measures ``_v_<c>``, ``_time_ms`` and ``_nums_ok`` (every
    measure acceptable).  Each field is trimmed and matched once."""
    typed = _trimmed(raw).select("*", *[_measure(c).alias(f"_v_{c}") for c in MEASURES])
    nums_ok = F.lit(True)
    for c in MEASURES:
        nums_ok = nums_ok & F.coalesce(_measure_ok(c), F.lit(False))
    return typed.select("*", _time_ms().alias("_time_ms"), nums_ok.alias("_nums_ok"))


def parse_lines(raw: DataFrame) -> DataFrame:
    """Type every raw line, keeping all of them.

    Returns feed_id, time_ms, open, close, high, low, volume (doubles), ingested_at and
    ``valid``, which is true exactly when the line is accepted by ``curate``.  NaN,
    empty and unparseable measures are null.
    """
    rows = _classified(raw)
    return rows.select(
        "feed_id",
        F.col("_time_ms").alias("time_ms"),
        *[F.col(f"_v_{c}").alias(c) for c in MEASURES],
        "ingested_at",
        (F.col("_time_ms").isNotNull() & F.col("_nums_ok")).alias("valid"),
    )


def valid_lines(raw: DataFrame) -> DataFrame:
    """The valid lines of ``parse_lines``, without the flag.

    A plain filter would move below the typing of the fields and repeat it.  It stays above
    a generator, so every field is typed once.
    """
    parsed = parse_lines(raw)
    rows = parsed.select(F.explode(F.array(F.struct(*parsed.columns))).alias("_line")).select("_line.*")
    return rows.where("valid").drop("valid")


def judge_lines(raw: DataFrame) -> DataFrame:
    """Every raw line, fields untouched, with its fields as ``typed`` and the ``reason`` it is
    rejected for, or null.  Kept with ``persist``, it serves both the quarantine and the load.

    ``bad_time`` (time null or not digits) wins over ``bad_number`` (a measure that is
    neither null, empty, NaN nor a decimal number).
    """
    rows = _classified(raw)
    reason = F.when(F.col("_time_ms").isNull(), F.lit("bad_time")).when(
        ~F.col("_nums_ok"), F.lit("bad_number")
    )
    typed = F.struct(F.col("_time_ms").alias("time_ms"), *[F.col(f"_v_{c}").alias(c) for c in MEASURES])
    return rows.select("feed_id", "time", *MEASURES, "ingested_at", reason.alias("reason"), typed.alias("typed"))


def rejected_lines(judged: DataFrame) -> DataFrame:
    """The invalid lines of ``judge_lines`` with the reason."""
    return judged.where(F.col("reason").isNotNull()).drop("typed")


def accepted_lines(judged: DataFrame) -> DataFrame:
    """The valid lines of ``judge_lines``, typed, with the columns of ``valid_lines``."""
    return judged.where(F.col("reason").isNull()).select("feed_id", "typed.*", "ingested_at")


def quarantine(raw: DataFrame) -> DataFrame:
    """Every invalid raw line, fields untouched, with the reason it was rejected
    (``judge_lines``).  Repeated invalid lines each appear."""
    return rejected_lines(judge_lines(raw))


def latest_per_key(
    rows: DataFrame, arrival: str, tiebreak: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Keep one row per (feed_id, time_ms): the one that arrived last.

    Rows that arrived at the same instant are ordered by ``tiebreak`` (larger values
    first, nulls last), so the choice never depends on input order.  The rows are
    hash-partitioned by (feed_id, day) and sorted once, the latest time first; every later
    per-day series window reuses both.
    """
    order = [F.col("time_ms").desc(), F.col(arrival).desc()] + [F.col(c).desc_nulls_last() for c in tiebreak]
    w = Window.partitionBy("feed_id", "day").orderBy(*order)
    return (
        rows.withColumn("day", day_bucket(F.col("time_ms")))
        .repartition("feed_id", "day")
        .withColumn("_first", F.lag("time_ms", 1).over(w).isNull() | (F.lag("time_ms", 1).over(w) != F.col("time_ms")))
        .where("_first")
        .drop("_first")
    )


def curate(raw: DataFrame) -> DataFrame:
    """Valid, typed and de-duplicated bars: one row per feed and minute.

    Columns: feed_id, time_ms, day, open, close, high, low, volume, ingested_at.
    """
    return latest_per_key(valid_lines(raw), "ingested_at")
