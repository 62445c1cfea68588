"""Repeatable train/test split of each series' training pool.

Within a series with pool size m, rows are ranked by the lower-case hex MD5 of the text
``'<seed>:<feed_id>:<time_ms>'`` (ties by time_ms) and the ``ceil(fraction * m)``
lowest-ranked rows are the test rows.  The split of a series depends on nothing else.

Ranking a whole series in one window would put the series in one task.  Instead the
rank is taken in two levels: rows are counted per (series, hash prefix) with 4,096
prefixes, a scan of those counts finds the one prefix that holds the cut, and only
that prefix's rows are ranked to find the threshold (hash, time).  A row is a test
row when its prefix is lower, or when it is the same and its (hash, time) is at most the
threshold.  So each row is hashed once, to store its prefix, and only rows with the prefix
of the cut are hashed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.runtime import join_small, stored
from barcast.schemas import DEFAULT_SEED, DEFAULT_TEST_FRACTION

KEY = ("feed_id",)
PREFIX_HEX_DIGITS = 3


def split_hash(seed: int, series: str = "feed_id", order: str = "time_ms"):
    """The split hash text's MD5 for every row."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col(series).cast("string"), F.col(order).cast("string"))
    return F.md5(text)


def assign_test(
    pool: DataFrame,
    seed: int = DEFAULT_SEED,
    fraction: float = DEFAULT_TEST_FRACTION,
    key: Sequence[str] = KEY,
    series: str = "feed_id",
) -> DataFrame:
    """Add ``is_test`` to every pool row (see module docstring), which is materialised."""
    key = list(key)
    rows = stored(pool.withColumn("_prefix", F.substring(split_hash(seed, series), 1, PREFIX_HEX_DIGITS)))
    sizes = rows.groupBy(*key, "_prefix").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*key).orderBy("_prefix")
    sizes = (
        sizes.withColumn("_m", F.sum("_cnt").over(Window.partitionBy(*key)))
        .withColumn(
            "_before",
            F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
    )
    # ceil(fraction * m) computed exactly for the default quarter, and by float otherwise.
    quarter = fraction == 0.25
    k = (
        F.floor((F.col("_m") + 3) / 4)
        if quarter
        else F.ceil(F.col("_m") * F.lit(fraction) - F.lit(1e-12))
    )
    cut = (
        sizes.withColumn("_k", k)
        .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_cnt")))
        .select(*key, "_prefix", (F.col("_k") - F.col("_before")).alias("_need"))
    )
    wr = Window.partitionBy(*key, "_prefix").orderBy("_h", "time_ms")
    candidates = rows.select(*{*key, series, "_prefix", "time_ms"})
    thresholds = (
        join_small(candidates, cut, [*key, "_prefix"])
        .withColumn("_h", split_hash(seed, series))
        .withColumn("_r", F.row_number().over(wr))
        .where(F.col("_r") == F.col("_need"))
        .select(*key, F.col("_prefix").alias("_tp"), F.struct("_h", "time_ms").alias("_last"))
    )
    out = join_small(rows, thresholds, key, "left")
    is_test = (
        F.when(F.col("_tp").isNull() | (F.col("_prefix") > F.col("_tp")), F.lit(False))
        .when(F.col("_prefix") < F.col("_tp"), F.lit(True))
        .otherwise(F.struct(split_hash(seed, series).alias("_h"), "time_ms") <= F.col("_last"))
    )
    return out.withColumn("is_test", is_test).drop("_prefix", "_tp", "_last")
