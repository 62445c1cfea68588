"""Per-series models of the close ``horizon`` rows ahead from the current close.

Both models are fitted for every series at once, as aggregations, and are DataFrames
themselves: one row per series for the line, one row per leaf for the tree.

Line: ordinary least squares with an intercept and no penalty, from the regression
aggregates; when all training closes are equal the slope is 0 and the intercept the
mean label.

Tree: a fully grown squared-error regression tree on one feature (no depth or leaf-size
limit) splits until every leaf holds a single distinct feature value, and cuts midway
between neighbouring values.  Its leaves are therefore exactly the distinct training
closes (held as 32-bit floats), each predicting the mean label of its rows, and a close
``v`` is scored by the leaf with ``lo < v <= hi``: the nearest training close, ties to
the lower one.  This is an exact relational form of the fitted tree.

Neighbour searches on the value axis are done per (series, value bucket), where the
bucket is a 0.1 % band of log |value|: a band holds at most ~17,000 distinct 32-bit
floats, so no partition grows with the data, and a small per-bucket summary carries the
nearest leaves across empty stretches of the axis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.numeric import to_float32
from barcast.runtime import join_small

KEY = ("feed_id",)


def fit_linear(
    train: DataFrame, key: Sequence[str] = KEY, x: str = "close", y: str = "future"
) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per series: key, slope, intercept, n_train."""
    g = train.groupBy(*key).agg(
        F.regr_slope(F.col(y), F.col(x)).alias("_slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("_intercept"),
        F.var_pop(F.col(x)).alias("_var"),
        F.avg(F.col(y)).alias("_mean_y"),
        F.count(F.lit(1)).alias("n_train"),
    )
    constant = F.col("_var") == F.lit(0.0)
    return g.select(
        *key,
        F.when(constant, F.lit(0.0)).otherwise(F.col("_slope")).alias("slope"),
        F.when(constant, F.col("_mean_y")).otherwise(F.col("_intercept")).alias("intercept"),
        F.col("n_train").cast("long"),
    )


def predict_linear(
    rows: DataFrame, model: DataFrame, key: Sequence[str] = KEY, x: str = "close",
    out: str = "prediction",
) -> DataFrame:
    """Score ``x`` with the series' line; rows of series without a line are dropped."""
    joined = join_small(rows, model.select(*key, "slope", "intercept"), list(key))
    return joined.withColumn(out, F.col("intercept") + F.col("slope") * F.col(x)).drop(
        "slope", "intercept"
    )


def value_bucket(v: Column) -> Column:
    """Order-preserving bucket of a value: a 0.1 % band of log |v|, signed; 0 alone."""
    mag = F.floor(F.least(F.log(F.abs(v)), F.lit(100.0)) * F.lit(1000.0))
    return (
        F.when(v > 0, F.lit(400_000) + mag)
        .when(v < 0, F.lit(-400_000) - mag)
        .otherwise(F.lit(0))
        .cast("long")
    )


def fit_tree(
    train: DataFrame, key: Sequence[str] = KEY, x: str = "close", y: str = "future"
) -> DataFrame:
    """Leaves of the fully grown tree: key, x, lo, hi, value, n.

    ``x`` is a distinct training close rounded to 32-bit float, ``value`` the mean label
    of its rows and ``n`` their count; ``lo``/``hi`` are the midpoints to the
    neighbouring leaves, null (unbounded) at the ends.
    """
    key = list(key)
    leaves = (
        train.withColumn("_x", to_float32(F.col(x)))
        .groupBy(*key, "_x")
        .agg(F.avg(F.col(y)).alias("value"), F.count(F.lit(1)).alias("n"))
        .withColumn("_b", value_bucket(F.col("_x")))
    )
    w = Window.partitionBy(*key, "_b").orderBy("_x")
    local = leaves.withColumn("_prev", F.lag("_x").over(w)).withColumn("_next", F.lead("_x").over(w))
    buckets = leaves.groupBy(*key, "_b").agg(F.min("_x").alias("_lo_x"), F.max("_x").alias("_hi_x"))
    wb = Window.partitionBy(*key).orderBy("_b")
    buckets = buckets.select(
        *key,
        "_b",
        F.lag("_hi_x").over(wb).alias("_prev_b"),
        F.lead("_lo_x").over(wb).alias("_next_b"),
    )
    out = local.join(buckets, [*key, "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_b"))
    nxt = F.coalesce(F.col("_next"), F.col("_next_b"))
    return out.select(
        *key,
        F.col("_x").alias("x"),
        ((prev + F.col("_x")) / 2).alias("lo"),
        ((F.col("_x") + nxt) / 2).alias("hi"),
        "value",
        F.col("n").cast("long"),
    )


def leaves_around(values: DataFrame, leaves: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """The leaves (structs of x and value) next to each distinct ``_v`` of ``values``:
    ``below``, at or below it, and ``above``, strictly above; null where there is none.

    The values are placed on the value axis together with the leaves, per value bucket; a
    running ``last`` in each direction finds the nearest leaves, and a per-bucket summary
    supplies them from other buckets when a bucket has none.
    """
    key = list(key)
    probes = values.select(*key, "_v").distinct().select(
        *key,
        F.col("_v").alias("_val"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<x:double,value:double>").alias("_leaf"),
    )
    leaf_rows = leaves.select(
        *key,
        F.col("x").alias("_val"),
        F.lit(0).alias("_kind"),
        F.struct(F.col("x").alias("x"), F.col("value").alias("value")).alias("_leaf"),
    )
    axis = probes.unionByName(leaf_rows).withColumn("_b", value_bucket(F.col("_val")))
    up = (
        Window.partitionBy(*key, "_b")
        .orderBy(F.col("_val").asc(), F.col("_kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    down = (
        Window.partitionBy(*key, "_b")
        .orderBy(F.col("_val").desc(), F.col("_kind").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    axis = axis.withColumn("_below", F.last("_leaf", ignorenulls=True).over(up)).withColumn(
        "_above", F.last("_leaf", ignorenulls=True).over(down)
    )
    buckets = axis.groupBy(*key, "_b").agg(
        F.max("_leaf").alias("_max_leaf"), F.min("_leaf").alias("_min_leaf")
    )
    wb = Window.partitionBy(*key).orderBy("_b")
    wbd = Window.partitionBy(*key).orderBy(F.col("_b").desc())
    buckets = buckets.select(
        *key,
        "_b",
        F.last("_max_leaf", ignorenulls=True)
        .over(wb.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_below_b"),
        F.last("_min_leaf", ignorenulls=True)
        .over(wbd.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_above_b"),
    )
    return (
        axis.where(F.col("_kind") == 1)
        .join(buckets, [*key, "_b"])
        .select(
            *key,
            F.col("_val").alias("_v"),
            F.coalesce("_below", "_below_b").alias("below"),
            F.coalesce("_above", "_above_b").alias("above"),
        )
    )


def predict_tree(
    rows: DataFrame, leaves: DataFrame, key: Sequence[str] = KEY, x: str = "close",
    out: str = "prediction",
) -> DataFrame:
    """Score ``x`` with the series' tree: the value of the nearest leaf after rounding
    ``x`` to 32-bit float, ties to the lower leaf; beyond the ends, the end leaf.  Rows of
    series without a tree are dropped."""
    key = list(key)
    rows = rows.withColumn("_v", to_float32(F.col(x)))
    scored = leaves_around(rows, leaves, key)
    p, s = F.col("below"), F.col("above")
    value = (
        F.when(s.isNull(), p["value"])
        .when(p.isNull(), s["value"])
        .when(F.col("_v") <= (p["x"] + s["x"]) / 2, p["value"])
        .otherwise(s["value"])
    )
    scored = scored.select(*key, "_v", value.alias(out)).where(F.col(out).isNotNull())
    return rows.join(scored, [*key, "_v"]).drop("_v")
