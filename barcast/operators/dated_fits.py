"""Both models as they stood at each of many fits of a growing series.

Fitting anew at every fit would read the same rows again and again.  Here each row is read
once, whatever the number of fits.

Line: the rows of a day are summed up in their count, means and centred sums (*moments*).
Two sets of moments merge into those of all their rows without losing precision, so one pass
over the days of a series gives the line of every fit.

Tree: a fit knows the closes that occurred in its training rows, so a close belongs to every
fit from its first occurrence on.  Training rows and scored rows meet once, by feed and band
of closes.  Inside a band the fits are taken in order of time, each adding its new training
rows to the sums of their closes; the nearest closes of other bands come from a summary.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.functions.numeric import to_float32
from barcast.operators.models import value_bucket
from barcast.runtime import small_side

MOMENTS = "feed_id long, step int, n long, mean_x double, mean_y double, sxx double, sxy double, lo double, hi double"
LINES = "feed_id long, step int, slope double, intercept double, n_train long"


def step_moments(train: DataFrame) -> DataFrame:
    """Moments of close and future per feed and ``step``."""
    x, y, n = F.col("close"), F.col("future"), F.count(F.lit(1))
    return train.groupBy("feed_id", "step").agg(
        n.alias("n"), F.avg(x).alias("mean_x"), F.avg(y).alias("mean_y"), (F.var_pop(x) * n).alias("sxx"),
        (F.covar_pop(x, y) * n).alias("sxy"), F.min(x).alias("lo"), F.max(x).alias("hi"),
    )


def _merge_steps(steps: pd.DataFrame) -> pd.DataFrame:
    """The line of one feed after each of its steps; none before its first row."""
    n, mean_x, mean_y, sxx, sxy, lo, hi = 0, 0.0, 0.0, 0.0, 0.0, float("inf"), float("-inf")
    lines = []
    for s in steps.sort_values("step").itertuples():
        if s.n > 0:
            dx, dy, weight = s.mean_x - mean_x, s.mean_y - mean_y, s.n / (n + s.n)
            sxx += s.sxx + dx * dx * n * weight
            sxy += s.sxy + dx * dy * n * weight
            n, mean_x, mean_y = n + s.n, mean_x + dx * weight, mean_y + dy * weight
            lo, hi = min(lo, s.lo), max(hi, s.hi)
        if n:
            slope = sxy / sxx if lo < hi and sxx > 0 else 0.0
            lines.append((s.feed_id, s.step, slope, mean_y - slope * mean_x, n))
    return pd.DataFrame(lines, columns=["feed_id", "step", "slope", "intercept", "n_train"])


def lines_at(moments: DataFrame, fits: DataFrame) -> DataFrame:
    """Per row of ``fits`` (feed_id and ``step``), the least-squares line over all rows up to
    that step: slope, intercept and n_train.  Moments take one row a feed and step."""
    fits = fits.select("feed_id", "step").distinct()
    steps = moments.join(fits, ["feed_id", "step"], "full").select(*[F.col(c.split()[0]) for c in MOMENTS.split(", ")])
    return steps.fillna(0, ["n"]).groupBy("feed_id").applyInPandas(_merge_steps, LINES).join(fits, ["feed_id", "step"], "left_semi")


def _band(v: Column) -> Column:
    """Bands of 1.6 % of the value: wide enough that few groups are left, narrow enough that
    none holds a whole moving series."""
    return F.floor(value_bucket(v) / 16)


def _outer_leaves(asked: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
    """For every band and fit of one feed that ``asked`` names, the nearest closes below and
    above the band that the fit knows, from the lowest and highest close of each band and step."""
    bands, at = np.unique(ends["band"], return_inverse=True)
    low, high, found = np.full(len(bands), np.inf), np.full(len(bands), -np.inf), []
    ends, before = ends.assign(at=at).sort_values("step"), 0
    for fit, of_fit in asked.groupby("fit"):
        upto = int(np.searchsorted(ends["step"], fit, "right"))
        new, before = ends.iloc[before:upto], upto
        np.minimum.at(low, new["at"], new["lo"])
        np.maximum.at(high, new["at"], new["hi"])
        known = np.flatnonzero(low < np.inf)
        below = np.searchsorted(bands[known], of_fit["band"], "left") - 1
        above = np.searchsorted(bands[known], of_fit["band"], "right")
        for side, place, x in ((-1, below, high[known]), (1, above, low[known])):
            there = (place >= 0) & (place < len(known))
            found.append(of_fit[there].assign(side=side, x=x[place[there]]))
    return pd.concat(found) if found else asked.assign(side=0, x=0.0)


def _score_band(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Score the rows of one feed and band of closes, fit by fit in order of time."""
    v, fits = asked["_v"].to_numpy(), asked["fit"].to_numpy()
    x, step, side, total, n = (known[c].to_numpy() for c in ("x", "step", "side", "total", "n"))
    order = np.argsort(step, kind="stable")
    own, outer = order[side[order] == 0], order[side[order] != 0]
    leaves, at = np.unique(x[own], return_inverse=True)
    totals, counts, before = np.zeros(len(leaves)), np.zeros(len(leaves)), 0
    prediction, by_fit = np.full(len(v), np.nan), np.argsort(fits, kind="stable")
    found, starts = np.unique(fits[by_fit], return_index=True)
    for fit, rows in zip(found, np.split(by_fit, starts[1:])):
        upto = int(np.searchsorted(step[own], fit, "right"))
        np.add.at(totals, at[before:upto], total[own[before:upto]])
        np.add.at(counts, at[before:upto], n[own[before:upto]])
        before = upto
        held = np.flatnonzero(counts)
        beside = outer[slice(*np.searchsorted(step[outer], [fit, fit + 1]))]
        below, above = beside[side[beside] < 0], beside[side[beside] > 0]
        xs = np.concatenate([x[below], leaves[held], x[above]])
        means = np.concatenate([total[below] / n[below], totals[held] / counts[held], total[above] / n[above]])
        if len(xs):
            over = np.searchsorted(xs, v[rows], "right")
            lower, upper = np.maximum(over - 1, 0), np.minimum(over, len(xs) - 1)
            prediction[rows] = means[np.where((over > 0) & (v[rows] <= (xs[lower] + xs[upper]) / 2) | (over == len(xs)), lower, upper)]
    scored = asked.drop_columns(["_v", "band"]).append_column("prediction", pa.array(prediction))
    return scored.filter(pa.array(~np.isnan(prediction)))


def predict_tree_at(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``prediction``: the row's close scored by the fully grown tree (``fit_tree``) over
    the rows of ``train`` whose ``step`` is at most the row's ``fit``.

    Steps are integers from 0 on.  Rows of a fit without training rows are dropped.
    """
    columns, close = rows.columns, to_float32(F.col("close"))
    rows = rows.withColumn("_v", close).withColumn("band", _band(F.col("_v")))
    known = train.select("feed_id", close.alias("x"), "step", "future").withColumn("band", _band(F.col("x")))
    ends = known.groupBy("feed_id", "band", "step").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    asked = rows.select("feed_id", "band", "fit").distinct()
    outer = asked.groupBy("feed_id").cogroup(ends.groupBy("feed_id")).applyInPandas(
        _outer_leaves, "feed_id long, band long, fit int, side int, x double"
    )
    outer = small_side(outer)
    sums = [F.sum("future").alias("total"), F.count(F.lit(1)).alias("n")]
    # The closes that other bands ask for, summed up by step before they meet the fits.
    steps = known.join(small_side(outer.select("feed_id", "x").distinct()), ["feed_id", "x"], "left_semi")
    steps = steps.groupBy("feed_id", "x", "step").agg(*sums)
    beside = outer.join(steps, ["feed_id", "x"]).where("step <= fit").groupBy(
        "feed_id", "band", "x", F.col("fit").alias("step"), "side"
    ).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    leaves = known.select(
        "feed_id", "band", "x", "step", F.lit(0).alias("side"), F.col("future").alias("total"), F.lit(1).cast("long").alias("n")
    ).unionByName(beside)
    schema = T.StructType([*rows.select(*columns).schema.fields, T.StructField("prediction", T.DoubleType())])
    # Both sides may come from one table, so their keys need names of their own.
    leaves = leaves.withColumnsRenamed({"feed_id": "leaf_feed", "band": "leaf_band"})
    return rows.groupBy("feed_id", "band").cogroup(leaves.groupBy("leaf_feed", "leaf_band")).applyInArrow(_score_band, schema)


def merged_lines(moments: DataFrame, key: Sequence[str] = ("feed_id",)) -> DataFrame:
    """The least-squares line per ``key`` over the rows that ``moments`` sum up, which may
    be any parts of them: key, slope, intercept and n_train, as ``fit_linear`` gives."""
    whole, n = Window.partitionBy(*key), F.col("n")
    moments = moments.withColumns({f"centre_{c}": F.sum(n * F.col(f"mean_{c}")).over(whole) / F.sum(n).over(whole) for c in "xy"})
    dx, dy = F.col("mean_x") - F.col("centre_x"), F.col("mean_y") - F.col("centre_y")
    merged = moments.groupBy(*key, "centre_x", "centre_y").agg(
        F.sum(F.col("sxx") + n * dx * dx).alias("sxx"), F.sum(F.col("sxy") + n * dx * dy).alias("sxy"),
        F.sum(n).alias("n_train"), (F.min("lo") < F.max("hi")).alias("varies"),
    )
    slope = F.when(F.col("varies"), F.try_divide("sxy", "sxx")).otherwise(0.0)
    merged = merged.withColumn("slope", F.coalesce(slope, F.lit(0.0)))
    return merged.select(*key, "slope", (F.col("centre_y") - F.col("slope") * F.col("centre_x")).alias("intercept"), "n_train")
