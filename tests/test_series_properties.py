"""The bucketed series operators against plain pandas on random series: sparse days,
long gaps, null runs, several interleaved series, a column null throughout."""

import numpy as np
import pandas as pd
import pytest

from barcast.operators import series
from barcast.schemas import MEASURES

DAY = 86_400_000


def _random_bars(seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    frames = []
    for feed in range(4):
        n = int(rng.integers(1, 400))
        # Minutes spread over a few days with gaps of minutes to days.
        steps = rng.choice([1, 1, 1, 2, 30, 700, 3000], size=n)
        t = 1_609_459_200_000 + np.cumsum(steps) * 60_000
        df = pd.DataFrame({"feed_id": feed, "time_ms": t})
        for c in MEASURES:
            v = rng.normal(100, 5, size=n)
            mask = rng.random(n) < rng.choice([0.0, 0.1, 0.5])
            v[mask] = np.nan
            if feed == 3 and c == "volume":
                v[:] = np.nan
            df[c] = v
        frames.append(df)
    out = pd.concat(frames).sample(frac=1, random_state=seed).reset_index(drop=True)
    return out


def _expected_clean(df: pd.DataFrame) -> pd.DataFrame:
    parts = []
    for feed, g in df.groupby("feed_id"):
        g = g.sort_values("time_ms").copy()
        g[list(MEASURES)] = g[list(MEASURES)].bfill()
        g = g.dropna(subset=list(MEASURES))
        g["pos"] = np.arange(len(g))
        g["n"] = len(g)
        parts.append(g)
    return pd.concat(parts) if parts else df.iloc[:0]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_backfill_positions_and_labels_match_pandas(spark, seed):
    pdf = _random_bars(seed)
    sdf = spark.createDataFrame(pdf.astype({"feed_id": "int64", "time_ms": "int64"}))
    sdf = sdf.select(*[sdf[c] for c in pdf.columns]).replace(float("nan"), None)
    got = series.backfill(sdf).select("feed_id", "time_ms", "pos", "n", *MEASURES).toPandas()
    exp = _expected_clean(pdf)
    key = ["feed_id", "time_ms"]
    got = got.sort_values(key).reset_index(drop=True)
    exp = exp.sort_values(key).reset_index(drop=True)[got.columns]
    assert len(got) == len(exp)
    pd.testing.assert_frame_equal(got, exp, check_dtype=False)

    h = 7
    labelled = series.label_future(series.backfill(sdf), horizon=h).select(
        "feed_id", "time_ms", "future"
    ).toPandas().sort_values(key).reset_index(drop=True)
    exp_l = []
    for feed, g in exp.groupby("feed_id"):
        g = g.sort_values("pos")
        fut = g["close"].shift(-h)
        exp_l.append(pd.DataFrame({"feed_id": feed, "time_ms": g["time_ms"], "future": fut}).dropna())
    exp_l = pd.concat(exp_l).sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(labelled, exp_l, check_dtype=False)


def test_positions_cross_position_blocks(spark, monkeypatch):
    monkeypatch.setattr(series, "POSITION_BLOCK", 16)
    rows = [(1, 1_609_459_200_000 + 60_000 * i, float(i)) for i in range(100)]
    sdf = spark.createDataFrame(rows, "feed_id long, time_ms long, close double").withColumn(
        "n", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(100)
    )
    from pyspark.sql import functions as F

    sdf = sdf.withColumn("pos", F.col("time_ms") / 60_000 - F.lit(1_609_459_200_000 // 60_000))
    sdf = sdf.withColumn("pos", F.col("pos").cast("long"))
    out = series.label_future(sdf, horizon=5).orderBy("pos").collect()
    assert len(out) == 95
    assert all(r.future == r.close + 5 for r in out)


def test_previous_in_series_crosses_days(spark):
    times = [0, 60_000, DAY * 3 + 5 * 60_000, DAY * 3 + 6 * 60_000, DAY * 9]
    rows = [(7, t) for t in times]
    sdf = spark.createDataFrame(rows, "feed_id long, time_ms long")
    got = {r.time_ms: r.prev for r in series.previous_in_series(sdf).collect()}
    assert got == {times[0]: None, times[1]: times[0], times[2]: times[1], times[3]: times[2], times[4]: times[3]}
