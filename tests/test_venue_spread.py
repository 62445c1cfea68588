"""Cross-venue spread per pair and minute against a brute-force pandas computation."""

import pandas as pd

from barcast.plans import reports
from tests.compare import assert_same_rows


def _brute_force(bars: pd.DataFrame, feeds: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    rows = []
    quoted = bars[bars["close"].notna()].merge(feeds, on="feed_id")
    for (pair_id, time_ms), g in quoted.groupby(["pair_id", "time_ms"]):
        venues = g["venue"].nunique()
        if venues < 2:
            continue
        lo, hi = g["close"].min(), g["close"].max()
        symbol = pairs.set_index("pair_id")["symbol"].get(pair_id)
        rows.append({
            "pair_id": pair_id, "symbol": symbol, "time_ms": time_ms, "venues": venues,
            "quotes": len(g), "min_close": lo, "max_close": hi, "spread": hi - lo,
            "rel_spread": (hi - lo) / hi if hi != 0 else None,
        })
    return pd.DataFrame(rows)


def test_spread_matches_brute_force(spark):
    feeds = pd.DataFrame({
        "feed_id": [1, 2, 3, 4, 5, 6],
        "pair_id": [10, 10, 10, 20, 20, 30],
        # Venue A carries two feeds of pair 10; pair 30 (feed 6) has no pairs row.
        "venue": ["a", "a", "b", "a", "c", "b"],
    })
    pairs = pd.DataFrame({"pair_id": [10, 20], "symbol": ["xeur", "yusd"]})
    bars = pd.DataFrame({
        "feed_id": [1, 2, 3, 1, 3, 1, 2, 4, 5, 4, 5, 6, 1, 3, 4, 5],
        "time_ms": [0, 0, 0, 60_000, 60_000, 120_000, 120_000, 0, 0, 60_000, 60_000, 0,
                    180_000, 180_000, 120_000, 120_000],
        # Odd rows: a null close (NaN once in Spark; no quote either way), a zero close, two feeds of one venue only,
        # all-zero closes, and a minute quoted by one venue.
        "close": [100.0, 101.0, 99.5, None, 100.0, 5.0, 6.0, 2.0, 0.0, 3.0, 3.0, 7.0,
                  1.25, 1.5, 0.0, 0.0],
    })
    got = reports.venue_price_spread_of(
        spark.createDataFrame(bars), spark.createDataFrame(feeds), spark.createDataFrame(pairs)
    ).toPandas()
    expected = _brute_force(bars, feeds, pairs)
    assert len(expected) == 5
    assert_same_rows(got, expected, rel=1e-12, abs_=1e-12, float32=set())
