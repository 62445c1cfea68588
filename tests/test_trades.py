"""Trades opened block by block, against one walk over each series."""

import random

import pytest

from barcast.operators.trades import open_trades
from barcast.plans import backtest


def walk_by_hand(positions, hold):
    free, taken = 0, []
    for pos in sorted(positions):
        if pos >= free:
            taken.append(pos)
            free = pos + hold
    return taken


@pytest.mark.parametrize("hold,block", [(1, 4), (5, 5), (7, 16), (30, 8)])
def test_blocks_open_the_trades_of_one_walk(spark, hold, block):
    rng = random.Random(hold)
    series = {
        ("a", 1): rng.sample(range(400), 90), ("a", 2): [0, 399], ("b", 1): range(400),
        ("b", 2): [p for p in rng.sample(range(400), 200) if not 100 < p < 260],  # blocks without signals
    }
    rows = [(*key, pos) for key, positions in series.items() for pos in positions]
    signals = spark.createDataFrame(rows, "model string, feed_id long, pos long")
    found = open_trades(signals, hold, ["model", "feed_id"], block).collect()
    expected = {(*key, pos, i + 1) for key, positions in series.items() for i, pos in enumerate(walk_by_hand(positions, hold))}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_trades_and_their_summary(spark):
    closes = [10.0, 0.0, 12.0, 15.0, 9.0, 18.0, 20.0, 20.0]
    rows = []
    for pos, close in enumerate(closes[:6]):
        for model, rise in (("linear", 1.0), ("tree", 0.0)):
            rows.append((model, 1, pos * 60_000, pos, close, closes[pos + 2], (pos + 2) * 60_000, close + rise))
    scored = spark.createDataFrame(
        rows, "model string, feed_id long, time_ms long, pos long, close double, future double, future_ms long, prediction double"
    )
    trades = backtest.simulate_trades(scored, 2)
    made = [(r["trade"], r["buy_close"], r["sell_close"]) for r in trades.orderBy("trade").collect()]
    assert made == [(1, 10.0, 12.0), (2, 12.0, 9.0), (3, 9.0, 20.0)]
    summary = {r["model"]: r for r in backtest.summarise_trades(scored, trades).collect()}
    assert summary["linear"]["trades"] == 3 and summary["linear"]["compounded_gain_pct"] == pytest.approx(100.0)
    assert summary["tree"]["trades"] == 0 and summary["tree"]["compounded_gain_pct"] == 0
    assert summary["tree"]["holding_gain_pct"] == pytest.approx(100.0)
