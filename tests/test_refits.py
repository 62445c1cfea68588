"""Models at successive fits, against fitting anew at each of them."""

import random

import numpy as np
import pytest

from barcast.operators import dated_fits
from barcast.plans import refits
from barcast.schemas import DAY_MS, MINUTE_MS

HORIZON = 3


def tree_by_hand(train, close):
    """The mean label of the nearest training close, ties to the lower one."""
    x = np.float32(close)
    nearest = min({np.float32(c) for c, _ in train}, key=lambda c: (abs(float(c) - float(x)), c))
    return np.mean([future for c, future in train if np.float32(c) == nearest])


def line_by_hand(train, close):
    x, y = np.array(train).T
    if x.min() == x.max():
        return y.mean()
    slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
    return y.mean() + slope * (close - x.mean())


def test_errors_equal_those_of_separate_fits(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for feed in (1, 2, 3):  # the last one has too few bars
        times = sorted(rng.sample(range(40 * 6), 120 if feed < 3 else 8))
        bars = [(t // 6 * DAY_MS + t % 6 * MINUTE_MS, 7.0 if feed == 2 and t < 90 else rng.randrange(12) / 4) for t in times]
        rows += [(feed, t, pos, len(bars), close) for pos, (t, close) in enumerate(bars)]
        if len(bars) < 3 * HORIZON:
            continue
        start = bars[3 * HORIZON - 1][0] // DAY_MS + 1
        labelled = [(t, close, *bars[i + HORIZON]) for i, (t, close) in enumerate(bars[:-HORIZON])]
        for days in (1, 7, 30):
            scored, fits = [], set()
            for t, close, _, future in labelled:
                day = t // DAY_MS
                if day >= start:
                    fit = day - (day - start) % days
                    train = [(c, f) for _, c, later, f in labelled if later < fit * DAY_MS]
                    fits.add(fit)
                    scored.append((future, line_by_hand(train, close), tree_by_hand(train, close)))
            for place, model in ((1, "linear"), (2, "tree")):
                errors = [(abs(s[0] - s[place]), s[0]) for s in scored]
                mape = [e / abs(f) * 100 for e, f in errors if f]
                expected[feed, model, days] = (len(fits), len(scored), np.mean([e for e, _ in errors]), np.mean(mape))
    clean = spark.createDataFrame(rows, "feed_id long, time_ms long, pos long, n long, close double")
    found = refits.refit_errors(clean, horizon=HORIZON).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == {k: pytest.approx(v, rel=1e-9) for k, v in expected.items()}


def test_trees_at_fits_find_the_nearest_close_of_any_band(spark):
    """Closes that lie close together and far apart, each row scored once."""
    rng = random.Random(5)
    train = [(1, rng.choice([100, 101, 150, -3]) + rng.randrange(40) / 32, float(rng.randrange(90)), rng.randrange(20)) for _ in range(300)]
    asked = [(1, rng.choice([99, 101, 125, 0]) + rng.randrange(64) / 64, fit) for fit in (0, 3, 9, 30) for _ in range(60)]
    known = spark.createDataFrame(train, "feed_id long, close double, future double, step int")
    rows = spark.createDataFrame(asked, "feed_id long, close double, fit int")
    scored = dated_fits.predict_tree_at(rows, known)
    assert "Generate" not in scored._jdf.queryExecution().optimizedPlan().toString()
    expected = [(f, c, fit, tree_by_hand([(x, y) for _, x, y, step in train if step <= fit], c)) for f, c, fit in asked]
    assert sorted(map(tuple, scored.collect())) == [pytest.approx(row) for row in sorted(expected)]


def test_merged_moments_keep_their_precision(spark):
    """Prices far from zero that hardly move, over many steps."""
    rng = np.random.default_rng(1)
    x = 1e6 + rng.normal(size=2000) / 100
    y = x * 0.5 + rng.normal(size=2000) / 1000
    rows = [(1, i // 100, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    train = spark.createDataFrame(rows, "feed_id long, step int, close double, future double")
    fits = spark.createDataFrame([(1, 4), (1, 19), (1, 25)], "feed_id long, step int")
    lines = dated_fits.lines_at(dated_fits.step_moments(train), fits).orderBy("step").collect()
    for line, rows_known in zip(lines, (500, 2000, 2000), strict=True):
        a, b = x[:rows_known] - x[:rows_known].mean(), y[:rows_known] - y[:rows_known].mean()
        assert line["slope"] == pytest.approx((a * b).sum() / (a * a).sum(), rel=1e-6)
        assert line["n_train"] == rows_known


def test_no_bars_give_no_errors(spark):
    none = spark.createDataFrame([], "feed_id long, time_ms long, pos long, n long, close double")
    assert refits.refit_errors(none).count() == 0
