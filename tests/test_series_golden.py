"""A 12-bar series small enough to check by hand (horizon 2).

The gaps in the minutes catch a horizon counted in time instead of rows; x = 18 lies
exactly on a cut of the tree and must go to the lower leaf; x = 22 lies beyond the
training range.
"""

import pytest

from barcast.plans.forecast import Forecast, ForecastSettings, cleaned

MINUTES = [0, 1, 2, 5, 6, 7, 8, 20, 21, 22, 23, 24]
CLOSES = [10, 12, 10, 14, 16, 12, 18, 20, 17, 22, 25, 20]
T0 = 1700000040000


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        (1, "AAA", T0 + 60000 * m, float(c), float(c), float(c), float(c), 1.0)
        for m, c in zip(MINUTES, CLOSES)
    ]
    bars = spark.createDataFrame(
        rows, "feed_id long, symbol string, time_ms long, open double, close double, high double, low double, volume double"
    )
    return Forecast(cleaned(bars), ForecastSettings(horizon=2, split_on="symbol"))


def test_labels_count_rows_not_minutes(golden):
    got = golden.labelled.orderBy("pos").select("pos", "close", "future").collect()
    assert [(r.pos, r.close, r.future) for r in got] == [
        (0, 10, 10), (1, 12, 14), (2, 10, 16), (3, 14, 12), (4, 16, 18),
        (5, 12, 20), (6, 18, 17), (7, 20, 22), (8, 17, 25), (9, 22, 20),
    ]


def test_split_sizes(golden):
    pool = golden.pool.collect()
    assert len(pool) == 8
    assert sum(r.is_test for r in pool) == 2


def test_line_fits_train_rows(golden):
    train = golden.train.orderBy("pos").select("close", "future").collect()
    xs = [r.close for r in train]
    ys = [r.future for r in train]
    n = len(xs)
    mx, my = sum(xs) / n, sum(ys) / n
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    line = golden.linear.collect()[0]
    assert line.slope == pytest.approx(slope, rel=1e-12)
    assert line.intercept == pytest.approx(my - slope * mx, rel=1e-12)
    assert line.n_train == 6


def _nearest_leaf_value(leaves, v):
    xs = sorted(leaves)
    below = [x for x in xs if x <= v]
    above = [x for x in xs if x > v]
    if not above:
        return leaves[below[-1]]
    if not below:
        return leaves[above[0]]
    p, s = below[-1], above[0]
    return leaves[p] if v <= (p + s) / 2 else leaves[s]


@pytest.mark.parametrize("alignment", ["lagged", "aligned"])
def test_validation_tables(golden, alignment):
    train = golden.train.select("close", "future").collect()
    groups = {}
    for r in train:
        groups.setdefault(r.close, []).append(r.future)
    leaves = {x: sum(v) / len(v) for x, v in groups.items()}
    line = golden.linear.collect()[0]
    lab = {r.pos: r for r in golden.labelled.collect()}
    expected_x = {8: 18.0, 9: 20.0} if alignment == "lagged" else {8: 17.0, 9: 22.0}
    for model in ("linear", "tree"):
        v = golden.validation(model, alignment).orderBy("time").collect()
        assert len(v) == 2
        for row, pos in zip(v, (8, 9)):
            x = expected_x[pos]
            pred = line.intercept + line.slope * x if model == "linear" else _nearest_leaf_value(leaves, x)
            fut = lab[pos].future
            assert row.close == pytest.approx(lab[pos].close)
            assert row.prediction == pytest.approx(pred, rel=1e-6)
            assert row.error_pct == pytest.approx((fut - pred) / fut * 100, rel=1e-5)


def test_tree_leaves_cut_midway(golden):
    leaves = golden.tree.orderBy("x").collect()
    for a, b in zip(leaves, leaves[1:]):
        assert a.hi == b.lo == pytest.approx((a.x + b.x) / 2)
    assert leaves[0].lo is None and leaves[-1].hi is None


def test_zero_future_gives_null_error(spark):
    rows = [(1, "Z", T0 + 60000 * i, 1.0 + (i % 3), 0.0 if i == 10 else 1.0 + (i % 3), 1.0, 1.0, 1.0) for i in range(12)]
    bars = spark.createDataFrame(
        rows, "feed_id long, symbol string, time_ms long, open double, close double, high double, low double, volume double"
    )
    v = Forecast(cleaned(bars), ForecastSettings(horizon=2)).validation("linear").collect()
    by_future = {r.future: r.error_pct for r in v}
    assert by_future[0.0] is None


def test_hand_computed_values(golden):
    roles = {r.pos: r.is_test for r in golden.pool.collect()}
    assert sorted(p for p, t in roles.items() if t) == [5, 6]
    line = golden.linear.collect()[0]
    assert line.slope == pytest.approx(100 / 113, rel=1e-12)
    assert line.intercept == pytest.approx(366 / 113, rel=1e-12)
    lagged = {r.close: r for r in golden.validation("linear", "lagged").collect()}
    assert lagged[17.0].prediction == pytest.approx(19.168142, rel=1e-6)
    assert lagged[17.0].error_pct == pytest.approx(23.327434, rel=1e-6)
    assert lagged[22.0].prediction == pytest.approx(20.938053, rel=1e-6)
    tree = {r.close: r for r in golden.validation("tree", "lagged").collect()}
    assert tree[17.0].prediction == 18.0 and tree[17.0].error_pct == pytest.approx(28.0)
    assert tree[22.0].prediction == 22.0 and tree[22.0].error_pct == pytest.approx(-10.0)
    aligned = {r.close: r for r in golden.validation("tree", "aligned").collect()}
    assert aligned[17.0].prediction == 18.0 and aligned[22.0].prediction == 22.0
