"""Split and tree scoring against brute-force versions on small tables built here."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from barcast.operators import models, split


def test_split_matches_full_ranking(spark):
    rng = random.Random(5)
    rows = []
    for feed in (11, 12, 13):
        m = rng.randint(1, 3000) if feed != 13 else 1
        times = sorted(rng.sample(range(10**6), m))
        rows += [(feed, 1_600_000_000_000 + 60_000 * t) for t in times]
    pool = spark.createDataFrame(rows, "feed_id long, time_ms long")
    got = {(r.feed_id, r.time_ms): r.is_test for r in split.assign_test(pool).collect()}
    for feed in (11, 12, 13):
        mine = [t for f, t in rows if f == feed]
        ranked = sorted(mine, key=lambda t: (hashlib.md5(f"42:{feed}:{t}".encode()).hexdigest(), t))
        k = math.ceil(0.25 * len(mine))
        test = set(ranked[:k])
        for t in mine:
            assert got[(feed, t)] == (t in test)


def test_tree_prediction_is_nearest_leaf(spark):
    rng = random.Random(9)
    train = [(1, float(rng.choice(range(50))) * 0.37 + 1000, rng.random()) for _ in range(400)]
    train += [(2, 5.0, 1.0), (2, 5.0, 3.0)]
    tdf = spark.createDataFrame(train, "feed_id long, close double, future double")
    leaves = models.fit_tree(tdf)
    probes = [(1, rng.uniform(990, 1030)) for _ in range(300)] + [(1, 1000.0), (2, -4.0), (2, 1e30)]
    pdf = spark.createDataFrame(probes, "feed_id long, close double")
    got = models.predict_tree(pdf, leaves).collect()
    assert len(got) == len(probes)
    import numpy as np

    table = {}
    for f, x, y in train:
        x32 = float(np.float32(x))
        table.setdefault(f, {}).setdefault(x32, []).append(y)
    for r in got:
        lv = {x: sum(v) / len(v) for x, v in table[r.feed_id].items()}
        v = float(np.float32(r.close))
        xs = sorted(lv)
        below = [x for x in xs if x <= v]
        above = [x for x in xs if x > v]
        if not above:
            exp = lv[below[-1]]
        elif not below:
            exp = lv[above[0]]
        else:
            p, s = below[-1], above[0]
            exp = lv[p] if v <= (p + s) / 2 else lv[s]
        assert r.prediction == pytest.approx(exp, rel=1e-12)


def test_constant_feature_line(spark):
    df = spark.createDataFrame([(1, 3.0, 1.0), (1, 3.0, 2.0), (1, 3.0, 6.0)], "feed_id long, close double, future double")
    line = models.fit_linear(df).collect()[0]
    assert line.slope == 0.0
    assert line.intercept == pytest.approx(3.0)


def test_binned_tree_recovers_a_step_function(spark):
    from barcast.operators.binned_tree import fit_binned_tree, predict_binned_tree

    # Two series; every close value repeats, and the label is a function of the close,
    # so a tree deep enough to isolate each value predicts it exactly.
    rows = [(1, float(x), 10.0 * x) for x in range(1, 9) for _ in range(10)]
    rows += [(2, float(x), 100.0 - x * x) for x in range(1, 5) for _ in range(5)]
    train = spark.createDataFrame(rows, "feed_id long, close double, future double")
    edges, tree = fit_binned_tree(train, ("feed_id",), max_depth=5, bins=32)
    probe = spark.createDataFrame(
        [(1, float(x)) for x in range(1, 9)] + [(2, float(x)) for x in range(1, 5)],
        "feed_id long, close double",
    )
    got = {
        (r.feed_id, r.close): r.prediction
        for r in predict_binned_tree(probe, edges, tree, ("feed_id",)).collect()
    }
    expected = {(1, float(x)): 10.0 * x for x in range(1, 9)}
    expected.update({(2, float(x)): 100.0 - x * x for x in range(1, 5)})
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12), k


def test_binned_tree_respects_the_depth_limit(spark):
    from barcast.operators.binned_tree import fit_binned_tree, predict_binned_tree

    rows = [(1, float(x), float(x)) for x in range(64)]
    train = spark.createDataFrame(rows, "feed_id long, close double, future double")
    edges, tree = fit_binned_tree(train, ("feed_id",), max_depth=2, bins=32)
    probe = spark.createDataFrame([(1, float(x)) for x in range(64)], "feed_id long, close double")
    predictions = {r.prediction for r in predict_binned_tree(probe, edges, tree, ("feed_id",), max_depth=2).collect()}
    # Depth 2 gives at most four leaves, each the mean label of its rows.
    assert 1 < len(predictions) <= 4
    assert min(predictions) >= 0.0 and max(predictions) <= 63.0


def test_the_split_works_out_each_pool_row_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(time_ms):
        seen.add(1)
        return time_ms

    counted = F.udf(count, "long")
    pool = spark.range(400).select(F.lit(1).cast("long").alias("feed_id"), counted("id").alias("time_ms"))
    assert split.assign_test(pool).where("is_test").count() == 100
    assert seen.value == 400
