"""Stops, changed input and broken documents lose nothing.  All bars and documents here are made up."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barcast.operators.binned_tree import fit_binned_tree, predict_binned_tree
from barcast.plans import bars, batch
from barcast.plans.forecast import ForecastSettings
from barcast.sources import envelopes

T0 = 1609459200000
LINE = "feed_id long, time string, open string, close string, high string, low string, volume string, ingested_at timestamp"


def write_tables(spark, root, closes):
    """One CSV feed of minute bars with the given closes."""
    lines = [(1, str(T0 + 60000 * i), *[str(c)] * 4, "1") for i, c in enumerate(closes)]
    lines = spark.createDataFrame(lines, LINE.rsplit(",", 1)[0]).withColumn("ingested_at", F.timestamp_millis(F.lit(T0) + F.col("time").cast("long") % 7))
    docs = spark.createDataFrame([], "doc_id long, feed_id long, path string, received_at timestamp, body string")
    feeds = spark.createDataFrame([(1, 1, "v", "v/ab.csv", "csv")], "feed_id long, pair_id long, venue string, path string, format string")
    pairs = spark.createDataFrame([(1, "007")], "pair_id long, symbol string")
    for name, table in {"bar_rows": lines, "bar_docs": docs, "feeds": feeds, "pairs": pairs}.items():
        table.write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_batch_run_follows_bars_and_settings(spark, scratch_dir):
    root, out, settings = f"{scratch_dir}/in", f"{scratch_dir}/out", ForecastSettings(horizon=3)
    write_tables(spark, root, [1 + i % 5 for i in range(20)])
    assert batch.run(spark, root, out, settings) and batch.run(spark, root, out, settings) is None
    first = batch.read_output(spark, out).agg(F.max("time"), F.count("*")).first()
    write_tables(spark, root, [1 + i % 5 for i in range(26)])
    assert batch.run(spark, root, out, settings)
    later = batch.read_output(spark, out).agg(F.max("time"), F.count("*")).first()
    assert later[0] > first[0] and later[1] == first[1] == 6
    assert batch.run(spark, root, out, ForecastSettings(horizon=4))
    assert batch.read_output(spark, out).count() == 8


@pytest.mark.parametrize("body, reason", [
    ('{"results": [{"time": 1}]}', None), ('﻿ {"results": []}\n', None), ('{"results": [{"ti', "not_json"),
    ('{"results": []} x', "not_json"), ('{"results": []}{}', "not_json"), ('{"results": []}] x', "not_json"),
    ("[]", "not_json"), ("", "not_json"), ('{"count": 1}', "no_results"), ('{"results": null}', "no_results"),
])
def test_documents_that_cannot_be_read_whole(spark, body, reason):
    docs = spark.createDataFrame([(1, body)], "doc_id long, body string")
    assert envelopes.with_fault(docs).first()["reason"] == reason


def test_schema_has_leaves_at_any_depth(spark):
    docs = spark.createDataFrame([('{"results": [{"a": {"b": [{"c": {"d": {"e": 1.5}}}]}}]}',), ('{"results": [{"a"',)], "body string")
    assert [tuple(r) for r in envelopes.infer_schema(docs).collect()] == [("results[].a.b[].c.d.e", "double", 1)]


@pytest.mark.parametrize("unit", [1e-8, 1e5])
def test_tree_does_not_depend_on_the_price_unit(spark, unit):
    def predictions(unit):
        rows = [(1, unit * (i % 8), unit * (3 * (i % 8) + i % 2)) for i in range(64)]
        train = spark.createDataFrame(rows, "feed_id long, close double, future double")
        edges, tree = fit_binned_tree(train)
        scored = predict_binned_tree(train.select("feed_id", "close").distinct(), edges, tree)
        return [r.prediction / unit for r in scored.orderBy("close").collect()]

    assert predictions(unit) == pytest.approx(predictions(1.0)) and len(set(predictions(1.0))) == 8


def test_versions_of_a_bar(spark, scratch_dir):
    write_tables(spark, scratch_dir, [1])
    history = [("1", 1), ("1", 2), ("2", 3), ("1", 4), ("NaN", 5), ("", 6)]
    rows = [(1, str(T0), c, "1", "1", "1", "1", day) for c, day in history]
    raw = spark.createDataFrame(rows, "feed_id long, time string, close string, open string, high string, low string, volume string, day int")
    raw = raw.withColumn("ingested_at", F.timestamp_seconds(F.col("day") * 86400)).drop("day")
    raw.write.mode("overwrite").parquet(f"{scratch_dir}/bar_rows.parquet")
    found = bars.bar_version_history(spark, scratch_dir).orderBy("version").collect()
    days = [(r.version, r.close, r.known_from.day, r.known_to and r.known_to.day) for r in found]
    assert days == [(1, 1.0, 2, 4), (2, 2.0, 4, 5), (3, 1.0, 5, 6), (4, None, 6, None)]


def test_files_are_read_by_their_folder(spark, scratch_dir):
    folder = Path(scratch_dir) / "in box" / "v" / "a+b%20"
    folder.mkdir(parents=True)
    (folder / "1.json").write_text('\ufeff{"n": 1,\n"results": [{"close": 2, "time": 5}, {}]}', "utf-8")
    (folder / "2.json").write_text('{"results": [{"time": 5}', "utf-8")
    found = envelopes.scan_folder(spark, f"{scratch_dir}/in box", f"{scratch_dir}/broken").orderBy("pos").collect()
    assert [tuple(r)[:5] for r in found] == [("v/a+b%20/1.json", 0, 5, None, 2.0), ("v/a+b%20/1.json", 1, None, None, None)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/broken").collect()] == [("v/a+b%20/2.json", "not_json")]
