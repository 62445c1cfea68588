"""A JSON document read in ranges, wherever these are cut, against Python's own parser.
All documents are made up for the tests."""

import json
import random

import pytest

from barcast.operators.quality import deliveries
from barcast.plans.bars import load_envelope_bars, load_single_document
from barcast.schemas import ENVELOPE_BAR
from barcast.sources.envelopes import with_fault
from barcast.sources.single_document import scan_document

FIELDS = ENVELOPE_BAR.names


@pytest.fixture
def small_ranges(spark):
    """Files are divided every 150 bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150b")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def written(folder, text):
    path = f"{folder}/{random.getrandbits(60)}.json"
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write(text)
    return path


def made_up_document(rng):
    """Bars with keys in any order, missing, null or nested, among members whose texts look
    like bars."""
    bars = []
    for i in range(rng.randint(0, 25)):
        bar = {k: i if k == "time" else rng.choice([None, 1.5, i / 7, -2e-9]) for k in rng.sample(FIELDS, rng.randint(0, 6))}
        bars.append(bar | rng.choice([{}, {"note": 'a,"results": [{"time": 1}], \\'}, {"more": [[1, {"results": [2, 3]}], "]"]}]))
    members = [("status", "o\\k, {"), ("count", 3), ("sample", json.dumps({"results": bars[:2]})), ("deep", {"results": [{"time": 5}]}), ("none", [])]
    members = rng.sample(members, rng.randint(0, 5)) + [("results", bars)]
    rng.shuffle(members)
    text = json.dumps(dict(members), indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5)
    return rng.choice(["", "﻿", " \n"]) + text + rng.choice(["", "\n", " "]), bars


def test_any_division_gives_the_same_elements(spark, scratch_dir, small_ranges):
    rng = random.Random(7)
    for _ in range(5):
        text, bars = made_up_document(rng)
        rows = scan_document(spark, written(scratch_dir, text), ENVELOPE_BAR).orderBy("pos").collect()
        assert [tuple(r) for r in rows] == [(i, *map(bar.get, FIELDS)) for i, bar in enumerate(bars)]


def test_incomplete_documents_are_refused(spark, scratch_dir, small_ranges):
    text = json.dumps({"status": "a, b", "results": [{"time": i, "open": 1.5} for i in range(9)], "n": 1})
    broken = [text[:-1], text[: len(text) // 2], text + ",", text + "{}", text + "]", text.replace(": 5,", ": 5,,"), text.replace('"n"', "n"), text[1:], "[1]"]
    for one in broken:
        with pytest.raises(ValueError, match="complete JSON object"):
            load_single_document(spark, written(scratch_dir, one), f"{scratch_dir}/out")
    load_single_document(spark, written(scratch_dir, text), f"{scratch_dir}/out")  # nothing was left there
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 9


def test_faults_of_documents(spark):
    whole = ['{"results":[]}', '﻿ {"results":[{"time":1}],"a":1,"a":2} \n', '{"results":[1,2]}']
    no_results = ["{}", '{"results":{}}', '{"results":"[1]"}', '{"results":null}']
    not_json = ["", "{", "{} {}", "[1]", "null", '{"a":1} x', '{"results":[]}]', '{"results":[]}}', '{"results":[],}', "{},{}"]
    expected = {**dict.fromkeys(whole), **dict.fromkeys(no_results, "no_results"), **dict.fromkeys(not_json, "not_json")}
    docs = spark.createDataFrame([(b,) for b in expected], "body string")
    assert {r["body"]: r["reason"] for r in with_fault(docs).collect()} == expected


def test_a_broken_document_is_recorded_and_not_counted_as_empty(spark, scratch_dir):
    whole = json.dumps({"results": [{"time": 60000, "open": 1.0}]})
    rows = [(1, 1, "a", whole), (2, 1, "b", whole[:30]), (3, 1, "c", '{"results": []}')]
    docs = spark.createDataFrame(rows, "doc_id long, feed_id long, path string, body string")
    docs = docs.selectExpr("*", "TIMESTAMP'2021-01-01' AS received_at")
    docs.write.parquet(f"{scratch_dir}/bar_docs.parquet")
    spark.createDataFrame([(1, 1, "json", "v")], "feed_id long, pair_id long, format string, venue string").write.parquet(f"{scratch_dir}/feeds.parquet")
    spark.createDataFrame([(1, "ab")], "pair_id long, symbol string").write.parquet(f"{scratch_dir}/pairs.parquet")
    assert [r["open"] for r in load_envelope_bars(spark, scratch_dir, f"{scratch_dir}/out").collect()] == [1.0]
    assert [(r["doc_id"], r["reason"]) for r in spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()] == [(2, "not_json")]
    assert deliveries(docs).first()["empty"] == 1
