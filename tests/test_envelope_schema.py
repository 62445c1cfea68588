"""Schema inference over envelope documents against a plain walk of every parsed body."""

import json

import pytest

from barcast.sources import envelopes, tables
from tests.conftest import data_root

BOM = "﻿"


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    return None


def _walk(value, path, out):
    if isinstance(value, dict):
        for k, child in value.items():
            _walk(child, f"{path}.{k}" if path else k, out)
    elif isinstance(value, list):
        for child in value:
            _walk(child, f"{path}[]", out)
    else:
        out.append((path, _kind(value)))


def _expected(bodies):
    kinds, docs = {}, {}
    for body in bodies:
        leaves = []
        _walk(json.loads(body[1:] if body.startswith(BOM) else body), "", leaves)
        seen = set()
        for path, kind in leaves:
            kinds.setdefault(path, set())
            if kind is not None:
                kinds[path].add(kind)
                seen.add(path)
        for path in {p for p, _ in leaves}:
            docs[path] = docs.get(path, 0) + (path in seen)
    out = {}
    for path, ks in kinds.items():
        numeric = bool(ks & {"bigint", "double"})
        if "string" in ks or ("boolean" in ks and numeric):
            t = "string"
        elif "boolean" in ks:
            t = "boolean"
        elif "double" in ks:
            t = "double"
        elif "bigint" in ks:
            t = "bigint"
        else:
            t = "string"
        out[path] = (t, docs[path])
    return out


def _inferred(docs):
    return {r.path: (r.spark_type, r.documents) for r in envelopes.infer_schema(docs).collect()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_schema_matches_a_walk_of_every_document(spark, sf):
    docs = tables.bar_docs(spark, data_root(sf))
    bodies = [r.body for r in docs.select("body").collect()]
    assert _inferred(docs) == _expected(bodies)


def test_types_merge_across_documents(spark):
    # Made-up documents for the test: mixed number kinds, text among numbers, a member
    # present only as null, and a byte-order mark.
    bodies = [
        BOM + '{"status": "ok", "results": [{"time": 1, "close": 2}, {"time": 2, "close": 2.5}]}',
        '{"status": "ok", "count": 1, "results": [{"time": 3, "close": "n/a", "note": null}]}',
        '{"results": [], "count": 0}',
    ]
    docs = spark.createDataFrame(
        [(i, 1, f"p{i}", body) for i, body in enumerate(bodies)],
        "doc_id long, feed_id long, path string, body string",
    )
    got = _inferred(docs)
    assert got == _expected(bodies)
    assert got["results[].time"] == ("bigint", 2)
    assert got["results[].close"] == ("string", 2)
    assert got["count"] == ("bigint", 2)
