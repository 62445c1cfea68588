"""JSON envelope documents: one object per delivered file whose member ``results`` is an
array of bar objects.

Each document is parsed with a declared schema, so fields are matched by name in any
key order, other members are ignored, and a missing key or ``null`` gives null.  A
leading byte-order mark is removed first; compact and indented documents parse alike.
Documents are independent rows, so parsing is spread over all tasks; one document is
never split.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.schemas import ENVELOPE, MEASURES

BOM = "﻿"


def without_bom(body: Column) -> Column:
    """The document text without a leading byte-order mark."""
    return F.when(body.startswith(BOM), F.substring(body, 2, 2**31 - 1)).otherwise(body)


def elements(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per element of every document's ``results`` array: the columns ``keep`` of
    the document, pos (0-based position in ``results``), time_ms and the measures."""
    parsed = docs.select(*keep, F.from_json(without_bom(F.col("body")), ENVELOPE).alias("doc"))
    exploded = parsed.select(*keep, F.posexplode("doc.results").alias("pos", "bar"))
    return exploded.select(
        *keep, F.col("pos").cast("int").alias("pos"), F.col("bar.time").alias("time_ms"),
        *[F.col(f"bar.{c}").alias(c) for c in MEASURES],
    )


def flatten(docs: DataFrame) -> DataFrame:
    """One row per element of every delivered document.

    Columns: doc_id, feed_id, pos, time_ms, open, close, high, low, volume, received_at.
    An empty or absent ``results`` gives no rows; re-delivered documents give their rows
    again.
    """
    return elements(docs, "doc_id", "feed_id", "received_at").select(
        "doc_id", "feed_id", "pos", "time_ms", *MEASURES, "received_at"
    )


# The scheme and host of a path, which readers and callers may write differently.
_STORE = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?/*"


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as a document: path (below the root) and body."""
    below = re.sub(_STORE, "", root).strip("/")
    files = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    # File names come percent-encoded, in which a plus sign stands for itself.
    name = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    name = F.concat(F.lit("/"), F.regexp_replace(name, _STORE, ""))
    start = F.instr(name, f"/{below}/") + len(below) + 2
    return files.select(F.substring(name, start, F.char_length(name)).alias("path"), F.col("value").alias("body"))


def scan_folder(spark: SparkSession, root: str, broken: str) -> DataFrame:
    """The bars of all JSON envelope files below ``root``: path, pos, time_ms and the
    measures.  Files that are not a complete document give no bars and do not stop the
    scan; their paths are written to ``broken``, with the reason."""
    docs = with_fault(read_folder(spark, root))
    docs.where(F.col("reason").isNotNull()).select("path", "reason").write.parquet(broken)
    return elements(docs.where(F.col("reason").isNull()), "path")


def is_one_value(text: Column) -> Column:
    """Whether a text is exactly one complete JSON value, of any size, apart from white space
    around it.  It is read within an array and within an object, so that text after it shows."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    named = F.json_object_keys(F.concat(F.lit('{"d":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(alone & named, F.lit(False))


def with_fault(docs: DataFrame) -> DataFrame:
    """``docs`` with ``reason``: why a document cannot be read whole, or null if it can.

    ``not_json``: the body is not exactly one complete JSON object, apart from a
    byte-order mark and white space around it.  ``no_results``: it has no array
    ``results``.
    """
    body = without_bom(F.col("body"))
    is_object = is_one_value(body) & F.ltrim(body, F.lit(" \t\r\n")).startswith("{")
    results = F.from_json(body, "results array<string>")["results"]
    reason = F.when(~F.coalesce(is_object, F.lit(False)), "not_json").when(results.isNull(), "no_results")
    return docs.withColumn("reason", reason)


def _leaf_kinds(body: str) -> dict[str, set[str]]:
    """The kinds of value at each leaf path of a document, at any depth; a null has none.
    A document that is not JSON has no paths."""
    try:
        unread = [("", json.loads(body.removeprefix(BOM)))]
    except ValueError:
        return {}
    kinds: dict[str, set[str]] = {}
    while unread:
        path, value = unread.pop()
        if isinstance(value, dict):
            unread += [(f"{path}.{k}" if path else k, child) for k, child in value.items()]
        elif isinstance(value, list):
            unread += [(f"{path}[]", child) for child in value]
        else:
            found = kinds.setdefault(path, set())
            if value is not None:
                found.add(_KINDS.get(type(value), "string"))
    return kinds


_KINDS = {bool: "boolean", int: "bigint", float: "double"}


def leaf_kinds(docs: DataFrame) -> DataFrame:
    """One row per document and leaf path: path, whether it holds text (``s``), truth
    values (``b``), fractions (``d``) or integers (``i``), and ``present``, whether any
    value there is not null.  Each document is read once."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [
                (path, *(k in kinds for k in ("string", "boolean", "double", "bigint")), bool(kinds))
                for body in part["body"] for path, kinds in _leaf_kinds(body.as_py() or "").items()
            ]
            columns = list(zip(*rows)) or [[]] * 6
            arrays = [pa.array(columns[0], pa.string()), *(pa.array(c, pa.bool_()) for c in columns[1:])]
            yield pa.record_batch(arrays, ["path", "s", "b", "d", "i", "present"])

    return docs.select("body").mapInArrow(batches, "path string, s boolean, b boolean, d boolean, i boolean, present boolean")


def infer_schema(docs: DataFrame) -> DataFrame:
    """The merged schema of all documents, one row per leaf path.

    Columns: path, spark_type, documents.  Integers only give ``bigint``, any fraction
    ``double``, text (or numbers mixed with text) ``string``; a path seen only with
    nulls is ``string``, as JSON schema inference reports it.  ``documents`` counts the
    documents holding the path with a non-null value at least once.  Documents that are
    not JSON count for no path.
    """
    agg = leaf_kinds(docs).groupBy("path").agg(
        *[F.bool_or(c).alias(c) for c in ("s", "b", "d", "i")], F.count_if("present").alias("documents")
    )
    spark_type = (
        F.when(F.col("s") | (F.col("b") & (F.col("d") | F.col("i"))), "string")
        .when(F.col("b"), "boolean")
        .when(F.col("d"), "double")
        .when(F.col("i"), "bigint")
        .otherwise("string")
    )
    return agg.select("path", spark_type.alias("spark_type"), F.col("documents").cast("long"))
