"""One large text file read by many tasks, cut into pieces by rules that look at all of the
text before a place, such as whether a quote is open there.

Spark divides the file into ranges.  Every range is first summed up for each state that it
may start in; chaining these few summaries gives the state that it does start in, and then
all ranges are cut at once.  A piece that goes on in the next range is put together again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIECES = "range long, place long, number long, kind string, begin string, end string, text string"


class Syntax(Protocol):
    """How a kind of file is cut.  ``separator`` occurs often and never inside a mark."""

    separator: str

    def summary(self, text: bytes, before: Any) -> Any:
        """What is known of a range after ``text``, given that of its text before it (None
        at its start).  It must pass through JSON."""

    def follow(self, state: Any, summary: Any) -> Any:
        """The state after a range that starts in ``state`` (None at the start of the file)."""

    def cut(self, text: bytes, state: Any) -> tuple[list[tuple[int, str, str]], Any]:
        """The marks in ``text``, each as its place, itself and the kind of the piece that
        it begins; and the state after the text."""

    def kind(self, state: Any) -> str:
        """The kind of the piece that a state lies in."""


def read_parts(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """The file at ``path`` in parts between separators, with the range that each is in."""
    parts = spark.read.option("lineSep", separator).text(path)
    return parts.select(F.col("_metadata.file_block_start").alias("range"), F.col("_metadata.file_size").alias("size"), "value")


def _texts(batches: Iterator[pa.RecordBatch], separator: str) -> Iterator[tuple[int, int, bytes]]:
    """Range, file size and text with its separators, in the order of the file."""
    for batch in batches:
        start = 0
        for at, same in groupby(batch["range"].to_pylist()):
            count = sum(1 for _ in same)
            values = batch["value"].slice(start, count).cast(pa.binary())
            whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, count], pa.int32()), values), separator.encode())
            yield at, batch["size"][start].as_py(), whole[0].as_py() + separator.encode()
            start += count


def range_states(parts: DataFrame, syntax: Syntax) -> tuple[dict[int, Any], Any]:
    """The state at the start of each range and at the end of the file.  One row for each
    range, of which a file has one in 128 MB, goes to Spark's driver."""
    import json

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, texts in groupby(_texts(batches, syntax.separator), key=lambda t: t[0]):
            summary = None
            for _, _, text in texts:
                summary = syntax.summary(text, summary)
            yield pa.record_batch([pa.array([at], pa.int64()), pa.array([json.dumps(summary)])], ["range", "summary"])

    states, state = {}, None
    for row in sorted(parts.mapInArrow(summaries, "range long, summary string").collect()):
        states[row["range"]] = state
        state = syntax.follow(state, json.loads(row["summary"]))
    return states, state


def cut_pieces(parts: DataFrame, states: dict[int, Any], syntax: Syntax) -> DataFrame:
    """The pieces of every range.  ``begin`` and ``end`` are the marks around a piece, empty
    where it began in an earlier range or goes on in the next one.  ``place`` orders the
    pieces of a range, ``number`` counts those of the same kind that begin in it."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(at: int, rows: list[tuple]) -> pa.RecordBatch:
            place, number, kind, begin, end, text = zip(*rows) if rows else [[]] * 6
            columns = [pa.array([at] * len(rows), pa.int64()), pa.array(place, pa.int64()), pa.array(number, pa.int64())]
            columns += [pa.array(c, pa.string()) for c in (kind, begin, end)]
            names = [column.split()[0] for column in PIECES.split(", ")]
            return pa.record_batch([*columns, pa.array(text, pa.binary()).cast(pa.string())], names)

        for at, texts in groupby(_texts(batches, syntax.separator), key=lambda t: t[0]):
            state = states[at]
            kind, begin, pending, place, counts = syntax.kind(state), "", [], 0, {}
            for _, _, text in texts:
                marks, state = syntax.cut(text, state)
                rows, start = [], 0
                for where, mark, next_kind in marks:
                    pending.append(text[start:where])
                    rows.append((place, counts.get(kind, 0), kind, begin, mark, b"".join(pending)))
                    counts[kind] = counts.get(kind, 0) + (begin != "")
                    kind, begin, pending, place, start = next_kind, mark, [], place + 1, where + len(mark)
                pending.append(text[start:])
                yield table(at, rows)
            yield table(at, [(place, counts.get(kind, 0), kind, begin, "", b"".join(pending))])

    return parts.mapInArrow(pieces, PIECES)


def joined_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces that lie in several ranges, put together, as their first part says.  There
    are at most two such parts in a range."""
    parts = pieces.where("begin = '' OR end = ''")
    in_order = Window.orderBy("range", "place")
    parts = parts.withColumn("piece", F.count_if(F.col("begin") != "").over(in_order))
    first = [F.min_by(c, F.struct("range", "place")).alias(c) for c in ("range", "place", "number", "kind", "begin")]
    texts = F.array_sort(F.collect_list(F.struct("range", "place", "text")))
    return parts.groupBy("piece").agg(
        *first, F.max_by("end", F.struct("range", "place")).alias("end"), F.array_join(texts["text"], "").alias("text")
    ).drop("piece")


def with_position(pieces: DataFrame, kind: str) -> DataFrame:
    """Pieces of a ``kind`` with ``pos``, their place among all of that kind from 0."""
    own = pieces.where(F.col("kind") == kind)
    sizes = own.where("begin != ''").groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return own.join(F.broadcast(sizes.select("range", before.alias("before"))), "range").withColumn("pos", F.col("before") + F.col("number"))
