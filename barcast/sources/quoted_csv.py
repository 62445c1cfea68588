"""One CSV file of any size, whose quoted fields may hold line breaks, read by many tasks.

Whether a line break ends a record depends on all quotes before it, so every range of the
file counts its quotes first.
"""

from __future__ import annotations

import csv
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.sources.ranges import cut_pieces, joined_pieces, range_states, read_parts

# Quotes inside a quoted field are doubled and nothing else is escaped.
DIALECT = {"escape": '"', "multiLine": "true", "mode": "FAILFAST"}


class Records:
    """Marks of a CSV file.  A state is whether a quote is open."""

    separator = "\n"

    def summary(self, text, before):
        return bool((text.count(b'"') + bool(before)) % 2)

    def follow(self, state, summary):
        return bool(state) != summary

    def kind(self, state):
        return "record"

    def cut(self, text, state):
        data = np.frombuffer(text, np.uint8)
        quotes, breaks = np.flatnonzero(data == ord('"')), np.flatnonzero(data == ord("\n"))
        ends = breaks[(np.searchsorted(quotes, breaks) + bool(state)) % 2 == 0]
        return [(place, "\n", "record") for place in ends.tolist()], bool((len(quotes) + bool(state)) % 2)


def scan_quoted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of the CSV file at ``path``, with the fields of ``schema`` found by the
    header.  Quoted text stays as it is, line breaks of every kind included; an empty field
    in quotes is an empty text, without them it is null.

    Raises ValueError if the file ends inside a quoted field.  One record must fit into a
    task's memory; the file need not.
    """
    syntax, parts = Records(), read_parts(spark, path, "\n")
    states, quoted = range_states(parts, syntax)
    if quoted:
        raise ValueError("the file ends inside a quoted field")
    pieces = cut_pieces(parts, states, syntax)
    whole = pieces.where("begin != '' AND end != ''").unionByName(joined_pieces(pieces))
    header = parts.orderBy("range").limit(1).first() if states else None
    if header is None:
        return spark.createDataFrame([], schema)
    names = next(csv.reader([header["value"].removesuffix("\r")]))
    in_file = T.StructType([schema[name] if name in schema.names else T.StructField(name, T.StringType()) for name in names])
    text = F.when(F.col("text").endswith("\r"), F.expr("left(text, char_length(text) - 1)")).otherwise(F.col("text"))
    # The header is the record that nothing precedes; blank lines are no records.
    # Spark takes a field equal to its null value as null, so that has to be one no field holds.
    dialect = DIALECT | {"nullValue": uuid4().hex}
    records = whole.where("begin != ''").select(text.alias("text")).where("text != ''")
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in in_file)
    return records.select(F.from_csv("text", fields, dialect).alias("r")).select(*[f"r.{name}" for name in schema.names])
