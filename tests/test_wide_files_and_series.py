"""CSV records with line breaks inside quotes, and series joined or merged on time."""

import random

import pytest
from pyspark.sql import types as T
from barcast.sources.quoted_csv import scan_quoted

SCHEMA = T.StructType([T.StructField("body", T.StringType()), T.StructField("id", T.LongType())])


def written(folder, text):
    path = f"{folder}/{random.getrandbits(60)}.csv"
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write(text)
    return path


def quoted(text):
    return '"' + text.replace('"', '""') + '"'


def test_quoted_line_breaks_survive_any_division(spark, scratch_dir):
    # Made-up texts of what CSV readers stumble over.
    rng = random.Random(4)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200b")
    try:
        for end in ("\n", "\r\n"):
            texts = ["", " ", '"', '""\n""', "\r", "\r\n", "\n", "﻿x\\", " a,b ", "\\\"", "#", "null", "\t\n\r\n\r"]
            texts += ["".join(rng.choices('ab ,"\n\r\\é', k=rng.randint(0, 90))) for _ in range(40)]
            lines = ["id,skipped,body", *(f'{i},"x\n{i}",{quoted(t)}' for i, t in enumerate(texts)), "99,,"]
            rows = scan_quoted(spark, written(scratch_dir, end.join(lines) + rng.choice(["", end])), SCHEMA).collect()
            assert {r["id"]: r["body"] for r in rows} == {**dict(enumerate(texts)), 99: None} and len(rows) == len(texts) + 1
        with pytest.raises(ValueError, match="inside a quoted field"):
            scan_quoted(spark, written(scratch_dir, 'id,body\n1,"a\n2,b\n'), SCHEMA)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert scan_quoted(spark, written(scratch_dir, "id,body\n"), SCHEMA).count() == 0


def made_up_series(rng, series, times):
    return [(s, t, rng.random(), rng.choice([None, 1.0]), float(t)) for s in series for t in rng.sample(range(times), times * 2 // 3)]
