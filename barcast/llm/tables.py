"""Input tables of the training-data jobs, read from the folder that holds them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def documents(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, text, lang, source, n_chars."""
    return read_table(spark, root, "documents")


def in_slices(parts: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that needs much more memory than the
    texts themselves."""
    for part in parts:
        for start in range(0, part.num_rows, rows):
            yield part.slice(start, rows)
