"""From raw documents to packed training sequences, in five stages.

Each stage reads all documents that the one before it kept.  All but the last return the
columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barcast.llm.language import keep_documents_in_one_language
from barcast.llm.line_dedup import drop_common_lines
from barcast.llm.packing import pack_documents, read_vocabulary
from barcast.llm.quality import keep_good_documents
from barcast.llm.simhash import keep_one_per_group
from barcast.llm.tables import documents, read_table
from barcast.runtime import new_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good_documents(docs, read_table(spark, root, "labels"))


def language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters or without a main language."""
    return keep_documents_in_one_language(docs)


def lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines that many documents share out of the texts."""
    return drop_common_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences."""
    return pack_documents(docs, read_vocabulary())


STAGES: list[tuple[str, Stage]] = [
    ("quality", quality),
    ("language", language),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.  Each result is written to the shared
    folder and read again, so a failure costs no more than the stage it happens in."""
    folder, result = new_folder(spark, "corpus"), documents(spark, root)
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, result, root).write.parquet(path)
        result = spark.read.parquet(path)
    return result
