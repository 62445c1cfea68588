"""Removal of lines that many documents share, such as menus, notices and disclaimers.

The document counts of lines are kept as levelled runs sorted by line hash.  Documents
come in batches: each batch leaves out the lines that the runs already hold as common
(a merge anti-join), and adds the counts of its other lines as a new run.  When a level
has ``fanout`` runs, they are merged into one run of the next level, so a store that has
taken in many batches is still read as a few sorted runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barcast.llm.tables import documents
from barcast.runtime import cut_lineage, join_small, new_folder

MIN_DOCUMENTS = 10
MIN_KEY_CHARS = 1
BATCHES = 4
FANOUT = 4

BLANKS = b" \t\n\x0b\x0c\r"
NO_KEY = 0  # stands for the key of a line that is too short to be dropped


class LineRuns:
    """Levelled, sorted runs of line hashes with the number of documents that hold them."""

    def __init__(self, spark: SparkSession, folder: str, min_documents: int = MIN_DOCUMENTS, fanout: int = FANOUT):
        self.spark, self.folder, self.min_documents, self.fanout = spark, folder, min_documents, fanout
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level={level}/run={self._written}"
        self._written += 1
        counts.repartition("line").sortWithinPartitions("line").write.parquet(path)
        self.levels[level].append(path)

    def _read(self, paths: list[str]) -> DataFrame:
        runs = [self.spark.read.schema("line long, n long").parquet(p) for p in paths]
        return reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("n").alias("n"))

    def common(self) -> DataFrame | None:
        """``line``: hashes of all lines that enough documents hold."""
        paths = [p for level in self.levels for p in level]
        return self._read(paths).where(F.col("n") >= self.min_documents).select("line") if paths else None

    def add(self, counts: DataFrame) -> None:
        """Take in the counts (``line``, ``n``) of documents that were not counted before."""
        common = self.common()
        if common is not None:
            # These are decided; their counts need not grow.
            counts = counts.join(common, "line", "left_anti")
        self._write(counts, 0)
        for level, runs in enumerate(self.levels):
            if len(runs) < self.fanout:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            merged, self.levels[level] = runs, []
            self._write(self._read(merged), level + 1)


def line_keys(text: bytes, min_chars: int) -> tuple[list[bytes], np.ndarray]:
    """The lines of a UTF-8 text and the hash of each line's key: the line without ASCII
    white space at its ends, A-Z in lower case.  Keys under ``min_chars`` have none."""
    lines = text.split(b"\n")
    keys = [line.strip(BLANKS).lower() for line in lines]
    long_enough = (lambda k: len(k) >= min_chars) if min_chars <= 1 else (lambda k: len(k.decode()) >= min_chars)
    hashes = [(xxh64_intdigest(k) or 1) if long_enough(k) else NO_KEY for k in keys]
    return lines, np.array(hashes, dtype=np.uint64).view(np.int64)


def _texts_with_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``text_key``, the distinct ``lines`` of that text, and ``copies``, how many rows
    have it; a text that occurs very often is one row here."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            keys = [
                np.setdiff1d(line_keys(t or b"", min_chars)[1], [NO_KEY])
                for t in part["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch([part["text_key"], pa.array(keys, pa.list_(pa.int64()))], ["text_key", "lines"])

    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    texts = texts.mapInArrow(batches, "text_key long, lines array<long>")
    return texts.groupBy("text_key", "lines").agg(F.count(F.lit(1)).alias("copies"))


def without_common_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_KEY_CHARS, batches: int = BATCHES,
) -> DataFrame:
    """``docs`` as a struct column ``document`` beside ``kept``, a struct of the text
    without common lines, ``n_lines`` before and ``n_dropped``.

    A line whose key at least ``min_documents`` rows hold is dropped wherever it stands.
    ``docs`` needs ``text``; other columns, whatever their names, come back unchanged in
    ``document``.  A null or empty text is one empty line and stays as it is; a text
    that loses all its lines becomes empty.
    """
    spark = docs.sparkSession
    texts = cut_lineage(_texts_with_keys(docs, min_chars))
    runs = LineRuns(spark, new_folder(spark, "line-runs"), min_documents)
    for batch in range(batches):
        own = texts.where(F.pmod("text_key", F.lit(batches)) == batch)
        lines = own.select(F.explode("lines").alias("line"), "copies")
        runs.add(lines.groupBy("line").agg(F.sum("copies").alias("n")))
    held = texts.select("text_key", F.explode("lines").alias("line"))
    common = join_small(held, runs.common(), "line", "left_semi")
    common = common.groupBy("text_key").agg(F.collect_set("line").alias("common"))

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def kept(texts: pa.Array, common: pa.Array) -> pa.Array:
        out, totals, dropped = [], [], []
        for text, drop in zip(texts.cast(pa.binary()).to_pylist(), common):
            if not drop.is_valid:
                out.append(text)
                totals.append((text or b"").count(b"\n") + 1)
                dropped.append(0)
                continue
            lines, keys = line_keys(text or b"", min_chars)
            stays = ~np.isin(keys, drop.values.to_numpy())
            out.append(b"\n".join(line for line, stay in zip(lines, stays) if stay))
            totals.append(len(lines))
            dropped.append(len(lines) - int(stays.sum()))
        text = pa.array(out, pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays(
            [text, pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"]
        )

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.xxhash64("text").alias("text_key"))
    rows = join_small(rows, common, "text_key", "left")
    return rows.select("document", kept(F.col("document")["text"], "common").alias("kept"))


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with common lines taken out of ``text``; ``n_chars``, if there is such a
    column, follows the text.  No row is dropped."""
    text = F.col("kept")["text"]
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return without_common_lines(docs, min_documents).select(
        *[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns]
    )


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document of the whole table: its lines, how many of them are common, and the
    SHA-256 of the text that stays."""
    return without_common_lines(documents(spark, root)).select(
        F.col("document")["doc_id"].alias("doc_id"),
        F.col("kept")["n_lines"].alias("n_lines"),
        F.col("kept")["n_dropped"].alias("n_dropped"),
        F.sha2(F.coalesce(F.col("kept")["text"], F.lit("")), 256).alias("kept_sha256"),
    )
