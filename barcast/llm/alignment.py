"""Alignment of two tokenizers' ids over the same texts.

Both tokenizers encode a whole text.  Where tokens of both end at the same byte and the
next token of both starts with a blank, the text is cut into windows, most of them one
word long.  Windows repeat much, so the alignment of a window is worked out once and
remembered by its ids.  Counts of aligned ids are then joined back to the documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from barcast.llm.byte_level import ByteLevelEncoder, read_vocabulary
from barcast.llm.sentencepiece_bpe import BLANK, read_model
from barcast.llm.tables import documents, in_slices
from barcast.runtime import join_small, new_folder

# Distinct windows that a process remembers.
WINDOWS_HELD = 500_000
# Added to the ids of side b, to tell them from those of side a.
SIDE_B = 1 << 30

ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<a: int, b: int, times: int>>"
)


class Side:
    """The bytes of a vocabulary's tokens, by id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = [*map(len, tokens)]
        self.size_array = np.array(self.sizes)
        self.starts_blank = np.array([token.startswith(b" ") for token in tokens])

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text

    def cuts(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a token starts with a blank, and at the end: tokens and bytes before it."""
        places = np.append(np.flatnonzero(self.starts_blank[ids[1:]]) + 1, len(ids))
        return places, np.cumsum(self.size_array[ids])[places - 1]


class Aligner:
    """Aligns the byte-level vocabulary's ids of a blank and a text (side a) with the
    SentencePiece model's ids of the text (side b), which writes that blank itself."""

    def __init__(self, vocabulary: dict[bytes, int], model: bytes):
        self.bytes_encoder = ByteLevelEncoder(vocabulary)
        self.pieces_encoder = SentencePieceProcessor(model_proto=model)
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, rank in vocabulary.items():
            tokens[rank] = token
        self.a = Side(tokens)
        pieces = self.pieces_encoder
        self.b = Side([
            bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace(BLANK, " ").encode()
            for i in range(pieces.vocab_size())
        ])
        # Each id in decimal digits, followed by a comma, a bar and a semicolon.
        self.most = max(len(self.a.tokens), len(self.b.tokens))
        self.spelled = [f"{i}{mark}" for mark in ",|;" for i in range(self.most)]
        self.spelled_size = np.array([*map(len, self.spelled)])
        self.windows: dict[bytes, tuple[int, str, bytes]] = {}

    def align(self, windows: list[bytes]) -> Iterator[tuple[int, str, bytes]]:
        """Per window the number of groups, the groups as text, and the packed links.

        A window is packed ids of side a, then of side b plus ``SIDE_B``.  Its sides cover
        the same bytes, so all windows can be laid end to end and aligned at once.
        """
        sizes = np.array([*map(len, windows)]) // 4
        ids = np.frombuffer(b"".join(windows), np.int32).astype(np.int64)
        of_a = ids < SIDE_B
        a, b = ids[of_a], ids[~of_a] - SIDE_B
        a_ends, b_ends = np.cumsum(self.a.size_array[a]), np.cumsum(self.b.size_array[b])
        window_ends = a_ends[np.cumsum(of_a)[np.cumsum(sizes) - 1] - 1]
        # Between two ends of either side lie the bytes that one token of each side shares.
        ends = np.union1d(a_ends, b_ends)
        links = (a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]).tobytes()
        group_ends = np.intersect1d(a_ends, b_ends)
        a_groups, b_groups = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
        # A comma follows an id, but a bar or a semicolon the last of its side in a group.
        marked = np.concatenate([
            a + self.most * (a_ends == group_ends[a_groups]), b + 2 * self.most * (b_ends == group_ends[b_groups]),
        ])
        marked = marked[np.argsort(np.concatenate([2 * a_groups, 2 * b_groups + 1]), kind="stable")]
        text = "".join(map(self.spelled.__getitem__, marked.tolist()))
        text_ends = np.cumsum(self.spelled_size[marked])[np.cumsum(sizes) - 1].tolist()
        link_ends = (8 * np.searchsorted(ends, window_ends, "right")).tolist()
        groups = np.diff(np.searchsorted(group_ends, window_ends, "right"), prepend=0).tolist()
        for count, start, end, first, last in zip(groups, [0, *text_ends], text_ends, [0, *link_ends], link_ends):
            yield count, text[start : end - 1], links[first:last]

    def _tokens(self, text: str, pieces: list[int]) -> tuple[int, int, list[bytes]]:
        """Numbers of tokens of both sides and the windows of a text; none where a side
        does not spell the text."""
        whole = (" " + text).encode()
        a, b = self.bytes_encoder.encode(" " + text).astype(np.int32), np.array(pieces, np.int32)
        # Byte-level merges only join bytes of the text, so side a cannot spell another one.
        if not text or not self.b.spells(pieces, whole):
            return 0, 0, []
        (a_cuts, a_bytes), (b_cuts, b_bytes) = self.a.cuts(a), self.b.cuts(b)
        _, i, j = np.intersect1d(a_bytes, b_bytes, assume_unique=True, return_indices=True)
        a_cuts, b_cuts = a_cuts[i], b_cuts[j]
        # Both sides' tokens, window by window.
        ids = np.empty(len(a) + len(b), np.int32)
        before = np.append(0, b_cuts[:-1])
        ids[np.arange(len(a)) + np.repeat(before, np.diff(a_cuts, prepend=0))] = a
        ids[np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))] = b + SIDE_B
        packed, ends = ids.tobytes(), (4 * (a_cuts + b_cuts)).tolist()
        return len(a), len(b), [packed[i:j] for i, j in zip([0, *ends], ends)]

    def documents(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, np.ndarray]]:
        """Per text n_a, n_b, n_groups, n_links, the groups as text, and the links."""
        if len(self.windows) > WINDOWS_HELD:
            self.windows.clear()
        pieces = self.pieces_encoder.encode(texts, num_threads=1)
        split = [self._tokens(*both) for both in zip(texts, pieces)]
        new = list({window for *_, windows in split for window in windows}.difference(self.windows))
        if new:
            self.windows.update(zip(new, self.align(new)))
        for n_a, n_b, windows in split:
            groups, spelled, links = zip(*map(self.windows.__getitem__, windows)) if windows else ((), (), ())
            packed = np.frombuffer(b"".join(links), np.int64)
            yield n_a, n_b, sum(groups), len(packed), ";".join(spelled), packed


def _link_lists(per_document: list[np.ndarray]) -> pa.Array:
    """The distinct links of each document with how often they occur in it."""
    counted = [np.unique(links, return_counts=True) for links in per_document]
    ends = np.cumsum([0, *(len(links) for links, _ in counted)])
    links = np.concatenate([np.empty(0, np.int64), *(links for links, _ in counted)])
    times = np.concatenate([np.empty(0, np.int64), *(times for _, times in counted)])
    columns = [links >> 32, links & 0xFFFFFFFF, times]
    items = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns], ["a", "b", "times"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)


_aligners: dict[int, Aligner] = {}


def shared_aligner(vocabulary: dict[bytes, int], model: bytes) -> Aligner:
    """One aligner per Python process, so that later tasks know the windows of earlier ones."""
    key = hash((frozenset(vocabulary.items()), model))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(vocabulary, model)
    return _aligners[key]


def align_documents(docs: DataFrame, vocabulary: dict[bytes, int], model: bytes, digests: bool = False) -> DataFrame:
    """The alignment of every document: numbers of tokens (n_a, n_b), groups and links,
    ``groups`` (as in ``a1,a2|b1;a3|b2,b3``) and the distinct ``links`` with their times.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A text that is null
    or empty, or that a side's tokens do not spell exactly, counts as one without tokens.
    Repeated rows each give a row, told apart by ``row``.  With ``digests``, ``groups``
    holds the SHA-256 of that text, so that it need not be moved or stored.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(vocabulary, model)
        row = TaskContext.get().partitionId() << 40
        for part in in_slices(parts, 500):
            found = list(aligner.documents([text or "" for text in part["text"].to_pylist()]))
            *counts, groups, links = zip(*found) if found else [[]] * 6
            if digests:
                groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            columns = [pa.array(range(row, row + len(found)), pa.int64()), part["doc_id"]]
            columns += [*(pa.array(c, pa.int64()) for c in counts), pa.array(groups, pa.string()), _link_lists(links)]
            yield pa.record_batch(columns, ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
            row += len(found)

    return docs.select("doc_id", "text").mapInArrow(batches, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """a, b, ``documents`` (how many hold the two ids linked) and ``best``, whether no
    other partner of a is found in more.  A vocabulary's size bounds the partners of an id."""
    pairs = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count(F.lit(1)).alias("documents"))
    return pairs.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def score_alignments(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its links, with n_best (links whose count is the highest of
    their a id) and count_sum (the counts of all links added up).  Reads ``aligned`` twice."""
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counted = join_small(links, link_counts(aligned), ["a", "b"])
    sums = counted.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    return aligned.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Every document's alignment between the two vocabularies, scored by corpus counts."""
    folder = new_folder(spark, "alignments")
    align_documents(documents(spark, root), read_vocabulary(), read_model(), digests=True).write.parquet(folder)
    return score_alignments(spark.read.parquet(folder)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
