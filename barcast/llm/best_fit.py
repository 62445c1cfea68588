"""Packing of whole documents into few training sequences by the sum-of-squares rule.

Only a document longer than a sequence is cut.  Pieces are dealt evenly to groups and
placed longest first: each goes where the squared numbers of open sequences per free
length then add up to the least, which fills sequences exactly or leaves gaps of many
different lengths.  Of equal places the tightest one is taken.

Texts are tokenised where they are read, and only lengths and checksums move.  A group is
sorted by Spark and placed as a stream, so a task holds no more than the open sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from barcast.llm.tables import documents, in_slices

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"

# Documents packed together: enough that the sequences left open at the end hardly count.
GROUP_DOCUMENTS = 500_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's description in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes whole texts with a tokenizer that lower-cases them and splits them into
    parts before merging.  Its tokens never reach out of a part, so each distinct part is
    encoded once and remembered.  Words with characters that other rules may apply to are
    left to the library as they are."""

    CHARACTERS_HELD = 5_000_000
    WORD_END = "</w>"
    LETTERS = "a-zß-öø-ſ"  # after lower-casing
    PART = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9 \n\t]+")
    OTHER = re.compile("[^!-~À-ÖØ-öø-įı-ſ \n\t]")
    BLANKS = re.compile("[ \n\t]+")

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer)
        vocabulary = self.library.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(self.WORD_END)]] = True
        self.parts: dict[str, bytes] = {}
        self.held = 0

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, parts: list[str]) -> None:
        """Encode parts together; the tokens that end a word tell them apart."""
        ids = self._encode(" ".join(parts))
        cuts = np.flatnonzero(self.ends_word[ids]) + 1
        if len(cuts) != len(parts):
            raise ValueError("the tokenizer splits words in another way")
        packed, start = ids.tobytes(), 0
        for part, end in zip(parts, (4 * cuts).tolist()):
            self.parts[part] = packed[start:end]
            start = end
        self.held += sum(map(len, parts))

    def _split(self, text: str) -> list[str]:
        """The parts of a text.  A word with other characters counts as one part and is
        encoded at once."""
        if not self.OTHER.search(text):
            return self.PART.findall(text.lower())
        parts = []
        for word in self.BLANKS.split(text):
            if not self.OTHER.search(word):
                parts += self.PART.findall(word.lower())
            else:
                if word not in self.parts:
                    self.parts[word] = self._encode(word).tobytes()
                    self.held += len(word)
                parts.append(word)
        return parts

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if self.held > self.CHARACTERS_HELD:
            self.parts, self.held = {}, 0
        # A special token's string is looked for before all else, so the library reads such texts whole.
        split = [[] if "<|" in text else self._split(text) for text in texts]
        self._learn(list(set(chain.from_iterable(split)).difference(self.parts)))
        for text, parts in zip(texts, split):
            yield self._encode(text).tobytes() if "<|" in text else b"".join(map(self.parts.__getitem__, parts))


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str) -> WordEncoder:
    """One encoder per Python process, so that later tasks know the words of earlier ones."""
    return WordEncoder(tokenizer)


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of each document: all of its ids and one that ends it, cut into
    ``capacity`` ids where it is longer.  A null text counts as empty."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for part in in_slices(parts):
            rows = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode([t or "" for t in part["text"].to_pylist()])):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[start : start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(cut) // 4, zlib.crc32(cut)))
            doc_ids, *others = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            arrays = [pa.array(doc_ids, pa.int64()), *map(pa.array, others, kinds)]
            yield pa.record_batch(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(batches, PIECES)


class OpenSequences:
    """Sequences that are not full, by their free length."""

    def __init__(self, capacity: int, first: int = 0):
        self.capacity = capacity
        self.free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = np.zeros(capacity + 1, np.int64)
        self.next = first

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes into, and its place there.

        Moving a sequence from free length g to g - length changes the sum of squares by
        2 * (count[g - length] - count[g] + 1), filling it by 1 - 2 * count[g], and a new
        sequence by 2 * count[capacity - length] + 1.
        """
        count, gap = self.count, self.capacity
        change = 2 * count[self.capacity - length] + 1 if length < self.capacity else 0
        there = np.flatnonzero(count[length:])
        if len(there):
            changes = 2 * (count[there] - count[there + length] + 1)
            if not there[0]:
                changes[0] = 1 - 2 * count[length]
            best = int(changes.argmin())
            if changes[best] <= change:
                gap = int(there[best]) + length
        if gap == self.capacity:
            sequence, self.next = self.next, self.next + 1
        else:
            sequence = self.free[gap].pop()
            count[gap] -= 1
        if gap > length:
            self.free[gap - length].append(sequence)
            count[gap - length] += 1
        return sequence, self.capacity - gap


def pack_whole_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns per piece:
    doc_id, piece (from 0), start (ids of the document before it), length, ids_crc32
    (CRC-32 of its ids as little-endian 32-bit integers), sequence_id and offset.
    Repeated rows are packed each on their own.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_sequences = OpenSequences(capacity, TaskContext.get().partitionId() << 40)
        for part in parts:
            places = [open_sequences.place(length) for length in part["length"].to_pylist()]
            for name, values in zip(("sequence_id", "offset"), zip(*places) if places else ([], [])):
                part = part.append_column(name, pa.array(values, pa.int64()))
            yield part

    groups = 1 + docs.count() // GROUP_DOCUMENTS
    dealt = tokenised_pieces(docs, tokenizer, capacity).repartition(groups)
    in_order = dealt.sortWithinPartitions("length", "doc_id", "piece", "ids_crc32", ascending=[False, True, True, True])
    return in_order.mapInArrow(batches, PIECES + ", sequence_id long, offset long")


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed whole into sequences of 4096 tokens."""
    return pack_whole_documents(documents(spark, root), read_tokenizer())
