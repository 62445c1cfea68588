"""Packing of tokenised documents into training sequences of a fixed length.

A document is cut into full sequences first; what remains of it is packed whole with the
remainders of other documents by the minimum bin slack rule: the longest remainder opens
a sequence, and a subset-sum dynamic programme over the counts of all remaining lengths
picks those that fill it closest to capacity.  The sums that can be reached are the bits
of one integer, and the picked counts are read back from the integers of each step.

A remainder is cut only where no choice fills a sequence.

Sequences are packed within a partition of the documents, so no token moves between
tasks, memory is bounded by the remainders held at once, and a lost task is redone alone.
Each time a partition packs its remainders, one sequence at most is not full.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from barcast.llm.byte_level import SPECIAL_TOKENS, ByteLevelEncoder, read_vocabulary
from barcast.llm.tables import documents

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

# Remainders that a task holds before it packs them.
REMAINDERS_AT_ONCE = 8192

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length fill ``capacity`` with the least slack.

    ``counts`` holds how many pieces of each length there are.  The longest piece that
    fits is always taken, so that long ones are not left over.
    """
    lengths = sorted((n for n, c in counts.items() if c and n <= capacity), reverse=True)
    if not lengths:
        return {}
    taken = {lengths[0]: 1}
    room = capacity - lengths[0]
    within = (1 << (room + 1)) - 1
    sums, steps = 1, []  # bit s is set if lengths seen so far can add up to s
    for length in lengths:
        if length > room:
            continue
        left = counts[length] - taken.get(length, 0)
        before, copies = sums, 1
        while left > 0:  # copies in powers of two reach every count up to ``left``
            copies = min(copies, left)
            sums |= (sums << (length * copies)) & within
            left -= copies
            copies *= 2
        steps.append((length, before, counts[length] - taken.get(length, 0)))
        if sums >> room & 1:
            break
    total = sums.bit_length() - 1
    for length, before, most in reversed(steps):
        count = next(k for k in range(most + 1) if before >> (total - k * length) & 1)
        if count:
            taken[length] = taken.get(length, 0) + count
            total -= count * length
    return taken


def pack(counts: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], tuple[int, int] | None]]:
    """Windows that use up all of ``counts``, each as the number of pieces by length.

    Where no choice fills a window, it comes with a cut: the length of one more piece and
    how much of it goes into the window; the rest of that piece is packed later.  So only
    the last window can have room left.
    """
    counts = {n: c for n, c in counts.items() if c}
    while counts:
        window = fill_window(counts, capacity)
        slack = capacity - sum(n * c for n, c in window.items())
        # A choice that fills the window is made again as long as its lengths last.
        for _ in range(1 if slack else min(counts[n] // c for n, c in window.items())):
            for n, c in window.items():
                counts[n] -= c
            longest = max((n for n, c in counts.items() if c), default=0) if slack else 0
            if longest:  # longer than the room, or it would have been picked
                counts[longest] -= 1
                counts[longest - slack] = counts.get(longest - slack, 0) + 1
            yield window, (longest, slack) if longest else None
        counts = {n: c for n, c in counts.items() if c}


def pack_documents(docs: DataFrame, vocabulary: dict[bytes, int], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their place in sequences of ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document is the
    ids of its whole text (none if null or empty) and one id that ends it.  Returns per
    piece: doc_id, start (ids of the document before it), length, ids_crc32 (CRC-32 of
    its ids as little-endian 32-bit integers), doc_tokens, sequence_id and offset.
    Repeated rows are packed each on their own.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        encoder = ByteLevelEncoder(vocabulary, SPECIAL_TOKENS)
        sequence = TaskContext.get().partitionId() << 40
        remainders: dict[int, list[tuple]] = defaultdict(list)
        held = 0

        def placed(piece: tuple, offset: int) -> tuple:
            doc_id, start, ids, doc_tokens = piece
            return doc_id, start, len(ids), zlib.crc32(ids), doc_tokens, sequence, offset

        def packed() -> list[tuple]:
            nonlocal sequence
            rows = []
            for window, cut in pack({n: len(p) for n, p in remainders.items()}, capacity):
                offset = 0
                for length, count in window.items():
                    for _ in range(count):
                        rows.append(placed(remainders[length].pop(), offset))
                        offset += length
                if cut:
                    length, taken = cut
                    doc_id, start, ids, doc_tokens = remainders[length].pop()
                    rows.append(placed((doc_id, start, ids[:taken], doc_tokens), offset))
                    remainders[length - taken].append((doc_id, start + taken, ids[taken:], doc_tokens))
                sequence += 1
            remainders.clear()
            return rows

        def table(rows: list[tuple]) -> pa.RecordBatch:
            names = [column.split()[0] for column in PIECES.split(", ")]
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                ids = encoder.encode(text.as_py() or "")
                ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = (doc_id, start, ids[start : start + capacity], len(ids))
                    if len(piece[2]) == capacity:
                        rows.append(placed(piece, 0))
                        sequence += 1
                    else:
                        remainders[len(piece[2])].append(piece)
                        held += 1
            if held >= REMAINDERS_AT_ONCE:
                rows += packed()
                held = 0
            yield table(rows)
        yield table(packed())

    return docs.select("doc_id", "text").mapInArrow(batches, PIECES)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, root), read_vocabulary())
