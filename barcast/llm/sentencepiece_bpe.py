"""SentencePiece encoding and decoding for vocabularies built by merging symbol pairs.

A text is a run of characters in which blanks are written as U+2581.  An agenda orders
all adjacent pairs that form a piece by the piece's score; the best pair is merged, its
new neighbours join the agenda, and so on until no pair forms a piece.  No piece goes on
past the start of a word, so words are encoded on their own and remembered; the words
that are new in an Arrow batch are checked against the sentencepiece library together.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from barcast.llm.tables import documents, in_slices

MODEL = "piece_bpe_32k.model"
BLANK = "▁"
WORD = re.compile(f"{BLANK}+[^{BLANK}]*")


class PairMergeEncoder:
    """Encodes texts with the pieces and scores of a serialised SentencePiece model."""

    WORDS_HELD = 1_000_000
    SHORT_WORD = 64

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        plain = [
            i for i in range(size)
            if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))
        ]
        self.ids = {pieces[i]: i for i in plain}
        self.costs = {pieces[i]: -self.library.get_score(i) for i in plain}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Ids of known words, packed: millions of small tuples would keep the garbage
        # collector busy.  A lone blank is known from the start, as the library has no
        # text for it.
        self.lone_blank = {BLANK: array("i", [self.ids[BLANK]]).tobytes()}
        self.words: dict[str, bytes] = dict(self.lone_blank)
        if any(BLANK in p.lstrip(BLANK) for p in self.ids):
            raise ValueError("the model has pieces that go on past the start of a word")
        # Where no piece can reach across: between a letter and a mark that follows no
        # letter in any piece, and after a line feed, if no piece has one inside.
        marks = "".join(c for c in "\n,.;:!?|#$%&*" if not any(re.search(rf"[^\W\d_]{re.escape(c)}", p) for p in self.ids))
        joints = [rf"(?<=[^\W\d_])(?=[{re.escape(marks)}])"] if marks else []
        joints += [] if any("\n" in p[:-1] for p in self.ids) else [r"(?<=\n)"]
        self.joint = re.compile("|".join(joints) or r"(?!)")

    def encode_word(self, word: str) -> bytes:
        """Packed ids of one word, whose parts are remembered as well."""
        parts = self.joint.split(word)
        if len(parts) == 1:
            return array("i", self.encode_part(word)).tobytes()
        for part in parts:
            if part not in self.words:
                self.words[part] = array("i", self.encode_part(part)).tobytes()
        return b"".join(map(self.words.__getitem__, parts))

    def encode_part(self, word: str) -> list[int]:
        """Ids of text that no piece reaches into or out of."""
        symbols = (self._merge if len(word) <= self.SHORT_WORD else self._merge_long)(list(word))
        try:
            return [self.ids[symbol] for symbol in symbols]
        except KeyError:  # a character that is no piece is written as its bytes
            spelled = ([self.ids[s]] if s in self.ids else [self.byte_ids[b] for b in s.encode()] for s in symbols)
            return list(chain.from_iterable(spelled))

    def _merge(self, symbols: list[str]) -> list[str]:
        """Symbols after all merges.  The agenda is the list of the pairs' costs, of which
        the lowest, and of equal ones the leftmost, comes first."""
        cost = self.costs.get
        agenda = [cost(pair, inf) for pair in map(str.__add__, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < inf:
            i = agenda.index(best)
            del agenda[i]
            piece = symbols[i] = symbols[i] + symbols.pop(i + 1)
            if i:
                agenda[i - 1] = cost(symbols[i - 1] + piece, inf)
            if i < len(agenda):
                agenda[i] = cost(piece + symbols[i + 1], inf)
        return symbols

    def _merge_long(self, symbols: list[str]) -> list[str]:
        """The same for a word of any length, in which the agenda is a heap."""
        costs, last = self.costs, len(symbols) - 1
        after, before = list(range(1, last + 2)), list(range(-1, last))
        agenda = [(costs[p], i, p) for i, p in enumerate(map(str.__add__, symbols, symbols[1:])) if p in costs]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left]
            if right > last or not symbols[left] or symbols[left] + symbols[right] != piece:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            if following <= last:
                before[following] = left
                if (pair := piece + symbols[following]) in costs:
                    heappush(agenda, (costs[pair], left, pair))
            previous = before[left]
            if previous >= 0 and (pair := symbols[previous] + piece) in costs:
                heappush(agenda, (costs[pair], previous, pair))
        return [symbol for symbol in symbols if symbol]

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Ids of each whole text, without begin or end ids; none for an empty text."""
        split = [WORD.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        if len(self.words) > self.WORDS_HELD:
            self.words = dict(self.lone_blank)
        new = list(set(chain.from_iterable(split)).difference(self.words))
        found = list(map(self.encode_word, new))
        # The library writes a blank before each text, so a word is given without its own.
        expected = self.library.encode([w[1:] for w in new], num_threads=1)
        if b"".join(found) != array("i", chain.from_iterable(expected)).tobytes():
            raise ValueError("the sentencepiece library encodes these words otherwise")
        self.words.update(zip(new, found))
        get = self.words.__getitem__
        return (array("i", b"".join(map(get, words))).tolist() for words in split)


@lru_cache(maxsize=1)
def shared_encoder(model: bytes) -> PairMergeEncoder:
    """One encoder per Python process, so that later tasks know the words of earlier ones."""
    return PairMergeEncoder(model)


def read_model(folder: str | None = None) -> bytes:
    """The serialised model in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ``ids`` of the whole text and ``decoded``, the text made from them again.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text counts as
    empty and has no ids.  Repeated rows each give a row.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model)
        for part in in_slices(parts):
            ids = list(encoder.encode([t or "" for t in part["text"].to_pylist()]))
            decoded = encoder.library.decode(ids, num_threads=1) if ids else []
            yield pa.record_batch(
                [part["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(batches, "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document the number of ids, and SHA-256 of the ids (decimal, joined by commas)
    and of the decoded text; the ids themselves never leave the task that makes them."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model)
        decimal = [str(i) for i in range(encoder.library.vocab_size())]
        for part in in_slices(parts):
            counts, ids_digests, text_digests = [], [], []
            for ids in encoder.encode([t or "" for t in part["text"].to_pylist()]):
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(encoder.library.decode(ids).encode() if ids else b"").hexdigest())
            columns = [part["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(batches, schema)


def document_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the encoding of every document of the table."""
    return encoding_digests(documents(spark, root), read_model())
