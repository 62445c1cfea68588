"""Periodic runs of words: stretches that repeat themselves at least four times.

Documents are laid end to end as word numbers, each closed by a number of its own.  A run
of period q covers four places in a row of the grid 0, q, 2q, ..., so equal words at four
such places make a candidate; that takes about n log n comparisons in all.  How far a
candidate reaches to both sides is asked of run-length grammars, which recompression
builds: equal neighbours become one symbol, then pairs of neighbours do, and so on.  Equal
stretches are compressed alike but for their ends, so two places are compared by climbing
both parses and coming down again, with a few steps at each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.tables import in_slices

REPEATS = 4  # A run is at least this many periods long,
LEAST_WORDS = 6  # and at least this many words.

# Candidates whose reach is asked for at once.
CANDIDATES_AT_ONCE = 1_000_000

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"


class Grammar:
    """A run-length grammar of a sequence, for the longest equal stretches in it.

    Level 0 is the sequence; a level's phrases are the symbols of the next one.  ``heads``
    marks where phrases start.  ``run_ends`` is where a run of equal symbols ends, on levels
    that have such runs.
    """

    TOP = 8  # symbols that are compared one by one

    def __init__(self, sequence: np.ndarray):
        # A symbol found nowhere else ends the sequence, so no comparison runs over it.
        level = np.append(sequence, sequence.max(initial=0) + 1).astype(np.int64)
        self.symbols, self.run_ends = [level], []
        self.heads, self.parents, self.starts = [], [], []
        while len(level) > self.TOP:
            heads = np.append(True, level[1:] != level[:-1])
            if not heads.all():  # phrases are runs of one symbol
                starts = np.flatnonzero(heads)
                sizes = np.diff(starts, append=len(level))
                run_ends, second = np.repeat(starts + sizes, sizes), sizes
            else:  # phrases are pairs of a left and a right symbol, and single symbols
                right = (level * 0x9E3779B1 + len(self.heads) * 0x85EBCA6B) >> 13 & 1 > 0
                heads[1:] = right[:-1] | ~right[1:]
                starts = np.flatnonzero(heads)
                sizes = np.diff(starts, append=len(level))
                run_ends, second = None, np.where(sizes > 1, level[starts + sizes - 1] + 1, 0)
            self.run_ends.append(run_ends)
            self.heads.append(heads)
            self.parents.append(np.cumsum(heads, dtype=np.int32) - 1)
            self.starts.append(starts)
            # Equal phrases get equal numbers.
            level = np.unique(level[starts] * (second.max() + 1) + second, return_inverse=True)[1]
            self.symbols.append(level)
        self.run_ends.append(None)

    def _advance(self, k: int, x: np.ndarray, y: np.ndarray, climb: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Go on from the places x and y of level k while their symbols are equal, or, when
        climbing, until both start a phrase, which the last result marks."""
        symbols, run_ends = self.symbols[k], self.run_ends[k]
        x, y = x.copy(), y.copy()
        up = np.zeros(len(x), bool)
        moving = np.arange(len(x))
        while len(moving):
            a, b = x[moving], y[moving]
            if climb:
                up[moving] = self.heads[k][a] & self.heads[k][b]
            on = ~up[moving] & (symbols[a] == symbols[b])
            moving, a, b = moving[on], a[on], b[on]
            step = 1 if run_ends is None else np.minimum(run_ends[a] - a, run_ends[b] - b)
            x[moving], y[moving] = a + step, b + step
        return x, y, up

    def reach(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from the places ``i`` and ``j > i`` on are equal."""
        x, y = i.copy(), j.copy()
        top = len(self.symbols) - 1
        stopped, climbing = [], np.arange(len(i))
        for k in range(top + 1):
            x[climbing], y[climbing], up = self._advance(k, x[climbing], y[climbing], k < top)
            stopped.append(climbing[~up])
            climbing = climbing[up]
            if k < top:
                x[climbing], y[climbing] = self.parents[k][x[climbing]], self.parents[k][y[climbing]]
        falling = stopped[top]
        for k in range(top - 1, -1, -1):
            x[falling], y[falling], _ = self._advance(k, self.starts[k][x[falling]], self.starts[k][y[falling]], False)
            falling = np.append(falling, stopped[k])
        return x - i


def candidates(words: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods with equal words at four places a period apart.  ``ends`` and
    ``sizes`` are those of the documents in ``words``, the longest first."""
    for period in range(1, int(sizes.max(initial=0)) // REPEATS + 1):
        long_enough = np.searchsorted(-sizes, -REPEATS * period, "right")
        grid = words[: ends[long_enough - 1] : period]
        same = grid[1:] == grid[:-1]
        found = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(found):
            yield found * period, np.full(len(found), period)


def find_runs(documents: list[np.ndarray]) -> list[np.ndarray]:
    """Per document, given as word numbers from 0, its runs as rows of start, length and
    period, ordered by start and period."""
    order = sorted(range(len(documents)), key=lambda d: -len(documents[d]))
    sizes = np.array([len(documents[d]) for d in order])
    most = max((int(d.max(initial=0)) for d in documents), default=0) + 1
    words = np.concatenate([np.empty(0, np.int64), *(part for n, d in enumerate(order) for part in (documents[d], [most + n]))])
    ends = np.cumsum(sizes + 1)
    found = list(candidates(words, ends, sizes))
    runs = np.empty((0, 3), np.int64)
    if found:
        places, periods = map(np.concatenate, zip(*found))
        # Only documents with candidates need a grammar.
        held = np.searchsorted(ends, places, "right")
        needed = np.isin(np.arange(len(order)), held)
        moved = np.cumsum(np.where(needed, 0, sizes + 1))
        words = words[np.repeat(needed, sizes + 1)]
        places = places - moved[held]
        ahead, behind, n = Grammar(words), Grammar(words[::-1]), len(words)
        for at in range(0, len(places), CANDIDATES_AT_ONCE):
            i, q = places[at : at + CANDIDATES_AT_ONCE], periods[at : at + CANDIDATES_AT_ONCE]
            start = i - behind.reach(n - i - q, n - i)
            length = i + q + ahead.reach(i, i + q) - start
            start = start + moved[held[at : at + CANDIDATES_AT_ONCE]]
            long_enough = length >= np.maximum(LEAST_WORDS, REPEATS * q)
            runs = np.unique(np.concatenate([runs, np.stack([start, length, q], 1)[long_enough]]), axis=0)
        # A stretch found with several periods has the smallest one.
        runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))] if len(runs) else runs
    results = [runs[:0]] * len(documents)
    held = np.searchsorted(ends, runs[:, 0], "right")
    for place in np.unique(held).tolist():
        own = runs[held == place] - [ends[place] - sizes[place] - 1, 0, 0]
        results[order[place]] = own[np.lexsort((own[:, 2], own[:, 0]))]
    return results


def collapse_runs(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by blanks, without what runs repeat after their first period."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, (np.cumsum(change[:-1]) == 0).tolist())
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, ``runs`` and ``text``, the words that stay, joined by blanks.

    Words are parted by ASCII white space and numbered from 0.  A run is a stretch with
    the smallest period q, at least 4 q and 6 words long, that no neighbouring word extends;
    of each, only the first q words stay.  ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored.  A text that is null or empty has no words.  Repeated rows each
    give a row.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(parts):
            split = [(text or b"").split() for text in part["text"].cast(pa.binary()).to_pylist()]
            ends = np.cumsum([*map(len, split)])
            numbers = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode().indices
            found = find_runs(np.split(numbers.to_numpy().astype(np.int64), ends[:-1])) if split else []
            start, length, period = (pa.array(c) for c in np.concatenate([np.empty((0, 3), np.int64), *found]).T)
            runs = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"]),
            )
            texts = pa.array(map(collapse_runs, split, found), pa.binary()).cast(pa.string())
            yield pa.record_batch([part["doc_id"], runs, texts], ["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(batches, RUNS)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run that repeats most often (of equal ones the
    first, then the one of the smaller period), and SHA-256 of all runs and of the text
    that stays."""
    each = "struct(r.length / r.period AS times, -r.start AS start, -r.period AS period, r.length AS length)"
    found = periodic_runs(docs).withColumn("most", F.expr(f"array_max(transform(runs, r -> {each}))"))
    listed = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), "most.length",
        (-F.col("most.period")).alias("period"), F.expr("1000 * most.length DIV -most.period").alias("exponent_milli"),
        F.sha2(F.expr(listed), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
