"""Trades that follow from buying signals: one position at a time, each held for a fixed
number of rows.

Which signal opens a trade depends on all trades before it, back to the first.  To keep a
long series out of a single task it is cut into blocks of positions.  Each block is worked
out for every state it may start in (how many of its first rows are still held), these
summaries are chained, and all blocks are then walked at once from their true state.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.runtime import cut_lineage, join_small

# Positions per block; a block is at least as long as a trade.
BLOCK = 4096


def block_summary(signals: np.ndarray, hold: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """For each number of rows still held at the start of a block (0 to ``hold`` - 1), how
    many rows of the next block will be held, and the trades opened.  ``signals`` are
    ascending positions within the block."""
    following = np.searchsorted(signals, signals + hold)
    # One more entry stands for no further signal.
    held = np.append(np.maximum(signals + hold - block, 0), 0)
    opened = np.zeros(len(signals) + 1, "int64")
    for i in range(len(signals) - 1, -1, -1):
        if following[i] < len(signals):
            held[i] = held[following[i]]
        opened[i] = opened[following[i]] + 1
    first = np.searchsorted(signals, np.arange(hold))
    return held[first], opened[first]


def open_trades(signals: DataFrame, hold: int, key: Sequence[str], block: int = BLOCK) -> DataFrame:
    """The rows of ``signals`` (key and ``pos``, unique) that open a trade, with ``trade``, its
    number from 1 in the order of positions.

    The first signal opens a trade, which lasts ``hold`` rows; signals within it have no
    effect, and the row that ends it may open the next.
    """
    key, size = list(key), max(block, hold)
    kinds = ", ".join(f"{k} {signals.schema[k].dataType.simpleString()}" for k in key)
    place = F.floor(F.col("pos") / size).alias("block")
    signals = cut_lineage(signals.select(*key, place, (F.col("pos") % size).alias("at")))

    def summarise(rows: pd.DataFrame) -> pd.DataFrame:
        held, opened = block_summary(np.sort(rows["at"].to_numpy()), hold, size)
        return rows.iloc[:1][[*key, "block"]].assign(held=[held.tolist()], opened=[opened.tolist()])

    def chain(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        states, held, opened, expected = [], 0, 0, None
        for number, next_held, more in zip(blocks["block"], blocks["held"], blocks["opened"]):
            held = held if number == expected else 0  # a block without signals ends every trade
            states.append((held, opened))
            held, opened, expected = int(next_held[held]), opened + int(more[held]), number + 1
        return blocks[[*key, "block"]].assign(held=[s[0] for s in states], before=[s[1] for s in states])

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        free, taken = rows["held"].iloc[0], []
        for at in rows["at"]:
            taken.append(at >= free)
            free = at + hold if at >= free else free
        rows = rows[taken]
        return rows[key].assign(pos=rows["block"] * size + rows["at"], trade=rows["before"] + np.arange(1, len(rows) + 1))

    summaries = signals.groupBy(*key, "block").applyInPandas(summarise, f"{kinds}, block long, held array<int>, opened array<long>")
    states = summaries.groupBy(*key).applyInPandas(chain, f"{kinds}, block long, held int, before long")
    walked = join_small(signals, states, [*key, "block"]).groupBy(*key, "block")
    return walked.applyInPandas(walk, f"{kinds}, pos long, trade int")
