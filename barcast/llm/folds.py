"""The held-out fold of documents, and bounded samples of the others for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each class, all of them in a smaller class.

    Rows are chosen by a hash of ``doc_id``, so a repeated run takes the same ones; only
    the class sizes reach the driver.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, min(1.0, size / count)).otherwise(share)
    return rows.where(place < share)
