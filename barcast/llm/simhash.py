"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit position of the 64-bit hashes of a document's
word shingles: 1 where more than half of the hashes have it.  Near copies differ in few
bits.  To find all pairs within ``max_distance`` bits without comparing all documents,
the fingerprint is split into ``max_distance + 2`` blocks: two fingerprints that close
agree on at least two whole blocks, so they meet in the bucket of that pair of blocks,
where their distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barcast.llm.components import connected_components
from barcast.llm.tables import documents
from barcast.runtime import cut_lineage, join_small

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
FINGERPRINT_BITS = 64

# A bucket with more fingerprints than this is dealt over several tasks, which between
# them still compare every pair of it.
BUCKET_ROWS = 4096

# Hashes whose bits are counted at once, which bounds the memory for a very long text.
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer.

    A-Z are lower-cased and words are split at ASCII white space.  A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        left = 1
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
        left = len(words) - shingle_words + 1
    total, ones = left, np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    while left:
        part = np.fromiter(hashes, dtype="<u8", count=min(left, _HASHES_AT_ONCE))
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        left -= len(part)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``print``, the fingerprint of its whole text (null counts as empty)."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part["text"].cast(pa.binary()).to_pylist()
            prints = [fingerprint(t or b"", shingle_words) for t in texts]
            yield pa.record_batch([part["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, print long")


def block_masks(max_distance: int) -> list[int]:
    """Signed 64-bit masks of every two of ``max_distance + 2`` blocks."""
    edges = np.linspace(0, FINGERPRINT_BITS, max_distance + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; the count is of unsigned values, as for a negative one numpy
    counts the bits of its magnitude."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _group_links(prints: np.ndarray, ids: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all close pairs would, one per row at most.

    Each fingerprint that is reached is compared with those not reached yet, so a group
    of near copies costs little more than one pass over it.
    """
    froms, tos, rest = [], [], np.arange(len(prints))
    while rest.size:
        found, frontier, rest = [rest[:1]], [rest[0]], rest[1:]
        while frontier and rest.size:
            near = _distance(prints[rest], prints[frontier.pop()]) <= max_distance
            if near.any():
                found.append(rest[near])
                frontier.extend(rest[near])
                rest = rest[~near]
        own = ids[np.concatenate(found)]
        froms.append(own)
        tos.append(np.full(len(own), own.min()))
    return np.concatenate(froms), np.concatenate(tos)


def _bucket_links(bucket: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_distance: int):
    """Links within each run of equal ``bucket``; buckets of one row are passed over."""
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    pairs = starts[sizes == 2]
    near = _distance(prints[pairs], prints[pairs + 1]) <= max_distance
    froms, tos = [ids[pairs[near]]], [ids[pairs[near] + 1]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        a, b = _group_links(prints[start : start + size], ids[start : start + size], max_distance)
        froms.append(a[a != b])
        tos.append(b[a != b])
    return np.concatenate(froms), np.concatenate(tos)


def close_pairs(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the rows whose fingerprints are connected
    by steps of at most ``max_distance`` bits.  ``prints`` has ``id`` and a distinct
    ``print`` in each row."""
    keys = F.array(*[
        F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask)))
        for i, mask in enumerate(block_masks(max_distance))
    ])
    rows = prints.select(F.explode(keys).alias("bucket"), "print", "id")
    # A bucket beyond the size of one task becomes tiles; each pair of tiles is compared.
    large = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUCKET_ROWS)
    tiles = F.coalesce(F.ceil(F.col("n") / BUCKET_ROWS), F.lit(1))
    rows = join_small(rows, large, "bucket", "left").select("bucket", "print", "id", tiles.alias("tiles"))
    own = F.pmod(F.xxhash64("print"), F.col("tiles"))
    rows = rows.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
    tile = F.when(F.col("tiles") == 1, F.col("bucket")).otherwise(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    )
    rows = rows.select(tile.alias("bucket"), "print", "id").repartition("bucket").sortWithinPartitions("bucket")

    def links(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64) for _ in range(3)]
        for part in parts:
            held = [np.concatenate([h, np.asarray(part[c])]) for h, c in zip(held, ("bucket", "print", "id"))]
            if not len(held[0]):
                continue
            last = int(np.searchsorted(held[0], held[0][-1]))  # the last bucket may go on
            if last:
                a, b = _bucket_links(*(h[:last] for h in held), max_distance)
                yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])
            held = [h[last:] for h in held]
        if len(held[0]):
            a, b = _bucket_links(*held, max_distance)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return rows.mapInArrow(links, "a long, b long")


def simhash_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id of the group.  Null and empty texts have fingerprint 0 and are
    linked like any other; rows without doc_id get their group's id too.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    # Exact copies share a fingerprint, so each is compared once however often it occurs.
    distinct = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("id")))
    pairs = close_pairs(distinct.where(F.col("id").isNotNull()), max_distance)
    component = connected_components(pairs).withColumnRenamed("node", "id")
    groups = distinct.join(component, "id", "left").select(
        F.col("print"), F.coalesce("component", "id").alias("component_id")
    )
    hexadecimal = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return prints.join(groups, "print").select("doc_id", hexadecimal, "component_id")


def keep_one_per_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id.

    All columns are kept.  Rows that repeat a doc_id count as one document, of which one
    row stays; rows without doc_id cannot be named as copies and all stay.
    """
    groups = cut_lineage(simhash_groups(docs, shingle_words, max_distance))
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    kept = join_small(docs, copies, "doc_id", "left_anti")
    repeated = groups.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1")
    repeated = cut_lineage(repeated.select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))


def document_simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return simhash_groups(documents(spark, root))
