"""Session-level helpers: shared scratch folders, lineage cuts and size-checked joins."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A small side (a manifest, or one or a few rows per series, file or day) is broadcast
# when its rows take at most this many bytes; beyond it the join is left to a shuffle
# join, where adaptive execution splits the partitions of hot keys.
BROADCAST_BYTES = 64 * 1024 * 1024

_local_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share: ``spark.checkpoint.dir``.

    Where it is unset, a session on a ``local`` master gets one temporary folder of its
    own; on a cluster that would lie on one machine, so the setting is required there.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    if sc.applicationId not in _local_folders:
        _local_folders[sc.applicationId] = tempfile.mkdtemp(prefix="barcast-")
    return _local_folders[sc.applicationId]


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in whatever store it names; a fault of the store is raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a table that later steps read several times.

    The table is checkpointed in the shared folder: it survives the loss of executors,
    the plan above it starts from the written files, and nothing stays cached.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Materialise a large table that later steps read several times, a few columns each.

    Like ``cut_lineage``, but as Parquet in the shared folder: a step reads only the columns
    that it uses, many rows at a time.  The order of the rows is not kept.
    """
    folder = new_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _width(c, kind: T.DataType):
    """Bytes that a value takes, as a column."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)) + 8
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, (T.NumericType, T.DateType, T.TimestampType)):
        return F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0)) * 8 + 16
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(F.struct(c.alias("v")))), F.lit(0)) * 2 + 16
    return F.lit(8)


def table_bytes(df: DataFrame) -> int:
    """Bytes that the rows of ``df`` take, measured in one aggregation over them."""
    width = F.lit(8)
    for field in df.schema.fields:
        width = width + _width(df[field.name], field.dataType)
    return df.agg(F.sum(width.cast("long"))).first()[0] or 0


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a large table to a table expected to be small (a manifest, or a few rows per
    series, file or day), broadcasting the latter only when its measured size is at most
    ``BROADCAST_BYTES``.

    Keys of the large table can be very skewed (one series may hold a large share of
    all rows), so a shuffle join on the key is avoided whenever the small side is
    proven small; the size is taken on the small side only.
    """
    return big.join(small_side(small), on, how)


def small_side(small: DataFrame) -> DataFrame:
    """``small`` materialised, and marked for broadcast when its rows take at most
    ``BROADCAST_BYTES``; for a table joined several times, checked once."""
    small = cut_lineage(small)
    return F.broadcast(small) if table_bytes(small) <= BROADCAST_BYTES else small
