"""A depth- and bin-limited regression tree per series, grown level by level from
histograms, for series too long for the exact fully grown tree.

Each feature value is mapped to one of ``bins`` quantile bins of its series
(approximate quantiles, one small array per series).  At every level, the training
rows are aggregated into (series, node, bin) histograms of count, sum and sum of
squares -- a map-side combined aggregation whose output is bounded by
series x nodes x bins -- and each node takes the bin boundary that most reduces the
squared error, as a squared-error tree does.  Rows then move to the child node, and
the next level repeats.  Leaves predict the mean label of their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.runtime import cut_lineage, join_small, small_side

KEY = ("feed_id",)


def _bin_edges(train: DataFrame, key: Sequence[str], x: str, bins: int) -> DataFrame:
    qs = [i / bins for i in range(1, bins)]
    return train.groupBy(*key).agg(
        F.array_distinct(F.percentile_approx(F.col(x), qs, 10_000)).alias("_edges")
    )


def _bin_of(x_col, edges_col):
    """Index of the first edge >= x (0..len(edges)); edges are ascending."""
    return F.aggregate(
        edges_col, F.lit(0), lambda acc, e: acc + F.when(x_col > e, F.lit(1)).otherwise(F.lit(0))
    )


def fit_binned_tree(
    train: DataFrame, key: Sequence[str] = KEY, x: str = "close", y: str = "future",
    max_depth: int = 5, bins: int = 32, min_rows: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Grow the tree.  Returns (edges, splits): ``edges`` holds each series' bin edges;
    ``splits`` one row per (series, node) with ``split_bin`` (rows with bin <=
    split_bin go left) or null for a leaf, and the node's mean label ``value``.
    Node ids are heap-ordered: children of node i are 2i and 2i+1, the root is 1."""
    key = list(key)
    edges = cut_lineage(_bin_edges(train, key, x, bins))
    rows = join_small(train.select(*key, x, y), edges, key).select(
        *key, _bin_of(F.col(x), F.col("_edges")).alias("_bin"), F.col(y).alias("_y"),
        F.lit(1).cast("long").alias("_node"),
    )
    levels = []
    for depth in range(max_depth + 1):
        hist = rows.groupBy(*key, "_node", "_bin").agg(
            F.count(F.lit(1)).alias("c"), F.sum("_y").alias("s"), F.sum(F.col("_y") * F.col("_y")).alias("q")
        )
        node = Window.partitionBy(*key, "_node")
        upto = node.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cand = hist.select(
            *key, "_node", "_bin",
            F.sum("c").over(upto).alias("lc"), F.sum("s").over(upto).alias("ls"),
            F.sum("c").over(node).alias("tc"), F.sum("s").over(node).alias("ts"),
            F.sum("q").over(node).alias("tq"),
        )
        rc, rs = F.col("tc") - F.col("lc"), F.col("ts") - F.col("ls")
        # Squared error after the split, up to the constant sum of squares.
        gain = F.col("ls") * F.col("ls") / F.col("lc") + rs * rs / rc - F.col("ts") * F.col("ts") / F.col("tc")
        cand = cand.withColumn("gain", F.when((F.col("lc") >= min_rows) & (rc >= min_rows), gain))
        best = cand.groupBy(*key, "_node").agg(
            F.max_by("_bin", F.struct(F.col("gain"), -F.col("_bin"))).alias("split_bin"),
            F.max("gain").alias("gain"),
            (F.first("ts") / F.first("tc")).alias("value"),
            F.first("tq").alias("tq"),
            (F.first("tq") - F.first("ts") * F.first("ts") / F.first("tc")).alias("error"),
        )
        # Relative to the node's own error and to the rounding of its sum of squares, so
        # that the unit of the prices makes no difference.
        useful = F.col("gain") > F.greatest(F.col("error") * 1e-9, F.col("tq") * 1e-13)
        can_split = useful & F.lit(depth < max_depth)
        best = best.select(*key, "_node", F.when(can_split, F.col("split_bin")).alias("split_bin"), "value")
        # Each level's rows are routed by the previous level's nodes, which were in turn
        # aggregated from those rows; materialising the small per-node table keeps the
        # plan of the next level linear in depth instead of doubling with every level.
        best = cut_lineage(best)
        levels.append(best)
        if depth == max_depth:
            break
        splits = best.where(F.col("split_bin").isNotNull()).select(*key, "_node", "split_bin")
        rows = join_small(rows, splits, [*key, "_node"]).select(
            *key, "_bin", "_y",
            (F.col("_node") * 2 + F.when(F.col("_bin") > F.col("split_bin"), 1).otherwise(0)).alias("_node"),
        )
    tree = levels[0]
    for level in levels[1:]:
        tree = tree.unionByName(level)
    return edges, tree.withColumnRenamed("_node", "node")


def predict_binned_tree(
    rows: DataFrame, edges: DataFrame, tree: DataFrame, key: Sequence[str] = KEY, x: str = "close",
    out: str = "prediction", max_depth: int = 5,
) -> DataFrame:
    """Route each row down its series' tree to a leaf and take the leaf's value."""
    key = list(key)
    scored = join_small(rows, edges, key).withColumn("_bin", _bin_of(F.col(x), F.col("_edges")))
    scored = scored.withColumn("_node", F.lit(1).cast("long")).withColumn("_done", F.lit(None).cast("double"))
    nodes = small_side(tree.select(*key, F.col("node").alias("_node"), "split_bin", "value"))
    for _ in range(max_depth + 1):
        scored = scored.join(nodes, [*key, "_node"], "left")
        leaf = F.col("split_bin").isNull()
        scored = scored.select(
            *[c for c in scored.columns if c not in ("_node", "_done", "split_bin", "value")],
            F.when(F.col("_done").isNull() & leaf, F.col("value")).otherwise(F.col("_done")).alias("_done"),
            F.when(F.col("_done").isNull() & ~leaf,
                   F.col("_node") * 2 + F.when(F.col("_bin") > F.col("split_bin"), 1).otherwise(0))
            .otherwise(F.col("_node")).alias("_node"),
        )
    return scored.withColumn(out, F.col("_done")).drop("_edges", "_bin", "_node", "_done")
