"""Near-duplicate embeddings by a dual traversal of cover trees.

A cover tree holds unit vectors in nested levels whose radii halve: every node covers its
members within a known radius.  Two trees are walked together from their roots.  A pair
of nodes that lie further apart than both radii and the threshold distance is left out
whole; a pair whose farthest members are still close enough is linked whole; only what is
left is split further and in the end compared vector by vector.  The result is the exact
set of links.

Vectors of a label are dealt into tiles of bounded size, and each pair of tiles is one
unit of work, so no label has to fit into one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.components import connected_components
from barcast.llm.tables import read_table
from barcast.llm.vectors import matrix, usable_vectors
from barcast.runtime import cut_lineage, join_small

MIN_COSINE = 0.93
TILE_ROWS = 2048
LEAF_ROWS = 32
# Distances nearer than this to a bound are settled by comparing the vectors themselves.
MARGIN = 1e-7


@dataclass
class Node:
    """``members`` (row numbers) lie within ``radius`` of the row ``centre``."""

    centre: int
    radius: float
    members: np.ndarray
    children: list["Node"] = field(default_factory=list)


def cover_tree(rows: np.ndarray) -> Node:
    """The tree of unit vectors, given as rows."""

    def distances(members: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * (rows[members] @ rows[members[0]])))

    everything = np.arange(len(rows))
    root = Node(0, float(distances(everything).max()), everything)
    unsplit = [(root, 2.0)]
    while unsplit:
        node, reach = unsplit.pop()
        if len(node.members) <= LEAF_ROWS or node.radius <= MARGIN:
            continue
        while reach / 2 >= node.radius:  # levels at which the node has one child only
            reach /= 2
        reach /= 2
        rest = node.members
        while rest.size:
            far = distances(rest)
            near = far <= reach
            child = Node(int(rest[0]), float(far[near].max()), rest[near])
            node.children.append(child)
            unsplit.append((child, reach))
            rest = rest[~near]
    return root


@dataclass
class Links:
    """Links found so far, as a count per row and stars that join linked rows."""

    counts: np.ndarray
    froms: list[np.ndarray] = field(default_factory=list)
    tos: list[np.ndarray] = field(default_factory=list)

    def star(self, centre: int, rows: np.ndarray) -> None:
        self.froms.append(rows)
        self.tos.append(np.full(len(rows), centre))

    def roots(self) -> np.ndarray:
        """For each row the lowest row that links lead to."""
        root = np.arange(len(self.counts))
        if self.froms:
            a, b = np.concatenate(self.froms), np.concatenate(self.tos)
            while True:
                before, low = root.copy(), np.minimum(root[a], root[b])
                np.minimum.at(root, a, low)
                np.minimum.at(root, b, low)
                root = root[root]
                if (root == before).all():
                    break
        return root


def _all_linked(a: Node, b: Node, links: Links) -> None:
    """Every member of ``a`` is linked to every member of ``b`` (or to each other)."""
    if a is b:
        links.counts[a.members] += len(a.members) - 1
    else:
        links.counts[a.members] += len(b.members)
        links.counts[b.members] += len(a.members)
        links.star(a.centre, b.members)
    links.star(a.centre, a.members)


def _compare(a: Node, b: Node, rows: np.ndarray, min_cosine: float, links: Links) -> None:
    close = rows[a.members] @ rows[b.members].T >= min_cosine
    if a is b:
        close = np.triu(close, 1)
    links.counts[a.members] += close.sum(axis=1)
    links.counts[b.members] += close.sum(axis=0)
    i, j = np.nonzero(close)
    links.froms.append(a.members[i])
    links.tos.append(b.members[j])


def link_trees(first: Node, second: Node, rows: np.ndarray, min_cosine: float, links: Links) -> None:
    """Find all links between two trees over ``rows``, or within one tree if both are it."""
    threshold = float(np.sqrt(2 - 2 * min_cosine))
    open_pairs = [(first, second)]
    while open_pairs:
        a, b = open_pairs.pop()
        if not a.children and not b.children:
            _compare(a, b, rows, min_cosine, links)
            continue
        left, right = a.children or [a], b.children or [b]
        apart = rows[[n.centre for n in left]] @ rows[[n.centre for n in right]].T
        apart = np.sqrt(np.maximum(0, 2 - 2 * apart))
        radii = np.array([n.radius for n in left])[:, None] + np.array([n.radius for n in right])
        near = apart <= radii + threshold + MARGIN
        if a is b:
            near = np.triu(near)
        for i, j in zip(*np.nonzero(near)):
            if apart[i, j] + radii[i, j] <= threshold - MARGIN:
                _all_linked(left[i], right[j], links)
            elif left[i] is not right[j] or len(left[i].members) > 1:
                open_pairs.append((left[i], right[j]))


def link_tiles(tiles: pa.Table, min_cosine: float) -> pa.Table:
    """Links between the two tiles of a table with ``second`` false and true, or within
    its one tile: per vector ``links``, their number, and ``root``, the vector it is
    joined to."""
    rows = matrix(tiles["embedding"])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares stay finite
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    ids, second = tiles["vec_id"].to_numpy(), tiles["second"].to_numpy()
    links = Links(np.zeros(len(rows), np.int64))
    trees = []
    for own in (np.flatnonzero(~second), np.flatnonzero(second)):
        if own.size:
            tree = cover_tree(rows[own])
            nodes = [tree]
            for node in nodes:  # from rows of the tile to rows of the table
                node.centre, node.members = int(own[node.centre]), own[node.members]
                nodes.extend(node.children)
            trees.append(tree)
    if trees:
        link_trees(trees[0], trees[-1], rows, min_cosine, links)
    return pa.table({"vec_id": ids, "links": links.counts, "root": ids[links.roots()]})


def linked_groups(embeddings: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Per vector the number of others linked to it and its group's smallest vec_id.

    ``embeddings`` has vec_id, embedding and label; other columns are ignored.  Two
    vectors are linked if their labels are equal, they have as many dimensions, and their
    cosine is at least ``min_cosine``.  Vectors without label, and those that are null,
    zero or not finite, are linked to none.  Returns vec_id, n_links, component_id and
    kept, which is true for one vector of each group.
    """
    vectors = usable_vectors(embeddings).where(F.col("label").isNotNull())
    sizes = vectors.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / tile_rows).alias("tiles"))
    vectors = join_small(vectors, sizes, ["label", "size"])
    own = F.pmod(F.xxhash64("vec_id"), F.col("tiles"))
    vectors = vectors.select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
    tiles = vectors.select(
        "vec_id", "embedding", "label", "size", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).alias("second"),
    )

    def link(group: pa.Table) -> pa.Table:
        return link_tiles(group, min_cosine)

    found = tiles.groupBy("label", "size", "low", "high").applyInArrow(link, "vec_id long, links long, root long")
    found = cut_lineage(found.where((F.col("links") > 0)))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    component = component.withColumnRenamed("node", "vec_id")
    joined = embeddings.select("vec_id").join(counts, "vec_id", "left").join(component, "vec_id", "left")
    group = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), group.cast("long").alias("component_id"),
        (F.col("vec_id") == group).alias("kept"),
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole ``embeddings`` table."""
    return linked_groups(read_table(spark, root, "embeddings"))
