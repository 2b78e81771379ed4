"""Pairs inside groups of any size, and the classes that links form.

A group may hold a third of all rows, so it is cut into tiles and every pair of tiles is a task's
block of its own. A block reports how many links each row has in it and one edge per row to a
common member, never the pairs, so that results stay as long as the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablediff.llm.rows import keep_rows


def in_blocks(rows: DataFrame, group: list[str], row_id: str, size: int, compare: Callable) -> DataFrame:
    """(id, links, root) from comparing all pairs of each group in blocks of two tiles of about ``size`` rows.

    ``compare(block, tile)`` gets a block's rows as an Arrow table and the tile of each row;
    rows of different tiles are to be compared if the block has two tiles. It returns the
    links as two arrays of row numbers and a weight for each row.
    """
    sizes = rows.groupBy(*group).agg(F.ceil(F.count("*") / size).cast("int").alias("tiles"), F.count("*").alias("n")).where("n > 1").drop("n")
    tile = F.pmod(F.xxhash64(row_id), F.col("tiles")).cast("int")
    dealt = (rows.join(sizes, group).withColumn("tile", tile)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}).drop("other", "tiles"))
    keys = [*group, "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups_of(batches, keys):
            ids, at = (block.column(c).to_numpy() for c in (row_id, "tile"))
            a, b, weight = compare(block, at)
            links = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
            root = ids[lowest(a, b, np.argsort(np.argsort(ids, kind="stable"), kind="stable"), np.argsort(ids, kind="stable"))]
            linked = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked].astype(np.int64)), pa.array(root[linked])], names=["id", "links", "root"])

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "id long, links long, root long")


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal keys in sorted batches."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        starts = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            key = [c[a] for c in columns]
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


def lowest(a: np.ndarray, b: np.ndarray, rank: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each row the row of lowest rank that links (a, b) reach."""
    label = rank.copy()
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = np.minimum(label, label[order[label]])
        if (label == before).all():
            return order[label]


def classes(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, class): every node of the edges and the smallest node that edges connect it to.

    Each round joins every node to its neighbour (or itself) with the lowest hash and keeps the
    edges between what has been joined, so that long chains shrink as fast as dense groups.
    """
    edges = keep_rows(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct())
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("label", F.col("node"))
    salt = 0
    while not edges.isEmpty():
        salt += 1
        key = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(salt)).alias("hash"), F.col(c).alias("to"))
        near = (edges.select("a", key("b").alias("k")).union(edges.select("b", key("a"))).union(edges.select("a", key("a")))
                .union(edges.select("b", key("b"))).groupBy("a").agg(F.min("k").alias("k")))
        parent = keep_rows(near.select(F.col("a").alias("label"), F.col("k.to").alias("parent")))
        labels = keep_rows(labels.join(parent, "label", "left").select("node", F.coalesce("parent", "label").alias("label")))
        up = lambda c: parent.select(F.col("label").alias(c), F.col("parent").alias("p" + c))
        edges = keep_rows(edges.join(up("a"), "a").join(up("b"), "b").select(F.col("pa").alias("a"), F.col("pb").alias("b")).where("a != b").distinct())
    return labels.join(labels.groupBy("label").agg(F.min("node").alias("class")), "label").select("node", "class")
