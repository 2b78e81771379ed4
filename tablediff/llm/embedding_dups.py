"""Near-duplicate embeddings by exact cosine similarity, compared in tiles along principal axes.

Unit vectors are moved by their mean and rotated so that the directions of most variance come
first. Vectors closer than the threshold differ little in the first coordinate, so each label is
cut into strips along it and only neighbouring strips meet. Inside a tile the leading coordinates
are multiplied first; the norms of the remaining ones bound what they can add, and pairs that
cannot reach the threshold are dropped there. The others get their exact cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablediff.llm.links import classes, in_blocks
from tablediff.llm.rows import column, keep_rows

THRESHOLD = 0.98
TILE = 1024
LEADING = 16


def vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as rows of a matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # so that no square overflows or vanishes
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def principal_axes(rows: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each vector length the mean of the unit vectors and their axes by falling variance, from all rows."""
    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for dim in b.column(1).unique().to_pylist():
                u = unit(vectors(b.filter(pc.equal(b.column(1), dim)).column(0)))
                u = np.hstack([u, np.ones((len(u), 1))])  # the last row of the products sums the vectors
                sums[dim] = sums.get(dim, 0) + u.T @ u
        for dim, s in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([dim] * s.size, pa.int32()), pa.array(range(s.size), pa.int32()), pa.array(s.ravel())], names=["dim", "at", "s"])

    found = rows.select("vector", "dim").mapInArrow(run, "dim int, at int, s double").groupBy("dim", "at").agg(F.sum("s").alias("s")).toPandas()
    axes = {}
    for dim, g in found.groupby("dim"):
        s = g.sort_values("at")["s"].to_numpy().reshape(dim + 1, dim + 1)
        s = s / s[-1, -1]
        mean = s[-1, :-1]
        axes[int(dim)] = mean, np.linalg.eigh(s[:-1, :-1] - np.outer(mean, mean))[1][:, ::-1]
    return axes


def close_pairs(block: pa.Table, tile: np.ndarray, axes: dict[int, tuple[np.ndarray, np.ndarray]], threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of a block whose cosine reaches the threshold."""
    x = vectors(block.column("vector"))
    side, ids = (block.column(c).to_numpy() for c in ("side", "vec_id"))
    u = unit(x)
    mean, turn = axes[x.shape[1]]
    y = (u - mean) @ turn
    # for unit vectors: cosine = 1 - (|a|^2 + |b|^2) / 2 + a.b, with a and b as seen from the mean
    half = (y * y).sum(1) / 2
    head, rest = y[:, :LEADING], np.sqrt(np.maximum((y[:, LEADING:] ** 2).sum(1), 0))
    two = tile.min() != tile.max()
    left, right = [], []
    for k in range(0, len(u), 256):  # a few rows at a time keep the products small
        own = slice(k, k + 256)
        alive = head[own] @ head.T + np.outer(rest[own], rest) >= threshold - 1 - 1e-9 + half[own, None] + half
        alive &= (np.arange(len(u))[own, None] < np.arange(len(u))) & (side[own, None] + side < 2) & (ids[own, None] != ids)
        if two:
            alive &= tile[own, None] != tile
        columns = np.flatnonzero(alive.any(0))
        a, b = np.nonzero(alive[:, columns] & (u[own] @ u[columns].T >= threshold))
        left.append(a + k)
        right.append(columns[b])
    return np.concatenate(left), np.concatenate(right), np.ones(len(u))


def near_vectors(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Vectors link if their labels and lengths are equal and their cosine is at least
    ``threshold``. NULL labels or vectors, zero vectors and those with NULL or non-finite
    components link with nothing. Rows that repeat an id never link with each other and share
    their links; a row without an id has none.
    """
    source = embeddings.select(column(vec_id).cast("long").alias("vec_id"), column(vector).cast("array<double>").alias("vector"), column(label).alias("label"))
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    rows = source.where("vec_id is not null and label is not null and vector is not null").where(
        F.forall("vector", finite) & F.exists("vector", lambda v: v != 0)).withColumn("dim", F.size("vector"))
    axes = principal_axes(rows)
    width = np.sqrt(max(2 - 2 * threshold, 1e-12)) + 1e-9

    def run(batches):
        for b in batches:
            strip = np.zeros(b.num_rows, np.int64)
            dims = b.column(b.schema.get_field_index("dim")).to_numpy()
            for dim in np.unique(dims).tolist():
                own = dims == dim
                x = vectors(b.column(b.schema.get_field_index("vector")).filter(pa.array(own)))
                mean, turn = axes[dim]
                strip[own] = np.floor((unit(x) - mean) @ turn[:, 0] / width)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(strip)], names=[*b.schema.names, "strip"])

    strips = rows.mapInArrow(run, f"vec_id long, vector array<double>, label {rows.schema['label'].dataType.simpleString()}, dim int, strip long")
    # a strip's block holds its own vectors (side 0) and those of the next strip (side 1)
    both = strips.withColumn("side", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("strip", F.col("strip") - F.col("side"))
    compare = lambda block, tile: close_pairs(block, tile, axes, threshold)
    found = keep_rows(in_blocks(both, ["label", "dim", "strip"], "vec_id", TILE, compare))
    links = found.groupBy(F.col("id").alias("vec_id")).agg(F.sum("links").alias("n_links"))
    linked = classes(found, "id", "root").select(F.col("node").alias("vec_id"), "class")
    return (source.select("vec_id").join(links, "vec_id", "left").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("class", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
