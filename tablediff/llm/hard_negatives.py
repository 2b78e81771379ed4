"""Hard negatives: for an anchor and one of its positives, rows of other labels that score nearly as high.

Scores are inner products. The candidates are dealt into shards, and each shard is a cover tree: the
centres below a node lie far from each other, and every row lies within its node's radius. For that,
vectors get one more coordinate that makes their norms equal, so that high products are short
distances. By a node's centre and radius the products of all its rows are bounded. A search takes
the most promising node first, passes by nodes whose bounds lie outside the wanted window or below
the rows found so far, and multiplies exactly in the leaves.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablediff.llm.links import groups_of
from tablediff.llm.rows import column, keep_rows

#: Candidates of a shard while there are few shards, and components of a shard (64 MB) at any size.
SHARD, FEW, COMPONENTS = 20_000, 64, 8 << 20
#: Anchors that search a shard together, rows of a leaf, branches of a node and levels of a tree.
BLOCK, LEAF, BRANCHES, LEVELS = 512, 256, 16, 200
POSITIVES, NEGATIVES = 5, 10
#: Negatives score between these percentages of the positive.
LOW, HIGH = 30, 90


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    rows: np.ndarray | None = None  # of a leaf
    below: list["Node"] = field(default_factory=list)


def cover_tree(x: np.ndarray) -> Node:
    """The tree over the rows of ``x``; its radii are those of the vectors without the added coordinate."""
    norms = (x * x).sum(1)
    added = np.sqrt(np.maximum(norms.max() - norms, 0))

    def distances(rows: np.ndarray, centre: int) -> np.ndarray:
        apart = x[rows] - x[centre]
        return np.sqrt((apart * apart).sum(1) + (added[rows] - added[centre]) ** 2)

    def node(rows: np.ndarray, centre: int, level: int) -> Node:
        apart = x[rows] - x[centre]
        made = Node(x[centre], float(np.sqrt((apart * apart).sum(1).max())))
        to_centre = distances(rows, centre)
        reach = to_centre.max()
        if len(rows) <= LEAF or reach == 0 or level == LEVELS:
            made.rows = rows
            return made
        # the row farthest from all centres becomes one, until half the radius covers every row
        centres, near, own = [centre], to_centre, np.zeros(len(rows), int)
        while len(centres) < BRANCHES and near.max() > reach / 2:
            centres.append(int(rows[near.argmax()]))
            new = distances(rows, centres[-1])
            own[new < near] = len(centres) - 1
            near = np.minimum(near, new)
        made.below = [node(rows[own == k], c, level + 1) for k, c in enumerate(centres)]
        return made

    return node(np.arange(len(x)), int(norms.argmax()), 0)


def search(tree: Node, x: np.ndarray, ids: np.ndarray, labels: np.ndarray, asked: dict[str, np.ndarray], same: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(question, row, score) of the ``k`` highest scores within each question's window, ties to the smallest id.

    ``asked`` holds each question's ``vector``, ``id``, ``label``, ``low`` and ``high``. Rows count if their label
    is the question's (``same``) or another, and never if they have its id.
    """
    q, low, high = asked["vector"], asked["low"], asked["high"]
    norms = np.sqrt((q * q).sum(1))
    best = np.full((len(q), k), -np.inf)
    found: list[tuple[np.ndarray, ...]] = []

    def bounds(node: Node) -> tuple[np.ndarray, np.ndarray]:
        middle, reach = q @ node.centre, norms * node.radius * (1 + 1e-9) + 1e-6
        return middle - reach, middle + reach

    queue, count = [(-np.inf, 0, tree, *bounds(tree))], 0
    while queue:
        _, _, node, least, most = heapq.heappop(queue)
        own = np.flatnonzero((most >= np.maximum(low, best[:, 0])) & (least <= high))
        if not len(own):
            continue
        if node.rows is None:
            for child in node.below:
                count += 1
                least, most = bounds(child)
                heapq.heappush(queue, (-most[own].max(), count, child, least, most))
            continue
        for at in range(0, len(node.rows), 4096):  # a leaf of equal rows can be long
            rows = node.rows[at:at + 4096]
            score = q[own] @ x[rows].T
            fits = ((labels[rows] == asked["label"][own, None]) == same) & (ids[rows] != asked["id"][own, None])
            fits &= (score >= np.maximum(low[own], best[own, 0])[:, None]) & (score <= high[own, None])
            a, b = np.nonzero(fits)
            if len(a):
                found.append((own[a], rows[b], score[a, b]))
                best[own] = np.sort(np.concatenate([best[own], np.where(fits, score, -np.inf)], 1), 1)[:, -k:]
    if not found:
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    question, row, score = map(np.concatenate, zip(*found))
    order = np.lexsort((ids[row], -score, question))
    question, row, score = question[order], row[order], score[order]
    first = np.searchsorted(question, question)
    kept = np.arange(len(question)) - first < k
    return question[kept], row[kept], score[kept]


def search_shards(candidates: DataFrame, questions: DataFrame, shards: int, blocks: int, same: bool, k: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, id, score): each shard's best rows for every question.

    Questions are anchors with the ids, scores and windows of their positives, one list entry per window.
    """
    nothing = lambda kind: F.lit(None).cast(kind)
    rows = candidates.select(
        F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(-1).alias("block"), "id", "label", "vector",
        nothing("array<long>").alias("positive"), *[nothing("array<double>").alias(c) for c in ("reached", "low", "high")])
    asking = questions.select(
        F.size("vector").alias("dim"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "label", "vector", "positive", "reached", "low", "high")

    def run(batches):
        tree = key = None
        for group in groups_of(batches, ["dim", "shard", "block"]):
            dim, shard, block = (group.column(c)[0].as_py() for c in ("dim", "shard", "block"))
            vectors = group.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(group), dim)
            if block < 0:
                x, ids, names = vectors, group.column("id").to_numpy(), group.column("label").to_pylist()
                codes = {n: i for i, n in enumerate(dict.fromkeys(names))}
                labels = np.array([codes[n] for n in names])
                tree, key = cover_tree(x), (dim, shard)
            elif key == (dim, shard):
                for part in range(0, len(group), BLOCK):
                    yield answers(tree, x, ids, labels, codes, group.slice(part, BLOCK), vectors[part:part + BLOCK], same, k)

    keys = ["dim", "shard", "block"]
    return (rows.unionByName(asking).repartition("dim", "shard").sortWithinPartitions(*keys)
            .mapInArrow(run, "anchor_id long, positive_id long, positive_score double, id long, score double"))


def answers(tree: Node, x: np.ndarray, ids: np.ndarray, labels: np.ndarray, codes: dict, anchors: pa.Table, vectors: np.ndarray, same: bool, k: int) -> pa.RecordBatch:
    """What a shard has for a block of anchors."""
    flat = lambda c: anchors.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    of = np.repeat(np.arange(len(anchors)), [len(w) for w in anchors.column("low").to_pylist()])
    anchor = anchors.column("id").to_numpy()[of]
    label = np.array([codes.get(n, -1) for n in anchors.column("label").to_pylist()])[of]
    asked = {"vector": vectors[of], "id": anchor, "label": label, "low": flat("low"), "high": flat("high")}
    question, row, score = search(tree, x, ids, labels, asked, same, k)
    columns = (anchor[question], flat("positive")[question], flat("reached")[question], ids[row], score)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()))],
                                      names=["anchor_id", "positive_id", "positive_score", "id", "score"])


def hard_negatives(rows: DataFrame, is_anchor: str, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH, shard: int = SHARD) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that the SQL condition ``is_anchor`` selects.

    An anchor's positives are its ``positives`` highest-scoring other rows of the same label. For each of them come
    the ``negatives`` highest-scoring rows of other labels whose score lies between ``low`` and ``high`` percent of the
    positive's. Ties go to the smaller id. Rows without an id, label or vector, or with a NULL or non-finite
    component, take no part, and vectors of different lengths have no score. Scores of whole
    numbers are exact up to 2 ** 53.
    """
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    chosen = rows.select(column(vec_id).cast("long").alias("id"), column(label).cast("string").alias("label"),
                         column(vector).cast("array<double>").alias("vector"), F.coalesce(F.expr(is_anchor), F.lit(False)).alias("asks"))
    usable = keep_rows(chosen.where("id is not null and label is not null and size(vector) > 0").where(F.forall("vector", finite)))
    n, asking, dim = usable.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    shards, blocks = max(1, min(FEW, -(-n // shard)), -(-n * (dim or 0) // COMPONENTS)), max(1, -(-asking // BLOCK))
    candidates, anchors = usable.drop("asks"), usable.where("asks").drop("asks")
    one = lambda value, kind: F.array(F.lit(value)).cast(f"array<{kind}>")

    def first(found: DataFrame, keys: list[str], k: int) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)

    open_questions = anchors.withColumns({"positive": one(0, "long"), "reached": one(0, "double"), "low": one(float("-inf"), "double"), "high": one(float("inf"), "double")})
    found = first(search_shards(candidates, open_questions, shards, blocks, True, positives), ["anchor_id"], positives)
    # 100 * negative lies between low * positive and high * positive
    windows = (found.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct(F.col("id").alias("p"), F.col("score").alias("s")))).alias("own"))
               .select("id", F.col("own.p").alias("positive"), F.col("own.s").alias("reached"),
                       F.transform("own.s", lambda s: s * low / 100).alias("low"), F.transform("own.s", lambda s: s * high / 100).alias("high")))
    negative = search_shards(candidates, anchors.join(windows, "id"), shards, blocks, False, negatives)
    return first(negative, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
