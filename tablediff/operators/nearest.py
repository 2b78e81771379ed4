"""The nearest right row of every left row, with work that grows in line with the tables.

The distance of two rows is the number of their unequal cells. Two kinds of cells lead from a
left row to its candidates:

* *Rare* cells are held by at most ``rare`` right rows. A join on them gives every left row a
  bounded number of candidates, whose distances are then computed.
* *Common* cells (a currency, a branch) are never joined row by row. If the nearest row shares
  only common cells, then among all right rows holding exactly that set of cells it is the one
  that sorts first. So each set of common cells that occurs together in a right row is stored
  once, with the first such row, and a left row looks up the sets of its own common cells.

A row with ``h`` common cells has ``2 ** h`` such sets. Where rows have more than
:data:`MOST_COMMON` of them, the limit between rare and common is raised until none has; the
cells in between are joined on only if the best row found so far leaves room for a better one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablediff.functions.cells import cell_token, comparable
from tablediff.operators.columns import quoted
from tablediff.operators.matching import RowSet, checkpointed, materialize, part_of, side_columns

#: Right rows that may hold a rare cell.
RARE = 32
#: Common cells of a row whose sets are looked up.
MOST_COMMON = 10
#: Length of a cell's code: its position and half a SHA-256 digest.
CODE = 4 + 32


def _codes(rows: RowSet) -> Column:
    """One text of fixed length per cell, equal for equal cells of the same column only."""
    return F.array(*[
        F.concat(F.lit(f"{i:04d}"), F.substring(F.sha2(cell_token(quoted(n), t), 256), 1, 32))
        for i, (n, t) in enumerate(zip(rows.names, rows.types))
    ]).cast("array<string>").alias("_codes")


def _cells(rows: DataFrame, row_id: str) -> DataFrame:
    return rows.select("_part", row_id, F.explode("_codes").alias("_cell"))


def common_cells(right: DataFrame, rare: int) -> DataFrame:
    """The cells that more than ``rare`` right rows hold, with the number of those rows."""
    return _cells(right, "_rank").groupBy("_part", "_cell").agg(F.count("*").alias("_n")).where(F.col("_n") > rare)


def rare_candidates(left: DataFrame, right: DataFrame, common: DataFrame) -> DataFrame:
    """Every (left row, right row) that share a rare cell, once."""
    rare = _cells(right, "_rank").join(common, ["_part", "_cell"], "left_anti")
    return _cells(left, "_lid").join(rare, ["_part", "_cell"]).select("_lid", "_rank").distinct()


def _closest(candidates: DataFrame, left: DataFrame, right: DataFrame, width: int) -> DataFrame:
    """Per left row the candidate with the smallest (distance, rank)."""
    codes = lambda rows, row_id, name: rows.select(row_id, F.col("_codes").alias(name))
    pairs = candidates.join(codes(left, "_lid", "_l"), "_lid").join(codes(right, "_rank", "_r"), "_rank")
    return _first(pairs.select("_lid", (F.lit(width) - F.size(F.array_intersect("_l", "_r"))).alias("distance"), "_rank"))


def _first(found: DataFrame) -> DataFrame:
    return found.groupBy("_lid").agg(F.min(F.struct("distance", "_rank")).alias("_b")).select("_lid", "_b.*")


def _own_common(rows: DataFrame, row_id: str, common: DataFrame) -> DataFrame:
    """Each row's common cells, the most common first."""
    held = F.sort_array(F.collect_list(F.struct("_n", "_cell")), asc=False)
    return _cells(rows, row_id).join(common, ["_part", "_cell"]).groupBy("_part", row_id).agg(held.alias("_common"))


def _sets_of(cells: Column) -> Column:
    """All sets of the given codes, each as one text."""
    return F.aggregate(cells, F.array(F.lit("")),
                       lambda sets, cell: F.concat(sets, F.transform(sets, lambda s: F.concat(s, cell))))


def _searched(rows: DataFrame, limit: int) -> DataFrame:
    """The rows with ``_cells``: their cells that more than ``limit`` right rows hold, in order."""
    return rows.withColumn("_cells", F.array_sort(F.transform(F.filter("_common", lambda c: c["_n"] > limit), lambda c: c["_cell"])))


def _sets(rows: DataFrame, least: Column, *keep: str) -> DataFrame:
    """A row per row and set of ``least`` or more of its ``_cells``, with the set's size."""
    large = F.filter(_sets_of(F.col("_cells")), lambda s: F.length(s) >= F.greatest(least, F.lit(1)) * CODE)
    sets = rows.select("_part", *keep, F.explode(large).alias("_set"))
    return sets.select("_part", *keep, F.unhex(F.md5("_set")).alias("_set"), (F.length("_set") / CODE).cast("int").alias("_size"))


def nearest(left: RowSet, right: RowSet, rare: int = RARE, most_common: int = MOST_COMMON, checkpoint_inputs: bool = True) -> DataFrame:
    """The nearest right row of every left row; ties go to the right row that sorts first.

    Returns ``left_*`` and ``right_*`` cells, ``_lid``, ``_rid``, ``distance`` and ``_part``. An
    empty right side gives no rows. ``rare`` and ``most_common`` change the work, never the
    result. Pass ``checkpoint_inputs=False`` for row sets already checkpointed.
    """
    width = len(left.names)
    if checkpoint_inputs:
        left, right = checkpointed(left), checkpointed(right)
    # after a global sort the generated ids rise with the sort order
    order = [comparable(quoted(n), t).asc_nulls_first() for n, t in zip(right.names, right.types)]
    ranked = right.df.orderBy(*order) if order else right.df
    r = materialize(ranked.select(part_of(right).alias("_part"), F.col("_id").alias("_rid"), _codes(right), F.monotonically_increasing_id().alias("_rank")))
    l = materialize(left.df.select(part_of(left).alias("_part"), F.col("_id").alias("_lid"), _codes(left)))

    common = materialize(common_cells(r, rare))
    best = materialize(_closest(rare_candidates(l, r, common), l, r, width))
    l_common, r_common = (materialize(_own_common(rows, row_id, common)) for rows, row_id in ((l, "_lid"), (r, "_rank")))
    beyond = l_common.select("_common").union(r_common.select("_common")).agg(F.max(F.get("_common", F.lit(most_common))["_n"])).first()[0]
    limit = max(rare, beyond or 0)

    def with_shared(best: DataFrame) -> DataFrame:
        """Left rows' common cells and how many cells the best row so far shares."""
        return l_common.join(best, "_lid", "left").withColumn("_shared", F.coalesce(F.lit(width) - F.col("distance"), F.lit(0)))

    if limit > rare:
        # a row at least as good shares one of the (width - shared + 1) least common cells
        cells = with_shared(best).select("_part", "_lid", "_shared", F.posexplode("_common").alias("_at", "_c")).where("_at >= _shared - 1 and _c._n <= " + str(limit))
        held = r_common.select("_part", "_rank", F.explode("_common").alias("_c")).where(F.col("_c._n") <= limit)
        key = lambda rows, row_id: rows.select("_part", row_id, F.col("_c._cell").alias("_cell"))
        pairs = key(cells, "_lid").join(key(held, "_rank"), ["_part", "_cell"]).select("_lid", "_rank").distinct()
        best = materialize(_first(best.union(_closest(pairs, l, r, width))))

    # a row whose common cells are fewer than those it shares with the best row so far has found its nearest
    open_ = materialize(_searched(with_shared(best).drop("_rank"), limit).where(F.size("_cells") >= F.greatest("_shared", F.lit(1))))
    least = open_.agg(F.min("_shared")).first()[0]
    if least is not None:
        # right rows that agree in all common cells are one, the first of them
        distinct = _searched(r_common, limit).where(F.size("_cells") >= max(least, 1)).groupBy("_part", "_cells").agg(F.min("_rank").alias("_rank"))
        firsts = _sets(distinct, F.lit(least), "_rank").groupBy("_part", "_set").agg(F.min("_rank").alias("_rank"))
        by_sets = _sets(open_, F.col("_shared"), "_lid").join(firsts, ["_part", "_set"])
        best = best.union(by_sets.select("_lid", (F.lit(width) - F.col("_size")).alias("distance"), "_rank"))
    # rows that share nothing with any right row get the first of all, one row per part
    first_of_all = l.join(F.broadcast(r.groupBy("_part").agg(F.min("_rank").alias("_rank"))), "_part").select("_lid", F.lit(width).alias("distance"), "_rank")
    found = _first(best.union(first_of_all)).join(r.select("_rank", "_rid"), "_rank")

    pairs = side_columns(left, "left").join(found, "_lid").join(side_columns(right, "right"), "_rid")
    cells = [quoted(f"{side}_{n}") for side, rows in (("left", left), ("right", right)) for n in rows.names]
    return pairs.select(*cells, "_lid", "_rid", F.col("distance").cast("int").alias("distance"), "_part")
