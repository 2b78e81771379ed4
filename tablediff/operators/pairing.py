"""One-to-one pairs of differing rows, which tell changed rows from lost and new ones.

Two surplus rows may pair if few of their cells differ. The closest pairs are formed first, ties
by the order of the rows, and a copy once paired is gone. That order is strict, so a pair is
certain as soon as neither of its rows has an earlier one left. The pairs are therefore formed in
bulk, without ever listing all that are possible:

* Pairs with one unequal cell come first, then those with two, and so on. Once no closer pair is
  left, two free rows with ``d`` unequal cells agree in exactly one set of the other columns.
  Grouping the free rows by each such set of cells finds them all.
* Within a group the first left row belongs to the first right row, the second to the second, and
  so on, up to the first of them that may do better in another group. What is left goes through
  further rounds.

Groups of any size are numbered in shards, so none is held in one task.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablediff.functions.cells import cell_token, comparable
from tablediff.operators.columns import quoted
from tablediff.operators.matching import materialize
from tablediff.operators.tally import Comparison

#: Sets of columns by which a free row may be grouped at once.
MOST_SETS = 5_000
GROUP = ["_set", "_h1", "_h2"]


def numbered_copies(c: Comparison, keep: list[str]) -> DataFrame:
    """Every surplus copy: whether it is A's, its ``keep`` cells, two hashes per cell and its place in the order of rows."""
    rows = c.diff_rows()
    cells = [(quoted(f.name), f.dataType) for f in rows.schema.fields[1:]]
    hashes = lambda salt: F.array(*[F.xxhash64(F.lit(f"{salt}{i}"), cell_token(col, t)) for i, (col, t) in enumerate(cells)])
    ordered = rows.withColumn("_copy", F.monotonically_increasing_id()).orderBy(*[comparable(col, t).asc_nulls_first() for col, t in cells], "_copy")
    return materialize(ordered.select(
        (quoted(c.side_name) == "A").alias("_a"), F.struct(*[quoted(k) for k in keep]).alias("_own"),
        hashes("x").alias("_c1"), hashes("y").alias("_c2"), F.monotonically_increasing_id().alias("_item")))


def grouped(free: DataFrame, width: int, unequal: int) -> DataFrame:
    """The free copies under each set of cells that leaves out ``unequal`` columns, where both sides have some."""
    left_out = F.array(*[F.array(*map(F.lit, s)) for s in combinations(range(width), unequal)])
    xor = lambda x, y: x.bitwiseXOR(y)
    others = lambda cells, whole, s: F.aggregate(s, F.col(whole), lambda x, i: xor(x, F.get(cells, i)))
    whole = free.withColumns({w: F.aggregate(c, F.lit(0).cast("long"), xor) for w, c in (("_w1", "_c1"), ("_w2", "_c2"))})
    keys = F.transform(left_out, lambda s: F.struct(others("_c1", "_w1", s).alias("_h1"), others("_c2", "_w2", s).alias("_h2")))
    return whole.select("_a", "_item", F.posexplode(keys).alias("_set", "_h")).select("_a", "_item", "_set", "_h.*")


def with_partners(members: DataFrame) -> DataFrame:
    """The members of groups that have both sides, each with the first copy of the other side."""
    first = lambda of_a: F.min(F.when(F.col("_a") == of_a, F.col("_item")))
    groups = members.groupBy(*GROUP).agg(first(True).alias("_first_a"), first(False).alias("_first_b")).dropna()
    return members.join(groups, GROUP).select(*GROUP, "_a", "_item", F.when(F.col("_a"), F.col("_first_b")).otherwise(F.col("_first_a")).alias("_first"))


def certain_pairs(members: DataFrame) -> DataFrame:
    """(_item_a, _item_b): pairs that no earlier pair can break, the first of all possible ones among them."""
    # a copy is in one group at most per set of columns, so the list is short
    best = members.groupBy("_item").agg(F.array_sort(F.collect_list("_first")).alias("_best"))
    elsewhere = F.when(F.get("_best", F.lit(0)) == F.col("_first"), F.get("_best", F.lit(1))).otherwise(F.get("_best", F.lit(0)))
    # the upper bits of an item's number are those of its partition in the global order
    sharded = members.withColumn("_shard", F.shiftright("_item", 33))
    shard = [*GROUP, "_a", "_shard"]
    before = Window.partitionBy(*GROUP, "_a").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sharded.groupBy(*shard).agg(F.count("*").alias("_n")).select(*shard, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*shard).orderBy("_item"))
    placed = (sharded.withColumn("_at", within).join(starts, shard).join(best, "_item")
              .select(*GROUP, "_a", "_item", (F.col("_start") + F.col("_at")).alias("_at"), elsewhere.alias("_else")))
    side = lambda of_a, end: placed.where(F.col("_a") == of_a).select(*GROUP, "_at", F.col("_item").alias("_item" + end), F.col("_else").alias("_else" + end))
    holds = lambda own, other: F.col("_else" + own).isNull() | (F.col("_else" + own) > F.col("_item" + other))
    pairs = materialize(side(True, "_a").join(side(False, "_b"), [*GROUP, "_at"])
                        .select(*GROUP, "_at", "_item_a", "_item_b", (holds("_a", "_b") & holds("_b", "_a")).alias("_holds")))
    stops = pairs.where(~F.col("_holds")).groupBy(*GROUP).agg(F.min("_at").alias("_stop"))
    return pairs.join(stops, GROUP, "left").where(F.col("_stop").isNull() | (F.col("_at") < F.col("_stop"))).select("_item_a", "_item_b")


def without(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    used = pairs.select(F.explode(F.array("_item_a", "_item_b")).alias("_item"))
    return rows.join(used, "_item", "left_anti")


def one_to_one(c: Comparison, keep: list[str], most_changed: int = 5) -> DataFrame:
    """Each surplus copy once: in a pair (``changed``), or left over in A (``lost``) or B (``new``).

    Copies pair if at most ``most_changed`` cells differ: the fewest unequal cells first, then the
    first A row, then the first B row, rows being ordered by their columns with NULLs first.
    Columns: kind, each ``keep`` column as ``<name>_a`` and ``<name>_b``, and ``changed_columns``;
    what does not apply is NULL. A copy still free is grouped by every set of that many columns,
    so wide tables need a smaller ``most_changed``.
    """
    names = c.diff_rows().columns[1:]
    depth = min(most_changed, len(names))
    if max(comb(len(names), d) for d in range(depth + 1)) > MOST_SETS:
        raise ValueError(f"{len(names)} columns have too many sets of {most_changed}; exclude columns or lower most_changed")
    copies = numbered_copies(c, keep)
    free, found = copies, []
    for unequal in range(1, depth + 1):
        members = materialize(with_partners(grouped(free, len(names), unequal)))
        done = len(found)
        while not members.isEmpty():
            found.append(materialize(certain_pairs(members)))
            members = materialize(with_partners(without(members, found[-1]).drop("_first")))
        if found[done:]:
            free = materialize(without(free, reduce(DataFrame.union, found[done:])))

    own = lambda end, there=True: [(F.col(f"_own{end}")[k] if there else F.lit(None).cast(copies.schema["_own"].dataType[k].dataType)).alias(k + end) for k in keep]
    columns = lambda a, b: [col for pair in zip(a, b) for col in pair]
    none = F.lit(None).cast("array<string>").alias("changed_columns")
    rest = [free.where(F.col("_a") == of_a).withColumnRenamed("_own", "_own" + end)
            .select(F.lit(kind).alias("kind"), *columns(own("_a", of_a), own("_b", not of_a)), none)
            for of_a, end, kind in ((True, "_a", "lost"), (False, "_b", "new"))]
    out = rest[0].union(rest[1])
    if found:
        side = lambda end: copies.select(*[F.col(x).alias(x + end) for x in ("_item", "_own", "_c1", "_c2")])
        pairs = reduce(DataFrame.union, found).join(side("_a"), "_item_a").join(side("_b"), "_item_b")
        out = out.union(pairs.select(F.lit("changed"), *columns(own("_a"), own("_b")), changed(names)))
    return out


def changed(names: list[str]) -> Column:
    differs = lambda i: (F.col("_c1_a")[i] != F.col("_c1_b")[i]) | (F.col("_c2_a")[i] != F.col("_c2_b")[i])
    return F.array_compact(F.array(*[F.when(differs(i), F.lit(n)) for i, n in enumerate(names)]))
