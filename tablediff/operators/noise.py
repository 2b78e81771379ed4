"""Noise columns: columns whose values change from run to run of the same job.

Two runs of a deterministic job on the same input should hold the same multiset of values
in every column. Columns whose multisets differ (run ids, load timestamps, sequence numbers)
are *noise*: comparing them would report every row as changed. They are found without any
key by a checksum of each column that doesn't depend on the row order. How many values differ is
then counted for those columns only: rows are unpivoted into (column, cell) pairs and tallied per
run, with duplicates combined in each task first.

Cells are compared through their canonical text (see :mod:`tablediff.functions.cells`), so
the equality is the one used everywhere else: NULL is a value of its own, NaN equals NaN and
-0.0 equals 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablediff.functions.cells import cell_token
from tablediff.operators.columns import quoted


def _cells(df: DataFrame, columns, by, one: int, two: int) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(i + 1).alias("column_position"), F.lit(f.name).alias("column_name"),
                 cell_token(quoted(f.name), f.dataType).alias("cell"))
        for i, f in enumerate(df.schema.fields) if f.name in columns
    ])
    return df.select(*[quoted(b).alias(f"_by_{b}") for b in by], F.inline(pairs),
                     F.lit(one).alias("_n1"), F.lit(two).alias("_n2"))


def column_value_surplus(run1: DataFrame, run2: DataFrame, columns=None, by=()) -> DataFrame:
    """Per column (and per value of the ``by`` columns): values of each run left over.

    ``surplus_1`` counts run 1's cells left after removing run 2's, copies counted, and
    ``surplus_2`` the reverse; ``rows_1`` and ``rows_2`` count the rows of each run.
    """
    columns = [c for c in run1.columns] if columns is None else list(columns)
    both = _cells(run1, columns, by, 1, 0).unionByName(_cells(run2, columns, by, 0, 1))
    keys = [f"_by_{b}" for b in by]
    per_value = both.groupBy(*keys, "column_position", "column_name", "cell").agg(
        F.sum("_n1").alias("_n1"), F.sum("_n2").alias("_n2"))
    per_column = per_value.groupBy(*keys, "column_position", "column_name").agg(
        F.sum(F.greatest(F.col("_n1") - F.col("_n2"), F.lit(0))).cast("long").alias("surplus_1"),
        F.sum(F.greatest(F.col("_n2") - F.col("_n1"), F.lit(0))).cast("long").alias("surplus_2"),
        F.sum("_n1").cast("long").alias("rows_1"),
        F.sum("_n2").cast("long").alias("rows_2"),
    )
    return per_column.select(*[F.col(f"_by_{b}").alias(b) for b in by], "column_position", "column_name",
                             "surplus_1", "surplus_2", "rows_1", "rows_2")


def bag_sums(token: Column, weight: Column, parts: int = 6) -> list[Column]:
    """Sums of a cell text's hash parts that are 0 if the texts with weight 1 are those with weight -1, copies counted.

    Row order doesn't matter. Six parts make 126 bits, so other texts are as good as never taken for equal.
    """
    hashes = [F.xxhash64(F.lit(seed), token) for seed in range((parts + 2) // 3)]
    return [F.sum(weight * F.shiftrightunsigned(hashes[k // 3], 21 * (k % 3)).bitwiseAND(F.lit((1 << 21) - 1))) for k in range(parts)]


def differing_columns(run1: DataFrame, run2: DataFrame) -> list[str]:
    """The columns of run 1, in table order, whose values differ between the runs as a multiset.

    Both runs are read once and only sums leave a task. Fails if the runs have different row counts:
    then every column would look noisy and nothing could be learnt.
    """
    fields = run1.schema.fields
    token = lambda df, one: df.select(*[cell_token(quoted(f.name), f.dataType).alias(f"_t{i}") for i, f in enumerate(df.select(*[quoted(g.name) for g in fields]).schema.fields)],
                                      F.lit(one).cast("long").alias("_weight"))
    sums = [F.array(*bag_sums(F.col(f"_t{i}"), F.col("_weight"))).alias(f"_s{i}") for i in range(len(fields))]
    found = token(run1, 1).unionByName(token(run2, -1)).agg(F.sum("_weight").alias("_rows"), *sums).first()
    if found["_rows"]:
        raise ValueError("the two runs have different row counts; noise columns cannot be learnt")
    return [f.name for i, f in enumerate(fields) if any(found[f"_s{i}"])]


def noise_columns(run1: DataFrame, run2: DataFrame) -> DataFrame:
    """One row per column of run 1: its surplus values each way and whether it is noise.

    Values are counted, and so shuffled, for the columns that differ only. Fails if the two runs have
    different row counts.
    """
    names = differing_columns(run1, run2)
    every = run1.sparkSession.createDataFrame([(i + 1, n) for i, n in enumerate(run1.columns)], "column_position int, column_name string")
    per = column_value_surplus(run1, run2, names).select("column_name", "surplus_1", "surplus_2") if names else every.select("column_name", *[F.lit(0).cast("long").alias(c) for c in ("surplus_1", "surplus_2")]).limit(0)
    surplus = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("surplus_1", "surplus_2")]
    return every.join(F.broadcast(per), "column_name", "left").select("column_position", "column_name", *surplus, F.col("surplus_1").isNotNull().alias("is_noise"))


def noise_column_names(run1: DataFrame, run2: DataFrame) -> list[str]:
    """The noise columns in table order."""
    return differing_columns(run1, run2)


def noise_by_group(run1: DataFrame, run2: DataFrame, keys: list[str]) -> list[str]:
    """The columns that differ within a group of rows, told by ``keys``, of which both runs have equally many.

    This also finds values that are only dealt out to other rows, such as sequence numbers, and isn't
    misled by groups that one run lacks.
    """
    fields = [f for f in run1.schema.fields if f.name not in keys]
    weighted = lambda df, one: df.select(*map(quoted, keys), *[quoted(f.name) for f in fields], F.lit(one).cast("long").alias("_weight"))
    sums = [bag_sums(cell_token(quoted(f.name), f.dataType), F.col("_weight"), 1)[0].alias(f"_s{i}") for i, f in enumerate(fields)]
    groups = weighted(run1, 1).unionByName(weighted(run2, -1)).groupBy(*map(quoted, keys)).agg(F.sum("_weight").alias("_rows"), *sums)
    found = groups.where("_rows = 0").agg(F.lit(1).alias("_one"), *[F.bool_or(F.col(f"_s{i}") != 0).alias(f"_s{i}") for i in range(len(fields))]).first()
    return [f.name for i, f in enumerate(fields) if found[f"_s{i}"]]


def permuted_columns(run1: DataFrame, run2: DataFrame, noise: list[str]) -> DataFrame:
    """Columns whose values are only shuffled among rows between two runs.

    Such a column (a reassigned sequence number, say) keeps its multiset of values, so the
    multiset test does not call it noise, yet rows that agree everywhere else differ in it.
    For every column ``c`` not already noise, the runs are compared once with ``c`` and once
    without it. ``is_permuted`` holds when ``c``'s values agree as a multiset and dropping
    ``c`` leaves fewer rows differing.

    Rows that both runs hold cancel out in each of these comparisons. So whole rows are counted first,
    and only those with surplus copies are unpivoted into digests of the row without ``c`` and of ``c`` alone.
    """
    kept = [f for f in run1.schema.fields if f.name not in set(noise)]
    cells = [f"_t{i}" for i in range(len(kept))]

    def tokens(df: DataFrame, one: int) -> DataFrame:
        return df.select(*[cell_token(quoted(f.name), f.dataType).alias(c) for f, c in zip(kept, cells)], F.lit(one).cast("long").alias("_weight"))

    both = tokens(run1, 1).unionByName(tokens(run2, -1))
    surplus = both.groupBy(*cells).agg(F.sum("_weight").alias("_weight")).where("_weight != 0")

    def part(kind: str, position: int, of: list[str]) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(position).alias("position"), F.sha2(F.concat(F.lit(""), *of), 256).alias("fp"))

    parts = [part("row", 0, cells)]
    for i, c in enumerate(cells):
        parts += [part("without", i + 1, cells[:i] + cells[i + 1:]), part("values", i + 1, [c])]
    left = (surplus.select(F.inline(F.array(*parts)), "_weight").groupBy("kind", "position", "fp").agg(F.sum("_weight").alias("_weight"))
            .groupBy("kind", "position").agg(F.sum(F.abs("_weight")).alias("left")))
    count = lambda kind, position: F.coalesce(F.sum(F.when((F.col("kind") == kind) & (F.col("position") == position), F.col("left"))), F.lit(0)).cast("long")
    columns = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("column_position"), (count("values", i + 1) == 0).alias("values_equal"),
                 count("row", 0).alias("residual_rows"), count("without", i + 1).alias("residual_rows_without"))
        for i, f in enumerate(kept)
    ]) if kept else F.array().cast("array<struct<column_name:string,column_position:int,values_equal:boolean,residual_rows:bigint,residual_rows_without:bigint>>")
    any_row = run1.select(F.lit(1)).union(run2.select(F.lit(1))).limit(1)  # two empty runs have no columns to report
    return left.agg(columns.alias("columns")).join(any_row, how="cross").select(F.inline("columns")).withColumn(
        "is_permuted", F.col("values_equal") & (F.col("residual_rows_without") < F.col("residual_rows")))
