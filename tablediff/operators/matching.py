"""Row analysis: pairs of surplus rows, how far apart they are and which of their cells differ.

The distance of two rows is the number of positions whose cells are unequal (a Hamming
distance over cells). :mod:`tablediff.operators.nearest` finds each row's nearest partner.

All pairs within a distance ``d`` are found by multi-index hashing (Norouzi, Punjani and
Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", CVPR 2012): split the columns
into ``d + 1`` groups; two rows within distance ``d`` agree on at least one whole group, so one
equi-join on (group, group digest) finds every such pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablediff.functions.cells import cell_token, comparable, display_text
from tablediff.operators.columns import quoted
from tablediff.sources.fs import checkpoint_folder


@dataclass
class RowSet:
    """Distinct rows to match: ``df`` holds the cells ``names`` and an ``_id`` per row."""

    df: DataFrame
    names: list[str]
    types: list[T.DataType]


def part_of(rows: RowSet) -> Column:
    """The row set's part: rows are matched only with rows of the same part (0 if none)."""
    return F.col("_part") if "_part" in rows.df.columns else F.lit(0)


def side_columns(rows: RowSet, prefix: str) -> DataFrame:
    """Prefix every cell column with ``left_`` or ``right_`` and the id with ``_l``/``_r``."""
    part = [part_of(rows).alias("_part")] if prefix == "left" else []
    return rows.df.select(
        *[quoted(n).alias(f"{prefix}_{n}") for n in rows.names],
        F.col("_id").alias("_lid" if prefix == "left" else "_rid"),
        *part,
    )


def _lc(n: str) -> Column:
    return quoted(f"left_{n}")


def _rc(n: str) -> Column:
    return quoted(f"right_{n}")


def cell_equal(n: str, dtype: T.DataType) -> Column:
    """Equality of the left and right cell of column ``n`` in a pair row."""
    return comparable(_lc(n), dtype).eqNullSafe(comparable(_rc(n), dtype))


def mask_column(names, types) -> Column:
    """0/1 flags in column order, 1 where the pair's cells are unequal."""
    return F.array(*[F.when(cell_equal(n, t), F.lit(0)).otherwise(F.lit(1)) for n, t in zip(names, types)])


def distance_column(names, types) -> Column:
    """Number of unequal cells in a pair row."""
    if not names:
        return F.lit(0)
    return reduce(lambda x, y: x + y,
                  [F.when(cell_equal(n, t), F.lit(0)).otherwise(F.lit(1)) for n, t in zip(names, types)])


def changed_columns_column(names, types) -> Column:
    """Names of the unequal columns of a pair row, in column order."""
    if not names:
        return F.array().cast("array<string>")
    flagged = F.array(*[F.when(~cell_equal(n, t), F.lit(n)) for n, t in zip(names, types)])
    return F.filter(flagged, lambda x: x.isNotNull())


def column_groups(names: list[str], k: int) -> list[list[str]]:
    """Split the columns into ``k`` non-empty groups, dealing them out by position."""
    k = max(1, min(k, len(names)))
    return [[names[i] for i in range(len(names)) if i % k == g] for g in range(k)]


def _group_digests(rows: RowSet, groups, id_name: str) -> DataFrame:
    """One row per row and column group: the group's index and a digest of its cells."""
    types = dict(zip(rows.names, rows.types))
    entries = F.array(*[
        F.struct(F.lit(g).alias("_g"),
                 F.sha2(F.concat(*[cell_token(quoted(n), types[n]) for n in group]), 256).alias("_h"))
        for g, group in enumerate(groups)
    ])
    return rows.df.select(F.col("_id").alias(id_name), part_of(rows).alias("_part"), F.inline(entries))


def candidate_pairs(left: RowSet, right: RowSet, d: int) -> DataFrame:
    """Every pair within distance ``d`` (and some further apart), each once, with its distance.

    Rows are split into ``d + 1`` column groups and every (row, group) gets a digest of the
    group's canonical cell text; one equi-join on (group, digest) finds all pairs agreeing
    on a whole group. Equal groups always have equal digests, so no pair within ``d`` is
    missed; a digest collision could only add a candidate, whose distance is then computed
    from the cells themselves.
    """
    groups = column_groups(left.names, d + 1)
    ids = (_group_digests(left, groups, "_lid")
           .join(_group_digests(right, groups, "_rid"), ["_part", "_g", "_h"])
           .select("_lid", "_rid").distinct())
    pairs = ids.join(side_columns(left, "left"), "_lid").join(side_columns(right, "right"), "_rid")
    return pairs.withColumn("distance", distance_column(left.names, left.types))


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, computed once.

    A reliable checkpoint runs one job to compute the data and another to write it; caching
    for the duration keeps the second job from computing it again.
    """
    checkpoint_folder(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint()
    finally:
        cached.unpersist()


def checkpointed(rows: RowSet) -> RowSet:
    """The row set written to the checkpoint folder, so later plans start from it."""
    return RowSet(materialize(rows.df), rows.names, rows.types)


def bounded_pairs(left: RowSet, right: RowSet, d: int, checkpoint_inputs: bool = True) -> DataFrame:
    """All pairs within distance ``d``, each once."""
    if checkpoint_inputs:
        left, right = checkpointed(left), checkpointed(right)
    return candidate_pairs(left, right, d).where(F.col("distance") <= d)


def all_pairs(left: RowSet, right: RowSet) -> DataFrame:
    """Every left row against every right row, with the 0/1 mask and the distance.

    The output has |left| x |right| rows by definition, so this is only for row sets whose
    sizes are known to be small, such as those the analysis threshold admits.

    A Cartesian product runs one task per left and right partition. The left rows are only
    streamed, so they are gathered into one partition per core, which keeps the tasks few.
    """
    cores = left.df.sparkSession.sparkContext.defaultParallelism
    pairs = side_columns(left, "left").coalesce(cores).crossJoin(side_columns(right, "right"))
    return pairs.withColumn("mask", mask_column(left.names, left.types)).withColumn(
        "distance", distance_column(left.names, left.types).cast("int")
    )


def cell_changes(pairs: DataFrame, names, types) -> DataFrame:
    """One row per pair and unequal column: the left cells, the column and both values as text."""
    cells = F.array(*[
        F.struct(
            F.lit(n).alias("column_name"),
            F.lit(i + 1).alias("column_position"),
            display_text(_lc(n), t).alias("left_value"),
            display_text(_rc(n), t).alias("right_value"),
            (~cell_equal(n, t)).alias("_changed"),
        )
        for i, (n, t) in enumerate(zip(names, types))
    ])
    return pairs.select(
        *[_lc(n).alias(f"left_{n}") for n in names],
        F.inline(F.filter(cells, lambda c: c["_changed"])),
    ).drop("_changed")


def change_records(pairs: DataFrame, names, types) -> DataFrame:
    """The nested change record of each pair: per unequal column its name and both values."""
    diffs = F.array(*[
        F.when(~cell_equal(n, t), F.struct(
            F.lit(n).alias("columnName"),
            F.array(display_text(_lc(n), t), display_text(_rc(n), t)).alias("values"),
        ))
        for n, t in zip(names, types)
    ]) if names else F.array()
    return F.filter(diffs, lambda x: x.isNotNull())


def null_flips(pairs: DataFrame, names) -> DataFrame:
    """Per column, pairs where a value became NULL (left set, right NULL) or the reverse."""
    flags = F.array(*[
        F.struct(
            F.lit(n).alias("column_name"),
            (_lc(n).isNotNull() & _rc(n).isNull()).cast("long").alias("became_null"),
            (_lc(n).isNull() & _rc(n).isNotNull()).cast("long").alias("became_value"),
        )
        for n in names
    ])
    per = pairs.select(F.inline(flags))
    return (
        per.groupBy("column_name")
        .agg(F.sum("became_null").alias("became_null"), F.sum("became_value").alias("became_value"))
        .where((F.col("became_null") + F.col("became_value")) > 0)
    )


def _outer_trimmed_lower(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def cosmetic_only(pairs: DataFrame, names, types) -> Column:
    """True for a pair whose unequal cells are all text equal up to outer spaces and case."""
    conds = []
    for n, t in zip(names, types):
        eq = cell_equal(n, t)
        if isinstance(t, T.StringType):
            ok = (_lc(n).isNotNull() & _rc(n).isNotNull()
                  & (_outer_trimmed_lower(_lc(n)) == _outer_trimmed_lower(_rc(n))))
            conds.append(eq | ok)
        else:
            conds.append(eq)
    return reduce(lambda x, y: x & y, conds) if conds else F.lit(True)
