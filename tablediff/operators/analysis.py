"""Row analysis of a comparison: each distinct surplus row with its nearest counterpart.

Candidates are the other side's *distinct surplus rows* only: rows both sides hold are
already matched and take no part, and a row stored several times is analysed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablediff.operators import matching
from tablediff.operators.matching import RowSet
from tablediff.operators.nearest import nearest
from tablediff.operators.tally import Comparison


def pair_columns(names):
    """Column names of a pair row: the left cells, then the right cells."""
    return [f"left_{n}" for n in names] + [f"right_{n}" for n in names]


def surplus_row_set(comparison: Comparison, side: str) -> RowSet:
    """A side's distinct surplus rows as a row set, identified by their fingerprints."""
    d = comparison.distinct_surplus(side, union=True, with_fingerprint=True)
    names = comparison.layout.names
    types = [d.schema[n].dataType for n in names]
    return RowSet(d.select(*[F.col(f"`{n}`") for n in names], F.col("row_fingerprint").alias("_id")),
                  names, types)


def surplus_row_sets(comparison: Comparison) -> tuple[RowSet, RowSet]:
    """Both sides' distinct surplus rows, written once to the checkpoint folder.

    With the values strategy both sets come from one pass over the tally; the row sets
    returned read the checkpoint, so matching never recomputes the comparison.
    """
    if comparison.strategy != "values":
        return (matching.checkpointed(surplus_row_set(comparison, "A")),
                matching.checkpointed(surplus_row_set(comparison, "B")))
    names = comparison.layout.names
    both = comparison.surplus_both_sides().select(
        "_side", *comparison.union_columns(), comparison.fingerprint_column().alias("_id"))
    both = matching.materialize(both)
    types = [both.schema[n].dataType for n in names]
    return tuple(RowSet(both.where(F.col("_side") == side).drop("_side"), names, types) for side in ("A", "B"))


def change_report_of(comparison: Comparison) -> DataFrame:
    """Both directions' change records of a comparison, one row per distinct surplus row.

    Both directions are matched in one computation: every surplus row is a left row of its
    own direction and a right row of the other, and rows are only paired within a direction.
    Columns: direction, left_*, right_*, both fingerprints, distance, changed_columns,
    change_count and diffs (per changed column its name and both values as text).
    """
    a, b = surplus_row_sets(comparison)
    tag = F.lit("A_to_B")
    left = RowSet(a.df.withColumn("_part", tag).unionByName(b.df.withColumn("_part", F.lit("B_to_A"))),
                  a.names, a.types)
    right = RowSet(b.df.withColumn("_part", tag).unionByName(a.df.withColumn("_part", F.lit("B_to_A"))),
                   b.names, b.types)
    p = nearest(left, right, checkpoint_inputs=False)
    changed = matching.changed_columns_column(a.names, a.types)
    return p.select(
        F.col("_part").alias("direction"),
        *pair_columns(a.names),
        F.col("_lid").alias("left_fingerprint"),
        F.col("_rid").alias("right_fingerprint"),
        "distance",
        changed.alias("changed_columns"),
        F.size(changed).cast("int").alias("change_count"),
        matching.change_records(p, a.names, a.types).alias("diffs"),
    )
