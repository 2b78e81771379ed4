"""Control totals: row counts and sums of both tables, group by group, where they disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablediff.operators.columns import quoted


def control_totals(a: DataFrame, b: DataFrame, levels: dict[str, list[str]], amount: str) -> DataFrame:
    """Groups of each level whose row count or sum of ``amount`` differs between A and B.

    ``levels`` maps a level's name to the columns it groups by. Returns ``level``, all those columns (NULL
    where the level doesn't use them), ``rows_a``, ``rows_b``, ``amount_a``, ``amount_b`` and ``amount_gap``, which is
    B's sum less A's. NULL is a group of its own, a group that one side lacks counts as 0 there,
    and NULL amounts add nothing. Sums of decimals are exact.

    Each table is read once: rows are added up in the finest groups, and the levels from those.
    """
    columns = list(dict.fromkeys(c for level in levels.values() for c in level))

    def tagged(df: DataFrame, one: int, two: int) -> DataFrame:
        own = quoted(amount)
        nothing = F.lit(0).cast(df.schema[amount].dataType)
        return df.select(*map(quoted, columns), F.lit(one).alias("_na"), F.lit(two).alias("_nb"),
                         (own if one else nothing).alias("_sa"), (own if two else nothing).alias("_sb"))

    names = [quoted(c) for c in columns]
    sums = lambda *pairs: [F.sum(c).alias(c) for c in ("_na", "_nb", "_sa", "_sb")]
    finest = tagged(a, 1, 0).unionByName(tagged(b, 0, 1)).groupBy(*names).agg(*sums())
    kind = finest.schema["_sa"].dataType
    # the grouping id tells a level that leaves a column out from one where its value is NULL
    grouping = {sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in level): name for name, level in levels.items()}
    if len(grouping) < len(levels):
        raise ValueError("two levels group by the same columns")
    level_of = F.create_map(*[F.lit(x) for pair in grouping.items() for x in pair])
    grouped = finest.groupingSets([[quoted(c) for c in level] for level in levels.values()], *names).agg(F.grouping_id().alias("_level"), *sums())
    zero = F.lit(0).cast(kind)
    totals = grouped.select(
        level_of[F.col("_level").cast("int")].alias("level"), *names,
        F.col("_na").cast("long").alias("rows_a"), F.col("_nb").cast("long").alias("rows_b"),
        F.coalesce(F.col("_sa").cast(kind), zero).alias("amount_a"), F.coalesce(F.col("_sb").cast(kind), zero).alias("amount_b"))
    return (totals.where((F.col("rows_a") != F.col("rows_b")) | (F.col("amount_a") != F.col("amount_b")))
            .withColumn("amount_gap", (F.col("amount_b") - F.col("amount_a")).cast(kind)))
