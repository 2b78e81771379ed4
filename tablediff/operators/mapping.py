"""Which columns of two tables hold the same values, whatever their names.

A migration renames and retypes columns. Comparing every pair of columns would read the tables
once per pair, so values are counted per column first, and only columns that share a value meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablediff.functions.cells import display_text
from tablediff.operators.columns import quoted
from tablediff.operators.tally import percent_of

#: Longer values are shuffled as their digests.
LONG_TEXT = 64


def _values(df: DataFrame, side: str) -> DataFrame:
    """(value, side, position) of every cell that isn't NULL."""
    cells = F.array(*[F.struct(F.lit(i).alias("position"), display_text(quoted(f.name), f.dataType).alias("value")) for i, f in enumerate(df.schema.fields)])
    value = F.when(F.length("value") > LONG_TEXT, F.sha2("value", 256)).otherwise(F.col("value"))
    return df.select(F.inline(cells)).where("value is not null").select(value.alias("value"), F.lit(side).alias("side"), "position")


def shared_values(a: DataFrame, b: DataFrame) -> DataFrame:
    """(position_a, position_b, shared): ``min(m, n)`` summed over the values that both columns hold.

    ``position_b`` is NULL in one row per column of A, with the number of its values.
    """
    counts = _values(a, "A").unionByName(_values(b, "B")).groupBy("value", "side", "position").agg(F.count("*").alias("n"))
    # a value's columns, at most those of both tables
    held = counts.groupBy("value").agg(F.collect_list(F.struct("side", "position", "n")).alias("held"))
    side = lambda s: F.filter("held", lambda h: h["side"] == s)
    alone = F.array(F.struct(F.lit("B").alias("side"), F.lit(None).cast("int").alias("position"), F.lit(None).cast("long").alias("n")))
    pairs = held.select(F.explode(side("A")).alias("a"), "held").select("a", F.explode(F.concat(alone, side("B"))).alias("b"))
    return pairs.groupBy(F.col("a.position").alias("position_a"), F.col("b.position").alias("position_b")).agg(F.sum(F.least("a.n", "b.n")).alias("shared"))


def map_columns(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per column of A the column of B that shares most of its values, copies counted.

    Values compare as text and NULLs are left out. Returns ``column_a``, ``column_b`` (ties go to B's
    first column, NULL if none shares a value), ``shared``, ``shared_percent`` of A's values, floored to two
    decimals (NULL without values), and ``renamed``.
    """
    spark = a.sparkSession
    names = lambda df, side: spark.createDataFrame(list(enumerate(df.columns)), f"position_{side} int, column_{side} string")
    pairs = shared_values(a, b)
    best = pairs.groupBy("position_a").agg(
        F.max(F.when(F.col("position_b").isNull(), F.col("shared"))).alias("cells"),
        F.min(F.when(F.col("position_b").isNotNull(), F.struct((-F.col("shared")).alias("less"), "position_b"))).alias("best"))
    found = names(a, "a").join(best, "position_a", "left").withColumn("position_b", F.col("best.position_b")).join(names(b, "b"), "position_b", "left")
    shared = F.coalesce(-F.col("best.less"), F.lit(0))
    return found.select("column_a", "column_b", shared.alias("shared"), percent_of(shared, F.coalesce("cells", F.lit(0))).alias("shared_percent"),
                        (F.col("column_a") != F.col("column_b")).alias("renamed"))
