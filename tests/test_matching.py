"""Nearest-row matching and change reports, against worked cases and a brute-force search."""

from __future__ import annotations

import itertools
import random

import pytest

from tablediff import compare
from tablediff.operators import matching
from tablediff.operators.analysis import change_report_of, surplus_row_set
from tablediff.operators.nearest import common_cells, nearest, rare_candidates

SCHEMA = "id int, name string, value double"
A = [(1, "a", 3.0), (4, "b", 4.0), (3, "c", 5.0)]


def report(spark, a, b):
    c = compare(spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA))
    rows = change_report_of(c).collect()
    out = {}
    for r in rows:
        left = (r.left_id, r.left_name, r.left_value)
        right = (r.right_id, r.right_name, r.right_value)
        out[(r.direction, left)] = (right, list(r.changed_columns))
    return out


def test_changed_names_and_values(spark):
    b = [(1, "b", 3.0), (2, "b", 4.5), (3, "c", 3.0)]
    r = report(spark, A, b)
    assert r[("A_to_B", A[0])] == (b[0], ["name"])
    # a2 is two cells from both b1 and b2: the tie goes to the smaller row, b1
    assert r[("A_to_B", A[1])] == (b[0], ["id", "value"])
    assert r[("A_to_B", A[2])] == (b[2], ["value"])
    assert r[("B_to_A", b[0])] == (A[0], ["name"])
    assert r[("B_to_A", b[1])] == (A[1], ["id", "value"])
    assert r[("B_to_A", b[2])] == (A[2], ["value"])


def test_every_row_gets_a_partner(spark):
    a = [(1, "a", 3.0), (4, "b", 4.0)]
    b = [(1, "a", 3.5), (4, "b", 4.5), (3, "c", 5.5)]
    r = report(spark, a, b)
    assert r[("A_to_B", a[0])] == (b[0], ["value"])
    assert r[("A_to_B", a[1])] == (b[1], ["value"])
    # b3 differs from both A rows in every cell; it still gets the smaller one, a1
    assert r[("B_to_A", b[2])] == (a[0], ["id", "name", "value"])


def test_identical_sides_have_no_records(spark):
    assert report(spark, A, A) == {}


def test_null_cells_are_reported_as_null(spark):
    c = compare(spark.createDataFrame([(1, "x", 1.0)], SCHEMA), spark.createDataFrame([(1, None, 1.0)], SCHEMA))
    r = change_report_of(c).where("direction = 'A_to_B'").first()
    assert [(d.columnName, list(d.values)) for d in r.diffs] == [("name", ["x", None])]


def brute_force(left, right):
    def dist(x, y):
        return sum(0 if (u == v or (u != u and v != v)) else 1 for u, v in zip(x, y))

    def key(row):
        # ascending, NULLs first, as Spark orders rows
        return tuple((v is not None, v) for v in row)

    out = {}
    for x in left:
        best = min(right, key=lambda y: (dist(x, y), key(y)))
        out[x] = (best, dist(x, best))
    return out


@pytest.mark.parametrize("seed,rare,most_common", [(1, 1, 10), (2, 32, 10), (3, 10**6, 10), (4, 1, 2), (5, 12, 0)])
def test_nearest_equals_brute_force(spark, seed, rare, most_common):
    rnd = random.Random(seed)
    # small value ranges make ties, NULLs and repeated cells common
    vals = [None, 0, 1, 2]
    width = 5
    rows = list({tuple(rnd.choice(vals) for _ in range(width)) for _ in range(80)})
    left, right = rows[:30], rows[30:]
    schema = ", ".join(f"c{i} int" for i in range(width))
    names = [f"c{i}" for i in range(width)]
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    def row_set(data):
        df = spark.createDataFrame(data, schema)
        return matching.RowSet(df.withColumn("_id", F.to_json(F.struct(*names))), names,
                               [T.IntegerType()] * width)

    got = nearest(row_set(left), row_set(right), rare, most_common).collect()
    expected = brute_force(left, right)
    assert len(got) == len(left)
    for r in got:
        lrow = tuple(r[f"left_{n}"] for n in names)
        rrow = tuple(r[f"right_{n}"] for n in names)
        assert (rrow, r.distance) == expected[lrow]


def test_nearest_with_hot_cells_equals_brute_force(spark):
    # one column holds a single value in most rows and another a handful, like a currency
    # and a branch; the other columns are nearly unique, so most rows share only hot cells
    rnd = random.Random(9)
    width = 7

    def row():
        return (rnd.choice([1] * 9 + [2]), rnd.choice([None, 1, 2, 3]), rnd.randrange(40),
                rnd.randrange(40), rnd.randrange(60), rnd.choice([None] + list(range(30))), rnd.randrange(5))

    rows = list({row() for _ in range(220)})
    left, right = rows[:90], rows[90:]
    schema = ", ".join(f"c{i} int" for i in range(width))
    names = [f"c{i}" for i in range(width)]
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    def row_set(data):
        df = spark.createDataFrame(data, schema)
        return matching.RowSet(df.withColumn("_id", F.to_json(F.struct(*names))), names,
                               [T.IntegerType()] * width)

    expected = brute_force(left, right)
    got = nearest(row_set(left), row_set(right), rare=4).collect()
    assert len(got) == len(left)
    for r in got:
        lrow = tuple(r[f"left_{n}"] for n in names)
        assert (tuple(r[f"right_{n}"] for n in names), r.distance) == expected[lrow]


def test_bounded_pairs_equal_all_close_pairs(spark):
    rnd = random.Random(5)
    rows = list({tuple(rnd.choice([None, 0, 1]) for _ in range(4)) for _ in range(60)})
    left, right = rows[:25], rows[25:]
    schema = ", ".join(f"c{i} int" for i in range(4))
    from pyspark.sql import types as T

    c = compare(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema))
    ls, rs = surplus_row_set(c, "A"), surplus_row_set(c, "B")
    got = {(tuple(r[f"left_c{i}"] for i in range(4)), tuple(r[f"right_c{i}"] for i in range(4)))
           for r in matching.bounded_pairs(ls, rs, 2).collect()}
    expected = {(x, y) for x, y in itertools.product(left, right)
                if sum(u != v for u, v in zip(x, y)) <= 2}
    assert got == expected
    assert matching.all_pairs(ls, rs).count() == len(left) * len(right)
    assert ls.types == [T.IntegerType()] * 4


def test_all_pairs_run_in_few_tasks(spark):
    names = ["n"]
    types = [spark.range(1).schema["id"].dataType]

    def row_set(first):
        rows = spark.range(first, first + 200, 1, 100).selectExpr("id AS n", "CAST(id AS string) AS _id")
        return matching.RowSet(rows, names, types)

    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        pairs = matching.all_pairs(row_set(0), row_set(100))
        assert pairs.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism * 100
        assert pairs.count() == 200 * 200 and pairs.where("distance = 0").count() == 100
    finally:
        spark.conf.set(threshold, before)


def test_candidates_grow_in_line_with_the_tables(spark):
    from pyspark.sql import functions as F

    def candidates(n):
        # a tenth of the rows has no partner by number; all share a currency and one of seven branches
        def rows(row_id, first):
            number = F.col("id") + first
            cells = F.array(F.concat(F.lit("n"), number), F.lit("EUR"), F.concat(F.lit("b"), number % 7))
            return spark.range(n).select(F.lit(0).alias("_part"), F.col("id").alias(row_id), cells.alias("_codes"))

        left, right = rows("_lid", 0), rows("_rank", n // 10)
        return rare_candidates(left, right, common_cells(right, 32)).count()

    assert candidates(1000) == 900 and candidates(10_000) == 9000
