"""Bag differences, common rows and metrics of the tally, against hand-worked cases."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from tablediff import compare
from tablediff.operators.tally import compare_buckets

SCHEMA = "id int, value string"


def diff(spark, a, b, schema=SCHEMA, schema_b=None, **kw):
    c = compare(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema_b or schema), **kw)
    return c


@pytest.mark.parametrize("a,b,surplus_a,surplus_b", [
    ([(1, "one"), (2, "two")], [(1, "one"), (2, "three"), (3, "two")], 1, 2),
    ([(1, "one"), (2, "two")], [(1, "one"), (2, "two")], 0, 0),
    ([(2, "two"), (1, "one")], [(1, "one"), (2, "two")], 0, 0),
    ([(1, "one")] * 2 + [(2, "two")], [(1, "one"), (2, "two")], 1, 0),
    ([(1, "one")] * 3 + [(2, "two")], [(1, "one"), (2, "two")], 2, 0),
    ([(1, "one")] * 2 + [(2, "two")], [(1, "one")] * 3 + [(2, "two")], 0, 1),
])
def test_bag_difference(spark, a, b, surplus_a, surplus_b):
    c = diff(spark, a, b)
    assert c.surplus_rows("A").count() == surplus_a
    assert c.surplus_rows("B").count() == surplus_b
    expected_a = Counter(a) - Counter(b)
    assert Counter(tuple(r) for r in c.surplus_rows("A").collect()) == expected_a


def test_other_types_compare_as_text(spark):
    c = diff(spark, [(1, "one"), (2, "two")], [("12af", 1003), ("12qw", 3004), ("123q", 3456)],
             schema_b="id string, value int")
    assert c.surplus_rows("A").count() == 2 and c.surplus_rows("B").count() == 3
    # each side keeps its own types
    assert dict(c.surplus_rows("B").dtypes)["value"] == "int"


def test_mixed_types_equal_as_text_and_lossy_widening_differs(spark):
    c = diff(spark, [(1,)], [("1",)], schema="x int", schema_b="x string")
    assert c.counts().first().same == 1
    c = diff(spark, [(2**53 + 1,)], [(float(2**53),)], schema="x long", schema_b="x double")
    assert c.counts().first().same == 0


def counts(c):
    return c.counts().first().asDict()


def test_metrics_of_changed_case(spark):
    m = counts(diff(spark, [(1, "one"), (2, "two")], [(1, "one"), (2, "three"), (3, "two")]))
    assert (m["rows_a"], m["columns_a"], m["surplus_a"], m["distinct_a"]) == (2, 2, 1, 2)
    assert (m["rows_b"], m["columns_b"], m["surplus_b"], m["distinct_b"]) == (3, 2, 2, 3)
    assert m["same"] == 1 and m["same_percent"] == 50.0


def test_metrics_with_copies(spark):
    m = counts(diff(spark, [(1, "one")] * 2 + [(2, "two")], [(1, "one")] * 3 + [(2, "two")]))
    assert (m["rows_a"], m["surplus_a"], m["distinct_a"]) == (3, 0, 2)
    assert (m["rows_b"], m["surplus_b"], m["distinct_b"]) == (4, 1, 2)
    assert m["same"] == 3 and m["same_percent"] == 100.0


def test_metrics_with_exclusion(spark):
    c = diff(spark, [(1, "one"), (2, "two")], [(1, "one"), (2, "three"), (3, "two")], exclude=["id"])
    m = counts(c)
    assert (m["rows_a"], m["columns_a"], m["surplus_a"], m["distinct_a"]) == (2, 1, 0, 2)
    assert (m["rows_b"], m["surplus_b"], m["distinct_b"]) == (3, 1, 3)
    assert m["same_percent"] == 100.0 and c.excluded == ["id"]


@pytest.mark.parametrize("same,rows,percent", [(53, 100, 53.0), (2, 3, 66.66), (0, 0, None)])
def test_percent_is_floored(spark, same, rows, percent):
    a = [(i,) for i in range(rows)]
    b = [(i,) for i in range(same)]
    assert counts(diff(spark, a, b, schema="x int"))["same_percent"] == percent


@pytest.mark.parametrize("a,b,schema", [
    ([(1, "23")], [(12, "3")], SCHEMA),
    ([(None,)], [("null",)], "v string"),
    ([(None,)], [("",)], "v string"),
    ([(None,)], [("N",)], "v string"),
    ([(None, "a")], [("a", None)], "x string, y string"),
    ([("Aa",)], [("BB",)], "v string"),
    ([(["a, b"],)], [(["a", "b"],)], "v array<string>"),
    ([(" a",)], [("a",)], "v string"),
])
def test_rows_that_differ(spark, a, b, schema):
    m = counts(diff(spark, a, b, schema=schema))
    assert m["same"] == 0 and m["surplus_a"] == 1 and m["surplus_b"] == 1
    for strategy in ("fingerprint",):
        assert counts(diff(spark, a, b, schema=schema, strategy=strategy))["same"] == 0


def test_timestamps_one_microsecond_apart_differ(spark):
    def ts(text):
        return spark.createDataFrame([(text,)], "v string").select(F.col("v").cast("timestamp_ntz").alias("v"))

    m = compare(ts("2026-01-01 10:00:00.000001"), ts("2026-01-01 10:00:00")).counts().first()
    assert m.same == 0 and m.surplus_a == 1
    assert compare(ts("2026-01-01 10:00:00.5"), ts("2026-01-01 10:00:00.500000")).counts().first().same == 1


@pytest.mark.parametrize("a,b,schema", [
    ([(float("nan"),)], [(float("nan"),)], "v double"),
    ([(-0.0,)], [(0.0,)], "v double"),
    ([({"x": 1, "y": 2},)], [({"y": 2, "x": 1},)], "v map<string,int>"),
    ([(bytearray(b"ab"),)], [(bytearray(b"ab"),)], "v binary"),
    ([((1, None),)], [((1, None),)], "v struct<a:int,b:string>"),
])
def test_rows_that_match(spark, a, b, schema):
    for strategy in ("values", "fingerprint"):
        m = counts(diff(spark, a, b, schema=schema, strategy=strategy))
        assert m["same"] == 1 and m["surplus_a"] == 0 and m["surplus_b"] == 0


def test_negative_zero_kept_in_output(spark):
    c = diff(spark, [(-0.0, "x")], [(0.0, "y")], schema="v double, w string")
    v = c.surplus_rows("A").first().v
    assert v == 0.0 and str(v) == "-0.0"


def test_unequal_widths_never_match(spark):
    a = spark.createDataFrame([(1, "a")], "x int, y string")
    b = spark.createDataFrame([(1, "a", "")], "x int, y string, z string")
    m = compare(a, b).counts().first()
    assert m.same == 0 and m.surplus_a == 1 and m.surplus_b == 1
    assert compare(a, b, by="name").counts().first().same == 1


def test_common_rows_take_the_smaller_count(spark):
    c = diff(spark, [(1, "x")] * 2 + [(2, "y")], [(1, "x")] * 3)
    assert rows_of(c.common_rows()) == [(1, "x"), (1, "x")]


def test_awkward_column_names(spark):
    schema = "`a.b` int, `a b` string, count_a int, _ca int"
    c = diff(spark, [(1, "x", 2, 3)], [(1, "x", 2, 4)], schema=schema)
    assert c.diff_rows().columns == ["side", "a.b", "a b", "count_a", "_ca"]
    assert c.diff_rows().count() == 2


def test_random_bags_against_counter(spark):
    rnd = random.Random(7)
    values = [None, "a", "b", "", " a"]
    a = [(rnd.choice([None, 1, 2]), rnd.choice(values)) for _ in range(120)]
    b = [(rnd.choice([None, 1, 2, 3]), rnd.choice(values)) for _ in range(90)]
    ca, cb = Counter(a), Counter(b)
    for strategy in ("values", "fingerprint"):
        c = diff(spark, a, b, schema="x int, y string", strategy=strategy)
        assert Counter(tuple(r) for r in c.surplus_rows("A").collect()) == ca - cb
        assert Counter(tuple(r) for r in c.surplus_rows("B").collect()) == cb - ca
        m = counts(c)
        assert m["rows_a"] == m["same"] + m["surplus_a"] and m["rows_b"] == m["same"] + m["surplus_b"]
        assert m["distinct_a"] == len(ca) and m["distinct_b"] == len(cb)
    # swapping the inputs swaps the sides; repartitioning changes nothing
    swapped = diff(spark, b, a, schema="x int, y string")
    assert Counter(tuple(r) for r in swapped.surplus_rows("B").collect()) == ca - cb
    dfa = spark.createDataFrame(a, "x int, y string").repartition(5)
    dfb = spark.createDataFrame(b, "x int, y string").repartition(3)
    assert Counter(tuple(r) for r in compare(dfa, dfb).surplus_rows("A").collect()) == ca - cb


def test_heavy_copies_are_expanded_in_chunks(spark, monkeypatch):
    from tablediff.operators import tally

    monkeypatch.setattr(tally, "COPY_CHUNK", 7)
    c = diff(spark, [(1, "x")] * 30 + [(2, "y")] * 3, [(1, "x")] * 2)
    out = Counter(tuple(r) for r in c.surplus_rows("A").collect())
    assert out == Counter({(1, "x"): 28, (2, "y"): 3})


def test_empty_inputs(spark):
    c = diff(spark, [], [])
    m = counts(c)
    assert m["rows_a"] == 0 and m["same"] == 0 and m["same_percent"] is None
    assert c.diff_rows().count() == 0


def test_tally_plan_has_one_shuffle_and_no_python(spark):
    a = spark.createDataFrame([(1, "x")], SCHEMA)
    c = compare(a, a)
    plan = c.counts()._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_fingerprint_surplus_agrees_with_values(spark):
    a = [(1, "one"), (2, "two"), (2, "two")]
    b = [(1, "one"), (3, "x")]
    fv = rows_of(diff(spark, a, b).fingerprint_surplus())
    ff = rows_of(diff(spark, a, b, strategy="fingerprint").fingerprint_surplus())
    assert fv == ff and len(fv) == 2
    assert {(r[1], r[2]) for r in fv} == {(2, 0), (0, 1)}


def test_unshared_value_rows(spark):
    a = [("Alice", "29"), ("Bob", "31"), ("Cathy", "22"), ("David", "35")]
    b = [("Alice", "40"), ("Bob", "31"), ("Catherine", "22"), ("David", "35")]
    c = diff(spark, a, b, schema="name string, age string")
    assert rows_of(c.common_rows()) == [("Bob", "31"), ("David", "35")]
    assert rows_of(c.unshared_value_rows()) == [("Alice", "29"), ("Cathy", "22")]


def test_copies_of_rows(spark):
    c = diff(spark, [(1, "x")] * 2, [(1, "x")] * 3 + [(2, "y")])
    got = rows_of(c.copies().where(F.col("copies_a") != F.col("copies_b")))
    assert got == [(1, "x", 2, 3), (2, "y", 0, 1)]


def test_counts_under_exclusions_equal_separate_comparisons(spark):
    from tablediff.operators.tally import counts_under_exclusions

    schema = "id int, v string, run string"
    a = spark.createDataFrame([(1, "x", "r1"), (2, "y", "r1"), (2, "y", "r1"), (3, None, "r1")], schema)
    b = spark.createDataFrame([(1, "x", "r2"), (2, "z", "r2"), (3, None, "r2")], schema)
    lists = [[], ["run"], ["run", "v"], ["missing"]]
    got = {r.list_index: r.asDict() for r in counts_under_exclusions(a, b, lists).collect()}
    for i, names in enumerate(lists):
        exp = compare(a, b, exclude=names).counts().first().asDict()
        for k in ("rows_a", "rows_b", "distinct_a", "distinct_b", "surplus_a", "surplus_b", "same", "same_percent"):
            assert got[i][k] == exp[k], (names, k)


def test_diff_rows_read_one_tally(spark, tables):
    from tablediff.plans import ledger

    df = ledger.diff_rows(spark, tables["sf0.001"])
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # both directions come from one grouped count: two scans, one shuffle of the tally
    assert final.count("FileScan parquet") == 2
    assert final.count("ShuffleQueryStage") == 1
    # excluded columns never leave the Parquet reader
    assert "run_id" not in final and "loaded_at" not in final


def test_unshared_value_rows_against_python(spark):
    rnd = random.Random(3)
    # a spread of values so that some rows share no cell with any common row
    a = [(rnd.randrange(30), rnd.choice([None, "x", "y", "z", "w"]), rnd.randrange(20)) for _ in range(60)]
    b = [(rnd.randrange(30), rnd.choice([None, "x", "y"]), rnd.randrange(20)) for _ in range(60)] + a[:5]
    common = set(a) & set(b)
    seen = [{r[i] for r in common} for i in range(3)]
    expected = sorted((r for r in a if all(r[i] not in seen[i] for i in range(3))), key=repr)
    c = compare(spark.createDataFrame(a, "x int, y string, z int"), spark.createDataFrame(b, "x int, y string, z int"))
    got = sorted((tuple(r) for r in c.unshared_value_rows().collect()), key=repr)
    assert got == expected and len(expected) > 0


def test_unequal_buckets_hold_all_differences(spark):
    schema = "day string, id int, x double"
    a = [("mon", 1, 0.0), ("mon", 1, 0.0), ("tue", 2, float("nan")), (None, 3, None), (None, 3, None), ("thu", 5, 1.0)]
    b = [("mon", 1, -0.0), ("mon", 1, 0.0), ("tue", 2, float("nan")), (None, 3, None), ("wed", 4, 1.0), ("thu", 6, 1.0)]
    x, y = spark.createDataFrame(a, schema), spark.createDataFrame(b, schema)
    found = compare_buckets(x, y, "day")
    assert rows_of(found.diff_rows()) == rows_of(compare(x, y).diff_rows())
    assert sorted(r.day or "" for r in found.a.collect()) == ["", "", "thu"]  # equal days are left out
    assert rows_of(compare_buckets(x, y, "id", exclude=["day"]).diff_rows()) == rows_of(compare(x, y, exclude=["day"]).diff_rows())


def test_rows_without_any_shared_value(spark):
    columns = [f"c{i}" for i in range(10)]
    rows = lambda *found: spark.createDataFrame(found, ", ".join(f"{c} string" for c in columns))
    common, alone = tuple("abcdefghij"), tuple("ABCDEFGHIJ")
    nearly = alone[:9] + ("j",)
    a, b = rows(common, alone, alone, nearly, (None,) * 10), rows(common, tuple("0123456789"))
    assert rows_of(compare(a, b).unshared_value_rows()) == sorted([alone, alone, (None,) * 10], key=repr)
    with_null = common[:9] + (None,)
    assert rows_of(compare(a.union(rows(with_null)), b.union(rows(with_null))).unshared_value_rows()) == [alone, alone]
    assert rows_of(compare(a, a).unshared_value_rows()) == []
