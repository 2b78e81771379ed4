"""Column exclusion, layout alignment and row fingerprints."""

from __future__ import annotations

import pytest

from tablediff.functions.cells import fingerprint
from tablediff.operators.columns import align, exclude_columns, quoted, schema_report

ROWS = [(1, "one", "xx"), (2, "two", "xy"), (3, "two", "xy"), (4, "one", "xy")]


@pytest.mark.parametrize("names,left", [
    (["id"], ["value", "code"]),
    (["id", "code"], ["value"]),
    (["type", "name"], ["id", "value", "code"]),
    (["type", "id", "name", "value"], ["code"]),
    ([], ["id", "value", "code"]),
    (["ID"], ["id", "value", "code"]),
])
def test_exclusion(spark, names, left):
    df = spark.createDataFrame(ROWS, "id int, value string, code string")
    out, unmatched = exclude_columns(df, names)
    assert out.columns == left
    assert out.count() == 4
    assert unmatched == [n for n in names if n not in df.columns]


def test_exclusion_of_every_column_and_of_an_empty_table(spark):
    df = spark.createDataFrame(ROWS, "id int, value string, code string")
    out, _ = exclude_columns(df, ["id", "value", "code"])
    assert out.columns == [] and out.count() == 4
    empty = spark.range(0).select()
    out, unmatched = exclude_columns(empty, ["type", "id", "name", "value"])
    assert out.columns == [] and len(unmatched) == 4


def test_fingerprints_equal_for_equal_rows_and_differ_otherwise(spark):
    schema = "id int, value string"
    a = spark.createDataFrame([(1, "one"), (2, "two"), (1, "one")], schema)
    b = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (4, "four")], schema)

    def fps(df):
        cells = [(quoted(f.name), f.dataType) for f in df.schema.fields]
        return [r[0] for r in df.select(fingerprint(cells)).collect()]

    fa, fb = fps(a), fps(b)
    assert fa[0] == fa[2] == fb[0] and fa[1] == fb[1]
    assert len(set(fb)) == 4
    tricky = spark.createDataFrame([(None, "a"), ("a", None), ("null", None), (None, None), ("", "")],
                                   "x string, y string")
    assert len(set(fps(tricky))) == 5
    lists = spark.createDataFrame([(["a, b"],), (["a", "b"],), ([None],), ([],), (None,)], "v array<string>")
    assert len(set(fps(lists))) == 5
    floats = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (float("nan"),)], "v double")
    f = fps(floats)
    assert f[0] == f[1] and f[2] == f[3] and f[0] != f[2]


def test_alignment_reports_layout_changes(spark):
    a = spark.createDataFrame([], "account_no bigint, holder string, segment string, limit_ int, branch string")
    b = spark.createDataFrame([], "account_no bigint, holder string, branch string, kind string, limit_ string")
    layout = align(a, b, by="name")
    assert layout.names == ["account_no", "holder", "limit_", "branch"]
    assert layout.only_a == ["segment"] and layout.only_b == ["kind"] and layout.retyped == ["limit_"]
    report = {r.column_name: r for r in schema_report(spark, a, b).collect()}
    assert report["segment"].status == "only_a" and report["kind"].status == "only_b"
    assert report["limit_"].status == "retyped" and report["branch"].status == "moved"
    assert report["account_no"].status == "same" and report["branch"].position_b == 3
