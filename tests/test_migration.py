"""Totals, column mapping, agreed changes, traced changes and suites against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from tablediff.operators import agreed
from tablediff.operators.mapping import map_columns
from tablediff.operators.tally import compare
from tablediff.operators.totals import control_totals
from tablediff.plans.job import read_differences, run_comparison
from tablediff.plans.migration import trace_changes
from tablediff.plans.suite import run_suite

SCHEMA = "currency string, account int, amount decimal(18,2)"
D = Decimal
A = [("EUR", 1, D("1.10")), ("EUR", 1, D("1.10")), (None, 1, D("5")), ("EUR", None, D("2")), (None, None, D("3")), ("eur ", 2, None), ("GBP", 3, D("1"))]
B = [("EUR", 1, D("2.20")), (None, 1, D("5")), ("EUR", None, D("2")), (None, None, D("4")), ("USD", 9, D("7")), ("GBP", 3, D("1"))]
LEVELS = {"currency": ["currency"], "account": ["currency", "account"], "all": []}


def plain_totals(a, b):
    found = set()
    for level, columns in LEVELS.items():
        groups = defaultdict(lambda: [0, 0, D(0), D(0)])
        for side, rows in enumerate((a, b)):
            for currency, account, amount in rows:
                g = groups[currency if "currency" in columns else None, account if "account" in columns else None]
                g[side] += 1
                g[2 + side] += amount or 0
        found |= {(level, *key, m, n, x, y, y - x) for key, (m, n, x, y) in groups.items() if m != n or x != y}
    return found


def test_totals_tell_null_groups_from_unused_levels(spark):
    a, b = (spark.createDataFrame(rows, SCHEMA) for rows in (A, B))
    assert set(map(tuple, control_totals(a, b, LEVELS, "amount").collect())) == plain_totals(A, B)
    swapped = {(*r[:3], r.rows_b, r.rows_a, r.amount_b, r.amount_a, -r.amount_gap) for r in control_totals(b, a, LEVELS, "amount").collect()}
    assert swapped == plain_totals(A, B)
    assert control_totals(a, a, LEVELS, "amount").isEmpty()


def test_columns_are_mapped_by_the_values_they_share(spark):
    long = "x" * 100
    a = [(1, "a", None, long), (2, "a", None, "b"), (2, None, None, long)]
    b = [("2", long, "a", "1"), ("2", "b", "A", "2"), ("9", long + "y", "a", "2")]
    got = map_columns(spark.createDataFrame(a, "id int, name string, nothing string, memo string"), spark.createDataFrame(b, "code string, memo string, Name string, id string"))
    want = {}
    for i, name in enumerate(("id", "name", "nothing", "memo")):
        own = Counter(str(r[i]) for r in a if r[i] is not None)
        shared = [(sum((own & Counter(r[k] for r in b if r[k] is not None)).values()), -k, other) for k, other in enumerate(("code", "memo", "Name", "id"))]
        n, _, other = max(shared)
        want[name] = (other if n else None, n, n * 10000 // own.total() / 100 if own else None, other != name if n else None)
    assert {r.column_a: tuple(r[1:]) for r in got.collect()} == want


def test_agreed_changes_equal_changes_made_beforehand(spark):
    rows = spark.sql("select * from values (' b1 ', timestamp_ntz'1969-12-31 23:59:59.123456', array('b', null, 'a'), 0.0d), ('é1', null, null, double('nan')), ('B1', timestamp_ntz'2026-01-01 00:00:00.001', array(), -0.0d) as t(code, at, tags, x)")
    other = spark.sql("select * from values ('B1', timestamp_ntz'1969-12-31 23:59:59.123', array(null, 'a', 'b'), -0.0d), ('É1', null, null, double('nan')), ('B1\t', timestamp_ntz'2026-01-01 00:00:00.001', array(), 0.0d) as t(code, at, tags, x)")
    rules = {"code": lambda c: agreed.ascii_upper(agreed.trimmed(c)), "at": agreed.to_millisecond, "tags": agreed.sorted_items}
    changed = [df.withColumns({c: rule(F.col(c)) for c, rule in rules.items()}) for df in (rows, other)]
    after = agreed.after_rules(compare(rows, other), rules)
    assert rows_of(after.diff_rows()) == rows_of(compare(*changed).diff_rows()) and after.diff_rows().count() == 4
    assert after.counts().first().surplus_a == 2
    with pytest.raises(ValueError, match="type"):
        agreed.after_rules(compare(rows, other), {"x": lambda c: c.cast("string")})


def test_changes_lead_to_their_stored_rows(spark, tmp_path):
    a, b, out = (str(tmp_path / n) for n in ("a", "b", "out"))
    spark.createDataFrame([(1, "x", "y")] * 3 + [(2, "q", "y"), (5, "same", "")], "id int, s string, t string").write.parquet(a)
    spark.createDataFrame([(1, "x", "z"), (1, "x", "y"), (5, "same", "")], "id int, s string, t string").write.parquet(b)
    for k, form in enumerate(("parquet", "csv")):
        run_comparison(spark, a, b, out + form, diff="Row", fingerprints=True, out_format=form)
        if form == "parquet":
            assert "row_fingerprint" in read_differences(spark, out + form).columns
            assert rows_of(trace_changes(spark, out + form, "id")) == rows_of(spark.createDataFrame(
                [("A_to_B", 1, 1, 2, 1, 1), ("A_to_B", 2, 1, 1, 1, 3), ("B_to_A", 1, 1, 1, 2, 1)], "d string, a int, b int, c long, e long, f int"))
    run_comparison(spark, a, a, out + "equal", diff="Row", fingerprints=True)
    assert trace_changes(spark, out + "equal", "id").isEmpty()


def test_a_failing_pair_leaves_the_others_alone(spark, tmp_path):
    a, b = (str(tmp_path / n) for n in ("a", "b"))
    spark.range(3).write.parquet(a)
    spark.range(4).selectExpr("cast(id as string) as id", "1 as more").write.parquet(b)
    pairs = {"same": (a, a), "other": (a, b), "gone": (a, a + "-gone"), "apart": (a, b)}
    ended = run_suite(spark, pairs, str(tmp_path / "out"), by="name")
    assert {k: v.status for k, v in ended.items()} == {"same": "equal", "other": "different", "gone": "failed", "apart": "different"}
    assert ended["other"].result.counts["surplus_b"] == 1 and "does not exist" in str(ended["gone"].error)
    assert {p.name for p in (tmp_path / "out" / "other").iterdir()} >= {"metrics.json", "layout.json", "inputA_differences"}
    assert not (tmp_path / "out" / "gone").exists()
