"""The whole job: outputs, formats, the analysis gate, validation and restart."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from tablediff.plans.job import analysis_status, read_differences, run_comparison
from tablediff.sources import sinks

SCHEMA = "Name string, Age int, City string"
SHARED = [("Anna", 31, "Vienna"), ("Tom", 45, "Oslo"), ("Tom", 45, "Oslo")]
ONLY_A = [("Lisa", 27, "Madrid"), ("Luck", 33, "Geneve"), ("Marco", 47, "Rome")]
ONLY_B = [("Lisa", 20, "Madrid"), ("Luck", 30, "New York"), ("Marco", 47, "Geneve")]


@pytest.fixture()
def inputs(spark, tmp_path):
    a, b = str(tmp_path / "namesA.parquet"), str(tmp_path / "namesB.parquet")
    spark.createDataFrame(SHARED + ONLY_A, SCHEMA).write.parquet(a)
    spark.createDataFrame(SHARED + ONLY_B, SCHEMA).write.parquet(b)
    return a, b, str(tmp_path)


def test_default_run(spark, inputs):
    a, b, tmp = inputs
    out = os.path.join(tmp, "out")
    result = run_comparison(spark, a, b, out)
    assert result.status == "not_requested"
    got = read_differences(spark, out)
    assert rows_of(got.where("side = 'A'").drop("side")) == sorted(ONLY_A)
    assert rows_of(got.where("side = 'B'").drop("side")) == sorted(ONLY_B)
    m = sinks.read_metrics(spark, os.path.join(out, "metrics.json")).first()
    assert (m.a_row_count, m.a_column_count, m.a_not_present, m.a_unique_rows) == (6, 3, 3, 5)
    assert (m.same_count, m.same_percent, m.excluded_columns) == (3, 50.0, "")
    raw = open([os.path.join(out, "metrics.json", f) for f in os.listdir(os.path.join(out, "metrics.json"))
                if f.endswith(".json")][0]).read()
    obj = json.loads(raw)
    assert list(obj) == ["A", "B", "general"]
    assert list(obj["A"]) == sinks.METRICS_KEYS["A"] and list(obj["general"]) == sinks.METRICS_KEYS["general"]
    assert not os.path.exists(os.path.join(out, "A_to_B_changes.json"))


def test_run_with_analysis_and_csv(spark, inputs):
    a, b, tmp = inputs
    out = os.path.join(tmp, "out")
    result = run_comparison(spark, a, b, out, out_format="csv", diff="Row")
    assert result.status == "run"
    got = read_differences(spark, out, "csv")
    assert rows_of(got.where("side = 'B'").drop("side")) == sorted(ONLY_B)
    changes = sinks.read_changes(spark, os.path.join(out, "A_to_B_changes.json"))
    recs = {tuple(d.columnName for d in r.diffs) for r in changes.collect()}
    assert recs == {("Age",), ("Age", "City"), ("City",)}
    assert changes.count() == 3 and sinks.read_changes(spark, os.path.join(out, "B_to_A_changes.json")).count() == 3


def test_validation_names_the_path(spark, inputs, tmp_path):
    a, b, tmp = inputs
    with pytest.raises(ValueError, match="missing"):
        run_comparison(spark, os.path.join(tmp, "missing"), b, os.path.join(tmp, "o1"))
    with pytest.raises(ValueError, match="nope"):
        run_comparison(spark, a, os.path.join(tmp, "nope"), os.path.join(tmp, "o2"))
    with pytest.raises(ValueError, match="already exists"):
        run_comparison(spark, a, b, tmp)


def test_restart_reuses_finished_parts(spark, inputs):
    a, b, tmp = inputs
    out = os.path.join(tmp, "out")
    first = run_comparison(spark, a, b, out, stop_after="inputB_differences")
    assert first.status == "stopped" and not os.path.exists(out)
    second = run_comparison(spark, a, b, out)
    assert second.reused_parts == ["inputA_differences", "inputB_differences"]
    assert read_differences(spark, out).count() == 6


@pytest.mark.parametrize("sa,sb,requested,status", [
    (200, 200, True, "run"), (201, 1, True, "over_threshold"), (0, 5, True, "empty"),
    (5, 5, False, "not_requested"), (0, 0, False, "empty"),
])
def test_gate_order(sa, sb, requested, status):
    assert analysis_status(sa, sb, requested, 200) == status


def test_csv_round_trip_keeps_every_detail(spark, tmp_path):
    # made-up rows with awkward text, floats, times, lists and structs
    rows = [(" a", 1.5, ["x", None], ("n", None), "2026-01-01 10:00:00.123456"),
            ("a\t", float("nan"), [], None, "2026-01-01 10:00:00.000001"),
            ("", -0.0, None, (None, None), "2026-01-01 10:00:00"),
            (None, 1e7, ["a, b"], ('q,"x"', "i"), "2026-01-01 10:00:00.5"),
            ('line\nbreak "q"', None, [""], ("", ""), "2026-01-01 10:00:00"),
            ("\u0000", 2.0, None, None, "2026-01-01 10:00:00")]
    df = spark.createDataFrame(rows, "s string, d double, tags array<string>, cp struct<name:string,iban:string>, t string")
    df = df.withColumn("t", F.col("t").cast("timestamp_ntz"))
    path = str(tmp_path / "csv")
    sinks.write_csv_lossless(spark, df, path)
    back = sinks.read_csv_lossless(spark, path)
    assert back.schema == df.schema
    assert rows_of(back) == rows_of(df)
    assert [str(r.d) for r in back.where("s = ''").collect()] == ["-0.0"]


@pytest.mark.parametrize("out_format", ["parquet", "csv"])
def test_side_without_surplus_still_has_a_folder(spark, tmp_path, out_format):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    spark.createDataFrame(SHARED, SCHEMA).write.parquet(a)
    spark.createDataFrame(SHARED + ONLY_B, SCHEMA).write.parquet(b)
    out = str(tmp_path / "out")
    result = run_comparison(spark, a, b, out, out_format=out_format, diff="Row")
    assert result.status == "empty"
    got = read_differences(spark, out, out_format)
    assert got.where("side = 'A'").count() == 0
    assert rows_of(got.where("side = 'B'").drop("side")) == sorted(ONLY_B)
    assert dict(got.dtypes)["Age"] == "int"


def test_counts_observed_while_writing_equal_a_separate_count(spark, inputs):
    from tablediff import compare

    a, b, tmp = inputs
    result = run_comparison(spark, a, b, os.path.join(tmp, "out"))
    exact = compare(spark.read.parquet(a), spark.read.parquet(b)).counts().first().asDict()
    assert result.counts == exact
