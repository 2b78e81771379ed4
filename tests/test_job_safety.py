"""Outputs that must survive restarts, odd layouts and every value that CSV can hold."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tablediff.functions.cells import display_text
from tablediff.plans.command_line import launch
from tablediff.plans.daily_results import read_results, upsert
from tablediff.plans.job import read_differences, run_comparison
from tablediff.sources import sinks


@pytest.fixture()
def inputs(spark, tmp_path):
    spark.range(10).withColumn("x", F.lit("a")).write.parquet(str(tmp_path / "a"))
    spark.range(5, 12).withColumn("x", F.lit("a")).write.parquet(str(tmp_path / "b"))
    return str(tmp_path / "a"), str(tmp_path / "b"), str(tmp_path / "out")


@pytest.mark.parametrize("out_format", ["parquet", "csv"])
def test_changed_input_starts_afresh(spark, inputs, out_format):
    a, b, out = inputs
    assert run_comparison(spark, a, b, out, out_format=out_format, stop_after="inputA_differences").status == "stopped"
    spark.range(9, 10).withColumn("x", F.lit("a")).write.mode("overwrite").parquet(a)
    result = run_comparison(spark, a, b, out, out_format=out_format)
    assert result.reused_parts == [] and result.counts["surplus_a"] == 0
    assert sorted(r.id for r in read_differences(spark, out, out_format).collect()) == [5, 6, 7, 8, 10, 11]


def test_excluding_every_column_is_an_error(spark, inputs):
    with pytest.raises(ValueError, match="every column is excluded"):
        run_comparison(spark, *inputs, exclude=["id", "x"])


def test_launches_end_with_their_outcome(spark, inputs, tmp_path):
    a, b, out = inputs
    args = ["--inputA", a, "--inputB", b, "-o", out]
    assert launch(spark, [*args, "-f", "json"]).outcome == "invalid arguments"
    assert launch(spark, [*args[:3], b + "x", *args[4:]]).outcome == "input missing"
    assert sorted(os.listdir(tmp_path)) == sorted(os.path.basename(p) for p in (a, b))
    # names are taken as written: " x" is no column
    done = launch(spark, [*args, "-e", " x", "-d", "Row"])
    assert (done.outcome, done.result.status) == ("done", "run") and done.result.comparison.layout.names == ["id", "x"]
    assert launch(spark, args).outcome == "output exists"


def test_launches_analyse_no_more_rows_than_the_setting(spark, inputs):
    a, b, out = inputs
    spark.conf.set("spark.tablediff.threshold", "1")
    try:
        assert launch(spark, ["--inputA", a, "--inputB", b, "-o", out, "-d", "Row"]).result.status == "over_threshold"
    finally:
        spark.conf.unset("spark.tablediff.threshold")


def test_the_start_script_runs_by_itself(inputs, tmp_path):
    a, b, out = inputs
    script = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "compare_tables.py")
    run = lambda *args: subprocess.run([sys.executable, script, *args], cwd=tmp_path, env={**os.environ, "SPARK_LOCAL_DIRS": str(tmp_path)}, timeout=300).returncode
    assert run("--inputA", a, "--inputB", b, "--out", out) == 0 and os.path.isdir(os.path.join(out, "metrics.json"))
    assert run("--inputA", a, "--inputB", b) == 2


def test_columns_may_be_named_like_those_of_the_outputs(spark, tmp_path):
    a, b, out = (str(tmp_path / n) for n in ("a", "b", "out"))
    spark.createDataFrame([(1, "x"), (2, "y")], "side int, surplus string").write.parquet(a)
    spark.createDataFrame([(1, "x"), (3, "z")], "side int, surplus string").write.parquet(b)
    run_comparison(spark, a, b, out)
    assert sorted(map(tuple, read_differences(spark, out).collect())) == [("A", 2, "y"), ("B", 3, "z")]


def test_csv_keeps_lone_nulls_and_nested_microseconds(spark, tmp_path):
    lone = spark.createDataFrame([("a",), (None,), ("",), (None,)], "t string")
    sinks.write_csv_lossless(spark, lone, str(tmp_path / "lone"))
    assert sorted(map(repr, sinks.read_csv_lossless(spark, str(tmp_path / "lone")).collect())) == sorted(map(repr, lone.collect()))
    when = dt.datetime(2026, 3, 4, 5, 6, 7, 123456)
    nested = spark.createDataFrame([(1, [when], (when,))], "id int, times array<timestamp>, s struct<at: timestamp>")
    sinks.write_csv_lossless(spark, nested, str(tmp_path / "nested"))
    assert sinks.read_csv_lossless(spark, str(tmp_path / "nested")).collect() == nested.collect()


def test_a_stopped_upsert_does_not_lock_the_results(spark, tmp_path):
    table, rows = str(tmp_path / "results"), lambda *r: spark.createDataFrame(r, "day int, n int")
    upsert(spark, table, rows((1, 1), (2, 1)), "day")
    stopped = upsert(spark, table, rows((2, 9)), "day")
    os.remove(os.path.join(stopped, "_SUCCESS"))  # as if it had been stopped before its end
    upsert(spark, table, rows((2, 2), (3, 2)), "day")
    assert sorted(map(tuple, read_results(spark, table).collect())) == [(1, 1), (2, 2), (3, 2)]


def test_changed_microseconds_show_in_nested_values(spark):
    a, b = (spark.sql(f"select 1 as id, array(timestamp_ntz'2026-01-01 00:00:00.00000{k}') as t") for k in (1, 2))
    shown = a.select(display_text(F.col("t"), a.schema["t"].dataType)).union(b.select(display_text(F.col("t"), b.schema["t"].dataType)))
    assert shown.distinct().count() == 2
