"""Noise columns, the three-run check and the streaming tally."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from tablediff import compare
from tablediff.operators import noise
from tablediff.plans.ledger_noise import denoised
from tablediff.streaming.stream_tally import current_tally, run_stream_comparison

SCHEMA = "id int, value string"
BASE = [(1, "one"), (2, "two"), (2, "two"), (3, None)]


def with_run(spark, rows, run):
    return spark.createDataFrame(rows, SCHEMA).withColumn("run_id", F.lit(run)).withColumn("load_ts", F.lit(f"t{run}"))


def test_noise_columns_are_the_run_columns(spark):
    r1, r2 = with_run(spark, BASE, "r1"), with_run(spark, list(reversed(BASE)), "r2")
    got = {r.column_name: (r.surplus_1, r.surplus_2, r.is_noise) for r in noise.noise_columns(r1, r2).collect()}
    assert got == {"id": (0, 0, False), "value": (0, 0, False), "run_id": (4, 4, True), "load_ts": (4, 4, True)}
    assert noise.noise_column_names(r1, r2) == ["run_id", "load_ts"]


def test_noise_needs_equal_row_counts(spark):
    r1, r2 = with_run(spark, BASE, "r1"), with_run(spark, BASE[:3], "r2")
    with pytest.raises(Exception, match="different row counts"):
        noise.noise_columns(r1, r2).collect()


def test_three_run_check(spark):
    r1, r2 = with_run(spark, BASE, "r1"), with_run(spark, BASE, "r2")
    candidate = with_run(spark, [(1, "one"), (2, "two"), (3, "three")], "new")
    d = denoised(r1, r2, candidate)
    assert d.noise == ["run_id", "load_ts"]
    assert d.residual.counts().first().surplus_a == 0
    assert rows_of(d.comparison.diff_rows()) == [("A", 2, "two"), ("A", 3, None), ("B", 3, "three")]


def test_permuted_columns(spark):
    # made-up runs where a sequence number is handed out in a different order
    r1 = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")], "seq int, v string, w string")
    r2 = spark.createDataFrame([(3, "a", "x"), (1, "b", "y"), (2, "c", "z")], "seq int, v string, w string")
    got = {r.column_name: r.is_permuted for r in noise.permuted_columns(r1, r2, []).collect()}
    assert got == {"seq": True, "v": False, "w": False}


def test_permuted_columns_unpivot_only_rows_that_differ(spark):
    # made-up runs: the sequence numbers of two rows are swapped, one of them is stored twice, and most rows agree
    same = [(i, "s", None) for i in range(10, 30)] * 2
    r1 = spark.createDataFrame(same + [(1, "a", "x"), (1, "a", "x"), (2, "b", None), (2, "b", None)], "seq int, v string, w string")
    r2 = spark.createDataFrame(same + [(2, "a", "x"), (1, "a", "x"), (1, "b", None), (2, "b", None)], "seq int, v string, w string")
    found = noise.permuted_columns(r1, r2, [])
    got = {r.column_name: (r.values_equal, r.residual_rows, r.residual_rows_without, r.is_permuted) for r in found.collect()}
    assert got == {"seq": (True, 4, 0, True), "v": (True, 4, 4, False), "w": (True, 4, 4, False)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") > plan.rindex("Generate")  # whole rows are counted below the unpivoting


def test_streaming_tally_resumes_and_equals_batch(spark, tmp_path):
    a_dir, b_dir = str(tmp_path / "a"), str(tmp_path / "b")
    a_rows = [(i % 7, f"v{i % 5}") for i in range(40)]
    b_rows = [(i % 7, f"v{i % 4}") for i in range(35)]
    spark.createDataFrame(a_rows[:20], SCHEMA).coalesce(1).write.parquet(a_dir)
    spark.createDataFrame(b_rows[:10], SCHEMA).coalesce(1).write.parquet(b_dir)
    work = str(tmp_path / "work")
    streamed = run_stream_comparison(spark, a_dir, b_dir, work)
    partial = current_tally(spark, streamed).counts().first()
    assert partial.rows_a == 20 and partial.rows_b == 10
    # more rows arrive, some matching earlier surplus on the other side; the run resumes
    spark.createDataFrame(a_rows[20:], SCHEMA).coalesce(1).write.mode("append").parquet(a_dir)
    spark.createDataFrame(b_rows[10:], SCHEMA).coalesce(1).write.mode("append").parquet(b_dir)
    streamed = run_stream_comparison(spark, a_dir, b_dir, work, max_files_per_trigger=1)
    final = current_tally(spark, streamed)
    batch = compare(spark.createDataFrame(a_rows, SCHEMA), spark.createDataFrame(b_rows, SCHEMA))
    assert rows_of(final.diff_rows()) == rows_of(batch.diff_rows())
    assert final.counts().first().asDict() == batch.counts().first().asDict()
    assert os.path.isdir(os.path.join(work, "checkpoint"))
