"""Ledger reconciliation runs that write their results, and the results read back.

Each function runs a comparison of ``ledger_legacy`` (A) against ``ledger_migrated`` (B)
with the run columns excluded, writes into a new folder under the session's checkpoint
folder, and returns what a reader of the written files sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablediff.operators.analysis import change_report_of
from tablediff.operators.matching import materialize
from tablediff.plans.job import analysis_status, read_differences, run_comparison
from tablediff.plans.ledger import LEGACY, MIGRATED, RUN_COLUMNS, ledger_comparison
from tablediff.sources import fs, sinks
from tablediff.sources.parquet import table_path

# Surplus rows per side up to which the gated runs analyse rows.
GATE = 200


def _run(spark: SparkSession, tables_dir: str, purpose: str, **options):
    out = fs.join(fs.work_folder(spark, purpose), "out")
    result = run_comparison(spark, table_path(tables_dir, LEGACY), table_path(tables_dir, MIGRATED),
                            out, exclude=RUN_COLUMNS, **options)
    return result


def ledger_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default run (Parquet output, no row analysis); returns the written differences."""
    result = _run(spark, tables_dir, "job")
    return read_differences(spark, result.out, "parquet")


def ledger_comparison_job_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default run with CSV output; returns the differences read back from the CSV."""
    result = _run(spark, tables_dir, "job-csv", out_format="csv")
    return read_differences(spark, result.out, "csv")


def ledger_comparison_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped after its first part and started again with the same arguments.

    The second start finds the first part complete in the staging folder, writes the rest
    and publishes; the written differences equal those of one uninterrupted run.
    """
    out = fs.join(fs.work_folder(spark, "restart"), "out")
    args = (spark, table_path(tables_dir, LEGACY), table_path(tables_dir, MIGRATED), out)
    first = run_comparison(*args, exclude=RUN_COLUMNS, stop_after="inputA_differences")
    if first.status != "stopped" or fs.exists(spark, out):
        raise RuntimeError("the stopped run must not publish any output")
    second = run_comparison(*args, exclude=RUN_COLUMNS)
    if "inputA_differences" not in second.reused_parts:
        raise RuntimeError("the restarted run did not recognise the completed part")
    return read_differences(spark, out, "parquet")


def _analysis_schema(spark: SparkSession, tables_dir: str) -> T.StructType:
    rows = ledger_comparison(spark, tables_dir).diff_rows().drop("side").schema
    fields = [T.StructField("direction", T.StringType())]
    fields += [T.StructField(f"left_{f.name}", f.dataType) for f in rows.fields]
    fields += [T.StructField(f"right_{f.name}", f.dataType) for f in rows.fields]
    fields += [T.StructField("distance", T.IntegerType()), T.StructField("changed_columns", T.ArrayType(T.StringType()))]
    return T.StructType(fields)


def _analysis_rows(spark: SparkSession, tables_dir: str, result) -> DataFrame:
    schema = _analysis_schema(spark, tables_dir)
    if result.report is None:
        return spark.createDataFrame([], schema)
    return result.report.select(*[f.name for f in schema.fields])


def ledger_comparison_with_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run with row analysis and no size limit; returns the pairs it analysed."""
    result = _run(spark, tables_dir, "changes", diff="Row")
    return _analysis_rows(spark, tables_dir, result)


def ledger_comparison_gated_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run with row analysis at the default limit of 200 surplus rows per side.

    No rows when the analysis was skipped; the run records why in ``analysis.json``.
    """
    result = _run(spark, tables_dir, "gated", diff="Row", threshold=GATE)
    return _analysis_rows(spark, tables_dir, result)


def analysis_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether row analysis would run for the ledger pair at the default limit, and why not."""
    c = ledger_comparison(spark, tables_dir).counts()
    return c.select("surplus_a", "surplus_b",
                    analysis_status(F.col("surplus_a"), F.col("surplus_b"), True, GATE).alias("status"))


def _write_both(spark: SparkSession, tables_dir: str, purpose: str, out_format: str) -> DataFrame:
    c = ledger_comparison(spark, tables_dir).persist()
    out = fs.join(fs.work_folder(spark, purpose), "out")
    if fs.exists(spark, out):
        raise ValueError(f"Output {out} already exists")
    try:
        for side in ("A", "B"):
            sinks.write_differences(spark, c.surplus_rows(side), fs.join(out, f"input{side}_differences"), out_format)
    finally:
        c.unpersist()
    return read_differences(spark, out, out_format)


def differences_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides' surplus rows written as Parquet into two new folders and read back."""
    return _write_both(spark, tables_dir, "parquet-sink", "parquet")


def differences_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both sides' surplus rows written as lossless CSV with a header and read back."""
    return _write_both(spark, tables_dir, "csv-sink", "csv")


def metrics_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics object written as metrics.json and read back as one flat row."""
    c = ledger_comparison(spark, tables_dir)
    path = fs.join(fs.work_folder(spark, "metrics"), "metrics.json")
    sinks.write_json(sinks.metrics_object(c.counts(), c.excluded), path)
    return sinks.read_metrics(spark, path)


def changes_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records of both directions written as JSON and read back."""
    c = ledger_comparison(spark, tables_dir).persist()
    folder = fs.work_folder(spark, "changes")
    try:
        report = materialize(change_report_of(c))
        for d in ("A_to_B", "B_to_A"):
            sinks.write_json(sinks.change_records(report.where(F.col("direction") == d)),
                             fs.join(folder, f"{d}_changes.json"), one_file=False)
    finally:
        c.unpersist()
    parts = []
    for d in ("A_to_B", "B_to_A"):
        r = sinks.read_changes(spark, fs.join(folder, f"{d}_changes.json"))
        parts.append(r.select(
            F.lit(d).alias("direction"),
            F.col("inputLeftHash").alias("left_fingerprint"),
            F.col("inputRightHash").alias("right_fingerprint"),
            F.transform("diffs", lambda x: x["columnName"]).alias("changed_columns"),
        ))
    return parts[0].unionByName(parts[1])

