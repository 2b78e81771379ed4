"""Per value date results merged into a results table, one row per date.

Ledgers are often checked one business day at a time, and a date is checked again when late
rows arrive. Each check compares the two runs on that date's rows only and *upserts* its
result: the date's earlier row is replaced, never duplicated.

The results table is a folder of numbered versions (``v=00000001-<attempt>``, ...). An upsert reads the
latest complete version, replaces the rows of the dates it brings, and writes the next
version; readers always take the highest version Spark finished writing (it holds
``_SUCCESS``), so they never see a half-written table. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.operators.tally import compare
from tablediff.plans.ledger import LEGACY, MIGRATED, RUN_COLUMNS
from tablediff.plans.ledger_breakdown import daily_counts
from tablediff.sources import fs
from tablediff.sources.parquet import read_table


def _versions(spark: SparkSession, table: str) -> list[str]:
    names = [n for n in fs.list_names(spark, table) if n.startswith("v=")]
    return sorted(n for n in names if fs.exists(spark, fs.join(table, n, "_SUCCESS")))


def read_results(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest complete version of the results table, or None before the first upsert."""
    v = _versions(spark, table)
    return spark.read.parquet(fs.join(table, v[-1])) if v else None


def upsert(spark: SparkSession, table: str, updates: DataFrame, key: str) -> str:
    """Replace the rows of ``updates``' keys in the results table and add new keys."""
    current = read_results(spark, table)
    merged = updates if current is None else (
        current.join(updates.select(key), key, "left_anti").unionByName(updates))
    last = _versions(spark, table)
    number = int(last[-1][2:10]) + 1 if last else 1
    # a name of its own, as a stopped write may have left this version's folder behind
    path = fs.join(table, f"v={number:08d}-{uuid.uuid4().hex[:8]}")
    merged.write.mode("errorifexists").parquet(path)
    return path


def compare_dates(spark: SparkSession, tables_dir: str, dates: DataFrame | None = None) -> DataFrame:
    """Per-date results of legacy against migrated, for all dates or those in ``dates``."""
    a = read_table(spark, tables_dir, LEGACY)
    b = read_table(spark, tables_dir, MIGRATED)
    if dates is not None:
        a = a.join(dates, "value_date", "left_semi")
        b = b.join(dates, "value_date", "left_semi")
    return daily_counts(compare(a, b, exclude=RUN_COLUMNS), "value_date")


def daily_results_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every date, then check again the dates that differed, upserting both times.

    The second check replaces those dates' rows, so the final table still has one row per
    value date, equal to the per-date match rates.
    """
    table = fs.join(fs.work_folder(spark, "daily"), "results")
    upsert(spark, table, compare_dates(spark, tables_dir), "value_date")
    first = read_results(spark, table)
    differing = first.where((F.col("surplus_a") + F.col("surplus_b")) > 0).select("value_date")
    upsert(spark, table, compare_dates(spark, tables_dir, differing), "value_date")
    return read_results(spark, table)
