"""The ledger reconciliation kept current while both runs stream in.

Each function streams ``ledger_legacy`` and ``ledger_migrated`` (files in arrival order,
rows in stored order, late rows included) through the streaming tally into a new work folder
under the session's checkpoint folder, and returns the final result once every row has
arrived. Calling the streaming step again on the same work folder resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.plans.ledger import LEGACY, MIGRATED, RUN_COLUMNS
from tablediff.plans.ledger_breakdown import daily_counts
from tablediff.sources import fs
from tablediff.sources.parquet import table_path
from tablediff.streaming.stream_tally import current_tally, run_stream_comparison


def streamed_ledger(spark: SparkSession, tables_dir: str, work: str | None = None):
    work = work or fs.work_folder(spark, "stream")
    streamed = run_stream_comparison(spark, table_path(tables_dir, LEGACY), table_path(tables_dir, MIGRATED),
                                     work, exclude=RUN_COLUMNS)
    return current_tally(spark, streamed)


def streaming_diff_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows per side, kept current as both runs stream in."""
    c = streamed_ledger(spark, tables_dir).counts()
    return c.select(F.lit("A").alias("side"), F.col("surplus_a").alias("surplus_rows")).unionByName(
        c.select(F.lit("B").alias("side"), F.col("surplus_b").alias("surplus_rows")))


def streaming_diff_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows of both runs, withdrawn as matching rows arrive on the other side."""
    return streamed_ledger(spark, tables_dir).diff_rows()


def streaming_daily_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per value date match rates, revised as late rows arrive."""
    return daily_counts(streamed_ledger(spark, tables_dir))
