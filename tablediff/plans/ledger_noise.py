"""Noise learning on the ledger runs: what changes between two runs of the legacy job.

``ledger_legacy`` and ``ledger_rerun`` are two runs of the legacy job on the same input.
Columns whose values differ between them are noise and are dropped before the legacy run is
compared with ``ledger_migrated``: the three-run check.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.operators import noise
from tablediff.operators.tally import Comparison, compare, counts_under_exclusions
from tablediff.plans.job import read_differences, run_comparison
from tablediff.plans.ledger import LEGACY, MIGRATED, RERUN, RUN_COLUMNS
from tablediff.plans.ledger_analysis import LEDGER_COLUMNS
from tablediff.sources import fs, sinks
from tablediff.sources.parquet import read_table, table_path

log = logging.getLogger(__name__)


def _runs(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, LEGACY), read_table(spark, tables_dir, RERUN),
            read_table(spark, tables_dir, MIGRATED))


def noise_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the legacy runs: values left over each way, and whether it is noise."""
    run1, run2, _ = _runs(spark, tables_dir)
    return noise.noise_columns(run1, run2).drop("column_position")


def noise_columns_permuted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose values are only shuffled among rows between the two legacy runs."""
    run1, run2, _ = _runs(spark, tables_dir)
    return noise.permuted_columns(run1, run2, noise.noise_column_names(run1, run2))


@dataclass
class DenoisedComparison:
    """The three-run check: noise learnt from two runs, then run 1 against the candidate."""

    noise: list[str]
    residual: Comparison  # run 1 against run 2 without the noise
    comparison: Comparison  # run 1 against the candidate without the noise


def denoised(run1: DataFrame, run2: DataFrame, candidate: DataFrame) -> DenoisedComparison:
    names = noise.noise_column_names(run1, run2)
    log.info("Noise columns: %s", ", ".join(names) or "none")
    return DenoisedComparison(names, compare(run1, run2, exclude=names), compare(run1, candidate, exclude=names))


def ledger_denoised_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows of legacy against migrated once the learnt noise columns are dropped.

    Writes what the comparison job writes, and beside it ``noise.json`` with the columns
    dropped and the number of rows that still differ between the legacy runs.
    """
    d = denoised(*_runs(spark, tables_dir))
    residual = d.residual.counts().select((F.col("surplus_a") + F.col("surplus_b")).alias("n")).collect()[0].n
    folder = fs.work_folder(spark, "denoised")
    result = run_comparison(spark, table_path(tables_dir, LEGACY), table_path(tables_dir, MIGRATED), fs.join(folder, "out"), exclude=d.noise)
    found = spark.createDataFrame([(d.noise, residual)], "noise_columns array<string>, residual_rows long")
    sinks.write_json(found, fs.join(folder, "noise.json"))
    return read_differences(spark, result.out)


def denoised_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row metrics of the three-run check, with the residual legacy differences."""
    d = denoised(*_runs(spark, tables_dir))
    c = d.comparison.counts()
    r = d.residual.counts().select((F.col("surplus_a") + F.col("surplus_b")).alias("residual_legacy_rows"))
    return c.select(
        F.col("rows_a").alias("a_row_count"), F.col("rows_b").alias("b_row_count"),
        F.col("columns_a").cast("int").alias("column_count"),
        F.col("surplus_a").alias("a_not_present"), F.col("surplus_b").alias("b_not_present"),
        F.col("same").alias("same_count"), "same_percent",
        r.select(F.max("residual_legacy_rows")).scalar().cast("long").alias("residual_legacy_rows"),
        F.lit(", ".join(d.noise)).alias("noise_columns"),
    )


def rerun_residual_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows still differing between the two legacy runs once the noise columns are dropped."""
    run1, run2, _ = _runs(spark, tables_dir)
    return compare(run1, run2, exclude=noise.noise_column_names(run1, run2)).diff_rows()


def legacy_rerun_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the two legacy runs compared without the run columns."""
    run1, run2, _ = _runs(spark, tables_dir)
    c = compare(run1, run2, exclude=RUN_COLUMNS).counts()
    return c.select("rows_a", "rows_b", "surplus_a", "surplus_b", "same", "same_percent")


# Exclusion lists compared side by side, as a user would write them.
EXCLUSION_LISTS = ["", "run_id", "run_id, loaded_at"]


def exclusion_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rate of legacy against migrated under several exclusion lists, in one pass."""
    a, _, b = _runs(spark, tables_dir)
    lists = [[n.strip() for n in written.split(",") if n.strip()] for written in EXCLUSION_LISTS]
    per = counts_under_exclusions(a, b, lists)
    labels = F.array(*[F.lit(w) for w in EXCLUSION_LISTS])
    return per.select(F.element_at(labels, F.col("list_index") + 1).alias("excluded"),
                      F.col("same").alias("same_count"), "same_percent")


def continuous_run_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per value date and column: how far legacy and migrated drift, against the legacy noise.

    Each value date stands for one nightly run pair. ``drift`` counts the cells of the column
    left over between legacy and migrated on that date (both ways), ``noise`` the same between
    the two legacy runs; ``drifted`` marks columns that move in the migrated run although the
    legacy job itself reproduces them.
    """
    legacy, rerun, migrated = _runs(spark, tables_dir)
    cols = [c for c in LEDGER_COLUMNS + RUN_COLUMNS if c != "value_date"]
    lm = noise.column_value_surplus(legacy, migrated, cols, by=["value_date"])
    lr = noise.column_value_surplus(legacy, rerun, cols, by=["value_date"])
    keys = ["value_date", "column_position", "column_name"]
    j = lm.select(*keys, (F.col("surplus_1") + F.col("surplus_2")).alias("drift")).join(
        lr.select(*keys, (F.col("surplus_1") + F.col("surplus_2")).alias("noise")), keys, "full_outer")
    drift, noise_n = F.coalesce("drift", F.lit(0)), F.coalesce("noise", F.lit(0))
    return j.select("value_date", "column_name", drift.cast("long").alias("drift"), noise_n.cast("long").alias("noise"),
                    ((drift > 0) & (noise_n == 0)).alias("drifted"))


# ----- the same results in SQL ----------------------------------------------------------

_ALL = LEDGER_COLUMNS + RUN_COLUMNS


def _column_surplus(c: str) -> str:
    return (f"SELECT '{c}' AS column_name, "
            f"(SELECT count(*) FROM (SELECT {c} FROM ledger_legacy EXCEPT ALL SELECT {c} FROM ledger_rerun))::BIGINT AS surplus_1, "
            f"(SELECT count(*) FROM (SELECT {c} FROM ledger_rerun EXCEPT ALL SELECT {c} FROM ledger_legacy))::BIGINT AS surplus_2")


NOISE_COLUMNS_SQL = ("SELECT *, surplus_1 + surplus_2 > 0 AS is_noise FROM (\n"
                     + "\nUNION ALL\n".join(_column_surplus(c) for c in _ALL) + "\n)")

_RERUN_PAIR = """
WITH a AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_legacy),
     b AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_rerun)"""

RERUN_RESIDUAL_DIFFERENCES_SQL = _RERUN_PAIR + """
SELECT 'A' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'B' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
"""

LEGACY_RERUN_CHECK_SQL = _RERUN_PAIR + """,
     c AS (SELECT (SELECT count(*) FROM a) AS rows_a, (SELECT count(*) FROM b) AS rows_b,
                  (SELECT count(*) FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)) AS sa,
                  (SELECT count(*) FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)) AS sb)
SELECT rows_a::BIGINT AS rows_a, rows_b::BIGINT AS rows_b, sa::BIGINT AS surplus_a, sb::BIGINT AS surplus_b,
       (rows_a - sa)::BIGINT AS same,
       CASE WHEN rows_a > 0 THEN (((rows_a - sa) * 10000) // rows_a) / 100.0 END::DOUBLE AS same_percent
FROM c
"""

DENOISED_COMPARISON_SQL = """
WITH a AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_legacy),
     b AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_migrated)
SELECT 'A' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'B' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
"""

DENOISED_METRICS_REPORT_SQL = """
WITH a AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_legacy),
     b AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_migrated),
     r AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_rerun),
     c AS (SELECT (SELECT count(*) FROM a) AS rows_a, (SELECT count(*) FROM b) AS rows_b,
                  (SELECT count(*) FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)) AS sa,
                  (SELECT count(*) FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)) AS sb,
                  (SELECT count(*) FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM r))
                  + (SELECT count(*) FROM (SELECT * FROM r EXCEPT ALL SELECT * FROM a)) AS res)
SELECT rows_a::BIGINT AS a_row_count, rows_b::BIGINT AS b_row_count, 11::INTEGER AS column_count,
       sa::BIGINT AS a_not_present, sb::BIGINT AS b_not_present, (rows_a - sa)::BIGINT AS same_count,
       CASE WHEN rows_a > 0 THEN (((rows_a - sa) * 10000) // rows_a) / 100.0 END::DOUBLE AS same_percent,
       res::BIGINT AS residual_legacy_rows, 'run_id, loaded_at' AS noise_columns
FROM c
"""


def _impact(label: str, exclude: str) -> str:
    ex = f" EXCLUDE ({exclude})" if exclude else ""
    return (f"SELECT '{label}' AS excluded, (rows_a - sa)::BIGINT AS same_count, "
            f"CASE WHEN rows_a > 0 THEN (((rows_a - sa) * 10000) // rows_a) / 100.0 END::DOUBLE AS same_percent "
            f"FROM (SELECT (SELECT count(*) FROM ledger_legacy) AS rows_a, (SELECT count(*) FROM "
            f"(SELECT *{ex} FROM ledger_legacy EXCEPT ALL SELECT *{ex} FROM ledger_migrated)) AS sa)")


EXCLUSION_IMPACT_SQL = "\nUNION ALL\n".join(
    [_impact("", ""), _impact("run_id", "run_id"), _impact("run_id, loaded_at", "run_id, loaded_at")])
