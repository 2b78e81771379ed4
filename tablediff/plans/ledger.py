"""Reconciliation of the nightly posting job: legacy run against migrated run.

Three runs of one posting job are kept as Parquet tables in one folder:
``ledger_legacy`` and ``ledger_rerun`` (two runs of the legacy system) and
``ledger_migrated`` (its replacement). Each run stamps its rows with ``run_id`` and
``loaded_at``, which therefore always differ and are excluded from the comparison; the other
eleven columns must agree row for row, duplicates counted, in any order.

Each function here takes the Spark session and the folder holding the tables and returns a
lazy DataFrame. The SQL constants state the same results in plain SQL over the tables, for
checking the Spark plans against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.functions.cells import fingerprint
from tablediff.operators.columns import exclude_columns, quoted
from tablediff.operators.tally import Comparison, compare
from tablediff.sources.parquet import read_table

LEGACY = "ledger_legacy"
RERUN = "ledger_rerun"
MIGRATED = "ledger_migrated"

# Columns every run fills with its own values: the run's id and the load time of each row.
RUN_COLUMNS = ["run_id", "loaded_at"]


def ledger_comparison(spark: SparkSession, tables_dir: str, b_table: str = MIGRATED,
                      exclude=None, strategy: str = "values") -> Comparison:
    """Legacy run (A) against another run (B), with the run columns excluded."""
    a = read_table(spark, tables_dir, LEGACY)
    b = read_table(spark, tables_dir, b_table)
    return compare(a, b, exclude=RUN_COLUMNS if exclude is None else exclude, strategy=strategy)


# ----- surplus rows ---------------------------------------------------------------------

def diff_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each run has in surplus over the other, one row per surplus copy, tagged by side."""
    return ledger_comparison(spark, tables_dir).diff_rows()


DIFF_ROWS_SQL = """
WITH a AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_legacy),
     b AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_migrated)
SELECT 'A' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'B' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
"""


def distinct_diff_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct surplus rows per side with their surplus size."""
    return ledger_comparison(spark, tables_dir).distinct_diff_rows()


DISTINCT_DIFF_ROWS_SQL = """
WITH a AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_legacy),
     b AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_migrated)
SELECT 'A' AS side, *, count(*)::BIGINT AS surplus
FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b) GROUP BY ALL
UNION ALL
SELECT 'B' AS side, *, count(*)::BIGINT AS surplus
FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a) GROUP BY ALL
"""


def fingerprint_surplus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus per row fingerprint in both directions, without fetching the rows.

    Uses the fingerprint strategy, so only 32-byte digests and counts are shuffled.
    """
    return ledger_comparison(spark, tables_dir, strategy="fingerprint").fingerprint_surplus()


def fingerprint_diff_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surplus rows computed the wide-row way: a tally of SHA-256 row digests, then a
    semi join fetching only the surplus rows from the inputs. Equals :func:`diff_rows`."""
    return ledger_comparison(spark, tables_dir, strategy="fingerprint").diff_rows()


def common_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows both runs hold, as many copies as both have."""
    return ledger_comparison(spark, tables_dir).common_rows()


COMMON_ROWS_SQL = """
SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_legacy
INTERSECT ALL
SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_migrated
"""


def unshared_value_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy rows none of whose cells appears in the same column of any row both runs hold."""
    return ledger_comparison(spark, tables_dir).unshared_value_rows()


_LEDGER_COLUMNS = ["posting_id", "account_no", "branch_code", "booked_at", "value_date", "amount",
                   "currency", "fx_rate", "memo", "tags", "counterparty"]

UNSHARED_VALUE_ROWS_SQL = """
WITH a AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_legacy),
     b AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_migrated),
     common AS (SELECT DISTINCT * FROM (SELECT * FROM a INTERSECT ALL SELECT * FROM b))
SELECT * FROM a WHERE """ + "\n  AND ".join(
    f"NOT EXISTS (SELECT 1 FROM common c WHERE c.{c} IS NOT DISTINCT FROM a.{c})" for c in _LEDGER_COLUMNS) + "\n"


# ----- counts ---------------------------------------------------------------------------

def _per_side(counts: DataFrame, name: str, source: str) -> DataFrame:
    """Turn a one-row count table into one row per side, computing the counts once."""
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"{source}_{side.lower()}").alias(name)) for side in "AB"])))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of each side after exclusion, from the files' own row counts."""
    c = ledger_comparison(spark, tables_dir)
    sides = [read_table(spark, tables_dir, name).agg(F.lit(side).alias("side"), F.count("*").alias("row_count"), F.lit(width).alias("column_count"))
             for side, name, width in (("A", LEGACY, c.width_a), ("B", MIGRATED, c.width_b))]
    return sides[0].union(sides[1])


TABLE_SHAPE_SQL = """
SELECT 'A' AS side, count(*)::BIGINT AS row_count, 11::INTEGER AS column_count FROM ledger_legacy
UNION ALL
SELECT 'B', count(*)::BIGINT, 11::INTEGER FROM ledger_migrated
"""


def distinct_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows per side; rows holding NULLs count like any other."""
    c = ledger_comparison(spark, tables_dir).counts()
    return _per_side(c, "distinct_rows", "distinct")


DISTINCT_ROW_COUNT_SQL = """
SELECT 'A' AS side, count(*)::BIGINT AS distinct_rows
FROM (SELECT DISTINCT * EXCLUDE (run_id, loaded_at) FROM ledger_legacy)
UNION ALL
SELECT 'B', count(*)::BIGINT FROM (SELECT DISTINCT * EXCLUDE (run_id, loaded_at) FROM ledger_migrated)
"""


def diff_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows per side, copies included."""
    c = ledger_comparison(spark, tables_dir).counts()
    return _per_side(c, "surplus_rows", "surplus")


DIFF_COUNTS_SQL = """
WITH a AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_legacy),
     b AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_migrated)
SELECT 'A' AS side, count(*)::BIGINT AS surplus_rows FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'B', count(*)::BIGINT FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
"""


def match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the runs share and their percentage of the legacy run, floored to hundredths."""
    c = ledger_comparison(spark, tables_dir).counts()
    return c.select(F.col("same").alias("same_count"), "same_percent")


MATCH_RATE_SQL = """
WITH a AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_legacy),
     b AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_migrated),
     c AS (SELECT (SELECT count(*) FROM a) AS rows_a,
                  (SELECT count(*) FROM (SELECT * FROM a INTERSECT ALL SELECT * FROM b)) AS same)
SELECT same::BIGINT AS same_count,
       CASE WHEN rows_a > 0 THEN ((same * 10000) // rows_a) / 100.0 END::DOUBLE AS same_percent
FROM c
"""


def metrics_columns(comparison: Comparison, counts: DataFrame) -> DataFrame:
    """The job's metrics as one flat row."""
    return counts.select(
        F.col("rows_a").alias("a_row_count"),
        F.col("columns_a").alias("a_column_count"),
        F.col("surplus_a").alias("a_not_present"),
        F.col("distinct_a").alias("a_unique_rows"),
        F.col("rows_b").alias("b_row_count"),
        F.col("columns_b").alias("b_column_count"),
        F.col("surplus_b").alias("b_not_present"),
        F.col("distinct_b").alias("b_unique_rows"),
        F.col("same").alias("same_count"),
        F.col("same_percent"),
        F.lit(", ".join(comparison.excluded)).alias("excluded_columns"),
    )


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full metrics summary of the comparison in one row, from one aggregation."""
    c = ledger_comparison(spark, tables_dir)
    return metrics_columns(c, c.counts())


METRICS_REPORT_SQL = """
WITH a AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_legacy),
     b AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_migrated),
     c AS (SELECT (SELECT count(*) FROM a) AS rows_a, (SELECT count(*) FROM b) AS rows_b,
                  (SELECT count(*) FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)) AS sur_a,
                  (SELECT count(*) FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)) AS sur_b,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM a)) AS uniq_a,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM b)) AS uniq_b)
SELECT rows_a::BIGINT AS a_row_count, 11::INTEGER AS a_column_count, sur_a::BIGINT AS a_not_present,
       uniq_a::BIGINT AS a_unique_rows, rows_b::BIGINT AS b_row_count, 11::INTEGER AS b_column_count,
       sur_b::BIGINT AS b_not_present, uniq_b::BIGINT AS b_unique_rows,
       (rows_a - sur_a)::BIGINT AS same_count,
       CASE WHEN rows_a > 0 THEN (((rows_a - sur_a) * 10000) // rows_a) / 100.0 END::DOUBLE AS same_percent,
       'run_id, loaded_at' AS excluded_columns
FROM c
"""


# ----- single-table steps ---------------------------------------------------------------

def ledger_parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy run as stored: all columns, types and rows, copies kept."""
    return read_table(spark, tables_dir, LEGACY)


LEDGER_PARQUET_SCAN_SQL = "SELECT * FROM ledger_legacy"

# A typical exclusion request: both run columns, a wrongly cased name and an unknown one.
SAMPLE_EXCLUSIONS = ["run_id", "loaded_at", "RUN_ID", "batch_seq"]


def exclude_run_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy run without the run columns; names matching no column are ignored."""
    df, _ = exclude_columns(read_table(spark, tables_dir, LEGACY), SAMPLE_EXCLUSIONS, LEGACY)
    return df


EXCLUDE_RUN_COLUMNS_SQL = "SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_legacy"


def row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every legacy row with a SHA-256 fingerprint of all its cells in column order."""
    df = read_table(spark, tables_dir, LEGACY)
    cells = [(quoted(f.name), f.dataType) for f in df.schema.fields]
    return df.withColumn("row_fingerprint", fingerprint(cells))
