"""Reconciliation of the account master: legacy layout against the migrated layout.

The migrated ``account_migrated`` table moved ``branch_code``, renamed ``segment`` to
``customer_segment``, stores ``credit_limit`` as text and adds ``source_system``. Compared by
name, the six shared columns line up in the legacy order and ``credit_limit`` compares as
text (int ``5000`` equals ``'5000'`` but not ``'5000.00'``). Compared by position, as a plain
comparison of two outputs would, the widths differ and no row can match.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.operators import matching
from tablediff.operators.analysis import change_report_of, surplus_row_sets
from tablediff.operators.columns import schema_report
from tablediff.operators.tally import Comparison, compare
from tablediff.operators.nearest import nearest
from tablediff.sources import fs, sinks
from tablediff.sources.parquet import read_table

log = logging.getLogger(__name__)

LEGACY = "account_legacy"
MIGRATED = "account_migrated"


def _tables(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, LEGACY), read_table(spark, tables_dir, MIGRATED)


def by_name(spark: SparkSession, tables_dir: str) -> Comparison:
    a, b = _tables(spark, tables_dir)
    c = compare(a, b, by="name")
    log.info("Only in A: %s; only in B: %s; retyped: %s", c.layout.only_a, c.layout.only_b, c.layout.retyped)
    return c


def account_comparison_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus account rows on the shared columns, mismatched types compared as text.

    Reports the columns that only one table has, and the retyped and moved ones, in ``layout.json``.
    """
    c = by_name(spark, tables_dir)
    path = fs.join(fs.work_folder(spark, "accounts"), "layout.json")
    sinks.write_json(schema_report(spark, c.a, c.b), path)
    log.info("Layout report: %s", path)
    return c.diff_rows()


def account_metrics_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row metrics of the by-name account comparison."""
    c = by_name(spark, tables_dir)
    return c.counts().select("rows_a", "rows_b", "distinct_a", "distinct_b", "surplus_a", "surplus_b",
                             "same", "same_percent", F.lit(len(c.layout.columns)).alias("column_count"))


def account_positional_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain positional comparison of the two layouts: different widths, so no match."""
    a, b = _tables(spark, tables_dir)
    c = compare(a, b, by="position").counts()
    return c.select("rows_a", "rows_b", "surplus_a", "surplus_b", "same", "same_percent")


def schema_alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout of the two account tables compared column by column."""
    a, b = _tables(spark, tables_dir)
    return schema_report(spark, a, b)


def account_changes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct surplus account row with its nearest counterpart, both directions."""
    c = by_name(spark, tables_dir)
    names = c.layout.names
    r = change_report_of(c)
    return r.select(
        "direction",
        F.struct(*[F.col(f"left_{n}").alias(n) for n in names]).alias("left"),
        F.struct(*[F.col(f"right_{n}").alias(n) for n in names]).alias("right"),
        "changed_columns",
    )


def account_changed_cells_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each shared column differs between legacy surplus rows and their nearest rows."""
    c = by_name(spark, tables_dir)
    left, right = surplus_row_sets(c)
    pairs = nearest(left, right, checkpoint_inputs=False)
    cells = matching.cell_changes(pairs, left.names, left.types)
    return cells.groupBy("column_name").agg(F.count("*").alias("pairs"))


# ----- the same results in SQL ----------------------------------------------------------

_SHARED = ["account_no", "holder_name", "opened_on", "credit_limit", "status", "branch_code"]

_BY_NAME = """
WITH a AS (SELECT account_no, holder_name, opened_on, CAST(credit_limit AS VARCHAR) AS credit_limit, status, branch_code
           FROM account_legacy),
     b AS (SELECT account_no, holder_name, opened_on, credit_limit, status, branch_code FROM account_migrated)"""

ACCOUNT_COMPARISON_BY_NAME_SQL = _BY_NAME + """
SELECT 'A' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'B' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
"""

ACCOUNT_METRICS_BY_NAME_SQL = _BY_NAME + """,
     c AS (SELECT (SELECT count(*) FROM a) AS rows_a, (SELECT count(*) FROM b) AS rows_b,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM a)) AS da, (SELECT count(*) FROM (SELECT DISTINCT * FROM b)) AS db,
                  (SELECT count(*) FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)) AS sa,
                  (SELECT count(*) FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)) AS sb)
SELECT rows_a::BIGINT AS rows_a, rows_b::BIGINT AS rows_b, da::BIGINT AS distinct_a, db::BIGINT AS distinct_b,
       sa::BIGINT AS surplus_a, sb::BIGINT AS surplus_b, (rows_a - sa)::BIGINT AS same,
       CASE WHEN rows_a > 0 THEN (((rows_a - sa) * 10000) // rows_a) / 100.0 END::DOUBLE AS same_percent,
       6::INTEGER AS column_count
FROM c
"""

# Rows of different widths never match, so every row of either table is surplus.
ACCOUNT_POSITIONAL_METRICS_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM account_legacy) AS rows_a, (SELECT count(*) FROM account_migrated) AS rows_b)
SELECT rows_a::BIGINT AS rows_a, rows_b::BIGINT AS rows_b, rows_a::BIGINT AS surplus_a, rows_b::BIGINT AS surplus_b,
       0::BIGINT AS same, CASE WHEN rows_a > 0 THEN 0.0 END::DOUBLE AS same_percent
FROM c
"""


def _nearest_sql(left: str, right: str) -> str:
    dist = " + ".join(f"(l.{c} IS DISTINCT FROM r.{c})::INTEGER" for c in _SHARED)
    changed = ("list_filter([" + ", ".join(f"CASE WHEN l.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in _SHARED)
               + "], lambda x: x IS NOT NULL)")
    order = ", ".join(f"r.{c} ASC NULLS FIRST" for c in _SHARED)
    lkey = ", ".join(f"l.{c}" for c in _SHARED)
    lstruct = "struct_pack(" + ", ".join(f"{c} := l.{c}" for c in _SHARED) + ")"
    rstruct = "struct_pack(" + ", ".join(f"{c} := r.{c}" for c in _SHARED) + ")"
    return f"""SELECT {lstruct} AS "left", {rstruct} AS "right", {changed} AS changed_columns,
           row_number() OVER (PARTITION BY {lkey} ORDER BY {dist}, {order}) AS rn
    FROM {left} l CROSS JOIN {right} r"""


ACCOUNT_CHANGES_REPORT_SQL = _BY_NAME + """,
     sa AS (SELECT DISTINCT * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)),
     sb AS (SELECT DISTINCT * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a))
SELECT 'A_to_B' AS direction, "left", "right", changed_columns FROM (""" + _nearest_sql("sa", "sb") + """) WHERE rn = 1
UNION ALL
SELECT 'B_to_A', "left", "right", changed_columns FROM (""" + _nearest_sql("sb", "sa") + """) WHERE rn = 1
"""

ACCOUNT_CHANGED_CELLS_BY_COLUMN_SQL = _BY_NAME + """,
     sa AS (SELECT DISTINCT * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)),
     sb AS (SELECT DISTINCT * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a))
SELECT column_name, count(*)::BIGINT AS pairs FROM (
  SELECT unnest(changed_columns) AS column_name FROM (""" + _nearest_sql("sa", "sb") + """) WHERE rn = 1)
GROUP BY column_name
"""
