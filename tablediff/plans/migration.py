"""Checks of a whole migration beyond row differences: totals, renamed columns, agreed changes, lost accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.operators import agreed, mapping, totals
from tablediff.plans.job import read_differences, run_comparison
from tablediff.plans.ledger import LEGACY, MIGRATED, RUN_COLUMNS, ledger_comparison
from tablediff.sources import fs, sinks
from tablediff.sources.parquet import read_table, table_path


def column_mapping_by_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each legacy account column the migrated column that holds its values, renamed or not."""
    return mapping.map_columns(*[read_table(spark, tables_dir, t) for t in ("account_legacy", "account_migrated")])


# ----- control totals -------------------------------------------------------------------

TOTAL_LEVELS = {"currency": ["currency"], "account": ["currency", "account_no"], "day": ["currency", "account_no", "value_date"]}


def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of postings whose number or total amount differs between the ledgers, from currency down to day."""
    return totals.control_totals(read_table(spark, tables_dir, LEGACY), read_table(spark, tables_dir, MIGRATED), TOTAL_LEVELS, "amount")


def _level_sql(level: str, columns: list[str]) -> str:
    shown = ", ".join(c if c in columns else f"NULL AS {c}" for c in TOTAL_LEVELS["day"])
    return f"SELECT '{level}' AS level, {shown}, a, b, x, y FROM (SELECT {', '.join(columns)}, sum(a) AS a, sum(b) AS b, sum(x) AS x, sum(y) AS y FROM r GROUP BY ALL)"


CONTROL_TOTALS_SQL = """
WITH r AS (SELECT currency, account_no, value_date, 1 AS a, 0 AS b, amount AS x, 0::DECIMAL(18,2) AS y FROM ledger_legacy
           UNION ALL SELECT currency, account_no, value_date, 0, 1, 0, amount FROM ledger_migrated)
SELECT level, currency, account_no, value_date, a::BIGINT AS rows_a, b::BIGINT AS rows_b, x::DECIMAL(28,2) AS amount_a,
       y::DECIMAL(28,2) AS amount_b, (y - x)::DECIMAL(28,2) AS amount_gap
FROM (""" + " UNION ALL ".join(_level_sql(*level) for level in TOTAL_LEVELS.items()) + ") WHERE a <> b OR x <> y"


# ----- agreed changes -------------------------------------------------------------------

AGREED_CHANGES = {
    "branch_code": lambda c: agreed.ascii_upper(agreed.trimmed(c)),
    "memo": agreed.right_trimmed,
    "booked_at": agreed.to_millisecond,
    "tags": agreed.sorted_items,
}


def unexplained_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows that remain once the migration's agreed format changes are applied to both ledgers.

    Writes the rows and, beside them, ``explained.json``: each side's surplus before and after the changes.
    """
    folder = fs.work_folder(spark, "unexplained")
    before = ledger_comparison(spark, tables_dir).persist()
    try:
        after = agreed.after_rules(before, AGREED_CHANGES)
        sinks.write_parquet(after.diff_rows(), fs.join(folder, "differences"))
        surplus = lambda c, when: c.counts().select(F.lit(when).alias("changes"), "surplus_a", "surplus_b")
        sinks.write_json(surplus(before, "before").unionByName(surplus(after, "after")), fs.join(folder, "explained.json"))
    finally:
        before.unpersist()
    return spark.read.parquet(fs.join(folder, "differences"))


_AGREED_SQL = """SELECT posting_id, account_no, translate(trim(branch_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS branch_code,
  date_trunc('milliseconds', booked_at) AS booked_at, value_date, amount, currency, fx_rate, rtrim(memo, ' ') AS memo,
  list_sort(tags, 'ASC', 'NULLS FIRST') AS tags, counterparty FROM ledger_"""
UNEXPLAINED_DIFFERENCES_SQL = f"""
WITH a AS ({_AGREED_SQL}legacy), b AS ({_AGREED_SQL}migrated)
SELECT 'A' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'B' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
"""


# ----- changes traced to stored rows ----------------------------------------------------

def trace_changes(spark: SparkSession, out: str, row_id: str) -> DataFrame:
    """Every written change record with the stored difference rows that its two fingerprints name.

    Reads the output folder of a run with row analysis and fingerprints. Returns ``direction``, the
    ``row_id`` and the number of copies on either side, and ``change_count``.
    """
    rows = read_differences(spark, out).groupBy("side", "row_fingerprint").agg(F.first(row_id).alias("id"), F.count("*").alias("copies"))
    found = None
    for left, right in ("AB", "BA"):
        direction = f"{left}_to_{right}"
        path = fs.join(out, f"{direction}_changes.json")
        if not fs.exists(spark, path):
            continue
        stored = lambda side, name, key: rows.where(F.col("side") == side).select(
            F.col("row_fingerprint").alias(key), F.col("id").alias(f"{name}_{row_id}"), F.col("copies").alias(f"{name}_copies"))
        part = (sinks.read_changes(spark, path).join(stored(left, "left", "inputLeftHash"), "inputLeftHash").join(stored(right, "right", "inputRightHash"), "inputRightHash")
                .select(F.lit(direction).alias("direction"), f"left_{row_id}", f"right_{row_id}", "left_copies", "right_copies", F.size("diffs").alias("change_count")))
        found = part if found is None else found.unionByName(part)
    if found is None:
        kind = rows.schema["id"].dataType.simpleString()
        return spark.createDataFrame([], f"direction string, left_{row_id} {kind}, right_{row_id} {kind}, left_copies long, right_copies long, change_count int")
    return found


def traceable_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A ledger run with row analysis; each change record leads to the stored rows it is about."""
    out = fs.join(fs.work_folder(spark, "traceable"), "out")
    run_comparison(spark, table_path(tables_dir, LEGACY), table_path(tables_dir, MIGRATED), out, diff="Row", exclude=RUN_COLUMNS, fingerprints=True)
    return trace_changes(spark, out, "posting_id")


# ----- postings without an account ------------------------------------------------------

def orphaned_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that postings name but their own system's account table lacks, with the number of such postings.

    Postings are counted per account before any join, so a busy account is one row by then.
    """
    def postings(source: str, system: str) -> DataFrame:
        mine = lambda s: F.lit(int(s == system)).alias(s)
        return read_table(spark, tables_dir, f"{source}_{system}").where("account_no is not null").select(F.lit(source).alias("source"), "account_no", mine("legacy"), mine("migrated"))

    rows = None
    for source in ("ledger", "nightly"):
        for system in ("legacy", "migrated"):
            part = postings(source, system)
            rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("source", "account_no").agg(F.sum("legacy").alias("legacy"), F.sum("migrated").alias("migrated"))
    for system in ("legacy", "migrated"):
        accounts = read_table(spark, tables_dir, f"account_{system}").select("account_no", F.lit(True).alias(f"in_{system}")).distinct()
        counts = counts.join(accounts, "account_no", "left")
    known = {s: F.coalesce(f"in_{s}", F.lit(False)) for s in ("legacy", "migrated")}
    orphans = lambda s: F.when(known[s], 0).otherwise(F.col(s)).cast("long").alias(f"orphans_{s}")
    return counts.select("source", "account_no", orphans("legacy"), orphans("migrated"), (known["legacy"] & ~known["migrated"]).alias("caused_by_migration")).where(
        "orphans_legacy + orphans_migrated > 0")


ORPHANED_POSTINGS_SQL = """
WITH p AS (SELECT 'ledger' AS source, account_no, 0 AS new FROM ledger_legacy UNION ALL SELECT 'ledger', account_no, 1 FROM ledger_migrated
           UNION ALL SELECT 'nightly', account_no, 0 FROM nightly_legacy UNION ALL SELECT 'nightly', account_no, 1 FROM nightly_migrated),
     o AS (SELECT * FROM p WHERE account_no IS NOT NULL AND CASE WHEN new = 0 THEN account_no NOT IN (SELECT account_no FROM account_legacy)
                                                            ELSE account_no NOT IN (SELECT account_no FROM account_migrated) END)
SELECT source, account_no, count(*) FILTER (new = 0) AS orphans_legacy, count(*) FILTER (new = 1) AS orphans_migrated,
       account_no IN (SELECT account_no FROM account_legacy) AND account_no NOT IN (SELECT account_no FROM account_migrated) AS caused_by_migration
FROM o GROUP BY source, account_no
"""
