"""Several comparisons at once: all table pairs of a migration in one session.

Every pair runs the whole job into its own folder. Pairs run side by side, so that short ones fill the
cluster while a long one ends, and a pair that fails leaves the others alone.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablediff.plans.job import JobResult, run_comparison
from tablediff.sources import fs
from tablediff.sources.parquet import table_path

log = logging.getLogger(__name__)

#: Pairs that run at the same time.
AT_ONCE = 4


@dataclass
class PairOutcome:
    """``equal``, ``different`` or ``failed``, with the result or the error."""

    status: str
    result: JobResult | None = None
    error: Exception | None = None


def run_suite(spark: SparkSession, pairs: Mapping[str, tuple[str, str]], out: str, at_once: int = AT_ONCE, **options) -> dict[str, PairOutcome]:
    """Compare each pair of Parquet inputs with ``run_comparison`` and its ``options``, into ``out``/<pair's name>."""
    def run(name: str) -> PairOutcome:
        try:
            result = run_comparison(spark, *pairs[name], fs.join(out, name), **options)
        except Exception as error:  # whatever stops one pair must not stop the others
            log.warning("Pair %s failed: %s", name, error)
            return PairOutcome("failed", error=error)
        equal = result.counts["surplus_a"] == result.counts["surplus_b"] == 0
        return PairOutcome("equal" if equal else "different", result)

    fs.mkdirs(spark, out)
    with ThreadPoolExecutor(at_once) as pool:
        # threads take over the caller's job group and scheduler pool
        return dict(zip(pairs, pool.map(inheritable_thread_target(spark)(run), pairs)))


SUITE = {
    "ledger": ("ledger_legacy", "ledger_migrated"),
    "accounts": ("account_legacy", "account_migrated"),
    "nightly": ("nightly_legacy", "nightly_migrated"),
    "positions": ("positions_legacy", "positions_migrated"),
}


def migration_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every table pair of the migration, compared on the columns that both have.

    The positions were never delivered, so that pair fails and the others show that it doesn't matter to them.
    """
    pairs = {name: tuple(table_path(tables_dir, t) for t in tables) for name, tables in SUITE.items()}
    ended = run_suite(spark, pairs, fs.join(fs.work_folder(spark, "suite"), "out"), by="name", exclude=["run_id", "loaded_at", "seq_no"])
    rows = []
    for name, pair in ended.items():
        counts = pair.result and pair.result.counts
        rows.append((name, pair.status, *((len(pair.result.comparison.layout.columns), *[counts[c] for c in ("rows_a", "rows_b", "surplus_a", "surplus_b", "same_percent")])
                                          if counts else (None,) * 6)))
    return spark.createDataFrame(rows, "pair string, status string, compared_columns int, rows_a long, rows_b long, surplus_a long, surplus_b long, same_percent double")


def _pair_sql(name: str, a: str, b: str, columns: int) -> str:
    return f"""SELECT '{name}' AS pair, CASE WHEN sa + sb = 0 THEN 'equal' ELSE 'different' END AS status, {columns}::INTEGER AS compared_columns,
  ra::BIGINT AS rows_a, rb::BIGINT AS rows_b, sa::BIGINT AS surplus_a, sb::BIGINT AS surplus_b,
  CASE WHEN ra > 0 THEN ((ra - sa) * 10000 // ra) / 100.0 END::DOUBLE AS same_percent
FROM (SELECT (SELECT count(*) FROM ({a})) AS ra, (SELECT count(*) FROM ({b})) AS rb,
             (SELECT count(*) FROM ({a} EXCEPT ALL {b})) AS sa, (SELECT count(*) FROM ({b} EXCEPT ALL {a})) AS sb)"""


_ACCOUNT = "SELECT account_no, holder_name, opened_on, credit_limit::VARCHAR, status, branch_code FROM account_"
MIGRATION_SUITE_SQL = "\nUNION ALL\n".join([
    _pair_sql("ledger", *[f"SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_{r}" for r in ("legacy", "migrated")], 11),
    _pair_sql("accounts", _ACCOUNT + "legacy", _ACCOUNT + "migrated", 6),
    _pair_sql("nightly", *[f"SELECT * EXCLUDE (run_id, loaded_at, seq_no) FROM nightly_{r}" for r in ("legacy", "migrated")], 12),
    "SELECT 'positions', 'failed', NULL, NULL, NULL, NULL, NULL, NULL",
])
