"""Where the ledger differences lie: per account, per posting, per value date, per copy count.

Every breakdown reads the tally of the comparison (one row per distinct row with its count
in each run) and aggregates it again by one column. Spark combines rows in each task before
that second shuffle, so an account holding a large share of all rows costs one shuffled
record per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablediff.functions.cells import fingerprint64
from tablediff.operators.tally import Comparison, percent_of
from tablediff.plans.ledger import ledger_comparison
from tablediff.plans.ledger_analysis import LEDGER_COLUMNS


def _sa() -> Column:
    return F.greatest(F.col("_ca") - F.col("_cb"), F.lit(0))


def _sb() -> Column:
    return F.greatest(F.col("_cb") - F.col("_ca"), F.lit(0))


def key_of(comparison: Comparison, name: str) -> Column:
    """The tally column holding the compared cell ``name``."""
    for c in comparison.layout.columns:
        if c.name == name:
            return F.col(c.key)
    raise KeyError(name)


def surplus_by(comparison: Comparison, name: str) -> DataFrame:
    """Surplus copies per value of one column (NULL forms one group); only values with some."""
    t = comparison.tally().where(F.col("_ca") != F.col("_cb"))
    return (
        t.groupBy(key_of(comparison, name).alias(name))
        .agg(F.sum(_sa()).cast("long").alias("surplus_a"), F.sum(_sb()).cast("long").alias("surplus_b"))
    )


def diff_counts_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus rows per account on each side."""
    return surplus_by(ledger_comparison(spark, tables_dir), "account_no")


def top_accounts_by_surplus(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most surplus rows on both sides together."""
    per = surplus_by(ledger_comparison(spark, tables_dir), "account_no").where(F.col("account_no").isNotNull())
    per = per.withColumn("total", F.col("surplus_a") + F.col("surplus_b")).where(F.col("total") > 0)
    top = per.orderBy(F.col("total").desc(), F.col("account_no").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("account_no").asc()))
    return top.select(rank.cast("int").alias("rank"), "account_no", "surplus_a", "surplus_b", "total")


def duplicate_rows_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored more than once in either run, with their copy counts on both sides."""
    copies = ledger_comparison(spark, tables_dir).copies()
    return copies.where((F.col("copies_a") >= 2) | (F.col("copies_b") >= 2))


def copy_count_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows both runs hold, but with different numbers of copies."""
    copies = ledger_comparison(spark, tables_dir).copies()
    return copies.where((F.col("copies_a") > 0) & (F.col("copies_b") > 0) & (F.col("copies_a") != F.col("copies_b")))


def _per_posting(comparison: Comparison) -> DataFrame:
    t = comparison.tally()
    return t.groupBy(key_of(comparison, "posting_id").alias("posting_id")).agg(
        F.sum("_ca").cast("long").alias("rows_a"),
        F.sum("_cb").cast("long").alias("rows_b"),
        F.sum(_sa()).cast("long").alias("surplus_a"),
        F.sum(_sb()).cast("long").alias("surplus_b"),
    )


def surplus_by_change_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each side's surplus split into postings absent from the other run and altered ones."""
    p = _per_posting(ledger_comparison(spark, tables_dir))
    a = p.where(F.col("surplus_a") > 0).select(
        F.lit("A").alias("side"),
        F.when(F.col("rows_b") == 0, "absent").otherwise("altered").alias("kind"), F.col("surplus_a").alias("n"))
    b = p.where(F.col("surplus_b") > 0).select(
        F.lit("B").alias("side"),
        F.when(F.col("rows_a") == 0, "absent").otherwise("altered").alias("kind"), F.col("surplus_b").alias("n"))
    return a.unionByName(b).groupBy("side", "kind").agg(F.sum("n").cast("long").alias("surplus_rows"))


def posting_level_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings present in both runs whose rows differ, with their surplus on each side."""
    p = _per_posting(ledger_comparison(spark, tables_dir))
    return p.where((F.col("rows_a") > 0) & (F.col("rows_b") > 0) & ((F.col("surplus_a") + F.col("surplus_b")) > 0))


def daily_counts(comparison: Comparison, name: str = "value_date") -> DataFrame:
    """Per value of one compared column: rows, surplus, matched rows and match rate."""
    t = comparison.tally()
    per = t.groupBy(key_of(comparison, name).alias(name)).agg(
        F.sum("_ca").cast("long").alias("rows_a"),
        F.sum("_cb").cast("long").alias("rows_b"),
        F.sum(_sa()).cast("long").alias("surplus_a"),
        F.sum(_sb()).cast("long").alias("surplus_b"),
    )
    same = F.col("rows_a") - F.col("surplus_a")
    return per.select(name, "rows_a", "rows_b", "surplus_a", "surplus_b", same.alias("same"),
                      percent_of(same, F.col("rows_a")).alias("same_percent"))


def daily_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rate of the runs per value date."""
    return daily_counts(ledger_comparison(spark, tables_dir))


# ----- approximate counts from fixed-size fingerprints ----------------------------------

def _fingerprints64(comparison: Comparison, side: str) -> DataFrame:
    df = comparison.a if side == "A" else comparison.b
    cells = [(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return df.select(fingerprint64(cells).alias("_fp"))


def approx_distinct_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct rows per side from a HyperLogLog sketch of 64-bit row fingerprints.

    The sketch has a fixed size whatever the table size; a relative standard deviation of
    0.5% keeps the estimate well within 2% of the exact count.
    """
    c = ledger_comparison(spark, tables_dir)
    parts = [
        _fingerprints64(c, s).agg(F.approx_count_distinct("_fp", 0.005).cast("double").alias("estimate"))
        .select(F.lit(s).alias("side"), "estimate")
        for s in ("A", "B")
    ]
    return parts[0].unionByName(parts[1])


def _approx_tally(comparison: Comparison) -> DataFrame:
    a = _fingerprints64(comparison, "A").select("_fp", F.lit(1).alias("_ca"), F.lit(0).alias("_cb"))
    b = _fingerprints64(comparison, "B").select("_fp", F.lit(0).alias("_ca"), F.lit(1).alias("_cb"))
    return a.unionByName(b).groupBy("_fp").agg(F.sum("_ca").alias("_ca"), F.sum("_cb").alias("_cb"))


def approx_diff_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus counts from a tally of 8-byte row fingerprints instead of whole rows.

    Unequal rows collide with probability about 2^-64 per pair, which can only hide a
    difference, so the counts never exceed the exact ones.
    """
    t = _approx_tally(ledger_comparison(spark, tables_dir))
    s = t.agg(F.sum(_sa()).cast("double").alias("a"), F.sum(_sb()).cast("double").alias("b"))
    zero = F.lit(0.0)
    return s.select(F.lit("A").alias("side"), F.coalesce("a", zero).alias("surplus_rows")).unionByName(
        s.select(F.lit("B").alias("side"), F.coalesce("b", zero).alias("surplus_rows")))


def approx_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched rows and match rate from the fingerprint tally."""
    t = _approx_tally(ledger_comparison(spark, tables_dir))
    s = t.agg(F.coalesce(F.sum("_ca"), F.lit(0)).alias("rows_a"),
              F.coalesce(F.sum(F.least("_ca", "_cb")), F.lit(0)).alias("same"))
    return s.select(F.col("same").cast("double").alias("same_count"),
                    percent_of(F.col("same"), F.col("rows_a")).alias("same_percent"))


# ----- the same results in SQL ----------------------------------------------------------

_AB = """
WITH a AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_legacy),
     b AS (SELECT * EXCLUDE (run_id, loaded_at) FROM ledger_migrated),
     sa AS (SELECT * FROM a EXCEPT ALL SELECT * FROM b),
     sb AS (SELECT * FROM b EXCEPT ALL SELECT * FROM a)"""

_COLS = ", ".join(LEDGER_COLUMNS)

DIFF_COUNTS_BY_ACCOUNT_SQL = _AB + """
SELECT account_no, sum(x)::BIGINT AS surplus_a, sum(y)::BIGINT AS surplus_b FROM (
  SELECT account_no, 1 AS x, 0 AS y FROM sa UNION ALL SELECT account_no, 0, 1 FROM sb)
GROUP BY account_no
"""

TOP_ACCOUNTS_BY_SURPLUS_SQL = _AB + """,
     per AS (SELECT account_no, sum(x)::BIGINT AS surplus_a, sum(y)::BIGINT AS surplus_b,
                    (sum(x) + sum(y))::BIGINT AS total FROM (
               SELECT account_no, 1 AS x, 0 AS y FROM sa UNION ALL SELECT account_no, 0, 1 FROM sb)
             WHERE account_no IS NOT NULL GROUP BY account_no)
SELECT (row_number() OVER (ORDER BY total DESC, account_no))::INTEGER AS rank, account_no, surplus_a, surplus_b, total
FROM per ORDER BY total DESC, account_no LIMIT 10
"""

_COPIES = _AB + f""",
     c AS (SELECT {_COLS}, sum(x)::BIGINT AS copies_a, sum(y)::BIGINT AS copies_b FROM (
             SELECT *, 1 AS x, 0 AS y FROM a UNION ALL SELECT *, 0, 1 FROM b) GROUP BY {_COLS})"""

DUPLICATE_ROWS_BY_SIDE_SQL = _COPIES + "\nSELECT * FROM c WHERE copies_a >= 2 OR copies_b >= 2\n"

COPY_COUNT_MISMATCHES_SQL = _COPIES + "\nSELECT * FROM c WHERE copies_a > 0 AND copies_b > 0 AND copies_a <> copies_b\n"

SURPLUS_BY_CHANGE_KIND_SQL = _AB + """
SELECT 'A' AS side, CASE WHEN posting_id IN (SELECT posting_id FROM b WHERE posting_id IS NOT NULL)
                         THEN 'altered' ELSE 'absent' END AS kind, count(*)::BIGINT AS surplus_rows
FROM sa GROUP BY ALL
UNION ALL
SELECT 'B', CASE WHEN posting_id IN (SELECT posting_id FROM a WHERE posting_id IS NOT NULL)
                 THEN 'altered' ELSE 'absent' END, count(*)::BIGINT
FROM sb GROUP BY ALL
"""

POSTING_LEVEL_DIFFERENCES_SQL = _AB + """,
     ra AS (SELECT posting_id, count(*) AS n FROM a GROUP BY posting_id),
     rb AS (SELECT posting_id, count(*) AS n FROM b GROUP BY posting_id),
     xa AS (SELECT posting_id, count(*) AS n FROM sa GROUP BY posting_id),
     xb AS (SELECT posting_id, count(*) AS n FROM sb GROUP BY posting_id)
SELECT ra.posting_id, ra.n::BIGINT AS rows_a, rb.n::BIGINT AS rows_b,
       coalesce(xa.n, 0)::BIGINT AS surplus_a, coalesce(xb.n, 0)::BIGINT AS surplus_b
FROM ra JOIN rb ON ra.posting_id = rb.posting_id
LEFT JOIN xa ON xa.posting_id = ra.posting_id LEFT JOIN xb ON xb.posting_id = ra.posting_id
WHERE coalesce(xa.n, 0) + coalesce(xb.n, 0) > 0
"""

DAILY_MATCH_RATE_SQL = _AB + """,
     d AS (SELECT value_date, sum(ra)::BIGINT AS rows_a, sum(rb)::BIGINT AS rows_b,
                  sum(xa)::BIGINT AS surplus_a, sum(xb)::BIGINT AS surplus_b FROM (
             SELECT value_date, 1 AS ra, 0 AS rb, 0 AS xa, 0 AS xb FROM a
             UNION ALL SELECT value_date, 0, 1, 0, 0 FROM b
             UNION ALL SELECT value_date, 0, 0, 1, 0 FROM sa
             UNION ALL SELECT value_date, 0, 0, 0, 1 FROM sb) GROUP BY value_date)
SELECT value_date, rows_a, rows_b, surplus_a, surplus_b, (rows_a - surplus_a)::BIGINT AS same,
       CASE WHEN rows_a > 0 THEN (((rows_a - surplus_a) * 10000) // rows_a) / 100.0 END::DOUBLE AS same_percent
FROM d
"""
