"""The three-run check for every night of a parallel run.

Each night the legacy system runs twice and its replacement once. What changes between the two legacy
runs is noise and left out; if rows still differ between them, the night can't judge the replacement.
All nights are compared in the same jobs, and each complete night gets a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.operators.noise import noise_by_group
from tablediff.operators.tally import compare
from tablediff.plans.ledger_breakdown import daily_counts
from tablediff.sources import fs, sinks
from tablediff.sources.parquet import read_table


def check_nights(run1: DataFrame, run2: DataFrame, candidate: DataFrame, night: str, row_id: str, out: str) -> DataFrame:
    """One row per ``night`` of any run, with its status, row counts and surplus.

    A night is ``incomplete`` if a run lacks it, else ``unstable`` if run 1 and run 2 differ, else ``equal`` or
    ``different``, which is run 1 against the candidate. Noise columns are those in which a night's rows of
    one ``row_id`` differ between run 1 and run 2; they are left out in all nights.

    Writes ``noise.json`` with the noise columns, ``nights.json`` with the result, and per complete night a folder with
    ``inputA_differences``, ``inputB_differences`` and ``metrics.json``.
    """
    spark = run1.sparkSession
    noise = noise_by_group(run1, run2, [night, row_id])
    sinks.write_json(spark.createDataFrame([(noise,)], "noise_columns array<string>"), fs.join(out, "noise.json"))
    check = compare(run1, candidate, exclude=noise).persist()
    try:
        new = daily_counts(check, night)
        legacy = daily_counts(compare(run1, run2, exclude=noise), night)
        both = new.join(legacy.select(F.col(night), F.col("rows_a").alias("rows_1"), F.col("rows_b").alias("rows_2"), (F.col("surplus_a") + F.col("surplus_b")).alias("unstable")),
                        night, "full_outer")
        there = lambda c: F.coalesce(c, F.lit(0)) > 0
        complete = there("rows_a") & there("rows_b") & there("rows_2")
        status = (F.when(~complete, "incomplete").when(F.col("unstable") > 0, "unstable")
                  .when(F.col("surplus_a") + F.col("surplus_b") > 0, "different").otherwise("equal"))
        zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
        known = lambda c, name: F.when(complete, F.col(c)).cast("long").alias(name)
        nights = both.select(night, status.alias("status"), zero("rows_a"), zero("rows_b"), known("unstable", "unstable_rows"), known("surplus_a", "surplus_a"), known("surplus_b", "surplus_b"))
        nights.write.json(fs.join(out, "nights.json"))
        found = spark.read.schema(nights.schema).json(fs.join(out, "nights.json"))
        write_nights(check.diff_rows(), found.where("status != 'incomplete'"), night, out)
    finally:
        check.unpersist()
    return found


def write_nights(differences: DataFrame, nights: DataFrame, night: str, out: str) -> None:
    """Write all nights' differences and metrics in two jobs, then move each night's into its folder."""
    spark, side = differences.sparkSession, differences.columns[0]
    together = fs.join(out, ".together")
    # one file per night and side unless there are very many rows
    (differences.join(F.broadcast(nights.select(night)), night, "left_semi").write.partitionBy(night, side).parquet(fs.join(together, "differences")))
    metrics = nights.withColumn("_night", F.col(night))
    metrics.write.partitionBy("_night").option("ignoreNullFields", "false").json(fs.join(together, "metrics"))
    rows = differences.drop(side, night).schema
    for name in fs.list_names(spark, fs.join(together, "metrics")):
        if not name.startswith("_night="):
            continue
        value = name.partition("=")[2]
        folder = fs.join(out, value)
        fs.mkdirs(spark, folder)
        fs.rename(spark, fs.join(together, "metrics", name), fs.join(folder, "metrics.json"))
        for s in "AB":
            written, target = fs.join(together, "differences", f"{night}={value}", f"{side}={s}"), fs.join(folder, f"input{s}_differences")
            if fs.exists(spark, written):
                fs.rename(spark, written, target)
            else:
                sinks.write_parquet(spark.createDataFrame([], rows), target)


def nightly_three_run_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status of every night of the parallel run."""
    runs = [read_table(spark, tables_dir, f"nightly_{r}") for r in ("legacy", "rerun", "migrated")]
    return check_nights(*runs, night="run_date", row_id="posting_id", out=fs.work_folder(spark, "nights"))


NIGHTLY_THREE_RUN_CHECKS_SQL = """
WITH a AS (SELECT * EXCLUDE (run_id, loaded_at, seq_no) FROM nightly_legacy), a2 AS (SELECT * EXCLUDE (run_id, loaded_at, seq_no) FROM nightly_rerun),
     b AS (SELECT * EXCLUDE (run_id, loaded_at, seq_no) FROM nightly_migrated),
     n AS (SELECT run_date FROM a UNION SELECT run_date FROM a2 UNION SELECT run_date FROM b),
     per AS (SELECT run_date, (SELECT count(*) FROM a WHERE a.run_date = n.run_date) AS ra, (SELECT count(*) FROM a2 WHERE a2.run_date = n.run_date) AS r2,
                    (SELECT count(*) FROM b WHERE b.run_date = n.run_date) AS rb FROM n),
     sa AS (SELECT run_date, count(*) AS n FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b) GROUP BY run_date),
     sb AS (SELECT run_date, count(*) AS n FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a) GROUP BY run_date),
     u AS (SELECT run_date, count(*) AS n FROM ((SELECT * FROM a EXCEPT ALL SELECT * FROM a2) UNION ALL (SELECT * FROM a2 EXCEPT ALL SELECT * FROM a)) GROUP BY run_date),
     r AS (SELECT per.*, coalesce(sa.n, 0) AS sa, coalesce(sb.n, 0) AS sb, coalesce(u.n, 0) AS u, ra > 0 AND r2 > 0 AND rb > 0 AS complete
           FROM per LEFT JOIN sa USING (run_date) LEFT JOIN sb USING (run_date) LEFT JOIN u USING (run_date))
SELECT run_date, CASE WHEN NOT complete THEN 'incomplete' WHEN u > 0 THEN 'unstable' WHEN sa + sb > 0 THEN 'different' ELSE 'equal' END AS status,
       ra::BIGINT AS rows_a, rb::BIGINT AS rows_b, CASE WHEN complete THEN u::BIGINT END AS unstable_rows,
       CASE WHEN complete THEN sa::BIGINT END AS surplus_a, CASE WHEN complete THEN sb::BIGINT END AS surplus_b
FROM r
"""
