"""Comparison runs started from argument lists, as on a command line.

Arguments follow the rules of submitted requests (:mod:`tablediff.plans.requests`). A launch ends as

* ``done``: the run is finished and its output published;
* ``invalid arguments``, ``input missing`` or ``output exists``: it was refused, and nothing was read or written.

Row analysis runs if it is asked for and both sides have surplus rows, no more than
``spark.tablediff.threshold`` each (200 unless set).
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablediff.plans.job import InputMissing, JobResult, OutputExists, run_comparison
from tablediff.plans.requests import parse_requests
from tablediff.sources import fs
from tablediff.sources.parquet import table_path

THRESHOLD_SETTING, THRESHOLD = "spark.tablediff.threshold", 200


@dataclass
class Launch:
    """How a launch ended: its outcome, why it was refused, and its result if it wasn't."""

    outcome: str
    reason: str | None = None
    result: JobResult | None = None


def launch(spark: SparkSession, argv: list[str]) -> Launch:
    """Run the comparison that ``argv`` asks for. Failures of a run that was not refused are raised."""
    asked = parse_requests(spark.createDataFrame([(argv,)], "argv array<string>")).first()
    if not asked.valid:
        return Launch("invalid arguments", asked.error)
    threshold = int(spark.conf.get(THRESHOLD_SETTING, str(THRESHOLD)))
    try:
        return Launch("done", result=run_comparison(
            spark, asked.input_a, asked.input_b, asked.out, out_format=asked.out_format, diff=asked.diff_mode,
            exclude=asked.exclude, threshold=threshold, fingerprints=asked.diff_mode == "Row"))
    except InputMissing as e:
        return Launch("input missing", str(e))
    except OutputExists as e:
        return Launch("output exists", str(e))


def main(argv: list[str] | None = None) -> int:
    """One launch in a session of its own; returns 0 if it is done and 2 if it was refused."""
    spark = SparkSession.builder.appName("tablediff").getOrCreate()
    try:
        ended = launch(spark, sys.argv[1:] if argv is None else argv)
    finally:
        spark.stop()
    print(ended.outcome + (f": {ended.reason}" if ended.reason else ""), file=sys.stderr if ended.reason else sys.stdout)
    return 2 if ended.reason else 0


def command_line_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five launches over the nightly runs and how each ended.

    A plain run, a CSV run with row analysis, the plain run again (its output exists by then), one
    without its second input and one that names its output twice.
    """
    folder = fs.work_folder(spark, "command-line")
    a, b = (table_path(tables_dir, name) for name in ("nightly_legacy", "nightly_migrated"))
    out = [fs.join(folder, f"out{k}") for k in (1, 2, 3, 4)]
    excluded = ["-e", "run_id,loaded_at,seq_no"]
    plain = ["-o", out[0], "--inputA", a, "--inputB", b, *excluded]
    launches = [
        plain,
        ["-o", out[1], "--inputA", a, "--inputB", b, *excluded, "-f", "csv", "-d", "Row"],
        plain,
        ["-o", out[2], "--inputA", a, "--inputB", b + "-of-another-day", *excluded],
        ["-o", out[3], "-o", out[3], "--inputA", a, "--inputB", b, *excluded],
    ]
    rows = []
    for number, argv in enumerate(launches, 1):
        ended = launch(spark, argv)
        found = ended.result and (ended.result.counts["surplus_a"], ended.result.counts["surplus_b"], ended.result.status == "run")
        rows.append((number, ended.outcome, *(found or (None, None, None))))
    return spark.createDataFrame(rows, "launch int, outcome string, surplus_a long, surplus_b long, analysed boolean")
