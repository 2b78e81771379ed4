"""The comparison job: compare two Parquet inputs and write differences, metrics and changes.

Outputs under the output folder:

* ``inputA_differences``, ``inputB_differences``: each side's surplus rows, one per copy, as
  Parquet or lossless CSV;
* ``metrics.json``: one JSON object with groups ``A``, ``B`` and ``general``;
* ``analysis.json``: whether row analysis ran, or why it was skipped;
* ``A_to_B_changes.json``, ``B_to_A_changes.json``: change records, when analysis ran;
* ``layout.json``: how the columns of both inputs line up, when they are matched by name.

With ``fingerprints`` the difference rows carry ``row_fingerprint``, by which change records name
the rows they are about.

When both inputs share one schema, a single Spark job computes the tally, writes both
difference folders and collects the metrics' counts on the way (``Dataset.observe``), so the
inputs are scanned and shuffled once and nothing is cached. Otherwise the tally is persisted
for the three actions that read it.

The job refuses to start if an input is missing or the output exists. It never exposes a
partial output: every part is written into a staging folder next to the output, named after
the request, and the finished folder is moved into place in one rename. A run stopped
part-way leaves its staging folder behind; starting the same request again recognises it,
keeps every part that was completely written (those hold a marker that is written last) and writes
only the rest. Nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablediff.operators.columns import schema_report
from tablediff.operators.tally import Comparison, compare
from tablediff.operators.analysis import change_report_of
from tablediff.operators.matching import materialize
from tablediff.sources import fs, sinks
from tablediff.sources.parquet import read_parquet

log = logging.getLogger(__name__)

# Written into a part once everything else in it is; only such parts survive a restart.
COMPLETE = "_COMPLETE"
FORMATS = ("parquet", "csv")
DIFF_MODES = ("None", "Row")


class InputMissing(ValueError):
    """An input of a run does not exist."""


class OutputExists(ValueError):
    """The output folder of a run exists already."""


class StopRequested(Exception):
    """Raised when a run was asked to stop after a given step."""


@dataclass
class JobResult:
    out: str
    status: str
    counts: dict
    reused_parts: list[str] = field(default_factory=list)
    comparison: Comparison | None = None
    report: DataFrame | None = None  # the change report, when row analysis ran


def analysis_status(surplus_a, surplus_b, requested: bool, threshold: int | None):
    """Whether row analysis runs, decided in this order.

    ``empty`` if either side has no surplus; ``not_requested``; ``over_threshold`` if either
    surplus (copies counted) exceeds the threshold, which itself still passes; else ``run``.
    Without a threshold no surplus is too large.
    Works on Python numbers and on Spark columns alike.
    """
    threshold = 2**63 - 1 if threshold is None else threshold
    if isinstance(surplus_a, int) and isinstance(surplus_b, int):
        if surplus_a == 0 or surplus_b == 0:
            return "empty"
        if not requested:
            return "not_requested"
        if surplus_a > threshold or surplus_b > threshold:
            return "over_threshold"
        return "run"
    return (
        F.when((surplus_a == 0) | (surplus_b == 0), F.lit("empty"))
        .when(F.lit(not requested), F.lit("not_requested"))
        .when((surplus_a > threshold) | (surplus_b > threshold), F.lit("over_threshold"))
        .otherwise(F.lit("run"))
    )


def request_token(spark, input_a, input_b, out, *options) -> str:
    """A name for this request on these very files: parts written from older inputs are never taken up."""
    files = [fs.file_states(spark, p) for p in (input_a, input_b)]
    payload = json.dumps([files, input_a, input_b, out, *options])
    return hashlib.sha256(payload.encode("utf-8")).hexdigest()[:16]


def staging_folder(out: str, token: str) -> str:
    parent, _, name = out.rstrip("/").rpartition("/")
    return f"{parent}/.{name}.staging-{token}"


def _completed(spark: SparkSession, staging: str, part: str, side_name: str) -> str | None:
    """A completely written copy of ``part`` left in the staging folder, if any."""
    for name in sorted(fs.list_names(spark, fs.join(staging, "parts"))):
        if name.startswith(part + "@"):
            p = fs.join(staging, "parts", name)
            sides = [fs.join(p, f"{side_name}={side}") for side in "AB"] if part == "differences" else []
            if fs.exists(spark, fs.join(p, COMPLETE)) and all(fs.exists(spark, x) for x in sides):
                return p
    for name in sorted(fs.list_names(spark, staging)):
        if name.startswith("publish-"):
            p = fs.join(staging, name, part)
            if fs.exists(spark, fs.join(p, COMPLETE)):
                return p
    return None


def validate(spark: SparkSession, input_a: str, input_b: str, out: str) -> None:
    """Fail, naming the path, if an input is missing or the output already exists."""
    if not fs.exists(spark, input_a):
        raise InputMissing(f"Input {input_a} does not exist")
    if not fs.exists(spark, input_b):
        raise InputMissing(f"Input {input_b} does not exist")
    if fs.exists(spark, out):
        raise OutputExists(f"Output {out} already exists")


def run_comparison(
    spark: SparkSession,
    input_a: str,
    input_b: str,
    out: str,
    out_format: str = "parquet",
    diff: str = "None",
    exclude=(),
    threshold: int | None = None,
    strategy: str = "values",
    stop_after: str | None = None,
    by: str = "position",
    fingerprints: bool = False,
) -> JobResult:
    """Run the whole comparison of the Parquet inputs ``input_a`` and ``input_b``.

    ``out_format`` is ``parquet`` or ``csv``; ``diff="Row"`` asks for row analysis, which
    runs only if both sides have surplus rows, and no more than ``threshold`` if one is given. ``by="name"``
    compares the columns that both inputs have. ``stop_after``
    names a part after which the run stops without publishing (to stage work early); calling
    again with the same arguments finishes it.
    """
    if out_format not in FORMATS:
        raise ValueError(f"unknown output format {out_format!r}")
    if diff not in DIFF_MODES:
        raise ValueError(f"unknown analysis mode {diff!r}")
    exclude = list(exclude or [])
    validate(spark, input_a, input_b, out)
    token = request_token(spark, input_a, input_b, out, out_format, diff, exclude, threshold, strategy, by, fingerprints)
    staging = staging_folder(out, token)
    attempt = uuid.uuid4().hex[:8]
    fs.mkdirs(spark, fs.join(staging, "parts"))

    comparison = compare(read_parquet(spark, input_a), read_parquet(spark, input_b),
                         exclude=exclude, by=by, strategy=strategy)
    if not comparison.width_a or not comparison.width_b:
        raise ValueError("every column is excluded; nothing is left to compare")
    if not comparison.layout.columns:
        raise ValueError("the inputs have no column in common")
    # With one schema on both sides, a single job writes both difference folders and
    # collects the counts on the way; otherwise the tally is kept for three actions.
    one_pass = strategy == "values" and comparison.shares_schema()
    if not one_pass:
        comparison.persist()
    done: dict[str, str] = {}
    reused: list[str] = []
    report = None
    observed: dict = {}

    def stage(part: str, write) -> None:
        found = _completed(spark, staging, part, comparison.side_name)
        if found:
            done[part] = found
            reused.append(part)
        else:
            target = fs.join(staging, "parts", f"{part}@{attempt}")
            write(target)
            fs.write_text(spark, fs.join(target, COMPLETE), "")
            done[part] = target
        if stop_after == part:
            raise StopRequested(part)

    def write_both(path: str) -> None:
        observation = Observation("tablediff_counts")
        comparison.observe_counts(observation)
        sinks.write_differences_by_side(spark, comparison.diff_rows(fingerprints), path, out_format)
        observed.update(observation.get)

    try:
        if one_pass:
            stage("differences", write_both)
            both = done.pop("differences")
            done["inputA_differences"] = fs.join(both, f"{comparison.side_name}=A")
            done["inputB_differences"] = fs.join(both, f"{comparison.side_name}=B")
            if "differences" in reused:
                reused[reused.index("differences"):reused.index("differences") + 1] = [
                    "inputA_differences", "inputB_differences"]
            if stop_after in ("inputA_differences", "inputB_differences"):
                raise StopRequested(stop_after)
        else:
            stage("inputA_differences", lambda p: sinks.write_differences(
                spark, comparison.surplus_rows("A", with_fingerprint=fingerprints), p, out_format))
            stage("inputB_differences", lambda p: sinks.write_differences(
                spark, comparison.surplus_rows("B", with_fingerprint=fingerprints), p, out_format))
        counts_row = _counts_row(comparison, observed)
        counts = spark.createDataFrame([counts_row], comparison.counts().schema)
        stage("metrics.json", lambda p: sinks.write_json(sinks.metrics_object(counts, exclude), p))
        status = analysis_status(int(counts_row["surplus_a"]), int(counts_row["surplus_b"]),
                                 diff == "Row", threshold)
        stage("analysis.json", lambda p: sinks.write_json(spark.createDataFrame(
            [(status, int(counts_row["surplus_a"]), int(counts_row["surplus_b"]), threshold)],
            "status string, surplus_a bigint, surplus_b bigint, threshold int"), p))
        if status == "run":
            report = materialize(change_report_of(comparison))
            for direction, part in (("A_to_B", "A_to_B_changes.json"), ("B_to_A", "B_to_A_changes.json")):
                stage(part, lambda p, d=direction: sinks.write_json(
                    sinks.change_records(report.where(F.col("direction") == d)), p, one_file=False))
        else:
            log.info("Row analysis skipped: %s", status)
        if by == "name":
            stage("layout.json", lambda p: sinks.write_json(schema_report(spark, comparison.a, comparison.b), p))
        publish = fs.join(staging, f"publish-{attempt}")
        fs.mkdirs(spark, publish)
        for part, path in done.items():
            fs.rename(spark, path, fs.join(publish, part))
        fs.rename(spark, publish, out)
    except StopRequested:
        return JobResult(out, "stopped", dict(observed), reused, comparison, report)
    finally:
        comparison.unpersist()
    return JobResult(out, status, counts_row, reused, comparison, report)


def _counts_row(comparison: Comparison, observed: dict) -> dict:
    """The counts row, from the observation of the writing job or, on a resumed run, anew."""
    if not observed:
        return comparison.counts().collect()[0].asDict()
    row = {k: int(observed[k]) for k in
           ("rows_a", "rows_b", "distinct_a", "distinct_b", "surplus_a", "surplus_b", "same")}
    rows_a = row["rows_a"]
    row["same_percent"] = (row["same"] * 10000 // rows_a) / 100.0 if rows_a > 0 else None
    row["columns_a"], row["columns_b"] = comparison.width_a, comparison.width_b
    return row


def read_differences(spark: SparkSession, out: str, out_format: str = "parquet") -> DataFrame:
    """Both written difference folders as one table, tagged as ``Comparison.diff_rows`` does."""
    a = sinks.read_differences(spark, fs.join(out, "inputA_differences"), out_format)
    b = sinks.read_differences(spark, fs.join(out, "inputB_differences"), out_format)
    name = "side"
    while name in {c.lower() for c in a.columns}:
        name += "_"
    return a.select(F.lit("A").alias(name), "*").unionByName(b.select(F.lit("B").alias(name), "*"))
