"""Comparison requests: turn submitted argument lists into run options, or reject them.

A request is the argument list of one comparison run. Options are ``--inputA``,
``--inputB``, ``-o``/``--out`` (all required), ``-f``/``--format`` (``parquet`` or ``csv``,
default ``parquet``), ``-d``/``--diff`` (``None`` or ``Row``, default ``None``) and
``-e``/``--exclude`` (a comma-separated list), each followed by exactly one value, in any
order. Values are matched exactly, case included. The exclusion list is split at every comma
and its items are kept as written: spaces, empty items and repeats included.

Parsing runs as Spark column expressions over the request table, so millions of requests are
checked in parallel without a Python function per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.sources.parquet import read_table

REQUESTS = "compare_requests"

# Every spelling of each option, mapped to the option it sets.
OPTION_SPELLINGS = {
    "--inputA": "input_a",
    "--inputB": "input_b",
    "-o": "out",
    "--out": "out",
    "-f": "out_format",
    "--format": "out_format",
    "-d": "diff_mode",
    "--diff": "diff_mode",
    "-e": "exclude",
    "--exclude": "exclude",
}
REQUIRED = {"input_a": "--inputA", "input_b": "--inputB", "out": "--out"}
FORMATS = ["parquet", "csv"]
DIFF_MODES = ["None", "Row"]


def _spellings() -> Column:
    return F.create_map(*[x for k, v in OPTION_SPELLINGS.items() for x in (F.lit(k), F.lit(v))])


def _option_pairs(argv: Column) -> Column:
    """(name, option, value) for each option position; the value is NULL when missing."""
    n = F.size(argv)
    positions = F.filter(F.sequence(F.lit(0), n), lambda i: (i % 2 == 0) & (i < n))
    return F.transform(positions, lambda i: F.struct(
        F.try_element_at(argv, i + 1).alias("name"),
        F.element_at(_spellings(), F.try_element_at(argv, i + 1)).alias("option"),
        F.try_element_at(argv, i + 2).alias("value"),
    ))


def _has(pairs: Column, option: str) -> Column:
    return F.exists(pairs, lambda p: p["option"] == option)


def _value(pairs: Column, option: str) -> Column:
    return F.try_element_at(F.filter(pairs, lambda p: p["option"] == option), F.lit(1))["value"]


def parse_requests(requests: DataFrame, argv: str = "argv") -> DataFrame:
    """Add the parsed options of each request: ``valid``, the option columns and ``error``.

    For a rejected request the option columns are NULL and ``error`` says why; for a valid
    one ``error`` is NULL and defaults fill the optional options.
    """
    pairs = _option_pairs(F.col(argv))
    with_pairs = requests.withColumn("_pairs", pairs)
    p = F.col("_pairs")
    unknown = F.filter(p, lambda x: x["option"].isNull())
    missing_value = F.filter(p, lambda x: x["value"].isNull() & x["option"].isNotNull())
    options = F.transform(p, lambda x: x["option"])
    fmt, diff = _value(p, "out_format"), _value(p, "diff_mode")
    present = {o: _has(p, o) for o in ("input_a", "input_b", "out")}
    checks = [
        (F.size(unknown) > 0, F.concat(F.lit("unknown option "), F.coalesce(F.try_element_at(unknown, F.lit(1))["name"], F.lit("NULL")))),
        (F.size(missing_value) > 0,
         F.concat(F.lit("option "), F.try_element_at(missing_value, F.lit(1))["name"], F.lit(" is missing its value"))),
        (F.size(F.array_distinct(options)) < F.size(options), F.lit("an option is given more than once")),
        (fmt.isNotNull() & ~fmt.isin(*FORMATS),
         F.concat(F.lit("format must be parquet or csv, not '"), fmt, F.lit("'"))),
        (diff.isNotNull() & ~diff.isin(*DIFF_MODES),
         F.concat(F.lit("diff must be None or Row, not '"), diff, F.lit("'"))),
    ] + [(~present[o], F.lit(f"missing required option {flag}")) for o, flag in REQUIRED.items()]
    error = F.coalesce(*[F.when(cond, msg) for cond, msg in checks])
    ok = error.isNull()
    ex = _value(p, "exclude")
    out = with_pairs.withColumn("error", error).withColumn("valid", ok)
    return out.select(
        *[c for c in requests.columns],
        "valid",
        F.when(ok, _value(p, "input_a")).alias("input_a"),
        F.when(ok, _value(p, "input_b")).alias("input_b"),
        F.when(ok, _value(p, "out")).alias("out"),
        F.when(ok, F.coalesce(fmt, F.lit("parquet"))).alias("out_format"),
        F.when(ok, F.coalesce(diff, F.lit("None"))).alias("diff_mode"),
        F.when(ok, F.when(ex.isNull(), F.array().cast("array<string>")).otherwise(F.split(ex, ",", -1))).alias("exclude"),
        "error",
    )


def comparison_request_parsing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submitted request with its parsed run options or the reason it is rejected."""
    parsed = parse_requests(read_table(spark, tables_dir, REQUESTS))
    return parsed.select("request_id", "valid", "input_a", "input_b", "out", "out_format", "diff_mode",
                         "exclude", "error")


def exclusion_warnings(spark: SparkSession, tables_dir: str, table: str = "ledger_legacy") -> DataFrame:
    """Per valid request, the exclusion items that match no column of the compared table."""
    columns = read_table(spark, tables_dir, table).columns
    parsed = parse_requests(read_table(spark, tables_dir, REQUESTS)).where("valid")
    known = F.array(*[F.lit(c) for c in columns])
    unmatched = F.filter("exclude", lambda x: ~F.array_contains(known, x))
    return parsed.select("request_id", unmatched.alias("unmatched")).where(F.size("unmatched") > 0)


def request_option_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per output format and analysis mode; rejected ones in one row of NULLs."""
    parsed = parse_requests(read_table(spark, tables_dir, REQUESTS))
    return parsed.groupBy("out_format", "diff_mode").agg(F.count("*").alias("requests"))
