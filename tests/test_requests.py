"""Request parsing in Spark against a plain Python parser of the same rules."""

from __future__ import annotations

from tablediff.plans.requests import DIFF_MODES, FORMATS, OPTION_SPELLINGS, parse_requests


def parse(argv):
    opts, seen = {}, []
    if len(argv) % 2 == 1 and argv[-1] in OPTION_SPELLINGS and all(
            a in OPTION_SPELLINGS for a in argv[0:-1:2]):
        return None
    for i in range(0, len(argv), 2):
        name = argv[i]
        if name not in OPTION_SPELLINGS:
            return None
        if i + 1 >= len(argv):
            return None
        seen.append(OPTION_SPELLINGS[name])
        opts[OPTION_SPELLINGS[name]] = argv[i + 1]
    if len(seen) != len(set(seen)):
        return None
    if opts.get("out_format", "parquet") not in FORMATS or opts.get("diff_mode", "None") not in DIFF_MODES:
        return None
    if not {"input_a", "input_b", "out"} <= set(opts):
        return None
    ex = opts["exclude"].split(",") if "exclude" in opts else []
    return (opts["input_a"], opts["input_b"], opts["out"], opts.get("out_format", "parquet"),
            opts.get("diff_mode", "None"), ex)


CASES = [
    ["--inputA", "a", "--inputB", "b", "-o", "o"],
    ["--inputB", "b", "--out", "o", "--inputA", "a", "-f", "csv", "-d", "Row", "-e", "x, y,,x,"],
    ["--inputA", "a", "--inputB", "b", "-o", "o", "-f", "CSV"],
    ["--inputA", "a", "--inputB", "b", "-o", "o", "-d", "row"],
    ["--inputA", "a", "--inputB", "b", "-o", "o", "-f", ""],
    ["--inputA", "a", "--inputB", "b"],
    ["--inputA", "a", "--inputB", "b", "-o", "o", "--fsURI", "hdfs://x"],
    ["--inputA", "a", "--inputB", "b", "-o", "o", "-e"],
    ["--inputA", "a", "--inputB", "b", "-o", "o", "-e", ""],
    ["--inputA", "a", "--inputB", "b", "-o", "o", "--out", "p"],
    [],
]


def test_parsing_matches_python(spark, tables):
    made = spark.createDataFrame([(i, c) for i, c in enumerate(CASES)], "request_id long, argv array<string>")
    stored = spark.read.parquet(f"{tables['sf0.01']}/compare_requests.parquet").select("request_id", "argv")
    for df in (made, stored):
        for r in parse_requests(df).collect():
            expected = parse(list(r.argv))
            if expected is None:
                assert not r.valid and r.error and r.input_a is None and r.exclude is None, r.argv
            else:
                assert r.valid and r.error is None, r.argv
                assert (r.input_a, r.input_b, r.out, r.out_format, r.diff_mode, list(r.exclude)) == expected


def test_a_null_option_name_is_rejected(spark):
    argv = ["--inputA", "a", "--inputB", "b", "-o", "c", None, "x"]
    row = parse_requests(spark.createDataFrame([(argv,)], "argv array<string>")).first()
    assert not row.valid and row.error == "unknown option NULL"
