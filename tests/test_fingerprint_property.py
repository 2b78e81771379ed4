"""Fingerprints agree exactly when rows are equal, over random nested rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tablediff.functions.cells import fingerprint
from tablediff.operators.columns import quoted

SCHEMA = ("s string, d double, l array<string>, st struct<a:int,b:string>, "
          "m map<string,int>, n array<array<int>>")


def random_row(rnd):
    def text():
        return rnd.choice([None, "", "a", "b", "a, b", "N", "1:a", " a", "null"])

    return (
        text(),
        rnd.choice([None, 0.0, -0.0, 1.5, float("nan"), 10.0]),
        rnd.choice([None, [], [text()], [text(), text()]]),
        rnd.choice([None, (None, None), (1, text()), (rnd.choice([1, 2]), None)]),
        rnd.choice([None, {}, {"x": 1}, {"x": 1, "y": 2}, {"y": 2, "x": 1}, {"x": None}]),
        rnd.choice([None, [], [[]], [[1]], [[1], []], [[], [1]], [None]]),
    )


def canonical(row):
    """The library's cell equality, written out in Python."""
    def cell(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else v + 0.0
        if isinstance(v, dict):
            return tuple(sorted(v.items()))
        if isinstance(v, (list, tuple)):
            return tuple(cell(x) for x in v)
        return v

    return tuple(cell(v) for v in row)


def test_fingerprint_is_exact_on_random_rows(spark):
    rnd = random.Random(11)
    rows = [random_row(rnd) for _ in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    cells = [(quoted(f.name), f.dataType) for f in df.schema.fields]
    got = df.select(fingerprint(cells).alias("fp"), F.to_json(F.struct("*")).alias("j")).collect()
    by_fp = {}
    for (fp, _), row in zip(got, rows):
        by_fp.setdefault(fp, set()).add(canonical(row))
    # one canonical row per fingerprint, and one fingerprint per canonical row
    assert all(len(v) == 1 for v in by_fp.values())
    assert len(by_fp) == len({canonical(r) for r in rows})
