"""One-to-one pairs of differing rows against a plain greedy search over all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tablediff import compare
from tablediff.operators import pairing

SCHEMA = "id int, name string, x double, tags array<string>"
NAMES = ["id", "name", "x", "tags"]


def plain_pairs(a, b, most):
    """The same result from all pairs, sorted."""
    text = lambda row: tuple(map(repr, row))
    order = lambda row: [(v is not None, v != v, 0 if v is None or v != v else v) for v in row]
    left, right = ([dict(map(lambda r: (text(r), r), rows))[t] for t in (Counter(map(text, rows)) - Counter(map(text, others))).elements()] for rows, others in ((a, b), (b, a)))
    changed = lambda x, y: [n for n, u, v in zip(NAMES, text(x), text(y)) if u != v]
    edges = sorted(((len(changed(x, y)), order(x), order(y), i, k) for i, x in enumerate(left) for k, y in enumerate(right) if len(changed(x, y)) <= most))
    rows, used = [], set()
    for *_, i, k in edges:
        if not used & {("a", i), ("b", k)}:
            used |= {("a", i), ("b", k)}
            rows.append(("changed", left[i][0], right[k][0], changed(left[i], right[k])))
    rows += [("lost", x[0], None, None) for i, x in enumerate(left) if ("a", i) not in used]
    return rows + [("new", None, y[0], None) for k, y in enumerate(right) if ("b", k) not in used]


@pytest.mark.parametrize("seed, most", [(1, 2), (2, 3), (3, 4)])
def test_pairs_equal_a_greedy_search(spark, seed, most):
    rng = random.Random(seed)
    pick = lambda n: [(rng.choice([None, *range(n)]), rng.choice(["a", "A", "é", None]), rng.choice([1.5, float("nan"), None]), rng.choice([[], ["u"], None, ["u", "v"]])) for _ in range(60)]
    a, b = pick(6) + [(1, "hot", 1.5, [])] * 9, pick(9) + [(1, "hot", 2.5, [])] * 7
    found = pairing.one_to_one(compare(spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)), ["id"], most)
    assert found.columns == ["kind", "id_a", "id_b", "changed_columns"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, plain_pairs(a, b, most)))


def test_equal_tables_have_no_pairs_and_wide_ones_a_limit(spark):
    one = spark.createDataFrame([(1, "a", 0.0, [])], SCHEMA)
    assert pairing.one_to_one(compare(one, one), ["id"]).isEmpty()
    assert [tuple(r) for r in pairing.one_to_one(compare(one, one.limit(0)), ["id"]).collect()] == [("lost", 1, None, None)]
    wide = spark.range(1).selectExpr(*[f"id as c{i}" for i in range(40)])
    with pytest.raises(ValueError, match="most_changed"):
        pairing.one_to_one(compare(wide, wide), ["c0"])
