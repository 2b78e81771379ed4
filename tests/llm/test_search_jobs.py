"""Searches over words and vectors against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tablediff.llm import hard_negatives, spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_variants_equal_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(spelling_variants, "RARE", 3)  # so that grams of all lengths occur
    rng = random.Random(1)
    stems = ["".join(rng.choices("abé", k=rng.randrange(6, 10))) for _ in range(40)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "ÀÉÿ×÷abc"]
    words = set(stems)
    for w in stems * 3:
        k = rng.randrange(len(w))
        words.add(rng.choice([w[:k] + w[k + 1:], w[:k] + "b" + w[k:], w[:k] + "c" + w[k + 1:]]))
    texts = [(k, " ".join(f"{w.replace('a', 'A', 1)}," for w in words for _ in range(rng.choice([0, 1, 3, 20])))) for k in range(12)]
    texts += [(50, None), (51, ""), (52, "short 12 日本aaaaaa語"), (52, "repeated repeated repeated repeated repeated")]
    counts = Counter()
    for _, text in texts:
        run = ""
        for c in (text or "") + " ":
            if "A" <= c <= "Z" or "a" <= c <= "z" or "\u00c0" <= c <= "\u00ff":
                run += c.lower() if c < "\x80" else c
            elif run:
                counts[run] += 1
                run = ""
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    others = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x), default=None) for w, v in others.items()}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n, len(others[w]), counts.get(form[w])) for w, n in counts.items()}
    assert set(map(tuple, spelling_variants.spelling_variants(documents(texts)).collect())) == want and any(form.values())
    assert spelling_variants.spelling_variants(documents([(1, None)])).isEmpty()


def test_one_edit_breaks_no_more_grams_than_bounded():
    rng = random.Random(2)
    frequent = {"".join(rng.choices("ab", k=k)): 9 for k in (2, 2, 3, 3) for _ in range(3)}
    for _ in range(3000):
        a = "".join(rng.choices("ab", k=rng.randrange(4, 9)))
        k = rng.randrange(len(a))
        b = rng.choice([a[:k] + a[k + 1:], a[:k] + "a" + a[k:], a[:k] + "b" + a[k + 1:]])
        (x, most), (y, _) = (spelling_variants.grams(w, frequent, 4) for w in (a, b))
        assert len(x) - (Counter(x) & Counter(y)).total() <= most < len(x)


@pytest.mark.parametrize("shard", [7, 1000])
def test_negatives_equal_all_products(spark, monkeypatch, shard):
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(6, 8))[rng.integers(0, 6, 300)] * 20 + rng.normal(size=(300, 8)) * 6)
    x[50:60] = x[50]  # ties
    labels = [str(k) for k in rng.integers(0, 4, 300)]
    labels[17] = "alone"
    rows = [(i, v.tolist(), n, "clash") for i, (v, n) in enumerate(zip(x, labels))]
    bad = [(400, None, "1", ""), (410, [None] * 8, "1", ""), (420, [float("inf")] * 8, "1", ""), (430, rows[0][1], None, ""), (None, rows[0][1], "1", ""), (440, [1.0, 2.0], "1", ""), (450, [], "1", "")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label string, score string")
    want = set()
    for a in range(0, 300, 10):
        score = x @ x[a]
        order = sorted(range(300), key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            found = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            want |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(found)}
    got = hard_negatives.hard_negatives(table, "vec_id % 10 = 0", shard=shard).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want) > 300
    assert hard_negatives.hard_negatives(table.limit(0), "true").isEmpty()
