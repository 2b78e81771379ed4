"""Quality rules as weak supervision: rules vote, their accuracies are estimated, votes are weighed.

A single rule is a poor judge: real text breaks some rule now and then. So each rule votes good
or bad or abstains, and expectation-maximisation over the counts of vote patterns in the whole
corpus estimates how often each rule votes either way on good and on bad documents. A document
is kept if the posterior probability that it is good is high enough. Two plain rules stay
absolute: very short texts and texts that mostly repeat themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablediff.llm.rows import map_texts

SPACES = b" \t\n\r\x0b\x0c"
STATISTICS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "n_capitals": "long", "n_marks": "long", "n_lines": "long", "n_pairs": "long", "n_signs": "long", "n_content": "long",
}
#: Statistic, what it is a share of, the share up to which a rule votes good, and that from which it votes bad.
RULES = [
    ("n_symbols", "n_words", 0.02, 0.25),
    ("n_repeat_words", "n_words", 0.10, 0.50),
    ("n_dup_lines", "n_lines", 0.10, 0.50),
    ("n_capitals", "word_chars", 0.10, 0.35),
    ("n_marks", "n_words", 0.02, 0.25),
    ("n_pairs", "n_words", 0.02, 0.15),
    ("n_signs", "word_chars", 0.07, 0.10),
    ("n_content", "n_words", 0.90, 0.97),
]
KEPT = 0.5
#: Frequent function words of English, German, French and Spanish, which running text is full of.
FUNCTION_WORDS = frozenset("""
    a and are as at be for from have his in is it not of on that the they this to was with
    auf das dem den der des die ein eine im ist mit nicht sich und von zu
    au dans de du elle en est et il la le les pas pour que qui sur un une
    al con del el las lo los no para por se su una y
""".encode().split())
#: Characters of words that are neither letters nor beyond ASCII.
SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalpha())


def repeated_words(words: list) -> int:
    """How many words stand in a window of three words that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in windows), np.int64, len(windows))
    hit = np.bincount(codes)[codes] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k:k + len(hit)] |= hit
    return int(covered.sum())


def measure(texts: list[str]) -> list[list[int]]:
    """The statistics of each text, one list per statistic."""
    rows = []
    for text in texts:
        raw = text.encode("utf-8", "replace")
        words = raw.split()  # of bytes, this splits at the six ASCII spaces only
        count = lambda chars: len(raw) - len(raw.translate(None, chars))
        lines = [x for x in raw.split(b"\n") if x.strip(SPACES)]
        rows.append((
            len(words), len(text) - count(SPACES), count(b"#*$%&|<>"), len(lines) - len(set(lines)), repeated_words(words),
            count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), count(b"!?"), len(lines), sum(map(bytes.__eq__, words, words[1:])),
            count(SIGNS), len(words) - sum(map(FUNCTION_WORDS.__contains__, words)),
        ))
    return [list(c) for c in zip(*rows)] if rows else [[] for _ in STATISTICS]


def votes(prefix: str = "") -> Column:
    """One character per rule: 1 good, 0 bad, - abstains (between its two shares, or nothing to measure)."""
    def vote(part: str, whole: str, good: float, bad: float) -> Column:
        share = F.try_divide(F.col(prefix + part), F.col(prefix + whole))
        return F.when(share <= good, "1").when(share >= bad, "0").otherwise("-")

    return F.concat(*[vote(*r) for r in RULES])


def estimate(patterns: dict[str, int], rounds: int = 200) -> tuple[float, np.ndarray]:
    """The share of good documents and, per rule, P(votes good | bad document) and P(votes good | good document).

    The counts of vote patterns are all that expectation-maximisation needs; there are at most
    three to the power of the number of rules. It starts from rules that are mostly right, and
    pseudo-counts keep every probability inside (0, 1), also for an empty corpus.
    """
    v = np.array([[{"0": 0, "1": 1}.get(c, -1) for c in p] for p in patterns]).reshape(-1, len(RULES))
    n = np.array(list(patterns.values()), float)
    prior, good = 0.8, np.tile([0.5, 0.95], (len(RULES), 1))
    for _ in range(rounds):
        p = posterior(v, prior, good)
        prior = ((n * p).sum() + 8) / (n.sum() + 10)
        for k, weight in enumerate((n * (1 - p), n * p)):
            said, yes = weight @ (v >= 0), weight @ (v == 1)
            good[:, k] = (yes + (5, 9.5)[k]) / (said + 10)
        good[:, 0] = np.minimum(good[:, 0], good[:, 1])  # a good vote never speaks for a bad document
    return prior, good


def posterior(v: np.ndarray, prior: float, good: np.ndarray) -> np.ndarray:
    odds = np.where(v == 1, np.log(good[:, 1] / good[:, 0]), np.where(v == 0, np.log((1 - good[:, 1]) / (1 - good[:, 0])), 0)).sum(1)
    return 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -700, 700)))


def judge(docs: DataFrame, text: str = "text", keep: list[str] | None = None, threshold: float = KEPT, prefix: str = "") -> DataFrame:
    """``docs`` with the statistics of each whole text, ``base_failed``, ``quality`` (posterior) and ``kept``.

    ``prefix`` begins the names of the new columns; a column of such a name is replaced. NULL
    and empty texts have no words and fail. The texts are read twice: once to count vote
    patterns and once to judge, so that nothing but the counts is moved.
    """
    fields = {prefix + name: kind for name, kind in STATISTICS.items()}
    start = lambda: measure
    said = votes(prefix)
    counted = map_texts(docs, text, fields, start, keep=[]).groupBy(said.alias("votes")).count().collect()
    prior, good = estimate({r["votes"]: r["count"] for r in counted})
    odds = F.lit(float(np.log(prior / (1 - prior))))
    for k, (bad_doc, good_doc) in enumerate(good):
        vote = F.substring(said, k + 1, 1)
        odds += F.when(vote == "1", float(np.log(good_doc / bad_doc))).when(vote == "0", float(np.log((1 - good_doc) / (1 - bad_doc)))).otherwise(0.0)
    n_words, repeated, failed, quality = (F.col(prefix + c) for c in ("n_words", "n_repeat_words", "base_failed", "quality"))
    return (map_texts(docs, text, fields, start, keep)
            .withColumns({prefix + "base_failed": (n_words < 50) | (100 * repeated > 50 * n_words), prefix + "quality": 1 / (1 + F.exp(-odds))})
            .withColumn(prefix + "kept", ~failed & (quality >= threshold)))
