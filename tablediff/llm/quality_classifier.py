"""Document quality by a regularised quadratic discriminant.

Each text becomes a vector of log-ratios of counts (capitals, symbols, repeated words ...).
The labelled documents give a mean and a covariance per class, gathered as sums over the whole
table. Each covariance is shrunk towards its own diagonal, and its Cholesky factor is kept with
the model. The score is the posterior of the good class, from the difference of the two
Gaussian log densities.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablediff.llm.rows import column, held_out, map_texts

#: Byte classes whose shares describe a text.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>~^=+@\\_", b"|", b"!?", b".,;:", b"\n"]
FEATURES = len(CLASSES) + 5
SHRINKAGE = 0.05
ACCEPTED = 0.3


def describe(texts: list[str]) -> np.ndarray:
    """One row of transformed statistics per text; the empty text has them too."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    rows = np.empty((len(texts), FEATURES))
    for k, (text, data) in enumerate(zip(texts, raw)):
        words = text.split()
        n = len(words)
        same = sum(map(eq, words, islice(words, 1, None)))
        lines = data.split(b"\n")
        rows[k] = [
            *[len(data) - len(data.translate(None, c)) for c in CLASSES],
            n, n - len(set(words)), same, len(lines) - len(set(lines)), len(data),
        ]
    share = lambda part, whole: np.log((part + 0.5) / (whole + 10))
    size, n = rows[:, -1:], rows[:, len(CLASSES):len(CLASSES) + 1]
    return np.hstack([
        share(rows[:, :len(CLASSES)], size),
        np.log(n + 10),
        # repeats grow with the length of a text, so they are compared with a power of it
        np.log((rows[:, len(CLASSES) + 1:-2] + 0.5) / (n + 10)),
        share(rows[:, -2:-1], rows[:, len(CLASSES) - 1:len(CLASSES)]),
        share(n, size),
    ])


@dataclass(frozen=True)
class QualityModel:
    """Per class (0 and 1): log prior minus half the log determinant, mean, inverse Cholesky factor."""

    constants: tuple[float, float]
    means: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1."""
        if not len(x):
            return np.empty(0)
        log_density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for c, m, f in zip(self.constants, self.means, self.factors)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality", shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit the discriminant on the labelled documents that are not held out.

    All such documents count, each with every distinct label it has; NULL labels and ids count
    for nothing. What reaches the driver is one row of sums per class. A class with fewer
    documents than features leans on the pooled covariance; without any labelled document the
    model scores everything 0.5.
    """
    marks = labels.select(column(doc_id).alias("id"), column(label).cast("int").alias("y")).where("id is not null and y in (0, 1)").distinct()
    plain = docs.select(column(doc_id).alias("id"), column(text).alias("text"))
    x = map_texts(plain.where(~held_out("id")), "text", {"x": "array<double>"}, lambda: lambda t: [list(describe(t))], keep=["id"])
    pairs = [(i, j) for i in range(FEATURES) for j in range(i, FEATURES)]
    at = lambda i: F.col("x")[i]
    sums = (x.join(marks, "id").groupBy("y")
            .agg(F.count("*").alias("n"), F.array(*[F.sum(at(i)) for i in range(FEATURES)]).alias("s"),
                 F.array(*[F.sum(at(i) * at(j)) for i, j in pairs]).alias("q")).collect())
    return solve({r.y: (r.n, np.array(r.s), np.array(r.q)) for r in sums}, shrinkage)


def solve(sums: dict[int, tuple[int, np.ndarray, np.ndarray]], shrinkage: float) -> QualityModel:
    """The model from each class's count, sums and sums of products (upper triangle by rows)."""
    upper = np.triu_indices(FEATURES)
    n, means, scatter = np.zeros(2), np.zeros((2, FEATURES)), np.zeros((2, FEATURES, FEATURES))
    for y, (count, s, q) in sums.items():
        n[y], means[y] = count, s / count
        square = np.zeros((FEATURES, FEATURES))
        square[upper] = q
        scatter[y] = square + np.triu(square, 1).T - count * np.outer(means[y], means[y])
    if not n.all():  # one class unknown: nothing tells the classes apart
        means[:] = means[n.argmax()]
    pooled = scatter.sum(0) / max(n.sum(), 1) + 1e-3 * np.eye(FEATURES)
    factors, constants = [], []
    for y in (0, 1):
        own = (scatter[y] + FEATURES * pooled) / (n[y] + FEATURES) if n.all() else pooled
        shrunk = (1 - shrinkage) * own + shrinkage * np.diag(np.diag(own)) + 1e-3 * np.eye(FEATURES)
        chol = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(chol))
        constants.append(float(np.log((n[y] + 1) / (n.sum() + 2)) - np.log(np.diag(chol)).sum()))
    return QualityModel(tuple(constants), means, np.array(factors))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "score", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the probability that a reader would call each whole text good."""
    return map_texts(docs, text, {out: "double"}, lambda: lambda t: [model.score(describe(t))], keep)
