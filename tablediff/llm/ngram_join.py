"""Near duplicates by the Jaccard similarity of word n-grams, found with a MinHash LSH forest.

Every document is a path in each of several tries, spelled by its minimum hashes. Documents that
share a long prefix of a path are likely similar. The prefixes are shortened until a pair just at
the threshold shares one in some trie with the recall asked for. Documents under one prefix, and
all that chains of such prefixes connect, form a family, and every pair inside a family is
verified exactly on its n-grams. Copies with the same n-grams count once, with their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablediff.llm.links import classes, in_blocks
from tablediff.llm.rows import IdFilter, column, free_name, keep_rows, map_texts

WORDS = 5
THRESHOLD = 0.8
TREES = 24
LONGEST = 10
RECALL = 0.999
TILE = 128
REMEMBERED = 150_000


def prefix_length(threshold: float = THRESHOLD, recall: float = RECALL, trees: int = TREES) -> int:
    """The longest prefix with which a pair at the threshold meets in some trie often enough."""
    length = LONGEST
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def shingler(n: int) -> Callable[[str], np.ndarray]:
    """A function from a text to the sorted distinct 64-bit hashes of its runs of ``n`` words.

    Words stand between white space. A text of fewer words is one run; without words it has none.
    """
    odd = np.random.default_rng(5).integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1)
    known: dict[str, int] = {}

    def shingles(text: str) -> np.ndarray:
        words = text.split()
        if not words:
            return np.empty(0, np.uint64)
        if len(known) > REMEMBERED:
            known.clear()
        known.update((w, xxhash.xxh3_64_intdigest(w)) for w in set(words) if w not in known)
        h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        last = max(len(h) - n + 1, 1)
        runs = np.zeros(last, np.uint64)
        for k in range(min(n, len(h))):
            runs = (runs ^ (runs >> np.uint64(29))) * odd[k] + h[k:k + last]
        runs ^= runs >> np.uint64(32)
        return np.unique(runs * odd[0])

    return shingles


def forest(trees: int, length: int) -> Callable[[np.ndarray], list[int]]:
    """A function from a document's n-grams to its prefix in each trie, as one number."""
    rng = np.random.default_rng(7)
    odd = lambda *shape: rng.integers(0, 2**63, shape, np.uint64) * np.uint64(2) + np.uint64(1)
    factors, mix = odd(trees * length, 1), odd(trees, length)

    def paths(shingles: np.ndarray) -> list[int]:
        low = np.full(trees * length, 2**64 - 1, np.uint64)
        for k in range(0, len(shingles), 512):
            np.minimum(low, (factors * shingles[k:k + 512]).min(1), out=low)
        low = low.reshape(trees, length)
        out = ((low ^ (low >> np.uint64(31))) * mix).sum(1, dtype=np.uint64)
        return (out ^ (out >> np.uint64(33))).view(np.int64).tolist()

    return paths


def same_enough(block: pa.Table, tile: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of a block whose n-gram sets have the threshold's similarity."""
    sets = block.column("shingles").combine_chunks()
    size = np.diff(sets.offsets.to_numpy())
    owner = np.repeat(np.arange(len(size)), size)
    _, word, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = times[word] > 1
    word, owner = word[shared], owner[shared]
    order = np.argsort(word, kind="stable")
    word, owner = word[order], owner[order]
    word = np.cumsum(np.diff(word, prepend=word[:1]) != 0)
    common = np.zeros((len(size), len(size)), np.float32)
    for first in range(0, int(word[-1]) + 1 if len(word) else 0, 4096):
        a, b = np.searchsorted(word, [first, first + 4096])
        has = np.zeros((4096, len(size)), np.float32)
        has[word[a:b] - first, owner[a:b]] = 1
        common += has.T @ has
    union = size[:, None] + size[None, :] - common
    linked = np.triu(common >= threshold * union - 1e-6, 1) & (common > 0)
    if tile.min() != tile.max():
        linked &= tile[:, None] != tile[None, :]
    return *np.nonzero(linked), block.column("copies").to_numpy()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = WORDS,
                    threshold: float = THRESHOLD, recall: float = RECALL, trees: int = TREES) -> DataFrame:
    """(doc_id, class_id, n_links) for every document.

    ``n_links`` counts the other documents whose word ``n``-grams have at least ``threshold``
    Jaccard similarity. ``class_id`` is the smallest id that links reach, the document's own if
    it has none. Texts without words (NULL too) link with nothing. Rows that repeat an id are one
    document with one row in the result; if their texts differ, the last in code-point order
    counts. Rows without an id are left out.
    """
    length = prefix_length(threshold, recall, trees)
    plain = one_text_per_id(docs.select(column(doc_id).cast("long").alias("doc_id"), column(text).alias("text")).where("doc_id is not null"))

    def start():
        shingles, paths = shingler(n), forest(trees, length)

        def compute(texts):
            found = [shingles(t) for t in texts]
            digest = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in found]
            return digest, [paths(s) if len(s) else [] for s in found]

        return compute

    signed = keep_rows(map_texts(plain, "text", {"same": "binary", "paths": "array<long>"}, start, keep=["doc_id"]))
    copies = signed.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    copies = keep_rows(copies)
    firsts = signed.join(copies.select("same", F.col("id").alias("doc_id"), "copies"), ["same", "doc_id"])
    in_tries = firsts.select(F.col("doc_id").alias("id"), F.explode("paths").alias("prefix"))
    nodes = in_tries.groupBy("prefix").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    families = classes(in_tries.join(nodes, "prefix"), "id", "first").select(F.col("node").alias("doc_id"), F.col("class").alias("family"))

    families = keep_rows(families)
    members = IdFilter(families.select("doc_id")), "doc_id"  # so that only their n-grams are made and shuffled
    sets = map_texts(plain, "text", {"same": "binary", "shingles": "array<long>"}, lambda: with_digest(shingler(n)), ["doc_id"], members)
    sets = sets.join(families, "doc_id").join(copies.select("same", F.col("id").alias("doc_id"), "copies"), ["same", "doc_id"]).drop("same")
    found = keep_rows(in_blocks(sets, ["family"], "doc_id", TILE, lambda block, tile: same_enough(block, tile, threshold)))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = classes(found, "id", "root").select(F.col("node").alias("id"), "class")
    return (signed.select("doc_id", "same").join(copies, "same", "left").join(links, "id", "left").join(linked, "id", "left")
            .select("doc_id", F.coalesce("class", "id", "doc_id").alias("class_id"),
                    F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links")))


def one_text_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with the greatest text of each id that repeats; nothing else is shuffled by text."""
    repeated = keep_rows(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    greatest = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.max("text").alias("text"))
    return docs.join(repeated, "doc_id", "left_anti").union(greatest)


def with_digest(shingles: Callable[[str], np.ndarray]) -> Callable:
    def compute(texts):
        found = [shingles(t) for t in texts]
        return [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in found], [s.view(np.int64) for s in found]

    return compute


def without_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the first document, by id, of each class of near duplicates.

    Of rows that repeat an id one stays. Rows without an id all stay.
    """
    number = column(doc_id).cast("long")
    found = near_duplicates(docs, doc_id, text).where("doc_id != class_id").select("doc_id")
    repeated = docs.groupBy(number.alias("doc_id")).count().where("count > 1 and doc_id is not null").select("doc_id")
    others = keep_rows(found.withColumn("drop", F.lit(True)).union(repeated.withColumn("drop", F.lit(False))))
    touched, rest = IdFilter(others).split(docs, doc_id)
    turn = free_name(docs, "turn")
    once = F.row_number().over(Window.partitionBy(column(doc_id)).orderBy(column(doc_id)))
    dropped = others.where("drop").select(F.col("doc_id").cast(docs.schema[doc_id].dataType).alias(doc_id))
    kept = touched.join(dropped, doc_id, "left_anti").withColumn(turn, once).where((column(turn) == 1) | column(doc_id).isNull())
    return kept.select(*map(column, docs.columns)).union(rest)
