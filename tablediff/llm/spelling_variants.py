"""Spelling variants: frequent words that differ from more frequent ones in a single letter.

Similar words share substrings, but short substrings stand in too many words and long ones break
too easily. So words are cut into grams of variable length: at each place the shortest gram that is
rare in the vocabulary. One edit breaks only the grams that cover its place, so all others of a word
stand in every near word too, moved by one place at most. If at most ``k`` grams can break, two near
words share one of their ``k + 1`` rarest grams, and only those are looked up. What a shared gram
finds is checked letter by letter.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablediff.llm.rows import column, keep_rows, slices

#: Code points and occurrences that a word needs.
SHORTEST, SEEN = 6, 5
#: A word is a form of a near one that is this many times as frequent.
TIMES = 5
#: Letters of the longest grams. Longer ones are rarer, but an edit breaks more of them; at most SHORTEST.
LONGEST = 4
#: A gram is lengthened while more places than this begin with it ...
RARE = 64
#: ... or more than this share of all places, which bounds the number of grams sent to the tasks.
SHARE = 1 / 50_000
#: Distinct words a task counts before it hands them on.
COUNTED = 300_000
#: Letters of Latin-1 in lower case where they are A-Z, spaces for all other bytes.
LETTERS = bytes(b if chr(b).isascii() and chr(b).isalpha() or b >= 0xC0 else 32 for b in range(256)).lower()
START, END = "\x02", "\x03"


def count_words(docs: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """(word, n) of the runs of letters A-Z, a-z and U+00C0 to U+00FF in all whole texts, A-Z in lower case.

    NULL texts have no words. A task counts its words before they are shuffled.
    """
    def run(batches):
        seen: Counter = Counter()
        for batch in batches:
            for part in slices(batch, 0):
                texts = filter(None, part.column(0).to_pylist())
                seen.update(chain.from_iterable(t.encode("latin-1", "replace").translate(LETTERS).split() for t in texts))
                if len(seen) > COUNTED:
                    yield counted(seen, shortest)
                    seen = Counter()
        yield counted(seen, shortest)

    return docs.select(column(text)).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def counted(seen: Counter, shortest: int) -> pa.RecordBatch:
    rows = [(w.decode("latin-1"), n) for w, n in seen.items() if len(w) >= shortest]
    return pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], names=["word", "n"])


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """The grams of 2 to ``longest`` letters at which more places begin than a rare gram may have, with their number."""
    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    limit = max(RARE, int(places * SHARE))

    def run(batches):
        for batch in batches:
            seen: Counter = Counter()
            for word in batch.column(0).to_pylist():
                word = START + word + END
                for size in range(2, longest + 1):
                    seen.update(word[p:p + size] for p in range(len(word) - size + 1))
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["gram", "n"])

    found = words.select("word").mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") > limit).toArrow()
    return dict(zip(found.column(0).to_pylist(), found.column(1).to_pylist()))


def grams(word: str, frequent: dict[str, int], longest: int) -> tuple[list[str], int]:
    """The gram that begins at each place of the word between its marks, and how many of them one edit can break."""
    word = START + word + END
    found, cover = [], [0] * (len(word) + 1)
    for p in range(len(word) - 1):
        end = p + 2
        while end - p < longest and end < len(word) and word[p:end] in frequent:
            end += 1
        found.append(word[p:end])
        cover[p] += 1
        cover[end] -= 1
    most = depth = 0
    for step in cover:
        depth += step
        most = max(most, depth)
    return found, most


def near_words(words: DataFrame, longest: int = LONGEST) -> DataFrame:
    """(a, b) for all distinct ``word`` that differ by one inserted, deleted or replaced letter, once each way.

    Words need as many letters as the longest gram, so that one of their grams always holds.
    """
    frequent = frequent_grams(words, longest)

    def run(batches):
        for batch in batches:
            gram, place, size, owner, asks = [], [], [], [], []
            for word in batch.column(0).to_pylist():
                own, broken = grams(word, frequent, longest)
                rarest = sorted(range(len(own)), key=lambda p: (frequent.get(own[p], 0), own[p], p))[:broken + 1]
                for p in rarest:
                    # a word is stored under its own length and asks for words as long or longer by one
                    for at, length, ask in ((p, len(word), False), (p, len(word) + 1, True), (p + 1, len(word) + 1, True)):
                        gram.append(own[p])
                        place.append(at)
                        size.append(length)
                        owner.append(word)
                        asks.append(ask)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram, pa.string()), pa.array(place, pa.int32()), pa.array(size, pa.int32()), pa.array(owner, pa.string()), pa.array(asks, pa.bool_())],
                names=["gram", "place", "size", "word", "asks"])

    index = keep_rows(words.select("word").mapInArrow(run, "gram string, place int, size int, word string, asks boolean")
                      .select(F.xxhash64("gram", "place", "size").alias("key"), "word", "asks"))
    stored = index.where("not asks").select("key", F.col("word").alias("b"))
    asking = index.select("key", F.col("word").alias("a"), "asks")
    near = (F.col("asks") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    pairs = asking.join(stored, "key").where(near).select("a", "b").distinct()
    return pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).select("col.*")


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words with their numbers ``n``.

    ``n_near`` counts a word's near words. Its form is the most frequent of them (the first in code
    point order among equals) if that is at least ``times`` as frequent, else NULL. The root is the
    last word that forms lead to, or the word itself.
    """
    words = keep_rows(words.select("word", "n"))
    near = near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("m")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("less"), "b")).alias("best"))
    found = words.join(best, "word", "left").withColumn("form", F.when(-F.col("best.less") >= times * F.col("n"), F.col("best.b")))
    found = keep_rows(found.select("word", "form", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                   F.when(F.col("form").isNotNull(), -F.col("best.less")).alias("form_n")))
    # every step to a form multiplies n, so chains are short, and each pass halves what is left of them
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = keep_rows(roots)
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        if further.where("next is not null").isEmpty():
            break
        roots = further.select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text: str = "text", seen: int = SEEN, times: int = TIMES, shortest: int = SHORTEST) -> DataFrame:
    """``group_variants`` of the words that occur ``seen`` times or more in the whole texts of ``docs``."""
    return group_variants(count_words(docs, text, shortest).where(F.col("n") >= seen), times)
