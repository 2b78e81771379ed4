"""Language identification with interpolated Kneser-Ney models over characters.

Each language has a model of four-character contexts inside words. The counts of all training
documents are summed by Spark; a model keeps them as sorted arrays of n-grams with one column
per language, so that a lookup is a binary search. A model too large for that stays a table,
which the texts' n-grams are joined with. A text gets the language whose model
needs the fewest bits per character, and is rejected when even that one needs more than nearly
all training texts of the language did.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tablediff.llm.rows import column, held_out, keep_rows, map_texts, slices

ORDER = 4
#: A model with more counts (n-grams and contexts, times languages) is not sent to the tasks but joined.
CELLS = 1 << 24
REJECTED = 0.999


@cache
def letters() -> np.ndarray:
    """The 16-bit code of each character: 0 for all but letters, and itself for those up to U+FFFF.

    The rare letters beyond share the codes that are left, so none is taken for a common one.
    """
    codes = np.arange(0x110000)
    is_letter = np.fromiter((chr(c).isalpha() for c in codes.tolist()), bool, len(codes))
    free = np.flatnonzero(~is_letter[1:0x10000]) + 1
    far = np.flatnonzero(is_letter[0x10000:]) + 0x10000
    codes[far] = free[np.arange(len(far)) % len(free)]
    return np.where(is_letter, codes, 0)


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every predicted character of the texts with the three before it in its word, packed
    into 64 bits (0 where a character is no part of a word), and where each text begins.
    The end of a word is predicted too."""
    lower = [t.lower() + "\n" for t in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    c = letters()[codes]
    shifted = lambda k: np.concatenate([np.zeros(k, np.int64), c[:-k]])
    packed, before = c.copy(), shifted(1)
    inside = (c > 0) | (before > 0)
    for k in range(1, ORDER):
        packed |= before << (16 * k)
        if k + 1 < ORDER:
            before = np.where(before > 0, shifted(k + 1)[:len(c)], 0)
    packed[~inside] = 0
    return packed, np.cumsum([0, *map(len, lower)])[:-1]


def count_grams(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, gram, n): how often each packed n-gram occurs in the whole texts of a language."""
    source = docs.select(column(lang).cast("string").alias("lang"), column(text).alias("text")).where("lang is not null and text is not null")

    def run(batches):
        sums: dict = {}
        for batch in batches:
            for part in slices(batch, 1):
                texts: dict = {}
                for name, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    texts.setdefault(name, []).append(t)
                for name, own in texts.items():
                    new = np.unique(grams(own)[0], return_counts=True)
                    old = sums.get(name, (new[0][:0], new[1][:0]))
                    keys, at = np.unique(np.concatenate([old[0], new[0]]), return_inverse=True)
                    sums[name] = keys, np.bincount(at, np.concatenate([old[1], new[1]]), len(keys)).astype(np.int64)
        for name, (keys, n) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()), pa.array(keys), pa.array(n)], names=["lang", "gram", "n"])

    return source.mapInArrow(run, "lang string, gram long, n long").where("gram != 0").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def key_of(packed: np.ndarray, kind: int) -> np.ndarray:
    """What packed n-grams are looked up by: of each order, first the n-gram (even kinds), then its context."""
    order = kind // 2 + 1
    keys = packed if order == ORDER else packed & ((1 << 16 * order) - 1)
    return (keys >> 16) & ((1 << 16 * (order - 1)) - 1) if kind % 2 else keys


def costs(found: Callable[[int], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Bits for each n-gram's last character, one column per language, from the counts and types found of each kind."""
    p = np.full(shape, 1e-4)
    for order in range(1, ORDER + 1):
        n, (total, types) = found(2 * order - 2)[0], found(2 * order - 1)
        discount = 0.75
        p = np.where(total > 0, (np.maximum(n - discount, 0) + discount * types * p) / np.maximum(total, 1), p)
    return -np.log2(p).astype(np.float32)


class LanguageModel:
    """Per order the sorted n-grams and contexts, with a column of counts per language."""

    def __init__(self, counts: pa.Table):
        kind, key, lang, n, types = (counts.column(i).to_numpy() for i in range(5))
        self.langs = sorted(set(lang))
        place = np.searchsorted(self.langs, lang) if self.langs else np.zeros(0, np.int64)
        self.tables = []
        for k in range(2 * ORDER):
            own = kind == k
            keys, row = np.unique(key[own], return_inverse=True)
            table = np.zeros((2, len(keys) + 1, len(self.langs)), np.float32)  # the last row: unseen
            table[0][row, place[own]], table[1][row, place[own]] = n[own], types[own]
            self.tables.append((keys, table))

    @staticmethod
    def find(wanted: np.ndarray, keys: np.ndarray, table: np.ndarray) -> np.ndarray:
        at = np.searchsorted(keys, wanted)
        seen = at < len(keys)
        seen[seen] = keys[at[seen]] == wanted[seen]
        return table[:, np.where(seen, at, len(keys))]

    def costs(self, packed: np.ndarray) -> np.ndarray:
        return costs(lambda kind: self.find(key_of(packed, kind), *self.tables[kind]), (len(packed), len(self.langs)))

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each language, and its number of characters."""
        packed, starts = grams(texts)
        known = np.unique(packed)
        at = np.searchsorted(known, packed)
        costs = np.where((known == 0)[:, None], 0, self.costs(known))
        size = np.add.reduceat(packed != 0, starts, dtype=np.int64)
        bits = [np.add.reduceat(costs[:, k][at], starts, dtype=np.float64) for k in range(len(self.langs))]
        return np.array(bits).reshape(len(self.langs), len(texts)).T / np.maximum(size, 1)[:, None], size


class StoredModel:
    """The same counts as a table of (kind, key, lang, n, types), for models that outgrow a task."""

    def __init__(self, counts: DataFrame, langs: list[str]):
        self.counts, self.langs = counts, langs

    def costs(self, asked: DataFrame) -> DataFrame:
        """(gram, bits) of the distinct n-grams in ``asked``, with one value per language."""
        langs = self.langs
        place = {name: k for k, name in enumerate(langs)}

        def keys(batches):
            for batch in batches:
                packed = batch.column(0).to_numpy()
                for kind in range(2 * ORDER):
                    yield pa.RecordBatch.from_arrays([pa.array(packed), pa.array(np.full(len(packed), kind, np.int32)), pa.array(key_of(packed, kind))], names=["gram", "kind", "key"])

        def bits(batches):
            for batch in batches:
                lists = batch.column(1)
                row, cells = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
                kind, lang, n, types = (cells.field(i) for i in range(4))
                table = np.zeros((2 * ORDER, 2, batch.num_rows, len(langs)), np.float32)
                at = kind.to_numpy(), row, np.array([place[x] for x in lang.to_pylist()], np.int64)
                table[at[0], 0, at[1], at[2]], table[at[0], 1, at[1], at[2]] = n.to_numpy(), types.to_numpy()
                found = costs(table.__getitem__, (batch.num_rows, len(langs))).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.float64()))], names=["gram", "bits"])

        wanted = asked.mapInArrow(keys, "gram long, kind int, key long")
        cells = wanted.join(self.counts, ["kind", "key"]).groupBy("gram").agg(F.collect_list(F.struct("kind", "lang", "n", "types")).alias("cells"))
        return cells.mapInArrow(bits, "gram long, bits array<double>")

    def entropies(self, texts: DataFrame) -> DataFrame:
        """(row, size, h) of each (row, text) with letters: its number of characters, and bits per character under each language."""
        def count(batches):
            for batch in batches:
                for part in slices(batch, 1):
                    packed, starts = grams([t or "" for t in part.column(1).to_pylist()])
                    keys, n = zip(*(np.unique(own[own != 0], return_counts=True) for own in np.split(packed, starts[1:])))
                    rows = np.repeat(part.column(0).to_numpy(), list(map(len, keys)))
                    yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.concatenate(keys)), pa.array(np.concatenate(n))], names=["row", "gram", "n"])

        own = texts.mapInArrow(count, "row long, gram long, n long")
        sums = [F.sum(F.col("n") * F.col("bits")[k]) / F.sum("n") for k in range(len(self.langs))]
        return own.join(self.costs(own.select("gram").distinct()), "gram").groupBy("row").agg(F.sum("n").alias("size"), F.array(*sums).alias("h"))


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | StoredModel:
    """Models of all languages that label a document; rows without text or language are left out.

    The lower orders count in how many contexts an n-gram occurs, as Kneser-Ney smoothing asks.
    """
    level = keep_rows(count_grams(docs, text, lang))
    parts = []
    for order in range(ORDER, 0, -1):
        mask = (1 << 16 * (order - 1)) - 1
        context = F.shiftrightunsigned("gram", 16).bitwiseAND(F.lit(mask))
        for k, key in ((2 * order - 2, F.col("gram")), (2 * order - 1, context)):
            parts.append(level.groupBy("lang", key.alias("key")).agg(F.sum("n").alias("n"), F.count("*").alias("types")).select(F.lit(k).alias("kind"), "key", "lang", "n", "types"))
        level = level.groupBy("lang", F.col("gram").bitwiseAND(F.lit(mask)).alias("gram")).agg(F.count("*").alias("n"))
    counts = parts[0]
    for part in parts[1:]:
        counts = counts.union(part)
    counts = keep_rows(counts)
    sizes = {r["lang"]: r["count"] for r in counts.groupBy("lang").count().collect()}
    if sum(sizes.values()) * len(sizes) > CELLS:
        return StoredModel(counts, sorted(sizes))
    return LanguageModel(counts.toArrow())


def decide(h: np.ndarray, size: np.ndarray, langs: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The language, score and bits per character of texts with ``size`` characters and ``h`` bits under each language."""
    if not langs:
        return ["und"] * len(size), np.zeros(len(size)), np.zeros(len(size))
    best = h.argmin(1)
    low = h.min(1)
    score = 1 / np.exp2(-np.minimum(size, 50)[:, None] * (h - low[:, None])).sum(1)
    names = [langs[b] if n else "und" for b, n in zip(best.tolist(), size.tolist())]
    return names, np.where(size > 0, score, 0), low


def identify(docs: DataFrame, model: LanguageModel | StoredModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``bits`` per character of each whole text.

    A text without letters (NULL too) is ``und`` with score 0, as is every text if the model
    knows no language. Ties go to the first language by name.
    """
    fields = {"lang_pred": "string", "score": "double", "bits": "double"}
    if isinstance(model, LanguageModel):
        return map_texts(docs, text, fields, lambda: lambda texts: decide(*model.entropies(texts), model.langs), keep)
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() not in fields]
    langs, width = model.langs, len(names)
    rows = keep_rows(docs.select(F.monotonically_increasing_id().alias("row"), column(text).alias("text"), F.struct(*map(column, names)).alias("kept")))
    found = rows.select("row", "kept").join(model.entropies(rows.select("row", "text")), "row", "left")
    none = F.array(*[F.lit(0.0)] * len(langs))
    source = found.select(*[F.col("kept").getField(c).alias(c) for c in names], F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("h", none).alias("h"))

    def run(batches):
        for batch in batches:
            h = batch.column(width + 1).flatten().to_numpy().reshape(-1, len(langs))
            made = map(pa.array, decide(h, batch.column(width).to_numpy(), langs))
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *made], names=[*names, *fields])

    return source.mapInArrow(run, StructType([*source.schema.fields[:width], *(StructField(n, _parse_datatype_string(t)) for n, t in fields.items())]))


def identify_held_out(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Every document's language, learnt from the documents that are not held out.

    ``rejected`` marks texts that need more bits per character than nearly all known texts of the
    language found, and so are likely in none of the languages. The limits come from a tenth of the
    labelled documents that the models have not learnt either.
    """
    limiting = ~held_out("doc_id") & F.coalesce(F.floor(F.crc32(F.col("doc_id").cast("string")) / 5) % 10 == 0, F.lit(False))
    plain = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"), column(lang).alias("lang"))
    model = fit_languages(plain.where(~held_out("doc_id") & ~limiting))
    found = keep_rows(identify(plain, model, keep=["doc_id", "lang"]).withColumns({"held_out": held_out("doc_id"), "limiting": limiting}))
    limits = (found.where("limiting and lang = lang_pred").groupBy("lang_pred")
              .agg(F.percentile_approx("bits", REJECTED).alias("most")))
    most = {r.lang_pred: r.most for r in limits.collect()}
    usual = F.create_map(*[F.lit(x) for pair in most.items() for x in pair])[F.col("lang_pred")] if most else F.lit(None).cast("double")
    return found.select("doc_id", "held_out", "lang_pred", "score", "bits", (F.coalesce(F.col("bits") > usual, F.lit(True))).alias("rejected"))
