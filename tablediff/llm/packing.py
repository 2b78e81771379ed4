"""Packing tokenised documents into sequences by bin completion.

Only lengths matter for packing, and there are no more lengths than tokens in a sequence. So
Spark cuts the documents into pieces and counts them by length, and the plan is made from
those counts alone: take the longest piece left, complete it with the filling that wastes least,
and repeat that filling while the pieces last. Spark then numbers the pieces of each length and
deals them to the planned places. The plan's size depends on the sequence length, not on the data.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablediff.llm.rows import column, keep_rows, slices
from tablediff.llm.word_bpe import encoder_of
from tablediff.llm.word_memory import read_bytes

SEQUENCE = 4096
#: Fillings looked at before the fullest one is worked out from all sums.
SEARCHED = 2_000
SHARDS = 256


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = SEQUENCE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token pieces of every whole text (NULL: empty), each followed by ``end_id``.

    Only documents longer than a sequence are cut. Columns: doc_id, piece, start, length and
    the checksum of the ids (unsigned 32-bit, little-endian).
    """
    vocabulary = read_bytes(tokenizer)
    source = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))

    def run(batches):
        encode = encoder_of(vocabulary).encode
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for i, ids in zip(part.column(0).to_pylist(), encode([t or "" for t in part.column(1).to_pylist()])):
                    ids += end
                    for k in range(0, len(ids), 4 * length):
                        own = ids[k:k + 4 * length]
                        rows.append((i, k // (4 * length), k // 4, len(own) // 4, zlib.crc32(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (part.schema.types[0], pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def fill(room: int, sizes: list[int], left: dict[int, int]) -> list[int]:
    """The filling of ``room`` that wastes least, from ``left[size]`` pieces of each of the ascending ``sizes``.

    Branch and bound: sizes are tried from the largest that fits, so the first filling is the
    best-fit one and a filling that another dominates (a piece in place of smaller ones) comes
    later. A search that takes long without an exact filling is left to ``fullest``.
    """
    best, least, looked = [], room, 0
    stack = [(room, len(sizes), [])]
    while stack and least and looked < SEARCHED:
        rest, top, chosen = stack.pop()
        looked += 1
        if rest < least:
            best, least = chosen, rest
        k = bisect_right(sizes, rest, 0, top) - 1
        if k < 0:
            continue
        size = sizes[k]
        stack.append((rest, k, chosen))  # without this size
        most = min(left[size] - chosen.count(size), rest // size)
        if most > 0:
            stack.append((rest - size, k + 1, [*chosen, size]))
    return fullest(room, sizes, left) if stack and least else best


def fullest(room: int, sizes: list[int], left: dict[int, int]) -> list[int]:
    """What ``fill`` looks for, from the sums that the pieces can reach: slower at first, but never longer than that."""
    fits = sizes[:bisect_right(sizes, room)]
    sums, within = [1], (2 << room) - 1  # bit s of sums[k]: pieces of the k smallest sizes can add up to s
    for size in fits:
        reach, n, step = sums[-1], min(left[size], room // size), 1
        while n > 0:
            reach |= reach << size * min(step, n)
            n, step = n - step, 2 * step
        sums.append(reach & within)
    rest, chosen = sums[-1].bit_length() - 1, []
    for k in range(len(fits) - 1, -1, -1):
        n = min(left[fits[k]], rest // fits[k])
        while not sums[k] >> (rest - n * fits[k]) & 1:
            n -= 1
        chosen += [fits[k]] * n
        rest -= n * fits[k]
    return chosen


def plan_sequences(counts: dict[int, int], length: int = SEQUENCE) -> list[tuple[int, list[int]]]:
    """(repeats, piece lengths) of every kind of sequence, from the number of pieces of each length."""
    left = {s: n for s, n in counts.items() if n}
    sizes, plan = sorted(left), []
    while sizes:
        top = sizes[-1]
        left[top] -= 1
        own = [top, *fill(length - top, sizes, left)]
        left[top] += 1
        used = {s: own.count(s) for s in set(own)}
        times = min(left[s] // n for s, n in used.items())
        plan.append((times, own))
        for s, n in used.items():
            left[s] -= n * times
            if not left[s]:
                del left[s]
                sizes.remove(s)
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = SEQUENCE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of ``cut_documents`` with ``sequence_id`` and ``offset``, packed into few sequences of ``length`` tokens.

    Every piece is placed once and a sequence has no gaps. Repeated document ids are
    documents of their own.
    """
    pieces = keep_rows(cut_documents(docs, tokenizer, end_id, length, doc_id, text))
    plan = plan_sequences({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, length)
    places: dict[int, list[tuple[int, int, int]]] = {}  # per length: first rank, first sequence, offset
    taken: dict[int, int] = {}
    first = 0
    for times, own in plan:
        offset = 0
        for size in own:
            places.setdefault(size, []).append((taken.get(size, 0), first, offset))
            taken[size] = taken.get(size, 0) + times
            offset += size
        first += times
    tables = {s: np.array(p, np.int64) for s, p in places.items()}

    def deal(batches):
        for batch in batches:
            size, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            out = np.zeros((2, len(size)), np.int64)
            for s in np.unique(size).tolist():
                own, table = size == s, tables[s]
                at = table[np.searchsorted(table[:, 0], rank[own], "right") - 1]
                out[:, own] = at[:, 1] + rank[own] - at[:, 0], at[:, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, out)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return rank_pieces(pieces).mapInArrow(deal, "doc_id " + pieces.schema["doc_id"].dataType.simpleString()
                                          + ", piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def rank_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces numbered from 0 within each length.

    A length may be that of a third of all pieces, so each is numbered in shards, and a shard
    starts after the pieces of those before it.
    """
    shard = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SHARDS)).alias("shard")
    sharded = pieces.withColumn("shard", shard)
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sharded.groupBy("length", "shard").agg(F.count("*").alias("n")).withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("length", "shard").orderBy("doc_id", "piece", "ids_crc32")) - 1
    return (sharded.withColumn("within", within).join(starts.select("length", "shard", "first"), ["length", "shard"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("within")).cast("long").alias("rank")))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
