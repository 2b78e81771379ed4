"""Byte-level BPE by replaying the merges over all words of a batch at once.

A text falls into matches of a split pattern, and equal matches get equal tokens. So a task
gathers the distinct matches it has not met before, lays their bytes end to end and merges
them in vectorised rounds. A round passes over every unfinished word, so the few very long
matches go another way: an inverted index leads from each mergeable pair to the positions
where it stands, merges are applied in rank order, each at all its positions, and only the two
neighbours of a merged pair get new index entries. Either way the tokens are those of encoding
each match on its own: the lowest rank first, the leftmost on ties.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tablediff.llm.merge_rounds import PairTable, merge_words
from tablediff.llm.rows import map_texts
from tablediff.llm.word_memory import WordMemory, read_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that must be split as a whole: runs of three, or of two at the end.
RUNS = re.compile(r"\s\s(?:\s|$)|\s$")
#: Bytes of the longest words that are merged in rounds.
SHORT = 256


class MergeReplay:
    """Encodes lists of words by the ranks of a vocabulary that holds all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        # (left id, right id) -> id of both together
        self.merges = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items() for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        pairs, merged = (np.fromiter(x, np.int64, len(self.merges)) for x in (self.merges, self.merges.values()))
        self.pairs = PairTable(pairs >> 32, pairs & 0xFFFFFFFF, merged, merged)
        get, ids = self.merges.get, self.bytes.tolist()
        self.first = np.array([[get(a << 32 | b, -1) for b in ids] for a in ids])

    def packed(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word as 32-bit integers, end to end."""
        short, long = [w for w in words if len(w) <= SHORT], [w for w in words if len(w) > SHORT]
        made = self.in_rounds(short) if short else []
        if not long:
            return made
        made, others = iter(made), iter(self.encode(long))
        return [next(made) if len(w) <= SHORT else np.array(next(others), np.int32).tobytes() for w in words]

    def in_rounds(self, words: list[bytes]) -> list[bytes]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids, counts = merge_words(self.bytes[np.frombuffer(b"".join(words), np.uint8)], lengths, self.pairs)
        data, stops = ids.astype(np.int32).tobytes(), (4 * np.cumsum(counts)).tolist()
        return [data[a:b] for a, b in zip([0, *stops], stops)]

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word, by the inverted index."""
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        size = len(raw)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[ends - 1] = -1
        before[np.concatenate([[0], ends[:-1]])] = -1
        # the index: positions of each pair, under the rank of what the pair merges to
        pair = np.where(after[:-1] > 0, self.first[raw[:-1], raw[1:]], -1)
        at = np.flatnonzero(pair >= 0)
        at = at[np.argsort(pair[at], kind="stable")]
        found, begins = np.unique(pair[at], return_index=True)
        index = {r: part.tolist() for r, part in zip(found.tolist(), np.split(at, begins[1:]))}
        queue = list(index)  # sorted, so a heap
        ids, after, before, merged = self.bytes[raw].tolist(), after.tolist(), before.tolist(), self.merges.get
        while queue:
            rank = heapq.heappop(queue)
            places = sorted(index.pop(rank))
            for n, i in enumerate(places):
                j = after[i]
                if j < 0 or ids[i] < 0 or merged(ids[i] << 32 | ids[j]) != rank:
                    continue  # a neighbour has changed since
                ids[i], ids[j] = rank, -1
                right = after[i] = after[j]
                left, lower = before[i], False
                if right >= 0:
                    before[right] = i
                    new = merged(rank << 32 | ids[right])
                    if new is not None:
                        lower = new < rank
                        if new in index:
                            index[new].append(i)
                        else:
                            index[new] = [i]
                            heapq.heappush(queue, new)
                if left >= 0:
                    new = merged(ids[left] << 32 | rank)
                    if new is not None:
                        lower |= new < rank
                        if new in index:
                            index[new].append(left)
                        else:
                            index[new] = [left]
                            heapq.heappush(queue, new)
                if lower and n + 1 < len(places):  # the new pair's turn comes before the rest
                    index[rank] = places[n + 1:]
                    heapq.heappush(queue, rank)
                    break
        flat = np.array(ids)
        alive = flat >= 0
        counts = np.add.reduceat(alive, np.concatenate([[0], ends[:-1]]), dtype=np.int64)
        flat = flat[alive].tolist()
        stops = np.cumsum(counts).tolist()
        return [flat[a:b] for a, b in zip([0, *stops], stops)]


class TextEncoder:
    """Encodes whole texts, remembering the tokens of the words met so far."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.replay, self.split = MergeReplay(ranks), regex.compile(pattern).findall
        self.usual = pattern == PATTERN
        self.memory = WordMemory(self.learn)

    def pieces(self, text: str) -> list[str]:
        """The text cut before single spaces, where no match of the usual pattern crosses; else its matches."""
        if not self.usual or RUNS.search(text):
            return self.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + x for x in rest]] if first else [" " + x for x in rest]

    def matches(self, chunk: str) -> list[str]:
        """The chunk's matches; in the usual pattern letters with or without a space before them are one, and so is a comma or stop behind."""
        if self.usual:
            letters = chunk[chunk[:1] == " ":]
            if letters.isalpha():
                return [chunk]
            if letters[-1:] in (",", ".") and letters[:-1].isalpha():
                return [chunk[:-1], chunk[-1]]
        return self.split(chunk)

    def learn(self, chunks: list[str]) -> list[bytes]:
        matches = list(map(self.matches, chunks))
        words = list(set(chain.from_iterable(matches)))
        ids = dict(zip(words, self.replay.packed([w.encode() for w in words])))
        return [ids[m[0]] if len(m) == 1 else b"".join(map(ids.__getitem__, m)) for m in matches]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, end to end, and where each text's begin; the last place is their end."""
        pieces = [self.pieces(t) for t in texts]
        known = self.memory.values(set().union(*pieces)).__getitem__
        made = [b"".join(map(known, p)) for p in pieces]
        return np.frombuffer(b"".join(made), np.int32), np.cumsum([0, *map(len, made)]) // 4


def ranks_of(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines ``base64 rank``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=1)
def encoder_of(lines: bytes, pattern: str = PATTERN) -> TextEncoder:
    """The encoder of this Python worker, which later tasks go on using."""
    return TextEncoder(ranks_of(lines), pattern)


def digests(shown: pa.LargeBinaryArray, ids: np.ndarray, starts: np.ndarray, tail: int = 0) -> list[str]:
    """SHA-256 of each text's ids, each written as ``shown`` has it, without the last ``tail`` bytes."""
    parts = shown.take(pa.array(ids))
    data = memoryview(parts.buffers()[2] or b"")
    at = np.cumsum(np.append(0, pc.binary_length(parts)))[starts].tolist()
    return [hashlib.sha256(data[a:max(a, b - tail)]).hexdigest() for a, b in zip(at, at[1:])]


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", out: str = "token_ids", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the token ids of every whole text (NULL: no tokens) as ``array<int>``.

    Text that looks like a special token is ordinary text.
    """
    lines = read_bytes(ranks_path)

    def start():
        encoder = encoder_of(lines, pattern)

        def compute(texts):
            ids, starts = encoder.encode(texts)
            return [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))]

        return compute

    return map_texts(docs, text, {out: "array<int>"}, start)


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids stand for (NULL ids: none)."""
    tokens = {rank: token for token, rank in ranks_of(read_bytes(ranks_path)).items()}
    schema = docs.drop(out).withColumn(out, docs[ids].cast("string").cast("binary")).schema

    def run(batches):
        for b in batches:
            made = pa.array([b"".join(map(tokens.__getitem__, x or [])) for x in b.column(ids).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*b.drop_columns([out] if out in b.schema.names else []).columns, made], names=schema.names)

    return docs.mapInArrow(run, schema)


def token_digests(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of tokens, a digest of its ids and one of the text decoded from them.

    The ids stay in the task, so that only digests leave it. Comparing ``decoded_sha256``
    with the digest of the text proves that the tokens hold the whole text.
    """
    lines = read_bytes(ranks_path)

    def start():
        encoder = encoder_of(lines)
        tokens = pa.array(encoder.replay.tokens, pa.large_binary())
        numbers = pa.array([b"%d " % i for i in range(len(tokens))], pa.large_binary())

        def compute(texts):
            ids, starts = encoder.encode(texts)
            return np.diff(starts), digests(numbers, ids, starts, tail=1), digests(tokens, ids, starts)

        return compute

    fields = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    return map_texts(docs, text, fields, start, keep=[doc_id])
