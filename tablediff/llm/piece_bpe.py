"""SentencePiece encoding and decoding of whole texts, merged in vectorised rounds.

In the normalised text spaces are written as a visible mark, with one more in front. Where no piece
of the vocabulary holds such a mark behind another character, no token spans that place, so a text
falls into words and equal words get equal tokens. The words of a batch that a worker has not met
yet are merged together, as flat arrays of symbols. Characters without a piece become their bytes.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tablediff.llm.merge_rounds import PairTable, merge_words
from tablediff.llm.rows import map_texts
from tablediff.llm.word_memory import WordMemory, read_bytes

SPACE = "▁"
CHARACTERS = 0x110000


class PieceVocabulary:
    """The pieces of a BPE model with byte fallback that leaves texts as they are but for spaces."""

    def __init__(self, model_bytes: bytes):
        model = SentencePieceProcessor(model_proto=model_bytes)
        size = model.get_piece_size()
        if model.normalize("  Ａ b ") != f"{SPACE * 3}Ａ{SPACE}b{SPACE}":
            raise ValueError("the model rewrites texts before encoding; only models that keep them are supported")
        self.end = model.eos_id()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces for characters outside its vocabulary")
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.silent = {i for i in range(size) if model.is_control(i)}
        self.unknown = model.unk_id()
        plain = {p: i for i, p in enumerate(self.pieces) if not (i in self.byte_of or i in self.silent or i == self.unknown)}
        # a character without a piece is a symbol of its own, numbered behind the pieces
        self.symbol = np.arange(size, size + CHARACTERS, dtype=np.int64)
        for p, i in plain.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        number = lambda s: plain.get(s, size + ord(s) if len(s) == 1 else None)
        scores = {i: model.get_score(i) for i in plain.values()}
        ranks = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        rows = [(number(p[:k]), number(p[k:]), ranks[scores[i]], i) for p, i in plain.items() for k in range(1, len(p))]
        rows = [r for r in rows if r[0] is not None and r[1] is not None]
        self.pairs = PairTable(*np.array(rows, np.int64).reshape(-1, 4).T)
        inner = [p for p in plain if len(p) > 1]
        self.by_words = not any(SPACE in p.lstrip(SPACE) for p in inner)
        self.by_lines = self.by_words and not any("\n" in p for p in inner)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of parts of normalised texts, none of them empty."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        flat, counts = merge_words(self.symbol[points], np.fromiter(map(len, words), np.int64, len(words)), self.pairs)
        stops = np.cumsum(counts).tolist()
        size = len(self.pieces)
        odd = np.flatnonzero(np.bincount(np.repeat(np.arange(len(words)), counts)[flat >= size], minlength=len(words)))
        flat = flat.tolist()
        ids = [flat[a:b] for a, b in zip([0, *stops], stops)]
        for k in odd.tolist():
            ids[k] = list(chain.from_iterable([i] if i < size else [self.bytes[b] for b in chr(i - size).encode()] for i in ids[k]))
        return ids

    def decode_part(self, ids: list[int]) -> str:
        """The text of ids, with all its leading spaces."""
        out, raw = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                raw.append(self.byte_of[i])
                continue
            if raw:
                out.append(text_of(raw))
                raw = bytearray()
            if i == self.unknown:
                out.append(" ⁇ ")
            elif i not in self.silent:
                out.append(self.pieces[i].replace(SPACE, " "))
        return "".join(out) + text_of(raw)

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; the space put in front of every text goes."""
        return self.decode_part(ids).removeprefix(" ") if first_visible(ids, self) else self.decode_part(ids)


def first_visible(ids: list[int], vocabulary: PieceVocabulary) -> bool:
    """Whether the first id that has a text is a piece that begins with a space."""
    first = next((i for i in ids if i not in vocabulary.silent), None)
    return first is not None and first != vocabulary.unknown and vocabulary.pieces[first].startswith(SPACE)


def text_of(raw: bytes) -> str:
    """Bytes as text, each byte that is no part of a character as a replacement sign."""
    out = bytes(raw).decode("utf-8", "surrogateescape")
    return re.sub("[\udc80-\udcff]", "�", out)


class PieceEncoder:
    """Encodes whole texts through the memory of their words; ``show`` makes what is kept of a word's ids."""

    def __init__(self, vocabulary: PieceVocabulary, show=lambda ids: ids):
        self.vocabulary = vocabulary
        self.memory = WordMemory(lambda words: self.compute(words, show))
        # a text falls apart before the spaces that follow another character
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall

    def compute(self, words: list[str], show) -> list:
        """A word stands for itself behind a space, or behind a line break if it begins with one."""
        return list(map(show, self.vocabulary.encode_words([w[1:] if w[0] == "\0" else SPACE + w for w in words])))

    def split(self, text: str) -> list[str]:
        """The words of a text as the memory has them: without their space, or marked if they have none or several."""
        if not text:
            return []
        v = self.vocabulary
        if v.by_words and SPACE not in text and "\0" not in text:
            spaced = text.replace("\n", " \0\n") if v.by_lines else text
            parts = spaced.split(" ")
            if all(parts):
                return parts
        text = SPACE + text.replace(" ", SPACE)
        return ["\0" + w for w in (self.words(text) if v.by_words else [text])]

    def encode(self, texts: list[str]) -> list[list]:
        """What ``show`` makes of each word of each text."""
        parts = [self.split(t) for t in texts]
        known = self.memory.values(set().union(*parts)).__getitem__
        return [list(map(known, p)) for p in parts]


def encode_texts(docs: DataFrame, model: str, text: str = "text", out: str = "piece_ids", with_end: bool = True) -> DataFrame:
    """``docs`` with the ids of every whole text as ``array<int>``, an end id last if asked for.

    NULL and empty texts have no other ids. ``model`` is the path of a sentencepiece BPE model.
    """
    content = read_bytes(model)

    def start():
        encoder = id_encoder(content)
        end = [encoder.vocabulary.end] if with_end else []
        return lambda texts: [[[*chain.from_iterable(parts), *end] for parts in encoder.encode(texts)]]

    return map_texts(docs, text, {out: "array<int>"}, start)


def token_digests(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of ids with the end id, a digest of them and one of the text decoded from them.

    Rows with equal ids stay rows of their own; NULL and empty texts have the end id only. The ids
    stay in the task, so that only digests leave it.
    """
    content = read_bytes(model)

    def start():
        encoder = digest_encoder(content)
        end = str(encoder.vocabulary.end)

        def compute(texts):
            n, sums, decoded = [], [], []
            for parts in encoder.encode(texts):
                ids, words = zip(*parts) if parts else ((), ())
                shown = " ".join((*ids, end))
                n.append(shown.count(" ") + 1)
                sums.append(hashlib.sha256(shown.encode()).hexdigest())
                decoded.append(hashlib.sha256("".join(words)[1:].encode()).hexdigest())
            return n, sums, decoded

        return compute

    return map_texts(docs, text, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, start, keep=[doc_id])


@lru_cache(maxsize=1)
def id_encoder(model: bytes) -> PieceEncoder:
    """The encoder of this Python worker, which later tasks go on using."""
    return PieceEncoder(PieceVocabulary(model))


@lru_cache(maxsize=1)
def digest_encoder(model: bytes) -> PieceEncoder:
    """An encoder that keeps each word's ids as text and the text decoded from them."""
    vocabulary = PieceVocabulary(model)
    return PieceEncoder(vocabulary, lambda ids: (" ".join(map(str, ids)), vocabulary.decode_part(ids)))
