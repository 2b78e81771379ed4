"""Token ids of whole texts for vocabularies that the tokenizers library reads.

Where the vocabulary drops white space and never joins letters with other signs, texts fall into
words, and equal words get equal ids. A worker then encodes only words it has not met: plain ones
(letters of European alphabets, perhaps with punctuation behind) through vectorised merges, all
others with the library. Texts for any other vocabulary are encoded whole by the library.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from tablediff.llm.merge_rounds import PairTable, merge_words
from tablediff.llm.word_memory import WordMemory

#: Split pattern and normalisation of the vocabularies whose texts can be cut into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALIZED = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
#: Letters of which each stays one letter in lower case, and the ASCII signs that may follow them.
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-įıĴ-ňŊ-ž]+")
SIGNS = string.punctuation
BATCH = 4096
#: Words kept at least; fewer than elsewhere, as other steps' memory is still held when a pipeline packs.
REMEMBERED = 150_000


class WordEncoder:
    """Encodes texts to ids as bytes (unsigned 32-bit, little-endian), special tokens being ordinary text."""

    def __init__(self, vocabulary: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.library = Tokenizer.from_buffer(vocabulary)
        self.library.encode_special_tokens = True
        file = json.loads(vocabulary)
        model, cut = file["model"], (file.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.by_words = (
            (file.get("normalizer") or {}).get("normalizers") == NORMALIZED and model.get("end_of_word_suffix") == "</w>"
            and [c.get("type") for c in cut] == ["Split", "ByteLevel"] and not cut[1].get("add_prefix_space") and not cut[1].get("use_regex")
            and cut[0]["pattern"] == {"Regex": WORDS} and cut[0]["behavior"] == "Removed" and cut[0]["invert"])
        if self.by_words:
            ids = model["vocab"]
            # byte-level vocabularies write bytes without a visible character as those from U+0100 on
            shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
            sign = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(sorted({*range(256)} - {*shown}))}
            self.inner, self.last = (np.array([ids[sign[b] + end] for b in range(256)]) for end in ("", "</w>"))
            merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
            self.pairs = PairTable(*np.array([(ids[a], ids[b], k, ids[a + b]) for k, (a, b) in enumerate(merges)]).T)
            self.memory = WordMemory(self.compute, REMEMBERED)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_words:
            return self.whole(texts)
        parts = [t.replace("\n", " ").split(" ") for t in texts]
        known = self.memory.values(set().union(*parts)).__getitem__
        return [b"".join(map(known, p)) for p in parts]

    def whole(self, texts: list[str]) -> list[bytes]:
        """What the library makes of the texts."""
        made = []
        for k in range(0, len(texts), BATCH):
            made += [struct.pack(f"<{len(e)}I", *e.ids) for e in self.library.encode_batch_fast(texts[k:k + BATCH], add_special_tokens=False)]
        return made

    def compute(self, words: list[str]) -> list[bytes]:
        letters = [w.rstrip(SIGNS) for w in words]
        plain = [bool(a) and (a.isascii() and a.isalpha() or PLAIN.fullmatch(a) is not None) for a in letters]
        rest = [w[len(a):] if p else w for w, a, p in zip(words, letters, plain)]
        others = list(set(rest))
        ids = dict(zip(others, self.whole(others)))
        ahead = iter(self.merged([a for a, p in zip(letters, plain) if p]))
        return [next(ahead) + ids[r] if p else ids[r] for p, r in zip(plain, rest)]

    def merged(self, words: list[str]) -> list[bytes]:
        """The ids of words of plain letters."""
        if not words:
            return []
        raw = [w.lower().encode() for w in words]
        flat = np.frombuffer(b"".join(raw), np.uint8)
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        ids, ends = self.inner[flat], np.cumsum(lengths)
        ids[ends - 1] = self.last[flat[ends - 1]]
        ids, counts = merge_words(ids, lengths, self.pairs)
        data, stops = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        return [data[a:b] for a, b in zip([0, *stops], stops)]


@lru_cache(maxsize=1)
def encoder_of(vocabulary: bytes) -> WordEncoder:
    """The encoder of this Python worker, which later tasks go on using."""
    return WordEncoder(vocabulary)
