"""Secrets in texts: plain patterns, and strings that a primed compressor finds new.

Three patterns catch assigned passwords and tokens, access keys and long hexadecimal strings.
Other secrets have no fixed form, but they stand near a telling word and resemble nothing
around them. So each long string of letters and digits that follows such a word is compressed
with zstandard, primed with common identifiers and the surrounding text. The bytes it adds
to its context, next to those of a random string of its kind, are its novelty: names and
words of the neighbourhood cost little, other random strings cost as much.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from itertools import accumulate, pairwise
from operator import itemgetter
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import zstandard
from pyspark.sql import DataFrame

from tablediff.llm.rows import map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "novel")
#: Words that make a following string suspicious.
WORDS = ("key", "secret", "token", "passw", "pwd", "credential", "auth", "bearer", "private", "signature", "cookie")
SENSITIVE = re.compile("|".join(WORDS), re.I | re.A)
#: A long run with letters and digits. An equals sign assigns it, or pads its end.
STRING = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}(?:=+(?![A-Za-z0-9+/_-]))?")
SHORTEST = 16
RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}=*")
#: Keys are wrapped into lines of at least so many characters; a break may be written as an escape.
WRAPPED = 60
BREAK = re.compile(r"(?:\\r)?\\|\r?\n[ \t]*")
REST = re.compile(rf"(?:{BREAK.pattern})([A-Za-z0-9+/]+=*)(?=[\s\\\"'`]|\Z)")
REACH = 64
NOVEL = 0.85
#: Hexadecimal digits, as in identifiers with hyphens, and the letters of base64.
SIGNED = (digits + "abcdef", digits + "ABCDEF", digits + ascii_letters)
#: Strings without signs may also be base32, or have letters of one case.
PLAIN = (*SIGNED[:2], ascii_lowercase + "234567", ascii_uppercase + "234567", digits + ascii_lowercase, digits + ascii_uppercase, SIGNED[2])
#: Names that are common in code and settings.
IDENTIFIERS = (
    "account address admin access_key access_token api_key application authorization backup bearer bucket cache callback "
    "certificate channel client_id client_secret collection config connection content cookie counter country created_at "
    "credentials customer_id database default deployment development directory document element encoding endpoint "
    "environment expires_at extension filename function generated gateway handler hostname http https identifier index "
    "instance integer interface invoice_number keyword language latitude listener localhost location longitude manager "
    "message metadata middleware migration module namespace notification number operation option order_id organization "
    "package parameter partition password path payload permission platform position primary_key private_key process "
    "production profile project property protocol provider public_key quantity reference region registry release "
    "repository request resource response schema secret_key security sequence serializer server service session_id "
    "settings signature snapshot source staging standard status storage string subscription summary template temporary "
    "terminal test_user timestamp timezone token transaction transform unittest updated_at user_id username utf-8 "
    "validation value variable version visibility warehouse webhook widget window workflow workspace 2023 2024 2025"
)


def base_spans(text: str, lower: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the three patterns' matches that are long enough."""
    found = []
    if any(w in lower for w in ("password", "passwd", "secret", "token", "apikey", "api_key")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def random_like(own: str) -> str:
    """``own`` with random letters and digits, always the same, from the smallest usual alphabet that has all of its own."""
    used = set(filter(str.isalnum, own))
    letters = next(a for a in (PLAIN if own.rstrip("=").isalnum() else SIGNED) if used <= set(a))
    drawn = Random(len(own)).choices(letters, k=len(own))
    return "".join(new if old.isalnum() else old for old, new in zip(own, drawn))


def novelty(text: str, start: int, end: int) -> float:
    """Bytes that text[start:end] adds to its compressed context, as a share of what a random string would add.

    The random string has the same length and alphabet, so that neither long strings nor small
    alphabets, which compress well even when random, pass for known words.
    Other copies of the string are taken out of the context: a secret is no less new for being repeated.
    """
    own, size = text[start:end], end - start
    before, after = text[max(0, start - 2000 - size):start], text[end:end + 2000 + size]
    # a copy that the window cuts is left out with the window's edge
    before = before.replace(own, " ")[size if start > 2000 + size else 0:]
    after = after.replace(own, " ")
    after = after[:len(after) - size] if end + 2000 + size < len(text) else after
    words = zstandard.ZstdCompressionDict(f"{IDENTIFIERS} {before}{after}".encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    cost = lambda s: len(zstandard.ZstdCompressor(level=19, dict_data=words).compress(s.encode("utf-8", "replace")))
    context = before[-REACH:]
    least = cost(context)
    return (cost(context + own) - least) / max(cost(context + random_like(own)) - least, 1)


def copies(text: str, strings: set[str]) -> list[tuple[int, int]]:
    """Where any of the strings occurs in the text, also inside a longer run, in one pass over its long runs."""
    sizes: dict[str, set[int]] = {}
    for s in strings:
        sizes.setdefault(s[:SHORTEST], set()).add(len(s))
    found = []
    for run in RUN.finditer(text) if strings else ():
        at, last = run.start(), run.end() - SHORTEST
        while at <= last:
            fits = [n for n in sizes.get(text[at:at + SHORTEST], ()) if text[at:at + n] in strings]
            if fits:
                found.append((at, at + max(fits)))
            at += max(fits, default=1)
    return found


def last_lines(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The line after two wrapped lines of equal length, which may be too short to be measured."""
    starts, found = {a for a, _ in spans}, []
    for (a, b), (c, d) in pairwise(spans):
        if b - a == d - c >= WRAPPED and BREAK.fullmatch(text, b, c):
            m = REST.match(text, d)
            if m and m.start(1) not in starts and len(m[1]) <= d - c:
                found.append(m.span(1))
    return found


def novel_spans(text: str, lower: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Every copy of the incompressible strings soon after a telling word, apart from the known spans."""
    if not any(w in lower for w in WORDS):
        return []
    novel: set[str] = set()
    strings = STRING.finditer(text)
    m, reach, chance = next(strings, None), -1, -1
    for word in SENSITIVE.finditer(text):
        if word.start() < chance:
            continue
        while m and m.start() <= max(reach, word.end() + REACH):
            if m.start() >= word.start() or m.start() <= reach:
                if m[0] in novel or novelty(text, *m.span()) >= NOVEL:
                    novel.add(m[0])
                    reach = m.end() + 2 * REACH  # to the next lines of a wrapped key, even if one of them is missed
            elif m.end() > word.start() and len(m[0]) >= WRAPPED and novelty(text, *m.span()) >= NOVEL:
                chance = m.end()  # a line of random characters that happens to spell the word
                m = next(strings, None)
                break
            m = next(strings, None)
    starts = [a for a, _, _ in known]
    ends = list(accumulate((b for _, _, b in known), max))
    covered = lambda a, b: (k := bisect_right(starts, a)) and ends[k - 1] >= b
    found = copies(text, novel)
    return [(a, 3, b) for a, b in found + last_lines(text, found) if not covered(a, b)]


def find_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The spans of the patterns and those of the compressor, each in order of start and kind."""
    lower = text.lower()
    base = sorted(base_spans(text, lower))
    return base, sorted(novel_spans(text, lower, base))


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the secrets of each whole text (NULL and empty texts have none).

    ``spans`` lists them as ``kind:start:end`` in code points, end exclusive. ``n_assign``,
    ``n_access`` and ``n_hex`` count the patterns' matches; ``base_sha256`` is the digest of
    their part of the list.
    """
    def compute(texts):
        rows = []
        for base, novel in map(find_secrets, texts):
            kinds = list(map(itemgetter(1), base))
            rows.append((*map(kinds.count, range(3)), hashlib.sha256(written(base).encode()).hexdigest(), written(sorted(base + novel))))
        return zip(*rows)

    fields = {"n_assign": "long", "n_access": "long", "n_hex": "long", "base_sha256": "string", "spans": "string"}
    return map_texts(docs, text, fields, lambda: compute, keep)


def redact(text: str, mask: str) -> str:
    base, novel = find_secrets(text)
    parts, at = [], 0
    for start, _, end in sorted(base + novel):
        if end > at:
            parts += [text[at:start], mask] if start >= at else []
            at = end
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, text: str = "text", out: str | None = None, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; touching secrets share one. NULL becomes empty."""
    return map_texts(docs, text, {out or text: "string"}, lambda: lambda texts: [[redact(t, mask) for t in texts]])
