"""Byte-pair merges of many words at once, in rounds over flat arrays.

All words lie end to end in one array of symbols. A round finds each word's best pair, merges it
wherever it stands in that word, from the left, and closes the gaps. Words without a mergeable pair
leave the array, so later rounds are short. The outcome is that of merging one pair at a time, the
lowest rank first and the leftmost among equals: where a merge makes a pair whose turn comes before
the rest, the rest waits for the next round.
"""

from __future__ import annotations

import numpy as np

NONE = np.iinfo(np.int32).max


class PairTable:
    """What pairs of symbols merge to, and in which order.

    Pairs are kept by hash. One that finds its slot taken goes to its next slot, so a lookup ends at an empty slot.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray, merged: np.ndarray):
        self.bits = max(8 * len(left), 2).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full((1 << self.bits, 2), (NONE, -1), np.int32)
        keys, values, turn = left.astype(np.int64) << 32 | right, np.stack([rank, merged], 1), 0
        while len(keys):
            slots = self.slots(keys, turn)
            _, first = np.unique(slots, return_index=True)
            first = first[self.keys[slots[first]] < 0]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            keys, values, turn = np.delete(keys, first), np.delete(values, first, 0), turn + 1

    def slots(self, keys: np.ndarray, turn: int) -> np.ndarray:
        return ((keys.view(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, merged symbol) of each pair; the rank is NONE where the pair doesn't merge."""
        keys = left.astype(np.int64) << 32 | right
        slots = self.slots(keys, 0)
        held, turn = self.keys[slots], 0
        waiting = np.flatnonzero((held != keys) & (held >= 0))
        while len(waiting):
            turn += 1
            slots[waiting] = self.slots(keys[waiting], turn)
            held = self.keys[slots[waiting]]
            waiting = waiting[(held != keys[waiting]) & (held >= 0)]
        found = self.values[slots]  # an empty slot holds (NONE, -1)
        return found[:, 0], found[:, 1]


def merge_words(symbols: np.ndarray, lengths: np.ndarray, pairs: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """The merged symbols of every word, end to end, and their number per word.

    ``lengths`` holds each word's number of symbols, one at least.
    """
    ids, lengths = symbols.astype(np.int64), lengths.astype(np.int64)
    words = np.arange(len(lengths))
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # words, their lengths, their symbols
    ends = np.cumsum(lengths)
    rank, merged = _pair_after(ids, np.arange(len(ids)), ends, pairs)
    while len(words):
        starts = ends - lengths
        best = np.minimum.reduceat(rank, starts)
        open_ = best < NONE
        if not open_.all():  # finished words leave
            stay = np.repeat(open_, lengths)
            done.append((words[~open_], lengths[~open_], ids[~stay]))
            words, lengths, best = words[open_], lengths[open_], best[open_]
            ids, rank, merged = ids[stay], rank[stay], merged[stay]
            if not len(words):
                break
            ends = np.cumsum(lengths)
        word = np.repeat(np.arange(len(words)), lengths)
        hits = _without_overlaps(np.flatnonzero(rank == best[word]))
        hits = _until_better(hits, word, ids, merged, best, pairs)
        # a merged pair's left symbol becomes the new one, its right symbol goes
        ids[hits] = merged[hits]
        alive = np.ones(len(ids), bool)
        alive[hits + 1] = False
        lengths = lengths - np.bincount(word[hits], minlength=len(words))
        place = np.cumsum(alive) - 1
        ids, rank, merged = ids[alive], rank[alive], merged[alive]
        ends = np.cumsum(lengths)
        new = place[hits]
        touched = np.concatenate([new, new[new > 0] - 1])
        rank[touched], merged[touched] = _pair_after(ids, touched, ends, pairs)
    order = np.concatenate([w for w, _, _ in done])
    counts = np.concatenate([n for _, n, _ in done])
    flat = np.concatenate([s for _, _, s in done])
    # back to the words' own order
    back = np.argsort(order)
    first = (np.cumsum(counts) - counts)[back]
    counts = counts[back]
    at = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(len(flat))
    return flat[at], counts


def _pair_after(ids: np.ndarray, at: np.ndarray, ends: np.ndarray, pairs: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Rank and result of the pairs that begin at the places ``at``; a word's last symbol begins none."""
    rank, merged = pairs.find(ids[at], ids[np.minimum(at + 1, len(ids) - 1)])
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    return np.where(last[at], NONE, rank), merged


def _without_overlaps(hits: np.ndarray) -> np.ndarray:
    """Every other one of pairs that follow each other directly, from the left."""
    new = np.diff(hits, prepend=-2) != 1
    run = np.maximum.accumulate(np.where(new, np.arange(len(hits)), 0))
    return hits[(np.arange(len(hits)) - run) % 2 == 0]


def _until_better(hits: np.ndarray, word: np.ndarray, ids: np.ndarray, merged: np.ndarray, best: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Each word's merges up to the first that makes a pair whose turn comes before the next merge."""
    own = word[hits]
    again = np.diff(own, append=-1) == 0  # another merge follows in the same word
    if not again.any():
        return hits
    made = merged[hits]
    # the symbol before a merge is what the merge before it made, if that stands there
    before = ids[np.maximum(hits - 1, 0)].copy()
    joined = np.flatnonzero(np.diff(hits, prepend=-3) == 2)
    before[joined] = made[joined - 1]
    after = np.minimum(hits + 2, len(ids) - 1)
    left, _ = pairs.find(before, made)
    right, _ = pairs.find(made, ids[after])
    better = ((hits > 0) & (word[np.maximum(hits - 1, 0)] == own) & (left <= best[own])) | (
        (hits + 2 < len(ids)) & (word[after] == own) & (right <= best[own]))
    # merges after a better pair wait
    seen = np.cumsum(better) - better
    first = np.flatnonzero(np.diff(own, prepend=-1) != 0)
    return hits[seen == np.repeat(seen[first], np.diff(np.append(first, len(own))))]
