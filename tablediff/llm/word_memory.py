"""What a Python worker has worked out for words, kept for its later texts and tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable

#: Words kept at least; up to twice as many are held.
REMEMBERED = 300_000


class WordMemory:
    """Values of words, computed for many new words at once. It forgets those not seen for longest.

    ``compute`` takes a list of distinct words and returns a value for each. Texts share most of
    their words, so a worker that keeps its memory from task to task computes few of them.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], remembered: int = REMEMBERED):
        self.compute, self.remembered = compute, remembered
        self.recent: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def values(self, words: set[str]) -> dict[str, object]:
        """A dictionary that holds at least these words."""
        if len(self.recent) > self.remembered:
            self.older, self.recent = self.recent, {}
        missing = words - self.recent.keys()
        if missing:
            kept = missing & self.older.keys()
            self.recent.update((w, self.older[w]) for w in kept)
            new = list(missing - kept)
            if new:
                self.recent.update(zip(new, self.compute(new)))
        return self.recent


def read_bytes(path: str) -> bytes:
    """A vocabulary file as it is. Jobs send it along, so that only the machine that starts them needs the file."""
    with open(path, "rb") as f:
        return f.read()
