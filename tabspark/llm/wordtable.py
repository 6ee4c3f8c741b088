"""A bounded table of computed words, kept in each Python worker between batches and tasks."""

from __future__ import annotations

from collections.abc import Callable


class WordTable(dict):
    """word -> compute(word). Beyond ``size`` words the table starts anew and keeps the last
    full one to copy from, so frequent words stay and memory stays bounded. Words longer than
    ``longest`` characters are computed each time."""

    def __init__(self, compute: Callable, size: int = 300_000, longest: int = 48):
        super().__init__()
        self.compute, self.size, self.longest, self.old = compute, size, longest, {}

    def __missing__(self, word):
        if len(word) > self.longest:
            return self.compute(word)
        value = self.old.get(word)
        if value is None:
            value = self.compute(word)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[word] = value
        return value
