"""What a worker has worked out for the words it met, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable


class WordMemory(dict):
    """Looks words up and works new ones out with ``compute``.

    Words longer than ``longest`` are worked out each time: in languages written without spaces
    a word can be a whole text. When ``most`` words are known, all are forgotten. Common words are
    soon known again, and a worker that goes from job to job keeps the memory of each.
    """

    def __init__(self, compute: Callable, most: int = 100_000, longest: int = 32):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = value
        return value
