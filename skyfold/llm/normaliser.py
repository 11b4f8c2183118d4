"""The normaliser of a SentencePiece model: rules that rewrite text before it is cut into pieces.

A model file holds its rules as a double-array trie over UTF-8 bytes. They are read once into a
table of strings and what each becomes, the arcs of a transducer with one state: at each place the
longest rule that fits is taken, and characters without a rule stay as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np


def _trie_entries(units: np.ndarray) -> Iterator[tuple[bytes, int]]:
    """All keys of a double-array trie with their values, shorter keys first.

    A unit holds the byte that leads to it (bits 0-7), whether its key is complete (bit 8) and the
    distance to its children (bits 10 and up, in steps of 256 if bit 9 is set). The value of a
    complete key stands where its child for byte 0 would be.
    """
    labels = np.arange(1, 256, dtype=np.uint32)
    children = np.arange(len(units), dtype=np.uint32) ^ (units >> 10 << ((units & 512) >> 6))
    keys, at = [b""], np.zeros(1, dtype=np.uint32)
    while keys:
        places = children[at][:, None] ^ labels
        inside = places < len(units)
        leads = units[np.where(inside, places, 0)] & np.uint32(0x800000FF)
        parents, steps = np.nonzero(inside & (leads == labels))
        at = places[parents, steps]
        keys = [keys[k] + bytes([step + 1]) for k, step in zip(parents.tolist(), steps.tolist())]
        complete = np.flatnonzero(units[at] & 256)
        values = units[children[at[complete]]] & 0x7FFFFFFF
        yield from zip(map(keys.__getitem__, complete.tolist()), values.tolist())


def read_rules(table: bytes) -> dict[str, str]:
    """What each string becomes, from the rule table of a model file; empty for no rules."""
    if not table:
        return {}
    end = 4 + int.from_bytes(table[:4], "little")
    results = table[end:]
    return {key.decode(): results[at:results.index(0, at)].decode()
            for key, at in _trie_entries(np.frombuffer(table[4:end], dtype="<u4"))}


class Normaliser:
    """Applies ``rules`` to whole texts; ``squeeze`` also drops spaces at the ends and repeated ones."""

    def __init__(self, rules: dict[str, str], squeeze: bool):
        self.rules, self.squeeze = rules, squeeze
        self.longest = max(map(len, rules), default=0)
        # Every place where a rule fits has one of these characters first or second. Those beyond
        # 16 bits are looked for as one range, as a class of many such characters is slow.
        telling = {source[:2][-1] for source in rules}
        common = re.escape("".join(sorted(c for c in telling if c <= "\uffff")))
        self.telling = re.compile(f"[{common}\U00010000-\U0010ffff]") if telling else None

    def __call__(self, text: str) -> str:
        if self.telling:
            text = self._rewritten(text)
        return re.sub("  +", " ", text.strip(" ")) if self.squeeze else text

    def _rewritten(self, text: str) -> str:
        out, done, seek = [], 0, 0
        while place := self.telling.search(text, seek):
            at = place.start()
            for start in range(max(at - 1, done), at + 1):
                if length := self._fitting(text, start):
                    out += [text[done:start], self.rules[text[start:start + length]]]
                    done = start + length
                    break
            seek = max(at + 1, done)
        out.append(text[done:])
        return "".join(out)

    def _fitting(self, text: str, start: int) -> int:
        """Length of the longest rule that fits at ``start``, 0 if none does."""
        return next((n for n in range(self.longest, 0, -1) if text[start:start + n] in self.rules), 0)
