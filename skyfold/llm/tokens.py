"""Token ids of whole texts from a public tokenizer file, fast enough for a full corpus.

The tokenizers used here split at white space and merge bytes within words, ending a word with
a mark. A text's ids are thus those of its white-space separated chunks, one after another. A
worker remembers the ids of the chunks it has met. New chunks are normalised as the tokenizer
file says and merged by tiktoken, which applies the same merges many times faster.
"""

from __future__ import annotations

import json
import re

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Characters that str.split() takes for white space and the tokenizer does not, and the word
# mark. Texts that hold one go through the tokenizer as they are.
_UNUSUAL = re.compile("[\x00\x1c-\x1f]")
_MARK = "\x00"
_LONG = 48  # characters of a chunk that is not worth remembering


def _byte_letters() -> dict[str, int]:
    """The printable letters by which vocabulary files write bytes."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``remembered`` bounds the chunks kept in memory; beyond it the memory starts afresh, which
    costs time and changes no result. Long chunks are forgotten at once: in languages without
    spaces, one can be a whole text.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 300_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        settings = json.loads(tokenizer_json)
        vocabulary, suffix = settings["model"]["vocab"], settings["model"]["end_of_word_suffix"]
        letters = _byte_letters()

        def content(token: str) -> bytes:
            end = token.endswith(suffix) and token != suffix
            return bytes(letters[c] for c in (token[:-len(suffix)] if end else token)) + _MARK.encode() * end

        special = {t["content"] for t in settings["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        ids = {content(t): i for t, i in vocabulary.items() if t not in special}
        # Ranks are the order of merging: a word's last byte takes its mark before all else.
        merged = [content("".join(m) if isinstance(m, list) else m.replace(" ", "")) for m in settings["model"]["merges"]]
        mark = _MARK.encode()
        order = dict.fromkeys([*(bytes([b]) for b in range(256)), *(bytes([b]) + mark for b in range(256)), *merged])
        self.by_rank = np.array([ids.get(t, 0) for t in order], dtype="<u4")
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{_MARK}]*{_MARK}", special_tokens={},
                                        mergeable_ranks={t: i for i, t in enumerate(order)})
        self.words = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def _learn(self, chunks: list[str]) -> None:
        """Words end with a mark; a mark of its own ends a chunk.

        Chunks that hold the string of a special token are left to the tokenizer, which gives that token's id.
        """
        own = {c: self._plain(c) for c in chunks if self.special.search(c)}
        self.known.update(own)
        chunks = [c for c in chunks if c not in own]
        for i in range(0, len(chunks), 5000):
            part = chunks[i:i + 5000]
            text = self.tokenizer.normalizer.normalize_str(" ".join(part))
            text = self.words.sub(rf"\g<0>{_MARK}", text).replace(" ", _MARK) + _MARK
            ranks = np.array(self.merges.encode_ordinary(text), dtype=np.int64)
            ids = self.by_rank[ranks]
            ends = np.flatnonzero(ranks == 0).tolist()  # the mark alone is byte 0, thus rank 0
            starts = [0, *(e + 1 for e in ends)]
            self.known.update((c, ids[a:b].tobytes()) for c, a, b in zip(part, starts[:-1], ends, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        out: list[bytes] = []
        for i in range(0, len(texts), 100):  # few at a time, as the chunks take several times a text's memory
            out += self._encode(texts[i:i + 100])
        return out

    def _encode(self, texts: list[str]) -> list[bytes]:
        chunks = [None if _UNUSUAL.search(t) else t.split() for t in texts]
        new = set().union(*filter(None, chunks)).difference(self.known)
        if len(self.known) + len(new) > self.remembered and self.known:
            self.known.clear()
            new = set().union(*filter(None, chunks))
        self._learn(list(new))
        get = self.known.__getitem__
        ids = [self._plain(t) if c is None else b"".join(map(get, c)) for t, c in zip(texts, chunks, strict=True)]
        for chunk in new:
            if len(chunk) > _LONG:
                del self.known[chunk]
        return ids

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
