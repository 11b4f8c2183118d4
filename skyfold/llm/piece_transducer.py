"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The transducer maps normalised text to piece ids. Its states are the last piece written, its
arcs the pieces that may follow, and the segmentation of an input is its shortest path in the
tropical semiring. In a unigram model an arc weighs what its piece's score lacks. In a byte-pair
model it weighs 0 where the merges of the model keep the boundary between the two pieces, and
infinity where they would merge across it, so exactly one path has a finite weight. Characters
without a piece take the byte-fallback arcs, one per UTF-8 byte, or the unknown piece in models
without such arcs.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyfold.llm.normaliser import Normaliser, read_rules
from skyfold.llm.word_memory import WordMemory

_SPACE = "▁"  # stands for a space inside pieces
_NORMAL, _UNKNOWN, _DEFINED, _BYTE = 1, 2, 4, 6
_UNIGRAM, _BYTE_PAIR = 1, 2
_UNKNOWN_COST = 10.0  # of a character without a piece, beyond the worst piece of a unigram model
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a serialised protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        length = {1: 8, 5: 4}.get(key & 7) or number() if key & 7 != 2 else number()
        yield key >> 3, data[at:at + length]
        at += length


class PieceTransducer:
    """Encoder and decoder of a SentencePiece model, read from its file's bytes.

    Unigram and byte-pair models are supported, with any normaliser. Those with pieces that reach
    over the end of a word or are always kept whole, or with spaces behind words, raise a ValueError.
    """

    def __init__(self, model: bytes, remembered: int = 400_000):
        self.ids: dict[str, int] = {}
        self.bytes: list[bytes] = []      # text of each id
        self.byte_ids = [0] * 256
        self.scores: list[float] = []
        self.unknown = 0
        trainer, normaliser = {}, {}
        for field, value in _fields(model):
            if field == 1:
                self._add_piece(dict(_fields(value)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                normaliser = dict(_fields(value))
        kind, self.spells = trainer.get(3, _UNIGRAM), bool(trainer.get(35, 0))
        if kind not in (_UNIGRAM, _BYTE_PAIR) or trainer.get(24, 0) or not normaliser.get(5, 1):
            raise ValueError("only unigram and byte-pair models with marked spaces before words are supported")
        self.normal = Normaliser(read_rules(normaliser.get(2, b"")), bool(normaliser.get(4, 1)))
        self.prefix = _SPACE if normaliser.get(3, 1) else ""
        if any(_SPACE in piece.lstrip(_SPACE) for piece in self.ids):
            raise ValueError("pieces that reach over the end of a word are not supported")
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.bytes))]
        self.remembered = remembered
        if kind == _BYTE_PAIR:
            self._compile_merges()
        else:
            self.longest = max(map(len, self.ids), default=1)
            self.costs = {p: -self.scores[i] for p, i in self.ids.items()}
            self.unknown_cost = max(self.costs.values(), default=0.0) + _UNKNOWN_COST
        self.known = WordMemory(self._merged_word if kind == _BYTE_PAIR else self._likeliest_word, remembered)

    def _compile_merges(self) -> None:
        """What the arcs of a byte-pair model are judged by."""
        self.merge_scores = {p: self.scores[i] for p, i in self.ids.items() if len(p) > 1}
        self.halves = {p: self._halves(p) for p in self.ids}
        self.arcs = {p: i for p, i in self.ids.items() if self.halves[p]}
        self.texts = {i: p for p, i in self.arcs.items()}
        self.judged: dict[int, bool] = {}  # pairs of pieces, by whether one may follow the other
        lengths: dict[str, set[int]] = {}  # of the pieces that a text with this start may begin with
        for piece in self.arcs:
            if len(piece) > 1:
                start = lengths.setdefault(piece[:3], {1})
                start.add(len(piece))
                if piece[:2] in self.arcs:
                    start.add(2)
        self.lengths = {start: tuple(sorted(found, reverse=True)) for start, found in lengths.items()}

    def _add_piece(self, piece: dict) -> None:
        text, kind, number = piece[1].decode(), piece.get(3, _NORMAL), len(self.bytes)
        self.scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
        self.bytes.append(b"")
        if kind == _BYTE:
            self.byte_ids[int(text[3:5], 16)] = number
            self.bytes[-1] = bytes([int(text[3:5], 16)])
        elif kind == _UNKNOWN:
            self.unknown = number
            self.bytes[-1] = " \u2047 ".encode()
        elif kind == _DEFINED:
            raise ValueError("pieces that are always kept whole are not supported")
        elif kind == _NORMAL:
            self.ids[text] = number
            self.bytes[-1] = text.replace(_SPACE, " ").encode()

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge completes ``piece``; None if the merges don't lead to it."""
        parts = list(piece)
        while len(parts) > 2:
            options = [(-self.scores[self.ids[p]], i) for i in range(len(parts) - 1)
                       if (p := parts[i] + parts[i + 1]) in self.ids]
            if not options:
                return None
            i = min(options)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[-1]

    def _finite(self, left: str, right: str) -> bool:
        """Whether the arc that writes ``right`` after ``left`` has a finite weight.

        Merges are undone from the last one on. The boundary is lost if, at some time, the parts
        on both sides of it form a piece that scores better than the merge that came next.
        """
        scores, halves, single = self.merge_scores, self.halves, float("inf")
        a, b = scores.get(left, single), scores.get(right, single)
        next_score, next_left = -single, True
        while True:
            across = scores.get(left + right)
            if across is not None and (across > next_score or across == next_score and not next_left):
                return False
            next_left = a < b
            if next_left:
                next_score, left = a, halves[left][1]
                a = scores.get(left, single)
            elif b < single:
                next_score, right = b, halves[right][0]
                b = scores.get(right, single)
            else:
                return True

    def _arc(self, pair: int, last: int, piece: str) -> bool:
        """Judge a new pair, ``piece`` after piece ``last``; most pairs come up again and again."""
        if len(self.judged) > self.remembered:
            self.judged.clear()
        self.judged[pair] = self._finite(self.texts[last], piece)
        return self.judged[pair]

    def _likeliest_word(self, word: str) -> bytes:
        """The ids on the path of least weight; of equal ones, that with the longer last pieces."""
        weights, taken = [0.0], [0]  # of the best path to each place, and what its last arc reads
        for end in range(1, len(word) + 1):
            best, length = float("inf"), 1
            for start in range(max(0, end - self.longest), end):
                cost = self.costs.get(word[start:end], self.unknown_cost if end - start == 1 else None)
                if cost is not None and weights[start] + cost < best:
                    best, length = weights[start] + cost, end - start
            weights.append(best)
            taken.append(length)
        path, lengths, at = [], [], len(word)
        while at:
            lengths.append(taken[at])
            at -= taken[at]
            path.append(self.ids.get(word[at:at + lengths[-1]], -1))
        return self._written(word, path[::-1], lengths[::-1])

    def _merged_word(self, word: str) -> bytes:
        """The ids on the only path of finite weight, found depth first, longest arc first."""
        path: list[int] = []   # ids; -1 for a character without a piece
        taken: list[int] = []  # characters that each arc reads
        arcs, lengths, judged, ids = self.arcs, self.lengths, self.judged, len(self.bytes)
        at, last, below = 0, -1, len(word) + 1
        while at < len(word):
            for length in lengths.get(word[at:at + 3]) or lengths.get(word[at:at + 2], (1,)):
                if length >= below:
                    continue
                piece = word[at:at + length]
                number = arcs.get(piece, -1)
                if number < 0:
                    if length == 1:
                        break
                elif last < 0:
                    break
                elif judged[pair] if (pair := last * ids + number) in judged else self._arc(pair, last, piece):
                    break
            else:  # a dead end: take the next shorter arc before it
                path.pop()
                below = taken.pop()
                at -= below
                last = path[-1] if path else -1
                continue
            path.append(number)
            taken.append(length)
            at, last, below = at + length, number, len(word) + 1
        return self._written(word, path, taken)

    def _written(self, word: str, path: list[int], taken: list[int]) -> bytes:
        """The ids of a path whose arcs read ``taken`` characters; those without a piece are spelled."""
        if -1 not in path:
            return b"".join(map(self.packed.__getitem__, path))
        out, at = [], 0
        for number, length in zip(path, taken):
            if number < 0 and not self.spells:
                out.append(self.packed[self.unknown])
            elif number < 0:
                spelled = word[at].encode("utf-8", "surrogatepass")
                out += [self.packed[self.byte_ids[b] or self.unknown] for b in spelled]
            else:
                out.append(self.packed[number])
            at += length
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        if not text:
            return b""
        marked = self.prefix + self.normal(text).replace(" ", _SPACE)
        ids = b"".join(map(self.known.__getitem__, _WORD.findall(marked.rstrip(_SPACE) if self.normal.squeeze else marked)))
        return ids if self.spells else self._joined_unknown(ids)

    def _joined_unknown(self, ids: bytes) -> bytes:
        """``ids`` with one unknown piece for each run of them."""
        numbers = np.frombuffer(ids, dtype="<i4")
        unknown = numbers == self.unknown
        return numbers[~(unknown & np.concatenate([[False], unknown[:-1]]))].tobytes() if unknown.any() else ids

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character become the replacement character."""
        text = b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, dtype="<i4").tolist()))
        return text.decode("utf-8", "replace")[len(self.prefix):]


_transducers: dict[int, PieceTransducer] = {}


def _transducer(model: bytes) -> PieceTransducer:
    """The worker's transducer: what it remembers serves all tasks of this worker."""
    if hash(model) not in _transducers:
        _transducers.clear()
        _transducers[hash(model)] = PieceTransducer(model)
    return _transducers[hash(model)]


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode them again.

    Returns ``id_col``, ``ids`` and ``restored``, whether decoding gives the text back as the
    model's normaliser writes it; that fails only for texts that hold the mark which stands for
    spaces, or characters that the model can't spell. A null text gives null ids
    and ``restored``, an empty one no ids. Repeated rows stay; other columns are left out.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part.column(1).to_pylist()
                ids = [None if t is None else transducer.encode(t) for t in texts]
                restored = [None if t is None else transducer.decode(i) == transducer.normal(t) for t, i in zip(texts, ids)]
                ends = np.cumsum([0, *(len(i or b"") // 4 for i in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(i or b"" for i in ids), dtype="<i4"))
                lists = pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array([i is None for i in ids]))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(restored, pa.bool_())],
                                                 names=[id_col, "ids", "restored"])

    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {id_type}, ids array<int>, restored boolean")
