"""Pack tokenised documents into training sequences of a fixed capacity, best fit first.

Packing goes in bulk rounds. Documents and open sequences ("gaps") are ordered by size; every
document looks for its successor, the smallest gap that holds it; where several want the same
gap, the one ranked first gets it, each gap taking one document a round. Then the gaps shrink
and the next round starts. New sequences open only when no document fits any gap.

Documents of equal length are interchangeable, and so are equal gaps. The rounds therefore
sweep over runs of equal size instead of single rows: at most ``capacity`` runs of documents,
however many documents there are. Documents are dealt to lanes of bounded size that are packed
side by side in different tasks; each lane wastes at most the end of its last sequence. The task
that packs a lane has its token ids, too, and so writes whole sequences without moving them again.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.tokens import ChunkEncoder

_LANE_STRIDE = 1 << 32  # sequence ids of a lane start at this multiple of its number


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut only those over ``capacity``.

    Returns ``id_col, piece, start, length, ids``: one row per piece, ``ids`` being its
    little-endian unsigned 32-bit token ids. A null text counts as empty, so it gives one piece
    that holds ``end_id`` alone. Repeated rows give repeated pieces; other columns are left out.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, piece, start, length, ids = [], [], [], [], []
                for row, data in enumerate(encoder.encode(part.column(1).to_pylist())):
                    data += end
                    for k, a in enumerate(range(0, len(data), 4 * capacity)):
                        own = data[a:a + 4 * capacity]
                        rows.append(row)
                        piece.append(k)
                        start.append(a // 4)
                        length.append(len(own) // 4)
                        ids.append(own)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=[id_col, "piece", "start", "length", "ids"])

    return docs.select(id_col, F.coalesce(text_col, F.lit("")).alias(text_col)).mapInArrow(
        cut, f"`{id_col}` {id_type}, piece int, start long, length long, ids binary")


_encoders: dict[int, ChunkEncoder] = {}


def _encoder(tokenizer_json: str) -> ChunkEncoder:
    """The worker's encoder: what it remembers serves all tasks of this worker."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(tokenizer_json)
    return _encoders[key]


def pack_runs(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack ``lengths`` (length -> number of documents) into sequences of ``capacity``.

    Returns runs ``(length, rank, count, sequence, offset)``: the documents of that length with
    ranks ``rank`` to ``rank + count - 1`` go to ``count`` neighbouring sequences, from
    ``sequence`` on, all at ``offset``.
    """
    left, rank = dict(lengths), dict.fromkeys(lengths, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}
    placed: list[tuple[int, int, int, int, int]] = []
    opened = 0
    while left:
        sizes, taken = sorted(gaps), []
        for length in sorted(left, reverse=True):
            while length in left and (k := bisect_left(sizes, length)) < len(sizes):
                gap = sizes[k]
                sequence, free = gaps[gap].pop()
                n = min(free, left[length])
                if n < free:
                    gaps[gap].append((sequence + n, free - n))
                if not gaps[gap]:
                    del gaps[gap], sizes[k]
                placed.append((length, rank[length], n, sequence, capacity - gap))
                taken.append((gap - length, sequence, n))
                rank[length] += n
                left[length] -= n
                if not left[length]:
                    del left[length]
        for gap, sequence, n in taken:
            if gap:
                gaps.setdefault(gap, []).append((sequence, n))
        if not taken:
            new = math.ceil(sum(s * n for s, n in left.items()) / capacity)
            gaps.setdefault(capacity, []).append((opened, new))
            opened += new
    return placed


def places(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece with these ``lengths``."""
    order = np.argsort(lengths, kind="stable")
    values, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
    starts = dict(zip(values.tolist(), first.tolist()))
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for length, rank, n, opened, at in pack_runs(dict(zip(values.tolist(), counts.tolist())), capacity):
        rows = order[starts[length] + rank:starts[length] + rank + n]
        sequence[rows], offset[rows] = np.arange(opened, opened + n), at
    return sequence, offset


def lanes_for(docs: DataFrame, lane_bytes: int = 16 << 20, text_col: str = "text") -> int:
    """How many lanes keep the texts of each near ``lane_bytes``. A token has a byte or more."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0]
    return max(1, math.ceil((total or 0) / lane_bytes))


def _in_lanes(pieces: DataFrame, lanes: int, pack: Callable[[pa.Table, int], pa.Table], schema: str) -> DataFrame:
    """Deal ``pieces`` to lanes and pack each, given with its first sequence number, in a task.

    This is the only time that the ids cross the network.
    """
    def lane(table: pa.Table) -> pa.Table:
        first = table.column("_lane")[0].as_py() * _LANE_STRIDE
        return pack(table.drop_columns(["_lane"]), first)

    row = F.xxhash64(F.monotonically_increasing_id())
    return pieces.withColumn("_lane", F.pmod(row, F.lit(lanes))).groupBy("_lane").applyInArrow(lane, schema)


def assign_sequences(pieces: DataFrame, capacity: int, lanes: int = 1) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is 1 to ``capacity``.

    The pieces of a sequence lie next to each other from offset 0 on. A task holds one of the
    ``lanes``, which :func:`lanes_for` numbers to suit. An empty table gives an empty table.
    """
    pieces = pieces.drop("_lane", "sequence_id", "offset")

    def pack(table: pa.Table, first: int) -> pa.Table:
        sequence, offset = places(table.column("length").to_numpy(), capacity)
        return table.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return _in_lanes(pieces, lanes, pack, f"{schema}, sequence_id long, offset long")


def sequences(pieces: DataFrame, capacity: int, lanes: int = 1, id_col: str = "doc_id") -> DataFrame:
    """Build the training sequences: ``sequence_id``, ``ids`` (bytes), ``length`` and ``pieces``.

    The input is that of :func:`assign_sequences`, and so is the packing. The column ``pieces`` tells,
    in order, which part of which document lies at which offset.
    """
    about = ["offset", "length", id_col, "piece", "start"]

    def pack(table: pa.Table, first: int) -> pa.Table:
        sequence, offset = places(table.column("length").to_numpy(), capacity)
        order = np.lexsort((offset, sequence))
        table = table.append_column("offset", pa.array(offset)).take(pa.array(order))
        cuts = np.flatnonzero(np.diff(sequence[order], prepend=-1))
        ends = pa.array(np.append(cuts, len(order)), pa.int32())
        ids = table.column("ids").to_pylist()
        joined = [b"".join(ids[a:b]) for a, b in zip(cuts, [*cuts[1:], len(ids)])]
        parts = pa.StructArray.from_arrays([table.column(c).combine_chunks() for c in about], names=about)
        built = pa.table({"sequence_id": pa.array(sequence[order][cuts] + first), "ids": pa.array(joined, pa.binary()),
                          "length": pa.array([len(x) // 4 for x in joined], pa.int64()), "pieces": pa.ListArray.from_arrays(ends, parts)})
        return pa.Table.from_batches(built.to_batches(max_chunksize=500), built.schema)

    id_type = pieces.schema[id_col].dataType.simpleString()
    return _in_lanes(pieces, lanes, pack, "sequence_id long, ids binary, length long, "
                     f"pieces array<struct<offset: long, length: long, `{id_col}`: {id_type}, piece: int, start: long>>")
