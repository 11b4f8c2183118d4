"""Exact deduplication by Grace hashing: partition by hash until a part fits a table in memory.

Texts are equal when they are identical after every run of ASCII white space has become one
space. The table compares complete texts, not their hashes. Copies met in the same batch are
merged before the shuffle, so a text that makes up much of the input reaches its part once per
batch instead of once per row.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

_DIGEST, _COPIES = "_digest", "_copies"
_FANOUT = 16  # one hexadecimal digit of the digest a level


def normal_form(text: Column) -> Column:
    """The text whose equality counts; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _normal_bytes(text: bytes) -> bytes:
    """The same as :func:`normal_form`, on UTF-8; bytes.split() knows just these six characters."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return (b" " if text[:1].isspace() else b"") + b" ".join(words) + (b" " if text[-1:].isspace() else b"")


def _first_copies(table: pa.Table, id_col: str, text_col: str) -> pa.Table:
    """One row per distinct text, that with the smallest id; its copies are counted.

    The dictionary is an open-addressing table whose keys are whole normalised texts.
    """
    seen: dict[bytes, int] = {}
    rows: list[int] = []
    copies: list[int] = []
    ids = table.column(id_col).to_pylist()
    texts = table.column(text_col).cast(pa.binary())
    counts = table.column(_COPIES).to_pylist()
    for row, text in enumerate(texts):
        slot = seen.setdefault(_normal_bytes(text.as_py() or b""), len(rows))
        if slot == len(rows):
            rows.append(row)
            copies.append(counts[row])
            continue
        copies[slot] += counts[row]
        if ids[row] is not None and (ids[rows[slot]] is None or ids[row] < ids[rows[slot]]):
            rows[slot] = row
    at = table.column_names.index(_COPIES)
    return table.take(pa.array(rows, pa.int64())).set_column(at, _COPIES, pa.array(copies, pa.int64()))


def _settle(batches: Iterable[pa.RecordBatch], id_col: str, text_col: str, limit: int,
            level: int) -> Iterator[pa.Table]:
    """Merge copies in ``batches``; beyond ``limit`` bytes of distinct rows, spill and recurse."""
    batches = iter(batches)
    held: list[pa.Table] = []
    size = 0
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += batch.nbytes
        if size <= limit:
            continue
        held = [_first_copies(pa.concat_tables(held), id_col, text_col)]
        size = held[0].nbytes
        if size > limit // 2 and held[0].num_rows > 1 and level < 64:
            break
    else:
        if held:
            yield _first_copies(pa.concat_tables(held), id_col, text_col)
        return
    # The spill files live and go with this task; a lost task starts again from the shuffle.
    with tempfile.TemporaryDirectory(prefix="dedup-") as folder:
        paths = [os.path.join(folder, f"{k:x}") for k in range(_FANOUT)]
        writers = [pa.ipc.new_file(p, held[0].schema) for p in paths]
        for table in (*held, *(pa.Table.from_batches([b]) for b in batches)):
            digits = [int(d[level], 16) for d in table.column(_DIGEST).to_pylist()]
            for k, writer in enumerate(writers):
                if rows := [i for i, d in enumerate(digits) if d == k]:
                    writer.write_table(table.take(pa.array(rows, pa.int64())))
        held.clear()
        for writer in writers:
            writer.close()
        for path in paths:
            with pa.OSFile(path) as source, pa.ipc.open_file(source) as reader:
                parts = (reader.get_batch(i) for i in range(reader.num_record_batches))
                yield from _settle(parts, id_col, text_col, limit, level + 1)


def distinct_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  copies_col: str = "copies", table_bytes: int = 48 << 20) -> DataFrame:
    """Of rows with equal texts, keep the one with the smallest id, with all its columns.

    ``copies_col`` counts the rows that had this text. A null text equals an empty one; a null
    id comes after all others; of rows that repeat an id and text, one stays. ``table_bytes``
    is the memory for distinct rows of a part before it is partitioned further.
    """
    own = docs.drop(copies_col)
    names = own.columns
    id_at, text_at = (f"c{names.index(c)}" for c in (id_col, text_col))
    own = own.toDF(*(f"c{k}" for k in range(len(names))))  # so that no name meets one used here
    schema = StructType(list(own.schema.fields)).add(_DIGEST, StringType()).add(_COPIES, LongType())

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).cast(pa.binary())
            digests = [sha256(_normal_bytes(t.as_py() or b"")).hexdigest() for t in texts]
            table = pa.Table.from_arrays([*batch.columns, pa.array(digests), pa.repeat(1, len(digests))],
                                         names=[*batch.schema.names, _DIGEST, _COPIES])
            yield from _first_copies(table, id_at, text_at).to_batches()

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _settle(batches, id_at, text_at, table_bytes, 0):
            yield from table.to_batches(max_chunksize=1000)

    return (own.mapInArrow(combine, schema).repartition(_DIGEST).mapInArrow(settle, schema)
            .drop(_DIGEST).toDF(*names, copies_col))
