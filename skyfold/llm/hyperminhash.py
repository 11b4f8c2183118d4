"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A sketch has one register per hash function. It keeps the smallest hash in 16 bits: the number
of leading zeros and the ten bits that follow. Bands of registers bring likely pairs together.

1. Documents with equal shingle sets become one text.
2. Among the texts that share a band, the registers give an estimate, corrected for registers
   that agree by chance. Texts that look alike form a candidate group; a band in common is not
   enough, as chance would chain most of a large corpus together.
3. Within a group, the full sets decide.

Only links between parts that aren't connected yet matter, so most texts need few comparisons.
Bands and groups too large for one task are cut into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.components import components
from skyfold.llm.landing import landed
from skyfold.llm.word_memory import WordMemory

REGISTERS = 256
_MANTISSA = 10
_SEEDS = np.random.default_rng(7).integers(1, 1 << 32, size=(3, 1, REGISTERS), dtype=np.uint32) | np.uint32(1)
_hashes = WordMemory(lambda word: int.from_bytes(blake2b(word, digest_size=8).digest(), "little"))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of a whole text as sorted 64-bit hashes.

    Words are what ASCII white space separates, A-Z in lower case. A text with fewer words is
    one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    h = np.fromiter(map(_hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(size, len(h))
    mixed = np.full(len(h) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + h[k:len(h) - size + 1 + k]
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def sketch(own: np.ndarray) -> np.ndarray:
    """Registers of a shingle set: leading zeros and mantissa of the smallest hashes."""
    smallest = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    low = (own >> np.uint64(32)).astype(np.uint32)[:, None]
    for at in range(0, len(low), 256):
        x = (low[at:at + 256] ^ _SEEDS[0]) * _SEEDS[1]
        x ^= x >> np.uint32(15)
        x *= _SEEDS[2]
        np.minimum(smallest, x.min(axis=0), out=smallest)
    fraction, bits = np.frexp(smallest.astype(np.float64) + 1)
    zeros = np.clip(33 - bits, 0, 32)
    mantissa = ((fraction * 2 - 1) * (1 << _MANTISSA)).astype(np.int64)
    return ((zeros << _MANTISSA) | mantissa).astype(np.uint16)


def band_rows(similarity: int, most_missed: float = 1e-4) -> int:
    """Registers in a band: as many as leave a pair at the threshold unseen this rarely."""
    j = similarity / 100
    return max(r for r in range(1, 33) if (1 - j ** r) ** (REGISTERS // r) <= most_missed or r == 1)


def band_keys(registers: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` registers."""
    bands = registers[:len(registers) // rows * rows].reshape(-1, rows).astype(np.uint64)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def estimate(agreeing: np.ndarray, n: int, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of agreeing registers, for sets of ``n`` and ``others``.

    Two different smallest hashes look alike with a probability that follows from the width of
    a register's value and the set sizes; this share is taken off.
    """
    chance = 0.72 / (1 << _MANTISSA) * n * others / (n + others) ** 2
    return (agreeing - chance) / (1 - chance)


def joined_parts(registers: np.ndarray, size: np.ndarray, similarity: int, order: Iterable[int],
                 confirm: Callable[[int, np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """Component (a row number) of each sketched set, linking sets that look similar enough.

    ``confirm(row, likely)`` can narrow the links of a row down. Rows that belong to the largest
    component are passed over, and taken up again if another one becomes the largest. In the end
    all rows that were compared with no others are in one component, so no link between two
    components is missed.
    """
    part = np.arange(len(size))
    slack = 5 * np.sqrt(similarity / 100 * (1 - similarity / 100) / REGISTERS)
    waiting, largest = np.fromiter(order, dtype=np.int64), -1
    while (part[waiting] != largest).any():
        passed = []
        for pivot in waiting:
            if part[pivot] == largest:
                passed.append(pivot)
                continue
            guess = estimate((registers == registers[pivot]).mean(axis=1), size[pivot], size)
            linked = (guess >= similarity / 100 - slack) & (part != part[pivot])
            if confirm and linked.any():
                linked = confirm(pivot, linked)
            if linked.any():
                merged = np.isin(part, np.append(part[linked], part[pivot]))
                part[merged] = part[merged].min()
                largest = np.bincount(part).argmax()
        waiting = np.array(passed, dtype=np.int64)
    return part


def linked_parts(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """Component (a row number) of each non-empty set, linking sets that are similar enough."""
    registers = np.stack([sketch(s) for s in sets])
    size = np.array([len(s) for s in sets])
    start = np.concatenate(([0], np.cumsum(size)[:-1]))
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    marked = np.zeros(len(values), dtype=bool)

    def confirm(pivot: int, likely: np.ndarray) -> np.ndarray:
        own = codes[start[pivot]:start[pivot] + size[pivot]]
        marked[own] = True
        common = np.add.reduceat(marked[codes].astype(np.int64), start)
        marked[own] = False
        return likely & (100 * common >= similarity * (size + size[pivot] - common))

    # Texts made of common shingles first: one of them is most likely near all others.
    order = np.argsort(-np.add.reduceat(counts[codes], start) / size, kind="stable")
    return joined_parts(registers, size, similarity, order, confirm)


def likely_links(texts: DataFrame, similarity: int, block_texts: int) -> DataFrame:
    """Links ``signature, linked`` that join all texts which share a band and look alike.

    ``texts`` holds ``signature, n, registers, bands``. Bands that bring the same texts together
    are looked at once. A task holds two blocks of ``block_texts`` sketches at most.
    """
    posted = texts.select("signature", F.explode("bands").alias("band"))
    same_texts = [F.bit_xor(F.xxhash64("signature", F.lit(k))).alias(f"texts{k}") for k in range(2)]
    shared = (posted.groupBy("band").agg(F.count("*").alias("members"), *same_texts).filter("members > 1")
              .groupBy("members", "texts0", "texts1").agg(F.min("band").alias("band"))
              .select("band", F.ceil(F.col("members") / block_texts).alias("blocks")))
    members = _in_block_pairs(posted.join(shared, "band"), "signature").select(
        "signature", F.xxhash64("band", "a", "b").alias("bucket"))

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # rows of the bucket that may go on in the next batch
        for frame in frames:
            frame = pd.concat([last, frame])
            ends = frame["bucket"] == frame["bucket"].iloc[-1]
            last = frame[ends]
            yield linked(frame[~ends])
        if last is not None:
            yield linked(last)

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(frame):
            names, size = frame["signature"].to_numpy(), frame["n"].to_numpy()
            registers = np.frombuffer(b"".join(frame["registers"]), dtype=np.uint16).reshape(-1, REGISTERS)
            cuts = np.flatnonzero(np.diff(frame["bucket"].to_numpy())) + 1
            for a, b in zip([0, *cuts], [*cuts, len(frame)]):
                part = joined_parts(registers[a:b], size[a:b], similarity, range(b - a))
                found += [(names[a + k], names[a + p]) for k, p in enumerate(part) if k != p]
        return pd.DataFrame(found, columns=["signature", "linked"])

    return (members.join(texts.select("signature", "n", "registers"), "signature")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInPandas(link, "signature binary, linked binary"))


def _in_block_pairs(members: DataFrame, key: str) -> DataFrame:
    """Deal rows to ``blocks`` blocks by ``key`` and repeat each for all pairs ``a, b`` of blocks it is in."""
    own = F.pmod(F.xxhash64(key), F.col("blocks"))
    return (members.withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("a", F.least("_own", "_other")).withColumn("b", F.greatest("_own", "_other")))


def near_duplicates(docs: DataFrame, shingle_size: int = 5, similarity: int = 80,
                    id_col: str = "doc_id", text_col: str = "text", block_texts: int = 4000,
                    block_shingles: int = 1_500_000, block_sketches: int = 20_000) -> DataFrame:
    """Component of every document under "shingle sets are at least ``similarity`` % alike".

    Returns ``id_col, n_shingles, component_id, kept`` for each row; ``component_id`` is the
    smallest id reachable over links, itself included, and the row with this id is kept.
    Documents without words link with nothing. Rows without an id belong to a component only if
    another row has an equal shingle set, and are kept otherwise. Other columns don't matter.
    """
    rows = band_rows(similarity)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), shingle_size) for t in batch.column(1)]
            registers = [sketch(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()),
                 pa.array([_signature(s) if len(s) else None for s in sets], pa.binary()),
                 pa.array([None if r is None else r.tobytes() for r in registers], pa.binary()),
                 pa.array([None if r is None else band_keys(r, rows) for r in registers], pa.list_(pa.int64()))],
                names=["id", "n", "signature", "registers", "bands"])

    found = landed(docs.mapInArrow(
        sketches, f"id {id_type}, n long, signature binary, registers binary, bands array<long>"), "sketches")
    texts = found.dropna(subset=["id", "signature"]).groupBy("signature").agg(
        F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n", "registers", "bands")))
    texts = landed(texts, "sketched-texts")

    groups = components(likely_links(texts, similarity, block_sketches))
    members = texts.join(groups, F.col("signature") == F.col("node")).select("id", "n", "root")
    blocks = members.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / block_texts), F.ceil(F.sum("n") / block_shingles)).alias("blocks"))
    members = _in_block_pairs(members.join(blocks, "root"), "id").select("id", "root", "a", "b")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        sets = {_signature(s): s for t in group["text"] if len(s := shingles(t, shingle_size))}
        names = sorted(sets)
        part = linked_parts([sets[n] for n in names], similarity)
        return pd.DataFrame({"signature": names, "linked": [names[p] for p in part]})

    links = (docs.join(members, "id").select("text", "root", "a", "b").groupBy("root", "a", "b")
             .applyInPandas(link, "signature binary, linked binary"))
    parts = components(links)
    smallest = texts.join(parts, F.col("signature") == F.col("node")).select("signature", "root", "id")
    smallest = (smallest.join(smallest.groupBy("root").agg(F.min("id").alias("component_id")), "root")
                .select("signature", "component_id"))
    alone = texts.select("signature", F.col("id").alias("own_id")).join(smallest, "signature", "left")
    component = F.coalesce("component_id", "own_id", "id")
    return (found.drop("registers", "bands").join(alone, "signature", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("id") == component, component.isNull()).alias("kept")))


def _signature(own: np.ndarray) -> bytes:
    return blake2b(own.tobytes(), digest_size=16).digest()
