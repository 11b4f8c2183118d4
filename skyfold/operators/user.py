"""User-defined map, combine, reduce and cogroup functions over DataFrames.

These are the extension points for logic that has no native expression. Data
moves between the JVM and Python in Arrow batches (``mapInPandas``,
``applyInPandas``); errors raised by user code fail the job.

* :func:`flat_map_rows`   zero or more rows per input row, with per-task setup and
                          cleanup (cleanup may emit rows).
* :func:`reduce_groups`   a function over all rows of a key.
* :func:`combine_reduce`  a two-phase aggregate: ``combine`` runs on each Arrow batch
                          before the shuffle, ``reduce`` after it on whole keys.
                          ``reduce`` is called with complete keys, several per call,
                          streamed partition by partition, so memory is bounded by a
                          batch plus one key rather than by a partition.
* :func:`cogroup_apply`   a function over both sides' rows of a key.
* :func:`with_counters`   named job counters gathered in the same pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str,
                  setup: Callable[[], object] | None = None,
                  cleanup: Callable[[object], pd.DataFrame | None] | None = None,
                  combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of every task.

    ``setup()`` runs once per task before the first batch and its result is
    passed as ``fn(batch, state)``; ``cleanup(state)`` runs after the last batch
    and may return final rows. ``combine`` shrinks what ``fn`` returned for a batch
    before it leaves Python, as in :func:`combine_reduce`.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = setup() if setup else None
        for batch in batches:
            out = fn(batch, state) if setup else fn(batch)
            if out is not None and len(out):
                if combine:
                    out = combine(out)
                yield out
        if cleanup:
            tail = cleanup(state)
            if tail is not None and len(tail):
                yield tail

    return df.mapInPandas(run, schema)


def reduce_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: StructType | str) -> DataFrame:
    """Call ``fn`` once per key with all of that key's rows."""
    def each(rows: pd.DataFrame) -> pd.DataFrame:
        return fn(rows)

    return df.groupBy(*keys).applyInPandas(each, schema)


def _stream_whole_keys(batches: Iterable[pd.DataFrame], keys: list[str],
                       combine: Callable[[pd.DataFrame], pd.DataFrame] | None = None
                       ) -> Iterator[pd.DataFrame]:
    """Regroup key-sorted batches so that no key is split between two chunks.

    Rows of the last key of a batch are held back and prepended to the next
    batch. With ``combine`` they are combined each time they are carried, so a
    key spread over many batches is held as its combined form (one row per key
    for sums) rather than as all of its rows.
    """
    carry = None
    for batch in batches:
        if carry is not None and len(carry):
            batch = pd.concat([carry, batch], ignore_index=True)
        if batch.empty:
            continue
        same = pd.Series(True, index=batch.index)
        for k in keys:
            v = batch[k].iloc[-1]
            same &= (batch[k].isna() if pd.isna(v) else batch[k] == v)
        done = len(batch) - int(same.sum())
        if done == 0:
            carry = combine(batch) if combine is not None else batch
            continue
        yield batch.iloc[:done]
        carry = batch.iloc[done:].reset_index(drop=True)
        if combine is not None:
            carry = combine(carry)
    if carry is not None and len(carry):
        yield carry


def _combine_task(batches: Iterable[pd.DataFrame], combine: Callable[[pd.DataFrame], pd.DataFrame],
                  held_rows: int = 200_000) -> Iterator[pd.DataFrame]:
    """Combine the batches of a task with one another.

    Combined batches wait until they have more than ``held_rows`` rows, so that rows are not
    combined anew with every batch. If that leaves nearly as many, they are passed on.
    """
    waiting, n_rows = [], 0
    for batch in batches:
        waiting.append(combine(batch))
        n_rows += len(waiting[-1])
        if n_rows > held_rows:
            waiting = [combine(pd.concat(waiting, ignore_index=True))]
            n_rows = len(waiting[0])
            if n_rows > 0.9 * held_rows:
                yield waiting.pop()
                n_rows = 0
    if waiting:
        yield combine(pd.concat(waiting, ignore_index=True))


def combine_reduce(df: DataFrame, keys: list[str],
                   combine: Callable[[pd.DataFrame], pd.DataFrame],
                   reduce: Callable[[pd.DataFrame], pd.DataFrame],
                   schema: StructType | str, combined_schema: StructType | str | None = None
                   ) -> DataFrame:
    """Two-phase user aggregate.

    ``combine(batch)`` must keep the input shape and be associative and
    commutative; it shrinks the rows of each task before the shuffle. Rows are then
    hash-partitioned on ``keys`` and sorted, and ``reduce(chunk)`` receives chunks
    holding whole keys (all rows of each key it sees). Rows of a key that spans
    several batches are combined again while they wait, so a hot key costs the
    memory of its combined form, not of its rows.
    """
    combined = df.mapInPandas(lambda it: _combine_task(it, combine), combined_schema or df.schema)
    clustered = combined.repartition(*keys).sortWithinPartitions(*keys)
    return clustered.mapInPandas(
        lambda it: (reduce(chunk) for chunk in _stream_whole_keys(it, keys, combine)), schema)


def cogroup_apply(left: DataFrame, right: DataFrame, keys: list[str],
                  fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
                  schema: StructType | str) -> DataFrame:
    """Call ``fn(left_rows, right_rows)`` per key; either side may be empty."""
    def both(left_rows: pd.DataFrame, right_rows: pd.DataFrame) -> pd.DataFrame:
        return fn(left_rows, right_rows)

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(both, schema)


def with_counters(df: DataFrame, name: str = "counters", **aggregates: Column
                  ) -> tuple[DataFrame, Observation]:
    """Attach named counters; read them from the observation after the first action."""
    observation = Observation(name)
    return df.observe(observation, *[c.alias(k) for k, c in aggregates.items()]), observation


def count_rows() -> Column:
    return F.count(F.lit(1))
