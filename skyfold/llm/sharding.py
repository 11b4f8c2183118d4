"""Deal rows to shards by jump consistent hashing.

The shard follows from a stable key and the number of shards alone: no ring table is kept, and
adding a shard moves rows only into the new one, one row in ``shards + 1``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.landing import landed

_STEP = np.uint64(2862933555777941757)  # multiplier of the published generator


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard 0 to ``shards - 1`` of each 64-bit key."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), dtype=np.int64)
    active = np.arange(len(state))
    while active.size:
        state[active] = state[active] * _STEP + np.uint64(1)
        draw = (state[active] >> np.uint64(33)).astype(np.float64) + 1
        jump = ((shard[active] + 1) * ((1 << 31) / draw)).astype(np.int64)
        active, jump = active[jump < shards], jump[jump < shards]
        shard[active] = jump
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Column form of :func:`jump_hash`; keys of any type are hashed to 64 bits first."""
    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards))

    return jump(F.xxhash64(key))


def deal_to_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 within a shard) and ``grown_shard``.

    ``grown_shard`` is the row's shard once one more is appended. Rows with equal keys, null
    included, share a shard; each row has its own slot. Columns of ``rows`` with the names of
    added ones are replaced. Pass only the columns that are needed: rows are written once.
    """
    own = {"shard", "slot", "grown_shard", "_part", "_row", "_before"} & set(rows.columns)
    dealt = landed(rows.drop(*own)
                   .withColumn("shard", shard_of(F.col(key), shards))
                   .withColumn("grown_shard", shard_of(F.col(key), shards + 1))
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_row", F.monotonically_increasing_id()), "shards")
    # A slot is the number of the shard's rows in earlier parts plus the place within the part,
    # so that no task has to hold or order a whole shard.
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("shard", "_part").count()
              .select("shard", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row"))
    return (dealt.withColumn("_place", place).join(before, ["shard", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_place") - 1)
            .drop("_part", "_row", "_before", "_place"))
