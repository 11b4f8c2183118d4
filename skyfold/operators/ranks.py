"""Exact order statistics per group without holding a group's rows in memory.

Built-in ``median`` and ``percentile_disc`` buffer every value of a group in one
task, so one hot key would sink an executor. Here values are first counted per
``(keys, value)`` (map-side partial aggregation), then a running count over the
distinct values of each key finds the values at the wanted ranks. A task then
holds one key's *distinct* values, which is bounded by the value domain (fares in
cents, temperatures in degrees), not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys, value, c``: rows per distinct value (nulls in ``value`` dropped)."""
    return (df.filter(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c")))


def with_running_counts(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add ``cum`` (rows at or below the value) and ``n`` (rows of the key)."""
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    ordered = by_key.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("cum", F.sum("c").over(ordered))
            .withColumn("n", F.sum("c").over(by_key)))


def value_at_rank(rank: Column, value: str = "value") -> Column:
    """Aggregate over running counts: the smallest value whose ``cum`` reaches ``rank``."""
    return F.min(F.when(F.col("cum") >= rank, F.col(value)))


def lower_middle_rank() -> Column:
    """``ceil(n / 2)``: the rank of the lower middle value."""
    return ((F.col("n") + 1) / 2).cast("bigint")


def upper_middle_rank() -> Column:
    """``floor(n / 2) + 1``: the rank of the upper middle value (equal to the lower one for odd n)."""
    return (F.col("n") / 2).cast("bigint") + 1


def group_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys, n, median, fast_median`` per group.

    ``median`` is the middle value, or the mean of the two middle values for an
    even count; ``fast_median`` is the value at rank ``ceil(n/2)``, always observed.
    """
    return medians_of_counts(value_counts(df, keys, value), keys, value).drop("mean")


def medians_of_counts(counts: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The same from ``keys, value, c`` (rows per distinct value), and the ``mean``."""
    running = with_running_counts(counts, keys, value)
    lo = value_at_rank(lower_middle_rank(), value)
    hi = value_at_rank(upper_middle_rank(), value)
    return (running.groupBy(*keys)
            .agg(F.max("n").alias("n"), lo.alias("lo"), hi.alias("hi"),
                 (F.sum(F.col(value) * F.col("c")) / F.sum("c")).alias("mean"))
            .select(*keys, "n",
                    ((F.col("lo") + F.col("hi")) / 2).alias("median"),
                    F.col("lo").cast("double").alias("fast_median"), "mean"))
