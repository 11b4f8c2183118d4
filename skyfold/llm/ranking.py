"""Places in one order over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.landing import landed


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank``, counted from 1 along ``order``.

    Ranges of the order are sorted side by side. A row's rank is its place in its range plus the
    rows of all ranges before, which are as many numbers as there are partitions.
    """
    part = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    parts = landed(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumns({"_part": part, "_place": place}), "ranges")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return (parts.join(F.broadcast(sizes), "_part").withColumn("rank", F.col("_before") + F.col("_place") + 1)
            .drop("_part", "_place", "_before"))
