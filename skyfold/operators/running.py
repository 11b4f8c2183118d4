"""Running totals along an ordered key of any size.

A plain window sends all rows of a key to one task. Here the order is cut into blocks: each
block gets its own running values in its own task, and what the blocks before it add up to is
carried in from a table with one row per key and block.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "_block"
_WAYS = {"sum": (F.sum, lambda carried, own: F.coalesce(carried, F.lit(0)) + F.coalesce(own, F.lit(0))),
         "max": (F.max, F.greatest), "min": (F.min, F.least)}


def running(rows: DataFrame, keys: list[str], block: Column, order: list[str],
            totals: dict[str, tuple[str, str]], before: bool = False) -> DataFrame:
    """Add running values to ``rows`` along ``order`` within ``keys``.

    ``totals`` maps a new column to ``(way, column)``, the way being ``sum``, ``max`` or ``min``.
    Values include the row itself, or with ``before`` only the rows before it. ``block`` must
    never fall along ``order``; neither it nor ``keys`` may be null. Rows that tie in ``order``
    follow each other in any order. ``rows`` is read twice, so it should be stored.
    """
    place = [*keys, _BLOCK]
    rows = rows.withColumn(_BLOCK, block).filter(reduce(and_, (F.col(c).isNotNull() for c in place)))
    inside = Window.partitionBy(*place).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1 if before else Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*place).agg(*(_WAYS[way][0](c).alias(f"_{name}") for name, (way, c) in totals.items()))
    carried = blocks.select(*place, *(_WAYS[way][0](f"_{name}").over(earlier).alias(f"_{name}")
                                      for name, (way, _) in totals.items()))
    own = rows.select("*", *(_WAYS[way][0](c).over(inside).alias(name) for name, (way, c) in totals.items()))
    # Nothing is carried into the first block of a key, so that its rows need no partner.
    carried = carried.filter(reduce(or_, (F.col(f"_{name}").isNotNull() for name in totals)))
    return own.join(carried, place, "left").select(*(c for c in rows.columns if c != _BLOCK), *(
        _WAYS[way][1](F.col(f"_{name}"), F.col(name)).alias(name) for name, (way, _) in totals.items()))
