"""Searches over the route graph: fewest flights and earliest arrival.

Breadth-first search goes level by level. Each level is one frontier join against the edges, a ``min`` over candidate
predecessors and an anti-join against the nodes already reached. The new level
is cut from its lineage with a reliable checkpoint in the shared folder, so the
plan stays one level deep however long the search runs; the loop only brings
back a row count per level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.clock import epoch_day
from skyfold.operators.flight_rows import with_clock_minutes, zone_minutes
from skyfold.session import cut_lineage, stored


def route_edges(flights: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` airport pairs of flights with both codes non-empty."""
    ok = (F.length("origin") > 0) & (F.length("dest") > 0)
    return flights.filter(ok).select(F.col("origin").alias("src"),
                                     F.col("dest").alias("dst")).distinct()


def bfs_distances(edges: DataFrame, source: DataFrame, target: str | None = None) -> DataFrame:
    """``node, dist, prev`` for every node reachable from the single-row ``source``
    (column ``node``). ``prev`` is the smallest node one level closer with an edge
    to the node. With ``target``, stops after the level that reaches it."""
    edges = cut_lineage(edges.select("src", "dst"))
    level = cut_lineage(source.select("node", F.lit(0).alias("dist"),
                                      F.lit(None).cast("string").alias("prev")))
    reached = level  # the union of the stored levels: no node is written twice
    depth = 0
    if target is not None and not level.filter(F.col("node") == target).isEmpty():
        return reached
    while True:
        depth += 1
        step = (level.select(F.col("node").alias("src"))
                .join(edges, "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.min("src").alias("prev"))
                .join(reached.select("node"), "node", "left_anti")
                .select("node", F.lit(depth).alias("dist"), "prev"))
        level = cut_lineage(step)
        if level.isEmpty():
            break
        reached = reached.unionByName(level)
        if target is not None and not level.filter(F.col("node") == target).isEmpty():
            break
    return reached


def scheduled_legs(flights: DataFrame) -> DataFrame:
    """``origin, dest, leaves, arrives`` per flight: scheduled minutes since the epoch, each in
    the local time of its airport."""
    leaves = epoch_day("fl_date").cast("long") * 1440 + F.col("crs_dep_min")
    return with_clock_minutes(flights).select(
        "origin", "dest", leaves.alias("leaves"), (leaves + F.col("crs_elapsed") + zone_minutes()).alias("arrives"))


def earliest_arrivals(legs: DataFrame, source: DataFrame, start: int, min_gap: int = 30) -> DataFrame:
    """``airport, arrives_at`` for every airport that trips from ``source`` (column ``node``) reach.

    The first leg leaves at ``start`` or later, each further one at least ``min_gap`` minutes
    after the arrival before it. Every round follows the legs that the last round opened up:
    those leaving after an airport's new earliest time and before its previous one. A leg is
    thus followed once in the whole search. The state has one row per airport.
    """
    legs = cut_lineage(legs.dropna())
    state = cut_lineage(source.dropna().select(
        F.col("node").alias("airport"), F.lit(start).cast("long").alias("ready"),
        F.lit(None).cast("long").alias("before"), F.lit(True).alias("moved")))
    while not (moved := state.filter("moved")).isEmpty():
        opened = legs.join(moved, F.col("origin") == F.col("airport")).filter(
            "leaves >= ready AND (before IS NULL OR leaves < before)")
        found = opened.groupBy(F.col("dest").alias("airport")).agg((F.min("arrives") + min_gap).alias("found"))
        state = cut_lineage(state.select("airport", F.col("ready").alias("before")).join(found, "airport", "full").select(
            "airport", F.least("before", "found").alias("ready"), "before",
            F.coalesce(F.col("found") < F.col("before"), F.col("before").isNull()).alias("moved")))
    return (state.join(source, F.col("airport") == F.col("node"), "left_anti")
            .select("airport", (F.col("ready") - min_gap).alias("arrives_at")))


def shortest_path(reached: DataFrame, source: str, target: str) -> DataFrame:
    """``step, node`` from ``source`` (step 0) to ``target`` following ``prev``;
    no rows when the target was not reached.

    One recursive query walks back from the target, however long the path is.
    """
    return reached.sparkSession.sql("""
        WITH RECURSIVE path(step, node, prev) MAX RECURSION LEVEL 1000000 AS (
          SELECT dist, node, prev FROM {reached} WHERE node = :target
          UNION ALL
          SELECT r.dist, r.node, r.prev FROM path JOIN {reached} r ON r.node = path.prev)
        SELECT step, node FROM path""", args={"target": target}, reached=reached)


def importance(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7, steps: int = 5) -> DataFrame:
    """``node, importance`` for every end of the weighted ``edges`` (``src, dst, w``), no end being null.

    The share of time that a walk spends at each node: with probability ``damping`` it follows an
    edge, chosen by weight, else it goes on anywhere, as it does from a node without edges.
    "Anywhere" is a node of its own, null, with edges from and to all others; its share is taken
    off at the end. Shares are passed on, ``steps`` times between stored tables of one row per
    node, until what still moves can't change any by more than ``tolerance`` of its value.
    """
    nodes = stored(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), "nodes")
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("importance", F.lit(0.0))
    followed = edges.withColumn("part", damping * F.col("w") / F.sum("w").over(Window.partitionBy("src")))
    left = nodes.join(edges.select(F.col("src").alias("node"), F.lit(1 - damping).alias("rest")).distinct(), "node", "left")
    anywhere = F.lit(None).cast(nodes.schema["node"].dataType)
    ways = stored(followed.select("src", "dst", "part")
                  .unionByName(left.select(F.col("node").alias("src"), anywhere.alias("dst"), F.coalesce("rest", F.lit(1.0)).alias("part")))
                  .unionByName(nodes.select(anywhere.alias("src"), F.col("node").alias("dst"), F.lit(1 / n).alias("part"))), "ways")
    shares, moving, kept = stored(nodes.withColumn("share", F.lit(1 / n)), "shares"), 1.0, damping ** steps
    while moving * kept / (1 - kept) > tolerance * (1 - damping) / n:
        passed = shares
        for _ in range(steps):
            passed = (passed.join(ways, F.col("node").eqNullSafe(F.col("src"))).groupBy(F.col("dst").alias("node"))
                      .agg(F.sum(F.col("share") * F.col("part")).alias("share")))
        passed = stored(passed, "shares")
        change = passed.dropna().join(shares.withColumnRenamed("share", "before"), "node")
        moving = change.agg(F.sum(F.abs(F.col("share") - F.col("before")))).first()[0]
        shares = passed
    total = shares.dropna().agg(F.sum("share")).first()[0]
    return shares.dropna().select("node", (F.col("share") / total).alias("importance"))
