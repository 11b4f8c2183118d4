"""Route-graph jobs: hop distances and the fewest-hop path between airports,
over the directed edges of the ``flights`` table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import graph, validation
from skyfold.operators.baseball import most_frequent
from skyfold.plans.flight_sql import CONNECTION_FLIGHTS_SQL
from skyfold.session import run_dir
from skyfold.sources.sinks import write_delimited
from skyfold.sources.tables import read_table


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def _source(spark: SparkSession, flights: DataFrame, source: str | None) -> DataFrame:
    if source is not None:
        return spark.range(1).select(F.lit(source).alias("node"))
    busiest = most_frequent(flights.filter((F.length("origin") > 0) & (F.length("dest") > 0)),
                            "origin")
    return busiest.select(F.col("origin").alias("node"))


def airport_hop_distances(spark: SparkSession, data_dir: str, source: str | None = None,
                          target: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Breadth-first hop counts from ``source`` (default: busiest origin)."""
    path = run_dir(spark, "airport_hop_distances", out_dir)
    flights = _flights(spark, data_dir)
    reached = graph.bfs_distances(graph.route_edges(flights), _source(spark, flights, source),
                                  target)
    write_delimited(reached, path)
    return reached


_EDGES_SQL = """
e AS (SELECT DISTINCT origin AS src, dest AS dst FROM flights
      WHERE length(origin) > 0 AND length(dest) > 0),
src AS (SELECT origin AS node FROM flights WHERE length(origin) > 0 AND length(dest) > 0
        GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
walk(node, dist) AS (
  SELECT node, 0 FROM src
  UNION
  SELECT e.dst, w.dist + 1 FROM walk w JOIN e ON w.node = e.src
  WHERE w.dist < (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e) n)
),
d AS (SELECT node, min(dist) AS dist FROM walk GROUP BY node),
reached AS (
  SELECT d.node, CAST(d.dist AS INTEGER) AS dist,
         (SELECT min(p.node) FROM d p JOIN e ON e.src = p.node
          WHERE e.dst = d.node AND p.dist = d.dist - 1) AS prev
  FROM d
)"""

AIRPORT_HOP_DISTANCES_SQL = f"WITH RECURSIVE {_EDGES_SQL}\nSELECT node, dist, prev FROM reached"


def airport_shortest_path(spark: SparkSession, data_dir: str, source: str | None = None,
                          target: str | None = None) -> DataFrame:
    """The fewest-hop path from ``source`` to ``target`` (default: the farthest
    reachable airport, ties by smallest code)."""
    flights = _flights(spark, data_dir)
    src = _source(spark, flights, source)
    first = src.first()
    if first is None or first["node"] is None:
        return spark.createDataFrame([], "step int, node string")
    source_code = first["node"]
    reached = graph.bfs_distances(graph.route_edges(flights), src, target)
    if target is None:
        target = reached.orderBy(F.desc("dist"), "node").first()["node"]
    return graph.shortest_path(reached, source_code, target)


AIRPORT_SHORTEST_PATH_SQL = f"""WITH RECURSIVE {_EDGES_SQL},
tgt AS (SELECT node, dist FROM reached ORDER BY dist DESC, node LIMIT 1),
path(step, node) AS (
  SELECT dist, node FROM tgt
  UNION ALL
  SELECT path.step - 1, r.prev FROM path JOIN reached r ON r.node = path.node
  WHERE r.prev IS NOT NULL
)
SELECT CAST(step AS INTEGER) AS step, node FROM path
"""


def earliest_arrivals(spark: SparkSession, data_dir: str, source: str | None = None,
                      start: datetime.datetime = datetime.datetime(2015, 1, 1), min_gap: int = 30,
                      out_dir: str | None = None) -> DataFrame:
    """Earliest scheduled arrival at every other airport for someone at ``source`` (default: the
    busiest origin) from ``start`` on, over trips of any number of flights."""
    path = run_dir(spark, "earliest_arrivals", out_dir)
    flights = _flights(spark, data_dir)
    minute = int((start - datetime.datetime(1970, 1, 1)).total_seconds() // 60)
    legs = graph.scheduled_legs(validation.sound_flights(flights, "connections"))
    reached = graph.earliest_arrivals(legs, _source(spark, flights, source), minute, min_gap)
    write_delimited(reached, path)
    return reached


EARLIEST_ARRIVALS_SQL = f"""
WITH RECURSIVE l AS (
  SELECT origin, dest, leaves, leaves + crs_elapsed + tz_offset - CASE WHEN tz_offset > 720 THEN 1440 ELSE 0 END AS arrives
  FROM (SELECT *, datediff('day', DATE '1970-01-01', CAST(fl_date AS DATE)) * 1440 + crs_dep_min AS leaves
        FROM ({CONNECTION_FLIGHTS_SQL}) v WHERE reject_reason IS NULL) t),
src AS (SELECT origin AS airport FROM flights WHERE length(origin) > 0 AND length(dest) > 0
        GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
trip(airport, ready) AS (
  SELECT airport, datediff('day', DATE '1970-01-01', DATE '2015-01-01') * 1440 FROM src
  UNION
  SELECT dest, arrives + 30 FROM trip JOIN l ON l.origin = trip.airport AND l.leaves >= trip.ready)
SELECT airport, CAST(min(ready) - 30 AS BIGINT) AS arrives_at FROM trip
WHERE airport NOT IN (SELECT airport FROM src) GROUP BY airport
"""


def airport_importance(spark: SparkSession, data_dir: str, damping: float = 0.85,
                       out_dir: str | None = None) -> DataFrame:
    """Airports by their importance in the route network, where flights from important airports
    count for more."""
    path = run_dir(spark, "airport_importance", out_dir)
    named = _flights(spark, data_dir).filter((F.length("origin") > 0) & (F.length("dest") > 0))
    edges = named.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst")).agg(F.count("*").alias("w"))
    ranked = graph.importance(edges, damping).withColumnRenamed("node", "airport")
    write_delimited(ranked, path)
    return ranked
