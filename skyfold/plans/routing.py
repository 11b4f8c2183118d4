"""Route planning jobs: itineraries, request candidates with the missed
connection penalty, and the best itinerary per travel request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import routing
from skyfold.plans import delay as delay_plans
from skyfold.session import run_dir
from skyfold.sources.sinks import write_lines
from skyfold.sources.tables import read_table


def itineraries(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Itineraries of the 2015 legs, optionally only those that can answer ``requests``."""
    wanted = None if requests is None else routing.distinct_requests(requests)
    return routing.two_hop_itineraries(delay_plans.predicted_legs(spark, data_dir),
                                       requests=wanted)


def two_hop_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All same-day, same-carrier two-leg itineraries with a 30-60 minute layover."""
    return itineraries(spark, data_dir)


def route_request_candidates(spark: SparkSession, data_dir: str, penalty: float = 100) -> DataFrame:
    """Every itinerary answering a request, with the known-miss penalty applied."""
    requests = read_table(spark, data_dir, "route_requests")
    missed = read_table(spark, data_dir, "known_misses")
    candidates = routing.match_requests(requests, itineraries(spark, data_dir, requests))
    return routing.penalize_missed(candidates, missed, penalty)


def route_planner(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Best itinerary per request: train the delay model, score 2015 legs, pair
    them, penalise known misses, pick the least duration; one line per answer."""
    path = run_dir(spark, "route_planner", out_dir)
    best = routing.best_itinerary(route_request_candidates(spark, data_dir))
    best.write.mode("overwrite").parquet(f"{path}/best")
    landed = spark.read.parquet(f"{path}/best")
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in landed.columns])
    write_lines(landed.select(line.alias("line")), f"{path}/lines")
    return landed


_LEGS_SQL = delay_plans._SCORED_SQL + """,
legs AS (SELECT *, date_diff('day', DATE '1970-01-01', CAST(fl_date AS DATE)) AS d FROM scored
         WHERE carrier_code IS NOT NULL),
itin AS (
  SELECT f.fl_date, f.origin, g.dest, f.carrier_code, f.fl_num AS flight1, g.fl_num AS flight2,
         f.crs_elapsed + g.crs_elapsed + f.pred_delay + g.pred_delay AS duration
  FROM legs f JOIN legs g ON f.carrier_code = g.carrier_code AND f.fl_date = g.fl_date
   AND f.dest = g.origin
   AND (g.d * 1440 + g.crs_dep_min) - (f.d * 1440 + f.crs_arr_min) BETWEEN 30 AND 60)"""

TWO_HOP_ITINERARIES_SQL = _LEGS_SQL + "\nSELECT * FROM itin"

_CANDIDATES_SQL = _LEGS_SQL + """,
req AS (SELECT DISTINCT year, month, day, origin, dest,
               printf('%04d-%02d-%02d', year, month, day) AS fl_date FROM route_requests),
miss AS (SELECT DISTINCT year, month, day, origin, dest, least(flight1, flight2) AS lo,
                greatest(flight1, flight2) AS hi FROM known_misses),
cand AS (
  SELECT r.year, r.month, r.day, r.origin, r.dest, i.carrier_code, i.flight1, i.flight2,
         i.duration + CASE WHEN m.lo IS NOT NULL THEN 100 ELSE 0 END AS duration,
         m.lo IS NOT NULL AS penalised
  FROM req r JOIN itin i ON i.fl_date = r.fl_date AND i.origin = r.origin AND i.dest = r.dest
  LEFT JOIN miss m ON m.year = r.year AND m.month = r.month AND m.day = r.day
   AND m.origin = r.origin AND m.dest = r.dest
   AND m.lo = least(i.flight1, i.flight2) AND m.hi = greatest(i.flight1, i.flight2))"""

ROUTE_REQUEST_CANDIDATES_SQL = _CANDIDATES_SQL + "\nSELECT * FROM cand"

ROUTE_PLANNER_SQL = _CANDIDATES_SQL + """
SELECT year, month, day, origin, dest, carrier_code, flight1, flight2, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, day, origin, dest
                               ORDER BY duration, flight1, flight2, carrier_code) AS rn
  FROM cand) x WHERE rn = 1"""
