"""Two-leg route planning over scored legs.

Legs carry a predicted arrival delay. Candidates are same-day, same-carrier leg
pairs with a 30 to 60 minute scheduled layover (the band join of
``operators.connections``); requests are answered by a join on date and
endpoints, known missed connections add a penalty once, and the best candidate
per request is a ``min`` over a struct, aggregated map-side, so no request's
candidates are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.clock import clock_minutes
from skyfold.operators.connections import band_join

REQUEST_KEYS = ["year", "month", "day", "origin", "dest"]
CANDIDATE_COLUMNS = [*REQUEST_KEYS, "carrier_code", "flight1", "flight2", "duration", "penalised"]


def two_hop_itineraries(legs: DataFrame, min_gap: int = 30, max_gap: int = 60,
                        requests: DataFrame | None = None) -> DataFrame:
    """``fl_date, origin, dest, carrier_code, flight1, flight2, duration`` of every
    candidate; duration is both scheduled elapsed times plus both predicted delays.

    With ``requests`` (``on, origin, dest``), first legs are kept only if they
    leave a requested origin on a requested date and second legs only if they reach
    a requested destination, before the band join pairs them.
    """
    base = legs.filter(F.col("carrier_code").isNotNull()).select(
        "carrier_code", "fl_date", "origin", "dest", "fl_num", "crs_elapsed", "pred_delay",
        clock_minutes("crs_dep_time").alias("dep_at"),
        clock_minutes("crs_arr_time").alias("arr_at"))
    first = base.select("carrier_code", "fl_date", F.col("dest").alias("hub"),
                        F.col("origin").alias("f_origin"), F.col("fl_num").alias("flight1"),
                        F.col("crs_elapsed").alias("f_elapsed"),
                        F.col("pred_delay").alias("f_pred"), F.col("arr_at").alias("f_arr"))
    second = base.select("carrier_code", "fl_date", F.col("origin").alias("hub"),
                         F.col("dest").alias("g_dest"), F.col("fl_num").alias("flight2"),
                         F.col("crs_elapsed").alias("g_elapsed"),
                         F.col("pred_delay").alias("g_pred"), F.col("dep_at").alias("g_dep"))
    if requests is not None:
        first = (first.withColumn("on", _date("fl_date"))
                 .join(requests.select("on", F.col("origin").alias("f_origin")).distinct(),
                       ["on", "f_origin"], "left_semi").drop("on"))
        second = (second.withColumn("on", _date("fl_date"))
                  .join(requests.select("on", F.col("dest").alias("g_dest")).distinct(),
                        ["on", "g_dest"], "left_semi").drop("on"))
    pairs = band_join(first, second, ["carrier_code", "fl_date", "hub"], "f_arr", "g_dep",
                      min_gap, max_gap)
    duration = F.col("f_elapsed") + F.col("g_elapsed") + F.col("f_pred") + F.col("g_pred")
    return pairs.select("fl_date", F.col("f_origin").alias("origin"), F.col("g_dest").alias("dest"),
                        "carrier_code", "flight1", "flight2", duration.alias("duration"))


def _date(text: str) -> Column:
    """The date of a text such as ``2015-01-05`` or ``2015-1-5``."""
    return F.col(text).try_cast("date")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Requests counted once, with their date as ``on``."""
    date = F.try_make_timestamp("year", "month", "day", F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return requests.select(*REQUEST_KEYS).distinct().withColumn("on", date)


def match_requests(requests: DataFrame, itineraries: DataFrame) -> DataFrame:
    """Every itinerary answering a request (same date, origin and destination)."""
    dated = itineraries.withColumn("on", _date("fl_date"))
    return distinct_requests(requests).join(dated, ["on", "origin", "dest"]).select(
        *REQUEST_KEYS, "carrier_code", "flight1", "flight2", "duration")


def known_miss_pairs(missed: DataFrame) -> DataFrame:
    """Known misses per request key, the flight pair ordered and listed once."""
    return missed.select(*REQUEST_KEYS, F.least("flight1", "flight2").alias("lo"),
                         F.greatest("flight1", "flight2").alias("hi")).distinct()


def penalize_missed(candidates: DataFrame, missed: DataFrame, penalty: float = 100) -> DataFrame:
    """Add ``penalty`` once to candidates whose flight pair is a known miss of the request."""
    keyed = candidates.select("*", F.least("flight1", "flight2").alias("lo"),
                              F.greatest("flight1", "flight2").alias("hi"))
    flags = known_miss_pairs(missed).withColumn("penalised", F.lit(True))
    joined = keyed.join(flags, [*REQUEST_KEYS, "lo", "hi"], "left")
    penalised = F.coalesce(F.col("penalised"), F.lit(False))
    return joined.select(*REQUEST_KEYS, "carrier_code", "flight1", "flight2",
                         (F.col("duration") + F.when(penalised, float(penalty)).otherwise(0.0))
                         .alias("duration"), penalised.alias("penalised"))


def best_itinerary(candidates: DataFrame) -> DataFrame:
    """Per request, the candidate with least duration, ties by flight1, flight2, carrier."""
    best = F.min(F.struct("duration", "flight1", "flight2", "carrier_code")).alias("best")
    return (candidates.groupBy(*REQUEST_KEYS).agg(best)
            .select(*REQUEST_KEYS, "best.carrier_code", "best.flight1", "best.flight2",
                    "best.duration"))
