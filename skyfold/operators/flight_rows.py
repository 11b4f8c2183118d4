"""Per-row derivations on flights: clock minutes, a shared minute axis, join
keys, and the departure/arrival unpivot. All are projections, so they fuse into
the scan's code-generated stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.clock import clock_minutes, epoch_day, on_timeline, span

COPIED = ("carrier", "fl_date", "fl_num", "origin")


def with_clock_minutes(flights: DataFrame) -> DataFrame:
    """Add ``crs_dep_min, dep_min, crs_arr_min, arr_min, sched_span, actual_span, tz_offset``."""
    crs_dep, dep = clock_minutes("crs_dep_time"), clock_minutes("dep_time")
    crs_arr, arr = clock_minutes("crs_arr_time"), clock_minutes("arr_time")
    sched_span = span(crs_dep, crs_arr)
    return flights.select(
        "*",
        crs_dep.alias("crs_dep_min"), dep.alias("dep_min"),
        crs_arr.alias("crs_arr_min"), arr.alias("arr_min"),
        sched_span.alias("sched_span"), span(dep, arr).alias("actual_span"),
        (sched_span - F.col("crs_elapsed")).cast("int").alias("tz_offset"),
    )


def zone_minutes() -> F.Column:
    """dest's clock minus origin's, from the ``tz_offset`` of a schedule that may pass midnight."""
    return F.when(F.col("tz_offset") > 720, F.col("tz_offset") - 1440).otherwise(F.col("tz_offset"))


def with_timeline(flights: DataFrame) -> DataFrame:
    """Add ``epoch_day, sched_dep_at, sched_arr_at``: minutes since the epoch, both
    times tied to the flight's own date."""
    day = epoch_day("fl_date")
    return flights.select(
        "*", day.alias("epoch_day"),
        on_timeline(day, clock_minutes("crs_dep_time")).alias("sched_dep_at"),
        on_timeline(day, clock_minutes("crs_arr_time")).alias("sched_arr_at"),
    )


def flight_key() -> F.Column:
    """``fl_num '_' fl_date '_' crs_dep_time``; null when a part is null."""
    return F.concat(F.col("fl_num").cast("string"), F.lit("_"), F.col("fl_date"), F.lit("_"),
                    F.col("crs_dep_time"))


def with_flight_keys(flights: DataFrame) -> DataFrame:
    """Add ``flight_key`` and ``leg_id`` (tail number followed by flight number)."""
    return flights.select("*", flight_key().alias("flight_key"),
                          F.concat(F.col("tail_num"), F.col("fl_num").cast("string")).alias("leg_id"))


def flight_movements(flights: DataFrame) -> DataFrame:
    """Two rows per flight: its departure at the origin and its arrival at the destination."""
    cancelled = F.when(F.col("cancelled") == 1, True).when(F.col("cancelled") == 0, False)

    def side(kind: str, airport: str, sched: str, actual: str):
        return F.struct(
            F.col(airport).alias("airport_id"), F.lit(kind).alias("kind"),
            clock_minutes(sched).alias("sched_min"), clock_minutes(actual).alias("actual_min"),
        )

    both = F.array(side("dep", "origin_airport_id", "crs_dep_time", "dep_time"),
                   side("arr", "dest_airport_id", "crs_arr_time", "arr_time"))
    return (flights.select("carrier", "fl_date", cancelled.alias("cancelled"),
                           F.inline(both))
            .select("carrier", "airport_id", "fl_date", "kind", "sched_min", "actual_min",
                    "cancelled"))


def punctuality(flights: DataFrame) -> DataFrame:
    """Per carrier, year and month: flights, cancellations, arrivals 15 minutes late or more and
    the mean arrival delay. Flights without an arrival delay count in ``n_flights`` only."""
    delay = F.when(F.col("cancelled") != 1, F.col("arr_delay"))
    late = F.count_if(delay >= 15)
    return flights.groupBy("carrier", "year", "month").agg(
        F.count("*").alias("n_flights"), F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        late.alias("n_late"), F.try_divide(F.lit(100.0) * late, F.count(delay)).alias("late_pct"),
        F.avg(delay).alias("mean_arr_delay"))
