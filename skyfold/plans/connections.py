"""Connection jobs over the ``flights`` table: leg pairs, missed-connection
rates (overnight and same-day rules), the daily batch counts, their summary and
the text report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from skyfold.operators import connections as conn
from skyfold.operators import flight_rows, validation
from skyfold.plans.fares import _flights, _land, _schema
from skyfold.plans.flight_sql import CONNECTION_FLIGHTS_SQL, TIMED_FLIGHTS_SQL
from skyfold.session import run_dir
from skyfold.sources.sinks import write_lines

PAIR_COLUMNS = ["carrier", "f_fl_date", "f_fl_num", "f_origin", "airport", "g_fl_date",
                "g_fl_num", "g_dest", "sched_gap", "actual_gap", "missed"]


def connection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights sound under the connection rules."""
    return validation.sound_flights(_flights(spark, data_dir), "connections")


def connection_pairs(spark: SparkSession, data_dir: str, min_gap: int = 30,
                     max_gap: int = 360) -> DataFrame:
    """Every same-carrier connection with its scheduled and actual gap."""
    return conn.flight_connections(connection_rows(spark, data_dir), min_gap, max_gap,
                                   materialize=True).select(*PAIR_COLUMNS)


_LEGS_SQL = f"""
legs AS (
  SELECT carrier, fl_date, fl_num, origin, dest, dest_airport_id, year,
         CAST(substr(fl_date, 1, 4) AS INTEGER) AS date_year, cancelled = 1 AS canc,
         d * 1440 + crs_dep_min AS crs_dep_at, d * 1440 + dep_min AS dep_at,
         d * 1440 + crs_arr_min AS crs_arr_at, d * 1440 + arr_min AS arr_at
  FROM (SELECT *, CAST(date_diff('day', DATE '1970-01-01', CAST(fl_date AS DATE)) AS BIGINT) AS d
        FROM ({CONNECTION_FLIGHTS_SQL}) v WHERE reject_reason IS NULL) c
)"""

_PAIRS_SQL = f"""
WITH {_LEGS_SQL},
pairs AS (
  SELECT f.carrier, f.fl_date AS f_fl_date, f.fl_num AS f_fl_num, f.origin AS f_origin,
         f.dest AS airport, g.fl_date AS g_fl_date, g.fl_num AS g_fl_num, g.dest AS g_dest,
         CAST(g.crs_dep_at - f.crs_arr_at AS INTEGER) AS sched_gap,
         CAST(g.dep_at - f.arr_at AS INTEGER) AS actual_gap,
         f.canc OR g.canc OR coalesce(g.dep_at - f.arr_at < 30, false) AS missed,
         f.date_year AS year
  FROM legs f JOIN legs g ON f.carrier = g.carrier AND f.dest = g.origin
   AND g.crs_dep_at - f.crs_arr_at BETWEEN 30 AND 360
)"""

CONNECTION_PAIRS_SQL = f"""{_PAIRS_SQL}
SELECT carrier, f_fl_date, f_fl_num, f_origin, airport, g_fl_date, g_fl_num, g_dest,
       sched_gap, actual_gap, missed FROM pairs
"""

_RATES_SELECT = """
SELECT carrier, year, CAST(count(*) AS BIGINT) AS connections,
       CAST(count_if(missed) AS BIGINT) AS missed,
       100.0 * count_if(missed) / count(*) AS missed_pct
FROM pairs {where} GROUP BY carrier, year
"""

MISSED_CONNECTION_RATES_SQL = _PAIRS_SQL + _RATES_SELECT.format(where="")
MISSED_CONNECTION_RATES_SAME_DAY_SQL = _PAIRS_SQL + _RATES_SELECT.format(
    where="WHERE f_fl_date = g_fl_date")

_RATE_SCHEMA = _schema(("carrier", StringType()), ("year", IntegerType()),
                       ("connections", LongType()), ("missed", LongType()),
                       ("missed_pct", DoubleType()))


def _rates(spark: SparkSession, data_dir: str, overnight: bool) -> DataFrame:
    pairs = conn.flight_connections(connection_rows(spark, data_dir), overnight=overnight,
                                    materialize=True)
    return conn.missed_connection_rates(pairs)


def missed_connection_rates(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Connections and missed share per carrier and year; the second leg may fly the next day."""
    path = run_dir(spark, "missed_connection_rates", out_dir)
    return _land(spark, _rates(spark, data_dir, True), path, _RATE_SCHEMA)


def missed_connection_rates_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`missed_connection_rates`, with both legs on the same date."""
    return _rates(spark, data_dir, False)


def daily_missed_connections(spark: SparkSession, data_dir: str, only_missed: bool = True,
                             out_dir: str | None = None) -> DataFrame:
    """Same-day connections and misses per carrier, year, connecting airport and day."""
    path = run_dir(spark, "daily_missed_connections", out_dir)
    daily = conn.daily_missed_connections(connection_rows(spark, data_dir), only_missed,
                                          materialize=True)
    schema = _schema(("carrier", StringType()), ("year", IntegerType()),
                     ("airport_id", IntegerType()), ("fl_date", StringType()),
                     ("connections", LongType()), ("missed", LongType()))
    return _land(spark, daily, path, schema)


_DAILY_SQL = f"""
WITH {_LEGS_SQL},
paired AS (
  SELECT f.carrier, f.year, f.dest_airport_id AS airport_id, f.fl_date, 1 AS c,
         CASE WHEN g.dep_at - f.arr_at <= 30 THEN 1 ELSE 0 END AS m
  FROM legs f JOIN legs g ON f.carrier = g.carrier AND f.dest = g.origin AND f.fl_date = g.fl_date
   AND g.crs_dep_at - f.crs_arr_at BETWEEN 30 AND 360
  WHERE NOT f.canc
  UNION ALL
  SELECT carrier, year, dest_airport_id, fl_date, 1, 1 FROM legs WHERE canc
),
daily AS (
  SELECT carrier, year, airport_id, fl_date, CAST(sum(c) AS BIGINT) AS connections,
         CAST(sum(m) AS BIGINT) AS missed
  FROM paired GROUP BY carrier, year, airport_id, fl_date HAVING sum(m) > 0
)"""

DAILY_MISSED_CONNECTIONS_SQL = _DAILY_SQL + "\nSELECT * FROM daily"

MISSED_CONNECTION_SUMMARY_SQL = _DAILY_SQL + """
SELECT carrier, year, CAST(sum(connections) AS BIGINT) AS connections,
       CAST(sum(missed) AS BIGINT) AS missed,
       CAST((sum(missed) * 100) // sum(connections) AS BIGINT) AS missed_pct
FROM daily GROUP BY carrier, year
"""


def missed_connection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts (days with a miss) summed per carrier and year, truncated percentage."""
    daily = conn.daily_missed_connections(connection_rows(spark, data_dir), only_missed=True,
                                          materialize=True)
    return conn.missed_connection_summary(daily)


def missed_connection_report_lines(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """The missed-connection rates as fixed-format text lines, written as a text file."""
    path = run_dir(spark, "missed_connection_report_lines", out_dir)
    lines = conn.rate_report_lines(_rates(spark, data_dir, True))
    write_lines(lines, path)
    return spark.read.text(path).withColumnRenamed("value", "line")


MISSED_CONNECTION_REPORT_LINES_SQL = f"""
WITH r AS ({MISSED_CONNECTION_RATES_SQL}),
h AS (SELECT *, (missed * 20000 + connections) // (2 * connections) AS hundredths FROM r)
SELECT concat_ws(chr(9), carrier, CAST(year AS VARCHAR), CAST(connections AS VARCHAR),
                 CAST(missed AS VARCHAR),
                 CAST(hundredths // 100 AS VARCHAR) || '.' || lpad(CAST(hundredths % 100 AS VARCHAR), 2, '0') || '%') AS line
FROM h
"""


def airport_missed_connection_rates(spark: SparkSession, data_dir: str,
                                    min_connections: int = 1) -> DataFrame:
    """Connections, misses and missed share per carrier, year and connecting airport,
    to find the airports where a carrier's connections fail most often."""
    pairs = conn.flight_connections(connection_rows(spark, data_dir), materialize=True)
    return conn.airport_missed_connection_rates(pairs, min_connections)


AIRPORT_MISSED_CONNECTION_RATES_SQL = _PAIRS_SQL + """
SELECT carrier, year, airport, CAST(count(*) AS BIGINT) AS connections,
       CAST(count_if(missed) AS BIGINT) AS missed, 100.0 * count_if(missed) / count(*) AS missed_pct
FROM pairs GROUP BY carrier, year, airport
"""


# --- per-row derivations -------------------------------------------------------------------------

def complete_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose fields needed by the connection jobs are all present and non-empty."""
    fields = ["carrier", "fl_date", "origin", "dest", "crs_dep_time", "crs_arr_time",
              "dep_time", "arr_time"]
    return validation.require_fields(_flights(spark, data_dir), fields).select(
        "carrier", "fl_date", "fl_num", "origin", "dest", "crs_dep_time", "crs_arr_time",
        "dep_time", "arr_time")


COMPLETE_FLIGHT_ROWS_SQL = """
SELECT carrier, fl_date, fl_num, origin, dest, crs_dep_time, crs_arr_time, dep_time, arr_time
FROM flights
WHERE coalesce(length(carrier), 0) > 0 AND coalesce(length(fl_date), 0) > 0
  AND coalesce(length(origin), 0) > 0 AND coalesce(length(dest), 0) > 0
  AND coalesce(length(crs_dep_time), 0) > 0 AND coalesce(length(crs_arr_time), 0) > 0
  AND coalesce(length(dep_time), 0) > 0 AND coalesce(length(arr_time), 0) > 0
"""


def flight_clock_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock times as minutes, scheduled and actual spans, and the time-zone offset."""
    return flight_rows.with_clock_minutes(_flights(spark, data_dir)).select(
        "carrier", "fl_date", "fl_num", "origin", "crs_dep_min", "dep_min", "crs_arr_min",
        "arr_min", "sched_span", "actual_span", "tz_offset")


FLIGHT_CLOCK_MINUTES_SQL = f"""
SELECT carrier, fl_date, fl_num, origin, crs_dep_min, dep_min, crs_arr_min, arr_min,
       sched_span, actual_span, CAST(tz_offset AS INTEGER) AS tz_offset
FROM ({TIMED_FLIGHTS_SQL}) t
"""


def flight_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled departure and arrival on one minute axis."""
    return flight_rows.with_timeline(_flights(spark, data_dir)).select(
        "carrier", "fl_date", "fl_num", "origin", "epoch_day", "sched_dep_at", "sched_arr_at")


FLIGHT_TIMELINE_SQL = f"""
SELECT carrier, fl_date, fl_num, origin, CAST(d AS INTEGER) AS epoch_day,
       CAST(d * 1440 + crs_dep_min AS BIGINT) AS sched_dep_at,
       CAST(d * 1440 + crs_arr_min AS BIGINT) AS sched_arr_at
FROM (SELECT *, CASE WHEN regexp_full_match(fl_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN date_diff('day', DATE '1970-01-01', try_strptime(fl_date, '%Y-%m-%d')::DATE) END AS d
      FROM ({TIMED_FLIGHTS_SQL}) t) x
"""


def flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text join keys of each flight."""
    return flight_rows.with_flight_keys(_flights(spark, data_dir)).select(
        "carrier", "fl_date", "fl_num", "origin", "flight_key", "leg_id")


FLIGHT_KEYS_SQL = """
SELECT carrier, fl_date, fl_num, origin,
       CAST(fl_num AS VARCHAR) || '_' || fl_date || '_' || crs_dep_time AS flight_key,
       tail_num || CAST(fl_num AS VARCHAR) AS leg_id
FROM flights
"""


def flight_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight as a departure at its origin and an arrival at its destination."""
    return flight_rows.flight_movements(_flights(spark, data_dir))


FLIGHT_MOVEMENTS_SQL = f"""
SELECT carrier, origin_airport_id AS airport_id, fl_date, 'dep' AS kind,
       crs_dep_min AS sched_min, dep_min AS actual_min,
       CASE WHEN cancelled = 1 THEN true WHEN cancelled = 0 THEN false END AS cancelled
FROM ({TIMED_FLIGHTS_SQL}) t
UNION ALL
SELECT carrier, dest_airport_id, fl_date, 'arr', crs_arr_min, arr_min,
       CASE WHEN cancelled = 1 THEN true WHEN cancelled = 0 THEN false END
FROM ({TIMED_FLIGHTS_SQL}) t
"""
