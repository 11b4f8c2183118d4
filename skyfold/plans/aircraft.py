"""Jobs that follow aircraft through the day, over the ``flights`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators import aircraft
from skyfold.plans.connections import connection_rows
from skyfold.plans.fares import _land
from skyfold.plans.flight_sql import CONNECTION_FLIGHTS_SQL
from skyfold.session import run_dir


def flights_on_one_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flown flight with its start and end on the clock of the busiest airport."""
    return aircraft.flights_on_one_clock(connection_rows(spark, data_dir))


_CLOCK_SQL = f"""
WITH RECURSIVE r AS (
  SELECT *, tz_offset - CASE WHEN tz_offset > 720 THEN 1440 ELSE 0 END AS zone
  FROM ({CONNECTION_FLIGHTS_SQL}) v WHERE reject_reason IS NULL),
given AS (SELECT dest AS airport, origin AS nearer, zone AS ahead FROM r
          UNION ALL SELECT origin, dest, -zone FROM r),
usual AS (SELECT airport, nearer, ahead FROM (
            SELECT airport, nearer, ahead, row_number() OVER (PARTITION BY airport, nearer ORDER BY count(*) DESC, ahead) AS k
            FROM given GROUP BY airport, nearer, ahead) c WHERE k = 1),
hub AS (SELECT origin AS airport FROM r GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
walk(airport, hops) AS (
  SELECT airport, 0 FROM hub
  UNION SELECT u.airport, w.hops + 1 FROM walk w JOIN usual u ON u.nearer = w.airport
  WHERE w.hops < (SELECT count(DISTINCT airport) FROM usual)),
near AS (SELECT airport, min(hops) AS hops FROM walk GROUP BY airport),
tree AS (SELECT n.airport, min(p.airport) AS nearer FROM near n JOIN usual u ON u.airport = n.airport
         JOIN near p ON p.airport = u.nearer AND p.hops = n.hops - 1 GROUP BY n.airport),
clocks(airport, ahead) AS (
  SELECT airport, 0 FROM hub
  UNION ALL SELECT t.airport, c.ahead + u.ahead FROM clocks c JOIN tree t ON t.nearer = c.airport
  JOIN usual u ON u.airport = t.airport AND u.nearer = t.nearer),
legs AS (
  SELECT DISTINCT carrier, tail_num, fl_date, fl_num, origin, dest, off_at, off_at + actual_elapsed AS on_at, dep_delay, arr_delay
  FROM (SELECT r.*, date_diff('day', DATE '1970-01-01', CAST(fl_date AS DATE)) * 1440 + crs_dep_min - ahead + dep_delay AS off_at
        FROM r LEFT JOIN clocks ON clocks.airport = r.origin) t
  WHERE cancelled <> 1 AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL AND actual_elapsed IS NOT NULL)"""

FLIGHTS_ON_ONE_CLOCK_SQL = _CLOCK_SQL + "\nSELECT * FROM legs"


def aircraft_delay_chains(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How late flights delay the same aircraft's next ones: one row per chain of delays."""
    chains = aircraft.delay_chains(flights_on_one_clock(spark, data_dir))
    return _land(spark, chains, run_dir(spark, "aircraft_delay_chains", out_dir), chains.schema)


AIRCRAFT_DELAY_CHAINS_SQL = _CLOCK_SQL + """,
placed AS (
  SELECT *, CAST(row_number() OVER day AS INTEGER) AS position, lag(arr_delay) OVER day AS before
  FROM legs WHERE length(tail_num) > 0 AND off_at IS NOT NULL
  WINDOW day AS (PARTITION BY tail_num, fl_date ORDER BY off_at, on_at, carrier, fl_num, origin, dest, dep_delay, arr_delay)),
marked AS (SELECT *, coalesce(before > 0 AND dep_delay > 0, false) AS hit FROM placed),
chained AS (SELECT *, max(CASE WHEN NOT hit THEN position END) OVER (PARTITION BY tail_num, fl_date ORDER BY position) AS first FROM marked),
passed AS (SELECT *, min(CASE WHEN hit THEN least(before, dep_delay) END) OVER (PARTITION BY tail_num, fl_date, first ORDER BY position) AS part
           FROM chained)
SELECT f.tail_num, f.fl_date, f.position, f.carrier, f.fl_num, f.origin, f.dest,
       CAST(count(*) AS BIGINT) AS n_hit, sum(h.part) AS minutes
FROM passed f JOIN passed h ON h.tail_num = f.tail_num AND h.fl_date = f.fl_date AND h.first = f.position AND h.hit
WHERE NOT f.hit GROUP BY ALL
"""


def overlapping_aircraft_flights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flight records that cannot all be true: one aircraft reported on several flights at once."""
    legs = aircraft.overlapping_legs(aircraft.flights_on_one_clock(connection_rows(spark, data_dir), repeats=True))
    return _land(spark, legs, run_dir(spark, "overlapping_aircraft_flights", out_dir), legs.schema)


OVERLAPPING_AIRCRAFT_FLIGHTS_SQL = _CLOCK_SQL + """,
named AS (SELECT *, row_number() OVER () AS leg FROM legs WHERE length(tail_num) > 0)
SELECT a.carrier, a.tail_num, a.fl_date, a.fl_num, a.origin, a.dest, a.off_at, a.on_at, CAST(count(*) AS BIGINT) AS n_overlaps
FROM named a JOIN named b ON a.tail_num = b.tail_num AND a.off_at < b.on_at AND b.off_at < a.on_at AND a.leg <> b.leg
GROUP BY a.leg, a.carrier, a.tail_num, a.fl_date, a.fl_num, a.origin, a.dest, a.off_at, a.on_at
"""


def carrier_peak_flights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The most flights each carrier has under way at once on each day, and when."""
    peaks = aircraft.peak_flights(flights_on_one_clock(spark, data_dir))
    return _land(spark, peaks, run_dir(spark, "carrier_peak_flights", out_dir), peaks.schema)


CARRIER_PEAK_FLIGHTS_SQL = _CLOCK_SQL + """,
minutes AS (SELECT carrier, unnest(range(CAST(ceil(off_at) AS BIGINT), CAST(ceil(on_at) AS BIGINT))) AS m
            FROM legs WHERE off_at IS NOT NULL),
busy AS (SELECT carrier, CAST(floor(m / 1440.0) AS BIGINT) AS d, m, count(*) AS n FROM minutes GROUP BY carrier, m),
best AS (SELECT *, row_number() OVER (PARTITION BY carrier, d ORDER BY n DESC, m) AS k FROM busy)
SELECT carrier, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, CAST(n AS BIGINT) AS peak, CAST(m - d * 1440 AS INTEGER) AS peak_minute
FROM best WHERE k = 1
"""
