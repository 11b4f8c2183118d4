"""Weather jobs over the ``weather_obs`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators import weather
from skyfold.plans.flight_sql import clock_sql
from skyfold.session import run_dir
from skyfold.sources.tables import read_table


def _clean(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    return weather.clean_weather(read_table(spark, data_dir, "weather_obs"), measure)


def weather_clean(spark: SparkSession, data_dir: str, measure: str = "dry_bulb_temp") -> DataFrame:
    """Typed observations of one measure, rows without a usable value dropped."""
    return _clean(spark, data_dir, measure)


def _clean_sql(measure: str = "dry_bulb_temp") -> str:
    return f"""
SELECT * FROM (
  SELECT trim(wban) AS wban,
         CASE WHEN regexp_full_match(trim(year_month_day), '[0-9]{{8}}')
              THEN try_strptime(trim(year_month_day), '%Y%m%d')::DATE END AS obs_date,
         trim(time) AS obs_time,
         CASE WHEN regexp_full_match(trim({measure}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(trim({measure}) AS DOUBLE) END AS value
  FROM weather_obs) t
WHERE length(wban) > 0 AND length(obs_time) > 0 AND obs_date IS NOT NULL AND value IS NOT NULL
"""


WEATHER_CLEAN_SQL = _clean_sql()


def weather_sort(spark: SparkSession, data_dir: str, measure: str = "dry_bulb_temp",
                 parts: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Total order of the clean observations, written as ordered, non-overlapping
    Parquet part files; returns every row with its position. The session's shuffle
    settings decide their number unless ``parts`` does."""
    path = run_dir(spark, "weather_sort", out_dir)
    parted = weather.range_sorted(_clean(spark, data_dir, measure), parts)
    parted.write.mode("overwrite").parquet(path)
    return weather.with_positions(spark.read.parquet(path))


WEATHER_SORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value, wban, obs_date, obs_time) AS BIGINT) AS position,
       wban, obs_date, obs_time, value
FROM ({WEATHER_CLEAN_SQL}) c
"""


def weather_top_ten(spark: SparkSession, data_dir: str, measure: str = "dry_bulb_temp",
                    k: int = 10) -> DataFrame:
    """The k highest clean observations, listed in ascending order."""
    return weather.top_observations(_clean(spark, data_dir, measure), k)


WEATHER_TOP_TEN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY value DESC, wban, obs_date, obs_time) AS INTEGER) AS rank,
       wban, obs_date, obs_time, value
FROM ({WEATHER_CLEAN_SQL}) c
ORDER BY value DESC, wban, obs_date, obs_time LIMIT 10
"""


def weather_range_buckets(spark: SparkSession, data_dir: str, measure: str = "dry_bulb_temp",
                          n: int = 8) -> DataFrame:
    """Exact equal-depth histogram of a measure."""
    return weather.range_buckets(_clean(spark, data_dir, measure), n)


WEATHER_RANGE_BUCKETS_SQL = f"""
WITH v AS ({WEATHER_CLEAN_SQL}),
s AS (SELECT value, row_number() OVER (ORDER BY value) AS r, count(*) OVER () AS total FROM v),
cuts AS (SELECT i, (SELECT value FROM s WHERE r = CAST(ceil(i * total / 8.0) AS BIGINT) LIMIT 1) AS c
         FROM range(1, 8) t(i), (SELECT DISTINCT total FROM s) n),
b AS (SELECT v.value, 1 + (SELECT count(*) FROM cuts WHERE cuts.c < v.value) AS bucket FROM v)
SELECT CAST(bucket AS INTEGER) AS bucket, min(value) AS lo, max(value) AS hi,
       CAST(count(*) AS BIGINT) AS n_rows
FROM b GROUP BY bucket
"""


def approx_weather_range_buckets(spark: SparkSession, data_dir: str,
                                 measure: str = "dry_bulb_temp", n: int = 8,
                                 accuracy: int = 10000) -> DataFrame:
    """Equal-depth histogram with cuts from a bounded-memory quantile estimate."""
    values = _clean(spark, data_dir, measure)
    return weather.buckets_from_cuts(values, weather.approx_cuts(values, n, accuracy))


def weather_station_daily_extremes(spark: SparkSession, data_dir: str,
                                   measure: str = "dry_bulb_temp") -> DataFrame:
    """Lowest and highest clean value per station and day, with the hour of each."""
    return weather.daily_extremes(_clean(spark, data_dir, measure))


WEATHER_STATION_DAILY_EXTREMES_SQL = f"""
WITH c AS (SELECT wban, obs_date, value, CASE WHEN regexp_full_match(obs_time, '[0-9]{{1,4}}')
                  THEN CAST(obs_time AS INTEGER) // 100 END AS hour FROM ({WEATHER_CLEAN_SQL}) o),
d AS (SELECT wban, obs_date, min(value) AS lo, max(value) AS hi FROM c GROUP BY ALL)
SELECT wban, obs_date, lo AS min_value, min(hour) FILTER (value = lo) AS min_hour,
       hi AS max_value, min(hour) FILTER (value = hi) AS max_hour
FROM c JOIN d USING (wban, obs_date) GROUP BY wban, obs_date, lo, hi
"""


def weather_station_comparison(spark: SparkSession, data_dir: str, measure: str = "dry_bulb_temp",
                               reference: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Every other station's readings beside the latest reading of a reference station."""
    compared = weather.beside_reference(_clean(spark, data_dir, measure), reference)
    path = run_dir(spark, "weather_station_comparison", out_dir)
    compared.write.mode("overwrite").parquet(path)
    return spark.read.schema(compared.schema).parquet(path)


WEATHER_STATION_COMPARISON_SQL = f"""
WITH c AS (SELECT *, date_diff('day', DATE '1970-01-01', obs_date) * 1440 + {clock_sql('obs_time')} AS minute
           FROM ({WEATHER_CLEAN_SQL}) o),
timed AS (SELECT * FROM c WHERE minute IS NOT NULL),
ref AS (SELECT minute, max(value) AS value FROM timed
        WHERE wban = (SELECT wban FROM timed GROUP BY wban ORDER BY count(*) DESC, wban LIMIT 1) GROUP BY minute)
SELECT t.wban, t.obs_date, t.obs_time, t.value, r.value AS ref_value, CAST(t.minute - r.minute AS BIGINT) AS age_minutes,
       t.value - r.value AS difference
FROM timed t ASOF LEFT JOIN ref r ON t.minute >= r.minute
WHERE t.wban <> (SELECT wban FROM timed GROUP BY wban ORDER BY count(*) DESC, wban LIMIT 1)
"""
