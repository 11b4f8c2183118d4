"""Validation and fare jobs over the ``flights`` table.

Each public function takes a session and a data folder (holding
``flights.parquet``), runs one job and returns its result. Jobs that are run as
standalone programs also take an output folder; without one they write into a
new folder under the session's shared work folder. Those jobs return the rows
read back from what they wrote, so the job's work is done once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from skyfold.operators import fares, validation
from skyfold.plans.flight_sql import (ACTIVE_SOUND_FLIGHTS_SQL, BASIC_FLIGHTS_SQL,
                                      SOUND_FLIGHTS_SQL, STANDARD_FLIGHTS_SQL)
from skyfold.session import run_dir
from skyfold.sources.sinks import write_delimited
from skyfold.sources.tables import read_table


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def sound(spark: SparkSession, data_dir: str, profile: str = "standard") -> DataFrame:
    """Sound flight rows of ``data_dir`` under ``profile``."""
    return validation.sound_flights(_flights(spark, data_dir), profile)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def _land(spark: SparkSession, df: DataFrame, path: str, schema: StructType,
          order: list[str] | None = None) -> DataFrame:
    """Write ``df`` as tab-separated part files under ``path``.

    The job runs once, into a Parquet copy beside the text (``<path>.rows``); the
    rows returned come from that copy, so every value is exactly the job's.
    """
    rows = f"{path.rstrip('/')}.rows"
    df.write.mode("overwrite").parquet(rows)
    back = spark.read.schema(schema).parquet(rows)
    write_delimited(back, path)
    return back.orderBy(*order) if order else back


# --- validation ----------------------------------------------------------------------------

def validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupt and sound record counts under the standard rules."""
    return validation.validity_counts(validation.validate_flights(_flights(spark, data_dir)))


VALIDITY_COUNTS_SQL = f"""
SELECT CAST(count_if(reject_reason IS NOT NULL) AS BIGINT) AS n_corrupt,
       CAST(count_if(reject_reason IS NULL) AS BIGINT) AS n_valid
FROM ({STANDARD_FLIGHTS_SQL}) v
"""


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupt records per first failed standard rule."""
    return validation.reject_reason_counts(validation.validate_flights(_flights(spark, data_dir)))


REJECT_REASON_COUNTS_SQL = f"""
SELECT reject_reason AS reason, CAST(count(*) AS BIGINT) AS n
FROM ({STANDARD_FLIGHTS_SQL}) v WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""


def validation_counters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sound rows and gather run counters from that same single pass."""
    path = run_dir(spark, "validation_counters", out_dir)
    validated = validation.validate_flights(_flights(spark, data_dir))
    counters = Observation("validation")
    sound_flag = F.col("reject_reason").isNull()
    observed = validated.observe(
        counters,
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(sound_flag).alias("n_sound"),
        F.count_if(~sound_flag).alias("n_rejected"),
        F.count_if(sound_flag & (F.col("cancelled") == 1)).alias("n_cancelled"),
    )
    observed.filter(sound_flag).drop("reject_reason").write.mode("overwrite").parquet(f"{path}/sound")
    values = counters.get
    row = [(int(values["n_rows"]), int(values["n_sound"]), int(values["n_rejected"]),
            int(values["n_cancelled"]))]
    schema = _schema(("n_rows", LongType()), ("n_sound", LongType()), ("n_rejected", LongType()),
                     ("n_cancelled", LongType()))
    return spark.createDataFrame(row, schema)


VALIDATION_COUNTERS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if(reject_reason IS NULL) AS BIGINT) AS n_sound,
       CAST(count_if(reject_reason IS NOT NULL) AS BIGINT) AS n_rejected,
       CAST(count_if(reject_reason IS NULL AND cancelled = 1) AS BIGINT) AS n_cancelled
FROM ({STANDARD_FLIGHTS_SQL}) v
"""


def cheapest_carrier_report(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Basic-rule check of every record, counts of corrupt and sound records,
    and carriers by mean fare (a missing fare counts as 0), cheapest first.

    Writes ``carriers/`` (tab-separated) and ``counts.json`` under the output folder.
    """
    path = run_dir(spark, "cheapest_carrier_report", out_dir)
    validated = validation.validate_flights(_flights(spark, data_dir), "basic")
    counters = Observation("basic_validation")
    sound_flag = F.col("reject_reason").isNull()
    observed = validated.observe(counters, F.count_if(~sound_flag).alias("n_corrupt"),
                                 F.count_if(sound_flag).alias("n_valid"))
    result = (fares.carrier_mean_price(observed.filter(sound_flag), None, null_price_as_zero=True)
              .withColumnRenamed("n", "n_sound"))
    schema = _schema(("carrier", StringType()), ("mean_price", DoubleType()),
                     ("n_sound", LongType()))
    landed = _land(spark, result, f"{path}/carriers", schema, ["mean_price", "carrier"])
    counts = {k: int(v) for k, v in counters.get.items()}
    spark.createDataFrame([counts]).coalesce(1).write.mode("overwrite").json(f"{path}/counts")
    print(json.dumps({"cheapest_carrier_report": counts}))
    return landed


CHEAPEST_CARRIER_REPORT_SQL = f"""
SELECT carrier, avg(coalesce(price, 0.0)) AS mean_price, CAST(count(*) AS BIGINT) AS n_sound
FROM ({BASIC_FLIGHTS_SQL}) v WHERE reject_reason IS NULL
GROUP BY carrier ORDER BY mean_price, carrier
"""


# --- fare statistics -------------------------------------------------------------------------

def carrier_mean_fare(spark: SparkSession, data_dir: str, active_year: int | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Mean fare per carrier over sound rows, cheapest first."""
    path = run_dir(spark, "carrier_mean_fare", out_dir)
    result = fares.carrier_mean_price(sound(spark, data_dir), active_year)
    schema = _schema(("carrier", StringType()), ("mean_price", DoubleType()), ("n", LongType()))
    return _land(spark, result, path, schema, ["mean_price", "carrier"])


CARRIER_MEAN_FARE_SQL = f"""
SELECT carrier, avg(price) AS mean_price, CAST(count(*) AS BIGINT) AS n
FROM ({SOUND_FLIGHTS_SQL}) s GROUP BY carrier ORDER BY mean_price, carrier
"""


def carrier_median_fare(spark: SparkSession, data_dir: str, active_year: int = 2015,
                        out_dir: str | None = None) -> DataFrame:
    """Exact median fare per carrier active in ``active_year``."""
    path = run_dir(spark, "carrier_median_fare", out_dir)
    result = fares.carrier_median_price(sound(spark, data_dir), active_year)
    schema = _schema(("carrier", StringType()), ("median_price", DoubleType()))
    return _land(spark, result, path, schema, ["median_price", "carrier"])


CARRIER_MEDIAN_FARE_SQL = f"""
SELECT carrier, median(price) AS median_price
FROM ({ACTIVE_SOUND_FLIGHTS_SQL}) s GROUP BY carrier ORDER BY median_price, carrier
"""


def carrier_fast_median_fare(spark: SparkSession, data_dir: str, active_year: int = 2015,
                             out_dir: str | None = None) -> DataFrame:
    """Selection median fare (rank ``ceil(n/2)``) per carrier active in ``active_year``."""
    path = run_dir(spark, "carrier_fast_median_fare", out_dir)
    result = fares.carrier_fast_median(sound(spark, data_dir), active_year)
    schema = _schema(("carrier", StringType()), ("median_price", DoubleType()))
    return _land(spark, result, path, schema, ["median_price", "carrier"])


CARRIER_FAST_MEDIAN_FARE_SQL = f"""
SELECT carrier, quantile_disc(price, 0.5) AS median_price
FROM ({ACTIVE_SOUND_FLIGHTS_SQL}) s GROUP BY carrier ORDER BY median_price, carrier
"""


def approx_carrier_median_fare(spark: SparkSession, data_dir: str, active_year: int = 2015,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate median fare per active carrier, in bounded memory per carrier."""
    return fares.carrier_fast_median(sound(spark, data_dir), active_year, accuracy)


def carrier_month_fare_stats(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Mean, exact median and count of fares per carrier and calendar month."""
    path = run_dir(spark, "carrier_month_fare_stats", out_dir)
    result = fares.carrier_month_stats(sound(spark, data_dir))
    schema = _schema(("carrier", StringType()), ("year", IntegerType()), ("month", IntegerType()),
                     ("mean_price", DoubleType()), ("median_price", DoubleType()),
                     ("n", LongType()))
    return _land(spark, result, path, schema)


CARRIER_MONTH_FARE_STATS_SQL = f"""
SELECT carrier, year, month, avg(price) AS mean_price, median(price) AS median_price,
       CAST(count(*) AS BIGINT) AS n
FROM ({SOUND_FLIGHTS_SQL}) s GROUP BY carrier, year, month
"""


def _monthly(spark, data_dir, out_dir, job, stat, result) -> DataFrame:
    path = run_dir(spark, job, out_dir)
    schema = _schema(("carrier", StringType()), ("month", IntegerType()), (stat, DoubleType()),
                     ("total_flights", LongType()))
    return _land(spark, result, path, schema)


def monthly_mean_fare(spark: SparkSession, data_dir: str, active_year: int = 2015,
                      out_dir: str | None = None) -> DataFrame:
    """Twelve rows per active carrier: mean fare per calendar month, years pooled."""
    result = fares.monthly_mean_price(sound(spark, data_dir), active_year)
    return _monthly(spark, data_dir, out_dir, "monthly_mean_fare", "mean_price", result)


def monthly_median_fare(spark: SparkSession, data_dir: str, active_year: int = 2015,
                        out_dir: str | None = None) -> DataFrame:
    """Twelve rows per active carrier: exact median fare per calendar month."""
    result = fares.monthly_median_price(sound(spark, data_dir), active_year)
    return _monthly(spark, data_dir, out_dir, "monthly_median_fare", "median_price", result)


def monthly_fast_median_fare(spark: SparkSession, data_dir: str, active_year: int = 2015,
                             out_dir: str | None = None) -> DataFrame:
    """Twelve rows per active carrier: selection median fare per calendar month."""
    result = fares.monthly_median_price(sound(spark, data_dir), active_year, fast=True)
    return _monthly(spark, data_dir, out_dir, "monthly_fast_median_fare", "median_price", result)


def _monthly_sql(stat_expr: str, stat: str) -> str:
    return f"""
WITH s AS ({ACTIVE_SOUND_FLIGHTS_SQL}),
months AS (SELECT DISTINCT carrier, m.month FROM s, range(1, 13) m(month)),
per AS (SELECT carrier, month, {stat_expr} AS stat FROM s GROUP BY carrier, month),
tot AS (SELECT carrier, CAST(count(*) AS BIGINT) AS total_flights FROM s GROUP BY carrier)
SELECT months.carrier, CAST(months.month AS INTEGER) AS month,
       coalesce(per.stat, 0.0) AS {stat}, tot.total_flights
FROM months JOIN tot USING (carrier)
LEFT JOIN per ON per.carrier = months.carrier AND per.month = months.month
"""


MONTHLY_MEAN_FARE_SQL = _monthly_sql("avg(price)", "mean_price")
MONTHLY_MEDIAN_FARE_SQL = _monthly_sql("median(price)", "median_price")
MONTHLY_FAST_MEDIAN_FARE_SQL = _monthly_sql("quantile_disc(price, 0.5)", "median_price")


def running_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, running count and mean fare month by month."""
    return fares.running_price_stats(sound(spark, data_dir))


RUNNING_FARE_STATS_SQL = f"""
WITH m AS (SELECT carrier, year, month, count(*) AS n, sum(price) AS total
           FROM ({SOUND_FLIGHTS_SQL}) s GROUP BY carrier, year, month)
SELECT carrier, year, month,
       CAST(sum(n) OVER w AS BIGINT) AS running_n,
       sum(total) OVER w / sum(n) OVER w AS running_mean
FROM m WINDOW w AS (PARTITION BY carrier ORDER BY year, month
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def active_carriers(spark: SparkSession, data_dir: str, year: int | None = 2015) -> DataFrame:
    """Distinct carriers with a sound row in ``year`` (any year when ``None``)."""
    return fares.distinct_carriers(sound(spark, data_dir), year)


ACTIVE_CARRIERS_SQL = f"SELECT DISTINCT carrier FROM ({SOUND_FLIGHTS_SQL}) s WHERE year = 2015"


def fare_statistics_comparison(spark: SparkSession, data_dir: str,
                               active_year: int = 2015) -> DataFrame:
    """Mean, exact median and selection median side by side per active carrier."""
    return fares.fare_statistics(sound(spark, data_dir), active_year)


FARE_STATISTICS_COMPARISON_SQL = f"""
SELECT carrier, CAST(count(*) AS BIGINT) AS n, avg(price) AS mean_price,
       median(price) AS median_price, quantile_disc(price, 0.5) AS fast_median_price
FROM ({ACTIVE_SOUND_FLIGHTS_SQL}) s GROUP BY carrier
"""


def carrier_year_partitions(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Write sound rows into one folder per carrier and year; count each folder's rows."""
    from skyfold.sources.sinks import write_partitioned

    path = run_dir(spark, "carrier_year_partitions", out_dir)
    rows = sound(spark, data_dir)
    write_partitioned(rows, path, ["carrier", "year"])
    written = spark.read.schema(rows.schema).option("basePath", path).parquet(path)
    return written.groupBy("carrier", "year").agg(F.count(F.lit(1)).alias("n_rows"))


CARRIER_YEAR_PARTITIONS_SQL = f"""
SELECT carrier, year, CAST(count(*) AS BIGINT) AS n_rows
FROM ({SOUND_FLIGHTS_SQL}) s GROUP BY carrier, year
"""


def carrier_route_fare_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per carrier, route and quarter, and its change within a year."""
    return fares.route_fare_trend(sound(spark, data_dir))


CARRIER_ROUTE_FARE_TREND_SQL = f"""
WITH m AS (SELECT carrier, origin, dest, year, quarter, avg(price) AS mean_price
           FROM ({SOUND_FLIGHTS_SQL}) s GROUP BY ALL)
SELECT a.*, b.mean_price AS prior_mean_price, a.mean_price - b.mean_price AS change
FROM m a LEFT JOIN m b ON a.carrier = b.carrier AND a.origin = b.origin AND a.dest = b.dest
                      AND a.quarter = b.quarter AND a.year = b.year + 1
"""


def route_adjusted_fares(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which carrier is cheap for what it flies: mean fares against those of all carriers on the
    same routes, per year and over all years."""
    fares_by_route = fares.route_adjusted(sound(spark, data_dir))
    return _land(spark, fares_by_route, run_dir(spark, "route_adjusted_fares", out_dir), fares_by_route.schema)


ROUTE_ADJUSTED_FARES_SQL = f"""
WITH s AS ({SOUND_FLIGHTS_SQL}),
m AS (SELECT carrier, year, price, avg(price) OVER (PARTITION BY year, origin, dest) AS market FROM s)
SELECT carrier, year, CAST(count(*) AS BIGINT) AS n, avg(price) AS mean_price, avg(market) AS market_price,
       avg(price - market) AS premium
FROM m GROUP BY GROUPING SETS ((carrier, year), (carrier))
"""
