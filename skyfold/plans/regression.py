"""Fare regression jobs: the extract of sound 2010-2014 flights of carriers
still active in 2015, per-carrier fare lines, the predictor comparison and the
carrier ranking at 200 minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType

from skyfold.operators import regression, validation
from skyfold.plans.fares import _flights, _land, _schema
from skyfold.plans.flight_sql import SOUND_FLIGHTS_SQL
from skyfold.session import run_dir


def _extract(spark: SparkSession, data_dir: str, time_col: str = "air_time") -> DataFrame:
    flights = _flights(spark, data_dir)
    return regression.regression_extract(
        validation.sound_flights(flights, "standard"),
        validation.sound_flights(flights, "regression"), time_col=time_col)


def fare_regression_extract(spark: SparkSession, data_dir: str, time_col: str = "air_time",
                            out_dir: str | None = None) -> DataFrame:
    """The regression extract, written as tab-separated part files."""
    path = run_dir(spark, "fare_regression_extract", out_dir)
    schema = _schema(("carrier", StringType()), ("minutes", IntegerType()),
                     ("distance", IntegerType()), ("price", DoubleType()))
    return _land(spark, _extract(spark, data_dir, time_col), path, schema)


_EXTRACT_SQL = f"""
x AS (
  SELECT carrier, CAST(air_time AS INTEGER) AS minutes, CAST(distance AS INTEGER) AS distance, price
  FROM ({SOUND_FLIGHTS_SQL}) s
  WHERE air_time IS NOT NULL AND distance IS NOT NULL AND year BETWEEN 2010 AND 2014
    AND carrier IN (SELECT carrier FROM ({SOUND_FLIGHTS_SQL}) a WHERE year = 2015)
)"""

FARE_REGRESSION_EXTRACT_SQL = f"WITH {_EXTRACT_SQL}\nSELECT * FROM x"


def carrier_price_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per carrier, fare on air time and fare on distance; written as a table."""
    path = run_dir(spark, "carrier_price_lines", out_dir)
    regression.fit_price_lines(_extract(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CARRIER_PRICE_LINES_SQL = f"""WITH {_EXTRACT_SQL}
SELECT carrier, 'air_time' AS predictor, regr_slope(price, minutes) AS slope,
       regr_intercept(price, minutes) AS intercept, CAST(count(*) AS BIGINT) AS n
FROM x GROUP BY carrier
UNION ALL
SELECT carrier, 'distance', regr_slope(price, distance), regr_intercept(price, distance),
       CAST(count(*) AS BIGINT)
FROM x GROUP BY carrier
"""


def carrier_predictor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which predictor explains each carrier's fares better, by RMSE."""
    return regression.compare_predictors(_extract(spark, data_dir))


CARRIER_PREDICTOR_COMPARISON_SQL = f"""WITH {_EXTRACT_SQL},
r AS (
  SELECT carrier,
    CASE WHEN regr_sxx(price, minutes) > 0 THEN sqrt(greatest(regr_syy(price, minutes)
         - regr_sxy(price, minutes) * regr_sxy(price, minutes) / regr_sxx(price, minutes), 0) / count(*)) END AS rmse_time,
    CASE WHEN regr_sxx(price, distance) > 0 THEN sqrt(greatest(regr_syy(price, distance)
         - regr_sxy(price, distance) * regr_sxy(price, distance) / regr_sxx(price, distance), 0) / count(*)) END AS rmse_distance
  FROM x GROUP BY carrier)
SELECT carrier, rmse_time, rmse_distance,
       CASE WHEN rmse_time IS NULL OR rmse_distance IS NULL THEN NULL
            WHEN rmse_time < rmse_distance THEN 'air_time' ELSE 'distance' END AS better
FROM r
"""


def carrier_price_at_200(spark: SparkSession, data_dir: str, at: float = 200) -> DataFrame:
    """Carriers ranked by the fare their air-time line predicts at ``at`` minutes."""
    return regression.rank_carriers(regression.fit_price_lines(_extract(spark, data_dir)), at)


CARRIER_PRICE_AT_200_SQL = f"""WITH {_EXTRACT_SQL},
l AS (SELECT carrier, regr_intercept(price, minutes) + 200 * regr_slope(price, minutes) AS fitted_price
      FROM x GROUP BY carrier)
SELECT carrier, fitted_price, CAST(rank() OVER (ORDER BY fitted_price) AS INTEGER) AS rank
FROM l WHERE fitted_price IS NOT NULL
"""
