"""Monthly punctuality of carriers over the ``flights`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import flight_rows, validation
from skyfold.plans.flight_sql import STANDARD_FLIGHTS_SQL
from skyfold.session import run_dir
from skyfold.sources.tables import read_table


def carrier_on_time_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flights, cancellations, late arrivals and mean arrival delay per carrier and month.

    Flights pass the standard rules, but need no fare.
    """
    path = run_dir(spark, "carrier_on_time_report", out_dir)
    flights = read_table(spark, data_dir, "flights").withColumn("price", F.coalesce("price", F.lit(0.0)))
    report = flight_rows.punctuality(validation.sound_flights(flights))
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


_UNPRICED_SQL = STANDARD_FLIGHTS_SQL.replace(
    "FROM flights", "FROM (SELECT * REPLACE (coalesce(price, 0) AS price) FROM flights) f")

CARRIER_ON_TIME_REPORT_SQL = f"""
SELECT carrier, year, month, CAST(count(*) AS BIGINT) AS n_flights,
       CAST(count_if(cancelled = 1) AS BIGINT) AS n_cancelled,
       CAST(count_if(cancelled <> 1 AND arr_delay >= 15) AS BIGINT) AS n_late,
       100.0 * count_if(cancelled <> 1 AND arr_delay >= 15)
         / nullif(count_if(cancelled <> 1 AND arr_delay IS NOT NULL), 0) AS late_pct,
       avg(arr_delay) FILTER (cancelled <> 1) AS mean_arr_delay
FROM ({_UNPRICED_SQL}) v WHERE reject_reason IS NULL GROUP BY carrier, year, month
"""
