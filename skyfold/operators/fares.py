"""Fare statistics per carrier and month over validated flights.

All operators take rows that already passed validation. Means are plain
aggregates with map-side partial aggregation; medians go through
``operators.ranks`` so that no carrier's fares are buffered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.operators.ranks import medians_of_counts, value_counts

MONTHS = 12


def distinct_carriers(sound: DataFrame, year: int | None = None) -> DataFrame:
    """Carriers with a sound row, optionally only those with one in ``year``."""
    rows = sound if year is None else sound.filter(F.col("year") == year)
    return rows.select("carrier").distinct()


def active_carrier_flights(sound: DataFrame, year: int | None = 2015) -> DataFrame:
    """All rows, of any year, of carriers that have a sound row in ``year``."""
    if year is None:
        return sound
    return sound.join(distinct_carriers(sound, year), "carrier", "left_semi")


def carrier_mean_price(sound: DataFrame, active_year: int | None = None,
                       null_price_as_zero: bool = False) -> DataFrame:
    """``carrier, mean_price, n``, cheapest first, ties by carrier."""
    rows = active_carrier_flights(sound, active_year)
    price = F.coalesce(F.col("price"), F.lit(0.0)) if null_price_as_zero else F.col("price")
    return (rows.groupBy("carrier")
            .agg(F.avg(price).alias("mean_price"), F.count(F.lit(1)).alias("n"))
            .orderBy("mean_price", "carrier"))


def active_price_counts(sound: DataFrame, keys: list[str], active_year: int | None = 2015) -> DataFrame:
    """``keys, price, c``: rows per distinct fare of the active carriers; ``keys`` start
    with the carrier. One scan answers both who is active and what was paid."""
    active = F.lit(1) if active_year is None else F.count_if(F.col("year") == active_year)
    counts = (sound.filter(F.col("carrier").isNotNull() & F.col("price").isNotNull())
              .groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("c"), active.alias("active")))
    flown = F.sum("active").over(Window.partitionBy("carrier"))
    return counts.withColumn("active", flown).filter("active > 0").drop("active")


def carrier_price_medians(sound: DataFrame, active_year: int | None = 2015) -> DataFrame:
    """``carrier, n, median, fast_median, mean`` for the active carriers."""
    return medians_of_counts(active_price_counts(sound, ["carrier"], active_year), ["carrier"], "price")


def carrier_median_price(sound: DataFrame, active_year: int | None = 2015) -> DataFrame:
    """Exact median fare per active carrier (mean of the middle two for even counts)."""
    return (carrier_price_medians(sound, active_year)
            .select("carrier", F.col("median").alias("median_price"))
            .orderBy("median_price", "carrier"))


def carrier_fast_median(sound: DataFrame, active_year: int | None = 2015,
                        accuracy: int | None = None) -> DataFrame:
    """Selection median per active carrier: the fare at rank ``ceil(n/2)``.

    With ``accuracy`` set, the rank is estimated in bounded memory by
    ``percentile_approx`` (relative rank error about ``1/accuracy``) and the
    exact count ``n`` is returned beside it.
    """
    if accuracy is None:
        return (carrier_price_medians(sound, active_year)
                .select("carrier", F.col("fast_median").alias("median_price"))
                .orderBy("median_price", "carrier"))
    rows = active_carrier_flights(sound, active_year)
    return (rows.groupBy("carrier")
            .agg(F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
                 F.count(F.lit(1)).alias("n"))
            .orderBy("median_price", "carrier"))


def carrier_month_stats(sound: DataFrame) -> DataFrame:
    """``carrier, year, month, mean_price, median_price, n`` per calendar month."""
    keys = ["carrier", "year", "month"]
    return (medians_of_counts(value_counts(sound, keys, "price"), keys, "price")
            .select(*keys, F.col("mean").alias("mean_price"), F.col("median").alias("median_price"), "n"))


def _twelve_months(sound: DataFrame, active_year: int | None, stat: str, name: str) -> DataFrame:
    """Exactly twelve rows per carrier, 0.0 for a month without rows, plus the carrier total."""
    keys = ["carrier", "month"]
    per_month = medians_of_counts(active_price_counts(sound, keys, active_year), keys, "price")
    found = F.map_from_entries(F.collect_list(F.struct("month", stat)))  # twelve entries at most
    return (per_month.groupBy("carrier").agg(found.alias("found"), F.sum("n").alias("total_flights"))
            .select("carrier", "found", "total_flights",
                    F.explode(F.sequence(F.lit(1), F.lit(MONTHS))).alias("month"))
            .select("carrier", "month",
                    F.coalesce(F.try_element_at("found", F.col("month")), F.lit(0.0)).alias(name),
                    "total_flights"))


def monthly_mean_price(sound: DataFrame, active_year: int | None = 2015) -> DataFrame:
    """Mean fare per active carrier and calendar month, years pooled."""
    return _twelve_months(sound, active_year, "mean", "mean_price")


def monthly_median_price(sound: DataFrame, active_year: int | None = 2015,
                         fast: bool = False) -> DataFrame:
    """Exact (or, with ``fast``, selection) median fare per active carrier and calendar month."""
    return _twelve_months(sound, active_year, "fast_median" if fast else "median", "median_price")


def route_fare_trend(sound: DataFrame) -> DataFrame:
    """Mean fare per carrier, route and quarter, beside that of the same quarter a year earlier.

    The year before stands at most one row back among the same quarters, so one
    window over the small table of means finds it.
    """
    route = ["carrier", "origin", "dest"]
    means = sound.groupBy(*route, "year", "quarter").agg(F.avg("price").alias("mean_price"))
    before = Window.partitionBy(*route, "quarter").orderBy("year")
    prior = F.when(F.lag("year").over(before) == F.col("year") - 1, F.lag("mean_price").over(before))
    return (means.withColumn("prior_mean_price", prior)
            .withColumn("change", F.col("mean_price") - F.col("prior_mean_price")))


def running_price_stats(sound: DataFrame) -> DataFrame:
    """Per carrier, running count and mean fare month by month in calendar order."""
    monthly = (sound.groupBy("carrier", "year", "month")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total")))
    upto = (Window.partitionBy("carrier").orderBy("year", "month")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running_n = F.sum("n").over(upto)
    return monthly.select("carrier", "year", "month", running_n.alias("running_n"),
                          (F.sum("total").over(upto) / running_n).alias("running_mean"))


def fare_statistics(sound: DataFrame, active_year: int | None = 2015) -> DataFrame:
    """Mean, exact median and selection median side by side per active carrier."""
    return carrier_price_medians(sound, active_year).select(
        "carrier", "n", F.col("mean").alias("mean_price"), F.col("median").alias("median_price"),
        F.col("fast_median").alias("fast_median_price"))


def route_adjusted(flights: DataFrame) -> DataFrame:
    """``carrier, year, n, mean_price, market_price, premium``: each carrier's mean fare beside the
    mean fare of all carriers on the routes it flew that year.

    Rows with a null year cover all years of a carrier. Fares are summed per carrier, route and
    year before anything else, so a route's market is a window over its few carriers.
    """
    routes = flights.groupBy("carrier", "year", "origin", "dest").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"))
    route = Window.partitionBy("year", "origin", "dest")
    market = F.sum("total").over(route) / F.sum("n").over(route) * F.col("n")
    n = F.sum("n")
    return (routes.withColumn("market", market).groupingSets([["carrier", "year"], ["carrier"]], "carrier", "year")
            .agg(n.alias("n"), (F.sum("total") / n).alias("mean_price"), (F.sum("market") / n).alias("market_price"),
                 (F.sum(F.col("total") - F.col("market")) / n).alias("premium")))
