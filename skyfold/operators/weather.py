"""Hourly weather observations: cleaning, a distributed total order with
positions, top-k, and equal-depth histograms.

The total order is a range exchange (Spark samples the keys to pick splitters,
as a sample sort does) followed by a sort within each partition. Positions are
``offset(partition) + index within partition``; the offsets come from one count
per partition, a table as small as the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.clock import MINUTES_PER_DAY, clock_minutes, clock_number, on_timeline
from skyfold.operators.baseball import most_frequent
from skyfold.operators.ranks import value_counts, with_running_counts
from skyfold.operators.running import running
from skyfold.session import stored

DECIMAL = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\z"
_NO_HOUR = 100  # after every real hour
ORDER = ["value", "wban", "obs_date", "obs_time"]


def clean_weather(obs: DataFrame, measure: str = "dry_bulb_temp") -> DataFrame:
    """``wban, obs_date, obs_time, value`` for rows with a usable ``measure``.

    Text is trimmed of spaces; station, date and time must be non-empty, the date
    a valid ``yyyyMMdd`` and the measure a plain decimal number ('-', 'NaN',
    flagged values such as '45*' and blanks are dropped).
    """
    if measure not in obs.columns:
        raise ValueError(f"unknown measure column {measure!r}")
    wban, ymd, time = F.trim("wban"), F.trim("year_month_day"), F.trim("time")
    raw = F.trim(F.col(measure))
    date = F.when(ymd.rlike("^[0-9]{8}\\z"), F.try_to_timestamp(ymd, F.lit("yyyyMMdd")).cast("date"))
    typed = obs.select(wban.alias("wban"), date.alias("obs_date"), time.alias("obs_time"),
                       F.when(raw.rlike(DECIMAL), raw.cast("double")).alias("value"))
    return typed.filter((F.length("wban") > 0) & (F.length("obs_time") > 0)
                        & F.col("obs_date").isNotNull() & F.col("value").isNotNull())


def range_sorted(obs: DataFrame, parts: int | None = None) -> DataFrame:
    """Range-partition on the total order and sort each partition; adds ``part``
    (the partition, in order) and ``idx`` (0-based place within it)."""
    ranged = (obs.repartitionByRange(parts, *ORDER) if parts
              else obs.repartitionByRange(*ORDER))
    ordered = ranged.sortWithinPartitions(*ORDER)
    part = F.spark_partition_id()
    return ordered.select("*", part.alias("part"),
                          (F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), 33))
                          .alias("idx"))


def with_positions(parted: DataFrame) -> DataFrame:
    """1-based global position from ``part`` and ``idx``."""
    sizes = parted.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return (parted.join(F.broadcast(offsets), "part")
            .select((F.col("offset") + F.col("idx") + 1).alias("position"),
                    "wban", "obs_date", "obs_time", "value"))


def top_observations(obs: DataFrame, k: int = 10) -> DataFrame:
    """The k highest values (ties by station, date, time), rank 1 highest, listed ascending."""
    order = [F.desc("value"), "wban", "obs_date", "obs_time"]
    top = obs.orderBy(*order).limit(k)
    ranked = top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                        "wban", "obs_date", "obs_time", "value")
    return ranked.orderBy(F.desc("rank"))


def range_buckets(values: DataFrame, n: int = 8, value: str = "value") -> DataFrame:
    """Exact equal-depth histogram: cut ``c_i`` is the value at rank ``ceil(i*N/n)``;
    bucket ``b`` holds ``c_(b-1) < v <= c_b``.

    A distinct value whose first rank is ``f`` falls in bucket ``floor(n*(f-1)/N) + 1``,
    so buckets come straight from running counts over the distinct values.
    """
    running = with_running_counts(value_counts(values, [], value), [], value)
    first_rank = F.col("cum") - F.col("c") + 1
    bucket = (F.floor(F.lit(n) * (first_rank - 1) / F.col("n")) + 1).cast("int")
    return (running.groupBy(bucket.alias("bucket"))
            .agg(F.min(value).alias("lo"), F.max(value).alias("hi"),
                 F.sum("c").cast("bigint").alias("n_rows")))


def approx_cuts(values: DataFrame, n: int = 8, accuracy: int = 10000,
                value: str = "value") -> list[float]:
    """The n-1 cut points from a bounded-memory quantile sketch."""
    fractions = [i / n for i in range(1, n)]
    row = values.agg(F.percentile_approx(value, fractions, accuracy).alias("cuts")).first()
    cuts = row["cuts"] or []
    return sorted(cuts)


def buckets_from_cuts(values: DataFrame, cuts: list[float], value: str = "value") -> DataFrame:
    """Histogram for given cuts: bucket ``b`` holds ``c_(b-1) < v <= c_b``."""
    bucket = F.lit(len(cuts) + 1)
    for i in reversed(range(len(cuts))):
        bucket = F.when(F.col(value) <= F.lit(cuts[i]), i + 1).otherwise(bucket)
    return (values.groupBy(bucket.cast("int").alias("bucket"))
            .agg(F.min(value).alias("lo"), F.max(value).alias("hi"),
                 F.count(F.lit(1)).alias("n_rows")))


def daily_extremes(obs: DataFrame) -> DataFrame:
    """``wban, obs_date, min_value, min_hour, max_value, max_hour`` of clean observations.

    An hour is the earliest at which the extreme value was seen; observations whose
    time is no ``hhmm`` text count without an hour.
    """
    hour = F.coalesce((clock_number("obs_time") / 100).cast("int"), F.lit(_NO_HOUR))
    low = F.min(F.struct("value", "hour"))
    high = F.min(F.struct((-F.col("value")).alias("value"), "hour"))

    def seen(extreme: str) -> Column:
        return F.nullif(F.col(f"{extreme}.hour"), F.lit(_NO_HOUR))

    return (obs.withColumn("hour", hour).groupBy("wban", "obs_date").agg(low.alias("low"), high.alias("high"))
            .select("wban", "obs_date", F.col("low.value").alias("min_value"), seen("low").alias("min_hour"),
                    (-F.col("high.value")).alias("max_value"), seen("high").alias("max_hour")))


def observed_at() -> Column:
    """Minutes since the epoch of a clean observation, null if its time is no ``hhmm`` text."""
    return on_timeline(F.unix_date("obs_date"), clock_minutes("obs_time"))


def beside_reference(obs: DataFrame, reference: str | None = None) -> DataFrame:
    """Each clean observation of the other stations beside the ``reference`` station's latest one.

    Adds ``ref_value``, ``age_minutes`` and ``difference``, null if the reference station has no
    observation that early; of several at one minute, its greatest value counts. Without a
    ``reference`` the station with most observations is taken. Observations without a usable time
    are left out. The reference's state is worked out once per minute at which anything was
    observed, so the observations meet a table that doesn't grow with their number.
    """
    timed = stored(obs.withColumn("at", observed_at()).dropna(subset=["at"]), "timed-observations")
    if reference is None:
        busiest = most_frequent(timed, "wban").first()
        reference = busiest["wban"] if busiest else ""
    own = F.col("wban") == reference
    minutes = stored(timed.groupBy("at").agg(F.max(F.when(own, F.struct("at", "value"))).alias("seen")), "observed-minutes")
    latest = running(minutes, [], F.floor(F.col("at") / MINUTES_PER_DAY), ["at"], {"latest": ("max", "seen")})
    return (timed.filter(~own).join(latest.select("at", "latest"), "at")
            .select("wban", "obs_date", "obs_time", "value", F.col("latest.value").alias("ref_value"),
                    (F.col("at") - F.col("latest.at")).alias("age_minutes"),
                    (F.col("value") - F.col("latest.value")).alias("difference")))
