"""What aircraft do through the day: flights on one clock, and what follows from it.

Reported times are local. The schedule tells how far two airports' clocks are apart, so a walk
over the route network from a hub puts every flight on the hub's clock.

An aircraft or a placeholder tail number may own a large share of all rows. The jobs therefore
count along the clock in blocks (see :mod:`skyfold.operators.running`) and never list pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.clock import MINUTES_PER_DAY, clock_minutes, epoch_day
from skyfold.operators.baseball import most_frequent
from skyfold.operators.flight_rows import with_clock_minutes, zone_minutes
from skyfold.operators.running import running
from skyfold.session import stored

LEG = ["carrier", "tail_num", "fl_date", "fl_num", "origin", "dest", "off_at", "on_at", "dep_delay", "arr_delay"]


def clock_offsets(rows: DataFrame, hub: DataFrame) -> DataFrame:
    """``airport, offset``: minutes by which each airport's clock is ahead of the ``hub``'s.

    ``rows`` has ``origin, dest, zone`` (dest's clock minus origin's). Airports are reached level by
    level from the single-row ``hub`` (column ``airport``), flights counting in both directions.
    An airport's clock is set by its smallest neighbour one level nearer, and by the difference
    that most flights between the two give (ties: the least).
    """
    both = F.array(F.struct(F.col("dest").alias("airport"), F.col("origin").alias("nearer"), F.col("zone").alias("ahead")),
                   F.struct(F.col("origin").alias("airport"), F.col("dest").alias("nearer"), (-F.col("zone")).alias("ahead")))
    given = rows.select(F.inline(both)).groupBy("airport", "nearer", "ahead").count()
    usual = stored(given.groupBy("airport", "nearer").agg(
        F.min(F.struct((-F.col("count")).alias("n"), "ahead"))["ahead"].alias("ahead")), "clock-differences")
    level = reached = stored(hub.select("airport", F.lit(0).cast("long").alias("offset")), "clock-offsets")
    while not level.isEmpty():
        step = level.withColumnRenamed("airport", "nearer").join(usual, "nearer").groupBy("airport").agg(
            F.min(F.struct("nearer", (F.col("offset") + F.col("ahead")).alias("offset")))["offset"].alias("offset"))
        level = stored(step.join(reached, "airport", "left_anti"), "clock-offsets")
        reached = reached.unionByName(level)
    return reached


def flights_on_one_clock(sound: DataFrame, repeats: bool = False) -> DataFrame:
    """The columns :data:`LEG` of every flown flight; ``off_at`` and ``on_at`` are minutes since the
    epoch on the clock of the busiest origin, null where no flights link an airport to it.

    Rows that are equal in all of these columns are one leg. With ``repeats`` they all stay, for a
    step that drops them itself.
    """
    rows = stored(with_clock_minutes(sound).select(
        "carrier", "tail_num", "fl_date", "fl_num", "origin", "dest", "dep_delay", "arr_delay", "cancelled",
        "actual_elapsed", "crs_dep_time", zone_minutes().cast("long").alias("zone")), "clock-rows")
    offsets = clock_offsets(rows, most_frequent(rows, "origin").withColumnRenamed("origin", "airport"))
    flown = rows.filter("cancelled <> 1").dropna(subset=["dep_delay", "arr_delay", "actual_elapsed"])
    leaves = epoch_day("fl_date").cast("long") * MINUTES_PER_DAY + clock_minutes("crs_dep_time")
    legs = (flown.join(offsets, F.col("origin") == F.col("airport"), "left")
            .withColumn("off_at", leaves - F.col("offset") + F.col("dep_delay"))
            .withColumn("on_at", F.col("off_at") + F.col("actual_elapsed")).select(*LEG))
    return legs if repeats else legs.distinct()


def _of_aircraft(legs: DataFrame) -> DataFrame:
    return legs.filter("length(tail_num) > 0 AND off_at IS NOT NULL")


def delay_chains(legs: DataFrame) -> DataFrame:
    """Chains of late flights of one aircraft and day: where each began, how many flights it hit
    and the minutes it passed on.

    A leg is hit if it leaves late after the leg before it arrived late. It inherits the least
    delay found anywhere between the first leg's arrival and its own departure.
    """
    day, first = ["tail_num", "fl_date"], ["carrier", "fl_num", "origin", "dest"]
    leg = F.struct("off_at", "on_at", *first, "dep_delay", "arr_delay").alias("leg")
    legs = stored(_of_aircraft(legs).select(*day, leg), "aircraft-legs").withColumn("one", F.lit(1))
    # Legs differ in ``leg`` and rise with it, so the greatest before a leg is the one just before.
    placed = running(legs, day, F.floor(F.col("leg.off_at") / 60), ["leg"],
                     {"earlier": ("sum", "one"), "previous": ("max", "leg")}, before=True)
    handed = F.least(F.col("previous.arr_delay"), F.col("leg.dep_delay"))
    # From here on only hit legs are needed. The first of a chain knows the leg that began it.
    hits = stored(placed.filter(F.col("previous").isNotNull() & (handed > 0)).select(
        *day, F.floor(F.col("leg.off_at") / 60).alias("hour"), (F.col("earlier") + 1).cast("int").alias("position"),
        handed.alias("handed"), *(f"previous.{c}" for c in first)), "hit-legs").withColumn("one", F.lit(1))
    # Along a chain, positions and the count of hit legs rise together; a leg that is not hit sets them apart.
    chained = stored(running(hits, day, F.col("hour"), ["position"], {"n": ("sum", "one")})
                     .withColumn("chain", F.col("position") - F.col("n")).drop("one", "n"), "chained-legs")
    passed = running(chained, [*day, "chain"], F.col("hour"), ["position"], {"inherited": ("min", "handed")})
    return (passed.groupBy(*day, "chain")
            .agg(F.min(F.struct((F.col("position") - 1).alias("position"), *first)).alias("first"),
                 F.count("*").alias("n_hit"), F.sum("inherited").alias("minutes"))
            .select(*day, "first.*", "n_hit", "minutes"))


def overlapping_legs(legs: DataFrame) -> DataFrame:
    """Legs during which the same aircraft is reported on other flights, with ``n_overlaps``.

    The legs that overlap one are those that began before it ended, less those that had ended when
    it began. Both are running counts, so no pair is ever formed. A leg is counted on every day that
    it touches, but two legs meet only on the day on which the later one begins. The days thus add
    up without knowing of each other. Rows that are equal in all columns of :data:`LEG` are one leg.
    Legs that end before they begin are left out.
    """
    start, end = F.floor(F.col("off_at") / MINUTES_PER_DAY), F.ceil(F.col("on_at") / MINUTES_PER_DAY)
    # An aircraft's day is brought together once; what follows, up to the sum over days, stays there.
    daily = (_of_aircraft(legs).filter("on_at >= off_at")
             .select(*LEG, F.explode(F.sequence(start, F.greatest(start, end - 1))).alias("day"))
             .repartition("tail_num", "day").distinct())
    # Legs end before others begin at the same minute. Those without any length come between.
    under_way, ends, moment, begins = range(4)
    began_before = F.col("off_at") < F.col("day") * MINUTES_PER_DAY
    turns = F.when(F.col("off_at") == F.col("on_at"), F.array(F.struct(F.col("off_at").alias("at"), F.lit(moment).alias("turn")))).otherwise(
        F.array(F.struct(F.when(began_before, F.lit(float("-inf"))).otherwise(F.col("off_at")).alias("at"),
                         F.when(began_before, under_way).otherwise(begins).alias("turn")),
                F.struct(F.col("on_at").alias("at"), F.lit(ends).alias("turn"))))
    so_far = (Window.partitionBy("tail_num", "day").orderBy("at", "turn")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    turn = F.col("turn")
    began = F.sum(F.when(turn >= moment, 1).otherwise(0)).over(so_far)
    # Legs under way since an earlier day count as begun for those that begin today, not for each other.
    ended = F.sum(F.when(turn == under_way, -1).when(turn <= moment, 1).otherwise(0)).over(so_far)
    counted = daily.select("*", F.inline(turns)).select(*LEG, "turn", began.alias("began"), ended.alias("ended"))
    met = (F.when(turn == ends, F.col("began")).when(turn == moment, F.col("began") - F.col("ended"))
           .when(turn == begins, -F.col("ended") - 1).otherwise(0))
    return (counted.groupBy(*LEG).agg(F.sum(met).alias("n_overlaps")).filter("n_overlaps > 0")
            .drop("dep_delay", "arr_delay"))


def peak_flights(legs: DataFrame) -> DataFrame:
    """``carrier, day, peak, peak_minute``: the most legs under way at one minute of each day, and
    the first such minute. A leg is under way from its start until just before its end.
    """
    start, end = F.ceil("off_at"), F.ceil("on_at")
    day = F.floor(F.col("minute") / MINUTES_PER_DAY)
    first, last = F.floor(start / MINUTES_PER_DAY), F.floor((end - 1) / MINUTES_PER_DAY)
    # A leg under way at midnight adds a change of nothing there, so that the new day has a count.
    nights = F.when(last > first, F.transform(F.sequence(first + 1, last), lambda d: F.struct(
        (d * MINUTES_PER_DAY).alias("minute"), F.lit(0).alias("change")))).otherwise(F.array())
    turns = F.array(F.struct(start.alias("minute"), F.lit(1).alias("change")), F.struct(end.alias("minute"), F.lit(-1).alias("change")))
    changes = stored(legs.filter(start < end).select("carrier", F.inline(F.concat(turns, nights)))
                          .groupBy("carrier", "minute").agg(F.sum("change").alias("change")), "changes")
    under_way = running(changes, ["carrier"], day, ["minute"], {"n": ("sum", "change")})
    best = F.max(F.struct("n", (-(F.col("minute") % MINUTES_PER_DAY)).alias("minute"))).alias("best")
    return (under_way.filter("n > 0").groupBy("carrier", day.cast("int").alias("day")).agg(best)
            .select("carrier", F.date_from_unix_date("day").alias("day"), F.col("best.n").alias("peak"),
                    (-F.col("best.minute")).cast("int").alias("peak_minute")))
