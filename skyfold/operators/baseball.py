"""Relational reports on baseball season statistics.

Top-k reports order the candidates and ``limit`` them before names are
joined, so Spark plans a ``TakeOrderedAndProject`` (a bounded heap per task)
instead of a global sort, and the name lookup touches only k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAYER_COLUMNS = ["birth_year", "birth_country", "name_first", "name_last", "name_given",
                  "bats", "throws", "debut", "final_game"]


def hall_of_fame_details(hall: DataFrame, players: DataFrame) -> DataFrame:
    """Every ballot row with its player's record; ballots of unknown players are left out."""
    return hall.join(players, "player_id").select(
        *hall.columns, *[c for c in players.columns if c != "player_id"])


def full_name(first: str, last: str) -> F.Column:
    """``first last``; a null part is left out together with its space."""
    return F.concat_ws(" ", F.col(first), F.col(last))


def hall_of_fame_names(hall: DataFrame, players: DataFrame) -> DataFrame:
    """One row per balloted player: latest ballot year and ``name_given name_last``."""
    latest = hall.groupBy("player_id").agg(F.max("yearid").alias("year"))
    return latest.join(players, "player_id").select(
        "player_id", "year", full_name("name_given", "name_last").alias("name"))


def salary_per_home_run(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Dollars per home run per player-year found on both sides: home runs of the
    last stint, the highest salary; null for zero home runs."""
    hr = (batting.groupBy("player_id", "year")
          .agg(F.max_by("hr", "stint").alias("hr")))
    pay = salaries.groupBy("player_id", "year").agg(F.max("salary").alias("salary"))
    ratio = F.when(F.col("hr") != 0, F.col("salary") / F.col("hr"))
    return hr.join(pay, ["player_id", "year"]).select(
        "player_id", "year", ratio.cast("double").alias("dollars_per_hr"))


def salary_batting_pairs(salaries: DataFrame, batting: DataFrame) -> DataFrame:
    """Salary beside home runs per player, season and team (all three equal)."""
    return (salaries.select("player_id", "year", "team_id", "salary")
            .join(batting.select("player_id", "year", "team_id", "hr"),
                  ["player_id", "year", "team_id"])
            .select("player_id", "year", "team_id", "salary", "hr"))


def best_home_runs_per_dollar(batting: DataFrame, salaries: DataFrame, k: int = 1) -> DataFrame:
    """The k player-seasons with most home runs per salary dollar (stint x salary pairs)."""
    pairs = (batting.select("player_id", "year", "hr").filter(F.col("hr") > 0)
             .join(salaries.select("player_id", "year", "salary").filter(F.col("salary") > 0),
                   ["player_id", "year"]))
    return (pairs.select("player_id", "year",
                         (F.col("hr") / F.col("salary")).alias("hr_per_dollar"))
            .orderBy(F.desc("hr_per_dollar"), "player_id", "year").limit(k))


def best_value_player(batting: DataFrame, salaries: DataFrame, players: DataFrame,
                      year: int = 2009) -> DataFrame:
    """The season's best home runs per dollar, named, with ``salary div hr``."""
    pairs = (batting.filter(F.col("year") == year).select("player_id", "hr")
             .join(salaries.filter((F.col("year") == year) & (F.col("salary") > 0))
                   .select("player_id", "salary"), "player_id"))
    winner = (pairs.orderBy(F.desc_nulls_last(F.col("hr") / F.col("salary")), "player_id",
                            "salary").limit(1))
    per_hr = F.when(F.col("hr") != 0, F.expr("salary div hr"))
    return winner.join(players, "player_id").select(
        "player_id", "name_first", "name_last", per_hr.cast("bigint").alias("dollars_per_hr"))


def costliest_team(salaries: DataFrame, teams: DataFrame, year: int = 2008, k: int = 1) -> DataFrame:
    """Teams paying most salary per team home run, averaged over salary rows."""
    value = F.when(F.col("hr") != 0, F.expr("salary div hr"))
    rows = (salaries.filter(F.col("year") == year).select("team_id", "year", "salary")
            .join(teams.filter(F.col("year") == year).select("team_id", "year", "hr"),
                  ["team_id", "year"]))
    means = rows.groupBy("team_id").agg(F.avg(value).alias("avg_salary_per_hr"))
    return (means.filter(F.col("avg_salary_per_hr").isNotNull())
            .orderBy(F.desc("avg_salary_per_hr"), "team_id").limit(k))


def best_batting_pitcher(batting: DataFrame, pitching: DataFrame, players: DataFrame,
                         k: int = 1) -> DataFrame:
    """Best batting average (batting hits per at-bat) among that season's pitchers."""
    pitched = pitching.select("player_id", "year")
    candidates = (batting.filter((F.col("ab") > 0) & (F.col("h") > 0))
                  .join(pitched, ["player_id", "year"], "left_semi")
                  .select("player_id", "year", "stint",
                          (F.col("h") / F.col("ab")).alias("batting_avg")))
    top = candidates.orderBy(F.desc("batting_avg"), "player_id", "year", "stint").limit(k)
    return top.join(players.select("player_id", "name_given"), "player_id").select(
        "name_given", "year", "batting_avg")


def career_index(appearances: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """``player_id, name, team_name, year`` per appearances row with a team and a player."""
    return (appearances.select("player_id", "year", "team_id")
            .join(teams.select("year", "team_id", "team_name"), ["year", "team_id"])
            .join(players.select("player_id", "name_first", "name_last"), "player_id")
            .select("player_id", full_name("name_first", "name_last").alias("name"),
                    "team_name", "year"))


def player_history(index: DataFrame, player: DataFrame) -> DataFrame:
    """Index rows of the player ids in ``player``, by year then team name."""
    return (index.join(player, "player_id", "left_semi")
            .select("name", "team_name", "year").orderBy("year", "team_name"))


def most_frequent(df: DataFrame, key: str) -> DataFrame:
    """One row: the ``key`` value with the most rows, ties by smallest value."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.desc("_n"), key).limit(1).select(key))


def union_tagged(tagged: dict[str, DataFrame]) -> DataFrame:
    """Union of differently shaped inputs, each row tagged with its source name."""
    out = None
    for tag, df in tagged.items():
        df = df.select(F.lit(tag).alias("tag"), *df.columns)
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def group_values(df: DataFrame, keys: list[str], fields: list[str], name: str) -> DataFrame:
    """Each key's rows as one list of ``struct(fields)``, sorted by the fields."""
    return df.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias(name))


def career_summary(players: DataFrame, batting: DataFrame, pitching: DataFrame, salaries: DataFrame,
                   hall: DataFrame) -> DataFrame:
    """One career line per row of ``players``, also for players without records.

    The records are stacked and summed in one grouping, so rows of one table never multiply
    those of another. Repeated salary rows count once. Averages are null without a divisor.
    """
    batted = F.col("h").isNotNull() & F.col("ab").isNotNull()
    pitched = F.col("er").isNotNull() & F.col("ip_outs").isNotNull()
    records = union_tagged({
        "batting": batting.select("player_id", "year", "hr", F.when(batted, F.col("h")).alias("h"),
                                  F.when(batted, F.col("ab")).alias("ab")),
        "pitching": pitching.select("player_id", "year", F.when(pitched, F.col("er")).alias("er"),
                                    F.when(pitched, F.col("ip_outs")).alias("ip_outs")),
        "salaries": salaries.distinct().select("player_id", "salary"),
        "hall": hall.select("player_id", (F.col("inducted") == "Y").alias("inducted")),
    })
    sums = records.groupBy("player_id").agg(
        F.count_distinct("year").alias("seasons"), F.max("inducted").alias("inducted"),
        *(F.sum(c).alias(c) for c in ("hr", "h", "ab", "er", "ip_outs", "salary")))

    def total(name: str) -> F.Column:
        return F.coalesce(F.col(name).cast("long"), F.lit(0).cast("long"))

    return players.select("player_id", full_name("name_first", "name_last").alias("name")).join(
        sums, "player_id", "left").select(
        "player_id", "name", total("seasons").alias("seasons"), total("hr").alias("hr"),
        F.try_divide("h", "ab").alias("batting_avg"), F.try_divide(27 * F.col("er"), "ip_outs").alias("era"),
        total("salary").alias("earnings"), F.coalesce("inducted", F.lit(False)).alias("inducted"))
