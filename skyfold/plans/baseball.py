"""Baseball jobs over ``players, batting, pitching, salaries, appearances,
teams`` and ``hall_of_fame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import baseball as bb
from skyfold.session import run_dir
from skyfold.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def hall_of_fame_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ballot row with the full record of its player."""
    return bb.hall_of_fame_details(_t(spark, data_dir, "hall_of_fame"), _t(spark, data_dir, "players"))


HALL_OF_FAME_DETAILS_SQL = """
SELECT h.player_id, h.yearid, h.voted_by, h.ballots, h.needed, h.votes, h.inducted, h.category,
       h.needed_note, p.birth_year, p.birth_country, p.name_first, p.name_last, p.name_given,
       p.bats, p.throws, p.debut, p.final_game
FROM hall_of_fame h JOIN players p ON h.player_id = p.player_id
"""


def hall_of_fame_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ballot year and full name per balloted player."""
    return bb.hall_of_fame_names(_t(spark, data_dir, "hall_of_fame"), _t(spark, data_dir, "players"))


HALL_OF_FAME_NAMES_SQL = """
SELECT h.player_id, max(h.yearid) AS year, concat_ws(' ', p.name_given, p.name_last) AS name
FROM hall_of_fame h JOIN players p ON h.player_id = p.player_id
GROUP BY h.player_id, p.name_given, p.name_last
"""


def salary_per_home_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollars per home run per player and season found on both sides."""
    return bb.salary_per_home_run(_t(spark, data_dir, "batting"), _t(spark, data_dir, "salaries"))


SALARY_PER_HOME_RUN_SQL = """
WITH b AS (SELECT player_id, year, arg_max_null(hr, stint) AS hr FROM batting GROUP BY player_id, year),
     s AS (SELECT player_id, year, max(salary) AS salary FROM salaries GROUP BY player_id, year)
SELECT b.player_id, b.year,
       CASE WHEN b.hr <> 0 THEN CAST(s.salary AS DOUBLE) / b.hr END AS dollars_per_hr
FROM b JOIN s ON b.player_id = s.player_id AND b.year = s.year
"""


def salary_batting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary and home runs per player, season and team."""
    return bb.salary_batting_pairs(_t(spark, data_dir, "salaries"), _t(spark, data_dir, "batting"))


SALARY_BATTING_PAIRS_SQL = """
SELECT s.player_id, s.year, s.team_id, s.salary, b.hr
FROM salaries s JOIN batting b
  ON s.player_id = b.player_id AND s.year = b.year AND s.team_id = b.team_id
"""


def best_home_runs_per_dollar(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The player-season(s) with the most home runs per salary dollar."""
    return bb.best_home_runs_per_dollar(_t(spark, data_dir, "batting"),
                                        _t(spark, data_dir, "salaries"), k)


BEST_HOME_RUNS_PER_DOLLAR_SQL = """
SELECT b.player_id, b.year, CAST(b.hr AS DOUBLE) / s.salary AS hr_per_dollar
FROM batting b JOIN salaries s ON b.player_id = s.player_id AND b.year = s.year
WHERE b.hr > 0 AND s.salary > 0
ORDER BY hr_per_dollar DESC, b.player_id, b.year LIMIT 1
"""


def best_value_player(spark: SparkSession, data_dir: str, year: int = 2009) -> DataFrame:
    """The season's best-value hitter with dollars paid per home run."""
    return bb.best_value_player(_t(spark, data_dir, "batting"), _t(spark, data_dir, "salaries"),
                                _t(spark, data_dir, "players"), year)


BEST_VALUE_PLAYER_SQL = """
WITH w AS (
  SELECT b.player_id, b.hr, s.salary
  FROM batting b JOIN salaries s ON b.player_id = s.player_id AND b.year = s.year
  WHERE b.year = 2009 AND s.salary > 0
  ORDER BY CAST(b.hr AS DOUBLE) / s.salary DESC NULLS LAST, b.player_id, s.salary LIMIT 1)
SELECT w.player_id, p.name_first, p.name_last,
       CAST(CASE WHEN w.hr <> 0 THEN w.salary // w.hr END AS BIGINT) AS dollars_per_hr
FROM w JOIN players p ON w.player_id = p.player_id
"""


def costliest_team(spark: SparkSession, data_dir: str, year: int = 2008, k: int = 1) -> DataFrame:
    """The team paying the most salary per team home run."""
    return bb.costliest_team(_t(spark, data_dir, "salaries"), _t(spark, data_dir, "teams"), year, k)


COSTLIEST_TEAM_SQL = """
SELECT s.team_id, avg(CASE WHEN t.hr <> 0 THEN s.salary // t.hr END) AS avg_salary_per_hr
FROM salaries s JOIN teams t ON s.team_id = t.team_id AND s.year = t.year
WHERE s.year = 2008
GROUP BY s.team_id HAVING avg_salary_per_hr IS NOT NULL
ORDER BY avg_salary_per_hr DESC, s.team_id LIMIT 1
"""


def best_batting_pitcher(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The pitcher with the best batting average of a season."""
    return bb.best_batting_pitcher(_t(spark, data_dir, "batting"), _t(spark, data_dir, "pitching"),
                                   _t(spark, data_dir, "players"), k)


BEST_BATTING_PITCHER_SQL = """
WITH c AS (
  SELECT player_id, year, stint, CAST(h AS DOUBLE) / ab AS batting_avg FROM batting b
  WHERE ab > 0 AND h > 0
    AND EXISTS (SELECT 1 FROM pitching p WHERE p.player_id = b.player_id AND p.year = b.year)
  ORDER BY batting_avg DESC, player_id, year, stint LIMIT 1)
SELECT p.name_given, c.year, c.batting_avg FROM c JOIN players p ON c.player_id = p.player_id
"""


def write_career_index(spark: SparkSession, data_dir: str, path: str) -> str:
    """Write the career index as Parquet range-partitioned and sorted by ``player_id``,
    so a point lookup skips files and row groups by their min/max statistics."""
    index = bb.career_index(_t(spark, data_dir, "appearances"), _t(spark, data_dir, "teams"),
                            _t(spark, data_dir, "players"))
    (index.repartitionByRange("player_id").sortWithinPartitions("player_id", "year")
     .write.mode("overwrite").parquet(path))
    return path


def build_career_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the player-team-season lookup table; return its rows."""
    path = run_dir(spark, "build_career_index", out_dir)
    write_career_index(spark, data_dir, path)
    return spark.read.parquet(path)


_INDEX_SQL = """
SELECT a.player_id, concat_ws(' ', p.name_first, p.name_last) AS name, t.team_name, a.year
FROM appearances a JOIN teams t ON a.year = t.year AND a.team_id = t.team_id
JOIN players p ON a.player_id = p.player_id
"""
BUILD_CAREER_INDEX_SQL = _INDEX_SQL


def player_history(spark: SparkSession, data_dir: str, player_id: str | None = None,
                   index_dir: str | None = None) -> DataFrame:
    """One player's career from the stored index (built first unless ``index_dir`` holds it).

    Without ``player_id``, the player with the most appearances rows is shown.
    """
    if index_dir is None:
        index_dir = write_career_index(spark, data_dir, run_dir(spark, "career_index"))
    index = spark.read.parquet(index_dir)
    if player_id is None:
        who = bb.most_frequent(_t(spark, data_dir, "appearances"), "player_id")
    else:
        who = spark.range(1).select(F.lit(player_id).alias("player_id"))
    return bb.player_history(index, who)


PLAYER_HISTORY_SQL = f"""
WITH idx AS ({_INDEX_SQL}),
who AS (SELECT player_id FROM appearances GROUP BY player_id ORDER BY count(*) DESC, player_id LIMIT 1)
SELECT name, team_name, year FROM idx WHERE player_id IN (SELECT player_id FROM who)
ORDER BY year, team_name
"""


def player_records_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting, pitching and salary rows stacked, each tagged with its source."""
    cols = ["player_id", "year", "team_id"]
    batting = _t(spark, data_dir, "batting").select(*cols, "stint", "h", "hr")
    pitching = _t(spark, data_dir, "pitching").select(*cols, "stint", "h", "hr")
    salaries = _t(spark, data_dir, "salaries").select(*cols, "salary")
    return bb.union_tagged({"batting": batting, "pitching": pitching, "salary": salaries}).select(
        "tag", *cols, "stint", "h", "hr", "salary")


PLAYER_RECORDS_UNION_SQL = """
SELECT 'batting' AS tag, player_id, year, team_id, stint, h, hr, CAST(NULL AS BIGINT) AS salary FROM batting
UNION ALL SELECT 'pitching', player_id, year, team_id, stint, h, hr, NULL FROM pitching
UNION ALL SELECT 'salary', player_id, year, team_id, NULL, NULL, NULL, salary FROM salaries
"""


def player_team_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's seasons and teams as one sorted list."""
    return bb.group_values(_t(spark, data_dir, "appearances"), ["player_id"], ["year", "team_id"],
                           "seasons")


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons, batting, pitching, earnings and hall-of-fame induction of every player."""
    return bb.career_summary(*(_t(spark, data_dir, name) for name in (
        "players", "batting", "pitching", "salaries", "hall_of_fame")))


PLAYER_CAREER_SUMMARY_SQL = """
WITH seasons AS (
  SELECT player_id, count(DISTINCT year) AS seasons
  FROM (SELECT player_id, year FROM batting UNION SELECT player_id, year FROM pitching) y GROUP BY player_id),
b AS (SELECT player_id, sum(hr) AS hr, sum(h) FILTER (ab IS NOT NULL) AS h, sum(ab) FILTER (h IS NOT NULL) AS ab
      FROM batting GROUP BY player_id),
p AS (SELECT player_id, sum(er) FILTER (ip_outs IS NOT NULL) AS er, sum(ip_outs) FILTER (er IS NOT NULL) AS outs
      FROM pitching GROUP BY player_id),
s AS (SELECT player_id, sum(salary) AS earnings FROM (SELECT DISTINCT * FROM salaries) d GROUP BY player_id)
SELECT r.player_id, concat_ws(' ', r.name_first, r.name_last) AS name,
       CAST(coalesce(seasons, 0) AS BIGINT) AS seasons, CAST(coalesce(b.hr, 0) AS BIGINT) AS hr,
       CAST(b.h AS DOUBLE) / nullif(b.ab, 0) AS batting_avg, 27.0 * CAST(p.er AS DOUBLE) / nullif(p.outs, 0) AS era,
       CAST(coalesce(earnings, 0) AS BIGINT) AS earnings,
       EXISTS (SELECT 1 FROM hall_of_fame f WHERE f.player_id = r.player_id AND f.inducted = 'Y') AS inducted
FROM players r LEFT JOIN seasons USING (player_id) LEFT JOIN b USING (player_id)
LEFT JOIN p USING (player_id) LEFT JOIN s USING (player_id)
"""
