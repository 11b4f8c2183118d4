"""Tables from the raw text files in which they are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.sources.files import read_csv_table, read_side_input, read_weather_files
from skyfold.sources.flight_lines import read_flight_files

# Columns of the baseball tables, in the order of their CSV files.
CSV_TABLES = {
    "players": "player_id string, birth_year int, birth_country string, name_first string, name_last string, "
               "name_given string, bats string, throws string, debut string, final_game string",
    "batting": "player_id string, year int, stint int, team_id string, league_id string, g int, ab int, r int, h int, "
               "doubles int, triples int, hr int, rbi int, sb int, cs int, bb int, so int",
    "pitching": "player_id string, year int, stint int, team_id string, w int, l int, g int, gs int, ip_outs int, "
                "h int, er int, hr int, bb int, so int, era double",
    "salaries": "year int, team_id string, league_id string, player_id string, salary long",
    "appearances": "year int, team_id string, league_id string, player_id string, g_all int, gs int, g_batting int, "
                   "g_defense int, g_p int, g_c int, g_1b int, g_2b int, g_3b int, g_ss int, g_lf int, g_cf int, g_rf int, g_dh int",
    "teams": "year int, league_id string, team_id string, franchise_id string, div_id string, rank int, g int, w int, "
             "l int, r int, h int, hr int, team_name string, park string, attendance long",
    "hall_of_fame": "player_id string, yearid int, voted_by string, ballots int, needed int, votes int, inducted string, "
                    "category string, needed_note string",
}


def read_text_table(spark: SparkSession, name: str, path: str, measure: str = "dry_bulb_temp") -> DataFrame:
    """Table ``name`` from its text files, plain or gzip.

    ``flights`` are the accepted records of delivered monthly files, ``flight_lines`` their lines,
    ``weather_obs`` hourly observations with one ``measure``. Route requests and known misses have no
    header, the baseball tables have one.
    """
    if name == "flights":
        accepted = read_flight_files(spark, path).filter(F.col("status") == "accepted")
        return accepted.drop("source_file", "status", "reject_reason", "line")
    if name == "flight_lines":
        lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
            F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
            F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
        number = F.row_number().over(Window.partitionBy("source_file").orderBy("place")).cast("long")
        return lines.select("source_file", number.alias("line_number"), "line", "loaded_at")
    if name == "weather_obs":
        return read_weather_files(spark, path, measure.replace("_", " ")).withColumnRenamed("value", measure)
    if name in ("route_requests", "known_misses"):
        return read_side_input(spark, path, name.removeprefix("route_"))
    if name in CSV_TABLES:
        return read_csv_table(spark, path, CSV_TABLES[name])
    raise ValueError(f"table {name!r} has no text form")
