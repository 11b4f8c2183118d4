"""Readers for the smaller delimited inputs: CSV tables with a header, route
request / known-miss / truth-label side files, adjacency lists and labelled
points. All take explicit schemas and never infer them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyfold.sources.flight_lines import read_text_lines

# Schemas of the side inputs of the route planner and the delay evaluation.
SIDE_INPUTS = {
    "requests": "year INT, month INT, day INT, origin STRING, dest STRING, channel STRING",
    "known_misses": "year INT, month INT, day INT, origin STRING, dest STRING, "
                    "flight1 INT, flight2 INT",
    "truth": "flight_key STRING, delayed STRING",
}


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = ",") -> DataFrame:
    """A CSV relation with a header line, typed by ``schema``."""
    return (spark.read.schema(schema).option("header", True).option("sep", sep)
            .option("mode", "PERMISSIVE").csv(path))


def read_side_input(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Route requests (the channel field is ignored), known missed pairs, or truth
    labels (``TRUE`` means delayed, anything else not)."""
    if kind not in SIDE_INPUTS:
        raise ValueError(f"unknown side input {kind!r}; expected one of {sorted(SIDE_INPUTS)}")
    df = spark.read.schema(SIDE_INPUTS[kind]).option("header", False).csv(path)
    if kind == "truth":
        return df.select("flight_key", (F.trim("delayed") == "TRUE").alias("delayed"))
    if kind == "requests":
        return df.drop("channel")
    return df


def adjacency_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``src, dst`` from lines ``node n1 n2 ...`` (whitespace separated)."""
    parts = F.filter(F.split(F.trim(F.col(line_col)), "[ \\t]+"), lambda t: F.length(t) > 0)
    return (lines.select(parts.alias("p")).filter(F.size("p") >= 2)
            .select(F.col("p")[0].alias("src"),
                    F.explode(F.slice("p", 2, F.size("p") - 1)).alias("dst")))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Directed edges of an adjacency-list text file."""
    return adjacency_edges(read_text_lines(spark, path))


def labeled_points(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``label, features`` from lines ``label,f1 f2 ...``; unparsable numbers are null
    and lines without a numeric label are dropped."""
    head = F.split(F.col(line_col), ",", 2)
    feats = F.filter(F.split(F.trim(head[1]), "[ \\t]+"), lambda t: F.length(t) > 0)
    return (lines.select(F.trim(head[0]).try_cast("double").alias("label"),
                         F.transform(feats, lambda t: t.try_cast("double")).alias("features"))
            .filter(F.col("label").isNotNull()))


def read_labeled_points(spark: SparkSession, path: str) -> DataFrame:
    return labeled_points(read_text_lines(spark, path))


def read_weather_files(spark: SparkSession, path: str, measure: str = "Dry Bulb Temp",
                       min_fields: int = 21) -> DataFrame:
    """``wban, year_month_day, time, value`` (all text) from hourly weather CSV files
    (plain or gzip) whose header names the columns.

    The station is always the first field; the date, time and measure columns are
    found by header name in each file, so files may order their columns
    differently. Lines with fewer than ``min_fields`` fields are skipped. The
    per-file positions are a table with one row per file, joined on file name.
    """
    lines = read_text_lines(spark, path).select(
        "file", F.split(F.col("line"), ",", -1).alias("fields"))
    lower = F.transform("fields", lambda x: F.lower(F.trim(x)))
    headers = (lines.filter(F.array_contains(lower, "yearmonthday"))
               .select("file",
                       F.array_position(lower, "yearmonthday").cast("int").alias("p_date"),
                       F.array_position(lower, "time").cast("int").alias("p_time"),
                       F.array_position(lower, measure.lower()).cast("int").alias("p_value"))
               .dropDuplicates(["file"]))
    rows = lines.filter(~F.array_contains(lower, "yearmonthday") & (F.size("fields") >= min_fields))
    joined = rows.join(headers, "file")

    def pick(position: str) -> Column:
        return F.when(F.col(position) > 0, F.element_at("fields", F.col(position)))

    return joined.select(F.element_at("fields", 1).alias("wban"),
                         pick("p_date").alias("year_month_day"), pick("p_time").alias("time"),
                         pick("p_value").alias("value"))
