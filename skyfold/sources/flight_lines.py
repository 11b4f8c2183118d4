"""Delivered flight CSV lines to typed flight rows.

Files named ``ontime_*`` hold 110 comma-separated fields per line (strings
quoted, nulls empty). Files named ``score_*`` hold 111: a leading row number,
then the same 110 fields, with ``NA`` for null. Line 1 of every file is a
header. Parsing is native: the field count is taken after removing quoted
sections (commas inside quotes do not split), ``from_csv`` splits the fields,
and ``try_cast`` types them, so a bad number becomes null instead of failing
the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from skyfold.operators.validation import validate_flights

# Flight columns: (name, type, zero-based position in the 110-field layout).
FLIGHT_FIELDS = [
    ("year", IntegerType(), 0), ("quarter", IntegerType(), 1), ("month", IntegerType(), 2),
    ("day_of_month", IntegerType(), 3), ("day_of_week", IntegerType(), 4),
    ("fl_date", StringType(), 5), ("carrier", StringType(), 6), ("carrier_code", StringType(), 8),
    ("tail_num", StringType(), 9), ("fl_num", IntegerType(), 10),
    ("origin_airport_id", IntegerType(), 11), ("origin_seq_id", IntegerType(), 12),
    ("origin_market_id", IntegerType(), 13), ("origin", StringType(), 14),
    ("origin_city", StringType(), 15), ("origin_state", StringType(), 16),
    ("origin_fips", IntegerType(), 17), ("origin_state_name", StringType(), 18),
    ("origin_wac", IntegerType(), 19),
    ("dest_airport_id", IntegerType(), 20), ("dest_seq_id", IntegerType(), 21),
    ("dest_market_id", IntegerType(), 22), ("dest", StringType(), 23),
    ("dest_city", StringType(), 24), ("dest_state", StringType(), 25),
    ("dest_fips", IntegerType(), 26), ("dest_state_name", StringType(), 27),
    ("dest_wac", IntegerType(), 28),
    ("crs_dep_time", StringType(), 29), ("dep_time", StringType(), 30),
    ("dep_delay", DoubleType(), 31), ("crs_arr_time", StringType(), 40),
    ("arr_time", StringType(), 41), ("arr_delay", DoubleType(), 42),
    ("arr_delay_new", DoubleType(), 43), ("arr_del15", DoubleType(), 44),
    ("cancelled", IntegerType(), 47), ("crs_elapsed", IntegerType(), 50),
    ("actual_elapsed", IntegerType(), 51), ("air_time", IntegerType(), 52),
    ("distance", IntegerType(), 54), ("distance_group", IntegerType(), 55),
    ("price", DoubleType(), 109),
]
FLIGHT_SCHEMA = StructType([StructField(n, t, True) for n, t, _ in FLIGHT_FIELDS])
LINES_SCHEMA = StructType([
    StructField("source_file", StringType(), True), StructField("line_number", LongType(), True),
    StructField("line", StringType(), True), StructField("loaded_at", TimestampType(), True),
])
ONTIME_WIDTH = 110
SCORE_WIDTH = 111
_RAW = ", ".join(f"f{i} STRING" for i in range(SCORE_WIDTH))


def field_count(line: str | Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counted."""
    col = F.col(line) if isinstance(line, str) else line
    return F.size(F.split(F.regexp_replace(col, '"[^"]*"', ""), ",", -1))


def is_score_file(source_file: str | Column) -> Column:
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.coalesce(col.startswith("score_"), F.lit(False))


def typed_fields(score: Column) -> list[Column]:
    """Typed flight columns from the raw text columns ``f0 .. f110``."""
    out = []
    for name, dtype, pos in FLIGHT_FIELDS:
        text = F.when(score, F.col(f"f{pos + 1}")).otherwise(F.col(f"f{pos}"))
        text = F.when(score & (text == "NA"), F.lit(None)).otherwise(text)
        value = text if isinstance(dtype, StringType) else F.trim(text).try_cast(dtype)
        out.append(value.alias(name))
    return out


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed flight columns, not validated.

    Adds ``_header`` (a header line) and ``_bad_width`` (not the number of fields its file has).
    """
    score = is_score_file("source_file")
    expected = F.when(score, F.lit(SCORE_WIDTH)).otherwise(F.lit(ONTIME_WIDTH))
    if "line_number" in lines.columns:
        header = F.col("line_number") == 1
    else:
        header = F.col("line").rlike('(?i)^"(year|row)"')
    raw = F.from_csv(F.col("line"), _RAW, {"mode": "PERMISSIVE"})
    # ``inline`` spreads the parsed struct into columns. Taking fields from the
    # struct one by one would let the optimizer split ``from_csv`` into one
    # parser per field, parsing every line dozens of times.
    staged = lines.select(
        *[c for c in ("source_file", "line_number", "loaded_at") if c in lines.columns],
        "line", header.alias("_header"), (field_count("line") != expected).alias("_bad_width"),
        score.alias("_score"), F.inline(F.array(raw)))
    return staged.select("*", *typed_fields(F.col("_score")))


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Per line: ``source_file, line_number, status, reject_reason``, the typed
    flight columns (null unless the line was converted) and ``line``.

    ``status`` is ``header``, ``bad_width``, ``rejected`` (converted but not sound
    under the standard rules) or ``accepted``.
    """
    # Each step refers to the previous one's columns by name, so the long rule
    # chain is generated once rather than once per output column.
    judged = validate_flights(typed_lines(lines), "standard", column="_reason")
    status = (F.when(F.col("_header"), "header").when(F.col("_bad_width"), "bad_width")
              .when(F.col("_reason").isNotNull(), "rejected").otherwise("accepted"))
    rated = judged.select("*", status.alias("status"))
    accepted = F.col("status") == "accepted"
    keep = [c for c in ("source_file", "line_number", "loaded_at") if c in lines.columns]
    result = rated.select(
        *keep, "status",
        F.when(F.col("status") == "rejected", F.col("_reason")).alias("reject_reason"),
        *[F.when(accepted, F.col(n)).alias(n) for n, _, _ in FLIGHT_FIELDS],
        F.when(~accepted, F.col("line")).alias("line"))
    return result


def read_text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """``file, line`` of every plain or gzip text file under ``path`` (any Hadoop
    file system), optionally only files whose name matches ``glob``."""
    reader = spark.read.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.option("recursiveFileLookup", "true").load(path)
    return df.select(F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"))


def read_flight_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Typed, validated rows of delivered ``ontime_*``/``score_*`` CSV files (plain or
    gzip) under ``path``; header lines are recognised by their content."""
    lines = read_text_lines(spark, path, glob).withColumnRenamed("file", "source_file")
    return parse_flight_lines(lines)
