"""Result sinks: delimited text part files, folders split by column values,
and reading such outputs back with a known schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


# Nulls differ from empty texts, and quotes inside a value are doubled.
_TEXT_FORM = {"nullValue": "\\N", "escape": '"', "quote": '"'}


def write_delimited(df: DataFrame, path: str, sep: str = "\t", parts: int | None = None,
                    header: bool = False) -> str:
    """Write ``df`` as delimited text part files, optionally exactly ``parts`` of them.

    Row order is kept: an ordered DataFrame is range partitioned, so part files
    follow one another in that order. A null is written as ``\\N`` and an empty
    text as ``""``; white space and control characters stay as they are.
    """
    out = df.repartition(parts) if parts else df
    (out.write.mode("overwrite").option("sep", sep).option("header", header)
     .options(**_TEXT_FORM).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "\t",
                   header: bool = False, multiline: bool = False) -> DataFrame:
    """Read part files written by :func:`write_delimited` with their schema.

    Values that hold line ends need ``multiline``, which reads each file in one task.
    """
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .options(**_TEXT_FORM).option("multiLine", multiline).option("mode", "FAILFAST").csv(path))


def write_lines(lines: DataFrame, path: str, column: str = "line") -> str:
    """Write one text line per row of ``column``."""
    lines.select(column).write.mode("overwrite").text(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: list[str | Column],
                      fmt: str = "parquet") -> str:
    """Write ``df`` split into one folder per value of ``by`` (columns or expressions).

    Expressions are materialised as named columns first. Rows of
    a folder are brought together in tasks of bounded size, so a hot value is still
    spread over many tasks; each sorts its own rows by the split values and writes
    one file per folder it holds.
    """
    named = []
    for i, b in enumerate(by):
        if isinstance(b, str):
            named.append(b)
        else:
            name = f"part_{i}"
            df = df.withColumn(name, b)
            named.append(name)
    (df.hint("rebalance", *named).sortWithinPartitions(*named).write.mode("overwrite").partitionBy(*named)
     .format(fmt).save(path))
    return path
