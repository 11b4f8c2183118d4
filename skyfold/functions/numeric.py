"""Cleaning text columns to numbers, and report formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def coerce_numeric(df: DataFrame, cols: list[str], dtype: str = "double",
                   default: float | int | None = None) -> DataFrame:
    """Replace text columns by numbers; empty, ``NA`` and unparsable values become
    ``default`` (or null)."""
    out = {}
    for c in cols:
        text = F.trim(F.col(c).cast("string"))
        value = F.when((text == "") | (text == "NA"), None).otherwise(text.try_cast(dtype))
        out[c] = F.coalesce(value, F.lit(default).cast(dtype)) if default is not None else value
    return df.withColumns(out)


def percent(c: str | Column, decimals: int = 2) -> Column:
    """``12.34%``: a number with fixed decimals and a percent sign."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.format_string(f"%.{decimals}f", col), F.lit("%"))


def flag_text(c: str | Column) -> Column:
    """``TRUE`` or ``FALSE`` for a boolean column."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col, "TRUE").when(~col, "FALSE")


def format_report(df: DataFrame, formats: dict[str, Column] | None = None, sep: str = "\t",
                  named: bool = False) -> DataFrame:
    """One ``line`` per row: columns joined by ``sep`` (or ``name=value`` pairs),
    each rendered by its entry in ``formats`` or as plain text. A null is empty text,
    so that the columns after it keep their places."""
    formats = formats or {}
    parts = []
    for c in df.columns:
        value = formats.get(c, F.col(c).cast("string"))
        value = F.coalesce(value, F.lit(""))
        parts.append(F.concat(F.lit(f"{c}="), value) if named else value)
    return df.select(F.concat_ws(sep, *parts).alias("line"))
