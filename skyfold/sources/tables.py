"""Named Parquet tables of a data folder.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``, unless the session's setting
``skyfold.table.<name>`` names another path for it. Reading through this module keeps the scan
lazy, so Catalyst pushes filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "flights", "flight_lines", "route_requests", "known_misses", "weather_obs",
    "players", "batting", "pitching", "salaries", "appearances", "teams",
    "hall_of_fame", "documents", "embeddings",
)


_PLACE = "skyfold.table."


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan table ``name`` of ``data_dir``."""
    return spark.read.parquet(spark.conf.get(f"{_PLACE}{name}", table_path(data_dir, name)))


def child_session(spark: SparkSession) -> SparkSession:
    """A new session in which tables lie where they do in ``spark``."""
    child = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith(_PLACE):
            child.conf.set(name, value)
    return child
