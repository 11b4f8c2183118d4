"""Results that several later steps read: written once to the shared folder, then scanned."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyfold.session import run_dir


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and scan it from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
