"""Session-level helpers: shared work folders and lineage cuts.

Jobs that write intermediate or final results need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; the
library never invents a machine-local folder there. Only a local-mode session
without that setting gets a fresh temporary folder, so that tests and laptops
work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder of this session, setting it up if needed."""
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="skyfold-")
        try:
            spark.conf.set(_CHECKPOINT_KEY, path)
        except Exception:  # some versions refuse core settings at run time
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A folder for one run of ``job``: ``out_dir`` if given, else a new one."""
    if out_dir:
        return out_dir
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and scan it from there.

    Cuts lineage like :func:`cut_lineage`. Later steps read only the columns they need, which
    suits tables that are wide or read several times.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
