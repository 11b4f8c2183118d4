"""Batch ingest of delivered flight files (the ``flight_lines`` table: one row
per text line of each delivered CSV file).

Every line gets a status; accepted lines land as typed flight rows and the
others are quarantined with the raw line and the reason. Output layout under
the output folder::

    records/outcome=landed|quarantined|header/source_file=<file>/part-*.parquet
    _files/                      source files already ingested

A re-run skips files listed in ``_files``; a run that stopped before updating
``_files`` is redone and, because a run overwrites only the partitions of the
files it writes (dynamic partition overwrite, committed at the end of the
job), lands nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skyfold.operators.running import running
from skyfold.session import run_dir, stored
from skyfold.sources.flight_lines import FLIGHT_FIELDS, FLIGHT_SCHEMA, parse_flight_lines
from skyfold.sources.tables import read_table, table_path

FLIGHT_IDENTITY = ["carrier", "fl_date", "fl_num", "origin", "dest", "crs_dep_time"]
STATUS_COLUMNS = ["source_file", "line_number", "status", "reject_reason"]


def outcome() -> F.Column:
    return (F.when(F.col("status") == "accepted", "landed")
            .when(F.col("status") == "header", "header").otherwise("quarantined"))


def write_records(lines: DataFrame, out_dir: str, batch: int | None = None) -> None:
    """Parse and validate ``lines`` and write them under ``records/``, replacing
    only the partitions written: those of the files in ``lines`` or, for a
    stream micro-batch, those of ``batch`` (a delivered file may then arrive in
    pieces, and a replayed batch overwrites exactly its own output)."""
    parsed = parse_flight_lines(lines).withColumn("outcome", outcome())
    if batch is None:
        parts = ["outcome", "source_file"]
    else:
        parsed = parsed.withColumn("batch", F.lit(batch))
        parts = ["outcome", "batch"]
    # Rows of a file gather in one task, and thus in one file per outcome, unless there are
    # so many that adaptive execution splits them.
    (parsed.hint("rebalance", *parts).sortWithinPartitions(*parts).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(f"{out_dir}/records"))


def _read_or_none(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Ingest the files of ``lines`` not yet ingested into ``out_dir``; return the
    status of every line ingested so far."""
    done = _read_or_none(spark, f"{out_dir}/_files")
    todo = lines if done is None else lines.join(done.select("source_file"), "source_file",
                                                 "left_anti")
    files = todo.select("source_file").distinct()
    if not files.isEmpty():
        write_records(todo, out_dir)
        files.write.mode("append").parquet(f"{out_dir}/_files")
    records = _read_or_none(spark, f"{out_dir}/records")
    if records is None:
        return spark.createDataFrame([], "source_file string, line_number bigint, "
                                         "status string, reject_reason string")
    return records.select(*STATUS_COLUMNS)


def landed_flights(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed flight rows (typed like ``flights``) with ``source_file``."""
    return spark.read.parquet(f"{out_dir}/records").filter(F.col("outcome") == "landed")


def ingest_flight_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, validate, land and quarantine the delivered flight files; one status
    row per line."""
    path = run_dir(spark, "ingest_flight_files", out_dir)
    return ingest_lines(spark, read_table(spark, data_dir, "flight_lines"), path)


def latest_flight_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current flight table from all delivered lines, in ``<out_dir>/flights.parquet``.

    Of the accepted lines about one flight, the one loaded last counts, so resent files and
    corrected records replace what came before. Other flight jobs can read the output folder.
    """
    path = table_path(run_dir(spark, "latest_flight_records", out_dir), "flights")
    lines = parse_flight_lines(read_table(spark, data_dir, "flight_lines"))
    latest = latest_records(lines.filter(F.col("status") == "accepted"))
    latest.write.mode("overwrite").parquet(path)
    return spark.read.schema(latest.schema).parquet(path).select(
        *FLIGHT_IDENTITY, "source_file", "line_number", "arr_delay", "price")


def latest_records(accepted: DataFrame) -> DataFrame:
    """All flight columns, ``source_file`` and ``line_number`` of each flight's latest line.

    Ties of ``loaded_at`` go to the greatest file name, then the greatest line number. Lines are
    reduced before the shuffle, so a record that is resent very often costs no more than others.
    """
    names = [name for name, _, _ in FLIGHT_FIELDS]
    rest = [name for name in names if name not in FLIGHT_IDENTITY]
    last = F.max(F.struct("loaded_at", "source_file", "line_number", *rest)).alias("last")
    return accepted.groupBy(*FLIGHT_IDENTITY).agg(last).select(*FLIGHT_IDENTITY, "last.*").select(
        *names, "source_file", "line_number")


_ARRIVAL = ["loaded_at", "source_file", "line_number"]
_BY_MONTH = StructType([*FLIGHT_SCHEMA, StructField("flight_month", StringType())])
_MERGED = "source_file string, n_new long, n_changed long, n_unchanged long, run int"


def merge_delivered_flights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the current flight table in ``out_dir`` up to date with the files delivered since the
    last run; returns what each file added, corrected and merely repeated, over all runs."""
    path = run_dir(spark, "merge_delivered_flights", out_dir)
    return merge_files(spark, read_table(spark, data_dir, "flight_lines"), path)


def merge_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Apply the files of ``lines`` that were not applied yet, in order of their arrival.

    ``out_dir`` holds the current table ``flights.parquet``, split by month of the flight date, and
    ``merges/run=<n>``, which counts what the lines of each file did. A run first writes the
    months it changes and its counts aside, to ``changes/run=<n>``, then puts them in place. If it
    stops in between, the next run completes it first, so no file counts twice. Months that got
    nothing new or changed stay as they are.
    """
    merged = _read_or_none(spark, f"{out_dir}/merges", _MERGED)
    run = 0 if merged is None else (merged.agg(F.max("run")).first()[0] or 0) + 1
    if _put_in_place(spark, out_dir, run):
        return merge_files(spark, lines, out_dir)
    todo = lines if merged is None else lines.join(merged.select("source_file"), "source_file", "left_anti")
    if not todo.isEmpty():
        _prepare_merge(spark, todo, out_dir, run)
        _put_in_place(spark, out_dir, run)
    merged = _read_or_none(spark, f"{out_dir}/merges", _MERGED)
    if merged is None:
        merged = spark.createDataFrame([], _MERGED)
    return merged.filter("n_new + n_changed + n_unchanged > 0").drop("run")


def _prepare_merge(spark: SparkSession, todo: DataFrame, out_dir: str, run: int) -> None:
    month = F.substring("fl_date", 1, 7).alias("flight_month")
    accepted = parse_flight_lines(todo).filter(F.col("status") == "accepted")
    accepted = stored(accepted.select(*_ARRIVAL, *FLIGHT_SCHEMA.names, month), "accepted-lines")
    current = _read_or_none(spark, table_path(out_dir, "flights"), _BY_MONTH)
    if current is not None:
        current = current.filter(_in_months(accepted))
        accepted = accepted.unionByName(current, allowMissingColumns=True)
    judged = stored(judge_lines(accepted), "judged-lines")
    fresh = _in_months(judged.filter("change <> 'unchanged'"))
    (latest_records(accepted.filter(fresh)).select(*FLIGHT_SCHEMA.names, month)
     .hint("rebalance", "flight_month").write.mode("overwrite").partitionBy("flight_month")
     .parquet(f"{out_dir}/changes/run={run}/flights"))
    count = {f"n_{kind}": F.count_if(F.col("change") == kind) for kind in ("new", "changed", "unchanged")}
    # Files without accepted lines count as applied, too.
    (todo.select("source_file").distinct().join(judged, "source_file", "left").groupBy("source_file")
     .agg(*(c.alias(name) for name, c in count.items()))
     .write.mode("overwrite").parquet(f"{out_dir}/changes/run={run}/counts"))


def _in_months(rows: DataFrame) -> Column:
    """Whether ``flight_month`` is one that occurs in ``rows``: as few values as there are months."""
    months = [r[0] for r in rows.select("flight_month").distinct().collect()]
    return F.coalesce(F.col("flight_month").isin(months), F.lit(None in months))


def _put_in_place(spark: SparkSession, out_dir: str, run: int) -> bool:
    """Complete the prepared run ``run``, if there is one. Doing so again changes nothing."""
    counts = _read_or_none(spark, f"{out_dir}/changes/run={run}/counts")
    if counts is None:
        return False
    months = _read_or_none(spark, f"{out_dir}/changes/run={run}/flights", _BY_MONTH)
    (months.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("flight_month")
     .parquet(table_path(out_dir, "flights")))
    counts.write.mode("overwrite").parquet(f"{out_dir}/merges/run={run}")
    return True


def judge_lines(lines: DataFrame) -> DataFrame:
    """``source_file, flight_month, change`` per line: ``new``, ``changed`` or ``unchanged`` against
    the last line before it that holds the same flight.

    Rows without an arrival are those of the current table; they come first and get no row.
    """
    names = FLIGHT_SCHEMA.names
    # Hashes skip nulls, so where those are is hashed as well.
    content = [F.xxhash64(F.lit(k), *names, *(F.isnull(c) for c in names)) for k in range(2)]
    rows = stored(lines.select(*_ARRIVAL, "flight_month", F.struct(*FLIGHT_IDENTITY).alias("flight"),
                               F.struct(*_ARRIVAL, *(c.alias(f"h{k}") for k, c in enumerate(content))).alias("seen")), "seen-lines")
    # A flight that is resent very often is followed in blocks of the lines of one file.
    block = F.struct("loaded_at", "source_file", F.floor(F.col("line_number") / 10_000).alias("part"))
    placed = running(rows, ["flight"], block, _ARRIVAL, {"last": ("max", "seen")}, before=True)
    same = (F.col("last.h0") == F.col("seen.h0")) & (F.col("last.h1") == F.col("seen.h1"))
    return placed.dropna(subset=["source_file"]).select(
        "source_file", "flight_month", F.when(F.col("last").isNull(), "new").when(same, "unchanged").otherwise("changed").alias("change"))
