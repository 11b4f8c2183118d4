"""Streaming ingest, fare aggregates and missed connections over arriving
flight files.

* :func:`start_flight_ingest` lands each micro-batch exactly as the batch ingest
  does; a replayed batch overwrites its own partitions.
* :func:`start_carrier_month_fares` keeps count and fare sum per carrier, year and
  month in streaming state (no watermark: late records still update their group)
  and rewrites the small result table after every batch.
* :func:`start_missed_connections` lands connection legs per batch and pairs the
  new legs with all earlier ones (and each other), adding per-batch count deltas;
  the result is the sum of the deltas.
* :func:`start_overdue_files` watches for months whose file does not arrive in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from skyfold.operators import connections as conn
from skyfold.operators.validation import sound_flights
from skyfold.plans.ingest import write_records
from skyfold.sources.flight_lines import LINES_SCHEMA, typed_lines


_PARTS, _STATE_PARTS = "spark.sql.shuffle.partitions", 8


def arriving_lines(spark: SparkSession, landing_dir: str, files_per_batch: int = 16) -> DataFrame:
    """Stream of delivered lines, oldest landing files first."""
    return (spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def _run(stream, checkpoint_dir: str, once: bool) -> StreamingQuery:
    writer = stream.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _run_small_state(spark: SparkSession, stream, checkpoint_dir: str, once: bool) -> StreamingQuery:
    """As :func:`_run`, for totals of at most a few thousand groups however many lines arrive.

    Every batch loads and stores each part of the state, so that costs more than the totals
    themselves if there are many parts. A query takes the setting over when it starts.
    """
    parts = spark.conf.get(_PARTS)
    spark.conf.set(_PARTS, str(min(int(parts), _STATE_PARTS)))
    try:
        return _run(stream, checkpoint_dir, once)
    finally:
        spark.conf.set(_PARTS, parts)


def start_flight_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 16, once: bool = True) -> StreamingQuery:
    """Land arriving files incrementally under ``out_dir/records``."""
    def land(batch: DataFrame, batch_id: int) -> None:
        write_records(batch, out_dir, batch=batch_id)

    lines = arriving_lines(spark, landing_dir, files_per_batch)
    return _run(lines.writeStream.foreachBatch(land), checkpoint_dir, once)


def ingest_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per landed line: ``source_file, line_number, status, reject_reason``."""
    return spark.read.parquet(f"{out_dir}/records").select(
        "source_file", "line_number", "status", "reject_reason")


def _flights(lines: DataFrame) -> DataFrame:
    return typed_lines(lines).filter("NOT _header AND NOT _bad_width")


def _accepted(lines: DataFrame) -> DataFrame:
    """The flights that ``parse_flight_lines`` accepts, without judging why others fail."""
    return sound_flights(_flights(lines), "standard")


def _connecting(lines: DataFrame) -> DataFrame:
    """Accepted flights that are sound under the connection rules, too.

    Those are the standard rules and more, but for the fare. So no rule is tested twice.
    """
    return sound_flights(_flights(lines).filter("price IS NOT NULL"), "connections")


def start_carrier_month_fares(spark: SparkSession, landing_dir: str, out_dir: str,
                              checkpoint_dir: str, files_per_batch: int = 16,
                              once: bool = True) -> StreamingQuery:
    """Keep ``n`` and the fare sum per carrier, year and month; write the table
    ``out_dir/fares`` after every batch."""
    totals = (_accepted(arriving_lines(spark, landing_dir, files_per_batch)).groupBy("carrier", "year", "month")
              .agg(F.count("*").alias("n"), F.sum("price").alias("total")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/fares")

    stream = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return _run_small_state(spark, stream, checkpoint_dir, once)


def carrier_month_fares(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/fares").select(
        "carrier", "year", "month", "n", (F.col("total") / F.col("n")).alias("mean_price"))


def start_missed_connections(spark: SparkSession, landing_dir: str, out_dir: str,
                             checkpoint_dir: str, files_per_batch: int = 16,
                             once: bool = True) -> StreamingQuery:
    """Count connections as legs arrive, in any order.

    Batch ``b`` writes its connection legs to ``legs/batch=b`` and the counts of
    every pair with at least one leg from ``b`` (the other from an earlier batch
    or from ``b``) to ``deltas/batch=b``. Both are overwritten if the batch is
    replayed, and earlier batches are read by batch number, so a replay sees the
    same legs. Of the earlier legs, only the days that the new ones can connect to are
    read: each month's file is ordered by day, so its other pages are passed over.
    """
    def count_new_pairs(batch: DataFrame, batch_id: int) -> None:
        legs_new = conn.connection_legs(_connecting(batch))
        legs_new = legs_new.withColumn("month_key", F.substring("fl_date", 1, 7))
        (legs_new.sortWithinPartitions("month_key", "fl_date").write.mode("overwrite").partitionBy("month_key")
         .parquet(f"{out_dir}/legs/batch={batch_id}"))
        # The schema is given, since a batch without usable flights writes no file.
        new = spark.read.schema(legs_new.schema).parquet(f"{out_dir}/legs/batch={batch_id}")
        # A connection spans midnight at most once, so the legs meet those of neighbouring days.
        near = F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda k: F.date_add("fl_date", k)))
        days = sorted(r["day"].isoformat() for r in new.select("fl_date").distinct().select(near.alias("day")).distinct().collect())
        old = None
        if batch_id > 0 and days:
            stored = StructType([*legs_new.schema, StructField("batch", IntegerType())])
            old = (spark.read.schema(stored).parquet(f"{out_dir}/legs")
                   .filter((F.col("batch") < batch_id) & F.col("month_key").isin(sorted({d[:7] for d in days}))
                           & F.col("fl_date").isin(days))
                   .drop("batch"))
        first_new = conn.leg_pairs(conn.first_legs(new), conn.second_legs(new))
        parts = [first_new]
        if old is not None:
            parts.append(conn.leg_pairs(conn.first_legs(new), conn.second_legs(old)))
            parts.append(conn.leg_pairs(conn.first_legs(old), conn.second_legs(new)))
        counts = None
        for p in parts:
            c = conn.missed_connection_rates(conn.label_missed(p)).select(
                "carrier", "year", "connections", "missed")
            counts = c if counts is None else counts.unionByName(c)
        (counts.groupBy("carrier", "year")
         .agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
         .write.mode("overwrite").parquet(f"{out_dir}/deltas/batch={batch_id}"))

    lines = arriving_lines(spark, landing_dir, files_per_batch)
    return _run(lines.writeStream.foreachBatch(count_new_pairs), checkpoint_dir, once)


def missed_connection_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The running result: connections, missed and missed share per carrier and year."""
    deltas = spark.read.parquet(f"{out_dir}/deltas")
    return (deltas.groupBy("carrier", "year")
            .agg(F.sum("connections").cast("bigint").alias("connections"),
                 F.sum("missed").cast("bigint").alias("missed"))
            .filter(F.col("connections") > 0)
            .withColumn("missed_pct", F.col("missed") * 100.0 / F.col("connections")))


def start_overdue_files(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        first_month: str = "2009-01", due_day: int = 7, files_per_batch: int = 16,
                        once: bool = True) -> StreamingQuery:
    """Raise an alert for every month whose flight file is not there on day ``due_day`` of the next.

    The streaming state holds when each month's first file came and how far time has got, the
    latest ``loaded_at`` of any file. The clock thus moves on with every file, and an alert doesn't
    wait for the missing one. Batch ``b`` writes the alerts it raises to ``alerts/batch=b``, which a
    replay overwrites, and the present state of all alerts to ``overdue``.
    """
    named = F.regexp_extract("source_file", "^ontime_([0-9]{4}_[0-9]{2})_", 1)
    lines = arriving_lines(spark, landing_dir, files_per_batch)
    arrivals = lines.groupBy(named.alias("name")).agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))

    def alert(batch: DataFrame, batch_id: int) -> None:
        # One row per month so far; kept as the alerts and their state both come from it.
        batch.write.mode("overwrite").parquet(f"{out_dir}/arrivals/batch={batch_id}")
        came = spark.read.schema(batch.schema).parquet(f"{out_dir}/arrivals/batch={batch_id}")
        overdue = overdue_months(came, first_month, due_day)
        if batch_id:
            raised = spark.read.schema("month date, batch int").parquet(f"{out_dir}/alerts").filter(F.col("batch") < batch_id)
            fresh = overdue.join(raised, "month", "left_anti")
        else:
            fresh = overdue
        fresh.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")
        overdue.write.mode("overwrite").parquet(f"{out_dir}/overdue")

    return _run_small_state(spark, arrivals.writeStream.outputMode("complete").foreachBatch(alert), checkpoint_dir, once)


def overdue_months(arrivals: DataFrame, first_month: str, due_day: int) -> DataFrame:
    """``month, due_date, arrived_date`` of months that were due before today and had no file by then.

    ``arrivals`` has ``name`` (``yyyy_mm``, or empty for files that deliver no month), ``first`` and
    ``last`` arrival. Today is the latest arrival of all.
    """
    today = arrivals.agg(F.max("last").cast("date").alias("today"))
    due = F.date_add(F.add_months("month", 1), due_day - 1)
    first = F.to_date(F.lit(f"{first_month}-01"))
    expected = (today.filter(F.col("today") >= first)
                .select("today", F.explode(F.sequence(first, F.col("today"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
                .withColumn("due_date", due).filter(F.col("today") > F.col("due_date")))
    came = arrivals.select(F.try_to_timestamp("name", F.lit("yyyy_MM")).cast("date").alias("month"),
                           F.col("first").cast("date").alias("arrived_date")).dropna()
    return (expected.join(came, "month", "left").filter("arrived_date IS NULL OR arrived_date > due_date")
            .select("month", "due_date", "arrived_date"))


def overdue_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts so far: ``year, month, due_date`` and when the file came after all, if it did."""
    return spark.read.parquet(f"{out_dir}/overdue").select(
        F.year("month").alias("year"), F.month("month").alias("month"), "due_date", "arrived_date")
