"""Jobs on delivered files: merging them into a current table, and watching for missing ones."""

from __future__ import annotations

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F
from skyfold.operators.validation import sound_flights
from skyfold.plans import ingest
from skyfold.sources.flight_lines import FLIGHT_SCHEMA, parse_flight_lines
from skyfold.streaming import flights as stream


@pytest.fixture(scope="module")
def lines(spark, tiny_dir):
    files = spark.read.parquet(f"{tiny_dir}/flight_lines.parquet")
    return files.filter(F.col("source_file").rlike("_(2009|2010)_"))


def _plain_merge(lines):
    """Apply the accepted lines one by one."""
    current, counts = {}, {}
    accepted = parse_flight_lines(lines).filter("status = 'accepted'").collect()
    for row in sorted(accepted, key=lambda r: (r["loaded_at"], r["source_file"], r["line_number"])):
        flight = tuple(row[c] for c in ingest.FLIGHT_IDENTITY)
        values = tuple(row[c] for c in FLIGHT_SCHEMA.names)
        change = 0 if flight not in current else 2 if current[flight] == values else 1
        counts.setdefault(row["source_file"], [0, 0, 0])[change] += 1
        current[flight] = values
    return current, {k: tuple(v) for k, v in counts.items()}


def _months(folder):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{folder}/flights.parquet/flight_month=*/*.parquet")}


def test_merge_in_one_run_and_in_several(spark, lines, tmp_path):
    # The corrected fares of a made-up later file change flights of one month only.
    fixed = (lines.filter("source_file = 'ontime_2009_01_00.csv'")
             .withColumn("source_file", F.lit("ontime_2009_01_99.csv")).withColumn("loaded_at", F.lit(datetime.datetime(2020, 1, 1)))
             .withColumn("line", F.when(F.col("line_number") > 1, F.regexp_replace("line", "[0-9.]+$", "77.5")).otherwise(F.col("line"))))
    want, counts = _plain_merge(lines.unionByName(fixed))

    def current(folder):
        rows = spark.read.parquet(f"{folder}/flights.parquet").select(*FLIGHT_SCHEMA.names).collect()
        assert len(rows) == len(want)
        return {tuple(r[c] for c in ingest.FLIGHT_IDENTITY): tuple(r) for r in rows}

    def result(rows):
        return {r["source_file"]: (r["n_new"], r["n_changed"], r["n_unchanged"]) for r in rows.collect()}

    whole = str(tmp_path / "whole")
    assert result(ingest.merge_files(spark, lines.unionByName(fixed), whole)) == counts
    assert current(whole) == want

    parts = str(tmp_path / "parts")
    middle = datetime.datetime(2009, 8, 1)
    ingest.merge_files(spark, lines.filter(F.col("loaded_at") < middle), parts)
    ingest.merge_files(spark, lines, parts)
    before = _months(parts)
    assert result(ingest.merge_files(spark, lines.unionByName(fixed), parts)) == counts
    assert current(parts) == want
    after = _months(parts)
    kept = {p for p in before if after.get(p) == before[p]}
    changed = {p.split("flight_month=")[1][:7] for p in set(before) - kept}
    assert kept and changed and changed <= {r[0][:7] for r in parse_flight_lines(fixed).select("fl_date").dropna().collect()}
    assert result(ingest.merge_files(spark, lines.unionByName(fixed), parts)) == counts
    assert _months(parts) == after


def test_a_merge_that_stopped_half_way_is_completed(spark, lines, tmp_path, monkeypatch):
    some = lines.filter("source_file LIKE 'ontime_2009_0%'")
    folder = str(tmp_path / "out")
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "_put_in_place", lambda *given: False)
        ingest.merge_files(spark, some, folder)
    assert not glob.glob(f"{folder}/flights.parquet")
    got = {r["source_file"]: tuple(r)[1:] for r in ingest.merge_files(spark, some, folder).collect()}
    assert got == _plain_merge(some)[1]


def test_merging_nothing(spark, lines, tmp_path):
    assert ingest.merge_files(spark, lines.limit(0), str(tmp_path / "none")).isEmpty()


def _arrive(spark, landing, files):
    """Made-up deliveries of one line each: (file, arrival)."""
    for name, day in files:
        row = [(name, 1, "x", datetime.datetime.fromisoformat(day))]
        spark.createDataFrame(row, "source_file string, line_number long, line string, loaded_at timestamp").coalesce(1).write.mode(
            "append").parquet(landing)


def test_overdue_files_are_reported_once_and_filled_in_later(spark, tmp_path):
    landing, out, progress = (str(tmp_path / n) for n in ("landing", "out", "progress"))
    day = datetime.date

    def run():
        stream.start_overdue_files(spark, landing, out, progress, first_month="2009-01").awaitTermination()
        return sorted(map(tuple, stream.overdue_files(spark, out).collect()))

    _arrive(spark, landing, [("ontime_2009_01_00.csv", "2009-02-07T23:00:00"), ("score_2009_02_00.csv", "2009-03-07T10:00:00")])
    assert run() == []  # the day on which a file is due is not over
    _arrive(spark, landing, [("score_2009_03_00.csv", "2009-04-08T00:00:00")])
    first = [(2009, 2, day(2009, 3, 7), None), (2009, 3, day(2009, 4, 7), None)]
    assert run() == first
    _arrive(spark, landing, [("ontime_2009_02_00_resend.csv", "2009-04-09T01:00:00"), ("ontime_2009_01_00_resend.csv", "2009-04-09T01:00:00")])
    assert run() == [(2009, 2, day(2009, 3, 7), day(2009, 4, 9)), first[1]]
    raised = spark.read.parquet(f"{out}/alerts").select("month").collect()
    assert sorted(r[0] for r in raised) == [day(2009, 2, 1), day(2009, 3, 1)]
