"""Readers and sinks round trips, and plan shape checks. File contents are made up
for the tests."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from skyfold.functions.numeric import coerce_numeric, flag_text, format_report, percent
from skyfold.operators import delay, fares, weather
from skyfold.plans import connections as connection_plans
from skyfold.plans import fares as fare_plans
from skyfold.plans import text as text_plans
from skyfold.sources import files, sinks
from skyfold.sources.flight_lines import read_text_lines
from skyfold.sources.tables import read_table


def test_text_files_plain_and_gzip_with_filter(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one two\nthree\n")
    with gzip.open(tmp_path / "b.txt.gz", "wt") as fh:
        fh.write("four\n")
    (tmp_path / "skip.log").write_text("nope\n")
    got = sorted(tuple(r) for r in read_text_lines(spark, str(tmp_path), "*.txt*").collect())
    assert got == [("a.txt", "one two"), ("a.txt", "three"), ("b.txt.gz", "four")]


def test_delimited_round_trip_keeps_types_and_nulls(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, 2.5, None), ("b,c", None, -0.125, "x\ty")],
                               "s string, i int, d double, t string")
    path = sinks.write_delimited(df, str(tmp_path / "out"), parts=2)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 2
    back = sinks.read_delimited(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_partitioned_write_puts_rows_in_their_folders(spark, tmp_path):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3)], "k string, v int")
    path = sinks.write_partitioned(df, str(tmp_path / "p"), ["k", F.col("v") % 2])
    assert {"k=x", "k=y"} <= set(os.listdir(path))
    back = spark.read.parquet(os.path.join(path, "k=x"))
    assert sorted(r["v"] for r in back.collect()) == [1, 2]


def test_side_inputs_adjacency_and_points(spark, tmp_path):
    (tmp_path / "req.csv").write_text("2015,1,2,AAA,BBB,web\n2015,1,3,AAA,CCC,\n")
    req = files.read_side_input(spark, str(tmp_path / "req.csv"), "requests")
    assert req.columns == ["year", "month", "day", "origin", "dest"] and req.count() == 2
    (tmp_path / "truth.csv").write_text("1_2015-01-02_0800,TRUE\n2_2015-01-02_0900,FALSE\n")
    truth = files.read_side_input(spark, str(tmp_path / "truth.csv"), "truth")
    assert sorted(tuple(r) for r in truth.collect()) == [("1_2015-01-02_0800", True),
                                                         ("2_2015-01-02_0900", False)]
    (tmp_path / "g.txt").write_text("a b c\nb\tc\nd\n")
    edges = files.read_adjacency(spark, str(tmp_path / "g.txt"))
    assert sorted(tuple(r) for r in edges.collect()) == [("a", "b"), ("a", "c"), ("b", "c")]
    (tmp_path / "p.txt").write_text("1.5,0.5 2 x\nbad,1 2\n")
    pts = files.read_labeled_points(spark, str(tmp_path / "p.txt")).collect()
    assert [(r["label"], r["features"]) for r in pts] == [(1.5, [0.5, 2.0, None])]


def test_weather_files_pick_the_measure_by_header(spark, tmp_path):
    names = ["Wban", "YearMonthDay", "Time"] + [f"c{i}" for i in range(17)] + ["Dry Bulb Temp"]
    other = ["Wban", "Time", "YearMonthDay", "Dry Bulb Temp"] + [f"c{i}" for i in range(17)]

    def line(order, values):
        return ",".join(values.get(n, "") for n in order)

    (tmp_path / "a.csv").write_text("\n".join([",".join(names), line(names, {
        "Wban": "00102", "YearMonthDay": "20010101", "Time": "0051", "Dry Bulb Temp": "31"}),
        "00102,short,row"]) + "\n")
    with gzip.open(tmp_path / "b.csv.gz", "wt") as fh:
        fh.write(",".join(other) + "\n" + line(other, {
            "Wban": "00007", "YearMonthDay": "20010102", "Time": "1251", "Dry Bulb Temp": "-4"}) + "\n")
    raw = files.read_weather_files(spark, str(tmp_path))
    got = sorted(tuple(r) for r in weather.clean_weather(raw, "value").collect())
    assert [(w, t, v) for w, _, t, v in got] == [("00007", "1251", -4.0), ("00102", "0051", 31.0)]


def test_numeric_coercion_and_report_formats(spark):
    df = spark.createDataFrame([("1", " 2.5", True), ("NA", "", False), ("x", "3", None)],
                               "a string, b string, f boolean")
    got = coerce_numeric(df, ["a", "b"], default=0.0).collect()
    assert [(r["a"], r["b"]) for r in got] == [(1.0, 2.5), (0.0, 0.0), (0.0, 3.0)]
    lines = format_report(df.select(F.lit(8.745).alias("pct"), "f"),
                          {"pct": percent("pct"), "f": flag_text("f")}, named=True).collect()
    assert [r["line"] for r in lines] == ["pct=8.75%\tf=TRUE", "pct=8.75%\tf=FALSE", "pct=8.75%\tf="]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_jobs_run_no_python(spark, tiny_dir):
    for df in (fare_plans.sound(spark, tiny_dir), text_plans.word_length_histogram(spark, tiny_dir),
               connection_plans.flight_movements(spark, tiny_dir)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scans_prune_columns_and_push_filters(spark, tiny_dir):
    df = fares.distinct_carriers(read_table(spark, tiny_dir, "flights"), 2015)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2015)]" in plan
    assert "ReadSchema: struct<year:int,carrier:string>" in plan


def test_pipeline_model_round_trip(spark, tmp_path, tiny_dir):
    from skyfold.plans.delay import prediction_rows
    child = spark.newSession()  # other tests in this session ran observations
    feats = delay.classifier_features(prediction_rows(child, tiny_dir))
    model = delay.train_forest(feats, trees=5, depth=2)
    copy = delay.persist_model(model, str(tmp_path / "m"))
    a = delay.apply_forest(model, feats).select("delayed").collect()
    b = delay.apply_forest(copy, feats).select("delayed").collect()
    assert a == b
