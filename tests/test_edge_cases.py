"""Hand-made edge cases for clock parsing, validation, medians, connections,
text, weather ordering, graphs, routing and user functions. All rows here are
made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from skyfold.functions.clock import clock_minutes, span
from skyfold.functions.tokens import tokens
from skyfold.operators import (delay, graph, ranks, routing, text, user, validation,
                               weather)
from skyfold.sources.flight_lines import FLIGHT_SCHEMA, parse_flight_lines


def test_clock_minutes(spark):
    df = spark.createDataFrame([("5",), ("45",), ("830",), ("0830",), ("2400",), ("8a0",),
                                (None,), ("12345",), ("",)], "t string")
    got = [r[0] for r in df.select(clock_minutes("t")).collect()]
    assert got == [5, 45, 510, 510, 1440, None, None, None, None]
    same = spark.createDataFrame([(600, 600), (600, 540), (600, 700)], "a int, b int")
    assert [r[0] for r in same.select(span("a", "b")).collect()] == [1440, 1380, 100]


def _sound_row(**over):
    base = dict(year=2014, quarter=1, month=1, day_of_month=2, day_of_week=4, fl_date="2014-01-02",
                carrier="QQ", carrier_code="QQ", tail_num="Z1", fl_num=10,
                origin_airport_id=1, origin_seq_id=101, origin_market_id=11, origin="AAA",
                origin_city="Aa, XX", origin_state="XX", origin_fips=1, origin_state_name="Xx",
                origin_wac=1, dest_airport_id=2, dest_seq_id=201, dest_market_id=21, dest="BBB",
                dest_city="Bb, YY", dest_state="YY", dest_fips=2, dest_state_name="Yy", dest_wac=2,
                crs_dep_time="0800", dep_time="0810", dep_delay=10.0, crs_arr_time="1000",
                arr_time="1015", arr_delay=15.0, arr_delay_new=15.0, arr_del15=1.0, cancelled=0,
                crs_elapsed=120, actual_elapsed=125, air_time=100, distance=500,
                distance_group=2, price=100.0)
    base.update(over)
    return base


def _reasons(spark, rows, profile="standard"):
    df = spark.createDataFrame([Row(**r) for r in rows], FLIGHT_SCHEMA)
    return [r[0] for r in validation.validate_flights(df, profile).select("reject_reason").collect()]


@pytest.mark.parametrize("change,reason", [
    ({}, None),
    ({"price": None}, "missing"),
    ({"crs_dep_time": "08x0"}, "sched_time"),
    ({"crs_dep_time": "0000", "crs_arr_time": "0000", "crs_elapsed": 1440, "dep_time": "0000",
      "arr_time": "0000", "actual_elapsed": 1440, "arr_delay": 0.0, "arr_delay_new": 0.0,
      "arr_del15": 0.0}, "sched_zero"),
    ({"crs_elapsed": 127}, "tz_offset"),
    ({"origin_seq_id": 0}, "ids"),
    ({"dest_city": None}, "names"),
    ({"arr_delay": None}, "missing_actual"),
    ({"actual_elapsed": 130}, "elapsed"),
    ({"arr_delay": 5.0, "arr_delay_new": 6.0, "arr_del15": 0.0}, "delay_new"),
    ({"arr_del15": 0.0}, "del15"),
    ({"dep_time": None, "origin_seq_id": 0}, None),
    ({"cancelled": 1, "dep_time": "0810", "arr_delay": None, "actual_elapsed": None}, None),
])
def test_standard_rules(spark, change, reason):
    assert _reasons(spark, [_sound_row(**change)]) == [reason]


def test_basic_rules_reject_midnight_and_have_no_early_accept(spark):
    rows = [_sound_row(crs_dep_time="0000", crs_arr_time="0200"),
            _sound_row(dep_time=None, origin_wac=0), _sound_row(price=None)]
    assert _reasons(spark, rows, "basic") == ["sched_time", "ids", None]


def test_medians_even_odd_single(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0),
                                ("b", 1.0), ("b", 2.0), ("b", 3.0), ("c", 7.5),
                                ("d", 2.0), ("d", 2.0), ("d", 9.0)], "k string, v double")
    got = {r["k"]: (r["median"], r["fast_median"], r["n"])
           for r in ranks.group_medians(df, ["k"], "v").collect()}
    assert got == {"a": (2.5, 2.0, 4), "b": (2.0, 2.0, 3), "c": (7.5, 7.5, 1), "d": (2.0, 2.0, 3)}


def test_tokenizers_and_median_length(spark):
    docs = spark.createDataFrame([(1, "  The\tdata, data\n\nÉcole x_y 12"), (2, ""), (3, None)],
                                 "doc_id long, text string")
    ws = [r[0] for r in docs.select(F.explode(tokens("text"))).collect()]
    assert ws == ["The", "data,", "data", "École", "x_y", "12"]
    nw = [r[0] for r in docs.select(F.explode(tokens("text", "nonword"))).collect()]
    assert nw == ["The", "data", "data", "cole", "x_y", "12"]
    sp = [r[0] for r in docs.select(F.explode(tokens("text", "space"))).collect()]
    assert sp == ["The\tdata,", "data\n\nÉcole", "x_y", "12"]
    classes = {r[0]: r[1] for r in text.distinct_words_by_class(docs).collect()}
    assert classes == {"A-Z": 1, "a-z": 3, "other": 2}
    hist = text.word_length_histogram(docs)
    assert text.median_word_length(hist).collect()[0][0] == 3  # lengths 2,3,3,4,5,5
    counts = {r[0]: (r[1], r[2]) for r in text.text_counts(docs.withColumn("source", F.lit("s")))
              .collect()}
    assert counts == {"s": (3 + 1 + 0, 6)}


def test_weather_sort_parts_are_ordered_and_positions_dense(spark, tmp_path):
    rows = [("00001", "19990101", "0100", v) for v in ["5", " 7", "-", "NaN", "3*", "", "-2.5", "7"]]
    obs = spark.createDataFrame(rows, "wban string, year_month_day string, time string, "
                                      "dry_bulb_temp string")
    clean = weather.clean_weather(obs)
    assert sorted(r["value"] for r in clean.collect()) == [-2.5, 5.0, 7.0, 7.0]
    parted = weather.range_sorted(clean, 8)
    parted.write.parquet(str(tmp_path / "s"))
    back = spark.read.parquet(str(tmp_path / "s"))
    pos = sorted((r["position"], r["value"]) for r in weather.with_positions(back).collect())
    assert pos == [(1, -2.5), (2, 5.0), (3, 7.0), (4, 7.0)]
    by_part = back.groupBy("part").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    spans = sorted((r["part"], r["lo"], r["hi"]) for r in by_part.collect())
    assert all(a[2] <= b[1] for a, b in zip(spans, spans[1:]))


def test_range_buckets_match_brute_force(spark):
    rng = random.Random(3)
    values = [float(rng.randrange(-20, 40)) for _ in range(997)]
    df = spark.createDataFrame([(v,) for v in values], "value double")
    n = 8
    s = sorted(values)
    cuts = [s[math.ceil(i * len(s) / n) - 1] for i in range(1, n)]
    want = {}
    for v in values:
        b = 1 + sum(1 for c in cuts if c < v)
        lo, hi, k = want.get(b, (v, v, 0))
        want[b] = (min(lo, v), max(hi, v), k + 1)
    got = {r["bucket"]: (r["lo"], r["hi"], r["n_rows"]) for r in weather.range_buckets(df, n).collect()}
    assert got == want


def test_bfs_cycles_unreachable_and_self(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"),
                                   ("e", "d")], "src string, dst string")

    def src(x):
        return spark.createDataFrame([(x,)], "node string")

    reached = graph.bfs_distances(edges, src("a"))
    assert sorted((r["node"], r["dist"], r["prev"]) for r in reached.collect()) == [
        ("a", 0, None), ("b", 1, "a"), ("c", 2, "b"), ("d", 3, "c"), ("e", 4, "d")]
    path = graph.shortest_path(reached, "a", "e")
    assert [tuple(r) for r in path.orderBy("step").collect()] == [
        (0, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e")]
    from_e = graph.bfs_distances(edges, src("e"), target="a")
    assert graph.shortest_path(from_e, "e", "a").count() == 0
    assert [tuple(r) for r in graph.shortest_path(graph.bfs_distances(edges, src("a"), "a"),
                                                  "a", "a").collect()] == [(0, "a")]


def test_penalty_changes_winner_once(spark):
    cands = spark.createDataFrame(
        [(2015, 1, 5, "AAA", "CCC", "QQ", 10, 20, 100.0), (2015, 1, 5, "AAA", "CCC", "QQ", 11, 21, 150.0),
         (2015, 1, 5, "AAA", "CCC", "QQ", 12, 22, 150.0)],
        "year int, month int, day int, origin string, dest string, carrier_code string, "
        "flight1 int, flight2 int, duration double")
    misses = spark.createDataFrame([(2015, 1, 5, "AAA", "CCC", 20, 10), (2015, 1, 5, "AAA", "CCC", 10, 20)],
                                   "year int, month int, day int, origin string, dest string, "
                                   "flight1 int, flight2 int")
    penalised = routing.penalize_missed(cands, misses)
    durations = sorted((r["flight1"], r["duration"], r["penalised"]) for r in penalised.collect())
    assert durations == [(10, 200.0, True), (11, 150.0, False), (12, 150.0, False)]
    best = routing.best_itinerary(penalised).collect()
    assert [(r["flight1"], r["duration"]) for r in best] == [(11, 150.0)]


def test_user_map_combine_reduce_equals_native(spark):
    docs = spark.createDataFrame([(1, "a b a\tc"), (2, "b  b"), (3, "")], "doc_id long, text string")

    def to_pairs(batch: pd.DataFrame) -> pd.DataFrame:
        words = batch["text"].str.split(r"[ \t\n\r\f\v]+").explode()
        words = words[words.notna() & (words.str.len() > 0)]
        return pd.DataFrame({"word": words.astype(str).values, "n": 1})

    def add(p: pd.DataFrame) -> pd.DataFrame:
        return p.groupby("word", sort=False)["n"].sum().reset_index()

    pairs = user.flat_map_rows(docs, to_pairs, "word string, n long")
    got = user.combine_reduce(pairs, ["word"], add, add, "word string, n long")
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        tuple(r) for r in text.word_count(docs).collect())


def test_user_function_errors_fail_the_job(spark):
    df = spark.createDataFrame([(1, 2.0)], "k int, v double")

    def broken(rows: pd.DataFrame) -> pd.DataFrame:
        raise ValueError("made-up failure for the test")

    with pytest.raises(Exception, match="made-up failure"):
        user.reduce_groups(df, ["k"], broken, "k int, v double").collect()


def test_counters_are_gathered_in_the_same_pass(spark):
    df = spark.range(10)
    observed, obs = user.with_counters(df, n=F.count(F.lit(1)), evens=F.count_if(F.col("id") % 2 == 0))
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get == {"n": 10, "evens": 5}


def test_least_squares_and_gradient_step_against_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 3))
    y = x @ np.array([1.5, -2.0, 0.5]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, y double")
    w = delay.fit_least_squares(df, ["a", "b", "c"], "y")
    assert np.allclose(w, np.linalg.lstsq(x, y, rcond=None)[0], atol=1e-8)
    step = delay.gradient_descent(df, ["a", "b", "c"], "y", iterations=1, step=0.09)
    assert np.allclose(step, 0.09 * (x * y[:, None]).mean(axis=0))


def test_flight_lines_widths_quotes_and_score_files(spark):
    header = '"year","quarter"'
    fields = [""] * 110
    values = {0: "2014", 1: "1", 2: "1", 3: "2", 4: "4", 5: '"2014-01-02"', 6: '"QQ"', 8: '"QQ"',
              9: '"Z1"', 10: "10", 11: "1", 12: "101", 13: "11", 14: '"AAA"', 15: '"Aa, XX"',
              16: '"XX"', 17: "1", 18: '"Xx"', 19: "1", 20: "2", 21: "201", 22: "21", 23: '"BBB"',
              24: '"Bb, YY"', 25: '"YY"', 26: "2", 27: '"Yy"', 28: "2", 29: '"0800"', 30: '"0810"',
              31: "10", 40: '"1000"', 41: '"1015"', 42: "15", 43: "15", 44: "1", 47: "0",
              50: "120", 51: "125", 52: "100", 54: "500", 55: "2", 109: "100.5"}
    for k, v in values.items():
        fields[k] = v
    good = ",".join(fields)
    score = "7," + ",".join(f if f else "NA" for f in fields)
    lines = spark.createDataFrame(
        [("ontime_a.csv", 1, header), ("ontime_a.csv", 2, good), ("ontime_a.csv", 3, good + ",x"),
         ("ontime_a.csv", 4, ",".join(fields[:109])), ("ontime_a.csv", 5, good.replace('"0800"', '"0000"')),
         ("score_b.csv", 1, '"row",' + header), ("score_b.csv", 2, score)],
        "source_file string, line_number long, line string")
    got = {(r["source_file"], r["line_number"]): (r["status"], r["origin_city"], r["price"])
           for r in parse_flight_lines(lines).collect()}
    assert got[("ontime_a.csv", 1)][0] == "header"
    assert got[("ontime_a.csv", 2)] == ("accepted", "Aa, XX", 100.5)
    assert got[("ontime_a.csv", 3)][0] == "bad_width"
    assert got[("ontime_a.csv", 4)][0] == "bad_width"
    assert got[("ontime_a.csv", 5)][0] == "rejected"
    assert got[("score_b.csv", 2)] == ("accepted", "Aa, XX", 100.5)


def test_hot_key_spanning_many_batches_is_combined_while_carried(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    try:
        rows = [("hot", 1)] * 3000 + [(f"k{i}", 1) for i in range(50)]
        df = spark.createDataFrame(rows, "word string, n long").repartition(4)
        def add(p: pd.DataFrame) -> pd.DataFrame:
            return p.groupby("word", sort=False)["n"].sum().reset_index()

        got = dict(user.combine_reduce(df, ["word"], add, add, "word string, n long").collect())
        assert got["hot"] == 3000 and len(got) == 51
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
