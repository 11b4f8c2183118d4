"""Jobs that follow aircraft, on a few made-up legs whose results are worked out by hand."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from skyfold.operators import aircraft, graph, search, weather
from skyfold.operators.running import running

LEGS = ("carrier string, tail_num string, fl_date string, fl_num int, origin string, dest string, "
        "off_at double, on_at double, dep_delay double, arr_delay double")


def _legs(spark, rows):
    return spark.createDataFrame([("AA", tail, "2009-01-01", i, "X", "Y", float(off), float(on), float(dep), float(arr))
                                  for i, (tail, off, on, dep, arr) in enumerate(rows)], LEGS)


def test_running_values_over_many_blocks(spark):
    rows = [(k, i, random.Random(i).randrange(100)) for k in "ab" for i in range(50)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    totals = {"s": ("sum", "v"), "hi": ("max", "v"), "lo": ("min", "v")}
    for before in (False, True):
        for r in running(df, ["k"], F.floor(F.col("i") / 7), ["i"], totals, before).collect():
            seen = [v for k, i, v in rows if k == r["k"] and (i < r["i"] or i == r["i"] and not before)]
            assert (r["s"], r["hi"], r["lo"]) == (sum(seen), max(seen, default=None), min(seen, default=None))


def test_running_values_leave_out_rows_without_a_place(spark):
    nan = float("nan")
    df = spark.createDataFrame([("a", 0, nan), ("a", 9, None), (None, 1, 1.0), ("a", None, 1.0), ("b", 1, None), ("b", 9, 2.0)],
                               "k string, i int, v double")
    got = running(df, ["k"], F.floor(F.col("i") / 7), ["i"], {"hi": ("max", "v")})
    assert sorted((r["k"], r["i"], str(r["hi"])) for r in got.collect()) == [
        ("a", 0, "nan"), ("a", 9, "nan"), ("b", 1, "None"), ("b", 9, "2.0")]


def test_delay_chains(spark):
    # The first three legs are one chain over three hours. A leg on time ends it, and one that
    # leaves late after an arrival on time begins nothing.
    rows = [("N1", 0, 50, 0, 40), ("N1", 70, 110, 35, 20), ("N1", 130, 170, 50, 5), ("N1", 200, 230, 0, 9), ("N1", 240, 250, 3, 0),
            ("N1", 260, 270, 8, 0), ("N2", 0, 10, 5, 5), ("N2", 20, 30, 0, 0), ("", 0, 10, 0, 40), ("", 20, 30, 9, 40)]
    got = sorted(map(tuple, aircraft.delay_chains(_legs(spark, rows)).collect()))
    assert got == [("N1", "2009-01-01", 1, "AA", 0, "X", "Y", 2, 55.0), ("N1", "2009-01-01", 4, "AA", 3, "X", "Y", 1, 3.0)]


def test_only_hit_legs_are_followed_along_chains(spark, monkeypatch):
    kept, stored = [], aircraft.stored
    monkeypatch.setattr(aircraft, "stored", lambda df, name: kept.append(stored(df, name)) or kept[-1])
    rows = [("N1", 0, 50, 0, 40), ("N1", 70, 110, 35, 20), ("N1", 130, 170, 50, 0), ("N1", 200, 230, 7, 0), ("N2", 0, 10, 5, 5),
            ("", 0, 10, 0, 40), ("", 20, 30, 9, 40), (None, 0, 10, 0, 40), (None, 20, 30, 9, 40)]
    got = aircraft.delay_chains(_legs(spark, rows)).collect()
    assert list(map(tuple, got)) == [("N1", "2009-01-01", 1, "AA", 0, "X", "Y", 2, 55.0)]
    assert [df.count() for df in kept] == [5, 2, 2]


def test_overlaps_equal_those_of_all_pairs(spark):
    pick = random.Random(3)
    rows = []
    for _ in range(120):
        off = pick.randrange(0, 6000)
        rows.append((pick.choice(["N1", "N2"]), off, off + pick.choice([0, 0, 5, 60, 2000]), 0, 0))
    rows += [("N3", 0, 10, 0, 0), ("N3", 10, 20, 0, 0), ("N4", 5, 5, 0, 0), ("N4", 5, 5, 0, 0), ("N4", 0, 9, 0, 0)]
    got = {r["fl_num"]: r["n_overlaps"] for r in aircraft.overlapping_legs(_legs(spark, rows)).collect()}
    want = {i: sum(a[0] == b[0] and a[1] < b[2] and b[1] < a[2] for j, b in enumerate(rows) if i != j) for i, a in enumerate(rows)}
    assert got == {i: n for i, n in want.items() if n}


def test_overlaps_are_counted_where_an_aircrafts_day_lies(spark):
    rows = [("N1", 0, 10, 0, 0), ("N1", 5, 3000, 0, 0), ("N1", 2990, 3010, 0, 0), ("N1", 3000, 3005, 0, 0)]
    legs = _legs(spark, rows)
    got = aircraft.overlapping_legs(legs.unionByName(legs))
    # Once for all the work on a day, and once to add up the days.
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    assert {r["fl_num"]: r["n_overlaps"] for r in got.collect()} == {0: 1, 1: 2, 2: 2, 3: 1}


def test_peak_over_midnight_and_through_a_whole_day(spark):
    rows = [("N1", 1400, 4400, 0, 0), ("N2", 1430.5, 1450, 0, 0), (None, 1450, 1460, 0, 0), ("N3", 10.2, 10.8, 0, 0)]
    day = datetime.date(1970, 1, 1)
    got = sorted(aircraft.peak_flights(_legs(spark, rows)).collect())
    assert [((r["day"] - day).days, r["peak"], r["peak_minute"]) for r in got] == [(0, 2, 1431), (1, 2, 0), (2, 1, 0), (3, 1, 0)]


def test_clock_offsets_follow_the_usual_difference(spark):
    rows = [("H", "B", 60), ("H", "B", 60), ("H", "B", 0), ("C", "B", -120), ("Q", "R", 60)]
    hub = spark.createDataFrame([("H",)], "airport string")
    got = aircraft.clock_offsets(spark.createDataFrame(rows, "origin string, dest string, zone long"), hub)
    assert dict(map(tuple, got.collect())) == {"H": 0, "B": 60, "C": 180}


def test_readings_beside_a_reference_station(spark):
    one, two = datetime.date(2000, 1, 1), datetime.date(2000, 1, 3)
    obs = [("r", one, "100", 5.0), ("r", one, "100", 7.0), ("s", one, "30", 1.0), ("s", two, "100", 9.0), ("s", one, "x", 3.0)]
    rows = spark.createDataFrame(obs, "wban string, obs_date date, obs_time string, value double")
    got = weather.beside_reference(rows, "r").collect()
    assert sorted(tuple(r)[2:] for r in got) == [("100", 9.0, 7.0, 2880, 2.0), ("30", 1.0, None, None, None)]
    assert weather.beside_reference(rows.limit(0)).isEmpty()


@pytest.mark.parametrize("edges", [[("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("d", "a", 2), ("a", "a", 1)], []])
def test_importance_solves_its_equation(spark, edges):
    got = dict(map(tuple, graph.importance(spark.createDataFrame(edges, "src string, dst string, w long")).collect()))
    out = {n: sum(w for s, _, w in edges if s == n) for n in got}
    resting = sum(r for n, r in got.items() if not out[n])
    for node, share in got.items():
        into = sum(got[s] * w / out[s] for s, d, w in edges if d == node)
        assert share == pytest.approx(0.15 / len(got) + 0.85 * (into + resting / len(got)), rel=1e-6)
    assert not edges or sum(got.values()) == pytest.approx(1)


def test_a_search_reads_the_index_only_and_ignores_case(spark, tmp_path):
    docs = [(1, "Été été rain"), (2, "rain, rain; wind"), (3, None), (4, "..."), (5, "dry")]
    search.write_word_index(spark.createDataFrame(docs, "doc_id long, text string"), str(tmp_path))
    found = search.search_index(spark, str(tmp_path), ["RAIN wind", "ÉTÉ", "snow", "RAIN wind"]).collect()
    assert [(r["search"], r["rank"], r["doc_id"]) for r in sorted(found)] == [("RAIN wind", 1, 2), ("RAIN wind", 2, 1), ("ÉTÉ", 1, 1)]
    assert search.search_index(spark, str(tmp_path), []).isEmpty()
