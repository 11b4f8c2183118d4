"""Jobs on a few rows whose results are worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import csv
import datetime
import glob
import gzip
import os

import pandas as pd
import pytest
from pyspark.sql import Row

from skyfold.__main__ import main
from skyfold.functions.clock import is_four_digits
from skyfold.functions.numeric import format_report
from skyfold.operators import baseball, fares, flight_rows, graph, routing, text, user, weather
from skyfold.operators.validation import sound_flights
from skyfold.plans import delay as delay_jobs
from skyfold.plans import fares as fare_jobs
from skyfold.plans import ingest
from skyfold.sources import sinks
from skyfold.sources.flight_lines import FLIGHT_SCHEMA, parse_flight_lines
from tests.test_edge_cases import _sound_row

TEXTS = ["", None, " AA", "AA ", "\x01abc", "abc\x1f", 'say "hi"', "back\\slash\\", "\\N", "a\tb", "é"]


def test_landed_rows_are_the_jobs_rows(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "i int, t string")
    back = fare_jobs._land(spark, df, str(tmp_path / "out"), df.schema)
    assert dict(map(tuple, back.collect())) == dict(enumerate(TEXTS))
    assert glob.glob(str(tmp_path / "out" / "part-*"))


def test_delimited_text_keeps_every_value(spark, tmp_path):
    texts = [t for t in TEXTS if t != "\\N"]  # the mark of a null can't be told from one
    df = spark.createDataFrame([*enumerate(texts), (99, "two\nlines")], "i int, t string")
    back = sinks.read_delimited(spark, sinks.write_delimited(df, str(tmp_path / "out")), df.schema, multiline=True)
    assert dict(map(tuple, back.collect())) == dict(enumerate(texts)) | {99: "two\nlines"}


def _flights(spark, rows):
    return spark.createDataFrame([Row(**_sound_row(**r)) for r in rows], FLIGHT_SCHEMA)


def test_monthly_fares_and_comparison_read_the_flights_once(spark, tmp_path):
    rows = [dict(carrier="AA", year=2015, month=1, price=10.0), dict(carrier="AA", year=2014, month=1, price=20.0),
            dict(carrier="AA", year=2014, month=3, price=7.0), dict(carrier="ZZ", year=2014, month=1, price=1.0)]
    _flights(spark, rows).write.parquet(str(tmp_path / "flights"))
    flights = spark.read.parquet(str(tmp_path / "flights"))
    want = {"mean": 15.0, "median": 15.0, "fast": 10.0}
    for kind, df in (("mean", fares.monthly_mean_price(flights)), ("median", fares.monthly_median_price(flights)),
                     ("fast", fares.monthly_median_price(flights, fast=True))):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
        got = {r["month"]: (r[2], r["total_flights"]) for r in df.collect() if r["carrier"] == "AA"}
        assert got == {m: ({1: want[kind], 3: 7.0}.get(m, 0.0), 3) for m in range(1, 13)}
        assert df.filter("carrier = 'ZZ'").isEmpty()
    compared = fares.fare_statistics(flights)
    assert compared._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert [r[:2] + tuple(round(x, 6) for x in r[2:]) for r in compared.collect()] == [("AA", 3, 12.333333, 10.0, 10.0)]


def test_route_fare_trend(spark):
    rows = [dict(year=2013, price=9.0), dict(year=2015, price=5.0), dict(year=2016, price=7.0), dict(year=2016, price=8.0),
            dict(year=2016, quarter=2, price=1.0), dict(year=2017, origin="BBB", dest="AAA", price=3.0)]
    got = fares.route_fare_trend(_flights(spark, rows)).collect()
    assert {(r.origin, r.year, r.quarter): (r.mean_price, r.prior_mean_price, r.change) for r in got} == {
        ("AAA", 2013, 1): (9.0, None, None), ("AAA", 2015, 1): (5.0, None, None), ("AAA", 2016, 1): (7.5, 5.0, 2.5),
        ("AAA", 2016, 2): (1.0, None, None), ("BBB", 2017, 1): (3.0, None, None)}


def test_daily_extremes(spark):
    one, two = datetime.date(2000, 1, 1), datetime.date(2000, 1, 2)
    obs = [("s", one, "2400", 5.0), ("s", one, "754", 5.0), ("s", one, "53", -1.0), ("s", one, "noon", -2.0), ("s", two, "x", 3.0)]
    got = weather.daily_extremes(spark.createDataFrame(obs, "wban string, obs_date date, obs_time string, value double"))
    assert sorted(map(tuple, got.collect())) == [("s", one, -2.0, None, 5.0, 7), ("s", two, 3.0, None, 3.0, None)]


def test_a_line_end_is_no_part_of_a_number_or_code(spark):
    df = spark.createDataFrame([("0800\n",), ("0800",)], "t string")
    assert [r[0] for r in df.select(is_four_digits("t")).collect()] == [False, True]
    obs = spark.createDataFrame([("1", "20000101", "0100", v) for v in ("45\n", "45", "45*")],
                                "wban string, year_month_day string, time string, dry_bulb_temp string")
    assert weather.clean_weather(obs).count() == 1
    rows = _flights(spark, [dict(), dict(origin="AAA\n"), dict(fl_date="2014-01-02\n")])
    assert sound_flights(rows, "connections").count() == 1


def test_itineraries_on_dates_without_leading_zeros(spark):
    legs = [("QQ", d, o, e, n, 60, 0.0, dep, arr) for d in ("2015-1-5",)
            for o, e, n, dep, arr in (("AAA", "HUB", 1, "800", "900"), ("HUB", "BBB", 2, "940", "1030"))]
    legs = spark.createDataFrame(legs, "carrier_code string, fl_date string, origin string, dest string, fl_num int, "
                                       "crs_elapsed int, pred_delay double, crs_dep_time string, crs_arr_time string")
    requests = spark.createDataFrame([(2015, 1, 5, "AAA", "BBB")], "year int, month int, day int, origin string, dest string")
    for asked in (None, routing.distinct_requests(requests)):
        found = routing.two_hop_itineraries(legs, requests=asked)
        assert [(r.flight1, r.flight2) for r in routing.match_requests(requests, found).collect()] == [(1, 2)]


def test_headers_are_known_in_either_case(spark):
    lines = spark.createDataFrame([("ontime_1", '"YEAR","QUARTER"'), ("ontime_1", '"year","quarter"')], "source_file string, line string")
    assert [r.status for r in parse_flight_lines(lines).collect()] == ["header", "header"]


def test_null_columns_keep_their_place_in_reports(spark):
    df = spark.createDataFrame([(1, None, 3)], "a int, b int, c int")
    assert format_report(df).first()[0] == "1\t\t3"
    assert format_report(df, named=True).first()[0] == "a=1\tb=\tc=3"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_null_texts_count_nothing(spark, ansi):
    docs = spark.createDataFrame([("s", None), ("s", "a b\nc")], "source string, text string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert [tuple(r) for r in text.text_counts(docs).collect()] == [("s", 2, 3)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_rows_of_a_task_are_combined_across_batches():
    batches = [pd.DataFrame({"k": ["hot"] * 50 + [str(i)], "c": 1}) for i in range(10)]
    count = lambda rows: rows.groupby("k", sort=False)["c"].sum().reset_index()
    got = list(user._combine_task(iter(batches), count))
    assert len(got) == 1 and len(got[0]) == 11 and got[0]["c"].sum() == 510
    assert sum(x["c"].sum() for x in user._combine_task(iter(batches), count, held_rows=3)) == 510


def test_shortest_path_from_nowhere(spark, tmp_path):
    from skyfold.plans.graph import airport_shortest_path
    _flights(spark, [dict()]).limit(0).write.parquet(str(tmp_path / "flights.parquet"))
    assert airport_shortest_path(spark, str(tmp_path)).count() == 0
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("x", "y")], "src string, dst string")
    reached = graph.bfs_distances(edges, spark.createDataFrame([("a",)], "node string"))
    assert {(r.node, r.dist, r.prev) for r in reached.collect()} == {("a", 0, None), ("b", 1, "a"), ("c", 2, "b")}


def _line(names, row):
    """A delivered line of 110 fields for a flight."""
    from skyfold.sources.flight_lines import FLIGHT_FIELDS
    fields = [""] * 110
    for name, _, position in ((n, a, b) if isinstance(b, int) else (n, b, a) for n, a, b in FLIGHT_FIELDS):
        value = row[name]
        fields[position] = f'"{value}"' if isinstance(value, str) else "" if value is None else str(value)
    return ",".join(fields)


def test_a_job_runs_on_delivered_files(spark, tmp_path):
    os.mkdir(tmp_path / "in")
    with gzip.open(tmp_path / "in" / "ontime_2014_1.csv.gz", "wt") as f:
        f.write("\n".join(['"YEAR","QUARTER"', _line(None, _sound_row(price=10.0)), _line(None, _sound_row(price=20.0))]))
    out = str(tmp_path / "out")
    main(["fares.carrier_mean_fare", str(tmp_path / "in"), out, "--flight-files"])
    found = [row for part in glob.glob(out + "/part-*") for row in csv.reader(open(part), delimiter="\t")]
    assert found == [["QQ", "15.0", "2"]]


def test_ingest_writes_few_files_and_nothing_twice(spark, tmp_path):
    lines = [(f"ontime_{k}", i, '"YEAR"' if i == 1 else _line(None, _sound_row()) if i % 2 else "bad", None)
             for k in range(5) for i in range(1, 41)]
    lines = spark.createDataFrame(lines, "source_file string, line_number long, line string, loaded_at timestamp").repartition(8)
    for _ in range(2):
        status = ingest.ingest_lines(spark, lines, str(tmp_path / "out"))
        assert status.count() == 200
        assert len(glob.glob(str(tmp_path / "out" / "records") + "/**/*.parquet", recursive=True)) == 5 * 3


def test_home_runs_per_dollar(spark):
    """Stints are compared one by one, rows without home runs or salary take no part, ties go to the smaller id."""
    batting = [("a", 2009, 10), ("b", 2009, 4), ("b", 2009, 6), ("c", 2009, 0), ("d", 2009, 9), ("e", 2009, None), ("f", 2008, 3)]
    salaries = [("a", 2009, 100), ("b", 2009, 60), ("c", 2009, 1), ("d", 2009, 0), ("e", 2009, 5), ("f", 2009, 1)]
    batting = spark.createDataFrame(batting, "player_id string, year int, hr int")
    salaries = spark.createDataFrame(salaries, "player_id string, year int, salary long")
    got = baseball.best_home_runs_per_dollar(batting, salaries, k=9).collect()
    assert [tuple(r) for r in got] == [("a", 2009, 0.1), ("b", 2009, 0.1), ("b", 2009, 4 / 60)]
    players = spark.createDataFrame([("a", "Ann", "Ace"), ("b", "Bo", "Bat")], "player_id string, name_first string, name_last string")
    best = baseball.best_value_player(batting, salaries, players).collect()
    assert [tuple(r) for r in best] == [("a", "Ann", "Ace", 10)]


def test_career_lines(spark):
    """Tables don't multiply each other's rows; repeated salary rows count once; a player may have no records."""
    players = spark.createDataFrame([("a", "Ann", "Ace"), ("b", None, "Bat")], "player_id string, name_first string, name_last string")
    batting = spark.createDataFrame([("a", 2000, 1, 2, 10), ("a", 2000, 2, 3, None), ("a", 2001, None, None, 5), ("x", 2000, 9, 9, 9)],
                                    "player_id string, year int, hr int, h int, ab int")
    pitching = spark.createDataFrame([("a", 2001, 2, 27), ("a", 2002, None, 30)], "player_id string, year int, er int, ip_outs int")
    salaries = spark.createDataFrame([("a", 2000, "T", 100), ("a", 2000, "T", 100), ("a", 2001, "T", 100)],
                                     "player_id string, year int, team_id string, salary long")
    hall = spark.createDataFrame([("a", "N"), ("a", "Y"), ("a", "N")], "player_id string, inducted string")
    got = baseball.career_summary(players, batting, pitching, salaries, hall).orderBy("player_id").collect()
    assert [tuple(r) for r in got] == [("a", "Ann Ace", 3, 3, 0.2, 2.0, 200, True), ("b", "Bat", 0, 0, None, None, 0, False)]


def test_earliest_arrivals(spark):
    """A longer trip may be earlier; a leg needs its gap; an improved arrival opens earlier legs."""
    legs = [("s", "a", 100, 500), ("s", "b", 100, 150), ("b", "a", 180, 200), ("b", "c", 179, 190),
            ("a", "d", 530, 600), ("a", "d", 230, 300), ("s", "e", 99, 110), ("d", "s", 400, 450), ("a", None, 600, 700)]
    legs = spark.createDataFrame(legs, "origin string, dest string, leaves long, arrives long")
    source = spark.createDataFrame([("s",)], "node string")
    got = graph.earliest_arrivals(legs, source, start=100).collect()
    assert {tuple(r) for r in got} == {("a", 200), ("b", 150), ("d", 300)}
    assert graph.earliest_arrivals(legs.limit(0), source, start=100).count() == 0


def test_latest_record_of_a_flight_wins(spark, tmp_path):
    def line(file, number, loaded, **change):
        return file, number, _line(None, _sound_row(**change)), datetime.datetime(2015, 1, loaded)

    lines = [line("ontime_a", 2, 1, price=1.0), line("ontime_a", 3, 1, price=2.0), line("ontime_a_resend", 2, 1, price=3.0),
             line("ontime_b", 2, 2, price=-1.0, origin_airport_id=-1), line("ontime_b", 3, 1, fl_num=11, price=4.0),
             line("ontime_0", 2, 2, fl_num=11, price=5.0)]
    lines = spark.createDataFrame(lines, "source_file string, line_number long, line string, loaded_at timestamp")
    lines.write.parquet(str(tmp_path / "flight_lines.parquet"))
    for _ in range(2):
        got = ingest.latest_flight_records(spark, str(tmp_path), str(tmp_path / "out")).orderBy("fl_num").collect()
        assert [(r.fl_num, r.source_file, r.line_number, r.price) for r in got] == [
            (10, "ontime_a_resend", 2, 3.0), (11, "ontime_0", 2, 5.0)]
    assert fare_jobs.carrier_mean_fare(spark, str(tmp_path / "out"), None).first()["mean_price"] == 4.0


def test_delivered_files_are_scored_against_a_truth_file(spark, tmp_path):
    """Short flights were late, long ones were not; the truth file knows one of three lines."""
    history = [_sound_row(distance=d, arr_delay=a, fl_num=k) for k in range(40) for d, a in ((100, 20.0), (2000, -5.0))]
    spark.createDataFrame([Row(**r) for r in history], FLIGHT_SCHEMA).write.parquet(str(tmp_path / "flights.parquet"))
    flights = [_sound_row(fl_num=1, distance=100), _sound_row(fl_num=2, distance=2000), _sound_row(fl_num=None, distance=2000)]
    lines = [("score_1", 1, '"ROW"'), *(("score_1", k, f"{k}," + _line(None, f)) for k, f in enumerate(flights, start=2)),
             ("score_1", 5, "1,2"), ("ontime_1", 2, _line(None, flights[0]))]
    lines = spark.createDataFrame(lines, "source_file string, line_number long, line string")
    lines.write.parquet(str(tmp_path / "lines"))
    (tmp_path / "truth.csv").write_text("1_2014-01-02_0800,TRUE\n1_2014-01-02_0800,FALSE\n9_2014-01-02_0800,FALSE\n")
    out = tmp_path / "out"
    got = delay_jobs.score_delivered_flights(spark, str(tmp_path), str(tmp_path / "lines"), str(tmp_path / "truth.csv"), str(out))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [
        ("score_1", 2, "1_2014-01-02_0800", True, True), ("score_1", 3, "2_2014-01-02_0800", False, None),
        ("score_1", 4, None, False, None)]
    written = [line for part in glob.glob(f"{out}/predictions/part-*") for line in open(part).read().splitlines()]
    assert sorted(written) == ["\tFALSE", "1_2014-01-02_0800\tTRUE", "2_2014-01-02_0800\tFALSE"]
    assert tuple(spark.read.parquet(f"{out}/accuracy").first()) == (1, 1.0)


def test_punctuality(spark):
    """A flown flight without a delay counts as a flight only; no arrivals give no share."""
    rows = [("A", 0, 15.0), ("A", 0, -5.0), ("A", 0, None), ("A", 1, 99.0), ("B", 1, None)]
    rows = [(c, 2015, 1, x, d) for c, x, d in rows]
    rows = spark.createDataFrame(rows, "carrier string, year int, month int, cancelled int, arr_delay double")
    got = flight_rows.punctuality(rows).orderBy("carrier").collect()
    assert [tuple(r) for r in got] == [("A", 2015, 1, 4, 1, 1, 50.0, 5.0), ("B", 2015, 1, 1, 1, 0, None, None)]
