"""Jobs started from the command line on text files. All rows are made up for the tests."""

from __future__ import annotations


import pytest

from skyfold.__main__ import main
from skyfold.plans import delay


def _write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_baseball_job_on_csv_files(spark, tmp_path):
    batting = _write(tmp_path / "Batting.csv", [
        "playerID,yearID,stint,teamID,lgID,G,AB,R,H,2B,3B,HR,RBI,SB,CS,BB,SO", "ann,2009,1,XYZ,NL,10,40,1,9,1,0,4,5,0,0,1,2",
        "bob,2009,1,XYZ,NL,10,40,1,9,1,0,,5,0,0,1,2"])
    salaries = _write(tmp_path / "Salaries.csv", ["yearID,teamID,lgID,playerID,salary", "2009,XYZ,NL,ann,1000", "2009,XYZ,NL,bob,7"])
    out = str(tmp_path / "out")
    main(["baseball.salary_per_home_run", "unused", out, "--text", f"batting={batting}", "--text", f"salaries={salaries}"])
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == [("ann", 2009, 250.0), ("bob", 2009, None)]


def test_weather_job_on_raw_files(spark, tmp_path):
    header = "Wban Number, YearMonthDay, Time, Station Type, " + ", ".join(f"c{k}" for k in range(16)) + ", Wind Speed"
    _write(tmp_path / "raw" / "200001hourly.txt", [header] + [f"0300{k},20000101,0{k}54,AO2," + "-," * 16 + f"{k}.5" for k in range(1, 4)])
    out = str(tmp_path / "out")
    main(["weather.weather_top_ten", "unused", out, "--text", f"weather_obs={tmp_path / 'raw'}", "--set", "measure=wind_speed", "--set", "k=2"])
    assert [(r["rank"], r["wban"], r["value"]) for r in sorted(spark.read.parquet(out).collect())] == [(1, "03003", 3.5), (2, "03002", 2.5)]


def test_route_planner_on_text_requests(spark, tiny_dir, tmp_path):
    requests = [r for r in spark.read.parquet(f"{tiny_dir}/route_requests.parquet").collect()]
    misses = [r for r in spark.read.parquet(f"{tiny_dir}/known_misses.parquet").collect()]
    text = [_write(tmp_path / f"{k}.csv", [",".join(map(str, r)) for r in rows]) for k, rows in enumerate((requests, misses))]
    main(["routing.route_planner", tiny_dir, str(tmp_path / "text"), "--text", f"route_requests={text[0]}", "--text", f"known_misses={text[1]}"])
    main(["routing.route_planner", tiny_dir, str(tmp_path / "tables")])
    got, want = (sorted(map(repr, spark.read.parquet(str(tmp_path / k / "best")).collect())) for k in ("text", "tables"))
    assert got == want


def test_delivered_files_are_scored_from_text(spark, tiny_dir, tmp_path, monkeypatch):
    train = delay.delay.train_forest
    monkeypatch.setattr(delay.delay, "train_forest", lambda rows: train(rows, trees=3))
    lines = spark.read.parquet(f"{tiny_dir}/flight_lines.parquet").filter("source_file LIKE 'score_%'").orderBy("line_number").collect()
    for name in {r["source_file"] for r in lines}:
        _write(tmp_path / "delivered" / name, [r["line"] for r in lines if r["source_file"] == name])
    truth = _write(tmp_path / "truth.csv", ["nothing,TRUE"])
    main(["delay.score_delivered_flights", tiny_dir, str(tmp_path / "out"), "--text", f"flight_lines={tmp_path / 'delivered'}", "--set", f"truth_path={truth}"])
    scored = spark.read.parquet(str(tmp_path / "out" / "scored"))
    assert 0 < scored.count() < len(lines)
    known = {(r["source_file"], r["line_number"]) for r in lines}
    assert {(r["source_file"], r["line_number"]) for r in scored.collect()} <= known


def test_unknown_arguments_and_tables_are_refused(spark, tmp_path):
    with pytest.raises(SystemExit, match="measure"):
        main(["weather.weather_top_ten", "unused", str(tmp_path), "--set", "colour=red"])
    with pytest.raises(ValueError, match="no text form"):
        main(["weather.weather_top_ten", "unused", str(tmp_path), "--text", "planets=x"])


def test_the_forest_is_trained_by_all_cores(spark):
    rows = spark.range(300).coalesce(1).selectExpr(
        *(f"CAST(id % {k} AS DOUBLE) AS {c}" for k, c in zip((7, 5, 3, 11), delay.delay.CLASSIFIER_FEATURES)), "id % 7 > 3 AS label")
    seen = []
    tree = delay.delay.Pipeline.fit
    delay.delay.Pipeline.fit = lambda self, data: seen.append(data.rdd.getNumPartitions()) or tree(self, data)
    try:
        delay.delay.train_forest(rows, trees=2)
    finally:
        delay.delay.Pipeline.fit = tree
    assert seen == [spark.sparkContext.defaultParallelism]
