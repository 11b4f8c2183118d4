"""Queries without reference SQL, checked against brute-force computations in
pandas and NumPy on the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np

from skyfold.plans import baseball, delay, fares, weather


def test_approx_median_rank_is_within_one_percent(spark, small_dir):
    prices = fares.sound(spark, small_dir).select("carrier", "price", "year").toPandas()
    active = set(prices.loc[prices.year == 2015, "carrier"])
    got = {r["carrier"]: (r["median_price"], r["n"])
           for r in fares.approx_carrier_median_fare(spark, small_dir).collect()}
    assert set(got) == active
    for carrier, (value, n) in got.items():
        p = prices.loc[prices.carrier == carrier, "price"].to_numpy()
        assert n == len(p) and value in set(p)
        k = math.ceil(n / 2)
        assert (p < value).sum() <= k - 1 + 0.01 * n
        assert (p <= value).sum() >= k - 0.01 * n


def test_approx_weather_cuts_are_within_one_percent(spark, small_dir):
    values = np.sort(weather.weather_clean(spark, small_dir).toPandas()["value"].to_numpy())
    n = len(values)
    rows = sorted(weather.approx_weather_range_buckets(spark, small_dir).collect())
    assert sum(r["n_rows"] for r in rows) == n
    his = [r["hi"] for r in rows][:-1]
    for i, cut in enumerate(his, start=1):
        target = math.ceil(i * n / 8)
        assert (values < cut).sum() <= target + 0.01 * n
        assert (values <= cut).sum() >= target - 0.01 * n


def test_player_team_years_lists_every_row_in_order(spark, small_dir):
    app = spark.read.parquet(f"{small_dir}/appearances.parquet").toPandas()
    got = {r["player_id"]: [(s["year"], s["team_id"]) for s in r["seasons"]]
           for r in baseball.player_team_years(spark, small_dir).collect()}
    want = {pid: sorted(zip(g.year, g.team_id)) for pid, g in app.groupby("player_id")}
    assert got == want


def test_least_squares_delay_model_reaches_the_minimum(spark, small_dir):
    pts = delay.history_points(spark, small_dir).select(*delay.X, "arr_delay").toPandas()
    x, y = pts[delay.X].to_numpy(), pts["arr_delay"].to_numpy()
    w = {r["feature"]: r["weight"] for r in delay.fit_delay_linear_model(spark, small_dir).collect()}
    got = np.array([w[f] for f in delay.delay.ROUTING_FEATURES])
    best = np.linalg.lstsq(x, y, rcond=None)[0]
    def mse(v):
        return np.mean((x @ v - y) ** 2)

    assert mse(got) <= mse(best) * (1 + 1e-6)


def test_forest_beats_majority_minus_one_percent(spark, small_dir):
    child = spark.newSession()
    cells = {(r["actual"], r["predicted"]): r["n"]
             for r in delay.delay_classifier_evaluation(child, small_dir).collect()}
    total = sum(cells.values())
    accuracy = sum(v for (a, p), v in cells.items() if a == p) / total
    positives = sum(v for (a, _), v in cells.items() if a) / total
    assert accuracy >= max(positives, 1 - positives) - 0.01
