"""Work is cut into tasks of bounded size, and rows are dropped as early as they can be."""

from __future__ import annotations

from pathlib import Path

import pandas as pd

from skyfold.operators import delay, search, user, validation
from skyfold.plans import user as user_jobs
from skyfold.sources import sinks
from skyfold.sources.flight_lines import FLIGHT_SCHEMA, LINES_SCHEMA
from skyfold.streaming import flights as stream


def test_forest_tasks_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(delay, "_ROWS_A_TASK", 5)
    rows = [(1.0, 2.0, 3.0, float(k), k % 2 == 0) for k in range(500)]
    train = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in delay.CLASSIFIER_FEATURES) + ", label boolean")
    dealt = delay._forest_rows(train)
    assert dealt.rdd.getNumPartitions() == 100
    assert dealt.count() == 500


def test_rows_of_a_folder_are_brought_together(spark, tmp_path):
    df = spark.createDataFrame([(k, k % 2) for k in range(400)], "v int, side int").repartition(8)
    path = sinks.write_partitioned(df, str(tmp_path / "p"), ["side"])
    assert spark.read.parquet(path).count() == 400
    assert all(len(list(Path(path, f"side={side}").glob("*.parquet"))) == 1 for side in (0, 1))


def test_rules_on_plain_columns_run_in_the_scan(spark, tmp_path):
    path = str(tmp_path / "flights")
    spark.createDataFrame([], FLIGHT_SCHEMA).write.parquet(path)
    for profile in validation.PROFILES:
        plan = validation.sound_flights(spark.read.parquet(path), profile)._jdf.queryExecution().optimizedPlan().toString()
        below = plan[plan.index("Generate"):]
        assert "isnotnull(origin_fips" in below, profile


def test_forest_reads_equal_flights_as_one_weighted_row(spark):
    rows = [(1.0, 2.0, 3.0, 4.0, k % 4 == 0) for k in range(400)] + [(1.0, 2.0, 3.0, 5.0, None)]
    train = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in delay.CLASSIFIER_FEATURES) + ", label boolean")
    assert sorted((r["label_num"], r["weight"]) for r in delay._forest_rows(train).collect()) == [(0.0, 300.0), (1.0, 100.0)]


def test_words_of_a_text_are_counted_without_an_exchange(spark, tmp_path):
    docs = spark.createDataFrame([(1, "b a B, a b"), (2, None), (3, "..."), (4, "c")], "doc_id long, text string")
    assert "Exchange" not in search.word_counts(docs)._jdf.queryExecution().executedPlan().toString()
    search.write_word_index(docs, str(tmp_path))
    words = spark.read.parquet(f"{tmp_path}/words").select("term", "doc_id", "length", "n").collect()
    assert sorted(map(tuple, words)) == [("a", 1, 5, 2), ("b", 1, 5, 3), ("c", 4, 1, 1)]
    assert spark.read.parquet(f"{tmp_path}/documents").collect() == [(2, 3.0)]


def test_small_streaming_state_has_few_parts(spark, tmp_path):
    landing, out, progress = (str(tmp_path / d) for d in ("landing", "out", "progress"))
    spark.createDataFrame([], LINES_SCHEMA).write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        stream.start_overdue_files(spark, landing, out, progress).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(list(Path(progress, "state", "0").glob("[0-9]*"))) == 8


def test_equal_words_of_a_batch_leave_the_map_as_one_row(spark):
    lines = spark.createDataFrame([("a b a",), ("a",), ("",), (None,)], "line string").coalesce(1)
    pairs = user.flat_map_rows(lines, user_jobs.map_words, "word string, n long", setup=user_jobs._map_setup,
                               combine=user_jobs.sum_counts)
    assert sorted(map(tuple, pairs.collect())) == [("a", 3), ("b", 1)]


def test_word_count_reports_every_line_and_pair(spark, tmp_path):
    texts = ["a b a\n\na", "a b a\n\na", "", None]
    spark.createDataFrame([(t,) for t in texts], "text string").write.parquet(f"{tmp_path}/documents.parquet")
    counts = user_jobs.user_map_reduce_word_count(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(map(tuple, counts.collect())) == [("a", 6), ("b", 2)]
    assert spark.read.json(f"{tmp_path}/out_counters").collect() == [(7, 8)]


def test_rows_are_not_combined_anew_with_every_batch():
    seen = []

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        seen.append(len(rows))
        return user_jobs.sum_counts(rows)

    batches = [pd.DataFrame({"word": [f"{i} {k}" for k in range(10)], "n": 1}) for i in range(100)]
    got = pd.concat(user._combine_task(iter(batches), add, held_rows=500))
    assert (len(got), got["n"].sum()) == (1000, 1000)
    assert sum(seen) <= 2100 and max(seen) <= 510
