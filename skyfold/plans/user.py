"""Jobs written with user functions: the missed-connection penalty as a
cogroup function, the selection median as a user reducer, and word count as
user map, combine and reduce functions."""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import routing, user
from skyfold.plans import routing as routing_plans
from skyfold.plans.fares import sound
from skyfold.plans.flight_sql import SOUND_FLIGHTS_SQL
from skyfold.session import run_dir
from skyfold.sources.tables import read_table

CANDIDATE_SCHEMA = ("year int, month int, day int, origin string, dest string, "
                    "carrier_code string, flight1 int, flight2 int, duration double, "
                    "penalised boolean")


def penalise_request(candidates: pd.DataFrame, misses: pd.DataFrame, penalty: float = 100.0
                     ) -> pd.DataFrame:
    """User function: one request's candidates and known misses in, penalised candidates out."""
    cols = [c.split()[0] for c in CANDIDATE_SCHEMA.split(", ")]
    if candidates.empty:
        return pd.DataFrame(columns=cols)
    known = {(min(a, b), max(a, b)) for a, b in zip(misses["flight1"], misses["flight2"])}
    flagged = [(min(a, b), max(a, b)) in known
               for a, b in zip(candidates["flight1"], candidates["flight2"])]
    out = candidates.copy()
    out["penalised"] = flagged
    out["duration"] = out["duration"] + out["penalised"].astype(float) * penalty
    return out[cols]


def user_cogroup_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request candidates penalised by a user function that sees a request's
    candidates and its known misses together."""
    requests = read_table(spark, data_dir, "route_requests")
    misses = read_table(spark, data_dir, "known_misses").select(
        *routing.REQUEST_KEYS, "flight1", "flight2")
    candidates = routing.match_requests(requests,
                                        routing_plans.itineraries(spark, data_dir, requests))
    return user.cogroup_apply(candidates, misses, routing.REQUEST_KEYS, penalise_request,
                              CANDIDATE_SCHEMA)


USER_COGROUP_PENALTIES_SQL = routing_plans.ROUTE_REQUEST_CANDIDATES_SQL


def selection_median(prices: pd.DataFrame) -> float:
    """User reducer body: the value at rank ceil(n/2) of one carrier's fares,
    given as distinct ``price`` values with their counts ``c``."""
    ordered = prices.sort_values("price")
    n = int(ordered["c"].sum())
    k = math.ceil(n / 2)
    reached = ordered["c"].cumsum() >= k
    return float(ordered.loc[reached.idxmax(), "price"])


def _median_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
    rows = [(carrier, selection_median(group), int(group["c"].sum()))
            for carrier, group in chunk.groupby("carrier", dropna=False, sort=False)]
    return pd.DataFrame(rows, columns=["carrier", "median_price", "n"])


def _count_values(batch: pd.DataFrame) -> pd.DataFrame:
    return (batch.groupby(["carrier", "price"], dropna=False, sort=False)["c"].sum()
            .reset_index())


def user_reducer_fast_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selection median fare per carrier through a user reducer.

    The reducer sees every fare of its carrier, as distinct values with counts:
    a combine step counts equal fares within each batch before the shuffle, so a
    carrier holding most of the rows still costs memory bounded by its distinct fares.
    """
    rows = sound(spark, data_dir).select("carrier", "price", F.lit(1).cast("bigint").alias("c"))
    return user.combine_reduce(rows, ["carrier"], _count_values, _median_chunk,
                               "carrier string, median_price double, n bigint")


USER_REDUCER_FAST_MEDIAN_SQL = f"""
SELECT carrier, quantile_disc(price, 0.5) AS median_price, CAST(count(*) AS BIGINT) AS n
FROM ({SOUND_FLIGHTS_SQL}) s GROUP BY carrier
"""

_WHITESPACE = "[ \t\n\r\f\v]+"


def _map_setup():
    return re.compile(_WHITESPACE)


def map_words(lines: pd.DataFrame, pattern) -> pd.DataFrame:
    """User map: each line to ``(word, 1)`` pairs by the whitespace rule; words unaltered."""
    # A line end is white space too, so the lines of a batch can be split in one go.
    words = [word for word in pattern.split("\n".join(lines["line"].dropna())) if word]
    return pd.DataFrame({"word": pd.Series(words, dtype=object), "n": 1})


def sum_counts(pairs: pd.DataFrame) -> pd.DataFrame:
    """User combine and reduce: add the counts of equal words."""
    return pairs.groupby("word", sort=False)["n"].sum().reset_index()


def user_map_reduce_word_count(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Word count through user map, combine and reduce functions; writes the counts
    and reports map input and output record counters gathered in the same pass."""
    path = run_dir(spark, "user_map_reduce_word_count", out_dir)
    docs = read_table(spark, data_dir, "documents")
    lines = docs.select(F.explode(F.split("text", "\n", -1)).alias("line"))
    lines, map_in = user.with_counters(lines, "map_input", records=user.count_rows())
    pairs = user.flat_map_rows(lines, map_words, "word string, n bigint", setup=_map_setup, combine=sum_counts)
    # Equal pairs of a batch are one row by now; their counts add up to the pairs that were mapped.
    pairs, map_out = user.with_counters(pairs, "map_output", records=F.coalesce(F.sum("n"), F.lit(0)))
    counts = user.combine_reduce(pairs, ["word"], sum_counts, sum_counts, "word string, n bigint")
    counts.write.mode("overwrite").parquet(path)
    counters = {"map_input_records": map_in.get["records"],
                "map_output_records": map_out.get["records"]}
    spark.createDataFrame([counters]).write.mode("overwrite").json(f"{path}_counters")
    print(counters)
    return spark.read.parquet(path)


USER_MAP_REDUCE_WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f\\x0B]+')) AS word FROM documents) t
WHERE word <> '' GROUP BY word
"""
