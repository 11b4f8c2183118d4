"""Approximate nearest neighbours with a permutation index.

Every vector is described by its nearest pivots in order. Vectors that are near each other see
the pivots in nearly the same order, so candidates are ranked by the footrule distance, the sum
of the differences of places, before the exact measure decides. An inverted file holds, for
each pivot, its place in the order of every vector of an index block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.landing import landed


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The ``nearest`` pivots of each vector, nearest first, by angle."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest]


class PivotFile:
    """Inverted file of one block of vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, nearest: int):
        self.vectors, self.pivots, self.nearest = vectors, pivots, min(nearest, len(pivots))
        order = pivot_order(vectors, pivots, self.nearest)
        self.places = np.full((len(pivots), len(vectors)), self.nearest, dtype=np.int16)
        self.places[order.T, np.arange(len(vectors))] = np.arange(self.nearest, dtype=np.int16)[:, None]

    def search(self, query: np.ndarray, k: int, candidates: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``k`` best of the nearest ``candidates``."""
        order = pivot_order(query[None], self.pivots, self.nearest)[0]
        rows = np.arange(len(self.vectors))
        if candidates < len(rows):
            away = np.zeros(len(rows), dtype=np.int32)
            for place, pivot in enumerate(order):
                away += np.abs(self.places[pivot] - np.int16(place))
            rows = np.argpartition(away, candidates - 1)[:candidates]
        scores = (self.vectors[rows] * query).sum(axis=1)
        best = np.argsort(-scores, kind="stable")[:k]
        return rows[best], scores[best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = 128,
                       nearest: int = 96, share: float = 0.25, per_neighbour: int = 16,
                       block_rows: int = 8192, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` picks, its ``k`` nearest other rows by inner product.

    Returns ``query_id, rank, vec_id, score``, ties going to the smaller id. All rows are indexed.
    Of every block, the candidates compared exactly are ``share`` of its rows and ``per_neighbour``
    more for each neighbour sought; with a ``share`` of 1 the search is exact. Pivots are a fixed
    number of vectors drawn by hash. Vectors that are null or zero, hold null or non-finite
    values, or have no id take no part, nor do those of another length than most vectors. An id
    that occurs several times counts once, with its smallest vector. Equal vectors are compared
    once, and the smallest ``k + 1`` ids speak for them.
    """
    usable = F.forall("v", lambda x: F.abs(x) < float("inf")) & F.exists("v", lambda x: x != 0)
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), is_query.alias("asked"))
            .filter(F.col("id").isNotNull() & F.coalesce(usable, F.lit(False)))
            .groupBy("id").agg(F.min("v").alias("v"), F.max("asked").alias("asked")))
    lengths = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = landed(rows.filter(F.size("v") == (lengths["length"] if lengths else 0)), "vectors")

    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    index = (rows.withColumn("copy", copy).filter(F.col("copy") <= k + 1)
             .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    index = landed(index, "distinct-vectors")
    asked = landed(rows.filter("asked").select("v").distinct().withColumn("q", F.monotonically_increasing_id()), "queries")
    drawn = np.array([r["v"] for r in index.orderBy(F.xxhash64("v"), "v").limit(pivots).select("v").collect()])

    # Blocks of the index meet blocks of queries, so a task holds one block of either.
    blocks = max(1, math.ceil(index.count() / block_rows))
    query_blocks = max(1, math.ceil(asked.count() / block_rows))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = {"q": [], "id": [], "score": []}
        if len(own) and len(queries):
            own = own.sort_values("ids", key=lambda ids: ids.str[0])
            ids = own["ids"].tolist()
            file = PivotFile(np.stack(own["v"]).astype(np.float64), drawn, nearest)
            candidates = math.ceil(share * len(own)) + per_neighbour * k
            for q, query in zip(queries["q"], queries["v"]):
                hits = [(-score, i) for row, score in zip(*file.search(query.astype(np.float64), k + 1, candidates))
                        for i in ids[row]]
                for score, i in sorted(hits)[:k + 1]:
                    found["q"].append(q)
                    found["id"].append(i)
                    found["score"].append(-score)
        return pd.DataFrame(found)

    keys = ["block", "query_block"]
    spread = index.withColumn("block", F.pmod(F.xxhash64("v"), F.lit(blocks)).cast("int")).withColumn("query_block", every(query_blocks))
    sought = asked.withColumn("query_block", F.pmod("q", F.lit(query_blocks)).cast("int")).withColumn("block", every(blocks))
    hits = spread.groupBy(keys).cogroup(sought.groupBy(keys)).applyInPandas(search, "q long, id long, score double")

    nearest_first = [F.desc("score"), F.col("id")]
    hits = (hits.withColumn("rank", F.row_number().over(Window.partitionBy("q").orderBy(nearest_first)))
            .filter(F.col("rank") <= k + 1).drop("rank"))
    named = rows.filter("asked").join(asked, "v").select(F.col("id").alias("query_id"), "q")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(nearest_first))
    return (named.join(hits, "q").filter("id != query_id").withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
