"""Exact search for the largest inner products with two cover trees.

Queries and data are both indexed: a node has one of its vectors as centre, covers the others
within a radius, and its children halve that radius. The inner product of any query of one node
with any vector of another is at most that of the centres plus what the radii allow. A pair of
nodes is passed over once this bound is below the worst of the best scores that each query of
the group has found so far. Nothing that could still count is left out, so results are exact.

A set that half its radius would break into very many children has no structure to use. It stays
a leaf, and leaves are compared by one matrix product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.landing import landed

_LEAF = 64


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray, centre: int | None = None) -> Node:
    """The tree over ``rows`` of ``vectors``; a given ``centre`` is one of the rows."""
    own = vectors[rows]
    centre = int(rows[0]) if centre is None else centre
    away = np.linalg.norm(own - vectors[centre], axis=1)
    node = Node(rows, vectors[centre], float(away.max()), float(np.linalg.norm(vectors[centre])))
    if len(rows) <= _LEAF or node.radius == 0:
        return node
    # Each child covers half the radius around a vector that no earlier child covers.
    left, pick, parts = np.arange(len(rows)), int(np.argmin(away)), []
    while len(left):
        if len(parts) > 8 + len(rows) // 32:
            return node
        near = np.linalg.norm(own[left] - own[pick], axis=1) <= node.radius / 2
        parts.append((rows[left[near]], int(rows[pick])))
        left = left[~near]
        pick = left[0] if len(left) else pick
    node.children = [cover_tree(vectors, part, middle) for part, middle in parts]
    return node


class Best:
    """The ``k`` best rows of each query so far. Of equal scores, the smaller row counts."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.rows = [np.zeros(0, dtype=np.int64) for _ in range(queries)]
        self.scores = [np.zeros(0, dtype=np.int64) for _ in range(queries)]
        self.worst = np.full(queries, -np.inf)

    def add(self, query: int, rows: np.ndarray, scores: np.ndarray) -> None:
        if len(rows) > self.k:  # only what reaches the k-th score can stay
            keep = scores >= np.partition(scores, -self.k)[-self.k]
            rows, scores = rows[keep], scores[keep]
        rows, scores = np.concatenate((self.rows[query], rows)), np.concatenate((self.scores[query], scores))
        order = np.lexsort((rows, -scores))[:self.k]
        self.rows[query], self.scores[query] = rows[order], scores[order]
        if len(order) == self.k:
            self.worst[query] = scores[order[-1]]


def search(queries: np.ndarray, vectors: np.ndarray, k: int) -> Best:
    """The ``k`` rows of ``vectors`` (whole numbers) with the largest inner product for each query."""
    best = Best(len(queries), k)
    floats = [x.astype(np.float64) for x in (queries, vectors)]
    # Sums of whole numbers are exact in floating point up to 2 ** 53, and much faster.
    largest = [np.abs(x).max(initial=0) for x in floats]
    exact = floats if largest[0] * largest[1] * queries.shape[1] < 2 ** 53 else [queries, vectors]

    def bound(q: Node, x: Node) -> float:
        most = float(q.centre @ x.centre) + q.radius * x.norm + x.radius * q.norm + q.radius * x.radius
        return most + 1 + 1e-9 * (q.norm + q.radius) * (x.norm + x.radius)  # room for rounding

    waiting = [(math.inf, cover_tree(floats[0], np.arange(len(queries))), cover_tree(floats[1], np.arange(len(vectors))))]
    while waiting:
        most, q, x = waiting.pop()
        if most < best.worst[q.rows].min():
            continue
        if not q.children and not x.children:
            scores = (exact[0][q.rows] @ exact[1][x.rows].T).astype(np.int64)
            for query, own in zip(q.rows, scores):
                hit = own >= best.worst[query]
                if hit.any():
                    best.add(query, x.rows[hit], own[hit])
            continue
        # The wider node is split. The pair with the largest bound comes next, as it raises the bar.
        split = x.children and (not q.children or x.radius >= q.radius)
        pairs = [(q, c) for c in x.children] if split else [(c, x) for c in q.children]
        waiting += sorted(((bound(*p), *p) for p in pairs), key=lambda p: p[0])
    return best


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, block_rows: int = 16_384,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` picks, the ``k`` other rows with the largest inner product.

    Components count as ``floor(scale * x)``, so scores are whole numbers; they are exact while they
    fit 63 bits. Returns ``query_id, rank, vec_id, score``, ties going to the smaller id. Vectors
    that are null or empty, hold null or non-finite values, or have no id take no part, nor do those
    of another length than most. An id that occurs several times counts once, with its smallest
    vector. Equal vectors are compared once, and the smallest ``k + 1`` ids speak for them. Every
    block of queries meets every block of vectors; a task holds one of each.
    """
    whole = F.transform("v", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("v", lambda x: F.abs(x) < float("inf"))  # also false for NaN, null for null
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), is_query.alias("asked"))
            .filter(F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("v") > 0))
            .select("id", whole.alias("v"), F.coalesce("asked", F.lit(False)).alias("asked"))
            .groupBy("id").agg(F.min("v").alias("v"), F.max("asked").alias("asked")))
    rows = landed(rows, "whole-vectors")
    usual = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.filter(F.size("v") == (usual["length"] if usual else 0))

    copy = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    index = landed(rows.select("id", "v").withColumn("copy", copy).filter(F.col("copy") <= k + 1)
                   .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")
    asked = landed(rows.filter("asked").select("v").distinct().withColumn("q", F.monotonically_increasing_id()), "queries")
    blocks, query_blocks = (max(1, math.ceil(t.count() / block_rows)) for t in (index, asked))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def compare(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(queries):
            own = own.sort_values("ids", key=lambda ids: ids.str[0])  # smaller rows have smaller ids
            ids = own["ids"].tolist()
            best = search(np.stack(queries["v"]), np.stack(own["v"]), k + 1)
            for q, hits, scores in zip(queries["q"], best.rows, best.scores):
                named = sorted((-s, i) for row, s in zip(hits.tolist(), scores.tolist()) for i in ids[row])
                found += [(q, i, -s) for s, i in named[:k + 1]]
        return pd.DataFrame(found, columns=["q", "id", "score"])

    keys = ["block", "query_block"]
    spread = index.withColumn("block", F.pmod(F.xxhash64("v"), F.lit(blocks)).cast("int")).withColumn("query_block", every(query_blocks))
    sought = asked.withColumn("query_block", F.pmod("q", F.lit(query_blocks)).cast("int")).withColumn("block", every(blocks))
    id_type = rows.schema["id"].dataType.simpleString()
    hits = spread.groupBy(keys).cogroup(sought.groupBy(keys)).applyInPandas(compare, f"q long, id {id_type}, score long")

    order = [F.desc("score"), F.col("id")]
    hits = (hits.withColumn("rank", F.row_number().over(Window.partitionBy("q").orderBy(order)))
            .filter(F.col("rank") <= k + 1).drop("rank"))
    named = rows.filter("asked").join(asked, "v").select(F.col("id").alias("query_id"), "q")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(order))
    return (named.join(hits, "q").filter("id != query_id").withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
