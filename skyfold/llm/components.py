"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.landing import landed

_PARTS = 64


def components(edges: DataFrame) -> DataFrame:
    """Components of the graph with the two columns of ``edges`` as its links.

    Returns ``node, root``: one row per node that has a link, ``root`` being the smallest node of
    its component. Rounds of the large-star and small-star steps pull all nodes towards their
    root until every component is a star; their number grows with the logarithm of the graph.
    Each round is a few joins on edges. The links of a node are dealt to ``_PARTS`` parts that are
    joined apart, so no task holds a component or all links of a node that has very many.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    edges = landed(edges.filter("node != root").distinct(), "edges")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        edges = _towards_smallest(both, F.col("root") > F.col("node"))
        edges = landed(_towards_smallest(edges, F.lit(True)), "edges")
    return edges.unionByName(edges.select(F.col("root").alias("node"), "root").distinct())


def _towards_smallest(edges: DataFrame, moved: F.col) -> DataFrame:
    """Link the neighbours ``moved`` picks, and the node itself, to the node's smallest neighbour."""
    edges = edges.withColumn("part", F.pmod(F.xxhash64("root"), F.lit(_PARTS)))
    parts = edges.groupBy("node", "part").agg(F.min("root").alias("root"))
    smallest = parts.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("smallest"),
                                         F.collect_list("part").alias("parts"))
    told = smallest.select("node", "smallest", F.explode("parts").alias("part"))
    linked = edges.join(told, ["node", "part"]).filter(moved).select(F.col("root").alias("node"), "smallest")
    return (linked.unionByName(smallest.drop("parts")).filter("node != smallest")
            .withColumnRenamed("smallest", "root").distinct())


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one link at most to a root that has none itself."""
    ends = edges.select(F.col("node"), F.lit(1).alias("out")).unionByName(
        edges.select(F.col("root").alias("node"), F.lit(0).alias("out")).distinct())
    tangled = ends.groupBy("node").agg(F.sum("out").alias("out"), F.count("*").alias("all"))
    return tangled.filter("out > 0 AND all > 1").isEmpty()
