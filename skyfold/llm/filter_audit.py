"""How text filters interact: what each one removes, wherever it stands in the chain.

Every document fails some set of filters, its mask. Per part of the corpus, a decision diagram
holds the masks: one level per filter, two ways down for passing and failing, and on every node
how many documents get there. The first step of an order removes what fails at the root, the
next one what fails on the node below, and so on down the way on which all is passed. Swapping
two neighbouring levels gives the next order, so all orders follow from one diagram.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.llm.landing import landed

_SPACE = "[\\x20\\x09-\\x0D]+"
_MEASURES = ["n", "good", "toxic"]


def quality_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails: A too few words, B too many repeated words, C too many capitals, D markup signs."""
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))
    return {"A": F.size(words) < 100, "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * capitals > 10 * F.length(text), "D": text.rlike("[#$%&*|]")}


@dataclass(frozen=True)
class Node:
    """A set of documents, split by the filter of its level."""
    weight: np.ndarray  # documents, good ones, toxic ones
    passing: Node | None = None
    failing: Node | None = None


def diagram(weights: dict[int, np.ndarray], filters: int, level: int = 0, mask: int = 0) -> Node:
    """The diagram of ``weights`` by mask; bit ``i`` of a mask says that filter ``i`` fails."""
    if level == filters:
        return Node(weights.get(mask, np.zeros(len(_MEASURES), dtype=np.int64)))
    return _node(diagram(weights, filters, level + 1, mask), diagram(weights, filters, level + 1, mask | 1 << level))


def _node(passing: Node, failing: Node) -> Node:
    return Node(passing.weight + failing.weight, passing, failing)


def swapped(node: Node, level: int) -> Node:
    """The same documents with levels ``level`` and ``level + 1`` exchanged."""
    if level:
        return Node(node.weight, swapped(node.passing, level - 1), swapped(node.failing, level - 1))
    return _node(_node(node.passing.passing, node.failing.passing), _node(node.passing.failing, node.failing.failing))


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels to exchange with the next, one after another, to see every order of ``n`` filters once."""
    if n < 2:
        return
    down = True
    for inner in [*neighbour_swaps(n - 1), None]:
        # The last filter walks through the order of the others, which then changes once.
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if inner is not None:
            yield inner + down
        down = not down


def audit_part(weights: dict[int, np.ndarray], names: list[str]) -> pd.DataFrame:
    """One row per order and step of the filters ``names``."""
    root, order, rows = diagram(weights, len(names)), list(range(len(names))), []
    failing = [sum((w for m, w in weights.items() if m >> i & 1), np.zeros(len(_MEASURES), dtype=np.int64))[0] for i in range(len(names))]
    for swap in [None, *neighbour_swaps(len(names))]:
        if swap is not None:
            root = swapped(root, swap)
            order[swap], order[swap + 1] = order[swap + 1], order[swap]
        node = root
        for step, i in enumerate(order, start=1):
            removed, good, toxic = node.failing.weight.tolist()
            node = node.passing
            alone = weights[1 << i][0] if 1 << i in weights else 0
            rows.append(("".join(names[j] for j in order), step, names[i], node.weight[0], removed, failing[i] - removed, alone, good, toxic))
    found = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    found["shapley"] = found.groupby("filter")["removed"].transform("sum")
    return found


def audit_filters(docs: DataFrame, labels: DataFrame, part: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Audit :func:`quality_filters` and E, which fails copies of a text with a smaller id, in all orders.

    Returns ``part, filter_order, step, filter`` and, for that step, the documents kept and
    removed, those that fail its filter but were removed before (``redundant``), those that fail no
    other one (``unique_fails``), the good and toxic ones lost, and ``shapley``: what the filter
    removes, summed over all orders. A null text counts as empty, a null ``part`` as an empty text.
    ``labels`` has ``doc_id, quality, toxic``; a document is good or toxic if any of its labels says
    so. Rows without an id come after all others. Rows that repeat an id and text are no copies of
    each other. Texts are the same if their SHA-256 is. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    checks = quality_filters(text)
    names = [*checks, "E"]
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(checks.values())), F.lit(0))
    own = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"))
    rows = docs.select(own.alias("own"), F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"),
                       F.unhex(F.sha2(text.cast("binary"), 256)).alias("same"))
    rows = landed(rows, "masks")
    said = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(
        *(F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    # Only the first of each text passes E. Its own id is part of the key, so copies don't gather.
    first = rows.groupBy("same").agg(F.min("own").alias("own")).withColumn("first", F.lit(True))
    judged = (rows.join(first, ["same", "own"], "left").join(said, F.col("own.id") == F.col("_labelled"), "left")
              .withColumn("mask", F.col("mask") + F.when(F.col("first"), 0).otherwise(1 << len(checks))))
    counts = judged.groupBy("part", "mask").agg(F.count("*").alias("n"), *(
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("good", "toxic")))

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        found = audit_part(dict(zip(group["mask"], group[_MEASURES].to_numpy(np.int64))), names)
        found.insert(0, "part", group["part"].iloc[0])
        return found

    # A group has one row per mask, 32 at most.
    return counts.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
               "unique_fails long, good_lost long, toxic_lost long, shapley long")
