"""Ranked text search on a stored word index.

The index is a table with one row per word and document, ordered by word, so a search reads only
the row groups that can hold its words. A word that most documents have spreads over many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_SATURATION, _LENGTH_PART = 1.2, 0.75
_TERM = "[\\p{L}\\p{M}\\p{Nd}]+"


def terms(text: Column) -> Column:
    """Lower-cased runs of letters, combining marks and decimal digits, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(_TERM), F.lit(0)), F.lower)


def _last_places(ordered: str) -> Column:
    """Places (from 1) in a sorted array at which the next element differs."""
    after = F.slice(ordered, 2, F.size(ordered))
    changes = F.zip_with(F.col(ordered), after, lambda a, b: ~a.eqNullSafe(b))
    return F.filter(F.transform(changes, lambda c, k: F.when(c, k + 1)), lambda k: k.isNotNull())


def word_counts(docs: DataFrame) -> DataFrame:
    """``term, row, doc_id, length, n`` of every term in every document."""
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.array_sort(terms(F.col("text"))).alias("terms"))
    # In the sorted terms each one's repeats stand together, so a text's counts need no exchange.
    counted = found.select("row", "doc_id", F.size("terms").alias("length"), "terms", _last_places("terms").alias("ends"))
    return (counted.select("row", "doc_id", "length", "terms", "ends", F.posexplode("ends").alias("k", "end"))
            .select(F.get("terms", F.col("end") - 1).alias("term"), "row", "doc_id", "length",
                    (F.col("end") - F.coalesce(F.get("ends", F.col("k") - 1), F.lit(0))).cast("long").alias("n")))


def write_word_index(docs: DataFrame, path: str) -> None:
    """Index ``doc_id, text`` under ``path``: ``words`` (``term, row, doc_id, n, length``) and ``documents``.

    ``n`` counts the term in the document, ``length`` all its terms. A document without terms is
    left out; a repeated ``doc_id`` is a document of its own, told apart by ``row``.
    """
    (word_counts(docs).repartitionByRange("term", "row").sortWithinPartitions("term", "row")
     .write.mode("overwrite").parquet(f"{path}/words"))
    # Each document's length is the sum of its counts, so the mean needs no grouping by document.
    having = docs.agg(F.count_if(F.col("text").rlike(_TERM)).alias("documents"))
    total = docs.sparkSession.read.parquet(f"{path}/words").agg(F.sum("n").alias("terms"))
    (having.crossJoin(total).select("documents", F.try_divide("terms", "documents").alias("mean_length"))
     .write.mode("overwrite").parquet(f"{path}/documents"))


def search_index(spark: SparkSession, path: str, searches: list[str], top: int = 10) -> DataFrame:
    """``search, rank, doc_id, score``: the ``top`` documents that match each search text best.

    Rare terms count for more, repeats of a term for less and less, and long documents need more
    of them (BM25). Case and order of a search's words don't matter, nor do repeated searches.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(terms(F.col("search")))).alias("term"))
    wanted = sorted({r["term"] for r in asked.collect()})  # as few as the searches have words
    words = spark.read.parquet(f"{path}/words").filter(F.col("term").isin(wanted))
    total = spark.read.parquet(f"{path}/documents").first()
    known = words.groupBy("term").agg(F.count("*").alias("having"))
    rarity = F.log(1 + (total["documents"] - F.col("having") + 0.5) / (F.col("having") + 0.5))
    length = 1 - _LENGTH_PART + _LENGTH_PART * F.col("length") / (total["mean_length"] or 1.0)
    weight = F.col("rarity") * F.col("n") * (_SATURATION + 1) / (F.col("n") + _SATURATION * length)
    weights = asked.join(known, "term").select("search", "term", rarity.alias("rarity"))
    scored = (words.join(weights, "term").groupBy("search", "row", "doc_id")
              .agg(F.round(F.sum(weight), 6).alias("score")))
    place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "doc_id", "row"))
    return (scored.withColumn("rank", place).filter(F.col("rank") <= top)
            .select("search", "rank", "doc_id", "score"))
