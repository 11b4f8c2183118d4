"""Word statistics over a column of text.

Tokens are exploded per row and counted with ``groupBy``; partial aggregation
combines hot words map-side, so a word holding a third of all tokens costs no
more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.functions.tokens import initial_class, line_count, token_count, tokens


def tokenize(docs: DataFrame, text_col: str = "text", tokenizer: str = "whitespace",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``word, length, initial_class``."""
    return (docs.select(*keep, F.explode(tokens(text_col, tokenizer)).alias("word"))
            .select(*keep, "word", F.length("word").alias("length"),
                    initial_class("word").alias("initial_class")))


def word_count(docs: DataFrame, text_col: str = "text", tokenizer: str = "whitespace") -> DataFrame:
    """``word, n``: occurrences of each distinct word, case-sensitive."""
    words = docs.select(F.explode(tokens(text_col, tokenizer)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def lookup_words(counts: DataFrame, words: list[str]) -> DataFrame:
    """Exact, case-sensitive point lookup in a word-count table."""
    return counts.filter(F.col("word").isin(list(dict.fromkeys(words))))


def word_length_histogram(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``length, n``: token occurrences per length in code points."""
    words = docs.select(F.explode(tokens(text_col)).alias("word"))
    return words.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n"))


def median_word_length(histogram: DataFrame) -> DataFrame:
    """Smallest length whose running token count reaches ``ceil(N/2)``; no row when N is 0.

    The running count is a window over the histogram, whose size is the number
    of distinct lengths, not the number of tokens.
    """
    upto = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(0))
    running = (histogram.withColumn("cum", F.sum("n").over(upto))
               .withColumn("total", F.sum("n").over(everything)))
    return (running.filter(F.col("cum") >= ((F.col("total") + 1) / 2).cast("bigint"))
            .agg(F.min("length").alias("median_length"))
            .filter(F.col("median_length").isNotNull()))


def distinct_words_by_class(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``initial_class, n_words``: distinct words per initial class."""
    words = docs.select(F.explode(tokens(text_col)).alias("word")).distinct()
    return (words.groupBy(initial_class("word").alias("initial_class"))
            .agg(F.count(F.lit(1)).alias("n_words")))


def text_counts(docs: DataFrame, by: str = "source", text_col: str = "text") -> DataFrame:
    """``by, n_lines, n_tokens`` summed over the documents of each group."""
    return (docs.groupBy(by)
            .agg(F.sum(line_count(text_col)).cast("bigint").alias("n_lines"),
                 F.sum(token_count(text_col)).cast("bigint").alias("n_tokens")))


def bucket_counts(docs: DataFrame, id_col: str, n: int = 3, text_col: str = "text") -> DataFrame:
    """Deal every line to bucket ``id mod n`` (non-negative) and count lines per bucket."""
    return (docs.groupBy(F.pmod(F.col(id_col), F.lit(n)).cast("int").alias("bucket"))
            .agg(F.sum(line_count(text_col)).cast("bigint").alias("n_rows")))


def words_by_length_part(counts: DataFrame, parts: int = 10) -> DataFrame:
    """Add ``part = length mod parts`` to a word-count table."""
    return counts.withColumn("part", (F.length("word") % parts).cast("int"))
