"""Word statistics jobs over the ``documents`` table (``doc_id, text, source``).

``source`` stands for the input file a document came from; each document's text
is processed whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType

from skyfold.operators import text
from skyfold.plans.fares import _land, _schema
from skyfold.session import run_dir
from skyfold.sources.sinks import write_partitioned
from skyfold.sources.tables import read_table

DEFAULT_LOOKUP = ["the", "The", "and", "of", "data"]


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


_TOKENS_SQL = """
tokens AS (
  SELECT doc_id, source, w AS word FROM (
    SELECT doc_id, source, unnest(regexp_split_to_array(text, '{sep}')) AS w FROM documents) x
  WHERE w <> ''
)"""
_WS_SQL_PATTERN = "[ \\t\\n\\r\\f\\x0B]+"
_WS_TOKENS_SQL = _TOKENS_SQL.format(sep=_WS_SQL_PATTERN)


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of each whitespace-separated word; written as tab-separated parts."""
    path = run_dir(spark, "word_count", out_dir)
    counts = text.word_count(_docs(spark, data_dir))
    schema = _schema(("word", StringType()), ("n", LongType()))
    return _land(spark, counts, path, schema)


WORD_COUNT_SQL = f"WITH {_WS_TOKENS_SQL}\nSELECT word, CAST(count(*) AS BIGINT) AS n FROM tokens GROUP BY word"


def word_lookup(spark: SparkSession, data_dir: str, words: list[str] | None = None) -> DataFrame:
    """Counts of the listed words (exact, case-sensitive)."""
    counts = text.word_count(_docs(spark, data_dir))
    return text.lookup_words(counts, words or DEFAULT_LOOKUP)


WORD_LOOKUP_SQL = WORD_COUNT_SQL.replace(
    "FROM tokens GROUP BY word",
    "FROM tokens WHERE word IN ('the', 'The', 'and', 'of', 'data') GROUP BY word")


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences per length in code points."""
    return text.word_length_histogram(_docs(spark, data_dir))


WORD_LENGTH_HISTOGRAM_SQL = f"""WITH {_WS_TOKENS_SQL}
SELECT CAST(length(word) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS n
FROM tokens GROUP BY length(word)"""


def median_word_length(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lower median of all token lengths."""
    path = run_dir(spark, "median_word_length", out_dir)
    result = text.median_word_length(text.word_length_histogram(_docs(spark, data_dir)))
    return _land(spark, result, path, _schema(("median_length", IntegerType())))


MEDIAN_WORD_LENGTH_SQL = f"""WITH {_WS_TOKENS_SQL},
h AS (SELECT length(word) AS l, count(*) AS n FROM tokens GROUP BY length(word)),
c AS (SELECT l, sum(n) OVER (ORDER BY l) AS cum, sum(n) OVER () AS total FROM h)
SELECT CAST(min(l) AS INTEGER) AS median_length FROM c WHERE cum >= (total + 1) // 2
HAVING min(l) IS NOT NULL"""


def distinct_words_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words per initial class."""
    return text.distinct_words_by_class(_docs(spark, data_dir))


_CLASS_SQL = ("CASE WHEN regexp_matches(word, '^[a-z]') THEN 'a-z' "
              "WHEN regexp_matches(word, '^[A-Z]') THEN 'A-Z' ELSE 'other' END")

DISTINCT_WORDS_BY_CLASS_SQL = f"""WITH {_WS_TOKENS_SQL}
SELECT {_CLASS_SQL} AS initial_class, CAST(count(DISTINCT word) AS BIGINT) AS n_words
FROM tokens GROUP BY 1"""


def text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and tokens per source."""
    return text.text_counts(_docs(spark, data_dir))


TEXT_COUNTS_SQL = f"""
SELECT source,
  CAST(sum(coalesce(len(string_split(text, chr(10))), 0)) AS BIGINT) AS n_lines,
  CAST(sum(coalesce(len(list_filter(regexp_split_to_array(text, '{_WS_SQL_PATTERN}'), lambda x: x <> '')), 0)) AS BIGINT) AS n_tokens
FROM documents GROUP BY source"""


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer: str = "whitespace") -> DataFrame:
    """One row per token occurrence with its length and initial class."""
    return text.tokenize(_docs(spark, data_dir), tokenizer=tokenizer, keep=("doc_id",))


TOKENIZE_DOCUMENTS_SQL = f"""WITH {_WS_TOKENS_SQL}
SELECT doc_id, word, CAST(length(word) AS INTEGER) AS length, {_CLASS_SQL} AS initial_class
FROM tokens"""


def words_by_length_partition(spark: SparkSession, data_dir: str, parts: int = 10,
                              out_dir: str | None = None) -> DataFrame:
    """Word counts written to one folder per ``length mod parts``."""
    path = run_dir(spark, "words_by_length_partition", out_dir)
    counts = text.words_by_length_part(text.word_count(_docs(spark, data_dir)), parts)
    write_partitioned(counts, path, ["part"], fmt="parquet")
    return (spark.read.schema(counts.schema).option("basePath", path).parquet(path)
            .select("word", "n", "part"))


WORDS_BY_LENGTH_PARTITION_SQL = f"""WITH {_WS_TOKENS_SQL}
SELECT word, CAST(count(*) AS BIGINT) AS n, CAST(length(word) % 10 AS INTEGER) AS part
FROM tokens GROUP BY word"""


def line_bucket_counts(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Lines dealt into ``n`` buckets by document id."""
    return text.bucket_counts(_docs(spark, data_dir), "doc_id", n)


LINE_BUCKET_COUNTS_SQL = """
SELECT CAST(((doc_id % 3) + 3) % 3 AS INTEGER) AS bucket,
       CAST(sum(coalesce(len(string_split(text, chr(10))), 0)) AS BIGINT) AS n_rows
FROM documents GROUP BY 1"""
