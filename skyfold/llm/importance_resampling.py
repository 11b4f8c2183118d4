"""Choose documents that look like a target corpus, by importance resampling over hashed n-grams.

A text is brought to single spaces between its words. One regular expression with lookarounds at
the word boundaries then finds every n-gram where it stands, overlapping ones included, and the
checksum of its bytes is its bucket. How much commoner a bucket is in the target than in the
documents is its gain; a document's weight is the sum over its n-grams. Gumbel noise from a hash
of the document's id turns the highest scores into a weighted draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.llm.landing import landed
from skyfold.llm.ranking import ranked

# Letters of any language and digits make words; A-Z become lower case, all else is a separator.
_PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def ngram_pattern(n: int) -> regex.Pattern:
    """All runs of ``n`` words in a text with single spaces, for a search that allows overlaps."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (n - 1))


def buckets_of(text: bytes, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a whole UTF-8 text, and the bucket of every n-gram, repeats included."""
    words = text.translate(_PLAIN).split()
    plain = b" ".join(words)
    found = [crc32(m[0]) for p in patterns for m in p.finditer(plain, overlapped=True)]
    return len(words), (np.array(found, dtype=np.int64) % buckets).astype("<u4")


def scan(rows: DataFrame, key: list[str], text_col: str, ngrams: tuple[int, int], buckets: int) -> DataFrame:
    """``key, n_words, n_features, features`` per row, ``features`` being little-endian buckets."""
    kept = rows.select(*key, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text"))
    kinds = "".join(f"`{c}` {kept.schema[c].dataType.simpleString()}, " for c in key)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [ngram_pattern(n) for n in range(ngrams[0], ngrams[1] + 1)]
        for batch in batches:
            found = [buckets_of(t.as_py(), patterns, buckets) for t in batch.column(len(key))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([n for n, _ in found], pa.int64()),
                 pa.array([len(f) for _, f in found], pa.int64()), pa.array([f.tobytes() for _, f in found], pa.binary())],
                names=[*key, "n_words", "n_features", "features"])

    return kept.mapInArrow(find, f"{kinds}n_words long, n_features long, features binary")


def bucket_counts(scanned: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket. Tasks add up their own rows; one number per bucket comes back."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for features in batch.column(0):
                total += np.bincount(np.frombuffer(features.as_py(), dtype="<u4"), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in scanned.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gumbel_noise(key: Column, seed: int, scale: int = 1000) -> Column:
    """Whole-number Gumbel noise, the same for a key in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-scale * F.log(-F.log(even)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, ngrams: tuple[int, int] = (1, 1),
             buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weigh all ``docs`` by their likeness to the texts of ``target`` and draw ``percent`` of them.

    Returns ``id_col, n_features, weight, score, rank`` for every row: ``rank`` counts the drawn
    ones from the highest score on and is null for the others. Only documents of ``least_words``
    words or more are drawn; ties go to the smaller id. A null text has no words and weighs 0, and
    so does every text if the corpora are empty. Repeated rows are weighed and drawn one by one.
    A null id gets the noise of an empty one. Other columns don't matter.
    """
    own = landed(scan(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), ["id"], "text", ngrams, buckets), "features")
    s = bucket_counts(own, buckets)
    t = bucket_counts(scan(target, [], text_col, ngrams, buckets), buckets)
    ratio = (t + 1.0) * (s.sum() + buckets) / ((s + 1.0) * (t.sum() + buckets))
    gains = docs.sparkSession.sparkContext.broadcast(np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()]))

    @F.pandas_udf("long")
    def weigh(features: pd.Series) -> pd.Series:
        return pd.Series([gains.value[np.frombuffer(f, dtype="<u4")].sum() for f in features], dtype="int64")

    scored = landed(own.select("id", "n_words", "n_features", weigh("features").alias("weight"))
                    .withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)), "scores")
    drawable = scored.filter(F.col("n_words") >= least_words)
    drawn = percent * drawable.count() // 100
    placed = ranked(drawable, [F.desc("score"), F.asc("id")])
    rest = scored.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return (placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest)
            .select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank"))
