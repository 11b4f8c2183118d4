"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language, most frequent first. A document gets
the language whose profile is nearest to its own by the out-of-place distance: the sum, over
the document's n-grams, of how far each stands from its place in the language's profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
_BINS = 1 << 16  # n-grams are numbered by hashing to so many bins
_SIZE = 400      # n-grams in a profile


@cache
def _letters() -> np.ndarray:
    """Whether a code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Bins of the 1-, 2- and 3-grams of the whole text and their counts; None without letters.

    Case is ignored, and what lies between two words counts as one boundary.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return None
    points = np.where(letter, points, 0)
    points = np.concatenate(([0], points[letter | np.concatenate(([True], letter[:-1]))], [0])).astype(np.uint32)
    a = points * np.uint32(0x9E3779B1)
    two = (a[:-1] ^ (a[1:] >> np.uint32(7))) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ (a[2:] >> np.uint32(11))) * np.uint32(0xC2B2AE35)
    grams = (np.concatenate((a[points > 0], two, three)) >> np.uint32(16)).astype(np.uint16)
    grams.sort(kind="stable")  # a radix sort for numbers this short
    starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[starts].astype(np.int64), np.diff(starts, append=len(grams))


def ranked(bins: np.ndarray, counts: np.ndarray, size: int = _SIZE) -> np.ndarray:
    """The ``size`` most frequent bins, most frequent first, ties by bin number."""
    return bins[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class Profiles:
    """Languages, and for each the place of every bin in its profile (``size`` if absent)."""

    languages: list[str]
    places: np.ndarray

    def nearest(self, bins: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """The nearest language and a score of 1 for equal profiles, 0 for disjoint ones."""
        own = ranked(bins, counts)
        distance = np.abs(self.places[:, own] - np.arange(len(own), dtype=np.int32)).sum(axis=1)
        best = int(distance.argmin())
        most = (_SIZE - np.arange(len(own))).sum()
        return self.languages[best], float(max(0.0, 1 - distance[best] / most))


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Count the n-grams of all ``docs`` per language and rank them.

    Rows with a null text or language, or without a letter, teach nothing. Only the profiles
    reach the driver: a fixed number of n-grams for each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(*batch.columns):
                if (found := gram_counts(text.as_py())) is not None:
                    own = totals.setdefault(lang.as_py(), np.zeros(_BINS, dtype=np.int64))
                    own[found[0]] += found[1]
        for lang, counts in totals.items():
            bins = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(bins)), pa.array(bins, pa.int32()), pa.array(counts[bins], pa.int64())],
                names=["lang", "gram", "n"])

    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    totals = known.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = totals.withColumn("place", place - 1).filter(F.col("place") < _SIZE).collect()
    languages = sorted({r["lang"] for r in rows})
    places = np.full((len(languages), _BINS), _SIZE, dtype=np.int32)
    for r in rows:
        places[languages.index(r["lang"]), r["gram"]] = r["place"]
    return Profiles(languages, places)


def identify_language(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row.

    A null text, one without any letter, and every text if no language was learned, get
    ``und`` and 0. Columns of ``docs`` with the names of the added ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    model = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        found = []
        for text in texts:
            own = None if text is None else gram_counts(text)
            found.append(model.value.nearest(*own) if own and model.value.languages else (UNKNOWN, 0.0))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return (docs.withColumn("_found", predict(F.col(text_col)))
            .select(*(F.col(f"`{c}`") for c in docs.columns), "_found.lang_pred", "_found.score"))
