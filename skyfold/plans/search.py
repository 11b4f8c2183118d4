"""Text search over the ``documents`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators import search
from skyfold.session import run_dir
from skyfold.sources.tables import read_table

SEARCHES = ("with this from", "la les des", "Token")


def document_search(spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES, top: int = 10,
                    out_dir: str | None = None) -> DataFrame:
    """The documents that best match each search text, answered from a word index in ``out_dir``.

    ``skyfold.operators.search.search_index`` answers further searches from the same folder.
    """
    path = run_dir(spark, "document_search", out_dir)
    search.write_word_index(read_table(spark, data_dir, "documents"), path)
    return search.search_index(spark, path, list(searches), top)


DOCUMENT_SEARCH_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS row, doc_id,
                  list_transform(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}]+'), lambda x: lower(x)) AS terms FROM documents),
w AS (SELECT row, doc_id, len(terms) AS length, unnest(terms) AS term FROM d),
t AS (SELECT count(DISTINCT row) AS n, (SELECT avg(len(terms)) FROM d WHERE len(terms) > 0) AS mean FROM w),
p AS (SELECT term, row, doc_id, length, count(*) AS f FROM w GROUP BY ALL),
s AS (SELECT DISTINCT search, unnest(list_transform(regexp_extract_all(search, '[\p{L}\p{M}\p{Nd}]+'), lambda x: lower(x))) AS term
      FROM (VALUES ('with this from'), ('la les des'), ('Token')) v(search)),
k AS (SELECT term, count(*) AS having_it FROM p GROUP BY term),
scored AS (SELECT search, row, doc_id, round(sum(ln(1 + (t.n - having_it + 0.5) / (having_it + 0.5)) * f * 2.2
                  / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
           FROM p JOIN s USING (term) JOIN k USING (term), t GROUP BY search, row, doc_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY search ORDER BY score DESC, doc_id) AS rank FROM scored)
SELECT search, CAST(rank AS INTEGER) AS rank, doc_id, score FROM ranked WHERE rank <= 10
"""
