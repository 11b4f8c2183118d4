"""skyfold: batch and streaming analytics on Spark DataFrames.

The package answers questions about airline on-time records (record
validation, fare statistics, missed connections, delay models, two-leg
route planning), hourly weather observations (cleaning, total order,
equal-depth histograms), baseball season statistics (joins and top-k
reports), document text (word statistics) and route graphs (breadth-first
search).

Layout:

* ``sources``   readers for tables, delivered CSV lines and text files, and sinks.
* ``functions`` column-expression helpers (clock times, keys, tokens, formats).
* ``operators`` DataFrame-to-DataFrame building blocks.
* ``plans``     complete jobs: each takes a session and a data folder and returns
                a DataFrame; many also write their results.
* ``streaming`` Structured Streaming versions of the ingest and aggregate jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
