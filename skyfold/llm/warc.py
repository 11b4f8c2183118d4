"""Web archives: write pages as WARC records, read them back, keep one ordered capture index.

Equal payloads are stored once. The first page that has a payload becomes a ``response``
record, the others ``revisit`` records that refer to it.

The index of all captures is merged externally: reading the archives yields index rows, stored
as locally sorted runs; ranges of (URL key, capture time) are then dealt to tasks, and each task
merges the runs that reach it with a loser tree. The result is ordered across the whole index,
so the captures of one URL follow each other in time.
"""

from __future__ import annotations

import base64
import gzip
import io
import tempfile
from collections.abc import Iterator
from hashlib import sha1
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.landing import landed

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CAPTURES = ("url string, url_key string, captured_at string, page_id long, record_type string, "
             "refers_to long, payload_bytes long, payload_digest string, archive string, record_offset long")
_ORDER = ["url_key", "captured_at", "page_id"]


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes, as WARC headers carry it."""
    digest = F.sha1(payload.cast("binary"))
    # 10 hexadecimal digits are 40 bits, thus 8 digits to the base 32.
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the top-level domain on, then path and query."""
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "^[a-z]+://(www\\.)?|#.*$", "")
    host = F.regexp_extract(bare, "^[^/?]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"),
                    F.substring(bare, F.length(host) + 1, F.length(bare)))


def write_archives(pages: DataFrame, folder: str, records_per_file: int = 5_000) -> None:
    """Write ``page_id, url, captured_at, html`` as gzipped WARC files under ``folder``.

    A null page counts as empty. Of pages with equal payloads, the one with the smallest page_id
    is the response; of repeated rows with this page_id, one is. A null page_id comes last.
    An archive is read back whole by one task, which ``records_per_file`` keeps in bounds.
    ``pages`` is read twice, so it has to come straight from stored Parquet files. A row is known by
    its file and its place there, which stay the same however Spark splits the files.
    """
    row = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    pages = pages.select("page_id", "url", "captured_at", F.coalesce("html", F.lit("")).alias("html"), row.alias("_row"))
    digests = landed(pages.select("_row", "page_id", payload_digest(F.col("html")).alias("digest"),
                                  F.octet_length("html").alias("bytes")), "payloads")
    first = digests.groupBy("digest").agg(
        F.min(F.struct(F.col("page_id").isNull().alias("last"), "page_id", "_row")).alias("first"))
    # Only rows that aren't a first one become revisits; their pages then don't travel.
    known = digests.join(first, "digest").select(
        "_row", "digest", "bytes", F.when(F.col("_row") != F.col("first._row"), F.struct("first.page_id")).alias("first"))
    records = pages.join(known, "_row").select(_record().alias("value"))
    (records.write.option("compression", "gzip").option("lineSep", "\r\n\r\n")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def _record() -> Column:
    """A record without its closing pair of line ends, which the writer adds."""
    revisit = F.col("first").isNotNull()

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    return F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        header("WARC-Target-URI", F.regexp_replace("url", "[\\r\\n]", "")),
        header("WARC-Date", F.col("captured_at")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Page-ID", F.col("page_id").cast("string")),
        header("WARC-Refers-To-Page-ID", F.col("first.page_id").cast("string")),
        header("WARC-Payload-Length", F.when(revisit, F.col("bytes").cast("string"))),
        header("Content-Length", F.when(revisit, "0").otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("html")))


def read_records(stream) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and block of every record of an open, uncompressed archive."""
    offset = 0
    while version := stream.readline():
        if version.strip() == b"":
            offset += len(version)
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {offset}")
        start, headers = offset, {}
        offset += len(version)
        while (line := stream.readline()) not in (b"\r\n", b""):
            offset += len(line)
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        offset += 2 + len(block)
        yield start, headers, block


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``, without the payloads.

    The digest and length of a response are taken from the payload itself.
    """
    fields = ["url", "captured_at", "page_id", "record_type", "refers_to", "payload_bytes",
              "payload_digest", "archive", "record_offset"]

    kinds = dict(f.strip().split(" ") for f in _CAPTURES.split(","))
    schema = pa.schema([(f, pa.string() if kinds[f] == "string" else pa.int64()) for f in fields])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda x: None if x is None else int(x)
        for batch in batches:
            for path, content in zip(*(c for c in batch.columns), strict=True):
                rows = []
                for offset, h, block in read_records(gzip.open(io.BytesIO(content.as_py()))):
                    whole = h["WARC-Type"] == "response"
                    digest = base64.b32encode(sha1(block).digest()).decode() if whole else h["WARC-Payload-Digest"][5:]
                    rows.append((h.get("WARC-Target-URI"), h.get("WARC-Date"), number(h.get("WARC-Page-ID")),
                                 h["WARC-Type"], number(h.get("WARC-Refers-To-Page-ID")),
                                 len(block) if whole else int(h["WARC-Payload-Length"]), digest, path.as_py(), offset))
                yield from pa.Table.from_pylist([dict(zip(fields, r)) for r in rows], schema).to_batches()

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path", "content")
    read = files.mapInArrow(parse, ", ".join(f"{f} {kinds[f]}" for f in fields))
    return read.withColumn("url_key", url_key(F.col("url"))).select(list(kinds))


class LoserTree:
    """Merges sorted iterators: each inner node keeps the loser of its match, node 0 the winner."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(r, None) for r in runs]
        self.nodes = [-1] * len(runs)
        for run in range(len(runs)):
            self._replay(run)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return x is not None and (y is None or x < y)

    def _replay(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            if self.nodes[node] < 0:  # while the tree is built: wait here for an opponent
                self.nodes[node] = run
                return
            if self._before(self.nodes[node], run):
                self.nodes[node], run = run, self.nodes[node]
            node //= 2
        self.nodes[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.nodes[0]] is not None:
            run = self.nodes[0]
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            self._replay(run)


_OPEN_RUNS = 64  # merged at once; more of them are merged in several passes


class _Spill:
    """Sorted runs of rows in a file of the task. A run is a list of numbered blocks."""

    def __init__(self, schema: pa.Schema):
        self.file, self.schema, self.runs, self.written = tempfile.TemporaryFile(), schema, [], 0
        self.writer = pa.ipc.new_file(pa.PythonFile(self.file, "w"), schema)

    def write(self, batch: pa.RecordBatch) -> None:
        """Add ``batch`` to the last run."""
        for at in range(0, batch.num_rows, 1000):
            self.writer.write_batch(batch.slice(at, 1000))
            self.runs[-1].append(self.written)
            self.written += 1

    def merged(self) -> Iterator[Iterator[pa.RecordBatch]]:
        """The merged rows of each ``_OPEN_RUNS`` runs."""
        self.writer.close()
        self.file.seek(0)
        reader = pa.ipc.open_file(pa.PythonFile(self.file, "r"))

        def run(numbers: list[int]) -> Iterator[tuple]:
            for k in numbers:
                batch = reader.get_batch(k)
                yield from zip(_keys(batch), map(tuple, zip(*(c.to_pylist() for c in batch.columns))))

        def rows(runs: list[list[int]]) -> Iterator[pa.RecordBatch]:
            merged = (row for _, row in LoserTree([run(numbers) for numbers in runs]))
            while part := list(islice(merged, 5000)):
                yield _batch(part, self.schema)

        for k in range(0, len(self.runs), _OPEN_RUNS):
            yield rows(self.runs[k:k + _OPEN_RUNS])
        self.file.close()


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the ordered stretches of a task's rows; they wait in a file, not in memory."""
    spill, last = None, None
    for batch in batches:
        spill = spill or _Spill(batch.schema)
        keys = _keys(batch)
        cuts = [i for i in range(1, len(keys)) if keys[i] < keys[i - 1]]
        for a, b in zip([0, *cuts], [*cuts, len(keys)]):
            if a == b:
                continue
            if last is None or keys[a] < last:
                spill.runs.append([])
            last = keys[b - 1]
            spill.write(batch.slice(a, b - a))
    while spill and len(spill.runs) > _OPEN_RUNS:
        longer = _Spill(spill.schema)
        for run in spill.merged():
            longer.runs.append([])
            for batch in run:
                longer.write(batch)
        spill = longer
    for run in spill.merged() if spill else ():
        yield from run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _keys(batch: pa.RecordBatch) -> list[tuple]:
    """Comparable sort keys in the order Spark has: nulls first, text by its UTF-8 bytes."""
    columns = [batch.column(c).to_pylist() for c in (*_ORDER, "archive", "record_offset")]
    encoded = [[(v is not None, v.encode() if isinstance(v, str) else v) for v in c] for c in columns]
    return [tuple(x if x[0] else (False,) for x in k) for k in zip(*encoded)]


def merged_index(captures: DataFrame) -> DataFrame:
    """All captures in one order: URL key, capture time, page_id.

    A URL with very many captures spreads over several ranges by time. Nothing is merged away:
    repeated captures stay.
    """
    order = [*_ORDER, "archive", "record_offset"]
    runs = landed(captures.sortWithinPartitions(*order), "index-runs")
    return runs.repartitionByRange(*order).mapInArrow(_merge_runs, runs.schema)
