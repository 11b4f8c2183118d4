"""Turn a raw document table into packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written and
read again as the ``docs`` of the next one. All but the last return the columns of the documents,
whatever their names are: those that a stage doesn't work on travel in one column beside it. A null
text counts as empty and such documents stay, though copies of an empty text are copies like any
other. Repeated rows are copies, too. Labels come from the tables in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm import grace_dedup, hyperminhash, jobs, secret_scan, toxicity
from skyfold.llm.landing import landed
from skyfold.sources.tables import read_table


def _set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and all other columns as one, ``_others``."""
    others = [F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("row"), *others).alias("_others"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``docs`` had before :func:`_set_aside`."""
    return rows.select(*(c if c in ("doc_id", "text") else F.col(f"_others.c{k}").alias(c) for k, c in enumerate(docs.columns)))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labels calls toxic."""
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _restored(toxicity.score_toxicity(_set_aside(docs), model).filter("predicted = 0"), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with the same text, that with the smallest id."""
    return _restored(grace_dedup.distinct_rows(_set_aside(docs)), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % of common five-word shingles.

    An id may occur with several texts, so a row is known by its id and text. The row with the
    smallest id stays, one without an id only if no other row of its group has one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"),
                   F.sha2(F.col("text").cast("binary"), 256).alias("text"))
    rows = docs.select(key.alias("row"), "text")
    dropped = hyperminhash.near_duplicates(rows, id_col="row").filter("NOT kept").select("row")
    return docs.join(dropped, key.eqNullSafe(dropped["row"]), "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark and count ``n_chars`` anew; every document stays."""
    found = secret_scan.find_secrets(_set_aside(docs))
    masked = _restored(found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets"))), docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Build training sequences of all documents' tokens, each with the documents it holds."""
    return jobs.training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = landed(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
