"""Complete jobs over the text, page and vector tables: f(spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm import (cover_tree, filter_audit, grace_dedup, hyperminhash, importance_resampling, language_id, packing,
                         permutation_index, piece_transducer, secret_scan, sharding, toxicity, warc)
from skyfold.llm.landing import landed
from skyfold.session import run_dir
from skyfold.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1


def _id_bucket(buckets: int) -> Column:
    """Stable bucket of a document; every row of a document falls into the same one."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % buckets


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, read them back and merge one ordered capture index.

    The pages have no capture time, so they count as captured one per second in page order.
    """
    pages = read_table(spark, data_dir, "pages")
    time = F.timestamp_seconds(F.lit(1_600_000_000) + F.coalesce("page_id", F.lit(0)))
    captured = F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    folder = run_dir(spark, "warc")
    warc.write_archives(pages.withColumn("captured_at", captured), folder)
    merged = warc.merged_index(warc.read_captures(spark, folder))
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return merged.select(*first, *(c for c in merged.columns if c not in first))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096, and a checksum of the ids."""
    docs = read_table(spark, data_dir, "documents")
    return packing.assign_sequences(_pieces(docs), SEQUENCE_TOKENS, packing.lanes_for(docs)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def training_sequences(docs: DataFrame) -> DataFrame:
    """Training sequences of 4096 tokens that hold all of ``docs``."""
    return packing.sequences(_pieces(docs), SEQUENCE_TOKENS, packing.lanes_for(docs))


def _pieces(docs: DataFrame) -> DataFrame:
    return packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS, END_ID)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document: counts per kind, and the place of each."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        number = secret_scan.KINDS.index(kind)
        return F.size(F.filter("strong", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_scan.span_text(F.col("strong")).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", _id_bucket(4) == 2)
    profiles = language_id.learn_profiles(docs.filter("NOT held_out"))
    return language_id.identify_language(docs.drop("lang"), profiles).drop("text")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", _id_bucket(5) == 0)
    labels = read_table(spark, data_dir, "labels").filter(_id_bucket(5) != 0)
    model = toxicity.train_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in 16 shards, and its shard after adding another."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.deal_to_shards(docs, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and whether they decode to the same text."""
    return piece_transducer.encode_pieces(read_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return hyperminhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_size=3, similarity=85)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(grace_dedup.normal_form(F.col("text")).cast("binary"), 256)
    kept = (grace_dedup.distinct_rows(docs, copies_col="group_size")
            .select(digest.alias("text_sha256"), F.col("doc_id").alias("keep_id"), "group_size"))
    rows = landed(docs.select("doc_id", digest.alias("text_sha256"), F.monotonically_increasing_id().alias("_row")), "digests")
    first = rows.groupBy("doc_id", "text_sha256").agg(F.min("_row").alias("_row"), F.lit(True).alias("first"))
    rows = rows.join(first.drop("doc_id", "text_sha256"), "_row", "left").join(kept, "text_sha256")
    return rows.select("doc_id", "keep_id", "group_size",
                       (F.col("doc_id").eqNullSafe(F.col("keep_id")) & F.coalesce("first", F.lit(False))).alias("kept"),
                       "text_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th vector."""
    return permutation_index.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts; all are scored."""
    return importance_resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes per language, in every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), F.col("lang"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 other vectors with the largest inner product for every 100th vector, exactly."""
    return cover_tree.top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
