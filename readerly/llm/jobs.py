"""Jobs of ``(spark, folder)`` over the tables of a corpus folder.

Each applies one operator of this package to a whole table and returns digests
and counts of what the operator gives, one row per document, vector or query.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readerly.llm import (
    bpe,
    cover_tree,
    filter_audit,
    lattice,
    mixture,
    personal_data,
    secrets,
    shards,
    simhash,
    source_audit,
    texts,
    toxicity,
    warc,
)

SHARDS = 40
TOXIC_FROM = 0.7
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector with all others."""
    vectors = cover_tree.scaled_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", 256)
    found = cover_tree.top_inner_products(vectors.where("id % 50 = 0"), vectors, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a uniform shuffle over 40 shards whose row counts differ by one at most."""
    dealt = shards.shuffle_into_shards(table(spark, folder, "documents"), SHARDS)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return dealt.select(
        "doc_id",
        (F.octet_length(data) + 16).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern and where all of them lie."""
    documents = table(spark, folder, "documents")
    found = secrets.with_secrets(documents.select("doc_id", "text"), secrets.labelled_strings(documents))
    return _span_report(found, "secrets", secrets.BASE_KINDS)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and where all of it lies."""
    found = personal_data.with_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    return _span_report(found, "personal_data", personal_data.BASE_KINDS)


def _span_report(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    base = texts.spans_text(texts.of_kinds(F.col(spans), kinds))
    return found.select(
        "doc_id",
        *[texts.count_of(F.col(spans), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        texts.spans_text(F.col(spans)).alias("spans"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash of 4-word shingles, up to 4 bits apart."""
    groups = simhash.simhash_groups(table(spark, folder, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(key: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of their key; their labels are never learnt from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def scored_documents(documents: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """All columns of ``documents`` and ``toxicity``, learnt from the labels that are not held out."""
    return toxicity.with_toxicity(documents, labels.where(~held_out()), labelled)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and the decision at the production threshold."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored = scored_documents(documents, documents, table(spark, folder, "labels"))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of equal labels: links, group and whether the row is its group's first."""
    found = lattice.near_duplicate_vectors(table(spark, folder, "embeddings"), 0.98)
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both."""
    return token_report(table(spark, folder, "documents"))


def token_report(documents: DataFrame) -> DataFrame:
    return bpe.token_digests(bpe.encode_and_decode(documents.select("doc_id", "text"), vocabulary_path()))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed sequence of all documents, smaller sources repeated up to twice as often as larger ones."""
    mixed = mixture.mix_sources(table(spark, folder, "documents"), most_repeats=2.0)
    return mixed.select("doc_id", "source", "epoch", "block", "block_order")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it stands in deduplicated archives, written to the shared folder and read back."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    archives = f"{shared.rstrip('/')}/archives-{uuid.uuid4().hex}"
    warc.write_archives(warc.page_records(table(spark, folder, "pages")), archives)
    page_of = lambda record: F.regexp_extract(record, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    whole = F.col("payload").isNotNull()
    return warc.read_archives(spark, archives).select(
        page_of("record_id").alias("page_id"),
        F.when(whole, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(whole, warc.base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page_of("refers_to").alias("refers_to"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far every source of the documents lies from the others of its language, and the words that tell it apart."""
    return source_audit.source_divergence(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from every source, in all orders."""
    return filter_audit.audit_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
