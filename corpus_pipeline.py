"""From raw documents to token digests: the training-data pipeline.

Every stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the corpus tables, and returns a DataFrame.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerly.llm import jobs, mixture, personal_data, simhash


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    scored = jobs.scored_documents(docs, jobs.table(spark, folder, "documents"), jobs.table(spark, folder, "labels"))
    return scored.where(F.col("toxicity") < jobs.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each SimHash group, the one with the smallest id; rows without an id come last.

    Ids may repeat or be missing, so a row goes by its id and text together, and of
    rows that agree in both one stays.
    """
    rows = docs.withColumn("_row", F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text")))
    groups = simhash.simhash_groups(rows, shingle=4, max_bits=4, key="_row")
    first = groups.where("_row = component_id").select("_row")
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in the texts replaced by its kind."""
    return personal_data.without_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, and those of smaller sources up to twice."""
    return mixture.mix_sources(docs, most_repeats=2.0).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token count and digests of every document in the mix."""
    return jobs.token_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is written as Parquet before the next one reads it."""
    docs = jobs.table(spark, folder, "documents")
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    base = f"{shared.rstrip('/')}/corpus-pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
