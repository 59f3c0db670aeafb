"""Output side: serial ids for appended rows and versioned table publication.

Serial ids. The site's database numbers new rows from a sequence. Here the
accepted rows of a batch are numbered after the snapshot's largest id in the
order of their command ``seq``. A global ``row_number()`` would run in one task,
so rows are numbered within fixed-width ``seq`` buckets (each bucket holds at
most ``bucket_width`` commands because seq is unique) and shifted by the running
total of earlier buckets, taken from a per-bucket count table with one row per
bucket. The result depends only on the data, so a recomputed task after a lost
executor assigns the same ids.

Publication. Plain Parquet tables cannot be updated in place, so a job writes
each new table version under ``<root>/<table>/v=<version>/`` and then writes a
small manifest naming the versions that belong together. Readers follow the
manifest; a crashed job leaves unreferenced directories and no partial
snapshot. A version directory is never overwritten: a retried batch writes
under a new version number.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readerly.functions.frames import attach_one_row

DEFAULT_BUCKET_WIDTH = 1 << 20


def serial_ids(
    rows: DataFrame,
    start: DataFrame,
    order: Sequence[str],
    name: str = "id",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``name`` = start + rank of the row in ``order`` (1-based).

    ``order[0]`` must be an integer column (the command seq) and ``order`` must
    be unique per row. ``start`` is a one-row frame with a column ``start``
    (for instance ``max(id)`` of the snapshot, 0 when empty)."""
    first = order[0]
    bucketed = rows.withColumn("__bucket", F.floor(F.col(first) / F.lit(bucket_width)).cast("bigint"))
    local_w = Window.partitionBy("__bucket").orderBy(*[F.col(c) for c in order])
    numbered = bucketed.withColumn("__local", F.row_number().over(local_w))
    counts = bucketed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # One row per bucket of seq values: small next to the rows themselves.
    before_w = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__before", F.coalesce(F.sum("__n").over(before_w), F.lit(0))).drop("__n")
    base = start.select(F.coalesce(F.col("start"), F.lit(0)).cast("bigint").alias("__start"))
    return (
        attach_one_row(numbered.join(offsets, "__bucket"), base)
        .withColumn(name, (F.col("__start") + F.col("__before") + F.col("__local")).cast("bigint"))
        .drop("__bucket", "__local", "__before", "__start")
    )


def max_id(table: DataFrame, column: str = "id") -> DataFrame:
    """One-row frame ``start`` = largest id in the table, 0 if empty."""
    return table.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint").alias("start"))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's shared checkpoint folder and
    continue from it, so later stages (and retries after a lost executor) read
    the saved rows instead of recomputing a long plan. The frame is kept in
    memory while it is saved, so it is computed once. Without a checkpoint
    folder the frame is returned unchanged."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        return df
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    kept = df.persist()
    saved = kept.checkpoint(eager=True)
    kept.unpersist()
    return saved


def publish_tables(root: str, version: int | str, tables: Mapping[str, DataFrame], mode: str = "errorifexists") -> str:
    """Write every table of one consistent version, then its manifest.

    Returns the manifest path. Each table goes to ``<root>/<name>/v=<version>``;
    the manifest ``<root>/_manifests/v=<version>.json`` is written last, so a
    version is visible only when all its tables are complete."""
    paths = {}
    for name, df in tables.items():
        path = os.path.join(root, name, f"v={version}")
        df.write.mode(mode).parquet(path)
        paths[name] = path
    spark = next(iter(tables.values())).sparkSession if tables else None
    manifest = os.path.join(root, "_manifests", f"v={version}.json")
    body = json.dumps({"version": str(version), "tables": paths}, sort_keys=True)
    if spark is not None:
        _write_text(spark, manifest, body)
    return manifest


def _write_text(spark: SparkSession, path: str, body: str) -> None:
    """Write a small text file through Hadoop's file system API, so the same
    call works for local folders and cluster storage."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    out = fs.create(hpath, True)
    out.write(bytearray(body.encode("utf-8")))
    out.close()


def read_published(spark: SparkSession, root: str, version: int | str) -> dict[str, DataFrame]:
    """The tables of a published version, by name."""
    manifest = os.path.join(root, "_manifests", f"v={version}.json")
    text = "\n".join(r.value for r in spark.read.text(manifest).collect())
    paths = json.loads(text)["tables"]
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def sort_within(df: DataFrame, cols: Sequence[str | Column]) -> DataFrame:
    """Sort rows inside each output file by ``cols`` so Parquet min/max stats
    let later scans skip row groups for key lookups."""
    return df.sortWithinPartitions(*cols)
