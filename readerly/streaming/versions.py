"""Committed per-batch table versions for ``foreachBatch`` jobs.

A micro-batch writes its state and output tables under fresh attempt folders
and then a manifest ``_manifests/v=<batch id>.json`` naming them; a batch is
committed exactly when its manifest exists. A batch replayed after a restart
finds its manifest and is skipped, so output is neither lost nor repeated,
and nothing already written is ever overwritten or removed.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _manifest(root: str, batch_id: int) -> str:
    return os.path.join(root, "_manifests", f"v={batch_id:012d}.json")


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    fs, path = _fs(spark, os.path.join(root, "_manifests"))
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and name.endswith(".json"):
            out.append(int(name[2:-5]))
    return sorted(out)


def read_manifest(spark: SparkSession, root: str, batch_id: int) -> dict[str, str]:
    text = "\n".join(r.value for r in spark.read.text(_manifest(root, batch_id)).collect())
    return json.loads(text)["tables"]


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    fs, path = _fs(spark, _manifest(root, batch_id))
    return bool(fs.exists(path))


def commit(spark: SparkSession, root: str, batch_id: int, tables: dict[str, DataFrame]) -> None:
    """Write every table of the batch under a fresh attempt folder, then the
    manifest."""
    attempt = uuid.uuid4().hex[:12]
    paths = {}
    for name, df in tables.items():
        path = os.path.join(root, name, f"v={batch_id:012d}-{attempt}")
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    fs, mpath = _fs(spark, _manifest(root, batch_id))
    out = fs.create(mpath, False)
    out.write(bytearray(json.dumps({"batch": batch_id, "tables": paths}).encode("utf-8")))
    out.close()


def latest_tables(spark: SparkSession, root: str, before: int | None = None) -> dict[str, DataFrame] | None:
    """Tables of the latest committed batch (before ``before`` if given)."""
    done = [b for b in committed_batches(spark, root) if before is None or b < before]
    if not done:
        return None
    return {name: spark.read.parquet(path) for name, path in read_manifest(spark, root, done[-1]).items()}


def union_output(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All committed batches' rows of one output table."""
    paths = [read_manifest(spark, root, b)[name] for b in committed_batches(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
