"""Reading the app event log as a stream, and where stream state lives.

The log lands as Parquet files (one file or a directory of files per table).
The file source takes files in arrival order; each ``seq`` counts once, at its
first arrival, however late its file lands: the state store keeps every ``seq``
seen, spread over tasks by hash, and drops redelivered copies. That is one small
entry an event, so the store is RocksDB, which keeps its entries on disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerly.sources.schemas import schema_of
from readerly.sources.sinks import checkpoint_dir

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_glob(folder: str, name: str) -> str:
    """A glob matching the table's Parquet file or directory. The file source
    needs a pattern (not a plain file path) to list a single file."""
    return os.path.join(folder, f"{name}.parque[t]")


def event_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The de-duplicated event stream with an ``arrival`` ordering column:
    (received_at, seq)."""
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    reader = spark.readStream.schema(schema_of("app_events"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(table_glob(folder, "app_events"))
    return stream.dropDuplicates(["seq"]).withColumn("arrival", F.struct("received_at", "seq"))


def stream_root(spark: SparkSession, name: str, root: str | None = None, source: str = "") -> str:
    """Folder for a stream's checkpoint, state and output.

    An explicit ``root`` wins; otherwise a folder under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``) named for the stream and its
    source, so another source never resumes this one's checkpoint. Only a
    session without a checkpoint folder (a local run) falls back to a fresh
    local temporary folder."""
    if root:
        return root
    shared = checkpoint_dir(spark)
    if shared:
        tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
        return os.path.join(shared, "streams", f"{name}-{tag}")
    return os.path.join(tempfile.mkdtemp(prefix=f"readerly-{name}-"), name)
