"""Every command job run continuously over the event stream.

Each micro-batch applies its commands (in seq order within the batch) to the
tables of the latest committed batch, or to the snapshot before the first, and
commits the new version of all tables plus the batch's command outcomes
together (``readerly.streaming.versions``). Readers always see one consistent
version; a restarted query skips batches already committed and resumes.

Plain Parquet keeps no row-level changes, so every batch rewrites the tables
it publishes; batches should therefore be large (``maxFilesPerTrigger`` or a
processing-time trigger), and a table format with MERGE would turn this into
per-batch upserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerly.plans.changes import apply_log
from readerly.sources.schemas import SNAPSHOT_TABLES
from readerly.sources.tables import Snapshot, TableSet
from readerly.streaming import versions
from readerly.streaming.source import event_stream, stream_root

OUTCOME_SCHEMA = "seq bigint, action string, outcome string"


class EventLogBatch:
    def __init__(self, spark: SparkSession, snapshot_folder: str, root: str):
        self.spark = spark
        self.snapshot = Snapshot(spark, snapshot_folder)
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if versions.is_committed(self.spark, self.root, batch_id):
            return
        previous = versions.latest_tables(self.spark, self.root, before=batch_id) or {}
        current = TableSet({k: v for k, v in previous.items() if k in (*SNAPSHOT_TABLES, "recommended_books")}, fallback=self.snapshot)
        # The batch is read by every command kind: keep it once for all of them.
        events = batch.drop("arrival").persist()
        outcomes, tables = apply_log(current, events)
        tables = dict(tables)
        tables["command_outcomes"] = outcomes
        versions.commit(self.spark, self.root, batch_id, tables)
        events.unpersist()


def apply_event_log_stream(
    spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the continuous job over all available events; returns the outcomes
    of every committed batch."""
    root = stream_root(spark, "event_log", root, folder)
    q = (
        event_stream(spark, folder, max_files_per_trigger)
        .writeStream.foreachBatch(EventLogBatch(spark, folder, root + "/state"))
        .option("checkpointLocation", root + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return versions.union_output(spark, root + "/state", "command_outcomes", OUTCOME_SCHEMA).where(
        F.col("seq").isNotNull()
    )
