"""SparkSession construction with the settings every job relies on.

Jobs never create sessions themselves; callers pass one in. This helper is for
command-line runs and tests. The session time zone is pinned to UTC because the
snapshot tables mix wall-clock (``timestamp_ntz``) and instant (``timestamp``)
columns and several outputs convert between them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that make results independent of the machine running them.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "readerly",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and the UI switched off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (safe to call repeatedly)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
