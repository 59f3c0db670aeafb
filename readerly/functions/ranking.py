"""Per-key numbering and running sums.

Listings number rows within a key (a book's reviews, an account's followers)
with a window partitioned by the key. Spark evaluates such a window in one
task per key group after a hash exchange and an external sort, so memory stays
bounded (the sort spills), but a very hot key would be processed by a single
task. ``keyed_positions`` therefore first counts rows per key (a partial
aggregate, cheap even for hot keys) and treats keys above a row budget
(``readerly.hotKeyRows``, default 2,000,000) apart: their rows are
range-partitioned on (key, order), which splits a hot key over many tasks,
numbered within each partition, and shifted by the row counts of the same key
in earlier partitions. The partition assignment is frozen with a checkpoint in
the shared checkpoint folder before the counts are taken, so both uses see the
same assignment even when a task is recomputed. The hot-key list is bounded by
total rows / budget.

The numbering must be a pure function of the data: positions feed paging.
Every ordering used with these helpers ends in a unique column, so the order
within a key is total and the numbering is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerly.sources.sinks import checkpoint_dir, cut_lineage


def _sort_column(c: str | Column) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def _window(keys: Sequence[str], order: Sequence[str | Column]):
    spec = Window.partitionBy(*keys) if keys else Window
    return spec.orderBy(*[_sort_column(c) for c in order])


HOT_KEY_ROWS_CONF = "readerly.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 2_000_000


def hot_key_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def _hot_keys(df: DataFrame, keys: Sequence[str], budget: int) -> DataFrame | None:
    """Keys with more than ``budget`` rows, or None when there are none (or no
    checkpoint folder to freeze a split assignment in)."""
    if not keys or not checkpoint_dir(df.sparkSession):
        return None
    counts = df.where(reduce_and([F.col(k).isNotNull() for k in keys])).groupBy(*keys).count()
    hot = counts.where(F.col("count") > budget).select(*keys)
    # At most (total rows / budget) keys: a small, bounded list.
    rows = hot.collect()
    if not rows:
        return None
    return df.sparkSession.createDataFrame(rows, hot.schema)


def _split_running_sum(
    warm: DataFrame, keys: Sequence[str], order: Sequence[str | Column], value: Column, name: str
) -> DataFrame:
    """Running sum over hot keys spread across tasks: range-partition, sum per
    partition, add the totals of the key's earlier partitions."""
    order_cols = [_sort_column(c) for c in order]
    parts = int(warm.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = warm.withColumn("__v", value).repartitionByRange(
        parts, *[F.col(k).asc() for k in keys], *order_cols
    ).withColumn("__part", F.spark_partition_id())
    local_w = Window.partitionBy("__part", *keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = cut_lineage(ranged.withColumn("__local", F.sum("__v").over(local_w)))
    totals = local.groupBy(*keys, "__part").agg(F.sum("__v").alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    return local.join(offsets, [*keys, "__part"]).withColumn(
        name, F.col("__local") + F.col("__before")
    ).drop("__part", "__local", "__before", "__v")


def keyed_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: str | Column,
    name: str,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``name`` = running sum of ``value`` per ``keys`` in ``order``, the
    current row included (``order`` total within a key). Keys with more than
    ``hot_rows`` rows (default ``readerly.hotKeyRows``) are summed across many
    tasks."""
    val = F.col(value) if isinstance(value, str) else value
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hot = _hot_keys(df, keys, hot_rows if hot_rows is not None else hot_key_rows(df))
    if hot is None:
        return df.withColumn(name, F.sum(val).over(w))
    cold = df.join(F.broadcast(hot), list(keys), "left_anti").withColumn(name, F.sum(val).over(w))
    warm = df.join(F.broadcast(hot), list(keys), "left_semi")
    return cold.unionByName(_split_running_sum(warm, keys, order, val, name))


def keyed_positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    name: str = "position",
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its key, in ``order``
    (``order`` must be total within a key). NULL key values form one group.

    Keys with more than ``hot_rows`` rows (default: the session's
    ``readerly.hotKeyRows``), and whole tables of that size where ``keys`` is
    empty, are numbered across many tasks."""
    budget = hot_rows if hot_rows is not None else hot_key_rows(df)
    if not keys and checkpoint_dir(df.sparkSession) and df.count() > budget:
        return _split_running_sum(df, [], order, F.lit(1).cast("bigint"), name).withColumn(name, F.col(name).cast("int"))
    hot = _hot_keys(df, keys, budget)
    if hot is None:
        return df.withColumn(name, F.row_number().over(_window(keys, order)).cast("int"))
    cold = df.join(F.broadcast(hot), list(keys), "left_anti")
    warm = df.join(F.broadcast(hot), list(keys), "left_semi")
    numbered = _split_running_sum(warm, keys, order, F.lit(1).cast("bigint"), name).withColumn(
        name, F.col(name).cast("int")
    )
    return cold.withColumn(name, F.row_number().over(_window(keys, order)).cast("int")).unionByName(numbered)


def dense_numbers(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... in the order of ``column``, whose values are distinct.

    The rows are split by range over many tasks, numbered there and shifted."""
    numbered = _split_running_sum(df, [], [column], F.lit(1).cast("bigint"), name)
    return numbered.withColumn(name, F.col(name) - 1)


def reduce_and(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out



def keyed_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    name: str,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``name`` = ``column`` of the previous row of the same key in
    ``order`` (ascending column names, total within a key), NULL for the first.
    Hot keys are split like ``keyed_running_sum``: the first row of each
    partition takes the last value of the key's previous partition."""
    w = Window.partitionBy(*keys).orderBy(*order)
    hot = _hot_keys(df, keys, hot_rows if hot_rows is not None else hot_key_rows(df))
    if hot is None:
        return df.withColumn(name, F.lag(column).over(w))
    cold = df.join(F.broadcast(hot), list(keys), "left_anti").withColumn(name, F.lag(column).over(w))
    warm = df.join(F.broadcast(hot), list(keys), "left_semi")
    parts = int(warm.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = warm.repartitionByRange(parts, *keys, *order).withColumn("__part", F.spark_partition_id())
    local_w = Window.partitionBy("__part", *keys).orderBy(*order)
    local = cut_lineage(
        ranged.withColumn(name, F.lag(column).over(local_w)).withColumn("__first", F.row_number().over(local_w) == 1)
    )
    last = local.groupBy(*keys, "__part").agg(F.max_by(F.col(column), F.struct(*order)).alias("__last"))
    prev = last.withColumn("__carry", F.lag("__last").over(Window.partitionBy(*keys).orderBy("__part"))).drop("__last")
    joined = local.join(prev, [*keys, "__part"])
    split = joined.withColumn(name, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col(name))).drop(
        "__part", "__first", "__carry"
    )
    return cold.unionByName(split)


def keyed_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    name: str,
    exclusive: bool = True,
    hot_rows: int | None = None,
) -> DataFrame:
    """Add ``name`` = the latest non-NULL ``column`` of the same key in
    ``order`` (ascending column names, total within a key), before the row
    (``exclusive``) or up to it. Hot keys are split: within each range
    partition the running value is local, and rows with none yet take the
    latest value of the key's earlier partitions."""
    end = -1 if exclusive else Window.currentRow
    frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    hot = _hot_keys(df, keys, hot_rows if hot_rows is not None else hot_key_rows(df))
    if hot is None:
        return df.withColumn(name, F.last(column, True).over(frame))
    cold = df.join(F.broadcast(hot), list(keys), "left_anti").withColumn(name, F.last(column, True).over(frame))
    warm = df.join(F.broadcast(hot), list(keys), "left_semi")
    parts = int(warm.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = warm.repartitionByRange(parts, *keys, *order).withColumn("__part", F.spark_partition_id())
    local_frame = Window.partitionBy("__part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = cut_lineage(ranged.withColumn(name, F.last(column, True).over(local_frame)))
    latest = local.where(F.col(column).isNotNull()).groupBy(*keys, "__part").agg(
        F.max_by(F.col(column), F.struct(*order)).alias("__latest")
    )
    parts_seen = local.select(*keys, "__part").distinct()
    # Partitions without any value still need the carry from earlier ones.
    carried = parts_seen.join(latest.select(*keys, "__part", "__latest"), [*keys, "__part"], "left").withColumn(
        "__carry",
        F.last("__latest", True).over(
            Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*keys, "__part", "__carry")
    split = local.join(carried, [*keys, "__part"]).withColumn(
        name, F.coalesce(F.col(name), F.col("__carry"))
    ).drop("__part", "__carry")
    return cold.unionByName(split)
