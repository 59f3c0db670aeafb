"""Running state of per-key on/off switches driven by set, clear and toggle
commands, without a per-row loop.

Each command either writes an absolute value (set or clear) or flips the state
(toggle). The state after a command is the value of the latest absolute
command at or before it (or the initial state when there is none) XOR the
parity of the toggles since that command. Both parts are running window
aggregates over the key's commands in seq order, so Spark evaluates them in
one sorted pass per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def switch_states(
    df: DataFrame,
    keys: Sequence[str],
    initial: str,
    absolute: str,
    flips: str,
    order: str = "seq",
    after: str = "state",
    before: str = "state_before",
) -> DataFrame:
    """Add ``after`` and ``before`` boolean states.

    ``initial``: the key's state before its first command (boolean, not NULL).
    ``absolute``: the value a command writes, NULL if it writes none.
    ``flips``: whether a command toggles the state (boolean)."""
    w = Window.partitionBy(*keys).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggles = F.sum(F.col(flips).cast("int")).over(upto)
    out = df.withColumn("__toggles", toggles)
    # Toggle count at the latest absolute command (flips and writes never
    # coincide on one command, so the count there excludes later flips).
    mark = F.when(F.col(absolute).isNotNull(), F.struct(F.col(absolute).alias("v"), F.col("__toggles").alias("t")))
    out = out.withColumn("__abs", F.last(mark, True).over(upto))
    base = F.coalesce(F.col("__abs.v"), F.col(initial))
    since = F.col("__toggles") - F.coalesce(F.col("__abs.t"), F.lit(0))
    out = out.withColumn(after, base != ((since % 2) == 1))
    out = out.withColumn(before, F.coalesce(F.lag(after).over(w), F.col(initial)))
    return out.drop("__toggles", "__abs")
