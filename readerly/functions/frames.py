"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows of a few ids or short texts that one task sorts or groups at a time.
ROWS_IN_TASK = 500_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal the rows out by ``keys`` to as many tasks as ``rows`` rows need. Ids shrink
    so much in a shuffle that Spark, which goes by its bytes, would give one task tens
    of millions of them."""
    return df.repartition(rows // ROWS_IN_TASK + 1, *keys)


def joined_by_number(commands: DataFrame, table: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``commands`` with what ``table``, of about ``rows`` rows, has for their ``keys``, if
    anything. Both are dealt out by the number of the table's rows (``spread``)."""
    return spread(commands, rows, *keys).join(spread(table, rows, *keys), list(keys), "left")


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate such as a max id
    or a total) to every row. The one-row side is broadcast and matched on a
    constant, so the big side is neither shuffled nor multiplied."""
    return (
        df.withColumn("__one", F.lit(1))
        .join(F.broadcast(one_row.withColumn("__one", F.lit(1))), "__one")
        .drop("__one")
    )
