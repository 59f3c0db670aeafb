"""Typed scans of the snapshot tables.

Each table is one Parquet dataset named ``<table>.parquet`` under a snapshot
folder (a single file or a directory of part files). Reading with the declared
schema keeps column types fixed whatever the writer inferred, and lets Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from readerly.sources.schemas import DDL, schema_of


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (nullability is not enforced by
    Parquet reads; ``validate_snapshot`` reports breaches instead)."""
    if name in DDL:
        return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))
    return spark.read.parquet(table_path(folder, name))


class Snapshot:
    """Lazy accessor for the tables of one snapshot folder.

    ``Snapshot(spark, folder).reviews`` scans ``reviews.parquet`` with its schema.
    Frames are created once per accessor, so a plan that uses a table twice
    shares one logical scan (and Spark can reuse the exchange above it).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}
        # Wall-clock and instant columns are converted in UTC by every job.
        if spark.conf.get("spark.sql.session.timeZone") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


class TableSet:
    """Attribute access over a dict of frames, interchangeable with
    ``Snapshot`` where operators only read tables."""

    def __init__(self, frames: dict[str, DataFrame], fallback: Snapshot | None = None):
        self._frames = dict(frames)
        self._fallback = fallback

    def table(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self._fallback is not None:
            return self._fallback.table(name)
        raise KeyError(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
