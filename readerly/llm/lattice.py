"""Near-duplicate vectors by E8 lattice hashing.

A vector is projected at random to a few groups of eight numbers, and each group
is decoded to the nearest point of the E8 lattice; the points name its cell. Close
vectors share a cell or lie in neighbouring ones, so each vector also enters the
cells its projection is next nearest to. Several independent tables make a miss
unlikely, and the cosine of all that meet is verified.

Equal vectors are searched once. What meets in a cell is compared in blocks of
bounded size; a block returns one row per vector, with the number of links and a
link to the smallest vector of its group, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerly.llm.components import connected_components

TABLES = 4
GROUPS = 2
NEIGHBOURS = 2
# Spread of the projections of a unit vector, whatever its length, in lattice units: close
# vectors mostly share a cell or enter a neighbouring one, and unrelated ones hardly ever do.
SPREAD = 0.625
BLOCK = 2048


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum: where the sum is odd, the worst rounding is turned."""
    rounded = np.round(x)
    off = x - rounded
    worst = np.abs(off).argmax(axis=-1)[..., None]
    turn = np.where(np.take_along_axis(off, worst, -1) >= 0, 1.0, -1.0) * (rounded.sum(axis=-1, keepdims=True) % 2)
    np.put_along_axis(rounded, worst, np.take_along_axis(rounded, worst, -1) + turn, -1)
    return rounded


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row of eight numbers: whole coordinates of even sum, or those moved by a half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(-1, keepdims=True) <= ((x - half) ** 2).sum(-1, keepdims=True)
    return np.where(closer, whole, half)


def shortest_vectors() -> np.ndarray:
    """The 240 neighbours of the origin: two ones of any sign, or eight halves with an even number of minus signs."""
    eye = np.eye(8)
    pairs = [a * eye[i] + b * eye[j] for i in range(8) for j in range(i) for a in (1, -1) for b in (1, -1)]
    signs = 1 - 2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return np.vstack([np.array(pairs), signs[signs.prod(axis=1) == 1] / 2])


def cells(vectors: np.ndarray, seed: int = 0, spread: float = SPREAD) -> np.ndarray:
    """Codes of the cells each unit vector enters, ``TABLES`` times its own and ``NEIGHBOURS`` next ones."""
    rng = np.random.default_rng(seed)
    around, codes = shortest_vectors(), []
    for table in range(TABLES):
        x = vectors @ rng.normal(0, spread, (vectors.shape[1], GROUPS * 8))
        x = x.reshape(len(vectors), GROUPS, 8)
        own = nearest_lattice_point(x)
        # A neighbour is nearer the farther the offset points its way.
        gains = ((x - own) @ around.T).reshape(len(x), -1)
        own = own.reshape(len(x), -1)
        codes.append(_code(own, table))
        for chosen in np.argsort(-gains, axis=1, kind="stable")[:, :NEIGHBOURS].T:
            moved = own.reshape(len(x), GROUPS, 8).copy()
            moved[np.arange(len(x)), chosen // len(around)] += around[chosen % len(around)]
            codes.append(_code(moved.reshape(len(x), -1), table))
    return np.stack(codes, axis=1)


def _code(points: np.ndarray, table: int) -> np.ndarray:
    """A 64-bit hash of lattice points and table. Equal points have equal hashes; others hardly ever."""
    code = np.full(len(points), table + 1, np.uint64)
    for column in (2 * points).astype(np.int64).astype(np.uint64).T:
        code = (code ^ column) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    return code.view(np.int64)


def _linked(left: pd.DataFrame, right: pd.DataFrame, cell: int, least: float) -> tuple[np.ndarray, ...]:
    """Positions of linked pairs, and whether this cell is the first of those where the pair meets."""
    a, b = (np.stack(f["unit"].to_numpy()) for f in (left, right))
    i, j = np.nonzero(a @ b.T >= least)
    codes = [np.stack(f["cells"].to_numpy()) for f in (left, right)]
    first = np.ones(len(i), bool)
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        x, y = codes[0][i[part]], codes[1][j[part]]
        common = np.full(len(x), np.iinfo(np.int64).max)
        for column in y.T:
            common = np.minimum(common, np.where(x == column[:, None], x, common[:, None]).min(axis=1))
        first[part] = common == cell
    return i, j, first


def _compare(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of one pair of blocks of a cell: a row per vector with its links and the smallest vector of its group."""
    left, right = rows[rows["side"] == 0], rows[rows["side"] == 1]
    same = right.empty
    right = left if same else right
    if left.empty:
        return pd.DataFrame({"id": [], "links": [], "root": []})
    i, j, first = _linked(left, right, int(rows["cell"].iloc[0]), least)
    if same:
        i, j, first = i[i != j], j[i != j], first[i != j]
    ids = np.concatenate([left["id"], right["id"]])
    copies = np.concatenate([left["copies"], right["copies"]])
    j = j + len(left)
    links = np.bincount(i[first], copies[j[first]], len(ids))
    if not same:
        links += np.bincount(j[first], copies[i[first]], len(ids))
    else:
        i, j = np.concatenate([i, np.arange(len(left))]), np.concatenate([j, np.arange(len(left)) + len(left)])
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, i, before[j])
        np.minimum.at(root, j, before[i])
        if (root == before).all():
            break
    met = np.zeros(len(ids), bool)
    met[i] = met[j] = True
    return pd.DataFrame({"id": ids[met], "links": links[met].astype(np.int64), "root": root[met]})


def near_duplicate_vectors(
    rows: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``(key, n_links, component_id)`` for every row.

    Rows are compared when their labels are equal and not NULL, and linked when
    the cosine is at least ``least``. ``n_links`` counts other rows linked directly,
    ``component_id`` is the smallest key reachable. Vectors that are NULL, zero or
    hold a missing or non-finite part link with nothing, not even equal ones.
    Repeated keys are repeated rows; other columns are ignored.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("v"), F.col(label).alias("label"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.coalesce(usable & F.col("label").isNotNull() & F.col("key").isNotNull(), F.lit(False))
    classes = rows.where(usable).groupBy("label", "v").agg(F.min("key").alias("id"), F.count("*").alias("copies")).checkpoint()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[int]] = {}
            for at, size in enumerate(batch.column("v").value_lengths().to_pylist()):
                by_length.setdefault(size, []).append(at)
            for taken in by_length.values():
                part = batch.take(pa.array(taken))
                v = part.column("v").flatten().to_numpy(zero_copy_only=False).reshape(len(taken), -1)
                v = v / np.abs(v).max(axis=1, keepdims=True)
                v /= np.linalg.norm(v, axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("label", "id", "copies")), pa.array(list(v)), pa.array(list(cells(v)))],
                    ["label", "id", "copies", "unit", "cells"],
                )

    kind = rows.schema["label"].dataType.simpleString()
    entered = (
        classes.mapInArrow(hashed, f"label {kind}, id long, copies long, unit array<double>, cells array<long>")
        .withColumn("cell", F.explode(F.array_distinct("cells")))
        .withColumn("size", F.size("unit"))
    )
    place = ["label", "size", "cell"]
    shared = entered.groupBy(*place).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    entered = entered.join(shared.drop("count"), place).withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    # Each block meets itself and every other block of its cell once.
    meetings = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("own", other).alias("low"), F.greatest("own", other).alias("high"), (F.col("own") > other).cast("int").alias("side")
    )))
    links = (
        entered.withColumn("meeting", meetings)
        .select(*place, "id", "copies", "unit", "cells", "meeting.*")
        .groupBy(*place, "low", "high")
        .applyInPandas(lambda frame: _compare(frame, least), "id long, links long, root long")
        .groupBy("id", "root").agg(F.sum("links").alias("links"))
        .checkpoint()
    )
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("id", "root"), "id", "root")
    named = (
        classes.join(totals, "id", "left").join(components, F.col("id") == F.col("node"), "left")
        .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    linked = rows.where(usable).join(named, ["label", "v"]).select("key", "n_links", "component_id")
    alone = rows.where(~usable).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("key", key)
