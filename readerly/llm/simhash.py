"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two 64-bit fingerprints at most ``r`` bits apart have a value within ``r / 2``
bits of both. So every fingerprint emits all variants within half the radius,
equal variants meet in a shuffle, and any two fingerprints that meet are within
the radius. Everything that meets at a variant is therefore linked to the first
fingerprint there; no pairs of a group are listed.

A fingerprint has thousands of variants, and most have no neighbour at all. A
screen, itself a ball hashing on parts of the fingerprint, finds those first:
of three parts of the 64 bits, some two together hold at most two thirds of the
differing bits. It only spares fingerprints that cannot have a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerly.llm.components import connected_components

SEED = 42
BITS = 64
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; 0 for a text without words.

    Words are runs of anything but ASCII white space, lower-cased in A-Z only. A
    bit is set when more than half of all shingles, repeats included, set it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, count, HASHES_AT_ONCE):
        upto = min(count, at + HASHES_AT_ONCE)
        columns = [words[at + i : upto + i] for i in range(min(shingle, len(words)))]
        hashes = b"".join([xxhash.xxh64_digest(x, SEED) for x in map(b" ".join, zip(*columns))])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint)`` of every document. Texts travel as bytes and are read whole."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], names)

    names = [key, "fingerprint"]
    frame = docs.select(key, F.col(text).cast("binary").alias("_text"))
    return frame.mapInArrow(hashed, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(positions: range | list[int], most: int) -> list[int]:
    """All masks of at most ``most`` of the given bits."""
    return [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(positions, n)]


def _variants(value: Column, masks: list[int]) -> Column:
    """The value with each mask's bits flipped."""
    return F.transform(F.lit([_signed(m) for m in masks]), lambda m: value.bitwiseXOR(m))


def _with_possible_neighbour(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Fingerprints that agree with another one, up to two thirds of the allowed bits, on two of three parts."""
    bounds = [0, BITS // 3, 2 * BITS // 3, BITS]
    half = (2 * max_bits // 3 + 1) // 2
    parts = []
    for left_out in range(3):
        kept = [b for b in range(BITS) if not bounds[left_out] <= b < bounds[left_out + 1]]
        keep = _signed(sum(1 << b for b in kept))
        part = F.col("fingerprint").bitwiseAND(F.lit(keep))
        parts.append(_variants(part, _flips(kept, half)))
    met = Window.partitionBy("variant").orderBy("fingerprint")
    return (
        distinct.select("fingerprint", F.explode(F.concat(*parts)).alias("variant"))
        .withColumn("before", F.lag("fingerprint").over(met))
        .withColumn("after", F.lead("fingerprint").over(met))
        .where((F.col("before") != F.col("fingerprint")) | (F.col("after") != F.col("fingerprint")))
        .select("fingerprint")
        .distinct()
    )


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(left, right)`` that join exactly the fingerprints at most ``max_bits`` apart, directly or by steps.

    An odd radius is met by balls of the larger half and a check of the distance
    to the first fingerprint would lose links, so only even radii are allowed.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even: two balls of half the radius have to meet")
    variants = F.explode(_variants(F.col("fingerprint"), _flips(range(BITS), max_bits // 2)))
    met = Window.partitionBy("variant").orderBy("fingerprint").rowsBetween(Window.unboundedPreceding, 0)
    return (
        _with_possible_neighbour(distinct, max_bits)
        .select("fingerprint", variants.alias("variant"))
        .select(F.col("fingerprint").alias("left"), F.first("fingerprint").over(met).alias("right"))
        .where(F.col("left") != F.col("right"))
        .where(F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_bits)
        .distinct()
    )


def simhash_groups(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links between fingerprints
    that differ in at most ``max_bits`` bits. NULL and blank texts have fingerprint
    0 and are linked like any other. A NULL key keeps its row and never names a
    component unless all keys of the component are NULL. Repeated rows stay
    repeated; other columns are ignored, whatever their names.
    """
    marked = fingerprints(docs.select(key, text), shingle, key, text).checkpoint()
    groups = marked.groupBy("fingerprint").agg(F.min(key).alias("least")).checkpoint()
    linked = connected_components(fingerprint_links(groups.select("fingerprint"), max_bits))
    roots = groups.join(linked, groups["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    named = roots.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")
