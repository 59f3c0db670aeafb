"""How quality filters overlap: what each removes in every order they could run in.

A document's outcome depends only on the set of filters it fails, its mask. For
every mask there is one big integer with a field for each step of each order; the
field is 1 where the document is removed. Adding the integers of many documents
counts all steps at once. Fields are 64 bits wide, more than any row count needs,
so no field ever carries into the next.

The other figures follow from the removals alone: a filter fails as many documents
as it removes when it runs first, and fails alone those that it removes when last.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = list(permutations(range(len(FILTERS))))
STEPS = len(ORDERS) * len(FILTERS)
GOOD, TOXIC = 1 << len(FILTERS), 2 << len(FILTERS)
FIELD_BITS = 64
# Removals of all, of good and of toxic documents, and one field that counts documents.
FIELDS = 3 * STEPS + 1
MOST_PARTS_HELD = 1000
MERGERS = 64

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


@lru_cache(None)
def packed(mask: int) -> int:
    """The integer of one document that fails the filters of ``mask`` and may be good or toxic."""
    whole = 1 << FIELD_BITS * (FIELDS - 1)
    sections = [0] + [i for i, flag in ((1, GOOD), (2, TOXIC)) if mask & flag]
    for order, filters in enumerate(ORDERS):
        step = next((s for s, f in enumerate(filters) if mask >> f & 1), None)
        if step is not None:
            for section in sections:
                whole |= 1 << FIELD_BITS * (section * STEPS + order * len(FILTERS) + step)
    return whole


def unpack(total: int) -> np.ndarray:
    return np.frombuffer(total.to_bytes(FIELDS * FIELD_BITS // 8, "little"), "<i8")


def step_rows(part: str, total: int) -> list[tuple]:
    """The audit of one part: a row for each step of each order."""
    fields = unpack(total)
    removed, good, toxic = fields[:-1].reshape(3, len(ORDERS), len(FILTERS))
    kept = fields[-1] - removed.cumsum(axis=1)
    orders = np.array(ORDERS)
    fails, alone, shapley = (
        np.array([removed[chosen(f)].sum() for f in range(len(FILTERS))])
        for chosen in (
            lambda f: (ORDERS.index(next(o for o in ORDERS if o[0] == f)), 0),
            lambda f: (ORDERS.index(next(o for o in ORDERS if o[-1] == f)), -1),
            lambda f: orders == f,
        )
    )
    return [
        (part, "".join(FILTERS[f] for f in order), step + 1, *map(int, (
            kept[i, step], removed[i, step], fails[f] - removed[i, step], alone[f], good[i, step], toxic[i, step], shapley[f]
        )))
        for i, order in enumerate(ORDERS)
        for step, f in enumerate(order)
    ]


def _sums(parts: Iterable[tuple[str, int]]) -> pa.RecordBatch:
    rows = [(part, total.to_bytes(FIELDS * FIELD_BITS // 8, "little")) for part, total in parts]
    names, values = zip(*rows) if rows else ((), ())
    return pa.record_batch([pa.array(names, pa.string()), pa.array(values, pa.binary())], ["part", "total"])


def _add_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the integers of a task's documents by part."""
    held: Counter = Counter()
    for batch in batches:
        for (part, mask), times in Counter(zip(*(batch.column(c).to_pylist() for c in ("part", "mask")))).items():
            held[part] += times * packed(mask)
        if len(held) > MOST_PARTS_HELD:
            yield _sums(held.items())
            held.clear()
    yield _sums(held.items())


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int]]:
    """Sum the sums of each part, whose rows stand together."""
    rows = (row for b in batches for row in zip(b.column("part").to_pylist(), b.column("total").to_pylist()))
    for part, same in groupby(rows, lambda row: row[0]):
        yield part, sum(int.from_bytes(total, "little") for _, total in same)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for total in _totals(batches):
        yield _sums([total])


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in AUDIT.split(", ")]
    for part, total in _totals(batches):
        columns = zip(*step_rows(part, total))
        kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def audit_masks(rows: DataFrame) -> DataFrame:
    """Audit of ``part string, mask int``: bits of failed filters, then ``GOOD`` and ``TOXIC``.

    One row for each part, order and step; an empty table has none.
    """
    sums = rows.select("part", "mask").mapInArrow(_add_documents, "part string, total binary")
    # Two steps of merging, so that a part which every task has met does not fall to one task as a whole.
    some = sums.withColumn("merger", F.spark_partition_id() % MERGERS)
    some = some.repartition("part", "merger").sortWithinPartitions("part").select("part", "total")
    merged = some.mapInArrow(_merge, "part string, total binary").repartition("part").sortWithinPartitions("part")
    return merged.mapInArrow(_report, AUDIT)


def _text_fails() -> list[Column]:
    """Filters A to D: few words, many repeated words, many capitals, odd signs."""
    words, distinct, capitals = F.size("words"), F.size(F.array_distinct("words")), F.octet_length("capitals")
    return [
        words < 50,
        100 * distinct < 65 * words,
        100 * capitals.cast("long") > 5 * F.char_length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]


def audit_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit of five filters on whole texts by ``source``; NULL texts and sources are empty.

    E fails a document whose text some smaller ``doc_id`` has too; rows without an id
    compare with none and pass it. A document is good or toxic if any of its labels says so.
    """
    texts = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    prepared = texts.select(
        "*",
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.regexp_replace("text", "[^A-Z]+", "").alias("capitals"),
    )
    facts = prepared.select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), _as_mask(_text_fails()).alias("mask")
    ).checkpoint()
    # The first of each text is found again by text and id together, so many copies never meet in one task.
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = labels.groupBy("doc_id").agg(
        (F.max(F.coalesce("quality", F.lit(0)) == 1).cast("int") * GOOD).alias("good"),
        (F.max(F.coalesce("toxic", F.lit(0)) == 1).cast("int") * TOXIC).alias("toxic"),
    )
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    mask = F.col("mask") + copy.cast("int") * (1 << FILTERS.index("E"))
    mask += F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))
    return audit_masks(facts.join(first, ["digest", "doc_id"], "left").join(marked, "doc_id", "left").select("part", mask.alias("mask")))


def _as_mask(fails: list[Column]) -> Column:
    total = F.lit(0)
    for bit, fail in enumerate(fails):
        total += fail.cast("int") * (1 << bit)
    return total
