"""How the sources of a corpus differ in their words, language by language.

Every task folds whole documents into stripes: for a term, the number of documents
that hold it and its count in every source. A stripe stands for all of a task's
documents, so even the commonest word is one row a task. Stripes that outgrow the
task's table are passed on early; Spark merges them by term. The merged stripes then
give the divergences directly, without a row for each document and word.

Shares are whole billionths. Their long division goes three digits at a time, so every
step stays exact in 64 bits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_DOCUMENTS = 3
TERMS_REPORTED = 200
MOST_STRIPES = 150_000
CELLS_AT_ONCE = 1 << 20

# Letters and everything beyond ASCII belong to terms; capitals A to Z become small, the rest ends a term.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

STRIPES = "lang string, term string, documents long, counts array<struct<source:string,n:long>>"


def terms(text: bytes) -> list[bytes]:
    """Terms of a text in UTF-8, in order and with repeats."""
    return text.translate(FOLD).split()


def _as_rows(lang: str, stripes: dict[bytes, dict[str | None, int]]) -> Iterator[pa.RecordBatch]:
    """The stripes of one language; key None of a stripe counts its documents."""
    found = iter(stripes.items())
    while some := list(islice(found, 10_000)):
        documents = [stripe.pop(None) for _, stripe in some]
        ends = np.cumsum([0, *(len(stripe) for _, stripe in some)])
        names, numbers = (pa.array(chain.from_iterable(map(part, (s for _, s in some))), kind) for part, kind in (
            (dict.keys, pa.string()), (dict.values, pa.int64())
        ))
        counts = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([names, numbers], ["source", "n"]))
        words = pa.array([term for term, _ in some], pa.binary()).cast(pa.string())
        yield pa.record_batch([pa.array([lang] * len(some)), words, pa.array(documents, pa.int64()), counts], ["lang", "term", "documents", "counts"])


def _fold_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of a task's documents by language."""
    held: dict[str, dict] = {}
    size = 0
    for batch in batches:
        langs, sources = (batch.column(c).to_pylist() for c in ("lang", "source"))
        for lang, source, text in zip(langs, sources, batch.column("text")):
            stripes = held.setdefault(lang, {})
            size -= len(stripes)
            for term, n in Counter(terms(text.as_py())).items():
                stripe = stripes.get(term)
                if stripe is None:
                    stripes[term] = {None: 1, source: n}
                else:
                    stripe[None] += 1
                    stripe[source] = stripe.get(source, 0) + n
            size += len(stripes)
            if size >= MOST_STRIPES:
                for name, full in held.items():
                    yield from _as_rows(name, full)
                held, size = {}, 0
    for name, rest in held.items():
        yield from _as_rows(name, rest)


def term_stripes(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """For each term in at least that many documents of its language, the count in every source that has it."""
    parts = documents.select("lang", "source", "text").mapInArrow(_fold_documents, STRIPES)
    each = parts.repartition("lang", "term").select(
        "lang", "term", "documents", F.posexplode("counts").alias("place", "count")
    )
    counted = each.groupBy("lang", "term", "count.source").agg(
        F.sum("count.n").alias("n"), F.sum(F.when(F.col("place") == 0, F.col("documents")).otherwise(0)).alias("documents")
    )
    merged = counted.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("counts")
    )
    return merged.where(F.col("documents") >= least_documents)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (count + 1) / total)``, exactly, for totals up to 9 * 10^15."""
    rest, quotient = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        quotient = quotient * 1000 + rest // totals
        rest = rest % totals
    return quotient + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


@dataclass
class Language:
    """The sources of one language, with their counts of kept terms."""

    sources: list[str]
    counts: list[int]
    kept_terms: int

    def table(self, counts: pa.Array) -> np.ndarray:
        """Counts by term and source."""
        place = {name: i for i, name in enumerate(self.sources)}
        found = np.zeros((len(counts), len(self.sources)), np.int64)
        row = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy(zero_copy_only=False))
        flat = counts.flatten()
        found[row, [place[s] for s in flat.field("source").to_pylist()]] = flat.field("n").to_numpy()
        return found

    def shares(self, table: np.ndarray) -> np.ndarray:
        return shares(table, np.array(self.counts) + self.kept_terms)

    def pairs(self, terms: list[str], counts: pa.Array) -> Iterator[tuple[str, list[str], np.ndarray]]:
        """For each source, its divergence from every other over these terms."""
        p = self.shares(self.table(counts))
        for i, source in enumerate(self.sources):
            values = divergence(p[:, i : i + 1], p).sum(0)
            yield source, self.sources[:i] + self.sources[i + 1 :], np.delete(values, i)

    def telling(self, terms: list[str], counts: pa.Array) -> Iterator[tuple[str, list[str], np.ndarray]]:
        """For each source, the terms that it uses more than its language does."""
        table = self.table(counts)
        p, q = self.shares(table), shares(table.sum(1), np.int64(sum(self.counts) + self.kept_terms))
        for i, source in enumerate(self.sources):
            found = ((table[:, i] > 0) & (p[:, i] > q)).nonzero()[0]
            yield source, [terms[t] for t in found], divergence(p[found, i], q[found])


def _diverge(stripes: DataFrame, languages: Broadcast, how: Callable) -> DataFrame:
    """``(lang, source, item, value)`` of merged stripes, by a method of their language."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in sorted(set(langs)):
                language = languages.value[lang]
                rows, step = (langs == lang).nonzero()[0], max(1, CELLS_AT_ONCE // len(language.sources))
                for at in range(0, len(rows), step):
                    some = batch.take(pa.array(rows[at : at + step]))
                    for source, items, values in how(language, some.column("term").to_pylist(), some.column("counts")):
                        names = ([lang] * len(items), [source] * len(items), items)
                        yield pa.record_batch([*(pa.array(n, pa.string()) for n in names), pa.array(values, pa.int64())], ["lang", "source", "item", "value"])

    return stripes.select("lang", "term", "counts").mapInArrow(found, "lang string, source string, item string, value long")


def source_divergence(documents: DataFrame, most_terms: int = TERMS_REPORTED) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how far each source lies from the others of its language.

    Part ``pair`` has a row for each other source, part ``term`` the ``most_terms`` terms
    that the source uses more than its language does. NULL text, language and source are
    empty strings. A source without terms still has its pairs. An empty table has no rows.
    """
    named = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    stripes = term_stripes(named).checkpoint()
    counted = stripes.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    kept = stripes.groupBy("lang").agg(F.count("*").alias("kept_terms"))
    groups = named.select("lang", "source").distinct()
    totals = groups.join(counted, ["lang", "source"], "left").join(kept, "lang", "left").na.fill(0).checkpoint()
    # One row a source. The result has one for each pair of sources, so this is by far the smaller.
    languages: dict[str, Language] = {}
    for row in totals.orderBy("lang", "source").toLocalIterator():
        language = languages.setdefault(row.lang, Language([], [], row.kept_terms))
        language.sources.append(row.source)
        language.counts.append(row.n)
    shared = documents.sparkSession.sparkContext.broadcast(languages)

    others = totals.select("lang", F.col("source").alias("item"), F.lit(0).cast("long").alias("value"))
    unmet = totals.select("lang", "source").join(others, "lang").where("source != item")
    pairs = _diverge(stripes, shared, Language.pairs).unionByName(unmet).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [
        found.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, found in (("pair", pairs), ("term", _diverge(stripes, shared, Language.telling)))
    ]
    return parts[0].unionByName(parts[1].where(F.col("rank") <= most_terms))
