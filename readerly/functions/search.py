"""Case-insensitive substring search of many terms against many rows.

A LIKE condition between two tables plans as a nested loop (every term against
every row). Instead, a row is indexed by the distinct substrings of its lower-cased
text, and a term probes one of the *grams* of its literal runs: whole runs, or pieces of
``LONGEST_GRAM`` characters of longer ones. Any row that matches a term contains all of
them, so an equi-join on one yields a superset of the matches, which LIKE then verifies.
For a usual term, without wildcards, the gram is the term, and its rows are the matches.
Each term probes its rarest gram, and grams that no term has leave the index as soon as
they are made. Only the ``k`` smallest ids are asked for, so a term takes its gram's rows
in the order of their ids, a stretch at a time, and stops once it has ``k`` matches: a
common term doesn't meet every row that contains it.

A term with no literal character at all (only ``%``, ``_``) matches exactly the
rows whose text has at least as many characters as the term has ``_``; those
terms are answered from the ``k`` smallest ids of each text length, a table
bounded by ``k`` times the longest text length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerly.functions.exprs import contains_ignoring_case, like_contains_pattern
from readerly.functions.frames import spread
from readerly.functions.ranking import keyed_positions
from readerly.sources.sinks import cut_lineage

# A term's first stretch of rows, as a multiple of k, and how much longer each next one is.
FIRST_STRETCH = 1
STRETCH_GROWTH = 16
LONGEST_GRAM = 12
# About as many grams come from one text.
GRAMS_OF_TEXT = 100

_ESC_PCT = "\u0002"
_ESC_UND = "\u0003"
_ESC_BSL = "\u0004"


def literal_runs(term: Column) -> Column:
    """The runs of characters that a match must contain literally, lower-cased.

    Escapes are resolved left to right: ``\\\\`` is a backslash, ``\\%`` and ``\\_``
    are literal, ``\\x`` is ``x``; unescaped ``%`` and ``_`` split runs."""
    t = F.lower(term)
    t = F.regexp_replace(t, r"\\\\", _ESC_BSL)
    t = F.regexp_replace(t, r"\\%", _ESC_PCT)
    t = F.regexp_replace(t, r"\\_", _ESC_UND)
    t = F.regexp_replace(t, r"\\(.)", "$1")
    t = F.regexp_replace(t, r"\\$", "")
    return F.transform(
        F.filter(F.split(t, "[%_]"), lambda run: run != ""), lambda run: F.translate(run, _ESC_PCT + _ESC_UND + _ESC_BSL, "%_\\")
    )


def probe_grams(term: Column, longest: int = 3) -> Column:
    """The distinct grams of a term: all its pieces of ``longest`` characters, and its shorter runs."""

    def pieces(run: Column) -> Column:
        last = F.greatest(F.length(run) - longest + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(run, i, longest))

    return F.array_distinct(F.flatten(F.transform(literal_runs(term), pieces)))


def wildcard_min_length(term: Column) -> Column:
    """For a term without literal characters: the number of ``_`` in it."""
    return F.length(term) - F.length(F.regexp_replace(term, "_", ""))


def _grams(text: Column, sizes: Sequence[int]) -> Column:
    """The substrings of a lower-cased text that have one of ``sizes``."""
    t = F.lower(text)

    def of_size(n: Column) -> Column:
        starts = F.when(F.length(t) >= n, F.sequence(F.lit(1), F.length(t) - n + 1))
        return F.coalesce(F.transform(starts, lambda i: t.substr(i, n)), F.array().cast("array<string>"))

    return F.flatten(F.transform(F.array(*[F.lit(n) for n in sizes]).cast("array<int>"), of_size))


def gram_index(docs: DataFrame, doc_id: str, text_cols: Sequence[str], sizes: Sequence[int]) -> DataFrame:
    """(gram, doc_id) for every distinct gram of the searchable columns that has one of ``sizes``."""
    all_grams = F.array_distinct(F.concat(*[_grams(F.col(c), sizes) for c in text_cols]))
    return docs.select(doc_id, F.explode(all_grams).alias("gram"))


def top_matches(
    terms: DataFrame,
    docs: DataFrame,
    doc_id: str,
    text_cols: Sequence[str],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """For each distinct ``term``, the docs whose lower-cased text in any of
    ``text_cols`` contains it (LIKE semantics), the ``k`` smallest ``doc_id``s
    ranked 1..k. Returns (term, rank, doc_id)."""
    terms = cut_lineage(terms.select("term").distinct().withColumn("grams", probe_grams(F.col("term"), LONGEST_GRAM)))
    pattern = like_contains_pattern(F.col("term"))

    cond = F.lit(False)
    for c in text_cols:
        cond = cond | contains_ignoring_case(F.col(c), pattern)

    # Terms with a literal character: gram join, then verify.
    asked = terms.select("term", F.explode("grams").alias("gram"))
    sizes = [r[0] for r in asked.select(F.length("gram")).distinct().collect()]
    texts = docs.select(doc_id, *text_cols)
    index = gram_index(spread(texts, texts.count() * GRAMS_OF_TEXT, doc_id), doc_id, text_cols, sizes)
    postings = cut_lineage(index.join(asked.select("gram").distinct(), "gram", "left_semi"))
    # Texts take a few times the room of ids when they are sorted.
    postings = spread(postings, 4 * postings.count(), "gram").distinct()
    frequency = postings.groupBy("gram").count()
    # A gram that no row has comes first: its term matches nothing.
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("rows"), "gram")
    best = asked.join(frequency, "gram", "left").groupBy("term").agg(F.min(rarity).alias("r"))
    probes = cut_lineage(best.select("term", "r.gram", "r.rows").where(F.col("rows") > 0))
    postings = cut_lineage(keyed_positions(postings, ["gram"], [doc_id], "place"))
    verified, start, stretch = None, 0, FIRST_STRETCH * k
    while verified is None or not probes.isEmpty():
        near = postings.where((F.col("place") > start) & (F.col("place") <= start + stretch))
        matches = cut_lineage(probes.join(near, "gram").select("term", doc_id).join(texts, doc_id).where(cond).select("term", doc_id))
        verified = matches if verified is None else verified.unionByName(matches)
        start, stretch = start + stretch, stretch * STRETCH_GROWTH
        full = verified.groupBy("term").count().where(F.col("count") >= k)
        probes = cut_lineage(probes.where(F.col("rows") > start).join(full, "term", "left_anti"))

    # Terms made only of wildcards: a length condition.
    lengths = docs.select(
        doc_id,
        F.greatest(F.lit(-1), *[F.length(F.lower(F.col(c))) for c in text_cols]).alias("len"),
    ).where(F.col("len") >= 0)
    w_len = Window.partitionBy("len").orderBy(F.col(doc_id))
    shortlist = lengths.withColumn("_r", F.row_number().over(w_len)).where(F.col("_r") <= k).drop("_r")
    wild_terms = terms.where(F.size("grams") == 0).select("term", wildcard_min_length(F.col("term")).alias("need"))
    wild = wild_terms.join(F.broadcast(shortlist), F.col("len") >= F.col("need")).select("term", doc_id)

    found = verified.unionByName(wild)
    w = Window.partitionBy("term").orderBy(F.col(doc_id))
    return (
        found.withColumn(rank_name, F.row_number().over(w))
        .where(F.col(rank_name) <= k)
        .select("term", F.col(rank_name).cast("int").alias(rank_name), doc_id)
    )
