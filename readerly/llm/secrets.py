"""Secrets in texts: known patterns, and random strings told by character models.

Two first-order Markov models over characters, one of random strings and one of
ordinary words, identifiers, paths and numbers, score every long unbroken string that no pattern
covers. A string is reported when it is far likelier under the random model.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerly.llm.texts import SPANS, ordered, with_text_column

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
# A run that is too short fails wherever the search starts in it, so the length may stand in the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODES = {c: i for i, c in enumerate(ALPHABET)}

# Bounds of the training sample: documents, and words and numbers of each.
SAMPLE_DOCUMENTS = 2000
SAMPLE_WORDS = 500
# Keys of 20 random characters reach 55; paths, names and numbers stay below 40.
LEAST_LOG_RATIO = 40.0
FALLBACK = 10.0


def log_transitions(strings: Iterable[str]) -> np.ndarray:
    """Log probability of each character after each other.

    Pairs seen seldom fall back on how common the second character is at all.
    """
    counts = np.zeros((len(ALPHABET), len(ALPHABET)))
    for string in strings:
        codes = [CODES[c] for c in string if c in CODES]
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    alone = (counts.sum(axis=0) + 1) / (counts.sum() + len(ALPHABET))
    return np.log((counts + FALLBACK * alone) / (counts.sum(axis=1, keepdims=True) + FALLBACK))


def log_ratios(samples: Iterable[tuple[str, bool]]) -> dict[str, float]:
    """By pair of characters, how much likelier it is in random strings than in ordinary ones."""
    samples = list(samples)
    ratios = log_transitions(s for s, is_random in samples if is_random) - log_transitions(
        s for s, is_random in samples if not is_random
    )
    return {a + b: float(ratios[i, j]) for a, i in CODES.items() for b, j in CODES.items()}


def log_ratio(string: str, ratios: dict[str, float]) -> float:
    return sum(map(ratios.__getitem__, map("".join, zip(string, string[1:]))))


def find_secrets(text: str | None, ratios: dict[str, float], least: float = LEAST_LOG_RATIO) -> list[dict]:
    """Spans of ``KINDS`` in code points, by start; none in a NULL or empty text."""
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in spans)
    at = 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        if (at == len(known) or known[at][0] >= m.end()) and log_ratio(m.group(), ratios) >= least:
            spans.append(("random", *m.span()))
    return ordered(spans, KINDS)


def labelled_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``(string, is_random)``: what up to ``most`` documents hold, and digests written as keys usually are.

    Digests in hexadecimal and base64 are random strings by construction. Ordinary
    strings are the runs of digits and signs in the texts as they stand, and up to
    ``SAMPLE_WORDS`` different words of each text joined as identifiers and paths, with
    dates, numbers and ruled lines between. The documents with the smallest hashes are
    taken, so the sample is the same in every run; they are chosen by hash alone, and
    only their texts are read on. Repeated rows count once.
    """
    # NULLs are skipped by the hash, so a missing key or text counts as a value of its own.
    rows = docs.select(F.xxhash64(F.isnull(key), key, F.isnull(text), text).alias("hash"), F.col(text).alias("text"))
    chosen = rows.select("hash").distinct().orderBy("hash").limit(most)
    # At most ``most`` hashes are broadcast.
    sample = rows.join(F.broadcast(chosen), "hash", "left_semi").groupBy("hash").agg(F.any_value("text").alias("text"))
    digest = F.sha2(F.col("hash").cast("string"), 256)
    random = sample.select(F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("string"), F.lit(True).alias("is_random"))
    words = F.slice(F.array_distinct(F.regexp_extract_all("text", F.lit("[A-Za-z]{2,40}"), 0)), 1, SAMPLE_WORDS)
    number = F.abs("hash").cast("string")
    day = F.date_add(F.lit("1990-01-01").cast("date"), F.pmod("hash", F.lit(20_000)).cast("int"))

    def written(word: Column, at: Column) -> Column:
        """A word and what follows it in an identifier or a path."""
        capital = F.concat(F.upper(F.substring(word, 1, 1)), F.substring(word, 2, 40))
        counted = F.concat(word, F.substring(number, F.pmod(at, F.lit(16)).cast("int") + 1, 2), F.lit("-"))
        kind = F.pmod(at, F.lit(7))
        return (
            F.when(kind == 0, F.concat(word, F.lit("_"))).when(kind == 1, F.concat(word, F.lit("-"))).when(kind == 2, F.concat(word, F.lit("/")))
            .when(kind == 3, capital).when(kind == 4, counted).when(kind == 5, F.concat(F.upper(word), F.lit("_"))).otherwise(word)
        )

    lines = [F.repeat(F.lit(sign), 40) for sign in "=-_/+"]
    paths = [F.concat(F.date_format(day, form), F.lit(form[4]), F.element_at(F.concat(words, F.array(F.lit("index"))), 1)) for form in ("yyyy/MM/dd", "yyyy-MM-dd")]
    as_they_stand = F.regexp_extract_all("text", F.lit("[0-9+/_=-]{4,}"), 0)
    joined = F.array_join(F.transform(words, written), "")
    ordinary = F.concat(F.array(joined, number, *paths, *lines), F.slice(as_they_stand, 1, SAMPLE_WORDS))
    ordinary = sample.where("text IS NOT NULL").select(F.explode(ordinary).alias("string"), F.lit(False).alias("is_random"))
    return random.unionByName(ordinary)


def with_secrets(docs: DataFrame, samples: DataFrame, text: str = "text", least: float = LEAST_LOG_RATIO) -> DataFrame:
    """All columns of ``docs`` and ``secrets``, the spans found in the whole text.

    ``samples`` holds ``(string, is_random)`` and is read by the driver, so it has
    to be a bounded sample. Without samples no string is called random.
    """
    ratios = log_ratios((r.string, r.is_random) for r in samples.where("string IS NOT NULL").toLocalIterator())
    return with_text_column(docs, "secrets", SPANS, lambda: lambda value: find_secrets(value, ratios, least), text)
