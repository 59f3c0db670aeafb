"""Column expressions shared by the operators.

Everything here builds JVM-side expressions (no Python UDFs), so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Ordering

def newest_first(created: str | Column = "created_at", ident: str | Column = "id") -> list[Column]:
    """The site's "newest first": creation time descending with missing times
    first (as PostgreSQL sorts NULLs under DESC), then the unique id descending
    so that ties have one fixed order."""
    return [col(created).desc_nulls_first(), col(ident).desc()]


def page_of(position: str | Column, size: int) -> Column:
    """1-based page number of a 1-based position."""
    return F.ceil(col(position) / F.lit(size)).cast("int")


# ---------------------------------------------------------------------------
# Ratings and means

def rating_tenths(rating: str | Column = "rating") -> Column:
    """A decimal(2,1) rating as an exact integer number of tenths."""
    return (col(rating) * 10).cast("bigint")


def exact_mean_one_decimal(sum_tenths: str | Column, n: str | Column) -> Column:
    """Exact mean of ratings rounded once, half away from zero, to one decimal.

    With ``s`` the sum of ratings in tenths and ``n`` their count, the rounded
    mean in tenths is ``(2|s| + n) div (2n)`` with the sign of ``s``. Integer
    arithmetic avoids the double rounding of ``round(avg(decimal), 1)``.
    NULL when ``n`` is 0.
    """
    s = col(sum_tenths)
    n = col(n)
    tenths = F.signum(s).cast("bigint") * F.floor((F.abs(s) * 2 + n) / (n * 2)).cast("bigint")
    return F.when(n > 0, (tenths.cast("decimal(20,0)") / 10).cast("decimal(2,1)"))


def js_to_fixed_1(x: str | Column) -> Column:
    """JavaScript ``x.toFixed(1)`` for a non-negative double below 1000.

    ``toFixed`` rounds the exact binary value of ``x`` half up. ``format_number``
    rounds the exact binary value half to even, so the two differ only on exact
    binary ties at the hundredths (x mod 1 is .25 or .75); of those, half-even
    disagrees only for .25, which is nudged up.
    """
    x = col(x)
    nudged = F.when(F.abs(x % 1) == F.lit(0.25), x + F.lit(0.01)).otherwise(x)
    return F.format_number(nudged, 1)


def mean_as_double(sum_tenths: str | Column, n: str | Column) -> Column:
    """The double nearest ``sum_tenths / (10 n)``: IEEE division of two exactly
    representable integers is correctly rounded."""
    return col(sum_tenths).cast("double") / (col(n).cast("double") * 10.0)


# ---------------------------------------------------------------------------
# Text matching

def like_contains_pattern(term: str | Column) -> Column:
    """``'%' || term || '%'`` as a LIKE pattern in which ``%`` and ``_`` stay
    wildcards and a backslash makes the next character literal.

    Spark refuses an escape before an ordinary character, so ``\\x`` becomes
    ``x`` (the same literal match); ``\\%``, ``\\_`` and ``\\\\`` are kept.
    """
    term = col(term)
    fixed = F.regexp_replace(term, r"(\\[%_\\])|\\(.)", "$1$2")
    return F.concat(F.lit("%"), fixed, F.lit("%"))


def contains_ignoring_case(text: str | Column, pattern: Column) -> Column:
    """Lower-cased ``text`` LIKE the lower-cased pattern; false for NULL text."""
    return F.coalesce(F.like(F.lower(col(text)), F.lower(pattern)), F.lit(False))


def is_blank(c: str | Column) -> Column:
    return F.length(F.trim(col(c))) == 0


def or_default(c: str | Column, default: str) -> Column:
    """JavaScript ``c || default`` for strings: NULL and '' both take the default."""
    c = col(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


# Image URLs must end in .jpg, .jpeg or .png (any case), optionally followed by a
# query string without line breaks, at the very end of the value.
IMAGE_URL_PATTERN = r"(?i)\.(jpe?g|png)(\?[^\n\r\u2028\u2029]*)?\z"


def image_url_ok(c: str | Column) -> Column:
    return col(c).rlike(IMAGE_URL_PATTERN)


def genre_slug(c: str | Column) -> Column:
    """Subject slug of a genre: lower-cased, each run of Unicode white space
    (no-break spaces included) replaced by one underscore."""
    return F.regexp_replace(F.lower(col(c)), r"(?U)\s+", "_")


# ---------------------------------------------------------------------------
# Catalogue values

# Cover image URL of the external catalogue for a numeric cover id.
COVER_URL_PREFIX = "https://covers.openlibrary.org/b/id/"
COVER_URL_SUFFIX = "-M.jpg"


def cover_url(cover_id: str | Column) -> Column:
    """Cover URL for a non-zero numeric id, else NULL (so -1 still gives a URL)."""
    c = col(cover_id)
    return F.when(
        c.isNotNull() & (c != 0),
        F.concat(F.lit(COVER_URL_PREFIX), c.cast("bigint").cast("string"), F.lit(COVER_URL_SUFFIX)),
    )


def strip_prefix(c: str | Column, prefix: str) -> Column:
    c = col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def first_n(arr: str | Column, n: int) -> Column:
    """First ``n`` elements, [] for NULL."""
    a = col(arr)
    return F.coalesce(F.slice(a, 1, n), F.array().cast("array<string>"))


def empty_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def genres_text(arr: str | Column, n: int = 3) -> Column:
    """First ``n`` genres joined by ', ' with NULL elements written as ''."""
    return F.coalesce(F.array_join(F.slice(col(arr), 1, n), ", ", ""), F.lit(""))


# ---------------------------------------------------------------------------
# Seeded shuffles

def seeded_rank_key(seed: int, *parts: str | Column) -> Column:
    """A deterministic pseudo-random sort key: a 64-bit hash of the seed and the
    row's identifying columns. Re-running a job with the same seed gives the same
    picks, and recomputation after a lost executor cannot change them."""
    return F.xxhash64(F.lit(seed), *[col(p) for p in parts])
