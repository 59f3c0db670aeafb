"""Book-centric reads: details, catalogue lookups, review listings and search.

A book key may live in three places: the metadata cache (``reviewed_books``),
the admins' catalogue (``custom_books``) and the external catalogue (normalized
work documents). Each reader below resolves keys the way its page does; they
are deliberately not merged into one resolver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerly.functions.exprs import (
    contains_ignoring_case,
    empty_to_null,
    first_n,
    like_contains_pattern,
    newest_first,
    page_of,
)
from readerly.functions.ranking import keyed_positions
from readerly.functions.search import top_matches
from readerly.operators.ratings import BOOK_RATING_STATS_SQL, book_rating_stats
from readerly.operators.social import reaction_totals
from readerly.sources.catalog import (
    CURRENT_DOCUMENTS_SQL,
    NORMALIZE_SEARCH_HITS_SQL,
    NORMALIZE_WORKS_SQL,
    current_documents,
    normalize_search_hits,
)
from readerly.sources.events import commands



def book_details(
    reviewed_books: DataFrame, custom_books: DataFrame, reviews: DataFrame, works: DataFrame
) -> DataFrame:
    """Every known book's metadata from the first of cache, custom catalogue and
    external work document, with its review count and exact average rating.

    The three sources are unioned with a priority and reduced with one
    ``min_by`` aggregate per key; review statistics are aggregated separately
    and joined once per key."""
    cols = ["title", "author", "cover_img", "genre", "description"]
    cached = reviewed_books.select("book_key", F.lit(1).alias("prio"), F.lit("cached").alias("origin"), *cols)
    custom = custom_books.select("book_key", F.lit(2).alias("prio"), F.lit("custom").alias("origin"), *cols)
    external = works.select(
        "book_key", F.lit(3).alias("prio"), F.lit("external").alias("origin"),
        "title", "author", "cover_img", F.col("genres").alias("genre"), "description",
    )
    rows = cached.unionByName(custom).unionByName(external)
    best = rows.groupBy("book_key").agg(
        F.min_by(F.struct("origin", *cols), F.col("prio")).alias("b")
    )
    stats = book_rating_stats(reviews).withColumnRenamed("book_id", "book_key")
    return best.join(stats, "book_key", "left").select(
        "book_key",
        F.col("b.origin").alias("origin"),
        F.col("b.title").alias("title"),
        F.col("b.author").alias("author"),
        F.col("b.cover_img").alias("cover_img"),
        first_n("b.genre", 4).alias("genres"),
        empty_to_null("b.description").alias("description"),
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        F.coalesce("average_rating", F.lit(0).cast("decimal(2,1)")).alias("average_rating"),
    )


def book_details_sql(works_sql: str, stats_sql: str) -> str:
    return f"""
WITH works AS ({works_sql}),
stats AS ({stats_sql}),
rows AS (
  SELECT book_key, 1 AS prio, 'cached' AS origin, title, author, cover_img, genre, description FROM reviewed_books
  UNION ALL
  SELECT book_key, 2, 'custom', title, author, cover_img, genre, description FROM custom_books
  UNION ALL
  SELECT book_key, 3, 'external', title, author, cover_img, genres, description FROM works
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY book_key ORDER BY prio) AS rn FROM rows
)
SELECT b.book_key, b.origin, b.title, b.author, b.cover_img,
       coalesce(b.genre[1:4], CAST([] AS VARCHAR[])) AS genres,
       nullif(b.description, '') AS description,
       CAST(coalesce(s.review_count, 0) AS BIGINT) AS review_count,
       CAST(coalesce(s.average_rating, 0) AS DECIMAL(2,1)) AS average_rating
FROM best b LEFT JOIN stats s ON s.book_id = b.book_key
WHERE b.rn = 1
"""


def lookup_books(reviews: DataFrame, reviewed_books: DataFrame, custom_books: DataFrame) -> DataFrame:
    """For each distinct (book_id, book_source) named by a review: the cache row
    with that key and source, and the custom catalogue row with that key."""
    pairs = reviews.select("book_id", "book_source").distinct()
    cached = reviewed_books.select(
        F.col("book_key").alias("book_id"),
        F.col("source").alias("book_source"),
        F.lit(True).alias("in_cache"),
        F.col("title").alias("cached_title"),
        F.col("author").alias("cached_author"),
        F.col("genre").alias("cached_genre"),
    )
    custom = custom_books.select(
        F.col("book_key").alias("book_id"),
        F.col("id").alias("custom_id"),
        F.col("title").alias("custom_title"),
        F.col("author").alias("custom_author"),
    )
    return (
        pairs.join(cached, ["book_id", "book_source"], "left")
        .join(custom, "book_id", "left")
        .select(
            "book_id", "book_source", F.coalesce("in_cache", F.lit(False)).alias("in_cache"),
            "cached_title", "cached_author", "cached_genre", "custom_id", "custom_title", "custom_author",
        )
    )


LOOKUP_BOOKS_SQL = """
WITH p AS (SELECT DISTINCT book_id, book_source FROM reviews)
SELECT p.book_id, p.book_source, rb.book_key IS NOT NULL AS in_cache,
       rb.title AS cached_title, rb.author AS cached_author, rb.genre AS cached_genre,
       cb.id AS custom_id, cb.title AS custom_title, cb.author AS custom_author
FROM p
LEFT JOIN reviewed_books rb ON rb.book_key = p.book_id AND rb.source = p.book_source
LEFT JOIN custom_books cb ON cb.book_key = p.book_id
"""


def stored_search_terms(catalog_docs: DataFrame) -> DataFrame:
    """Terms of every stored search fetch (any status), exactly as typed."""
    return catalog_docs.where(F.col("kind") == "search").select(F.col("doc_key").alias("term")).distinct()


def search_custom_books(custom_books: DataFrame, terms: DataFrame, limit: int = 5) -> DataFrame:
    """For each non-empty term, the custom books whose lower-cased title or
    author contains it, the ``limit`` smallest ids ranked by id."""
    terms = terms.where(F.col("term") != "")
    hits = top_matches(terms, custom_books.select(F.col("id").alias("custom_id"), "title", "author"), "custom_id", ["title", "author"], limit)
    books = custom_books.select(
        F.col("id").alias("custom_id"), "book_key", "title", "author", "cover_img",
        first_n("genre", 3).alias("genres"), empty_to_null("description").alias("description"),
    )
    return hits.join(books, "custom_id").select(
        "term", "rank", "book_key", "title", "author", "cover_img", "genres", "description",
        F.lit("custom").alias("source"),
    )


SEARCH_CUSTOM_BOOKS_SQL = r"""
WITH terms AS (SELECT DISTINCT doc_key AS term FROM catalog_docs WHERE kind = 'search' AND doc_key <> ''),
m AS (
  SELECT t.term, b.* FROM terms t JOIN custom_books b
    ON lower(b.title) LIKE '%' || lower(t.term) || '%' ESCAPE '\'
    OR lower(b.author) LIKE '%' || lower(t.term) || '%' ESCAPE '\'
),
r AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY id) AS rk FROM m)
SELECT term, CAST(rk AS INTEGER) AS rank, book_key, title, author, cover_img,
       coalesce(genre[1:3], CAST([] AS VARCHAR[])) AS genres, nullif(description, '') AS description,
       'custom' AS source
FROM r WHERE rk <= 5
"""


def search_books(catalog_docs: DataFrame, custom_books: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """For each stored term whose current search document is usable: its
    external hits in rank order, then its matching custom books, numbered
    together (at most 12 + 5 rows). Nothing is de-duplicated."""
    current = current if current is not None else current_documents(catalog_docs)
    ok_terms = current.where((F.col("kind") == "search") & (F.col("status") == "ok")).select(
        F.col("doc_key").alias("term")
    )
    hits = normalize_search_hits(current)
    api = hits.select(
        "term", F.lit("api").alias("tier"), F.lit(1).alias("tier_no"), F.col("hit_rank").alias("r"),
        "book_key", "title", "author", "cover_img", "genres", "description",
    )
    custom = search_custom_books(custom_books, ok_terms).select(
        "term", F.lit("custom").alias("tier"), F.lit(2).alias("tier_no"), F.col("rank").alias("r"),
        "book_key", "title", "author", "cover_img", "genres", "description",
    )
    rows = api.unionByName(custom)
    # At most 17 rows per term, so a plain window is bounded.
    from pyspark.sql import Window

    w = Window.partitionBy("term").orderBy("tier_no", "r")
    return rows.withColumn("position", F.row_number().over(w).cast("int")).select(
        "term", "position", "tier", "book_key", "title", "author", "cover_img", "genres", "description"
    )


def search_books_sql(hits_sql: str, custom_sql: str, current_sql: str) -> str:
    return f"""
WITH cur AS ({current_sql}),
ok AS (SELECT doc_key AS term FROM cur WHERE kind = 'search' AND status = 'ok'),
hits AS ({hits_sql}),
cust AS ({custom_sql}),
rows AS (
  SELECT term, 'api' AS tier, 1 AS tier_no, hit_rank AS r, book_key, title, author, cover_img, genres, description FROM hits
  UNION ALL
  SELECT c.term, 'custom', 2, c.rank, c.book_key, c.title, c.author, c.cover_img, c.genres, c.description
  FROM cust c JOIN ok ON ok.term = c.term
)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY tier_no, r) AS INTEGER) AS position,
       tier, book_key, title, author, cover_img, genres, description
FROM rows
"""


def book_reviews(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Every book's reviews by known users, newest first, with the book's review
    count and exact average over all its reviews (listed or not)."""
    stats = book_rating_stats(reviews)
    listed = reviews.join(
        users.select(F.col("id").alias("user_id"), "username", "profile_img"), "user_id", "inner"
    )
    numbered = keyed_positions(listed, ["book_id"], newest_first("created_at", "id"))
    return numbered.join(stats, "book_id", "left").select(
        "book_id", "position", F.col("id").alias("review_id"), "rating", "review_text", "created_at",
        "username", "profile_img", "review_count", "average_rating",
    )


def book_reviews_sql(stats_sql: str) -> str:
    return f"""
WITH stats AS ({stats_sql}),
l AS (
  SELECT r.*, u.username, u.profile_img,
         row_number() OVER (PARTITION BY r.book_id ORDER BY r.created_at DESC NULLS FIRST, r.id DESC) AS pos
  FROM reviews r JOIN users u ON u.id = r.user_id
)
SELECT l.book_id, CAST(l.pos AS INTEGER) AS position, l.id AS review_id, l.rating, l.review_text, l.created_at,
       l.username, l.profile_img, s.review_count, s.average_rating
FROM l JOIN stats s ON s.book_id = l.book_id
"""


def book_reviews_by_source(reviews: DataFrame, users: DataFrame, reviewed_books: DataFrame) -> DataFrame:
    """Reviews by known users, with author fields and any cached metadata of
    the book (cache matched on key only)."""
    return (
        reviews.join(users.select(F.col("id").alias("user_id"), "username", "profile_img"), "user_id", "inner")
        .join(
            reviewed_books.select(F.col("book_key").alias("book_id"), "title", "author", "cover_img", "genre"),
            "book_id",
            "left",
        )
        .select(
            F.col("id").alias("review_id"), "book_id", "book_source", "user_id", "rating", "review_text",
            "created_at", "updated_at", "username", "profile_img", "title", "author", "cover_img", "genre",
        )
    )


BOOK_REVIEWS_BY_SOURCE_SQL = """
SELECT r.id AS review_id, r.book_id, r.book_source, r.user_id, r.rating, r.review_text, r.created_at,
       r.updated_at, u.username, u.profile_img, rb.title, rb.author, rb.cover_img, rb.genre
FROM reviews r JOIN users u ON u.id = r.user_id
LEFT JOIN reviewed_books rb ON rb.book_key = r.book_id
"""


def user_book_review(events: DataFrame, reviews: DataFrame, users: DataFrame) -> DataFrame:
    """For each (user, book) a create command names: the user's existing review
    of that book (smallest id, any source), if the user exists."""
    pairs = (
        commands(events, ["create_review"])
        .where(F.col("actor_id").isNotNull() & F.col("book_key").isNotNull())
        .select(F.col("actor_id").alias("user_id"), F.col("book_key").alias("book_id"))
        .distinct()
    )
    first_review = (
        reviews.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "book_id")
        .agg(F.min_by(F.struct("id", "rating", "review_text", "created_at"), F.col("id")).alias("r"))
        .join(users.select(F.col("id").alias("user_id"), "username", "profile_img"), "user_id", "inner")
    )
    return pairs.join(first_review, ["user_id", "book_id"], "left").select(
        "user_id", "book_id", F.col("r.id").alias("review_id"), F.col("r.rating").alias("rating"),
        F.col("r.review_text").alias("review_text"), F.col("r.created_at").alias("created_at"),
        "username", "profile_img",
    )


USER_BOOK_REVIEW_SQL = """
WITH p AS (
  SELECT DISTINCT actor_id AS user_id, book_key AS book_id FROM app_events
  WHERE action = 'create_review' AND actor_id IS NOT NULL AND book_key IS NOT NULL
),
f AS (
  SELECT r.*, u.username, u.profile_img,
         row_number() OVER (PARTITION BY r.user_id, r.book_id ORDER BY r.id) AS rn
  FROM reviews r JOIN users u ON u.id = r.user_id
)
SELECT p.user_id, p.book_id, f.id AS review_id, f.rating, f.review_text, f.created_at, f.username, f.profile_img
FROM p LEFT JOIN f ON f.user_id = p.user_id AND f.book_id = p.book_id AND f.rn = 1
"""


def user_reviews(reviews: DataFrame, reviewed_books: DataFrame, custom_books: DataFrame) -> DataFrame:
    """Every user's reviews newest first with their total. Each book field comes
    from the cache row if that value is non-NULL, else from the custom book
    (custom-source reviews only)."""
    r = reviews.where(F.col("user_id").isNotNull())
    totals = r.groupBy("user_id").agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    cache = reviewed_books.select(
        F.col("book_key").alias("book_id"),
        F.col("title").alias("c_title"), F.col("author").alias("c_author"),
        F.col("cover_img").alias("c_cover"), F.col("genre").alias("c_genre"),
    )
    custom = custom_books.select(
        F.col("book_key").alias("book_id"), F.lit("custom").alias("book_source"),
        F.col("title").alias("k_title"), F.col("author").alias("k_author"),
        F.col("cover_img").alias("k_cover"), F.col("genre").alias("k_genre"),
    )
    enriched = r.join(cache, "book_id", "left").join(custom, ["book_id", "book_source"], "left")
    numbered = keyed_positions(enriched, ["user_id"], newest_first("created_at", "id"))
    return numbered.join(totals, "user_id").select(
        "user_id", "position", F.col("id").alias("review_id"), "book_id", "book_source", "rating",
        "review_text", "created_at", "updated_at",
        F.coalesce("c_title", "k_title").alias("title"),
        F.coalesce("c_author", "k_author").alias("author"),
        F.coalesce("c_cover", "k_cover").alias("cover_img"),
        F.coalesce("c_genre", "k_genre").alias("genre"),
        "total",
    )


USER_REVIEWS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS FIRST, id DESC) AS pos,
         count(*) OVER (PARTITION BY user_id) AS total
  FROM reviews WHERE user_id IS NOT NULL
)
SELECT r.user_id, CAST(r.pos AS INTEGER) AS position, r.id AS review_id, r.book_id, r.book_source, r.rating,
       r.review_text, r.created_at, r.updated_at,
       coalesce(rb.title, cb.title) AS title, coalesce(rb.author, cb.author) AS author,
       coalesce(rb.cover_img, cb.cover_img) AS cover_img, coalesce(rb.genre, cb.genre) AS genre,
       CAST(r.total AS BIGINT) AS total
FROM r
LEFT JOIN reviewed_books rb ON rb.book_key = r.book_id
LEFT JOIN custom_books cb ON cb.book_key = r.book_id AND r.book_source = 'custom'
"""


def review_details(
    reviews: DataFrame,
    users: DataFrame,
    reviewed_books: DataFrame,
    review_likes: DataFrame,
    review_unlikes: DataFrame,
) -> DataFrame:
    """Reviews by known users of cached books, with author, cached metadata and
    like and dislike counts.

    The joins run on the reviews' keys alone; the texts, which are most of the
    table, join the result once."""
    keys = ["id", "user_id", "book_id"]
    counts = reaction_totals(review_likes, review_unlikes).withColumnRenamed("review_id", "id")
    details = (
        reviews.select(*keys).distinct()
        .join(counts, "id", "left")
        .join(users.select(F.col("id").alias("user_id"), "username", "profile_img"), "user_id", "inner")
        .join(
            reviewed_books.select(
                F.col("book_key").alias("book_id"), F.col("title"), F.col("author"), F.col("cover_img"), F.col("genre")
            ),
            "book_id",
            "inner",
        )
        .withColumnsRenamed({k: f"d_{k}" for k in keys})
    )
    same = F.col("id").eqNullSafe(F.col("d_id")) & (F.col("user_id") == F.col("d_user_id")) & (F.col("book_id") == F.col("d_book_id"))
    return (
        reviews.join(details, same)
        .select(
            F.col("id").alias("review_id"), "user_id", "book_id", "book_source", "rating", "review_text",
            "created_at", "updated_at", "username", "profile_img", "title", "author", "cover_img",
            first_n("genre", 1 << 30).alias("genres"),
            F.coalesce("likes", F.lit(0)).cast("bigint").alias("likes"),
            F.coalesce("unlikes", F.lit(0)).cast("bigint").alias("unlikes"),
        )
    )


REVIEW_DETAILS_SQL = """
SELECT r.id AS review_id, r.user_id, r.book_id, r.book_source, r.rating, r.review_text, r.created_at,
       r.updated_at, u.username, u.profile_img, rb.title, rb.author, rb.cover_img,
       coalesce(rb.genre, CAST([] AS VARCHAR[])) AS genres,
       CAST((SELECT count(*) FROM review_likes l WHERE l.review_id = r.id) AS BIGINT) AS likes,
       CAST((SELECT count(*) FROM review_unlikes x WHERE x.review_id = r.id) AS BIGINT) AS unlikes
FROM reviews r JOIN users u ON u.id = r.user_id JOIN reviewed_books rb ON rb.book_key = r.book_id
"""


def search_reviews(reviews: DataFrame, users: DataFrame, term: str = "ka", page_size: int = 9) -> DataFrame:
    """Per book, the reviews by known users whose author name or text contains
    ``term`` (LIKE wildcards), numbered by review id descending, in pages."""
    pattern = like_contains_pattern(F.lit(term))
    listed = reviews.join(users.select(F.col("id").alias("user_id"), "username", "profile_img"), "user_id", "inner")
    matched = listed.where(contains_ignoring_case("username", pattern) | contains_ignoring_case("review_text", pattern))
    numbered = keyed_positions(matched, ["book_id"], [F.col("id").desc()])
    return numbered.select(
        "book_id", "position", page_of("position", page_size).alias("page"), F.col("id").alias("review_id"),
        "rating", "review_text", "username", "profile_img",
    )


SEARCH_REVIEWS_SQL = r"""
WITH m AS (
  SELECT r.*, u.username, u.profile_img FROM reviews r JOIN users u ON u.id = r.user_id
  WHERE lower(u.username) LIKE '%ka%' ESCAPE '\' OR coalesce(lower(r.review_text) LIKE '%ka%' ESCAPE '\', false)
), n AS (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY id DESC) AS pos FROM m
)
SELECT book_id, CAST(pos AS INTEGER) AS position, CAST(ceil(pos / 9) AS INTEGER) AS page, id AS review_id,
       rating, review_text, username, profile_img
FROM n
"""


# Reference SQL of the composed readers, over the same views as the operators.
BOOK_DETAILS_SQL = book_details_sql(NORMALIZE_WORKS_SQL, BOOK_RATING_STATS_SQL)
BOOK_REVIEWS_SQL = book_reviews_sql(BOOK_RATING_STATS_SQL)
SEARCH_BOOKS_SQL = search_books_sql(NORMALIZE_SEARCH_HITS_SQL, SEARCH_CUSTOM_BOOKS_SQL, CURRENT_DOCUMENTS_SQL)
