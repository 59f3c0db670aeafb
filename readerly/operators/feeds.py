"""Site-wide feeds: the public newest-reviews feed and the personalized feed.

Both start from the newest reviews site-wide. The newest N are found with a
global top-k (``orderBy().limit()`` plans as a partial top-k per partition and a
final merge of N rows per partition), so no stage sorts the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerly.functions.exprs import genres_text, newest_first, seeded_rank_key


def newest_reviews_pool(
    reviews: DataFrame, users: DataFrame, reviewed_books: DataFrame, custom_books: DataFrame, n: int
) -> DataFrame:
    """The ``n`` newest reviews by known users, with author and book fields.

    Book fields come from the cache for 'api' reviews and from the custom
    catalogue for 'custom' reviews; other sources get NULLs. The pool is cut
    before the book lookups, so those joins see ``n`` rows."""
    top = _newest_by_known_users(reviews, users, n)
    # The pool has at most n rows: numbering it in one task and broadcasting it
    # to the lookups is bounded by construction.
    ranked = F.broadcast(top.withColumn("pool_rank", F.row_number().over(Window.orderBy(*newest_first("created_at", "id")))))
    names = users.select(F.col("id").alias("user_id"), "username", "profile_img")
    cached = reviewed_books.select(
        F.col("book_key").alias("book_id"), F.lit("api").alias("book_source"),
        F.col("title").alias("c_title"), F.col("cover_img").alias("c_cover"), F.col("genre").alias("c_genre"),
    )
    custom = custom_books.select(
        F.col("book_key").alias("book_id"), F.lit("custom").alias("book_source"),
        F.col("title").alias("k_title"), F.col("cover_img").alias("k_cover"), F.col("genre").alias("k_genre"),
    )
    return (
        ranked.join(names, "user_id", "inner")
        .join(cached, ["book_id", "book_source"], "left")
        .join(custom, ["book_id", "book_source"], "left")
        .select(
            F.col("pool_rank").cast("int").alias("pool_rank"),
            F.col("id").alias("review_id"),
            F.coalesce("rating", F.lit(0).cast("decimal(2,1)")).alias("rating"),
            "review_text", "user_id", "username", "profile_img",
            F.coalesce("c_title", "k_title").alias("book_title"),
            F.coalesce("c_cover", "k_cover").alias("book_cover"),
            F.when(F.col("book_source") == "api", F.col("c_genre"))
            .when(F.col("book_source") == "custom", F.col("k_genre"))
            .alias("genre"),
        )
    )


def _newest_by_known_users(reviews: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest reviews whose author has a users row.

    Most of the newest reviews have known authors, so the newest ``4n`` are
    taken first (a partial top-k per partition, no shuffle of the table) and
    checked against users; only if fewer than ``n`` survive is the whole table
    semi-joined. Both ways give the same rows."""
    known_ids = users.select(F.col("id").alias("user_id"))
    order = newest_first("created_at", "id")
    shortlist = reviews.orderBy(*order).limit(4 * n).join(known_ids, "user_id", "left_semi")
    if shortlist.count() >= n:
        return shortlist.orderBy(*order).limit(n)
    return reviews.join(known_ids, "user_id", "left_semi").orderBy(*order).limit(n)


def community_feed(
    reviews: DataFrame, users: DataFrame, reviewed_books: DataFrame, custom_books: DataFrame, n: int = 12
) -> DataFrame:
    """The ``n`` newest reviews site-wide with author, book title, cover and the
    first three genres as text."""
    pool = newest_reviews_pool(reviews, users, reviewed_books, custom_books, n)
    return pool.select(
        F.col("pool_rank").alias("position"), "review_id", "rating", "review_text", "user_id", "username",
        "profile_img", "book_title", "book_cover", genres_text("genre", 3).alias("genres"),
    )


COMMUNITY_FEED_SQL = """
WITH top AS (
  SELECT r.*, row_number() OVER (ORDER BY r.created_at DESC NULLS FIRST, r.id DESC) AS pos
  FROM reviews r WHERE EXISTS (SELECT 1 FROM users u WHERE u.id = r.user_id)
  QUALIFY pos <= 12
), b AS (
  SELECT t.*, u.username, u.profile_img,
         CASE WHEN t.book_source = 'api' THEN rb.title WHEN t.book_source = 'custom' THEN cb.title END AS book_title,
         CASE WHEN t.book_source = 'api' THEN rb.cover_img WHEN t.book_source = 'custom' THEN cb.cover_img END AS book_cover,
         CASE WHEN t.book_source = 'api' THEN rb.genre WHEN t.book_source = 'custom' THEN cb.genre END AS genre
  FROM top t JOIN users u ON u.id = t.user_id
  LEFT JOIN reviewed_books rb ON rb.book_key = t.book_id AND t.book_source = 'api'
  LEFT JOIN custom_books cb ON cb.book_key = t.book_id AND t.book_source = 'custom'
)
SELECT CAST(pos AS INTEGER) AS position, id AS review_id, CAST(coalesce(rating, 0) AS DECIMAL(2,1)) AS rating,
       review_text, user_id, username, profile_img, book_title, book_cover,
       coalesce(array_to_string(list_transform(genre[1:3], lambda x: coalesce(x, '')), ', '), '') AS genres
FROM b
"""


def _shares_genre(a: F.Column, b: F.Column) -> F.Column:
    """Arrays share an element by exact equality, a NULL element matching a
    NULL element; NULL arrays share nothing."""
    def has_null(arr: F.Column) -> F.Column:
        return F.exists(arr, lambda x: x.isNull())

    return F.coalesce(
        F.arrays_overlap(a, b) | (has_null(a) & has_null(b)),
        F.lit(False),
    ) & a.isNotNull() & b.isNotNull()


def personalized_feed(
    users: DataFrame,
    reviews: DataFrame,
    reviewed_books: DataFrame,
    custom_books: DataFrame,
    pool_size: int = 30,
    minimum: int = 7,
    seed: int = 7,
) -> DataFrame:
    """Per user: the pool reviews sharing a favourite genre in pool order, padded
    to ``minimum`` with randomly chosen unmatched pool reviews.

    The pool is one row of at most ``pool_size`` structs, broadcast to every
    user; matching and padding are array expressions evaluated per user row, so
    there is no join fan-out and no shuffle of the users table."""
    pool = newest_reviews_pool(reviews, users, reviewed_books, custom_books, pool_size)
    packed = pool.agg(
        F.array_sort(F.collect_list(F.struct("pool_rank", "review_id", "genre"))).alias("pool")
    )
    fav = F.col("favorite_genres")
    per_user = users.select(F.col("id").alias("user_id"), "favorite_genres").withColumn("__one", F.lit(1)).join(
        F.broadcast(packed.withColumn("__one", F.lit(1))), "__one"
    )
    tagged = per_user.select(
        "user_id",
        F.transform(
            "pool",
            lambda p: F.struct(
                p["pool_rank"].alias("pool_rank"),
                p["review_id"].alias("review_id"),
                _shares_genre(p["genre"], fav).alias("matched"),
                seeded_rank_key(seed, F.col("user_id"), p["review_id"]).alias("shuffle"),
            ),
        ).alias("tagged"),
    )
    matched = F.filter("tagged", lambda p: p["matched"])
    unmatched = F.array_sort(
        F.filter("tagged", lambda p: ~p["matched"]),
        lambda x, y: F.when(x["shuffle"] < y["shuffle"], -1).when(x["shuffle"] > y["shuffle"], 1).otherwise(0),
    )
    pad = F.greatest(F.lit(minimum) - F.size(matched), F.lit(0))
    feed = F.concat(matched, F.slice(unmatched, 1, pad))
    return tagged.select("user_id", F.posexplode(feed).alias("pos", "r")).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("r.review_id").alias("review_id"),
        F.col("r.pool_rank").alias("pool_rank"),
        F.col("r.matched").alias("matched"),
    )
