"""Rating statistics: per book, per user, and per catalogue row.

Three means are in use on the site and each is kept:

* book pages show the exact mean rounded once, half away from zero, with zeros
  counted and 0.0 when nothing is rated (``book_rating_stats``);
* the dashboard shows the mean of non-zero ratings as one-decimal text produced
  by JavaScript's ``toFixed`` on a double (``user_rating_metrics``);
* the recommender shows the ``toFixed`` text of the mean of all non-NULL ratings
  as a number, NULL when unrated (``catalog_rating_stats``).

Reviews are aggregated once per key (partial aggregation before the shuffle)
and only then joined to the entity table, so the join never sees more than one
row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerly.functions.exprs import (
    exact_mean_one_decimal,
    js_to_fixed_1,
    mean_as_double,
    rating_tenths,
)


def rating_totals(reviews: DataFrame, key: str = "book_id", skip_zero: bool = False) -> DataFrame:
    """Per ``key``: review rows, rated rows and the sum of ratings in tenths."""
    rated = F.col("rating").isNotNull()
    if skip_zero:
        rated = rated & (F.col("rating") != 0)
    return reviews.groupBy(key).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count(F.when(rated, 1)).alias("rated_count"),
        F.sum(F.when(rated, rating_tenths("rating"))).alias("tenths_sum"),
    )


def book_rating_stats(reviews: DataFrame) -> DataFrame:
    """Per distinct ``reviews.book_id``: every row counted, and the exact mean of
    non-NULL ratings (zeros count) rounded once to one decimal, 0.0 if none."""
    t = rating_totals(reviews, "book_id")
    return t.select(
        "book_id",
        F.col("review_count").cast("bigint").alias("review_count"),
        F.coalesce(
            exact_mean_one_decimal("tenths_sum", "rated_count"), F.lit(0).cast("decimal(2,1)")
        ).alias("average_rating"),
    )


BOOK_RATING_STATS_SQL = """
SELECT book_id,
       CAST(count(*) AS BIGINT) AS review_count,
       CAST(CASE WHEN count(rating) = 0 THEN 0
                 ELSE floor((2 * sum(CAST(rating * 10 AS BIGINT)) + count(rating))
                            / (2 * count(rating))) / 10 END AS DECIMAL(2,1)) AS average_rating
FROM reviews
GROUP BY book_id
"""


def user_rating_metrics(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per user: reviews written, and the ``toFixed(1)`` text of the mean of
    ratings that are neither NULL nor 0 ('0.0' when there are none)."""
    t = rating_totals(reviews.where(F.col("user_id").isNotNull()), "user_id", skip_zero=True)
    joined = users.select(F.col("id").alias("user_id")).join(t, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("total_reviews"),
        F.when(
            F.col("rated_count") > 0,
            js_to_fixed_1(mean_as_double("tenths_sum", "rated_count")),
        )
        .otherwise(F.lit("0.0"))
        .alias("avg_rating"),
    )


# DuckDB's '{:.1f}' formats the exact binary value with ties to even; exact
# binary ties at .x25/.x75 are nudged like in js_to_fixed_1.
USER_RATING_METRICS_SQL = """
WITH t AS (
  SELECT user_id, count(*) AS n_all,
         count(*) FILTER (WHERE rating IS NOT NULL AND rating <> 0) AS n,
         sum(CAST(rating * 10 AS BIGINT)) FILTER (WHERE rating IS NOT NULL AND rating <> 0) AS s
  FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
), m AS (
  SELECT user_id, n_all, n, CAST(s AS DOUBLE) / (CAST(n AS DOUBLE) * 10.0) AS x FROM t
)
SELECT u.id AS user_id,
       CAST(coalesce(m.n_all, 0) AS BIGINT) AS total_reviews,
       CASE WHEN coalesce(m.n, 0) = 0 THEN '0.0'
            ELSE format('{:.1f}', CASE WHEN m.x - floor(m.x) = 0.25 THEN m.x + 0.01 ELSE m.x END)
       END AS avg_rating
FROM users u LEFT JOIN m ON m.user_id = u.id
"""


def catalog_rating_stats(
    reviewed_books: DataFrame, custom_books: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per cached book (origin 'cached') and per custom book (origin
    'custom') with review count and the recommender's display defaults."""
    t = rating_totals(reviews, "book_id").withColumnRenamed("book_id", "book_key")
    cached = reviewed_books.select(
        "book_key",
        F.lit("cached").alias("origin"),
        F.col("source"),
        "title",
        "author",
        "cover_img",
        F.col("genre"),
        "description",
    )
    custom = custom_books.select(
        "book_key",
        F.lit("custom").alias("origin"),
        F.lit("custom").alias("source"),
        "title",
        "author",
        "cover_img",
        F.col("genre"),
        "description",
    )
    books = cached.unionByName(custom)
    joined = books.join(t, "book_key", "left")
    return joined.select(
        "book_key",
        "origin",
        "source",
        "title",
        "author",
        "cover_img",
        F.coalesce(F.col("genre"), F.array().cast("array<string>")).alias("genres"),
        F.when(
            F.col("description").isNull() | (F.col("description") == ""),
            F.lit("No description available"),
        )
        .otherwise(F.col("description"))
        .alias("description"),
        F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
        F.when(
            F.col("rated_count") > 0,
            js_to_fixed_1(mean_as_double("tenths_sum", "rated_count")).cast("double"),
        ).alias("avg_rating"),
    )


CATALOG_RATING_STATS_SQL = """
WITH t AS (
  SELECT book_id AS book_key, count(*) AS review_count, count(rating) AS n,
         sum(CAST(rating * 10 AS BIGINT)) AS s
  FROM reviews GROUP BY book_id
), m AS (
  SELECT book_key, review_count, n,
         CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / (CAST(n AS DOUBLE) * 10.0) END AS x
  FROM t
), books AS (
  SELECT book_key, 'cached' AS origin, source, title, author, cover_img, genre, description
  FROM reviewed_books
  UNION ALL
  SELECT book_key, 'custom', 'custom', title, author, cover_img, genre, description
  FROM custom_books
)
SELECT b.book_key, b.origin, b.source, b.title, b.author, b.cover_img,
       coalesce(b.genre, CAST([] AS VARCHAR[])) AS genres,
       CASE WHEN b.description IS NULL OR b.description = '' THEN 'No description available'
            ELSE b.description END AS description,
       CAST(coalesce(m.review_count, 0) AS BIGINT) AS review_count,
       CASE WHEN coalesce(m.n, 0) > 0 THEN CAST(format('{:.1f}',
            CASE WHEN m.x - floor(m.x) = 0.25 THEN m.x + 0.01 ELSE m.x END) AS DOUBLE) END AS avg_rating
FROM books b LEFT JOIN m ON m.book_key = b.book_key
"""
