"""Paged listings: every page of every user, review or receiver at once.

A site page shows ``LIMIT size OFFSET (page - 1) * size`` rows for one key.
Here each listed row gets its 1-based ``position`` within its key and
``page = ceil(position / size)``; one page for one key is a filter on the
result. Positions come from ``keyed_positions`` (a window per key, ending in the
unique id so positions are deterministic). Totals are separate per-key
aggregates, partially aggregated before their shuffle and joined back, since
the listing may drop rows a total counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerly.functions.exprs import newest_first, page_of
from readerly.functions.frames import attach_one_row
from readerly.functions.ranking import keyed_positions
from readerly.operators.social import comment_like_totals, follow_counts


def custom_books_page(custom_books: DataFrame, size: int = 9) -> DataFrame:
    """The custom catalogue newest first, with page, total count, page count and
    next/previous flags."""
    numbered = keyed_positions(custom_books, [], newest_first("created_at", "id"))
    total = custom_books.agg(F.count(F.lit(1)).cast("bigint").alias("total_count")).withColumn(
        "total_pages", F.ceil(F.col("total_count") / F.lit(size)).cast("int")
    )
    out = attach_one_row(numbered, total).withColumn("page", page_of("position", size))
    return out.select(
        "position", "page", "id", "book_key", "title", "author", "genre", "description", "cover_img",
        "created_by", "created_at", "total_count", "total_pages",
        (F.col("page") < F.col("total_pages")).alias("has_next"),
        (F.col("page") > 1).alias("has_prev"),
    )


CUSTOM_BOOKS_PAGE_SQL = """
WITH n AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS pos,
         count(*) OVER () AS total_count
  FROM custom_books
)
SELECT CAST(pos AS INTEGER) AS position, CAST(ceil(pos / 9) AS INTEGER) AS page, id, book_key, title, author,
       genre, description, cover_img, created_by, created_at, CAST(total_count AS BIGINT) AS total_count,
       CAST(ceil(total_count / 9) AS INTEGER) AS total_pages,
       ceil(pos / 9) < ceil(total_count / 9) AS has_next, ceil(pos / 9) > 1 AS has_prev
FROM n
"""


def followers_page(followers: DataFrame, users: DataFrame, size: int = 12) -> DataFrame:
    """Each user's followers (known accounts only), newest edge first, with the
    total of all in-edges and whether the listed user follows each back."""
    totals = followers.groupBy("following_id").agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    listed = followers.join(
        users.select(F.col("id").alias("follower_id"), "username", "profile_img"), "follower_id", "inner"
    )
    back = followers.select(
        F.col("follower_id").alias("following_id"), F.col("following_id").alias("follower_id")
    ).distinct().withColumn("viewer_follows", F.lit(True))
    numbered = keyed_positions(listed, ["following_id"], newest_first("created_at", "id"))
    return (
        numbered.join(back, ["following_id", "follower_id"], "left")
        .join(totals, "following_id", "inner")
        .select(
            F.col("following_id").alias("user_id"), "position", page_of("position", size).alias("page"),
            "follower_id", "username", "profile_img",
            F.coalesce("viewer_follows", F.lit(False)).alias("viewer_follows"), "total",
        )
    )


FOLLOWERS_PAGE_SQL = """
WITH n AS (
  SELECT f.*, u.username, u.profile_img,
         row_number() OVER (PARTITION BY f.following_id ORDER BY f.created_at DESC NULLS FIRST, f.id DESC) AS pos
  FROM followers f JOIN users u ON u.id = f.follower_id
)
SELECT n.following_id AS user_id, CAST(n.pos AS INTEGER) AS position, CAST(ceil(n.pos / 12) AS INTEGER) AS page,
       n.follower_id, n.username, n.profile_img,
       EXISTS (SELECT 1 FROM followers b WHERE b.follower_id = n.following_id AND b.following_id = n.follower_id) AS viewer_follows,
       CAST((SELECT count(*) FROM followers t WHERE t.following_id = n.following_id) AS BIGINT) AS total
FROM n
"""


def following_page(followers: DataFrame, users: DataFrame, size: int = 12) -> DataFrame:
    """The accounts each user follows (known accounts only), newest edge first,
    with the total of all out-edges."""
    totals = followers.groupBy("follower_id").agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    listed = followers.join(
        users.select(F.col("id").alias("following_id"), "username", "profile_img"), "following_id", "inner"
    )
    numbered = keyed_positions(listed, ["follower_id"], newest_first("created_at", "id"))
    return numbered.join(totals, "follower_id", "inner").select(
        F.col("follower_id").alias("user_id"), "position", page_of("position", size).alias("page"),
        "following_id", "username", "profile_img", "total",
    )


FOLLOWING_PAGE_SQL = """
WITH n AS (
  SELECT f.*, u.username, u.profile_img,
         row_number() OVER (PARTITION BY f.follower_id ORDER BY f.created_at DESC NULLS FIRST, f.id DESC) AS pos
  FROM followers f JOIN users u ON u.id = f.following_id
)
SELECT n.follower_id AS user_id, CAST(n.pos AS INTEGER) AS position, CAST(ceil(n.pos / 12) AS INTEGER) AS page,
       n.following_id, n.username, n.profile_img,
       CAST((SELECT count(*) FROM followers t WHERE t.follower_id = n.follower_id) AS BIGINT) AS total
FROM n
"""


def edge_pages(edges: DataFrame, users: DataFrame, size: int = 12) -> DataFrame:
    """Both listings of every account in one: its followers and the accounts it follows.

    Edges to or from unknown accounts are not listed but count in ``total``. Made
    for communities where one account holds a large part of all edges:
    ``keyed_positions`` spreads such an account over many tasks."""
    end = "struct<direction:string,user_id:bigint,other_id:bigint>"
    sides = F.array(
        F.struct(F.lit("followers"), "following_id", "follower_id").cast(end),
        F.struct(F.lit("following"), "follower_id", "following_id").cast(end),
    )
    sided = edges.select(F.col("id").alias("edge_id"), "created_at", F.inline(sides))
    totals = sided.groupBy("user_id", "direction").agg(F.count(F.lit(1)).alias("total"))
    names = users.select(F.col("id").alias("other_id"), "username", "profile_img")
    numbered = keyed_positions(
        sided.join(names, "other_id"), ["user_id", "direction"], newest_first("created_at", "edge_id")
    )
    followed = edges.select(
        F.col("follower_id").alias("user_id"), F.col("following_id").alias("other_id"), F.lit(True).alias("follows")
    ).distinct()
    return numbered.join(followed, ["user_id", "other_id"], "left").join(totals, ["user_id", "direction"]).select(
        "user_id", "direction", "position", page_of("position", size).alias("page"), "edge_id", "other_id",
        "username", "profile_img", F.coalesce("follows", F.lit(False)).alias("follows"), "total",
    )


EDGE_PAGES_SQL = """
WITH sided AS (
  SELECT following_id AS user_id, 'followers' AS direction, follower_id AS other_id, id, created_at FROM viral_followers
  UNION ALL
  SELECT follower_id, 'following', following_id, id, created_at FROM viral_followers
),
totals AS (SELECT user_id, direction, count(*) AS total FROM sided GROUP BY ALL),
n AS (
  SELECT s.*, u.username, u.profile_img,
         row_number() OVER (PARTITION BY s.user_id, s.direction ORDER BY s.created_at DESC NULLS FIRST, s.id DESC) AS pos
  FROM sided s JOIN users u ON u.id = s.other_id
)
SELECT user_id, direction, CAST(pos AS INTEGER) AS position, CAST(ceil(pos / 12) AS INTEGER) AS page, n.id AS edge_id,
       other_id, username, profile_img,
       (user_id, other_id) IN (SELECT (follower_id, following_id) FROM viral_followers) AS follows, total
FROM n JOIN totals USING (user_id, direction)
"""


def _listed_comments(comments: DataFrame, users: DataFrame, comment_likes: DataFrame, size: int) -> DataFrame:
    totals = comments.groupBy("review_id").agg(F.count(F.lit(1)).cast("bigint").alias("total_count"))
    likes = comment_like_totals(comment_likes).withColumnRenamed("comment_id", "id")
    listed = comments.join(users.select(F.col("id").alias("user_id"), "username", "profile_img"), "user_id", "inner")
    numbered = keyed_positions(listed, ["review_id"], newest_first("created_at", "id"))
    return (
        numbered.join(likes, "id", "left")
        .join(totals, "review_id", "inner")
        .withColumn("likes_count", F.coalesce("likes_count", F.lit(0)).cast("bigint"))
        .withColumn("page", page_of("position", size))
    )


def comments_page(
    comments: DataFrame, users: DataFrame, comment_likes: DataFrame, reviews: DataFrame, size: int = 20
) -> DataFrame:
    """Each review's comments by known users, newest first, with like counts,
    whether the review's author liked each comment, and the review's total."""
    base = _listed_comments(comments, users, comment_likes, size)
    owners = reviews.select(F.col("id").alias("review_id"), F.col("user_id").alias("review_owner"))
    author_likes = comment_likes.select(
        F.col("user_id").alias("review_owner"), F.col("comment_id").alias("id")
    ).distinct().withColumn("liked_by_author", F.lit(True))
    return (
        base.join(owners, "review_id", "left")
        .join(author_likes, ["review_owner", "id"], "left")
        .select(
            "review_id", "position", "page", F.col("id").alias("comment_id"), "text", "user_id", "created_at",
            "username", "profile_img", "likes_count",
            F.coalesce("liked_by_author", F.lit(False)).alias("liked_by_author"), "total_count",
        )
    )


COMMENTS_PAGE_SQL = """
WITH n AS (
  SELECT c.*, u.username, u.profile_img,
         row_number() OVER (PARTITION BY c.review_id ORDER BY c.created_at DESC NULLS FIRST, c.id DESC) AS pos
  FROM comments c JOIN users u ON u.id = c.user_id
)
SELECT n.review_id, CAST(n.pos AS INTEGER) AS position, CAST(ceil(n.pos / 20) AS INTEGER) AS page,
       n.id AS comment_id, n.text, n.user_id, n.created_at, n.username, n.profile_img,
       CAST((SELECT count(*) FROM comment_likes l WHERE l.comment_id = n.id) AS BIGINT) AS likes_count,
       EXISTS (SELECT 1 FROM reviews r JOIN comment_likes l ON l.user_id = r.user_id
               WHERE r.id = n.review_id AND l.comment_id = n.id) AS liked_by_author,
       CAST((SELECT count(*) FROM comments t WHERE t.review_id = n.review_id) AS BIGINT) AS total_count
FROM n
"""

# Default clock for relative ages: later than every stored comment.
DEFAULT_AS_OF = "2026-10-01 00:00:00"


def relative_age(created: str, as_of: str) -> F.Column:
    """The site's "N units ago" phrase for an instant, measured at ``as_of``.

    Minutes are rounded half up; from two months on, whole calendar months
    decide between months and "about / over / almost N years"."""
    t = F.col(created)
    now = F.to_timestamp(F.lit(as_of))
    micros = F.unix_micros(now) - F.unix_micros(t)
    m = F.floor((micros + F.lit(30_000_000)) / F.lit(60_000_000)).cast("bigint")
    # Whole calendar months: the calendar-month difference, less one when the
    # clock moved back by that many months is still before the start.
    calendar = (F.year(now) * 12 + F.month(now)) - (F.year(t) * 12 + F.month(t))
    shifted = F.timestamp_add("MONTH", -calendar, now)
    months = (calendar - F.when(shifted < t, 1).otherwise(0)).cast("bigint")

    def r(x):
        return F.floor(x + F.lit(0.5)).cast("bigint")

    def plural(n, unit):
        return F.concat(n.cast("string"), F.lit(" "), F.when(n == 1, F.lit(unit)).otherwise(F.lit(unit + "s")))

    hours = r(m / 60.0)
    days = r(m / 1440.0)
    month_k = r(m / 43200.0)
    years = F.floor(months / 12).cast("bigint")
    rem = months % 12
    phrase = (
        F.when(m == 0, F.lit("less than a minute"))
        .when(m < 45, plural(m, "minute"))
        .when(m < 90, F.lit("about 1 hour"))
        .when(m < 1440, F.concat(F.lit("about "), plural(hours, "hour")))
        .when(m < 2520, F.lit("1 day"))
        .when(m < 43200, plural(days, "day"))
        .when(m < 86400, F.concat(F.lit("about "), plural(month_k, "month")))
        .when(months < 12, plural(month_k, "month"))
        .when(rem < 3, F.concat(F.lit("about "), plural(years, "year")))
        .when(rem < 9, F.concat(F.lit("over "), plural(years, "year")))
        .otherwise(F.concat(F.lit("almost "), plural(years + 1, "year")))
    )
    return F.concat(phrase, F.lit(" ago"))


def comments_with_age(
    comments: DataFrame, users: DataFrame, comment_likes: DataFrame, as_of: str = DEFAULT_AS_OF, size: int = 20
) -> DataFrame:
    """The rows of ``comments_page`` with a relative-age phrase instead of the
    author-like flag and total."""
    base = _listed_comments(comments, users, comment_likes, size)
    return base.select(
        "review_id", "position", "page", F.col("id").alias("comment_id"), "text", "user_id", "created_at",
        "username", "profile_img", "likes_count", relative_age("created_at", as_of).alias("relative_time"),
    )


def _plural_sql(n: str, unit: str) -> str:
    return f"CAST({n} AS VARCHAR) || ' ' || CASE WHEN {n} = 1 THEN '{unit}' ELSE '{unit}s' END"


COMMENTS_WITH_AGE_SQL = f"""
WITH n AS (
  SELECT c.*, u.username, u.profile_img,
         row_number() OVER (PARTITION BY c.review_id ORDER BY c.created_at DESC NULLS FIRST, c.id DESC) AS pos,
         CAST(floor((epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00') - epoch_us(c.created_at) + 30000000) / 60000000) AS BIGINT) AS m,
         CAST(datepart('year', age(TIMESTAMPTZ '2026-10-01 00:00:00+00', c.created_at)) * 12
              + datepart('month', age(TIMESTAMPTZ '2026-10-01 00:00:00+00', c.created_at)) AS BIGINT) AS mon
  FROM comments c JOIN users u ON u.id = c.user_id
), k AS (
  SELECT *, CAST(floor(m / 60 + 0.5) AS BIGINT) AS h, CAST(floor(m / 1440 + 0.5) AS BIGINT) AS d,
         CAST(floor(m / 43200 + 0.5) AS BIGINT) AS mk, CAST(floor(mon / 12) AS BIGINT) AS y, mon % 12 AS rm
  FROM n
)
SELECT review_id, CAST(pos AS INTEGER) AS position, CAST(ceil(pos / 20) AS INTEGER) AS page, id AS comment_id,
       text, user_id, created_at, username, profile_img,
       CAST((SELECT count(*) FROM comment_likes l WHERE l.comment_id = k.id) AS BIGINT) AS likes_count,
       CASE WHEN m = 0 THEN 'less than a minute'
            WHEN m < 45 THEN {_plural_sql('m', 'minute')}
            WHEN m < 90 THEN 'about 1 hour'
            WHEN m < 1440 THEN 'about ' || {_plural_sql('h', 'hour')}
            WHEN m < 2520 THEN '1 day'
            WHEN m < 43200 THEN {_plural_sql('d', 'day')}
            WHEN m < 86400 THEN 'about ' || {_plural_sql('mk', 'month')}
            WHEN mon < 12 THEN {_plural_sql('mk', 'month')}
            WHEN rm < 3 THEN 'about ' || {_plural_sql('y', 'year')}
            WHEN rm < 9 THEN 'over ' || {_plural_sql('y', 'year')}
            ELSE 'almost ' || {_plural_sql('(y + 1)', 'year')} END || ' ago' AS relative_time
FROM k
"""


def notification_inbox(notifications: DataFrame, users: DataFrame, size: int = 25) -> DataFrame:
    """Each receiver's notifications from known senders, newest first, read or
    not, with the sender's name and image."""
    listed = notifications.join(
        users.select(
            F.col("id").alias("sender_id"), F.col("username").alias("sender_username"),
            F.col("profile_img").alias("sender_profile_img"),
        ),
        "sender_id",
        "inner",
    )
    numbered = keyed_positions(listed, ["receiver_id"], newest_first("created_at", "id"))
    return numbered.select(
        "receiver_id", "position", page_of("position", size).alias("page"), "id", "sender_id", "type", "message",
        "target_type", "target_id", "is_read", "created_at", "sender_username", "sender_profile_img",
    )


NOTIFICATION_INBOX_SQL = """
SELECT n.receiver_id,
       CAST(row_number() OVER (PARTITION BY n.receiver_id ORDER BY n.created_at DESC NULLS FIRST, n.id DESC) AS INTEGER) AS position,
       CAST(ceil(row_number() OVER (PARTITION BY n.receiver_id ORDER BY n.created_at DESC NULLS FIRST, n.id DESC) / 25) AS INTEGER) AS page,
       n.id, n.sender_id, n.type, n.message, n.target_type, n.target_id, n.is_read, n.created_at,
       u.username AS sender_username, u.profile_img AS sender_profile_img
FROM notifications n JOIN users u ON u.id = n.sender_id
"""


def profile_page(
    users: DataFrame, followers: DataFrame, reviews: DataFrame, reviewed_books: DataFrame, size: int = 9
) -> DataFrame:
    """Per user: a header row at position 0 (profile, follow counts, review
    total, page count), then their reviews of cached books newest first. The
    review total counts reviews without a cache row too."""
    counts = follow_counts(users, followers)
    totals = reviews.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_reviews")
    )
    profile = (
        users.select(F.col("id").alias("user_id"), "username", "profile_img", "bio", "favorite_genres")
        .join(counts, "user_id", "left")
        .join(totals, "user_id", "left")
        .withColumn("total_reviews", F.coalesce("total_reviews", F.lit(0)).cast("bigint"))
        .withColumn("total_pages", F.ceil(F.col("total_reviews") / F.lit(size)).cast("bigint"))
    )
    listed = reviews.join(
        reviewed_books.select(
            F.col("book_key").alias("book_id"), "title", "author", "cover_img", "genre",
            F.col("description"),
        ),
        "book_id",
        "inner",
    )
    numbered = keyed_positions(listed.where("user_id IS NOT NULL"), ["user_id"], newest_first("created_at", "id"))
    review_rows = numbered.join(profile, "user_id", "inner").select(
        "user_id", "position", page_of("position", size).alias("page"), "username", "profile_img", "bio",
        "favorite_genres", "followers", "following", "total_reviews", "total_pages",
        F.col("id").alias("review_id"), "rating", "review_text", "created_at", "book_id", "title", "author",
        "cover_img", "genre", "description",
    )
    header = profile.select(
        "user_id", F.lit(0).alias("position"), F.lit(0).alias("page"), "username", "profile_img", "bio",
        "favorite_genres", "followers", "following", "total_reviews", "total_pages",
        F.lit(None).cast("bigint").alias("review_id"), F.lit(None).cast("decimal(2,1)").alias("rating"),
        F.lit(None).cast("string").alias("review_text"), F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("string").alias("book_id"), F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("author"), F.lit(None).cast("string").alias("cover_img"),
        F.lit(None).cast("array<string>").alias("genre"), F.lit(None).cast("string").alias("description"),
    )
    return header.unionByName(review_rows)


PROFILE_PAGE_SQL = """
WITH p AS (
  SELECT u.id AS user_id, u.username, u.profile_img, u.bio, u.favorite_genres,
         CAST((SELECT count(*) FROM followers f WHERE f.following_id = u.id) AS BIGINT) AS followers,
         CAST((SELECT count(*) FROM followers f WHERE f.follower_id = u.id) AS BIGINT) AS following,
         CAST((SELECT count(*) FROM reviews r WHERE r.user_id = u.id) AS BIGINT) AS total_reviews
  FROM users u
), r AS (
  SELECT r.*, rb.title, rb.author, rb.cover_img, rb.genre, rb.description,
         row_number() OVER (PARTITION BY r.user_id ORDER BY r.created_at DESC NULLS FIRST, r.id DESC) AS pos
  FROM reviews r JOIN reviewed_books rb ON rb.book_key = r.book_id
)
SELECT user_id, 0 AS position, 0 AS page, username, profile_img, bio, favorite_genres, followers, following,
       total_reviews, CAST(ceil(total_reviews / 9) AS BIGINT) AS total_pages,
       CAST(NULL AS BIGINT) AS review_id, CAST(NULL AS DECIMAL(2,1)) AS rating, CAST(NULL AS VARCHAR) AS review_text,
       CAST(NULL AS TIMESTAMP) AS created_at, CAST(NULL AS VARCHAR) AS book_id, CAST(NULL AS VARCHAR) AS title,
       CAST(NULL AS VARCHAR) AS author, CAST(NULL AS VARCHAR) AS cover_img, CAST(NULL AS VARCHAR[]) AS genre,
       CAST(NULL AS VARCHAR) AS description
FROM p
UNION ALL
SELECT p.user_id, CAST(r.pos AS INTEGER), CAST(ceil(r.pos / 9) AS INTEGER), p.username, p.profile_img, p.bio,
       p.favorite_genres, p.followers, p.following, p.total_reviews, CAST(ceil(p.total_reviews / 9) AS BIGINT),
       r.id, r.rating, r.review_text, r.created_at, r.book_id, r.title, r.author, r.cover_img, r.genre, r.description
FROM r JOIN p ON p.user_id = r.user_id
"""
