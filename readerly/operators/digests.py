"""Reports for readers and for the recommender's keepers: monthly digests, and what came of shown books."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerly.functions.ranking import keyed_last
from readerly.sources.events import commands

MONTH = "2026-06-01"


def _in_month(month: str) -> Column:
    start = F.lit(month).cast("date")
    day = F.col("created_at").cast("date")
    return (day >= start) & (day < F.add_months(start, 1))


def monthly_digest(
    users: DataFrame,
    followers: DataFrame,
    reviews: DataFrame,
    review_likes: DataFrame,
    comments: DataFrame,
    notifications: DataFrame,
    month: str = MONTH,
    n: int = 5,
) -> DataFrame:
    """One row per user for the month that starts on day ``month``.

    New followers, new comments by others on the user's reviews, unread notifications
    and the ids of the ``n`` best-liked new reviews by accounts the user follows. Each
    author is cut to their own best ``n`` before the follow edges are joined, so an
    author of many reviews adds no more than ``n`` rows for each follower.
    """
    new = _in_month(month)
    edges = followers.where("follower_id != following_id")
    follower_counts = edges.where(new).select("follower_id", F.col("following_id").alias("user_id")).distinct().groupBy("user_id").agg(
        F.count("*").alias("new_followers")
    )
    owners = reviews.select(F.col("id").alias("review_id"), F.col("user_id").alias("owner")).dropDuplicates(["review_id"])
    comment_counts = comments.where(new).select("review_id", F.col("user_id").alias("writer")).join(owners, "review_id").where(
        "owner != writer OR writer IS NULL"
    ).groupBy(F.col("owner").alias("user_id")).agg(F.count("*").alias("new_comments"))
    unread = notifications.where(new & ~F.coalesce("is_read", F.lit(False))).groupBy(F.col("receiver_id").alias("user_id")).agg(
        F.count("*").alias("unread")
    )

    fresh = reviews.where(new & F.col("user_id").isNotNull()).select("id", F.col("user_id").alias("following_id"))
    likes = review_likes.groupBy(F.col("review_id").alias("id")).agg(F.count("*").alias("likes"))
    liked = fresh.join(likes, "id", "left").na.fill(0, ["likes"])
    order = [F.desc("likes"), F.desc("id")]
    of_author = Window.partitionBy("following_id").orderBy(*order)
    best = liked.withColumn("nth", F.row_number().over(of_author)).where(F.col("nth") <= n).drop("nth")
    for_reader = Window.partitionBy("user_id").orderBy(*order)
    seen = edges.select(F.col("follower_id").alias("user_id"), "following_id").distinct().join(best, "following_id")
    top = seen.withColumn("nth", F.row_number().over(for_reader)).where(F.col("nth") <= n).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("nth", "id"))).alias("top")
    )
    digest = users.select(F.col("id").alias("user_id"))
    for part in (follower_counts, comment_counts, unread, top):
        digest = digest.join(part, "user_id", "left")
    return digest.select(
        "user_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("new_followers", "new_comments", "unread")],
        F.coalesce(F.col("top.id"), F.array().cast("array<bigint>")).alias("review_ids"),
    )


MONTHLY_DIGEST_SQL = """
WITH e AS (SELECT DISTINCT follower_id, following_id FROM followers WHERE follower_id <> following_id),
f AS (SELECT following_id AS user_id, count(DISTINCT follower_id) AS n FROM followers
      WHERE follower_id <> following_id AND created_at >= '2026-06-01' AND created_at < '2026-07-01' GROUP BY 1),
c AS (SELECT r.user_id, count(*) AS n FROM comments c JOIN reviews r ON r.id = c.review_id
      WHERE c.created_at >= '2026-06-01 00:00:00+00' AND c.created_at < '2026-07-01 00:00:00+00'
        AND c.user_id IS DISTINCT FROM r.user_id GROUP BY 1),
u AS (SELECT receiver_id AS user_id, count(*) AS n FROM notifications
      WHERE is_read IS NOT TRUE AND created_at >= '2026-06-01' AND created_at < '2026-07-01' GROUP BY 1),
l AS (SELECT r.id, r.user_id, (SELECT count(*) FROM review_likes l WHERE l.review_id = r.id) AS likes FROM reviews r
      WHERE r.created_at >= '2026-06-01' AND r.created_at < '2026-07-01'),
k AS (SELECT e.follower_id AS user_id, l.id, row_number() OVER (PARTITION BY e.follower_id ORDER BY l.likes DESC, l.id DESC) AS k
      FROM e JOIN l ON l.user_id = e.following_id),
t AS (SELECT user_id, list(id ORDER BY k) AS ids FROM k WHERE k <= 5 GROUP BY 1)
SELECT users.id AS user_id, coalesce(f.n, 0) AS new_followers, coalesce(c.n, 0) AS new_comments, coalesce(u.n, 0) AS unread,
       coalesce(t.ids, []) AS review_ids
FROM users LEFT JOIN f ON f.user_id = users.id LEFT JOIN c ON c.user_id = users.id
LEFT JOIN u ON u.user_id = users.id LEFT JOIN t ON t.user_id = users.id
"""


def recommendation_conversion(events: DataFrame, new_reviews: DataFrame, days: int = 7) -> DataFrame:
    """For every book shown on dashboards: showings, viewers, and viewers who then reviewed it.

    ``new_reviews`` (``seq, user_id, book_id``) are the accepted reviews of the log. A
    review belongs to the latest showing of the book to its author that is not after it
    and at most ``days`` times 24 hours before, by event time.
    """
    views = commands(events, ["dashboard_view"]).where("actor_id IS NOT NULL").select("seq", "ts", F.col("actor_id").alias("user_id"), "book_keys")
    shown = views.select("seq", "ts", "user_id", F.explode(F.array_distinct("book_keys")).alias("book_key")).where("book_key IS NOT NULL")
    times = commands(events, ["create_review"]).select("seq", "ts")
    written = new_reviews.select("seq", "user_id", F.col("book_id").alias("book_key")).join(times, "seq")
    # At equal times the showing comes first.
    line = shown.select("*", F.col("ts").alias("shown_at"), F.lit(0).alias("kind")).unionByName(
        written.select(*shown.columns, F.lit(None).cast("timestamp").alias("shown_at"), F.lit(1).alias("kind"))
    )
    joined = keyed_last(line, ["user_id", "book_key"], ["ts", "kind", "seq"], "shown_at", "last_shown").where("kind = 1")
    waited = F.unix_micros("ts") - F.unix_micros("last_shown")
    converted = joined.where(waited <= days * 24 * 3_600_000_000).groupBy("book_key").agg(
        F.count("*").alias("conversions"), (F.sum(waited) / F.count("*") / 3.6e9).alias("mean_hours")
    )
    viewers = shown.groupBy("book_key", "user_id").agg(F.count("*").alias("n")).groupBy("book_key").agg(
        F.sum("n").alias("showings"), F.count("*").alias("viewers")
    )
    return viewers.join(converted, "book_key", "left").select(
        "book_key", "showings", "viewers", F.coalesce("conversions", F.lit(0)).cast("long").alias("conversions"), "mean_hours"
    )


def conversion_sql(create_reviews_sql: str, days: int = 7) -> str:
    """The same report, given the SQL that judges create commands."""
    return f"""
WITH created AS ({create_reviews_sql}),
e AS (SELECT DISTINCT seq, ts, actor_id, action, book_keys FROM app_events),
s AS (SELECT DISTINCT seq, ts, actor_id, unnest(book_keys) AS book_key FROM e WHERE action = 'dashboard_view' AND actor_id IS NOT NULL),
w AS (SELECT c.seq, c.actor_id, c.book_id, e.ts, max(s.ts) AS shown_at
      FROM created c JOIN e ON e.seq = c.seq
      JOIN s ON s.actor_id = c.actor_id AND s.book_key = c.book_id AND s.ts <= e.ts AND s.ts >= e.ts - INTERVAL {days * 24} HOUR
      WHERE c.outcome = 'ok' GROUP BY 1, 2, 3, 4),
v AS (SELECT book_id, count(*) AS n, sum(epoch_us(ts) - epoch_us(shown_at)) / count(*) / 3.6e9 AS hours FROM w GROUP BY 1)
SELECT s.book_key, count(*) AS showings, count(DISTINCT s.actor_id) AS viewers, coalesce(any_value(v.n), 0) AS conversions,
       any_value(v.hours) AS mean_hours
FROM s LEFT JOIN v ON v.book_id = s.book_key WHERE s.book_key IS NOT NULL GROUP BY 1
"""
