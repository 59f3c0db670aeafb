"""Counts and existence checks over the social tables: follow edges, review
reactions, comment likes and comments.

Every count is an aggregate of the edge table first (map-side partial
aggregation, so a hot key is pre-summed before the shuffle) followed by a left
join from the entity table, which gives 0 for entities with no edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerly.sources.events import FOLLOW_ACTIONS, REACTION_ACTIONS, commands


def follow_counts(users: DataFrame, followers: DataFrame) -> DataFrame:
    """Per user: edges pointing at them (followers) and edges leaving them
    (following). Each edge is read once and counted at both ends in one
    aggregate; a self-edge counts once on each side."""
    ends = followers.select(
        F.explode(
            F.array(
                F.struct(F.col("following_id").alias("user_id"), F.lit(1).alias("inn"), F.lit(0).alias("out")),
                F.struct(F.col("follower_id").alias("user_id"), F.lit(0).alias("inn"), F.lit(1).alias("out")),
            )
        ).alias("e")
    ).select("e.*")
    degree = ends.groupBy("user_id").agg(F.sum("inn").alias("followers"), F.sum("out").alias("following"))
    return (
        users.select(F.col("id").alias("user_id"))
        .join(degree, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
            F.coalesce("following", F.lit(0)).cast("bigint").alias("following"),
        )
    )


FOLLOW_COUNTS_SQL = """
SELECT u.id AS user_id,
       CAST((SELECT count(*) FROM followers f WHERE f.following_id = u.id) AS BIGINT) AS followers,
       CAST((SELECT count(*) FROM followers f WHERE f.follower_id = u.id) AS BIGINT) AS following
FROM users u
"""


def reaction_totals(review_likes: DataFrame, review_unlikes: DataFrame) -> DataFrame:
    """Per review id: likes and dislikes, from one aggregate over the tagged
    union of the two tables."""
    tagged = review_likes.select("review_id", F.lit(1).alias("l"), F.lit(0).alias("u")).unionByName(
        review_unlikes.select("review_id", F.lit(0).alias("l"), F.lit(1).alias("u"))
    )
    return tagged.groupBy("review_id").agg(F.sum("l").alias("likes"), F.sum("u").alias("unlikes"))


def review_reaction_counts(
    reviews: DataFrame, review_likes: DataFrame, review_unlikes: DataFrame
) -> DataFrame:
    """Per review: likes and dislikes, 0 where none; reactions on unknown
    reviews are ignored."""
    t = reaction_totals(review_likes, review_unlikes)
    return (
        reviews.select(F.col("id").alias("review_id"))
        .join(t, "review_id", "left")
        .select(
            "review_id",
            F.coalesce("likes", F.lit(0)).cast("bigint").alias("likes"),
            F.coalesce("unlikes", F.lit(0)).cast("bigint").alias("unlikes"),
        )
    )


REVIEW_REACTION_COUNTS_SQL = """
SELECT r.id AS review_id,
       CAST((SELECT count(*) FROM review_likes l WHERE l.review_id = r.id) AS BIGINT) AS likes,
       CAST((SELECT count(*) FROM review_unlikes u WHERE u.review_id = r.id) AS BIGINT) AS unlikes
FROM reviews r
"""


def comment_like_totals(comment_likes: DataFrame) -> DataFrame:
    return comment_likes.groupBy("comment_id").agg(F.count(F.lit(1)).alias("likes_count"))


def comment_like_counts(comments: DataFrame, comment_likes: DataFrame) -> DataFrame:
    """Per comment: its likes, 0 if none."""
    return (
        comments.select(F.col("id").alias("comment_id"))
        .join(comment_like_totals(comment_likes), "comment_id", "left")
        .select("comment_id", F.coalesce("likes_count", F.lit(0)).cast("bigint").alias("likes_count"))
    )


COMMENT_LIKE_COUNTS_SQL = """
SELECT c.id AS comment_id,
       CAST((SELECT count(*) FROM comment_likes l WHERE l.comment_id = c.id) AS BIGINT) AS likes_count
FROM comments c
"""


def review_comment_counts(reviews: DataFrame, comments: DataFrame) -> DataFrame:
    """Per review: comments on it (blank ones included), 0 if none."""
    t = comments.groupBy("review_id").agg(F.count(F.lit(1)).alias("comment_count"))
    return (
        reviews.select(F.col("id").alias("review_id"))
        .join(t, "review_id", "left")
        .select("review_id", F.coalesce("comment_count", F.lit(0)).cast("bigint").alias("comment_count"))
    )


REVIEW_COMMENT_COUNTS_SQL = """
SELECT r.id AS review_id,
       CAST((SELECT count(*) FROM comments c WHERE c.review_id = r.id) AS BIGINT) AS comment_count
FROM reviews r
"""


def reaction_status(events: DataFrame, review_likes: DataFrame, review_unlikes: DataFrame) -> DataFrame:
    """For each (user, review) pair named by a reaction command: whether the
    snapshot holds a like and whether it holds a dislike (both may hold)."""
    pairs = (
        commands(events, REACTION_ACTIONS)
        .where(F.col("actor_id").isNotNull() & F.col("target_id").isNotNull())
        .select(F.col("actor_id").alias("user_id"), F.col("target_id").alias("review_id"))
        .distinct()
    )
    liked = review_likes.select("user_id", "review_id").distinct().withColumn("liked", F.lit(True))
    unliked = review_unlikes.select("user_id", "review_id").distinct().withColumn("unliked", F.lit(True))
    return (
        pairs.join(liked, ["user_id", "review_id"], "left")
        .join(unliked, ["user_id", "review_id"], "left")
        .select(
            "user_id",
            "review_id",
            F.coalesce("liked", F.lit(False)).alias("liked"),
            F.coalesce("unliked", F.lit(False)).alias("unliked"),
        )
    )


REACTION_STATUS_SQL = """
WITH p AS (
  SELECT DISTINCT actor_id AS user_id, target_id AS review_id FROM app_events
  WHERE action IN ('like_review', 'unlike_review', 'remove_like', 'remove_unlike')
    AND actor_id IS NOT NULL AND target_id IS NOT NULL
)
SELECT user_id, review_id,
       EXISTS (SELECT 1 FROM review_likes l WHERE l.user_id = p.user_id AND l.review_id = p.review_id) AS liked,
       EXISTS (SELECT 1 FROM review_unlikes u WHERE u.user_id = p.user_id AND u.review_id = p.review_id) AS unliked
FROM p
"""


def follow_status(events: DataFrame, followers: DataFrame) -> DataFrame:
    """For each ordered (actor, target) pair named by a follow command: whether
    the snapshot holds the edge actor -> target."""
    pairs = (
        commands(events, FOLLOW_ACTIONS)
        .where(F.col("actor_id").isNotNull() & F.col("target_id").isNotNull())
        .select(F.col("actor_id").alias("follower_id"), F.col("target_id").alias("following_id"))
        .distinct()
    )
    edges = followers.select("follower_id", "following_id").distinct().withColumn("following", F.lit(True))
    return pairs.join(edges, ["follower_id", "following_id"], "left").select(
        "follower_id", "following_id", F.coalesce("following", F.lit(False)).alias("following")
    )


FOLLOW_STATUS_SQL = """
WITH p AS (
  SELECT DISTINCT actor_id AS follower_id, target_id AS following_id FROM app_events
  WHERE action IN ('follow', 'unfollow', 'toggle_follow')
    AND actor_id IS NOT NULL AND target_id IS NOT NULL
)
SELECT follower_id, following_id,
       EXISTS (SELECT 1 FROM followers f WHERE f.follower_id = p.follower_id
               AND f.following_id = p.following_id) AS following
FROM p
"""
