"""Posting and deleting comments.

Posting depends on no earlier command: a post is accepted when the actor and
the review exist and the text is not empty (blank text is accepted). Accepted
posts get serial ids after the snapshot's largest. A deletion is accepted for
the first delete of a comment by its author; any other delete of it (someone
else's, a repeat, or an unknown id) is 'not_found'. Deletions cascade to the
comment's likes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerly.functions.frames import joined_by_number
from readerly.sources.events import commands
from readerly.sources.sinks import max_id, serial_ids


def _posts(events: DataFrame, reviews: DataFrame, users: DataFrame) -> DataFrame:
    posts = commands(events, ["post_comment"]).select(
        "seq", "ts", "actor_id", F.col("target_id").alias("review_id"), "text"
    )
    review_ids = reviews.select(F.col("id").alias("review_id")).distinct().withColumn("r_ok", F.lit(True))
    user_ids = users.select(F.col("id").alias("actor_id")).distinct().withColumn("u_ok", F.lit(True))
    p = posts.join(review_ids, "review_id", "left").join(user_ids, "actor_id", "left")
    outcome = (
        F.when(F.col("actor_id").isNull(), "missing_actor")
        .when(F.col("text").isNull() | (F.col("text") == ""), "invalid")
        .when(F.col("r_ok").isNull() | F.col("u_ok").isNull(), "not_found")
        .otherwise("ok")
    )
    return p.withColumn("outcome", outcome).drop("r_ok", "u_ok")


def accepted_comment_rows(events: DataFrame, comments: DataFrame, reviews: DataFrame, users: DataFrame) -> DataFrame:
    """The stored rows of accepted posts: id, seq, review_id, user_id, text,
    created_at."""
    ok = _posts(events, reviews, users).where(F.col("outcome") == "ok")
    return serial_ids(ok, max_id(comments), ["seq"]).select(
        "id", "seq", "review_id", F.col("actor_id").alias("user_id"), "text", F.col("ts").alias("created_at")
    )


def append_comment_rows(events: DataFrame, comments: DataFrame, reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted new comments with serial ids after the snapshot's largest."""
    return accepted_comment_rows(events, comments, reviews, users)


def post_comments(events: DataFrame, comments: DataFrame, reviews: DataFrame, users: DataFrame) -> DataFrame:
    """One row per post with its outcome and, when accepted, the new id."""
    posts = _posts(events, reviews, users)
    ids = accepted_comment_rows(events, comments, reviews, users).select("seq", F.col("id").alias("comment_id"))
    return posts.join(ids, "seq", "left").select("seq", "review_id", "outcome", "comment_id")


POST_COMMENTS_SQL = """
WITH p AS (SELECT DISTINCT seq, actor_id, target_id, text FROM app_events WHERE action = 'post_comment'),
o AS (
  SELECT p.*, CASE WHEN actor_id IS NULL THEN 'missing_actor'
                   WHEN text IS NULL OR text = '' THEN 'invalid'
                   WHEN NOT EXISTS (SELECT 1 FROM reviews r WHERE r.id = p.target_id)
                     OR NOT EXISTS (SELECT 1 FROM users u WHERE u.id = p.actor_id) THEN 'not_found'
                   ELSE 'ok' END AS outcome
  FROM p
)
SELECT seq, target_id AS review_id, outcome,
       CASE WHEN outcome = 'ok' THEN (SELECT max(id) FROM comments)
            + row_number() OVER (PARTITION BY outcome = 'ok' ORDER BY seq) END AS comment_id
FROM o
"""

APPEND_COMMENT_ROWS_SQL = """
WITH p AS (SELECT DISTINCT seq, ts, actor_id, target_id, text FROM app_events WHERE action = 'post_comment'),
ok AS (
  SELECT * FROM p WHERE actor_id IN (SELECT id FROM users) AND text IS NOT NULL AND text <> ''
    AND target_id IN (SELECT id FROM reviews)
)
SELECT (SELECT max(id) FROM comments) + row_number() OVER (ORDER BY seq) AS id, seq,
       target_id AS review_id, actor_id AS user_id, text, ts AS created_at
FROM ok
"""


def _deletes(events: DataFrame, comments: DataFrame) -> DataFrame:
    dels = commands(events, ["delete_comment"]).select("seq", "actor_id", F.col("target_id").alias("comment_id"))
    owners = comments.select(F.col("id").alias("comment_id"), F.col("user_id").alias("owner")).dropDuplicates(
        ["comment_id"]
    )
    d = joined_by_number(dels, owners, comments.count(), "comment_id")
    by_owner = d.where(F.col("actor_id").isNotNull() & (F.col("actor_id") == F.col("owner")))
    first = by_owner.groupBy("comment_id").agg(F.min("seq").alias("first_seq"))
    d = d.join(first, "comment_id", "left")
    outcome = (
        F.when(F.col("actor_id").isNull(), "missing_actor")
        .when(F.col("seq") == F.col("first_seq"), "ok")
        .otherwise("not_found")
    )
    return d.withColumn("outcome", outcome)


def comment_lives(events: DataFrame, comments: DataFrame, posted: DataFrame, review_deaths: DataFrame) -> DataFrame:
    """``id, born_seq, died_seq`` of the comments that the log adds or removes.

    A comment goes with its author's first deletion or with its review, whichever comes first."""
    rows = comments.select("id", "review_id", F.col("user_id").alias("actor_id"), F.lit(None).cast("bigint").alias("born_seq")).unionByName(
        posted.select("id", "review_id", F.col("user_id").alias("actor_id"), F.col("seq").alias("born_seq"))
    )
    deletes = commands(events, ["delete_comment"]).select("seq", "actor_id", F.col("target_id").alias("id"))
    after_birth = F.col("born_seq").isNull() | (F.col("born_seq") < F.col("seq"))
    ends = (
        deletes.join(rows, ["id", "actor_id"]).where(after_birth).select("id", F.col("seq").alias("died_seq"))
        .unionByName(rows.join(review_deaths.select(F.col("id").alias("review_id"), "died_seq"), "review_id").select("id", "died_seq"))
        .groupBy("id").agg(F.min("died_seq").alias("died_seq"))
    )
    return posted.select("id", F.col("seq").alias("born_seq")).join(ends, "id", "full")


def delete_comments(events: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per comment deletion with its outcome."""
    return _deletes(events, comments).select("seq", "comment_id", "outcome")


DELETE_COMMENTS_SQL = """
WITH d AS (SELECT DISTINCT seq, actor_id, target_id FROM app_events WHERE action = 'delete_comment'),
f AS (
  SELECT d.target_id, min(d.seq) AS first_seq FROM d JOIN comments c ON c.id = d.target_id AND c.user_id = d.actor_id
  GROUP BY d.target_id
)
SELECT d.seq, d.target_id AS comment_id,
       CASE WHEN d.actor_id IS NULL THEN 'missing_actor' WHEN d.seq = f.first_seq THEN 'ok' ELSE 'not_found' END AS outcome
FROM d LEFT JOIN f ON f.target_id = d.target_id
"""


def comment_tables_after_deletes(events: DataFrame, comments: DataFrame, comment_likes: DataFrame) -> dict[str, DataFrame]:
    """New comments and comment_likes versions after accepted deletions."""
    gone = _deletes(events, comments).where(F.col("outcome") == "ok").select(F.col("comment_id").alias("id"))
    kept = comments.join(gone, "id", "left_anti")
    likes = comment_likes.join(gone.withColumnRenamed("id", "comment_id"), "comment_id", "left_anti")
    return {"comments": kept, "comment_likes": likes.select("user_id", "comment_id")}
