"""Notifications sent by accepted social commands, read marks, and the new
notifications table.

Each accepted command yields zero to two notifications, in a fixed order
(``ordinal``). Names come from the users snapshot. New ids follow the
snapshot's largest id in (seq, ordinal) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerly.functions.exprs import or_default
from readerly.functions.frames import joined_by_number
from readerly.operators.comment_likes import comment_like_steps
from readerly.operators.follows import follow_steps
from readerly.operators.reactions import reaction_steps
from readerly.sources.events import commands
from readerly.sources.sinks import max_id, serial_ids

# Message texts, as the site words them. {A} is the sender's name, {O} the
# other account's name.
FOLLOWED_TARGET = "{A} started following you"
FOLLOWED_ACTOR = "You are now following {O}."
UNFOLLOWED_ACTOR = "You unfollowed {O}"
LIKED_REVIEW = "{A} liked your review"
DISLIKED_REVIEW = "{A} dis-liked your review"
LIKED_COMMENT = "{A} liked your comment"
# Stand-ins for a missing or empty name.
SOMEONE_REVIEW_OR_FOLLOW = "Someone "
SOMEONE_COMMENT = "Someone"
UNKNOWN_FOLLOWED = "this user"
UNKNOWN_UNFOLLOWED = "a user"


def _fill(template: str, **parts: F.Column) -> F.Column:
    """Concatenate a template with ``{A}``/``{O}`` slots filled by columns."""
    pieces: list[F.Column] = []
    rest = template
    while rest:
        idx = [(rest.find("{" + k + "}"), k) for k in parts if rest.find("{" + k + "}") >= 0]
        if not idx:
            pieces.append(F.lit(rest))
            break
        pos, key = min(idx)
        if pos:
            pieces.append(F.lit(rest[:pos]))
        pieces.append(parts[key])
        rest = rest[pos + len(key) + 2:]
    return F.concat(*pieces)


def notification_rows(
    follows: DataFrame, reactions: DataFrame, comment_likes: DataFrame, users: DataFrame
) -> DataFrame:
    """Notifications (without ids) from the step frames of the three command
    kinds: seq, ordinal, sender_id, receiver_id, type, message, target_type,
    target_id, is_read, created_at."""
    names = users.select(F.col("id").alias("uid"), F.col("username").alias("name"))
    sender = names.select(F.col("uid").alias("sender_id"), F.col("name").alias("a_name"))
    other = names.select(F.col("uid").alias("other_id"), F.col("name").alias("o_name"))

    f = (
        follows.where(F.col("outcome") == "ok")
        .select("seq", "ts", F.col("follower_id").alias("sender_id"), F.col("following_id").alias("other_id"), "result")
        .join(sender, "sender_id", "left")
        .join(other, "other_id", "left")
    )
    a_follow = or_default("a_name", SOMEONE_REVIEW_OR_FOLLOW)
    followed = F.col("result") == "followed"
    follow_rows = f.select(
        "seq", "ts", "sender_id",
        F.explode(
            F.when(
                followed,
                F.array(
                    F.struct(F.lit(1).alias("ordinal"), F.col("other_id").alias("receiver_id"), F.lit("follow").alias("type"),
                             _fill(FOLLOWED_TARGET, A=a_follow).alias("message")),
                    F.struct(F.lit(2).alias("ordinal"), F.col("sender_id").alias("receiver_id"), F.lit("follow").alias("type"),
                             _fill(FOLLOWED_ACTOR, O=or_default("o_name", UNKNOWN_FOLLOWED)).alias("message")),
                ),
            ).otherwise(
                F.array(
                    F.struct(F.lit(1).alias("ordinal"), F.col("sender_id").alias("receiver_id"), F.lit("unfollow").alias("type"),
                             _fill(UNFOLLOWED_ACTOR, O=or_default("o_name", UNKNOWN_UNFOLLOWED)).alias("message")),
                )
            )
        ).alias("n"),
    ).select(
        "seq", "ts", "sender_id", "n.*",
        F.lit(None).cast("string").alias("target_type"), F.lit(None).cast("bigint").alias("target_id"),
    )

    r = (
        reactions.where(F.col("notify_receiver").isNotNull())
        .select("seq", "ts", "action", F.col("user_id").alias("sender_id"), "notify_receiver", "review_id")
        .join(sender, "sender_id", "left")
    )
    a_review = or_default("a_name", SOMEONE_REVIEW_OR_FOLLOW)
    reaction_rows = r.select(
        "seq", "ts", "sender_id", F.lit(1).alias("ordinal"), F.col("notify_receiver").alias("receiver_id"),
        F.lit("like_review").alias("type"),
        F.when(F.col("action") == "like_review", _fill(LIKED_REVIEW, A=a_review))
        .otherwise(_fill(DISLIKED_REVIEW, A=a_review))
        .alias("message"),
        F.lit("review").alias("target_type"), F.col("review_id").alias("target_id"),
    )

    c = (
        comment_likes.where(F.col("notify_receiver").isNotNull())
        .select("seq", "ts", F.col("user_id").alias("sender_id"), "notify_receiver", "comment_id")
        .join(sender, "sender_id", "left")
    )
    comment_rows = c.select(
        "seq", "ts", "sender_id", F.lit(1).alias("ordinal"), F.col("notify_receiver").alias("receiver_id"),
        F.lit("like_comment").alias("type"),
        _fill(LIKED_COMMENT, A=or_default("a_name", SOMEONE_COMMENT)).alias("message"),
        F.lit("comment").alias("target_type"), F.col("comment_id").alias("target_id"),
    )
    rows = follow_rows.unionByName(reaction_rows).unionByName(comment_rows)
    return rows.select(
        "seq", F.col("ordinal").cast("int").alias("ordinal"), F.col("sender_id").cast("bigint").alias("sender_id"),
        F.col("receiver_id").cast("bigint").alias("receiver_id"), "type", "message", "target_type",
        F.col("target_id").cast("bigint").alias("target_id"), F.lit(False).alias("is_read"),
        F.col("ts").alias("created_at"),
    )


def derive_notifications(
    events: DataFrame,
    users: DataFrame,
    followers: DataFrame,
    reviews: DataFrame,
    review_likes: DataFrame,
    review_unlikes: DataFrame,
    comments: DataFrame,
    comment_likes: DataFrame,
    notifications: DataFrame,
) -> DataFrame:
    """Notifications of the log's accepted follows, unfollows, review reactions
    and comment likes, with ids after the snapshot's largest."""
    rows = notification_rows(
        follow_steps(events, followers, users),
        reaction_steps(events, review_likes, review_unlikes, reviews, users),
        comment_like_steps(events, comment_likes, comments, users),
        users,
    )
    with_ids = serial_ids(rows, max_id(notifications), ["seq", "ordinal"])
    return with_ids.select(
        "seq", "ordinal", "id", "sender_id", "receiver_id", "type", "message", "target_type", "target_id",
        "is_read", "created_at",
    )


def mark_notifications_read(events: DataFrame, notifications: DataFrame) -> DataFrame:
    """One row per read mark: 'missing_actor' or 'ok', and whether it matched a
    notification of the actor (only those are marked)."""
    marks = commands(events, ["mark_read"]).select("seq", "actor_id", F.col("target_id").alias("notification_id"))
    owned = notifications.select(
        F.col("id").alias("notification_id"), F.col("receiver_id").alias("actor_id")
    ).distinct().withColumn("hit", F.lit(True))
    return joined_by_number(marks, owned, notifications.count(), "notification_id", "actor_id").select(
        "seq", "notification_id",
        F.when(F.col("actor_id").isNull(), "missing_actor").otherwise("ok").alias("outcome"),
        F.coalesce("hit", F.lit(False)).alias("marked"),
    )


MARK_NOTIFICATIONS_READ_SQL = """
WITH m AS (SELECT DISTINCT seq, actor_id, target_id FROM app_events WHERE action = 'mark_read')
SELECT m.seq, m.target_id AS notification_id,
       CASE WHEN m.actor_id IS NULL THEN 'missing_actor' ELSE 'ok' END AS outcome,
       EXISTS (SELECT 1 FROM notifications n WHERE n.id = m.target_id AND n.receiver_id = m.actor_id) AS marked
FROM m
"""


def merge_notifications_snapshot(
    events: DataFrame,
    users: DataFrame,
    followers: DataFrame,
    reviews: DataFrame,
    review_likes: DataFrame,
    review_unlikes: DataFrame,
    comments: DataFrame,
    comment_likes: DataFrame,
    notifications: DataFrame,
) -> DataFrame:
    """The notifications table with the derived rows appended and read marks
    applied: a mark reaches a row when it names the row and its receiver and
    comes after the row exists (snapshot rows always, derived rows of smaller
    seq)."""
    derived = derive_notifications(
        events, users, followers, reviews, review_likes, review_unlikes, comments, comment_likes, notifications
    )
    snap = notifications.select(
        "id", "sender_id", "receiver_id", "type", "message", "target_type", "target_id", "is_read",
        "created_at", F.lit(None).cast("bigint").alias("born_seq"),
    )
    new = derived.select(
        "id", "sender_id", "receiver_id", "type", "message", "target_type", "target_id", "is_read",
        F.col("created_at").cast("timestamp_ntz").alias("created_at"), F.col("seq").alias("born_seq"),
    )
    rows = snap.unionByName(new)
    marks = commands(events, ["mark_read"]).where(F.col("actor_id").isNotNull()).select(
        F.col("target_id").alias("id"), F.col("actor_id").alias("receiver_id"), F.col("seq").alias("mark_seq")
    )
    latest_mark = marks.groupBy("id", "receiver_id").agg(F.max("mark_seq").alias("mark_seq"))
    joined = rows.join(latest_mark, ["id", "receiver_id"], "left")
    reached = F.col("mark_seq").isNotNull() & (F.col("born_seq").isNull() | (F.col("born_seq") < F.col("mark_seq")))
    return joined.select(
        "id", "sender_id", "receiver_id", "type", "message", "target_type", "target_id",
        F.when(reached, F.lit(True)).otherwise(F.col("is_read")).alias("is_read"),
        "created_at",
    )
