"""Comment likes: idempotent like and unlike, and a toggle, per (user, comment).

Likes are accepted when both the comment and the user exist, unlikes always,
and toggles when the comment exists. Accepted likes and unlikes write the
state; accepted toggles flip it (``switch_states``). Each command also reports
the comment's like count after it: the snapshot count plus a running sum of
state changes over the comment's commands in seq order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerly.functions.frames import joined_by_number
from readerly.functions.ranking import keyed_running_sum
from readerly.functions.toggles import switch_states
from readerly.sources.events import COMMENT_LIKE_ACTIONS, commands


def comment_like_steps(
    events: DataFrame, comment_likes: DataFrame, comments: DataFrame, users: DataFrame, order: str = "seq"
) -> DataFrame:
    """Every comment-like command in ``order`` with outcome, state before and
    after, the comment's count after it and the notification receiver."""
    extra = [order] if order != "seq" else []
    cmds = commands(events, COMMENT_LIKE_ACTIONS).select(
        "seq", "ts", "action", F.col("actor_id").alias("user_id"), F.col("target_id").alias("comment_id"), *extra
    )
    authors = comments.select(F.col("id").alias("comment_id"), F.col("user_id").alias("author")).dropDuplicates(
        ["comment_id"]
    ).withColumn("comment_known", F.lit(True))
    known = users.select(F.col("id").alias("user_id")).distinct().withColumn("user_known", F.lit(True))
    present = comment_likes.select("user_id", "comment_id").distinct().withColumn("init", F.lit(True))
    # Likes are per (user, comment) state, so a repeated snapshot row counts once.
    counts = comment_likes.select("user_id", "comment_id").distinct().groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("count0")
    )
    a = F.col("action")
    s = (
        joined_by_number(cmds, authors, comments.count(), "comment_id")
        .join(known, "user_id", "left")
        .join(present, ["user_id", "comment_id"], "left")
        .withColumn("init", F.coalesce("init", F.lit(False)))
        .withColumn("comment_known", F.coalesce("comment_known", F.lit(False)))
        .withColumn("user_known", F.coalesce("user_known", F.lit(False)))
    )
    outcome = (
        F.when(F.col("user_id").isNull(), "missing_actor")
        .when((a == "like_comment") & ~(F.col("comment_known") & F.col("user_known")), "not_found")
        .when((a == "toggle_comment_like") & ~F.col("comment_known"), "not_found")
        .otherwise("ok")
    )
    s = s.withColumn("outcome", outcome)
    ok = F.col("outcome") == "ok"
    s = s.withColumn(
        "writes", F.when(ok & (a == "like_comment"), True).when(ok & (a == "unlike_comment"), False)
    ).withColumn("flips", ok & (a == "toggle_comment_like"))
    actors = s.where(F.col("user_id").isNotNull())
    stepped = switch_states(
        actors, ["user_id", "comment_id"], "init", "writes", "flips", order=order, after="liked", before="liked_before"
    )
    delta = F.col("liked").cast("int") - F.col("liked_before").cast("int")
    # A popular comment collects many commands: its running count is summed
    # across tasks when it is hot.
    stepped = keyed_running_sum(stepped.withColumn("__delta", delta), ["comment_id"], [order], "__delta", "__running")
    stepped = stepped.join(counts, "comment_id", "left").withColumn(
        "likes_after", F.coalesce("count0", F.lit(0)) + F.col("__running")
    )
    missing = s.where(F.col("user_id").isNull())
    notify = ok & (
        (a == "like_comment") | ((a == "toggle_comment_like") & F.col("liked"))
    ) & F.col("author").isNotNull() & (F.col("author") != F.col("user_id"))
    return stepped.select(
        "seq", "ts", "action", "user_id", "comment_id", "outcome", "liked", "liked_before",
        F.when(ok, F.col("likes_after")).cast("bigint").alias("likes_count"),
        F.when(notify, F.col("author")).cast("bigint").alias("notify_receiver"), *extra,
    ).unionByName(
        missing.select(
            *extra, "seq", "ts", "action", "user_id", "comment_id", "outcome",
            F.lit(None).cast("boolean").alias("liked"), F.lit(None).cast("boolean").alias("liked_before"),
            F.lit(None).cast("bigint").alias("likes_count"), F.lit(None).cast("bigint").alias("notify_receiver"),
        )
    )


def apply_comment_likes(
    events: DataFrame, comment_likes: DataFrame, comments: DataFrame, users: DataFrame
) -> DataFrame:
    """One row per comment-like command: outcome, whether the pair is liked
    after it, the comment's like count after it (NULL when refused), and the
    comment author to notify for accepted likes (repeats too) and toggles that
    end liked, unless the author is the actor."""
    return comment_like_steps(events, comment_likes, comments, users).select(
        "seq", "action", "user_id", "comment_id", "outcome", "liked", "likes_count", "notify_receiver"
    )


def merge_comment_likes_snapshot(
    events: DataFrame, comment_likes: DataFrame, comments: DataFrame, users: DataFrame
) -> DataFrame:
    """The comment_likes table after all commands: untouched pairs as stored,
    touched pairs by their state after their last command."""
    steps = comment_like_steps(events, comment_likes, comments, users).where(F.col("user_id").isNotNull())
    final = steps.groupBy("user_id", "comment_id").agg(F.max_by("liked", "seq").alias("liked"))
    untouched = comment_likes.select("user_id", "comment_id").distinct().join(
        final.select("user_id", "comment_id"), ["user_id", "comment_id"], "left_anti"
    )
    return untouched.unionByName(final.where("liked").select("user_id", "comment_id"))
