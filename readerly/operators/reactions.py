"""Review reactions: likes and dislikes ("unlikes") per (user, review).

Each pair is a small state machine over (liked, disliked):

* ``like_review``: refused as 'already' when liked; 'not_found' when the review
  or the user is missing; otherwise liked and not disliked.
* ``unlike_review``: the same with the roles swapped.
* ``remove_like`` / ``remove_unlike``: clear their own flag; always accepted.

A pair can start in both tables ("both"). In that state likes and dislikes are
'already' and change nothing, so "both" lasts until the pair's first remove.
After that, each flag is simply the value written by the latest event that
writes it: like writes (T, F), dislike (F, T), remove_like writes liked = F,
remove_unlike writes disliked = F. So the state after every event is a running
``last(..., ignorenulls)`` over the pair's events in seq order, and the state
before it is the same frame ending one row earlier; no per-row loop is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerly.sources.events import REACTION_ACTIONS, commands
from readerly.sources.sinks import max_id, serial_ids


def _pair_state(review_likes: DataFrame, review_unlikes: DataFrame) -> DataFrame:
    likes = review_likes.select("user_id", "review_id").distinct().withColumn("l0", F.lit(True))
    unlikes = review_unlikes.select("user_id", "review_id").distinct().withColumn("d0", F.lit(True))
    return likes.join(unlikes, ["user_id", "review_id"], "full")


def reaction_steps(
    events: DataFrame,
    review_likes: DataFrame,
    review_unlikes: DataFrame,
    reviews: DataFrame,
    users: DataFrame,
    order: str = "seq",
) -> DataFrame:
    """Every reaction command with its state before and after, outcome and
    notification receiver. Columns: seq, ts, action, user_id, review_id,
    outcome, liked_before, disliked_before, liked, disliked, notify_receiver,
    l0, d0 (and ``order`` when it is not seq). Commands apply in ``order``."""
    extra = [order] if order != "seq" else []
    cmds = commands(events, REACTION_ACTIONS).select(
        "seq", "ts", "action", F.col("actor_id").alias("user_id"), F.col("target_id").alias("review_id"), *extra
    )
    owners = reviews.select(F.col("id").alias("review_id"), F.col("user_id").alias("owner")).dropDuplicates(
        ["review_id"]
    )
    known = users.select(F.col("id").alias("user_id")).distinct().withColumn("user_known", F.lit(True))
    s = (
        cmds.join(owners.withColumn("review_known", F.lit(True)), "review_id", "left")
        .join(known, "user_id", "left")
        .join(_pair_state(review_likes, review_unlikes), ["user_id", "review_id"], "left")
        .withColumn("l0", F.coalesce("l0", F.lit(False)))
        .withColumn("d0", F.coalesce("d0", F.lit(False)))
        .withColumn("exists", F.coalesce("review_known", F.lit(False)) & F.coalesce("user_known", F.lit(False)))
    )
    a = F.col("action")
    pair = Window.partitionBy("user_id", "review_id").orderBy(order)
    upto = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = pair.rowsBetween(Window.unboundedPreceding, -1)
    is_remove = a.isin("remove_like", "remove_unlike")
    s = s.withColumn("removes_before", F.count(F.when(is_remove, 1)).over(before))
    in_both = F.col("l0") & F.col("d0") & (F.col("removes_before") == 0)
    effective = a.isin("like_review", "unlike_review") & F.col("exists") & ~in_both
    lval = (
        F.when(effective & (a == "like_review"), True)
        .when(effective & (a == "unlike_review"), False)
        .when(a == "remove_like", False)
    )
    dval = (
        F.when(effective & (a == "like_review"), False)
        .when(effective & (a == "unlike_review"), True)
        .when(a == "remove_unlike", False)
    )
    s = s.withColumn("lval", lval).withColumn("dval", dval)
    s = (
        s.withColumn("liked", F.coalesce(F.last("lval", True).over(upto), F.col("l0")))
        .withColumn("disliked", F.coalesce(F.last("dval", True).over(upto), F.col("d0")))
        .withColumn("liked_before", F.coalesce(F.last("lval", True).over(before), F.col("l0")))
        .withColumn("disliked_before", F.coalesce(F.last("dval", True).over(before), F.col("d0")))
    )
    outcome = (
        F.when(F.col("user_id").isNull(), "missing_actor")
        .when((a == "like_review") & F.col("liked_before"), "already")
        .when((a == "unlike_review") & F.col("disliked_before"), "already")
        .when(a.isin("like_review", "unlike_review") & ~F.col("exists"), "not_found")
        .otherwise("ok")
    )
    s = s.withColumn("outcome", outcome)
    missing = F.col("user_id").isNull()
    return s.select(
        "seq", "ts", "action", "user_id", "review_id", "outcome",
        F.when(~missing, F.col("liked_before")).alias("liked_before"),
        F.when(~missing, F.col("disliked_before")).alias("disliked_before"),
        F.when(~missing, F.col("liked")).alias("liked"),
        F.when(~missing, F.col("disliked")).alias("disliked"),
        F.when((F.col("outcome") == "ok") & a.isin("like_review", "unlike_review"), F.col("owner")).alias(
            "notify_receiver"
        ),
        "l0", "d0", *extra,
    )


def apply_review_reactions(
    events: DataFrame,
    review_likes: DataFrame,
    review_unlikes: DataFrame,
    reviews: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """One row per reaction command: outcome, the pair's flags after it and who
    is notified (the review's author, even the actor, for accepted likes and
    dislikes)."""
    steps = reaction_steps(events, review_likes, review_unlikes, reviews, users)
    return steps.select(
        "seq", "action", "user_id", "review_id", "outcome", "liked", "disliked",
        F.col("notify_receiver").cast("bigint").alias("notify_receiver"),
    )


def merged_states(
    events: DataFrame,
    review_likes: DataFrame,
    review_unlikes: DataFrame,
    reviews: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Final state per pair with ``since`` and ``since_seq`` of the last event
    that changed it."""
    steps = reaction_steps(events, review_likes, review_unlikes, reviews, users).where(F.col("user_id").isNotNull())
    changed = (F.col("liked") != F.col("liked_before")) | (F.col("disliked") != F.col("disliked_before"))
    last = steps.groupBy("user_id", "review_id").agg(
        F.max_by(F.struct("liked", "disliked"), F.col("seq")).alias("f"),
        F.max_by(F.col("ts"), F.when(changed, F.col("seq"))).alias("since"),
        F.max(F.when(changed, F.col("seq"))).alias("since_seq"),
    )
    start = _pair_state(review_likes, review_unlikes)
    merged = start.join(last, ["user_id", "review_id"], "full").select(
        "user_id",
        "review_id",
        F.coalesce(F.col("f.liked"), F.coalesce("l0", F.lit(False))).alias("l"),
        F.coalesce(F.col("f.disliked"), F.coalesce("d0", F.lit(False))).alias("d"),
        "since",
        "since_seq",
    )
    state = F.when(F.col("l") & F.col("d"), "both").when(F.col("l"), "like").when(F.col("d"), "dislike")
    return merged.select("user_id", "review_id", state.alias("state"), "since", "since_seq").where(
        F.col("state").isNotNull()
    )


def merge_reaction_snapshot(
    events: DataFrame,
    review_likes: DataFrame,
    review_unlikes: DataFrame,
    reviews: DataFrame,
    users: DataFrame,
) -> DataFrame:
    """Each pair's final reaction ('like', 'dislike' or 'both') with ``since``,
    the time of the last event that changed the pair (NULL if unchanged)."""
    return merged_states(events, review_likes, review_unlikes, reviews, users).drop("since_seq")


def reaction_tables(merged: DataFrame, review_unlikes: DataFrame) -> dict[str, DataFrame]:
    """New ``review_likes`` and ``review_unlikes`` versions from
    ``merged_states``. Kept dislikes keep their id and time; new ones get ids
    after the snapshot's largest, in the seq order of the events that set them."""
    likes = merged.where(F.col("state").isin("like", "both")).select("user_id", "review_id")
    disliked = merged.where(F.col("state").isin("dislike", "both"))
    kept = review_unlikes.join(disliked.select("user_id", "review_id"), ["user_id", "review_id"], "left_semi")
    fresh = disliked.join(review_unlikes.select("user_id", "review_id"), ["user_id", "review_id"], "left_anti")
    fresh = serial_ids(fresh, max_id(review_unlikes), ["since_seq", "user_id", "review_id"]).select(
        "id", "user_id", "review_id", F.col("since").cast("timestamp_ntz").alias("created_at")
    )
    return {"review_likes": likes, "review_unlikes": kept.unionByName(fresh)}
