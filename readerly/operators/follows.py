"""Follow edges: follow, unfollow and toggle commands per (follower, followed).

Refusals that need no state: 'missing_actor', 'invalid' (no target) and 'self'.
For the rest, with ``both_known`` = both accounts have user rows:

* follow writes "edge" when both are known ('already' if it exists, else
  'not_found' when an account is missing, which changes nothing);
* unfollow writes "no edge" ('not_following' when there was none);
* toggle flips when both are known; when not, it can only remove an edge, so it
  writes "no edge".

The edge state is then a ``switch_states`` pass per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerly.functions.toggles import switch_states
from readerly.sources.events import FOLLOW_ACTIONS, commands
from readerly.sources.sinks import max_id, serial_ids


def follow_steps(events: DataFrame, followers: DataFrame, users: DataFrame, order: str = "seq") -> DataFrame:
    """Every follow command in ``order`` with outcome, result and the edge
    state before and after it."""
    extra = [order] if order != "seq" else []
    cmds = commands(events, FOLLOW_ACTIONS).select(
        "seq", "ts", "action", F.col("actor_id").alias("follower_id"), F.col("target_id").alias("following_id"), *extra
    )
    ids = users.select("id").distinct()
    edges = followers.select("follower_id", "following_id").distinct().withColumn("init", F.lit(True))
    a = F.col("action")
    pre = (
        F.when(F.col("follower_id").isNull(), "missing_actor")
        .when(F.col("following_id").isNull(), "invalid")
        .when(F.col("following_id") == F.col("follower_id"), "self")
    )
    s = cmds.withColumn("pre", pre)
    valid = (
        s.where(F.col("pre").isNull())
        .join(ids.select(F.col("id").alias("follower_id"), F.lit(True).alias("k1")), "follower_id", "left")
        .join(ids.select(F.col("id").alias("following_id"), F.lit(True).alias("k2")), "following_id", "left")
        .join(edges, ["follower_id", "following_id"], "left")
        .withColumn("init", F.coalesce("init", F.lit(False)))
        .withColumn("both_known", F.coalesce("k1", F.lit(False)) & F.coalesce("k2", F.lit(False)))
    )
    valid = valid.withColumn(
        "writes",
        F.when((a == "follow") & F.col("both_known"), True)
        .when(a == "unfollow", False)
        .when((a == "toggle_follow") & ~F.col("both_known"), False),
    ).withColumn("flips", (a == "toggle_follow") & F.col("both_known"))
    stepped = switch_states(
        valid, ["follower_id", "following_id"], "init", "writes", "flips", order=order, after="edge", before="edge_before"
    )
    before = F.col("edge_before")
    outcome = (
        F.when(a == "follow", F.when(before, "already").when(~F.col("both_known"), "not_found").otherwise("ok"))
        .when(a == "unfollow", F.when(~before, "not_following").otherwise("ok"))
        .otherwise(F.when(before, "ok").when(~F.col("both_known"), "not_found").otherwise("ok"))
    )
    stepped = stepped.withColumn("outcome", outcome)
    result = F.when(
        F.col("outcome") == "ok",
        F.when(a == "follow", "followed")
        .when(a == "unfollow", "unfollowed")
        .when(before, "unfollowed")
        .otherwise("followed"),
    )
    stepped = stepped.withColumn("result", result)
    cols = ["seq", "ts", "action", "follower_id", "following_id", "outcome", "result", "edge", "edge_before", *extra]
    refused = s.where(F.col("pre").isNotNull()).select(
        *extra, "seq", "ts", "action", "follower_id", "following_id", F.col("pre").alias("outcome"),
        F.lit(None).cast("string").alias("result"), F.lit(None).cast("boolean").alias("edge"),
        F.lit(None).cast("boolean").alias("edge_before"),
    )
    return stepped.select(*cols).unionByName(refused)


def apply_follows(events: DataFrame, followers: DataFrame, users: DataFrame) -> DataFrame:
    """One row per follow command with its outcome and, when accepted, whether
    it 'followed' or 'unfollowed'."""
    return follow_steps(events, followers, users).select(
        "seq", "action", "follower_id", "following_id", "outcome", "result"
    )


def merge_follow_snapshot(events: DataFrame, followers: DataFrame, users: DataFrame) -> DataFrame:
    """The followers table after all commands. Untouched edges keep their id and
    time; every accepted add gets a new id (after the snapshot's largest, in seq
    order) and the command's time; the edge that stands is the pair's last add,
    or the original row if it was never removed."""
    steps = follow_steps(events, followers, users).where(F.col("edge").isNotNull())
    adds = steps.where(F.col("result") == "followed").select("seq", "ts", "follower_id", "following_id")
    adds = serial_ids(adds, max_id(followers), ["seq"])
    last_add = adds.groupBy("follower_id", "following_id").agg(
        F.max_by(F.struct("id", "ts"), F.col("seq")).alias("a")
    )
    final = steps.groupBy("follower_id", "following_id").agg(F.max_by("edge", "seq").alias("edge"))
    standing = final.where("edge").join(last_add, ["follower_id", "following_id"], "left")
    new_edges = standing.where(F.col("a").isNotNull()).select(
        F.col("a.id").alias("id"), "follower_id", "following_id",
        F.col("a.ts").cast("timestamp_ntz").alias("created_at"),
    )
    kept_original = followers.join(
        standing.where(F.col("a").isNull()).select("follower_id", "following_id"),
        ["follower_id", "following_id"],
        "left_semi",
    )
    untouched = followers.join(final.select("follower_id", "following_id"), ["follower_id", "following_id"], "left_anti")
    return untouched.unionByName(kept_original).unionByName(new_edges).select(
        "id", "follower_id", "following_id", "created_at"
    )
