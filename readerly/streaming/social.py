"""Social commands applied as they arrive: follow edges, review reactions and
comment likes, their notifications, and live delivery of follow notifications.

Each micro-batch runs the batch operators (``follow_steps``, ``reaction_steps``,
``comment_like_steps``, ``notification_rows``, ``deliveries``) in arrival order
(received_at, then seq) on the batch's commands, with the pair states, socket
owners and current sockets carried from the previous committed batch; the
snapshot tables supply pairs never touched before. The new carried state and
the batch's notifications and deliveries are committed together
(``readerly.streaming.versions``), so a restarted query resumes exactly after
the last committed batch.

Carried pair states hold only pairs the stream has touched; they are read in
full each batch, which is the cost of keeping the state in plain Parquet.

Notification ids are ``max(snapshot id) + 2 * seq + ordinal``: unique, above
every snapshot id, and the same on a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerly.operators.comment_likes import comment_like_steps
from readerly.operators.follows import follow_steps
from readerly.operators.notifications import notification_rows
from readerly.operators.presence import deliveries, presence_changes
from readerly.operators.reactions import reaction_steps
from readerly.sources.events import COMMENT_LIKE_ACTIONS, FOLLOW_ACTIONS, PRESENCE_ACTIONS, REACTION_ACTIONS
from readerly.sources.sinks import cut_lineage
from readerly.sources.tables import Snapshot
from readerly.streaming import versions
from readerly.streaming.source import event_stream, stream_root

ORDER = ("received_at", "seq")

NOTIFICATION_SCHEMA = (
    "seq bigint, ordinal int, id bigint, sender_id bigint, receiver_id bigint, type string, message string, "
    "target_type string, target_id bigint, is_read boolean, created_at timestamp"
)
DELIVERY_SCHEMA = "seq bigint, ordinal int, receiver_id bigint, delivered boolean, socket_id string"

EDGE_STATE = "follower_id bigint, following_id bigint, edge boolean"
REACTION_STATE = "user_id bigint, review_id bigint, liked boolean, disliked boolean"
LIKE_STATE = "user_id bigint, comment_id bigint, liked boolean"
TIE_STATE = "socket_id string, user_id bigint"
CURRENT_STATE = "user_id bigint, socket_id string"


def _overlay(snapshot_pairs: DataFrame, carried: DataFrame, keys: list[str], flag: str) -> DataFrame:
    """Pairs present now: carried pairs by their flag, other pairs as in the
    snapshot."""
    base = snapshot_pairs.select(*keys).distinct().join(carried.select(*keys), keys, "left_anti")
    return base.unionByName(carried.where(F.col(flag)).select(*keys))


def _latest_per_key(steps: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    last = steps.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("arrival")).alias("s"))
    return last.select(*keys, *[F.col(f"s.{c}").alias(c) for c in cols])


def _merge_state(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    return old.join(new.select(*keys), keys, "left_anti").unionByName(new)


class SocialBatch:
    """Applies one micro-batch of social commands."""

    def __init__(self, spark: SparkSession, snapshot_folder: str, root: str):
        self.spark = spark
        self.root = root
        self.snap = Snapshot(spark, snapshot_folder)
        self.base_id = self.snap.notifications.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    def _state(self, batch_id: int) -> dict[str, DataFrame]:
        previous = versions.latest_tables(self.spark, self.root, before=batch_id)
        if previous is not None:
            return previous
        empty = self.spark.createDataFrame
        return {
            "edges": empty([], EDGE_STATE),
            "reactions": empty([], REACTION_STATE),
            "comment_likes": empty([], LIKE_STATE),
            "ties": empty([], TIE_STATE),
            "current": empty([], CURRENT_STATE),
        }

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if versions.is_committed(self.spark, self.root, batch_id):
            return
        s = self.snap
        state = self._state(batch_id)
        wanted = list(REACTION_ACTIONS + COMMENT_LIKE_ACTIONS + FOLLOW_ACTIONS + PRESENCE_ACTIONS)
        # The batch is read by every command kind: keep it once for all of them.
        ev = batch.where(F.col("action").isin(wanted)).withColumn("arrival", F.struct(*ORDER)).persist()

        followers = _overlay(s.followers, state["edges"], ["follower_id", "following_id"], "edge")
        likes = _overlay(s.review_likes, state["reactions"], ["user_id", "review_id"], "liked")
        dislikes = _overlay(s.review_unlikes, state["reactions"], ["user_id", "review_id"], "disliked")
        liked = _overlay(s.comment_likes, state["comment_likes"], ["user_id", "comment_id"], "liked")

        # Most of the tables below follow from the steps: each kind meets the snapshot once,
        # and its rows carry their arrival along.
        f = cut_lineage(follow_steps(ev, followers, s.users, order="arrival"))
        r = cut_lineage(reaction_steps(ev, likes, dislikes, s.reviews, s.users, order="arrival"))
        c = cut_lineage(comment_like_steps(ev, liked, s.comments, s.users, order="arrival"))

        notes = cut_lineage(notification_rows(f, r, c, s.users).withColumn(
            "id", (F.lit(self.base_id) + F.col("seq") * 2 + F.col("ordinal")).cast("bigint")
        ).select(*[x.split(" ")[0] for x in NOTIFICATION_SCHEMA.split(", ")]))

        arrival = f.select("seq", "arrival.received_at")
        follow_notes = notes.where(F.col("type").isin("follow", "unfollow")).join(arrival, "seq")
        changes = cut_lineage(presence_changes(ev, ORDER, ties=state["ties"]))
        delivered = deliveries(changes, follow_notes, ORDER, current=state["current"])

        new_edges = _latest_per_key(
            f.where(F.col("edge").isNotNull()), ["follower_id", "following_id"], ["edge"]
        )
        new_reactions = _latest_per_key(
            r.where(F.col("user_id").isNotNull()), ["user_id", "review_id"], ["liked", "disliked"]
        )
        new_likes = _latest_per_key(
            c.where(F.col("user_id").isNotNull()), ["user_id", "comment_id"], ["liked"]
        )
        registered = changes.where(F.col("kind") == "register").withColumn("arrival", F.struct(*ORDER))
        new_ties = _latest_per_key(registered, ["socket_id"], ["user_id"])
        # Each user's socket after the batch: ask at the end of the batch.
        users_seen = changes.select("user_id").union(state["current"].select("user_id")).distinct()
        end = users_seen.select(
            F.lit("9999-12-31 00:00:00").cast("timestamp").alias("received_at"),
            F.lit(2**62).cast("bigint").alias("seq"),
            F.lit(1).alias("ordinal"),
            F.col("user_id").alias("receiver_id"),
        )
        now = deliveries(changes, end, ORDER, current=state["current"]).select(
            F.col("receiver_id").alias("user_id"), "socket_id"
        )
        versions.commit(self.spark, self.root, batch_id, {
            "edges": _merge_state(state["edges"], new_edges, ["follower_id", "following_id"]),
            "reactions": _merge_state(state["reactions"], new_reactions, ["user_id", "review_id"]),
            "comment_likes": _merge_state(state["comment_likes"], new_likes, ["user_id", "comment_id"]),
            "ties": _merge_state(state["ties"], new_ties.select("socket_id", "user_id"), ["socket_id"]),
            "current": now,
            "notifications": notes,
            "deliveries": delivered,
        })
        ev.unpersist()


def run_social_stream(
    spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> str:
    """Process every available event; returns the stream's folder."""
    root = stream_root(spark, "social", root, folder)
    q = (
        event_stream(spark, folder, max_files_per_trigger)
        .writeStream.foreachBatch(SocialBatch(spark, folder, root + "/state"))
        .option("checkpointLocation", root + "/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return root


def notification_stream(
    spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Notifications of follows, reactions and comment likes applied in arrival
    order, from the stream's committed batches."""
    root = run_social_stream(spark, folder, root, max_files_per_trigger)
    return versions.union_output(spark, root + "/state", "notifications", NOTIFICATION_SCHEMA)


def live_deliveries_stream(
    spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Live delivery of follow notifications decided as events arrive."""
    root = run_social_stream(spark, folder, root, max_files_per_trigger)
    return versions.union_output(spark, root + "/state", "deliveries", DELIVERY_SCHEMA)
