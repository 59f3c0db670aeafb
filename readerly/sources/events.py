"""The app's event log: one row per command or signal, in arrival order.

The producer numbers events with ``seq``; a redelivered event arrives again as
an identical row with the same ``seq``. Every command job reads the log once
per ``seq`` (``commands``) and applies commands in ``seq`` order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerly.sources.schemas import columns_of

# The 25 verbs of the event log.
ACTIONS = (
    "like_review",
    "unlike_review",
    "remove_like",
    "remove_unlike",
    "like_comment",
    "unlike_comment",
    "toggle_comment_like",
    "delete_comment",
    "follow",
    "unfollow",
    "toggle_follow",
    "create_review",
    "update_review",
    "delete_review",
    "post_comment",
    "mark_read",
    "register",
    "update_profile",
    "grant_admin",
    "add_custom_book",
    "suggest_book",
    "delete_suggestion",
    "dashboard_view",
    "socket_register",
    "socket_disconnect",
)

# Verbs whose target_id names a review, comment, user, notification or suggestion.
TARGETED = (
    "like_review",
    "unlike_review",
    "remove_like",
    "remove_unlike",
    "like_comment",
    "unlike_comment",
    "toggle_comment_like",
    "delete_comment",
    "follow",
    "unfollow",
    "toggle_follow",
    "update_review",
    "delete_review",
    "post_comment",
    "mark_read",
    "delete_suggestion",
)

# Columns each verb needs, in the order they are checked.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    **{a: ("target_id",) for a in TARGETED},
    "create_review": ("book_key",),
    "add_custom_book": ("book_key",),
    "socket_register": ("socket_id", "actor_id"),
    "socket_disconnect": ("socket_id",),
    "dashboard_view": ("book_keys",),
}

REACTION_ACTIONS = ("like_review", "unlike_review", "remove_like", "remove_unlike")
COMMENT_LIKE_ACTIONS = ("like_comment", "unlike_comment", "toggle_comment_like")
FOLLOW_ACTIONS = ("follow", "unfollow", "toggle_follow")
REVIEW_ACTIONS = ("create_review", "update_review", "delete_review")
PRESENCE_ACTIONS = ("socket_register", "socket_disconnect")


def once_per_seq(events: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows with the same seq are identical, so any one
    of them stands for the event."""
    return events.dropDuplicates(["seq"])


def commands(events: DataFrame, actions: Iterable[str]) -> DataFrame:
    """The events with the given verbs, one row per seq. The filter runs before
    the de-duplication, so it reaches the Parquet scan."""
    return once_per_seq(events.where(F.col("action").isin(list(actions))))


def aimed_at_standing_rows(events: DataFrame, lives: DataFrame, column: str, actions: Iterable[str]) -> DataFrame:
    """The events, where those of ``actions`` reach a row through ``column`` only while it stands.

    ``lives`` has ``id, born_seq, died_seq`` of the rows that the log itself adds or
    removes; a row stands from after the first (NULL: the start) up to the second
    (NULL: the end), the command that removes it included. A command that names a row
    outside that time gets an id that no row has: ids are positive, so the bitwise
    complement is free. Jobs that ask only whether a row exists then follow the order
    of the log."""
    stands = F.when(F.col("born_seq") >= F.col("seq"), False).when(F.col("died_seq") < F.col("seq"), False).otherwise(True)
    aimed = F.col("action").isin(list(actions))
    named = F.when(aimed & ~stands, F.bitwise_not(F.col(column))).otherwise(F.col(column))
    # Events that name no such row look up an id of their own that no row has: with a
    # missing id they would all meet in one task.
    looked_up = F.coalesce(F.when(aimed, F.col(column)), F.bitwise_not(F.col("seq")))
    lives = lives.select(F.col("id").alias("__looked_up"), "born_seq", "died_seq")
    found = events.withColumn("__looked_up", looked_up).join(lives, "__looked_up", "left")
    return found.withColumn(column, named).select(*events.columns)


def problem_of_event() -> F.Column:
    """NULL for a well-formed event, else 'unknown_action' or 'missing_<column>'
    for the first column its verb needs that is NULL."""
    expr = F.when(~F.col("action").isin(list(ACTIONS)), F.lit("unknown_action"))
    for action, needed in REQUIRED_COLUMNS.items():
        for c in needed:
            expr = expr.when((F.col("action") == action) & F.col(c).isNull(), F.lit(f"missing_{c}"))
    return expr


def checked_events(events: DataFrame) -> DataFrame:
    """Every event once, with all its columns, its delivery count and its shape problem.

    A single aggregate by seq both removes the copies and counts them; columns
    are taken with ``any_value`` since copies are identical."""
    keep = [c for c in columns_of("app_events") if c != "seq"]
    once = events.groupBy("seq").agg(
        *[F.any_value(c).alias(c) for c in keep], F.count(F.lit(1)).alias("deliveries")
    )
    return once.withColumn("problem", problem_of_event())


def clean_event_log(events: DataFrame) -> DataFrame:
    """One row per distinct seq with its delivery count and shape problem."""
    return checked_events(events).select("seq", "ts", "received_at", "actor_id", "action", "deliveries", "problem")


def _problem_sql() -> str:
    parts = [f"WHEN action NOT IN ({', '.join(repr(a) for a in ACTIONS)}) THEN 'unknown_action'"]
    for action, needed in REQUIRED_COLUMNS.items():
        for c in needed:
            parts.append(f"WHEN action = '{action}' AND {c} IS NULL THEN 'missing_{c}'")
    return "CASE " + " ".join(parts) + " END"


CLEAN_EVENT_LOG_SQL = f"""
SELECT seq, any_value(ts) AS ts, any_value(received_at) AS received_at,
       any_value(actor_id) AS actor_id, any_value(action) AS action,
       CAST(count(*) AS BIGINT) AS deliveries,
       any_value({_problem_sql()}) AS problem
FROM app_events
GROUP BY seq
"""
