"""Runnable command jobs: apply the app's event log to a snapshot.

Each job takes ``(spark, folder)`` and returns its per-command outcomes or the
new version of a table. Passing ``output`` (a folder on shared storage) also
publishes the new table versions together under one version number, with a
manifest written last (``readerly.sources.sinks.publish_tables``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerly.operators import (
    accounts,
    comment_commands,
    comment_likes,
    follows,
    integrity,
    notifications,
    presence,
    reactions,
    review_commands,
    suggestions,
)
from readerly.sources import catalog
from readerly.sources import events as event_log
from readerly.sources.events import aimed_at_standing_rows, once_per_seq
from readerly.sources.schemas import SNAPSHOT_TABLES
from readerly.sources.sinks import cut_lineage, publish_tables
from readerly.sources.tables import Snapshot, TableSet


def _works(s: Snapshot) -> DataFrame:
    return catalog.normalize_works(catalog.current_documents(s.catalog_docs))


def _publish(output: str | None, version: int | str, tables: dict[str, DataFrame]) -> None:
    if output:
        publish_tables(output, version, tables)


def validate_snapshot(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    report = integrity.validate_snapshot({n: s.table(n) for n in SNAPSHOT_TABLES})
    _publish(output, version, {"snapshot_breaches": report})
    return report


def ingest_catalog_docs(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    """One current document per (kind, key); with ``output``, also publishes the
    usable documents and the quarantined (failed or corrupt) keys."""
    current = catalog.current_documents(Snapshot(spark, folder).catalog_docs)
    _publish(output, version, {
        "catalog_current": current.where(F.col("status") == "ok"),
        "catalog_quarantine": current.where(F.col("status") != "ok"),
    })
    return current


def clean_event_log(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    """One row per distinct seq with its shape problem; with ``output``, also
    publishes the clean log, in the log's own columns, and the quarantined events."""
    events = Snapshot(spark, folder).app_events
    once = event_log.checked_events(events)
    _publish(output, version, {
        "app_events_clean": once.where(F.col("problem").isNull()).select(*events.columns),
        "app_events_quarantine": once.where(F.col("problem").isNotNull()),
    })
    return event_log.clean_event_log(events)


def cascade_delete_orphans(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    report, cleaned = integrity.cascade_delete_orphans({n: s.table(n) for n in SNAPSHOT_TABLES})
    _publish(output, version, cleaned)
    return report


def append_comment_rows(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    rows = comment_commands.append_comment_rows(s.app_events, s.comments, s.reviews, s.users)
    _publish(output, version, {"comments": s.comments.unionByName(rows.drop("seq"))})
    return rows


def post_comments(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    if output:
        append_comment_rows(spark, folder, output, version)
    return comment_commands.post_comments(s.app_events, s.comments, s.reviews, s.users)


def delete_comments(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    _publish(output, version, comment_commands.comment_tables_after_deletes(s.app_events, s.comments, s.comment_likes))
    return comment_commands.delete_comments(s.app_events, s.comments)


def create_reviews(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    works = _works(s)
    if output:
        created = review_commands.accepted_reviews(s.app_events, s.users, s.reviews, s.custom_books, works)
        _publish(output, version, {
            "reviews": s.reviews.unionByName(created.drop("seq")),
            "reviewed_books": review_commands.refresh_reviewed_books(s.reviewed_books, created, s.custom_books, works),
        })
    return review_commands.create_reviews(s.app_events, s.users, s.reviews, s.custom_books, works)


def refresh_reviewed_books(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    works = _works(s)
    created = review_commands.accepted_reviews(s.app_events, s.users, s.reviews, s.custom_books, works)
    cache = review_commands.refresh_reviewed_books(s.reviewed_books, created, s.custom_books, works)
    _publish(output, version, {"reviewed_books": cache, "reviews": s.reviews.unionByName(created.drop("seq"))})
    return cache


def update_reviews(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    if output:
        edits = s.app_events.where(F.col("action") == "update_review")
        none_created = s.reviews.limit(0).withColumn("seq", F.lit(None).cast("bigint"))
        _publish(output, version, {"reviews": review_commands.reviews_after_changes(edits, s.reviews, none_created)})
    return review_commands.update_reviews(s.app_events, s.reviews)


def delete_reviews(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    _publish(output, version, review_commands.tables_after_review_deletes(
        s.app_events, s.reviews, s.reviewed_books, s.comments, s.comment_likes, s.review_likes, s.review_unlikes
    ))
    return review_commands.delete_reviews(s.app_events, s.reviews, s.reviewed_books)


def merge_reviews_snapshot(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    merged = review_commands.merge_reviews_snapshot(s.app_events, s.users, s.reviews, s.custom_books, _works(s))
    if output:
        gone = s.reviews.select("id").join(merged.select("id"), "id", "left_anti")
        gone_comments = s.comments.join(gone.withColumnRenamed("id", "review_id"), "review_id", "left_semi").select(
            F.col("id").alias("comment_id")
        )
        _publish(output, version, {
            "reviews": merged,
            "comments": s.comments.join(gone.withColumnRenamed("id", "review_id"), "review_id", "left_anti"),
            "comment_likes": s.comment_likes.join(gone_comments, "comment_id", "left_anti"),
            "review_likes": s.review_likes.join(gone.withColumnRenamed("id", "review_id"), "review_id", "left_anti"),
            "review_unlikes": s.review_unlikes.join(gone.withColumnRenamed("id", "review_id"), "review_id", "left_anti"),
        })
    return merged


def apply_review_reactions(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    args = (s.app_events, s.review_likes, s.review_unlikes, s.reviews, s.users)
    if output:
        _publish(output, version, reactions.reaction_tables(reactions.merged_states(*args), s.review_unlikes))
    return reactions.apply_review_reactions(*args)


def merge_reaction_snapshot(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    args = (s.app_events, s.review_likes, s.review_unlikes, s.reviews, s.users)
    if output:
        _publish(output, version, reactions.reaction_tables(reactions.merged_states(*args), s.review_unlikes))
    return reactions.merge_reaction_snapshot(*args)


def apply_comment_likes(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    args = (s.app_events, s.comment_likes, s.comments, s.users)
    _publish(output, version, {"comment_likes": comment_likes.merge_comment_likes_snapshot(*args)})
    return comment_likes.apply_comment_likes(*args)


def merge_comment_likes_snapshot(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    merged = comment_likes.merge_comment_likes_snapshot(s.app_events, s.comment_likes, s.comments, s.users)
    _publish(output, version, {"comment_likes": merged})
    return merged


def apply_follows(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    _publish(output, version, {"followers": follows.merge_follow_snapshot(s.app_events, s.followers, s.users)})
    return follows.apply_follows(s.app_events, s.followers, s.users)


def merge_follow_snapshot(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    merged = follows.merge_follow_snapshot(s.app_events, s.followers, s.users)
    _publish(output, version, {"followers": merged})
    return merged


def _social_args(s: Snapshot) -> tuple[DataFrame, ...]:
    return (
        s.app_events, s.users, s.followers, s.reviews, s.review_likes, s.review_unlikes, s.comments,
        s.comment_likes, s.notifications,
    )


def derive_notifications(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    derived = notifications.derive_notifications(*_social_args(s))
    if output:
        _publish(output, version, {"notifications": notifications.merge_notifications_snapshot(*_social_args(s))})
    return derived


def mark_notifications_read(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    marks = notifications.mark_notifications_read(s.app_events, s.notifications)
    if output:
        read = marks.where("marked").select(F.col("notification_id").alias("id"), F.lit(True).alias("now_read")).distinct()
        stored = s.notifications.join(read, "id", "left").withColumn("is_read", F.coalesce("now_read", "is_read"))
        _publish(output, version, {"notifications": stored.select(*s.notifications.columns)})
    return marks


def merge_notifications_snapshot(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    merged = notifications.merge_notifications_snapshot(*_social_args(Snapshot(spark, folder)))
    _publish(output, version, {"notifications": merged})
    return merged


def register_users(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    if output:
        _publish(output, version, {"users": s.users.unionByName(accounts.new_accounts(s.app_events, s.users).drop("seq"))})
    return accounts.register_users(s.app_events, s.users)


def _publish_users(s: Snapshot, action: str, output: str | None, version: int | str) -> None:
    """The users table after the log's commands of one kind."""
    if output:
        only = s.app_events.where(F.col("action") == action)
        _publish(output, version, {"users": accounts.AccountLog(only, s.users).table()})


def update_profiles(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    _publish_users(s, "update_profile", output, version)
    return accounts.update_profiles(s.app_events, s.users)


def grant_admin(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    _publish_users(s, "grant_admin", output, version)
    return accounts.grant_admin(s.app_events, s.users)


def merge_users_snapshot(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    merged = accounts.merge_users_snapshot(s.app_events, s.users)
    _publish(output, version, {"users": merged})
    return merged


def add_custom_books(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    if output:
        _publish(output, version, {"custom_books": accounts.custom_books_after_log(s.app_events, s.users, s.custom_books).drop("born_seq")})
    return accounts.add_custom_books(s.app_events, s.users, s.custom_books)


def apply_suggestions(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    s = Snapshot(spark, folder)
    _publish(output, version, {"recommended_books": suggestions.standing_suggestions(s.app_events, s.users)})
    return suggestions.apply_suggestions(s.app_events, s.users)


def book_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return suggestions.book_suggestions(s.app_events, s.users)


def merge_suggestions_snapshot(
    spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1
) -> DataFrame:
    """The stored suggestions after the log; with ``output``, the table that the next log starts from."""
    s = Snapshot(spark, folder)
    merged = suggestions.merge_suggestions_snapshot(s.app_events, s.users, s.recommended_books)
    _publish(output, version, {"recommended_books": merged})
    return merged


def live_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    derived = notifications.derive_notifications(*_social_args(s))
    return presence.live_deliveries(s.app_events, derived)


def apply_log(s: Snapshot | TableSet, ev: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply a batch of events ``ev`` to the tables of ``s``. Returns the
    per-command outcomes (seq, action, outcome) and the new version of every table.

    The result is what applying the commands one at a time in seq order gives. Ids are
    assigned at creation, so what exists at a command's seq is settled in one direction:
    accounts, then custom books, reviews, comments. Each step finds when its rows
    appear and go, and later kinds reach a row only while it stands
    (``aimed_at_standing_rows``). Notifications name accounts as they are called
    after the log."""
    # Frames every later kind reads are saved once (when the session has a
    # checkpoint folder) instead of being re-planned inside each operator.
    works = cut_lineage(_works(s))
    people = accounts.AccountLog(ev, s.users)
    timeline = cut_lineage(people.timeline())
    users_now = timeline.drop("born_seq", "admin_seq")
    admins = timeline.drop("born_seq")
    sign_ups = timeline.where("born_seq IS NOT NULL").select("id", "born_seq", F.lit(None).cast("bigint").alias("died_seq"))
    # Toggling and unliking a comment ask for no account, so they keep their actor.
    unchecked = {"register", "update_profile", "grant_admin", "toggle_comment_like", "unlike_comment"}
    ev = aimed_at_standing_rows(once_per_seq(ev), sign_ups, "actor_id", set(event_log.ACTIONS) - unchecked)
    ev = cut_lineage(aimed_at_standing_rows(ev, sign_ups, "target_id", event_log.FOLLOW_ACTIONS))

    books = cut_lineage(accounts.custom_books_after_log(ev, admins, s.custom_books))
    creates = cut_lineage(review_commands.creates_among_deletes(ev, users_now, s.reviews, books, works))
    created = cut_lineage(review_commands.stored_rows(creates, s.reviews))
    deaths = cut_lineage(review_commands.review_deaths(ev, s.reviews, created))
    reviews_known = s.reviews.unionByName(created.drop("seq"))
    review_lives = created.select("id", F.col("seq").alias("born_seq")).join(deaths, "id", "full")
    on_reviews = (*event_log.REACTION_ACTIONS, "update_review", "delete_review", "post_comment")
    ev = cut_lineage(aimed_at_standing_rows(ev, review_lives, "target_id", on_reviews))

    posted = cut_lineage(comment_commands.append_comment_rows(ev, s.comments, reviews_known, users_now))
    comments_known = s.comments.unionByName(posted.drop("seq"))
    lives = cut_lineage(comment_commands.comment_lives(ev, s.comments, posted, deaths))
    ev = cut_lineage(aimed_at_standing_rows(ev, lives, "target_id", (*event_log.COMMENT_LIKE_ACTIONS, "delete_comment")))

    on_pairs = (ev, s.review_likes, s.review_unlikes, reviews_known, users_now)
    outcomes = [
        people.outcomes(),
        _outcomes(accounts.add_custom_books(ev, admins, s.custom_books), "add_custom_book"),
        _outcomes(creates, "create_review"),
        _outcomes(review_commands.update_reviews(ev, reviews_known), "update_review"),
        _outcomes(review_commands.delete_reviews(ev, reviews_known, s.reviewed_books), "delete_review"),
        _outcomes(reactions.apply_review_reactions(*on_pairs)),
        _outcomes(comment_likes.apply_comment_likes(ev, s.comment_likes, comments_known, users_now)),
        _outcomes(follows.apply_follows(ev, s.followers, users_now)),
        _outcomes(comment_commands.post_comments(ev, s.comments, reviews_known, users_now), "post_comment"),
        _outcomes(comment_commands.delete_comments(ev, comments_known), "delete_comment"),
        _outcomes(notifications.mark_notifications_read(ev, s.notifications), "mark_read"),
        suggestions.suggestion_outcomes(ev, admins, s.recommended_books),
    ]
    gone = deaths.select(F.col("id").alias("review_id"))
    gone_comments = lives.where("died_seq IS NOT NULL").select(F.col("id").alias("comment_id"))
    reaction_new = reactions.reaction_tables(reactions.merged_states(*on_pairs), s.review_unlikes)
    likes = comment_likes.merge_comment_likes_snapshot(ev, s.comment_likes, comments_known, users_now)
    tables = {
        "users": users_now,
        "reviews": review_commands.reviews_after_changes(ev, s.reviews, created),
        "reviewed_books": review_commands.cache_after_log(s.reviewed_books, s.reviews, created, deaths, books, works),
        "custom_books": books.drop("born_seq"),
        "followers": follows.merge_follow_snapshot(ev, s.followers, users_now),
        "comments": comments_known.join(gone_comments.withColumnRenamed("comment_id", "id"), "id", "left_anti"),
        "comment_likes": likes.join(gone_comments, "comment_id", "left_anti"),
        "review_likes": reaction_new["review_likes"].join(gone, "review_id", "left_anti"),
        "review_unlikes": reaction_new["review_unlikes"].join(gone, "review_id", "left_anti"),
        "notifications": notifications.merge_notifications_snapshot(
            ev, users_now, s.followers, reviews_known, s.review_likes, s.review_unlikes, comments_known, s.comment_likes, s.notifications
        ),
        "recommended_books": suggestions.merge_suggestions_snapshot(ev, admins, s.recommended_books),
    }
    return reduce(DataFrame.unionByName, outcomes), tables


def _outcomes(judged: DataFrame, action: str | None = None) -> DataFrame:
    return judged.select("seq", F.lit(action).alias("action") if action else "action", "outcome")


def apply_event_log(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    """Apply the whole event log of ``folder`` to its snapshot. Returns one
    outcome row per command (seq, action, outcome); with ``output``, publishes
    every new table version and the outcomes as one version."""
    s = Snapshot(spark, folder)
    outcomes, tables = apply_log(s, s.app_events)
    if output:
        tables = dict(tables)
        tables["command_outcomes"] = outcomes
        publish_tables(output, version, tables)
    return outcomes
