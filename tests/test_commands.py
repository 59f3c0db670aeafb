"""Set-based command operators against sequential folds of the same rules,
on the sample snapshot and on the copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

import folds
from compare import assert_same
from readerly.operators import (
    comment_commands,
    comment_likes,
    follows,
    notifications,
    reactions,
    suggestions,
)
from readerly.sources.tables import Snapshot


@pytest.fixture(params=["sf", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _diff(expected: dict, got: dict):
    bad = [(k, expected[k], got.get(k)) for k in expected if expected[k] != got.get(k)]
    assert not bad and len(got) == len(expected), bad[:5]


def test_review_reactions(spark, folder):
    s = Snapshot(spark, folder)
    expected, likes, dislikes = folds.reactions(folds.Tables(folder))
    args = (s.app_events, s.review_likes, s.review_unlikes, s.reviews, s.users)
    got = {r.seq: (r.outcome, r.liked, r.disliked, r.notify_receiver)
           for r in reactions.apply_review_reactions(*args).collect()}
    _diff(expected, got)
    merged = {(r.user_id, r.review_id): r.state for r in reactions.merge_reaction_snapshot(*args).collect()}
    want = {p: "both" if p in likes and p in dislikes else ("like" if p in likes else "dislike") for p in likes | dislikes}
    assert merged == want


def test_comment_likes(spark, folder):
    s = Snapshot(spark, folder)
    expected, liked = folds.comment_likes(folds.Tables(folder))
    args = (s.app_events, s.comment_likes, s.comments, s.users)
    got = {r.seq: (r.outcome, r.liked, r.likes_count, r.notify_receiver)
           for r in comment_likes.apply_comment_likes(*args).collect()}
    _diff(expected, got)
    merged = {(r.user_id, r.comment_id) for r in comment_likes.merge_comment_likes_snapshot(*args).collect()}
    assert merged == liked


def test_follows(spark, folder):
    s = Snapshot(spark, folder)
    expected, edges = folds.follows(folds.Tables(folder))
    got = {r.seq: (r.outcome, r.result) for r in follows.apply_follows(s.app_events, s.followers, s.users).collect()}
    _diff(expected, got)
    merged = follows.merge_follow_snapshot(s.app_events, s.followers, s.users).collect()
    assert {(r.follower_id, r.following_id) for r in merged} == edges
    assert len({r.id for r in merged}) == len(merged)


def test_notifications_are_numbered_after_snapshot(spark, folder):
    s = Snapshot(spark, folder)
    args = (s.app_events, s.users, s.followers, s.reviews, s.review_likes, s.review_unlikes, s.comments,
            s.comment_likes, s.notifications)
    derived = notifications.derive_notifications(*args).collect()
    top = s.notifications.agg({"id": "max"}).first()[0]
    ids = sorted(r.id for r in derived)
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    follow_rows = [r for r in derived if r.type == "follow"]
    assert all(r.ordinal in (1, 2) for r in follow_rows)
    assert all(r.message.endswith("liked your comment") for r in derived if r.type == "like_comment")


def test_mark_read_matches_sql(spark, folder):
    s = Snapshot(spark, folder)
    assert_same(notifications.mark_notifications_read(s.app_events, s.notifications), folder,
                notifications.MARK_NOTIFICATIONS_READ_SQL)


def test_comment_commands_match_sql(spark, folder):
    s = Snapshot(spark, folder)
    assert_same(comment_commands.post_comments(s.app_events, s.comments, s.reviews, s.users), folder,
                comment_commands.POST_COMMENTS_SQL)
    assert_same(comment_commands.append_comment_rows(s.app_events, s.comments, s.reviews, s.users), folder,
                comment_commands.APPEND_COMMENT_ROWS_SQL)
    assert_same(comment_commands.delete_comments(s.app_events, s.comments), folder, comment_commands.DELETE_COMMENTS_SQL)


def test_suggestions(spark, folder):
    s = Snapshot(spark, folder)
    expected, standing = folds.suggestions(folds.Tables(folder))
    got = {r.seq: (r.outcome, r.suggestion_id) for r in suggestions.apply_suggestions(s.app_events, s.users).collect()}
    _diff(expected, got)
    assert {r.id for r in suggestions.book_suggestions(s.app_events, s.users).collect()} == set(standing)


def test_live_deliveries(spark, folder):
    from readerly.plans.changes import live_deliveries

    t = folds.Tables(folder)
    s = Snapshot(spark, folder)
    args = (s.app_events, s.users, s.followers, s.reviews, s.review_likes, s.review_unlikes, s.comments,
            s.comment_likes, s.notifications)
    notes = {}
    for r in notifications.derive_notifications(*args).where("type in ('follow', 'unfollow')").collect():
        notes.setdefault(r.seq, []).append((r.ordinal, r.receiver_id))
    current, tie, expected = {}, {}, {}
    for seq, action, actor, socket in t.q(
        "SELECT DISTINCT seq, action, actor_id, socket_id FROM {app_events} WHERE action IN "
        "('socket_register', 'socket_disconnect', 'follow', 'unfollow', 'toggle_follow') ORDER BY seq"
    ):
        if action == "socket_register":
            if actor is not None and socket is not None:
                current[actor], tie[socket] = socket, actor
        elif action == "socket_disconnect":
            owner = tie.get(socket)
            if owner is not None and current.get(owner) == socket:
                current[owner] = None
        for ordinal, receiver in notes.get(seq, []):
            c = current.get(receiver)
            expected[(seq, ordinal)] = (receiver, c is not None, c)
    got = {(r.seq, r.ordinal): (r.receiver_id, r.delivered, r.socket_id)
           for r in live_deliveries(spark, folder).collect()}
    assert got == expected


def test_integrity_jobs_match_sql(spark, folder):
    from readerly.operators import integrity
    from readerly.plans import changes

    assert_same(changes.validate_snapshot(spark, folder), folder, integrity.VALIDATE_SNAPSHOT_SQL)
    assert_same(changes.cascade_delete_orphans(spark, folder), folder, integrity.CASCADE_DELETE_ORPHANS_SQL)


def test_no_foreign_key_breach_after_cascade(spark, folder):
    from readerly.operators import integrity
    from readerly.sources.schemas import SNAPSHOT_TABLES
    from pyspark.sql import functions as F

    s = Snapshot(spark, folder)
    tables = {n: s.table(n) for n in SNAPSHOT_TABLES}
    _, cleaned = integrity.cascade_delete_orphans(tables)
    after = dict(tables)
    after.update(cleaned)
    # Reviews by absent users are deleted, so only rules other than foreign
    # keys can remain.
    assert integrity.validate_snapshot(after).where(F.col("rule") == "foreign_key").count() == 0
