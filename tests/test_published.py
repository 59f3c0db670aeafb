"""Published table versions, read back and compared with what the job reports."""

import datetime as dt
import os

import pytest

from readerly.plans import changes
from readerly.sources.schemas import SNAPSHOT_TABLES, schema_of
from readerly.sources.sinks import read_published
from readerly.sources.tables import Snapshot


def rows(frame):
    return sorted(map(repr, frame.collect()))


@pytest.mark.parametrize("job, table", [
    (changes.merge_follow_snapshot, "followers"),
    (changes.merge_comment_likes_snapshot, "comment_likes"),
    (changes.merge_suggestions_snapshot, "recommended_books"),
    (changes.refresh_reviewed_books, "reviewed_books"),
])
def test_new_version_is_the_returned_table(spark, odd, scratch_dir, job, table):
    returned = job(spark, odd, output=scratch_dir, version=3)
    assert rows(read_published(spark, scratch_dir, 3)[table]) == rows(returned)


def test_clean_log_keeps_all_columns(spark, odd, scratch_dir):
    log = changes.clean_event_log(spark, odd, output=scratch_dir)
    published = read_published(spark, scratch_dir, 1)
    events = Snapshot(spark, odd).app_events
    good = log.where("problem IS NULL").select("seq")
    assert rows(published["app_events_clean"]) == rows(events.distinct().join(good, "seq", "left_semi").select(*events.columns))
    assert published["app_events_quarantine"].count() == log.where("problem IS NOT NULL").count()


def test_edits_and_read_marks_are_stored(spark, odd, scratch_dir):
    edits = changes.update_reviews(spark, odd, output=scratch_dir, version="edits").where("outcome = 'ok'")
    last = {r.review_id: (r.rating, r.review_text) for r in edits.orderBy("seq").collect()}
    stored = read_published(spark, scratch_dir, "edits")["reviews"]
    assert stored.count() == Snapshot(spark, odd).reviews.count()
    assert {r.id: (r.rating, r.review_text) for r in stored.collect() if r.id in last} == last
    marks = changes.mark_notifications_read(spark, odd, output=scratch_dir, version="marks").where("marked")
    unread = read_published(spark, scratch_dir, "marks")["notifications"].where("is_read IS NOT TRUE")
    assert unread.join(marks, unread["id"] == marks["notification_id"]).count() == 0


def test_account_commands_are_stored(spark, sf, scratch_dir):
    s = Snapshot(spark, sf)
    edits = changes.update_profiles(spark, sf, output=scratch_dir, version="edits").where("outcome = 'ok'").orderBy("seq").collect()
    stored = {r.id: r for r in read_published(spark, scratch_dir, "edits")["users"].collect()}
    last = {r.actor_id: r for r in edits}
    assert len(stored) == s.users.count() and last
    assert all((stored[i].username, stored[i].email, stored[i].bio, stored[i].profile_img, stored[i].favorite_genres) ==
               (r.username, r.email, r.bio, r.profile_img, r.favorite_genres) for i, r in last.items())
    granted = {r.user_id for r in changes.grant_admin(spark, sf, output=scratch_dir, version="grants").where("outcome = 'ok'").collect()}
    admins = {r.id for r in read_published(spark, scratch_dir, "grants")["users"].where("is_admin").collect()}
    assert admins == granted | {r.id for r in s.users.where("is_admin").collect()}


def test_books_that_admins_add_are_stored(spark, odd, scratch_dir):
    """Made-up commands over the snapshot's tables; user -1 is the only admin, -2 is none."""
    s = Snapshot(spark, odd)
    taken = s.custom_books.select("book_key").first().book_key
    good = {"actor_id": -1, "book_key": "NEW1", "title": "t", "author": "a", "genres_json": '["x", "y"]', "cover_img": "http://e/c.png"}
    changed = [
        ({}, "ok"), ({}, "duplicate_key"), ({"book_key": taken}, "duplicate_key"), ({"book_key": "NEW2", "actor_id": -2}, "forbidden"),
        ({"book_key": "NEW2", "actor_id": None}, "missing_actor"), ({"book_key": "NEW2", "cover_img": None}, "missing_cover"),
        ({"book_key": "NEW2", "cover_img": "c.gif"}, "bad_image"), ({"book_key": "NEW2", "genres_json": "{}"}, "bad_genres"),
        ({"book_key": "NEW2", "title": None}, "invalid"), ({"book_key": "NEW2"}, "ok"),
    ]
    at = dt.datetime(2026, 7, 1)
    schema = schema_of("app_events")
    events = spark.createDataFrame(
        [tuple((good | change | {"seq": i, "ts": at, "received_at": at, "action": "add_custom_book"}).get(f.name) for f in schema) for i, (change, _) in enumerate(changed)],
        schema,
    )
    for table in set(SNAPSHOT_TABLES) - {"users"}:
        os.symlink(f"{odd}/{table}.parquet", f"{scratch_dir}/{table}.parquet")
    people = spark.createDataFrame([(-1, "admin", "a@e", True), (-2, "reader", "b@e", False)], "id long, username string, email string, is_admin boolean")
    people.write.parquet(f"{scratch_dir}/users.parquet")
    events.write.parquet(f"{scratch_dir}/app_events.parquet")
    outcomes = changes.add_custom_books(spark, scratch_dir, output=f"{scratch_dir}/out").collect()
    assert [r.outcome for r in sorted(outcomes, key=lambda r: r.seq)] == [outcome for _, outcome in changed]
    books = read_published(spark, f"{scratch_dir}/out", 1)["custom_books"]
    last = s.custom_books.agg({"id": "max"}).first()[0]
    new = {(r.id, r.book_key, tuple(r.genre), r.created_by, r.created_at) for r in books.where(books["id"] > last).collect()}
    assert new == {(last + 1, "NEW1", ("x", "y"), -1, at), (last + 2, "NEW2", ("x", "y"), -1, at)}
    assert books.count() == s.custom_books.count() + 2


def test_the_cache_is_published_with_its_reviews(spark, odd, scratch_dir):
    changes.refresh_reviewed_books(spark, odd, output=scratch_dir)
    published = read_published(spark, scratch_dir, 1)
    new = published["reviews"].join(Snapshot(spark, odd).reviews, "id", "left_anti")
    assert new.count() == changes.create_reviews(spark, odd).where("outcome = 'ok'").count()
    assert new.join(published["reviewed_books"], new["book_id"] == published["reviewed_books"]["book_key"], "left_anti").count() == 0


def test_the_whole_log_keeps_stored_suggestions(spark, odd, scratch_dir):
    changes.apply_event_log(spark, odd, output=scratch_dir)
    merged = changes.merge_suggestions_snapshot(spark, odd)
    published = read_published(spark, scratch_dir, 1)
    assert published["recommended_books"].select("title", "author").exceptAll(merged.select("title", "author")).count() == 0
    deleted = {r.target_id for r in Snapshot(spark, odd).app_events.where("action = 'delete_suggestion'").collect()}
    stored = {r.id for r in Snapshot(spark, odd).recommended_books.collect()}
    assert stored - deleted and stored - deleted <= {r.id for r in published["recommended_books"].collect()}
