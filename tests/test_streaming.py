"""Streams against their batch forms, over several micro-batches and a restart.

The event log is split into files in arrival order; the first half is
processed, the query stops, the second half lands and the query resumes from
its checkpoint. The result must equal the batch computation in arrival order
(received_at, then seq), with no lost or repeated rows."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same
from readerly.operators.comment_likes import comment_like_steps
from readerly.operators.follows import follow_steps
from readerly.operators.notifications import notification_rows
from readerly.operators.presence import deliveries, presence_changes
from readerly.operators.reactions import reaction_steps
from readerly.sources.schemas import schema_of
from readerly.sources.tables import Snapshot
from readerly.streaming import social, trending
from readerly.streaming.source import event_stream

SNAPSHOT = ("users", "reviews", "followers", "review_likes", "review_unlikes", "comments", "comment_likes",
            "notifications", "reviewed_books", "custom_books", "catalog_docs")


def _land(spark, src: str, dest: str, parts: int) -> list:
    """Write the log as ``parts`` files in arrival order, returning writers that
    land each file into ``dest/app_events.parquet`` when called."""
    events = spark.read.parquet(f"{src}/app_events.parquet")
    ranked = events.withColumn("__p", F.floor(F.percent_rank().over(Window.orderBy("received_at", "seq")) * parts))
    os.makedirs(f"{dest}/app_events.parquet", exist_ok=True)
    for t in SNAPSHOT:
        os.symlink(f"{src}/{t}.parquet", f"{dest}/{t}.parquet")
    landers = []
    for i in range(parts + 1):
        def land(i=i):
            part = ranked.where(F.col("__p") == i).drop("__p")
            staging = f"{dest}/staging-{i}"
            part.coalesce(1).write.parquet(staging)
            name = next(x for x in os.listdir(staging) if x.endswith(".parquet"))
            os.rename(f"{staging}/{name}", f"{dest}/app_events.parquet/part-{i:03d}.parquet")
            time.sleep(1.1)
        landers.append(land)
    return landers


@pytest.fixture
def landed(spark, sf, scratch_dir):
    return _land(spark, sf, scratch_dir, 4), scratch_dir


def test_social_stream_equals_batch(spark, sf, scratch_dir):
    landers = _land(spark, sf, scratch_dir, 2)
    root = f"{scratch_dir}/social"
    landers[0]()
    social.run_social_stream(spark, scratch_dir, root, max_files_per_trigger=1)
    for land in landers[1:]:
        land()
    got = social.notification_stream(spark, scratch_dir, root, max_files_per_trigger=1)
    s = Snapshot(spark, sf)
    e = s.app_events.withColumn("arrival", F.struct("received_at", "seq"))
    want = notification_rows(
        follow_steps(e, s.followers, s.users, order="arrival"),
        reaction_steps(e, s.review_likes, s.review_unlikes, s.reviews, s.users, order="arrival"),
        comment_like_steps(e, s.comment_likes, s.comments, s.users, order="arrival"),
        s.users,
    )
    cols = ["seq", "ordinal", "sender_id", "receiver_id", "type", "message", "target_type", "target_id"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0
    assert got.select("id").distinct().count() == got.count()
    delivered = social.live_deliveries_stream(spark, scratch_dir, root)
    arrival = e.select("seq", "received_at").dropDuplicates(["seq"])
    follow_notes = want.where(F.col("type").isin("follow", "unfollow")).join(arrival, "seq")
    expected = deliveries(presence_changes(e, ("received_at", "seq")), follow_notes, ("received_at", "seq"))
    assert delivered.exceptAll(expected).count() == 0 and expected.exceptAll(delivered).count() == 0


def test_late_files_count_and_copies_do_not(spark, scratch_dir):
    # Made-up events as (seq, day of arrival); the second file is older than the first by weeks, the third repeats both.
    schema = schema_of("app_events")
    for i, events in enumerate([[(5, 28), (6, 28)], [(1, 2), (2, 3)], [(1, 2), (5, 28), (7, 29)]]):
        times = [(seq, dt.datetime(2024, 5, day)) for seq, day in events]
        rows = [(seq, at, at, 1, "follow", *[None] * (len(schema) - 5)) for seq, at in times]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/app_events.parquet")
        query = (
            event_stream(spark, scratch_dir).writeStream.format("parquet").option("path", f"{scratch_dir}/out")
            .option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch_dir}/out").collect()) == [1, 2, 5, 6, 7]


def test_trending_books_survive_a_restart_and_files_weeks_late(spark, sf, scratch_dir):
    """The newest files land first, the query stops, and the oldest follow weeks behind them."""
    landers = _land(spark, sf, scratch_dir, 3)
    root = f"{scratch_dir}/trending"
    for land in landers[2:]:
        land()
    trending.start_trending_stream(spark, scratch_dir, root, max_files_per_trigger=1).awaitTermination()
    for land in landers[:2]:
        land()
    assert_same(trending.trending_books_stream(spark, scratch_dir, root, max_files_per_trigger=1), sf, trending.TRENDING_BOOKS_SQL)


def test_social_batch_meets_the_snapshot_once(spark, odd, scratch_dir, monkeypatch):
    """The tables that a batch writes come from its kept steps: none reads the snapshot again."""
    written = {}
    monkeypatch.setattr(social.versions, "commit", lambda spark, root, batch_id, tables: written.update(tables))
    events = spark.read.schema(schema_of("app_events")).parquet(f"{odd}/app_events.parquet")
    social.SocialBatch(spark, odd, scratch_dir)(events.dropDuplicates(["seq"]), 0)
    assert {name: table.inputFiles() for name, table in written.items()} == {name: [] for name in written}
    assert written["notifications"].count() > 0
