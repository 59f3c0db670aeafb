"""Per-key numbering: the hot-key path gives the same positions as a plain
window. The small tables here are made up for the test and put most rows on
one key."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from readerly.functions.exprs import newest_first
from readerly.functions.ranking import keyed_positions


def test_hot_key_positions_equal_window(spark):
    rows = [(1, i // 3 if i % 7 else None, i) for i in range(3000)]  # key 1 is hot
    rows += [(k, 5, 10_000 + k) for k in range(2, 60)]
    rows += [(None, 1, 20_000 + k) for k in range(5)]
    df = spark.createDataFrame(rows, "key bigint, ts bigint, id bigint").withColumn(
        "created_at", F.timestamp_seconds("ts")
    )
    fast = keyed_positions(df, ["key"], newest_first("created_at", "id"), hot_rows=100)
    w = Window.partitionBy("key").orderBy(*newest_first("created_at", "id"))
    slow = df.withColumn("position", F.row_number().over(w).cast("int"))
    assert fast.count() == df.count()
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_hot_key_running_sum_equals_window(spark):
    from readerly.functions.ranking import keyed_running_sum

    rows = [(7, i, (i * 37) % 5 - 2) for i in range(2500)]  # key 7 is hot
    rows += [(k, i, 1) for k in range(20) for i in range(3)]
    df = spark.createDataFrame(rows, "key bigint, seq bigint, v bigint")
    fast = keyed_running_sum(df, ["key"], ["seq"], "v", "run", hot_rows=100)
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    slow = df.withColumn("run", F.sum("v").over(w))
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_operators_agree_when_every_key_counts_as_hot(spark, sf):
    """With a tiny budget every busy key takes the split path; listings and
    like counts must not change."""
    import folds
    from compare import assert_same
    from readerly.operators import comment_likes, pages
    from readerly.sources.tables import Snapshot

    spark.conf.set("readerly.hotKeyRows", "5")
    try:
        s = Snapshot(spark, sf)
        assert_same(pages.followers_page(s.followers, s.users), sf, pages.FOLLOWERS_PAGE_SQL)
        assert_same(pages.notification_inbox(s.notifications, s.users), sf, pages.NOTIFICATION_INBOX_SQL)
        expected, _ = folds.comment_likes(folds.Tables(sf))
        got = {r.seq: (r.outcome, r.liked, r.likes_count, r.notify_receiver)
               for r in comment_likes.apply_comment_likes(s.app_events, s.comment_likes, s.comments, s.users).collect()}
        assert got == expected
    finally:
        spark.conf.unset("readerly.hotKeyRows")


def test_hot_key_lag_equals_window(spark):
    from readerly.functions.ranking import keyed_lag

    rows = [(3, i, f"v{i}") for i in range(2000)] + [(k, i, f"w{i}") for k in range(10, 20) for i in range(4)]
    df = spark.createDataFrame(rows, "key bigint, seq bigint, v string")
    fast = keyed_lag(df, ["key"], ["seq"], "v", "prev", hot_rows=50)
    slow = df.withColumn("prev", F.lag("v").over(Window.partitionBy("key").orderBy("seq")))
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_hot_key_last_equals_window(spark):
    from readerly.functions.ranking import keyed_last

    rows = [(4, i, None if i % 5 else f"s{i}") for i in range(1500)]
    rows += [(k, i, None if i % 2 else f"t{i}") for k in range(100, 110) for i in range(5)]
    df = spark.createDataFrame(rows, "key bigint, seq bigint, v string")
    for exclusive in (True, False):
        fast = keyed_last(df, ["key"], ["seq"], "v", "last", exclusive=exclusive, hot_rows=40)
        end = -1 if exclusive else 0
        w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, end)
        slow = df.withColumn("last", F.last("v", True).over(w))
        assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_live_deliveries_through_split(spark, sf):
    from readerly.plans.changes import live_deliveries

    plain = live_deliveries(spark, sf)
    spark.conf.set("readerly.hotKeyRows", "4")
    try:
        split = live_deliveries(spark, sf)
        assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0
    finally:
        spark.conf.unset("readerly.hotKeyRows")


def test_a_listing_without_a_key_is_split(spark):
    from readerly.functions.ranking import keyed_positions

    rows = spark.range(0, 500).withColumn("x", F.pmod(F.xxhash64("id"), F.lit(50)))
    numbered = keyed_positions(rows, [], [F.desc("x"), "id"], hot_rows=20).orderBy("position").collect()
    assert [r.position for r in numbered] == list(range(1, 501))
    assert [(r.x, r.id) for r in numbered] == sorted(((r.x, r.id) for r in numbered), key=lambda p: (-p[0], p[1]))
