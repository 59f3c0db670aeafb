"""Jobs over many small rows deal them to tasks by their number, not by their compressed bytes."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from readerly.functions import frames
from readerly.operators import comment_likes, notifications
from readerly.operators.graph import suggest_follows
from readerly.operators.integrity import NOT_NULL, validate_snapshot
from readerly.sources.events import aimed_at_standing_rows
from readerly.sources.schemas import schema_of


def _most_dealt(df) -> int:
    """Tasks of the widest exchange whose number of tasks the job chose itself."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max([int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan)], default=0)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(frames, "ROWS_IN_TASK", 10)


def test_suggest_follows_by_number_of_ways(spark, small_tasks):
    users = spark.range(1, 41).selectExpr("id", "concat('u', id) username")
    followers = spark.range(40).selectExpr("id % 20 + 1 follower_id", "(id * 7 + id div 20) % 40 + 1 following_id")
    got = suggest_follows(users, followers)
    assert _most_dealt(got) > 1
    edges = {(r[0], r[1]) for r in followers.collect() if r[0] != r[1]}
    ways = {(a, d): sum((a, m) in edges and (m, d) in edges for m in range(1, 41))
            for a in range(1, 41) for d in range(1, 41) if a != d and (a, d) not in edges}
    want = set()
    for a in range(1, 41):
        best = sorted((-n, d) for (x, d), n in ways.items() if x == a and n)[:10]
        want |= {(a, k + 1, d, f"u{d}", -n) for k, (n, d) in enumerate(best)}
    assert want and {tuple(r) for r in got.collect()} == want


def test_validate_snapshot_by_number_of_rows(spark, small_tasks):
    tables = {t: spark.createDataFrame([], schema_of(t)) for t in NOT_NULL}
    tables["users"] = spark.range(100).selectExpr(
        "id", "concat('u', id % 99) username", "concat('e', id) email", "'' bio", "'' profile_img",
        "array('') favorite_genres", "timestamp_ntz'2024-01-01' created_at", "false is_admin")
    tables["comment_likes"] = spark.range(90, 110).selectExpr("id user_id", "id comment_id")
    got = validate_snapshot(tables)
    assert _most_dealt(got) == 11
    rows = {tuple(r) for r in got.collect()}
    assert {r for r in rows if r[0] == "users"} == {("users", "unique", "username", k, 1) for k in ("0", "99")}
    assert {r[3] for r in rows if r[2] == "user_id"} == {f"{i}:{i}" for i in range(100, 110)}


def _outcomes(df) -> set:
    return {(r.seq, r.outcome) for r in df.collect()}


def test_events_without_an_id_are_spread(spark):
    events = spark.range(1, 1001).selectExpr("id seq", "'dashboard_view' action", "bigint(null) target_id")
    lives = spark.range(1, 100).selectExpr("id", "bigint(5) born_seq", "bigint(null) died_seq")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = aimed_at_standing_rows(events, lives, "target_id", ["follow"])
        tasks = found.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in tasks) == 1000
    assert max(r["count"] for r in tasks) < 300
