"""Questions about the follow graph that reach further than one edge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerly.functions.frames import spread
from readerly.functions.ranking import keyed_positions
from readerly.sources.sinks import cut_lineage

HEAVY_PATHS = 100_000_000
DAMPING = 0.85


def links(followers: DataFrame) -> DataFrame:
    """Distinct follow edges between two different accounts."""
    return followers.select("follower_id", "following_id").dropna().where("follower_id != following_id").distinct()


def suggest_follows(users: DataFrame, followers: DataFrame, n: int = 10, heavy_paths: int = HEAVY_PATHS) -> DataFrame:
    """For every user, the ``n`` accounts that most of the accounts they follow already follow.

    Each way user -> middle -> candidate counts once. An account with so many followers
    and followed accounts that more than ``heavy_paths`` ways lead through it is no middle
    of the join. All its followers get the same candidates from it, so candidates are
    ranked once for each set of heavy accounts that somebody follows, and a user takes as
    many as their own follows can strike out. The result is the same for every value.
    """
    edges = cut_lineage(links(followers))
    people = users.select(F.col("id").alias("user_id")).distinct()
    followed = edges.groupBy(F.col("following_id").alias("middle")).agg(F.count("*").alias("into"))
    follows = edges.groupBy(F.col("follower_id").alias("middle")).agg(F.count("*").alias("out"))
    through = cut_lineage(followed.join(follows, "middle").withColumn("ways", F.col("into").cast("double") * F.col("out")))
    heavy = through.where(F.col("ways") > heavy_paths).select("middle")
    ways = int(through.where(F.col("ways") <= heavy_paths).agg(F.sum("ways")).first()[0] or 0)
    first = edges.select(F.col("follower_id").alias("user_id"), F.col("following_id").alias("middle")).join(people, "user_id", "left_semi")
    second = edges.select(F.col("follower_id").alias("middle"), F.col("following_id").alias("candidate_id")).join(
        people.withColumnRenamed("user_id", "candidate_id"), "candidate_id", "left_semi"
    )
    pair = ["user_id", "candidate_id"]
    found = first.join(heavy, "middle", "left_anti").join(second, "middle").where("user_id != candidate_id").select(*pair)
    light = spread(found, ways, *pair).groupBy(*pair).agg(F.count("*").alias("light"))
    # The heavy accounts that each user follows, and those that follow each candidate.
    of_user = cut_lineage(first.join(heavy, "middle", "left_semi").groupBy("user_id").agg(F.array_sort(F.collect_list("middle")).alias("heavy")))
    to_candidate = second.join(heavy, "middle", "left_semi")
    of_candidate = to_candidate.groupBy("candidate_id").agg(F.array_sort(F.collect_list("middle")).alias("theirs"))
    both = F.coalesce(F.size(F.array_intersect("heavy", "theirs")), F.lit(0))
    counted = light.join(of_user, "user_id", "left").join(of_candidate, "candidate_id", "left").select(
        "user_id", "candidate_id", (F.col("light") + F.greatest(both, F.lit(0))).alias("mutuals")
    )

    by_set = of_user.select("heavy").distinct().withColumn("middle", F.explode("heavy")).join(to_candidate, "middle")
    by_set = by_set.groupBy("heavy", "candidate_id").agg(F.count("*").alias("mutuals"))
    ranked = cut_lineage(keyed_positions(by_set, ["heavy"], [F.desc("mutuals"), "candidate_id"], "place"))
    reach = of_user.join(follows.withColumnRenamed("middle", "user_id"), "user_id").select(
        "user_id", "heavy", F.explode(F.sequence(F.lit(1), (F.col("out") + n + 1).cast("int"))).alias("place")
    )
    offered = reach.join(ranked, ["heavy", "place"]).where("user_id != candidate_id").select("user_id", "candidate_id", "mutuals")

    # A candidate found both ways is undercounted by the second, so the larger count is the true one.
    every = spread(counted.unionByName(offered), ways, *pair).groupBy(*pair).agg(F.max("mutuals").alias("mutuals"))
    known = edges.select(F.col("follower_id").alias("user_id"), F.col("following_id").alias("candidate_id"))
    best = Window.partitionBy("user_id").orderBy(F.desc("mutuals"), "candidate_id")
    top = every.join(known, pair, "left_anti").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    names = users.groupBy(F.col("id").alias("candidate_id")).agg(F.min("username").alias("username"))
    return top.join(names, "candidate_id").select("user_id", "rank", "candidate_id", "username", "mutuals")


SUGGEST_FOLLOWS_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS a, following_id AS b FROM followers WHERE follower_id <> following_id),
m AS (SELECT x.a AS user_id, y.b AS candidate_id, count(*) AS mutuals
      FROM e x JOIN e y ON x.b = y.a WHERE x.a <> y.b GROUP BY 1, 2),
k AS (SELECT m.*, u.username, row_number() OVER (PARTITION BY user_id ORDER BY mutuals DESC, candidate_id) AS k
      FROM m JOIN (SELECT id, min(username) AS username FROM users GROUP BY id) u ON u.id = m.candidate_id
      WHERE user_id IN (SELECT id FROM users)
        AND NOT EXISTS (SELECT 1 FROM e WHERE e.a = m.user_id AND e.b = m.candidate_id))
SELECT user_id, CAST(k AS INTEGER) AS rank, candidate_id, username, mutuals FROM k WHERE k <= 10
"""


def account_influence(users: DataFrame, followers: DataFrame, precision: float = 0.001, most_rounds: int = 500) -> DataFrame:
    """Influence of every account: what its followers pass on, each a share for every account followed.

    An account passes on 0.85 of its influence, to everybody alike if it follows nobody;
    the rest is dealt out evenly. The values sum to 1. Rounds go on until what all later
    rounds could still change, judged by how fast the changes shrink, is a tenth of
    ``precision`` for every single account. No convergence within ``most_rounds`` is an error.
    """
    people = cut_lineage(users.select(F.col("id").alias("user_id")).dropna().distinct())
    ends = [people.withColumnRenamed("user_id", end) for end in ("follower_id", "following_id")]
    edges = links(followers).join(ends[0], "follower_id", "left_semi").join(ends[1], "following_id", "left_semi")
    out = edges.groupBy(F.col("follower_id").alias("user_id")).agg(F.count("*").alias("out"))
    edges = cut_lineage(edges.select(F.col("follower_id").alias("user_id"), "following_id"))
    total = people.count()
    if not total:
        return people.withColumn("influence", F.lit(0.0))
    now = cut_lineage(people.join(out, "user_id", "left").withColumn("influence", F.lit(1.0 / total)))
    before = None
    for _ in range(most_rounds):
        idle = now.where("out IS NULL").agg(F.sum("influence")).first()[0] or 0.0
        passed = edges.join(now.where("out IS NOT NULL").select("user_id", (F.col("influence") / F.col("out")).alias("share")), "user_id")
        received = passed.groupBy(F.col("following_id").alias("user_id")).agg(F.sum("share").alias("received"))
        base = (1 - DAMPING + DAMPING * idle) / total
        influence = F.lit(base) + DAMPING * F.coalesce("received", F.lit(0.0))
        then = now.withColumnRenamed("influence", "old").join(received, "user_id", "left")
        then = cut_lineage(then.select("user_id", "out", influence.alias("influence"), "old"))
        change = then.agg(F.max(F.abs(F.col("influence") - F.col("old")) / F.col("influence"))).first()[0]
        now = then.drop("old")
        # Changes shrink at least by the damping factor in the long run, and often faster.
        shrinks = max(change / before, 0.5) if before else 1.0
        if change == 0 or (shrinks < 1 and change * shrinks / (1 - shrinks) <= precision / 10):
            return now.select("user_id", "influence")
        before = change
    raise RuntimeError(f"influence still changes by {change} after {most_rounds} rounds")
