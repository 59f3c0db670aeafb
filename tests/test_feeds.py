"""Laws of the personalized feed, whose padding is random."""

from __future__ import annotations

from pyspark.sql import functions as F

from readerly.plans import reads


def test_personalized_feed_laws(spark, sf):
    feed = reads.personalized_feed(spark, sf).cache()
    users = spark.read.parquet(f"{sf}/users.parquet").count()
    # every user gets at least 7 rows (the pool has 30 reviews)
    per_user = feed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("review_id").alias("d"),
        F.sum(F.col("matched").cast("int")).alias("m"),
        F.max("position").alias("last"),
    )
    assert per_user.count() == users
    bad = per_user.where(
        (F.col("n") != F.col("d")) | (F.col("n") < 7) | (F.col("last") != F.col("n"))
        | ((F.col("m") < 7) & (F.col("n") != 7)) | ((F.col("m") >= 7) & (F.col("n") != F.col("m")))
    )
    assert bad.count() == 0
    # matched rows come first, in pool order
    w = feed.where("matched").groupBy("user_id").agg(
        F.max("position").alias("p"), F.count(F.lit(1)).alias("n")
    )
    assert w.where(F.col("p") != F.col("n")).count() == 0
    assert feed.agg(F.max("pool_rank")).first()[0] <= 30


def test_personalized_feed_is_repeatable(spark, sf):
    a = reads.personalized_feed(spark, sf, seed=3)
    b = reads.personalized_feed(spark, sf, seed=3)
    assert a.exceptAll(b).count() == 0
