"""Books that most people reviewed or liked a review of, kept up to date from the event stream.

The stream stores each day's distinct people for every book, once. Overlapping windows
cannot add up the counts of their days, as one person may act on several; they count the
stored people instead. A late event adds its day's row whenever it arrives, so every
window that holds that day is right from then on, with no watermark to miss it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readerly.sources.tables import Snapshot
from readerly.streaming.source import event_stream, stream_root

WINDOW_DAYS = 7
SIGNALS = "day date, book_key string, actor_id long"


def book_signals(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """``day, book_key, actor_id`` for every review written and every like of a known review."""
    signals = events.where("actor_id IS NOT NULL AND action IN ('create_review', 'like_review')")
    liked = reviews.select(F.col("id").alias("target_id"), "book_id").dropDuplicates(["target_id"])
    target = F.when(F.col("action") == "like_review", F.col("target_id")).alias("target_id")
    named = signals.select("ts", "actor_id", "action", "book_key", target).join(liked, "target_id", "left")
    book = F.when(F.col("action") == "like_review", F.col("book_id")).otherwise(F.col("book_key"))
    return named.select(F.to_date("ts").alias("day"), book.alias("book_key"), "actor_id").where("book_key IS NOT NULL")


def trending_books(signals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` books with the most people in every window of seven days that has any; smaller keys win ties."""
    starts = F.explode(F.sequence(F.date_sub("day", WINDOW_DAYS - 1), "day"))
    people = signals.select(starts.alias("start"), "book_key", "actor_id").distinct().groupBy("start", "book_key").agg(F.count("*").alias("people"))
    order = Window.partitionBy("start").orderBy(F.desc("people"), "book_key")
    top = people.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return top.select(F.col("start").cast("timestamp").alias("window_start"), "rank", "book_key", "people")


def start_trending_stream(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start storing signals from everything available; it resumes from its checkpoint."""
    signals = book_signals(event_stream(spark, folder, max_files_per_trigger), Snapshot(spark, folder).reviews)
    return (
        signals.dropDuplicates().writeStream.format("parquet").option("path", os.path.join(root, "out"))
        .option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start()
    )


def trending_books_stream(
    spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the stream over everything available and return the ranking of every window so far."""
    root = stream_root(spark, "trending_books", root, folder)
    start_trending_stream(spark, folder, root, max_files_per_trigger).awaitTermination()
    return trending_books(spark.read.schema(SIGNALS).parquet(os.path.join(root, "out")))


TRENDING_BOOKS_SQL = """
WITH e AS (SELECT DISTINCT seq, ts, actor_id, action, book_key, target_id FROM app_events),
s AS (SELECT ts, actor_id, book_key FROM e WHERE action = 'create_review'
      UNION ALL SELECT e.ts, e.actor_id, r.book_id FROM e JOIN reviews r ON r.id = e.target_id WHERE action = 'like_review'),
w AS (SELECT CAST(CAST(s.ts AS DATE) - CAST(d.range AS INTEGER) AS TIMESTAMP) AS window_start, book_key, count(DISTINCT actor_id) AS people
      FROM s, range(7) d WHERE actor_id IS NOT NULL AND book_key IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY people DESC, book_key) AS k FROM w)
SELECT window_start, CAST(k AS INTEGER) AS rank, book_key, people FROM k WHERE k <= 10
"""
