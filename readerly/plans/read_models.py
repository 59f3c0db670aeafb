"""The nightly refresh of the read tables the site's pages are served from.

``refresh_read_models`` recomputes every read model from one snapshot and, with
``output``, publishes them as one version (manifest last). It returns one row
per read model with its row count, computed by Spark over all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerly.plans import reads, recommendations
from readerly.sources.sinks import publish_tables

READ_MODELS = {
    "book_details": reads.book_details,
    "book_rating_stats": reads.book_rating_stats,
    "catalog_rating_stats": reads.catalog_rating_stats,
    "user_rating_metrics": reads.user_rating_metrics,
    "follow_counts": reads.follow_counts,
    "review_reaction_counts": reads.review_reaction_counts,
    "comment_like_counts": reads.comment_like_counts,
    "review_comment_counts": reads.review_comment_counts,
    "community_feed": reads.community_feed,
    "personalized_feed": reads.personalized_feed,
    "book_reviews": reads.book_reviews,
    "user_reviews": reads.user_reviews,
    "review_details": reads.review_details,
    "custom_books_page": reads.custom_books_page,
    "followers_page": reads.followers_page,
    "following_page": reads.following_page,
    "comments_page": reads.comments_page,
    "notification_inbox": reads.notification_inbox,
    "profile_page": reads.profile_page,
    "recommend_books": recommendations.recommend_books,
}


def read_models(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: job(spark, folder) for name, job in READ_MODELS.items()}


def refresh_read_models(
    spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1
) -> DataFrame:
    models = read_models(spark, folder)
    if output:
        publish_tables(output, version, models)
        models = {name: spark.read.parquet(f"{output}/{name}/v={version}") for name in models}
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in models.items()]
    return reduce(DataFrame.unionByName, counts)
