"""Runnable jobs that look beyond single rows: tastes, similar books, the follow graph and reports.

Each takes ``(spark, folder)`` and returns the answer for every reader, book or account at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readerly.operators import digests, graph, review_commands, similar, tastes
from readerly.sources import catalog
from readerly.sources.tables import Snapshot
from readerly.streaming import trending

RECOMMENDATION_CONVERSION_SQL = digests.conversion_sql(review_commands.CREATE_REVIEWS_SQL)


def taste_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return tastes.taste_recommendations(Snapshot(spark, folder).shelf_ratings)


def similar_books(spark: SparkSession, folder: str) -> DataFrame:
    return similar.similar_books(Snapshot(spark, folder).reviews)


def suggest_follows(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return graph.suggest_follows(s.users, s.followers)


def account_influence(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return graph.account_influence(s.users, s.followers)


def monthly_digest(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return digests.monthly_digest(s.users, s.followers, s.reviews, s.review_likes, s.comments, s.notifications)


def recommendation_conversion(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    s = Snapshot(spark, folder)
    works = catalog.normalize_works(catalog.current_documents(s.catalog_docs))
    created = review_commands.accepted_reviews(s.app_events, s.users, s.reviews, s.custom_books, works)
    return digests.recommendation_conversion(s.app_events, created, days)


def trending_books_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return trending.trending_books_stream(spark, folder, root)
