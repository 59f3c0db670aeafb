"""Runnable recommendation jobs over a snapshot folder and its event log.

The shown-book history comes from the log's dashboard views; its last ten keys
per user are the exclusions every pick tier honours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readerly.operators import history, recommend
from readerly.sources import catalog
from readerly.sources.sinks import cut_lineage, publish_tables
from readerly.sources.tables import Snapshot


def _inputs(spark: SparkSession, folder: str):
    s = Snapshot(spark, folder)
    current = catalog.current_documents(s.catalog_docs)
    # One row per user with a view: small, and reused by every tier.
    excluded = cut_lineage(history.excluded_keys(s.app_events))
    return s, current, excluded


def shown_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.shown_history(Snapshot(spark, folder).app_events)


def genre_candidates(spark: SparkSession, folder: str, seed: int = recommend.POOL_SEED) -> DataFrame:
    s, _, excluded = _inputs(spark, folder)
    return recommend.genre_candidates(s.users, s.reviewed_books, s.custom_books, s.reviews, excluded, seed)


def genre_picks(spark: SparkSession, folder: str, seed: int = 13) -> DataFrame:
    s, _, excluded = _inputs(spark, folder)
    pools = recommend.candidate_pools(s.users, s.reviewed_books, s.custom_books, s.reviews, excluded)
    return recommend.genre_picks(pools, seed).select("user_id", "slot", "book_key", "pool")


def subject_picks(spark: SparkSession, folder: str, needed: int = recommend.PICKS, seed: int = 17) -> DataFrame:
    s, current, excluded = _inputs(spark, folder)
    return recommend.subject_picks(s.users, catalog.normalize_subject_works(current), excluded, needed, seed)


def random_picks(spark: SparkSession, folder: str, needed: int = recommend.PICKS, seed: int = 19) -> DataFrame:
    s, current, excluded = _inputs(spark, folder)
    return recommend.random_picks(
        s.users, s.reviewed_books, s.custom_books, catalog.normalize_subject_works(current), excluded, needed, seed
    )


def recommend_books(
    spark: SparkSession,
    folder: str,
    seed: int = 23,
    output: str | None = None,
    version: int | str = 1,
    as_of: str = "2026-10-01 00:00:00",
) -> DataFrame:
    """Five books per user. With ``output``, also publishes the shown keys as
    dashboard views, which feed the next run's exclusions."""
    s, current, excluded = _inputs(spark, folder)
    recs = recommend.recommend_books(
        s.users, s.reviewed_books, s.custom_books, s.reviews, catalog.normalize_subject_works(current),
        catalog.normalize_works(current), excluded, seed,
    )
    if output:
        publish_tables(output, version, {"recommendations": recs, "dashboard_views": recommend.shown_keys_events(recs, as_of)})
    return recs


def dashboard(spark: SparkSession, folder: str, seed: int = 23) -> DataFrame:
    s = Snapshot(spark, folder)
    recs = recommend_books(spark, folder, seed)
    return recommend.dashboard(s.users, s.reviews, recs)
