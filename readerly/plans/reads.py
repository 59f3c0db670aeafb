"""Runnable read jobs: each takes ``(spark, folder)``, scans the snapshot tables
in ``folder`` and returns the answer for every key at once as a DataFrame.

These are the entry points a scheduler or notebook calls; the operators they
wrap take DataFrames and can be composed freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readerly.operators import books, feeds, pages, ratings, social, users
from readerly.sources import catalog, events
from readerly.sources.sinks import publish_tables
from readerly.sources.tables import Snapshot


def book_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.book_rating_stats(Snapshot(spark, folder).reviews)


def user_rating_metrics(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return ratings.user_rating_metrics(s.users, s.reviews)


def catalog_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return ratings.catalog_rating_stats(s.reviewed_books, s.custom_books, s.reviews)


def follow_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return social.follow_counts(s.users, s.followers)


def review_reaction_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return social.review_reaction_counts(s.reviews, s.review_likes, s.review_unlikes)


def comment_like_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return social.comment_like_counts(s.comments, s.comment_likes)


def review_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return social.review_comment_counts(s.reviews, s.comments)


def reaction_status(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return social.reaction_status(s.app_events, s.review_likes, s.review_unlikes)


def follow_status(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return social.follow_status(s.app_events, s.followers)


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return users.user_profiles(Snapshot(spark, folder).users)


def search_users(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return users.search_users(s.users, users.username_prefix_terms(s.users))


def authorize_admin_commands(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return users.authorize_admin_commands(s.app_events, s.users)


def clean_event_log(spark: SparkSession, folder: str) -> DataFrame:
    return events.clean_event_log(Snapshot(spark, folder).app_events)


def ingest_catalog_docs(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.current_documents(Snapshot(spark, folder).catalog_docs)


def normalize_works(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.normalize_works(catalog.current_documents(Snapshot(spark, folder).catalog_docs))


def normalize_search_hits(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.normalize_search_hits(catalog.current_documents(Snapshot(spark, folder).catalog_docs))


def normalize_subject_works(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.normalize_subject_works(catalog.current_documents(Snapshot(spark, folder).catalog_docs))


def book_details(spark: SparkSession, folder: str, output: str | None = None, version: int | str = 1) -> DataFrame:
    """Details of every book; with ``output``, also published as a read table."""
    s = Snapshot(spark, folder)
    works = catalog.normalize_works(catalog.current_documents(s.catalog_docs))
    details = books.book_details(s.reviewed_books, s.custom_books, s.reviews, works)
    if output:
        publish_tables(output, version, {"book_details": details})
    return details


def lookup_books(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return books.lookup_books(s.reviews, s.reviewed_books, s.custom_books)


def search_custom_books(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return books.search_custom_books(s.custom_books, books.stored_search_terms(s.catalog_docs))


def search_books(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return books.search_books(s.catalog_docs, s.custom_books)


def book_reviews(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return books.book_reviews(s.reviews, s.users)


def book_reviews_by_source(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return books.book_reviews_by_source(s.reviews, s.users, s.reviewed_books)


def user_book_review(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return books.user_book_review(s.app_events, s.reviews, s.users)


def user_reviews(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return books.user_reviews(s.reviews, s.reviewed_books, s.custom_books)


def review_details(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return books.review_details(s.reviews, s.users, s.reviewed_books, s.review_likes, s.review_unlikes)


def search_reviews(spark: SparkSession, folder: str, term: str = "ka") -> DataFrame:
    s = Snapshot(spark, folder)
    return books.search_reviews(s.reviews, s.users, term)


def custom_books_page(spark: SparkSession, folder: str) -> DataFrame:
    return pages.custom_books_page(Snapshot(spark, folder).custom_books)


def followers_page(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return pages.followers_page(s.followers, s.users)


def following_page(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return pages.following_page(s.followers, s.users)


def edge_pages(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return pages.edge_pages(s.viral_followers, s.users)


def comments_page(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return pages.comments_page(s.comments, s.users, s.comment_likes, s.reviews)


def comments_with_age(spark: SparkSession, folder: str, as_of: str = pages.DEFAULT_AS_OF) -> DataFrame:
    s = Snapshot(spark, folder)
    return pages.comments_with_age(s.comments, s.users, s.comment_likes, as_of)


def notification_inbox(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return pages.notification_inbox(s.notifications, s.users)


def profile_page(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return pages.profile_page(s.users, s.followers, s.reviews, s.reviewed_books)


def community_feed(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return feeds.community_feed(s.reviews, s.users, s.reviewed_books, s.custom_books)


def personalized_feed(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    s = Snapshot(spark, folder)
    return feeds.personalized_feed(s.users, s.reviews, s.reviewed_books, s.custom_books, seed=seed)
