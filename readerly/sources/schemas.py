"""Declared schemas of the snapshot tables, the catalogue landing table and the
app event log.

Integer ids are 64-bit. ``timestamp_ntz`` columns hold wall time as the site's
database stores it; ``comments.created_at``, catalogue fetch times and event
times are instants (``timestamp``).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

USERS = (
    "id bigint not null, username string not null, email string not null, bio string, "
    "profile_img string, favorite_genres array<string>, created_at timestamp_ntz, "
    "is_admin boolean"
)
REVIEWS = (
    "id bigint not null, user_id bigint, book_id string not null, book_source string not null, "
    "rating decimal(2,1), review_text string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
CUSTOM_BOOKS = (
    "id bigint not null, book_key string not null, title string not null, author string not null, "
    "genre array<string>, description string, cover_img string, created_by bigint, "
    "created_at timestamp_ntz"
)
REVIEWED_BOOKS = (
    "book_key string not null, title string not null, author string, cover_img string, "
    "genre array<string>, source string not null, description string"
)
FOLLOWERS = (
    "id bigint not null, follower_id bigint not null, following_id bigint not null, "
    "created_at timestamp_ntz"
)
COMMENTS = (
    "id bigint not null, review_id bigint not null, user_id bigint not null, text string not null, "
    "created_at timestamp"
)
COMMENT_LIKES = "user_id bigint not null, comment_id bigint not null"
REVIEW_LIKES = "user_id bigint not null, review_id bigint not null"
REVIEW_UNLIKES = (
    "id bigint not null, user_id bigint not null, review_id bigint not null, "
    "created_at timestamp_ntz"
)
NOTIFICATIONS = (
    "id bigint not null, sender_id bigint not null, receiver_id bigint not null, "
    "type string not null, message string not null, target_type string, target_id bigint, "
    "is_read boolean, created_at timestamp_ntz"
)
CATALOG_DOCS = (
    "fetch_id bigint not null, kind string not null, doc_key string not null, "
    "http_status int not null, fetched_at timestamp not null, body string"
)
APP_EVENTS = (
    "seq bigint not null, ts timestamp not null, received_at timestamp not null, actor_id bigint, "
    "action string not null, target_id bigint, book_key string, book_source string, "
    "rating decimal(2,1), text string, username string, email string, profile_img string, "
    "genres_json string, title string, author string, description string, cover_img string, "
    "socket_id string, book_keys array<string>"
)

SHELF_RATINGS = (
    "id bigint not null, user_id bigint not null, book_key string not null, rating decimal(2,1), rated_at timestamp_ntz"
)

RECOMMENDED_BOOKS = (
    "id bigint not null, title string not null, author string not null, recommended_by bigint, "
    "created_at timestamp_ntz"
)

DDL: dict[str, str] = {
    "users": USERS,
    "reviews": REVIEWS,
    "custom_books": CUSTOM_BOOKS,
    "reviewed_books": REVIEWED_BOOKS,
    "followers": FOLLOWERS,
    "comments": COMMENTS,
    "comment_likes": COMMENT_LIKES,
    "review_likes": REVIEW_LIKES,
    "review_unlikes": REVIEW_UNLIKES,
    "notifications": NOTIFICATIONS,
    "catalog_docs": CATALOG_DOCS,
    "app_events": APP_EVENTS,
    "recommended_books": RECOMMENDED_BOOKS,
    "viral_followers": FOLLOWERS,
    "shelf_ratings": SHELF_RATINGS,
}

# The ten tables of the site's database snapshot.
SNAPSHOT_TABLES = (
    "users",
    "reviews",
    "custom_books",
    "reviewed_books",
    "followers",
    "comments",
    "comment_likes",
    "review_likes",
    "review_unlikes",
    "notifications",
)


def schema_of(name: str) -> StructType:
    """The declared schema of a table as a StructType."""
    return StructType.fromDDL(DDL[name])


def columns_of(name: str) -> list[str]:
    return [f.name for f in schema_of(name).fields]
