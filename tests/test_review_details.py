"""Review details: every stored row once, and its text dealt out once."""

import re

from readerly.operators.books import review_details
from readerly.sources.schemas import schema_of


def _table(spark, name, *rows):
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_texts_are_shuffled_once_and_repeated_rows_stay(spark, capsys):
    review = {"id": 1, "user_id": 5, "book_id": "OL1W", "book_source": "api"}
    made_up = [{**review, "review_text": "a"}, {**review, "review_text": "b"}, {**review, "id": 2, "user_id": 6}]
    reviews = _table(spark, "reviews", *made_up)
    users = _table(spark, "users", {"id": 5, "username": "u", "email": "u@example.org"})
    books = _table(spark, "reviewed_books", {"book_key": "OL1W", "title": "t", "source": "api"})
    likes = _table(spark, "review_likes", {"user_id": 7, "review_id": 1}, {"user_id": 8, "review_id": 1})
    unlikes = _table(spark, "review_unlikes", {"id": 1, "user_id": 7, "review_id": 1})
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = review_details(reviews, users, books, likes, unlikes)
        found.explain("formatted")
        rows = sorted((r.review_id, r.review_text, r.username, r.likes, r.unlikes) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert rows == [(1, "a", "u", 2, 1), (1, "b", "u", 2, 1)]
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]", capsys.readouterr().out)
    assert sum("review_text" in columns for columns in moved) == 1
