"""Books that share readers, by Jaccard similarity of their reader sets.

Readers in common are counted over pairs of books that one reader has reviewed. A
reader of n books makes n * n / 2 such pairs, so readers of very many books are left
out of that step. Instead every book carries the short list of heavy readers it has, and
two books compare those lists. A pair that only heavy readers connect is found by class:
books with the same heavy readers share equally much with any other book, and the
smallest of them are the most similar, so a class is represented by its smallest few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAVY_READER = 1000


def _best(order: str, n: int, found: DataFrame) -> DataFrame:
    """The ``n`` most similar rows for each value of ``order``: the more common readers, then the smaller key, win ties."""
    ranked = Window.partitionBy(order).orderBy(F.desc("similarity"), F.desc("shared_readers"), "similar_book_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= n)


def _similarity(shared: Column, one: Column, other: Column) -> Column:
    return shared.cast("double") / (one + other - shared).cast("double")


def similar_books(reviews: DataFrame, n: int = 10, heavy_reader: int = HEAVY_READER) -> DataFrame:
    """For every book, the ``n`` others with the largest share of common readers.

    A reader counts once a book, and reviews without a user or book count for none.
    Readers of more than ``heavy_reader`` books take the way described above; the result
    is the same for every value.
    """
    read = reviews.select("book_id", "user_id").dropna().distinct()
    heavy = read.groupBy("user_id").count().where(F.col("count") > heavy_reader).select("user_id", F.lit(True).alias("heavy"))
    read = read.join(heavy, "user_id", "left")
    books = read.groupBy("book_id").agg(
        F.count("*").alias("readers"), F.array_sort(F.collect_list(F.when(F.col("heavy"), F.col("user_id")))).alias("heavy")
    )

    light = read.where("heavy IS NULL").select("user_id", "book_id")
    pairs = (
        light.join(light.withColumnRenamed("book_id", "other"), "user_id").where("book_id < other")
        .groupBy("book_id", "other").agg(F.count("*").alias("light"))
    )
    sides = [books.select(*[F.col(c).alias(f"{c}{i}") for c in books.columns]) for i in (1, 2)]
    pairs = pairs.join(sides[0], F.col("book_id") == F.col("book_id1")).join(sides[1], F.col("other") == F.col("book_id2"))
    shared = F.col("light") + F.size(F.array_intersect("heavy1", "heavy2"))
    pairs = pairs.select("book_id", "other", shared.alias("shared_readers"), _similarity(shared, F.col("readers1"), F.col("readers2")).alias("similarity"))
    directed = pairs.select(
        F.explode(F.array(F.struct(F.col("book_id").alias("a"), F.col("other").alias("b")), F.struct(F.col("other").alias("a"), F.col("book_id").alias("b")))).alias("p"),
        "shared_readers", "similarity",
    ).select(F.col("p.a").alias("book_id"), F.col("p.b").alias("similar_book_id"), "shared_readers", "similarity")

    # A pair found both ways is undervalued by the way of heavy readers, so the larger value is the true one.
    every = directed.unionByName(_by_heavy_readers(books.where(F.size("heavy") > 0), n))
    best = every.groupBy("book_id", "similar_book_id").agg(F.max("shared_readers").alias("shared_readers"), F.max("similarity").alias("similarity"))
    return _best("book_id", n, best).select("book_id", "rank", "similar_book_id", "shared_readers", "similarity")


def _by_heavy_readers(books: DataFrame, n: int) -> DataFrame:
    """The ``n`` best partners of every book, going by heavy readers alone."""
    # One more than asked for, as a book meets itself.
    smallest = Window.partitionBy("heavy").orderBy("readers", "book_id")
    members = books.withColumn("nth", F.row_number().over(smallest)).where(F.col("nth") <= n + 1).select(
        F.col("heavy").alias("theirs"), F.col("readers").alias("size"), F.col("book_id").alias("similar_book_id")
    )
    classes = books.select("heavy", "readers").distinct()
    by_reader = [frame.withColumn("reader", F.explode(column)) for frame, column in ((classes, "heavy"), (members, "theirs"))]
    shared = F.size(F.array_intersect("heavy", "theirs")).cast("long")
    met = by_reader[0].join(by_reader[1], "reader").drop("reader").distinct().select(
        F.struct("heavy", "readers").alias("class"), "similar_book_id", shared.alias("shared_readers"),
        _similarity(shared, F.col("readers"), F.col("size")).alias("similarity"),
    )
    best = _best("class", n + 1, met).drop("rank")
    return books.select("book_id", F.struct("heavy", "readers").alias("class")).join(best, "class").drop("class").where(
        "book_id != similar_book_id"
    )


SIMILAR_BOOKS_SQL = """
WITH r AS (SELECT DISTINCT book_id, user_id FROM reviews WHERE user_id IS NOT NULL AND book_id IS NOT NULL),
n AS (SELECT book_id, count(*) AS n FROM r GROUP BY book_id),
p AS (SELECT a.book_id, b.book_id AS other, count(*) AS shared
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.book_id <> b.book_id GROUP BY 1, 2),
s AS (SELECT p.*, CAST(shared AS DOUBLE) / CAST(x.n + y.n - shared AS DOUBLE) AS similarity
      FROM p JOIN n x ON x.book_id = p.book_id JOIN n y ON y.book_id = p.other),
k AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY similarity DESC, shared DESC, other) AS k FROM s)
SELECT book_id, CAST(k AS INTEGER) AS rank, other AS similar_book_id, shared AS shared_readers, similarity FROM k WHERE k <= 10
"""
