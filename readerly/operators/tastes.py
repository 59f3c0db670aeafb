"""Recommendations from readers' tastes, learnt from the ratings on their shelves.

A rating is the mean plus what sets the book apart, what sets the reader apart, and the
match of their tastes: a product of two short vectors, learnt by alternating least
squares. Readers are then grouped by taste, and everybody takes the vector of their
group. So the books are ranked once for each of some hundred groups, not for each
reader, and a reader's best books are the first of that list that are not yet on their
shelf: exactly the ones with the highest estimates.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readerly.functions.ranking import dense_numbers
from readerly.sources.sinks import cut_lineage

FACTORS = 4
TASTE_GROUPS = 256
SEED = 7
# Readers and books with few ratings keep close to the mean, as if they had this many average ones.
AVERAGE_RATINGS = 3
# Well-liked books that are ranked first, for each place of a group's list.
LIKED_FIRST = 4

PICKS = "user_id long, position int, book_key string, rating decimal(2,1), predicted double"


def current_shelf(shelf_ratings: DataFrame) -> DataFrame:
    """The row that counts for each reader and book: the latest, where a missing time is the earliest."""
    latest = F.max(F.struct("rated_at", "id", "rating"))
    return shelf_ratings.dropna(subset=["user_id", "book_key"]).groupBy("user_id", "book_key").agg(latest.alias("last")).select(
        "user_id", "book_key", F.struct("last.rated_at", "last.id").alias("rated"), "last.rating"
    )


def held_out_pairs(shelf: DataFrame, least_books: int = 5) -> DataFrame:
    """The latest rated book of every reader who has rated at least ``least_books``."""
    rated = shelf.where("rating IS NOT NULL").groupBy("user_id").agg(
        F.count("*").alias("books"), F.max(F.struct("rated", "book_key", "rating")).alias("last")
    )
    return rated.where(F.col("books") >= least_books).select("user_id", "last.book_key", "last.rating")


def _leaning(ratings: DataFrame, key: str, rest: Column, name: str) -> DataFrame:
    return ratings.groupBy(key).agg((F.sum(rest) / (F.count("*") + AVERAGE_RATINGS)).alias(name))


def _dot(one: str, other: str, size: int) -> Column:
    total = F.lit(0.0)
    for i in range(size):
        total += F.coalesce(F.get(one, F.lit(i)) * F.get(other, F.lit(i)), F.lit(0.0))
    return total


def _first_books(valued: DataFrame, length: int) -> DataFrame:
    """The ``length`` books of each group with the highest ``value``, and their ``place``."""
    order = Window.partitionBy("group").orderBy(F.desc("value"), "book_key")
    return valued.select("group", "book_key", "value", F.row_number().over(order).alias("place")).where(F.col("place") <= length)


class Tastes:
    """What is learnt from ``user_id, book_key, rating``.

    ``mean`` of all ratings; ``readers``: ``user_id, reader_leaning, group``; ``books``:
    ``book_key, book_leaning, book_taste``; ``groups``: ``group, taste``, at most
    ``TASTE_GROUPS`` rows.
    """

    def __init__(self, learning: DataFrame, factors: int = FACTORS, groups: int = TASTE_GROUPS):
        spark = learning.sparkSession
        learning = cut_lineage(learning.select("user_id", "book_key", F.col("rating").cast("double").alias("rating")))
        self.factors = factors
        self.mean = learning.agg(F.avg("rating")).first()[0]
        books = _leaning(learning, "book_key", F.col("rating") - self.mean, "book_leaning")
        rest = learning.join(books, "book_key").withColumn("rest", F.col("rating") - self.mean - F.col("book_leaning"))
        readers = _leaning(rest, "user_id", F.col("rest"), "reader_leaning")
        books, readers = dense_numbers(books, "book_key", "book"), dense_numbers(readers, "user_id", "reader")
        matched = rest.join(readers, "user_id").join(books.select("book_key", "book"), "book_key").select(
            F.col("reader").cast("int"), F.col("book").cast("int"), (F.col("rest") - F.col("reader_leaning")).cast("float").alias("rest")
        )
        als = ALS(rank=factors, maxIter=10, regParam=0.1, userCol="reader", itemCol="book", ratingCol="rest", seed=SEED)
        model = als.fit(cut_lineage(matched))
        vectors = model.userFactors.select(F.col("id").alias("reader"), array_to_vector(F.col("features").cast("array<double>")).alias("features"))
        grouped = KMeans(k=groups, seed=SEED, maxIter=15).fit(cut_lineage(vectors))
        centres = [(i, [float(x) for x in c]) for i, c in enumerate(grouped.clusterCenters())]
        self.groups = spark.createDataFrame(centres, "group int, taste array<double>")
        members = grouped.transform(vectors).select("reader", F.col("prediction").alias("group"))
        self.readers = cut_lineage(readers.join(members, "reader").drop("reader"))
        factors_of_book = model.itemFactors.select(F.col("id").alias("book"), F.col("features").cast("array<double>").alias("book_taste"))
        self.books = cut_lineage(books.join(factors_of_book, "book").drop("book"))

    def estimate(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` of a known reader and any book with ``predicted``; an unknown book is an average one."""
        known = pairs.join(self.readers, "user_id").join(F.broadcast(self.groups), "group").join(self.books, "book_key", "left")
        own = F.lit(self.mean) + F.col("reader_leaning") + F.coalesce("book_leaning", F.lit(0.0))
        return known.withColumn("predicted", own + _dot("taste", "book_taste", self.factors)).select(*pairs.columns, "predicted")

    def _contenders(self, length: int) -> DataFrame:
        """The books that can be among the first ``length`` of a group, with their ``value`` to it.

        Some well-liked books are ranked first. The last of them that a group still needs
        sets what a book must be worth to it, so few of the others have to be sorted."""
        groups = F.explode(F.sequence(F.lit(0), F.lit(self.groups.count() - 1)))
        value = F.col("book_leaning") + _dot("taste", "book_taste", self.factors)

        def valued(books: DataFrame, tastes: DataFrame) -> DataFrame:
            return books.withColumn("group", groups).join(F.broadcast(tastes), "group").withColumn("value", value)

        liked = self.books.orderBy(F.desc("book_leaning"), "book_key").limit(LIKED_FIRST * length)
        last = _first_books(valued(liked, self.groups), length).where(F.col("place") == length)
        asking = self.groups.join(last.select("group", F.col("value").alias("least")), "group", "left")
        enough = F.col("least").isNull() | (F.col("value") >= F.col("least"))
        return valued(self.books, asking).where(enough).select("group", "book_key", "value")

    def best_books(self, shelf: DataFrame, n: int) -> DataFrame:
        """The ``n`` books with the highest estimates that are not on the reader's shelf."""
        sizes = self.readers.join(shelf.groupBy("user_id").agg(F.count("*").alias("owned")), "user_id")
        # Nobody looks further down a group's list than the largest shelf makes necessary.
        furthest = n + (sizes.agg(F.max("owned")).first()[0] or 0)
        listed = cut_lineage(_first_books(self._contenders(furthest), furthest))
        reach = sizes.withColumn("place", F.explode(F.sequence(F.lit(1), (F.col("owned") + n).cast("int"))))
        found = reach.join(listed, ["group", "place"]).join(shelf.select("user_id", "book_key"), ["user_id", "book_key"], "left_anti")
        first = Window.partitionBy("user_id").orderBy("place")
        return found.withColumn("position", F.row_number().over(first)).where(F.col("position") <= n).select(
            "user_id", "position", "book_key", (F.lit(self.mean) + F.col("reader_leaning") + F.col("value")).alias("predicted")
        )


def taste_recommendations(shelf_ratings: DataFrame, n: int = 10) -> DataFrame:
    """``n`` new books for every reader with a rated book, and at position 0 a test of the estimates.

    The latest rated book of readers with five or more is held out of the learning and
    stands at position 0 with its rating and the estimate of it. Without any rating the
    result is empty.
    """
    shelf = cut_lineage(current_shelf(shelf_ratings))
    held = cut_lineage(held_out_pairs(shelf))
    learning = shelf.where("rating IS NOT NULL").join(held, ["user_id", "book_key"], "left_anti")
    if learning.isEmpty():
        return shelf.sparkSession.createDataFrame([], PICKS)
    tastes = Tastes(learning)
    tested = tastes.estimate(held).withColumn("position", F.lit(0))
    picks = tastes.best_books(shelf, n).withColumn("rating", F.lit(None).cast("decimal(2,1)"))
    columns = [column.split()[0] for column in PICKS.split(", ")]
    return tested.select(columns).unionByName(picks.select(columns))
