"""Genre recommendations for every user: candidate pools, picks, fallback tiers
and the dashboard row.

Randomness is a seeded 64-bit hash, so a job re-run (or a recomputed task)
picks the same books.

No user is paired with every book of a genre. The books of each genre are
numbered once in hashed order; a user starts at a random place of that circle
and takes the next books, as many as are wanted plus as many as may have to be
left out. So every book can be drawn, and each user costs a fixed number of rows
per favourite genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerly.functions.exprs import genre_slug, seeded_rank_key
from readerly.functions.frames import spread
from readerly.operators.history import EXCLUDE, excluded_keys
from readerly.operators.ratings import catalog_rating_stats, user_rating_metrics
from readerly.sources.sinks import cut_lineage

POOL_SIZE = 10
PICKS = 5
# Pieces of a numbering, each sorted by a task of its own.
NUMBERED_PIECES = 1024
# General-interest genres of the last fallback tier, in the site's order.
GENERAL_GENRES = ("fiction", "science", "history", "romance", "fantasy")
NO_DESCRIPTION = "No description available"
# Every job draws the same candidate pools; picks from them have seeds of their own.
POOL_SEED = 11


def _numbered(books: DataFrame, group: list[str], seed: int) -> DataFrame:
    """``books`` with ``position`` from 0 in hashed order within ``group``, and the group's ``total``.

    Books are numbered within pieces of the hash range and moved up by the sizes
    of the pieces before, so no task sorts a whole genre or table."""
    h = seeded_rank_key(seed, *group, F.col("book_key"))
    books = books.withColumn("h", h).withColumn("piece", F.pmod("h", F.lit(NUMBERED_PIECES)))
    pieces = books.groupBy(*group, "piece").agg(F.count(F.lit(1)).alias("size"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = pieces.select(
        *group, "piece", (F.sum("size").over(before) - F.col("size")).alias("offset"), F.sum("size").over(whole).alias("total")
    )
    inside = Window.partitionBy(*group, "piece").orderBy("h", "book_key")
    return books.join(pieces, [*group, "piece"]).select(
        *group, "book_key", (F.row_number().over(inside) - 1 + F.col("offset")).alias("position"), "total"
    )


def _drawn(people: DataFrame, numbered: DataFrame, group: list[str], take: int, seed: int) -> DataFrame:
    """(user_id, ``group``, book_key): ``take`` successive books of each group from a random start, or all if fewer."""
    start = F.pmod(seeded_rank_key(seed, F.lit("start"), F.col("user_id"), *group), F.col("total"))
    steps = F.sequence(F.lit(0).cast("bigint"), F.least(F.lit(take).cast("bigint"), F.col("total")) - 1)
    # Successive books are kept in blocks, so that a user meets a few blocks and not each book on its own.
    block = lambda position: F.floor(position / take)
    blocks = numbered.groupBy(*group, block(F.col("position")).alias("block")).agg(
        F.collect_list(F.struct("position", "book_key")).alias("books")
    )
    places = people.join(numbered.select(*group, "total").distinct(), group).withColumn("start", start)
    met = F.array_distinct(F.transform(steps, lambda step: block((F.col("start") + step) % F.col("total"))))
    places = places.select("user_id", *group, "total", "start", F.explode(met).alias("block")).join(blocks, [*group, "block"])
    own = F.filter("books", lambda b: F.pmod(b["position"] - F.col("start"), F.col("total")) < take)
    drawn = places.select("user_id", *group, F.transform(own, lambda b: b["book_key"]).alias("books"))
    # Dealt by user while the books are still together: what follows compares the books of one user.
    drawn = spread(drawn, people.count() * take, "user_id")
    return drawn.select("user_id", *group, F.explode("books").alias("book_key"))


def _favourites(users: DataFrame) -> DataFrame:
    """(user_id, genre) for users with a non-empty favourite list; NULL genres
    match nothing."""
    return (
        users.where(F.size("favorite_genres") > 0)
        .select(F.col("id").alias("user_id"), F.explode("favorite_genres").alias("genre"))
        .where(F.col("genre").isNotNull())
        .distinct()
    )


def _with_exclusions(users_df: DataFrame, excluded: DataFrame) -> DataFrame:
    return users_df.join(excluded, "user_id", "left").withColumn(
        "excluded", F.coalesce("excluded", F.array().cast("array<string>"))
    )


def candidate_pools(
    users: DataFrame,
    reviewed_books: DataFrame,
    custom_books: DataFrame,
    reviews: DataFrame,
    excluded: DataFrame,
    seed: int = POOL_SEED,
) -> DataFrame:
    """Per user with favourites: up to 10 cached and 10 uncached custom books
    sharing a favourite genre exactly, minus excluded keys, chosen at random,
    with the recommender's review count, mean, source and description."""
    stats = catalog_rating_stats(reviewed_books, custom_books, reviews)
    cached = reviewed_books.select("book_key", F.explode("genre").alias("genre")).withColumn("pool", F.lit("cached"))
    uncached = custom_books.join(reviewed_books.select("book_key"), "book_key", "left_anti")
    custom = uncached.select("book_key", F.explode("genre").alias("genre")).withColumn("pool", F.lit("custom"))
    book_genres = cached.unionByName(custom).where(F.col("genre").isNotNull()).distinct()
    numbered = _numbered(book_genres, ["genre", "pool"], seed)
    wanted = _favourites(users).withColumn("pool", F.explode(F.array(F.lit("cached"), F.lit("custom"))))
    cands = _drawn(wanted, numbered, ["genre", "pool"], POOL_SIZE + EXCLUDE, seed).select("user_id", "pool", "book_key").distinct()
    cands = _with_exclusions(cands, excluded).where(~F.array_contains("excluded", F.col("book_key")))
    cands = cands.withColumn("h", seeded_rank_key(seed, F.col("user_id"), F.col("book_key")))
    wp = Window.partitionBy("user_id", "pool").orderBy("h", "book_key")
    picked = cands.withColumn("slot", F.row_number().over(wp)).where(F.col("slot") <= POOL_SIZE)
    origin = F.when(F.col("pool") == "cached", "cached").otherwise("custom")
    return picked.withColumn("origin", origin).join(
        stats.select("book_key", "origin", "review_count", "avg_rating", "source", "description"),
        ["book_key", "origin"],
        "left",
    ).select(
        "user_id", "pool", F.col("slot").cast("int").alias("slot"), "book_key", "review_count", "avg_rating",
        "source", "description",
    )


def genre_candidates(
    users: DataFrame,
    reviewed_books: DataFrame,
    custom_books: DataFrame,
    reviews: DataFrame,
    excluded: DataFrame,
    seed: int = POOL_SEED,
) -> DataFrame:
    """The candidate pools with the columns the dashboard shows."""
    return candidate_pools(users, reviewed_books, custom_books, reviews, excluded, seed).select(
        "user_id", "pool", "slot", "book_key", "review_count", "avg_rating"
    )


def genre_picks(candidates: DataFrame, seed: int = 13, n: int = PICKS) -> DataFrame:
    """Per user, ``n`` books drawn at random from both candidate pools."""
    h = seeded_rank_key(seed, F.col("user_id"), F.col("book_key"))
    w = Window.partitionBy("user_id").orderBy(h, F.col("book_key"))
    return (
        candidates.withColumn("slot", F.row_number().over(w))
        .where(F.col("slot") <= n)
        .select("user_id", F.col("slot").cast("int").alias("slot"), "book_key", "pool", "source", "description")
    )


def _subject_ranked(fav: DataFrame, subject_works: DataFrame, excluded: DataFrame, seed: int) -> DataFrame:
    """The listed books a user can get, ranked in visiting order: genres in random
    order, books at random within each genre, each book under the first genre that
    lists it. ``fav`` has user_id, genre and ``short``, the number of books the user
    lacks; the first ``3 x short`` works of a listing count. Columns: user_id,
    book_key, genre, title, author, cover_img, short, rank (up to ``short``)."""
    fav = fav.withColumn("slug", genre_slug("genre")).withColumn(
        "visit", seeded_rank_key(seed, F.col("user_id"), F.col("genre"))
    )
    works = subject_works.select("slug", "book_key", "title", "author", "cover_img", "listing_rank")
    listed = fav.join(works, "slug").where(F.col("listing_rank") <= 3 * F.col("short"))
    listed = _with_exclusions(listed, excluded).where(~F.array_contains("excluded", F.col("book_key")))
    listed = listed.withColumn("h", seeded_rank_key(seed, F.col("user_id"), F.col("book_key")))
    first = Window.partitionBy("user_id", "book_key").orderBy("visit", "genre")
    listed = listed.withColumn("r", F.row_number().over(first)).where(F.col("r") == 1)
    w = Window.partitionBy("user_id").orderBy("visit", "genre", "h", "book_key")
    return listed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("short")).select(
        "user_id", "book_key", "genre", "title", "author", "cover_img", "short", "rank"
    )


def subject_picks(
    users: DataFrame,
    subject_works: DataFrame,
    excluded: DataFrame,
    needed: int = PICKS,
    seed: int = 17,
) -> DataFrame:
    """Per user with favourites: up to ``needed`` distinct books from the
    external listings of their favourite genres (each favourite's first
    ``3 x needed`` works), visiting genres in random order and books at random
    within each, skipping excluded keys."""
    favourites = _favourites(users).withColumn("short", F.lit(needed))
    return _subject_ranked(favourites, subject_works, excluded, seed).select(
        "user_id", F.col("rank").cast("int").alias("slot"), "book_key", "genre", "title", "author", "cover_img"
    )


def _still_short(people: DataFrame, picks: DataFrame) -> DataFrame:
    """``people`` (user_id, short) less the books they have by now; those who lack none are left out."""
    have = picks.groupBy("user_id").agg(F.count(F.lit(1)).alias("have"))
    left = people.join(have, "user_id", "left").withColumn("short", F.col("short") - F.coalesce("have", F.lit(0)))
    return left.drop("have").where(F.col("short") > 0)


def _also_excluding(excluded: DataFrame, picks: DataFrame) -> DataFrame:
    """The excluded keys of each user with the books already picked."""
    keys = excluded.select("user_id", F.explode("excluded").alias("book_key")).unionByName(picks.select("user_id", "book_key"))
    return keys.groupBy("user_id").agg(F.collect_set("book_key").alias("excluded"))


def _fallbacks(
    people: DataFrame,
    reviewed_books: DataFrame,
    custom_books: DataFrame,
    subject_works: DataFrame,
    excluded: DataFrame,
    seed: int,
    most: int = PICKS,
) -> DataFrame:
    """For ``people`` (user_id, short), ``short`` books each, ``most`` at most: cached books, then custom
    books, then the general-interest genre listings. A later tier serves only those
    whom the earlier ones left short. Columns: user_id, book_key, source, sub, rank."""
    parts = []
    for sub, (name, books) in enumerate((("reviewed", reviewed_books), ("custom", custom_books)), start=1):
        numbered = _numbered(books.select("book_key").distinct().withColumn("tier", F.lit(name)), ["tier"], seed)
        # Room for the excluded keys, the picks before this job and those of the tier before.
        take = EXCLUDE + (3 if sub == 2 else 2) * most
        free = _drawn(people.withColumn("tier", F.lit(name)), numbered, ["tier"], take, seed)
        free = _with_exclusions(free, excluded).where(~F.array_contains("excluded", F.col("book_key")))
        for earlier in parts:
            free = free.join(earlier, ["user_id", "book_key"], "left_anti")
        order = Window.partitionBy("user_id").orderBy(seeded_rank_key(seed, F.col("user_id"), F.col("book_key")), "book_key")
        ranked = free.join(people.select("user_id", "short"), "user_id").withColumn("rank", F.row_number().over(order))
        part = cut_lineage(ranked.where(F.col("rank") <= F.col("short")).select(
            "user_id", "book_key", F.lit(name).alias("source"), F.lit(sub).alias("sub"), F.col("rank").cast("bigint")
        ))
        parts.append(part)
        people = _still_short(people, part)
    local = parts[0].unionByName(parts[1])
    general = people.withColumn("genre", F.explode(F.lit(list(GENERAL_GENRES))))
    listed = _subject_ranked(general, subject_works, _also_excluding(excluded, local), seed)
    return local.unionByName(
        listed.select("user_id", "book_key", F.lit("api").alias("source"), F.lit(3).alias("sub"), F.col("rank").cast("bigint"))
    )


def _slot(*order: str) -> F.Column:
    return F.row_number().over(Window.partitionBy("user_id").orderBy(*order, "book_key")).cast("int")


def random_picks(
    users: DataFrame,
    reviewed_books: DataFrame,
    custom_books: DataFrame,
    subject_works: DataFrame,
    excluded: DataFrame,
    needed: int = PICKS,
    seed: int = 19,
) -> DataFrame:
    """Per user, ``needed`` fallback books: cached books first, then
    custom books, then the general-interest genre listings; a later tier supplies
    books only when the earlier ones had fewer than ``needed`` eligible."""
    people = users.select(F.col("id").alias("user_id"), F.lit(needed).alias("short"))
    rows = _fallbacks(people, reviewed_books, custom_books, subject_works, excluded, seed, needed)
    return rows.select("user_id", _slot("sub", "rank").alias("slot"), "book_key", "source")


def recommend_books(
    users: DataFrame,
    reviewed_books: DataFrame,
    custom_books: DataFrame,
    reviews: DataFrame,
    subject_works: DataFrame,
    works: DataFrame,
    excluded: DataFrame,
    seed: int = 23,
    n: int = PICKS,
) -> DataFrame:
    """Per user, ``n`` books from the genre pools, then the genre listings, then
    the random fallbacks.

    Each later tier is drawn only for users still short, for just the number they
    lack, and leaves out their earlier picks. What a tier gives is saved before the
    next one reads it. Until the last join a pick has only the hash of its description,
    so that long texts aren't saved and shuffled once for each user who gets the book."""
    text_id = F.xxhash64("description")
    stats = catalog_rating_stats(reviewed_books, custom_books, reviews)
    people = users.select(
        F.col("id").alias("user_id"), F.lit(n).alias("short"), F.coalesce(F.size("favorite_genres") > 0, F.lit(False)).alias("has_fav")
    )
    pools = candidate_pools(users, reviewed_books, custom_books, reviews, excluded).withColumn("description", text_id)
    t1 = cut_lineage(genre_picks(pools, seed, n).select(
        "user_id", "book_key", "source", F.col("description").alias("text_id"), F.lit(1).alias("tier"), F.lit(0).alias("sub"),
        F.col("slot").cast("bigint").alias("rank"),
    ))
    short = _still_short(people.select("user_id", "short"), t1)
    t2 = _subject_ranked(_favourites(users).join(short, "user_id"), subject_works, _also_excluding(excluded, t1), seed)
    t2 = t2.select(
        "user_id", "book_key", F.lit("api").alias("source"), F.lit(None).cast("bigint").alias("text_id"),
        F.lit(2).alias("tier"), F.lit(0).alias("sub"), F.col("rank").cast("bigint"),
    )
    filled = cut_lineage(t1.unionByName(t2))
    short = cut_lineage(_still_short(people.select("user_id", "short"), filled))
    t3 = _fallbacks(short, reviewed_books, custom_books, subject_works, _also_excluding(excluded, filled), seed)
    t3 = t3.select("user_id", "book_key", "source", F.lit(None).cast("bigint").alias("text_id"), F.lit(3).alias("tier"), "sub", "rank")
    rows = filled.unionByName(t3).withColumn("slot", _slot("tier", "sub", "rank"))
    from_pools = t1.groupBy("user_id").agg(F.count(F.lit(1)).alias("c1"))
    few = F.col("has_fav") & (F.coalesce("c1", F.lit(0)) < 4)
    flags = people.join(from_pools, "user_id", "left").join(
        short.select("user_id", F.lit(True).alias("entered")), "user_id", "left"
    ).select("user_id", (few | F.coalesce("entered", F.lit(False))).alias("used_fallback"))
    featured = works.select("book_key", F.col("description").alias("work_desc"))
    texts = stats.where(F.col("book_key").isNotNull()).groupBy("book_key").agg(
        F.min_by("description", "origin").alias("local_desc"),
        F.map_from_entries(F.collect_set(F.struct(text_id.alias("text_id"), "description"))).alias("texts"),
    )
    listed = (F.col("tier") >= 2) & (F.col("source") == "api")
    description = (
        F.when((F.col("slot") == 1) & (F.col("source") == "api"), F.coalesce(F.nullif("work_desc", F.lit("")), F.lit(NO_DESCRIPTION)))
        .when(listed, F.lit(NO_DESCRIPTION))
        .when(F.col("tier") == 1, F.try_element_at("texts", F.col("text_id")))
        .otherwise(F.col("local_desc"))
    )
    return rows.join(flags, "user_id", "left").join(texts, "book_key", "left").join(featured, "book_key", "left").select(
        "user_id", F.col("slot").alias("position"), "book_key", "source", F.col("tier").cast("int").alias("tier"),
        listed.alias("is_new"), description.alias("description"),
        F.coalesce("used_fallback", F.lit(False)).alias("used_fallback"),
    )


def shown_keys_events(recommended: DataFrame, as_of: str) -> DataFrame:
    """The dashboard views that record what each user was shown: one
    ``dashboard_view`` event row per user with the keys in position order."""
    shown = recommended.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "book_key"))), lambda x: x["book_key"]).alias(
            "book_keys"
        )
    )
    return shown.select(
        F.col("user_id").alias("actor_id"), F.lit("dashboard_view").alias("action"),
        F.to_timestamp(F.lit(as_of)).alias("ts"), "book_keys",
    )


def dashboard(users: DataFrame, reviews: DataFrame, recommended: DataFrame) -> DataFrame:
    """One row per user: review count and mean text, favourite genres, the
    featured book, the other picks in order, and the fallback flag."""
    metrics = user_rating_metrics(users, reviews)
    picks = recommended.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "book_key"))).alias("p"),
        F.max("used_fallback").alias("used_fallback"),
    )
    return (
        users.select(F.col("id").alias("user_id"), "favorite_genres")
        .join(metrics, "user_id", "left")
        .join(picks, "user_id", "left")
        .select(
            "user_id", "total_reviews", "avg_rating",
            F.coalesce("favorite_genres", F.array().cast("array<string>")).alias("favorite_genres"),
            F.col("p")[0]["book_key"].alias("featured_book_key"),
            F.coalesce(
                F.transform(F.slice("p", 2, PICKS), lambda x: x["book_key"]), F.array().cast("array<string>")
            ).alias("other_book_keys"),
            F.coalesce("used_fallback", F.lit(False)).alias("used_fallback"),
        )
    )


def recommendation_inputs(events: DataFrame) -> DataFrame:
    """Per-user excluded keys from the dashboard history in the log."""
    return excluded_keys(events)
