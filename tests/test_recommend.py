"""Laws of the recommendation jobs, whose picks are random by design, and the
shown-book history against a sequential fold."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from readerly.operators import recommend
from readerly.plans import recommendations as rec
from readerly.sources import catalog
from readerly.sources.schemas import schema_of
from readerly.sources.tables import Snapshot


@pytest.fixture(scope="module")
def sample(spark, sf):
    return sf


def test_shown_history_matches_fold(spark, sample):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    views = con.execute(
        "SELECT DISTINCT seq, actor_id, ts, book_keys FROM read_parquet(?) "
        "WHERE action = 'dashboard_view' AND actor_id IS NOT NULL ORDER BY seq",
        [f"{sample}/app_events.parquet"],
    ).fetchall()
    state, expected = {}, {}
    for seq, user, ts, keys in views:
        shown, counts, last = state.get(user, ([], {}, None))
        excluded = shown[-10:]
        reset = last is not None and ts - last > dt.timedelta(hours=1)
        if reset:
            shown, counts = [], {}
        for k in keys or []:
            shown = shown + [k]
            if k is not None:
                counts[k] = counts.get(k, 0) + 1
        shown = shown[-20:]
        state[user] = (shown, dict(counts), ts)
        expected[seq] = (reset, excluded, shown, dict(counts))
    got = {r.seq: (r.session_reset, list(r.excluded_before), list(r.shown_after), dict(r.key_counts))
           for r in rec.shown_history(spark, sample).collect()}
    assert got == expected


def test_genre_candidates_laws(spark, sample):
    c = rec.genre_candidates(spark, sample).cache()
    assert c.groupBy("user_id", "pool").agg(F.count("*").alias("n"), F.countDistinct("book_key").alias("d"),
                                            F.max("slot").alias("m")).where(
        (F.col("n") != F.col("d")) | (F.col("n") > 10) | (F.col("m") != F.col("n"))).count() == 0
    s = Snapshot(spark, sample)
    fav = s.users.select(F.col("id").alias("user_id"), F.explode("favorite_genres").alias("g"))
    cached = s.reviewed_books.select("book_key", F.explode("genre").alias("g"))
    share = fav.join(cached, "g").select("user_id", "book_key").distinct()
    picked = c.where(F.col("pool") == "cached").select("user_id", "book_key")
    assert picked.join(share, ["user_id", "book_key"], "left_anti").count() == 0
    custom = c.where(F.col("pool") == "custom").select("book_key").distinct()
    assert custom.join(s.reviewed_books.select("book_key"), "book_key", "left_semi").count() == 0


def test_candidates_are_as_many_as_there_are_and_reach_all_books(spark, sample):
    s, _, excluded = rec._inputs(spark, sample)
    c = rec.genre_candidates(spark, sample).cache()
    fav = s.users.select(F.col("id").alias("user_id"), F.explode("favorite_genres").alias("g"))
    cached = s.reviewed_books.select("book_key", F.explode("genre").alias("g"), F.lit("cached").alias("pool"))
    custom = s.custom_books.join(s.reviewed_books, "book_key", "left_anti")
    custom = custom.select("book_key", F.explode("genre").alias("g"), F.lit("custom").alias("pool"))
    shown = excluded.select("user_id", F.explode("excluded").alias("book_key"))
    eligible = fav.join(cached.unionByName(custom), "g").select("user_id", "pool", "book_key").distinct()
    eligible = eligible.join(shown, ["user_id", "book_key"], "left_anti").cache()
    due = eligible.groupBy("user_id", "pool").agg(F.least(F.count("*"), F.lit(10)).alias("n"))
    assert c.join(eligible, ["user_id", "pool", "book_key"], "left_anti").count() == 0
    assert c.groupBy("user_id", "pool").agg(F.count("*").alias("n")).exceptAll(due).count() == 0
    assert c.groupBy("user_id", "pool").count().count() == due.count()
    assert c.select("book_key").distinct().count() >= 0.95 * eligible.select("book_key").distinct().count()
    picks = rec.genre_picks(spark, sample)
    assert picks.join(c, ["user_id", "pool", "book_key"], "left_anti").count() == 0
    assert picks.select("user_id").distinct().count() == c.select("user_id").distinct().count()


def test_random_picks_differ_between_users(spark, sample):
    s, _, excluded = rec._inputs(spark, sample)
    p = rec.random_picks(spark, sample).cache()
    assert p.groupBy("user_id").count().where("count = 5").count() == s.users.count()
    shown = excluded.select("user_id", F.explode("excluded").alias("book_key"))
    assert p.join(shown, ["user_id", "book_key"], "left_semi").count() == 0
    assert p.select("book_key").distinct().count() >= 0.95 * s.reviewed_books.count()
    sets = p.groupBy("user_id").agg(F.array_sort(F.collect_set("book_key")).alias("b")).select("b").distinct()
    assert sets.count() >= 0.9 * s.users.count()


def test_later_tiers_fill_what_is_lacking(spark):
    from readerly.operators import recommend

    users = spark.createDataFrame([(1, ["odd"]), (2, None)], "id long, favorite_genres array<string>")
    books = spark.createDataFrame([(f"B{i}",) for i in range(3)], "book_key string")
    works = spark.createDataFrame([("fiction", f"W{i}", "t", "a", None, i + 1) for i in range(20)],
                                  "slug string, book_key string, title string, author string, cover_img string, listing_rank int")
    excluded = spark.createDataFrame([(1, ["B0"])], "user_id long, excluded array<string>")
    rows = recommend.random_picks(users, books, books.where("book_key = 'B1'"), works, excluded).collect()
    got = {u: [(r.source, r.book_key) for r in sorted(rows, key=lambda r: r.slot) if r.user_id == u] for u in (1, 2)}
    assert [s for s, _ in got[1]] == ["reviewed"] * 2 + ["api"] * 3 and [s for s, _ in got[2]] == ["reviewed"] * 3 + ["api"] * 2
    assert all(len({b for _, b in g}) == 5 for g in got.values())
    assert all(int(b[1:]) < 9 for s, b in got[1] if s == "api") and all(int(b[1:]) < 6 for s, b in got[2] if s == "api")


def test_recommend_books_laws(spark, sample):
    r = rec.recommend_books(spark, sample).cache()
    users = Snapshot(spark, sample).users.count()
    per = r.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("book_key").alias("d"),
                                   F.max("position").alias("m"))
    assert per.count() == users
    assert per.where((F.col("n") != F.col("d")) | (F.col("m") != F.col("n")) | (F.col("n") > 5)).count() == 0
    # tiers never go backwards along the positions
    w = r.select("user_id", "position", "tier").collect()
    by_user = {}
    for row in w:
        by_user.setdefault(row.user_id, []).append((row.position, row.tier))
    assert all([t for _, t in sorted(v)] == sorted(t for _, t in v) for v in by_user.values())
    assert r.where(F.col("is_new") != (F.col("source") == "api") & (F.col("tier") >= 2)).count() == 0


def test_subject_picks_come_from_listings(spark, sample):
    p = rec.subject_picks(spark, sample)
    s = Snapshot(spark, sample)
    listed = catalog.normalize_subject_works(catalog.current_documents(s.catalog_docs)).where("listing_rank <= 15")
    assert p.join(listed.select("book_key").distinct(), "book_key", "left_anti").count() == 0
    assert p.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("book_key").alias("d")).where(
        (F.col("n") != F.col("d")) | (F.col("n") > 5)).count() == 0


def test_picks_are_repeatable(spark, sample):
    a = rec.random_picks(spark, sample)
    b = rec.random_picks(spark, sample)
    assert a.exceptAll(b).count() == 0


def test_dashboard_rows(spark, sample):
    d = rec.dashboard(spark, sample)
    assert d.count() == Snapshot(spark, sample).users.count()
    assert d.where(F.size("other_book_keys") > 4).count() == 0


def test_more_than_five_fallbacks(spark, sample):
    picks = rec.random_picks(spark, sample, needed=12)
    assert picks.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("book_key").alias("d")).where("n != 12 OR d != 12").count() == 0


def test_descriptions_join_the_picks_last(spark, monkeypatch):
    """A book's text is not saved again for each user who gets it, and every pick has the text of its own row."""
    saved = []

    def noted(frame):
        saved.append(cut_lineage(frame))
        return saved[-1]

    cut_lineage = recommend.cut_lineage
    monkeypatch.setattr(recommend, "cut_lineage", noted)
    tables = {name: spark.createDataFrame([], schema_of(name)) for name in ("users", "reviewed_books", "custom_books", "reviews")}

    def rows(name, n, **columns):
        frame = spark.range(n).withColumn("i", F.col("id"))
        given = {c: F.expr(columns[c]) if c in columns else F.lit(None) for c in tables[name].columns}
        tables[name] = frame.select(*[given[f.name].cast(f.dataType).alias(f.name) for f in tables[name].schema])

    rows("users", 6, id="i", username="'u'", email="'e'", favorite_genres="if(i < 4, array('Art'), null)")
    rows("reviewed_books", 4, book_key="concat('B', i)", title="'t'", source="'api'", genre="array('Art')", description="if(i = 0, '', concat('cached text ', i))")
    rows("custom_books", 3, id="i", book_key="concat('C', i)", title="'t'", author="'a'", genre="array('Art')", description="concat('custom text ', i)")
    listings = spark.createDataFrame([], "slug string, book_key string, title string, author string, cover_img string, listing_rank int")
    works = spark.createDataFrame([("B1", "work text 1")], "book_key string, description string")
    excluded = spark.createDataFrame([], "user_id long, excluded array<string>")
    got = recommend.recommend_books(*tables.values(), listings, works, excluded).collect()
    assert len(got) == 30 and {r.tier for r in got} == {1, 3}
    for r in got:
        kind, i = ("cached", "custom")[r.book_key[0] == "C"], r.book_key[1]
        own = recommend.NO_DESCRIPTION if r.book_key == "B0" else f"{kind} text {i}"
        featured = "work text 1" if i == "1" else recommend.NO_DESCRIPTION
        assert r.description == (featured if r.position == 1 and r.source == "api" else own)
    assert saved and not any(" text " in str(row) for frame in saved for row in frame.collect())


def test_successive_books_are_met_in_blocks(spark):
    """Each user gets ``take`` successive books of the circle, but is not joined with each of them on its own."""
    books = spark.range(50).selectExpr("if(id < 47, 'long', 'short') genre", "concat('B', id) book_key")
    numbered = recommend._numbered(books, ["genre"], 3).localCheckpoint()
    people = spark.range(200).selectExpr("id user_id", "explode(array('long', 'short', 'none')) genre")
    drawn = recommend._drawn(people, numbered, ["genre"], 10, 3)
    place = {r.book_key: r.position for r in numbered.collect()}
    got = {}
    for r in drawn.collect():
        got.setdefault((r.user_id, r.genre), []).append(place[r.book_key])
    assert len(got) == 400
    for (_, genre), places in got.items():
        total, size = (47, 10) if genre == "long" else (3, 3)
        assert any(sorted(places) == sorted((start + i) % total for i in range(size)) for start in range(total))
    assert len({tuple(sorted(places)) for (_, genre), places in got.items() if genre == "long"}) > 30
    joins = [line for line in drawn._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [" in line]
    keys = [line.split("Join [")[1].split("]")[0] for line in joins]
    assert any("block" in k for k in keys) and not any("position" in k for k in keys)
