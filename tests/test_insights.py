"""Similar books, follow suggestions, influence, tastes and reports against SQL and plain versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from compare import assert_same
from readerly.operators import digests, graph, similar, tastes
from readerly.plans import insights
from readerly.sources.tables import Snapshot
from readerly.streaming import trending

CASES = {
    "similar_books": (insights.similar_books, similar.SIMILAR_BOOKS_SQL),
    "suggest_follows": (insights.suggest_follows, graph.SUGGEST_FOLLOWS_SQL),
    "monthly_digest": (insights.monthly_digest, digests.MONTHLY_DIGEST_SQL),
    "recommendation_conversion": (insights.recommendation_conversion, insights.RECOMMENDATION_CONVERSION_SQL),
    "trending_books_stream": (insights.trending_books_stream, trending.TRENDING_BOOKS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert assert_same(job(spark, folder), folder, sql) > 0


def _ranked_books(reviews):
    readers = {}
    for book, user in reviews:
        if user is not None:
            readers.setdefault(book, set()).add(user)
    out = set()
    for book, own in readers.items():
        found = [(-len(own & r) / len(own | r), -len(own & r), other) for other, r in readers.items() if other != book and own & r]
        out |= {(book, rank, other, -shared, -s) for rank, (s, shared, other) in enumerate(sorted(found)[:10], 1)}
    return out


@pytest.mark.parametrize("heavy_reader", [0, 3, 12, 1000])
def test_readers_of_very_many_books_change_nothing(spark, heavy_reader):
    draw = random.Random(heavy_reader)
    reviews = [(f"b{draw.randrange(60)}", draw.randrange(25)) for _ in range(220)]
    reviews += [(f"b{i}", 100) for i in range(60)] + [(f"b{i}", 101) for i in range(0, 60, 2)] + [("b1", None), ("alone", 999), ("b1", 100)]
    frame = spark.createDataFrame(reviews, "book_id string, user_id long")
    assert {tuple(r) for r in similar.similar_books(frame, heavy_reader=heavy_reader).collect()} == _ranked_books(reviews)


def _suggested(users, edges):
    follows = {}
    for a, b in edges:
        if a != b:
            follows.setdefault(a, set()).add(b)
    out = set()
    for user in users:
        own = follows.get(user, set())
        mutuals = Counter(c for m in own for c in follows.get(m, ()) if c != user and c in users and c not in own)
        best = sorted(mutuals.items(), key=lambda x: (-x[1], x[0]))[:10]
        out |= {(user, rank, c, f"u{c}", n) for rank, (c, n) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("heavy_paths", [0, 40, 10**8])
def test_overwhelming_accounts_change_no_suggestion(spark, heavy_paths):
    """One account has a third of all edges in each direction."""
    draw = random.Random(5)
    edges = [(draw.randrange(90), draw.randrange(90)) for _ in range(300)]
    edges += [(i, 7) for i in range(0, 90)] + [(7, i) for i in range(1, 90)] + [(8, i) for i in range(0, 90, 3)] + [(i, 8) for i in range(0, 90, 4)]
    users = set(range(80)) - {8}
    people = spark.createDataFrame([(u, f"u{u}") for u in users], "id long, username string")
    followers = spark.createDataFrame(edges, "follower_id long, following_id long")
    found = graph.suggest_follows(people, followers, heavy_paths=heavy_paths).collect()
    assert {tuple(r) for r in found} == _suggested(users, edges)


def _influence(users, edges):
    edges = {(a, b) for a, b in edges if a != b and a in users and b in users}
    out = Counter(a for a, _ in edges)
    now = dict.fromkeys(users, 1 / len(users))
    for _ in range(400):
        idle = sum(v for u, v in now.items() if not out[u])
        then = dict.fromkeys(users, (0.15 + 0.85 * idle) / len(users))
        for a, b in edges:
            then[b] += 0.85 * now[a] / out[a]
        now = then
    return now


def test_influence_is_the_solution(spark):
    draw = random.Random(6)
    users = set(range(60))
    circle = [(50 + i, 50 + (i + 1) % 10) for i in range(10)]
    edges = [(draw.randrange(50), draw.choice([3, 3, draw.randrange(70)])) for _ in range(120)] + circle
    people = spark.createDataFrame([(u,) for u in users], "id long")
    found = graph.account_influence(people, spark.createDataFrame(edges * 2, "follower_id long, following_id long")).collect()
    want = _influence(users, edges)
    assert len(found) == 60 and abs(sum(r.influence for r in found) - 1) < 1e-9
    assert all(abs(r.influence / want[r.user_id] - 1) < 1e-3 for r in found)
    no_edges = spark.createDataFrame([], "follower_id long, following_id long")
    assert {r.influence for r in graph.account_influence(people, no_edges).collect()} == {1 / 60}
    assert graph.account_influence(people.limit(0), no_edges).count() == 0


def test_influence_on_the_sample_graph(spark, sf):
    s = Snapshot(spark, sf)
    want = _influence({r.id for r in s.users.select("id").collect()}, [tuple(r) for r in s.followers.select("follower_id", "following_id").collect()])
    found = insights.account_influence(spark, sf).collect()
    assert len(found) == len(want) and all(abs(r.influence / want[r.user_id] - 1) < 1e-3 for r in found)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_tastes_predict_ratings_and_pick_new_books(spark, request, which):
    s = Snapshot(spark, request.getfixturevalue(which))
    shelf = {}
    for r in sorted(s.shelf_ratings.collect(), key=lambda r: (r.rated_at is not None, str(r.rated_at), r.id)):
        shelf.pop((r.user_id, r.book_key), None)
        shelf[r.user_id, r.book_key] = r.rating
    rated = {}
    for (user, book), rating in shelf.items():
        if rating is not None:
            rated.setdefault(user, []).append((book, rating))
    held = {user: own[-1] for user, own in rated.items() if len(own) >= 5}
    learning = [(user, book, float(rating)) for user, own in rated.items() for book, rating in (own[:-1] if user in held else own)]
    mean = sum(x for *_, x in learning) / len(learning)
    found = tastes.taste_recommendations(s.shelf_ratings).collect()
    tested = {r.user_id: (r.book_key, r.rating) for r in found if r.position == 0}
    assert tested == held and all(r.predicted == r.predicted and r.predicted is not None for r in found)
    if len(held) >= 500:
        error = lambda guess: sum((float(r.rating) - guess(r)) ** 2 for r in found if r.position == 0) ** 0.5
        assert error(lambda r: r.predicted) <= 0.75 * error(lambda r: mean)
    picks = {}
    for r in sorted((r for r in found if r.position), key=lambda r: r.position):
        picks.setdefault(r.user_id, []).append(r)
    books = {book for _, book, _ in learning}
    owned = Counter(user for user, book in shelf if book in books)
    for user in rated:
        own = picks.get(user, [])
        assert [r.position for r in own] == list(range(1, min(10, len(books) - owned[user]) + 1))
        assert all(a.predicted >= b.predicted for a, b in zip(own, own[1:])) and len({r.book_key for r in own}) == len(own)
        assert all(r.book_key in books and (user, r.book_key) not in shelf and r.rating is None for r in own)


def test_picks_are_the_highest_estimates(spark, sf):
    """Every book not on the shelf is estimated for some readers; none beats a pick."""
    shelf = tastes.current_shelf(Snapshot(spark, sf).shelf_ratings)
    learnt = tastes.Tastes(shelf.where("rating IS NOT NULL"), groups=16)
    some = learnt.readers.where("user_id % 50 = 0").select("user_id")
    every = learnt.estimate(some.join(learnt.books.select("book_key"))).join(shelf, ["user_id", "book_key"], "left_anti").collect()
    picks = {}
    for r in learnt.best_books(shelf, 10).where("user_id % 50 = 0").collect():
        picks.setdefault(r.user_id, []).append(round(r.predicted, 9))
    assert picks
    for user, own in picks.items():
        assert sorted(own, reverse=True) == sorted((round(r.predicted, 9) for r in every if r.user_id == user), reverse=True)[:10]


def test_no_ratings_no_picks(spark):
    empty = spark.createDataFrame([(1, 2, "b", None, None)], "id long, user_id long, book_key string, rating decimal(2,1), rated_at timestamp_ntz")
    assert tastes.taste_recommendations(empty).count() == 0


def test_groups_sort_only_books_that_can_be_listed(spark):
    learnt = object.__new__(tastes.Tastes)
    learnt.factors = 2
    # Made-up leanings and tastes; every value comes twice, so lists end within ties.
    books = [(f"b{i:03d}", (i // 2 % 50) / 10, [(i // 2 % 7) / 10, (i // 2 % 3) / 10]) for i in range(400)]
    groups = [(g, [g / 4, 1 - g / 4]) for g in range(5)]
    learnt.books = spark.createDataFrame(books, "book_key string, book_leaning double, book_taste array<double>")
    learnt.groups = spark.createDataFrame(groups, "group int, taste array<double>")
    for length in (5, 400, 500):
        found = {}
        for group, key, value in learnt._contenders(length).collect():
            found.setdefault(group, []).append((-value, key))
        assert length > 5 or sum(map(len, found.values())) < len(books) * len(groups) / 4
        for group, taste in groups:
            every = sorted((-(leaning + (0.0 + taste[0] * own[0] + taste[1] * own[1])), key) for key, leaning, own in books)
            assert [key for _, key in sorted(found[group])[:length]] == [key for _, key in every[:length]]
