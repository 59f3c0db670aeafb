"""The whole log of all kinds of commands, against applying them one at a time."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from readerly.plans.changes import apply_log
from readerly.sources.events import COMMENT_LIKE_ACTIONS, FOLLOW_ACTIONS, REACTION_ACTIONS
from readerly.sources.schemas import schema_of
from readerly.sources.tables import Snapshot, TableSet

NOW = dt.datetime(2026, 7, 1)
ACTIONS = (
    *REACTION_ACTIONS, *COMMENT_LIKE_ACTIONS, *FOLLOW_ACTIONS, "register", "grant_admin", "add_custom_book", "suggest_book", "delete_suggestion",
    *["create_review"] * 5, *["delete_review"] * 4, "update_review", *["post_comment"] * 4, *["delete_comment"] * 2,
)


def random_log(rng, size, api_book):
    """Made-up commands on few rows, many of which the log itself adds and removes."""
    for seq in range(1, size + 1):
        action = rng.choice(ACTIONS)
        yield {
            "seq": seq, "ts": NOW, "received_at": NOW, "action": action, "actor_id": rng.choice([1, 2, 3, 4, 5, 6, 7, None]),
            "target_id": rng.randint(1, 4 + seq // 12), "book_key": rng.choice(["C1", "C2", "C3", api_book]), "rating": Decimal(rng.randint(1, 6)),
            "text": rng.choice(["a", "b", ""]), "username": f"n{seq % 7}", "email": f"e{seq % 7}", "title": "t", "author": f"a{seq}",
            "genres_json": "[]", "cover_img": "c.png",
        }


class Site:
    """What the site holds, changed by one command after another."""

    def __init__(self, api_book):
        self.api_book = api_book
        self.users = {1: ("x", "e0", True), 2: ("y", "e1", False), 3: ("z", "e9", False)}
        self.books = {"C1"}
        self.reviews = {1: (1, "C1", "custom"), 2: (2, api_book, "api")}
        self.cache = {"C1": "custom", api_book: "api"}
        self.comments = {1: (1, 2), 2: (2, 2)}
        self.comment_likes, self.likes, self.dislikes, self.follows = {(1, 1)}, {(3, 1)}, {(2, 2)}, {(1, 2)}
        self.suggestions = {1: "old"}
        self.last = {"users": 3, "reviews": 2, "comments": 2, "suggestions": 1}
        self.notified = Counter()

    def add(self, table, row):
        self.last[table] += 1
        getattr(self, table)[self.last[table]] = row
        return "ok"

    def notify(self, kind, receiver):
        if receiver is not None:
            self.notified[kind, receiver] += 1

    def apply(self, e):
        action, actor, target, book = e["action"], e["actor_id"], e["target_id"], e["book_key"]
        if action == "register":
            if any(u[1] == e["email"] for u in self.users.values()):
                return "email_taken"
            if any(u[0] == e["username"] for u in self.users.values()):
                return "username_taken"
            return self.add("users", (e["username"], e["email"], False))
        if action == "grant_admin":
            holder = [i for i, u in self.users.items() if u[1] == e["email"]]
            for i in holder:
                self.users[i] = (*self.users[i][:2], True)
            return "ok" if holder else "not_found"
        if actor is None:
            return "missing_actor"
        known = actor in self.users
        if action in ("add_custom_book", "delete_suggestion"):
            if not known or not self.users[actor][2]:
                return "forbidden" if known else "not_found"
            if action == "delete_suggestion":
                return "ok" if self.suggestions.pop(target, None) else "not_found"
            if book in self.books:
                return "duplicate_key"
            self.books.add(book)
            return "ok"
        if action == "suggest_book":
            return self.add("suggestions", e["author"]) if known else "not_found"
        if action in FOLLOW_ACTIONS:
            return self.follow(action, actor, target, known)
        if action in REACTION_ACTIONS:
            return self.react(action, actor, target, known)
        if action in COMMENT_LIKE_ACTIONS:
            return self.like_comment(action, actor, target, known)
        if action == "create_review":
            if not e["text"]:
                return "invalid"
            if any(r[:2] == (actor, book) for r in self.reviews.values()):
                return "duplicate"
            source = "custom" if book in self.books else "api" if book == self.api_book else None
            if source is None or e["rating"] > 5 or not known:
                return "not_found" if source is None else "out_of_range" if e["rating"] > 5 else "unknown_user"
            self.cache.setdefault(book, source)
            return self.add("reviews", (actor, book, source))
        if action == "post_comment":
            if not e["text"]:
                return "invalid"
            return self.add("comments", (target, actor)) if known and target in self.reviews else "not_found"
        if action == "delete_comment":
            if self.comments.get(target, (None, None))[1] != actor:
                return "not_found"
            self.drop_comment(target)
            return "ok"
        if target not in self.reviews:
            return "not_found"
        if self.reviews[target][0] != actor:
            return "forbidden"
        if action == "update_review":
            return "out_of_range" if e["rating"] > 5 else "ok"
        _, book, source = self.reviews.pop(target)
        for comment in [c for c, (review, _) in self.comments.items() if review == target]:
            self.drop_comment(comment)
        self.likes = {p for p in self.likes if p[1] != target}
        self.dislikes = {p for p in self.dislikes if p[1] != target}
        if all(r[1] != book for r in self.reviews.values()) and self.cache.get(book) == source:
            del self.cache[book]
        return "ok"

    def drop_comment(self, comment):
        del self.comments[comment]
        self.comment_likes = {p for p in self.comment_likes if p[1] != comment}

    def follow(self, action, actor, target, known):
        pair = (actor, target)
        if actor == target:
            return "self"
        if pair in self.follows:
            if action == "follow":
                return "already"
            self.follows.remove(pair)
            self.notify("unfollow", actor)
            return "ok"
        if action == "unfollow":
            return "not_following"
        if not known or target not in self.users:
            return "not_found"
        self.follows.add(pair)
        self.notify("follow", actor)
        self.notify("follow", target)
        return "ok"

    def react(self, action, actor, target, known):
        pair, on, off = (actor, target), self.likes, self.dislikes
        if action.startswith("remove"):
            (on if action == "remove_like" else off).discard(pair)
            return "ok"
        if action == "unlike_review":
            on, off = off, on
        if pair in on:
            return "already"
        if not known or target not in self.reviews:
            return "not_found"
        on.add(pair)
        off.discard(pair)
        self.notify("like_review", self.reviews[target][0])
        return "ok"

    def like_comment(self, action, actor, target, known):
        pair = (actor, target)
        if action == "unlike_comment":
            self.comment_likes.discard(pair)
            return "ok"
        if target not in self.comments or (action == "like_comment" and not known):
            return "not_found"
        if action == "toggle_comment_like" and pair in self.comment_likes:
            self.comment_likes.remove(pair)
            return "ok"
        self.comment_likes.add(pair)
        if self.comments[target][1] != actor:
            self.notify("like_comment", self.comments[target][1])
        return "ok"


def tables_of(spark, site, folder):
    def table(name, rows):
        schema = schema_of(name)
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)

    pairs = lambda found, a, b: [{"id": i, a: x, b: y} for i, (x, y) in enumerate(sorted(found), 1)]
    return TableSet({
        "users": table("users", [{"id": i, "username": n, "email": e, "is_admin": a} for i, (n, e, a) in site.users.items()]),
        "custom_books": table("custom_books", [{"id": 1, "book_key": b, "title": "t", "author": "a"} for b in site.books]),
        "reviews": table("reviews", [{"id": i, "user_id": u, "book_id": b, "book_source": s} for i, (u, b, s) in site.reviews.items()]),
        "reviewed_books": table("reviewed_books", [{"book_key": b, "title": "t", "source": s} for b, s in site.cache.items()]),
        "comments": table("comments", [{"id": i, "review_id": r, "user_id": u, "text": "x"} for i, (r, u) in site.comments.items()]),
        "comment_likes": table("comment_likes", pairs(site.comment_likes, "user_id", "comment_id")),
        "review_likes": table("review_likes", pairs(site.likes, "user_id", "review_id")),
        "review_unlikes": table("review_unlikes", pairs(site.dislikes, "user_id", "review_id")),
        "followers": table("followers", pairs(site.follows, "follower_id", "following_id")),
        "notifications": table("notifications", []),
        "recommended_books": table("recommended_books", [{"id": i, "title": "t", "author": a} for i, a in site.suggestions.items()]),
    }, fallback=Snapshot(spark, folder))


@pytest.mark.parametrize("seed", [1, 2])
def test_all_commands_apply_in_the_order_of_the_log(spark, odd, seed):
    api_book = "OL1000298W"
    site = Site(api_book)
    start = tables_of(spark, site, odd)
    log = list(random_log(random.Random(seed), 400, api_book))
    schema = schema_of("app_events")
    events = spark.createDataFrame([tuple(e.get(f.name) for f in schema) for e in log + log[::7]], schema)
    expected = {e["seq"]: (e["action"], site.apply(e)) for e in log}
    outcomes, tables = apply_log(start, events)
    assert {r.seq: (r.action, r.outcome) for r in outcomes.collect()} == expected
    rows = lambda name, *columns: sorted(tuple(r) for r in tables[name].select(*columns).collect())
    assert rows("users", "id", "username", "email", "is_admin") == sorted((i, *u) for i, u in site.users.items())
    assert rows("custom_books", "book_key") == sorted((b,) for b in site.books)
    assert rows("reviews", "id", "user_id", "book_id", "book_source") == sorted((i, *r) for i, r in site.reviews.items())
    assert rows("reviewed_books", "book_key", "source") == sorted(site.cache.items())
    assert rows("comments", "id", "review_id", "user_id") == sorted((i, *c) for i, c in site.comments.items())
    assert rows("comment_likes", "user_id", "comment_id") == sorted(site.comment_likes)
    assert rows("review_likes", "user_id", "review_id") == sorted(site.likes)
    assert rows("review_unlikes", "user_id", "review_id") == sorted(site.dislikes)
    assert rows("followers", "follower_id", "following_id") == sorted(site.follows)
    assert rows("recommended_books", "id", "author") == sorted(site.suggestions.items())
    assert Counter((r.type, r.receiver_id) for r in tables["notifications"].collect()) == site.notified
