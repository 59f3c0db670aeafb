"""Plain sequential folds of the command rules, one command at a time in seq
order, as the brute-force reference for the set-based operators."""

from __future__ import annotations

import json
import re

import duckdb

IMAGE = re.compile(r"\.(jpe?g|png)(\?[^\n\r  ]*)?\Z", re.I)


class Tables:
    def __init__(self, folder: str):
        self.folder = folder
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone='UTC'")

    def q(self, sql: str):
        for name in ("app_events", "users", "reviews", "review_likes", "review_unlikes", "comments",
                     "comment_likes", "followers", "custom_books", "reviewed_books", "notifications"):
            sql = sql.replace(f"{{{name}}}", f"read_parquet('{self.folder}/{name}.parquet')")
        return self.con.execute(sql).fetchall()

    def events(self, actions):
        acts = ", ".join(f"'{a}'" for a in actions)
        return self.q(
            "SELECT DISTINCT seq, action, actor_id, target_id, username, email, profile_img, genres_json, "
            f"book_key, title, author, cover_img, rating, text FROM {{app_events}} WHERE action IN ({acts}) ORDER BY seq"
        )

    def users(self):
        return {r[0]: {"username": r[1], "email": r[2], "img": r[3], "admin": r[4]}
                for r in self.q("SELECT id, username, email, profile_img, is_admin FROM {users}")}


def reactions(t: Tables):
    users = set(t.users())
    owner = {}
    for rid, uid in t.q("SELECT id, user_id FROM {reviews}"):
        owner.setdefault(rid, uid)
    likes = set(t.q("SELECT user_id, review_id FROM {review_likes}"))
    dislikes = set(t.q("SELECT user_id, review_id FROM {review_unlikes}"))
    out = {}
    for e in t.events(["like_review", "unlike_review", "remove_like", "remove_unlike"]):
        seq, a, u, r = e[:4]
        if u is None:
            out[seq] = ("missing_actor", None, None, None)
            continue
        p = (u, r)
        known = r in owner and u in users
        outcome, receiver = "ok", None
        if a == "like_review":
            if p in likes:
                outcome = "already"
            elif not known:
                outcome = "not_found"
            else:
                likes.add(p)
                dislikes.discard(p)
                receiver = owner[r]
        elif a == "unlike_review":
            if p in dislikes:
                outcome = "already"
            elif not known:
                outcome = "not_found"
            else:
                dislikes.add(p)
                likes.discard(p)
                receiver = owner[r]
        elif a == "remove_like":
            likes.discard(p)
        else:
            dislikes.discard(p)
        out[seq] = (outcome, p in likes, p in dislikes, receiver)
    return out, likes, dislikes


def comment_likes(t: Tables):
    users = set(t.users())
    author = dict(t.q("SELECT id, user_id FROM {comments}"))
    liked = set(t.q("SELECT user_id, comment_id FROM {comment_likes}"))
    count: dict = {}
    for _, c in liked:
        count[c] = count.get(c, 0) + 1
    out = {}
    for e in t.events(["like_comment", "unlike_comment", "toggle_comment_like"]):
        seq, a, u, c = e[:4]
        if u is None:
            out[seq] = ("missing_actor", None, None, None)
            continue
        p = (u, c)
        outcome, receiver = "ok", None
        if a == "like_comment":
            if c not in author or u not in users:
                outcome = "not_found"
            else:
                if p not in liked:
                    liked.add(p)
                    count[c] = count.get(c, 0) + 1
                if author[c] != u:
                    receiver = author[c]
        elif a == "unlike_comment":
            if p in liked:
                liked.discard(p)
                count[c] -= 1
        elif c not in author:
            outcome = "not_found"
        elif p in liked:
            liked.discard(p)
            count[c] -= 1
        else:
            liked.add(p)
            count[c] = count.get(c, 0) + 1
            if author[c] != u:
                receiver = author[c]
        out[seq] = (outcome, p in liked, count.get(c, 0) if outcome == "ok" else None, receiver)
    return out, liked


def follows(t: Tables):
    users = set(t.users())
    edges = set(t.q("SELECT follower_id, following_id FROM {followers}"))
    out = {}
    for e in t.events(["follow", "unfollow", "toggle_follow"]):
        seq, a, u, v = e[:4]
        if u is None:
            out[seq] = ("missing_actor", None)
            continue
        if v is None:
            out[seq] = ("invalid", None)
            continue
        if u == v:
            out[seq] = ("self", None)
            continue
        p = (u, v)
        known = u in users and v in users
        if a == "follow":
            if p in edges:
                r = ("already", None)
            elif not known:
                r = ("not_found", None)
            else:
                edges.add(p)
                r = ("ok", "followed")
        elif a == "unfollow":
            if p not in edges:
                r = ("not_following", None)
            else:
                edges.discard(p)
                r = ("ok", "unfollowed")
        elif p in edges:
            edges.discard(p)
            r = ("ok", "unfollowed")
        elif not known:
            r = ("not_found", None)
        else:
            edges.add(p)
            r = ("ok", "followed")
        out[seq] = r
    return out, edges


def registrations(t: Tables):
    users = t.users()
    emails = {u["email"] for u in users.values()}
    names = {u["username"] for u in users.values()}
    out = {}
    for e in t.events(["register"]):
        seq, un, em, img = e[0], e[4], e[5], e[6]
        if em is not None and em in emails:
            out[seq] = "email_taken"
        elif img and not IMAGE.search(img):
            out[seq] = "bad_image"
        elif un is None or em is None:
            out[seq] = "invalid"
        elif un in names:
            out[seq] = "username_taken"
        else:
            emails.add(em)
            names.add(un)
            out[seq] = "ok"
    return out


def profile_edits(t: Tables):
    cur = t.users()
    out = {}
    for e in t.events(["update_profile"]):
        seq, u, un, em, img, gj = e[0], e[2], e[4], e[5], e[6], e[7]
        if u is None:
            out[seq] = ("missing_actor", None)
            continue
        ok = gj is None or gj in ("", "null", "{}")
        if not ok:
            try:
                ok = isinstance(json.loads(gj), list)
            except ValueError:
                ok = False
        if not ok:
            out[seq] = ("bad_genres", None)
        elif img and not IMAGE.search(img):
            out[seq] = ("bad_image", None)
        elif u not in cur:
            out[seq] = ("not_found", None)
        elif un is None or em is None:
            out[seq] = ("invalid", None)
        elif any((v["username"] == un or v["email"] == em) for k, v in cur.items() if k != u):
            out[seq] = ("taken", None)
        else:
            cur[u]["username"], cur[u]["email"] = un, em
            if img:
                cur[u]["img"] = img
            out[seq] = ("ok", cur[u]["img"])
    return out


def suggestions(t: Tables):
    users = t.users()
    nxt, standing, out = 1, {}, {}
    for e in t.events(["suggest_book", "delete_suggestion"]):
        seq, a, u, target, title, author = e[0], e[1], e[2], e[3], e[9], e[10]
        if a == "suggest_book":
            if u is None:
                out[seq] = ("missing_actor", None)
            elif not title or not author:
                out[seq] = ("invalid", None)
            elif u not in users:
                out[seq] = ("not_found", None)
            else:
                standing[nxt] = (title, author)
                out[seq] = ("ok", nxt)
                nxt += 1
        elif u is None:
            out[seq] = ("missing_actor", None)
        elif u not in users:
            out[seq] = ("not_found", None)
        elif not users[u]["admin"]:
            out[seq] = ("forbidden", None)
        elif target not in standing:
            out[seq] = ("not_found", None)
        else:
            standing.pop(target)
            out[seq] = ("ok", target)
    return out, standing


def users_after_log(t: Tables):
    """Sign-ups, profile edits and admin grants applied together in seq order."""
    rows = t.q("SELECT id, username, email, bio, profile_img, is_admin FROM {users}")
    users = {r[0]: {"username": r[1], "email": r[2], "bio": r[3], "img": r[4], "admin": r[5]} for r in rows}
    next_id = max(users) + 1
    for e in t.events(["register", "update_profile", "grant_admin"]):
        seq, a, u, un, em, img, gj, text = e[0], e[1], e[2], e[4], e[5], e[6], e[7], e[13]
        emails = {v["email"] for v in users.values()}
        names = {v["username"] for v in users.values()}
        if a == "register":
            if (em is not None and em in emails) or (img and not IMAGE.search(img)) or un is None or em is None:
                continue
            if un in names:
                continue
            users[next_id] = {"username": un, "email": em, "bio": None, "img": img or None, "admin": False}
            next_id += 1
        elif a == "update_profile":
            if u is None:
                continue
            ok = gj is None or gj in ("", "null", "{}")
            if not ok:
                try:
                    ok = isinstance(json.loads(gj), list)
                except ValueError:
                    ok = False
            if not ok or (img and not IMAGE.search(img)) or u not in users or un is None or em is None:
                continue
            if any(v["username"] == un or v["email"] == em for k, v in users.items() if k != u):
                continue
            users[u].update(username=un, email=em, bio=text)
            if img:
                users[u]["img"] = img
        else:
            for k in [k for k, v in users.items() if v["email"] == em][:1]:
                users[k]["admin"] = True
    return users


def reviews_after_log(t: Tables, api_keys: set):
    """Creates, edits and deletions of reviews applied together in seq order."""
    custom = {r[0] for r in t.q("SELECT book_key FROM {custom_books}")}
    users = set(t.users())
    reviews = {r[0]: {"user": r[1], "book": r[2], "src": r[3], "rating": r[4], "text": r[5]}
               for r in t.q("SELECT id, user_id, book_id, book_source, rating, review_text FROM {reviews}")}
    next_id = max(reviews) + 1
    for e in t.events(["create_review", "update_review", "delete_review"]):
        seq, a, u, target, bk, rating, text = e[0], e[1], e[2], e[3], e[8], e[12], e[13]
        if a == "create_review":
            if u is None or rating is None or rating == 0 or not text:
                continue
            if any(v["user"] == u and v["book"] == bk for v in reviews.values()):
                continue
            src = "custom" if bk in custom else ("api" if bk in api_keys else None)
            if src is None or rating > 5 or u not in users:
                continue
            reviews[next_id] = {"user": u, "book": bk, "src": src, "rating": rating, "text": text}
            next_id += 1
        elif u is None or target not in reviews or reviews[target]["user"] != u:
            continue
        elif a == "update_review":
            if rating is None or rating <= 5:
                reviews[target].update(rating=rating, text=text)
        else:
            del reviews[target]
    return reviews
