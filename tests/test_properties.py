"""Property tests: random command sequences (made up for the test, many keys
per Spark job) against a plain sequential fold of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from readerly.functions.toggles import switch_states
from readerly.operators.reactions import reaction_steps

COMMANDS = st.sampled_from(["set", "clear", "toggle", "noop"])
SEQUENCES = st.lists(st.tuples(st.booleans(), st.lists(COMMANDS, min_size=1, max_size=12)), min_size=1, max_size=40)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(SEQUENCES)
def test_switch_states_equal_fold(spark, sequences):
    rows, expected = [], {}
    seq = 0
    for key, (initial, cmds) in enumerate(sequences):
        state = initial
        for c in cmds:
            seq += 1
            before = state
            if c == "set":
                state = True
            elif c == "clear":
                state = False
            elif c == "toggle":
                state = not state
            writes = {"set": True, "clear": False}.get(c)
            rows.append((key, seq, initial, writes, c == "toggle"))
            expected[seq] = (before, state)
    df = spark.createDataFrame(rows, "k bigint, seq bigint, init boolean, writes boolean, flips boolean")
    got = {r.seq: (r.state_before, r.state) for r in switch_states(df, ["k"], "init", "writes", "flips").collect()}
    assert got == expected


REACTIONS = st.sampled_from(["like_review", "unlike_review", "remove_like", "remove_unlike"])
PAIRS = st.lists(
    st.tuples(st.booleans(), st.booleans(), st.booleans(), st.lists(REACTIONS, min_size=1, max_size=10)),
    min_size=1, max_size=30,
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(PAIRS)
def test_reactions_equal_fold(spark, pairs):
    events, likes, dislikes, reviews, expected = [], [], [], [], {}
    users = [(1, "reader")]
    seq = 0
    for i, (liked, disliked, exists, actions) in enumerate(pairs):
        review = 1000 + i
        if exists:
            reviews.append((review, 7))
        if liked:
            likes.append((1, review))
        if disliked:
            dislikes.append((1, review))
        l, d = liked, disliked
        for a in actions:
            seq += 1
            outcome = "ok"
            if a == "like_review":
                if l:
                    outcome = "already"
                elif not exists:
                    outcome = "not_found"
                else:
                    l, d = True, False
            elif a == "unlike_review":
                if d:
                    outcome = "already"
                elif not exists:
                    outcome = "not_found"
                else:
                    l, d = False, True
            elif a == "remove_like":
                l = False
            else:
                d = False
            events.append((seq, a, 1, review))
            expected[seq] = (outcome, l, d)
    ev = spark.createDataFrame(events, "seq bigint, action string, actor_id bigint, target_id bigint").selectExpr(
        "*", "timestamp_seconds(seq) AS ts"
    )
    got = {
        r.seq: (r.outcome, r.liked, r.disliked)
        for r in reaction_steps(
            ev,
            spark.createDataFrame(likes, "user_id bigint, review_id bigint"),
            spark.createDataFrame(dislikes, "user_id bigint, review_id bigint"),
            spark.createDataFrame(reviews, "id bigint, user_id bigint"),
            spark.createDataFrame(users, "id bigint, username string"),
        ).collect()
    }
    assert got == expected


FOLLOW_ACTIONS = st.sampled_from(["follow", "unfollow", "toggle_follow"])
EDGES = st.lists(
    st.tuples(st.booleans(), st.booleans(), st.lists(FOLLOW_ACTIONS, min_size=1, max_size=10)),
    min_size=1, max_size=30,
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(EDGES)
def test_follows_equal_fold(spark, edges):
    from readerly.operators.follows import follow_steps

    events, followers, users, expected = [], [], [(1, "a")], {}
    seq = 0
    for i, (edge, known, actions) in enumerate(edges):
        target = 100 + i
        if known:
            users.append((target, f"u{target}"))
        if edge:
            followers.append((i, 1, target))
        present = edge
        for a in actions:
            seq += 1
            if a == "follow":
                if present:
                    r = ("already", None)
                elif not known:
                    r = ("not_found", None)
                else:
                    present, r = True, ("ok", "followed")
            elif a == "unfollow":
                r = ("ok", "unfollowed") if present else ("not_following", None)
                present = False
            elif present:
                present, r = False, ("ok", "unfollowed")
            elif not known:
                r = ("not_found", None)
            else:
                present, r = True, ("ok", "followed")
            events.append((seq, a, 1, target))
            expected[seq] = (*r, present)
    ev = spark.createDataFrame(events, "seq bigint, action string, actor_id bigint, target_id bigint").selectExpr(
        "*", "timestamp_seconds(seq) AS ts"
    )
    steps = follow_steps(
        ev,
        spark.createDataFrame(followers, "id bigint, follower_id bigint, following_id bigint"),
        spark.createDataFrame(users, "id bigint, username string"),
    )
    got = {r.seq: (r.outcome, r.result, r.edge) for r in steps.collect()}
    assert got == expected


LIKE_ACTIONS = st.sampled_from(["like_comment", "unlike_comment", "toggle_comment_like"])
LIKE_RUNS = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 2), st.booleans(), st.lists(LIKE_ACTIONS, min_size=1, max_size=6)),
    min_size=1, max_size=30,
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LIKE_RUNS)
def test_comment_likes_equal_fold(spark, runs):
    """Several users on a few comments, commands interleaved by seq: the state
    per pair and the running like count per comment."""
    from readerly.operators.comment_likes import comment_like_steps

    comments = [(c, 50 + c, 9) for c in range(3)]  # comment id, review, author
    users = [(u, f"u{u}") for u in range(4)] + [(9, "author")]
    liked, initial = set(), []
    plan = []
    for user, comment, start, actions in runs:
        if start and (user, comment) not in liked:
            liked.add((user, comment))
            initial.append((user, comment))
        plan.extend((user, comment, a) for a in actions)
    events, expected = [], {}
    for seq, (user, comment, a) in enumerate(plan, start=1):
        p = (user, comment)
        if a == "like_comment":
            liked.add(p)
        elif a == "unlike_comment":
            liked.discard(p)
        elif p in liked:
            liked.discard(p)
        else:
            liked.add(p)
        count = sum(1 for (_, c) in liked if c == comment)
        events.append((seq, a, user, comment))
        expected[seq] = ("ok", p in liked, count)
    ev = spark.createDataFrame(events, "seq bigint, action string, actor_id bigint, target_id bigint").selectExpr(
        "*", "timestamp_seconds(seq) AS ts"
    )
    steps = comment_like_steps(
        ev,
        spark.createDataFrame(initial, "user_id bigint, comment_id bigint"),
        spark.createDataFrame(comments, "id bigint, review_id bigint, user_id bigint"),
        spark.createDataFrame(users, "id bigint, username string"),
    )
    got = {r.seq: (r.outcome, r.liked, r.likes_count) for r in steps.collect()}
    assert got == expected


SIGNUPS = st.lists(st.tuples(st.sampled_from("abcde"), st.sampled_from("vwxyz")), min_size=1, max_size=60)


GAPS = st.sampled_from([0, 1, 60_000, 3_599_999, 3_600_000, 3_600_001, 7_200_000])
VIEWS = st.lists(
    st.tuples(st.integers(0, 2), GAPS, st.lists(st.sampled_from("abcdefghijklmnop"), min_size=1, max_size=5)),
    min_size=1, max_size=60,
)


PRESENCE = st.lists(
    st.one_of(
        st.tuples(st.just("register"), st.integers(1, 3), st.sampled_from(["s1", "s2", "s3"])),
        st.tuples(st.just("disconnect"), st.just(None), st.sampled_from(["s1", "s2", "s3"])),
        st.tuples(st.just("query"), st.integers(1, 3), st.just(None)),
    ),
    min_size=1, max_size=60,
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(PRESENCE)
def test_deliveries_equal_fold(spark, steps):
    """Made-up socket events: the latest register wins, a socket taken over by
    another user is no longer tied to the first, and a disconnect clears only
    the tied user's current socket."""
    from readerly.operators.presence import deliveries

    current, tie, changes, notes, expected = {}, {}, [], [], {}
    for seq, (kind, user, socket) in enumerate(steps, start=1):
        if kind == "register":
            current[user], tie[socket] = socket, user
            changes.append((seq, user, "register", socket))
        elif kind == "disconnect":
            owner = tie.get(socket)
            if owner is not None:
                changes.append((seq, owner, "disconnect", socket))
                if current.get(owner) == socket:
                    current[owner] = None
        else:
            notes.append((seq, 1, user))
            expected[seq] = (current.get(user) is not None, current.get(user))
    ch = spark.createDataFrame(changes, "seq bigint, user_id bigint, kind string, socket_id string")
    nt = spark.createDataFrame(notes, "seq bigint, ordinal int, receiver_id bigint")
    got = {r.seq: (r.delivered, r.socket_id) for r in deliveries(ch, nt).collect()}
    assert got == expected
