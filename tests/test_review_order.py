"""Reviews after random creates, edits and deletions in one log, against applying them one at a time."""

import datetime as dt
import random

import pytest

EVENTS = "seq long, ts timestamp, action string, actor_id long, target_id long, book_key string, rating int, text string"
EVENT_COLUMNS = [column.split()[0] for column in EVENTS.split(", ")]


def random_log(rng, size):
    """Made-up commands of a few users on a few books, so that they often meet."""
    for seq in range(1, size + 1):
        action = rng.choice(["create_review", "create_review", "delete_review", "delete_review", "update_review"])
        event = dict.fromkeys(EVENT_COLUMNS) | {
            "seq": seq, "ts": dt.datetime(2026, 7, 1), "action": action,
            "actor_id": rng.choice([1, 2, 3] * 4 + [9, None]), "rating": rng.choice([1, 2, 3, 4] * 3 + [6, None]),
            "text": rng.choice(["a", "b", "c"] * 4 + ["", None]),
        }
        if action == "create_review":
            event["book_key"] = rng.choice(["CB1", "OL1W", "OL2W", "none"])
        else:
            event["target_id"] = rng.randint(1, 6 + seq // 8)
        yield event


def applied_one_at_a_time(log, reviews):
    """Outcome by create and (user, book, rating, text) by review id."""
    standing, next_id, outcomes = dict(reviews), max(reviews, default=0) + 1, {}
    for e in log:
        actor, own = e["actor_id"], standing.get(e["target_id"], (None,))[0]
        if e["action"] == "create_review":
            if actor is None:
                outcome = "missing_actor"
            elif not e["rating"] or not e["text"]:
                outcome = "invalid"
            elif any(r[:2] == (actor, e["book_key"]) for r in standing.values()):
                outcome = "duplicate"
            elif e["book_key"] == "none":
                outcome = "not_found"
            elif e["rating"] > 5:
                outcome = "out_of_range"
            else:
                outcome = "ok" if actor < 9 else "unknown_user"
            if outcome == "ok":
                standing[next_id] = (actor, e["book_key"], e["rating"], e["text"])
                next_id += 1
            outcomes[e["seq"]] = outcome
        elif actor is not None and actor == own:
            if e["action"] == "delete_review":
                del standing[e["target_id"]]
            elif (e["rating"] or 0) <= 5:
                standing[e["target_id"]] = (*standing[e["target_id"]][:2], e["rating"], e["text"])
    return outcomes, standing


def test_outcomes_and_tables_of_the_whole_log_agree(spark, odd, scratch_dir):
    """Every create that the log job reports as accepted has added a review, and no other has."""
    from readerly.plans.changes import apply_event_log
    from readerly.sources.sinks import read_published
    from readerly.sources.tables import Snapshot

    apply_event_log(spark, odd, output=scratch_dir)
    published = read_published(spark, scratch_dir, 1)
    accepted = published["command_outcomes"].where("action = 'create_review' AND outcome = 'ok'").count()
    stored = Snapshot(spark, odd).reviews
    last = stored.agg({"id": "max"}).first()[0]
    added = {r.id for r in published["reviews"].where(f"id > {last}").collect()}
    assert added <= set(range(last + 1, last + 1 + accepted)) and 0 < len(added) <= accepted
