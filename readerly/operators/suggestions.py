"""Book suggestions from users to the admins, and their deletion.

Suggestions start empty for a log. A suggestion is accepted when its actor is
a known user and it has a title and an author; accepted suggestions are
numbered 1, 2, ... in seq order. A deletion is admin-only (judged on the users
snapshot) and is accepted for the first authorized delete of a suggestion that
exists at its seq; any other is 'not_found'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerly.functions.exprs import newest_first
from readerly.functions.ranking import keyed_positions
from readerly.operators.users import authorize
from readerly.sources.events import commands
from readerly.sources.sinks import max_id, serial_ids


def _suggested(events: DataFrame, users: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Suggest commands with their outcome and id; ids go on from the one-row frame ``start``, or from 0."""
    sugg = commands(events, ["suggest_book"]).select("seq", "ts", "action", "actor_id", "title", "author")
    known = users.select(F.col("id").alias("actor_id")).distinct().withColumn("known", F.lit(True))
    s = sugg.join(known, "actor_id", "left")

    def blank(c: str) -> F.Column:
        return F.col(c).isNull() | (F.col(c) == "")

    outcome = (
        F.when(F.col("actor_id").isNull(), "missing_actor")
        .when(blank("title") | blank("author"), "invalid")
        .when(F.col("known").isNull(), "not_found")
        .otherwise("ok")
    )
    s = s.withColumn("outcome", outcome)
    if start is None:
        start = s.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("start"))
    ids = serial_ids(s.where(F.col("outcome") == "ok"), start, ["seq"]).select("seq", F.col("id").alias("suggestion_id"))
    return s.join(ids, "seq", "left")


def _deletes(events: DataFrame, users: DataFrame, suggested: DataFrame) -> DataFrame:
    dels = commands(events, ["delete_suggestion"]).select(
        "seq", "ts", "action", "actor_id", F.col("target_id").alias("suggestion_id")
    )
    d = authorize(dels, users).withColumnRenamed("outcome", "auth")
    born = suggested.where(F.col("suggestion_id").isNotNull()).select(
        "suggestion_id", F.col("seq").alias("born_seq"), "title", "author"
    )
    d = d.join(born, "suggestion_id", "left")
    valid = (F.col("auth") == "ok") & F.col("born_seq").isNotNull() & (F.col("born_seq") < F.col("seq"))
    first = d.where(valid).groupBy("suggestion_id").agg(F.min("seq").alias("first_seq"))
    d = d.join(first, "suggestion_id", "left")
    outcome = (
        F.when(F.col("auth") != "ok", F.col("auth"))
        .when(valid & (F.col("seq") == F.col("first_seq")), "ok")
        .otherwise("not_found")
    )
    return d.withColumn("outcome", outcome)


def apply_suggestions(events: DataFrame, users: DataFrame) -> DataFrame:
    """One row per suggest or delete command with its outcome and, when
    accepted, the suggestion's id, title and author."""
    s = _suggested(events, users)
    d = _deletes(events, users, s)
    ok = F.col("outcome") == "ok"

    def cols(df: DataFrame) -> DataFrame:
        return df.select(
            "seq", "action", "outcome",
            F.when(ok, F.col("suggestion_id")).alias("suggestion_id"),
            F.when(ok, F.col("title")).alias("title"),
            F.when(ok, F.col("author")).alias("author"),
        )

    return cols(s).unionByName(cols(d))


def standing_suggestions(events: DataFrame, users: DataFrame) -> DataFrame:
    s = _suggested(events, users).where(F.col("outcome") == "ok")
    gone = _deletes(events, users, s).where(F.col("outcome") == "ok").select("suggestion_id")
    return s.join(gone, "suggestion_id", "left_anti").select(
        F.col("suggestion_id").alias("id"), "title", "author", F.col("actor_id").alias("recommended_by"),
        F.col("ts").alias("created_at"),
    )


def book_suggestions(events: DataFrame, users: DataFrame) -> DataFrame:
    """The suggestions standing after the log, newest first, with the
    suggester's name and image."""
    standing = standing_suggestions(events, users)
    names = users.select(F.col("id").alias("recommended_by"), "username", "profile_img")
    numbered = keyed_positions(standing, [], newest_first("created_at", "id"))
    return numbered.join(names, "recommended_by", "left").select(
        "position", "id", "title", "author", "recommended_by", "created_at", "username", "profile_img"
    )


def suggestion_outcomes(events: DataFrame, users: DataFrame, stored: DataFrame) -> DataFrame:
    """``seq, action, outcome`` of suggest and delete commands on top of the stored suggestions."""
    suggested = _suggested(events, users, max_id(stored))
    before = stored.select(F.col("id").alias("suggestion_id"), F.lit(-1).cast("bigint").alias("seq"), "title", "author")
    deleted = _deletes(events, users, before.unionByName(suggested.select(*before.columns)))
    return suggested.select("seq", "action", "outcome").unionByName(deleted.select("seq", "action", "outcome"))


def merge_suggestions_snapshot(events: DataFrame, users: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored suggestions after the log: accepted ones added, with ids after
    the largest stored one, and those an admin deleted later removed."""
    added = _suggested(events, users, max_id(stored)).where(F.col("outcome") == "ok").select(
        F.col("suggestion_id").alias("id"), "title", "author", F.col("actor_id").alias("recommended_by"),
        F.col("ts").cast("timestamp_ntz").alias("created_at"), F.col("seq").alias("born_seq"),
    )
    rows = stored.select(*[c for c in added.columns if c != "born_seq"], F.lit(None).cast("bigint").alias("born_seq"))
    deletes = commands(events, ["delete_suggestion"]).select("seq", "actor_id", F.col("target_id").alias("id"))
    last = authorize(deletes, users).where(F.col("outcome") == "ok").groupBy("id").agg(F.max("seq").alias("deleted_seq"))
    # A stored suggestion has no seq: any deletion comes after it.
    stands = F.col("deleted_seq").isNull() | F.coalesce(F.col("born_seq") > F.col("deleted_seq"), F.lit(False))
    return rows.unionByName(added).join(last, "id", "left").where(stands).drop("born_seq", "deleted_seq")


MERGE_SUGGESTIONS_SNAPSHOT_SQL = """
WITH e AS (SELECT DISTINCT seq, ts, action, actor_id, target_id, title, author FROM app_events),
rows AS (
  SELECT *, -1 AS born FROM recommended_books
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM recommended_books) + row_number() OVER (ORDER BY seq),
         title, author, actor_id, CAST(ts AS TIMESTAMP), seq
  FROM e WHERE action = 'suggest_book' AND title <> '' AND author <> '' AND actor_id IN (SELECT id FROM users)
)
SELECT id, title, author, recommended_by, created_at FROM rows
WHERE NOT EXISTS (
  SELECT 1 FROM e WHERE action = 'delete_suggestion' AND target_id = rows.id AND seq > rows.born
                    AND actor_id IN (SELECT id FROM users WHERE is_admin)
)
"""


_SUGGESTION_STEPS_SQL = """
e AS (
  SELECT DISTINCT seq, ts, action, actor_id, target_id, title, author FROM app_events
  WHERE action IN ('suggest_book', 'delete_suggestion')
),
s AS (
  SELECT e.*, CASE WHEN actor_id IS NULL THEN 'missing_actor'
                   WHEN title IS NULL OR title = '' OR author IS NULL OR author = '' THEN 'invalid'
                   WHEN actor_id NOT IN (SELECT id FROM users) THEN 'not_found' ELSE 'ok' END AS outcome
  FROM e WHERE action = 'suggest_book'
),
ids AS (SELECT seq, row_number() OVER (ORDER BY seq) AS sid FROM s WHERE outcome = 'ok'),
born AS (SELECT s.seq AS born_seq, s.ts, s.actor_id, ids.sid, s.title, s.author FROM s JOIN ids USING (seq)),
d AS (
  SELECT e.seq, e.action, e.target_id,
         CASE WHEN e.actor_id IS NULL THEN 'missing_actor' WHEN u.id IS NULL THEN 'not_found'
              WHEN NOT coalesce(u.is_admin, false) THEN 'forbidden' ELSE 'ok' END AS auth
  FROM e LEFT JOIN users u ON u.id = e.actor_id WHERE e.action = 'delete_suggestion'
),
dv AS (
  SELECT d.*, b.title, b.author, (d.auth = 'ok' AND b.born_seq IS NOT NULL AND b.born_seq < d.seq) AS valid
  FROM d LEFT JOIN born b ON b.sid = d.target_id
),
firsts AS (SELECT target_id, min(seq) AS first_seq FROM dv WHERE valid GROUP BY target_id),
dels AS (
  SELECT dv.*, CASE WHEN dv.auth <> 'ok' THEN dv.auth WHEN dv.valid AND dv.seq = f.first_seq THEN 'ok'
                    ELSE 'not_found' END AS outcome
  FROM dv LEFT JOIN firsts f USING (target_id)
)"""

APPLY_SUGGESTIONS_SQL = f"""
WITH {_SUGGESTION_STEPS_SQL}
SELECT s.seq, s.action, s.outcome, CASE WHEN s.outcome = 'ok' THEN ids.sid END AS suggestion_id,
       CASE WHEN s.outcome = 'ok' THEN s.title END AS title, CASE WHEN s.outcome = 'ok' THEN s.author END AS author
FROM s LEFT JOIN ids USING (seq)
UNION ALL
SELECT seq, action, outcome, CASE WHEN outcome = 'ok' THEN target_id END,
       CASE WHEN outcome = 'ok' THEN title END, CASE WHEN outcome = 'ok' THEN author END
FROM dels
"""

BOOK_SUGGESTIONS_SQL = f"""
WITH {_SUGGESTION_STEPS_SQL},
standing AS (SELECT * FROM born WHERE sid NOT IN (SELECT target_id FROM dels WHERE outcome = 'ok'))
SELECT CAST(row_number() OVER (ORDER BY st.ts DESC NULLS FIRST, st.sid DESC) AS INTEGER) AS position,
       st.sid AS id, st.title, st.author, st.actor_id AS recommended_by, st.ts AS created_at,
       u.username, u.profile_img
FROM standing st LEFT JOIN users u ON u.id = st.actor_id
"""
