"""Declared-rule validation of a snapshot, and cascading deletes of orphans.

The snapshot tables come from separate exports, so references can dangle and
rules the database would enforce can be broken. ``validate_snapshot`` reports
every breach of the declared schema: NOT NULL, length limits, CHECK values,
UNIQUE and primary keys, and foreign keys. ``cascade_delete_orphans`` treats
every referenced-but-absent parent as deleted and applies the declared
cascades.

Every check is a filter, an anti-join or a grouped count over the few columns it
needs, so each reads a pruned scan; duplicates are found with an aggregate
(partially combined before the shuffle) and joined back semi-wise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerly.functions.frames import spread

# Primary key columns of each table (pairs for the two like tables).
PRIMARY_KEYS = {
    "users": ("id",),
    "reviews": ("id",),
    "custom_books": ("id",),
    "reviewed_books": ("book_key",),
    "followers": ("id",),
    "comments": ("id",),
    "comment_likes": ("user_id", "comment_id"),
    "review_likes": ("user_id", "review_id"),
    "review_unlikes": ("id",),
    "notifications": ("id",),
}

NOT_NULL = {
    "users": ("id", "username", "email"),
    "reviews": ("id", "book_id", "book_source"),
    "custom_books": ("id", "book_key", "title", "author"),
    "reviewed_books": ("book_key", "title", "source"),
    "followers": ("id", "follower_id", "following_id"),
    "comments": ("id", "review_id", "user_id", "text"),
    "comment_likes": ("user_id", "comment_id"),
    "review_likes": ("user_id", "review_id"),
    "review_unlikes": ("id", "user_id", "review_id"),
    "notifications": ("id", "sender_id", "receiver_id", "type", "message"),
}

# (table, column, longest allowed length in code points)
LENGTHS = (("users", "username", 50), ("users", "email", 100))

# (table, column): allowed values
ALLOWED = (("reviews", "book_source", ("api", "custom")), ("reviewed_books", "source", ("api", "custom")))

# (table, column, lowest, highest)
RANGES = (("reviews", "rating", 0, 5),)

# Unique column sets besides the primary keys.
UNIQUE = (
    ("users", ("username",)),
    ("users", ("email",)),
    ("custom_books", ("book_key",)),
    ("followers", ("follower_id", "following_id")),
    ("review_unlikes", ("user_id", "review_id")),
)

# (child table, column, parent table, parent column)
FOREIGN_KEYS = (
    ("reviews", "user_id", "users", "id"),
    ("custom_books", "created_by", "users", "id"),
    ("followers", "follower_id", "users", "id"),
    ("followers", "following_id", "users", "id"),
    ("comments", "review_id", "reviews", "id"),
    ("comments", "user_id", "users", "id"),
    ("comment_likes", "user_id", "users", "id"),
    ("comment_likes", "comment_id", "comments", "id"),
    ("review_likes", "user_id", "users", "id"),
    ("review_likes", "review_id", "reviews", "id"),
    ("review_unlikes", "user_id", "users", "id"),
    ("review_unlikes", "review_id", "reviews", "id"),
    ("notifications", "sender_id", "users", "id"),
    ("notifications", "receiver_id", "users", "id"),
)


def row_key(table: str) -> F.Column:
    """The primary key as text, pair keys joined by ':'."""
    cols = [F.col(c).cast("string") for c in PRIMARY_KEYS[table]]
    return cols[0] if len(cols) == 1 else F.concat_ws(":", *cols)


def _report(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
        row_key(table).alias("row_key"),
    )


def _duplicates(df: DataFrame, rows: int, table: str, cols: tuple[str, ...], rule: str) -> DataFrame:
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    keyed = spread(df.where(present).select(*dict.fromkeys([*cols, *PRIMARY_KEYS[table]])), rows, *cols)
    dups = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
    return _report(keyed.join(dups, list(cols), "left_semi"), table, rule, ":".join(cols))


def _row_rule_breaches(df: DataFrame, table: str) -> DataFrame:
    """NOT NULL, length and CHECK breaches of one table in a single scan: each
    row yields the array of rules it breaks, exploded into report rows."""
    rules: list[tuple[str, str, F.Column]] = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL.get(table, ())]
    rules += [("length", c, F.length(c) > limit) for t, c, limit in LENGTHS if t == table]
    rules += [("check", c, F.col(c).isNotNull() & ~F.col(c).isin(list(allowed))) for t, c, allowed in ALLOWED if t == table]
    rules += [("check", c, (F.col(c) < lo) | (F.col(c) > hi)) for t, c, lo, hi in RANGES if t == table]
    hits = F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
        for rule, col, cond in rules
    ])
    breaches = df.select(row_key(table).alias("row_key"), F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("b"))
    return breaches.select(
        F.lit(table).alias("table_name"), F.col("b.rule").alias("rule"), F.col("b.column_name").alias("column_name"),
        "row_key",
    )


def validate_snapshot(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule, column, row key) breach with the number of
    identical reports; a clean snapshot gives no rows."""
    rows = {t: df.count() for t, df in tables.items()}
    parts: list[DataFrame] = [_row_rule_breaches(tables[t], t) for t in NOT_NULL]
    for table, cols in PRIMARY_KEYS.items():
        parts.append(_duplicates(tables[table], rows[table], table, cols, "unique"))
    for table, cols in UNIQUE:
        parts.append(_duplicates(tables[table], rows[table], table, cols, "unique"))
    for child, c, parent, pc in FOREIGN_KEYS:
        parents = tables[parent].select(F.col(pc).alias(c)).where(F.col(c).isNotNull())
        children = tables[child].where(F.col(c).isNotNull()).select(*dict.fromkeys([c, *PRIMARY_KEYS[child]]))
        most = max(rows[child], rows[parent])
        orphans = spread(children, most, c).join(spread(parents, most, c), c, "left_anti")
        parts.append(_report(orphans, child, "foreign_key", c))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.groupBy("table_name", "rule", "column_name", "row_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences")
    )


def _key_sql(table: str) -> str:
    cols = PRIMARY_KEYS[table]
    if len(cols) == 1:
        return f"CAST({cols[0]} AS VARCHAR)"
    return " || ':' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)


def _validate_sql() -> str:
    parts = []
    for table, cols in NOT_NULL.items():
        for c in cols:
            parts.append(f"SELECT '{table}', 'not_null', '{c}', {_key_sql(table)} FROM {table} WHERE {c} IS NULL")
    for table, c, limit in LENGTHS:
        parts.append(f"SELECT '{table}', 'length', '{c}', {_key_sql(table)} FROM {table} WHERE length({c}) > {limit}")
    for table, c, allowed in ALLOWED:
        vals = ", ".join(f"'{v}'" for v in allowed)
        parts.append(f"SELECT '{table}', 'check', '{c}', {_key_sql(table)} FROM {table} WHERE {c} IS NOT NULL AND {c} NOT IN ({vals})")
    for table, c, lo, hi in RANGES:
        parts.append(f"SELECT '{table}', 'check', '{c}', {_key_sql(table)} FROM {table} WHERE {c} < {lo} OR {c} > {hi}")
    for table, cols in list(PRIMARY_KEYS.items()) + list(UNIQUE):
        cl = ", ".join(cols)
        nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(
            f"SELECT '{table}', 'unique', '{':'.join(cols)}', {_key_sql(table)} FROM {table} "
            f"WHERE {nn} AND ({cl}) IN (SELECT ({cl}) FROM {table} WHERE {nn} GROUP BY {cl} HAVING count(*) > 1)"
        )
    for child, c, parent, pc in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}', 'foreign_key', '{c}', {_key_sql(child)} FROM {child} "
            f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {parent} WHERE {pc} IS NOT NULL)"
        )
    body = "\nUNION ALL\n".join(parts)
    return (
        "SELECT table_name, rule, column_name, row_key, CAST(count(*) AS BIGINT) AS occurrences FROM (\n"
        f"{body}\n) AS t(table_name, rule, column_name, row_key) GROUP BY ALL"
    )


VALIDATE_SNAPSHOT_SQL = _validate_sql()


def cascade_delete_orphans(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply the declared cascades for every absent parent.

    Returns the report (table_name, row_key, action) and the cleaned tables.
    NULL references never cascade; the metadata cache and notification targets
    carry no foreign key and are untouched."""
    users = tables["users"].select(F.col("id")).where(F.col("id").isNotNull()).distinct()

    def absent(df: DataFrame, c: str, parent_ids: DataFrame) -> DataFrame:
        return df.where(F.col(c).isNotNull()).join(parent_ids.withColumnRenamed("id", c), c, "left_anti")

    reviews = tables["reviews"]
    gone_reviews = absent(reviews, "user_id", users)
    kept_reviews = reviews.join(gone_reviews.select("id"), "id", "left_anti")
    review_ids = kept_reviews.select("id").distinct()
    comments = tables["comments"]
    gone_comments = absent(comments, "review_id", review_ids).unionByName(absent(comments, "user_id", users)).dropDuplicates(["id"])
    kept_comments = comments.join(gone_comments.select("id"), "id", "left_anti")
    comment_ids = kept_comments.select("id").distinct()

    def pair_gone(df: DataFrame, parent_col: str, parent_ids: DataFrame) -> DataFrame:
        return absent(df, parent_col, parent_ids).unionByName(absent(df, "user_id", users)).dropDuplicates()

    cl = tables["comment_likes"]
    gone_cl = pair_gone(cl, "comment_id", comment_ids)
    rl = tables["review_likes"]
    gone_rl = pair_gone(rl, "review_id", review_ids)
    ru = tables["review_unlikes"]
    gone_ru = absent(ru, "review_id", review_ids).unionByName(absent(ru, "user_id", users)).dropDuplicates(["id"])
    fo = tables["followers"]
    gone_fo = absent(fo, "follower_id", users).unionByName(absent(fo, "following_id", users)).dropDuplicates(["id"])
    no = tables["notifications"]
    gone_no = absent(no, "sender_id", users).unionByName(absent(no, "receiver_id", users)).dropDuplicates(["id"])
    cb = tables["custom_books"]
    nulled = absent(cb, "created_by", users)

    report = (
        _cascade_report(gone_reviews, "reviews", "delete")
        .unionByName(_cascade_report(gone_comments, "comments", "delete"))
        .unionByName(_cascade_report(gone_cl, "comment_likes", "delete"))
        .unionByName(_cascade_report(gone_rl, "review_likes", "delete"))
        .unionByName(_cascade_report(gone_ru, "review_unlikes", "delete"))
        .unionByName(_cascade_report(gone_fo, "followers", "delete"))
        .unionByName(_cascade_report(gone_no, "notifications", "delete"))
        .unionByName(_cascade_report(nulled, "custom_books", "set_null"))
    )
    nulled_ids = nulled.select("id").withColumn("__null", F.lit(True))
    cleaned = {
        "reviews": kept_reviews,
        "comments": kept_comments,
        "comment_likes": cl.join(gone_cl, ["user_id", "comment_id"], "left_anti"),
        "review_likes": rl.join(gone_rl, ["user_id", "review_id"], "left_anti"),
        "review_unlikes": ru.join(gone_ru.select("id"), "id", "left_anti"),
        "followers": fo.join(gone_fo.select("id"), "id", "left_anti"),
        "notifications": no.join(gone_no.select("id"), "id", "left_anti"),
        "custom_books": cb.join(nulled_ids, "id", "left").withColumn(
            "created_by", F.when(F.col("__null"), F.lit(None).cast("bigint")).otherwise(F.col("created_by"))
        ).drop("__null").select(*cb.columns),
    }
    return report.distinct(), cleaned


def _cascade_report(df: DataFrame, table: str, action: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), row_key(table).alias("row_key"), F.lit(action).alias("action"))


CASCADE_DELETE_ORPHANS_SQL = """
WITH gr AS (SELECT id FROM reviews WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)),
kr AS (SELECT id FROM reviews WHERE id NOT IN (SELECT id FROM gr)),
gc AS (SELECT id FROM comments WHERE (review_id IS NOT NULL AND review_id NOT IN (SELECT id FROM kr))
                                  OR (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users))),
kc AS (SELECT id FROM comments WHERE id NOT IN (SELECT id FROM gc))
SELECT DISTINCT * FROM (
  SELECT 'reviews' AS table_name, CAST(id AS VARCHAR) AS row_key, 'delete' AS action FROM gr
  UNION ALL SELECT 'comments', CAST(id AS VARCHAR), 'delete' FROM gc
  UNION ALL SELECT 'comment_likes', CAST(user_id AS VARCHAR) || ':' || CAST(comment_id AS VARCHAR), 'delete'
    FROM comment_likes WHERE (comment_id IS NOT NULL AND comment_id NOT IN (SELECT id FROM kc))
                          OR (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users))
  UNION ALL SELECT 'review_likes', CAST(user_id AS VARCHAR) || ':' || CAST(review_id AS VARCHAR), 'delete'
    FROM review_likes WHERE (review_id IS NOT NULL AND review_id NOT IN (SELECT id FROM kr))
                         OR (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users))
  UNION ALL SELECT 'review_unlikes', CAST(id AS VARCHAR), 'delete'
    FROM review_unlikes WHERE (review_id IS NOT NULL AND review_id NOT IN (SELECT id FROM kr))
                           OR (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users))
  UNION ALL SELECT 'followers', CAST(id AS VARCHAR), 'delete'
    FROM followers WHERE (follower_id IS NOT NULL AND follower_id NOT IN (SELECT id FROM users))
                      OR (following_id IS NOT NULL AND following_id NOT IN (SELECT id FROM users))
  UNION ALL SELECT 'notifications', CAST(id AS VARCHAR), 'delete'
    FROM notifications WHERE (sender_id IS NOT NULL AND sender_id NOT IN (SELECT id FROM users))
                          OR (receiver_id IS NOT NULL AND receiver_id NOT IN (SELECT id FROM users))
  UNION ALL SELECT 'custom_books', CAST(id AS VARCHAR), 'set_null'
    FROM custom_books WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT id FROM users)
)
"""
