"""Landed fetches from the external book catalogue.

Each row of ``catalog_docs`` is one HTTP fetch: a work, an author, a search
result page (keyed by the term as typed) or a subject listing (keyed by the
genre slug). Bodies are raw JSON and may be missing or truncated.

``current_documents`` keeps one document per (kind, key); the normalizers turn
the current usable documents into book rows. JSON is parsed once into Spark's
VARIANT type, which handles the one polymorphic field (a work's description is a
string or a ``{"type", "value"}`` object) without a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerly.functions.exprs import cover_url, or_default, strip_prefix

WORKS_PREFIX = "/works/"
AUTHORS_PREFIX = "/authors/"


def _is_number(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return F.coalesce(
        s.startswith("BIGINT") | s.startswith("INT") | s.startswith("SMALLINT") | s.startswith("TINYINT")
        | s.startswith("DECIMAL") | s.startswith("DOUBLE") | s.startswith("FLOAT"),
        F.lit(False),
    )


def json_number(v: Column, path: str) -> Column:
    """The value at ``path`` as bigint if it is a JSON number, else NULL."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(_is_number(node), F.try_variant_get(node, "$", "bigint"))


def json_string_list(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<string>")


def current_documents(catalog_docs: DataFrame) -> DataFrame:
    """One row per (kind, doc_key), keys compared exactly.

    A fetch is usable when its status is 200 and its body is a JSON object. The
    kept fetch is the latest usable one (by fetched_at, then fetch_id), status
    'ok'; without one, the latest fetch with status 'failed' (not 200) or
    'corrupt'. A single ``max_by`` aggregate picks it, so each key's fetches
    are reduced map-side before the shuffle."""
    # A body that parses as JSON and starts with '{' is a JSON object; this
    # avoids computing the whole document's variant schema.
    parsed = F.try_parse_json("body")
    is_object = parsed.isNotNull() & F.col("body").rlike(r"^[ \t\r\n]*\{")
    usable = (F.col("http_status") == 200) & F.coalesce(is_object, F.lit(False))
    f = catalog_docs.select(
        "kind", "doc_key", "fetch_id", "fetched_at", "http_status", "body", usable.alias("usable")
    )
    best = f.groupBy("kind", "doc_key").agg(
        F.max_by(
            F.struct("fetch_id", "fetched_at", "http_status", "body", "usable"),
            F.struct(F.col("usable").cast("int"), "fetched_at", "fetch_id"),
        ).alias("d")
    )
    return best.select(
        "kind",
        "doc_key",
        F.col("d.fetch_id").alias("fetch_id"),
        F.col("d.fetched_at").alias("fetched_at"),
        F.when(F.col("d.usable"), "ok").when(F.col("d.http_status") != 200, "failed").otherwise("corrupt").alias("status"),
        F.when(F.col("d.usable"), F.col("d.body")).alias("body"),
    )


CURRENT_DOCUMENTS_SQL = """
WITH f AS (
  SELECT *, coalesce(http_status = 200 AND json_valid(body)
                     AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS usable
  FROM catalog_docs
), r AS (
  SELECT *, row_number() OVER (PARTITION BY kind, doc_key
                               ORDER BY usable DESC, fetched_at DESC, fetch_id DESC) AS rn
  FROM f
)
SELECT kind, doc_key, fetch_id, fetched_at,
       CASE WHEN usable THEN 'ok' WHEN http_status <> 200 THEN 'failed' ELSE 'corrupt' END AS status,
       CASE WHEN usable THEN body END AS body
FROM r WHERE rn = 1
"""


def ok_documents(current: DataFrame, kind: str) -> DataFrame:
    """Current usable documents of one kind, with the body parsed once."""
    return current.where((F.col("kind") == kind) & (F.col("status") == "ok")).select(
        "doc_key", F.parse_json("body").alias("doc")
    )


def work_description(doc: Column) -> Column:
    """A work's description: the string itself (empty stays empty); an object's
    ``value`` (NULL if missing or empty); anything else NULL."""
    node = F.try_variant_get(doc, "$.description", "variant")
    kind = F.schema_of_variant(node)
    value = F.try_variant_get(node, "$.value", "string")
    return (
        F.when(kind == "STRING", F.try_variant_get(node, "$", "string"))
        .when(kind.startswith("OBJECT"), F.when(value != "", value))
    )


def normalize_works(current: DataFrame) -> DataFrame:
    """Book rows from current work documents, with the first author's name from
    its author document. A work whose first author key has no usable author
    document yields no row."""
    works = ok_documents(current, "work").select(
        F.col("doc_key").alias("book_key"),
        or_default(F.try_variant_get("doc", "$.title", "string"), "Untitled").alias("title"),
        F.when(
            F.try_variant_get("doc", "$.authors[0].author.key", "string").isNotNull(),
            strip_prefix(F.try_variant_get("doc", "$.authors[0].author.key", "string"), AUTHORS_PREFIX),
        ).alias("author_key"),
        cover_url(json_number(F.col("doc"), "$.covers[0]")).alias("cover_img"),
        F.coalesce(F.slice(json_string_list(F.col("doc"), "$.subjects"), 1, 4), F.array().cast("array<string>")).alias("genres"),
        work_description(F.col("doc")).alias("description"),
    )
    authors = ok_documents(current, "author").select(
        F.col("doc_key").alias("author_key"),
        or_default(F.try_variant_get("doc", "$.name", "string"), "Unknown Author").alias("author_name"),
    )
    joined = works.join(authors, "author_key", "left")
    return joined.where(F.col("author_key").isNull() | F.col("author_name").isNotNull()).select(
        "book_key",
        "title",
        F.coalesce("author_name", F.lit("Unknown Author")).alias("author"),
        "cover_img",
        "genres",
        "description",
    )


_OK_DOCS_SQL = CURRENT_DOCUMENTS_SQL.strip()

_DESCRIPTION_SQL = """
CASE json_type(body, '$.description')
  WHEN 'VARCHAR' THEN body ->> '$.description'
  WHEN 'OBJECT' THEN nullif(body ->> '$.description.value', '')
END"""

NORMALIZE_WORKS_SQL = f"""
WITH cur AS ({_OK_DOCS_SQL}),
w AS (
  SELECT doc_key AS book_key, body,
         CASE WHEN body ->> '$.authors[0].author.key' IS NULL THEN NULL
              WHEN starts_with(body ->> '$.authors[0].author.key', '/authors/')
                THEN substr(body ->> '$.authors[0].author.key', 10)
              ELSE body ->> '$.authors[0].author.key' END AS author_key
  FROM cur WHERE kind = 'work' AND status = 'ok'
),
a AS (
  SELECT doc_key AS author_key, coalesce(nullif(body ->> '$.name', ''), 'Unknown Author') AS author_name
  FROM cur WHERE kind = 'author' AND status = 'ok'
)
SELECT w.book_key,
       coalesce(nullif(w.body ->> '$.title', ''), 'Untitled') AS title,
       coalesce(a.author_name, 'Unknown Author') AS author,
       CASE WHEN json_type(w.body, '$.covers[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                 AND CAST(json_extract(w.body, '$.covers[0]') AS BIGINT) <> 0
            THEN 'https://covers.openlibrary.org/b/id/' || CAST(CAST(json_extract(w.body, '$.covers[0]') AS BIGINT) AS VARCHAR) || '-M.jpg'
       END AS cover_img,
       coalesce(CAST(json_extract(w.body, '$.subjects') AS VARCHAR[])[1:4], CAST([] AS VARCHAR[])) AS genres,
       {_DESCRIPTION_SQL.replace('body', 'w.body')} AS description
FROM w LEFT JOIN a ON a.author_key = w.author_key
WHERE w.author_key IS NULL OR a.author_name IS NOT NULL
"""


def normalize_search_hits(current: DataFrame, limit: int = 12) -> DataFrame:
    """Up to ``limit`` ranked hits per stored search term, each joined to its
    usable work document for genres and description; hits without one are
    dropped after the cut and keep their rank."""
    searches = ok_documents(current, "search").select(
        F.col("doc_key").alias("term"),
        F.posexplode(F.slice(F.try_variant_get("doc", "$.docs", "array<variant>"), 1, limit)).alias("pos", "hit"),
    )
    hits = searches.select(
        "term",
        (F.col("pos") + 1).cast("int").alias("hit_rank"),
        strip_prefix(F.try_variant_get("hit", "$.key", "string"), WORKS_PREFIX).alias("book_key"),
        F.try_variant_get("hit", "$.title", "string").alias("title"),
        or_default(F.try_variant_get("hit", "$.author_name[0]", "string"), "Unknown").alias("author"),
        cover_url(json_number(F.col("hit"), "$.cover_i")).alias("cover_img"),
    )
    works = ok_documents(current, "work").select(
        F.col("doc_key").alias("book_key"),
        F.coalesce(F.slice(json_string_list(F.col("doc"), "$.subjects"), 1, 3), F.array().cast("array<string>")).alias("genres"),
        work_description(F.col("doc")).alias("description"),
    )
    return hits.join(works, "book_key", "inner").select(
        "term", "hit_rank", "book_key", "title", "author", "cover_img", "genres", "description"
    )


NORMALIZE_SEARCH_HITS_SQL = f"""
WITH cur AS ({_OK_DOCS_SQL}),
s AS (
  SELECT doc_key AS term, i AS hit_rank, json_extract(body, '$.docs[' || (i - 1) || ']') AS hit
  FROM cur, range(1, 13) r(i)
  WHERE kind = 'search' AND status = 'ok' AND i <= coalesce(json_array_length(body, '$.docs'), 0)
),
h AS (
  SELECT term, hit_rank,
         CASE WHEN starts_with(hit ->> '$.key', '/works/') THEN substr(hit ->> '$.key', 8) ELSE hit ->> '$.key' END AS book_key,
         hit ->> '$.title' AS title,
         coalesce(nullif(hit ->> '$.author_name[0]', ''), 'Unknown') AS author,
         CASE WHEN json_type(hit, '$.cover_i') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   AND CAST(json_extract(hit, '$.cover_i') AS BIGINT) <> 0
              THEN 'https://covers.openlibrary.org/b/id/' || CAST(CAST(json_extract(hit, '$.cover_i') AS BIGINT) AS VARCHAR) || '-M.jpg'
         END AS cover_img
  FROM s
),
w AS (
  SELECT doc_key AS book_key,
         coalesce(CAST(json_extract(body, '$.subjects') AS VARCHAR[])[1:3], CAST([] AS VARCHAR[])) AS genres,
         {_DESCRIPTION_SQL} AS description
  FROM cur WHERE kind = 'work' AND status = 'ok'
)
SELECT h.term, CAST(h.hit_rank AS INTEGER) AS hit_rank, h.book_key, h.title, h.author, h.cover_img,
       w.genres, w.description
FROM h JOIN w ON w.book_key = h.book_key
"""


def normalize_subject_works(current: DataFrame) -> DataFrame:
    """Every listed work of every usable subject listing, as candidate rows
    for the recommender (source 'api', no rating, no reviews)."""
    listed = ok_documents(current, "subject").select(
        F.col("doc_key").alias("slug"),
        F.posexplode(F.try_variant_get("doc", "$.works", "array<variant>")).alias("pos", "w"),
    )
    return listed.select(
        "slug",
        (F.col("pos") + 1).cast("int").alias("listing_rank"),
        strip_prefix(F.try_variant_get("w", "$.key", "string"), WORKS_PREFIX).alias("book_key"),
        F.try_variant_get("w", "$.title", "string").alias("title"),
        or_default(F.try_variant_get("w", "$.authors[0].name", "string"), "Unknown Author").alias("author"),
        cover_url(json_number(F.col("w"), "$.cover_id")).alias("cover_img"),
        F.lit("api").alias("source"),
        F.lit(None).cast("double").alias("avg_rating"),
        F.lit(0).cast("bigint").alias("review_count"),
    )


NORMALIZE_SUBJECT_WORKS_SQL = f"""
WITH cur AS ({_OK_DOCS_SQL}),
s AS (
  SELECT doc_key AS slug, i AS listing_rank, json_extract(body, '$.works[' || (i - 1) || ']') AS w
  FROM cur, range(1, 100001) r(i)
  WHERE kind = 'subject' AND status = 'ok' AND i <= coalesce(json_array_length(body, '$.works'), 0)
)
SELECT slug, CAST(listing_rank AS INTEGER) AS listing_rank,
       CASE WHEN starts_with(w ->> '$.key', '/works/') THEN substr(w ->> '$.key', 8) ELSE w ->> '$.key' END AS book_key,
       w ->> '$.title' AS title,
       coalesce(nullif(w ->> '$.authors[0].name', ''), 'Unknown Author') AS author,
       CASE WHEN json_type(w, '$.cover_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                 AND CAST(json_extract(w, '$.cover_id') AS BIGINT) <> 0
            THEN 'https://covers.openlibrary.org/b/id/' || CAST(CAST(json_extract(w, '$.cover_id') AS BIGINT) AS VARCHAR) || '-M.jpg'
       END AS cover_img,
       'api' AS source, CAST(NULL AS DOUBLE) AS avg_rating, CAST(0 AS BIGINT) AS review_count
FROM s
"""
