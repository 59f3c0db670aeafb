"""Read jobs against DuckDB reference SQL over the same Parquet tables, on the
sample snapshot and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from readerly.operators import books
from readerly.sources import events


def test_documents_may_start_with_white_space(spark):
    from readerly.sources.catalog import current_documents

    rows = [("work", "A", 1, 200, '\n\t {"key": "A"}'), ("work", "B", 2, 200, "\n[1]"), ("work", "C", 3, 200, "{")]
    docs = spark.createDataFrame(rows, "kind string, doc_key string, fetch_id long, http_status int, body string")
    docs = docs.selectExpr("*", "timestamp'2026-01-01' AS fetched_at")
    assert {r.doc_key: r.status for r in current_documents(docs).collect()} == {"A": "ok", "B": "corrupt", "C": "corrupt"}
