"""Archives written by Spark and read back, also by a plain reader, with made-up pages."""

import base64
import gzip
import hashlib
from collections import defaultdict
from pathlib import Path

from readerly.llm import warc

BREAK = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _pages():
    rows = [(i, f"http://a.example/{i}", f"<p>{i % 40}</p>", "x") for i in range(200)]
    rows += [(300 + i, "http://b.example/\r\nX: y", "<b>the same page</b>", None) for i in range(120)]
    rows += [(500, None, None, None), (501, "", "", None), (502, "u", BREAK, None), (503, "u", BREAK + " ", None), (504, "u", "ü日" * 100_000, None)]
    return rows + [(505, "twice", "equal", None)] * 2 + [(None, "no id", "equal", None)]


def test_pages_survive_the_archives(spark, scratch_dir):
    rows = _pages()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record_id string").repartition(4)
    warc.write_archives(warc.page_records(pages, "2026-01-02T03:04:05Z"), f"{scratch_dir}/archives")
    found = warc.read_archives(spark, f"{scratch_dir}/archives").collect()
    latest, count = {}, defaultdict(int)
    for page, _, html, _ in rows:
        latest[html or ""] = max(page or 0, latest.get(html or "", 0))
    assert len(found) == len(rows)
    for r in found:
        count[r.record_id] += 1
        page = None if r.record_id == "urn:page:none" else int(r.record_id.rpartition(":")[2])
        html = next(h or "" for p, _, h, _ in rows if p == page)
        assert r.payload_digest == _digest(html.encode()) and r.payload_bytes == len(html.encode())
        is_response = page is None or page == latest[html]
        assert r.record_type == ("response" if is_response else "revisit")
        assert r.payload == (html.encode() if is_response else None)
        assert r.refers_to == (None if is_response else f"urn:page:{latest[html]}")
    assert count["urn:page:505"] == 2


def test_archives_follow_the_format(spark, scratch_dir):
    """A reader that knows nothing of this library finds whole records, and small payloads are never revisits."""
    pages = spark.createDataFrame([(1, "u1", "long enough"), (2, "u2", "long enough"), (3, "u3", "hi"), (4, "u4", "hi")], "page_id long, url string, html string")
    warc.write_archives(warc.page_records(pages), f"{scratch_dir}/archives", least_bytes=5)
    types = {}
    for path in Path(scratch_dir, "archives").glob("part-*"):
        data = gzip.decompress(path.read_bytes())
        while data:
            head, _, data = data.partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert version == "WARC/1.1" and data[int(fields["Content-Length"]) :].startswith(b"\r\n\r\n")
            types[fields["WARC-Target-URI"]] = fields["WARC-Type"], fields.get("WARC-Refers-To")
            data = data[int(fields["Content-Length"]) + 4 :]
    assert types == {"u1": ("revisit", "<urn:page:2>"), "u2": ("response", None), "u3": ("response", None), "u4": ("response", None)}


def test_existing_archives_are_deduplicated(spark, scratch_dir):
    """Binary payloads stay as they are; a revisit without its response is kept as one."""
    rows = [("a", "2020", b"\xff\x00\r\n\r\n\xfe"), ("b", "2021", b"\xff\x00\r\n\r\n\xfe"), ("c", "2022", b"other"), ("d", "2019", None)]
    frame = spark.createDataFrame([(k, "u", d, p, _digest(p or b"gone"), len(p or b"gone")) for k, d, p in rows],
                                  "record_id string, uri string, date string, payload binary, payload_digest string, payload_bytes long")
    lines = frame.selectExpr("*", "if(payload IS NULL, 'revisit', 'response') AS record_type", "cast(NULL AS struct<record_id:string,uri:string,date:string>) AS original")
    lines.select(warc.record_text()).write.option("lineSep", warc.END_OF_RECORD).text(f"{scratch_dir}/old")
    warc.rewrite_archives(spark, f"{scratch_dir}/old", f"{scratch_dir}/new")
    found = {r.record_id: (r.record_type, r.refers_to, r.payload) for r in warc.read_archives(spark, f"{scratch_dir}/new").collect()}
    assert found == {"a": ("revisit", "b", None), "b": ("response", None, rows[1][2]), "c": ("response", None, b"other"), "d": ("revisit", None, None)}


def test_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.page_records(pages), f"{scratch_dir}/archives")
    assert warc.read_archives(spark, f"{scratch_dir}/archives").count() == 0
