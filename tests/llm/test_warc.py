"""Archives and their index, by an exact round trip."""

from __future__ import annotations

import base64
import hashlib

from tokendesk.llm import warc

PAGES = "page_id long, url string, html string, payload string"


def test_round_trip_of_odd_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 3)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 400)
    rows = [
        (5, "http://www.a.example/x?q=1", "<p>é</p>\r\n\r\nbody", "x"), (2, "HTTPS://A.example:8/x y#f", "<p>é</p>\r\n\r\nbody", None),
        (3, None, None, None), (9, "", "", None), (7, "no url at all\n", "x" * 100_000, None), (7, "no url at all\n", "x" * 100_000, None),
        *[(100 + i, "http://hot.example/same", f"page {i % 9}", None) for i in range(40)],
    ]
    got = warc.archive_round_trip(spark.createDataFrame(rows, PAGES).repartition(3), f"file://{tmp_path}/warc").collect()
    first: dict = {}
    for page_id, _, html, _ in rows:
        first[html or ""] = min(first.get(html or "", page_id), page_id)
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    expected = [
        (i, len((html or "").encode()), digest(html), "response" if first[html or ""] == i else "revisit", None if first[html or ""] == i else first[html or ""])
        for i, _, html, _ in rows
    ]
    assert sorted(map(str, expected)) == sorted(str(tuple(row)[:5]) for row in got)
    assert {row["payload"].decode() for row in got if row["payload"] is not None} == {html or "" for _, _, html, _ in rows}
    assert warc.archive_round_trip(spark.createDataFrame([], PAGES), f"file://{tmp_path}/none").count() == 0


def test_lookup_reads_only_the_asked_captures(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 4)
    folder = f"file://{tmp_path}/warc"
    pages = spark.createDataFrame([(i, f"http://s{i % 5}.example/{i % 20}", f"{i}", None) for i in range(100)], PAGES)
    captures = warc.write_archives(pages, folder)
    index = warc.write_index(captures, folder)
    keys = spark.createDataFrame([("example,s3)/13",), ("example,s9)/0",), ("",)], "url_key string")
    assert sorted(row["page_id"] for row in warc.look_up(keys, index, folder).collect()) == [13, 33, 53, 73, 93]
