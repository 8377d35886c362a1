"""Archives written and read back, with files cut into small splits. All pages are made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from scanfold.llm.warc import read_archives, write_archives
from scanfold.session import fresh_folder

SCHEMA = "page_id long, url string, html string, digest string, block string"
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


@pytest.fixture(params=["4000", "128m"])
def splits(spark, request):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def round_trip(spark, rows, files=3):
    path = fresh_folder(spark, "warc") + "/files"
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(files), path)
    return path


def expected(rows):
    first = {}
    for page, _, html, *_ in sorted(rows):
        first.setdefault(html or "", page)
    out = []
    for page, url, html, *_ in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] != page
        out.append((page, url, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    return sorted(out)


def found(df):
    return sorted((r.page_id, r.url, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in df.collect())


def test_round_trip(spark, splits):
    long = "é" * 70
    html = [None, "", "a", "a", long, long, long, "x" * 5_000, FAKE, "start " + 3 * FAKE + "end", "WARC/1.", "WARC/1.1\r\n\r\n", "\r\n\r\n" * 40, "Line\nby line\r\n"]
    rows = [(i, None if i == 3 else f"http://é.example/{i}", x, "x", "y") for i, x in enumerate(html)] + [(i, "http://a.example/", f"<p>{i}</p>" * 20, "", "") for i in range(20, 90)]
    path = round_trip(spark, rows)
    assert found(read_archives(spark, path)) == expected(rows)
    full = {r.page_id: bytes(r.payload).decode() for r in read_archives(spark, path, payload=True).where("record_type = 'response'").collect()}
    assert full == {page: html or "" for page, _, html, *_ in rows if page not in (5, 6)}


def test_repeated_and_missing_rows(spark):
    text = "b" * 200
    got = read_archives(spark, round_trip(spark, [(1, "http://u\r\nX: y", text, "", ""), (1, None, text, "", ""), (None, None, text, "", ""), (None, None, None, "", "")]))
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in got.collect()) == [
        (0, "response", 0, 0), (0, "revisit", 1, 200), (1, "response", 0, 200), (1, "response", 0, 200)]
    assert read_archives(spark, round_trip(spark, [])).count() == 0
