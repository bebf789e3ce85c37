"""Web archives: what is written comes back, and damage is noticed."""

import base64
import gzip
import hashlib
import io

import pytest

from adlens.llm.warc import page_record, read_archives, read_records, write_archives
from adlens.session import work_path


def test_pages_come_back_with_digests_and_revisits(spark):
    pages = [(5, "http://a/", "<p>same</p>"), (2, "http://b/", "<p>same</p>"), (9, None, "<p>same</p>"), (1, "http://c/\r\nX: y", "ü" * 300_000),
             (3, "http://d/", None), (4, "http://e/", ""), (6, "", "\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    rows = {int(r["page"]): r for r in read_archives(write_archives(table, work_path(spark, "warc-test"))).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        assert rows[page]["payload_bytes"] == len(payload)
        assert rows[page]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {p: r["refers_to"] for p, r in rows.items()} == {1: None, 2: None, 3: None, 4: "3", 5: "2", 6: None, 9: "2"}
    assert {p for p, r in rows.items() if r["record_type"] == "revisit"} == {4, 5, 9}
    few = read_archives(write_archives(table, work_path(spark, "warc-test"), least_bytes=12))
    assert few.where("record_type = 'revisit'").count() == 0
    assert read_archives(write_archives(table.limit(0), work_path(spark, "warc-test"))).count() == 0


def test_damaged_records_raise():
    whole = page_record("1", "http://a/", b"payload", None, "2020-01-01T00:00:00Z")
    assert [r.length for r in read_records(io.BytesIO(whole + whole))] == [7, 7]
    plain = gzip.decompress(whole)
    for wrong in (plain.replace(b"payload", b"paxload"), plain[:-6], plain + b"x"):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(gzip.compress(wrong))))
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(whole[:-20])))


def member(kind, content_type, block, **fields):
    lines = [f"WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1>", f"Content-Length: {len(block)}",
             *([f"Content-Type: {content_type}"] if content_type else []), *(f"{k.replace('_', '-')}: {v}" for k, v in fields.items())]
    return gzip.compress("\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n")


def test_archives_from_elsewhere(spark, tmp_path):
    """An archive as crawlers write it, made up for the test: most of its records hold no web page."""
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hello</p>"
    records = [("warcinfo", "application/warc-fields", b"software: x\r\n"), ("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n"),
               ("response", "application/http; msgtype=response", page), ("metadata", None, b""), ("resource", "text/plain", b"a\r\n\r\nb")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(member(*r) for r in records))
    got = read_archives(spark.createDataFrame([(f"file://{tmp_path}/a.warc.gz",)], "path string")).collect()
    assert [(r["record_type"], r["payload_bytes"], r["page"]) for r in got] == [
        ("warcinfo", 13, None), ("request", 0, None), ("response", 12, None), ("metadata", 0, None), ("resource", 6, None)]
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(gzip.compress(gzip.decompress(member(*records[2])).replace(b"Length: 42", b"Length: 12")))))


def test_pages_without_an_id(spark):
    table = spark.createDataFrame([(None, "u", "x"), (None, "v", "x"), (4, "w", "x")], "page_id bigint, url string, html string")
    rows = read_archives(write_archives(table, work_path(spark, "warc-test"))).collect()
    assert sorted((r["url"], r["page"], r["record_type"]) for r in rows) == [("u", None, "response"), ("v", None, "response"), ("w", "4", "response")]
