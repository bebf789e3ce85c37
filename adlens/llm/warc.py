"""Web archives: writing pages as WARC records and reading the records back.

Each record is a gzip member of its own, so a reader can start at any of them. Pages with
equal payloads are stored once; the others become revisit records that refer to it. Files
go to a folder that all executors share, through the file system its address names.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.sinks.tables import staged

CHUNK = 1 << 16
ROWS = 10_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:page:"


class Record(NamedTuple):
    """The fields of a WARC record and of the HTTP header in it, if it has one, names in lower case,
    and the length and SHA-1 of the payload that it holds."""

    fields: dict[str, str]
    http: dict[str, str]
    length: int
    digest: str


def _file_system(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", address)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))  # Hadoop's names for S3


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _header(first: str, fields: dict[str, str | None]) -> bytes:
    """Header lines without null fields. Control characters in values would break lines, so they are escaped."""
    lines = [f"{k}: {re.sub('[\x00-\x1f\x7f]', lambda m: f'%{ord(m[0]):02X}', v)}" for k, v in fields.items() if v is not None]
    return "\r\n".join([first, *lines, "", ""]).encode()


def page_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One page as a gzip member: a response, or a revisit if the payload is stored with ``refers_to``.

    A page without an ID gets a record ID of its own that names no page."""
    record = f"urn:uuid:{uuid.uuid4()}" if page_id is None else RECORD + page_id
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=UTF-8", "Content-Length": str(len(payload))})
    block = http if refers_to is not None else http + payload
    warc = _header("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record}>",
        "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": "sha1:" + _base32(hashlib.sha1(payload).digest()),
        "WARC-Refers-To": None if refers_to is None else f"<{RECORD}{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))})
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(warc + block + b"\r\n\r\n") + packer.flush()


class _Members:
    """Decompressed bytes of a file of gzip members, a chunk at a time and one member after the other."""

    def __init__(self, file: BinaryIO):
        self.file, self.packed, self.ready, self.member = file, b"", b"", None

    def begin(self) -> bool:
        """Goes on to the next member; False at the end of the file."""
        self.packed = self.packed or self.file.read(CHUNK)
        self.member, self.ready = zlib.decompressobj(31), b""
        return bool(self.packed)

    def more(self) -> bool:
        """Decompresses another chunk; False at the end of the member."""
        while not self.member.eof:
            self.packed = self.packed or self.file.read(CHUNK)
            if not self.packed:
                raise ValueError("the archive ends within a record")
            found = self.member.decompress(self.packed, CHUNK)
            self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if found:
                self.ready += found
                return True
        return False

    def header(self) -> tuple[dict[str, str], int]:
        """The fields up to the next empty line, and how many bytes they took."""
        while b"\r\n\r\n" not in self.ready:
            if not self.more():
                raise ValueError("a record has no complete header")
        head, self.ready = self.ready.split(b"\r\n\r\n", 1)
        lines = [line.partition(":") for line in head.decode().split("\r\n")[1:]]
        return {k.lower(): v.strip() for k, _, v in lines}, len(head) + 4

    def take(self, length: int) -> Iterator[bytes]:
        while length:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            part, self.ready = self.ready[:length], self.ready[length:]
            length -= len(part)
            yield part


def read_records(file: BinaryIO) -> Iterator[Record]:
    """All records of an archive in order. Raises ValueError where framing or digest is wrong."""
    members = _Members(file)
    while members.begin():
        fields, _ = members.header()
        # Only some records hold an HTTP message: one that describes the archive, for example, does not.
        http, used = members.header() if fields.get("content-type", "").startswith("application/http") else ({}, 0)
        length, sha1 = int(fields["content-length"]) - used, hashlib.sha1()
        if length < 0:
            raise ValueError("an HTTP header goes on after its record's Content-Length")
        for part in members.take(length):
            sha1.update(part)
        if b"".join(members.take(4)) != b"\r\n\r\n" or members.ready or members.more():
            raise ValueError("a record goes on after its Content-Length")
        digest = _base32(sha1.digest())
        stated = fields.get("warc-payload-digest", "")
        if fields["warc-type"] == "response" and stated.startswith("sha1:") and stated != f"sha1:{digest}":
            raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
        yield Record(fields, http, length, digest)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes ``(page_id, url, html)`` to archives in ``folder`` and returns their paths, ``(path, records)``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest ID is a
    response and the others revisit it. A null payload counts as an empty one. Rows with the
    same ID and payload are all responses or all revisits; those without an ID are responses. A file left by a task that failed
    is in no returned path."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("string").alias("page"), "page_id", "url", html.alias("html"),
                        F.sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    # Grouping by one column more than the join uses makes Spark deal both sides anew, so it can split a hot payload.
    firsts = (rows.where(F.col("size") >= least_bytes).groupBy("digest", "size")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
              .select("digest", F.col("first")))
    refers = F.when(F.col("page_id") != F.col("first"), F.col("first").cast("string"))
    dealt = rows.join(firsts, "digest", "left").select("page", "url", "html", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, at = _file_system(folder)
        system.create_dir(at, recursive=True)
        name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{at}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, payload, refers_to in zip(*batch.columns):
                    out.write(page_record(page.as_py(), url.as_py(), payload.as_py(), refers_to.as_py(), date))
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return staged(dealt.mapInArrow(run, "path string, records bigint"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """A row for each record of the archives at ``path``, of any type.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also for revisits that state
    them. ``page`` is null for records that ``write_archives`` did not write for a page with an ID."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, at = _file_system(path)
                rows = []
                with system.open_input_stream(at, compression=None) as file:
                    for record in read_records(file):
                        fields = record.fields
                        revisit = fields["warc-type"] == "revisit"
                        known = lambda key: (name := fields.get(key, "").strip("<>")).startswith(RECORD) and name.removeprefix(RECORD) or None
                        rows.append({
                            "page": known("warc-record-id"), "url": fields.get("warc-target-uri"),
                            "payload_bytes": int(record.http.get("content-length", 0)) if revisit else record.length, "record_type": fields["warc-type"],
                            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else record.digest,
                            "refers_to": known("warc-refers-to")})
                        if len(rows) == ROWS:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    # A row per file: each gets a task of its own, as far as there are tasks.
    return archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism * 4).mapInArrow(
        run, "page string, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to string")
