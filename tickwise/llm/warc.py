"""WARC archives with a two-level capture index.

Pages are written as WARC/1.1 records, each its own gzip member, into archives
of a bounded size in the shared folder.  Of pages with equal payloads the one
with the largest id is stored as a ``response``; the others are ``revisit``
records that name it and carry no payload.

The index has two levels.  Captures are sorted by reversed-host URL key
(``com,example)/path``) and cut into compressed blocks; a sparse directory
keeps the first key of every block.  A lookup searches the directory, then the
block, and reads just the bytes of the records it found.

Files are written through ``pyarrow.fs``, so the folder may be a URL of any
store it knows.  Every attempt of a task writes files of its own name, and the
stored manifest lists only those of attempts that ended, so a lost executor
leaves no half-written archive in use.

A missing page is stored with an empty payload, a missing URL as the key
``-``.  Repeated rows are separate captures.  Host names that hold a large
share of the pages are split over blocks like any other keys.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import posixpath
import re
import uuid
import zlib
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import new_folder, open_store, stored

ARCHIVE_BYTES = 256 * 1024 * 1024
BLOCK_CAPTURES = 3000
DATE = "2024-01-01T00:00:00Z"

BATCH_BYTES = 16 * 1024 * 1024
OPEN_FILES = 64

TEXT, LONG, BYTES = pa.string(), pa.int64(), pa.binary()
CAPTURE_TYPES = {"urlkey": TEXT, "page_id": LONG, "archive": TEXT, "at": LONG, "size": LONG}
BLOCK_TYPES = {"first": TEXT, "file": TEXT, "at": LONG, "size": LONG}
PLACE_TYPES = {"file": TEXT, "at": LONG, "size": LONG, "urlkey": TEXT}
RECORD_TYPES = {
    "page_id": LONG, "url": TEXT, "payload_bytes": LONG, "payload_digest": TEXT, "record_type": TEXT, "refers_to": LONG,
    "payload": BYTES,
}


def _schema(types: dict) -> str:
    return ", ".join(f"{name} {({TEXT: 'string', LONG: 'long', BYTES: 'binary'})[kind]}" for name, kind in types.items())


CAPTURE, BLOCK, PLACE, RECORD = map(_schema, (CAPTURE_TYPES, BLOCK_TYPES, PLACE_TYPES, RECORD_TYPES))


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that a domain's pages sort together.

    White space is escaped, as it ends the key in a line of the index.
    """
    return re.sub(r"\s", lambda m: quote(m[0]), _reversed(url)) if url else "-"


def _reversed(url: str) -> str:
    try:
        parts = urlsplit(url if "//" in url else f"//{url}")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def digest(payload: bytes) -> str:
    """Base 32 SHA-1, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, name: str, refers_to: int | None) -> bytes:
    """One gzip member holding one record.

    The HTTP header keeps the payload's length, so a revisit still tells it.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha1:{name}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 3, mtime=0)


def parse(member: bytes) -> dict:
    """Read a record back.  The payload of a response is measured, that of a revisit is as its headers say."""
    data = zlib.decompress(member, wbits=31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">"))
    found = {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"]}
    if fields["WARC-Type"] == "response":
        return found | {"payload_bytes": len(payload), "payload_digest": digest(payload), "refers_to": None, "payload": payload}
    length = next(int(x[16:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    return found | {
        "payload_bytes": length,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": number("WARC-Refers-To"),
        "payload": None,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages of (page_id, url, html) to archives under ``folder``; one row per capture."""

    def write(batches):
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                captures = []
                for row in batch.to_pylist():
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(posixpath.join(path, name), compression=None)
                    refers = row["kept_id"] if row["kept_id"] != row["page_id"] else None
                    payload = (row["html"] or "").encode()
                    member = record(row["page_id"], row["url"], payload, digest(payload), refers)
                    out.write(member)
                    captures.append((url_key(row["url"]), row["page_id"], name, at, len(member)))
                    at += len(member)
                yield _batch(captures, CAPTURE_TYPES)
        finally:
            if out is not None:
                out.close()

    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("hash")
    )
    # Ids and hashes alone decide who is kept, so a large group of copies moves few bytes.
    named = pages.select("page_id", "hash").distinct()
    kept = named.join(named.groupBy("hash").agg(F.max("page_id").alias("kept_id")), "hash")
    return pages.join(kept, ["page_id", "hash"]).select("page_id", "url", "html", "kept_id").mapInArrow(write, CAPTURE)


def _batch(rows: list[tuple], types: dict) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, types.values())], names=list(types))


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the captures, sorted by URL key, as compressed blocks; returns the directory, one row per block."""

    def write(batches):
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name, at, lines = f"{uuid.uuid4().hex}.cdx.gz", 0, []
        with store.open_output_stream(posixpath.join(path, name), compression=None) as out:

            def block():
                nonlocal at
                member = gzip.compress("\n".join(" ".join([x["urlkey"], json.dumps(x)]) for x in lines).encode(), 6, mtime=0)
                out.write(member)
                at += len(member)
                return _batch([(lines[0]["urlkey"], name, at - len(member), len(member))], BLOCK_TYPES)

            for batch in batches:
                for capture in batch.to_pylist():
                    lines.append(capture)
                    if len(lines) == BLOCK_CAPTURES:
                        yield block()
                        lines.clear()
            if lines:
                yield block()

    return captures.repartitionByRange("urlkey", "page_id").sortWithinPartitions("urlkey", "page_id").mapInArrow(write, BLOCK)


class Archive:
    """Pages stored as WARC files with their index, all under one folder.

    ``directory`` is the folder of the stored block directory.  It has one row
    for every BLOCK_CAPTURES captures, which is what a lookup task loads.
    """

    def __init__(self, spark: SparkSession, folder: str, directory: str):
        self.spark, self.folder, self.directory = spark, folder, directory

    @classmethod
    def write(cls, pages: DataFrame, folder: str) -> Archive:
        captures = stored(write_archives(pages, folder), "captures")
        directory = f"{folder}/directory"
        write_index(captures, folder).write.parquet(directory)
        return cls(pages.sparkSession, folder, directory)

    def lookup(self, urls: DataFrame) -> DataFrame:
        """All records of the URLs in the column ``url``, read back from the archives."""
        folder, directory = self.folder, self.directory

        def search(batches):
            """The blocks in which each key may lie."""
            store, path = open_store(directory)
            blocks = sorted(dataset.dataset(path, filesystem=store, format="parquet").to_table().to_pylist(), key=lambda b: b["first"])
            firsts = [b["first"] for b in blocks]
            for batch in batches:
                keys = {url_key(u) for u in batch.column("url").to_pylist()}
                yield _batch(
                    [
                        (b["file"], b["at"], b["size"], key)
                        for key in keys
                        for b in blocks[max(0, bisect.bisect_left(firsts, key) - 1) : bisect.bisect_right(firsts, key)]
                    ],
                    PLACE_TYPES,
                )

        def read(batches):
            """Records of the wanted keys, block by block; rows come sorted by block."""
            store, path = open_store(folder)
            current, lines, files = None, {}, {}
            for batch in batches:
                records, held = [], 0
                for row in batch.to_pylist():
                    if current != (row["file"], row["at"]):
                        current, lines = (row["file"], row["at"]), {}
                        with store.open_input_file(posixpath.join(path, row["file"])) as index:
                            text = zlib.decompress(index.read_at(row["size"], row["at"]), wbits=31).decode()
                        for line in text.split("\n"):
                            capture = json.loads(line[line.index(" {") + 1 :])
                            lines.setdefault(capture["urlkey"], []).append(capture)
                    for capture in lines.get(row["urlkey"], ()):
                        name = capture["archive"]
                        if name not in files:
                            if len(files) >= OPEN_FILES:
                                files.pop(next(iter(files))).close()
                            files[name] = store.open_input_file(posixpath.join(path, name))
                        found = parse(files[name].read_at(capture["size"], capture["at"]))
                        records.append(tuple(found[c] for c in RECORD_TYPES))
                        held += len(found["payload"] or b"")
                        if held >= BATCH_BYTES:
                            yield _batch(records, RECORD_TYPES)
                            records, held = [], 0
                yield _batch(records, RECORD_TYPES)
            for file in files.values():
                file.close()

        places = urls.select("url").distinct().mapInArrow(search, PLACE).distinct()
        return places.repartition("file", "at").sortWithinPartitions("file", "at").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then look every URL up again and describe the records found."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archive = Archive.write(pages, new_folder(spark, "warc"))
    return archive.lookup(pages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
