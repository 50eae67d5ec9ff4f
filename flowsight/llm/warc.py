"""Web archives: pages to WARC files and back.

Every record is a gzip member of its own.  The reader goes through a file from front
to back: it decompresses one member piece by piece, takes the record's header, then
exactly the bytes that ``Content-Length`` promises, and compares them with the
record's digests.  So a damaged record costs only itself.

A page whose content another page already has is stored as a revisit of that page,
without the content.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.session import saved

PIECE = 1 << 20
MEMBER = b"\x1f\x8b\x08"
END_OF_HEAD = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("file string, number long, record_type string, record_id string, refers_to string, target string, "
           "payload_bytes long, payload_digest string, payload binary, problem string")


class Record(NamedTuple):
    """A record as read; ``problem`` says what is wrong with it."""
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None
    problem: str | None = None


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, payload_digest: str, first: int | None,
                 date: str) -> bytes:
    """The gzip member of one page; a revisit if ``first`` names the page that holds the payload."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = head + payload if first is None else head
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", f"<{_name(page_id)}>"),
              ("WARC-Date", date)]
    if url:
        # Addresses hold no white space or control characters, which could end the field.
        fields.append(("WARC-Target-URI", re.sub(rb"[^\x21-\x7e]", lambda m: b"%%%02X" % m[0][0], url.encode()).decode()))
    if first is not None:
        fields += [("WARC-Refers-To", f"<{_name(first)}>"), ("WARC-Profile", SAME_PAYLOAD)]
    fields += [("WARC-Payload-Digest", f"sha256:{payload_digest}"), ("WARC-Block-Digest", f"sha256:{digest(block)}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode()) + packer.compress(block) + packer.compress(END_OF_HEAD) + packer.flush()


def _name(page_id: int | None) -> str:
    return f"urn:x-page:{'none' if page_id is None else page_id}"


class _Members:
    """The gzip members of a stream, decompressed a piece at a time."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.raw, self.plain = stream, b"", bytearray()

    def next_member(self) -> bool:
        self.raw = self.raw or self.stream.read(PIECE)
        self.inflate, self.plain = zlib.decompressobj(31), bytearray()
        return bool(self.raw)

    def _grow(self) -> bool:
        """Adds a piece to ``plain``; False at the end of the member."""
        while not self.inflate.eof:
            self.raw = self.raw or self.stream.read(PIECE)
            if not self.raw:
                raise ValueError("the file ends inside the record")
            piece = self.inflate.decompress(self.raw, PIECE)
            self.raw = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
            if piece:
                self.plain += piece
                return True
        return False

    def until(self, mark: bytes) -> bytes:
        seen = 0
        while (at := self.plain.find(mark, seen)) < 0:
            seen = max(0, len(self.plain) - len(mark) + 1)
            if not self._grow():
                raise ValueError("the record has no complete header")
        out = bytes(self.plain[:at])
        del self.plain[:at + len(mark)]
        return out

    def exactly(self, size: int) -> bytes:
        while len(self.plain) < size:
            if not self._grow():
                raise ValueError("the record is shorter than its Content-Length")
        out = bytes(self.plain[:size])
        del self.plain[:size]
        return out

    def close_member(self) -> None:
        """Reads the record's end, and with it the member's own checksum."""
        while self._grow():
            if len(self.plain) > len(END_OF_HEAD):
                break
        if self.plain != END_OF_HEAD:
            raise ValueError("the record is longer than its Content-Length")

    def skip_damage(self) -> None:
        """Goes on to the next member, or to what looks like one if this one cannot be decompressed."""
        try:
            while self._grow():
                self.plain.clear()
            return
        except (ValueError, zlib.error):
            rest = self.raw[1:]
        while (at := rest.find(MEMBER)) < 0:
            piece = self.stream.read(PIECE)
            if not piece:
                self.raw = b""
                return
            rest = rest[-len(MEMBER) + 1:] + piece
        self.raw = rest[at:]


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _record(members: _Members) -> Record:
    fields = _fields(members.until(END_OF_HEAD))
    block = members.exactly(int(fields["content-length"]))
    members.close_member()
    named = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    found = Record(fields.get("warc-type"), fields.get("warc-record-id", "").strip("<>") or None,
                   fields.get("warc-refers-to", "").strip("<>") or None, fields.get("warc-target-uri"), payload_digest=named)
    if "warc-block-digest" in fields and fields["warc-block-digest"] != f"sha256:{digest(block)}":
        return found._replace(problem="the block does not have its digest")
    if not fields.get("content-type", "").startswith("application/http"):
        return found._replace(payload_bytes=len(block), payload=block)
    head, _, payload = block.partition(END_OF_HEAD)
    if found.record_type == "revisit":
        length = _fields(head).get("content-length", "")
        return found._replace(payload_bytes=int(length) if length.isdecimal() else None)
    own = digest(payload)
    return found._replace(payload_bytes=len(payload), payload=payload, payload_digest=own,
                          problem=None if named in (None, own) else "the payload does not have its digest")


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive in their order; memory holds one record and two pieces at most."""
    members = _Members(stream)
    while members.next_member():
        try:
            yield _record(members)
        except (ValueError, KeyError, zlib.error) as e:
            yield Record(problem=f"no Content-Length: {e}" if isinstance(e, KeyError) else str(e))
            members.skip_damage()


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def first_holders(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(digest, first) of payloads that several pages have, from ``least_bytes`` bytes on."""
    return (pages.filter(F.length("payload") >= least_bytes).groupBy(F.col("digest").alias("_digest"))
            .agg(F.min("page_id").alias("first"), F.max("page_id").alias("_last")).filter("first < _last").drop("_last"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, archive_bytes: int = 1 << 28,
                   date: str | None = None) -> DataFrame:
    """Writes a WARC record for every page and returns the files: path, records and bytes.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Of pages with
    the same html of at least ``least_bytes`` bytes, the one with the smallest page_id
    holds it, as do rows that repeat this id, and the others revisit it.  NULL html is
    an empty payload, and a record without a url has no target.  ``folder`` must be a
    path that pyarrow's file systems can write to from every executor.

    Each task writes files of its own, of about ``archive_bytes``.  Only files of tasks
    that ended well are in the returned table, so use it to find the archives: a lost
    executor can leave others behind.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # Saved first, so that the join can split the pages of a payload that very many share.
    holders = saved(first_holders(rows, least_bytes))
    marked = rows.join(holders, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, written, records, path = None, 0, 0, ""

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [records], "bytes": [written]})

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "first"))):
                if out is None:
                    path, written, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    system, name = _opened(path)
                    system.create_dir(name.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(name, compression=None)
                member = record_bytes(*(v.as_py() for v in row), date)
                out.write(member)
                written, records = written + len(member), records + 1
                if written >= archive_bytes:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    marked.mapInArrow(write, "path string, records long, bytes long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def read_archives(spark: SparkSession, files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the WARC files in column ``path``, in parallel by file.

    Returns one row per record: file, number (from 0), record_type, record_id, refers_to,
    target, payload_bytes and payload_digest (of the full payload, also for revisits),
    payload (NULL for revisits, and for all without ``payloads``) and problem.  A record
    that cannot be read or does not match its digests has a problem, NULLs for what is
    unknown, and does not stop the reader.  An empty table gives an empty result.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = _opened(path)
                with system.open_input_stream(name, compression=None) as stream:
                    rows, held = [], 0
                    for number, r in enumerate(read_records(stream)):
                        rows.append((path, number, *(r if payloads else r._replace(payload=None))))
                        held += len(r.payload or b"") if payloads else 0
                        if held > PIECE * 8 or len(rows) >= 10_000:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    count = max(1, files.count())
    return files.select("path").repartition(count).mapInArrow(read, RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    text, number = pa.string(), pa.int64()
    kinds = [text, number, text, text, text, text, number, text, pa.binary(), text]
    return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*rows), kinds)],
                                      names=["file", "number", *Record._fields])
