"""WARC archives compressed with Zstandard: writing with repeated payloads as revisits, and a
reader that validates every record.

An archive starts with a skippable frame that holds the compression dictionary; each record is a
frame of its own. The reader loads the dictionary from that frame, decodes one frame at a time and
checks the record's version, required fields, lengths and digest, so its memory holds a single
record.

Archives are written by tasks into the cluster's shared folder, each under a name of its own, and a
task reports its files only when it ends: files of a lost or repeated attempt are never read.

Defined results: a NULL html is an empty payload. Of equal payloads, the rows with the smallest
page_id are responses, also where such a row is repeated; rows without a page_id revisit them if
there is any. Records of other writers are read too; they have no page_id. Fields that hold ids or addresses are percent-encoded, so odd values stay one line.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.rows import written
from tabspark.session import new_output_dir

DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
READ_BYTES = 32 * 1024


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    """The page an id of this module's names; None for those of other writers."""
    own = re.fullmatch(r"<urn:page:(-?\d+)>", record_id)
    return int(own[1]) if own else None


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 revisit: bool, date: str) -> bytes:
    """One WARC record. A revisit keeps the payload's digest and length, not the payload."""
    block = HTTP + b"Content-Length: %d\r\n\r\n" % len(payload)
    if not revisit:
        block += payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _base32(digest: str) -> str:
    """A SHA-1 digest as upper-case base32, which some writers give in hexadecimal digits."""
    return base64.b32encode(bytes.fromhex(digest)).decode() if len(digest) == 40 else digest.upper()


def parse_record(record: bytes) -> dict:
    """The fields and payload of one record of any writer and type; ValueError if it isn't well formed. The payload of
    an HTTP record is the body, that of any other record its whole block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    fields = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    if missing := [f for f in REQUIRED if f.lower() not in fields]:
        raise ValueError(f"record without {', '.join(missing)}")
    name, size = fields["warc-record-id"], int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{name}: {len(rest) - 4} bytes, not {size}")
    http, payload = b"", rest[:size]
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    revisit = fields["warc-type"].lower() == "revisit"
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    digest = _base32(digest) if kind.lower() == "sha1" else None
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http) if revisit else None
    if not revisit:
        if digest not in (None, payload_digest(payload)):
            raise ValueError(f"{name}: the payload differs from its digest")
        digest = payload_digest(payload)
    return {"page_id": _page_id(name), "payload_bytes": int(length[1]) if length else None if revisit else len(payload),
            "payload_digest": digest, "record_type": fields["warc-type"].lower(),
            "refers_to": _page_id(fields.get("warc-refers-to", "")) if revisit else None, "record_id": name,
            "url": unquote(fields.get("warc-target-uri", "")), "payload": None if revisit else payload}


class ArchiveWriter:
    """Writes records to ``sink``; the first ones, held back, train the dictionary."""

    def __init__(self, sink, samples: int = 100, dictionary_bytes: int = 16 * 1024):
        self.sink, self.samples, self.dictionary_bytes = sink, samples, dictionary_bytes
        self.first: list[bytes] | None = []
        self.size = self.records = 0

    def _put(self, data: bytes) -> None:
        self.sink.write(data)
        self.size += len(data)

    def _start(self) -> None:
        try:
            dictionary = zstandard.train_dictionary(
                self.dictionary_bytes, [r[:16 * 1024] for r in self.first], k=256, d=8)
        except zstandard.ZstdError:  # too few or too small records to learn from
            dictionary = None
        else:
            raw = dictionary.as_bytes()
            self._put(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary,
                                                   write_checksum=True)
        for record in self.first:
            self._put(self.compressor.compress(record))
        self.first = None

    def add(self, record: bytes) -> None:
        self.records += 1
        if self.first is None:
            self._put(self.compressor.compress(record))
        else:
            self.first.append(record)
            if len(self.first) == self.samples:
                self._start()

    def close(self) -> None:
        if self.first is not None:
            self._start()
        self.sink.close()


def read_records(source) -> Iterator[bytes]:
    """The records of an archive, one frame at a time."""
    start = source.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        raw = source.read(struct.unpack("<I", start[4:])[0])
        if raw.startswith(zstandard.FRAME_HEADER):  # the dictionary may be compressed itself
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        dictionary, start = zstandard.ZstdCompressionDict(raw), b""
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    rest = start
    while rest := rest or source.read(READ_BYTES):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := source.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 64 << 20,
                   date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page into ``folder``; returns path, records and bytes per archive. An
    archive is closed once it holds ``archive_bytes``."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("digest", F.sha1("html"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    rows = rows.join(first, "digest").drop("digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, done, writer = None, [], None

        def close() -> None:
            writer.close()
            done.append({"path": path, "records": writer.records, "bytes": writer.size})

        for batch in batches:
            for page_id, url, html, first_id in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None:
                    path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
                    files, name = fs.FileSystem.from_uri(path)
                    files.create_dir(name.rpartition("/")[0], recursive=True)
                    writer = ArchiveWriter(files.open_output_stream(name))
                writer.add(build_record(page_id, url, html.encode(), first_id,
                                        page_id != first_id, date))
                if writer.size >= archive_bytes:
                    close()
                    writer = None
        if writer is not None:
            close()
        if done:
            yield pa.RecordBatch.from_pylist(done)

    return rows.select("page_id", "url", "html", "first_id").mapInArrow(
        write, "path string, records bigint, bytes bigint")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives in the column ``path``, read by one task per archive."""
    schema = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint") + (", record_id string, url string, payload binary" if payloads else "")
    kind = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()),
                      *([("record_id", pa.string()), ("url", pa.string()), ("payload", pa.binary())] if payloads else [])])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            files, name = fs.FileSystem.from_uri(path)
            rows = []
            with files.open_input_stream(name) as source:
                for record in read_records(source):
                    rows.append(parse_record(record))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kind)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then report what the archives hold."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = written(write_archives(pages, new_output_dir(spark, "archives")), "archive-list")
    return read_archives(archives, payloads=False)
