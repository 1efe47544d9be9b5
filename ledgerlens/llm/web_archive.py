"""Web archives packed in ZIP files: write them, and read records in place.

A package holds one stored WARC member, whose records are compressed one by
one, and an index of their lengths. The reader looks up the end of the file, follows the ZIP64 directory if
there is one, finds where the stored members begin, and then reads only the
bytes of the records it wants. Nothing is unpacked.

Payloads that occur more than once are stored once, by the page with the
largest id; the other pages get revisit records that refer to it.

Defined results: a null page is an empty payload; rows that repeat the largest
id of a payload are all stored in full; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialize, new_output_dir, ship_library

ARCHIVE, INDEX = "archive/pages.warc.gz", "indexes/pages.idx"
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 8 << 20
DATE = "2000-01-01T00:00:00Z"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None = None, date: str = DATE) -> bytes:
    """A response record, or with ``refers_to`` a revisit record, which keeps
    the HTTP header with the payload's length but not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', url or '')}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of the data of every stored member, from the central
    directory at the end of ``file``. Compressed members are an error."""
    tail_at = max(0, size - 65557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP end record")
    count, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":
        at, = struct.unpack("<Q", tail[locator + 8:locator + 16])
        count, length, start = struct.unpack("<QQQ", file.read_at(56, at)[32:56])
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, name_len, extra_len, comment_len = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_len].decode()
        extra = directory[at + 46 + name_len:at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values stand in for those that are all ones
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method:
            raise ValueError(f"member {name} is compressed")
        local = struct.unpack("<HH", file.read_at(4, header + 26))
        members[name] = header + 30 + sum(local), packed
        at += 46 + name_len + extra_len + comment_len
    return members


class _Package:
    """One ZIP package being written; its name is new, so a repeated task never
    touches what an earlier attempt left."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.zip"
        store, path = fs.FileSystem.from_uri(self.uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.zip = zipfile.ZipFile(store.open_output_stream(path), "w", zipfile.ZIP_STORED)
        self.stream, self.file = self.zip.fp, self.zip.open(ARCHIVE, "w", force_zip64=True)
        self.lengths: list[int] = []
        self.size = 0

    def add(self, record: bytes) -> None:
        record = gzip.compress(record, 1, mtime=0)
        self.file.write(record)
        self.lengths.append(len(record))
        self.size += len(record)

    def close(self) -> str:
        self.file.close()
        self.zip.writestr(INDEX, "\n".join(map(str, self.lengths)))
        self.zip.close()
        getattr(self.stream, "fp", self.stream).close()
        return self.uri


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, payload, refers_to)`` and
    return the packages as ``(uri, records)``. Only packages named in this
    table count; it is written once, so a repeated task adds no records."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        package, done = None, []
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(batch[c].astype(object) for c in batch)):
                package = package or _Package(folder)
                package.add(warc_record(
                    None if pd.isna(page_id) else int(page_id), url, payload, payload_digest(payload),
                    None if pd.isna(refers_to) else int(refers_to)))
                if package.size >= package_bytes:
                    done.append((package.close(), len(package.lengths)))
                    package = None
        if package:
            done.append((package.close(), len(package.lengths)))
        yield pd.DataFrame(done, columns=["uri", "records"])

    return materialize(pages.mapInPandas(write, "uri string, records long"), "packages")


def read_packages(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """A row per record of the packages at ``uri``: page_id, url, payload_bytes,
    payload_digest, record_type and refers_to. Stored payloads are hashed anew
    and must match their digest. The index of each package is cut into ranges
    of about ``range_bytes``, which are dealt out and read on their own."""

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for uri in (u for batch in batches for u in batch["uri"]):
            store, path = fs.FileSystem.from_uri(uri)
            with store.open_input_file(path) as f:
                members = zip_members(f, f.size())
                at, index = members[ARCHIVE][0], f.read_at(*members[INDEX][::-1])
            rows, lengths, size = [], [], 0
            for n in map(int, index.split()):
                lengths.append(n)
                size += n
                if size >= range_bytes:
                    rows.append((uri, at, lengths))
                    at, lengths, size = at + size, [], 0
            if lengths:
                rows.append((uri, at, lengths))
            yield pd.DataFrame(rows, columns=["uri", "start", "lengths"])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, at, lengths in zip(batch["uri"], batch["start"], batch["lengths"]):
                store, path = fs.FileSystem.from_uri(uri)
                rows = []
                with store.open_input_file(path) as f:
                    for n in map(int, lengths):
                        rows.append(_summary(gzip.decompress(f.read_at(n, int(at)))))
                        at += n
                yield pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest",
                                                  "record_type", "refers_to"]).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})

    found = packages.select("uri").mapInPandas(ranges, "uri string, start long, lengths array<long>")
    return found.repartition(packages.sparkSession.sparkContext.defaultParallelism).mapInPandas(
        records, "page_id long, url string, payload_bytes long, payload_digest string, "
                 "record_type string, refers_to long")


def _summary(record: bytes) -> tuple:
    fields, http, payload = parse_record(record)
    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").rstrip(">")
        return int(number) if number else None

    return (page("warc-record-id"), fields["warc-target-uri"], int(http["content-length"]), digest, kind,
            page("warc-refers-to"))


def archive_pages(spark: SparkSession, pages: DataFrame, page_id: str = "page_id", url: str = "url",
                  page: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Archive every page in new packages in the shared folder and read them
    back. Payloads below ``min_revisit_bytes`` are always stored in full."""
    ship_library(spark)
    payload = F.coalesce(F.col(page).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    # One row per payload that occurs again; the rest needs no partner. Written, so
    # that the join can split a payload that very many pages share.
    heads = materialize(rows.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("head"), F.count("*").alias("n")).filter("n > 1").select("digest", "head"), "heads")
    marked = rows.join(heads, "digest", "left").select("page_id", "url", "payload", F.when(
        ~F.col("page_id").eqNullSafe(F.col("head")), F.col("head")).alias("refers_to"))
    return read_packages(write_packages(marked, new_output_dir(spark, "web-archive")))
