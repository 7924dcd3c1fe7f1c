"""Web archives (WARC): writing pages to them and reading them back in sequence.

Every record is a gzip member of its own. Reading goes through a file once, from
front to back: members are decompressed piece by piece, a record's length comes
from its header, and its digests are checked.

Files are opened with Arrow's file systems, so the folder can be any that all
executors reach: a shared folder, HDFS or an object store.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.copies import join_copies
from costlens.session import materialize, work_dir

READ_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:page:"


class CorruptRecord(ValueError):
    """A record that ends early, has a wrong length or does not match its digest."""


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@dataclass(frozen=True)
class Record:
    """A record's headers (names in lower case) and its block."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """What follows the HTTP header in the block; the whole block of a record without one."""
        return self.block.partition(b"\r\n\r\n")[2] if self.block.startswith(b"HTTP/") else self.block

    @property
    def payload_length(self) -> int:
        """The payload's length as the HTTP header states it; revisits do not hold the payload."""
        head = self.block.partition(b"\r\n\r\n")[0]
        stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
        return int(stated[1]) if stated else len(self.payload)


def encode_record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member with a response, or with a revisit that leaves the payload out."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": None if key is None else f"<{ID}{key}>",
        "WARC-Date": date,
        # An address cannot hold line ends; they would start another header.
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]+", " ", url),
        "WARC-Payload-Digest": "sha1:" + digest(payload),
        "WARC-Block-Digest": "sha1:" + digest(block),
        "WARC-Refers-To": None if refers_to is None else f"<{ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode("utf-8", "replace") + block + b"\r\n\r\n") + packer.flush()


def _members(file: BinaryIO) -> Iterator[bytes]:
    """The contents of each gzip member of `file`, decompressed piece by piece."""
    data = file.read(READ_BYTES)
    while data:
        member, content = zlib.decompressobj(wbits=31), bytearray()
        while not member.eof:
            if not data:
                raise CorruptRecord("the file ends inside a record")
            content += member.decompress(data)
            data = member.unused_data or (b"" if member.eof else file.read(READ_BYTES))
        yield bytes(content)
        data = data or file.read(READ_BYTES)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """All records of an archive, in order.

    Raises CorruptRecord where a length or digest does not hold.
    """
    for content in _members(file):
        head, _, rest = content.partition(b"\r\n\r\n")
        first, *lines = head.decode("utf-8").split("\r\n")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(headers.get("content-length", -1))
        if not first.startswith("WARC/") or length < 0 or rest[length:] != b"\r\n\r\n":
            raise CorruptRecord(f"wrong length: {headers.get('warc-record-id')}")
        record = Record(headers, rest[:length])
        sums = {"warc-block-digest": record.block}
        if headers.get("warc-type") == "response":
            sums["warc-payload-digest"] = record.payload
        for name, data in sums.items():
            if name in headers and headers[name] != "sha1:" + digest(data):
                raise CorruptRecord(f"{name} does not hold: {headers.get('warc-record-id')}")
        yield record


def write_archives(
    pages: DataFrame,
    folder: str,
    html: str = "html",
    url: str = "url",
    key: str = "page_id",
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write a record for every page to archives in `folder`; returns file and records.

    A page's payload is its html in UTF-8 (null: empty). Of pages with equal
    payloads of at least `min_revisit_bytes`, the one with the smallest key is a
    response and the others are revisits that refer to it; rows that have both the
    key and the payload in common are all responses. Copies of a page without a key
    stay responses where none has one. Each task writes a file under a new name,
    and only files that the result lists are complete: what a lost or repeated task
    leaves behind is never read.
    """
    rows = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html")
    ).withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    sums = rows.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("key").alias("first"), F.max(F.octet_length("html")).alias("size")
    )
    copied = materialize(sums.where((F.col("size") >= min_revisit_bytes) & (F.col("copies") > 1)), "copied-payloads")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as file:
            for batch in batches:
                for one, address, text, first in zip(*batch.columns, strict=True):
                    payload = text.as_py().encode("utf-8", "surrogatepass")
                    file.write(encode_record(one.as_py(), address.as_py(), payload, first.as_py(), date))
                    records += 1
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records])], names=["file", "records"])

    # A revisit's payload is that of its own row, whatever else bears its key.
    other = F.isnull("key") | (F.col("key") > F.col("first"))
    written = join_copies(rows, copied.drop("size"), rows.count()).select(
        F.col("key").cast("string"), "url", "html", F.when(other, F.col("first")).cast("string").alias("refers_to")
    )
    return materialize(written.mapInArrow(write, "file string, records long"), "archives")


def read_archives(files: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """Every record of the archives that `files` lists.

    Returns record_id, url, payload_bytes, payload_digest (of the full payload,
    also for revisits), record_type and refers_to; with `payloads` also payload,
    null for revisits. A record that is damaged ends the job with an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with system.open_input_stream(f"{root}/{name}", compression=None) as file:
                    for record in read_records(file):
                        rows.append(_row(record, payloads))
                        if len(rows) == 256:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    names = ["record_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
    if payloads:
        schema = schema.append(pa.field("payload", pa.binary()))
    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    many = files.count()  # a task for each file
    return files.select("file").repartition(max(1, many), "file").mapInArrow(
        read, ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)
    )


def _row(record: Record, payloads: bool) -> dict:
    def page(name: str) -> str | None:
        value = record.headers.get(name)
        return value and value[1:-1].removeprefix(ID)

    kind = record.headers["warc-type"]
    row = {
        "record_id": page("warc-record-id"),
        "url": record.headers.get("warc-target-uri"),
        "payload_bytes": record.payload_length,
        "payload_digest": record.headers.get("warc-payload-digest", "sha1:" + digest(record.payload)).removeprefix("sha1:"),
        "record_type": kind,
        "refers_to": page("warc-refers-to"),
    }
    return row | {"payload": record.payload if kind == "response" else None} if payloads else row


def archive_folder(spark) -> str:
    """A new folder for archives under the session's shared checkpoint folder."""
    return work_dir(spark, "warc")
