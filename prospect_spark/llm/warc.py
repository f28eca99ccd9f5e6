"""Web archives: one gzip member for each record, written and read by Spark on any file system.

Spark's text writer puts the records into files.  It ends every row with a
separator, for which the zero byte is chosen: a gzip member ends with the top
byte of its length, which is zero below 16 MB, so that byte is left to the
writer.  A larger record is followed by an empty member, which ends with zeros.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are always stored in full.
LEAST_REVISIT_BYTES = 100
_READ_BYTES = 1 << 16
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_COLUMNS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def plan_revisits(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                  least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """(page_id, url, payload, digest, refers_to): pages whose payload an earlier page holds refer to the smallest such id.

    A null html is an empty payload.  Rows without an id, and all rows that
    repeat the smallest id, are stored in full.  Line breaks in a URL are
    percent-encoded.
    """
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).cast("string").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = (rows.where(F.length("payload") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("page_id").alias("n")).where("n > 1").drop("n"))
    joined = rows.join(first, "digest", "left")
    return joined.select("page_id", "url", "payload", "digest",
                         F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record.  A revisit keeps the HTTP header, which tells the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Length"] = str(len(block))
    head = "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode()
    member = gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)
    return member if member[-1] == 0 else member + _EMPTY_MEMBER


def write_archives(planned: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write the rows of ``plan_revisits`` to a new folder, one archive file for each partition; ``date`` goes into each record."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            yield pa.RecordBatch.from_arrays([pa.array([_record(*r, date)[:-1] for r in rows], pa.binary())], ["record"])

    records = planned.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(compress, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", "\0").text(path)


def _members(archive: memoryview) -> Iterator[bytes]:
    """The uncompressed gzip members of an archive one after the other, each inflated piece by piece."""
    at = 0
    while at < len(archive):
        inflater, parts = zlib.decompressobj(wbits=31), []
        while not inflater.eof:
            piece = archive[at:at + _READ_BYTES]
            if not piece:
                raise ValueError("an archive ends within a record")
            parts.append(inflater.decompress(piece))
            at += len(piece)
        at -= len(inflater.unused_data)
        if record := b"".join(parts):
            yield record


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parsed(record: bytes) -> tuple:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of a record whose digests hold."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block, end = rest[:int(fields["Content-Length"])], rest[int(fields["Content-Length"]):]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    full = fields["WARC-Type"] == "response"
    if (end != b"\r\n\r\n" or "sha256:" + hashlib.sha256(block).hexdigest() != fields["WARC-Block-Digest"]
            or full and hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return (_page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            _page(fields.get("WARC-Refers-To")), int(_fields(http)["Content-Length"]), digest, payload if full else None)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of a folder of archives; length and digest are those of the full payload, which revisits do not hold.

    A record whose framing or digest is wrong stops the read with an error.
    """
    names = [c.split()[0] for c in _COLUMNS.split(", ")] + ["payload"] * with_payload
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()][:len(names)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for record in _members(memoryview(archive.as_buffer())):
                    rows.append(_parsed(record)[:len(names)])
                    size += len(record)
                    if size > 1 << 23:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    archives = spark.read.format("binaryFile").load(path).select("content")
    return archives.mapInArrow(read, _COLUMNS + ", payload binary" * with_payload)
