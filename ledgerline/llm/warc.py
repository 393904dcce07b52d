"""Web archives (WARC 1.1): a writer, and a sequential reader.

Each record is a gzip member of its own, so a reader can start at any of them
and a damaged one costs only itself. Page content that repeats is stored once; later
captures are ``revisit`` records that name the first.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import small_side, stored
from ledgerline.llm.shingles import slices
from ledgerline.session import new_run_dir

ARCHIVE_BYTES = 64 << 20  # a task starts a new archive beyond this size
DATE = "1970-01-01T00:00:00Z"  # capture date of pages that come without one
READ_TASKS = 10_000  # archives are dealt to at most so many tasks
_CHUNK = 1 << 16
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def archive_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                  least: int = 0) -> DataFrame:
    """Write a record per page and return the archives: columns ``archive`` (path) and ``records``.

    A null html is an empty payload. Of pages with equal payloads of at least
    ``least`` bytes, that with the smallest id holds the payload and the others
    revisit it; repeated rows of that page hold it too.
    """
    html = F.coalesce(F.col(html_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), html.alias("html"))
    digest, size = F.sha1(F.col("html").cast("binary")), F.octet_length("html")
    repeated = rows.filter(size >= least).groupBy(digest.alias("digest")).agg(
        F.min("id").alias("first"), F.count("*").alias("pages")
    ).filter("pages > 1").select("digest", "first")
    repeated = small_side(stored(repeated, "repeated-payloads"))
    records = rows.join(repeated, (digest == F.col("digest")) & (size >= least), "left").select(
        "id", "url", "html", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )
    folder = new_run_dir(pages.sparkSession, "warc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        rows = (row for batch in slices(batches) for row in batch.to_pylist())
        row, number, written = next(rows, None), 0, []
        while row:  # a repeated task writes under other names, and only names that are returned count
            name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}-{number:04d}.warc.gz"
            records = 0
            with system.open_output_stream(f"{path}/{name}", compression=None) as out:
                while row and out.tell() < ARCHIVE_BYTES:
                    out.write(_member(row["id"], row["url"], (row["html"] or "").encode(), row["refers_to"]))
                    records, row = records + 1, next(rows, None)
            written.append({"archive": f"{folder}/{name}", "records": records})
            number += 1
        if written:
            yield pa.RecordBatch.from_pylist(written)

    return stored(records.mapInArrow(run, "archive string, records long"), "warc-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read archives record by record, each by one task, and verify every digest.

    Returns ``id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``payload`` (null for a revisit, whose size and digest are those of the page it refers to).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                system, path = fs.FileSystem.from_uri(archive)
                rows, held = [], 0
                with system.open_input_stream(path, compression=None) as stream:
                    for headers, block in read_records(stream):
                        rows.append(_page(headers, block))
                        held += len(block)
                        if held > _CHUNK << 6:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # With the number given, Spark keeps the tasks apart; by size it would put all paths, being short, into one task.
    spread = archives.select("archive").repartition(max(1, min(archives.count(), READ_TASKS)))
    return spread.mapInArrow(run, "id long, url string, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long, payload binary")


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record; at most one record is in memory."""
    data = stream.read(_CHUNK)
    while data:
        member, record = zlib.decompressobj(wbits=31), bytearray()
        while not member.eof:
            record += member.decompress(data)
            data = member.unused_data if member.eof else stream.read(_CHUNK)
            if not data and not member.eof:
                raise ValueError("the archive ends inside a record")
        data = data or stream.read(_CHUNK)
        head, _, rest = bytes(record).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(headers["content-length"])
        block = rest[:length]
        if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} isn't framed by its content length")
        if headers["warc-block-digest"] != f"sha1:{payload_digest(block)}":
            raise ValueError(f"record {headers.get('warc-record-id')} doesn't match its digest")
        yield headers, block


def _member(page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A compressed record. A revisit keeps the HTTP headers alone, and in them the payload's size."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _page(headers: dict[str, str], block: bytes) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    whole = headers["warc-type"] == "response"
    if whole and digest != payload_digest(payload):
        raise ValueError(f"the payload of {headers['warc-record-id']} doesn't match its digest")
    number = lambda name: int(n) if (n := headers.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    return {
        "id": number("warc-record-id"), "url": headers["warc-target-uri"],
        "payload_bytes": len(payload) if whole else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest, "record_type": headers["warc-type"], "refers_to": number("warc-refers-to"),
        "payload": payload if whole else None,
    }
