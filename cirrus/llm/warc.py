"""Web archives: pages written as WARC records, found again through an index.

Tasks write compressed archives to a shared folder and return an index of where each record
lies.  Reading sorts the wanted records by file and offset and fetches neighbours in one read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from cirrus.llm.batches import bound_batches, stored

ARCHIVE_BYTES = 1 << 30  # a new file begins beyond this
READ_BYTES = 8 << 20     # neighbouring records are read together up to this many bytes
GAP_BYTES = 64 << 10     # unwanted bytes worth reading to save a request
TASK_BYTES = 64 << 20    # of archives read back by one task
RECORD_ID = "urn:page:"

_INDEX = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
    ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
])
_INDEX_DDL = "page_id bigint, url string, payload_digest string, file string, offset bigint, length bigint"
_RECORDS = pa.schema([
    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])
_RECORDS_DDL = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
    "payload binary"
)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One WARC record and its payload digest.  A revisit keeps the headers, not the payload."""
    digest = base32_sha1(payload)
    http = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
        head.append(f"WARC-Target-URI: {uri}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", digest


def parse(data: bytes) -> dict:
    """The fields of one record; counts and digest of a response come from its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def number(field: str) -> int | None:
        digits = fields[field].strip("<>").removeprefix(RECORD_ID)
        return int(digits) if digits else None

    out = {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"]}
    if out["record_type"] == "revisit":
        length = re.search(rb"Content-Length: (\d+)", http)[1]
        return out | {"payload_bytes": int(length), "refers_to": number("WARC-Refers-To"), "payload": None,
                      "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
    return out | {"payload_bytes": len(payload), "payload_digest": base32_sha1(payload), "refers_to": None,
                  "payload": payload}


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri) if ":" in uri else f"file://{uri}")


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write one task's pages; a repeated task writes new files, and only their index counts."""
    system, base = _file_system(folder)
    system.create_dir(base, recursive=True)
    name, out = "", None
    try:
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                data, digest = record(page["page_id"], page["url"], (page["html"] or "").encode(),
                                      page["refers_to"], date)
                member = zlib.compress(data, 6, 31)
                rows.append({"page_id": page["page_id"], "url": page["url"], "payload_digest": digest,
                             "file": name, "offset": out.tell(), "length": len(member)})
                out.write(member)
            yield pa.RecordBatch.from_pylist(rows, _INDEX)
    finally:
        if out:
            out.close()


def first_copies(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id, digest, refers_to`` of pages whose payload an earlier page has.

    Digests are reduced to their smallest page before they meet the pages again, so a payload
    that very many pages share costs one row on that side.
    """
    marks = pages.select(
        "page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"),
        F.coalesce(F.octet_length("html"), F.lit(0)).alias("bytes"),
    ).where(F.col("bytes") >= min_bytes).select("page_id", "digest").distinct()
    firsts = marks.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return marks.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to")


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html); return their index.

    Of equal payloads of at least ``min_revisit_bytes`` the smallest page_id is a response and
    the others revisit it.  A null html is an empty payload, a null url is left out, and a
    page without an id is a response that none refers to.  ``folder`` is a URI or path that all
    executors share.  The index is stored, so the archives are written once however often it is read.
    """
    bound_batches(pages.sparkSession)
    earlier = first_copies(pages, min_revisit_bytes).withColumnRenamed("page_id", "copy_id")
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    marked = pages.select("page_id", "url", "html").join(
        earlier, (F.col("page_id") == F.col("copy_id")) & (digest == F.col("digest")), "left")
    index = marked.select("page_id", "url", "html", "refers_to").mapInArrow(
        lambda batches: _write(batches, folder, date), _INDEX_DDL)
    return stored(index, "warc-index")


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    system, base = _file_system(folder)
    for batch in batches:
        runs: list[list[dict]] = []
        for row in batch.to_pylist():
            last = runs[-1] if runs else None
            if (
                last and last[0]["file"] == row["file"]
                and row["offset"] - last[-1]["offset"] - last[-1]["length"] <= GAP_BYTES
                and row["offset"] + row["length"] - last[0]["offset"] <= READ_BYTES
            ):
                last.append(row)
            else:
                runs.append([row])
        for run in runs:
            start = run[0]["offset"]
            with system.open_input_file(f"{base}/{run[0]['file']}") as file:
                data = file.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
            yield pa.RecordBatch.from_pylist(
                [parse(zlib.decompress(data[r["offset"] - start:r["offset"] - start + r["length"]], 31)) for r in run],
                _RECORDS)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records an index (or a selection of its rows) points to, with their payloads.

    The index says little about the work, so tasks are counted by the bytes that they will read.
    """
    spark = index.sparkSession
    bound_batches(spark)
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, min(spark.sparkContext.defaultParallelism, total >> 20), total // TASK_BYTES)
    return (
        index.select("file", "offset", "length")
        .repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
        .mapInArrow(lambda batches: _read(batches, folder), _RECORDS_DDL)
    )
