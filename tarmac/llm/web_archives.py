"""Write web pages to WARC archives and read archives back as a chunked record table."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, functions as F

from tarmac.llm.tables import written
from tarmac.workspace import run_folder

CHUNK_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, "
          "payload_digest string, chunk_no bigint, chunk binary, bytes_so_far bigint, digest_so_far string, last boolean")
_ARROW = pa.schema([(name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[kind])
                    for name, kind in map(str.split, CHUNKS.split(", "))])


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _line(value: str) -> str:
    """A value fit for a header line: blanks and control characters percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", value)


def write_record(out: BinaryIO, record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> None:
    """One gzip member: a response with its payload, or a revisit that names the record holding an equal one."""
    digest = f"sha1:{_base32(hashlib.sha1(payload).digest())}"
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = b"" if refers_to else payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
               f"WARC-Date: {date}", *([f"WARC-Target-URI: {_line(uri)}"] if uri else []),
               f"WARC-Payload-Digest: {digest}",
               *([f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{refers_to}>"] if refers_to else []),
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(body)}"]
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
        member.write("\r\n".join([*headers, "", ""]).encode() + http)
        view = memoryview(body)
        for start in range(0, len(body), CHUNK_BYTES):
            member.write(view[start:start + CHUNK_BYTES])
        member.write(b"\r\n\r\n")


def _headers(lines: BinaryIO) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, names in lower case, and the bytes read."""
    fields, size = {}, 0
    while line := lines.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def read_chunks(archive: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Rows of the chunk table, in file order; at most one chunk is in memory at a time."""
    with gzip.GzipFile(fileobj=archive) as records:
        while version := records.readline():
            if not version.startswith(b"WARC/"):
                continue
            fields, _ = _headers(records)
            left = int(fields.get("content-length", 0))
            http: dict[str, str] = {}
            if fields.get("content-type", "").startswith("application/http"):
                http, size = _headers(records)
                left -= size
            kind = fields.get("warc-type")
            declared = http.get("content-length")
            row = {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": kind,
                   "target_uri": fields.get("warc-target-uri"),
                   "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                   "payload_bytes": int(declared) if declared else None,
                   "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None}
            running, done, number = hashlib.sha1(), 0, 0
            while True:
                chunk = records.read(min(left, chunk_bytes)) if left else b""
                left = left - len(chunk) if chunk else 0
                running.update(chunk)
                done += len(chunk)
                yield row | {"chunk_no": number, "chunk": chunk, "bytes_so_far": done,
                             "digest_so_far": _base32(running.digest()), "last": not left}
                number += 1
                if not left:
                    break


def write_archives(records: DataFrame, *, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write each row of ``records`` (record_id, uri, payload, refers_to) to archives in a new shared folder.

    Every task writes one file and reports it once complete; the returned
    table of paths names just the files of tasks that succeeded, so a repeated
    task leaves an unused file, never a double record. The folder may lie in
    any store that pyarrow reads (local, HDFS, S3, GCS).
    """
    folder = run_folder(records.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        path, out, count = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if batch.num_rows and out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(path, compression=None)
            for row in zip(*(batch.column(i) for i in range(4))):
                record_id, uri, payload, refers_to = (value.as_py() for value in row)
                write_record(out, record_id, uri, date, payload or b"", refers_to)
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"], "records": [count]})

    columns = records.select("record_id", "uri", F.col("payload").cast("binary"), "refers_to")
    return written(columns.mapInArrow(write, "path string, records bigint"), "archive_list")


def read_archives(archives: DataFrame, *, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of all archives in ``archives`` (path): one row per record and chunk of its payload.

    Each row carries the record's headers, the chunk, and the SHA-1 and byte
    count of the payload up to its end, so the row marked ``last`` has those of
    the whole payload. A record without payload has one empty chunk. Payloads
    are never held whole, whatever their size.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = pyarrow.fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as archive:
                    for row in read_chunks(archive, chunk_bytes):
                        rows.append(row)
                        held += len(row["chunk"]) + 500
                        if held >= 4 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, _ARROW)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)

    count = archives.count()
    return archives.select("path").repartition(max(1, count)).mapInArrow(read, CHUNKS)


def mark_revisits(pages: DataFrame, *, id_column: str = "page_id", payload_column: str = "html",
                  least_bytes: int = 0) -> DataFrame:
    """Add ``first_id``: the least id with the same payload, where that is another row's.

    Payloads under ``least_bytes`` are never marked. A null payload counts as
    empty. A row without an id revisits others, but none revisits it; rows that
    repeat the first one's id are not marked. The digest and length of a
    payload stand for it, so only these are grouped.
    """
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    keyed = pages.withColumns({"payload digest": F.sha2(payload, 256), "payload size": F.octet_length(payload)})
    repeated = (keyed.where(F.col("payload size") >= least_bytes).groupBy("payload digest")
                .agg(F.min(id_column).alias("first_id"), F.count("*").alias("payload rows"))
                .where("`payload rows` > 1").drop("payload rows"))
    return (keyed.drop("first_id").join(repeated, "payload digest", "left")
            .withColumn("first_id", F.when(~F.col("first_id").eqNullSafe(F.col(id_column)), F.col("first_id")))
            .drop("payload digest", "payload size"))
