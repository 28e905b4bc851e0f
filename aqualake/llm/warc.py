"""WARC archives of web pages: writing, normalising to one gzip member per record, and reading by offset."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.llm.texts import stored
from aqualake.operators.skew import lookup_join
from aqualake.session import run_dir

# Payloads below this size are always stored, never replaced by a reference.
MIN_REVISIT_BYTES = 100

# Uncompressed size at which a task starts its next archive, so that normalising one stays a task of bounded length.
ARCHIVE_BYTES = 256 << 20

LEVEL = 4
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string()),
                   ("record_type", pa.string())])
RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("payload", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(identifier: str | None) -> int | None:
    number = (identifier or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                revisit: bool) -> bytes:
    """One WARC/1.1 record: an HTTP response, or its headers and a reference to the record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda found: f"%{ord(found[0]):02X}", url)
    if revisit:
        headers |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name; empty at the end of the stream."""
    headers = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def records_of(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and whole bytes of each record of an inflated archive, one record in memory at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while True:
            head.append(stream.readline())
            if not head[-1].strip():
                break
        headers = read_headers(io.BytesIO(b"".join(head[1:])))
        yield headers, b"".join(head) + stream.read(int(headers["content-length"])) + b"\r\n\r\n"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def member(data: bytes) -> bytes:
    """``data`` as a gzip member of its own."""
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Writes a record for each page into archives that are one gzip stream each; returns their ``file`` names.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` the one with
    the smallest id is stored and the others refer to it. Each attempt of a
    task writes under a new name, and only files of finished tasks are listed.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    first = (rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = lookup_join(rows, stored(first, "warc-repeats"), ["digest"], "left", row_id=["page_id", "url"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, out, packer, room = [], None, None, 0
        for batch in batches:
            for page_id, url, html, digest, first in zip(
                    *(batch.column(name) for name in ("page_id", "url", "html", "digest", "first"))):
                if room <= 0:
                    if out:
                        out.write(packer.flush())
                        out.close()
                    files.append(f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz")
                    system, path = _open(files[-1])
                    out = system.open_output_stream(path, compression=None)
                    packer, room = zlib.compressobj(1, zlib.DEFLATED, 31), ARCHIVE_BYTES
                page_id, first = page_id.as_py(), first.as_py()
                data = make_record(page_id, url.as_py(), html.as_py().encode(), digest.as_py(), first,
                                   first is not None and page_id != first)
                room -= len(data)
                out.write(packer.compress(data))
        if out:
            out.write(packer.flush())
            out.close()
        yield pa.record_batch([pa.array(files, pa.string())], ["file"])

    _make_folder(folder)
    return stored(rows.select("page_id", "url", "html", "digest", "first").mapInArrow(write, "file string"),
                  "warc-files")


def _make_folder(folder: str) -> None:
    system, path = _open(folder)
    system.create_dir(path, recursive=True)


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrites archives so that each record is a gzip member of its own; returns the offset index.

    An archive is inflated once from start to end, whether it is one gzip
    stream or several, with one record in memory at a time. The index has the
    new file, offset and compressed length of each record, its id and type, and
    is stored beside the archives' folder. One task handles one archive.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                target = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz"
                rows, offset = [], 0
                (source, path), (system, new_path) = _open(file), _open(target)
                with (source.open_input_stream(path, compression=None) as packed,
                      gzip.GzipFile(fileobj=packed) as stream,
                      system.open_output_stream(new_path, compression=None) as out):
                    for headers, data in records_of(io.BufferedReader(stream, 1 << 20)):
                        data = member(data)
                        out.write(data)
                        rows.append((target, offset, len(data), headers.get("warc-record-id"), headers.get("warc-type")))
                        offset += len(data)
                columns = list(zip(*rows)) or [()] * len(INDEX)
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, INDEX)], schema=INDEX)

    _make_folder(folder)
    return stored(files.repartition(max(files.count(), 1)).mapInArrow(rewrite, _ddl(INDEX)), "warc-index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Reads the indexed records, each by its offset alone.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest
    and the payload (null for revisits, and throughout without ``payloads``).
    Size and digest are those of the full payload: measured for responses,
    stated by the record for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows, size = [], 0
            for file, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != name:
                    if source:
                        source.close()
                    system, path = _open(file)
                    name, source = file, system.open_input_file(path)
                source.seek(offset)
                rows.append(parse_record(zlib.decompress(source.read(length), 31), payloads))
                size += len(rows[-1][-1] or b"")
                if size > 16 << 20:
                    yield _record_batch(rows)
                    rows, size = [], 0
            yield _record_batch(rows)
        if source:
            source.close()

    tasks = max(index.select("file").distinct().count(), 1)
    placed = index.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return placed.select("file", "offset", "length").mapInArrow(read, _ddl(RECORDS))


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(RECORDS)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, RECORDS)], schema=RECORDS)


def parse_record(data: bytes, payloads: bool = True) -> tuple:
    stream = io.BytesIO(data)
    stream.readline()
    headers = read_headers(stream)
    stream.readline()
    http = read_headers(stream)
    common = page_of(headers["warc-record-id"]), headers.get("warc-target-uri"), headers["warc-type"]
    if headers["warc-type"] == "revisit":
        digest = headers["warc-payload-digest"].removeprefix("sha256:")
        return *common, page_of(headers["warc-refers-to"]), int(http["content-length"]), digest, None
    payload = stream.read(int(http["content-length"]))
    return *common, None, len(payload), hashlib.sha256(payload).hexdigest(), payload if payloads else None


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Archives ``pages`` in the shared folder, normalises the archives and returns their offset index.

    Null HTML is an empty payload. Repeated rows with one id and one payload
    are all stored; a row with a null id is stored or refers to a page with an id.
    An empty table gives an empty index.
    """
    folder = run_dir(pages.sparkSession, "warc")
    return normalise_archives(write_archives(pages, f"{folder}/streams", id_col, url_col, html_col),
                              f"{folder}/records")
