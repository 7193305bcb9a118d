"""Web archives (WARC): writing pages as compressed records, and reading archives record by record.

Every record is a gzip member of its own.  The reader decompresses a file piece by piece, takes each
member as one record, frames its block by ``Content-Length`` and checks the payload against its digest;
it never holds more than one record and some rows to hand on.  Archives of any size can be read.

The writer stores a payload of some length once: of equal payloads, the page with the greatest id is the
``response`` and the others ``revisit`` it, with headers only.  Tasks write their files straight to the
shared folder and report the names of finished ones, so files of a lost or repeated task are not read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollfacts.sources.storage import scratch_path
from pollfacts.sources.tables import read_table

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 256 << 20
READ_BYTES = 1 << 20
ROWS, ROW_BYTES = 1000, 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary, digest_ok boolean"
)


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def _base32(hex_digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def make_record(page_id: int, url: str | None, payload: bytes | None, n_bytes: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit has no payload, but its length and digest."""
    revisit = refers_to is not None
    block = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": n_bytes})
    if not revisit:
        block += payload or b""
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": _base32(digest),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="/:?#[]@!$&'()*+,;=")
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(_headers("WARC/1.1", fields) + block + b"\r\n\r\n") + squeeze.flush()


def members(file: BinaryIO) -> Iterator[bytes]:
    """The decompressed gzip members of a file, one after the other."""
    data = file.read(READ_BYTES)
    while data:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not data and not (data := file.read(READ_BYTES)):
                raise EOFError("the archive ends within a record")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data
        yield b"".join(parts)
        data = data or file.read(READ_BYTES)


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in fields}, rest


def read_record(member: bytes) -> tuple:
    """The values of ``RECORD_COLUMNS`` of one record; ``digest_ok`` is null if there is no payload to check."""
    fields, rest = _parse_headers(member)
    length = int(fields["content-length"])
    if not member.startswith(b"WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} does not have the length that it states")
    http, payload = _parse_headers(rest[:length])
    revisit = fields["warc-type"] == "revisit"
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    uri = fields.get("warc-target-uri")
    return (
        fields["warc-record-id"].strip("<>"),
        fields["warc-type"],
        None if uri is None else unquote(uri),
        fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        int(http["content-length"]) if revisit else len(payload),
        digest,
        None if revisit else payload,
        None if revisit else hashlib.sha1(payload).hexdigest() == digest,
    )


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; returns ``path, n_records``.

    ``folder`` is a new location that all executors reach.  Null ``html`` is an empty payload.  Rows that repeat the
    greatest ``page_id`` of a payload are all responses, and so are rows with a null ``page_id``, whose record ids
    have no number.  Other columns are ignored.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.withColumns({"n_bytes": F.octet_length("payload").cast("long"), "digest": F.sha1("payload")})
    ids = rows.where(F.col("n_bytes") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    newest = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = ids.join(newest, "digest").where("page_id <> refers_to").distinct()
    records = rows.join(revisits, ["page_id", "digest"], "left")
    records = records.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    # Ids travel as text: beside a null, pandas would turn numbers into floating-point ones.
    records = records.withColumns({"page_id": F.coalesce(F.col("page_id").cast("string"), F.lit("")), "refers_to": F.col("refers_to").cast("string")})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        file, path, size, n = None, "", 0, 0
        for batch in batches:
            columns = (batch[c] for c in ("page_id", "url", "payload", "n_bytes", "digest", "refers_to"))
            for page_id, url, body, n_bytes, digest, refers_to in zip(*columns, strict=True):
                if file is None:
                    path = f"{uuid.uuid4().hex}.warc.gz"
                    file, size, n = store.open_output_stream(f"{base}/{path}", compression=None), 0, 0
                record = make_record(page_id, url, body, n_bytes, digest, refers_to, date)
                file.write(record)
                size, n = size + len(record), n + 1
                if size >= FILE_BYTES:
                    file.close()
                    file = None
                    yield pd.DataFrame({"path": [f"{folder}/{path}"], "n_records": [n]})
        if file is not None:
            file.close()
            yield pd.DataFrame({"path": [f"{folder}/{path}"], "n_records": [n]})

    listing = f"{folder}/finished"
    records.mapInPandas(write, "path string, n_records long").write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def read_archives(archives: DataFrame) -> DataFrame:
    """The records (``RECORD_COLUMNS``) of the archive files that the column ``path`` of ``archives`` names.

    A file is read by one task from start to end.  A truncated file or a false record length is an error; a payload that
    does not match its digest is returned with ``digest_ok`` false.
    """
    names = [c.split()[0] for c in RECORD_COLUMNS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for path in (path for batch in batches for path in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as file:
                for member in members(file):
                    rows.append(read_record(member))
                    size += len(member)
                    if len(rows) >= ROWS or size >= ROW_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
        yield pd.DataFrame(rows, columns=names)

    n_files = max(1, archives.count())
    return archives.select("path").repartition(n_files, "path").mapInPandas(read, RECORD_COLUMNS)


def archive_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records read back from the files."""
    page = lambda c: F.nullif(F.regexp_extract(c, r"(-?\d+)$", 1), F.lit(""))
    archives = write_archives(read_table(spark, source_dir, "pages"), scratch_path(spark, "archives"))
    return read_archives(archives).select(
        page("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").cast("long").alias("refers_to"),
        "digest_ok",
    )
