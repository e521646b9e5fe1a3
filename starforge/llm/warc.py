"""Writes pages to WARC archives and reads archives record by record.

Every record is a gzip member of its own. The reader decompresses one member at a time,
cuts it by its Content-Length and verifies its digests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from starforge.llm.storage import stored
from starforge.session import run_folder

#: Payloads below this size are stored again rather than referred to.
SMALLEST_REVISIT = 100
#: Size at which a new archive is begun.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 16
ID_PREFIX = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(kind: str, headers: dict[str, str], block: bytes, level: int) -> bytes:
    """One WARC record as a gzip member."""
    headers = {"WARC-Type": kind, **headers, "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
               "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    member = zlib.compressobj(level, zlib.DEFLATED, 31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The contents of the gzip members of a stream, one after another."""
    waiting = stream.read(READ_BYTES)
    while waiting:
        member, content = zlib.decompressobj(31), bytearray()
        while not member.eof:
            if not waiting:
                raise EOFError("the archive ends within a record")
            content += member.decompress(waiting)
            waiting = member.unused_data if member.eof else stream.read(READ_BYTES)
        yield bytes(content)
        waiting = waiting or stream.read(READ_BYTES)


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def _check(expected: str, data: bytes, what: str) -> None:
    if expected != f"sha256:{hashlib.sha256(data).hexdigest()}":
        raise ValueError(f"{what} does not have the digest that its record states")


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of each record; names of fields are in lower case.

    Raises ``EOFError`` for a cut archive and ``ValueError`` for a wrong length or digest.
    """
    for content in _members(stream):
        head, _, rest = content.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields["content-length"])
        block = rest[:length]
        if not head.startswith(b"WARC/1.") or rest[length:] != b"\r\n\r\n":
            raise ValueError("a record is not framed by its Content-Length")
        _check(fields["warc-block-digest"], block, "a block")
        http, _, payload = block.partition(b"\r\n\r\n")
        if fields["warc-type"] == "response":
            _check(fields["warc-payload-digest"], payload, "a payload")
        yield fields, _fields(http), payload


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                   level: int = 6) -> DataFrame:
    """Write every page to WARC archives in the shared folder; returns their ``path`` and ``records``.

    Of pages with equal payloads of at least ``SMALLEST_REVISIT`` bytes the one with the
    smallest id is stored, the others refer to it. The list of archives is complete and
    final: files of task attempts that failed are not on it.
    """
    spark = pages.sparkSession
    folder, date = run_folder(spark, "warc"), dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_column), F.lit(""))
    payloads = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), html.alias("html"),
                            F.sha2(html, 256).alias("digest"))
    repeated = stored(payloads.where(F.octet_length("html") >= SMALLEST_REVISIT).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc")
    urn = lambda c: F.concat(F.lit(ID_PREFIX), F.coalesce(F.col(c).cast("string"), F.lit("")))
    rows = payloads.join(repeated, "digest", "left").select(
        urn("id").alias("id"), F.coalesce("url", F.lit("")).alias("url"), "html", "digest",
        F.when(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")), urn("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, name, count = None, "", 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                payload = row["html"].encode()
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
                fields = {"WARC-Record-ID": f"<{quote(row['id'], safe=':')}>", "WARC-Date": date,
                          "WARC-Target-URI": quote(row["url"], safe=":/?#[]@!$&'()*+,;=%"),
                          "WARC-Payload-Digest": f"sha256:{row['digest']}",
                          "Content-Type": "application/http;msgtype=response"}
                if row["refers_to"] is None:
                    out.write(record("response", fields, http.encode() + payload, level))
                else:
                    fields |= {"WARC-Refers-To": f"<{quote(row['refers_to'], safe=':')}>", "WARC-Profile": REVISIT_PROFILE}
                    out.write(record("revisit", fields, http.encode(), level))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return stored(rows.mapInArrow(write, "path string, records long"), "warc")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the archives listed in column ``path``, one at a time in each task.

    Returns a row per record: ``record_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` and ``payload_bytes`` of the full payload, and with
    ``with_payload`` the ``payload`` itself, null for revisits.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            files, inside = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with files.open_input_stream(inside, compression=None) as stream:
                for fields, http, payload in read_records(stream):
                    plain = lambda name: unquote(fields[name][1:-1]).removeprefix(ID_PREFIX) if name in fields else None
                    response = fields["warc-type"] == "response"
                    rows.append((plain("warc-record-id"), unquote(fields["warc-target-uri"]), fields["warc-type"],
                                 plain("warc-refers-to"), fields["warc-payload-digest"].removeprefix("sha256:"),
                                 int(http["content-length"]), payload if response and with_payload else None))
                    size += len(payload)
                    if len(rows) == 5_000 or size > 1 << 24:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    names = ["record_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
    listed = archives.select("path")
    records = listed.repartition(max(1, listed.count())).mapInArrow(
        read, "record_id string, url string, record_type string, refers_to string, payload_digest string, "
              "payload_bytes long, payload binary")
    return records if with_payload else records.drop("payload")


def archive_round_trip(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                       html_column: str = "html") -> DataFrame:
    """Archive all pages, read the archives back and list their records under the pages' ids.

    Null pages have an empty payload. Pages that share an id and a payload are written
    once each; a null id never is the one referred to unless no other page has the
    payload. An empty table gives no archives and no rows.
    """
    kind = pages.schema[id_column].dataType
    records = read_archives(write_archives(pages, id_column, url_column, html_column), with_payload=False)
    page = lambda c: F.when(F.col(c) != "", F.col(c)).cast(kind)
    return records.select(page("record_id").alias(id_column), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))
