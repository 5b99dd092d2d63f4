"""Web pages as WARC archives: writing them, and reading them back in sequence.

Every record is a gzip member of its own, so a reader can go through an archive
with a small buffer: it inflates a member as the bytes come in, reads the header,
and takes exactly as many bytes as the header's content length says. Digests of
the block and the payload are checked on the way. A page whose payload another
page has too is stored once; the others are revisit records that name it.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.frames import kept, table
from tillbook.session import new_output_dir

#: Payloads shorter than this are always stored whole.
LEAST_SHARED = 1000
BUFFER = 1 << 20
LEVEL = 3
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_SAFE = "".join(map(chr, range(0x21, 0x7F)))


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member. With ``refers_to`` it is a revisit of that page's record and
    holds the HTTP header alone, whose content length is still the payload's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        header.append(f"WARC-Target-URI: {quote(url, safe=URL_SAFE)}")
    if refers_to is not None:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    header += [f"WARC-Payload-Digest: {_digest(payload)}", f"WARC-Block-Digest: {_digest(block)}",
               "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    squeeze = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return squeeze.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """For each gzip member of ``stream`` its inflated parts, as they come."""
    rest = stream.read(BUFFER)

    def parts() -> Iterator[bytes]:
        nonlocal rest
        member = zlib.decompressobj(31)
        while not member.eof:
            if not (rest := rest or stream.read(BUFFER)):
                raise ValueError("archive ends within a record")
            part = member.decompress(rest, BUFFER)
            rest = member.unused_data if member.eof else member.unconsumed_tail
            yield part

    while rest or (rest := stream.read(BUFFER)):
        yield parts()


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of every record of an archive."""
    for parts in _members(stream):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            part = next(parts, None)
            if part is None:
                raise ValueError("record without a complete header")
            data += part
        version, *lines = data[:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:20]!r}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        del data[:end + 4]
        for part in parts:
            data += part
        length = int(fields["content-length"])
        if data[length:] != b"\r\n\r\n":
            raise ValueError(f"{fields.get('warc-record-id')}: content length {length} doesn't frame the record")
        yield fields, bytes(data[:length])


def _revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, refers_to)`` of the pages whose payload a page with a larger id has too."""
    digests = kept(pages.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("bytes"))
                   .where(F.col("bytes") >= LEAST_SHARED))
    last = digests.groupBy("digest", "bytes").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
    return digests.join(last.where("copies > 1"), ["digest", "bytes"]).where("page_id < refers_to").select("page_id", "refers_to")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages(page_id, url, html)`` under ``folder``, which all executors can
    reach; returns ``(path, records)`` of each archive.

    A null html counts as empty, a null url is left out, and other columns are
    ignored. Rows with a null ``page_id`` are left out, as nothing could name them.
    Every attempt of a task writes a file of its own, and only those of successful
    attempts are listed, so a lost executor leaves no record out or in twice.
    """
    pages = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, base = fs.FileSystem.from_uri(folder)
        target.create_dir(base, recursive=True)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with target.open_output_stream(posixpath.join(base, name), compression=None) as out:
            for batch in batches:
                for page, url, payload, refers in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                    out.write(warc_record(page, url, bytes(payload), None if pd.isna(refers) else int(refers), date))
                    count += 1
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [count]})

    return kept(pages.join(_revisits(pages), "page_id", "left").mapInPandas(archive, "path string, records long"))


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of all archives listed in ``archives(path)``, one row each.

    ``payload_bytes`` and ``payload_digest`` (lower-case hex SHA-1) describe the full
    payload, also of a revisit, whose own ``payload`` is null. ``intact`` says that
    the recorded digests fit what was read. A broken frame stops the job.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            source, name = fs.FileSystem.from_uri(path)
            with source.open_input_stream(name, compression=None) as stream:
                rows, size = [], 0
                for fields, block in read_records(stream):
                    rows.append(_row(fields, block, with_payload))
                    size += len(block)
                    if size > 16 * BUFFER or len(rows) == 5000:
                        yield pd.DataFrame(rows, columns=COLUMNS)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=COLUMNS)

    # A task for each archive; tasks of few rows would otherwise be merged into one.
    return archives.select("path").repartitionByRange(max(1, archives.count()), "path").mapInPandas(read, RECORD)


RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, intact boolean, payload binary")
COLUMNS = [c.split()[0] for c in RECORD.split(", ")]


def _row(fields: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    header, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in header.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    whole = fields["warc-type"] == "response"
    intact = fields["warc-block-digest"] == _digest(block) and (
        not whole or len(payload) == length and fields["warc-payload-digest"] == _digest(payload))
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    return (number("warc-record-id"), fields.get("warc-target-uri"), fields["warc-type"], number("warc-refers-to"), length,
            digest, intact, payload if whole and with_payload else None)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back: what does each record hold?"""
    archives = write_archives(table(spark, data_dir, "pages"), new_output_dir(spark, "archives"))
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
