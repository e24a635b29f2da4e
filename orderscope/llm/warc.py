"""Web archives: writing pages as WARC records and reading archives back.

Every record is a gzip member of its own. The reader goes through an archive once,
decompressing a block at a time, takes each record's extent from its
Content-Length and checks digests, so an archive's size does not matter. Archives
are opened by URI, so they can lie in any store that pyarrow reaches.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.shared import shared_folder, stored

#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT = 100
#: Compressed bytes that the reader takes from storage at a time.
BLOCK = 1 << 18
RECORD_ID = "<urn:page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string, "
               "record_type string, refers_to long, payload binary")


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record. A revisit keeps the HTTP head, which tells the payload's
    size, and leaves out the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": RECORD_ID.format(page_id),
            "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}"}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~|^`{}\\\"<>")
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head |= {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
             "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(text.encode() + block + b"\r\n\r\n") + pack.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one after another."""
    rest = b""
    while rest or (rest := stream.read(BLOCK)):
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not rest and not (rest := stream.read(BLOCK)):
                raise ValueError("the archive ends inside a record")
            parts.append(unpack.decompress(rest))
            rest = unpack.unused_data
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of every record. Raises ValueError
    for a wrong length or a block that does not match its digest."""
    for member in _members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = _fields(head)
        size = int(fields["content-length"])
        block = rest[:size]
        if not head.startswith(b"WARC/") or len(block) != size or rest[size:] != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} has a wrong length")
        if (digest := fields.get("warc-block-digest")) and digest != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError(f"record {fields.get('warc-record-id')} does not match its digest")
        yield fields, block


def with_originals(pages: DataFrame) -> DataFrame:
    """Columns page_id, url, payload (bytes, empty for a null html), digest and
    refers_to: for payloads of at least ``LEAST_REVISIT`` bytes that several pages
    share, the smallest page_id, except on that page itself."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    return rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes pages (page_id, url, html) to archives in ``folder`` and returns their
    URIs as ``archive`` with the number of ``records``.

    One archive per partition. A repeated task writes a new file and only files of
    tasks that ended are listed. The default folder is new and lies under the
    session's checkpoint folder. Tables without rows give no archive.
    """
    folder = folder or shared_folder(pages.sparkSession)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        name, n, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(posixpath.join(path, name), compression=None)
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                out.write(record(row.page_id, row.url, row.payload, row.digest, refers_to, date))
                n += 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [n]})

    return stored(with_originals(pages).mapInPandas(write, "archive string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """A row per record of the archives whose URIs are in ``archive``, with the columns
    of ``READ_SCHEMA``. Digest and size are those of the full payload; a revisit has
    a null ``payload``. A payload that does not match its digest raises ValueError."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in READ_SCHEMA.split(", ")]
        for archive in (a for batch in batches for a in batch["archive"]):
            store, path = fs.FileSystem.from_uri(archive if "://" in archive or archive.startswith("file:") else f"file://{archive}")
            rows, held = [], 0
            with store.open_input_stream(path, compression=None) as stream:
                for fields, block in records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, kind = fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"]
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
                    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
                    rows.append((number("warc-record-id"), fields.get("warc-target-uri"), int(_fields(http)["content-length"]), digest,
                                 kind, number("warc-refers-to"), payload if kind == "response" else None))
                    if (held := held + len(payload)) > 1 << 24 or len(rows) >= 5000:
                        yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})

    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("archive").repartition(n, "archive").mapInPandas(read, READ_SCHEMA)
