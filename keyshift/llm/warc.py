"""Web pages as WARC 1.1 archives, and a reader that splits large archives.

Each record is a gzip member of its own, so a reader can start at any member.
A page whose payload an earlier page already has is written as a revisit, which
names that page's record instead of repeating the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.files import locate, written_whole
from keyshift.session import materialize, shuffle_partitions

MAGIC = b"\x1f\x8b\x08"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Bytes of an archive that one task owns, and that it reads at a time.
SPLIT_BYTES = 8 << 20
READ_BYTES = 1 << 20
ROWS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
FIELDS = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]


def record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """The page as one gzip member; with ``refers_to`` it is a revisit, without the payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "WARC-Profile": IDENTICAL if revisit else None,
        "WARC-Refers-To": record_id(refers_to) if revisit else None,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block) + (0 if revisit else len(payload)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    parts = (f"WARC/1.1\r\n{lines}\r\n".encode(), block, b"" if revisit else payload, b"\r\n\r\n")
    return b"".join(map(packer.compress, parts)) + packer.flush()


def parse(data: bytes) -> dict | None:
    """The page that an unpacked record holds; None for records of other types."""
    top, _, rest = data.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
    if head["WARC-Type"] not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(head["Content-Length"])].partition(b"\r\n\r\n")
    whole = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    number = lambda name: int(head[name]) if name in head else None
    return {
        "page_id": number("Page-ID"), "url": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"],
        "refers_to": number("Refers-To-Page-ID"), "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": whole, "payload": None if head["WARC-Type"] == "revisit" else payload,
    }


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0) -> DataFrame:
    """Write all pages (``page_id``, ``url``, ``html``) as gzipped archives.

    Returns a row per archive: ``file``, ``records`` and ``bytes``.  Of pages
    with the same payload of at least ``min_payload`` bytes, that with the
    smallest ``page_id`` is a response, and the others are revisits of it.

    A null html is an empty payload.  A null url is left out of its record, and
    characters that a URL can't hold are percent-encoded.  Repeated rows of the
    smallest id are all responses.  A row without an id revisits a page that has
    one, or else is a response.  Other columns are ignored.
    """
    rows = pages.select(pages["page_id"].cast("long"), pages["url"], F.coalesce(F.encode(pages["html"], "utf-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = rows.where(F.length("payload") >= min_payload).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    rows = rows.join(first.drop("n"), "digest", "left").select("page_id", "url", "payload", refers)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        file, n, size = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz", 0, 0
        with written_whole(file) as out:
            while batch is not None:
                for i in range(batch.num_rows):
                    data = record(*(batch.column(c)[i].as_py() for c in range(4)))
                    out.write(data)
                    n, size = n + 1, size + len(data)
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"file": [file], "records": [n], "bytes": [size]})

    return materialize(rows.mapInArrow(write, "file string, records long, bytes long"), "archives")


def members(source: pa.NativeFile, first: int, last: int) -> Iterator[bytes]:
    """The unpacked records whose gzip members start in bytes ``first`` to ``last`` of a file.

    The bytes of a gzip magic number also occur inside members.  A candidate
    counts if what it unpacks to begins as a record does; from there on, each
    member tells where the next one starts.
    """
    data, at = b"", first  # at: where data starts in the file

    def more() -> bool:
        nonlocal data
        new = source.read_at(READ_BYTES, at + len(data))
        data += new
        return bool(new)

    def begins(i: int) -> bool:
        while len(data) - i < 512 and more():
            pass
        try:
            return zlib.decompressobj(31).decompress(data[i : i + 512], 7) == b"WARC/1."
        except zlib.error:
            return False

    while True:
        i = data.find(MAGIC)
        while i < 0:
            keep = min(len(data), len(MAGIC) - 1)
            at, data = at + len(data) - keep, data[len(data) - keep :]
            if at >= last or not more():
                return
            i = data.find(MAGIC)
        at, data = at + i, data[i:]
        if at >= last:
            return
        if begins(0):
            break
        at, data = at + 1, data[1:]
    while at < last and (data or more()):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data and not more():
                raise ValueError(f"the archive ends inside the record at byte {at}")
            parts.append(unpacker.decompress(data))
            at, data = at + len(data) - len(unpacker.unused_data), unpacker.unused_data
        yield b"".join(parts)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages of all archives in a folder, each archive by several tasks.

    A task owns the records that start in its range of bytes.  Revisits have no
    payload, but the digest and length of the one they refer to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                store, path = locate(row["path"])
                rows, size = [], 0
                with store.open_input_file(path) as source:
                    for data in members(source, row["first"], row["first"] + SPLIT_BYTES):
                        if page := parse(data):
                            rows.append(page)
                            size += len(data)
                        if size >= SPLIT_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(SPLIT_BYTES).cast("long")))
    return files.select("path", first.alias("first")).repartition(shuffle_partitions(spark), F.col("path"), F.col("first")).mapInArrow(read, ROWS)
