"""Token ids in length-delimited binary files, with an index for shuffled reads.

A data file is a run of records, each framed as

    length of the payload    unsigned 64-bit
    masked checksum of the length's eight bytes    unsigned 32-bit
    payload: doc_id (signed 64-bit), bytes of each token id (unsigned 8-bit, 2 or 4), token ids
    masked checksum of the payload    unsigned 32-bit

all little-endian.  Ids take two bytes each in a document that has none beyond
16 bits.  A checksum is a CRC-32, rotated right by 15 bits and with a
constant added, so that data which holds checksums has unlike ones itself.  The
index file beside it has two signed 64-bit integers for each record: the byte
where it starts and the number of token ids before it in the file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyshift.llm.files import locate, written_whole
from keyshift.llm.tokens import encoder, read_tokenizer
from keyshift.session import materialize, shuffle_partitions

MASK_DELTA = 0xA282EAD8
# Stands for a null doc_id in a payload.
NO_ID = -(1 << 63)
# Records that one task reads from a file.
SPLIT_RECORDS = 20_000


def masked(data: bytes) -> int:
    """The checksum of the data, as the files hold it."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """The payload as a record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def unframe(data: bytes, at: int) -> bytes:
    """The payload of the record that starts at this byte; damage is an error."""
    length, check = struct.unpack_from("<QI", data, at)
    if masked(data[at : at + 8]) != check:
        raise ValueError(f"record at byte {at}: its length is damaged")
    payload = data[at + 12 : at + 12 + length]
    if len(payload) < length or struct.unpack_from("<I", data, at + 12 + length)[0] != masked(payload):
        raise ValueError(f"record at byte {at}: its payload is damaged")
    return payload


def payload(name: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    return struct.pack("<qB", NO_ID if name is None else name, width) + ids.astype(f"<u{width}").tobytes()


def unpacked(data: bytes) -> tuple[int | None, bytes]:
    """A payload's ``doc_id`` and its ids in four bytes each."""
    name, width = struct.unpack_from("<qB", data)
    return None if name == NO_ID else name, np.frombuffer(data, f"<u{width}", offset=9).astype("<u4").tobytes()


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Write all documents (``doc_id``, ``text``) in ascending ``doc_id`` order.

    Returns a row per file: ``file``, ``records``, ``tokens`` and
    ``first_token``, the number of token ids in the files before it.
    ``end_id`` follows each document.

    A null or empty text is its end id alone.  Null ids come first, and rows
    that share an id lie side by side in the order of their texts.  Other
    columns are ignored.  An empty table writes no file.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        while batch is not None and not batch.num_rows:
            batch = next(batches, None)
        if batch is None:
            return
        part = TaskContext.get().partitionId()
        file, index, at, tokens = f"{folder}/part-{part:06d}.records", [], 0, 0
        with written_whole(file) as out:
            while batch is not None:
                found = encoder(tokenizer).encode(batch.column(1).cast(pa.binary()).to_pylist())
                for name, ids in zip(batch.column(0).to_pylist(), found, strict=True):
                    record = frame(payload(name, np.frombuffer(ids + end, "<u4")))
                    out.write(record)
                    index += (at, tokens)
                    at, tokens = at + len(record), tokens + len(ids) // 4 + 1
                batch = next(batches, None)
        with written_whole(f"{file}.index") as out:
            out.write(np.array(index, "<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [file], "records": [len(index) // 2], "tokens": [tokens]})

    ordered = docs.select(docs["doc_id"].cast("long"), docs["text"]).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = materialize(ordered.mapInArrow(write, "part long, file string, records long, tokens long"), "records")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "records", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first_token"))


def read_records(files: DataFrame) -> DataFrame:
    """Read the records of files that ``write_records`` has listed, in parallel ranges.

    Returns ``doc_id``, ``start`` (the number of token ids before it over all
    files) and ``ids``, little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = locate(row["file"])
                with store.open_input_file(f"{path}.index") as f:
                    last = min(row["records"], row["first"] + SPLIT_RECORDS)
                    index = np.frombuffer(f.read_at(16 * (last + 1 - row["first"]), 16 * row["first"]), "<i8").reshape(-1, 2)
                with store.open_input_file(path) as f:
                    ends = np.append(index[1:, 0], f.size())[: last - row["first"]]
                    for lo in range(0, len(ends), 1000):
                        at, upto = index[lo : lo + 1000][: len(ends) - lo], ends[min(lo + 1000, len(ends)) - 1]
                        data = f.read_at(int(upto - at[0, 0]), int(at[0, 0]))
                        names, ids = zip(*(unpacked(unframe(data, x)) for x in (at[:, 0] - at[0, 0]).tolist()), strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(names, pa.int64()), pa.array(at[:, 1] + row["first_token"]), pa.array(ids, pa.binary())],
                            ["doc_id", "start", "ids"],
                        )

    splits = files.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("records") - 1, F.lit(SPLIT_RECORDS).cast("long"))))
    return splits.repartition(shuffle_partitions(files.sparkSession), F.col("file"), F.col("first")).mapInArrow(read, "doc_id long, start long, ids binary")
