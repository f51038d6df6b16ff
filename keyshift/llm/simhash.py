"""Near-duplicate documents by SimHash fingerprints, looked up with a Golay code.

Fingerprints that differ in three bits or fewer are linked.  A fingerprint is
cut into three segments; three differing bits leave at least two of them with
one difference at most.  The binary Golay code has a codeword within three bits
of every segment, so similar segments decode to the same or to neighbouring
codewords.  Pairs of codewords are the keys of a join, whose candidates are
then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from keyshift.llm.components import roots
from keyshift.session import materialize

SEED = 42
# First bit and number of bits of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# The Golay code's generator: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
CODE_BITS, CHECK_BITS = 23, 11


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64 majority bits over the hashes of all shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda at, n: at + 1 + n))
    starts = [0, *(x + 1 for x in ends)]
    pieces = zip(starts, ends[shingle - 1 :]) if len(words) >= shingle else ((0, len(joined)),)
    hashes = np.frombuffer(b"".join([xxh64_digest(joined[a:b], SEED) for a, b in pieces]), "u1").reshape(-1, 8)
    step = 1 << 16
    ones = sum(np.unpackbits(hashes[i : i + step], axis=1).sum(0, "i8") for i in range(0, len(hashes), step))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits, as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle) for x in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(found, "u8").view("i8"))], ["doc_id", "fingerprint"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, "doc_id long, fingerprint long")


@lru_cache(maxsize=1)
def code() -> tuple[np.ndarray, np.ndarray]:
    """The check bits of each bit; for all check bits, the errors of up to four bits that give them.

    Every vector has one codeword within three bits.  Where that is three bits
    away, five more are four bits away; other rows repeat their only one.
    """
    checks, value = [], 1
    for _ in range(CODE_BITS):
        checks.append(value)
        value <<= 1
        if value >> CHECK_BITS:
            value ^= GENERATOR
    near: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(CODE_BITS), weight):
            check = 0
            for b in bits:
                check ^= checks[b]
            near[check].append(sum(1 << b for b in bits))
    return np.array(checks), np.array([x if len(x) == 6 else x[:1] * 6 for x in near])


def codewords(segment: np.ndarray) -> np.ndarray:
    """Numbers of the codewords near each segment: the nearest, and up to five more.

    If two segments differ in one bit, the nearest codeword of either is among
    those of the other.
    """
    checks, near = code()
    found = np.zeros(len(segment), "i8")
    for bit, check in enumerate(checks):
        found ^= (segment >> bit & 1) * check
    return (segment[:, None] ^ near[found]) >> CHECK_BITS


def keys(prints: np.ndarray, wide_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows and join keys: for each two segments, several codewords of one and the nearest of the other."""
    words = [codewords((prints.view("u8") >> np.uint64(at)).astype("i8") & (1 << n) - 1) for at, n in SEGMENTS]
    rows, found = [], []
    for pair, (i, j) in enumerate(combinations(range(3), 2)):
        wide, narrow = (words[i], words[j][:, :1]) if wide_first else (words[j], words[i][:, :1])
        first, second = (wide, narrow) if wide_first else (narrow, wide)
        new = np.ones(wide.shape, bool)
        new[:, 1:] = wide[:, 1:] != wide[:, :1]
        rows.append(np.nonzero(new)[0])
        found.append((pair << 24 | first << 12 | second)[new])
    return np.concatenate(rows), np.concatenate(found)


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct ``fingerprint`` values that differ in up to ``distance`` <= 3 bits."""
    if not 0 <= distance <= 3:
        raise ValueError("the keys find differences of up to 3 bits")

    def keyed(name: str, wide_first: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(0).to_numpy()
                rows, found = keys(values, wide_first)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(values[rows])], ["key", name])

        return prints.select("fingerprint").mapInArrow(run, f"key long, {name} long")

    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    a, b = keyed("a", True), keyed("b", False)
    return a.join(b, (a["key"] == b["key"]) & near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group all documents (``doc_id``, ``text``) by linked fingerprints.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` that links lead to.  Equal texts share a fingerprint
    and so a component, without a link for each pair.

    Null, empty and blank texts have fingerprint 0, which is linked like any
    other.  Each row gives a row, repeated ones too.  A row without a ``doc_id``
    is grouped, but can't name its component.  Other columns are ignored.
    """
    found = materialize(fingerprints(docs, shingle), "fingerprints")
    prints = materialize(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    stars = roots(links(prints, distance))
    rooted = prints.join(stars, prints["fingerprint"] == stars["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
