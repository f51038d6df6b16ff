"""Benchmark passages inside training documents, found by winnowing.

A document contains a passage if it has ten consecutive words of it, or all of
a shorter one.  Of all k-grams in such a window only the one with the smallest
hash is kept.  It depends on the window's words alone, so a window that both
texts share always has the same one.  Where a document's fingerprints match,
its windows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

WINDOW, GRAM = 10, 5
# Words of benchmark text that travel to the tasks at once; more take further passes.
BLOCK_WORDS = 2_000_000
# Text whose words a task holds at a time.
HELD_BYTES = 4 << 20
# Lower-cases A-Z, keeps digits and all bytes beyond ASCII, and blanks the rest.
WORDS = bytes(c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in range(256)).lower()
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes | None) -> list[bytes]:
    return text.translate(WORDS).split() if text else []


def hashed(found: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh64_digest, found)), "u8")


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each n consecutive words."""
    total = np.zeros(max(0, len(hashes) - n + 1), "u8")
    for i in range(n):
        total = total * FACTOR + hashes[i : i + len(total)]
    return (total ^ total >> np.uint64(32)) * FACTOR


def fingerprints(hashes: np.ndarray, window: int) -> np.ndarray:
    """The smallest k-gram hash in each window."""
    found = grams(hashes, min(GRAM, window))
    n = max(0, len(hashes) - window + 1)
    lowest = found[:n]
    for i in range(1, window - min(GRAM, window) + 1):
        lowest = np.minimum(lowest, found[i : i + n])
    return lowest


def contains(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the values a sorted table has."""
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


class Passages:
    """The windows of some benchmark texts, by length, with the items that have them."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]], window: int):
        self.tables = {}
        for size in {min(window, len(x)) for _, x in items} - {0}:
            own = [(i, x) for i, x in items if min(window, len(x)) == size]
            found = np.concatenate([grams(x, size) for _, x in own])
            owner = np.repeat(np.arange(len(own)), [len(x) - size + 1 for _, x in own])
            order = np.argsort(found, kind="stable")
            prints = np.unique(np.concatenate([fingerprints(x, size) for _, x in own]))
            self.tables[size] = prints, found[order], owner[order], [i for i, _ in own]

    def hits(self, hashes: np.ndarray, doc: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[tuple[int, set]]]]:
        """For each window length: where such windows occur, and the items found in each document."""
        for size, (prints, table, owner, names) in self.tables.items():
            lowest = fingerprints(hashes, size)
            if not len(lowest):
                continue
            # Neighbouring windows mostly share their fingerprint, which is looked up once.
            first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
            known = np.repeat(contains(prints, lowest[first]), np.diff(np.append(first, len(lowest))))
            at = np.flatnonzero(known & (doc[: len(lowest)] == doc[size - 1 :]))
            values = np.zeros(0, "u8")
            if len(at):
                values = np.concatenate([grams(hashes[a[0] : a[-1] + size], size) for a in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1)])
                same = contains(table, values)
                at, values = at[same], values[same]
            found = []
            for a in np.split(np.arange(len(at)), np.flatnonzero(np.diff(doc[at])) + 1) if len(at) else []:
                value = np.unique(values[a])
                spans = zip(np.searchsorted(table, value).tolist(), np.searchsorted(table, value, "right").tolist(), strict=True)
                found.append((int(doc[at[a[0]]]), {names[o] for lo, hi in spans for o in np.unique(owner[lo:hi]).tolist()} - {None}))
            yield size, at, found


def marked(docs: DataFrame, passages: Passages) -> DataFrame:
    """Add the spans and items of these passages to those that the documents have."""
    sent = docs.sparkSession.sparkContext.broadcast(passages)

    def piece(batch: pa.RecordBatch, counts: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        n = len(counts)
        doc, start = np.repeat(np.arange(n), counts), np.append(0, np.cumsum(counts))
        edge = np.zeros(len(hashes) + 1, "i8")
        spans, items = batch.column(3), [set(x) for x in batch.column(4).to_pylist()]
        had = spans.flatten()
        owner = np.repeat(np.arange(n), pa.compute.list_value_length(spans).to_numpy())
        first = had.field("first").to_numpy() + start[owner]
        np.add.at(edge, first, 1)
        np.add.at(edge, first + had.field("words").to_numpy(), -1)
        for size, at, found in sent.value.hits(hashes, doc):
            np.add.at(edge, at, 1)
            np.add.at(edge, at + size, -1)
            for i, names in found:
                items[i] |= names
        hit = np.cumsum(edge)[:-1] > 0
        new = hit & np.append(True, ~hit[:-1] | (doc[1:] != doc[:-1]))[: len(hit)]
        first, total = np.flatnonzero(new), np.append(0, np.cumsum(hit))
        length = np.diff(total[np.append(first, len(hit))]) if len(first) else np.zeros(0, "i8")
        offsets = np.append(0, np.cumsum(np.bincount(doc[first], minlength=n))).astype("i4")
        runs = pa.StructArray.from_arrays([pa.array(first - start[doc[first]]), pa.array(length)], ["first", "words"])
        lists = pa.ListArray.from_arrays(pa.array(offsets), runs)
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts), lists, pa.array([sorted(x) for x in items], pa.list_(pa.int64())), batch.column(5)], ["doc_id", "text", "n_words", "spans", "items", "carried"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts, size, first = [], [], 0, 0
            for i, text in enumerate(x.as_py() for x in batch.column(1).cast(pa.binary())):
                own = words(text)
                found.append(hashed(own))
                counts.append(len(own))
                size += len(text or b"")
                if size >= HELD_BYTES or i == batch.num_rows - 1:
                    yield piece(batch.slice(first, i + 1 - first), np.array(counts), np.concatenate(found))
                    found, counts, size, first = [], [], 0, i + 1

    return docs.mapInArrow(run, docs.schema)


def contaminated_words(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, carry: Sequence[str] = ()) -> DataFrame:
    """Find benchmark passages (``item_id``, ``text``) in all documents (``doc_id``, ``text``).

    Returns, for each row of the documents, ``doc_id``, ``text``, ``n_words``,
    ``spans`` (the runs of words that any shared window covers: ``first`` word
    and number of ``words``), ``items``, the sorted ids whose windows occur, and
    ``carried``, a struct of the columns that ``carry`` names.

    Words are runs of letters a-z in either case, digits and characters beyond
    ASCII.  Null and empty texts have none, and such an item occurs nowhere.  An
    item without an id marks words but isn't listed.  Repeated items are listed
    once; repeated documents are rows of their own.  Other columns are ignored.

    The benchmark travels to the documents, which aren't shuffled.  One of more
    than ``BLOCK_WORDS`` words does so in parts, each in a further pass.
    """
    none = "cast(array() as array<struct<first:long,words:long>>) spans", "cast(array() as array<long>) items"
    carried = F.struct(*(docs[c] for c in carry)) if carry else F.lit(None).cast("boolean")
    out = docs.select(docs["doc_id"].cast("long"), docs["text"], carried.alias("carried")).selectExpr("doc_id", "text", "0L n_words", *none, "carried")
    held, size, passes = [], 0, 0
    for row in benchmark.select(benchmark["item_id"].cast("long"), benchmark["text"]).toLocalIterator():
        held.append((row[0], hashed(words((row[1] or "").encode()))))
        size += len(held[-1][1])
        if size >= BLOCK_WORDS:
            out, held, size, passes = marked(out, Passages(held, window)), [], 0, passes + 1
    return marked(out, Passages(held, window)) if held or not passes else out
