"""Removal of passages that occur earlier in the corpus, by suffix arrays.

A suffix array sorts the suffixes of a text, so equal strings lie side by side.
One of a whole corpus fits no machine, and most text has no copy at all, so the
work is narrowed first.  Every 100-byte string has an anchor, the first of its
32-byte pieces with the smallest hash, which depends on the string alone.
Neighbouring strings mostly share their anchor; they make up a run.  Equal
strings thus lie in runs with equal anchors, as far from them:

1. Runs are gathered by anchor.  A run whose text is the same as an earlier
   one's is removed whole.  Of others with the same anchor, those strings go on
   that may have a copy: each covers one of four longer pieces around the
   anchor, of which short hashes are compared.
2. What remains of the runs is sorted by anchor and cut into shards of bounded
   size.  As equal strings have their anchors in the same place, only the
   suffixes that start at an anchor are sorted, once as the text goes on from
   there and once as it goes back.  The prefixes that neighbours have in common
   show which strings are equal.
3. Shards that may share an anchor pass on their distinct strings.  Each is sent
   to its place among sampled bounds by binary search, where equal ones meet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyshift.llm.suffix_arrays import common_prefixes, suffix_array
from keyshift.session import materialize, shuffle_partitions

PIECE = 32
# Text that a task looks at together, and bytes of runs that are compared at once.
HELD_BYTES, SHARD_BYTES = 1 << 20, 1 << 21
FACTOR = np.uint64(0x9E3779B97F4A7C15)
NO_ID = -(1 << 63)
# Pieces around an anchor, and bits of the hash of each.
SIDES, SIDE_BITS = 4, 15
# Texts that a task cuts before it passes them on.
CUT_TEXTS = 500
# Runs of one anchor that a task compares at once; of more, all go on.
HELD_RUNS = 1 << 20


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for two; their order counts."""
    total = a * FACTOR + b
    return (total ^ total >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def piece_hashes(text: np.ndarray) -> np.ndarray:
    """A hash for the bytes from each place on, ``PIECE`` of them."""
    found, size = np.random.default_rng(7).integers(0, 1 << 63, 256, "u8")[text], 1
    while size < PIECE:
        found = mixed(found[:-size], found[size:])
        size *= 2
    return found ^ found >> np.uint64(32)


def runs(text: np.ndarray, doc: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of strings, place and hash of the anchor, text hash and side hashes of each run, in order."""
    n = len(text) - length + 1
    if n <= 0:
        return (np.zeros(0, "i8"),) * 3 + (np.zeros(0, "u8"),) * 2 + (np.zeros(0, "i8"),)
    pieces = piece_hashes(text)
    # Half of each hash with its place behind it, so that the first of equal pieces is the lowest.
    lowest, size, window = pieces >> np.uint64(32) << np.uint64(32) | np.arange(len(pieces), dtype="u8"), 1, length - PIECE + 1
    while 2 * size <= window:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), 2 * size
    place = np.minimum(lowest[:n], lowest[window - size : window - size + n]).astype("u4")
    inside = doc[:n] == doc[length - 1 :]
    edge = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])))
    kept = inside[edge]
    start, count = edge[kept], np.diff(edge, append=n)[kept]
    place = place[start].astype("i8")
    whole = count.astype("u8")
    for first in (start, start + count - 1):
        for i in [*range(0, length - PIECE, PIECE), length - PIECE]:
            whole = mixed(whole, pieces[first + i])
    return start, count, place, pieces[place], whole, sides(pieces, start, count, place, length)


def reach(side: int, length: int) -> tuple[int, int]:
    """The fewest and the most bytes that strings of this side start before their anchor."""
    window = length - PIECE + 1
    step = -(-window // SIDES)
    return side * step, min(side * step + step, window) - 1


def sides(pieces: np.ndarray, start: np.ndarray, count: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the pieces around each run's anchor that its strings cover; 0 for the others."""
    found = np.zeros(len(start), "i8")
    for side in range(SIDES):
        # Strings that start so many bytes before the anchor share the piece from the first to the last of them.
        least, most = reach(side, length)
        first, last = place - least, place - most + length - PIECE
        middle = np.minimum(first + PIECE, last)
        value = mixed(mixed(*(pieces[np.clip(x, 0, len(pieces) - 1)] for x in (first, middle))), pieces[np.clip(last, 0, len(pieces) - 1)])
        touched = (place - start >= least) & (place - (start + count - 1) <= most)
        found = found << SIDE_BITS | np.where(touched, (value >> np.uint64(64 - SIDE_BITS)).astype("i8") | 1, 0)
    return found


def related(anchor: np.ndarray, side: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The fewest and the most bytes before their anchor at which strings of each run may equal another run's.

    Runs are sorted by anchor.  Of one that can't share a string, the fewest are more than the most.
    """
    group = np.cumsum(np.append(0, anchor[1:] != anchor[:-1])[: len(anchor)])
    fewest, furthest = np.full(len(group), length), np.full(len(group), -1)
    several = np.flatnonzero(np.bincount(group)[group] > 1)
    for i in range(SIDES):
        value = side[several] >> (SIDES - 1 - i) * SIDE_BITS & (1 << SIDE_BITS) - 1
        at, value = several[value > 0], value[value > 0]
        _, same, n = np.unique(group[at] << SIDE_BITS | value, return_inverse=True, return_counts=True)
        at = at[n[same] > 1]
        least, most = reach(i, length)
        fewest[at], furthest[at] = np.minimum(fewest[at], least), most
    return fewest, furthest


def judge(batches: Iterator[pa.RecordBatch], most: int, length: int) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by anchor, text hash and place, keep the settled ones and what goes on of others."""
    held: pa.RecordBatch | None = None
    crowded = False  # whether earlier rows of the first anchor are gone already
    for batch in chain(batches, [None]):
        rows = batch if held is None else held if batch is None else pa.concat_batches([held, batch])
        if rows is None or not rows.num_rows:
            continue
        anchor, whole, key, version, start, end, lead, side = (rows.column(i).to_numpy() for i in range(8))
        upto = rows.num_rows if batch is None else int(np.searchsorted(anchor, anchor[-1]))
        full = upto == 0 and rows.num_rows > most
        if upto == 0 and not full:
            held = rows
            continue
        # Of a crowded anchor the last run stays, for the next ones to compare with.
        upto = rows.num_rows if full else upto
        same = np.append(False, (anchor[1:] == anchor[:-1]) & (whole[1:] == whole[:-1]))
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
        settled = rows.column(8).to_numpy(zero_copy_only=False) | same & ((key != key[first]) | (version != version[first]) | (start != start[first]))
        fresh = np.flatnonzero(~settled & ~same)
        fresh = fresh[fresh < upto]
        fewest, furthest = related(anchor[fresh], side[fresh], length)
        if full or crowded:
            here = anchor[fresh] == anchor[0]
            fewest[here], furthest[here] = 0, length
        # Strings of a run that can't have a copy are cut off at its ends.
        place = start[fresh] + lead[fresh]
        fewest, furthest = np.maximum(fewest, place - end[fresh] + length), np.minimum(furthest, lead[fresh])
        goes_on = np.zeros(len(same), bool)
        goes_on[fresh] = fewest <= furthest
        start, end, lead = start.copy(), end.copy(), lead.copy()
        start[fresh], end[fresh], lead[fresh] = place - furthest, place - fewest + length, furthest
        keep = (settled | goes_on) & (np.arange(len(same)) < upto)
        keep[0] &= not crowded
        columns = [np.where(settled, 0, anchor), key, version, start, end, lead, settled]
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in columns], ["anchor", "key", "version", "start", "end", "lead", "settled"])
        held = rows.slice(first[-1], 1) if full else rows.slice(upto)
        crowded = full


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``key``, ``version``, ``start`` and ``end`` of text that also starts earlier; spans may overlap.

    ``docs`` has ``key``, ``version`` and ``body``, the text in bytes.
    """
    place = ["key", "version", "start"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pa.compute.binary_length(batch.column(2)).to_numpy())
            for rows in np.split(np.arange(len(size)), np.flatnonzero(np.diff(size // HELD_BYTES)) + 1):
                part = batch.slice(rows[0], len(rows)).sort_by([("key", "ascending"), ("version", "ascending")])
                yield gathered(part)

    def gathered(part: pa.RecordBatch) -> pa.RecordBatch:
        bodies = part.column(2).to_pylist()
        sizes = np.array([len(x) for x in bodies])
        first, doc = np.append(0, np.cumsum(sizes)), np.repeat(np.arange(len(sizes)), sizes)
        start, count, middle, anchor, whole, side = runs(np.frombuffer(b"".join(bodies), "u1"), doc, length)
        owner = doc[start] if len(start) else start
        key, version = (part.column(i).to_numpy() for i in (0, 1))
        # Rows of one document with the same text are one document.
        same = np.append(False, (key[1:] == key[:-1]) & (version[1:] == version[:-1]))
        if same.any():
            fresh = ~same[owner]
            start, count, middle, anchor, whole, side, owner = (x[fresh] for x in (start, count, middle, anchor, whole, side, owner))
        # Of equal runs found here, all but the first are settled, and neighbours among them joined.
        order = np.argsort(mixed(anchor, whole), kind="stable")
        equal = np.append(False, (anchor[order[1:]] == anchor[order[:-1]]) & (whole[order[1:]] == whole[order[:-1]]))[: len(order)]
        later = np.zeros(len(order), bool)
        later[order] = equal
        end = start + count - 1 + length
        old = np.flatnonzero(later)
        head = np.append(True, (start[old[1:]] > end[old[:-1]]) | (owner[old[1:]] != owner[old[:-1]]))[: len(old)]
        tail = old[np.append(head[1:], True)[: len(old)]]
        old, new = old[head], np.flatnonzero(~later)
        both = np.append(new, old)
        begin, stop = start[both] - first[owner[both]], np.append(end[new], end[tail]) - first[owner[both]]
        settled = np.arange(len(both)) >= len(new)
        # Settled rows have no need to meet others, and are spread by their place.
        anchor = np.where(settled, mixed(both.astype("u8"), anchor[both] + begin.astype("u8")), anchor[both])
        lead = (middle - start)[both].astype("i4")
        columns = [anchor.view("i8"), whole[both].view("i8"), key[owner[both]], version[owner[both]], begin, stop, lead, side[both], settled]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "whole", *place, "end", "lead", "side", "settled"])

    run = "key long, version int, start long, end long, lead int"
    found = docs.select("key", "version", "body").mapInArrow(scan, f"anchor long, whole long, {run}, side long, settled boolean")
    found = found.repartition(shuffle_partitions(docs.sparkSession), "anchor").sortWithinPartitions("anchor", "whole", *place)
    found = materialize(found.mapInArrow(lambda batches: judge(batches, HELD_RUNS, length), f"anchor long, {run}, settled boolean"), "runs")
    body = F.substring("body", F.col("start").cast("int") + 1, (F.col("end") - F.col("start")).cast("int"))
    partial = found.where("not settled").join(docs, ["key", "version"]).select("anchor", *place, "lead", body.alias("body"))
    partial = materialize(partial, "runs").repartitionByRange("anchor", "key").sortWithinPartitions("anchor")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pa.compute.binary_length(batch.column(5)).to_numpy())
            for rows in np.split(np.arange(len(size)), np.flatnonzero(np.diff(size // SHARD_BYTES)) + 1):
                if len(rows):
                    yield shard(batch.slice(rows[0], len(rows)), length)

    compared = materialize(partial.mapInArrow(compare, "key long, version int, start long, end long, string binary"), "shards")
    strings = compared.where("string is not null").repartitionByRange("string")
    merged = strings.withColumn("n", F.rank().over(Window.partitionBy("string").orderBy(*place))).where("n > 1")
    return found.where("settled").select(*place, "end").union(compared.where("string is null").select(*place, "end")).union(merged.select(*place, "end"))


def shard(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Spans of these runs' strings that start earlier in another of them.

    Other shards may have runs with the first or last anchor.  The earliest of
    equal strings with such an anchor are returned too, with the string itself.
    """
    anchor, key, version, start, lead = (rows.column(i).to_numpy() for i in range(5))
    n, (_, offsets, data) = rows.num_rows, rows.column(5).buffers()
    bounds = np.frombuffer(offsets, "i4")[rows.column(5).offset :][: n + 1].astype("i8")
    data = data[bounds[0] : bounds[-1]].to_pybytes()
    text, first, size = np.frombuffer(data, "u1"), bounds[:-1] - bounds[0], np.diff(bounds)
    middle = start + lead
    order = np.lexsort((middle, version, key))
    # A document that comes twice has the same runs twice.
    fresh = np.ones(n, bool)
    fresh[order[1:]] = np.logical_or.reduce([x[order[1:]] != x[order[:-1]] for x in (key, version, middle)])
    rank = np.empty(n, "i8")
    rank[order] = np.arange(n)
    onward, back = (Neighbours(*x, length) for x in ((text, first + lead), (text[::-1], len(text) - first - lead)))
    # Whether the string that starts so many bytes before a run's anchor has an earlier copy; none starts at the outer rows.
    window, bits = length - PIECE + 1, n.bit_length()
    later, passed = np.zeros((window + 2, n), bool), []
    edge = (anchor == anchor[0]) | (anchor == anchor[-1])
    for before in range(window):
        own = np.flatnonzero(fresh & (before <= lead) & (before >= lead - size + length))
        # Equal strings have the same text on both sides of the anchor.
        string = np.sort((back.groups(before)[own] << bits | onward.groups(length - before)[own]) << bits | rank[own])
        found, string = order[string & (1 << bits) - 1], string >> bits
        copy = np.append(False, string[1:] == string[:-1])[: len(string)]
        later[before + 1, found[copy]] = True
        found = found[~copy]
        found = found[edge[found]]
        passed.append((found, np.full(len(found), before)))
    # Neighbouring strings of a run make one span.
    later = later.T.copy()
    change = later[:, 1:] != later[:, :-1]
    (owner, low), (_, high) = (np.nonzero(change & x) for x in (later[:, 1:], later[:, :-1]))
    single, before = (np.concatenate(x) for x in zip(*passed, strict=True))
    at = (first + lead)[single] - before
    strings = [None] * len(owner) + [data[i : i + length] for i in at.tolist()]
    owner, low, high = np.append(owner, single), np.append(low, before), np.append(high - 1, before)
    columns = [key[owner], version[owner], middle[owner] - high, middle[owner] - low + length]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(strings, pa.binary())], ["key", "version", "start", "end", "string"])


class Neighbours:
    """Some suffixes of a text in their order, to tell which of them begin alike."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, depth: int):
        self.order = suffix_array(text, starts, depth)
        self.shared = common_prefixes(text, starts[self.order], depth)

    def groups(self, size: int) -> np.ndarray:
        """A number for each suffix, the same for those with the same first ``size`` bytes."""
        found = np.empty(len(self.order), "i8")
        found[self.order] = np.cumsum(self.shared < size) - 1
        return found


def remove_repeats(docs: DataFrame, length: int = 100, carry: Sequence[str] = ()) -> DataFrame:
    """Remove each byte of all documents (``doc_id``, ``text``) that a repeated string covers.

    A string of ``length`` bytes is repeated if it also starts earlier: in a
    document with a smaller ``doc_id``, or further up in the same one.  Strings
    are judged on the input, may overlap, and never reach across documents.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed runs of
    bytes, ``start`` and ``end``), ``kept``, the bytes that remain, and ``carried``,
    a struct of the columns that ``carry`` names.

    Null and empty texts have no bytes.  Rows that repeat as a whole are one
    document, so neither is removed for the other; different texts with the same
    id are ordered by a hash.  Rows without an id come first.  Other columns are
    ignored.
    """
    if length < 2 * PIECE:
        raise ValueError(f"strings need {2 * PIECE} bytes at least")
    body = F.coalesce(F.encode(docs["text"], "utf-8"), F.lit(b""))
    carried = F.struct(*(docs[c] for c in carry)) if carry else F.lit(None).cast("boolean")
    texts = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("key"), body.alias("body"), carried.alias("carried"))
    texts = texts.select("key", F.hash("body").alias("version"), "body", "carried")
    spans = repeated_spans(texts.drop("carried"), length).groupBy("key", "version").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x.slice(i, CUT_TEXTS) for x in batches for i in range(0, x.num_rows, CUT_TEXTS)):
            joined, kept = [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                whole: list[dict] = []
                for span in sorted(found or [], key=lambda s: s["start"]):
                    if whole and span["start"] <= whole[-1]["end"]:
                        whole[-1]["end"] = max(whole[-1]["end"], span["end"])
                    else:
                        whole.append(span)
                edges = [0, *(x for s in whole for x in (s["start"], s["end"])), len(text)]
                joined.append(whole)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.compute.binary_length(batch.column(1)).cast(pa.int64()), pa.array(joined, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()), batch.column(3)],
                ["doc_id", "n_bytes", "spans", "kept", "carried"],
            )

    whole = texts.join(spans, ["key", "version"], "left").select(F.nullif("key", F.lit(NO_ID)).alias("doc_id"), "body", "spans", "carried")
    return whole.mapInArrow(cut, f"doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary, carried {dict(texts.dtypes)['carried']}")
