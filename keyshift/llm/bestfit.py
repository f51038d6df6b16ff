"""Packing of documents as they come, each into the open sequence that it fills best.

Only a fixed number of sequences is open at a time.  A bit set holds which
amounts of free space they have, so that the best fit for a document is the
lowest bit from its length on.  If none has room and all places are taken, the
fullest sequence closes.  Where a document lies is known at once, and nothing
but the open sequences' numbers is kept in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from keyshift.llm.tokens import encoder, read_tokenizer

PIECES = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"
TYPES = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.binary()}

# Sequences that a task keeps open.
OPEN_SEQUENCES = 8192
# Token ids that leave a task together, in bytes.
HELD_BYTES = 4 << 20


class OpenSequences:
    """Sequences that still have room, by their free space."""

    def __init__(self, capacity: int, most: int, first: int = 0):
        self.capacity, self.most, self.next = capacity, most, first
        self.free = 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.free ^= 1 << space
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of up to ``capacity`` tokens."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.next
            self.next += 1
        left = space - length
        if left:
            if self.count == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.capacity - space


def pack_best_fit(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) whole into sequences of at most ``capacity`` tokens.

    Only a document of more tokens is cut, into pieces of ``capacity`` tokens and
    a last one that may be shorter.  Returns a row per piece: its document, its
    number and start there, its length, its sequence, its offset there and its
    ``ids`` as little-endian unsigned 32-bit integers.  ``end_id`` follows each
    document.  Pieces fill a sequence without gaps, from offset 0.

    A null or empty text is a document of its end id alone.  Rows that share a
    ``doc_id``, or have none, are packed as documents of their own.  Other
    columns are ignored.  Nothing is shuffled: each task packs the documents it
    reads, and ``sequence_id`` holds the task's number in its upper bits.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 33)
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*held, strict=True), TYPES.values(), strict=True)], list(TYPES))

        for batch in batches:
            found = encoder(tokenizer).encode(batch.column(1).cast(pa.binary()).to_pylist())
            for name, ids in zip(batch.column(0).to_pylist(), found, strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start : 4 * (start + capacity)]
                    held.append((name, piece, start, len(own) // 4, *opened.place(len(own) // 4), own))
                size += len(ids)
                if size >= HELD_BYTES:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(pack, PIECES)
