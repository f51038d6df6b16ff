"""Packing of tokenized documents into training sequences of one length.

Attention costs grow with the square of a piece's length, the rest of a model
linearly.  Sequences that hold the same number of tokens can thus differ much
in cost, and the slowest one holds up a training step.  Documents are assigned
by descending length, each to the cheapest sequence that still has room for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from keyshift.llm.tokens import encoder, read_tokenizer

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
FIELDS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

# Documents are packed together up to so many tokens.  Each such group pads one sequence at most.
GROUP_TOKENS = 1 << 20
# Length at which a piece's quadratic cost equals its linear cost.
BALANCED_LENGTH = 4096


def assign(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once.

    As many sequences are filled as the tokens need.  Whole sequences are cut
    from long documents first.  What remains of each document goes, in
    descending length, to the cheapest sequence with room for it; one that fits
    nowhere is cut to fill the cheapest sequence that has any room.
    """
    pieces, used = [], 0
    for doc in np.flatnonzero(lengths >= capacity).tolist():
        for start in range(0, int(lengths[doc]) - capacity + 1, capacity):
            pieces.append((doc, start, capacity, used, 0))
            used += 1
    rest = lengths % capacity
    n = -(-int(rest.sum()) // capacity)
    room, cost = np.full(n, capacity), np.zeros(n)
    for doc in np.argsort(-rest, kind="stable").tolist():
        left, start = int(rest[doc]), int(lengths[doc] - rest[doc])
        while left:
            fits = room >= left
            at = int(np.argmin(np.where(fits if fits.any() else room > 0, cost, np.inf)))
            take = min(left, int(room[at]))
            pieces.append((doc, start, take, used + at, capacity - int(room[at])))
            room[at] -= take
            cost[at] += take + take * take / BALANCED_LENGTH
            left, start = left - take, start + take
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    Returns a row per piece: its document, its start and length there, the
    document's tokens, its sequence, its offset there and its ``ids`` as
    little-endian unsigned 32-bit integers.  ``end_id`` follows each document.
    Pieces fill a sequence without gaps, from offset 0.

    A null or empty text is a document of its end id alone.  Rows that share a
    ``doc_id``, or have none, are packed as documents of their own.  Other
    columns are ignored.  Nothing is shuffled: each task packs the documents it
    reads, and ``sequence_id`` holds the task's number in its upper bits.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        names, texts, held = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal first
            lengths = np.array([len(x) // 4 for x in texts])
            pieces = assign(lengths, capacity)
            doc, start, length, sequence, offset = np.array(pieces, "i8").T
            ids = [texts[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces]
            out = [pa.array([names[d] for d in doc.tolist()], pa.int64()), start, length, lengths[doc], first + sequence, offset, pa.array(ids, pa.binary())]
            first += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in out], FIELDS)

        for batch in batches:
            found = encoder(tokenizer).encode(x.as_py() for x in batch.column(1).cast(pa.binary()))
            for name, ids in zip(batch.column(0).to_pylist(), found, strict=True):
                names.append(name)
                texts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= GROUP_TOKENS:
                    yield packed()
                    names, texts, held = [], [], 0
        if names:
            yield packed()

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(pack, PIECES)
