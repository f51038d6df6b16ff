"""Fill-in-the-middle examples, arranged as piece tables.

A document is a list of descriptors, each a range of one of two buffers that
never change: the text and the sentinels.  Cutting a document splits a
descriptor, and arranging it permutes descriptors, so no text is copied until
the example is written.  The inverse permutation gives the document back.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"

# The sentinels that stand before a document's prefix, middle and suffix.
SENTINELS = b"<P>", b"<M>", b"<S>"
# The order of prefix (0), middle (1) and suffix (2) in each form.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
# Text whose examples leave a task together.
HELD_BYTES = 4 << 20

Pieces = list[tuple[int, int, int]]


def cut(pieces: Pieces, at: int) -> Pieces:
    """Split the last descriptor (buffer, first, end) at an offset of its buffer."""
    *before, (buffer, first, end) = pieces
    return [*before, (buffer, first, at), (buffer, at, end)]


def spread(pieces: Pieces, buffers: tuple[bytes, bytes]) -> Iterator[memoryview]:
    """The bytes of each descriptor in turn."""
    views = tuple(map(memoryview, buffers))
    return (views[buffer][first:end] for buffer, first, end in pieces)


def digest(pieces: Pieces, buffers: tuple[bytes, bytes]) -> str:
    found = hashlib.sha256()
    for part in spread(pieces, buffers):
        found.update(part)
    return found.hexdigest()


def marks() -> Pieces:
    """The descriptors of the sentinels in their buffer."""
    ends = np.cumsum([0, *map(len, SENTINELS)]).tolist()
    return [(1, a, b) for a, b in zip(ends, ends[1:], strict=False)]


def arrange(pieces: Pieces, form: str) -> Pieces:
    """Prefix, middle and suffix in the order of the form, each behind its sentinel."""
    sentinel = marks()
    return [p for i in FORMS[form] for p in (sentinel[i], pieces[i])]


def rebuild(output: bytes, form: str | None) -> bytes:
    """The document that an example was made of."""
    if form not in FORMS:
        return output
    order, pieces = FORMS[form], [(0, 0, len(output))]
    for i in order:
        at = output.index(SENTINELS[i], pieces[-1][1])
        pieces = cut(cut(pieces, at), at + len(SENTINELS[i]))
    # Behind the empty start, every second descriptor is a sentinel.
    arranged = pieces[2::2]
    return b"".join(spread([arranged[order.index(i)] for i in range(3)], (output, b"")))


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included."""
    ends = np.flatnonzero(np.frombuffer(text, "u1") == ord("\n")) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def fill_in_middle(docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Arrange all documents (``doc_id``, ``text``) as fill-in-the-middle examples.

    Each document is cut at two line ends into prefix, middle and suffix.  Of a
    hundred documents, ``rate`` are arranged so, of which ``suffix_first`` in a
    hundred have the suffix first (form ``spm``, else ``psm``).  The others stay
    ``plain``, as do empty texts and those that contain a sentinel.  The choices
    depend on ``seed`` and ``doc_id`` alone.

    Returns, for each row, ``doc_id``, its number ``n`` of lines, the ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain), the ``output`` and
    its ``output_sha256``.  A null text counts as empty.  Rows that repeat, or
    have no ``doc_id``, are documents like others; all without one are cut by
    the same draw.  Other columns are ignored, and nothing is shuffled.
    """
    buffer = b"".join(SENTINELS)

    def example(name: int | None, text: bytes) -> tuple:
        drawn = hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).digest()
        first, second, kept, order = struct.unpack(">4I", drawn[:16])
        ends = line_ends(text)
        n = len(ends)
        if not text or any(s in text for s in SENTINELS) or kept % 100 >= rate:
            return name, n, "plain", None, None, text, hashlib.sha256(text).hexdigest()
        form = "spm" if order % 100 < suffix_first else "psm"
        a, b = (int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
        pieces = arrange(cut(cut([(0, 0, len(text))], a), b), form)
        chars = [len(text[i:j].decode("utf-8", "replace")) for i, j in ((0, a), (a, b))]
        return name, n, form, *chars, b"".join(spread(pieces, (text, buffer))), digest(pieces, (text, buffer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
        names = [part.split()[0] for part in EXAMPLES.split(", ")]
        for batch in batches:
            held, size = [], 0
            for i, (name, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1), strict=True)):
                held.append(example(name, text.as_py() or b""))
                size += len(held[-1][5])
                if size >= HELD_BYTES or i == batch.num_rows - 1:
                    columns = [pa.array(x, t) for x, t in zip(zip(*held, strict=True), types, strict=True)]
                    columns[5] = columns[5].cast(pa.string())
                    yield pa.RecordBatch.from_arrays(columns, names)
                    held, size = [], 0

    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("binary")).mapInArrow(run, EXAMPLES)


def restored(output: Column, form: Column) -> Column:
    """The text that each example was made of, from its output and form alone."""

    @F.arrow_udf("string")
    def run(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        found = [None if x is None else rebuild(x, f) for x, f in zip(outputs.cast(pa.binary()).to_pylist(), forms.to_pylist(), strict=True)]
        return pa.array(found, pa.binary()).cast(pa.string())

    return run(output, form)
