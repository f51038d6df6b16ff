"""Best-fit packing of whole documents, against direct encoding and a scan of all sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyshift.llm.bestfit import OpenSequences, pack_best_fit

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the test: nulls, an empty text, repeated rows and a long text.
ODD = [(5, "It's 10.50 no. 7"), (3, None), (4, ""), (5, "twice"), (None, "no id"), (9, "a long text " * 3000), (1, "same"), (1, "same")]


def ids(text):
    return np.array([*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()


def test_documents_stay_whole(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ODD], "doc_id long, text string, piece string")
    rows = pack_best_fit(docs, TOKENIZER, capacity=64).collect()
    held: dict = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.start == 64 * r.piece
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in held.values():
        pieces.sort()
        assert [at for at, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 64
    for name in (3, 4, 9):
        assert b"".join(r.ids for r in sorted(rows, key=lambda r: r.start) if r.doc_id == name) == ids(dict(ODD)[name])
    assert sum(r.length for r in rows) == sum(len(ids(t)) // 4 for _, t in ODD)
    assert all(r.length == 64 or r.doc_id != 9 or r.piece == max(x.piece for x in rows) for r in rows)
    assert pack_best_fit(docs.where("false"), TOKENIZER).count() == 0


@pytest.mark.parametrize("most", [1, 3, 50])
def test_fullest_sequence_with_room_is_chosen(most):
    draw, opened, free, made = random.Random(most), OpenSequences(100, most), {}, 0
    for _ in range(3000):
        length = draw.randint(1, 100)
        sequence, offset = opened.place(length)
        room = [space for space in free.values() if space >= length]
        if room:
            assert free.pop(sequence) == 100 - offset == min(room)
        else:
            assert (sequence, offset) == (made, 0)
            made += 1
        if offset + length < 100:
            if len(free) == most:
                # Of several that are equally full, any may close.
                least = min(free.values())
                del free[next(s for s, space in free.items() if space == least and s not in opened.by_space[least])]
            free[sequence] = 100 - offset - length
    assert len(free) == opened.count <= most
