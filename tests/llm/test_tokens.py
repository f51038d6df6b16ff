"""Token packing and binary token records, against direct encoding."""

from __future__ import annotations

import os
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyshift.llm import packing, records, tokens
from keyshift.llm.tokens import WordEncoder, read_tokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the test: nulls, an empty text, repeated rows, control strings and a long text.
ODD = [(5, "It's 10.50 <|endoftext|>\tÉtude no. 7"), (3, None), (4, ""), (7, "\u039f\u0394\u039f\u03a3, e\u0301t\u00e9... \u0130 (so)."), (5, "twice"), (None, "no id"), (9, "a long text " * 3000), (1, "same"), (1, "same")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in ODD], "doc_id long, text string, ids string")


def direct(text, end):
    ids = Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end], "<u4").tobytes()


def test_words_encode_as_whole_texts(spark, sf001):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()] + [t for _, t in ODD]
    found = WordEncoder(read_tokenizer(TOKENIZER)).encode([None if t is None else t.encode() for t in texts])
    assert all(ids + b"\1\0\0\0" == direct(t, 1) for t, ids in zip(texts, found, strict=True))


def test_packing_keeps_every_token_once(docs):
    rows = packing.pack_documents(docs, TOKENIZER, capacity=64).collect()
    by_sequence: dict = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    whole = sorted(direct(t, 1) for i, t in ODD if i in (3, 4, 9))
    again: dict = {}
    for r in sorted(rows, key=lambda r: r.start):
        again[r.doc_id] = again.get(r.doc_id, b"") + r.ids
    assert sorted(again[i] for i in (3, 4, 9)) == whole
    assert sum(r.length for r in rows) == sum(len(direct(t, 1)) // 4 for _, t in ODD)


def test_assignment_balances_cost_and_pads_little():
    lengths = np.random.default_rng(3).integers(1, 3000, 2000)
    pieces = packing.assign(lengths, 2048)
    held: dict = {}
    for _, _, n, sequence, _ in pieces:
        held.setdefault(sequence, []).append(n)
    assert len(held) == sum(lengths // 2048) + -(-sum(lengths % 2048) // 2048)
    mixed = [sum(n + n * n / packing.BALANCED_LENGTH for n in x) for x in held.values() if len(x) > 1]
    assert np.std(mixed) < 0.2 * np.mean(mixed)


def test_records_read_back_in_order(docs, scratch_dir):
    files = records.write_records(docs, scratch_dir, TOKENIZER)
    rows = sorted(records.read_records(files).collect(), key=lambda r: r.start)
    ordered = sorted(ODD, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or ""))
    assert [r.doc_id for r in rows] == [i for i, _ in ordered]
    assert [r.ids for r in rows] == [direct(t, 2) for _, t in ordered]
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows)])[:-1].tolist()


def test_empty_tables(docs, scratch_dir):
    none = docs.where("false")
    assert packing.pack_documents(none, TOKENIZER).count() == 0
    assert records.read_records(records.write_records(none, scratch_dir, TOKENIZER)).count() == 0


def test_wide_ids():
    ids = np.array([1, 1 << 16, 7], "<u4")
    assert records.unpacked(records.payload(-3, ids)) == (-3, ids.tobytes())
    assert len(records.payload(None, ids[:1])) == 11 and records.unpacked(records.payload(None, ids[:1])) == (None, ids[:1].tobytes())


def test_damage_is_noticed():
    record = records.frame(b"payload")
    assert records.unframe(b"xx" + record, 2) == b"payload"
    for at in (0, 14):
        with pytest.raises(ValueError, match="damaged"):
            records.unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :], 0)
    assert records.masked(b"") == records.MASK_DELTA and zlib.crc32(b"") == 0


def test_few_texts_in_one_call():
    class Counted:
        sizes = []

        def encode_batch_fast(self, texts, add_special_tokens):
            self.sizes.append(len(texts))
            return [SimpleNamespace(ids=[len(t), 7]) for t in texts]

    texts = ["a" * i for i in range(120)]
    found = [np.frombuffer(x, "<u4").tolist() for x in tokens.each_encoded(Counted(), texts, 50)]
    assert found == [[i, 7] for i in range(120)]
    assert Counted.sizes == [50, 50, 20]
