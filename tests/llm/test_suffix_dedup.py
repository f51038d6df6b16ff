"""Suffix arrays and repeated passages, against plain comparisons."""

from __future__ import annotations

import random

import numpy as np
import pytest

from keyshift.llm import suffix_dedup
from keyshift.llm.suffix_arrays import common_prefixes, suffix_array
from keyshift.session import materialize


@pytest.mark.parametrize("text", [b"", b"a", b"banana", b"a" * 300, b"ab\0" * 50 + b"\0\0\0", bytes(random.Random(1).choices(b"ab", k=2000)), random.Random(2).randbytes(3000) * 2])
def test_suffix_arrays(text):
    order = suffix_array(np.frombuffer(text, "u1"))
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert order.tolist() == expected
    shared = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    assert common_prefixes(np.frombuffer(text, "u1"), order).tolist() == [0] * bool(text) + [shared(text[a:], text[b:]) for a, b in zip(expected, expected[1:])]


def plain(docs, length):
    """What remains of each document, and its maximal removed runs."""
    seen, out = set(), []
    for text in docs:
        hit = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if text[i : i + length] in seen:
                hit[i : i + length] = b"\1" * length
            seen.add(text[i : i + length])
        out.append((bytes(c for c, h in zip(text, hit) if not h), sum(a > b for a, b in zip(hit, [0, *hit]))))
    return out


@pytest.mark.parametrize("shard", [700, 1 << 20])
@pytest.mark.parametrize(("parts", "held"), [(1, 1 << 20), (6, 1 << 20), (6, 3)])
def test_matches_all_strings(spark, monkeypatch, shard, parts, held):
    monkeypatch.setattr(suffix_dedup, "HELD_RUNS", held)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10 if held == 3 else 10_000)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard)
    monkeypatch.setattr(suffix_dedup, "HELD_BYTES", 5000)
    rnd = random.Random(4)
    text = lambda n: "".join(rnd.choice("abcdefghijé ") for _ in range(n))
    shared = [text(n) for n in (99, 100, 101, 130, 400, 900)]
    # Made up for the test: passages in unlike surroundings, near copies, periods and short texts.
    docs = ["".join(text(rnd.randrange(150)) + rnd.choice(shared)[rnd.randrange(20) :] for _ in range(rnd.randrange(4))) for _ in range(120)]
    docs += [shared[5][:i] + "#" + shared[5][i:] for i in range(0, 900, 45)] + ["x" * 500, "xy" * 400, "x" * 99, "", None, shared[4], shared[4]]
    rows = [(3 * i, t, "") for i, t in enumerate(docs)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(parts)).collect()
    expected = plain([(t or "").encode() for t in docs], 100)
    assert {r.doc_id: (r.kept, len(r.spans)) for r in found} == {3 * i: x for i, x in enumerate(expected)}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.spans) for r in found)


@pytest.mark.parametrize("text", ["x" * 150, "x" * 163, "x" * 227, "la " * 50, "An opening. " + "en " * 60 + "And an end."])
def test_text_that_only_repeats_itself(spark, text):
    # Made up for the test: no other document has any of the text.
    found = suffix_dedup.remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.kept, len(r.spans)) for r in found] == plain([text.encode()], 100)


def test_repeated_and_missing_ids(spark):
    long, other = "".join(map(str, range(100))), "".join(map(str, range(500, 600)))
    rows = [(5, long), (5, long), (None, other), (7, other), (7, long)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in found) == [(0, 300), (5, 190), (5, 190), (7, 0), (7, 0)]
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_text_with_copies_is_compared(spark, monkeypatch):
    written = []

    def noted(df, label):
        written.append(materialize(df, label))
        return written[-1]

    monkeypatch.setattr(suffix_dedup, "materialize", noted)
    rnd = random.Random(6)
    # Made up for the test: long texts, two of which share 300 letters.
    docs = ["".join(rnd.choices("abcdefghij ", k=2000)) for _ in range(100)]
    docs[70] = docs[70][:900] + "<" + docs[3][500:800] + ">" + docs[70][900:]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"))
    assert [(r.doc_id, r.n_bytes - len(r.kept)) for r in found.collect() if r.spans] == [(70, 300)]
    assert {r.key for r in written[0].where("not settled").select("key").distinct().collect()} <= {3, 70}


def test_repeated_rows_that_share_text(spark):
    # Made up for the test: rows that come twice, and a later one with part of their text.
    first, other = "".join(map(str, range(100, 500))), "".join(map(str, range(500, 900)))
    rows = [(1, first), (1, first), (2, other[:300] + first[400:900] + other[300:])] * 2
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.n_bytes - len(r.kept)) for r in found) == [(1, 0)] * 4 + [(2, 500)] * 2
