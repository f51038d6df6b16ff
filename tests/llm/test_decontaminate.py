"""Benchmark passages in documents, against a comparison of all windows."""

from __future__ import annotations

import random
import re

import pytest

from keyshift.llm import decontaminate


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, n):
    own, hit, found = split(text), set(), set()
    for i, item in items:
        words = split(item)
        size = min(n, len(words))
        windows = {tuple(words[j : j + size]) for j in range(len(words) - size + 1)} if size else set()
        at = [j for j in range(len(own) - size + 1) if tuple(own[j : j + size]) in windows]
        hit |= {j + k for j in at for k in range(size)}
        found |= {i} if at and i is not None else set()
    return len(own), hit, sorted(found)


@pytest.mark.parametrize("block", [10, 2_000_000])
@pytest.mark.parametrize("data", ["few words", "many words"])
def test_matches_all_windows(spark, monkeypatch, block, data):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
    monkeypatch.setattr(decontaminate, "HELD_BYTES", 3000)
    rnd = random.Random(data)
    vocabulary = ["É1", "b", "C"] if data == "few words" else [f"w{i}" for i in range(500)]
    text = lambda n: "".join(rnd.choice(vocabulary) + rnd.choice([" ", ", ", "\n", "_"]) for _ in range(n))
    # Made up for the test: items of all lengths, some inside documents, and nulls.
    items = [(i, text(rnd.choice([1, 4, 9, 10, 11, 40] if data == "many words" else [9, 10, 15]))) for i in range(12)]
    items += [(3, text(12)), (None, text(20)), (50, None), (51, "?!"), (0, items[0][1])]
    docs = [(i, text(rnd.randrange(60)) + (rnd.choice(items)[1] or "") + text(rnd.randrange(30))) for i in range(120)]
    docs += [(None, None), (7, ""), (7, items[5][1].upper()), (8, text(5000))]
    table = spark.createDataFrame([(*d, i) for i, d in enumerate(docs)], "doc_id long, text string, items long").coalesce(1)
    found = decontaminate.contaminated_words(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    for (doc_id, t), r in zip(docs, found, strict=True):
        n, hit, names = plain(t, items, 10)
        covered = [j for s in r.spans for j in range(s.first, s.first + s.words)]
        assert (r.doc_id, r.n_words, covered, r["items"]) == (doc_id, n, sorted(hit), names)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], s) for s in ("doc_id long, text string", "item_id long, text string"))
    assert decontaminate.contaminated_words(docs, items).count() == 0
    (row,) = decontaminate.contaminated_words(spark.createDataFrame([(1, "a b")], docs.schema), items).collect()
    assert (row.n_words, row.spans, row["items"]) == (2, [], [])
