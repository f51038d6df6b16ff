"""Ranked word search, against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from keyshift.llm import search

# Made up for the test: nulls, empty texts, ties, repeated rows, other scripts and a very long text.
WORDS = ["the", "The", "of", "rare", "ሰላም", "été", "x1", "a-b", "C++", "no"]
ODD = [(1, None), (2, ""), (3, "... !"), (4, "rare of"), (5, "rare of"), (6, "of rare"), (7, "the " * 50_000), (None, "rare rare"), (8, "once more"), (8, "once more")]


def texts(n, seed, longest):
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS, range(len(WORDS), 0, -1), k=draw.randint(1, longest))) for _ in range(n)]


def found(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def best(docs, items, k):
    counts = [(name, found(text)) for name, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    documents, total = sum(n > 0 for n in sizes), sum(sizes)
    having = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scores = []
        for (name, own), n in zip(counts, sizes, strict=True):
            m = 25 + 75 * n * documents // max(1, total)
            score = sum(
                r * math.floor(1000 * math.log((2 * documents + 2) / (2 * having[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 8 * m))
                for w, r in found(text).items() if own[w]
            )
            if score and name is not None:
                scores.append((-score, name))
        out += [(item, i + 1, name, -score) for i, (score, name) in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize(("k", "postings", "block"), [(10, 4_000_000, 1_000_000), (3, 40, 20)])
def test_ranks_equal_scoring_everything(spark, monkeypatch, k, postings, block):
    monkeypatch.setattr(search, "INDEXED_POSTINGS", postings)
    monkeypatch.setattr(search, "BLOCK_WORDS", block)
    docs = ODD + list(enumerate(texts(300, 1, 60), 100))
    items = [(None, "rare"), (90, None), (91, "of of the"), (92, "unknown"), *enumerate(texts(12, 2, 8))]
    rows = search.search(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame([(i, t, 0) for i, t in items + items[:3]], "item_id long, text string, rank int"), k,
    ).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(best(docs, items, k), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert search.search(docs.where("false"), items).count() == 0
    assert search.search(docs, items.where("false")).count() == 0
    assert [tuple(r)[:3] for r in search.search(docs, items).collect()] == [(1, 1, 1)]
