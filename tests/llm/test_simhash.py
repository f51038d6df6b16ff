"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from keyshift.llm import simhash
from keyshift.llm.components import roots


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest(nodes, linked):
    found = {n: n for n in nodes}
    while True:
        new = {n: min(found[m] for m in nodes if m == n or linked(n, m)) for n in nodes}
        if new == found:
            return found
        found = new


def test_groups_match_all_pairs(spark):
    rnd = random.Random(5)
    base = [" ".join(rnd.choice("abcdefghij") * rnd.randrange(1, 9) for _ in range(150)) for _ in range(12)]
    # Made up for the test: copies with up to three words changed, and odd texts.
    texts = [" ".join(rnd.choice(["x", w]) if rnd.random() < 0.01 else w for w in rnd.choice(base).split()) for _ in range(150)]
    texts += [None, "", " \t\n", "One", "one", "two words", "Ünï   code É", "same", "same", "z " * 70000]
    rows = [(i * 7 % 1000, t, i) for i, t in enumerate(texts)]
    prints = {i: plain(t) for i, t, _ in rows}
    expected = smallest(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint long").repartition(4)).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == expected and len(found) == len(rows)


def test_repeated_and_missing_ids(spark):
    rows = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "only this one here"), (2, "other words than those")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 4), (2, 2), (4, 4), (4, 4)]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_keys_meet_for_all_small_differences(bits):
    rng = np.random.default_rng(bits)
    a = rng.integers(-(1 << 63), 1 << 63, 20_000)
    b = a.copy()
    for i in range(bits):
        b ^= np.left_shift(1, rng.integers(0, 64, len(a)))
    sides = [set(zip(*(x.tolist() for x in simhash.keys(v, wide)), strict=True)) for v, wide in ((a, True), (b, False))]
    assert len({row for row, _ in sides[0] & sides[1]}) == len(a)


def test_roots_of_long_and_wide_components(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(9, 9), (400, 399)]
    found = {r.node: r.root for r in roots(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{i: 7 for i in range(200, 401)}}
