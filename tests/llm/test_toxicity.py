"""The toxicity model on texts that it hasn't seen."""

from __future__ import annotations

import random

import numpy as np
import pytest

from keyshift.llm import quality, toxicity

DOCS = "doc_id long, text string, toxic int, score double"


@pytest.fixture(scope="module")
def corpus():
    # Made up for the test: insults in a third of the texts, misspelt where the id is odd.
    rnd, rows = random.Random(2), []
    for i in range(900):
        text = [rnd.choice("the of and house river walks slowly green under table window".split()) for _ in range(rnd.randrange(10, 60))]
        if i % 3 == 0:
            text[::9] = [w[:-1] + w[-1] * 3 if i % 2 else w for w in rnd.choices(["blockhead", "dimwitted", "scoundrel"], k=len(text[::9]))]
        rows.append((i, " ".join(text), int(i % 3 == 0), None))
    return rows


def test_held_out_texts_and_unseen_spellings(spark, corpus):
    docs = spark.createDataFrame(corpus, DOCS)
    seen = docs.where("doc_id % 2 = 0").select("doc_id", "toxic")
    model = toxicity.train(docs, seen)
    found = docs.where("doc_id % 2 = 1").select("toxic", toxicity.score(docs["text"], model).alias("s")).collect()
    right = sum((r.s >= 0.5) == bool(r.toxic) for r in found)
    assert right > 0.97 * len(found) and all(0 <= r.s <= 1 for r in found)


def test_odd_rows(spark, corpus):
    odd = [(None, "no id", None, None), (5000, None, None, None), (5001, "", None, None), (5002, "long " * 90_000, None, None), (0, corpus[0][1], None, None)]
    docs = spark.createDataFrame(corpus + odd, DOCS)
    labels = docs.select("doc_id", "toxic").union(spark.createDataFrame([(0, 0), (None, 1), (7777, 1), (5000, 0)], "doc_id long, toxic int"))
    model = toxicity.train(docs, labels)
    found = docs.select("doc_id", toxicity.score(docs["text"], model).alias("s")).collect()
    assert len(found) == len(corpus) + len(odd) and all(0 <= r.s <= 1 for r in found)
    (empty,) = {r.s for r in found if r.doc_id in (5000, 5001)}
    assert empty < 0.7


def test_without_labels(spark, corpus):
    docs = spark.createDataFrame(corpus[:5], DOCS)
    model = toxicity.train(docs, docs.where("false").select("doc_id", "toxic"))
    assert {r.s for r in docs.select(toxicity.score(docs["text"], model).alias("s")).collect()} == {0.0}


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_copies_of_a_row_are_fitted_once(spark, monkeypatch, kind):
    # Made up for the test: 40 short texts, the first of them in 500 rows.
    rows = [(i, f"text {i % 2} of {i}", "en", "web", 10) for i in [0] * 499 + list(range(40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(40)], f"doc_id long, {kind} int")
    fit, seen = toxicity.fit, []
    monkeypatch.setattr(toxicity, "fit", lambda texts, *rest: seen.append(texts) or fit(texts, *rest))
    (toxicity.train if kind == "toxic" else quality.co_train)(docs, labels)
    assert seen and all(len(texts) == len(set(texts)) for texts in seen)


def test_words_scored_together_get_the_mean_of_their_parts():
    buckets = np.random.default_rng(3).normal(size=toxicity.BUCKETS).astype("f4")
    whole = [b"a", b"at", b"cat", b"cats", b"banana", b"aaaaaa", "größe".encode(), "é".encode(), "日本語の言葉".encode(), "a😀b😀c".encode(), b"unseen", b"x" * 400]
    # The second list has bytes that are no characters, made up for the test.
    for found in (whole, [*whole, b"\xff\xfe", b"\x80ab\xc3"]):
        expected = [buckets[toxicity.parts(w)].mean(dtype="f8") for w in found]
        assert np.allclose(toxicity.means(buckets, found), expected, rtol=1e-12, atol=1e-12)
    model = toxicity.Model(buckets, 0.5)
    texts = [b"cat banana", None, b"", b"unseen cat cat"] * 3
    assert list(model.split(texts)) == [toxicity.words(t) for t in texts] and set(model) == {b"cat", b"banana", b"unseen"}
