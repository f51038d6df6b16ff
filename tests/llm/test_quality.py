"""Co-trained quality scores on labels that were held out."""

from __future__ import annotations

from keyshift.llm import jobs, quality, toxicity
from tests.conftest import data_root


def test_held_out_labels(spark):
    folder = str(data_root() / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    ranked = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert ranked > 0.95 and all(0 <= s <= 1 for s in good + bad), ranked


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(None, None, None, None, None, "x"), (1, "", "en", "a", 0, "x")], "doc_id long, text string, lang string, source string, n_chars long, score string")
    model = quality.co_train(docs, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int"))
    assert {r.s for r in docs.select(quality.score(docs, model).alias("s")).collect()} == {0.5}


def test_long_texts_and_all_unlabelled_ones_count(spark, monkeypatch):
    # Made up for the test: short and long labelled texts, and two unlabelled pages like the good ones among 400 unlike any.
    rows = [(i, f"own {i} " * (500 if i % 2 else 40), *["ab"[i % 3 == 0]] * 2, 10) for i in range(120)]
    rows += [(i, f"free {i} " * 40, *["a" if i in (300, 500) else "c"] * 2, 1000) for i in range(200, 602)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)], "doc_id long, quality int")
    monkeypatch.setattr(quality, "FITTED_BYTES", 10_000)
    fit, seen = toxicity.fit, set()
    monkeypatch.setattr(toxicity, "fit", lambda texts, *rest: seen.update(texts) or fit(texts, *rest))
    quality.co_train(docs, labels)
    assert {int(t.split()[1]) % 3 > 0 for t in seen if t.startswith(b"own") and len(t) > 3000} == {False, True}
    assert {t for t in seen if t.startswith((b"free 300 ", b"free 500 "))} == {rows[120 + i - 200][1].encode() for i in (300, 500)}
