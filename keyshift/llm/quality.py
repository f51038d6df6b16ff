"""Quality of documents, by two classifiers that teach each other.

One sees only the text, the other only a page's metadata: language, source and
size.  Over some rounds, each scores all unlabelled documents, and labels some of
those that it is sure of for the other.  Their scores are then calibrated on labels that neither was fitted on,
and added up, with the text's share of distinct words and of symbols.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keyshift.llm import toxicity
from keyshift.session import materialize

# Bytes of labelled text of each class that the views are fitted on at most, and
# of text of each class that one view labels for the other in a round.
FITTED_BYTES, TAUGHT_BYTES = 700_000, 350_000
ROUNDS, EPOCHS = 2, 40
# A view labels documents for the other from this chance on.
SURE = 0.95
FEATURES = 1 << 12
SYMBOLS = b"#$%&*+/<=>@[]^_{|}~0123456789"


def features(lang: str | None, source: str | None, size: int | None) -> list[int]:
    """Buckets of a page's metadata; null is a value of its own."""
    told = (f"lang {lang}", f"source {source}", f"size {(size or 0).bit_length()}")
    return [zlib.crc32(x.encode()) % FEATURES for x in told]


def logistic(x: np.ndarray, y: np.ndarray, pull: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression, both classes counting the same."""
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, len(y) - y.sum()))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 0.5 + 0.5 * np.tanh(x @ w / 2)
        w -= 2.0 * (x.T @ ((chance - y) * weight) + pull * w)
    return w


class Model:
    """Both views and how their logits add up."""

    def __init__(self, words: toxicity.Model, pages: np.ndarray, mix: np.ndarray):
        self.words, self.pages, self.mix = words, pages, mix

    def logits(self, own: list[bytes], text: bytes | None, lang: str | None, source: str | None, size: int | None) -> tuple[float, ...]:
        """What each view and measure says of a text, of which ``own`` are the words."""
        distinct = len(set(own)) / len(own) if own else 0.0
        symbols = 1 - len(text.translate(None, SYMBOLS)) / len(text) if text else 0.0
        chance = min(max(self.words.chance(own), 1e-6), 1 - 1e-6)
        return math.log(chance / (1 - chance)), float(self.pages[features(lang, source, size)].sum()), distinct, symbols, 1.0

    def score(self, *row) -> float:
        return 0.5 + 0.5 * math.tanh(float(np.dot(self.mix, self.logits(*row))) / 2)


def surest(named: DataFrame, told: DataFrame, by_text: toxicity.Model, by_page: np.ndarray) -> list[Row]:
    """Of all documents that aren't ``told``, a bounded sample of those that a view is sure of.

    ``label`` is 0 or 1 where the text view says so, and 2 or 3 for the page view.
    Texts are read where they lie; only what the views say of them is shuffled.
    """

    @F.arrow_udf("array<int>")
    def sure(text: pa.Array, lang: pa.Array, source: pa.Array, size: pa.Array) -> pa.Array:
        found = []
        for own, *page in zip(by_text.split(text.cast(pa.binary()).to_pylist()), lang.to_pylist(), source.to_pylist(), size.to_pylist(), strict=True):
            chances = by_text.chance(own), 0.5 + 0.5 * math.tanh(by_page[features(*page)].sum() / 2)
            found.append([2 * view + (chance >= SURE) for view, chance in enumerate(chances) if not 1 - SURE < chance < SURE])
        return pa.array(found, pa.list_(pa.int32()))

    said = materialize(toxicity.sizes(named, sure("text", "lang", "source", F.col("n_chars").cast("long")).alias("labels")), "sure")
    free = said.where(F.size("labels") > 0).join(told, "doc_id", "left_anti")
    return toxicity.sample(named, free.select("doc_id", "version", "bytes", F.explode("labels").alias("label")), [TAUGHT_BYTES] * 4)


def co_train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit both views on ``docs`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    They are fitted on bounded samples, in the order of a hash, but each round
    scores every unlabelled document.  Null labels are left out, and of labels
    that contradict each other, the lower one holds.  Without labels of both
    classes, as in an empty table, every document gets the score 0.5.  Other
    columns are ignored.
    """
    told = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    named = toxicity.versions(docs.select("doc_id", "text", "lang", "source", "n_chars").where("doc_id is not null"))
    rows = toxicity.sample(named, toxicity.sizes(named).join(told, "doc_id"), [FITTED_BYTES] * 2)
    # Every fourth labelled document is kept for the calibration.
    kept, own = rows[3::4], [(r, r.label) for i, r in enumerate(rows) if i % 4 != 3]
    if {r.label for r in kept} != {0, 1} or {label for _, label in own} != {0, 1}:
        return Model(toxicity.Model(np.zeros(toxicity.BUCKETS, "f4"), 0.0), np.zeros(FEATURES), np.zeros(5))
    for_text, for_page = own, own
    for turn in range(ROUNDS + 1):
        by_text = toxicity.fit([(r.text or "").encode() for r, _ in for_text], np.array([label for _, label in for_text]), EPOCHS)
        pages = np.zeros((len(for_page), FEATURES), "f4")
        for i, (r, _) in enumerate(for_page):
            pages[i, features(r.lang, r.source, r.n_chars)] = 1
        by_page = logistic(pages, np.array([label for _, label in for_page]))
        if turn < ROUNDS:
            found = surest(named, told, by_text, by_page)
            for_text = own + [(r, r.label - 2) for r in found if r.label >= 2]
            for_page = own + [(r, r.label) for r in found if r.label < 2]
    model = Model(by_text, by_page, np.ones(5))
    bodies = [(r.text or "").encode() for r in kept]
    held = np.array([model.logits(own, body, r.lang, r.source, r.n_chars) for own, body, r in zip(by_text.split(bodies), bodies, kept, strict=True)])
    scale = np.maximum(1e-6, np.abs(held).max(0))
    model.mix = logistic(held / scale, np.array([r.label for r in kept])) / scale
    return model


def score(docs: DataFrame, model: Model) -> Column:
    """How likely each document is a good one; nulls are values like others, and other columns are ignored."""

    @F.arrow_udf("double")
    def run(text: pa.Array, lang: pa.Array, source: pa.Array, size: pa.Array) -> pa.Array:
        bodies = text.cast(pa.binary()).to_pylist()
        return pa.array(map(model.score, model.words.split(bodies), bodies, lang.to_pylist(), source.to_pylist(), size.to_pylist()), pa.float64())

    return run(docs["text"], docs["lang"], docs["source"], docs["n_chars"].cast("long"))
