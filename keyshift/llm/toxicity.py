"""Toxicity of documents, by a classifier over the character n-grams of their words.

A word's vector is the mean of the vectors of its parts: the word itself and its
character n-grams, each by a hash.  A document's vector is the mean over its
words, and a linear softmax on it gives the score.  All vectors and the softmax
are trained jointly.  A misspelt word that was never seen still shares n-grams
with the word it stands for.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keyshift.llm.decontaminate import words

BUCKETS, WIDTH = 1 << 17, 4
GRAMS = range(3, 6)
# Bytes of clean and of toxic text that the model is fitted on at most.
FITTED_BYTES = 4_000_000, 1_500_000
# A text's mean is scaled by this, as one word in many must be able to decide.
SCALE = 60
# Share of the clean and of the toxic texts in the loss, whatever their numbers.
CLASS_WEIGHTS = np.array([0.5, 0.5])
# Texts that a bucket must occur in to count, and the pull of its vector towards zero.
MIN_TEXTS, DECAY = 10, 3e-5
# Words whose scores a worker keeps.
REMEMBERED_WORDS = 500_000
# Text whose new words are scored together.
HELD_BYTES = 1 << 20


def parts(word: bytes) -> list[int]:
    """Buckets of the word and of its character n-grams, the ends marked."""
    text = b"<%b>" % word
    if text.isascii():
        grams = {text[i : i + n] for n in GRAMS for i in range(len(text) - n + 1)} | {text}
    else:
        chars = text.decode("utf-8", "replace")
        grams = {chars[i : i + n].encode() for n in GRAMS for i in range(len(chars) - n + 1)} | {chars.encode()}
    return [zlib.crc32(g) % BUCKETS for g in sorted(grams)]


# What one more byte makes of a CRC32.
STEPS = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], "u4")


def means(buckets: np.ndarray, found: list[bytes]) -> list[float]:
    """The mean over each word's ``parts``, for many words at once."""
    marked = [b"<%b>" % w for w in found]
    joined = b"".join(marked)
    text, ends = np.frombuffer(joined + b" ", "u1"), np.cumsum(list(map(len, marked)))
    inner = text & 0xC0 == 0x80
    place = np.flatnonzero(~inner[:-1])
    last = np.searchsorted(place, ends)
    size = np.diff(last, prepend=0)
    owner = np.repeat(np.arange(len(size)), size)
    left = last[owner] - np.arange(len(place))
    # The whole word is a part of its own, unless it is as short as its n-grams.
    whole = size > GRAMS[-1]
    count = whole.astype("i8")
    total = np.where(whole, buckets[np.fromiter(map(zlib.crc32, marked), "u4", len(marked)) % BUCKETS], 0).astype("f8")
    # N-grams start at every character, and grow by one at a time.
    crc = np.full(len(place), 0xFFFFFFFF, "u4")
    for n in range(1, GRAMS[-1] + 1):
        if n == 1 or n > GRAMS[0]:
            keep = left >= max(n, GRAMS[0])
            place, owner, left, crc = place[keep], owner[keep], left[keep], crc[keep]
        crc = STEPS[(crc ^ text[place]) & 0xFF] ^ crc >> 8
        place = place + 1
        at = np.flatnonzero(inner[place])
        while len(at):
            crc[at] = STEPS[(crc[at] ^ text[place[at]]) & 0xFF] ^ crc[at] >> 8
            place[at] += 1
            at = at[inner[place[at]]]
        if n >= GRAMS[0]:
            # One that a word repeats counts once.
            gram = np.sort(owner << 32 | ~crc)
            gram = gram[np.append(True, gram[1:] != gram[:-1])[: len(gram)]]
            total += np.bincount(gram >> 32, buckets[gram % BUCKETS], len(size))
            count += np.bincount(gram >> 32, minlength=len(size))
    mean = (total / np.maximum(1, count)).tolist()
    try:
        joined.decode()
    except UnicodeDecodeError:  # broken characters are taken singly
        for i, word in enumerate(found):
            if not word.isascii():
                mean[i] = float(buckets[parts(word)].mean(dtype="f8"))
    return mean


def bags(texts: Iterable[bytes | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """All distinct words, and for each word of each text: text, word and share of the text."""
    known: dict[bytes, int] = {}
    doc, word, share = [], [], []
    for i, text in enumerate(texts):
        own, n = np.unique(np.array([known.setdefault(w, len(known)) for w in words(text)], "i8"), return_counts=True)
        doc.append(np.full(len(own), i))
        word.append(own)
        share.append(n / max(1, n.sum()))
    return list(known), *(np.concatenate([np.zeros(0, t), *x]) for t, x in (("i8", doc), ("i8", word), ("f4", share)))


def sums(values: np.ndarray, by: np.ndarray, n: int) -> np.ndarray:
    """Sums of the columns that share a number, which ascend."""
    total = np.zeros((len(values), n), "f4")
    if len(by):
        first = np.flatnonzero(np.append(True, by[1:] != by[:-1]))
        total[:, by[first]] = np.add.reduceat(values, first, axis=1)
    return total


class Model(dict):
    """The score of each word, from its buckets' scores along the softmax's direction."""

    def __init__(self, buckets: np.ndarray, offset: float):
        self.buckets, self.offset = buckets, offset

    def __reduce__(self):
        return Model, (self.buckets, self.offset)

    def __missing__(self, word: bytes) -> float:
        score = float(self.buckets[parts(word)].mean(dtype="f8"))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = score
        return score

    def split(self, texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
        """The words of each text, after new ones were scored, those of many texts at once."""
        held, size = [], 0
        for text in texts:
            held.append(words(text))
            size += len(text or b"")
            if size >= HELD_BYTES:
                self.learn(held)
                yield from held
                held, size = [], 0
        self.learn(held)
        yield from held

    def learn(self, held: list[list[bytes]]) -> None:
        """Score the words of these texts that aren't known."""
        found = set().union(*held)
        new = [w for w in found if w not in self]
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = list(found)
        if new:
            self.update(zip(new, means(self.buckets, new), strict=True))

    def score(self, text: bytes | None) -> float:
        """How likely the text is toxic, from 0 to 1."""
        return self.chance(words(text))

    def chance(self, own: list[bytes]) -> float:
        """The same for a text's words."""
        total = self.offset + (sum(map(self.__getitem__, own)) / len(own) if own else 0)
        return 0.5 + 0.5 * math.tanh(total / 2)


def fit(texts: list[bytes | None], toxic: np.ndarray, epochs: int = 100, rate: float = 0.05) -> Model:
    """Train vectors and softmax jointly, by Adam steps over all texts.

    Buckets that occur in few of the texts stay at zero, so that the model can't
    learn single texts by their rare words.
    """
    vocabulary, doc, word, share = bags(texts)
    pieces = [parts(w) for w in vocabulary]
    count = np.array([len(p) for p in pieces], "i8")
    owner, bucket = np.repeat(np.arange(len(pieces)), count), np.concatenate([np.zeros(0, "i8"), *pieces]).astype("i8")
    seen = np.bincount(bucket, np.bincount(word, minlength=len(pieces))[owner], BUCKETS)
    owner, bucket = owner[seen[bucket] >= MIN_TEXTS], bucket[seen[bucket] >= MIN_TEXTS]
    by_word, by_bucket = np.argsort(word, kind="stable"), np.argsort(bucket, kind="stable")
    used, of_used = np.unique(bucket, return_inverse=True)
    sorted_owner, sorted_used = owner[by_bucket], of_used[by_bucket]
    word_order = word[by_word], doc[by_word], share[by_word]
    state = [np.zeros((WIDTH, len(used)), "f4"), np.random.default_rng(1).normal(0, 1, (2, WIDTH)).astype("f4"), np.zeros((2, 1), "f4")]
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in state]
    target = np.eye(2, dtype="f4")[:, toxic.astype("i8")]
    weight = (CLASS_WEIGHTS / np.maximum(1, target.sum(1)) @ target).astype("f4")
    for step in range(1, epochs + 1):
        vectors, weights, offset = state
        of_word = sums(vectors[:, of_used], owner, len(pieces)) / count.astype("f4")
        of_doc = sums(of_word[:, word] * share, doc, len(texts)) * SCALE
        logits = weights @ of_doc + offset
        chance = np.exp(logits - logits.max(0))
        error = (chance / chance.sum(0) - target) * weight
        to_doc = weights.T @ error * SCALE
        to_word = sums(to_doc[:, word_order[1]] * word_order[2], word_order[0], len(pieces)) / count.astype("f4")
        slopes = [sums(to_word[:, sorted_owner], sorted_used, len(used)) + DECAY * vectors, error @ of_doc.T, error.sum(1, keepdims=True)]
        for x, slope, (m, v) in zip(state, slopes, moments, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    vectors, weights, offset = state
    buckets = np.zeros(BUCKETS, "f4")
    buckets[used] = (weights[1] - weights[0]) @ vectors * SCALE
    return Model(buckets, float(offset[1, 0] - offset[0, 0]))


def versions(docs: DataFrame) -> DataFrame:
    """``docs`` with ``version``, a hash that tells apart the rows of one ``doc_id``."""
    return docs.withColumn("version", F.xxhash64(*docs.columns, *map(F.isnull, docs.columns)))


def sizes(named: DataFrame, *more: Column) -> DataFrame:
    return named.select("doc_id", "version", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"), *more)


def sample(named: DataFrame, labelled: DataFrame, most: Sequence[int]) -> list[Row]:
    """Rows of ``named`` with their ``label``, up to ``most[label]`` bytes of text of each.

    They are drawn in the order of a hash, so texts of all lengths keep their
    share; one that no longer fits is passed over.  ``labelled`` has ``doc_id``, ``version``, ``bytes`` and ``label``.  Rows that
    repeat count once, however many there are.
    """
    labelled, chosen = labelled.distinct(), []
    for label, limit in enumerate(most):
        own = labelled.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id", "version").limit(limit // 200).collect()
        for r in own:
            if r.bytes <= limit:
                limit -= r.bytes
                chosen.append((r.doc_id, r.version, label))
    few = F.broadcast(named.sparkSession.createDataFrame(chosen, "doc_id long, version long, label int"))
    key = ["doc_id", "version", "label"]
    return named.join(few, key[:2]).dropDuplicates(key).orderBy(key).collect()


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on labelled documents (``doc_id``, ``text``; ``doc_id``, ``toxic`` 0 or 1).

    It sees up to ``FITTED_BYTES`` of each class, in the order of a hash.  Null
    labels, labels of no document and documents without a label are left out; of
    labels that contradict each other, toxic holds.  Without labels of both
    classes, every text gets the same score.
    """
    told = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    named = versions(docs.select("doc_id", "text"))
    rows = sample(named, sizes(named).join(told, "doc_id"), FITTED_BYTES)
    toxic = np.array([r.label for r in rows], "i8")
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(BUCKETS, "f4"), float("-inf") if not toxic.any() else float("inf"))
    return fit([(r.text or "").encode() for r in rows], toxic)


def score(text: Column, model: Model) -> Column:
    """The model's score of a text column; null counts as empty."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.chance, model.split(x.as_py() for x in texts.cast(pa.binary()))), pa.float64())

    return run(text)
