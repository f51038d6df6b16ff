"""Ranked search for words, over an index stratified by document length.

A word counts for more the rarer it is, and for less the longer the document.
The length acts through a normaliser ``m`` of few distinct values, so documents
of equal ``m`` form a stratum, and all its postings of one frequency have the
same impact, which is computed once.  The highest frequency of each word bounds
what a stratum's documents can score.  A query visits strata in the order of
these bounds, and stops at the first that can't reach its k-th best score.

The documents are spread over the tasks, not the words, so that a word that
nearly all documents have is no larger task than others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyshift.llm.decontaminate import words
from keyshift.session import materialize

COUNTS = "doc_id long, n long, terms array<int>, tfs array<long>"
HITS = "item_id long, doc_id long, score long"

# Words of queries that travel to the tasks at once; more take further passes.
BLOCK_WORDS = 1_000_000
# Postings that a task indexes at a time.
INDEXED_POSTINGS = 4_000_000
# Share of the length in the normaliser, in hundredths, and how soon repeats of a word stop to count.
LENGTH_SHARE, SATURATION = 75, 8


class Queries:
    """The words of some queries, each word by a number, with its weight once it is known."""

    def __init__(self, items: list[tuple[int | None, list[bytes]]], k: int):
        self.names, self.k = [name for name, _ in items], k
        self.vocabulary: dict[bytes, int] = {}
        self.terms, self.repeats = [], []
        for _, own in items:
            found = Counter(self.vocabulary.setdefault(w, len(self.vocabulary)) for w in own)
            self.terms.append(np.fromiter(found.keys(), "i8", len(found)))
            self.repeats.append(np.fromiter(found.values(), "i8", len(found)))


def normaliser(n: np.ndarray, documents: int, total: int) -> np.ndarray:
    """``m`` of documents of n words: 100 for one of mean length."""
    values, at = np.unique(n, return_inverse=True)
    return np.array([100 - LENGTH_SHARE + LENGTH_SHARE * x * documents // total for x in values.tolist()], "i8")[at]


class Strata:
    """An index of some documents by ``m``, and by frequency within it."""

    def __init__(self, doc: np.ndarray, m: np.ndarray, owner: np.ndarray, term: np.ndarray, tf: np.ndarray):
        by_m = np.argsort(m, kind="stable")
        self.doc, m = doc[by_m], m[by_m]
        place = np.empty(len(by_m), "i8")
        place[by_m] = np.arange(len(by_m))
        self.first = np.flatnonzero(np.append(True, m[1:] != m[:-1])[: len(m)])
        owner = place[owner]
        stratum = np.searchsorted(self.first, owner, "right") - 1
        order = np.lexsort((tf, stratum))
        self.owner, self.term, tf, stratum = owner[order], term[order], tf[order], stratum[order]
        runs = np.flatnonzero(np.append(True, (tf[1:] != tf[:-1]) | (stratum[1:] != stratum[:-1]))[: len(tf)])
        once = 10**9 * tf[runs] // (1000 * tf[runs] + SATURATION * m[self.first[stratum[runs]]])
        self.impact = np.repeat(once, np.diff(np.append(runs, len(tf))))
        self.cuts = np.searchsorted(stratum, np.arange(len(self.first) + 1))
        # A word's highest impact in a stratum stands last among its postings there.
        order = np.lexsort((self.impact, self.term, stratum))
        pair = stratum[order] * (int(term.max(initial=0)) + 1) + self.term[order]
        top = order[np.append(pair[1:] != pair[:-1], True)[: len(pair)]]
        self.top_stratum, self.top_term, self.top_impact = stratum[top], self.term[top], self.impact[top]

    def best(self, weight: np.ndarray, k: int, score: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best of the given hits and this index's, by the weight of each word."""
        bound = np.zeros(len(self.first), "i8")
        np.add.at(bound, self.top_stratum, weight[self.top_term] * self.top_impact)
        for s in np.argsort(-bound, kind="stable").tolist():
            lowest = int(score[-1]) if len(score) == k else 1
            if bound[s] < lowest:
                break
            own = slice(self.cuts[s], self.cuts[s + 1])
            value = weight[self.term[own]]
            at = np.flatnonzero(value)
            start, end = self.first[s], self.first[s + 1] if s + 1 < len(self.first) else len(self.doc)
            total = np.zeros(end - start, "i8")
            np.add.at(total, self.owner[own][at] - start, value[at] * self.impact[own][at])
            near = np.flatnonzero(total >= lowest)
            score, doc = np.append(score, total[near]), np.append(doc, self.doc[start:end][near])
            first = np.lexsort((doc, -score))[:k]
            score, doc = score[first], doc[first]
        return score, doc


def counted(docs: DataFrame, queries: Queries) -> DataFrame:
    """How many words each document has, and how often each word of the queries."""
    sent = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value.get
        for batch in batches:
            n, terms, tfs, ends = [], [], [], [0]
            for text in batch.column(1):
                own = words(text.as_py())
                found = Counter(map(number, own))
                found.pop(None, None)
                n.append(len(own))
                terms += found.keys()
                tfs += found.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, t)) for x, t in ((terms, pa.int32()), (tfs, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "tfs"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("binary")).mapInArrow(run, COUNTS)


def found_in(counts: DataFrame, queries: Queries) -> DataFrame:
    """The k best documents of each query in each task."""
    documents, total = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(len(queries.vocabulary), "i8")
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        having[term] = df
    rarity = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in having.tolist()], "i8")
    sent = counts.sparkSession.sparkContext.broadcast((queries.names, queries.k, queries.terms, [r * rarity[t] for t, r in zip(queries.terms, queries.repeats, strict=True)], len(rarity)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, k, terms, weights, size = sent.value
        none = np.zeros(0, "i8")
        best = [(none, none)] * len(names)
        weight = np.zeros(size, "i8")

        def searched(held: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(held).combine_chunks()
            doc, n, found, tfs = (rows.column(i).combine_chunks() for i in range(4))
            owner = np.repeat(np.arange(len(doc)), found.value_lengths().to_numpy(zero_copy_only=False))
            index = Strata(doc.to_numpy(), normaliser(n.to_numpy(), documents, total), owner, found.flatten().to_numpy().astype("i8"), tfs.flatten().to_numpy())
            for i, (t, w) in enumerate(zip(terms, weights, strict=True)):
                weight[t] = w
                best[i] = index.best(weight, k, *best[i])
                weight[t] = 0

        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch.column(2).flatten())
            if postings >= INDEXED_POSTINGS:
                searched(held)
                held, postings = [], 0
        if held:
            searched(held)
        for name, (score, doc) in zip(names, best, strict=True):
            if len(doc):
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(doc), pa.int64()), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    return counts.where("doc_id is not null and size(terms) > 0").mapInArrow(run, HITS)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that match each item (``item_id``, ``text``) best.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.  Equal scores
    rank by ``doc_id``; documents without any of the item's words aren't listed.
    Words are runs of letters a-z in either case, digits and characters beyond
    ASCII; null and empty texts have none.

    A document without a ``doc_id`` can't be listed, but counts in the
    statistics.  Rows that repeat are documents of their own.  Texts that share
    an ``item_id`` make one query, equal ones only once.  Other columns are
    ignored.  Queries of more than ``BLOCK_WORDS`` words in all take further
    passes over the documents, each written before the next one starts.
    """
    texts = items.groupBy(items["item_id"].cast("long").alias("item_id")).agg(F.array_sort(F.collect_set(items["text"])).alias("texts"))
    held, size, blocks = [], 0, []

    def ranked(queries: Queries) -> DataFrame:
        hits = found_in(materialize(counted(docs, queries), "word-counts"), queries)
        best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")

    for row in texts.toLocalIterator():
        if size >= BLOCK_WORDS:
            blocks.append(materialize(ranked(Queries(held, k)), "hits"))
            held, size = [], 0
        held.append((row[0], [w for text in row[1] for w in words(text.encode())]))
        size += len(held[-1][1])
    return reduce(DataFrame.unionByName, [*blocks, ranked(Queries(held, k))])
