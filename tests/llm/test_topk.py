"""Exact search against a full sort of all scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyshift.llm import topk

VECTORS = "vec_id long, vector array<long>, score string"


def brute(queries, rows, k):
    out = []
    for q, a in queries:
        found = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q and len(a) == len(b))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(found[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [3, 60, 1 << 27])
def test_matches_full_sort(spark, monkeypatch, scale):
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(topk, "HELD_SCORES", 100)
    rng = np.random.default_rng(scale)
    rows = [(i, rng.integers(-scale, scale, 8).tolist()) for i in range(300)]
    rows += [(1000 + i, [scale] * 8) for i in range(200)] + [(2000, [1, 2]), (2001, [3, 4]), (3000, [5]), (4, rows[4][1])]
    queries = [r for r in rows if r[0] % 20 == 0]
    odd = [(None, [1] * 8, ""), (5000, None, ""), (5020, [], "")]
    table = spark.createDataFrame([(*r, "") for r in rows] + odd, VECTORS).repartition(5)
    found = topk.top_k(spark, table.where("vec_id % 20 = 0"), table, 9)
    assert sorted(map(tuple, found.collect())) == brute(queries, rows, 9)


def test_last_bin_is_cut_by_its_range(spark):
    # The third pass divides 301 scores from 21672 on into bins of two; the last bin has one, and 21973 lies above.
    rows = [(i, [x]) for i, x in enumerate([1, 38526, 21973, 21972, 21971])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    for k in range(1, 5):
        assert sorted(map(tuple, topk.top_k(spark, table.where("vec_id = 0"), table, k).collect())) == brute(rows[:1], rows, k)


def test_queries_are_fetched_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 50)
    queries = spark.range(400).select(F.col("id").alias("vec_id"), F.array("id", F.lit(1).cast("long")).alias("vector"))
    fetch, sizes = type(queries).toLocalIterator, []

    def counted(rows):
        sizes.extend(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())
        return fetch(rows)

    monkeypatch.setattr(type(queries), "toLocalIterator", counted)
    blocks = list(topk.query_blocks(queries))
    assert sum(sizes) == 400 and max(sizes) <= 100
    assert [len(ids) for ids, _ in blocks] == [50] * 8
    assert sorted((i, *v) for ids, vectors in blocks for i, v in zip(ids.tolist(), vectors.tolist())) == [(i, i, 1) for i in range(400)]


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], VECTORS), spark.createDataFrame([(0, [1, 2], "")], VECTORS)
    assert topk.top_k(spark, none, one).count() == topk.top_k(spark, one, none).count() == topk.top_k(spark, one, one).count() == 0
