"""Exact search for the vectors with the highest inner products.

Every score is computed.  Tasks count them in histograms, whose sums show in
which bin each query's k-th highest score lies; that bin is divided again until
it holds one value.  A last pass keeps the rows that reach it.  So a task sends
counts and at most k rows for each query, however many rows or ties it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshift.llm.files import new_folder

# Queries that are answered at a time; their vectors travel to every task.
BLOCK_QUERIES = 4096
BLOCK_NUMBERS = 4 << 20
# Scores that a task holds at a time.
HELD_SCORES = 2 << 20
BINS = 256
RESULT = "query_id long, rank int, vec_id long, score long"


def scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products, by floating point where that is exact."""
    bound = np.sqrt((queries.astype("f8") ** 2).sum(1).max(initial=0) * (rows.astype("f8") ** 2).sum(1).max(initial=0))
    if bound < 1 << 52:
        return np.rint(queries.astype("f8") @ rows.astype("f8").T).astype("i8")
    return queries @ rows.T


def each_chunk(batches: Iterable[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row ids, scores by query and row, and which of them are of a query's own row."""
    dim, step = queries.shape[1], max(1, HELD_SCORES // len(ids))
    for batch in batches:
        names = batch.column(0).to_numpy(zero_copy_only=False)
        rows = batch.column(1).flatten().to_numpy().reshape(-1, dim)
        for i in range(0, len(names), step):
            part = names[i : i + step]
            yield part, scores(queries, rows[i : i + step]), ids[:, None] == part


def best(query: np.ndarray, name: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each query, ties to the smaller id."""
    order = np.lexsort((name, -score, query))
    query, name, score = query[order], name[order], score[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], name[keep], score[keep]


def answer(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """``query`` (its place in the block), ``rank``, ``vec_id`` and ``score`` for a block of queries."""
    spark, n = rows.sparkSession, len(ids)
    sent = spark.sparkContext.broadcast((ids, queries))
    rows = rows.where(F.size("vector") == queries.shape[1])
    longest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()[0] or 0.0
    reach = np.sqrt((queries.astype("f8") ** 2).sum(1) * longest).astype("i8") + 2
    low, high = -reach, reach  # the k-th highest score is in [low, high)
    above = np.zeros(n, "i8")  # scores of at least high

    def count(low: np.ndarray, high: np.ndarray, width: np.ndarray) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n * BINS, "i8")
            base = np.arange(n)[:, None] * BINS
            for _, score, own in each_chunk(batches, *sent.value):
                bins = (score - low[:, None]) // width[:, None]
                counts += np.bincount((bins + base)[(bins >= 0) & (score < high[:, None]) & ~own], minlength=n * BINS)
            # The k-th highest of all rows is no lower than that of these rows.
            counts = counts.reshape(n, BINS)
            higher = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
            query, bins = np.nonzero((counts > 0) & (higher < k))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(bins), pa.array(counts[query, bins])], ["query", "bin", "n"])

        return run

    while (high - low).max() > 1:
        width = -(-(high - low) // BINS)
        down = Window.partitionBy("query").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
        counted = rows.mapInArrow(count(low, high, width), "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        needed = spark.createDataFrame([(i, k - int(a)) for i, a in enumerate(above)], "query long, needed long")
        found = (
            counted.withColumn("upto", F.sum("n").over(down)).join(needed, "query").where("upto >= needed")
            .groupBy("query").agg(F.max_by(F.struct("bin", (F.col("upto") - F.col("n")).alias("more")), "bin").alias("at")).select("query", "at.*").collect()
        )
        at, more = np.full(n, -1), np.zeros(n, "i8")
        for r in found:
            at[r.query], more[r.query] = r.bin, r.more
        # A query with fewer than k rows takes them all.
        low = np.where(at < 0, -reach, low + at * width)
        # The last bin may reach beyond the range, where scores are counted already.
        high = np.where(at < 0, low + 1, np.minimum(high, low + width))
        above += more

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, "i8")] * 3
        for names, score, own in each_chunk(batches, *sent.value):
            query, row = np.nonzero((score >= low[:, None]) & ~own)
            held = best(*map(np.concatenate, zip(held, (query, names[row], score[query, row]), strict=True)), k)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["query", "vec_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(keep, "query long, vec_id long, score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def query_blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of blocks of queries of one length, each read from about one partition."""
    for length, n in sorted(queries.groupBy(F.size("vector")).count().collect()):
        most = min(BLOCK_QUERIES, max(1, BLOCK_NUMBERS // length))
        rows = queries.where(F.size("vector") == length).repartition(-(-n // most)).toLocalIterator()
        while held := list(islice(rows, most)):
            yield np.array([x[0] for x in held]), np.array([x[1] for x in held])


def top_k(spark: SparkSession, queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """The k rows with the highest inner products for each query, ties to the smaller id.

    Both tables have ``vec_id`` and an integer array ``vector``.  Rows that share
    the query's id are its own and don't count.  Scores must fit 64 bits.

    Null ids or vectors and empty vectors take no part, and vectors are compared
    only with those of their length.  Repeated rows count each; queries that
    repeat are answered each.  Other columns are ignored.
    """
    queries, rows = (x.select(x["vec_id"].cast("long"), x["vector"].cast("array<long>")).where("vec_id is not null and size(vector) > 0") for x in (queries, rows))
    folder, parts = new_folder(spark, "top-k"), []
    for ids, vectors in query_blocks(queries):
        parts.append(f"{folder}/{len(parts)}")
        names = spark.createDataFrame(list(enumerate(ids.tolist())), "query long, query_id long")
        answer(rows, ids, vectors, k).join(names, "query").select("query_id", "rank", "vec_id", "score").write.parquet(parts[-1])
    return spark.read.schema(RESULT).parquet(*parts) if parts else spark.createDataFrame([], RESULT)
