"""Loading rows into a target table: ordering, new ids, appends, updates, failures.

New ids must be dense and follow a fixed load order, independent of how the
data is partitioned.  A global ``row_number()`` window would pull every row
into one task, so ids are assigned in three distributed steps instead:

1. range-partition only the ordering and key columns on the full sort key and
   sort within partitions; ``monotonically_increasing_id`` then gives each row
   its place inside its partition;
2. write that narrow table to the cluster's checkpoint folder and read it
   back, pinning the sampled range bounds so that recomputation (a lost
   executor, a second action) cannot move a row to another partition;
3. count rows per partition (one row per partition, a bounded table), turn the
   counts into running offsets and add them back with a broadcast join.

The payload columns never take part in the range shuffle; the ids are joined
back to the rows on their unique key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyshift.session import materialize, shuffle_partitions

OrderKey = str | Column


def _sort_exprs(order_by: Sequence[OrderKey]) -> list[Column]:
    # Ascending order with NULLs first is the load order of every stage.
    return [F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in order_by]


def positions(
    df: DataFrame,
    order_by: Sequence[OrderKey],
    key: Sequence[str],
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """``key`` columns plus the 1-based place of each row in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique key); rows must be
    unique on ``key``.  The result does not depend on partitioning.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    key = list(key)
    order_cols = [k for k in order_by if isinstance(k, str)]
    narrow_cols = list(dict.fromkeys(key + order_cols))
    sort = _sort_exprs(order_by)
    numbered = (
        df.select(*narrow_cols)
        .repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .select(
            *key,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    ranged = materialize(numbered, "positions")
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to order globally and broadcast.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return ranged.join(F.broadcast(offsets), "_part").select(
        *key, (F.col("_offset") + local + F.lit(1)).alias(position_col)
    )


def assign_ids(
    df: DataFrame,
    order_by: Sequence[OrderKey],
    key: Sequence[str],
    start: int | Column = 0,
    id_col: str = "id",
    keep_position: str | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + the row's 1-based place in load order.

    ``start`` is the highest id already in the target (a number, or a scalar
    Column such as ``highest_id(table)``), so numbering continues after it.
    Rows keep all their columns; ``keep_position`` also keeps the place itself
    under that name.
    """
    pos = positions(df, order_by, key, "_position")
    first = start if isinstance(start, Column) else F.lit(start)
    out = df.join(pos, list(key)).withColumn(id_col, (F.col("_position") + first).cast("long"))
    if keep_position:
        return out.withColumnRenamed("_position", keep_position)
    return out.drop("_position")


def highest_id(df: DataFrame, id_col: str = "id") -> Column:
    """Highest id of a target table (0 when empty) as a scalar subquery.

    It is evaluated inside the plan that uses it, so numbering new rows needs
    no separate job to find where to start.
    """
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def append_records(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Target rows followed by new rows; missing columns become NULL, extra ones are dropped."""
    aligned = rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.schema.fields
        ]
    )
    return target.unionByName(aligned)


def update_by_key(
    target: DataFrame, patch: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` of target rows whose ``key`` is in ``patch``, NULLs included.

    Patch rows matching no target row are ignored, never inserted.  Identical
    repeated patch rows count once; two different patch rows for one key fail
    the job.  The patch is reduced per key before its shuffle, and the join
    reuses that partitioning.  Rows are told apart by their hashes, so each value
    moves once, however long it is.
    """
    columns = list(columns)
    vals = F.struct(*[F.col(c) for c in columns])
    told = F.xxhash64(*columns, *[F.isnull(c) for c in columns])
    reduced = (
        patch.groupBy(key)
        .agg(F.first(vals).alias("_value"), F.min(told).alias("_lo"), F.max(told).alias("_hi"))
        .select(
            F.col(key).alias("_pkey"),
            F.when(
                F.col("_lo") != F.col("_hi"),
                F.raise_error(F.concat(F.lit("conflicting patch rows for key "), F.col(key).cast("string"))),
            )
            .otherwise(F.col("_value"))
            .alias("_p"),
            F.lit(True).alias("_hit"),
        )
    )
    joined = target.join(reduced, target[key] == reduced["_pkey"], "left")
    out = []
    for f in target.schema.fields:
        if f.name in columns:
            out.append(
                F.when(F.col("_hit"), F.col(f"_p.{f.name}")).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name)
            )
        else:
            out.append(target[f.name])
    return joined.select(*out)


def first_failure(rows: DataFrame, position_col: str, error: Column) -> int | None:
    """Position of the first row whose ``error`` is set, or None (one aggregate)."""
    v = rows.filter(error.isNotNull()).agg(F.min(position_col)).first()[0]
    return int(v) if v is not None else None


def load_until_error(rows: DataFrame, position_col: str, error: Column) -> tuple[DataFrame, int | None]:
    """Rows strictly before the first failing row in load order, and that row's position.

    With no failing row every row loads.  The failing row and all after it
    are left out.
    """
    stop = first_failure(rows, position_col, error)
    if stop is None:
        return rows, None
    return rows.filter(F.col(position_col) < F.lit(stop)), stop


def load_skip_errors(rows: DataFrame, error: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (loaded, rejected) by ``error``; order plays no part."""
    tagged = rows.withColumn("_error", error)
    return (
        tagged.filter(F.col("_error").isNull()).drop("_error"),
        tagged.filter(F.col("_error").isNotNull()),
    )
