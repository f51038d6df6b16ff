"""Nesting child rows into arrays per parent, and back.

The migration stages work on flat rows; nesting serves exports that deliver
each parent's children as one array or JSON document.  ``nest_children``
collects with a partial aggregation (map-side combine) and orders each array
by the child's sort key afterwards, so no window or global sort is needed.
An array holds all children of one parent in one row, which is the shape the
export asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_children(
    df: DataFrame,
    parent: str,
    fields: Sequence[str] | dict[str, str],
    order_by: str = "id",
    array_col: str = "children",
) -> DataFrame:
    """One row per ``parent`` value (NULL forms its own group) with an ordered array.

    ``fields`` names the child columns to keep, or maps element field name to
    source column.  Elements are ordered by ``order_by``; duplicates stay.
    """
    mapping = dict(fields) if isinstance(fields, dict) else {f: f for f in fields}
    elem = F.struct(
        F.col(order_by).alias("_k"), *[F.col(src).alias(name) for name, src in mapping.items()]
    )
    names = list(mapping)
    return (
        df.groupBy(parent)
        .agg(F.array_sort(F.collect_list(elem)).alias("_items"))
        .select(
            parent,
            F.transform(
                "_items", lambda x: F.struct(*[x[n].alias(n) for n in names])
            ).alias(array_col),
        )
    )


def unnest_children(
    df: DataFrame, array_col: str, keep: Sequence[str] = (), position_col: str | None = None
) -> DataFrame:
    """One row per array element: the ``keep`` columns plus the element's fields.

    With ``position_col`` the element's 1-based place in its array is added.
    """
    if position_col:
        exploded = df.select(*keep, F.posexplode(array_col).alias("_pos", "_elem"))
        return exploded.select(
            *keep, (F.col("_pos") + F.lit(1)).cast("int").alias(position_col), "_elem.*"
        )
    return df.select(*keep, F.inline(array_col))


def array_to_json(df: DataFrame, array_col: str, out_col: str) -> DataFrame:
    """Replace an array of records by its JSON text, NULL members written as null."""
    return df.withColumn(out_col, F.to_json(F.col(array_col), {"ignoreNullFields": "false"})).drop(
        *([array_col] if array_col != out_col else [])
    )
