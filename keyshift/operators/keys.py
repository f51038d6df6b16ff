"""Id maps and key translation from source ids to target ids.

A target row remembers its source key in ``old_id``.  An *id map* is a
DataFrame ``(old_id, id)`` with one row per old id.  Translating a reference
column is an equi-join of the referencing rows with that map; what happens on
a miss is the policy:

==========  ==========================================
``keep``    the old value stays (it may name an unrelated new row)
``null``    the value becomes NULL
``drop``    the row is silently dropped
``reject``  the row stays, with an error for the reject table
==========  ==========================================

NULL never matches, and 0 is treated as an empty reference where the stage
says so.  The map side is unique per key, so a join never adds rows; Spark
broadcasts the map when its measured size allows and otherwise sort-merges,
splitting hot keys of the referencing side at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyshift.functions.columns import key_or_null
from keyshift.operators.shape import filter_active

POLICIES = ("keep", "null", "drop", "reject")


def build_id_map(target: DataFrame, include_archived: bool = True) -> DataFrame:
    """One new id per non-NULL old id; the lowest id wins when a rerun left copies.

    With ``include_archived`` false, rows whose ``active`` is not true are
    ignored first.
    """
    rows = filter_active(target, include_archived) if "active" in target.columns else target
    return (
        rows.filter(F.col("old_id").isNotNull())
        .groupBy("old_id")
        .agg(F.min("id").alias("id"))
    )


def remap(
    df: DataFrame,
    column: str,
    id_map: DataFrame,
    policy: str,
    out_col: str | None = None,
    zero_is_null: bool = False,
    error_col: str = "error",
    error_value: str = "no_match",
    miss_col: str | None = None,
) -> DataFrame:
    """Translate ``column`` through ``id_map`` (``old_id``, ``id``) with a miss policy.

    The translated value goes to ``out_col`` (default: ``column`` itself).
    Under ``reject`` a column ``error_col`` holds ``error_value`` for misses
    and NULL for hits.  ``miss_col``, when given, is set true for rows whose
    (non-empty) value found no match.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown miss policy {policy!r}")
    out_col = out_col or column
    src = key_or_null(F.col(column)) if zero_is_null else F.col(column)
    m = id_map.select(F.col("old_id").alias("_map_old"), F.col("id").alias("_map_new"))
    how = "inner" if policy == "drop" else "left"
    joined = df.withColumn("_map_key", src).join(m, F.col("_map_key") == F.col("_map_old"), how)
    if policy == "keep":
        value = F.coalesce(F.col("_map_new"), F.col("_map_key"))
    else:
        value = F.col("_map_new")
    out = joined.withColumn(out_col, value.cast(df.schema[column].dataType))
    if policy == "reject":
        out = out.withColumn(error_col, F.when(F.col("_map_new").isNull(), F.lit(error_value)))
    if miss_col:
        out = out.withColumn(miss_col, F.col("_map_key").isNotNull() & F.col("_map_new").isNull())
    return out.drop("_map_key", "_map_old", "_map_new")


def remap_or_keep(df: DataFrame, column: str, id_map: DataFrame, **kw) -> DataFrame:
    return remap(df, column, id_map, "keep", **kw)


def remap_or_null(df: DataFrame, column: str, id_map: DataFrame, **kw) -> DataFrame:
    return remap(df, column, id_map, "null", **kw)


def remap_or_drop(df: DataFrame, column: str, id_map: DataFrame, **kw) -> DataFrame:
    return remap(df, column, id_map, "drop", **kw)


def remap_or_reject(df: DataFrame, column: str, id_map: DataFrame, **kw) -> DataFrame:
    return remap(df, column, id_map, "reject", **kw)


def select_migrated(target: DataFrame, source: DataFrame, source_key: str = "id") -> DataFrame:
    """Target rows whose ``old_id`` is the key of a row in the source selection (semi-join)."""
    keys = source.select(F.col(source_key).alias("_src_key"))
    return target.join(keys, target["old_id"] == keys["_src_key"], "left_semi")


def lookup_source(
    target: DataFrame, source: DataFrame, columns: Sequence[str], key: str = "id"
) -> DataFrame:
    """Target rows with source ``columns`` fetched by ``old_id``; a miss gives NULLs."""
    s = source.select(F.col(key).alias("_src_key"), *[F.col(c).alias(f"_src_{c}") for c in columns])
    joined = target.join(s, target["old_id"] == s["_src_key"], "left")
    return joined.select(
        *[target[c] for c in target.columns if c not in columns],
        *[F.col(f"_src_{c}").alias(c) for c in columns],
    )


def relink_links(
    target: DataFrame,
    source: DataFrame,
    links: dict[str, DataFrame],
) -> DataFrame:
    """New values for self-referencing and cyclic links of migrated rows.

    ``target`` holds the migrated rows (``id``, ``old_id``); ``source`` the
    source rows with the link columns; ``links`` maps each link column to the
    id map of the table it points at.  For each target row the source link
    value is translated; NULL, 0 and misses give NULL, so writing the result
    clears links that cannot be resolved.  All rows exist before any link is
    set, so cycles and deep hierarchies need no iteration.
    """
    cols = list(links)
    rows = lookup_source(target.select("id", "old_id"), source, cols)
    for c, m in links.items():
        rows = remap(rows, c, m, "null", zero_is_null=True)
    return rows.select("id", "old_id", *cols)
