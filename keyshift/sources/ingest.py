"""Ingesting delivered source extracts: declared schema, repeats, quarantine.

Each extract is read as delivered and checked against its declared schema
(``keyshift.sources.schemas``):

* a missing declared column, or a file that cannot be read, fails the job;
* a row is quarantined when its key is NULL, when a value does not fit its
  declared type, or when another, different row has the same key (then every
  row of that key is quarantined);
* extra copies of an exactly repeated row are removed, one copy kept.

A value fits its type if the conversion keeps it as it is: 7.5 and " 8 " are no
whole numbers.  Rows are compared by a hash, one per key after partial
aggregation, so file contents stay where they are; only rows whose key repeats
move as a whole.  Quarantined rows are written as they were delivered.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyshift.session import checkpoint_dir, materialize
from keyshift.sources.schemas import KEYS, SOURCE_SCHEMAS, SOURCE_TABLES

QUARANTINE_COLUMNS = ("table_name", "reason", "key", "row_json")


def misfit(value: Column, delivered: T.DataType, declared: T.DataType) -> Column:
    """Whether converting a delivered value to its declared type fails or changes it."""
    if delivered == declared:
        return F.lit(False)
    converted = value.try_cast(declared)
    if not isinstance(delivered, T.StringType):
        changed = ~converted.try_cast(delivered).eqNullSafe(value)
    else:
        changed = value.rlike(r"^\s|\s$")
        if isinstance(declared, T.DecimalType):
            exact = T.DecimalType(38, 18)
            changed = changed | ~converted.cast(exact).eqNullSafe(value.try_cast(exact))
    return value.isNotNull() & (converted.isNull() | changed)


def check_table(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(kept rows, quarantined rows, counts) for one delivered extract."""
    schema = SOURCE_SCHEMAS[table]
    key, _ = KEYS[table]
    names = schema.fieldNames()
    missing = [n for n in names if n not in raw.columns]
    if missing:
        raise ValueError(f"extract {table!r} lacks declared columns {missing}")
    delivered = {n: raw.schema[n].dataType for n in names}
    bad = {f.name: misfit(raw[f.name], delivered[f.name], f.dataType) for f in schema.fields}
    text = [
        (F.sha2(raw[n], 256) if isinstance(delivered[n], T.BinaryType) else raw[n].cast("string")).alias(n)
        for n in names
    ]
    own_key = F.when(bad[key], raw[key].cast("string")).otherwise(
        raw[key].try_cast(schema[key].dataType).cast("string")
    )
    rows = raw.select(
        *[raw[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields],
        F.struct(*[raw[n] for n in names]).alias("_delivered"),
        F.sha2(F.to_json(F.struct(*text)), 256).alias("_hash"),
        own_key.alias("_key"),
        F.when(raw[key].isNull(), F.lit("null_key"))
        .when(reduce(Column.__or__, bad.values()), F.lit("type_mismatch")).alias("_reason"),
    )
    per_key = materialize(rows.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"),
        (F.min("_hash") != F.max("_hash")).alias("_conflict"),
        (F.count("_reason") > 0).alias("_bad"),
    ), "keys")
    # Written on their own, so that Spark knows how few they are when it plans the joins.
    repeated = materialize(per_key.filter("_n > 1 AND _key IS NOT NULL").select("_key", "_conflict"), "keys")

    good = rows.filter(F.col("_reason").isNull())
    copies = good.join(repeated.filter("NOT _conflict"), "_key", "left_semi").dropDuplicates(["_key"])
    kept = good.join(repeated, "_key", "left_anti").select(names).unionByName(copies.select(names))
    conflicting = good.join(repeated.filter("_conflict"), "_key", "left_semi").withColumn(
        "_reason", F.lit("conflicting_key")
    )
    quarantined = rows.filter(F.col("_reason").isNotNull()).unionByName(conflicting.select(rows.columns)).select(
        F.lit(table).alias("table_name"), F.col("_reason").alias("reason"),
        F.col(f"_delivered.{key}").cast("string").alias("key"), F.to_json("_delivered").alias("row_json"),
    )
    settled = F.col("_key").isNotNull() & ~F.col("_conflict") & ~F.col("_bad")
    counts = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_read"),
        F.count(F.when(settled, F.lit(1))).alias("rows_kept"),
        F.coalesce(F.sum(F.when(settled, F.col("_n") - 1)), F.lit(0)).alias("rows_repeated"),
    ).select(
        F.lit(table).alias("table_name"), "rows_read", "rows_kept", "rows_repeated",
        (F.col("rows_read") - F.col("rows_kept") - F.col("rows_repeated")).alias("rows_quarantined"),
    )
    return kept, quarantined, counts


def ingest_source_tables(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean every delivered extract into ``out_dir``; return per-table outcome counts.

    Writes ``<out_dir>/<table>.parquet`` for each cleaned table and
    ``<out_dir>/_quarantine`` with the quarantined rows, their table and
    reason.  Returns ``table_name, rows_read, rows_kept, rows_repeated,
    rows_quarantined``.
    """
    out = (out_dir or f"{checkpoint_dir(spark).rstrip('/')}/keyshift-ingest/{uuid.uuid4().hex}").rstrip("/")
    all_counts, all_quarantine = [], []
    for table in SOURCE_TABLES:
        raw = spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")
        kept, quarantined, counts = check_table(raw, table)
        kept.write.parquet(f"{out}/{table}.parquet")
        all_quarantine.append(quarantined)
        all_counts.append(counts)
    reduce(DataFrame.unionByName, all_quarantine).write.parquet(f"{out}/_quarantine")
    return reduce(DataFrame.unionByName, all_counts)
