"""Scanning source tables (Parquet extracts or a JDBC database).

A *source* is a plain ``dict`` from table name to ``DataFrame``.  Tables are
defined lazily: nothing is read until a stage's plan runs, and each stage's
``select`` prunes the Parquet scan to the columns it uses.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.sources.schemas import KEYS, SOURCE_SCHEMAS, SOURCE_TABLES


# Extracts whose columns were checked, by application: opening a source again reads no footers.
_checked: set[tuple[str, str]] = set()


def conform(df: DataFrame, table: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, cast to their declared types.

    A missing declared column is an error.  Casting a column to the type it
    already has is a no-op in the plan.
    """
    schema = SOURCE_SCHEMAS[table]
    wanted = list(columns) if columns is not None else schema.fieldNames()
    present = set(df.columns)
    missing = [c for c in wanted if c not in present]
    if missing:
        raise ValueError(f"source table {table!r} lacks columns {missing}")
    types = {f.name: f.dataType for f in schema.fields}
    out = []
    for c in wanted:
        actual = df.schema[c].dataType
        out.append(F.col(c) if actual == types[c] else F.col(c).cast(types[c]).alias(c))
    return df.select(*out)


def drop_repeats(df: DataFrame, table: str) -> DataFrame:
    """Remove exact repeated rows of the tables that may have them.

    Whole rows are compared, not keys alone, so that a later selection on any
    column moves below the removal and into the scan.
    """
    return df.dropDuplicates() if KEYS[table][1] == "copies" else df


def scan_source(
    spark: SparkSession,
    root: str,
    table: str,
    columns: Iterable[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Read one Parquet extract ``{root}/{table}.parquet`` with its declared schema.

    A declared column that the files lack is an error, as is one whose stored
    type cannot be read as the declared one.  Each extract is checked once per
    application.
    """
    path = f"{root.rstrip('/')}/{table}.parquet"
    told = spark.sparkContext.applicationId, path
    if told not in _checked:
        conform(spark.read.parquet(path), table)
        _checked.add(told)
    df = spark.read.schema(SOURCE_SCHEMAS[table]).parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return drop_repeats(df, table) if dedupe else df


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    num_partitions: int = 1,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read one source table from a database over JDBC.

    With ``bounds`` and ``num_partitions > 1`` the read is split into ranges of
    the key column, one query per partition, so a large table is fetched in
    parallel; filters and column pruning are pushed into each query.
    """
    key, _ = KEYS[table]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if bounds is not None and num_partitions > 1:
        reader = (
            reader.option("partitionColumn", key)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    return drop_repeats(conform(reader.load(), table), table)


def load_source(
    spark: SparkSession, root: str, tables: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """All source tables under ``root`` as lazily defined DataFrames, repeats removed."""
    return {t: scan_source(spark, root, t) for t in tables}
