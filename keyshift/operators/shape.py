"""Projections and filters that select and reshape source rows.

Each function takes and returns a DataFrame so it composes with
``DataFrame.transform``.  All of them are narrow: no shuffle, and their
predicates reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_fields(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename: ``{target_name: source column name or Column}``, in order."""
    return df.select(
        *[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()]
    )


def set_constants(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Override or add columns holding one literal each."""
    return df.withColumns({c: F.lit(v) for c, v in values.items()})


def clear_references(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Blank reference columns whose rows are not migrated yet (typed NULL)."""
    return df.withColumns({c: F.lit(None).cast(df.schema[c].dataType) for c in columns})


def company_predicate(company: int, include_shared: bool, column: str = "company_id") -> Column:
    cond = F.col(column) == F.lit(company)
    return (cond | F.col(column).isNull()) if include_shared else cond


def filter_company(
    df: DataFrame, company: int = 1, include_shared: bool = False, column: str = "company_id"
) -> DataFrame:
    """Keep one company's rows, and with ``include_shared`` the rows of no company."""
    return df.filter(company_predicate(company, include_shared, column))


def exclude_seed_rows(
    df: DataFrame, max_seed_id: int, company: int = 1, exempt: Column | None = None
) -> DataFrame:
    """Keep rows past the target's seed ids of ``company``, or rows matching ``exempt``.

    The exemption wins over the bound: ``(id > max_seed_id AND company_id =
    company) OR exempt``.
    """
    cond = (F.col("id") > F.lit(max_seed_id)) & (F.col("company_id") == F.lit(company))
    if exempt is not None:
        cond = cond | exempt
    return df.filter(F.coalesce(cond, F.lit(False)))


def require_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows lacking any of ``columns``; empty and blank strings stay."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def select_by_key(df: DataFrame, key: str, value: Any) -> DataFrame:
    """Rows whose primary key equals ``value`` (at most one for a unique key)."""
    return df.filter(F.col(key) == F.lit(value))


def filter_active(df: DataFrame, include_archived: bool = False) -> DataFrame:
    """Active rows only (false and NULL count as archived), or every row."""
    return df if include_archived else df.filter(F.col("active") == F.lit(True))


def filter_attachments(df: DataFrame, model: str, field: str | None = None) -> DataFrame:
    """Attachments owned by ``model`` and, when given, stored in ``field`` (exact match)."""
    cond = F.col("res_model") == F.lit(model)
    if field is not None:
        cond = cond & (F.col("res_field") == F.lit(field))
    return df.filter(cond)
