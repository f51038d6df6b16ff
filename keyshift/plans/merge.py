"""Bringing an earlier load up to date, and resuming a stopped one, by old id.

A target table remembers each row's source key in ``old_id``.  Merging new
source rows into it then needs no update statement: rows whose old id is
already present take the new values under their existing id, new old ids are
appended with ids continuing after the table's highest id in load order, and
rows not in the new selection stay as they are.  The three parts are a join,
an anti-join and an anti-join on ``old_id``, so a merge is two shuffles of
the key columns, whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.operators.keys import build_id_map
from keyshift.operators.load import assign_ids, highest_id
from keyshift.plans import stages as st


def merge_by_old_id(
    existing: DataFrame, incoming: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """``existing`` with ``incoming`` rows (no ``id`` column) merged in by ``old_id``.

    Matching rows keep their id and the columns that ``incoming`` lacks, and
    take every incoming value; other incoming
    rows are appended, numbered in ``order_by`` after the highest id; rows of
    ``existing`` without a match are unchanged.  If earlier reruns left copies
    of an old id, the lowest id is updated and no copy is added.  Merging the
    same rows again changes nothing.
    """
    cols = existing.columns
    ids = build_id_map(existing).select(F.col("old_id").alias("_old"), F.col("id").alias("_id"))
    updated = incoming.join(ids, incoming["old_id"] == ids["_old"]).withColumn("id", F.col("_id"))
    fresh = incoming.join(ids, incoming["old_id"] == ids["_old"], "left_anti")
    inserted = assign_ids(fresh, order_by, ["old_id"], start=highest_id(existing))
    others = [c for c in cols if c not in incoming.columns and c != "id"]
    if others:
        had = existing.select(F.col("id").alias("_had"), *others)
        updated = updated.join(had, updated["id"] == had["_had"])
    kept = existing.join(updated.select(F.col("id").alias("_uid")),
                         existing["id"] == F.col("_uid"), "left_anti")
    types = {f.name: f.dataType for f in existing.schema.fields}

    def shaped(df: DataFrame) -> DataFrame:
        return df.select(*[
            (F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in cols
        ])

    return shaped(kept).unionByName(shaped(updated)).unionByName(shaped(inserted))


def upsert_employees(source, target, cfg: st.MigrationConfig | None = None) -> DataFrame:
    """The target employee table with the current selection merged in by old id."""
    cfg = cfg or st.MigrationConfig()
    rows = st.employee_load_rows(source, target, cfg)
    return merge_by_old_id(target["hr_employee"], rows, st.EMPLOYEE_ORDER)


def upsert_contracts(source, target, cfg: st.MigrationConfig | None = None) -> DataFrame:
    """The target contract table with the current contract load merged in by old id."""
    cfg = cfg or st.MigrationConfig()
    rows = st.contract_load_rows(source, target, cfg)
    return merge_by_old_id(target["hr_contract"], rows, ["old_id"])
