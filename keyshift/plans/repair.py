"""Repairing a target into which the same source was loaded more than once.

Of the rows made from one source row, the one with the lowest id stays.  Links to
the others lead to it, and links that it lacks are taken from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.operators.keys import build_id_map, lookup_source, remap
from keyshift.plans import stages as st
from keyshift.plans.runner import MigrationRun
from keyshift.session import materialize

# Links of target tables, with the table that each leads to.
LINKS: dict[str, dict[str, str]] = {
    "hr_job": {},
    "hr_department": {"manager_id": "hr_employee", "parent_id": "hr_department"},
    "hr_employee": {"parent_id": "hr_employee", "coach_id": "hr_employee"},
    "emergency_contact": {"contact_id": "hr_employee"},
    "employee_reference": {"employee_id": "hr_employee"},
    "employee_document": {"employee_id": "hr_employee"},
    "hr_contract": {"employee_id": "hr_employee", "department_id": "hr_department", "job_id": "hr_job"},
    "ir_attachment": {"res_id": "hr_contract"},
}

# What the repair report counts per employee: target table and its link.
OWNED = {
    "contracts": ("hr_contract", "employee_id"), "emergency_contacts": ("emergency_contact", "contact_id"),
    "employee_references": ("employee_reference", "employee_id"), "documents": ("employee_document", "employee_id"),
}


def removed_copies(table: DataFrame) -> DataFrame:
    """``(removed_id, kept_id)`` of every row that shares its ``old_id`` with a row of a lower id."""
    kept = build_id_map(table).select(F.col("old_id").alias("_old"), F.col("id").alias("kept_id"))
    return table.join(kept, table["old_id"] == kept["_old"]).filter(F.col("id") != F.col("kept_id")).select(
        F.col("id").alias("removed_id"), "kept_id"
    )


def without_copies(table: DataFrame, links: dict[str, str], removed: dict[str, DataFrame]) -> DataFrame:
    """``table`` with one row per ``old_id`` and its links led to rows that stay.

    ``removed`` has the removed copies of each table that ``links`` name.  A link
    is that of the lowest copy that has one.  Only ids and links are grouped, so
    stored files aren't shuffled with them.  Rows without an ``old_id`` all stay.
    """
    # A row without a source row is its own only copy.
    alone = F.when(F.col("old_id").isNull(), F.col("id"))
    firsts = [F.min(F.when(F.col(c).isNotNull(), F.struct("id", c)))[c].alias(f"_{c}") for c in links]
    kept = table.groupBy("old_id", alone.alias("_alone")).agg(F.min("id").alias("_kept"), *firsts).drop("old_id", "_alone")
    for column, leads_to in links.items():
        moves = removed[leads_to].select(F.col("removed_id").alias("old_id"), F.col("kept_id").alias("id"))
        kept = remap(kept, f"_{column}", moves, "keep")
    rows = table.join(kept, table["id"] == kept["_kept"])
    return rows.select(*[F.col(f"_{c}" if c in links else c).alias(c) for c in table.columns])


def remove_copies(source: dict[str, DataFrame], target: dict[str, DataFrame], cfg: st.MigrationConfig) -> st.StageResult:
    """A stage that repairs every table of a target loaded more than once.

    An employee's department or job may be an old value that found no new row, and
    such a number may by chance be the id of a removed copy.  These two are
    therefore translated anew from the source; what finds no row stays as it is.
    """
    stage = "remove_copies"
    removed = {t: materialize(removed_copies(target[t]), "copies") for t in ("hr_job", "hr_department", "hr_employee", "hr_contract")}
    tables = {t: without_copies(target[t], links, removed) for t, links in LINKS.items()}
    people = tables["hr_employee"]
    named = lookup_source(people.filter(F.col("old_id").isNotNull()).select("id", "old_id"), source["hr_employee"], ["department_id", "job_id"])
    named = remap(named, "department_id", st.department_map(target), "null", out_col="_department", zero_is_null=True)
    named = remap(named, "job_id", st.job_map(target), "null", out_col="_job", zero_is_null=True)
    people = people.join(named.select(F.col("id").alias("_id"), "_department", "_job"), F.col("id") == F.col("_id"), "left")
    tables["hr_employee"] = people.withColumns({
        "department_id": F.coalesce("_department", "department_id"), "job_id": F.coalesce("_job", "job_id"),
    }).select(*target["hr_employee"].columns)
    copies = removed["hr_employee"]
    return st.StageResult(stage, tables, copies, st.outcome(copies, stage, "removed"))


def repair_copies(run: MigrationRun) -> DataFrame:
    """Repair the target of a run in place of its current tables; each employee as it is now.

    Per employee from the source: its ids, the ``removed_ids`` of its copies, its
    links, and how many contracts, contacts, referees and documents lead to it.
    """
    copies = run.run_stage("remove_copies", remove_copies).output
    out = run.table("hr_employee").filter(F.col("old_id").isNotNull()).select("id", "old_id", "department_id", "job_id", "parent_id", "coach_id")
    removed = copies.groupBy("kept_id").agg(F.array_sort(F.collect_list("removed_id")).alias("removed_ids"))
    out = out.join(removed, out["id"] == removed["kept_id"], "left")
    for name, (table, owner) in OWNED.items():
        held = run.table(table).groupBy(F.col(owner).alias(f"_{name}")).agg(F.count(F.lit(1)).alias(name))
        out = out.join(held, out["id"] == held[f"_{name}"], "left")
    return out.select(
        "id", "old_id", F.coalesce("removed_ids", F.array().cast("array<bigint>")).alias("removed_ids"),
        "department_id", "job_id", "parent_id", "coach_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in OWNED],
    )
