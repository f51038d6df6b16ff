"""Migrating past single records that the target refuses, and what each refusal costs.

A refused record is skipped and reported, and the load goes on.  Whatever belongs
to it can't be loaded either: an employee takes its contracts, contacts, referees
and documents along, and a contract its attachments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyshift.operators.shape import filter_company, require_not_null
from keyshift.plans import stages as st


def lost_to_refusals(source: dict[str, DataFrame], refusals: DataFrame, cfg: st.MigrationConfig | None = None) -> DataFrame:
    """Source rows that would create a target row, had the target refused nothing.

    ``refusals`` names records as ``(source_table, source_id)``.  One row per lost
    source row: ``source_table, source_id`` and the refused record behind it,
    ``cause_table, cause_id``.  That is the owner's cause where the owner is lost,
    and else the row itself.  Rows that only lose a link or a photo aren't listed.
    """
    cfg = cfg or st.MigrationConfig()
    files = st.file_keys(source)

    def lost(rows: DataFrame, table: str, owners: DataFrame | None = None) -> DataFrame:
        """``rows`` has ``id`` and, if ``owners`` lists lost ones, ``owner``."""
        own = refusals.filter(F.col("source_table") == F.lit(table)).select(F.col("source_id").alias("_own")).distinct()
        rows = rows.join(own, rows["id"] == own["_own"], "left")
        itself = F.when(F.col("_own").isNotNull(), F.struct(F.lit(table).alias("cause_table"), F.col("_own").alias("cause_id")))
        if owners is not None:
            o = owners.select(F.col("source_id").alias("_owner"), F.struct("cause_table", "cause_id").alias("_owner_cause"))
            rows = rows.join(o, rows["owner"] == o["_owner"], "left")
            itself = F.coalesce(F.col("_owner_cause"), itself)
        return rows.withColumn("_cause", itself).filter(F.col("_cause").isNotNull()).select(
            F.lit(table).alias("source_table"), F.col("id").alias("source_id"), "_cause.cause_table", "_cause.cause_id"
        ).distinct()

    people = st.employee_selection(source, cfg).select("id")
    employees = lost(people, "hr_employee")

    def of_people(rows: DataFrame, owner: str, key: str = "id") -> DataFrame:
        named = people.select(F.col("id").alias("_person"))
        return rows.join(named, F.col(owner) == F.col("_person"), "left_semi").select(F.col(key).alias("id"), F.col(owner).alias("owner"))

    def readable(rows: DataFrame) -> DataFrame:
        return rows.join(files, F.col("store_fname") == F.col("_file"), "left_semi")

    contracts = of_people(filter_company(source["hr_contract"], cfg.company_id), "employee_id")
    lost_contracts = lost(contracts, "hr_contract", employees)
    attached = readable(st.contract_attachment_scope(source, cfg))
    attached = attached.join(contracts.select(F.col("id").alias("_loads")), F.col("res_id") == F.col("_loads"), "left_semi")
    return reduce(DataFrame.unionByName, [
        lost(filter_company(source["hr_job"], cfg.company_id, include_shared=True).select("id"), "hr_job"),
        lost(st.department_selection(source, cfg).select("id"), "hr_department"),
        employees,
        lost(of_people(require_not_null(source["emergency_contacts"], ["name"]), "contacts"), "emergency_contacts", employees),
        lost(of_people(require_not_null(source["employee_references"], ["name"]), "empl_id"), "employee_references", employees),
        lost(of_people(readable(st.document_pairs(source, cfg)), "emp_id", "attachment_id"), "ir_attachment", employees),
        lost_contracts,
        lost(attached.select("id", F.col("res_id").alias("owner")), "ir_attachment", lost_contracts),
    ])
