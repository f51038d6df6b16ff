"""Carrying the employees' address partners across.

The plain migration leaves addresses blank, as it loads no partner but the
company's own.  This stage loads every partner that a migrated employee names, once,
and links the employees to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.operators.keys import lookup_source, remap
from keyshift.operators.load import append_records, assign_ids, highest_id, update_by_key
from keyshift.plans import stages as st
from keyshift.plans.runner import open_run


def migrate_addresses(source, target, cfg: st.MigrationConfig) -> st.StageResult:
    """Load the address partners of migrated employees, and set ``address_id`` on these.

    The company's own partner is in the target already.  Other partners are
    numbered after it in source id order.  An employee without an address, or
    with one that names no partner, has none in the target either.
    """
    stage = "migrate_addresses"
    migrated = target["hr_employee"].filter(F.col("old_id").isNotNull()).select("id", "old_id")
    named = lookup_source(migrated, source["hr_employee"], ["address_id"])
    wanted = named.select(F.col("address_id").alias("_wanted"))
    partners = source["res_partner"].filter(F.col("id") != F.lit(cfg.source_partner_id))
    partners = partners.join(wanted, partners["id"] == wanted["_wanted"], "left_semi").withColumnRenamed("id", "old_id")
    rows, rejects = st.split_refused(partners.select("old_id", *st.PARTNER_FIELDS), stage, "res_partner", "old_id", cfg)
    # Running the stage again replaces the partners that it loaded before.
    kept = target["res_partner"].filter(F.col("old_id").isNull())
    loaded = assign_ids(rows, ["old_id"], ["old_id"], start=highest_id(kept))
    own = kept.filter("id = 1").select(F.lit(cfg.source_partner_id).cast("long").alias("old_id"), "id")
    links = remap(named, "address_id", loaded.select("old_id", "id").unionByName(own), "null").select("id", "address_id")
    return st.StageResult(
        stage,
        {"res_partner": append_records(kept, loaded),
         "hr_employee": update_by_key(target["hr_employee"], links, "id", ["address_id"])},
        links,
        st.outcomes(st.outcome(partners, stage, "selected"), st.outcome(loaded, stage, "loaded"), *st.rejected(rejects, stage)),
        rejects,
    )


def partner_address_migration(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Migrate employees with their address partners; each employee beside its address."""
    run = open_run(spark, source_dir, target_root).run(
        ("migrate_company_partner", "migrate_jobs", "migrate_departments", "migrate_employees")
    )
    run.run_stage("migrate_addresses", migrate_addresses)
    own = F.when(F.col("id") == 1, F.lit(run.cfg.source_partner_id)).cast("long")
    partners = run.table("res_partner").select(
        F.col("id").alias("_partner"), F.coalesce("old_id", own).alias("address_old_id"), *st.PARTNER_FIELDS
    )
    employees = run.table("hr_employee").filter(F.col("old_id").isNotNull()).select(
        F.col("id").alias("employee_id"), F.col("old_id").alias("employee_old_id"), "address_id"
    )
    return employees.join(partners, F.col("address_id") == F.col("_partner"), "left").drop("_partner")


PARTNER_ADDRESS_MIGRATION_SQL = """
WITH e AS (
  SELECT id, address_id, 1 + row_number() OVER (ORDER BY parent_id NULLS FIRST, id) AS new_id
  FROM (SELECT DISTINCT * FROM hr_employee) WHERE id > 1 AND company_id = 1),
p AS (
  SELECT *, CASE WHEN id = 1 THEN 1 ELSE 1 + row_number() OVER (PARTITION BY id = 1 ORDER BY id) END AS new_id
  FROM (SELECT DISTINCT * FROM res_partner) WHERE id = 1 OR id IN (SELECT address_id FROM e))
SELECT e.new_id AS employee_id, e.id AS employee_old_id, p.new_id AS address_id, p.id AS address_old_id,
  p.name, p.company_id, p.website, p.street, p.zip, p.city, p.country_id, p.email, p.phone,
  p.commercial_company_name, p.email_normalized, p.phone_sanitized
FROM e LEFT JOIN p ON p.id = e.address_id
"""
