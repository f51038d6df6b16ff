"""Loading people who were hired more than once as one employee each.

Rows that share an identification number are one person.  The row written last
stays, and the others are merged into it: they aren't loaded, and every link to
them is led to the row that stays before any stage reads it.  The stages
themselves are those of a plain migration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.plans import stages as st
from keyshift.plans.runner import MigrationRun
from keyshift.session import materialize
from keyshift.sources.tables import load_source

# Columns of the source tables that name an employee.
EMPLOYEE_LINKS: dict[str, tuple[str, ...]] = {
    "hr_department": ("manager_id",),
    "hr_employee": ("parent_id", "coach_id"),
    "emergency_contacts": ("contacts",),
    "employee_references": ("empl_id",),
    "employee_document": ("emp_id",),
    "hr_contract": ("employee_id",),
}

PEOPLE = ("migrate_jobs", "migrate_departments", "migrate_employees")
CHILDREN = {
    "contracts": ("migrate_contracts", "hr_contract", "employee_id"),
    "emergency_contacts": ("migrate_emergency_contacts", "emergency_contact", "contact_id"),
    "employee_references": ("migrate_employee_references", "employee_reference", "employee_id"),
    "documents": ("migrate_employee_documents", "employee_document", "employee_id"),
}


def merged_employees(employees: DataFrame) -> DataFrame:
    """``(merged_id, kept_id)`` for every employee row that another row of the same person replaces.

    Identification numbers are compared as stored; NULL and blank ones match
    nothing.  The latest ``write_date`` stays, on ties the highest id.
    """
    told = employees.filter(F.col("identification_id").rlike(r"\S")).select("id", "identification_id", "write_date")
    kept = told.groupBy("identification_id").agg(F.max(F.struct("write_date", "id"))["id"].alias("kept_id"))
    return told.join(kept, "identification_id").filter(F.col("id") != F.col("kept_id")).select(
        F.col("id").alias("merged_id"), "kept_id"
    )


def lead_links(source: dict[str, DataFrame], merges: DataFrame, photo_model: str = "hr.employee") -> dict[str, DataFrame]:
    """The source tables with every link to a merged employee leading to the one that stays.

    An employee's own link that would thereby lead to itself becomes NULL.
    """
    def led(df: DataFrame, column: str, applies=None) -> DataFrame:
        m = merges.select(F.col("merged_id").alias("_merged"), F.col("kept_id").alias("_kept"))
        hit = F.col(column) == F.col("_merged")
        joined = df.join(m, hit if applies is None else hit & applies, "left")
        value = F.coalesce(F.col("_kept"), F.col(column))
        if column in EMPLOYEE_LINKS["hr_employee"]:
            value = F.when(F.col("_kept") == F.col("id"), None).otherwise(value)
        return joined.withColumn(column, value).drop("_merged", "_kept")

    out = dict(source)
    for table, columns in EMPLOYEE_LINKS.items():
        for column in columns:
            out[table] = led(out[table], column)
    out["ir_attachment"] = led(out["ir_attachment"], "res_id", F.col("res_model") == F.lit(photo_model))
    return out


def migrate_people(
    spark: SparkSession, source: dict[str, DataFrame], target_root: str | None = None,
    cfg: st.MigrationConfig | None = None,
) -> tuple[MigrationRun, DataFrame]:
    """Load each person once, with all their child rows; the run, and which rows were merged.

    Employees are loaded with their own values, so the load order follows the
    managers that their rows name.  Only then do links lead past merged rows.
    """
    cfg = cfg or st.MigrationConfig()
    merges = materialize(merged_employees(st.employee_selection(source, cfg)), "merged")
    gone = merges.select("merged_id")
    staying = {**source, "hr_employee": source["hr_employee"].join(gone, F.col("id") == F.col("merged_id"), "left_anti")}
    run = MigrationRun(spark, staying, target_root, cfg).run(PEOPLE)
    run.source = lead_links(staying, merges, cfg.photo_model)
    run.run(("relink_departments", "relink_employees", *(stage for stage, _, _ in CHILDREN.values())))
    return run, merges


def merge_rehired_employees(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Migrate re-hired people as one employee each; every employee with what was merged into it.

    Per loaded employee: its new id and ``old_id``, the source ids merged into
    it, its manager and coach, and how many contracts, contacts, referees and
    documents the target holds for it.
    """
    run, merges = migrate_people(spark, load_source(spark, source_dir), target_root)
    out = run.table("hr_employee").filter(F.col("old_id").isNotNull()).select("id", "old_id", "parent_id", "coach_id")
    merged = merges.groupBy("kept_id").agg(F.array_sort(F.collect_list("merged_id")).alias("merged_ids"))
    out = out.join(merged, out["old_id"] == merged["kept_id"], "left")
    for name, (_, table, owner) in CHILDREN.items():
        held = run.table(table).groupBy(F.col(owner).alias(f"_{name}")).agg(F.count(F.lit(1)).alias(name))
        out = out.join(held, out["id"] == held[f"_{name}"], "left")
    return out.select(
        "id", "old_id", F.coalesce("merged_ids", F.array().cast("array<bigint>")).alias("merged_ids"), "parent_id", "coach_id",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in CHILDREN],
    )


MERGE_REHIRED_EMPLOYEES_SQL = r"""
WITH sel AS (SELECT DISTINCT * FROM hr_employee WHERE id > 1 AND company_id = 1),
people AS (
  SELECT id, first_value(id) OVER (PARTITION BY identification_id ORDER BY write_date DESC, id DESC) AS kept
  FROM sel WHERE regexp_matches(identification_id, '\S')),
merges AS (SELECT id AS merged, kept FROM people WHERE id <> kept),
stay AS (
  SELECT *, 1 + row_number() OVER (ORDER BY parent_id NULLS FIRST, id) AS new_id
  FROM sel WHERE id NOT IN (SELECT merged FROM merges)),
led AS (
  SELECT id AS old, new_id, false AS merged FROM stay
  UNION ALL SELECT m.merged, s.new_id, true FROM merges m JOIN stay s ON s.id = m.kept),
lists AS (SELECT kept, list(merged ORDER BY merged) AS merged_ids FROM merges GROUP BY kept),
cons AS (
  SELECT l.new_id, count(*) AS n FROM (SELECT DISTINCT * FROM hr_contract) c JOIN led l ON l.old = c.employee_id
  WHERE c.company_id = 1 GROUP BY 1),
contacts AS (
  SELECT l.new_id, count(*) AS n FROM (SELECT DISTINCT * FROM emergency_contacts) c JOIN led l ON l.old = c.contacts
  WHERE c.name IS NOT NULL GROUP BY 1),
referees AS (
  SELECT l.new_id, count(*) AS n FROM (SELECT DISTINCT * FROM employee_references) c JOIN led l ON l.old = c.empl_id
  WHERE c.name IS NOT NULL GROUP BY 1),
docs AS (
  SELECT l.new_id, count(*) AS n FROM (SELECT DISTINCT * FROM ir_attachment) a
  JOIN (SELECT DISTINCT * FROM employee_document) d ON d.id = a.res_id JOIN led l ON l.old = d.emp_id
  WHERE a.res_model = 'employee.document' AND a.res_field = 'name'
    AND a.store_fname IN (SELECT store_fname FROM filestore) GROUP BY 1)
SELECT s.new_id AS id, s.id AS old_id, coalesce(lists.merged_ids, []::BIGINT[]) AS merged_ids,
  CASE WHEN NOT (p.merged AND p.new_id = s.new_id) THEN p.new_id END AS parent_id,
  CASE WHEN NOT (c.merged AND c.new_id = s.new_id) THEN c.new_id END AS coach_id,
  coalesce(cons.n, 0) AS contracts, coalesce(contacts.n, 0) AS emergency_contacts,
  coalesce(referees.n, 0) AS employee_references, coalesce(docs.n, 0) AS documents
FROM stay s LEFT JOIN lists ON lists.kept = s.id
LEFT JOIN led p ON p.old = s.parent_id LEFT JOIN led c ON c.old = s.coach_id
LEFT JOIN cons ON cons.new_id = s.new_id LEFT JOIN contacts ON contacts.new_id = s.new_id
LEFT JOIN referees ON referees.new_id = s.new_id LEFT JOIN docs ON docs.new_id = s.new_id
"""
