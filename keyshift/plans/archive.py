"""Archiving what a migration left behind, before the old system is switched off.

Every source row is either carried, that is, a target row was created or updated
from it, or it is archived with the reason why not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.operators.files import first_per_key
from keyshift.operators.shape import filter_attachments, filter_company, require_not_null
from keyshift.plans import stages as st
from keyshift.plans.runner import MigrationRun, open_run
from keyshift.session import materialize, new_folder
from keyshift.sources.schemas import SOURCE_TABLES

# What became of a row.  Of several answers the last one holds.
FATES = ("not_selected", "dropped", "empty", "rejected", "carried")
CARRIED = FATES.index("carried")

# Source tables whose ids a target table keeps, with that table.
KEPT_IDS = {
    "hr_job": "hr_job", "hr_department": "hr_department", "hr_employee": "hr_employee", "hr_contract": "hr_contract",
    "emergency_contacts": "emergency_contact", "employee_references": "employee_reference",
}


def _fate(rows: DataFrame, fate: str, key: str = "id") -> DataFrame:
    return rows.select(F.col(key).alias("_id"), F.lit(FATES.index(fate)).alias("_fate"))


def _told(parts: list[DataFrame]) -> DataFrame:
    """The last fate of each id that any part names."""
    return reduce(DataFrame.unionByName, parts).groupBy("_id").agg(F.max("_fate").alias("_fate"))


def _loaded(run: MigrationRun, table: str) -> DataFrame:
    return _fate(run.table(table).filter(F.col("old_id").isNotNull()), "carried", "old_id")


def _photos(run: MigrationRun) -> DataFrame:
    """Fates of the attachments chosen as photos of migrated employees."""
    source, cfg = run.source, run.cfg
    chosen = first_per_key(filter_attachments(source["ir_attachment"], cfg.photo_model, cfg.photo_field), "res_id")
    people = run.table("hr_employee").select("old_id", F.col("image_1920").isNotNull().alias("_set"))
    fate = F.when(F.col("_set"), F.lit(FATES.index("carried"))).otherwise(F.lit(FATES.index("empty")))
    return chosen.join(people, F.col("res_id") == F.col("old_id")).select(F.col("attachment_id").alias("_id"), fate.alias("_fate"))


def row_fates(run: MigrationRun) -> dict[str, DataFrame]:
    """Per source table, ``(_id, _fate)`` of every row that some stage of a whole run selected.

    ``_fate`` is a position in ``FATES``.  A document shares the fate of its
    attachments, and is carried if one of them was.
    """
    source, cfg = run.source, run.cfg
    rejects = run.rejects()

    def rejected(table: str) -> DataFrame:
        return _fate(rejects.filter(F.col("source_table") == F.lit(table)), "rejected", "source_id")

    # Rows that a stage selects, and skips without a word if their employee wasn't migrated.
    skipped = {
        "emergency_contacts": require_not_null(source["emergency_contacts"], ["name"]),
        "employee_references": require_not_null(source["employee_references"], ["name"]),
        "hr_contract": filter_company(source["hr_contract"], cfg.company_id),
    }
    fates = {
        table: _told([_loaded(run, kept), rejected(table)] + ([_fate(skipped[table], "dropped")] if table in skipped else []))
        for table, kept in KEPT_IDS.items()
    }
    for table, key in (("res_company", cfg.source_company_id), ("res_partner", cfg.source_partner_id)):
        updated = _fate(source[table].filter(F.col("id") == F.lit(key)), "carried")
        refused = rejected(table)
        fates[table] = _told([updated.join(refused.select("_id"), "_id", "left_anti"), refused])

    pairs = st.document_pairs(source, cfg)
    attachments = materialize(_told([
        _loaded(run, "employee_document"), _loaded(run, "ir_attachment"), _photos(run), rejected("ir_attachment"),
        _fate(pairs, "dropped", "attachment_id"),
    ]), "fates")
    fates["ir_attachment"] = attachments
    owned = pairs.join(attachments, F.col("attachment_id") == F.col("_id"))
    fates["employee_document"] = owned.groupBy(F.col("document_id").alias("_id")).agg(F.max("_fate").alias("_fate"))
    return fates


def write_archive(run: MigrationRun, archive_dir: str) -> None:
    """Archive all that a whole run left behind, one table per source table below ``archive_dir``.

    Rows are archived in full, with a ``reason``: ``not_selected`` by any stage,
    ``dropped`` for want of a migrated employee, ``rejected`` as the run reported, or
    ``empty``, a photo without a byte.  Exact copies count once.  The table
    ``filestore`` takes the files that no carried attachment names.
    """
    fates = row_fates(run)
    reason = F.element_at(F.array(*map(F.lit, FATES)), F.coalesce("_fate", F.lit(0)) + 1)
    for table, told in fates.items():
        rows = run.source[table]
        left = rows.join(told, rows["id"] == told["_id"], "left").filter(~F.col("_fate").eqNullSafe(F.lit(CARRIED)))
        left.select(*rows.columns, reason.alias("reason")).write.parquet(f"{archive_dir}/{table}")
    attachments = run.source["ir_attachment"].select("id", F.col("store_fname").alias("_named"))
    carried = attachments.join(fates["ir_attachment"].filter(F.col("_fate") == CARRIED), F.col("id") == F.col("_id"), "left_semi")
    files = run.source["filestore"]
    # One template file may be named by very many attachments.
    files.join(carried.select("_named").distinct(), files["store_fname"] == F.col("_named"), "left_anti").write.parquet(f"{archive_dir}/filestore")


def archive_left_behind(spark: SparkSession, source_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Run the whole migration and archive what it left behind; each archived row's key and reason."""
    archive_dir = (archive_dir or new_folder(spark, "archives")).rstrip("/")
    write_archive(open_run(spark, source_dir).run(), archive_dir)
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{archive_dir}/{t}").select(F.lit(t).alias("source_table"), F.col("id").alias("source_id"), "reason")
        for t in SOURCE_TABLES if t != "filestore"
    ])


ARCHIVE_LEFT_BEHIND_SQL = r"""
WITH emps AS (SELECT DISTINCT id FROM hr_employee WHERE id > 1 AND company_id = 1),
cons AS (SELECT DISTINCT id, employee_id IN (SELECT id FROM emps) AS migrated FROM hr_contract WHERE company_id = 1),
files AS (SELECT store_fname, octet_length(content) AS size FROM filestore),
atts AS (SELECT DISTINCT * FROM ir_attachment),
photos AS (
  SELECT arg_min(id, id) AS id FROM atts
  WHERE res_model = 'hr.employee' AND res_field = 'image_1920' AND res_id IN (SELECT id FROM emps) GROUP BY res_id),
docs AS (
  SELECT d.id, d.emp_id IN (SELECT id FROM emps) AS migrated FROM (SELECT DISTINCT * FROM employee_document) d
  WHERE d.emp_id IN (SELECT id FROM hr_employee WHERE company_id = 1)),
att AS (
  SELECT a.id, a.res_id, a.res_model, CASE
    WHEN p.id IS NOT NULL THEN CASE WHEN f.size IS NULL THEN 'rejected' WHEN f.size = 0 THEN 'empty' ELSE 'carried' END
    WHEN d.id IS NOT NULL THEN CASE WHEN NOT d.migrated THEN 'dropped' WHEN f.size IS NULL THEN 'rejected' ELSE 'carried' END
    WHEN c.id IS NOT NULL THEN CASE WHEN f.size IS NULL OR NOT coalesce(c.migrated, false) THEN 'rejected' ELSE 'carried' END
    ELSE 'not_selected' END AS reason, d.id AS doc
  FROM atts a LEFT JOIN files f ON f.store_fname = a.store_fname LEFT JOIN photos p ON p.id = a.id
  LEFT JOIN docs d ON a.res_model = 'employee.document' AND a.res_field = 'name' AND d.id = a.res_id
  LEFT JOIN cons c ON a.res_model = 'hr.contract' AND c.id = a.res_id),
fates AS (
  SELECT 'res_company' AS source_table, id AS source_id, CASE WHEN id = 1 THEN 'carried' ELSE 'not_selected' END AS reason FROM res_company
  UNION ALL SELECT 'res_partner', id, CASE WHEN id = 1 THEN 'carried' ELSE 'not_selected' END FROM (SELECT DISTINCT * FROM res_partner)
  UNION ALL SELECT 'hr_job', id, CASE WHEN company_id = 1 OR company_id IS NULL THEN 'carried' ELSE 'not_selected' END FROM (SELECT DISTINCT * FROM hr_job)
  UNION ALL SELECT 'hr_department', id, CASE WHEN (id > 2 AND company_id = 1) OR company_id IS NULL THEN 'carried' ELSE 'not_selected' END
    FROM (SELECT DISTINCT * FROM hr_department)
  UNION ALL SELECT 'hr_employee', id, CASE WHEN id > 1 AND company_id = 1 THEN 'carried' ELSE 'not_selected' END FROM (SELECT DISTINCT * FROM hr_employee)
  UNION ALL SELECT 'emergency_contacts', id, CASE WHEN name IS NULL THEN 'not_selected' WHEN contacts IN (SELECT id FROM emps) THEN 'carried' ELSE 'dropped' END
    FROM (SELECT DISTINCT * FROM emergency_contacts)
  UNION ALL SELECT 'employee_references', id, CASE WHEN name IS NULL THEN 'not_selected' WHEN empl_id IN (SELECT id FROM emps) THEN 'carried' ELSE 'dropped' END
    FROM (SELECT DISTINCT * FROM employee_references)
  UNION ALL SELECT 'employee_document', d.id, coalesce(x.reason, 'not_selected') FROM (SELECT DISTINCT * FROM employee_document) d
    LEFT JOIN (SELECT doc, CASE WHEN bool_or(reason = 'carried') THEN 'carried' ELSE max(reason) END AS reason FROM att WHERE doc IS NOT NULL GROUP BY doc) x ON x.doc = d.id
  UNION ALL SELECT 'hr_contract', id, CASE WHEN company_id IS DISTINCT FROM 1 THEN 'not_selected' WHEN employee_id IN (SELECT id FROM emps) THEN 'carried' ELSE 'dropped' END
    FROM (SELECT DISTINCT * FROM hr_contract)
  UNION ALL SELECT 'ir_attachment', id, reason FROM att)
SELECT source_table, source_id, reason FROM fates WHERE reason <> 'carried'
"""
