"""Jobs that run one migration operator over the source tables.

Each shows a building block on real data, in the setting where the migration
uses it, and returns its result: selections (which rows a stage takes), key
translation under each miss policy, ordering and numbering, value conversion,
nesting and file payloads.  Every job takes a SparkSession and the folder of
source extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.functions.columns import date_text, json_object
from keyshift.functions.columns import round_to_int as round_amount
from keyshift.operators.files import attach_payload as _attach_payload
from keyshift.operators.files import attach_payload_mime as _attach_payload_mime
from keyshift.operators.files import first_per_key as _first_per_key
from keyshift.operators.files import join_owners as _join_owners
from keyshift.operators.keys import lookup_source as _lookup_source
from keyshift.operators.keys import remap
from keyshift.operators.keys import select_migrated as _select_migrated
from keyshift.operators.load import assign_ids as _assign_ids
from keyshift.operators.load import load_skip_errors as _load_skip_errors
from keyshift.operators.load import positions
from keyshift.operators.nested import nest_children as _nest_children
from keyshift.operators.nested import unnest_children as _unnest_children
from keyshift.operators.shape import exclude_seed_rows as _exclude_seed_rows
from keyshift.operators.shape import filter_active as _filter_active
from keyshift.operators.shape import filter_attachments as _filter_attachments
from keyshift.operators.shape import filter_company as _filter_company
from keyshift.operators.shape import require_not_null as _require_not_null
from keyshift.plans import stages as st
from keyshift.plans.jobs import prepare
from keyshift.sources.tables import load_source, scan_source

CONTACT_FIELDS = ["name", "relationship", "number"]
REFERENCE_FIELDS = ["name", "job_title", "organization", "contact_number", "email", "checked"]


def filter_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs of company 1 together with the jobs that belong to no company."""
    return _filter_company(scan_source(spark, source_dir, "hr_job"), 1, include_shared=True)


def exclude_seed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departments past the target's seed ids 1 and 2, exempting rows of no company."""
    return _exclude_seed_rows(
        scan_source(spark, source_dir, "hr_department"), 2, 1, exempt=F.col("company_id").isNull()
    )


def filter_active(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active departments only (archived and unknown are hidden)."""
    return _filter_active(
        scan_source(spark, source_dir, "hr_department", ["id", "name", "active"]), False
    )


def filter_attachments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee photo attachments (owner model and field match exactly)."""
    return _filter_attachments(
        scan_source(spark, source_dir, "ir_attachment"), "hr.employee", "image_1920"
    ).select("id", "res_id", "store_fname", "name")


def require_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emergency contacts that have a name (empty names count as present)."""
    return _require_not_null(scan_source(spark, source_dir, "emergency_contacts"), ["name"])


def join_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document attachments joined to their document and that document's employee."""
    src = load_source(spark, source_dir, ["ir_attachment", "employee_document", "hr_employee"])
    return _join_owners(
        _filter_attachments(src["ir_attachment"], "employee.document", "name"),
        src["employee_document"],
        src["hr_employee"],
    )


def remap_or_keep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee departments translated to new ids; unmatched values keep the old id."""
    source, target, _ = prepare(spark, source_dir, ("migrate_departments",))
    emps = source["hr_employee"].select("id", "department_id")
    return remap(emps, "department_id", st.department_map(target), "keep",
                 out_col="new_department_id", zero_is_null=True)


def remap_or_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract jobs translated to new ids; unmatched values become NULL."""
    source, target, _ = prepare(spark, source_dir, ("migrate_jobs",))
    contracts = source["hr_contract"].select("id", "job_id")
    return remap(contracts, "job_id", st.job_map(target), "null", out_col="new_job_id")


def remap_or_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts whose employee was migrated, with the employee's new id."""
    source, target, _ = prepare(
        spark, source_dir, ("migrate_jobs", "migrate_departments", "migrate_employees")
    )
    contracts = source["hr_contract"].select("id", "employee_id")
    return remap(contracts, "employee_id", st.employee_map(target), "drop",
                 out_col="new_employee_id")


def remap_or_reject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract attachments with their new contract id, or the error 'no_contract'."""
    source, target, _ = prepare(
        spark, source_dir,
        ("migrate_jobs", "migrate_departments", "migrate_employees", "migrate_contracts"),
    )
    atts = _filter_attachments(source["ir_attachment"], "hr.contract").select("id", "res_id")
    return remap(atts, "res_id", st.contract_map(target), "reject", out_col="new_res_id",
                 error_value="no_contract").select("id", "res_id", "new_res_id", "error")


def select_migrated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target employees whose old id is in the current source selection."""
    source, target, _ = prepare(
        spark, source_dir, ("migrate_jobs", "migrate_departments", "migrate_employees")
    )
    cfg = st.MigrationConfig()
    return _select_migrated(target["hr_employee"], st.employee_selection(source, cfg)).select(
        "id", "old_id"
    )


def lookup_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target departments with manager and parent fetched from their source row."""
    source, target, _ = prepare(spark, source_dir, ("migrate_departments",))
    return _lookup_source(
        target["hr_department"].select("id", "old_id"), source["hr_department"],
        ["manager_id", "parent_id"],
    )


def relink(spark: SparkSession, source_dir: str) -> DataFrame:
    """All restored links of migrated departments and employees, one row per row and link."""
    source, target, _ = prepare(
        spark, source_dir, ("migrate_jobs", "migrate_departments", "migrate_employees")
    )
    return st.relink_all(source, target, st.MigrationConfig())


def nest_children(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named emergency contacts nested per employee, ordered by contact id."""
    named = _require_not_null(scan_source(spark, source_dir, "emergency_contacts"), ["name"])
    return _nest_children(named, "contacts", CONTACT_FIELDS, "id", "children")


def load_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of each selected department in load order (parent first-NULL, then id)."""
    sel = st.department_selection(load_source(spark, source_dir, ["hr_department"]),
                                  st.MigrationConfig())
    return positions(sel.withColumnRenamed("id", "old_id"), ["parent_id", "old_id"], ["old_id"])


def first_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lowest-id photo attachment of each employee, its file name even when NULL."""
    atts = _filter_attachments(
        scan_source(spark, source_dir, "ir_attachment"), "hr.employee", "image_1920"
    ).filter(F.col("res_id").isNotNull())
    return _first_per_key(atts, "res_id")


def dates_to_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract dates as 'yyyy-MM-dd' text, timestamps cut to their date."""
    c = scan_source(spark, source_dir, "hr_contract")
    types = {f.name: f.dataType for f in c.schema.fields}
    cols = ["date_start", "date_end", "trial_date_end", "date_generated_from", "date_generated_to"]
    return c.select("id", *[date_text(F.col(x), types[x]).alias(x) for x in cols])


def round_to_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract amounts as whole numbers, rounded by each source type's rule."""
    c = scan_source(spark, source_dir, "hr_contract")
    types = {f.name: f.dataType for f in c.schema.fields}
    cols = ["wage", "transportation", "second_shift", "site_lunch_allowance"]
    return c.select("id", *[round_amount(F.col(x), types[x], x).alias(x) for x in cols])


def build_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each referee as one JSON object, NULL members kept as null."""
    r = scan_source(spark, source_dir, "employee_references")
    return r.select("id", json_object(*REFERENCE_FIELDS).alias("json"))


def unnest_children(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nested emergency contacts turned back into rows under the employee's new id."""
    source, target, _ = prepare(
        spark, source_dir, ("migrate_jobs", "migrate_departments", "migrate_employees")
    )
    named = _require_not_null(source["emergency_contacts"], ["name", "contacts"])
    nested = _nest_children(named, "contacts", CONTACT_FIELDS, "id", "children")
    parents = remap(nested, "contacts", st.employee_map(target), "drop", out_col="contact_id")
    return _unnest_children(parents, "children", ["contact_id"], "position")


def attach_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee attachments with their file as one-line base64 (NULL when missing)."""
    src = load_source(spark, source_dir, ["ir_attachment", "filestore"])
    atts = _filter_attachments(src["ir_attachment"], "hr.employee").select("id", "store_fname")
    return _attach_payload(atts, src["filestore"]).select("id", "payload")


def attach_payload_mime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract attachments with their file as base64 wrapped at 76 characters."""
    src = load_source(spark, source_dir, ["ir_attachment", "filestore"])
    atts = _filter_attachments(src["ir_attachment"], "hr.contract").select("id", "store_fname")
    return _attach_payload_mime(atts, src["filestore"]).select("id", "payload")


def assign_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """New dense ids for the employees to migrate, in load order, after the seed id 1."""
    sel = st.employee_selection(load_source(spark, source_dir, ["hr_employee"]), st.MigrationConfig())
    rows = sel.select(F.col("id").alias("old_id"), "parent_id")
    return _assign_ids(rows, ["parent_id", "old_id"], ["old_id"], start=1).select("old_id", "id")


def load_skip_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of each document attachment of a migrated employee: loaded or rejected."""
    source, target, _ = prepare(
        spark, source_dir, ("migrate_jobs", "migrate_departments", "migrate_employees")
    )
    pairs = st.document_pairs(source, st.MigrationConfig())
    matched = remap(pairs, "emp_id", st.employee_map(target), "drop", out_col="employee_id")
    files = st.file_keys(source)
    checked = matched.join(files, matched["store_fname"] == files["_file"], "left")
    error = F.when(F.col("_file").isNull(), F.lit("missing_file"))
    loaded, rejected = _load_skip_errors(checked, error)
    return loaded.select(
        "attachment_id", F.lit("loaded").alias("outcome"), F.lit(None).cast("string").alias("reason")
    ).unionByName(
        rejected.select("attachment_id", F.lit("rejected").alias("outcome"),
                        F.col("_error").alias("reason"))
    )
