"""Exports of child records grouped per parent, as the source system delivers them.

Each export nests a parent's children into one ordered array (or its JSON
text).  These are the shapes a downstream loader or an auditor reads; the
migration stages themselves work on flat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyshift.operators.nested import array_to_json, nest_children
from keyshift.operators.shape import require_not_null
from keyshift.plans import stages as st
from keyshift.plans.operator_jobs import CONTACT_FIELDS, REFERENCE_FIELDS
from keyshift.sources.tables import load_source, scan_source


def emergency_contacts_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's named emergency contacts as one JSON array, ordered by contact id."""
    named = require_not_null(scan_source(spark, source_dir, "emergency_contacts"), ["name"])
    nested = nest_children(named, "contacts", CONTACT_FIELDS, "id", "_items")
    return array_to_json(nested, "_items", "contacts_json")


def employee_references_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's named referees as one JSON array, ordered by referee id."""
    named = require_not_null(scan_source(spark, source_dir, "employee_references"), ["name"])
    nested = nest_children(named, "empl_id", REFERENCE_FIELDS, "id", "_items")
    return array_to_json(nested, "_items", "references_json")


def employee_document_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document attachments of company 1 employees grouped per employee: name and file."""
    src = load_source(spark, source_dir, ["ir_attachment", "employee_document", "hr_employee"])
    pairs = st.document_pairs(src, st.MigrationConfig())
    return nest_children(
        pairs, "emp_id", {"name": "file_name", "file": "store_fname"}, "attachment_id", "documents"
    )


def contract_attachment_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attachments of company 1 contracts grouped per contract: name and stored path."""
    src = load_source(spark, source_dir, ["ir_attachment", "hr_contract"])
    scope = st.contract_attachment_scope(src, st.MigrationConfig())
    return nest_children(
        scope, "res_id", {"name": "name", "path": "store_fname"}, "id", "attachments"
    )
