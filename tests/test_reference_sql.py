"""Every job with reference SQL returns exactly the rows that SQL states.

Runs on the sf0.01 tables and on the odd tables (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from keyshift.plans import addresses, archive, audits, exports, hierarchy, jobs, operator_jobs, payroll, rehires, runner
from keyshift.plans import reference_sql as R
from tests.oracle import assert_matches

CASES = [
    (jobs.migrate_company, R.MIGRATE_COMPANY_SQL, ()),
    (jobs.migrate_company_partner, R.MIGRATE_COMPANY_PARTNER_SQL, ()),
    (jobs.migrate_jobs, R.MIGRATE_JOBS_SQL, ()),
    (jobs.migrate_departments, R.MIGRATE_DEPARTMENTS_SQL, ()),
    (jobs.migrate_employees, R.MIGRATE_EMPLOYEES_SQL, ()),
    (jobs.relink_departments, R.RELINK_DEPARTMENTS_SQL, ()),
    (jobs.relink_employees, R.RELINK_EMPLOYEES_SQL, ()),
    (jobs.migrate_emergency_contacts, R.MIGRATE_EMERGENCY_CONTACTS_SQL, ()),
    (jobs.migrate_employee_references, R.MIGRATE_EMPLOYEE_REFERENCES_SQL, ()),
    (jobs.migrate_employee_photos, R.MIGRATE_EMPLOYEE_PHOTOS_SQL, ()),
    (jobs.migrate_employee_documents, R.MIGRATE_EMPLOYEE_DOCUMENTS_SQL, ()),
    (jobs.migrate_contracts, R.MIGRATE_CONTRACTS_SQL, ()),
    (jobs.migrate_contract_attachments, R.MIGRATE_CONTRACT_ATTACHMENTS_SQL, ()),
    (operator_jobs.filter_company, R.FILTER_COMPANY_SQL, ()),
    (operator_jobs.exclude_seed_rows, R.EXCLUDE_SEED_ROWS_SQL, ()),
    (operator_jobs.filter_active, R.FILTER_ACTIVE_SQL, ()),
    (operator_jobs.filter_attachments, R.FILTER_ATTACHMENTS_SQL, ()),
    (operator_jobs.require_not_null, R.REQUIRE_NOT_NULL_SQL, ()),
    (operator_jobs.join_owners, R.JOIN_OWNERS_SQL, ()),
    (operator_jobs.remap_or_keep, R.REMAP_OR_KEEP_SQL, ()),
    (operator_jobs.remap_or_null, R.REMAP_OR_NULL_SQL, ()),
    (operator_jobs.remap_or_drop, R.REMAP_OR_DROP_SQL, ()),
    (operator_jobs.remap_or_reject, R.REMAP_OR_REJECT_SQL, ()),
    (operator_jobs.select_migrated, R.SELECT_MIGRATED_SQL, ()),
    (operator_jobs.lookup_source, R.LOOKUP_SOURCE_SQL, ()),
    (operator_jobs.relink, R.RELINK_SQL, ()),
    (operator_jobs.nest_children, R.NEST_CHILDREN_SQL, ()),
    (operator_jobs.load_order, R.LOAD_ORDER_SQL, ()),
    (operator_jobs.first_per_key, R.FIRST_PER_KEY_SQL, ()),
    (operator_jobs.dates_to_text, R.DATES_TO_TEXT_SQL, ()),
    (operator_jobs.round_to_int, R.ROUND_TO_INT_SQL, ()),
    (operator_jobs.build_json, R.BUILD_JSON_SQL, ("json",)),
    (operator_jobs.unnest_children, R.UNNEST_CHILDREN_SQL, ()),
    (operator_jobs.attach_payload, R.ATTACH_PAYLOAD_SQL, ()),
    (operator_jobs.attach_payload_mime, R.ATTACH_PAYLOAD_MIME_SQL, ()),
    (operator_jobs.assign_ids, R.ASSIGN_IDS_SQL, ()),
    (operator_jobs.load_skip_errors, R.LOAD_SKIP_ERRORS_SQL, ()),
    (exports.emergency_contacts_json, R.EMERGENCY_CONTACTS_JSON_SQL, ("contacts_json",)),
    (exports.employee_references_json, R.EMPLOYEE_REFERENCES_JSON_SQL, ("references_json",)),
    (exports.employee_document_bundles, R.EMPLOYEE_DOCUMENT_BUNDLES_SQL, ()),
    (exports.contract_attachment_bundles, R.CONTRACT_ATTACHMENT_BUNDLES_SQL, ()),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, data, job, sql, json_cols):
    folder = request.getfixturevalue(data)
    assert_matches(job(spark, folder), sql, folder, json_cols)


RUN_CASES = [
    (runner.full_hr_migration, R.FULL_HR_MIGRATION_SQL, ()),
    (runner.stage_report, R.STAGE_REPORT_SQL, ()),
    (runner.reconcile_migration_counts, R.RECONCILE_MIGRATION_COUNTS_SQL, ()),
    (runner.reject_report, R.REJECT_REPORT_SQL, ()),
    (runner.rerun_stage_idempotent, R.RERUN_STAGE_IDEMPOTENT_SQL, ()),
    (runner.migrate_org_setup, R.MIGRATE_ORG_SETUP_SQL, ()),
    (runner.migrate_employee_children, R.MIGRATE_EMPLOYEE_CHILDREN_SQL, ()),
    (audits.validate_source_references, R.VALIDATE_SOURCE_REFERENCES_SQL, ()),
    (audits.kept_old_id_audit, R.KEPT_OLD_ID_AUDIT_SQL, ()),
    (audits.missing_file_report, R.MISSING_FILE_REPORT_SQL, ()),
    (audits.attachment_file_usage, R.ATTACHMENT_FILE_USAGE_SQL, ()),
    (audits.transfer_volume_by_model, R.TRANSFER_VOLUME_BY_MODEL_SQL, ()),
    (audits.duplicate_identification_report, R.DUPLICATE_IDENTIFICATION_REPORT_SQL, ()),
    (audits.contract_overlap_report, audits.CONTRACT_OVERLAP_REPORT_SQL, ()),
    (rehires.merge_rehired_employees, rehires.MERGE_REHIRED_EMPLOYEES_SQL, ()),
    (addresses.partner_address_migration, addresses.PARTNER_ADDRESS_MIGRATION_SQL, ()),
    (archive.archive_left_behind, archive.ARCHIVE_LEFT_BEHIND_SQL, ()),
    (payroll.payroll_control_totals, payroll.PAYROLL_CONTROL_TOTALS_SQL, ()),
    (hierarchy.department_ancestry, R.DEPARTMENT_ANCESTRY_SQL, ()),
    (hierarchy.employee_reporting_depth, R.EMPLOYEE_REPORTING_DEPTH_SQL, ()),
    (hierarchy.department_cycle_report, R.DEPARTMENT_CYCLE_REPORT_SQL, ()),
    (hierarchy.employee_manager_cycle_report, R.EMPLOYEE_MANAGER_CYCLE_REPORT_SQL, ()),
    (hierarchy.department_subtree_headcount, R.DEPARTMENT_SUBTREE_HEADCOUNT_SQL, ()),
]


@pytest.mark.parametrize("job,sql,json_cols", RUN_CASES, ids=[c[0].__name__ for c in RUN_CASES])
@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_run_matches_reference_sql(spark, request, data, job, sql, json_cols):
    folder = request.getfixturevalue(data)
    assert_matches(job(spark, folder), sql, folder, json_cols)
