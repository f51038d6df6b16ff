"""Physical plans of the jobs: no cartesian products, no row-at-a-time Python, filters pushed."""

from __future__ import annotations

import contextlib
import io

import pytest

from keyshift.plans import audits, exports, hierarchy, jobs, operator_jobs
from keyshift.plans import stages as st

STAGES = [
    "migrate_employees", "relink_employees", "migrate_emergency_contacts", "migrate_employee_photos",
    "migrate_employee_documents", "migrate_contracts", "migrate_contract_attachments",
]
JOBS = [
    operator_jobs.relink, operator_jobs.unnest_children,
    operator_jobs.load_skip_errors, exports.employee_document_bundles,
    audits.validate_source_references, audits.kept_old_id_audit, audits.attachment_file_usage,
    audits.approx_distinct_files, audits.target_validation_replay,
    hierarchy.department_subtree_headcount,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return jobs.prepare(spark, sf001, jobs.PREREQUISITES["migrate_contract_attachments"])[:2]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_has_no_cartesian_and_no_python(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not [x for x in FORBIDDEN if x in text]


@pytest.mark.parametrize("stage", STAGES)
def test_stage_has_no_cartesian_and_no_python(prepared, stage):
    for table in st.STAGES[stage](*prepared, st.MigrationConfig()).tables.values():
        text = plan_text(table)
        assert not [x for x in FORBIDDEN if x in text]


def test_attachment_selection_reaches_the_scan(spark, sf001):
    assert "EqualTo(res_model,hr.employee)" in plan_text(operator_jobs.filter_attachments(spark, sf001))
