"""Rows are classified once per stage: what a stage reports and counts doesn't read the source again."""

from __future__ import annotations

import pytest

from keyshift.plans import stages as st
from keyshift.plans.jobs import prepare


@pytest.mark.parametrize("stage, table", [
    ("migrate_emergency_contacts", "emergency_contacts"),
    ("migrate_employee_photos", "ir_attachment"),
    ("migrate_employee_documents", "ir_attachment"),
    ("migrate_contract_attachments", "ir_attachment"),
])
def test_counts_and_rejects_read_classified_rows(spark, sf001, stage, table):
    source, target, _ = prepare(spark, sf001, ("migrate_jobs", "migrate_departments", "migrate_employees", "migrate_contracts"))
    result = st.STAGES[stage](source, target, st.MigrationConfig())
    plans = [result.outcomes(), *([] if result.rejects is None else [result.rejects])]
    assert not [f for df in plans for f in df.inputFiles() if f"/{table}.parquet" in f]
    assert {r.outcome: r.rows for r in result.outcomes().collect()}["loaded"] == result.output.filter(
        "image_1920 is not null" if stage == "migrate_employee_photos" else "true"
    ).count()


def test_catching_up_reads_rows_once(spark, scratch_dir):
    spark.range(1, 7).selectExpr("id AS old_id", "concat('job ', id) AS name").write.parquet(f"{scratch_dir}/jobs")
    rows = spark.read.parquet(f"{scratch_dir}/jobs")
    table = spark.createDataFrame([(1, None), (5, 2), (9, 4)], "id long, old_id long")
    numbered = st.with_ids(rows, ["old_id"], "old_id", table, st.MigrationConfig(catch_up=True))
    assert not [f for f in numbered.inputFiles() if f"{scratch_dir}/jobs" in f]
    assert {r.old_id: (r.id, r.name) for r in numbered.collect()} == {
        1: (10, "job 1"), 2: (5, "job 2"), 3: (11, "job 3"), 4: (9, "job 4"), 5: (12, "job 5"), 6: (13, "job 6"),
    }
