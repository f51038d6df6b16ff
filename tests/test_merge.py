"""Merges keep what the incoming rows don't carry; scans refuse missing columns."""

from __future__ import annotations

import pytest

from keyshift.plans.audits import approx_distinct_files
from keyshift.plans.merge import merge_by_old_id
from keyshift.sources.schemas import SOURCE_SCHEMAS
from keyshift.sources.tables import scan_source


def test_merge_keeps_columns_that_incoming_rows_lack(spark):
    existing = spark.createDataFrame([(1, 10, "a", "photo"), (2, 20, "b", None), (3, 30, "c", "kept")], "id long, old_id long, name string, image string")
    incoming = spark.createDataFrame([(10, "new"), (20, None), (40, "d")], "old_id long, name string")
    merged = sorted(tuple(r) for r in merge_by_old_id(existing, incoming, ["old_id"]).collect())
    assert merged == [(1, 10, "new", "photo"), (2, 20, None, None), (3, 30, "c", "kept"), (4, 40, "d", None)]


def test_missing_column_fails_the_scan(spark, sf001, scratch_dir):
    spark.read.parquet(f"{sf001}/hr_job.parquet").drop("company_id").write.parquet(f"{scratch_dir}/hr_job.parquet")
    with pytest.raises(ValueError, match="company_id"):
        scan_source(spark, scratch_dir, "hr_job")


def test_empty_file_key_is_counted(spark, scratch_dir):
    schema = SOURCE_SCHEMAS["ir_attachment"]
    rows = [{"id": i, "res_model": "m", "store_fname": k} for i, k in enumerate(["", "a", "a", None])]
    spark.createDataFrame([[r.get(f) for f in schema.fieldNames()] for r in rows], schema).write.parquet(f"{scratch_dir}/ir_attachment.parquet")
    assert [r.distinct_files for r in approx_distinct_files(spark, scratch_dir).collect()] == [2]
