"""Whole runs, reruns, ingest checks, file reading and the approximate reports."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from keyshift.plans import audits, runner
from keyshift.plans import stages as st
from keyshift.plans.jobs import migrate_employees, prepare
from keyshift.plans.target import EMPLOYEE_COLUMNS, TARGET_TABLES
from keyshift.sources.blobs import add_contents, check_blobs, read_blobs
from keyshift.sources.ingest import check_table, ingest_source_tables
from keyshift.sources.schemas import SOURCE_SCHEMAS
from keyshift.sources.tables import load_source


def _duck(sql: str, folder: str):
    con = duckdb.connect()
    for t in ("ir_attachment", "filestore"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_approx_distinct_files_within_bounds(spark, request, data):
    folder = request.getfixturevalue(data)
    exact = dict(_duck("SELECT res_model, count(DISTINCT store_fname) FROM (SELECT DISTINCT * FROM "
                       "ir_attachment) WHERE res_model IS NOT NULL GROUP BY 1", folder))
    got = {r.res_model: r.distinct_files for r in audits.approx_distinct_files(spark, folder).collect()}
    assert set(got) == set(exact)
    for model, n in exact.items():
        if n < 1000:
            assert got[model] == n
        assert abs(got[model] - n) <= 0.05 * n


@pytest.mark.parametrize("data", ["sf01", "odd"])
def test_approx_quantiles_within_bounds(spark, request, data):
    folder = request.getfixturevalue(data)
    sizes = _duck(
        "SELECT a.res_model, octet_length(f.content) FROM (SELECT DISTINCT * FROM ir_attachment) a "
        "JOIN filestore f ON f.store_fname = a.store_fname "
        "WHERE a.res_model IN ('hr.employee', 'employee.document', 'hr.contract')", folder)
    by_model: dict[str, list[int]] = {}
    for m, n in sizes:
        by_model.setdefault(m, []).append(n)
    got = {r.res_model: r for r in audits.approx_file_size_quantiles(spark, folder).collect()}
    for model, values in by_model.items():
        values.sort()
        row = got[model]
        assert row.files == len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank = max(1, math.ceil(q * len(values)))
            exact = values[rank - 1]
            lo = values[max(0, rank - 1 - math.ceil(0.01 * len(values)))]
            hi = values[min(len(values) - 1, rank - 1 + math.ceil(0.01 * len(values)))]
            assert abs(est - exact) <= 0.05 * exact or lo <= est <= hi


def test_ingest_counts_balance_and_quarantine(spark, odd, scratch_dir):
    counts = {r.table_name: r for r in ingest_source_tables(spark, odd, f"{scratch_dir}/clean").collect()}
    for r in counts.values():
        assert r.rows_read == r.rows_kept + r.rows_repeated + r.rows_quarantined
    assert counts["ir_attachment"].rows_repeated > 0
    # A made-up delivery of hr_job with a NULL key, a text id that is no number,
    # an exact repeat, and two different rows sharing one key.
    bad = f"{scratch_dir}/bad"
    os.makedirs(bad)
    for t in ("res_company", "res_partner", "hr_department", "hr_employee", "emergency_contacts",
              "employee_references", "employee_document", "hr_contract", "ir_attachment", "filestore"):
        spark.read.parquet(f"{odd}/{t}.parquet").write.parquet(f"{bad}/{t}.parquet")
    rows = [("1", "Clerk", 1), ("1", "Clerk", 1), (None, "Driver", 1), ("x7", "Cook", 2),
            ("5", "Guard", 1), ("5", "Guard ", 1), ("6", "Nurse", None)]
    spark.createDataFrame(rows, "id string, name string, company_id long").write.parquet(
        f"{bad}/hr_job.parquet")
    out = {r.table_name: r for r in ingest_source_tables(spark, bad, f"{scratch_dir}/out").collect()}
    job = out["hr_job"]
    assert (job.rows_read, job.rows_kept, job.rows_repeated, job.rows_quarantined) == (7, 2, 1, 4)
    q = spark.read.parquet(f"{scratch_dir}/out/_quarantine").filter(F.col("table_name") == "hr_job")
    assert sorted(r.reason for r in q.collect()) == [
        "conflicting_key", "conflicting_key", "null_key", "type_mismatch"]


def test_ingest_keeps_only_values_that_fit_as_delivered(spark):
    # A made-up delivery: whole numbers with a fraction or blanks, and a bad row beside a good one of its key.
    rows = [("1", "Clerk", 1.0), (" 8 ", "Cook", 1.0), ("7", "Nurse", 7.5), ("5", "Guard", 1.0), ("5", "Guard", 1.5),
            ("6", "Driver", None), ("6", "Driver", None), (None, "Baker", 1.0), (None, "Baker", 1.0)]
    raw = spark.createDataFrame(rows, "id string, name string, company_id double")
    kept, quarantined, counts = check_table(raw.select("*", *(
        F.lit(None).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS["hr_job"].fields if f.name not in raw.columns
    )), "hr_job")
    assert sorted((r.id, r.name, r.company_id) for r in kept.collect()) == [(1, "Clerk", 1), (6, "Driver", None)]
    found = sorted((r.reason, r.key or "", json.loads(r.row_json).get("company_id")) for r in quarantined.collect())
    assert found == [
        ("conflicting_key", "5", 1.0), ("null_key", "", 1.0), ("null_key", "", 1.0),
        ("type_mismatch", " 8 ", 1.0), ("type_mismatch", "5", 1.5), ("type_mismatch", "7", 7.5),
    ]
    assert tuple(counts.first()) == ("hr_job", 9, 2, 1, 6)


def test_ingest_fails_on_a_missing_column(spark, odd, scratch_dir):
    bad = f"{scratch_dir}/missing"
    os.makedirs(bad)
    for t in ("res_company",):
        spark.read.parquet(f"{odd}/{t}.parquet").drop("phone").write.parquet(f"{bad}/{t}.parquet")
    with pytest.raises(ValueError):
        ingest_source_tables(spark, bad, f"{scratch_dir}/out")


def test_read_blobs_edge_cases(spark, scratch_dir):
    root = f"{scratch_dir}/files"
    os.makedirs(f"{root}/ab")
    files = {"ab/empty": b"", "ab/_under": b"u", "ab/.dot": b"d", "ab/Data": b"\x00\x01\x02"}
    for name, data in files.items():
        with open(f"{root}/{name}", "wb") as f:
            f.write(data)
    # A made-up file beside the root, which keys escaping the root must never reach.
    with open(f"{scratch_dir}/secret", "wb") as f:
        f.write(b"outside")
    keys = ["ab/empty", "ab/_under", "ab/.dot", "ab/Data", "ab/data", "../secret", "/etc/hostname",
            "ab/../ab/Data", None, "ab/Data"]
    df = spark.createDataFrame([(k,) for k in keys], "store_fname string")
    got = {r.store_fname: (None if r.content is None else bytes(r.content), r.error)
           for r in read_blobs(df, root).collect()}
    assert got == {
        "ab/empty": (b"", None), "ab/_under": (b"u", None), "ab/.dot": (b"d", None),
        "ab/Data": (b"\x00\x01\x02", None), "ab/data": (None, "missing"),
        "../secret": (None, "outside_root"), "/etc/hostname": (None, "outside_root"),
        "ab/../ab/Data": (b"\x00\x01\x02", None),
    }
    found = {r.store_fname: (r.size, r.error) for r in check_blobs(df, root).collect()}
    assert found == {k: (None if c is None else len(c), e) for k, (c, e) in got.items()}
    readable = df.filter(F.col("store_fname").isin("ab/empty", "ab/Data")).withColumn("row", F.lit(1))
    rows = add_contents(readable.repartition(1), root, max_batch_bytes=2).collect()
    assert [(r.store_fname, r.row, bytes(r.content)) for r in rows] == [
        ("ab/Data", 1, b"\x00\x01\x02"), ("ab/Data", 1, b"\x00\x01\x02"), ("ab/empty", 1, b"")]


def test_failed_stage_keeps_earlier_snapshots(spark, sf001, scratch_dir):
    source = load_source(spark, sf001)
    source["res_partner"] = source["res_partner"].filter(F.col("id") != 1)
    run = runner.MigrationRun(spark, source, f"{scratch_dir}/target")
    run.run_stage("migrate_company")
    before = dict(run.current)
    with pytest.raises(st.StageFailed):
        run.run_stage("migrate_company_partner")
    assert run.current == before
    assert run.table("res_company").count() == 1


def test_a_later_run_goes_on_where_a_load_stopped(spark, sf001, scratch_dir):
    once = runner.open_run(spark, sf001, f"{scratch_dir}/once").run()
    root = f"{scratch_dir}/target"
    # Made-up marks for employees that the target refuses.
    marks = st.MigrationConfig(failures={"migrate_employees": F.when(F.col("id") % 7 == 0, F.lit("refused"))})
    first = runner.MigrationRun(spark, load_source(spark, sf001), root, marks).run()
    assert first.history[-1] == "migrate_employees" and first.table("hr_contract").count() == 0

    second = runner.open_run(spark, sf001, root)
    assert second.stopped_at == first.stopped_at != {}
    assert [r.reason for r in second.rejects().collect()] == ["refused"]
    assert second.table("hr_job").count() == once.table("hr_job").count()
    second.run(resume=True)

    third = runner.open_run(spark, sf001, root)
    assert not third.stopped_at and third.history.count("migrate_jobs") == 1
    for t in TARGET_TABLES:
        a, b = once.table(t), third.table(t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t
    assert sorted(third.report().collect()) == sorted(once.report().collect())
    assert sorted(third.rejects().collect()) == sorted(once.rejects().collect())
    # A stage that runs again in yet another process replaces what it loaded.
    third.run(["migrate_jobs"])
    assert runner.open_run(spark, sf001, root).table("hr_job").count() == once.table("hr_job").count()


def test_rerun_and_resume_give_the_single_run_tables(spark, sf01, scratch_dir):
    once = runner.open_run(spark, sf01, f"{scratch_dir}/once").run()
    twice = runner.open_run(spark, sf01, f"{scratch_dir}/twice").run()
    twice.rerun(["migrate_jobs", "migrate_departments", "migrate_employees", "migrate_contracts"])
    for t in ("hr_job", "hr_department", "hr_employee", "hr_contract", "emergency_contact",
              "ir_attachment"):
        a = once.table(t)
        b = twice.table(t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t
    report = {(r.stage, r.outcome): r.rows for r in once.report().collect()}
    for stage in st.APPENDS:
        sel = report.get((stage, "selected"), 0)
        assert sel == sum(report.get((stage, o), 0) for o in ("loaded", "dropped", "rejected"))

    marks = st.MigrationConfig(failures={"migrate_employees": F.when(F.col("id") % 7 == 0, F.lit("x"))})
    source, target, _ = prepare(spark, sf01, ("migrate_jobs", "migrate_departments"))
    first = st.migrate_employees(source, target, marks)
    assert first.stopped_at is not None
    target = {**target, **first.tables}
    resumed = st.migrate_employees(source, target, st.MigrationConfig(resume=True)).tables["hr_employee"]
    table = resumed.filter(F.col("old_id").isNotNull()).select(*EMPLOYEE_COLUMNS)
    single = migrate_employees(spark, sf01)
    assert table.exceptAll(single).count() == 0 and single.exceptAll(table).count() == 0


def test_validation_replay_flags_only_loaded_rows(spark, odd):
    out = audits.target_validation_replay(spark, odd)
    rules = {r.rule for r in out.collect()}
    assert rules <= {"missing_name", "bad_work_email", "bad_personal_email", "dangling_department",
                     "dangling_job", "end_before_start", "negative_wage", "missing_employee"}
    emps = {r.old_id for r in migrate_employees(spark, odd).collect()}
    flagged = {r.old_id for r in out.filter(F.col("stage") == "migrate_employees").collect()}
    assert flagged <= emps and flagged
    bad_mail = {r.old_id for r in out.filter(F.col("rule") == "bad_work_email").collect()}
    rows = {r.old_id: r.work_email for r in migrate_employees(spark, odd).collect()}
    assert all(" at " in rows[i] or "@" not in rows[i] or rows[i] != rows[i].strip() for i in bad_mail)


def test_a_load_numbers_its_rows_after_those_it_starts_from(spark, sf001):
    run = runner.open_run(spark, sf001)
    run.seeds["hr_job"] = run.seeds["hr_job"].unionByName(spark.createDataFrame([(70,)], "id long"), allowMissingColumns=True)
    run.seed_ids["hr_job"] = (70,)
    for _ in range(2):
        run.run_stage("migrate_jobs")
        ids = sorted(r.id for r in run.table("hr_job").collect())
        assert len(ids) > 1 and ids == list(range(70, 70 + len(ids)))
