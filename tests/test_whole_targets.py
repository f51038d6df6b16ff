"""Whole targets: step by step, compared with their source, past refusals, and people hired twice."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from keyshift.operators.periods import count_overlaps
from keyshift.plans import runner
from keyshift.plans import stages as st
from keyshift.plans.compare import changed_rows, migration_differences
from keyshift.plans.refusals import lost_to_refusals
from keyshift.plans.rehires import lead_links, merged_employees
from keyshift.plans.target import TARGET_TABLES
from keyshift.sources.tables import load_source


@pytest.fixture(scope="module")
def once(spark, sf001):
    return runner.open_run(spark, sf001).run()


def assert_same(a, b, tables=TARGET_TABLES):
    for t in tables:
        x, y = a.table(t), b.table(t)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, t


def test_overlaps_equal_comparing_every_pair(spark):
    # Made-up periods: a busy group, equal periods, one-day ones, open ends, reversed days and NULLs.
    draw = random.Random(5)
    rows = [(i, draw.choice([1, 1, 1, 2, 3, None]), draw.randint(0, 60)) for i in range(400)]
    rows = [(i, g, s, draw.choice([None, s, s + draw.randint(-3, 20)])) for i, g, s in rows] + [(400, 1, None, 9), (401, 4, 5, None)]
    day = "date_add(date'2020-01-01', {0}) {0}".format
    periods = spark.createDataFrame(rows, "id int, g int, s int, e int").selectExpr("id", "g", day("s"), day("e"))
    got = {r.id: r.overlaps for r in count_overlaps(periods, "g", "s", "e").collect()}

    def shares(a, b):
        days = [(s, float("inf") if e is None else e) for _, _, s, e in (a, b) if s is not None]
        return a[1] is not None and a[1] == b[1] and len(days) == 2 and all(s <= e for s, e in days) and days[0][0] <= days[1][1] and days[1][0] <= days[0][1]

    assert got == {a[0]: sum(shares(a, b) for b in rows if a[0] != b[0]) for a in rows}


def test_separate_runs_give_the_target_of_one(spark, sf001, scratch_dir, once):
    root = f"{scratch_dir}/target"
    rows = runner.migrate_in_separate_runs(spark, sf001, root).collect()
    assert [(r.run, r.target_table) for r in rows[:4]] == [(1, t) for t in ("res_company", "res_partner", "hr_job", "hr_department")]
    assert len(rows) == 13 - 1 + 1 and all(r.changed >= r.rows_after - r.rows_before for r in rows)
    again = runner.open_run(spark, sf001, root)
    assert_same(once, again)
    assert sorted(again.rejects().collect()) == sorted(once.rejects().collect())
    before = again.table("ir_attachment")
    again.run_stage("migrate_contract_attachments")
    assert changed_rows(before, again.table("ir_attachment")).count() == 0


def test_a_target_survives_an_unfinished_manifest_version(spark, sf001, scratch_dir):
    root = f"{scratch_dir}/target"
    first = runner.open_run(spark, sf001, root)
    first.run_stage("migrate_jobs")
    # What a process leaves that died while it recorded its stage.
    os.makedirs(f"{root}/manifest/version=000002/_temporary/0")
    second, other = (runner.open_run(spark, sf001, root) for _ in range(2))
    second.run_stage("migrate_departments")
    assert second.version == 3
    assert runner.open_run(spark, sf001, root).history == ["migrate_jobs", "migrate_departments"]
    with pytest.raises(Exception, match="already exists"):
        other.run_stage("migrate_company")


def test_differences_name_each_kind_of_damage(spark, once):
    clean = once.tables()
    assert migration_differences(once.source, clean).collect() == []
    emps, jobs = clean["hr_employee"], clean["hr_job"]
    old = {r.id: r.old_id for r in emps.select("id", "old_id").collect()}
    job = jobs.orderBy("id").first()
    child = clean["employee_reference"].orderBy("id").first()
    attached = clean["ir_attachment"].orderBy("id").first()
    contract = clean["hr_contract"].filter(F.col("id") == attached.res_id).first()
    damaged = clean | {
        "res_company": clean["res_company"].withColumn("phone", F.lit("0")),
        "hr_employee": emps.withColumn("name", F.when(F.col("id") == 5, "someone").otherwise(F.col("name"))).filter("id != 7"),
        "hr_job": jobs.unionByName(jobs.filter(F.col("id") == job.id).withColumn("id", F.lit(10**6))),
        "employee_reference": clean["employee_reference"].unionByName(clean["employee_reference"].filter(F.col("id") == child.id)),
        "ir_attachment": clean["ir_attachment"].withColumn("datas", F.when(F.col("id") == attached.id, "AA==").otherwise(F.col("datas"))),
    }
    found = {tuple(r) for r in migration_differences(once.source, damaged).collect()}
    assert {("res_company", 1, "phone"), ("hr_employee", old[5], "name"), ("hr_employee", old[7], "id"), ("hr_job", job.old_id, "id"),
            ("employee_reference", old[child.employee_id], "rows"), ("ir_attachment", contract.old_id, "rows")} <= found
    # All else comes from the employee that is gone: its links, contracts and child rows.
    assert {t for t, _, c in found if c == "id"} <= {"hr_employee", "hr_job", "hr_contract"}


def test_lost_rows_are_those_missing_from_the_target(spark, sf001, once):
    source = load_source(spark, sf001)
    attachment = source["ir_attachment"].filter("res_model = 'hr.contract'").agg(F.max("id")).first()[0]
    contact = source["emergency_contacts"].agg(F.min("id")).first()[0]
    # Made-up refusals in most tables, one of them named twice and one of no row.
    marks = [("hr_employee", i) for i in range(0, 2000, 7)] + [("hr_contract", i) for i in range(0, 5000, 11)]
    marks += [("hr_employee", 7), ("hr_job", 5), ("hr_job", -1), ("hr_department", 9), ("ir_attachment", attachment), ("emergency_contacts", contact)]
    refusals = spark.createDataFrame(marks, "source_table string, source_id long")
    run = runner.MigrationRun(spark, source, cfg=st.MigrationConfig(refusals=refusals)).run()
    lost = lost_to_refusals(source, refusals).collect()
    by_table: dict = {}
    for r in lost:
        by_table.setdefault(r.source_table, set()).add(r.source_id)
    tables = {"hr_job": ["hr_job"], "hr_department": ["hr_department"], "hr_employee": ["hr_employee"], "hr_contract": ["hr_contract"],
              "emergency_contacts": ["emergency_contact"], "employee_references": ["employee_reference"], "ir_attachment": ["employee_document", "ir_attachment"]}
    for name, made in tables.items():
        assert sum(once.table(t).count() - run.table(t).count() for t in made) == len(by_table.get(name, ())), name
    refused = {(r.source_table, r.source_id) for r in run.rejects().filter("reason = 'refused'").collect()}
    assert refused == {(r.source_table, r.source_id) for r in lost if (r.source_table, r.source_id) == (r.cause_table, r.cause_id)}
    balance = runner.reconcile(run).collect()
    assert all(r.balanced and r.loaded == r.target_rows for r in balance)


def test_merging_clears_links_to_oneself_alone(spark, sf001):
    # Made-up employees: 2 and 3 are one person, as are 5 to 7; 4 manages itself, 8 has a blank number.
    rows = [(2, "A1", 1, 3, 4), (3, "A1", 2, 2, 2), (4, "B", 1, 4, 2), (5, "C", 9, None, 3), (6, "C", 9, 5, 7), (7, "C", 1, 2, 2), (8, " ", 1, 2, 8), (9, " ", 1, None, None)]
    emps = spark.createDataFrame(rows, "id long, identification_id string, day int, parent_id long, coach_id long").selectExpr(
        "*", "timestamp_seconds(day) write_date")
    merges = merged_employees(emps)
    assert sorted(map(tuple, merges.collect())) == [(2, 3), (5, 6), (7, 6)]
    source = load_source(spark, sf001) | {"hr_employee": emps}
    led = lead_links(source, merges)["hr_employee"].select("id", "parent_id", "coach_id").collect()
    links = {r.id: (r.parent_id, r.coach_id) for r in led}
    assert links[3] == (None, None) and links[6] == (None, None)
    assert links[4] == (4, 3) and links[8] == (3, 8)


def test_catching_up_keeps_ids_and_adds_what_came_late(spark, sf001, once):
    source = load_source(spark, sf001)
    # Made up for the test: an earlier extract lacks every third employee and contract, and has other names and numbers.
    early = dict(source)
    for t in ("hr_employee", "hr_contract", "ir_attachment", "hr_job"):
        early[t] = source[t].filter("id % 3 > 0").withColumn("name", F.concat("name", F.lit("?")))
    early["emergency_contacts"] = source["emergency_contacts"].withColumn("number", F.lit("1"))
    run = runner.MigrationRun(spark, early).run()

    def ids_of(table):
        return {r.old_id: r.id for r in run.table(table).filter("old_id is not null").select("id", "old_id").collect()}

    before = {t: ids_of(t) for t in st.APPENDS.values()}
    rows = {r.target_table: r for r in runner.catch_up(run, source).collect()}
    full = {r.target_table: r.rows for r in once.sizes().collect()}
    for t, r in rows.items():
        assert r.rows_after == r.rows_before + r.added == full[t], t
    assert rows["hr_job"].changed == rows["hr_job"].rows_before and rows["emergency_contact"].changed and rows["ir_attachment"].added
    for t, ids in before.items():
        now = ids_of(t)
        assert ids.items() <= now.items() and len(set(now.values())) == len(now), t
        assert min({now[k] for k in now.keys() - ids.keys()}, default=1e9) > max(ids.values(), default=0), t
    assert migration_differences(source, run.tables()).filter("column_name != 'image_1920'").collect() == []
    assert all(r.added == r.changed == 0 for r in runner.catch_up(run, source).collect())
