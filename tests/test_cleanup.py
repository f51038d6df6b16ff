"""Cleaning up around a migration: archives of what was left behind, and repair of double loads."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyshift.plans import archive, repair, runner
from keyshift.plans import stages as st
from keyshift.plans.payroll import month_totals


def test_every_row_and_file_is_carried_or_archived(spark, sf001, scratch_dir):
    run = runner.open_run(spark, sf001).run()
    archive.write_archive(run, scratch_dir + "/archive")
    for table, fates in archive.row_fates(run).items():
        rows = run.source[table]
        left = spark.read.parquet(f"{scratch_dir}/archive/{table}")
        carried = fates.filter(F.col("_fate") == archive.CARRIED).select(F.col("_id").alias("id"))
        assert left.columns == [*rows.columns, "reason"]
        assert sorted(r.id for r in left.select("id").unionByName(carried).collect()) == sorted(r.id for r in rows.select("id").collect()), table
    made = {r.old_id for t in ("employee_document", "ir_attachment") for r in run.table(t).select("old_id").collect()}
    named = {r.store_fname for r in run.source["ir_attachment"].collect() if r.id in made}
    files = {r.store_fname for r in spark.read.parquet(f"{scratch_dir}/archive/filestore").collect()}
    assert not files & named
    photos = run.table("hr_employee").filter("image_1920 is not null").count()
    assert 0 < run.source["filestore"].count() - len(files | named) <= photos


def test_copies_leave_and_links_lead_to_rows_that_stay(spark):
    # Made-up employees: 2 and 7 come from one row, as do 3, 8 and 9; 4 has no copy and 1 no source row.
    rows = [(1, None, 7, None), (2, 20, None, 3), (3, 30, None, None), (4, 40, 8, 9), (7, 20, 8, 9), (8, 30, 8, None), (9, 30, 4, 7)]
    table = spark.createDataFrame(rows, "id long, old_id long, parent_id long, coach_id long")
    removed = repair.removed_copies(table)
    assert sorted(map(tuple, removed.collect())) == [(7, 2), (8, 3), (9, 3)]
    kept = repair.without_copies(table, repair.LINKS["hr_employee"], {"hr_employee": removed})
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, None, 2, None), (2, 20, 3, 3), (3, 30, 3, 2), (4, 40, 3, 3)]


def test_an_old_department_that_looks_like_a_removed_one_stays(spark, sf001):
    run = runner.open_run(spark, sf001).run(("migrate_jobs", "migrate_departments", "migrate_employees"))
    departments = run.table("hr_department")
    top = departments.agg(F.max("id")).first()[0]
    twice = departments.unionByName(departments.filter("old_id is not null").withColumn("id", F.col("id") + top))
    # Made up for the test: one employee's department was never migrated, and its number is now the id of a copy.
    one = run.table("hr_employee").filter("old_id is not null").agg(F.min("old_id")).first()[0]
    clash, theirs = top + 3, F.col("old_id") == F.lit(one)
    source = run.source | {"hr_employee": run.source["hr_employee"].withColumn(
        "department_id", F.when(F.col("id") == one, F.lit(10**9 + clash)).otherwise(F.col("department_id")))}
    target = run.tables() | {"hr_department": twice, "hr_employee": run.table("hr_employee").withColumn(
        "department_id", F.when(theirs, F.lit(clash)).otherwise(F.col("department_id")))}
    repaired = repair.remove_copies(source, target, st.MigrationConfig()).tables
    assert repaired["hr_employee"].filter(theirs).first().department_id == clash
    assert repaired["hr_department"].count() == departments.count()


def test_month_totals_equal_asking_for_each_month(spark):
    # Made-up contracts: one that ends on a month's last day, one within a month, an open one, reversed and missing days.
    days = [("2020-01-31", "2020-02-29"), ("2020-02-01", "2020-02-28"), ("2019-05-05", None), ("2020-03-10", "2020-01-05"), (None, None), ("2020-03-31", "2020-03-31")]
    rows = [(dep, a, b) for dep in (1, None) for a, b in days]
    df = spark.createDataFrame(rows, "department_id long, a string, b string").selectExpr(
        "department_id", "date(a) date_start", "date(b) date_end", "1 source_contracts", "2.5 source_wage", "0 target_contracts", "0 target_wage")
    got = month_totals(df, F.lit("2020-01-31").cast("date"), F.lit("2020-04-30").cast("date")).collect()
    ends = ["2020-01-31", "2020-02-29", "2020-03-31", "2020-04-30"]
    want = {(m, dep): sum(a is not None and a <= m and (b is None or b >= m) for d, a, b in rows if d == dep) for m in ends for dep in (1, None)}
    assert {(str(r.month_end), r.department_id): r.source_contracts for r in got} == want
    assert all(float(r.source_wage) == 2.5 * r.source_contracts for r in got)
