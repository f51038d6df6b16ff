"""Checks and totals over the department tree and the management chain.

The target system refuses recursive hierarchies, so cycles in the source
must be found before loading; depth and top ancestor help plan relinking and
spot broken chains; subtree headcounts check that a migrated organisation
still adds up.  All walk parent links with ``keyshift.operators.graph``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.operators.graph import ancestry, cycle_members, reach_closure, valid_links
from keyshift.sources.tables import scan_source


def department_cycle_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departments whose parent chain loops back to them, with the cycle's id and length."""
    links = valid_links(scan_source(spark, source_dir, "hr_department", ["id", "parent_id"]))
    return cycle_members(links)


def employee_manager_cycle_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees whose manager chain loops back to them, with the cycle's id and length."""
    links = valid_links(scan_source(spark, source_dir, "hr_employee", ["id", "parent_id"]))
    return cycle_members(links)


def department_ancestry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every department's top-level ancestor and depth; NULL for chains into a cycle."""
    links = valid_links(scan_source(spark, source_dir, "hr_department", ["id", "parent_id"]))
    anc = ancestry(links)
    return anc.select("id", F.col("root").alias("root_id"), F.col("depth").cast("int").alias("depth"))


def employee_reporting_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee's top manager and levels to it; NULL for chains into a cycle."""
    links = valid_links(scan_source(spark, source_dir, "hr_employee", ["id", "parent_id"]))
    anc = ancestry(links)
    return anc.select(
        "id", F.col("root").alias("top_manager_id"), F.col("depth").cast("int").alias("depth")
    )


def department_subtree_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees per department, directly and across all its sub-departments.

    A department's subtree holds it and every department whose parent chain
    reaches it (cycles included, each department once).  Employees are first
    counted per department (a partial aggregation, so a department holding a
    third of all employees costs no more than any other), and the counts are
    then summed over the ancestor pairs.
    """
    deps = scan_source(spark, source_dir, "hr_department", ["id", "parent_id"])
    emps = scan_source(spark, source_dir, "hr_employee", ["id", "department_id"])
    direct = emps.filter(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    ids = deps.select("id").distinct()
    counted = ids.join(direct, ids["id"] == direct["department_id"], "left").select(
        "id", F.coalesce("_n", F.lit(0)).cast("long").alias("direct_employees")
    )
    pairs = reach_closure(valid_links(deps))
    sub = pairs.join(counted.select(F.col("id").alias("_x"), F.col("direct_employees").alias("_d")),
                     pairs["id"] == F.col("_x"))
    totals = sub.groupBy("a").agg(F.sum("_d").cast("long").alias("subtree_employees"))
    return counted.join(totals, counted["id"] == totals["a"], "left").select(
        "id", "direct_employees", F.coalesce("subtree_employees", F.lit(0)).cast("long")
        .alias("subtree_employees")
    )
