"""Control totals by which payroll signs a migration off.

Contracts and wages are summed per department for the last day of each month, on
the source's side and on the target's, and laid side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyshift.operators.shape import filter_company
from keyshift.plans import stages as st
from keyshift.plans.runner import open_run
from keyshift.session import materialize

CANCELLED = "cancel"
TOTALS = {"source_contracts": "bigint", "source_wage": "decimal(28,2)", "target_contracts": "bigint", "target_wage": "bigint"}


def _side(contracts: DataFrame, side: str) -> DataFrame:
    """Counted contracts as ``department_id, date_start, date_end`` and the totals each adds to."""
    counted = contracts.filter(~F.col("state").eqNullSafe(F.lit(CANCELLED)))
    adds = {f"{side}_contracts": F.lit(1), f"{side}_wage": F.coalesce("wage", F.lit(0))}
    return counted.select(
        "department_id", F.col("date_start").cast("date"), F.col("date_end").cast("date"),
        *[adds.get(c, F.lit(0)).cast("decimal(18,2)").alias(c) for c in TOTALS],
    )


def month_totals(contracts: DataFrame, first: Column, last: Column) -> DataFrame:
    """Totals of the contracts that run on each month's last day, from ``first`` to ``last``.

    A contract counts from the month in which it starts up to the one before its
    first month end past ``date_end``.  These two changes are summed per department
    and month before anything else, so a department's running totals take as many
    rows as it has months, however many contracts it holds and however long they run.
    """
    enters = F.greatest(F.last_day("date_start"), first)
    leaves = F.last_day(F.date_add("date_end", 1))
    runs = F.col("date_start").isNotNull() & (enters <= last) & (F.col("date_end").isNull() | (enters < leaves))
    change = F.explode(F.array(F.struct(enters.alias("month"), F.lit(1).alias("sign")), F.struct(leaves.alias("month"), F.lit(-1).alias("sign"))))
    changes = (
        contracts.filter(runs).withColumn("_change", change).filter(F.col("_change.month") <= last)
        .groupBy("department_id", F.col("_change.month").alias("_month"))
        .agg(*[F.sum(F.col(c) * F.col("_change.sign")).alias(c) for c in TOTALS])
    )
    by_month = Window.partitionBy("department_id").orderBy("_month")
    running = changes.select(
        "department_id", "_month", F.add_months(F.lead("_month").over(by_month), -1).alias("_until"),
        *[F.sum(c).over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(t).alias(c) for c, t in TOTALS.items()],
    )
    # Totals hold until the next change.  Months are stepped through by their first days, as their last ones differ.
    months = F.sequence(F.trunc("_month", "month"), F.trunc(F.coalesce("_until", last), "month"), F.expr("interval 1 month"))
    return running.filter("source_contracts > 0 or target_contracts > 0").select(
        F.explode(months).alias("_first_day"), "department_id", *TOTALS
    ).select(F.last_day("_first_day").alias("month_end"), "department_id", *TOTALS)


def control_totals(source: dict[str, DataFrame], target: dict[str, DataFrame], cfg: st.MigrationConfig | None = None) -> DataFrame:
    """Contracts and wages per month end and department, in the source and in the target.

    Cancelled contracts don't count; archived ones do.  Departments are named by
    their source ids.  A contract whose department wasn't migrated has none in the
    target, and so counts there in the group without a department.  Months go from
    the earliest to the latest start of a counted source contract.
    """
    cfg = cfg or st.MigrationConfig()
    before = _side(filter_company(source["hr_contract"], cfg.company_id), "source")
    names = target["hr_department"].select(F.col("id").alias("_department"), F.col("old_id").alias("_source_department"))
    loaded = target["hr_contract"].join(names, F.col("department_id") == F.col("_department"), "left")
    after = _side(loaded.withColumn("department_id", F.col("_source_department")), "target")
    span = before.agg(F.last_day(F.min("date_start")).alias("first"), F.last_day(F.max("date_start")).alias("last")).first()
    return month_totals(before.unionByName(after), F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date"))


def payroll_control_totals(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Migrate the contracts, and compare their monthly totals per department with the source's."""
    run = open_run(spark, source_dir, target_root).run(("migrate_jobs", "migrate_departments", "migrate_employees", "migrate_contracts"))
    return materialize(control_totals(run.source, run.tables(), run.cfg), "payroll")


PAYROLL_CONTROL_TOTALS_SQL = """
WITH emps AS (SELECT DISTINCT id FROM hr_employee WHERE id > 1 AND company_id = 1),
deps AS (SELECT DISTINCT id FROM hr_department WHERE (id > 2 AND company_id = 1) OR company_id IS NULL),
cons AS (
  SELECT c.*, e.id IS NOT NULL AS migrated, d.id AS target_department
  FROM (SELECT DISTINCT * FROM hr_contract) c LEFT JOIN emps e ON e.id = c.employee_id LEFT JOIN deps d ON d.id = c.department_id
  WHERE c.company_id = 1 AND c.state IS DISTINCT FROM 'cancel'),
months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT unnest(generate_series(date_trunc('month', min(date_start)), date_trunc('month', max(date_start)), INTERVAL 1 MONTH)) AS m FROM cons)),
sides AS (
  SELECT department_id, date_start, date_end, 1 AS sc, wage AS sw, 0 AS tc, 0 AS tw FROM cons
  UNION ALL SELECT target_department, date_start, date_end, 0, 0, 1, CAST(round(wage, 0) AS BIGINT) FROM cons WHERE migrated)
SELECT month_end, department_id, CAST(sum(sc) AS BIGINT) AS source_contracts, CAST(coalesce(sum(sw), 0) AS DECIMAL(28,2)) AS source_wage,
  CAST(sum(tc) AS BIGINT) AS target_contracts, CAST(coalesce(sum(tw), 0) AS BIGINT) AS target_wage
FROM months JOIN sides ON date_start <= month_end AND (date_end IS NULL OR date_end >= month_end)
GROUP BY month_end, department_id
"""
