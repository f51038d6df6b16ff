"""Ready-to-run migration jobs over a folder of source extracts.

Each job takes a SparkSession and the folder holding the source tables as
Parquet (``<folder>/<table>.parquet``).  It runs the stages that it depends on
and then its own into a fresh target under the checkpoint folder, and returns
the rows of its stage as the target holds them.  Rows that it reported instead
of loading are in the target's reject table.  To migrate into a lasting target,
see ``keyshift.plans.runner``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.plans import stages as st
from keyshift.plans.runner import MigrationRun, open_run
from keyshift.plans.target import SEED_IDS, fresh_target
from keyshift.session import materialize
from keyshift.sources.tables import load_source

# Stages each stage needs to have run before it, in order.
PREREQUISITES: dict[str, tuple[str, ...]] = {
    "migrate_company": (),
    "migrate_company_partner": (),
    "migrate_jobs": (),
    "migrate_departments": (),
    "migrate_employees": ("migrate_jobs", "migrate_departments"),
    "relink_departments": ("migrate_jobs", "migrate_departments", "migrate_employees"),
    "relink_employees": ("migrate_jobs", "migrate_departments", "migrate_employees"),
    "migrate_emergency_contacts": ("migrate_jobs", "migrate_departments", "migrate_employees"),
    "migrate_employee_references": ("migrate_jobs", "migrate_departments", "migrate_employees"),
    "migrate_employee_photos": ("migrate_jobs", "migrate_departments", "migrate_employees"),
    "migrate_employee_documents": ("migrate_jobs", "migrate_departments", "migrate_employees"),
    "migrate_contracts": ("migrate_jobs", "migrate_departments", "migrate_employees"),
    "migrate_contract_attachments": (
        "migrate_jobs", "migrate_departments", "migrate_employees", "migrate_contracts",
    ),
}

# Stages whose result includes the seed rows.
UPDATES = ("migrate_company", "migrate_company_partner", "migrate_employee_photos")


def prepare(
    spark: SparkSession,
    source_dir: str,
    stages: tuple[str, ...],
    cfg: st.MigrationConfig | None = None,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame], dict[str, st.StageResult]]:
    """Source tables, and the target after running ``stages`` in order on a fresh one.

    Each stage's tables are written to the checkpoint folder and read back,
    so a later stage reads them as data instead of recomputing every earlier
    stage's plan wherever it looks up an id.
    """
    cfg = cfg or st.MigrationConfig()
    source = load_source(spark, source_dir)
    target = fresh_target(spark)
    results: dict[str, st.StageResult] = {}
    for name in stages:
        res = st.STAGES[name](source, target, cfg)
        target = {**target, **{t: materialize(df, "target") for t, df in res.tables.items()}}
        results[name] = res
    return source, target, results


def run_stage(spark: SparkSession, source_dir: str, stage: str, target_root: str | None = None) -> DataFrame:
    """Run one stage after its prerequisites into a target; its rows, read back from there."""
    run = open_run(spark, source_dir, target_root)
    for name in (*PREREQUISITES[stage], stage):
        result = run.run_stage(name)
    (table,) = result.tables
    rows = run.table(table)
    if stage not in UPDATES:
        rows = rows.filter(~F.col("id").isin(*SEED_IDS.get(table, ())))
    return rows.select(result.output.columns)


def migrate_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target company 1 after copying source company 1's name, email and phone."""
    return run_stage(spark, source_dir, "migrate_company")


def migrate_company_partner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target partner 1 after copying the twelve fields of source partner 1."""
    return run_stage(spark, source_dir, "migrate_company_partner")


def migrate_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs of company 1 and of no company, loaded as company 1 with new ids."""
    return run_stage(spark, source_dir, "migrate_jobs")


def migrate_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departments past the seed ids (and shared ones), loaded without links."""
    return run_stage(spark, source_dir, "migrate_departments")


def migrate_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company 1 employees with new ids, renamed fields and translated department and job."""
    return run_stage(spark, source_dir, "migrate_employees")


def relink_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manager and parent of every migrated department, translated to new ids."""
    return run_stage(spark, source_dir, "relink_departments")


def relink_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coach and manager of every migrated employee, translated to new ids."""
    return run_stage(spark, source_dir, "relink_employees")


def migrate_emergency_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named emergency contacts of migrated employees, linked by new employee id."""
    return run_stage(spark, source_dir, "migrate_emergency_contacts")


def migrate_employee_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named referees of migrated employees, linked by new employee id."""
    return run_stage(spark, source_dir, "migrate_employee_references")


def migrate_employee_photos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every target employee with the photo taken from its first image attachment."""
    return run_stage(spark, source_dir, "migrate_employee_photos")


def migrate_employee_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One target document per readable document attachment of migrated employees."""
    return run_stage(spark, source_dir, "migrate_employee_documents")


def migrate_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company 1 contracts of migrated employees, converted and remapped."""
    return run_stage(spark, source_dir, "migrate_contracts")


def migrate_contract_attachments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable attachments of migrated contracts, with wrapped base64 content."""
    return run_stage(spark, source_dir, "migrate_contract_attachments")


# Target tables that hold files, with the column that does.
FILE_TABLES = {"hr_employee": "image_1920", "employee_document": "document", "ir_attachment": "datas"}


def migrate_files(
    spark: SparkSession, source: dict[str, DataFrame], file_root: str, target_root: str | None = None
) -> DataFrame:
    """Migrate photos, documents and contract attachments from the folder of the file store.

    ``file_root`` holds each stored file under its key, and every executor can
    reach it.  No table of files is read.  Returns ``(target_table, id, payload)``
    for every target row that holds a file; unreadable files are in the target's
    reject table with their reason.
    """
    run = MigrationRun(spark, source, target_root, st.MigrationConfig(file_root=file_root)).run((
        "migrate_jobs", "migrate_departments", "migrate_employees", "migrate_employee_photos",
        "migrate_employee_documents", "migrate_contracts", "migrate_contract_attachments",
    ))
    return reduce(DataFrame.unionByName, [
        run.table(t).filter(F.col(c).isNotNull()).select(F.lit(t).alias("target_table"), "id", F.col(c).alias("payload"))
        for t, c in FILE_TABLES.items()
    ])
