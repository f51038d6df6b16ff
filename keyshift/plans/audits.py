"""Audits and capacity reports around a migration.

These answer questions a migration team asks before and after loading: which
references dangle, which translated keys silently kept an old id, which
files cannot be carried across, how much file data will move, and how big
files are.  All are aggregations and joins over the source (and target)
tables; the approximate ones use Spark's sketches so their cost stays linear
and their memory bounded however large the tables grow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.functions.columns import base64_length
from keyshift.operators.files import file_problems
from keyshift.operators.periods import count_overlaps
from keyshift.operators.shape import filter_company
from keyshift.plans import stages as st
from keyshift.plans.jobs import prepare
from keyshift.sources.tables import load_source

# Reference columns of the source tables: (table, column, referenced table, referenced key).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("hr_employee", "department_id", "hr_department", "id"),
    ("hr_employee", "job_id", "hr_job", "id"),
    ("hr_employee", "parent_id", "hr_employee", "id"),
    ("hr_employee", "coach_id", "hr_employee", "id"),
    ("hr_employee", "address_id", "res_partner", "id"),
    ("hr_department", "parent_id", "hr_department", "id"),
    ("hr_department", "manager_id", "hr_employee", "id"),
    ("hr_contract", "employee_id", "hr_employee", "id"),
    ("hr_contract", "department_id", "hr_department", "id"),
    ("hr_contract", "job_id", "hr_job", "id"),
    ("emergency_contacts", "contacts", "hr_employee", "id"),
    ("employee_references", "empl_id", "hr_employee", "id"),
    ("employee_document", "emp_id", "hr_employee", "id"),
    ("ir_attachment", "store_fname", "filestore", "store_fname"),
)

# Owner models an attachment's res_id may point at, and the table holding them.
ATTACHMENT_OWNERS: tuple[tuple[str, str], ...] = (
    ("hr.employee", "hr_employee"),
    ("employee.document", "employee_document"),
    ("hr.contract", "hr_contract"),
    ("res.partner", "res_partner"),
)

SIZED_MODELS = ("hr.employee", "employee.document", "hr.contract")


def validate_source_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source reference column: values present, and values pointing at no row.

    Each table is scanned once: its reference columns are unpivoted into
    ``(column, referenced table, value)`` rows, and all numeric references
    are resolved by one join against the union of every referenced table's
    keys (file names get their own join).  The join is many-to-one on
    ``(table, key)``, so a value shared by a third of the rows is a hot key
    on the streaming side only.
    """
    src = load_source(spark, source_dir)
    refs: list[DataFrame] = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for t, c, rt, _ in REFERENCES:
        if t == "ir_attachment" and c == "store_fname":
            continue
        by_table.setdefault(t, []).append((c, rt))
    for t, cols in by_table.items():
        arr = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(rt).alias("_rt"), F.col(c).cast("long").alias("_v"))
            for c, rt in cols
        ])
        refs.append(src[t].select(F.lit(t).alias("table_name"), F.inline(arr)))
    model_map = F.create_map(*[x for m, rt in ATTACHMENT_OWNERS for x in (F.lit(m), F.lit(rt))])
    atts = src["ir_attachment"].filter(F.col("res_model").isin(*[m for m, _ in ATTACHMENT_OWNERS]))
    refs.append(atts.select(
        F.lit("ir_attachment").alias("table_name"),
        F.concat(F.lit("res_id:"), F.col("res_model")).alias("column_name"),
        model_map[F.col("res_model")].alias("_rt"), F.col("res_id").alias("_v"),
    ))
    values = reduce(DataFrame.unionByName, refs).filter(F.col("_v").isNotNull())
    keys = reduce(DataFrame.unionByName, [
        src[rt].select(F.lit(rt).alias("_kt"), F.col("id").alias("_k")).distinct()
        for rt in sorted({rt for _, _, rt, rk in REFERENCES if rk == "id"} | {rt for _, rt in ATTACHMENT_OWNERS})
    ])
    j = values.join(keys, (values["_rt"] == keys["_kt"]) & (values["_v"] == keys["_k"]), "left")
    numeric = j.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).cast("long").alias("non_null"),
        F.count(F.when(F.col("_k").isNull(), F.lit(1))).cast("long").alias("dangling"),
    )
    names = src["ir_attachment"].select(F.col("store_fname").alias("_v")).filter(F.col("_v").isNotNull())
    files = src["filestore"].select(F.col("store_fname").alias("_k"))
    fj = names.join(files, names["_v"] == files["_k"], "left")
    file_refs = fj.agg(
        F.count(F.lit(1)).cast("long").alias("non_null"),
        F.count(F.when(F.col("_k").isNull(), F.lit(1))).cast("long").alias("dangling"),
    ).select(F.lit("ir_attachment").alias("table_name"), F.lit("store_fname").alias("column_name"),
             "non_null", "dangling")
    columns = spark.createDataFrame(
        [(t, c) for t, c, _, _ in REFERENCES] + [("ir_attachment", f"res_id:{m}") for m, _ in ATTACHMENT_OWNERS],
        "table_name string, column_name string",
    )
    counts = numeric.unionByName(file_refs)
    return columns.join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("dangling", F.lit(0)).cast("long").alias("dangling"),
    )


def kept_old_id_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrated employees whose department or job kept an untranslated old id.

    ``collides`` tells whether the kept value is also the id of some row of
    the target table, so that the employee now silently points at an
    unrelated department or job.
    """
    _, target, results = prepare(
        spark, source_dir, ("migrate_jobs", "migrate_departments", "migrate_employees")
    )
    kept = results["migrate_employees"].extra["kept"]
    rows = kept.filter("_kept_department").select(
        "old_id", F.lit("department_id").alias("column_name"),
        F.col("_src_department").alias("kept_value"), F.lit("hr_department").alias("_t"),
    ).unionByName(kept.filter("_kept_job").select(
        "old_id", F.lit("job_id").alias("column_name"),
        F.col("_src_job").alias("kept_value"), F.lit("hr_job").alias("_t"),
    ))
    ids = target["hr_department"].select(F.lit("hr_department").alias("_tt"), F.col("id").alias("_id")) \
        .unionByName(target["hr_job"].select(F.lit("hr_job").alias("_tt"), F.col("id").alias("_id"))) \
        .distinct()
    j = rows.join(ids, (rows["_t"] == ids["_tt"]) & (rows["kept_value"] == ids["_id"]), "left")
    return j.select("old_id", "column_name", "kept_value", F.col("_id").isNotNull().alias("collides"))


def duplicate_old_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Per target table, old ids held by more than one row, with the lowest id."""
    parts = [
        df.filter(F.col("old_id").isNotNull()).groupBy("old_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
        .filter(F.col("copies") > 1)
        .select(F.lit(name).alias("target_table"), "old_id", "copies", "first_id")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def missing_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attachments whose stored file cannot be carried across, with the first problem."""
    src = load_source(spark, source_dir, ["ir_attachment", "filestore"])
    atts = src["ir_attachment"].select("id", "res_model", "store_fname")
    return file_problems(atts, src["filestore"]).select("id", "res_model", "problem")


def _sizes(src: dict[str, DataFrame]) -> DataFrame:
    return src["filestore"].select(
        F.col("store_fname").alias("_file"), F.length("content").cast("long").alias("_bytes")
    )


def attachment_file_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored file: attachments naming it, distinct owners, and its size.

    The counting is a partial aggregation per file before the shuffle, so a
    template file named by a tenth of all attachments is pre-counted on every
    partition rather than gathered in one task.
    """
    src = load_source(spark, source_dir, ["ir_attachment", "filestore"])
    atts = src["ir_attachment"].filter(F.col("store_fname").isNotNull())
    owner = F.when(F.col("res_model").isNotNull() & F.col("res_id").isNotNull(),
                   F.struct("res_model", "res_id"))
    usage = atts.groupBy("store_fname").agg(
        F.count(F.lit(1)).alias("attachments"), F.count_distinct(owner).alias("owners")
    )
    sizes = _sizes(src)
    return usage.join(sizes, usage["store_fname"] == sizes["_file"], "left").select(
        "store_fname", F.col("attachments").cast("long"), F.col("owners").cast("long"),
        F.col("_bytes").alias("bytes"),
    )


def _readable_sizes(src: dict[str, DataFrame]) -> DataFrame:
    atts = src["ir_attachment"].select("res_model", "store_fname")
    sizes = _sizes(src)
    return atts.join(sizes, atts["store_fname"] == sizes["_file"], "left")


def transfer_volume_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per owner model: attachments, readable ones, raw bytes and base64 characters to send."""
    src = load_source(spark, source_dir, ["ir_attachment", "filestore"])
    j = _readable_sizes(src)
    readable = F.col("_file").isNotNull()
    return j.groupBy("res_model").agg(
        F.count(F.lit(1)).cast("long").alias("attachments"),
        F.count(F.when(readable, F.lit(1))).cast("long").alias("readable"),
        F.coalesce(F.sum(F.when(readable, F.col("_bytes"))), F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce(F.sum(F.when(readable, base64_length(F.col("_bytes")))), F.lit(0)).cast("long")
        .alias("base64_chars"),
    )


def approx_file_size_quantiles(
    spark: SparkSession, source_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile file size per owner model, from a quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about 1/accuracy), merged across partitions, so no group is sorted or
    gathered whole.
    """
    src = load_source(spark, source_dir, ["ir_attachment", "filestore"])
    j = _readable_sizes(src).filter(F.col("_file").isNotNull() & F.col("res_model").isin(*SIZED_MODELS))
    q = F.percentile_approx(F.col("_bytes"), [0.5, 0.9, 0.99], accuracy)
    return j.groupBy("res_model").agg(F.count(F.lit(1)).cast("long").alias("files"), q.alias("_q")).select(
        "res_model", "files",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_distinct_files(spark: SparkSession, source_dir: str, log_size: int = 14) -> DataFrame:
    """Per owner model, an estimate of the distinct stored files its attachments name.

    A theta sketch per model keeps ``2**log_size`` hashes at most, so memory is
    fixed per group.  Fewer files than that are counted exactly; beyond, the
    error is under 5% with overwhelming probability.
    """
    src = load_source(spark, source_dir, ["ir_attachment"])
    # The sketch would skip an empty key, so every key gets a prefix.
    key = F.concat(F.lit("/"), F.col("store_fname"))
    return src["ir_attachment"].filter(F.col("res_model").isNotNull()).groupBy("res_model").agg(
        F.count(F.lit(1)).cast("long").alias("attachments"),
        F.theta_sketch_estimate(F.theta_sketch_agg(key, log_size)).cast("double").alias("distinct_files"),
    )


def _emp_problems(rows: DataFrame) -> list[tuple[str, "F.Column"]]:
    email_ok = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"
    return [
        ("missing_name", F.col("name").isNull() | (F.trim(F.col("name")) == "")),
        ("bad_work_email", F.col("work_email").isNotNull() & ~F.col("work_email").rlike(email_ok)),
        ("bad_personal_email",
         F.col("personal_email").isNotNull() & ~F.col("personal_email").rlike(email_ok)),
        ("dangling_department", F.col("department_id").isNotNull() & F.col("_dep_missing")),
        ("dangling_job", F.col("job_id").isNotNull() & F.col("_job_missing")),
    ]


def target_validation_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the rows the target system would refuse on write, before writing.

    Replays, on the rows the employee and contract stages would load, the
    checks a target system applies to its required fields and references:
    employees need a name, well-formed e-mail addresses and existing
    department and job rows; contracts need a name, a start date not after
    their end date, a non-negative wage and a linked employee.  One row per
    refused row and rule: ``stage, old_id, rule``.  Feeding these rows back
    as failure marks lets a load stop or skip before writing.
    """
    source, target, results = prepare(
        spark, source_dir, ("migrate_jobs", "migrate_departments", "migrate_employees", "migrate_contracts")
    )
    emp = results["migrate_employees"].output
    deps = target["hr_department"].select(F.col("id").alias("_dep"))
    jobs = target["hr_job"].select(F.col("id").alias("_job"))
    emp = (
        emp.join(deps, emp["department_id"] == deps["_dep"], "left")
        .join(jobs, emp["job_id"] == jobs["_job"], "left")
        .withColumn("_dep_missing", F.col("_dep").isNull())
        .withColumn("_job_missing", F.col("_job").isNull())
    )
    con = results["migrate_contracts"].output
    con_rules = [
        ("missing_name", F.col("name").isNull() | (F.trim(F.col("name")) == "")),
        ("end_before_start", F.col("date_end").isNotNull() & (F.col("date_end") < F.col("date_start"))),
        ("negative_wage", F.col("wage") < 0),
        ("missing_employee", F.col("employee_id").isNull()),
    ]

    def refused(df: DataFrame, stage: str, rules) -> DataFrame:
        arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
        return df.select(F.lit(stage).alias("stage"), "old_id",
                         F.explode(F.array_compact(arr)).alias("rule"))

    return refused(emp, "migrate_employees", _emp_problems(emp)).unionByName(
        refused(con, "migrate_contracts", con_rules)
    )


def duplicate_identification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identification numbers held by more than one employee (re-hired people).

    A target that keeps identification numbers unique would refuse the
    second employee; the report lists each shared number with how many
    employees hold it and the lowest and highest of their ids.  Numbers are
    compared exactly, as stored.  The count per number is a partial
    aggregation, so a number shared by many rows is pre-counted on every
    partition.
    """
    emps = load_source(spark, source_dir, ["hr_employee"])["hr_employee"]
    return (
        emps.filter(F.col("identification_id").isNotNull())
        .groupBy("identification_id")
        .agg(F.count(F.lit(1)).alias("employees"), F.min("id").alias("first_id"),
             F.max("id").alias("last_id"))
        .filter(F.col("employees") > 1)
        .select("identification_id", F.col("employees").cast("long"), "first_id", "last_id")
    )


def contract_overlap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts that run at the same time as another one of their employee.

    A target that allows one running contract at a time refuses them.  Only
    contracts that the migration would load count, and cancelled ones never run.
    """
    source = load_source(spark, source_dir, ["hr_contract", "hr_employee"])
    cfg = st.MigrationConfig()
    people = st.employee_selection(source, cfg).select(F.col("id").alias("_employee"))
    running = (
        filter_company(source["hr_contract"], cfg.company_id)
        .filter(~F.col("state").eqNullSafe("cancel"))
        .join(people, F.col("employee_id") == F.col("_employee"), "left_semi")
        .select("id", "employee_id", "date_start", "date_end")
    )
    return count_overlaps(running, "employee_id", "date_start", "date_end").filter(F.col("overlaps") > 0)


CONTRACT_OVERLAP_REPORT_SQL = """
WITH c AS (
  SELECT DISTINCT k.id, k.employee_id, k.date_start, k.date_end, coalesce(k.date_end, DATE 'infinity') AS last_day
  FROM hr_contract k JOIN hr_employee e ON e.id = k.employee_id AND e.id > 1 AND e.company_id = 1
  WHERE k.company_id = 1 AND k.state IS DISTINCT FROM 'cancel')
SELECT a.id, a.employee_id, a.date_start, a.date_end, count(*) AS overlaps
FROM c a JOIN c b ON a.employee_id = b.employee_id AND a.id <> b.id
  AND b.date_start <= a.last_day AND b.last_day >= a.date_start
WHERE a.date_start <= a.last_day AND b.date_start <= b.last_day
GROUP BY ALL
"""
