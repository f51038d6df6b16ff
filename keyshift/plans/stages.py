"""The thirteen stages of the HR migration, each a Spark plan over source and target.

A stage takes the source tables, the current target tables and a
``MigrationConfig``, and returns a ``StageResult``: the new content of every
target table it writes, the rows it created or updated (its *output*), the
rows it reported instead of loading (*rejects*) and its outcome counts.
Nothing is collected.  Child rows and attachments are classified once and
written to the checkpoint folder, without file contents; the stage's tables,
rejects and counts are lazy plans over what was written.

Stages, in dependency order:

==============================  ===============================================
migrate_company                 copy company 1's name, email, phone onto target company 1
migrate_company_partner         copy partner 1's twelve fields onto target partner 1
migrate_jobs                    load company-1 and shared jobs, as company 1
migrate_departments             load departments past the seed ids, without links
migrate_employees               load company-1 employees, remapping department and job
relink_departments              set manager and parent once all rows exist
relink_employees                set coach and manager once all rows exist
migrate_emergency_contacts      load named contacts of migrated employees
migrate_employee_references     load named referees of migrated employees
migrate_employee_photos         set each employee's photo from its first image
migrate_employee_documents      load document attachments with base64 content
migrate_contracts               load company-1 contracts with converted values
migrate_contract_attachments    load contract attachments with wrapped base64
==============================  ===============================================
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyshift.functions.columns import (
    base64_line,
    base64_mime,
    date_text,
    round_to_int,
)
from keyshift.operators.files import first_per_key, join_owners
from keyshift.operators.keys import build_id_map, relink_links, remap, select_migrated
from keyshift.operators.load import (
    append_records,
    assign_ids,
    highest_id,
    load_until_error,
    update_by_key,
)
from keyshift.operators.shape import (
    clear_references,
    exclude_seed_rows,
    filter_attachments,
    filter_company,
    require_not_null,
    select_by_key,
    set_constants,
)
from keyshift.plans.target import CONTRACT_COLUMNS, EMPLOYEE_COLUMNS, TARGET_SCHEMAS
from keyshift.session import materialize
from keyshift.sources.blobs import add_contents, check_blobs

REJECT_COLUMNS = ("stage", "source_table", "source_id", "reason")


class StageFailed(RuntimeError):
    """A stage could not run; the target is left as it was before the stage."""


@dataclass
class MigrationConfig:
    """Literals of the migration, with the values the HR migration uses.

    ``failures`` lets a caller mark source rows that the target would refuse:
    a stage name mapped to a Column giving an error text (NULL for good rows),
    evaluated on that stage's selected source rows.  ``refusals`` names single
    records that the target refuses, as rows ``(source_table, source_id)``: each
    is reported and skipped, and later stages find it not migrated.
    ``file_root`` is a folder that holds the stored files; without one, the source
    table ``filestore`` does.  ``company_write_fails`` marks the company update as
    failing.  With ``catch_up`` the loads keep the rows that the target has, under
    their ids, and give them current values.  With ``resume`` the employee and
    contract loads append only rows whose old id is not yet in the target,
    continuing the ids, as after a load that stopped at a failing row.
    """

    company_id: int = 1
    source_company_id: int = 1
    source_partner_id: int = 1
    admin_employee_id: int = 1
    seed_department_max: int = 2
    calendar_id: int = 1
    approver_id: int = 2
    photo_model: str = "hr.employee"
    photo_field: str = "image_1920"
    document_model: str = "employee.document"
    document_field: str = "name"
    contract_model: str = "hr.contract"
    failures: dict[str, Column] = field(default_factory=dict)
    refusals: DataFrame | None = None
    file_root: str | None = None
    company_write_fails: bool = False
    resume: bool = False
    catch_up: bool = False


@dataclass
class StageResult:
    """What a stage produced; ``outcomes()`` builds its count plan on demand."""

    stage: str
    tables: dict[str, DataFrame]
    output: DataFrame
    outcomes: Callable[[], DataFrame]
    rejects: DataFrame | None = None
    stopped_at: int | None = None
    extra: dict[str, DataFrame] = field(default_factory=dict)


def outcome(df: DataFrame, stage: str, name: str) -> Callable[[], DataFrame]:
    """A builder of one row (stage, outcome, rows) counting ``df``."""
    return lambda: df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(stage).alias("stage"), F.lit(name).alias("outcome"), "rows"
    )


def counted(df: DataFrame, stage: str, conditions: dict[str, Column | None]) -> Callable[[], DataFrame]:
    """A builder of outcome rows counted in one pass over ``df``.

    ``conditions`` maps an outcome name to the condition its rows meet
    (None: every row), so a stage's classified rows are read once however
    many outcomes they feed.
    """
    def build() -> DataFrame:
        names = list(conditions)
        aggs = [
            F.count(F.lit(1) if c is None else F.when(c, F.lit(1))).alias(f"_n{i}")
            for i, c in enumerate(conditions.values())
        ]
        pairs = ", ".join(f"'{n}', _n{i}" for i, n in enumerate(names))
        return df.agg(*aggs).select(
            F.lit(stage).alias("stage"),
            F.expr(f"stack({len(names)}, {pairs}) AS (outcome, rows)"),
        ).select("stage", "outcome", F.col("rows").cast("long"))

    return build


def rejected(rejects: DataFrame | None, stage: str) -> list[Callable[[], DataFrame]]:
    """The outcome row of a stage's rejects, if it has any."""
    return [] if rejects is None else [outcome(rejects, stage, "rejected")]


def outcomes(*parts: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """A builder of the union of outcome rows; plans are only built when asked for."""
    return lambda: reduce(DataFrame.unionByName, [p() for p in parts])


REFUSED = "refused"


def mark_refused(rows: DataFrame, table: str, key: str, cfg: MigrationConfig) -> DataFrame:
    """``rows`` with ``_refused``: whether the target refuses the source record each was made of."""
    if cfg.refusals is None:
        return rows.withColumn("_refused", F.lit(False))
    marks = cfg.refusals.filter(F.col("source_table") == F.lit(table)).select(F.col("source_id").alias("_mark")).distinct()
    return rows.join(marks, rows[key] == marks["_mark"], "left").withColumn("_refused", F.col("_mark").isNotNull()).drop("_mark")


def split_refused(
    rows: DataFrame, stage: str, table: str, key: str, cfg: MigrationConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Rows that the target takes, and reject rows for the others (None without refusals)."""
    marked = mark_refused(rows, table, key, cfg)
    if cfg.refusals is None:
        return marked.drop("_refused"), None
    rejects = reject_rows(marked.filter("_refused"), stage, table, F.col(key), F.lit(REFUSED))
    return marked.filter("not _refused").drop("_refused"), rejects


def reject_rows(df: DataFrame, stage: str, source_table: str, id_col: Column, reason: Column) -> DataFrame:
    return df.select(
        F.lit(stage).alias("stage"),
        F.lit(source_table).alias("source_table"),
        id_col.cast("long").alias("source_id"),
        reason.cast("string").alias("reason"),
    )


def with_rejects(some: DataFrame | None, more: DataFrame) -> DataFrame:
    return more if some is None else some.unionByName(more)


def with_ids(rows: DataFrame, order_by: list[str], key: str, table: DataFrame, cfg: MigrationConfig, **kw) -> DataFrame:
    """Rows numbered in load order after the table's highest id; when catching up, known ones keep their ids.

    ``key`` is the source id, which the table holds as ``old_id``.
    """
    if not cfg.catch_up:
        return assign_ids(rows, order_by, [key], start=highest_id(table), **kw)
    ids = build_id_map(table).select(F.col("old_id").alias("_had"), F.col("id").alias("_had_id"))
    found = materialize(rows.join(ids, rows[key] == ids["_had"], "left"), "known")
    known = found.filter("_had is not null").withColumn("id", F.col("_had_id")).drop("_had", "_had_id")
    late = found.filter("_had is null").drop("_had", "_had_id")
    return assign_ids(late, order_by, [key], start=highest_id(table), **kw).unionByName(known, allowMissingColumns=True)


def loaded_into(table: DataFrame, rows: DataFrame, cfg: MigrationConfig) -> DataFrame:
    """The table with ``rows`` appended; when catching up, in place of those that have their ids.

    Columns that ``rows`` lacks, such as photos, keep their values.
    """
    if not cfg.catch_up:
        return append_records(table, rows)
    lacks = [c for c in table.columns if c not in rows.columns]
    if lacks:
        had = table.select(F.col("id").alias("_had"), *lacks)
        rows = rows.join(had, rows["id"] == had["_had"], "left").drop("_had")
    ids = rows.select(F.col("id").alias("_new"))
    return append_records(table.join(ids, table["id"] == ids["_new"], "left_anti"), rows)


def _typed(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    schema = TARGET_SCHEMAS[table]
    names = columns or schema.fieldNames()
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in names])


# --------------------------------------------------------------------------- selections

def department_selection(source: dict[str, DataFrame], cfg: MigrationConfig) -> DataFrame:
    """Departments the migration loads: past the seed ids of the company, or of no company."""
    return exclude_seed_rows(
        source["hr_department"], cfg.seed_department_max, cfg.company_id,
        exempt=F.col("company_id").isNull(),
    )


def employee_selection(source: dict[str, DataFrame], cfg: MigrationConfig) -> DataFrame:
    """Employees the migration loads: the company's, except the administrator."""
    return exclude_seed_rows(source["hr_employee"], cfg.admin_employee_id, cfg.company_id)


def employee_map(target: dict[str, DataFrame]) -> DataFrame:
    return build_id_map(target["hr_employee"], include_archived=True)


def department_map(target: dict[str, DataFrame]) -> DataFrame:
    return build_id_map(target["hr_department"], include_archived=True)


def job_map(target: dict[str, DataFrame]) -> DataFrame:
    # Job lookups in the migration never include archived jobs.
    return build_id_map(target["hr_job"], include_archived=False)


def contract_map(target: dict[str, DataFrame]) -> DataFrame:
    return build_id_map(target["hr_contract"], include_archived=True)


def file_keys(source: dict[str, DataFrame]) -> DataFrame:
    """Names of the stored files (a pruned scan: no content is read)."""
    return source["filestore"].select(F.col("store_fname").alias("_file"))


def with_files(rows: DataFrame, source: dict[str, DataFrame], cfg: MigrationConfig) -> DataFrame:
    """``rows`` with ``_bytes``, the size of the file that ``store_fname`` names, and ``_unread``, why it can't be read."""
    if cfg.file_root is None:
        files = source["filestore"].select(F.col("store_fname").alias("_file"), F.octet_length("content").alias("_bytes"))
        joined = rows.join(files, rows["store_fname"] == files["_file"], "left")
        return joined.withColumn("_unread", F.when(F.col("_file").isNull(), F.lit("missing_file"))).drop("_file")
    # Checked once: a task that runs again must not find other files than the rest of the stage did.
    files = materialize(check_blobs(rows, cfg.file_root), "files")
    files = files.select(F.col("store_fname").alias("_file"), F.col("size").alias("_bytes"), F.col("error").alias("_problem"))
    reason = F.when(F.coalesce("_problem", F.lit("missing")) == "missing", F.lit("missing_file")).otherwise(F.col("_problem"))
    joined = rows.join(files, rows["store_fname"] == files["_file"], "left")
    return joined.withColumn("_unread", F.when(F.col("_bytes").isNull(), reason)).drop("_file", "_problem")


def with_contents(rows: DataFrame, source: dict[str, DataFrame], cfg: MigrationConfig) -> DataFrame:
    """``rows`` with the ``content`` of the readable file that each names."""
    if cfg.file_root is not None:
        return add_contents(rows, cfg.file_root)
    files = source["filestore"].select(F.col("store_fname").alias("_file"), "content")
    return rows.join(files, rows["store_fname"] == files["_file"]).drop("_file")


# --------------------------------------------------------------------------- stages

def migrate_company(source, target, cfg: MigrationConfig) -> StageResult:
    stage = "migrate_company"
    src = select_by_key(source["res_company"], "id", cfg.source_company_id)
    patch = src.select(F.lit(1).cast("long").alias("id"), "name", "email", "phone")
    if cfg.company_write_fails:
        patch = patch.limit(0)
    table = update_by_key(target["res_company"], patch, "id", ["name", "email", "phone"])
    failed = (
        target["res_company"].filter(F.col("id") == F.lit(1)).select("id")
        .join(patch.select("id"), "id", "left_anti")
    )
    rejects = reject_rows(failed, stage, "res_company", F.lit(cfg.source_company_id), F.lit("write_failed"))
    return StageResult(
        stage,
        {"res_company": table},
        table.filter(F.col("id") == F.lit(1)),
        outcomes(outcome(src, stage, "selected"), outcome(patch, stage, "loaded"),
                 outcome(failed, stage, "rejected")),
        rejects,
    )


PARTNER_FIELDS = [
    "name", "company_id", "website", "street", "zip", "city", "country_id", "email", "phone",
    "commercial_company_name", "email_normalized", "phone_sanitized",
]


def migrate_company_partner(source, target, cfg: MigrationConfig) -> StageResult:
    stage = "migrate_company_partner"
    src = select_by_key(source["res_partner"], "id", cfg.source_partner_id)
    if src.limit(1).count() == 0:
        raise StageFailed(f"{stage}: source partner {cfg.source_partner_id} does not exist")
    patch = src.select(F.lit(1).cast("long").alias("id"), *PARTNER_FIELDS)
    table = update_by_key(target["res_partner"], patch, "id", PARTNER_FIELDS)
    return StageResult(
        stage,
        {"res_partner": table},
        table.filter(F.col("id") == F.lit(1)).select("id", *PARTNER_FIELDS),
        outcomes(outcome(src, stage, "selected"), outcome(patch, stage, "loaded")),
    )


def migrate_jobs(source, target, cfg: MigrationConfig) -> StageResult:
    stage = "migrate_jobs"
    sel = filter_company(source["hr_job"], cfg.company_id, include_shared=True)
    rows = set_constants(
        sel.select(F.col("id").alias("old_id"), "name"), {"company_id": cfg.company_id, "active": True}
    )
    rows, rejects = split_refused(rows, stage, "hr_job", "old_id", cfg)
    out = _typed(with_ids(rows, ["old_id"], "old_id", target["hr_job"], cfg), "hr_job")
    return StageResult(
        stage,
        {"hr_job": loaded_into(target["hr_job"], out, cfg)},
        out,
        outcomes(outcome(sel, stage, "selected"), outcome(out, stage, "loaded"), *rejected(rejects, stage)),
        rejects,
    )


def migrate_departments(source, target, cfg: MigrationConfig) -> StageResult:
    stage = "migrate_departments"
    sel = department_selection(source, cfg)
    rows = set_constants(
        sel.select(F.col("id").alias("old_id"), "parent_id", "manager_id", "name", "active"),
        {"company_id": cfg.company_id},
    )
    rows, rejects = split_refused(rows, stage, "hr_department", "old_id", cfg)
    numbered = with_ids(rows, ["parent_id", "old_id"], "old_id", target["hr_department"], cfg)
    # Parent and manager are set by relinking once every row exists.
    out = _typed(clear_references(numbered, ["parent_id", "manager_id"]), "hr_department")
    return StageResult(
        stage,
        {"hr_department": loaded_into(target["hr_department"], out, cfg)},
        out,
        outcomes(outcome(sel, stage, "selected"), outcome(out, stage, "loaded"), *rejected(rejects, stage)),
        rejects,
    )


def employee_rows(sel: DataFrame, source_types: dict, cfg: MigrationConfig) -> DataFrame:
    """Source employees reshaped to target fields, before keys are translated.

    ``_order_parent`` keeps the source manager for the load order, since the
    target's ``parent_id`` is blanked until relinking.
    """
    renamed = {"hr_bank_account": "bank_account", "blood_group_type": "blood_group"}
    blanked = {"address_id", "coach_id", "parent_id"}
    dates = {"join_date", "passport_expiry_date", "birthday"}
    cols = [F.col("id").alias("old_id"), F.col("parent_id").alias("_order_parent"),
            F.col("department_id").alias("_src_department"), F.col("job_id").alias("_src_job")]
    inverse = {v: k for k, v in renamed.items()}
    for name in EMPLOYEE_COLUMNS:
        if name in ("id", "old_id"):
            continue
        src = inverse.get(name, name)
        if name in dates:
            cols.append(date_text(F.col(src), source_types[src]).alias(name))
        elif name == "place_of_birth":
            cols.append(F.col(src).cast("string").alias(name))
        else:
            cols.append(F.col(src).alias(name))
    if "_error" in sel.columns:
        cols.append(F.col("_error"))
    # Links to rows that do not exist yet are blanked; relinking sets them later.
    return set_constants(
        clear_references(sel.select(*cols), sorted(blanked)),
        {"resource_calendar_id": cfg.calendar_id},
    )


EMPLOYEE_ORDER = ["_order_parent", "old_id"]


def employee_load_rows(source, target, cfg: MigrationConfig, fail: Column | None = None) -> DataFrame:
    """Selected employees as target rows with department and job translated, before ids.

    ``_kept_department`` and ``_kept_job`` flag values that had no new id and
    kept the old one; ``_order_parent`` carries the source manager for the
    load order.
    """
    sel = employee_selection(source, cfg)
    types = {f.name: f.dataType for f in sel.schema.fields}
    rows = employee_rows(sel if fail is None else sel.withColumn("_error", fail), types, cfg)
    mapped = remap(rows, "_src_department", department_map(target), "keep",
                   out_col="department_id", zero_is_null=True, miss_col="_kept_department")
    return remap(mapped, "_src_job", job_map(target), "keep",
                 out_col="job_id", zero_is_null=True, miss_col="_kept_job")


def _not_loaded(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Rows whose old id is not yet in the target table (for resuming a stopped load)."""
    loaded = table.filter(F.col("old_id").isNotNull()).select(F.col("old_id").alias("_loaded"))
    return rows.join(loaded, rows["old_id"] == loaded["_loaded"], "left_anti")


def migrate_employees(source, target, cfg: MigrationConfig) -> StageResult:
    stage = "migrate_employees"
    sel = employee_selection(source, cfg)
    fail = cfg.failures.get(stage)
    rows = employee_load_rows(source, target, cfg, fail)
    rows, rejects = split_refused(rows, stage, "hr_employee", "old_id", cfg)
    if cfg.resume:
        rows = _not_loaded(rows, target["hr_employee"])
    numbered = with_ids(rows, EMPLOYEE_ORDER, "old_id", target["hr_employee"], cfg, keep_position="_position")
    stopped = None
    if fail is not None:
        first_bad = numbered.filter(F.col("_error").isNotNull())
        numbered, stopped = load_until_error(numbered, "_position", F.col("_error"))
        if stopped is not None:
            bad = first_bad.filter(F.col("_position") == F.lit(stopped))
            rejects = with_rejects(rejects, reject_rows(bad, stage, "hr_employee", F.col("old_id"), F.col("_error")))
    out = _typed(numbered, "hr_employee", EMPLOYEE_COLUMNS)
    parts = [
        outcome(sel, stage, "selected"),
        counted(numbered, stage, {"loaded": None, "kept_old_department": F.col("_kept_department"),
                                  "kept_old_job": F.col("_kept_job")}),
    ]
    parts += rejected(rejects, stage)
    return StageResult(
        stage,
        {"hr_employee": loaded_into(target["hr_employee"], out, cfg)},
        out,
        outcomes(*parts),
        rejects,
        stopped_at=stopped,
        extra={"kept": numbered.select("old_id", "_src_department", "_src_job",
                                       "_kept_department", "_kept_job")},
    )


def relink_departments(source, target, cfg: MigrationConfig) -> StageResult:
    stage = "relink_departments"
    migrated = select_migrated(target["hr_department"], department_selection(source, cfg))
    links = relink_links(
        migrated, source["hr_department"],
        {"manager_id": employee_map(target), "parent_id": department_map(target)},
    )
    table = update_by_key(target["hr_department"], links, "id", ["manager_id", "parent_id"])
    return StageResult(
        stage, {"hr_department": table}, links,
        outcomes(outcome(migrated, stage, "selected"), outcome(links, stage, "loaded")),
    )


def relink_employees(source, target, cfg: MigrationConfig) -> StageResult:
    stage = "relink_employees"
    migrated = select_migrated(target["hr_employee"], employee_selection(source, cfg))
    emap = employee_map(target)
    links = relink_links(migrated, source["hr_employee"], {"coach_id": emap, "parent_id": emap})
    table = update_by_key(target["hr_employee"], links, "id", ["coach_id", "parent_id"])
    return StageResult(
        stage, {"hr_employee": table}, links,
        outcomes(outcome(migrated, stage, "selected"), outcome(links, stage, "loaded")),
    )


def _child_stage(stage, source, source_table, parent_col, out_parent, table, target, cfg) -> StageResult:
    """Load named child rows of migrated employees, stamped with the employee's new id."""
    source_df = source[source_table]
    named = require_not_null(source_df, ["name"]).withColumnRenamed("id", "_src_id")
    emap = employee_map(target).select(F.col("old_id").alias("_old"), F.col("id").alias("_new_parent"))
    classified = mark_refused(named.join(emap, named[parent_col] == emap["_old"], "left"), source_table, "_src_id", cfg)
    classified = materialize(classified, "classified")
    found = F.col("_new_parent").isNotNull()
    matched = classified.filter(found & ~F.col("_refused"))
    refused = reject_rows(classified.filter(found & F.col("_refused")), stage, source_table, F.col("_src_id"), F.lit(REFUSED))
    numbered = with_ids(matched, [parent_col, "_src_id"], "_src_id", target[table], cfg)
    out = _typed(numbered.withColumns({out_parent: F.col("_new_parent"), "old_id": F.col("_src_id")}), table)
    dropped = classified.filter(F.col("_new_parent").isNull()).withColumnRenamed("_src_id", "id")
    return StageResult(
        stage,
        {table: loaded_into(target[table], out, cfg)},
        out.drop("old_id"),
        counted(classified, stage, {"selected": None, "loaded": found & ~F.col("_refused"), "dropped": ~found}
                | ({} if cfg.refusals is None else {"rejected": found & F.col("_refused")})),
        None if cfg.refusals is None else refused,
        extra={"unnamed": source_df.filter(F.col("name").isNull()), "dropped": dropped},
    )


def migrate_emergency_contacts(source, target, cfg: MigrationConfig) -> StageResult:
    return _child_stage(
        "migrate_emergency_contacts", source, "emergency_contacts", "contacts", "contact_id",
        "emergency_contact", target, cfg,
    )


def migrate_employee_references(source, target, cfg: MigrationConfig) -> StageResult:
    return _child_stage(
        "migrate_employee_references", source, "employee_references", "empl_id", "employee_id",
        "employee_reference", target, cfg,
    )


def migrate_employee_photos(source, target, cfg: MigrationConfig) -> StageResult:
    stage = "migrate_employee_photos"
    emps = target["hr_employee"].select("id", "old_id")
    photos = first_per_key(
        filter_attachments(source["ir_attachment"], cfg.photo_model, cfg.photo_field)
        .filter(F.col("res_id").isNotNull()),
        "res_id",
    )
    # Photos are chosen and classified by name and size; only those that are set are read.
    cand = emps.join(with_files(photos, source, cfg), emps["old_id"] == F.col("res_id"), "left")
    status = (
        F.when(F.col("attachment_id").isNull(), F.lit("no_attachment"))
        .when(F.col("_bytes") == 0, F.lit("empty"))
        .otherwise(F.coalesce("_unread", F.lit("loaded")))
    )
    cand = materialize(cand.withColumn("_status", status), "classified")
    loaded, unchanged = F.col("_status") == "loaded", F.col("_status").isin("no_attachment", "empty")
    patch = with_contents(cand.filter(loaded).select("id", "store_fname"), source, cfg).select(
        "id", base64_line(F.col("content")).alias("image_1920")
    )
    table = update_by_key(target["hr_employee"], patch, "id", ["image_1920"])
    rejects = reject_rows(cand.filter(~loaded & ~unchanged), stage, "ir_attachment", F.col("attachment_id"), F.col("_status"))
    return StageResult(
        stage,
        {"hr_employee": table},
        table.select("id", "old_id", "image_1920"),
        counted(cand, stage, {
            "selected": None, "loaded": loaded, "rejected": ~loaded & ~unchanged, "unchanged": unchanged,
        }),
        rejects,
        extra={"status": cand.select("id", "attachment_id", "_status")},
    )


def document_pairs(source, cfg: MigrationConfig) -> DataFrame:
    """Document attachments joined to their document and the company's employees."""
    return join_owners(
        filter_attachments(source["ir_attachment"], cfg.document_model, cfg.document_field),
        source["employee_document"],
        filter_company(source["hr_employee"], cfg.company_id),
    )


def migrate_employee_documents(source, target, cfg: MigrationConfig) -> StageResult:
    stage = "migrate_employee_documents"
    pairs = document_pairs(source, cfg)
    emap = employee_map(target).select(F.col("old_id").alias("_old"), F.col("id").alias("employee_id"))
    classified = with_files(pairs.join(emap, pairs["emp_id"] == emap["_old"], "left"), source, cfg)
    status = (
        F.when(F.col("employee_id").isNull(), F.lit("dropped"))
        .when(F.col("_unread").isNotNull(), F.col("_unread"))
        .when(F.col("_refused"), F.lit(REFUSED))
        .otherwise(F.lit("loaded"))
    )
    classified = mark_refused(classified, "ir_attachment", "attachment_id", cfg).withColumn("_status", status)
    classified = materialize(classified, "classified")
    good = classified.filter(F.col("_status") == "loaded").drop("_status", "_old", "_refused", "_bytes", "_unread")
    is_bad = ~F.col("_status").isin("dropped", "loaded")
    numbered = with_ids(good, ["emp_id", "attachment_id"], "attachment_id", target["employee_document"], cfg)
    out = _typed(
        with_contents(numbered, source, cfg).select(
            "id", "employee_id", F.col("file_name").alias("name"),
            base64_line(F.col("content")).alias("document"), F.col("attachment_id").alias("old_id"),
        ),
        "employee_document",
    )
    rejects = reject_rows(classified.filter(is_bad), stage, "ir_attachment", F.col("attachment_id"), F.col("_status"))
    return StageResult(
        stage,
        {"employee_document": loaded_into(target["employee_document"], out, cfg)},
        out.drop("old_id"),
        counted(classified, stage, {
            "selected": None, "loaded": F.col("_status") == "loaded",
            "dropped": F.col("_status") == "dropped", "rejected": is_bad,
        }),
        rejects,
        extra={"pairs": classified},
    )


def contract_rows(sel: DataFrame) -> DataFrame:
    """Source contracts with dates as text and amounts as whole numbers."""
    types = {f.name: f.dataType for f in sel.schema.fields}
    conv = {}
    for c in ("date_start", "date_end", "trial_date_end", "date_generated_from", "date_generated_to"):
        conv[c] = date_text(F.col(c), types[c])
    for c in ("transportation", "second_shift", "site_lunch_allowance", "wage"):
        conv[c] = round_to_int(F.col(c), types[c], c)
    return sel.withColumns(conv)


def contract_load_rows(source, target, cfg: MigrationConfig, fail: Column | None = None) -> DataFrame:
    """Company contracts of migrated employees as target rows, keys translated, before ids."""
    sel = filter_company(source["hr_contract"], cfg.company_id)
    rows = sel if fail is None else sel.withColumn("_error", fail)
    rows = contract_rows(rows.withColumnRenamed("id", "old_id"))
    matched = remap(rows, "employee_id", employee_map(target), "drop")
    mapped = remap(matched, "department_id", department_map(target), "null")
    mapped = remap(mapped, "job_id", job_map(target), "null")
    return mapped.withColumn("contract_approver", F.lit(cfg.approver_id).cast("long"))


def migrate_contracts(source, target, cfg: MigrationConfig) -> StageResult:
    stage = "migrate_contracts"
    sel = filter_company(source["hr_contract"], cfg.company_id)
    fail = cfg.failures.get(stage)
    rows = contract_load_rows(source, target, cfg, fail)
    people = employee_map(target)
    dropped = sel.join(people, sel["employee_id"] == people["old_id"], "left_anti")
    rows, rejects = split_refused(rows, stage, "hr_contract", "old_id", cfg)
    if cfg.resume:
        rows = _not_loaded(rows, target["hr_contract"])
    numbered = with_ids(rows, ["old_id"], "old_id", target["hr_contract"], cfg, keep_position="_position")
    stopped = None
    if fail is not None:
        bad_rows = numbered.filter(F.col("_error").isNotNull())
        numbered, stopped = load_until_error(numbered, "_position", F.col("_error"))
        if stopped is not None:
            bad = bad_rows.filter(F.col("_position") == F.lit(stopped))
            rejects = with_rejects(rejects, reject_rows(bad, stage, "hr_contract", F.col("old_id"), F.col("_error")))
    out = _typed(numbered, "hr_contract", CONTRACT_COLUMNS)
    parts = [outcome(sel, stage, "selected"), outcome(out, stage, "loaded"),
             outcome(dropped, stage, "dropped")]
    parts += rejected(rejects, stage)
    return StageResult(
        stage,
        {"hr_contract": loaded_into(target["hr_contract"], out, cfg)},
        out,
        outcomes(*parts),
        rejects,
        stopped_at=stopped,
    )


def contract_attachment_scope(source, cfg: MigrationConfig) -> DataFrame:
    """Attachments of the company's contracts, whatever their field."""
    contracts = filter_company(source["hr_contract"], cfg.company_id).select(
        F.col("id").alias("_contract")
    )
    atts = filter_attachments(source["ir_attachment"], cfg.contract_model)
    return atts.join(contracts, atts["res_id"] == contracts["_contract"], "left_semi")


def migrate_contract_attachments(source, target, cfg: MigrationConfig) -> StageResult:
    stage = "migrate_contract_attachments"
    scope = contract_attachment_scope(source, cfg).select(
        F.col("id").alias("attachment_id"), "res_id", "name", "store_fname"
    )
    checked = remap(with_files(scope, source, cfg), "res_id", contract_map(target), "reject", out_col="_new_res_id",
                    error_value="no_contract")
    reason = F.coalesce(F.col("_unread"), F.col("error"), F.when(F.col("_refused"), F.lit(REFUSED)))
    checked = mark_refused(checked, "ir_attachment", "attachment_id", cfg).withColumn("_reason", reason)
    checked = materialize(checked.drop("_refused", "_bytes"), "classified")
    good = checked.filter(F.col("_reason").isNull())
    bad = checked.filter(F.col("_reason").isNotNull())
    numbered = with_ids(good, ["res_id", "attachment_id"], "attachment_id", target["ir_attachment"], cfg)
    out = _typed(
        with_contents(numbered, source, cfg).select(
            "id", F.col("_new_res_id").alias("res_id"),
            F.lit(cfg.contract_model).alias("res_model"), "name",
            base64_mime(F.col("content")).alias("datas"), F.col("attachment_id").alias("old_id"),
        ),
        "ir_attachment",
    )
    rejects = reject_rows(bad, stage, "ir_attachment", F.col("attachment_id"), F.col("_reason"))
    return StageResult(
        stage,
        {"ir_attachment": loaded_into(target["ir_attachment"], out, cfg)},
        out.drop("old_id"),
        counted(checked, stage, {"selected": None, "loaded": F.col("_reason").isNull(),
                                 "rejected": F.col("_reason").isNotNull()}),
        rejects,
        extra={"checked": checked},
    )


STAGES = {
    "migrate_company": migrate_company,
    "migrate_company_partner": migrate_company_partner,
    "migrate_jobs": migrate_jobs,
    "migrate_departments": migrate_departments,
    "migrate_employees": migrate_employees,
    "relink_departments": relink_departments,
    "relink_employees": relink_employees,
    "migrate_emergency_contacts": migrate_emergency_contacts,
    "migrate_employee_references": migrate_employee_references,
    "migrate_employee_photos": migrate_employee_photos,
    "migrate_employee_documents": migrate_employee_documents,
    "migrate_contracts": migrate_contracts,
    "migrate_contract_attachments": migrate_contract_attachments,
}
STAGE_ORDER: tuple[str, ...] = tuple(STAGES)

RESUMABLE = ("migrate_employees", "migrate_contracts")

# The one target table each appending stage creates rows in.
APPENDS: dict[str, str] = {
    "migrate_jobs": "hr_job",
    "migrate_departments": "hr_department",
    "migrate_employees": "hr_employee",
    "migrate_emergency_contacts": "emergency_contact",
    "migrate_employee_references": "employee_reference",
    "migrate_employee_documents": "employee_document",
    "migrate_contracts": "hr_contract",
    "migrate_contract_attachments": "ir_attachment",
}


def relink_all(source, target, cfg: MigrationConfig) -> DataFrame:
    """Every restored link of migrated departments and employees in one table.

    Rows ``(model, id, column_name, value)``: the department links manager_id
    and parent_id, and the employee links coach_id and parent_id, each the
    new id of the linked row or NULL.
    """
    dep = relink_departments(source, target, cfg).output
    emp = relink_employees(source, target, cfg).output

    def long_form(df: DataFrame, model: str, cols: list[str]) -> DataFrame:
        return df.unpivot(["id"], cols, "column_name", "value").select(
            F.lit(model).alias("model"), "id", "column_name", F.col("value").cast("long")
        )

    return long_form(dep, "hr.department", ["manager_id", "parent_id"]).unionByName(
        long_form(emp, "hr.employee", ["coach_id", "parent_id"])
    )
