"""Comparing a finished target with its source, and two states of a target with each other.

Rows are compared column by column where they can be matched by a key.  Child
rows carry no source key, so those of one owner are compared as a whole, by a sum
of their hashes that no order changes.  File contents are reduced to a hash where
they are read, and never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyshift.functions.columns import base64_line, base64_mime
from keyshift.operators.files import first_per_key
from keyshift.operators.keys import relink_links
from keyshift.operators.shape import filter_attachments, filter_company, require_not_null, select_by_key
from keyshift.plans import stages as st
from keyshift.plans.target import TARGET_SCHEMAS

# Columns that hold whole files as text.
PAYLOADS = ("image_1920", "document", "datas")


def _reduced(df: DataFrame) -> DataFrame:
    """``df`` with file contents replaced by their hashes."""
    return df.withColumns({c: F.md5(F.col(c)) for c in PAYLOADS if c in df.columns})


def row_hash(*columns: str) -> Column:
    """A hash of values, in which a NULL has a place of its own."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def changed_rows(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Keys of ``after`` that are new, and of earlier rows in which any value differs now.

    Returns ``(key, added)``.  Writing an equal value is no change.
    """
    columns = [c for c in after.columns if c != key]
    old = before.select(F.col(key).alias("_old"), row_hash(*columns).alias("_was"))
    new = after.select(key, row_hash(*columns).alias("_is"))
    return (
        new.join(old, new[key] == old["_old"], "left")
        .filter(F.col("_old").isNull() | (F.col("_was") != F.col("_is")))
        .select(key, F.col("_old").isNull().alias("added"))
    )


def _fields(expected: DataFrame, actual: DataFrame, table: str, key: str = "old_id") -> DataFrame:
    """Differing fields of rows that share a key; ``id`` for a row that only one side has."""
    columns = [c for c in TARGET_SCHEMAS[table].fieldNames() if c in expected.columns and c not in ("id", key)]
    types = {f.name: f.dataType for f in TARGET_SCHEMAS[table].fields}
    e = expected.select(F.col(key).alias("_e"), *[F.col(c).cast(types[c]).alias(f"_e_{c}") for c in columns])
    a = actual.select(F.col(key).alias("_a"), *[F.col(c).alias(f"_a_{c}") for c in columns])
    alone = F.col("_e").isNull() | F.col("_a").isNull()
    names = F.array(
        F.when(alone, F.lit("id")),
        *[F.when(~alone & ~F.col(f"_e_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in columns],
    )
    return e.join(a, F.col("_e") == F.col("_a"), "full_outer").select(
        F.lit(table).alias("target_table"), F.coalesce("_e", "_a").alias("source_id"),
        F.explode(F.array_compact(names)).alias("column_name"),
    )


def _children(expected: DataFrame, actual: DataFrame, table: str) -> DataFrame:
    """Owners whose child rows differ as a whole: ``_owner`` names the owner on both sides."""
    columns = [c for c in expected.columns if c != "_owner"]

    def whole(df: DataFrame, name: str) -> DataFrame:
        h = row_hash(*columns)
        return df.groupBy(F.col("_owner").alias(name)).agg(
            F.struct(F.count(F.lit(1)), F.sum(h.cast("decimal(38,0)")), F.bit_xor(h)).alias(f"{name}_rows")
        )

    e, a = whole(expected, "_e"), whole(actual.select("_owner", *columns), "_a")
    return e.join(a, F.col("_e").eqNullSafe(F.col("_a")), "full_outer").filter(
        ~F.col("_e_rows").eqNullSafe(F.col("_a_rows"))
    ).select(F.lit(table).alias("target_table"), F.coalesce("_e", "_a").alias("source_id"), F.lit("rows").alias("column_name"))


def _employees(source, target, cfg: st.MigrationConfig, files: DataFrame) -> DataFrame:
    """What the target's employees should be, links and photos included."""
    sel = st.employee_selection(source, cfg)
    emap = st.employee_map(target)
    links = relink_links(sel.select("id", F.col("id").alias("old_id")), source["hr_employee"], {"coach_id": emap, "parent_id": emap})
    photos = first_per_key(filter_attachments(source["ir_attachment"], cfg.photo_model, cfg.photo_field), "res_id")
    photos = photos.join(files.filter("size > 0"), "store_fname").select(F.col("res_id").alias("_photo_of"), F.col("line").alias("image_1920"))
    rows = st.employee_load_rows(source, target, cfg).drop("coach_id", "parent_id")
    return rows.join(links.drop("id"), "old_id").join(photos, F.col("old_id") == F.col("_photo_of"), "left")


def _departments(source, target, cfg: st.MigrationConfig) -> DataFrame:
    sel = st.department_selection(source, cfg).select(F.col("id").alias("old_id"), "name", "active")
    maps = {"manager_id": st.employee_map(target), "parent_id": st.department_map(target)}
    links = relink_links(sel.select("old_id", F.col("old_id").alias("id")), source["hr_department"], maps)
    return sel.join(links.drop("id"), "old_id").withColumn("company_id", F.lit(cfg.company_id))


def migration_differences(source: dict[str, DataFrame], target: dict[str, DataFrame], cfg: st.MigrationConfig | None = None) -> DataFrame:
    """Every field in which a finished target isn't what the stages make of the source.

    One row ``(target_table, source_id, column_name)`` per difference; the column
    is ``id`` where a whole row is missing, extra or there more than once.  Child
    tables give one row per employee or contract whose child rows differ, with the
    column ``rows``; child rows of no owner appear with a NULL ``source_id``.  Keys
    are translated by the target's own ids, so a target loaded in any order or in
    several runs compares equal.  Seed rows don't count.
    """
    cfg = cfg or st.MigrationConfig()
    target = {t: _reduced(df) for t, df in target.items()}
    files = source["filestore"].select(
        "store_fname", F.octet_length("content").alias("size"),
        F.md5(base64_line(F.col("content"))).alias("line"), F.md5(base64_mime(F.col("content"))).alias("wrapped"),
    )
    parts = []

    one = F.lit(1).cast("long").alias("id")
    for table, row, fields in (
        ("res_company", cfg.source_company_id, ["name", "email", "phone"]), ("res_partner", cfg.source_partner_id, st.PARTNER_FIELDS),
    ):
        parts.append(_fields(select_by_key(source[table], "id", row).select(one, *fields), select_by_key(target[table], "id", 1), table, "id"))

    jobs = filter_company(source["hr_job"], cfg.company_id, include_shared=True).select(
        F.col("id").alias("old_id"), "name", F.lit(cfg.company_id).alias("company_id"), F.lit(True).alias("active")
    )
    expected = {
        "hr_job": jobs, "hr_department": _departments(source, target, cfg),
        "hr_employee": _employees(source, target, cfg, files), "hr_contract": st.contract_load_rows(source, target, cfg),
    }
    for table, rows in expected.items():
        migrated = target[table].filter(F.col("old_id").isNotNull())
        parts.append(_fields(rows, migrated, table))
        parts.append(migrated.groupBy("old_id").count().filter("count > 1").select(
            F.lit(table).alias("target_table"), F.col("old_id").alias("source_id"), F.lit("id").alias("column_name")
        ))

    loaded = {t: target[t].filter(F.col("old_id").isNotNull()).select("id", F.col("old_id").alias("_owner")) for t in ("hr_employee", "hr_contract")}

    def held(table: str, owner: str, owners: str) -> DataFrame:
        return target[table].drop("id").join(loaded[owners], F.col(owner) == F.col("id"), "left")

    def owned(rows: DataFrame, owner: str, owners: str) -> DataFrame:
        keys = loaded[owners].select(F.col("_owner").alias("_key"))
        return rows.withColumnRenamed(owner, "_owner").join(keys, F.col("_owner") == F.col("_key"), "left_semi")

    contacts = require_not_null(source["emergency_contacts"], ["name"]).select("contacts", "name", "relationship", "number")
    parts.append(_children(owned(contacts, "contacts", "hr_employee"), held("emergency_contact", "contact_id", "hr_employee"), "emergency_contact"))
    referees = require_not_null(source["employee_references"], ["name"]).drop("id")
    parts.append(_children(owned(referees, "empl_id", "hr_employee"), held("employee_reference", "employee_id", "hr_employee"), "employee_reference"))
    documents = st.document_pairs(source, cfg).join(files, "store_fname").select("emp_id", F.col("file_name").alias("name"), F.col("line").alias("document"))
    parts.append(_children(owned(documents, "emp_id", "hr_employee"), held("employee_document", "employee_id", "hr_employee"), "employee_document"))
    attached = st.contract_attachment_scope(source, cfg).join(files, "store_fname").select("res_id", "res_model", "name", F.col("wrapped").alias("datas"))
    parts.append(_children(owned(attached, "res_id", "hr_contract"), held("ir_attachment", "res_id", "hr_contract"), "ir_attachment"))
    return reduce(DataFrame.unionByName, parts).distinct()
