"""Target tables of the migration and their initial (seed) state.

A *target* is a ``dict`` from table name to ``DataFrame``.  A fresh target
holds the records the target system ships with: company 1, partner 1,
employee 1 (the administrator) and departments 1 and 2, all active and with
NULL ``old_id``; every other table is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, B, I = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EMPLOYEE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("id", L), ("old_id", L), ("name", S), ("idc_no", S), ("address_id", L),
    ("fingerprint_id", S), ("join_date", S), ("personal_mobile", S), ("personal_email", S),
    ("work_email", S), ("work_phone", S), ("coach_id", L), ("parent_id", L),
    ("department_id", L), ("job_id", L), ("resource_calendar_id", L), ("country_id", L),
    ("identification_id", S), ("passport_id", S), ("passport_expiry_date", S), ("tin_no", S),
    ("bank_account", S), ("blood_group", S), ("father_name", S), ("grand_father_name", S),
    ("mother_name", S), ("current_address", S), ("permanent_address", S), ("birthday", S),
    ("place_of_birth", S), ("gender", S), ("marital", S), ("children", I),
    ("completed_police_clearance", B), ("completed_pikaz_clearance", B), ("company_id", L),
    ("active", B),
)

CONTRACT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("id", L), ("old_id", L), ("name", S), ("active", B), ("employee_id", L),
    ("date_start", S), ("date_end", S), ("trial_date_end", S), ("company_id", L),
    ("kanban_state", S), ("date_generated_from", S), ("date_generated_to", S),
    ("legal_leave", I), ("sick_leave", I), ("transportation", I), ("second_shift", I),
    ("site_lunch_allowance", I), ("wage", I), ("state", S), ("structure_type_id", L),
    ("department_id", L), ("job_id", L), ("contract_approver", L),
)

TARGET_SCHEMAS: dict[str, T.StructType] = {
    "res_company": _schema(("id", L), ("name", S), ("email", S), ("phone", S)),
    "res_partner": _schema(
        ("id", L), ("name", S), ("company_id", L), ("website", S), ("street", S), ("zip", S),
        ("city", S), ("country_id", L), ("email", S), ("phone", S),
        ("commercial_company_name", S), ("email_normalized", S), ("phone_sanitized", S), ("old_id", L),
    ),
    "hr_job": _schema(("id", L), ("old_id", L), ("name", S), ("company_id", L), ("active", B)),
    "hr_department": _schema(
        ("id", L), ("old_id", L), ("name", S), ("active", B), ("company_id", L),
        ("parent_id", L), ("manager_id", L),
    ),
    "hr_employee": _schema(*EMPLOYEE_FIELDS, ("image_1920", S)),
    "emergency_contact": _schema(
        ("id", L), ("name", S), ("relationship", S), ("number", S), ("contact_id", L), ("old_id", L),
    ),
    "employee_reference": _schema(
        ("id", L), ("name", S), ("job_title", S), ("organization", S), ("contact_number", S),
        ("email", S), ("checked", B), ("employee_id", L), ("old_id", L),
    ),
    "employee_document": _schema(("id", L), ("employee_id", L), ("name", S), ("document", S), ("old_id", L)),
    "hr_contract": _schema(*CONTRACT_FIELDS),
    "ir_attachment": _schema(
        ("id", L), ("res_id", L), ("res_model", S), ("name", S), ("datas", S), ("old_id", L),
    ),
}

TARGET_TABLES: tuple[str, ...] = tuple(TARGET_SCHEMAS)

# Seed records of a fresh target: table -> ids.  They are active and carry
# NULL in old_id and every other column.
SEED_IDS: dict[str, tuple[int, ...]] = {
    "res_company": (1,),
    "res_partner": (1,),
    "hr_employee": (1,),
    "hr_department": (1, 2),
}

EMPLOYEE_COLUMNS: list[str] = [n for n, _ in EMPLOYEE_FIELDS]
CONTRACT_COLUMNS: list[str] = [n for n, _ in CONTRACT_FIELDS]


def seed_rows(spark: SparkSession, table: str) -> DataFrame:
    schema = TARGET_SCHEMAS[table]
    rows = []
    for i in SEED_IDS.get(table, ()):
        rows.append(tuple(
            i if f.name == "id" else (True if f.name == "active" else None) for f in schema.fields
        ))
    return spark.createDataFrame(rows, schema)


def fresh_target(spark: SparkSession) -> dict[str, DataFrame]:
    """A target as the target system ships: seed rows only."""
    return {t: seed_rows(spark, t) for t in TARGET_TABLES}
