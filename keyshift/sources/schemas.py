"""Declared schemas of the HR source extracts.

Every source table is read with these column names and types; columns not
declared here are never read, so Parquet scans prune them.  ``KEYS`` names
each table's key and how repeated keys behave:

* ``unique``  - the extract promises one row per key; no de-duplication.
* ``copies``  - rows sharing a key are exact copies; one copy is kept.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
B = T.BooleanType()
D = T.DateType()
I = T.IntegerType()
DB = T.DoubleType()
TS = T.TimestampType()
NTZ = T.TimestampNTZType()
BIN = T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "res_company": _schema(("id", L), ("name", S), ("email", S), ("phone", S)),
    "res_partner": _schema(
        ("id", L), ("name", S), ("company_id", L), ("website", S), ("street", S),
        ("zip", S), ("city", S), ("country_id", L), ("email", S), ("phone", S),
        ("commercial_company_name", S), ("email_normalized", S), ("phone_sanitized", S),
    ),
    "hr_job": _schema(("id", L), ("name", S), ("company_id", L)),
    "hr_department": _schema(
        ("id", L), ("name", S), ("active", B), ("parent_id", L), ("manager_id", L),
        ("company_id", L),
    ),
    "hr_employee": _schema(
        ("id", L), ("name", S), ("idc_no", S), ("address_id", L), ("fingerprint_id", S),
        ("join_date", D), ("personal_mobile", S), ("personal_email", S), ("work_email", S),
        ("work_phone", S), ("coach_id", L), ("parent_id", L), ("department_id", L),
        ("job_id", L), ("resource_calendar_id", L), ("country_id", L),
        ("identification_id", S), ("passport_id", S), ("passport_expiry_date", D),
        ("tin_no", S), ("hr_bank_account", S), ("blood_group_type", S), ("father_name", S),
        ("grand_father_name", S), ("mother_name", S), ("current_address", S),
        ("permanent_address", S), ("birthday", D), ("place_of_birth", S), ("gender", S),
        ("marital", S), ("children", I), ("completed_police_clearance", B),
        ("completed_pikaz_clearance", B), ("company_id", L), ("active", B),
        ("write_date", TS),
    ),
    "emergency_contacts": _schema(
        ("id", L), ("contacts", L), ("name", S), ("relationship", S), ("number", S),
    ),
    "employee_references": _schema(
        ("id", L), ("empl_id", L), ("name", S), ("job_title", S), ("organization", S),
        ("contact_number", S), ("email", S), ("checked", B),
    ),
    "employee_document": _schema(("id", L), ("emp_id", L), ("file_name", S)),
    "hr_contract": _schema(
        ("id", L), ("name", S), ("active", B), ("employee_id", L), ("date_start", D),
        ("date_end", D), ("trial_date_end", D), ("company_id", L), ("kanban_state", S),
        ("date_generated_from", NTZ), ("date_generated_to", NTZ), ("legal_leave", I),
        ("sick_leave", I), ("transportation", DB), ("second_shift", DB),
        ("site_lunch_allowance", DB), ("wage", T.DecimalType(18, 2)), ("state", S),
        ("structure_type_id", L), ("department_id", L), ("job_id", L), ("write_date", TS),
    ),
    "ir_attachment": _schema(
        ("id", L), ("name", S), ("res_model", S), ("res_field", S), ("res_id", L),
        ("store_fname", S), ("write_date", TS),
    ),
    "filestore": _schema(("store_fname", S), ("content", BIN)),
}

# Key column and repeat policy of each source table.
KEYS: dict[str, tuple[str, str]] = {
    "res_company": ("id", "unique"),
    "res_partner": ("id", "unique"),
    "hr_job": ("id", "unique"),
    "hr_department": ("id", "unique"),
    "hr_employee": ("id", "unique"),
    "emergency_contacts": ("id", "copies"),
    "employee_references": ("id", "copies"),
    "employee_document": ("id", "unique"),
    "hr_contract": ("id", "unique"),
    "ir_attachment": ("id", "copies"),
    "filestore": ("store_fname", "unique"),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
