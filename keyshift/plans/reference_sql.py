"""Reference SQL for the migration jobs, for checking them against another engine.

Each constant states what one job returns, as plain SQL over the source
tables registered as views under their own names (tested with DuckDB).  New
ids are written as ``row_number()`` in load order; the Spark jobs compute the
same numbers without a global window.  The id maps that several statements
share are common table expressions defined once below.
"""

from __future__ import annotations

from keyshift.plans.target import CONTRACT_COLUMNS, EMPLOYEE_COLUMNS

# Id maps (source id -> new id) that the loading stages define on a fresh target.
JOB_MAP = """job_map AS (
  SELECT row_number() OVER (ORDER BY id) AS new_id, id AS old_id
  FROM (SELECT DISTINCT * FROM hr_job) WHERE company_id = 1 OR company_id IS NULL)"""

DEP_MAP = """dep_map AS (
  SELECT 2 + row_number() OVER (ORDER BY parent_id NULLS FIRST, id) AS new_id, id AS old_id
  FROM (SELECT DISTINCT * FROM hr_department)
  WHERE (id > 2 AND company_id = 1) OR company_id IS NULL)"""

EMP_MAP = """emp_map AS (
  SELECT 1 + row_number() OVER (ORDER BY parent_id NULLS FIRST, id) AS new_id, id AS old_id
  FROM (SELECT DISTINCT * FROM hr_employee) WHERE id > 1 AND company_id = 1)"""

CON_MAP = """con_map AS (
  SELECT row_number() OVER (ORDER BY c.id) AS new_id, c.id AS old_id
  FROM (SELECT DISTINCT * FROM hr_contract) c JOIN emp_map m ON m.old_id = c.employee_id
  WHERE c.company_id = 1)"""

ATTACHMENTS = "(SELECT DISTINCT * FROM ir_attachment)"


def _employee_select() -> str:
    special = {
        "id": "1 + row_number() OVER (ORDER BY e.parent_id NULLS FIRST, e.id) AS id",
        "old_id": "e.id AS old_id",
        "address_id": "NULL::BIGINT AS address_id",
        "coach_id": "NULL::BIGINT AS coach_id",
        "parent_id": "NULL::BIGINT AS parent_id",
        "resource_calendar_id": "1::BIGINT AS resource_calendar_id",
        "join_date": "strftime(e.join_date, '%Y-%m-%d') AS join_date",
        "passport_expiry_date": "strftime(e.passport_expiry_date, '%Y-%m-%d') AS passport_expiry_date",
        "birthday": "strftime(e.birthday, '%Y-%m-%d') AS birthday",
        "bank_account": "e.hr_bank_account AS bank_account",
        "blood_group": "e.blood_group_type AS blood_group",
        "department_id": "CASE WHEN e.department_id <> 0 THEN coalesce(d.new_id, e.department_id) END AS department_id",
        "job_id": "CASE WHEN e.job_id <> 0 THEN coalesce(j.new_id, e.job_id) END AS job_id",
    }
    return ",\n  ".join(special.get(c, f"e.{c}") for c in EMPLOYEE_COLUMNS)


MIGRATE_COMPANY_SQL = """
SELECT 1::BIGINT AS id, s.name, s.email, s.phone
FROM (SELECT 1 AS one) t LEFT JOIN (SELECT DISTINCT * FROM res_company) s ON s.id = 1
"""

MIGRATE_COMPANY_PARTNER_SQL = """
SELECT 1::BIGINT AS id, s.name, s.company_id, s.website, s.street, s.zip, s.city, s.country_id,
  s.email, s.phone, s.commercial_company_name, s.email_normalized, s.phone_sanitized
FROM (SELECT DISTINCT * FROM res_partner) s WHERE s.id = 1
"""

MIGRATE_JOBS_SQL = """
SELECT row_number() OVER (ORDER BY id) AS id, id AS old_id, name, 1::BIGINT AS company_id,
  true AS active
FROM (SELECT DISTINCT * FROM hr_job) WHERE company_id = 1 OR company_id IS NULL
"""

MIGRATE_DEPARTMENTS_SQL = """
SELECT 2 + row_number() OVER (ORDER BY parent_id NULLS FIRST, id) AS id, id AS old_id, name,
  active, 1::BIGINT AS company_id, NULL::BIGINT AS parent_id, NULL::BIGINT AS manager_id
FROM (SELECT DISTINCT * FROM hr_department)
WHERE (id > 2 AND company_id = 1) OR company_id IS NULL
"""

MIGRATE_EMPLOYEES_SQL = f"""
WITH {DEP_MAP}, {JOB_MAP}
SELECT
  {_employee_select()}
FROM (SELECT DISTINCT * FROM hr_employee) e
LEFT JOIN dep_map d ON d.old_id = e.department_id
LEFT JOIN job_map j ON j.old_id = e.job_id
WHERE e.id > 1 AND e.company_id = 1
"""

RELINK_DEPARTMENTS_SQL = f"""
WITH {DEP_MAP}, {EMP_MAP}
SELECT dm.new_id AS id, dm.old_id, em.new_id AS manager_id, dp.new_id AS parent_id
FROM dep_map dm
LEFT JOIN (SELECT DISTINCT * FROM hr_department) s ON s.id = dm.old_id
LEFT JOIN emp_map em ON em.old_id = s.manager_id
LEFT JOIN dep_map dp ON dp.old_id = s.parent_id
"""

RELINK_EMPLOYEES_SQL = f"""
WITH {EMP_MAP}
SELECT m.new_id AS id, m.old_id, c.new_id AS coach_id, p.new_id AS parent_id
FROM emp_map m
LEFT JOIN (SELECT DISTINCT * FROM hr_employee) s ON s.id = m.old_id
LEFT JOIN emp_map c ON c.old_id = s.coach_id
LEFT JOIN emp_map p ON p.old_id = s.parent_id
"""

RELINK_SQL = f"""
WITH {DEP_MAP}, {EMP_MAP},
dep AS (
  SELECT dm.new_id AS id, em.new_id AS manager_id, dp.new_id AS parent_id FROM dep_map dm
  LEFT JOIN (SELECT DISTINCT * FROM hr_department) s ON s.id = dm.old_id
  LEFT JOIN emp_map em ON em.old_id = s.manager_id LEFT JOIN dep_map dp ON dp.old_id = s.parent_id),
emp AS (
  SELECT m.new_id AS id, c.new_id AS coach_id, p.new_id AS parent_id FROM emp_map m
  LEFT JOIN (SELECT DISTINCT * FROM hr_employee) s ON s.id = m.old_id
  LEFT JOIN emp_map c ON c.old_id = s.coach_id LEFT JOIN emp_map p ON p.old_id = s.parent_id)
SELECT 'hr.department' AS model, id, 'manager_id' AS column_name, manager_id AS value FROM dep
UNION ALL SELECT 'hr.department', id, 'parent_id', parent_id FROM dep
UNION ALL SELECT 'hr.employee', id, 'coach_id', coach_id FROM emp
UNION ALL SELECT 'hr.employee', id, 'parent_id', parent_id FROM emp
"""

MIGRATE_EMERGENCY_CONTACTS_SQL = f"""
WITH {EMP_MAP}
SELECT row_number() OVER (ORDER BY c.contacts, c.id) AS id, c.name, c.relationship, c.number,
  m.new_id AS contact_id
FROM (SELECT DISTINCT * FROM emergency_contacts) c JOIN emp_map m ON m.old_id = c.contacts
WHERE c.name IS NOT NULL
"""

MIGRATE_EMPLOYEE_REFERENCES_SQL = f"""
WITH {EMP_MAP}
SELECT row_number() OVER (ORDER BY r.empl_id, r.id) AS id, r.name, r.job_title, r.organization,
  r.contact_number, r.email, r.checked, m.new_id AS employee_id
FROM (SELECT DISTINCT * FROM employee_references) r JOIN emp_map m ON m.old_id = r.empl_id
WHERE r.name IS NOT NULL
"""

PHOTO_ATTACHMENTS = f"""photo AS (
  SELECT res_id, id AS attachment_id, store_fname FROM (
    SELECT *, row_number() OVER (PARTITION BY res_id ORDER BY id) AS rn FROM {ATTACHMENTS}
    WHERE res_model = 'hr.employee' AND res_field = 'image_1920' AND res_id IS NOT NULL)
  WHERE rn = 1)"""

MIGRATE_EMPLOYEE_PHOTOS_SQL = f"""
WITH {EMP_MAP}, {PHOTO_ATTACHMENTS},
target AS (SELECT 1::BIGINT AS id, NULL::BIGINT AS old_id UNION ALL SELECT new_id, old_id FROM emp_map)
SELECT t.id, t.old_id,
  CASE WHEN octet_length(f.content) > 0 THEN to_base64(f.content) END AS image_1920
FROM target t LEFT JOIN photo p ON p.res_id = t.old_id
LEFT JOIN filestore f ON f.store_fname = p.store_fname
"""

DOCUMENT_PAIRS = f"""pairs AS (
  SELECT a.id AS attachment_id, d.id AS document_id, d.emp_id, e.company_id, d.file_name,
    a.store_fname
  FROM {ATTACHMENTS} a JOIN employee_document d ON a.res_id = d.id
  JOIN hr_employee e ON e.id = d.emp_id
  WHERE a.res_model = 'employee.document' AND a.res_field = 'name')"""

MIGRATE_EMPLOYEE_DOCUMENTS_SQL = f"""
WITH {EMP_MAP}, {DOCUMENT_PAIRS}
SELECT row_number() OVER (ORDER BY p.emp_id, p.attachment_id) AS id, m.new_id AS employee_id,
  p.file_name AS name, to_base64(f.content) AS document
FROM pairs p JOIN emp_map m ON m.old_id = p.emp_id
JOIN filestore f ON f.store_fname = p.store_fname
WHERE p.company_id = 1
"""


def _contract_select() -> str:
    special = {
        "id": "row_number() OVER (ORDER BY c.id) AS id",
        "old_id": "c.id AS old_id",
        "employee_id": "m.new_id AS employee_id",
        "department_id": "d.new_id AS department_id",
        "job_id": "j.new_id AS job_id",
        "contract_approver": "2::BIGINT AS contract_approver",
        "wage": "CAST(round(c.wage, 0) AS INTEGER) AS wage",
    }
    for x in ("date_start", "date_end", "trial_date_end"):
        special[x] = f"strftime(c.{x}, '%Y-%m-%d') AS {x}"
    for x in ("date_generated_from", "date_generated_to"):
        special[x] = f"strftime(CAST(c.{x} AS DATE), '%Y-%m-%d') AS {x}"
    for x in ("transportation", "second_shift", "site_lunch_allowance"):
        special[x] = f"CAST(round_even(c.{x}, 0) AS INTEGER) AS {x}"
    return ",\n  ".join(special.get(c, f"c.{c}") for c in CONTRACT_COLUMNS)


MIGRATE_CONTRACTS_SQL = f"""
WITH {DEP_MAP}, {JOB_MAP}, {EMP_MAP}
SELECT
  {_contract_select()}
FROM (SELECT DISTINCT * FROM hr_contract) c JOIN emp_map m ON m.old_id = c.employee_id
LEFT JOIN dep_map d ON d.old_id = c.department_id
LEFT JOIN job_map j ON j.old_id = c.job_id
WHERE c.company_id = 1
"""

CONTRACT_SCOPE = f"""scope AS (
  SELECT * FROM {ATTACHMENTS}
  WHERE res_model = 'hr.contract' AND res_id IN (SELECT id FROM hr_contract WHERE company_id = 1))"""

MIGRATE_CONTRACT_ATTACHMENTS_SQL = f"""
WITH {EMP_MAP}, {CON_MAP}, {CONTRACT_SCOPE}
SELECT row_number() OVER (ORDER BY s.res_id, s.id) AS id, cm.new_id AS res_id,
  'hr.contract' AS res_model, s.name,
  regexp_replace(to_base64(f.content), '(.{{1,76}})', '\\1' || chr(10), 'g') AS datas
FROM scope s JOIN filestore f ON f.store_fname = s.store_fname
JOIN con_map cm ON cm.old_id = s.res_id
"""

# ------------------------------------------------------------------ single operators

FILTER_COMPANY_SQL = """
SELECT DISTINCT id, name, company_id FROM hr_job WHERE company_id = 1 OR company_id IS NULL
"""

EXCLUDE_SEED_ROWS_SQL = """
SELECT DISTINCT * FROM hr_department WHERE (id > 2 AND company_id = 1) OR company_id IS NULL
"""

FILTER_ACTIVE_SQL = """
SELECT DISTINCT id, name, active FROM hr_department WHERE active
"""

FILTER_ATTACHMENTS_SQL = f"""
SELECT id, res_id, store_fname, name FROM {ATTACHMENTS}
WHERE res_model = 'hr.employee' AND res_field = 'image_1920'
"""

REQUIRE_NOT_NULL_SQL = """
SELECT DISTINCT id, contacts, name, relationship, number FROM emergency_contacts
WHERE name IS NOT NULL
"""

JOIN_OWNERS_SQL = f"""
WITH {DOCUMENT_PAIRS}
SELECT attachment_id, document_id, emp_id, company_id, file_name, store_fname FROM pairs
"""

REMAP_OR_KEEP_SQL = f"""
WITH {DEP_MAP}
SELECT e.id, e.department_id,
  CASE WHEN e.department_id <> 0 THEN coalesce(d.new_id, e.department_id) END AS new_department_id
FROM (SELECT DISTINCT * FROM hr_employee) e LEFT JOIN dep_map d ON d.old_id = e.department_id
"""

REMAP_OR_NULL_SQL = f"""
WITH {JOB_MAP}
SELECT c.id, c.job_id, j.new_id AS new_job_id
FROM (SELECT DISTINCT * FROM hr_contract) c LEFT JOIN job_map j ON j.old_id = c.job_id
"""

REMAP_OR_DROP_SQL = f"""
WITH {EMP_MAP}
SELECT c.id, c.employee_id, m.new_id AS new_employee_id
FROM (SELECT DISTINCT * FROM hr_contract) c JOIN emp_map m ON m.old_id = c.employee_id
"""

REMAP_OR_REJECT_SQL = f"""
WITH {EMP_MAP}, {CON_MAP}
SELECT a.id, a.res_id, cm.new_id AS new_res_id,
  CASE WHEN cm.new_id IS NULL THEN 'no_contract' END AS error
FROM {ATTACHMENTS} a LEFT JOIN con_map cm ON cm.old_id = a.res_id
WHERE a.res_model = 'hr.contract'
"""

SELECT_MIGRATED_SQL = f"""
WITH {EMP_MAP}
SELECT new_id AS id, old_id FROM emp_map
"""

LOOKUP_SOURCE_SQL = f"""
WITH {DEP_MAP},
target AS (SELECT 1::BIGINT AS id, NULL::BIGINT AS old_id UNION ALL
           SELECT 2, NULL UNION ALL SELECT new_id, old_id FROM dep_map)
SELECT t.id, t.old_id, s.manager_id, s.parent_id
FROM target t LEFT JOIN (SELECT DISTINCT * FROM hr_department) s ON s.id = t.old_id
"""

LOAD_ORDER_SQL = """
SELECT id AS old_id, row_number() OVER (ORDER BY parent_id NULLS FIRST, id) AS position
FROM (SELECT DISTINCT * FROM hr_department)
WHERE (id > 2 AND company_id = 1) OR company_id IS NULL
"""

ASSIGN_IDS_SQL = """
SELECT id AS old_id, 1 + row_number() OVER (ORDER BY parent_id NULLS FIRST, id) AS id
FROM (SELECT DISTINCT * FROM hr_employee) WHERE id > 1 AND company_id = 1
"""

FIRST_PER_KEY_SQL = f"""
WITH {PHOTO_ATTACHMENTS}
SELECT res_id, attachment_id, store_fname FROM photo
"""

DATES_TO_TEXT_SQL = """
SELECT id, strftime(date_start, '%Y-%m-%d') AS date_start, strftime(date_end, '%Y-%m-%d') AS date_end,
  strftime(trial_date_end, '%Y-%m-%d') AS trial_date_end,
  strftime(CAST(date_generated_from AS DATE), '%Y-%m-%d') AS date_generated_from,
  strftime(CAST(date_generated_to AS DATE), '%Y-%m-%d') AS date_generated_to
FROM (SELECT DISTINCT * FROM hr_contract)
"""

ROUND_TO_INT_SQL = """
SELECT id, CAST(round(wage, 0) AS INTEGER) AS wage,
  CAST(round_even(transportation, 0) AS INTEGER) AS transportation,
  CAST(round_even(second_shift, 0) AS INTEGER) AS second_shift,
  CAST(round_even(site_lunch_allowance, 0) AS INTEGER) AS site_lunch_allowance
FROM (SELECT DISTINCT * FROM hr_contract)
"""

BUILD_JSON_SQL = """
SELECT id, CAST(json_object('name', name, 'job_title', job_title, 'organization', organization,
  'contact_number', contact_number, 'email', email, 'checked', checked) AS VARCHAR) AS json
FROM (SELECT DISTINCT * FROM employee_references)
"""

ATTACH_PAYLOAD_SQL = f"""
SELECT a.id, to_base64(f.content) AS payload
FROM {ATTACHMENTS} a LEFT JOIN filestore f ON f.store_fname = a.store_fname
WHERE a.res_model = 'hr.employee'
"""

ATTACH_PAYLOAD_MIME_SQL = f"""
SELECT a.id, regexp_replace(to_base64(f.content), '(.{{1,76}})', '\\1' || chr(10), 'g') AS payload
FROM {ATTACHMENTS} a LEFT JOIN filestore f ON f.store_fname = a.store_fname
WHERE a.res_model = 'hr.contract'
"""

LOAD_SKIP_ERRORS_SQL = f"""
WITH {EMP_MAP}, {DOCUMENT_PAIRS}
SELECT p.attachment_id,
  CASE WHEN f.store_fname IS NULL THEN 'rejected' ELSE 'loaded' END AS outcome,
  CASE WHEN f.store_fname IS NULL THEN 'missing_file' END AS reason
FROM pairs p JOIN emp_map m ON m.old_id = p.emp_id
LEFT JOIN (SELECT store_fname FROM filestore) f ON f.store_fname = p.store_fname
WHERE p.company_id = 1
"""

NEST_CHILDREN_SQL = """
SELECT contacts,
  list({'name': name, 'relationship': relationship, 'number': number} ORDER BY id) AS children
FROM (SELECT DISTINCT * FROM emergency_contacts) WHERE name IS NOT NULL GROUP BY contacts
"""

UNNEST_CHILDREN_SQL = f"""
WITH {EMP_MAP}
SELECT m.new_id AS contact_id,
  CAST(row_number() OVER (PARTITION BY c.contacts ORDER BY c.id) AS INTEGER) AS position,
  c.name, c.relationship, c.number
FROM (SELECT DISTINCT * FROM emergency_contacts) c JOIN emp_map m ON m.old_id = c.contacts
WHERE c.name IS NOT NULL
"""

EMERGENCY_CONTACTS_JSON_SQL = """
SELECT contacts, CAST(to_json(list({'name': name, 'relationship': relationship, 'number': number}
  ORDER BY id)) AS VARCHAR) AS contacts_json
FROM (SELECT DISTINCT * FROM emergency_contacts) WHERE name IS NOT NULL GROUP BY contacts
"""

EMPLOYEE_REFERENCES_JSON_SQL = """
SELECT empl_id, CAST(to_json(list({'name': name, 'job_title': job_title,
  'organization': organization, 'contact_number': contact_number, 'email': email,
  'checked': checked} ORDER BY id)) AS VARCHAR) AS references_json
FROM (SELECT DISTINCT * FROM employee_references) WHERE name IS NOT NULL GROUP BY empl_id
"""

EMPLOYEE_DOCUMENT_BUNDLES_SQL = f"""
WITH {DOCUMENT_PAIRS}
SELECT emp_id, list({{'name': file_name, 'file': store_fname}} ORDER BY attachment_id) AS documents
FROM pairs WHERE company_id = 1 GROUP BY emp_id
"""

CONTRACT_ATTACHMENT_BUNDLES_SQL = f"""
WITH {CONTRACT_SCOPE}
SELECT res_id, list({{'name': name, 'path': store_fname}} ORDER BY id) AS attachments
FROM scope GROUP BY res_id
"""

# ------------------------------------------------------------------ whole runs and audits

_LOADED_COUNTS = f"""
jobs AS ({MIGRATE_JOBS_SQL}), deps AS ({MIGRATE_DEPARTMENTS_SQL}), emps AS ({MIGRATE_EMPLOYEES_SQL}),
contacts AS ({MIGRATE_EMERGENCY_CONTACTS_SQL}), refs AS ({MIGRATE_EMPLOYEE_REFERENCES_SQL}),
docs AS ({MIGRATE_EMPLOYEE_DOCUMENTS_SQL}), cons AS ({MIGRATE_CONTRACTS_SQL}),
atts AS ({MIGRATE_CONTRACT_ATTACHMENTS_SQL})"""

FULL_HR_MIGRATION_SQL = f"""
WITH {_LOADED_COUNTS}
SELECT 'res_company' AS target_table, 1::BIGINT AS rows
UNION ALL SELECT 'res_partner', 1
UNION ALL SELECT 'hr_job', count(*) FROM jobs
UNION ALL SELECT 'hr_department', 2 + count(*) FROM deps
UNION ALL SELECT 'hr_employee', 1 + count(*) FROM emps
UNION ALL SELECT 'emergency_contact', count(*) FROM contacts
UNION ALL SELECT 'employee_reference', count(*) FROM refs
UNION ALL SELECT 'employee_document', count(*) FROM docs
UNION ALL SELECT 'hr_contract', count(*) FROM cons
UNION ALL SELECT 'ir_attachment', count(*) FROM atts
"""

RERUN_STAGE_IDEMPOTENT_SQL = f"""
WITH {_LOADED_COUNTS}
SELECT 'res_company' AS target_table, 1::BIGINT AS rows, NULL::BIGINT AS distinct_old_ids
UNION ALL SELECT 'res_partner', 1, NULL
UNION ALL SELECT 'hr_job', count(*), count(DISTINCT old_id) FROM jobs
UNION ALL SELECT 'hr_department', 2 + count(*), count(DISTINCT old_id) FROM deps
UNION ALL SELECT 'hr_employee', 1 + count(*), count(DISTINCT old_id) FROM emps
UNION ALL SELECT 'emergency_contact', count(*), NULL FROM contacts
UNION ALL SELECT 'employee_reference', count(*), NULL FROM refs
UNION ALL SELECT 'employee_document', count(*), NULL FROM docs
UNION ALL SELECT 'hr_contract', count(*), count(DISTINCT old_id) FROM cons
UNION ALL SELECT 'ir_attachment', count(*), NULL FROM atts
"""

MIGRATE_ORG_SETUP_SQL = f"""
WITH jobs AS ({MIGRATE_JOBS_SQL}), deps AS ({MIGRATE_DEPARTMENTS_SQL})
SELECT 'res_company' AS target_table, 1::BIGINT AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM res_company) WHERE id = 1) AS changed
UNION ALL SELECT 'res_partner', 1, 1
UNION ALL SELECT 'hr_job', count(*), count(*) FROM jobs
UNION ALL SELECT 'hr_department', 2 + count(*), count(*) FROM deps
"""

MIGRATE_EMPLOYEE_CHILDREN_SQL = f"""
WITH {EMP_MAP},
c AS (SELECT DISTINCT * FROM emergency_contacts), r AS (SELECT DISTINCT * FROM employee_references)
SELECT 'emergency_contact' AS target_table,
  count(*) FILTER (WHERE c.name IS NOT NULL AND m.new_id IS NOT NULL) AS loaded,
  count(*) FILTER (WHERE c.name IS NOT NULL AND m.new_id IS NULL) AS dropped,
  count(*) FILTER (WHERE c.name IS NULL) AS unnamed
FROM c LEFT JOIN emp_map m ON m.old_id = c.contacts
UNION ALL
SELECT 'employee_reference',
  count(*) FILTER (WHERE r.name IS NOT NULL AND m.new_id IS NOT NULL),
  count(*) FILTER (WHERE r.name IS NOT NULL AND m.new_id IS NULL),
  count(*) FILTER (WHERE r.name IS NULL)
FROM r LEFT JOIN emp_map m ON m.old_id = r.empl_id
"""

REJECT_REPORT_SQL = f"""
WITH {EMP_MAP}, {CON_MAP}, {PHOTO_ATTACHMENTS}, {DOCUMENT_PAIRS}, {CONTRACT_SCOPE}
SELECT 'migrate_employee_photos' AS stage, 'ir_attachment' AS source_table,
  p.attachment_id AS source_id, 'missing_file' AS reason
FROM emp_map m JOIN photo p ON p.res_id = m.old_id
LEFT JOIN filestore f ON f.store_fname = p.store_fname WHERE f.store_fname IS NULL
UNION ALL
SELECT 'migrate_employee_documents', 'ir_attachment', p.attachment_id, 'missing_file'
FROM pairs p JOIN emp_map m ON m.old_id = p.emp_id
LEFT JOIN filestore f ON f.store_fname = p.store_fname
WHERE p.company_id = 1 AND f.store_fname IS NULL
UNION ALL
SELECT 'migrate_contract_attachments', 'ir_attachment', s.id,
  CASE WHEN f.store_fname IS NULL THEN 'missing_file' ELSE 'no_contract' END
FROM scope s LEFT JOIN filestore f ON f.store_fname = s.store_fname
LEFT JOIN con_map cm ON cm.old_id = s.res_id
WHERE f.store_fname IS NULL OR cm.new_id IS NULL
UNION ALL
SELECT 'migrate_company', 'res_company', 1, 'write_failed'
WHERE NOT EXISTS (SELECT 1 FROM res_company WHERE id = 1)
"""


def _dangling_sql(table: str, column: str, ref: str, key: str, name: str, where: str = "") -> str:
    cond = f" AND {where}" if where else ""
    return (
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS non_null, "
        f"count(*) FILTER (WHERE r.{key} IS NULL) AS dangling "
        f"FROM (SELECT DISTINCT * FROM {table}) t "
        f"LEFT JOIN (SELECT DISTINCT {key} FROM {ref}) r ON r.{key} = t.{column} "
        f"WHERE t.{column} IS NOT NULL{cond}"
    )


VALIDATE_SOURCE_REFERENCES_SQL = "\nUNION ALL\n".join(
    [
        _dangling_sql(t, c, rt, rk, c)
        for t, c, rt, rk in (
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
    ]
    + [
        _dangling_sql("ir_attachment", "res_id", ref, "id", f"res_id:{model}", f"t.res_model = '{model}'")
        for model, ref in (
            ("hr.employee", "hr_employee"),
            ("employee.document", "employee_document"),
            ("hr.contract", "hr_contract"),
            ("res.partner", "res_partner"),
        )
    ]
)

KEPT_OLD_ID_AUDIT_SQL = f"""
WITH {DEP_MAP}, {JOB_MAP},
e AS (SELECT * FROM (SELECT DISTINCT * FROM hr_employee) WHERE id > 1 AND company_id = 1),
dep_ids AS (SELECT 1::BIGINT AS id UNION ALL SELECT 2 UNION ALL SELECT new_id FROM dep_map)
SELECT e.id AS old_id, 'department_id' AS column_name, e.department_id AS kept_value,
  e.department_id IN (SELECT id FROM dep_ids) AS collides
FROM e LEFT JOIN dep_map d ON d.old_id = e.department_id
WHERE e.department_id <> 0 AND d.new_id IS NULL
UNION ALL
SELECT e.id, 'job_id', e.job_id, e.job_id IN (SELECT new_id FROM job_map)
FROM e LEFT JOIN job_map j ON j.old_id = e.job_id
WHERE e.job_id <> 0 AND j.new_id IS NULL
"""

MISSING_FILE_REPORT_SQL = f"""
SELECT a.id, a.res_model,
  CASE WHEN a.store_fname IS NULL THEN 'no_name'
       WHEN a.store_fname LIKE '/%' OR regexp_matches(a.store_fname, '(^|/)\\.\\.(/|$)') THEN 'outside_root'
       WHEN f.store_fname IS NULL THEN 'missing'
       WHEN octet_length(f.content) = 0 THEN 'empty' END AS problem
FROM {ATTACHMENTS} a LEFT JOIN filestore f ON f.store_fname = a.store_fname
WHERE a.store_fname IS NULL OR f.store_fname IS NULL OR octet_length(f.content) = 0
  OR a.store_fname LIKE '/%' OR regexp_matches(a.store_fname, '(^|/)\\.\\.(/|$)')
"""

ATTACHMENT_FILE_USAGE_SQL = f"""
SELECT a.store_fname, count(*) AS attachments,
  count(DISTINCT CASE WHEN a.res_model IS NOT NULL AND a.res_id IS NOT NULL
                      THEN a.res_model || '#' || CAST(a.res_id AS VARCHAR) END) AS owners,
  CAST(any_value(octet_length(f.content)) AS BIGINT) AS bytes
FROM {ATTACHMENTS} a LEFT JOIN filestore f ON f.store_fname = a.store_fname
WHERE a.store_fname IS NOT NULL GROUP BY a.store_fname
"""

TRANSFER_VOLUME_BY_MODEL_SQL = f"""
SELECT a.res_model, count(*) AS attachments, count(f.store_fname) AS readable,
  CAST(coalesce(sum(octet_length(f.content)), 0) AS BIGINT) AS total_bytes,
  CAST(coalesce(sum(4 * ceil(octet_length(f.content) / 3)), 0) AS BIGINT) AS base64_chars
FROM {ATTACHMENTS} a LEFT JOIN filestore f ON f.store_fname = a.store_fname
GROUP BY a.res_model
"""

DUPLICATE_IDENTIFICATION_REPORT_SQL = """
SELECT identification_id, count(*) AS employees, min(id) AS first_id, max(id) AS last_id
FROM (SELECT DISTINCT * FROM hr_employee) WHERE identification_id IS NOT NULL
GROUP BY identification_id HAVING count(*) > 1
"""

# ------------------------------------------------------------------ hierarchy walks

def _walk(table: str) -> str:
    """Recursive walk up valid parent links, stopped once it outruns the row count (a cycle)."""
    return f"""RECURSIVE t AS (SELECT DISTINCT id, parent_id FROM {table}),
v AS (SELECT t.id, CASE WHEN p.id IS NOT NULL THEN t.parent_id END AS parent
      FROM t LEFT JOIN (SELECT DISTINCT id FROM t) p ON p.id = t.parent_id),
n AS (SELECT count(*) AS rows FROM v),
walk(start, node, depth) AS (
  SELECT id, id, 0 FROM v
  UNION ALL
  SELECT w.start, v.parent, w.depth + 1 FROM walk w JOIN v ON v.id = w.node
  WHERE v.parent IS NOT NULL AND w.depth <= (SELECT rows FROM n))"""


def _ancestry_sql(table: str, root_name: str) -> str:
    return f"""
WITH {_walk(table)}
SELECT start AS id,
  CASE WHEN max(depth) <= (SELECT rows FROM n) THEN arg_max(node, depth) END AS {root_name},
  CAST(CASE WHEN max(depth) <= (SELECT rows FROM n) THEN max(depth) END AS INTEGER) AS depth
FROM walk GROUP BY start
"""


def _cycle_sql(table: str) -> str:
    return f"""
WITH {_walk(table)}
SELECT start AS id, min(node) AS cycle_id,
  CAST(min(depth) FILTER (WHERE node = start AND depth > 0) AS INTEGER) AS cycle_length
FROM walk GROUP BY start
HAVING count(*) FILTER (WHERE node = start AND depth > 0) > 0
"""


DEPARTMENT_ANCESTRY_SQL = _ancestry_sql("hr_department", "root_id")
EMPLOYEE_REPORTING_DEPTH_SQL = _ancestry_sql("hr_employee", "top_manager_id")
DEPARTMENT_CYCLE_REPORT_SQL = _cycle_sql("hr_department")
EMPLOYEE_MANAGER_CYCLE_REPORT_SQL = _cycle_sql("hr_employee")

DEPARTMENT_SUBTREE_HEADCOUNT_SQL = f"""
WITH {_walk("hr_department")},
pairs AS (SELECT DISTINCT start, node FROM walk),
direct AS (SELECT department_id AS d, count(*) AS n FROM (SELECT DISTINCT * FROM hr_employee)
           WHERE department_id IS NOT NULL GROUP BY department_id)
SELECT v.id, coalesce(any_value(dd.n), 0) AS direct_employees,
  CAST(coalesce(sum(ds.n), 0) AS BIGINT) AS subtree_employees
FROM v LEFT JOIN direct dd ON dd.d = v.id
LEFT JOIN pairs p ON p.node = v.id
LEFT JOIN direct ds ON ds.d = p.start
GROUP BY v.id
"""

# ------------------------------------------------------------------ run reports

_REPORT_CTE = f"""{DEP_MAP}, {JOB_MAP}, {EMP_MAP}, {CON_MAP}, {PHOTO_ATTACHMENTS}, {DOCUMENT_PAIRS},
{CONTRACT_SCOPE},
emp AS (SELECT * FROM (SELECT DISTINCT * FROM hr_employee) WHERE id > 1 AND company_id = 1),
ec AS (SELECT c.*, m.new_id FROM (SELECT DISTINCT * FROM emergency_contacts) c
       LEFT JOIN emp_map m ON m.old_id = c.contacts WHERE c.name IS NOT NULL),
er AS (SELECT r.*, m.new_id FROM (SELECT DISTINCT * FROM employee_references) r
       LEFT JOIN emp_map m ON m.old_id = r.empl_id WHERE r.name IS NOT NULL),
ph AS (SELECT t.old_id, p.attachment_id, f.store_fname AS file, octet_length(f.content) AS bytes
       FROM (SELECT 1::BIGINT AS id, NULL::BIGINT AS old_id UNION ALL SELECT new_id, old_id FROM emp_map) t
       LEFT JOIN photo p ON p.res_id = t.old_id LEFT JOIN filestore f ON f.store_fname = p.store_fname),
dc AS (SELECT p.*, m.new_id, f.store_fname AS file FROM pairs p LEFT JOIN emp_map m ON m.old_id = p.emp_id
       LEFT JOIN (SELECT store_fname FROM filestore) f ON f.store_fname = p.store_fname
       WHERE p.company_id = 1),
co AS (SELECT c.*, m.new_id FROM (SELECT DISTINCT * FROM hr_contract) c
       LEFT JOIN emp_map m ON m.old_id = c.employee_id WHERE c.company_id = 1),
ca AS (SELECT s.*, f.store_fname AS file, cm.new_id FROM scope s
       LEFT JOIN (SELECT store_fname FROM filestore) f ON f.store_fname = s.store_fname
       LEFT JOIN con_map cm ON cm.old_id = s.res_id),
company AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM res_company) WHERE id = 1),
counts(stage, outcome, rows) AS (
  SELECT 'migrate_company', 'selected', n FROM company
  UNION ALL SELECT 'migrate_company', 'loaded', n FROM company
  UNION ALL SELECT 'migrate_company', 'rejected', 1 - n FROM company
  UNION ALL SELECT 'migrate_company_partner', 'selected', 1
  UNION ALL SELECT 'migrate_company_partner', 'loaded', 1
  UNION ALL SELECT 'migrate_jobs', 'selected', count(*) FROM job_map
  UNION ALL SELECT 'migrate_jobs', 'loaded', count(*) FROM job_map
  UNION ALL SELECT 'migrate_departments', 'selected', count(*) FROM dep_map
  UNION ALL SELECT 'migrate_departments', 'loaded', count(*) FROM dep_map
  UNION ALL SELECT 'migrate_employees', 'selected', count(*) FROM emp
  UNION ALL SELECT 'migrate_employees', 'loaded', count(*) FROM emp
  UNION ALL SELECT 'migrate_employees', 'kept_old_department', count(*) FROM emp
    WHERE department_id <> 0 AND department_id NOT IN (SELECT old_id FROM dep_map)
  UNION ALL SELECT 'migrate_employees', 'kept_old_job', count(*) FROM emp
    WHERE job_id <> 0 AND job_id NOT IN (SELECT old_id FROM job_map)
  UNION ALL SELECT 'relink_departments', 'selected', count(*) FROM dep_map
  UNION ALL SELECT 'relink_departments', 'loaded', count(*) FROM dep_map
  UNION ALL SELECT 'relink_employees', 'selected', count(*) FROM emp_map
  UNION ALL SELECT 'relink_employees', 'loaded', count(*) FROM emp_map
  UNION ALL SELECT 'migrate_emergency_contacts', 'selected', count(*) FROM ec
  UNION ALL SELECT 'migrate_emergency_contacts', 'loaded', count(new_id) FROM ec
  UNION ALL SELECT 'migrate_emergency_contacts', 'dropped', count(*) - count(new_id) FROM ec
  UNION ALL SELECT 'migrate_employee_references', 'selected', count(*) FROM er
  UNION ALL SELECT 'migrate_employee_references', 'loaded', count(new_id) FROM er
  UNION ALL SELECT 'migrate_employee_references', 'dropped', count(*) - count(new_id) FROM er
  UNION ALL SELECT 'migrate_employee_photos', 'selected', count(*) FROM ph
  UNION ALL SELECT 'migrate_employee_photos', 'loaded', count(*) FILTER (WHERE bytes > 0) FROM ph
  UNION ALL SELECT 'migrate_employee_photos', 'rejected',
    count(*) FILTER (WHERE attachment_id IS NOT NULL AND file IS NULL) FROM ph
  UNION ALL SELECT 'migrate_employee_photos', 'unchanged',
    count(*) FILTER (WHERE attachment_id IS NULL OR bytes = 0) FROM ph
  UNION ALL SELECT 'migrate_employee_documents', 'selected', count(*) FROM dc
  UNION ALL SELECT 'migrate_employee_documents', 'loaded',
    count(*) FILTER (WHERE new_id IS NOT NULL AND file IS NOT NULL) FROM dc
  UNION ALL SELECT 'migrate_employee_documents', 'dropped', count(*) FILTER (WHERE new_id IS NULL) FROM dc
  UNION ALL SELECT 'migrate_employee_documents', 'rejected',
    count(*) FILTER (WHERE new_id IS NOT NULL AND file IS NULL) FROM dc
  UNION ALL SELECT 'migrate_contracts', 'selected', count(*) FROM co
  UNION ALL SELECT 'migrate_contracts', 'loaded', count(new_id) FROM co
  UNION ALL SELECT 'migrate_contracts', 'dropped', count(*) - count(new_id) FROM co
  UNION ALL SELECT 'migrate_contract_attachments', 'selected', count(*) FROM ca
  UNION ALL SELECT 'migrate_contract_attachments', 'loaded',
    count(*) FILTER (WHERE file IS NOT NULL AND new_id IS NOT NULL) FROM ca
  UNION ALL SELECT 'migrate_contract_attachments', 'rejected',
    count(*) FILTER (WHERE file IS NULL OR new_id IS NULL) FROM ca)"""

STAGE_REPORT_SQL = f"""
WITH {_REPORT_CTE}
SELECT stage, outcome, CAST(rows AS BIGINT) AS rows FROM counts WHERE rows > 0
"""

RECONCILE_MIGRATION_COUNTS_SQL = f"""
WITH {_REPORT_CTE},
wide AS (
  SELECT stage,
    CAST(coalesce(sum(rows) FILTER (WHERE outcome = 'selected'), 0) AS BIGINT) AS selected,
    CAST(coalesce(sum(rows) FILTER (WHERE outcome = 'loaded'), 0) AS BIGINT) AS loaded,
    CAST(coalesce(sum(rows) FILTER (WHERE outcome = 'dropped'), 0) AS BIGINT) AS dropped,
    CAST(coalesce(sum(rows) FILTER (WHERE outcome = 'rejected'), 0) AS BIGINT) AS rejected
  FROM counts GROUP BY stage)
SELECT stage, selected, loaded, dropped, rejected, loaded AS target_rows,
  selected = loaded + dropped + rejected AS balanced
FROM wide
WHERE stage IN ('migrate_jobs', 'migrate_departments', 'migrate_employees',
  'migrate_emergency_contacts', 'migrate_employee_references', 'migrate_employee_documents',
  'migrate_contracts', 'migrate_contract_attachments')
"""
