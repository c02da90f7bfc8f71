"""The results of this package's queries in DuckDB SQL, over an extract's tables. The tests compare the two."""


def _string_at(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN json_extract_string({document}, '{path}') END"


def _extract_text(path: str) -> str:
    return f"json_extract_string(resource_json, '$.{path}')"


def _extract_patient_id(text: str) -> str:
    return f"nullif(regexp_extract({text}, '^Patient/([^/]+)$', 1), '')"


SCANNED_LINES = f"""
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text ELSE 'null' END AS document FROM fhir_ndjson
), named AS (
    SELECT *, {_string_at("document", "$.resourceType")} AS type_text, {_string_at("document", "$.id")} AS id_text
    FROM parsed
), checked AS (
    SELECT *, CASE WHEN json_type(document) != 'OBJECT' THEN 'not_json_object'
                   WHEN coalesce(type_text, '') = '' THEN 'no_type'
                   WHEN coalesce(id_text, '') = '' THEN 'no_id' END AS error
    FROM named
)
SELECT file_name, batch_no, line_text,
       CASE WHEN error IS NULL THEN type_text END AS resource_type,
       CASE WHEN error IS NULL THEN id_text END AS resource_id,
       error
FROM checked
"""

ACCEPTED_VERSIONS = f"""
SELECT resource_type, resource_id, batch_no, line_text AS resource_json FROM ({SCANNED_LINES}) WHERE error IS NULL
"""

CURRENT_RESOURCES = f"""
SELECT * FROM ({ACCEPTED_VERSIONS})
QUALIFY row_number() OVER (PARTITION BY resource_type, resource_id ORDER BY batch_no DESC, resource_json DESC) = 1
"""

IMPORT_COUNTERS = f"""
SELECT batch_no, count(*) - count(error) AS success, count(error) AS failure FROM ({SCANNED_LINES}) GROUP BY batch_no
"""

CHANGE_COUNTS = f"""
WITH sent AS (
    SELECT resource_type, resource_id, batch_no, max(resource_json) AS version FROM ({ACCEPTED_VERSIONS}) GROUP BY ALL
)
SELECT this.batch_no, this.resource_type,
       count(*) FILTER (earlier.version IS NULL) AS n_created,
       count(*) FILTER (earlier.version != this.version) AS n_changed,
       count(*) FILTER (earlier.version = this.version) AS n_unchanged
FROM sent AS this
ASOF LEFT JOIN sent AS earlier
    ON this.resource_type = earlier.resource_type AND this.resource_id = earlier.resource_id
    AND this.batch_no > earlier.batch_no
GROUP BY ALL
"""

PATIENT_LINKS = f"""
WITH linked AS (
    SELECT resource_type, resource_id,
           coalesce({_string_at("resource_json", "$.subject.reference")},
                    {_string_at("resource_json", "$.patient.reference")}) AS reference_text
    FROM ({CURRENT_RESOURCES})
)
SELECT *, {_extract_patient_id("reference_text")} AS patient_id FROM linked WHERE reference_text IS NOT NULL
"""

FIELD_INVENTORY = rf"""
SELECT resource_type,
       regexp_replace(substr(node.fullkey, 3), '\[\d+\]', '', 'g') AS field_path,
       CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS json_type,
       count(DISTINCT resource_id) AS n_resources
FROM ({CURRENT_RESOURCES}), LATERAL json_tree(resource_json) AS node
WHERE node.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
GROUP BY ALL
"""

PATIENT_EXTENSIONS = rf"""
SELECT resource_id AS patient_id,
       array_to_string(regexp_extract_all(node.fullkey, '\d+'), '.') AS position_path,
       len(regexp_extract_all(node.fullkey, '\d+')) AS depth,
       json_extract_string(node.value, '$.url') AS url,
       json_extract_string(node.value, '$.valueString') AS value_string
FROM (SELECT * FROM ({CURRENT_RESOURCES}) WHERE resource_type = 'Patient'), LATERAL json_tree(resource_json) AS node
WHERE node.type = 'OBJECT' AND regexp_full_match(node.fullkey, '\$(\.extension\[\d+\]){{1,3}}')
"""

_EVENT_IDS = f"resource_id AS id, {_extract_patient_id(_extract_text('subject.reference'))} AS patient_id"
_CODE_COLUMNS = f"""
    {_extract_text("code.coding[0].system")} AS code_system,
    {_extract_text("code.coding[0].code")} AS code,
    {_extract_text("code.coding[0].display")} AS code_display,
    coalesce(json_array_length(resource_json, '$.code.coding'), 0)::BIGINT AS n_codings
"""

IMPORTED_PATIENTS = f"""
SELECT resource_id AS id, {_extract_text("gender")} AS gender, {_extract_text("birthDate")} AS birthdate
FROM ({CURRENT_RESOURCES}) WHERE resource_type = 'Patient'
"""

IMPORTED_ENCOUNTERS = f"""
SELECT {_EVENT_IDS}, {_extract_text("class.code")} AS class_code,
       {_extract_text("period.start")} AS period_start, {_extract_text("period.end")} AS period_end
FROM ({CURRENT_RESOURCES}) WHERE resource_type = 'Encounter'
"""

IMPORTED_OBSERVATIONS = f"""
SELECT {_EVENT_IDS}, {_extract_text("effectiveDateTime")} AS effective_datetime, {_CODE_COLUMNS},
       CASE WHEN json_type(resource_json, '$.valueQuantity.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast({_extract_text("valueQuantity.value")} AS DOUBLE) END AS quantity_value,
       {_extract_text("valueQuantity.unit")} AS quantity_unit, {_extract_text("valueString")} AS value_string
FROM ({CURRENT_RESOURCES}) WHERE resource_type = 'Observation'
"""

IMPORTED_CONDITIONS = f"""
SELECT {_EVENT_IDS}, {_extract_text("onsetDateTime")} AS onset_datetime, {_CODE_COLUMNS}, {_extract_text("code.text")} AS code_text
FROM ({CURRENT_RESOURCES}) WHERE resource_type = 'Condition'
"""

IMPORTED_MEDICATION_REQUESTS = f"""
SELECT {_EVENT_IDS}, {_extract_text("authoredOn")} AS authoredon,
       {_extract_text("medicationCodeableConcept.coding[0].code")} AS medication_code,
       {_extract_text("medicationCodeableConcept.text")} AS medication_text
FROM ({CURRENT_RESOURCES}) WHERE resource_type = 'MedicationRequest'
"""

ORPHAN_COUNTS = f"""
SELECT resource_type, count(*) AS n_resources, count(*) - count(patient_id) AS n_no_patient,
       count(patient_id) - count(id) AS n_unknown_patient
FROM ({PATIENT_LINKS})
LEFT JOIN (SELECT id FROM fhir_patient UNION SELECT id FROM ({IMPORTED_PATIENTS})) ON id = patient_id
GROUP BY resource_type
"""


def _extract_strict_string(path: str) -> str:
    return _string_at("resource_json", f"$.{path}")


# The resources of both senders, with the fields that the study reads as a complete Bronze layer types them.
TYPED_RESOURCES_FROM_BOTH_SOURCES = f"""
WITH links AS (
    SELECT owner_type AS resource_type, list(member) AS members
    FROM fhir_element WHERE list_contains(targets, 'Patient') AND NOT repeats GROUP BY owner_type
)
SELECT resource_type, resource_id AS id, {_extract_strict_string("gender")} AS gender, {_extract_strict_string("birthDate")} AS birthdate,
       {_extract_strict_string("address[0].city")} AS city,
       if('subject' IN members, {_extract_patient_id(_extract_text("subject.reference"))}, NULL) AS patient_id,
       if('patient' IN members, {_extract_patient_id(_extract_text("patient.reference"))}, NULL) AS other_patient_id,
       {_extract_strict_string("code.coding[0].code")} AS code,
       CASE WHEN json_type(resource_json, '$.valueQuantity.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast({_extract_text("valueQuantity.value")} AS DOUBLE) END AS quantity_value,
       'laboratory' IN {_extract_text("category[*].coding[*].code")} AS is_laboratory
FROM ({CURRENT_RESOURCES.replace("fhir_ndjson", "(FROM fhir_ndjson UNION ALL FROM fhir_partner_ndjson)")})
LEFT JOIN links USING (resource_type)
"""
