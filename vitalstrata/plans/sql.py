"""The results of the batch jobs in DuckDB SQL, over an extract's tables. The tests compare the two."""

from vitalstrata.fhir import sql as fhir
from vitalstrata.omop import sql as omop
from vitalstrata.study import sql as study

OMOP_TABLE_COUNTS = f"""
SELECT * FROM (VALUES
    ('person', (SELECT count(*) FROM fhir_patient)),
    ('visit_occurrence', (SELECT count(*) FROM ({omop.VISITS}))),
    ('measurement', (SELECT count(*) FROM ({omop.MEASUREMENTS}))),
    ('condition_occurrence', (SELECT count(*) FROM ({omop.CONDITIONS}))),
    ('drug_exposure', (SELECT count(*) FROM ({omop.DRUG_EXPOSURES})))
) AS sizes (t, n) ORDER BY n DESC, t
"""

REFRESHED_TABLE_SIZES = f"""
SELECT 'omop' AS layer, t AS table_name, n AS row_count FROM ({OMOP_TABLE_COUNTS})
UNION ALL SELECT 'omop', 'observation_period', count(*) FROM ({omop.OBSERVATION_PERIODS})
UNION ALL SELECT 'curated', '_meas_pivot', count(*) FROM ({study.MEASUREMENT_PIVOT})
UNION ALL SELECT 'curated', 'cohort', count(*) FROM ({study.COHORT})
UNION ALL SELECT 'curated', 'features', count(*) FROM ({study.FEATURES})
UNION ALL SELECT 'models', 'predictions', count(*) FROM ({study.FEATURES})
"""

FEATURES_PREDICTED_ONCE = (
    f"SELECT *, 1::BIGINT AS n_predictions FROM ({study.FEATURES})"
)

_BRONZE_RESOURCES = """
SELECT 'Patient' AS resource_type, id AS resource_id, NULL AS subject, birthdate AS time_text,
       NULL AS first_code, NULL AS quantity_value FROM fhir_patient
UNION ALL SELECT 'Encounter', id, subject, period['start'], NULL, NULL FROM fhir_encounter
UNION ALL SELECT 'Observation', id, subject, effective.datetime, code.coding[1].code, value.quantity.value
    FROM fhir_observation
UNION ALL SELECT 'Condition', id, subject, onset.datetime, code.coding[1].code, NULL FROM fhir_condition
UNION ALL SELECT 'MedicationRequest', id, subject, authoredon, medication.codeableconcept.coding[1].code, NULL
    FROM fhir_medication_request
"""

EXPORTED_LINE_FIELDS = f"""
SELECT resource_type, resource_id,
       coalesce('Patient/' || subject.patientid, 'Group/' || subject.groupid) AS subject_reference,
       time_text, first_code, CASE WHEN isfinite(quantity_value) THEN quantity_value END AS quantity_value
FROM ({_BRONZE_RESOURCES})
"""

MERGED_BRONZE = f"""
WITH imported (resource_type, resource_id, patient_id, time_text, quantity_value) AS (
    SELECT 'Patient', id, NULL, birthdate, NULL FROM ({fhir.IMPORTED_PATIENTS})
    UNION ALL SELECT 'Encounter', id, patient_id, period_start, NULL FROM ({fhir.IMPORTED_ENCOUNTERS})
    UNION ALL SELECT 'Observation', id, patient_id, effective_datetime, quantity_value
        FROM ({fhir.IMPORTED_OBSERVATIONS})
    UNION ALL SELECT 'Condition', id, patient_id, onset_datetime, NULL FROM ({fhir.IMPORTED_CONDITIONS})
    UNION ALL SELECT 'MedicationRequest', id, patient_id, authoredon, NULL FROM ({fhir.IMPORTED_MEDICATION_REQUESTS})
), existing AS ({_BRONZE_RESOURCES})
SELECT resource_type, resource_id, if(existing.resource_id IS NULL, 'inserted', 'replaced') AS outcome, batch_no,
       patient_id, imported.time_text, imported.quantity_value
FROM imported
JOIN ({fhir.CURRENT_RESOURCES}) USING (resource_type, resource_id)
LEFT JOIN existing USING (resource_type, resource_id)
UNION ALL
SELECT resource_type, resource_id, 'kept', NULL, subject.patientid, time_text, quantity_value
FROM existing ANTI JOIN imported USING (resource_type, resource_id)
"""

_MERGED_PATIENTS = f"""
WITH imported AS ({fhir.IMPORTED_PATIENTS})
SELECT * FROM imported UNION ALL SELECT id, gender, birthdate FROM fhir_patient ANTI JOIN imported USING (id)
"""

FEATURES_AFTER_IMPORT = study.build_features_query(
    omop.person_sql(_MERGED_PATIENTS), omop.MERGED_MEASUREMENTS
)

LARGEST_BRONZE_TABLES = f"""
SELECT resource_type AS table_id, count(*) AS row_count
FROM ({fhir.CURRENT_RESOURCES}) GROUP BY resource_type ORDER BY row_count DESC, table_id LIMIT 15
"""

_TYPED_PEOPLE = omop.person_sql("FROM typed WHERE resource_type = 'Patient'")
_TYPED_MEASUREMENTS = """
SELECT patient_id AS person_id, code AS measurement_source_value, quantity_value AS value_as_number
FROM typed WHERE resource_type = 'Observation' AND quantity_value IS NOT NULL
"""

FEATURES_WITH_CONTEXT = f"""
WITH typed AS MATERIALIZED ({fhir.TYPED_RESOURCES_FROM_BOTH_SOURCES}), counts AS (
    SELECT person_id, count(*) FILTER (resource_type = 'Observation' AND is_laboratory) AS n_laboratory,
           count(*) AS n_resources
    FROM (SELECT *, unnest(list_distinct([patient_id, other_patient_id])) AS person_id FROM typed) GROUP BY person_id
)
SELECT features.* EXCLUDE (bmi_ratio, bp_diastolic, bp_systolic), city, n_laboratory, n_resources
FROM ({study.build_features_query(_TYPED_PEOPLE, _TYPED_MEASUREMENTS)}) AS features
JOIN counts USING (person_id)
JOIN typed ON resource_type = 'Patient' AND id = person_id
"""

# The rows of five OMOP tables in one shape, before the delivery and as it states them. ``details`` has the rest.
_STORED_ROWS = f"""
SELECT 'person' AS table_name, person_id AS source_id, person_id, year_of_birth, NULL::DATE AS start_date,
       NULL::DATE AS end_date, gender_source_value AS source_value, NULL::DOUBLE AS value_as_number,
       [birth_datetime] AS details FROM ({omop.PEOPLE})
UNION ALL SELECT 'visit_occurrence', source_id, person_id, NULL, visit_start_date, visit_end_date,
       visit_source_value, NULL, [] FROM ({omop.VISITS})
UNION ALL SELECT 'condition_occurrence', source_id, person_id, NULL, condition_start_date, NULL,
       condition_source_value, NULL, [condition_source_name] FROM ({omop.CONDITIONS})
UNION ALL SELECT 'measurement', source_id, person_id, NULL, measurement_date, NULL, measurement_source_value,
       value_as_number, [measurement_source_name, unit_source_value] FROM ({omop.MEASUREMENTS})
UNION ALL SELECT 'drug_exposure', source_id, person_id, NULL, drug_exposure_start_date, NULL, drug_source_value,
       NULL, [drug_source_name] FROM ({omop.DRUG_EXPOSURES})
"""
_DELIVERED_ROWS = f"""
FROM stored WHERE false
UNION ALL SELECT 'person', person_id, person_id, year_of_birth, NULL, NULL, gender_source_value, NULL,
       [birth_datetime] FROM ({omop.person_sql(fhir.IMPORTED_PATIENTS)})
UNION ALL SELECT 'visit_occurrence', id, patient_id, NULL, {omop.event_day_sql("period_start")},
       {omop.event_day_sql("period_end")}, class_code, NULL, [] FROM ({fhir.IMPORTED_ENCOUNTERS})
UNION ALL SELECT 'condition_occurrence', id, patient_id, NULL, {omop.event_day_sql("onset_datetime")}, NULL, code, NULL,
       [code_display] FROM ({fhir.IMPORTED_CONDITIONS})
UNION ALL SELECT 'measurement', id, if(quantity_value IS NULL, NULL, patient_id), NULL,
       {omop.event_day_sql("effective_datetime")}, NULL, code, quantity_value, [code_display, quantity_unit]
       FROM ({fhir.IMPORTED_OBSERVATIONS})
UNION ALL SELECT 'drug_exposure', id, patient_id, NULL, {omop.event_day_sql("authoredon")}, NULL, medication_code, NULL,
       [medication_text] FROM ({fhir.IMPORTED_MEDICATION_REQUESTS})
"""


def _with_periods(rows: str) -> str:
    return f"""
    FROM {rows} UNION ALL
    SELECT 'observation_period', person_id, person_id, NULL, min(start_date), max(ifnull(end_date, start_date)),
           NULL, NULL, []
    FROM {rows} WHERE table_name = 'visit_occurrence' GROUP BY person_id
    """


OMOP_ROWS_AFTER_IMPORT = f"""
WITH stored AS ({_STORED_ROWS}), delivered AS ({_DELIVERED_ROWS}), merged AS (
    FROM delivered WHERE person_id IS NOT NULL UNION ALL FROM stored ANTI JOIN delivered USING (table_name, source_id)
), earlier AS ({_with_periods("stored")}), later AS ({_with_periods("merged")})
SELECT table_name, source_id,
       CASE WHEN earlier.person_id IS NULL THEN 'inserted' WHEN earlier IS DISTINCT FROM later THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       later.* EXCLUDE (table_name, source_id, details)
FROM later LEFT JOIN earlier USING (table_name, source_id)
"""
