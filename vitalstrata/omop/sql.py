"""Reference DuckDB SQL over an extract's tables. Tests compare its results with this package's queries.

Row ids may be assigned in any order, so the event tables use ``source_id`` instead.
"""

from vitalstrata.fhir.sql import IMPORTED_OBSERVATIONS


def first_day_sql(expr: str) -> str:
    """Return SQL that parses a full or partial date, defaulting a missing month or day to 1."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}(-\d\d){{0,2}}')
        THEN try_cast(left({expr} || '-01-01', 10) AS DATE) END"""


def event_day_sql(expr: str) -> str:
    """Return SQL that converts a FHIR dateTime to a UTC date."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast({expr} AS TIMESTAMPTZ)))::DATE ELSE {first_day_sql(expr)} END"""


def person_sql(patients_query: str) -> str:
    """Return SQL that builds the ``person`` table from a query with ``id``, ``gender`` and ``birthdate``."""
    return f"""
    SELECT id AS person_id,
           try_cast(birthdate[1:4] AS BIGINT) AS year_of_birth, try_cast(birthdate[6:7] AS BIGINT) AS month_of_birth,
           birthdate AS birth_datetime,
           coalesce(MAP {{'male': 8507, 'female': 8532}}[gender], 0)::BIGINT AS gender_concept_id,
           gender AS gender_source_value, 0::BIGINT AS race_concept_id, 0::BIGINT AS ethnicity_concept_id
    FROM ({patients_query})
    """


def measurement_sql(observations_query: str) -> str:
    """Return SQL that builds the ``measurement`` table from a query with the ``FLAT_OBSERVATIONS`` schema."""
    return f"""
    SELECT id AS source_id, patient_id AS person_id, {event_day_sql("effective_datetime")} AS measurement_date,
           0::BIGINT AS measurement_concept_id, code AS measurement_source_value,
           code_display AS measurement_source_name, quantity_value AS value_as_number,
           quantity_unit AS unit_source_value
    FROM ({observations_query}) WHERE patient_id IS NOT NULL AND quantity_value IS NOT NULL
    """


FLAT_OBSERVATIONS = """
SELECT id, subject.patientid AS patient_id, effective.datetime AS effective_datetime,
       o.code.coding[1].system AS code_system, o.code.coding[1].code AS code, o.code.coding[1].display AS code_display,
       nullif(o.value.quantity.value, 'nan'::DOUBLE) AS quantity_value, o.value.quantity.unit AS quantity_unit
FROM fhir_observation AS o
"""

PEOPLE = person_sql("SELECT * FROM fhir_patient")

MEASUREMENTS = measurement_sql(FLAT_OBSERVATIONS)

MERGED_MEASUREMENTS = measurement_sql(f"""
WITH imported AS ({IMPORTED_OBSERVATIONS})
SELECT * FROM imported
UNION ALL BY NAME
SELECT * FROM ({FLAT_OBSERVATIONS}) ANTI JOIN imported USING (id)
""")

VISITS = f"""
SELECT id AS source_id, subject.patientid AS person_id,
       {event_day_sql("period['start']")} AS visit_start_date, {event_day_sql("period['end']")} AS visit_end_date,
       9202::BIGINT AS visit_concept_id, class['code'] AS visit_source_value
FROM fhir_encounter WHERE person_id IS NOT NULL
"""

CONDITIONS = f"""
SELECT id AS source_id, subject.patientid AS person_id, {event_day_sql("onset.datetime")} AS condition_start_date,
       0::BIGINT AS condition_concept_id, code.coding[1].code AS condition_source_value,
       code.coding[1].display AS condition_source_name
FROM fhir_condition WHERE person_id IS NOT NULL
"""

DRUG_EXPOSURES = f"""
SELECT id AS source_id, subject.patientid AS person_id, {event_day_sql("authoredon")} AS drug_exposure_start_date,
       0::BIGINT AS drug_concept_id, medication.codeableconcept.coding[1].code AS drug_source_value,
       medication.codeableconcept.text AS drug_source_name
FROM fhir_medication_request WHERE person_id IS NOT NULL
"""

OBSERVATION_PERIODS = f"""
SELECT person_id, min(visit_start_date) AS observation_period_start_date,
       max(ifnull(visit_end_date, visit_start_date)) AS observation_period_end_date,
       44814724::BIGINT AS period_type_concept_id
FROM ({VISITS}) GROUP BY person_id
"""

_EVENTS = f"""
SELECT 'visit_occurrence' AS table_name, NULL AS vocabulary, source_id, person_id, visit_start_date AS event_day,
       visit_source_value AS source_value, to_json([visit_end_date]) AS details FROM ({VISITS})
UNION ALL
SELECT 'measurement', 'LOINC', source_id, person_id, measurement_date, measurement_source_value,
       json_array(measurement_source_name, value_as_number, unit_source_value) FROM ({MEASUREMENTS})
UNION ALL
SELECT 'condition_occurrence', 'SNOMED', source_id, person_id, condition_start_date, condition_source_value,
       json_array(condition_source_name) FROM ({CONDITIONS})
UNION ALL
SELECT 'drug_exposure', 'RxNorm', source_id, person_id, drug_exposure_start_date, drug_source_value,
       json_array(drug_source_name) FROM ({DRUG_EXPOSURES})
"""

_MAPPED_EVENTS = f"""
SELECT table_name, source_id, person_id, source_value, count(concept_id) > 0 AS is_listed,
       coalesce(min(concept_id) FILTER (standard_concept = 'S'), 0) AS concept_id
FROM ({_EVENTS}) LEFT JOIN omop_concept ON vocabulary = vocabulary_id AND source_value = concept_code
WHERE vocabulary IS NOT NULL
GROUP BY table_name, source_id, person_id, source_value
"""

EVENT_CONCEPTS = f"SELECT * EXCLUDE (is_listed) FROM ({_MAPPED_EVENTS})"

UNMAPPED_CODES = f"""
SELECT table_name, source_value, if(is_listed, 'not_standard', 'unknown_code') AS reason,
       count(*) AS n_rows, count(DISTINCT person_id) AS n_people
FROM ({_MAPPED_EVENTS}) WHERE concept_id = 0 AND source_value IS NOT NULL GROUP BY ALL
"""

LOAD_RECONCILIATION = f"""
WITH bronze AS (
    SELECT 'visit_occurrence' AS table_name, id AS source_id, subject.patientid AS patient_id FROM fhir_encounter
    UNION ALL SELECT 'measurement', id, subject.patientid FROM fhir_observation
    UNION ALL SELECT 'condition_occurrence', id, subject.patientid FROM fhir_condition
    UNION ALL SELECT 'drug_exposure', id, subject.patientid FROM fhir_medication_request
)
SELECT table_name, count(*) AS n_bronze, count(*) - count(patient_id) AS n_no_patient,
       count(patient_id) - count(person_id) AS n_no_value, count(person_id) AS n_loaded,
       count(person_id) - count(event_day) AS n_undated, count(person_id) - count(source_value) AS n_uncoded
FROM bronze LEFT JOIN ({_EVENTS}) USING (table_name, source_id) GROUP BY table_name
"""

INTEGRITY_COUNTS = f"""
SELECT table_name, count(*) AS n_rows, count(*) - count(fhir_patient.id) AS n_unknown_person,
       count(event_day) - count(*) FILTER (
           event_day BETWEEN observation_period_start_date AND observation_period_end_date) AS n_outside_period,
       count(*) - count(DISTINCT (person_id, event_day, source_value, details)) AS n_repeats
FROM ({_EVENTS})
LEFT JOIN ({OBSERVATION_PERIODS}) USING (person_id)
LEFT JOIN fhir_patient ON fhir_patient.id = person_id
GROUP BY table_name
"""

KEY_CODE_OBSERVATIONS = f"""
SELECT * FROM ({FLAT_OBSERVATIONS}) WHERE code IN ('4548-4', '1558-6', '59576-9', '29463-7', '8302-2')
"""

KEY_CODE_PROFILE = f"""
SELECT code AS loinc, count(*) AS n, round(avg(quantity_value), 1) AS avg_val
FROM ({KEY_CODE_OBSERVATIONS}) GROUP BY code ORDER BY n DESC, loinc
"""

UNIT_PROFILE = f"""
SELECT measurement_source_value AS code, coalesce(unit_source_value, '') AS unit,
       count(*) AS n, count(DISTINCT person_id) AS n_people, min(value_as_number) AS min_value,
       avg(value_as_number) AS mean_value, max(value_as_number) AS max_value,
       row_number() OVER (PARTITION BY code ORDER BY n DESC, unit) = 1 AS is_main_unit
FROM ({MEASUREMENTS}) WHERE code IS NOT NULL GROUP BY code, unit
"""

EXACT_PEOPLE_PER_CODE = f"""
SELECT table_name, source_value, count(*) AS n_rows, count(DISTINCT person_id) AS approx_people
FROM ({_EVENTS}) WHERE vocabulary IS NOT NULL AND source_value IS NOT NULL GROUP BY ALL
"""
