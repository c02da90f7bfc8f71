"""The results of this package's queries in DuckDB SQL, over an extract's tables. The tests compare the two."""

from vitalstrata.omop.sql import (
    CONDITIONS,
    DRUG_EXPOSURES,
    FLAT_OBSERVATIONS,
    MEASUREMENTS,
    OBSERVATION_PERIODS,
    PEOPLE,
    VISITS,
    first_day_sql,
)

# The pivot's columns: how each is aggregated, and over which LOINC codes.
_PIVOT_AGGREGATIONS = {
    "max_bmi_pct": ("max", ["59576-9"]),
    "max_hba1c": ("max", ["4548-4"]),
    "weight_kg": ("avg", ["29463-7"]),
    "height_cm": ("avg", ["8302-2"]),
    "bmi_ratio": ("avg", ["39156-5"]),
    "bp_diastolic": ("avg", ["8462-4"]),
    "bp_systolic": ("avg", ["8480-6"]),
    "fasting_glucose": ("avg", ["1558-6"]),
}
_POOLED_WEIGHT_AGGREGATION = {"weight_kg": ("avg", ["29463-7", "3141-9"])}
_FEATURE_COLUMNS = ", ".join(
    ["gender_male", "age_years", *list(_PIVOT_AGGREGATIONS)[2:], "n_measurements"]
)


def _pivot(measurements: str, columns: dict) -> str:
    aggregates = ", ".join(
        f"{function}(value_as_number) FILTER (measurement_source_value IN {codes}) AS {name}"
        for name, (function, codes) in columns.items()
    )
    return f"SELECT person_id, {aggregates}, count(*) AS n_measurements FROM ({measurements}) GROUP BY person_id"


def _build_labeled_people_query(
    people: str, measurements: str, columns: dict = _PIVOT_AGGREGATIONS
) -> str:
    return f"""
    SELECT *, 2026 - year_of_birth AS age_years,
           (gender_source_value IS NOT DISTINCT FROM 'male')::BIGINT AS gender_male,
           ((max_bmi_pct >= 95) IS TRUE)::BIGINT AS label_obese,
           ((max_hba1c >= 6.5) IS TRUE)::BIGINT AS label_diabetes,
           ((max_hba1c >= 5.7) IS TRUE)::BIGINT AS label_prediabetes
    FROM ({people}) JOIN ({_pivot(measurements, columns)}) USING (person_id)
    WHERE coalesce(max_bmi_pct, max_hba1c) IS NOT NULL
    """


def _features(members: str) -> str:
    return f"SELECT person_id, {_FEATURE_COLUMNS}, label_obese, label_diabetes, label_prediabetes FROM ({members})"


def _build_child_cohort_query(people: str, measurements: str) -> str:
    return f"SELECT * FROM ({_build_labeled_people_query(people, measurements)}) WHERE age_years BETWEEN 8 AND 18"


def build_features_query(people: str, measurements: str) -> str:
    """SQL for the child risk study's features over any ``person`` and ``measurement`` queries."""
    return _features(_build_child_cohort_query(people, measurements))


_COHORT_MEMBERS = _build_child_cohort_query(PEOPLE, MEASUREMENTS)

MEASUREMENT_PIVOT = _pivot(MEASUREMENTS, _PIVOT_AGGREGATIONS)

COHORT = f"""
SELECT person_id, gender_source_value AS gender, age_years, max_bmi_pct, max_hba1c, n_measurements FROM ({_COHORT_MEMBERS})
"""

FEATURES = _features(_COHORT_MEMBERS)

_LOINC_OBSERVATIONS = f"""
SELECT patient_id AS person_id, code AS measurement_source_value, quantity_value AS value_as_number
FROM ({FLAT_OBSERVATIONS}) WHERE code_system = 'http://loinc.example'
"""

DIRECT_FEATURES = f"""
SELECT * RENAME (n_measurements AS n_obs)
FROM ({_features(_build_labeled_people_query(PEOPLE, _LOINC_OBSERVATIONS, _PIVOT_AGGREGATIONS | _POOLED_WEIGHT_AGGREGATION))})
"""

OBSERVATION_PIVOT = f"""
SELECT * RENAME (n_measurements AS n_obs) FROM ({_pivot(_LOINC_OBSERVATIONS, _PIVOT_AGGREGATIONS | _POOLED_WEIGHT_AGGREGATION)})
"""

_STANDARD_UNIT_MEASUREMENTS = f"""
SELECT person_id, measurement_source_value,
       CASE measurement_source_value || ' ' || unit_source_value
           WHEN '29463-7 [lb_av]' THEN value_as_number * 0.45359237
           WHEN '29463-7 g' THEN value_as_number / 1000
           WHEN '8302-2 m' THEN value_as_number * 100
           WHEN '8302-2 [in_i]' THEN value_as_number * 2.54
           WHEN '1558-6 mmol/L' THEN value_as_number * 18.016
           WHEN '4548-4 mmol/mol' THEN value_as_number * 0.09148 + 2.152
           ELSE value_as_number END AS value_as_number
FROM ({MEASUREMENTS})
"""

STANDARD_UNIT_FEATURES = build_features_query(PEOPLE, _STANDARD_UNIT_MEASUREMENTS)

_BASELINE_MEASUREMENTS = (
    f"SELECT * FROM ({MEASUREMENTS}) WHERE year(measurement_date) < 2024"
)
_FOLLOW_UP_MEASUREMENTS = (
    f"SELECT * FROM ({MEASUREMENTS}) WHERE year(measurement_date) >= 2024"
)

# On the last day of a year, everyone has had that year's birthday.
_PEOPLE_WITH_BASELINE_AGE = f"SELECT *, 2023 - year({first_day_sql('birth_datetime')}) AS age_years FROM ({PEOPLE})"


def _build_incident_label_expr(source: str, cutoff: float) -> str:
    return f"if(known.{source} >= {cutoff}, NULL, ((later.{source} >= {cutoff}) IS TRUE)::BIGINT)"


FORECAST_FEATURES = f"""
SELECT person_id, (gender_source_value IS NOT DISTINCT FROM 'male')::BIGINT AS gender_male, age_years,
       known.* EXCLUDE (person_id, max_bmi_pct, max_hba1c), {_build_incident_label_expr("max_bmi_pct", 95)} AS label_obese,
       {_build_incident_label_expr("max_hba1c", 6.5)} AS label_diabetes, {_build_incident_label_expr("max_hba1c", 5.7)} AS label_prediabetes
FROM ({_PEOPLE_WITH_BASELINE_AGE})
JOIN ({_pivot(_BASELINE_MEASUREMENTS, _PIVOT_AGGREGATIONS)}) AS known USING (person_id)
JOIN ({_pivot(_FOLLOW_UP_MEASUREMENTS, _PIVOT_AGGREGATIONS)}) AS later USING (person_id)
WHERE age_years BETWEEN 8 AND 18 AND coalesce(later.max_bmi_pct, later.max_hba1c) IS NOT NULL
"""

_TEEN_PIVOT_AGGREGATIONS = (
    _PIVOT_AGGREGATIONS
    | _POOLED_WEIGHT_AGGREGATION
    | {"max_glucose": ("max", ["1558-6"])}
)

TEEN_WEIGHT_FEATURES = f"""
SELECT person_id, 2027 - year_of_birth AS age_years, weight_kg, height_cm, n_measurements,
       ((max_bmi_pct >= 85) IS TRUE)::BIGINT AS label_overweight,
       ((max_glucose >= 100) IS TRUE)::BIGINT AS label_high_glucose
FROM ({PEOPLE}) JOIN ({_pivot(MEASUREMENTS, _TEEN_PIVOT_AGGREGATIONS)}) USING (person_id)
WHERE age_years BETWEEN 12 AND 18 AND coalesce(max_bmi_pct, max_glucose) IS NOT NULL
"""

FEATURE_PATH_DIFFERENCES = f"""
SELECT person_id,
       CASE WHEN n_obs IS NULL THEN 'omop_only' WHEN n_measurements IS NULL THEN 'direct_only' ELSE 'both' END
           AS found_in,
       o.weight_kg AS omop_weight_kg, d.weight_kg AS direct_weight_kg, n_measurements, n_obs,
       o.label_obese != d.label_obese OR o.label_diabetes != d.label_diabetes
           OR o.label_prediabetes != d.label_prediabetes AS labels_differ
FROM ({FEATURES}) AS o FULL JOIN ({DIRECT_FEATURES}) AS d USING (person_id)
"""

BLOOD_PRESSURE = f"""
WITH readings AS (
    SELECT patient_id AS person_id, code, quantity_value AS number FROM ({FLAT_OBSERVATIONS})
    UNION ALL
    SELECT patientid, part.code.coding[1].code, part.value.quantity.value
    FROM (SELECT subject.patientid, unnest(component) AS part FROM fhir_observation)
)
SELECT person_id,
       avg(number) FILTER (code = '8480-6') AS bp_systolic, avg(number) FILTER (code = '8462-4') AS bp_diastolic,
       count(*) FILTER (code = '8480-6') AS n_systolic, count(*) FILTER (code = '8462-4') AS n_diastolic
FROM readings WHERE person_id IS NOT NULL AND code IN ('8480-6', '8462-4') AND NOT isnan(number)
GROUP BY person_id
"""

RECORD_SUMMARY = f"""
WITH visits AS ({VISITS}), conditions AS ({CONDITIONS}), drugs AS ({DRUG_EXPOSURES})
SELECT person_id, observation_period_end_date - observation_period_start_date + 1 AS observed_days,
       (SELECT count(*) FROM visits WHERE visits.person_id = cohort.person_id) AS n_visits,
       (SELECT count(*) FROM conditions WHERE conditions.person_id = cohort.person_id) AS n_conditions,
       (SELECT count(DISTINCT condition_source_value) FROM conditions WHERE conditions.person_id = cohort.person_id)
           AS n_condition_codes,
       (SELECT count(*) FROM drugs WHERE drugs.person_id = cohort.person_id) AS n_drug_exposures,
       n_measurements
FROM ({COHORT}) AS cohort LEFT JOIN ({OBSERVATION_PERIODS}) USING (person_id)
"""

CLASS_BALANCE = f"""
SELECT count(*) AS cohort_n, sum(label_obese)::BIGINT AS obese, sum(label_diabetes)::BIGINT AS diabetes,
       sum(label_prediabetes)::BIGINT AS prediabetes
FROM ({FEATURES})
"""

COHORT_SUMMARY = f"""
SELECT cohort_n AS cohort_size, (SELECT round(avg(age_years), 1) FROM ({COHORT})) AS avg_age,
       obese, diabetes AS diabetic, prediabetes AS prediabetic
FROM ({CLASS_BALANCE})
"""

ATTRITION = f"""
WITH measured AS (SELECT * FROM ({PEOPLE}) SEMI JOIN ({MEASUREMENTS}) USING (person_id)),
steps (step_no, step_name, n_remaining) AS (
    SELECT 1::BIGINT, 'patients', count(*) FROM fhir_patient
    UNION ALL SELECT 2, 'measured', count(*) FROM measured
    UNION ALL SELECT 3, 'in_age_range', count(*) FROM measured WHERE year_of_birth BETWEEN 2008 AND 2018
    UNION ALL SELECT 4, 'has_label_source', count(*) FROM ({COHORT})
)
SELECT *, coalesce(lag(n_remaining) OVER (ORDER BY step_no) - n_remaining, 0) AS n_removed FROM steps
"""

PREVALENCE_BY_AGE_AND_GENDER = f"""
SELECT coalesce(age_years::VARCHAR, 'all') AS age_group,
       coalesce(['not_male', 'male'][gender_male + 1], 'all') AS gender_group,
       count(*) AS n_people, avg(label_obese) AS obese_share, avg(label_diabetes) AS diabetes_share,
       avg(label_prediabetes) AS prediabetes_share
FROM ({FEATURES}) GROUP BY CUBE (age_years, gender_male) HAVING n_people > 0
"""

NULL_PROFILE = f"""
SELECT feature, count(*) - count(number) AS n_null, n_null / count(*) AS null_fraction,
       null_fraction > 0.5 AS mostly_null
FROM ({FEATURES}) UNPIVOT INCLUDE NULLS (number FOR feature IN ({_FEATURE_COLUMNS})) GROUP BY feature
"""

STATE_BALANCE = f"""
SELECT number::VARCHAR AS state, count(person_id) AS n_people, n_people / nullif(sum(n_people) OVER (), 0) AS share,
       n_people < 10 AS too_few
FROM range(4) AS states (number) LEFT JOIN ({FEATURES}) ON number = label_obese + 2 * label_diabetes GROUP BY number
"""

# The AUC is taken here from the rank sum of the positives (the Mann-Whitney statistic).
LEAKAGE_SCREEN = f"""
WITH numbers AS (
    SELECT label_obese, label_diabetes, feature, round(number, 6) AS score
    FROM ({_COHORT_MEMBERS}) UNPIVOT INCLUDE NULLS (number FOR feature IN ({_FEATURE_COLUMNS}, max_bmi_pct, max_hba1c))
), ranked AS (
    SELECT label, feature, CASE WHEN score IS NOT NULL THEN actual END AS actual,
           rank() OVER (PARTITION BY label, feature ORDER BY score NULLS LAST)
               + (count(*) OVER (PARTITION BY label, feature, score) - 1) / 2 AS middle_rank
    FROM numbers UNPIVOT (actual FOR label IN (label_obese, label_diabetes))
)
SELECT label, feature, count(*) FILTER (actual = 1) AS n_positive, count(*) FILTER (actual = 0) AS n_negative,
       (sum(middle_rank * actual) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc
FROM ranked GROUP BY label, feature
"""
