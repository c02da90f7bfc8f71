"""The results of this package's queries in DuckDB SQL, over an extract's tables. The tests compare the two."""

from vitalstrata.omop.sql import MEASUREMENTS, VISITS, first_day_sql


def _weight_band_sql(events: str, day: str) -> str:
    return f"""
    WITH weights AS (
        SELECT person_id, measurement_date AS weight_date, max(value_as_number) AS weight_kg
        FROM ({MEASUREMENTS}) WHERE measurement_source_value = '29463-7' AND weight_date IS NOT NULL GROUP BY ALL
    )
    SELECT events.*, weight_date, weight_kg,
           CASE WHEN weight_kg >= 70 THEN 'high' WHEN weight_kg >= 55 THEN 'mid' ELSE 'normal' END AS band
    FROM ({events}) AS events ASOF LEFT JOIN weights ON events.person_id = weights.person_id AND {day} >= weight_date
    """


_YEARS_OF_LIFE = f"""
SELECT person_id, age, (born + to_years(age::INTEGER))::DATE AS visit_date,
       (born + to_years(age::INTEGER + 1))::DATE AS next_birthday
FROM (SELECT id AS person_id, {first_day_sql("birthdate")} AS born, unnest(range(8, 19)) AS age FROM fhir_patient)
WHERE visit_date <= DATE '2026-03-31'
"""

SCHEDULE = f"""
SELECT person_id, age, visit_date, 'ambulatory' AS encounter_class, '162673000' AS encounter_code
FROM ({_YEARS_OF_LIFE})
"""

BANDED_SCHEDULE = _weight_band_sql(
    f"SELECT person_id, age, visit_date FROM ({_YEARS_OF_LIFE})", "visit_date"
)

BANDED_VISITS = _weight_band_sql(
    f"SELECT source_id AS encounter_id, person_id, visit_start_date FROM ({VISITS})",
    "visit_start_date",
)

BAND_CONFORMANCE = f"""
WITH expected (band, measurement_source_value, low, high) AS (
    VALUES ('high', '4548-4', 6.0, 8.5), ('mid', '4548-4', 5.7, 6.4), ('normal', '4548-4', 4.5, 5.6),
           ('high', '1558-6', 110, 160), ('mid', '1558-6', 100, 125), ('normal', '1558-6', 70, 99)
)
SELECT band, measurement_source_value AS code, count(*) FILTER (value_as_number < low) AS n_below,
       count(*) FILTER (value_as_number BETWEEN low AND high) AS n_within,
       count(*) FILTER (value_as_number > high) AS n_above, avg(value_as_number) AS mean_value
FROM ({_weight_band_sql(MEASUREMENTS, "measurement_date")}) JOIN expected USING (band, measurement_source_value) GROUP BY ALL
"""

ATTENDANCE = f"""
WITH tests AS (
    SELECT person_id, measurement_date AS tested FROM ({MEASUREMENTS})
    WHERE measurement_source_value = '4548-4' AND tested <= DATE '2026-03-31'
)
SELECT life.person_id, age, visit_date, count(tested) AS n_tests, min(tested) AS first_test_date,
       CASE WHEN n_tests > 0 THEN 'done' WHEN next_birthday <= DATE '2026-03-31' THEN 'missed' ELSE 'due' END AS status
FROM ({_YEARS_OF_LIFE}) AS life
LEFT JOIN tests ON life.person_id = tests.person_id AND tested >= visit_date AND tested < next_birthday
GROUP BY life.person_id, age, visit_date, next_birthday
"""
