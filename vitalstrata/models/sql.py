"""Reference DuckDB SQL over an extract's tables, used to test the queries that do not train a model."""

from vitalstrata.fhir.sql import IMPORTED_OBSERVATIONS, IMPORTED_PATIENTS
from vitalstrata.omop.sql import measurement_sql, person_sql
from vitalstrata.study.sql import FEATURES, build_features_query

_INPUTS = (
    "gender_male",
    "age_years",
    "weight_kg",
    "height_cm",
    "fasting_glucose",
    "n_measurements",
)

CLASS_WEIGHTS = f"""
WITH classes AS (
    SELECT label_obese AS obesity, label_diabetes AS diabetes, label_obese + 2 * label_diabetes AS combined
    FROM ({FEATURES})
)
SELECT model, number::VARCHAR AS class_label, count(*) AS n_class,
       avg(n_class) OVER (PARTITION BY model) / n_class AS weight
FROM classes UNPIVOT (number FOR model IN (obesity, diabetes, combined)) GROUP BY model, number
"""

_CENTERED = ", ".join(
    f"coalesce({name} - avg({name}) OVER (), 0) AS {name}" for name in _INPUTS
)
_SCALED = ", ".join(
    f"coalesce({name} / nullif(stddev_samp({name}) OVER (), 0), 0) AS z_{name}"
    for name in _INPUTS
)

SCALED_INPUTS = f"SELECT person_id, {_SCALED} FROM (SELECT person_id, {_CENTERED} FROM ({FEATURES}))"

NEW_PATIENT_FEATURES = build_features_query(
    person_sql(IMPORTED_PATIENTS), measurement_sql(IMPORTED_OBSERVATIONS)
)
