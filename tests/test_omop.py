"""Test the OMOP mapping, data quality checks and profiling."""

from bisect import bisect_left, bisect_right
from datetime import date

from pyspark.sql.functions import lit

from tests.support import make_bronze_df, make_observation, rows
from vitalstrata.omop.profiles import code_profile, people_per_code, unit_profile
from vitalstrata.omop.quality import check_integrity
from vitalstrata.omop.queries import approx_measurement_quantiles
from vitalstrata.omop.sql import MEASUREMENTS
from vitalstrata.omop.tables import (
    CONDITION,
    DRUG,
    MEASUREMENT,
    VISIT,
    observation_period,
    build_person,
    visit_spans,
)


def make_encounter(patient_id, start, end=None) -> dict:
    return {
        "subject": {"patientid": patient_id},
        "period": {"start": start, "end": end},
    }


def make_measurements_df(spark, records):
    return MEASUREMENT.rows(make_bronze_df(spark, "Observation", records))


def test_measurement_requires_patient_and_numeric_value_but_not_code(spark):
    records = [
        make_observation(None, "c", 1.0),
        make_observation("p", "c", None),
        make_observation("p", "c", "NaN"),
        {**make_observation("p", "c", 2.0), "code": {"coding": []}},
        {
            **make_observation("p", "c", 3.0),
            "code": {"coding": [{"code": "first"}, {"code": "second"}]},
        },
        {},
    ]
    assert rows(
        make_measurements_df(spark, records),
        "measurement_source_value",
        "value_as_number",
    ) == [
        (None, 2.0),
        ("first", 3.0),
    ]


def test_drug_name_uses_text_instead_of_display(spark):
    drug = {
        "codeableconcept": {
            "coding": [{"code": "rx", "display": "not this"}],
            "text": "this",
        }
    }
    requests_df = make_bronze_df(
        spark,
        "MedicationRequest",
        [{"subject": {"patientid": "p"}, "medication": drug}],
    )
    assert rows(DRUG.numbered(requests_df)) == [
        (1, "p", None, 0, "rx", "this", "row-0")
    ]


def test_observation_period_spans_all_visits_and_allows_null_dates(spark):
    records = [
        make_encounter("a", "2020", "2020-03"),
        make_encounter("a", "2024-05-06"),
        make_encounter("a", "bad"),
        make_encounter("b", None),
    ]
    periods_df = observation_period(
        VISIT.rows(make_bronze_df(spark, "Encounter", records))
    ).drop("observation_period_id")
    assert rows(periods_df) == [
        ("a", date(2020, 1, 1), date(2024, 5, 6), 44814724),
        ("b", None, None, 44814724),
    ]


def test_integrity_checks_are_independent_and_include_empty_tables(spark):
    person_df = build_person(make_bronze_df(spark, "Patient", [{"id": "a"}]))
    visits_df = VISIT.rows(
        make_bronze_df(spark, "Encounter", [make_encounter("a", "2020", "2021")])
    )
    events = [
        ("a", "2020"),
        ("a", "2021"),
        ("a", "2021-01-02"),
        ("a", None),
        ("a", None),
        ("stranger", "2020"),
    ]
    tables = {
        MEASUREMENT: make_measurements_df(
            spark,
            [
                make_observation(patient_id, None, 1.0, day)
                for patient_id, day in events
            ],
        ),
        CONDITION: CONDITION.rows(make_bronze_df(spark, "Condition", [])),
    }
    counts = rows(check_integrity(tables, person_df, visit_spans(visits_df)))
    assert counts == [("condition_occurrence", 0, 0, 0, 0), ("measurement", 6, 1, 2, 1)]


def test_code_profile_counts_rows_with_missing_values_and_rounds_half_up(spark):
    records = [
        make_observation(None, "4548-4", value) for value in (5.0, 5.5, "NaN")
    ] + [make_observation("p", "8302-2", None)]
    profile = code_profile(make_bronze_df(spark, "Observation", records)).collect()
    assert list(map(tuple, profile)) == [("4548-4", 3, 5.3), ("8302-2", 1, None)]


def test_main_unit_ties_break_lexicographically(spark):
    units = ["mg/dl", "mg/dl", "mg/dL", "mg/dL", None]
    profile_df = unit_profile(
        make_measurements_df(
            spark, [make_observation("p", "c", 1.0, unit=unit) for unit in units]
        )
    )
    assert rows(profile_df, "unit", "is_main_unit") == [
        ("", False),
        ("mg/dL", True),
        ("mg/dl", False),
    ]


def test_approx_quantile_rank_error_is_within_one_percent(spark, awkward):
    statement = f"SELECT measurement_source_value, list_sort(list(value_as_number)) FROM ({MEASUREMENTS}) GROUP BY 1"
    values_by_code = {
        code: values
        for code, values in awkward.sql(statement).fetchall()
        if code is not None
    }
    estimates = approx_measurement_quantiles(spark, awkward.folder).collect()
    assert {row.code: row.n for row in estimates} == {
        code: len(values) for code, values in values_by_code.items()
    }
    for code, row_count, *quantiles in estimates:
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert (
                bisect_left(values_by_code[code], estimate)
                <= (probability + 0.01) * row_count
            )
            assert (
                bisect_right(values_by_code[code], estimate)
                >= (probability - 0.01) * row_count
            )


def test_approx_person_count_is_within_tolerance_and_ignores_duplicates(spark):
    df = spark.range(150_000, numPartitions=1).selectExpr(
        "string(id) AS person_id", "'c' AS drug_source_value"
    )
    (estimate,) = people_per_code({DRUG: df}).collect()
    (with_duplicates,) = people_per_code({DRUG: df.union(df).repartition(5)}).collect()
    assert (
        abs(estimate.approx_people - 150_000) < 4500
        and with_duplicates.approx_people == estimate.approx_people
    )
    assert (
        people_per_code({DRUG: df.withColumn("person_id", lit(""))})
        .first()
        .approx_people
        == 1
    )
