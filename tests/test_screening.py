"""Test the screening schedule, weight bands and synthetic panels."""

from collections import defaultdict
from datetime import date
from statistics import fmean

from tests.support import assert_same_rows, make_bronze_df, make_observation, rows
from vitalstrata.omop.tables import MEASUREMENT
from vitalstrata.operators.frames import literal_table
from vitalstrata.screening.bands import generate_synthetic_panels, with_weight_band
from vitalstrata.screening.queries import glycemic_panel_enrichment
from vitalstrata.screening.schedule import (
    ScreeningProgramme,
    attendance,
    scheduled_visits,
)
from vitalstrata.screening.sql import BANDED_SCHEDULE


def make_patients_df(spark, **birth_dates):
    return make_bronze_df(
        spark,
        "Patient",
        [
            {"id": patient_id, "birthdate": dob}
            for patient_id, dob in birth_dates.items()
        ],
    )


def make_measurements_df(spark, records):
    return MEASUREMENT.rows(make_bronze_df(spark, "Observation", records))


def test_schedule_runs_from_eighth_birthday_to_as_of_date(spark):
    patients_df = make_patients_df(
        spark,
        today="2018-03-31",
        tomorrow="2018-04",
        adult="1990",
        unborn="2013-02-29",
        unknown=None,
    )
    ages = rows(scheduled_visits(patients_df, ScreeningProgramme()), "person_id", "age")
    assert sorted(ages) == [*(("adult", age) for age in range(8, 19)), ("today", 8)]


def test_attendance_assigns_each_lab_result_to_one_year_of_age(spark):
    days = ["2024-02-28", "2024-02-29", "2025-02-27", "2025-02-27", "2026-04-01", None]
    labs_df = make_measurements_df(
        spark, [make_observation("leap", "4548-4", 5.0, day) for day in days]
    )
    attendance_df = attendance(
        make_patients_df(spark, leap="2016-02-29"), labs_df, ScreeningProgramme()
    ).drop("person_id")
    assert sorted(rows(attendance_df)) == [
        (8, date(2024, 2, 29), 3, date(2024, 2, 29), "done"),
        (9, date(2025, 2, 28), 0, None, "missed"),
        (10, date(2026, 2, 28), 0, None, "due"),
    ]


def test_weight_band_thresholds_are_inclusive(spark):
    weights = {"a": 70, "b": 69.9, "c": 55, "d": 54.9, "e": None}
    ignored = [
        make_observation("a", "29463-7", 1, "2020"),
        make_observation("e", "29463-7", 99, "2020-01-02"),
    ]
    weights_df = make_measurements_df(
        spark,
        [
            make_observation(patient_id, "29463-7", kg, "2020")
            for patient_id, kg in weights.items()
        ]
        + ignored,
    )
    visits_df = literal_table(
        spark,
        [(patient_id, "2020-01-01") for patient_id in weights],
        "person_id string, day date",
    )
    bands = rows(with_weight_band(visits_df, "day", weights_df), "person_id", "band")
    assert [band for _, band in bands] == ["high", "mid", "mid", "normal", "normal"]


def test_synthetic_panels_depend_on_seed_not_partitioning(spark):
    schedule_df = scheduled_visits(
        make_patients_df(spark, a="2000", b="2001"), ScreeningProgramme()
    )
    empty_df = make_measurements_df(spark, [])
    baseline = rows(generate_synthetic_panels(schedule_df, empty_df, seed=1))
    assert baseline == rows(
        generate_synthetic_panels(schedule_df.repartition(3), empty_df, seed=1)
    )
    assert not set(baseline) & set(
        rows(generate_synthetic_panels(schedule_df, empty_df, seed=2))
    )


def test_synthetic_values_are_uniform_within_band_range(spark, awkward):
    ranges = {
        ("4548-4", "%"): {"high": (6.0, 8.5), "mid": (5.7, 6.4), "normal": (4.5, 5.6)},
        ("1558-6", "mg/dL"): {
            "high": (110, 160),
            "mid": (100, 125),
            "normal": (70, 99),
        },
    }
    panels = glycemic_panel_enrichment(spark, awkward.folder).collect()
    expected_visits = awkward.sql(
        f"SELECT person_id, age, visit_date, band, true FROM ({BANDED_SCHEDULE})"
    ).fetchall()
    actual_visits = [
        (row.person_id, row.age, row.visit_date, row.band, row.is_synthetic)
        for row in panels
    ]
    assert_same_rows(actual_visits, expected_visits * 2)

    normalized_values = defaultdict(list)
    for row in panels:
        low, high = ranges[row.code, row.unit][row.band]
        normalized_values[row.code, row.band].append(
            (row.value_as_number - low) / (high - low)
        )
    for values in normalized_values.values():
        assert 0 <= min(values) and max(values) <= 1
        if len(values) >= 100:
            assert abs(fmean(values) - 0.5) <= 1.3 / len(values) ** 0.5
            assert {int(value * 4) for value in values} == {0, 1, 2, 3}
