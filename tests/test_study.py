"""Tests for cohort criteria, study configuration and cohort reports, using eight synthetic pediatric patients."""

import json
from dataclasses import asdict, replace

import pytest

from tests.support import make_bronze_df, make_observation, rows
from vitalstrata.omop.tables import MEASUREMENT, build_person
from vitalstrata.study import reports
from vitalstrata.study.features import (
    blood_pressure,
    direct_features,
    feature_table,
    members_from_bronze,
    pivot_measurements,
)
from vitalstrata.study.spec import CHILD_RISK_STUDY as STUDY
from vitalstrata.study.spec import DIRECT_RISK_STUDY, Study, LabelThreshold

CHILDREN = {
    "at_cutoffs": (
        "male",
        "2008-12-31",
        [
            ("59576-9", 95),
            ("4548-4", 6.5),
            ("4548-4", 5),
            ("29463-7", 70),
            ("29463-7", 80),
        ],
    ),
    "both_weights": (
        "female",
        "2018-01-01",
        [("59576-9", 94.9), ("4548-4", 5.7), ("29463-7", 30), ("3141-9", 40)],
    ),
    "valueless": (
        None,
        "2012",
        [("59576-9", 99), ("85354-9", None), ("4548-4", "NaN")],
    ),
    "too_old": ("other", "2007-12-31", [("4548-4", 7)]),
    "too_young": ("male", "2019-01-01", [("4548-4", 5.6)]),
    "untested": ("female", "2014-05-05", [("29463-7", 45)]),
    "local_code": ("Male", "2013-03-03", []),
    "no_birth_date": ("female", None, [("4548-4", 6)]),
}
LABELS = list(STUDY.labels)


@pytest.fixture(scope="module")
def bronze(spark):
    patients = [
        {"id": name, "gender": gender, "birthdate": dob}
        for name, (gender, dob, _) in CHILDREN.items()
    ]
    observations = [
        make_observation(name, *result)
        for name, (_, _, results) in CHILDREN.items()
        for result in results
    ]
    edge_cases = [
        make_observation("local_code", "4548-4", 8, system="urn:local"),
        make_observation("stranger", "4548-4", 8),
    ]
    return make_bronze_df(spark, "Patient", patients), make_bronze_df(
        spark, "Observation", observations + edge_cases
    )


def collect_by_person(features_df, count_column: str) -> dict:
    columns = [
        "person_id",
        "gender_male",
        "age_years",
        "weight_kg",
        count_column,
        *LABELS,
    ]
    return {row[0]: row[1:] for row in rows(features_df, *columns)}


def test_builds_features_via_omop(bronze):
    assert collect_by_person(
        feature_table(members_from_bronze(*bronze, STUDY), STUDY), "n_measurements"
    ) == {
        "at_cutoffs": (1, 18, 75.0, 5, 1, 1, 1),
        "both_weights": (0, 8, 30.0, 4, 0, 0, 1),
        "valueless": (0, 14, None, 1, 1, 0, 0),
        "local_code": (0, 13, None, 1, 0, 1, 1),
    }


def test_builds_features_directly_from_bronze(bronze):
    assert collect_by_person(direct_features(*bronze, DIRECT_RISK_STUDY), "n_obs") == {
        "at_cutoffs": (1, 18, 75.0, 5, 1, 1, 1),
        "both_weights": (0, 8, 35.0, 4, 0, 0, 1),
        "valueless": (0, 14, None, 3, 1, 0, 0),
        "too_old": (0, 19, None, 1, 0, 1, 1),
        "too_young": (1, 7, None, 1, 0, 0, 0),
        "no_birth_date": (0, None, None, 1, 0, 0, 1),
    }


def test_summary_and_attrition(bronze):
    features_df = feature_table(members_from_bronze(*bronze, STUDY), STUDY)
    assert rows(reports.summarize_cohort(features_df, STUDY)) == [(4, 13.3, 2, 2, 3)]
    attrition_df = reports.attrition(
        build_person(bronze[0]),
        pivot_measurements(MEASUREMENT.rows(bronze[1]), STUDY),
        STUDY,
    )
    assert rows(attrition_df.drop("step_name")) == [
        (1, 8, 0),
        (2, 8, 0),
        (3, 5, 3),
        (4, 4, 1),
    ]


def test_reports_handle_empty_cohort(bronze):
    cohort_df = members_from_bronze(*bronze, replace(STUDY, year=1900))
    features_df = feature_table(cohort_df, STUDY)
    assert rows(reports.class_balance(features_df, STUDY)) == [(0, None, None, None)]
    assert rows(reports.summarize_cohort(features_df, STUDY)) == [
        (0, None, None, None, None)
    ]
    assert rows(reports.prevalence_by_age_and_gender(features_df, STUDY)) == []
    assert (
        rows(reports.null_profile(features_df, STUDY).drop("feature"))
        == [(0, None, False)] * 9
    )
    assert rows(reports.state_balance(features_df, STUDY)) == [
        (state, 0, None, True) for state in "0123"
    ]
    assert (
        rows(reports.leakage_screen(cohort_df, STUDY).drop("label", "feature"))
        == [(0, 0, None)] * 22
    )


def test_blood_pressure_includes_top_level_and_component_values(spark):
    components = [
        make_observation(None, "8462-4", 60),
        None,
        make_observation(None, "8480-6", "NaN"),
        make_observation(None, "8480-6", 90),
    ]
    panel = {**make_observation("a", "8480-6", 100), "component": components}
    records = [panel, make_observation("b", "8462-4", 70), {"component": components}]
    assert rows(blood_pressure(make_bronze_df(spark, "Observation", records))) == [
        ("a", 95.0, 60.0, 2, 1),
        ("b", None, 70.0, 0, 1),
    ]


def test_study_config_json_round_trip():
    loaded = Study.from_json(json.dumps(asdict(STUDY)))
    assert replace(loaded, inputs=tuple(loaded.inputs)) == STUDY


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"inputs": ["label_obese"]}, "can't be model inputs: label_obese"),
        ({"inputs": ["max_hba1c"]}, "can't be model inputs: max_hba1c"),
        (
            {"variables": {"sugar": ["4548-4"]}, "inputs": ["sugar"]},
            "can't be model inputs: sugar",
        ),
        ({"inputs": ["shoe_size"]}, "unknown model inputs"),
        (
            {"labels": {"label_obese": LabelThreshold("max_waist", 1)}},
            "unknown label sources",
        ),
        ({"outcomes": {"asthma": "label_asthma"}}, "unknown labels"),
        ({"min_age": 19}, "is empty"),
    ],
)
def test_rejects_invalid_study_config(changes, message):
    with pytest.raises(ValueError, match=message):
        replace(STUDY, **changes)
