"""End-to-end query tests on small synthetic datasets with hand-calculated expected results."""

import pytest

from tests.support import make_observation, make_resource_json, rows, write_extract
from vitalstrata.fhir.queries import orphan_resource_counts
from vitalstrata.omop.queries import omop_load_reconciliation
from vitalstrata.plans.queries import glycemic_band_tuning
from vitalstrata.screening.queries import glycemic_band_conformance
from vitalstrata.sources.extract import EXTRACT_LOINC_SYSTEM
from vitalstrata.study import queries as study

WEIGHT = "29463-7"
HEIGHT = "8302-2"
PERCENTILE = "59576-9"
HBA1C = "4548-4"
GLUCOSE = "1558-6"


def make_patients(**birth_dates) -> list[dict]:
    return [
        {"id": patient_id, "birthdate": birth_date}
        for patient_id, birth_date in birth_dates.items()
    ]


def make_patient_event(patient_id: str | None, **fields) -> dict:
    return {"subject": {"patientid": patient_id}, **fields}


def test_forecast_features_are_computed_as_of_index_date(spark, tmp_path):
    birth_dates = {
        "just_eight": "2015-12-31",
        "seven": "2016-01-01",
        "eighteen": "2005-01-01",
        "nineteen": "2004-12-31",
    }
    observations = [
        make_observation(name, *args)
        for name in birth_dates
        for args in [(WEIGHT, 40, "2022"), (HBA1C, 5, "2025")]
    ]
    birth_dates |= dict.fromkeys(
        ["no_history", "never_again", "existing", "on_the_day"], "2012-06-01"
    )
    observations += [
        make_observation("no_history", HBA1C, 7, "2024"),
        make_observation("no_history", WEIGHT, 50, None),
    ]
    observations += [make_observation("never_again", HBA1C, 5, "2023")]
    observations += [
        make_observation("existing", *args)
        for args in [(PERCENTILE, 95, "2023"), (HBA1C, 5.7, "2023")]
    ]
    observations += [
        make_observation("existing", *args)
        for args in [(PERCENTILE, 99, "2024"), (HBA1C, 6.5, "2024")]
    ]
    observations += [make_observation("on_the_day", WEIGHT, 30, "2023-12-31T23:59:59Z")]
    observations += [
        make_observation("on_the_day", *args, "2024-01-01")
        for args in [(WEIGHT, 90), (PERCENTILE, 96)]
    ]
    extract = write_extract(
        spark, tmp_path, Patient=make_patients(**birth_dates), Observation=observations
    )
    features_df = study.forecast_features(spark, extract)
    assert rows(
        features_df, "person_id", "age_years", "weight_kg", *features_df.columns[-4:]
    ) == [
        ("eighteen", 18, 40.0, 1, 0, 0, 0),
        ("existing", 11, None, 2, None, 1, None),
        ("just_eight", 8, 40.0, 1, 0, 0, 0),
        ("on_the_day", 11, 30.0, 1, 1, 0, 0),
    ]


def test_converts_units_before_computing_means_and_labels(spark, tmp_path):
    readings = [
        (HBA1C, 35, "mmol/mol"),
        (WEIGHT, 100, "[lb_av]"),
        (WEIGHT, 50, "kg"),
        (HEIGHT, 1.5, "m"),
    ]
    observations = [
        make_observation("healthy", code, value, unit=unit)
        for code, value, unit in readings
    ]
    observations += [
        make_observation("ill", HBA1C, 48, unit="mmol/mol"),
        make_observation("ill", GLUCOSE, 7, unit="mmol/L"),
    ]
    extract = write_extract(
        spark,
        tmp_path,
        Patient=make_patients(healthy="2012", ill="2012"),
        Observation=observations,
    )
    features_df = study.standard_unit_features(spark, extract)
    assert rows(
        features_df,
        "person_id",
        "weight_kg",
        "height_cm",
        "fasting_glucose",
        "label_diabetes",
    ) == [
        ("healthy", pytest.approx(47.68, abs=0.01), 150.0, None, 0),
        ("ill", None, None, pytest.approx(126.1, abs=0.1), 1),
    ]


def test_orphan_check_uses_both_bronze_and_landed_patients(spark, tmp_path):
    references = [
        "Patient/stored",
        "Patient/delivered",
        "Patient/ghost",
        "Patient/ghost",
        "Group/g",
    ]
    lines = [
        make_resource_json("Observation", str(i), subject={"reference": ref})
        for i, ref in enumerate(references)
    ]
    lines += [
        lines[2],
        make_resource_json("Patient", "delivered"),
        make_resource_json("Claim", "c", patient={"reference": references[2]}),
    ]
    extract = write_extract(
        spark, tmp_path, lines, Patient=make_patients(stored="2012")
    )
    assert rows(orphan_resource_counts(spark, extract)) == [
        ("Claim", 1, 0, 1),
        ("Observation", 5, 1, 2),
    ]


def test_omop_and_direct_features_differ_by_age_code_system_and_weight_code(
    spark, tmp_path
):
    readings = [
        ("both", HBA1C, 5),
        ("both", WEIGHT, 30),
        ("both", "3141-9", 50),
        ("both", "x", None),
        ("adult", HBA1C, 5),
    ]
    observations = [
        make_observation(*args, system=EXTRACT_LOINC_SYSTEM) for args in readings
    ]
    observations += [
        make_observation(name, HBA1C, 8, system="urn:local")
        for name in ("both", "both", "local")
    ]
    patients = make_patients(both="2012", adult="1990", local="2012")
    extract = write_extract(spark, tmp_path, Patient=patients, Observation=observations)
    assert rows(study.feature_path_differences(spark, extract)) == [
        ("adult", "direct_only", None, None, None, 1, None),
        ("both", "both", 30.0, 40.0, 5, 4, True),
        ("local", "omop_only", None, None, 1, None, None),
    ]


def test_record_summary_aggregates_per_cohort_member(spark, tmp_path):
    periods = [{"start": "2024-02-28", "end": "2024-02-29"}, {"start": "2024-03-09"}]
    extract = write_extract(
        spark,
        tmp_path,
        Patient=make_patients(regular="2012", once="2012", untested="2012"),
        Observation=[
            make_observation(name, HBA1C, 5) for name in ("regular", "regular", "once")
        ],
        Encounter=[
            *(make_patient_event("regular", period=period) for period in periods),
            make_patient_event("untested"),
        ],
        Condition=[
            make_patient_event("regular", code={"coding": [{"code": code}]})
            for code in ("asthma", "asthma", None)
        ],
        MedicationRequest=[make_patient_event("regular"), make_patient_event(None)],
    )
    assert rows(study.cohort_record_summary(spark, extract)) == [
        ("once", None, 0, 0, 0, 0, 1),
        ("regular", 11, 2, 3, 1, 1, 2),
    ]


def test_omop_load_reconciles_with_bronze_row_counts(spark, tmp_path):
    observations = [
        make_observation("p", WEIGHT, 1, "2024"),
        make_observation("p", None, 1, "soon"),
        make_observation("p", WEIGHT, 1),
    ]
    observations += [
        make_observation(None, WEIGHT, None),
        make_observation("p", WEIGHT, None),
        make_observation("p", WEIGHT, "NaN"),
    ]
    extract = write_extract(
        spark,
        tmp_path,
        Observation=observations,
        Encounter=[make_patient_event("p"), make_patient_event(None)],
    )
    assert rows(omop_load_reconciliation(spark, extract)) == [
        ("condition_occurrence", 0, 0, 0, 0, 0, 0),
        ("drug_exposure", 0, 0, 0, 0, 0, 0),
        ("measurement", 6, 1, 2, 3, 2, 1),
        ("visit_occurrence", 2, 1, 0, 1, 1, 1),
    ]


def test_band_conformance_uses_weight_as_of_result_date(spark, tmp_path):
    history = [
        (HBA1C, 5.6, "2020"),
        (WEIGHT, 55, "2021"),
        (HBA1C, 5.0, "2021"),
        (HBA1C, 7.0, "2022"),
    ]
    history += [
        (WEIGHT, 60, "2023"),
        (WEIGHT, 70, "2023"),
        (GLUCOSE, 110, "2023"),
        (GLUCOSE, 170, "2024"),
    ]
    extract = write_extract(
        spark, tmp_path, Observation=[make_observation("p", *args) for args in history]
    )
    assert rows(glycemic_band_conformance(spark, extract)) == [
        ("high", GLUCOSE, 0, 1, 1, 140.0),
        ("mid", HBA1C, 1, 0, 1, 6.0),
        ("normal", HBA1C, 0, 1, 0, 5.6),
    ]


def test_widening_high_band_increases_diabetic_count(spark, tmp_path):
    weights = {
        "light": 40,
        "near_mid": 52,
        "near_high": 67,
        "heavy": 80,
        "never_weighed": None,
    }
    observations = [
        make_observation(name, WEIGHT, kg, "2015") for name, kg in weights.items()
    ]
    extract = write_extract(
        spark,
        tmp_path,
        Patient=make_patients(**dict.fromkeys(weights, "2009")),
        Observation=observations,
    )
    assert rows(glycemic_band_tuning(spark, extract)) == [
        ("default", 10, 10, 30, 5, 0, 1, 2),
        ("wider", 20, 10, 20, 5, 0, 2, 3),
    ]
