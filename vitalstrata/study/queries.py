"""Predefined queries for the child risk study over an extract. Each takes a session and the extract's folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from vitalstrata.omop.tables import CONDITION, DRUG, MEASUREMENT, VISIT, build_person
from vitalstrata.sources.extract import EXTRACT_LOINC_SYSTEM, Extract
from vitalstrata.study import features, reports
from vitalstrata.study.spec import CHILD_RISK_STUDY, DIRECT_RISK_STUDY, Study


def measurement_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each person's full measurement history into one row of label sources and means."""
    return features.pivot_measurements(
        MEASUREMENT.rows(Extract(spark, folder).read("Observation")), CHILD_RISK_STUDY
    )


def study_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return children aged 8 to 18 with at least one BMI percentile or HbA1c measurement."""
    return features.cohort_table(_members(spark, folder), CHILD_RISK_STUDY)


def study_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features and the obesity, diabetes and prediabetes labels for each child in the cohort."""
    return features.feature_table(_members(spark, folder), CHILD_RISK_STUDY)


def standard_unit_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features and labels after converting pounds, metres, mmol/L and mmol/mol to the study's units."""
    study = replace(CHILD_RISK_STUDY, convert_units=True)
    return features.feature_table(_members(spark, folder, study), study)


def forecast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return point-in-time features as of the end of 2023, with labels derived from later results.

    The cohort is children aged 8 to 18 on the index date, with a measurement by that date and an outcome test
    after it. A label is null for a child who already had that condition.
    """
    study = replace(CHILD_RISK_STUDY, index_date="2023-12-31")
    return features.feature_table(_members(spark, folder, study), study)


def observation_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pivot for the direct features: LOINC codings only, both weight codes, null-valued rows counted."""
    loinc_df = features.loinc_observations(
        Extract(spark, folder).read("Observation"), EXTRACT_LOINC_SYSTEM
    )
    return features.pivot_measurements(loinc_df, DIRECT_RISK_STUDY)


def feature_path_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each person's features built via OMOP with those built directly from Bronze."""
    extract = Extract(spark, folder)
    patients = extract.read("Patient")
    observations = extract.read("Observation")
    direct_df = features.direct_features(
        patients, observations, DIRECT_RISK_STUDY, EXTRACT_LOINC_SYSTEM
    )
    return reports.compare_feature_paths(
        study_features(spark, folder), direct_df, list(CHILD_RISK_STUDY.labels)
    )


def panel_blood_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean blood pressure, including the panel components that the measurement table omits."""
    return features.blood_pressure(Extract(spark, folder).read("Observation"))


def cohort_record_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort member's follow-up time and counts of visits, diagnoses, prescriptions and measurements."""
    extract = Extract(spark, folder)
    events = (
        event.rows(extract.read(event.resource_type))
        for event in (VISIT, CONDITION, DRUG)
    )
    return reports.record_summary(study_cohort(spark, folder), *events)


def cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cohort's size, mean age and outcome counts."""
    return reports.summarize_cohort(study_features(spark, folder), CHILD_RISK_STUDY)


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the patients excluded by each cohort criterion."""
    person_df = build_person(Extract(spark, folder).read("Patient"))
    return reports.attrition(
        person_df, measurement_pivot(spark, folder), CHILD_RISK_STUDY
    )


def label_prevalence_by_age_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class balance by age and gender, with subtotals, to identify groups with too few cases."""
    return reports.prevalence_by_age_and_gender(
        study_features(spark, folder), CHILD_RISK_STUDY
    )


def feature_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency of nulls in each feature."""
    return reports.null_profile(study_features(spark, folder), CHILD_RISK_STUDY)


def combined_state_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count the children with neither outcome, obesity only, diabetes only, or both."""
    return reports.state_balance(study_features(spark, folder), CHILD_RISK_STUDY)


def feature_leakage_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Screen for target leakage by measuring how well each variable alone predicts each outcome."""
    return reports.leakage_screen(_members(spark, folder), CHILD_RISK_STUDY)


def _members(
    spark: SparkSession, folder: str, study: Study = CHILD_RISK_STUDY
) -> DataFrame:
    extract = Extract(spark, folder)
    return features.members_from_bronze(
        extract.read("Patient"), extract.read("Observation"), study
    )
