"""Predefined OMOP queries over an extract. Each takes a SparkSession and the extract folder."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstrata.concurrency import run_concurrently
from vitalstrata.fhir.bronze import to_bronze
from vitalstrata.fhir.resources import current_resources
from vitalstrata.omop.profiles import (
    code_profile,
    people_per_code,
    unit_profile,
    value_quantiles,
)
from vitalstrata.omop.quality import check_integrity, reconcile_load
from vitalstrata.omop.tables import (
    CODED_TABLES,
    CONDITION,
    DRUG,
    EVENT_TABLES,
    MEASUREMENT,
    VISIT,
    EventTable,
    observation_period,
    build_person,
    visit_spans,
)
from vitalstrata.operators.frames import move_column_first, union_all
from vitalstrata.sources.extract import Extract
from vitalstrata.sources.warehouse import Warehouse


def omop_person(spark: SparkSession, folder: str) -> DataFrame:
    """Build the OMOP ``person`` table."""
    return build_person(Extract(spark, folder).read("Patient"))


def omop_visit_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Build the OMOP ``visit_occurrence`` table."""
    return _load_numbered_rows(spark, folder, VISIT)


def omop_observation_period(spark: SparkSession, folder: str) -> DataFrame:
    """Build the OMOP ``observation_period`` table, spanning each person's first to last visit."""
    return observation_period(_load_event_rows(spark, folder, VISIT))


def omop_condition_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Build the OMOP ``condition_occurrence`` table."""
    return _load_numbered_rows(spark, folder, CONDITION)


def omop_measurement(spark: SparkSession, folder: str) -> DataFrame:
    """Build the OMOP ``measurement`` table from lab results and vital signs with a numeric value."""
    return _load_numbered_rows(spark, folder, MEASUREMENT)


def omop_drug_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Build the OMOP ``drug_exposure`` table."""
    return _load_numbered_rows(spark, folder, DRUG)


def omop_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the Bronze events loaded into OMOP and those dropped, by reason."""
    return reconcile_load(Extract(spark, folder))


def omop_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count events with an unknown person, events outside the observation period and duplicates."""
    tables = _load_event_tables(spark, folder, EVENT_TABLES)
    return check_integrity(
        tables, omop_person(spark, folder), visit_spans(tables[VISIT])
    )


def loinc_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the key LOINC codes in Bronze to check that they are present with plausible means."""
    return code_profile(Extract(spark, folder).read("Observation"))


def measurement_unit_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile measurements by code and unit to find codes worth pooling and mixed units that distort a mean."""
    return unit_profile(_load_event_rows(spark, folder, MEASUREMENT))


def approx_measurement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per measurement code as an outlier-robust summary."""
    return value_quantiles(_load_event_rows(spark, folder, MEASUREMENT))


def approx_patients_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct patient count for each test, diagnosis and drug code."""
    return people_per_code(_load_event_tables(spark, folder, CODED_TABLES))


def _load_event_rows(spark: SparkSession, folder: str, event: EventTable) -> DataFrame:
    return event.rows(Extract(spark, folder).read(event.resource_type))


def _load_event_tables(
    spark: SparkSession, folder: str, events: Sequence[EventTable]
) -> dict[EventTable, DataFrame]:
    return {event: _load_event_rows(spark, folder, event) for event in events}


def _load_numbered_rows(
    spark: SparkSession, folder: str, event: EventTable
) -> DataFrame:
    return event.numbered(
        Extract(spark, folder).read(event.resource_type), cluster_by=None
    ).drop("source_id")
