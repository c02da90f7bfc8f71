"""Predefined queries over an extract's raw NDJSON lines. Each takes a SparkSession and the extract folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit

from vitalstrata.fhir.bronze import extract_patient_extensions, to_bronze
from vitalstrata.fhir.discovery import field_inventory
from vitalstrata.fhir.resources import (
    RESOURCE_KEY,
    accepted_versions,
    count_changes,
    count_orphans,
    count_outcomes,
    current_resources,
    extract_patient_links,
    scan_lines,
)
from vitalstrata.functions.fhir import first_coding
from vitalstrata.sources.extract import LINES_FILE, PARTNER_LINES_FILE, Extract
from vitalstrata.sources.scratch import materialized
from vitalstrata.sources.warehouse import Warehouse


def import_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted and rejected lines per batch."""
    return count_outcomes(scan_lines(Extract(spark, folder).lines()))


def import_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count created, changed and unchanged resources per batch and resource type."""
    return count_changes(accepted_versions(scan_lines(Extract(spark, folder).lines())))


def reference_id_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract patient references from the current resources of all types."""
    return extract_patient_links(current_resources(Extract(spark, folder).lines()))


def orphan_resource_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming resources whose reference matches no patient in Bronze or in the incoming data."""
    extract = Extract(spark, folder)
    incoming_ids = current_resources(extract.lines(), ["Patient"]).select(
        col("resource_id").alias("id")
    )
    return count_orphans(
        reference_id_extract(spark, folder),
        extract.read("Patient").select("id").union(incoming_ids),
    )


def resource_schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """List the observed fields and JSON types per resource type. A repeated path indicates a type conflict."""
    return field_inventory(current_resources(Extract(spark, folder).lines()))


def extension_depth_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extensions of current patients, up to the Bronze nesting depth limit."""
    return extract_patient_extensions(
        current_resources(Extract(spark, folder).lines(), ["Patient"])
    )


def bronze_patient_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Bronze Patient table, and return its main fields."""
    return _export_bronze_table(spark, folder, "Patient").select(
        "id", "gender", "birthdate"
    )


def bronze_encounter_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Bronze Encounter table, and return its main fields."""
    return _export_bronze_table(spark, folder, "Encounter").select(
        *_event_ids(),
        col("class.code").alias("class_code"),
        col("period.start").alias("period_start"),
        col("period.end").alias("period_end"),
    )


def bronze_observation_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Bronze Observation table, and return its main fields."""
    return _export_bronze_table(spark, folder, "Observation").select(
        *_event_ids(),
        col("effective.datetime").alias("effective_datetime"),
        *_code_columns(),
        col("value.quantity.value").alias("quantity_value"),
        col("value.quantity.unit").alias("quantity_unit"),
        col("value.string").alias("value_string"),
    )


def bronze_condition_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Bronze Condition table, and return its main fields."""
    return _export_bronze_table(spark, folder, "Condition").select(
        *_event_ids(),
        col("onset.datetime").alias("onset_datetime"),
        *_code_columns(),
        col("code.text").alias("code_text"),
    )


def bronze_medication_request_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the Bronze MedicationRequest table, and return its main fields."""
    return _export_bronze_table(spark, folder, "MedicationRequest").select(
        *_event_ids(),
        "authoredon",
        first_coding("medication.codeableconcept").alias("medication_code"),
        col("medication.codeableconcept.text").alias("medication_text"),
    )


def _export_bronze_table(
    spark: SparkSession, folder: str, resource_type: str
) -> DataFrame:
    resources = current_resources(Extract(spark, folder).lines(), [resource_type])
    return Warehouse.temporary(spark).raw.write(
        resource_type, to_bronze(resources, resource_type)
    )


def _event_ids() -> list[Column]:
    return [col("id"), col("subject.patientid").alias("patient_id")]


def _code_columns() -> list[Column]:
    return [
        first_coding("code", "system").alias("code_system"),
        first_coding("code").alias("code"),
        first_coding("code", "display").alias("code_display"),
        coalesce(array_size("code.coding"), lit(0)).cast("bigint").alias("n_codings"),
    ]
