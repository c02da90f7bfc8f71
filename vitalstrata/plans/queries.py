"""Queries that run the batch jobs on an extract. Each takes a Spark session and the extract's folder.

Each query runs its job in a temporary warehouse and returns rows read from the job's output tables.
"""

import logging
from dataclasses import asdict, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, count, desc, lit, row_number

from vitalstrata.concurrency import run_concurrently
from vitalstrata.fhir.bronze import TIME_COLUMNS
from vitalstrata.fhir.context import patient_context
from vitalstrata.fhir.fields import UNTYPED_COLUMN
from vitalstrata.fhir.resources import (
    RESOURCE_KEY,
    SHUFFLE_KEY,
    VERSION_ORDER,
    scan_lines,
)
from vitalstrata.functions.fhir import first_coding
from vitalstrata.models import scoring
from vitalstrata.omop.quality import trace_changes
from vitalstrata.omop.tables import MEASUREMENT, TABLE_NAMES, build_person
from vitalstrata.operators.frames import union_with_source, union_all
from vitalstrata.operators.sieve import bloom_filter_join
from vitalstrata.plans.enrichment import compare_bands, refresh_enriched
from vitalstrata.plans.refresh import (
    RefreshStoppedError,
    refresh,
    refresh_direct,
    refresh_from_files,
    table_sizes,
)
from vitalstrata.screening.bands import WIDER_BANDS, BandConfig
from vitalstrata.sources.extract import (
    EXTRACT_LOINC_SYSTEM,
    PARTNER_LINES_FILE,
    Extract,
)
from vitalstrata.sources.warehouse import LayerNames, Warehouse
from vitalstrata.study.queries import study_features
from vitalstrata.study.spec import (
    CHILD_RISK_STUDY,
    DIRECT_RISK_STUDY,
    TEEN_WEIGHT_STUDY,
)

logger = logging.getLogger(__name__)

_EXPORT_SUMMARY_SCHEMA = """
    resourceType string, id string, subject struct<reference: string>, valueQuantity struct<value: double>,
    birthDate string, period struct<start: string>, effectiveDateTime string, onsetDateTime string,
    authoredOn string, code struct<coding: array<struct<code: string>>>,
    medicationCodeableConcept struct<coding: array<struct<code: string>>>
"""


def layered_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all layers downstream of Bronze and return each table's row count."""
    warehouse = Warehouse.temporary(spark)
    refresh(Extract(spark, folder), warehouse)
    return table_sizes(warehouse)


def direct_path_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train models from Bronze, bypassing the OMOP layer, and return both risk scores for each person."""
    warehouse = Warehouse.temporary(spark)
    refresh_direct(Extract(spark, folder), warehouse, loinc_system=EXTRACT_LOINC_SYSTEM)
    return warehouse.models.read("predictions")


def refresh_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Test recovery: stop a refresh after the OMOP layer, resume it, and count each person's predictions."""
    extract = Extract(spark, folder)
    warehouse = replace(Warehouse.temporary(spark), run_id="recovery-drill")
    try:
        refresh(extract, warehouse, stop_before="curated")
    except RefreshStoppedError as error:
        logger.warning("%s; starting it again", error)
    refresh(extract, warehouse)
    counts = (
        warehouse.models.read("predictions")
        .groupBy("person_id")
        .agg(count("*").alias("n_predictions"))
    )
    return (
        warehouse.curated.read("features")
        .join(counts, "person_id", "left")
        .fillna(0, "n_predictions")
    )


def enriched_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Add the yearly synthetic panels, build the study and its models, and return each child's risk scores."""
    warehouse = Warehouse.temporary(spark)
    study = CHILD_RISK_STUDY
    refresh_enriched(Extract(spark, folder), warehouse)
    synthetic = warehouse.omop.read("measurement").filter("is_synthetic")
    synthetic_counts = synthetic.groupBy("person_id").agg(
        count("*").alias("n_synthetic")
    )
    scored = warehouse.curated.read("features").join(
        warehouse.models.read("predictions"), "person_id"
    )
    with_counts = scored.join(synthetic_counts, "person_id", "left").fillna(
        0, "n_synthetic"
    )
    return with_counts.select(
        "person_id",
        *study.inputs,
        "n_synthetic",
        *study.labels,
        "obesity_risk",
        "diabetes_risk",
    )


def glycemic_band_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Compare class balance after enrichment for the default weight bands and wider ones that yield more cases."""
    return compare_bands(
        Extract(spark, folder), {"default": BandConfig(), "wider": WIDER_BANDS}
    )


def second_study_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the teen weight study's models and reports, and return each person's risk scores, rank and risk group."""
    study = TEEN_WEIGHT_STUDY
    layer_names = LayerNames(curated="curated_teen_weight", models="models_teen_weight")
    warehouse = replace(_build_study_warehouse(spark, folder), names=layer_names)
    outcomes = list(study.outcomes)
    refresh(Extract(spark, folder), warehouse, study, start_at="curated")
    predictions = warehouse.models.read("predictions")
    reports = {
        "top_risks": scoring.highest_risks(predictions),
        "risk_groups": scoring.risk_groups(predictions),
    }
    top_risks = warehouse.models.write_all(reports)["top_risks"]

    rank = (
        row_number()
        .over(Window.orderBy(desc("combined_risk"), "person_id"))
        .cast("bigint")
    )
    ranks = broadcast(top_risks.select("person_id", rank.alias("top_rank")))
    scored = (
        warehouse.curated.read("features")
        .join(predictions, "person_id")
        .join(ranks, "person_id", "left")
    )
    return scored.select(
        "person_id",
        *study.labels,
        *(f"{name}_risk" for name in outcomes),
        scoring.combined_risk(outcomes).alias("combined_risk"),
        "top_rank",
        scoring.risk_group(outcomes).alias("risk_group"),
    )


def _build_study_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Build a temporary warehouse with the OMOP person and measurement tables that studies read."""
    extract = Extract(spark, folder)
    warehouse = Warehouse.temporary(spark)
    warehouse.omop.write_all(
        {
            "person": build_person(extract.read("Patient")),
            "measurement": MEASUREMENT.numbered(extract.read("Observation")),
        }
    )
    return warehouse


def _select_main_fields(bronze: DataFrame, resource_type: str) -> DataFrame:
    patient_id = lit(None) if resource_type == "Patient" else col("subject.patientid")
    quantity = (
        col("value.quantity.value") if resource_type == "Observation" else lit(None)
    )
    return bronze.select(
        col("id").alias("resource_id"),
        "batch_no",
        patient_id.cast("string").alias("patient_id"),
        col(TIME_COLUMNS[resource_type]).alias("time_text"),
        quantity.cast("double").alias("quantity_value"),
    )
