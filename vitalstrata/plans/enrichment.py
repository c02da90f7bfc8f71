"""Jobs that build a demo dataset in which blood glucose depends on weight."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    lit,
    md5,
    struct,
    to_json,
    when,
)

from vitalstrata import loinc
from vitalstrata.concurrency import run_concurrently
from vitalstrata.fhir.bronze import STUDY_TYPES, BronzeSource
from vitalstrata.functions.numbers import bigint_literal, total
from vitalstrata.omop.tables import MEASUREMENT, NO_CONCEPT, build_person
from vitalstrata.operators.frames import union_with_source
from vitalstrata.operators.numbering import number_rows
from vitalstrata.plans.layers import Reports
from vitalstrata.plans.refresh import refresh
from vitalstrata.screening.bands import BANDS, BandConfig, generate_synthetic_panels
from vitalstrata.screening.schedule import ScreeningProgramme, scheduled_visits
from vitalstrata.sources.scratch import materialized
from vitalstrata.sources.warehouse import Layer, Warehouse
from vitalstrata.study.features import cohort_members, with_labels, pivot_measurements
from vitalstrata.study.reports import balance_totals
from vitalstrata.study.spec import CHILD_RISK_STUDY, Study

SYNTHETIC_PREFIX = "synthetic-"

_SNOMED_SYSTEM = "http://snomed.info/sct"
_AMBULATORY = "AMB"


def write_enriched_bronze(
    source: BronzeSource,
    target: Layer,
    programme: ScreeningProgramme = ScreeningProgramme(),
    seed: int = 42,
    loinc_system: str = loinc.LOINC_SYSTEM,
    bands: BandConfig = BandConfig(),
) -> dict[str, DataFrame]:
    """Copy the Bronze tables to ``target``, adding a visit and a synthetic glycemic panel for every screening.

    The added rows have ids prefixed with ``synthetic-`` and replace any existing synthetic rows.
    """
    tables = {
        name: source.read(name).filter(~col("id").startswith(SYNTHETIC_PREFIX))
        for name in STUDY_TYPES
    }
    schedule = scheduled_visits(tables["Patient"], programme)
    panels = generate_synthetic_panels(
        schedule, MEASUREMENT.rows(tables["Observation"]), seed, bands
    )
    for name, synthetic in (
        ("Encounter", _build_synthetic_encounters(schedule)),
        ("Observation", _build_synthetic_observations(panels, loinc_system)),
    ):
        tables[name] = tables[name].unionByName(synthetic, allowMissingColumns=True)
    return target.write_all(tables)


def refresh_enriched(
    bronze: BronzeSource,
    warehouse: Warehouse,
    study: Study = CHILD_RISK_STUDY,
    programme: ScreeningProgramme = ScreeningProgramme(),
    seed: int = 42,
    bands: BandConfig = BandConfig(),
) -> Reports:
    """Run the pipeline from Bronze to predictions with a synthetic panel per screening, and return the reports.

    This overwrites the person and measurement tables, so use a warehouse with dedicated layer names. Added
    measurements are flagged ``is_synthetic`` and regenerated on each run, so reruns do not create duplicates.
    """
    patients = bronze.read("Patient")
    recorded = MEASUREMENT.rows(bronze.read("Observation"))
    panels = generate_synthetic_panels(
        scheduled_visits(patients, programme), recorded, seed, bands
    )
    writes = [
        partial(materialized, panels),
        partial(warehouse.omop.write, "person", build_person(patients)),
    ]
    measurements = _with_panels(
        recorded, run_concurrently(warehouse.spark, writes)[0]
    ).drop("band")
    numbered = number_rows(
        measurements, "source_id", MEASUREMENT.id_column, cluster_by="person_id"
    )
    warehouse.omop.write(MEASUREMENT.name, numbered)
    return refresh(bronze, warehouse, study, start_at="curated")


def compare_bands(
    bronze: BronzeSource,
    scenarios: Mapping[str, BandConfig],
    study: Study = CHILD_RISK_STUDY,
    programme: ScreeningProgramme = ScreeningProgramme(),
    seed: int = 42,
) -> DataFrame:
    """Return the enriched cohort's screening counts per band and class balance for each band configuration."""
    patients = bronze.read("Patient")
    recorded = MEASUREMENT.rows(bronze.read("Observation"))
    screening_band = when(col("measurement_source_value") == loinc.HBA1C, col("band"))
    screening_counts = [count_if(screening_band == band).alias(band) for band in BANDS]

    def summarize_scenario(bands: BandConfig) -> DataFrame:
        panels = generate_synthetic_panels(
            scheduled_visits(patients, programme), recorded, seed, bands
        )
        members = cohort_members(
            build_person(patients),
            pivot_measurements(
                _with_panels(recorded, panels), study, also=screening_counts
            ),
            study,
        )
        return with_labels(members, study).agg(
            *(total(band).alias(f"n_{band}") for band in BANDS), *balance_totals(study)
        )

    return union_with_source(
        {name: summarize_scenario(bands) for name, bands in scenarios.items()},
        "scenario",
    )


def _with_panels(recorded: DataFrame, panels: DataFrame) -> DataFrame:
    synthetic = panels.select(
        "person_id",
        col("visit_date").alias("measurement_date"),
        bigint_literal(NO_CONCEPT).alias("measurement_concept_id"),
        col("code").alias("measurement_source_value"),
        "value_as_number",
        col("unit").alias("unit_source_value"),
        _synthetic_id("person_id", "age", "code").alias("source_id"),
        "is_synthetic",
        "band",
    )
    return recorded.withColumn("is_synthetic", lit(False)).unionByName(
        synthetic, allowMissingColumns=True
    )


def _build_synthetic_encounters(schedule: DataFrame) -> DataFrame:
    return schedule.select(
        _synthetic_id("person_id", "age").alias("id"),
        *_common_columns("finished"),
        struct(lit(_AMBULATORY).alias("code")).alias("class"),
        array(_concept(_SNOMED_SYSTEM, "encounter_code")).alias("type"),
        struct(col("visit_date").cast("string").alias("start")).alias("period"),
    )


def _build_synthetic_observations(panels: DataFrame, loinc_system: str) -> DataFrame:
    return panels.select(
        _synthetic_id("person_id", "age", "code").alias("id"),
        *_common_columns("final"),
        struct(_synthetic_id("person_id", "age").alias("encounterid")).alias(
            "encounter"
        ),
        _concept(loinc_system, "code").alias("code"),
        struct(col("visit_date").cast("string").alias("datetime")).alias("effective"),
        struct(
            struct(col("value_as_number").alias("value"), "unit").alias("quantity")
        ).alias("value"),
    )


def _common_columns(status: str) -> list[Column]:
    return [
        struct(col("person_id").alias("patientid")).alias("subject"),
        lit(status).alias("status"),
        col("visit_date").cast("timestamp_ntz").alias("last_updated"),
    ]


def _synthetic_id(*key_columns: str) -> Column:
    return concat(lit(SYNTHETIC_PREFIX), md5(to_json(struct(*key_columns))))


def _concept(system: str, code_column: str) -> Column:
    coding = struct(lit(system).alias("system"), col(code_column).alias("code"))
    return struct(array(coding).alias("coding"))
