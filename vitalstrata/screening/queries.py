"""Predefined screening queries over an extract. Each takes a Spark session and the extract's folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitalstrata.omop.tables import MEASUREMENT, VISIT
from vitalstrata.screening.bands import (
    band_conformance,
    generate_synthetic_panels,
    with_weight_band,
)
from vitalstrata.screening.schedule import (
    ScreeningProgramme,
    attendance,
    scheduled_visits,
)
from vitalstrata.sources.extract import Extract


def annual_screening_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return the annual screenings each patient should have had from age 8 through 18."""
    return scheduled_visits(
        Extract(spark, folder).read("Patient"), ScreeningProgramme()
    )


def weight_band_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit with the patient's weight and glycemic risk band as of the visit date."""
    visits = VISIT.rows(Extract(spark, folder).read("Encounter"))
    visits = visits.select(
        col("source_id").alias("encounter_id"), "person_id", VISIT.date_column
    )
    return with_weight_band(visits, VISIT.date_column, _measurements(spark, folder))


def glycemic_panel_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic HbA1c and glucose results for each scheduled screening, within the weight band's range."""
    return generate_synthetic_panels(
        annual_screening_schedule(spark, folder), _measurements(spark, folder)
    )


def glycemic_band_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare recorded HbA1c and glucose results with the expected range for each weight band."""
    return band_conformance(_measurements(spark, folder))


def missed_screenings(spark: SparkSession, folder: str) -> DataFrame:
    """Match the screening schedule against recorded HbA1c tests to identify missed screenings."""
    return attendance(
        Extract(spark, folder).read("Patient"),
        _measurements(spark, folder),
        ScreeningProgramme(),
    )


def _measurements(spark: SparkSession, folder: str) -> DataFrame:
    return MEASUREMENT.rows(Extract(spark, folder).read("Observation"))
