"""Study-independent mapping from Bronze resources to six OMOP tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from vitalstrata.functions.dates import birth_month, birth_year, parse_event_date
from vitalstrata.functions.fhir import first_coding, has_quantity
from vitalstrata.functions.numbers import bigint_literal
from vitalstrata.operators.numbering import number_rows

# OMOP concept ids.
NO_CONCEPT = 0
MALE = 8507
FEMALE = 8532
OUTPATIENT_VISIT = 9202
PERIOD_COVERING_ENCOUNTERS = 44814724

PERIOD_ID = "observation_period_id"


def build_person(patients: DataFrame) -> DataFrame:
    """Build the OMOP ``person`` table with one row per Bronze patient."""
    gender = col("gender")
    gender_concept = (
        when(gender == "male", MALE)
        .when(gender == "female", FEMALE)
        .otherwise(NO_CONCEPT)
    )
    columns = {
        "person_id": "id",
        "year_of_birth": birth_year("birthdate"),
        "month_of_birth": birth_month("birthdate"),
        "birth_datetime": "birthdate",
        "gender_concept_id": gender_concept.cast("bigint"),
        "gender_source_value": "gender",
        "race_concept_id": bigint_literal(NO_CONCEPT),
        "ethnicity_concept_id": bigint_literal(NO_CONCEPT),
    }
    return patients.select(*columns.values()).toDF(*columns)


def period_bounds() -> tuple[Column, Column]:
    """Return aggregate expressions for the first and last visit dates. A null end date defaults to the start date."""
    return F.min("visit_start_date"), F.max(
        coalesce("visit_end_date", "visit_start_date")
    )


def visit_spans(visits: DataFrame) -> DataFrame:
    """Return each person's date range from first to last visit."""
    start_date, end_date = period_bounds()
    return visits.groupBy("person_id").agg(
        start_date.alias("observation_period_start_date"),
        end_date.alias("observation_period_end_date"),
    )


def build_period_rows(visits: DataFrame) -> DataFrame:
    """Build OMOP ``observation_period`` rows from :func:`visit_spans`, without row ids."""
    return visit_spans(visits).withColumn(
        "period_type_concept_id", bigint_literal(PERIOD_COVERING_ENCOUNTERS)
    )


def observation_period(visits: DataFrame) -> DataFrame:
    """Build the OMOP ``observation_period`` table from :func:`build_period_rows`, with row ids 1 to N."""
    return number_rows(build_period_rows(visits), "person_id", PERIOD_ID)


@dataclass(frozen=True)
class EventTable:
    """Definition of an OMOP table with one row per Bronze event that references a patient.

    The last column, ``source_id``, holds the Bronze id used to match later corrections to existing rows.
    """

    name: str
    resource_type: str
    date_column: str
    code_column: str
    concept_column: str
    columns: Callable[[], dict[str, Column]]
    vocabulary: str | None = None
    needs_quantity: bool = False

    @property
    def id_column(self) -> str:
        """The name of the table's row id (surrogate key) column."""
        return f"{self.name}_id"

    def is_loaded(self) -> Column:
        """Return the predicate that selects the Bronze rows to load into this table."""
        has_patient = col("subject.patientid").isNotNull()
        return has_patient & has_quantity() if self.needs_quantity else has_patient

    def projection(self) -> list[Column]:
        """Return the expressions that map a Bronze row to this table's columns, excluding the row id."""
        columns = {
            "person_id": col("subject.patientid"),
            **self.columns(),
            "source_id": col("id"),
        }
        return [column.alias(name) for name, column in columns.items()]

    def rows(self, bronze: DataFrame) -> DataFrame:
        """Build the table without row ids. Requires no shuffle and supports streaming DataFrames."""
        return bronze.filter(self.is_loaded()).select(self.projection())

    def numbered(
        self, bronze: DataFrame, cluster_by: str | None = "person_id"
    ) -> DataFrame:
        """Build the table with row ids 1 to N, clustered for storage by ``person_id`` by default."""
        return number_rows(
            self.rows(bronze), "source_id", self.id_column, cluster_by=cluster_by
        )


def _visit_columns() -> dict[str, Column]:
    return {
        "visit_start_date": parse_event_date("period.start"),
        "visit_end_date": parse_event_date("period.end"),
        "visit_concept_id": bigint_literal(OUTPATIENT_VISIT),
        "visit_source_value": col("class.code"),
    }


def _condition_columns() -> dict[str, Column]:
    return {
        "condition_start_date": parse_event_date("onset.datetime"),
        "condition_concept_id": bigint_literal(NO_CONCEPT),
        "condition_source_value": first_coding("code"),
        "condition_source_name": first_coding("code", "display"),
    }


def _measurement_columns() -> dict[str, Column]:
    return {
        "measurement_date": parse_event_date("effective.datetime"),
        "measurement_concept_id": bigint_literal(NO_CONCEPT),
        "measurement_source_value": first_coding("code"),
        "measurement_source_name": first_coding("code", "display"),
        "value_as_number": col("value.quantity.value"),
        "unit_source_value": col("value.quantity.unit"),
    }


def _drug_columns() -> dict[str, Column]:
    return {
        "drug_exposure_start_date": parse_event_date("authoredon"),
        "drug_concept_id": bigint_literal(NO_CONCEPT),
        "drug_source_value": first_coding("medication.codeableconcept"),
        "drug_source_name": col("medication.codeableconcept.text"),
    }


VISIT = EventTable(
    name="visit_occurrence",
    resource_type="Encounter",
    date_column="visit_start_date",
    code_column="visit_source_value",
    concept_column="visit_concept_id",
    columns=_visit_columns,
)
MEASUREMENT = EventTable(
    name="measurement",
    resource_type="Observation",
    date_column="measurement_date",
    code_column="measurement_source_value",
    concept_column="measurement_concept_id",
    columns=_measurement_columns,
    vocabulary="LOINC",
    needs_quantity=True,
)
CONDITION = EventTable(
    name="condition_occurrence",
    resource_type="Condition",
    date_column="condition_start_date",
    code_column="condition_source_value",
    concept_column="condition_concept_id",
    columns=_condition_columns,
    vocabulary="SNOMED",
)
DRUG = EventTable(
    name="drug_exposure",
    resource_type="MedicationRequest",
    date_column="drug_exposure_start_date",
    code_column="drug_source_value",
    concept_column="drug_concept_id",
    columns=_drug_columns,
    vocabulary="RxNorm",
)

EVENT_TABLES = (VISIT, MEASUREMENT, CONDITION, DRUG)
CODED_TABLES = tuple(event for event in EVENT_TABLES if event.vocabulary)
TABLE_NAMES = ("person", "observation_period", *(event.name for event in EVENT_TABLES))
