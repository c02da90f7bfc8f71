"""Reader for extracts, which are folders of Parquet tables supplied by a health system."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitalstrata.fhir.bronze import declared_schema
from vitalstrata.fhir.standard import Standard, built_in_standard
from vitalstrata.sources.files import Folder
from vitalstrata.sources.landing import LINES_SCHEMA, LandingFolder
from vitalstrata.sources.scratch import create_scratch_folder

# Extracts identify code systems with placeholder URIs.
EXTRACT_LOINC_SYSTEM = "http://loinc.example"

BRONZE_FILES = {
    "Patient": "fhir_patient",
    "Encounter": "fhir_encounter",
    "Observation": "fhir_observation",
    "Condition": "fhir_condition",
    "MedicationRequest": "fhir_medication_request",
}
CONCEPT_SCHEMA = (
    "concept_id bigint, vocabulary_id string, concept_code string, concept_name string, "
    "domain_id string, standard_concept string"
)

# Archived NDJSON lines from the primary source and the partner source.
LINES_FILE = "fhir_ndjson"
PARTNER_LINES_FILE = "fhir_partner_ndjson"


@dataclass(frozen=True)
class Extract:
    """Reader for an extract's five Bronze tables, archived NDJSON lines, FHIR definitions and OMOP vocabulary.

    Schemas are explicit, so a field missing from an extract is read as null instead of failing the job.
    """

    spark: SparkSession
    folder: str

    def read(self, resource_type: str) -> DataFrame:
        """Read the Bronze table for a study resource type. This lets an extract substitute for the raw layer."""
        return self._table(BRONZE_FILES[resource_type], declared_schema(resource_type))

    def archive(self, table: str = LINES_FILE) -> DataFrame:
        """Read the archive table, which has one row per line of each landed file."""
        return self._table(table, LINES_SCHEMA)

    def lines(self, table: str = LINES_FILE) -> DataFrame:
        """Return the archived lines in the landing folder schema, ready for parsing."""
        return self.archive(table).withColumn("file_part", col("file_name"))

    def has_definitions(self) -> bool:
        """Return whether the extract includes FHIR type and element definition tables."""
        return Folder(self.spark, self.folder).exists("fhir_element.parquet")

    def standard(self) -> Standard:
        """Load the extract's FHIR resource definitions, falling back to the built-in ones."""
        if not self.has_definitions():
            return built_in_standard()
        tables = (
            self.spark.read.parquet(f"{self.folder}/{name}.parquet")
            for name in ("fhir_type", "fhir_element")
        )
        return Standard.from_tables(*tables)

    def concepts(self) -> DataFrame:
        """Read the OMOP ``concept`` table."""
        return self._table("omop_concept", CONCEPT_SCHEMA)

    def restore_files(self, table: str = LINES_FILE) -> LandingFolder:
        """Write the archived lines, unchanged, to NDJSON files in a temporary landing folder."""
        landing = LandingFolder(self.spark, create_scratch_folder(self.spark))
        landing.deliver(self.archive(table))
        return landing

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
