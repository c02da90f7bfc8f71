"""Clinical analytics on Spark: FHIR files to OMOP tables, study cohorts and explainable risk models."""

__version__ = "0.1.0"
