"""FHIR resource processing: NDJSON validation, deduplication to the latest version and conversion to Bronze."""
