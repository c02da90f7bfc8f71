"""Silver layer: OMOP tables shared by all studies, and their data quality checks."""
