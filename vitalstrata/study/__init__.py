"""The Gold layer: one study's cohort, variables and outcome labels."""
