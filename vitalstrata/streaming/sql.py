"""DuckDB reference SQL for the final result of the only stream with no equivalent batch query."""

from vitalstrata.omop.sql import KEY_CODE_OBSERVATIONS, event_day_sql

MONTHLY_CODE_PROFILE = f"""
SELECT code AS loinc, date_trunc('month', {event_day_sql("effective_datetime")})::DATE AS month_start,
       count(*) AS n, avg(quantity_value) AS avg_val
FROM ({KEY_CODE_OBSERVATIONS}) WHERE month_start IS NOT NULL GROUP BY ALL
"""
