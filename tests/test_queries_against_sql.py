"""Test queries end to end against their DuckDB reference SQL on a sample extract."""

import pytest
from vitalstrata.models import queries as models
from vitalstrata.omop import queries as omop
from vitalstrata.omop import sql as omop_sql
from vitalstrata.study import queries as study

DENSE_ID_QUERIES = {
    omop.omop_visit_occurrence: omop_sql.VISITS,
    omop.omop_observation_period: omop_sql.OBSERVATION_PERIODS,
    omop.omop_condition_occurrence: omop_sql.CONDITIONS,
    omop.omop_measurement: omop_sql.MEASUREMENTS,
    omop.omop_drug_exposure: omop_sql.DRUG_EXPOSURES,
}


@pytest.mark.parametrize("query", DENSE_ID_QUERIES)
def test_omop_table_matches_reference_sql_and_has_dense_ids(spark, sample, query):
    df = query(spark, sample.folder)
    id_column = df.columns[0]
    sample.assert_matches(
        df, DENSE_ID_QUERIES[query], ignoring=[id_column, "source_id"]
    )
    ids = sorted(row[0] for row in df.collect())
    assert ids == list(range(1, len(ids) + 1))
