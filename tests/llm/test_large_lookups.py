"""Check that operator results are unchanged when all lookup tables are too large to broadcast."""

import pytest

from tests.llm.support import collect_sorted_rows
from vitalstrata.llm import columns, queries


@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.simhash_dedup, queries.url_verdicts]
)
def test_results_are_independent_of_join_strategy(
    spark, corpus_dir, monkeypatch, query
):
    expected = collect_sorted_rows(query(spark, corpus_dir))
    monkeypatch.setattr(columns, "_BROADCAST_BYTES", -1)
    assert collect_sorted_rows(query(spark, corpus_dir)) == expected
