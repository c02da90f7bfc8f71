from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    make_documents_df,
    sort_rows,
    get_physical_plan,
    generate_prose,
    collect_sorted_rows,
    uses_python,
)
from vitalstrata.llm import queries, sql
from vitalstrata.llm.bloom import BloomFilter
from vitalstrata.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)

LONG_TEXT = generate_prose(1, 200_000)
EDGE_CASE_ROWS = [
    (1, "a  b"),
    (2, "a\t\r\n\x0b\x0cb"),
    (3, " a b"),
    (4, "a b"),
    (5, "A b"),
    (7, None),
    (6, ""),
    (8, LONG_TEXT),
    (9, LONG_TEXT + "!"),
    (10, "twice"),
    (10, "twice"),
    (None, "a\nb"),
    (None, "nameless"),
]


def test_matches_reference_sql_on_sample_corpus(spark, corpus_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    groups_df = queries.exact_dedup(spark, corpus_dir)
    assert collect_sorted_rows(groups_df) == sort_rows(
        conn.sql(sql.EXACT_DUPLICATE_GROUPS).fetchall()
    )
    assert groups_df.filter(~col("kept")).count() > 0 and not uses_python(groups_df)


@pytest.mark.parametrize("filter_words", [1, 2**22])
def test_edge_case_groups_are_independent_of_bloom_filter_size(spark, filter_words):
    groups_df = find_exact_duplicate_groups(
        make_documents_df(spark, EDGE_CASE_ROWS), filter_words
    )
    assert collect_sorted_rows(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (10, 10, 2, True),
        (10, 10, 2, True),
        (None, 1, 3, False),
        (None, None, 1, True),
    ]
    assert (
        groups_df.filter("doc_id = 2").first().text_sha256 == sha256(b"a b").hexdigest()
    )


def test_keeps_one_unmodified_row_per_text(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and not uses_python(deduped_df)
    assert [row[0] for row in collect_sorted_rows(deduped_df)] == [
        1,
        3,
        4,
        5,
        6,
        8,
        9,
        10,
        None,
    ]
    assert set(collect_sorted_rows(deduped_df)) <= set(collect_sorted_rows(docs_df))


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        find_exact_duplicate_groups(empty_df).count()
        == drop_exact_duplicates(empty_df).count()
        == 0
    )


def test_bloom_filter_flags_all_duplicates_and_most_unique_rows_skip_shuffle(spark):
    keys_df = spark.range(50_000).union(spark.range(0, 50_000, 100))
    unique_df, candidates_df = BloomFilter.of_repeats(
        keys_df, col("id"), size=3000
    ).split(keys_df, col("id"))
    assert candidates_df.filter("id % 100 = 0").count() == 1000
    assert unique_df.count() > 0.99 * 49_500
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)
