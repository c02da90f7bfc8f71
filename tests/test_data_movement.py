"""Tests for shuffle, sort and write volume in the import and merge jobs. All records are synthetic."""

import gzip
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from tests.support import make_lines_df, get_physical_plan, make_resource_json, rows
from vitalstrata.operators import sieve, sizing
from vitalstrata.operators.frames import literal_table
from vitalstrata.operators.numbering import number_rows
from vitalstrata.plans import queries as jobs
from vitalstrata.sources import tables
from vitalstrata.sources.landing import LandingFolder

PATIENTS = [
    make_resource_json("Patient", f"p{index}", gender="male") for index in range(200)
]


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each written DataFrame, keyed by output path."""
    plans = {}

    def with_plan_capture(write):
        def wrapper(writer, path, *args, **kwargs):
            plans[path] = get_physical_plan(writer._df)
            write(writer, path, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


def has_bloom_filter_on(plan: str, key: str) -> bool:
    return bool(re.search(rf"Condition : .*xxhash64\({key}#.*_bits#", plan))


def test_bloom_filter_separates_duplicate_candidates_from_unique_keys(spark):
    df = spark.range(5000).union(spark.range(50))
    unique_df, candidates_df = sieve.split_by_bloom_filter(
        df, ["id"], sieve.build_duplicate_key_filter(df, ["id"])
    )
    assert (
        rows(candidates_df) == rows(df.filter("id < 50")) and unique_df.count() == 4950
    )


@pytest.mark.parametrize("word_bits", [1, sieve.WORD_BITS])
def test_bloom_filter_join_is_exact_even_when_saturated(spark, monkeypatch, word_bits):
    monkeypatch.setattr(sieve, "WORD_BITS", word_bits)
    left_df = spark.range(400).selectExpr("nullif(id % 300, 7) AS key", "id AS a")
    right_df = spark.range(200).selectExpr("nullif(id % 150 * 3, 9) AS key", "id AS b")
    for how in ("left", "left_anti"):
        assert rows(sieve.bloom_filter_join(left_df, right_df, ["key"], how)) == rows(
            left_df.join(right_df, "key", how)
        )


def test_landing_files_are_compressed(spark, tmp_path):
    LandingFolder(spark, str(tmp_path)).deliver(make_lines_df(spark, PATIENTS))
    (part,) = tmp_path.rglob("part-*")
    assert sorted(gzip.decompress(part.read_bytes()).decode().splitlines()) == sorted(
        PATIENTS
    )


def test_landing_file_is_split_by_in_memory_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "SORT_BYTES", 4000)
    LandingFolder(spark, str(tmp_path)).deliver(make_lines_df(spark, PATIENTS))
    parts = [
        gzip.decompress(part.read_bytes()).decode() for part in tmp_path.rglob("part-*")
    ]
    assert max(map(len, parts)) <= 4000 and sorted(
        "".join(parts).splitlines()
    ) == sorted(PATIENTS)


def test_row_numbering_scales_to_more_partitions_with_same_result(spark, monkeypatch):
    events_df = spark.range(2000).selectExpr(
        "id", "id % 500 AS person", "repeat('x', 100) AS note"
    )
    expected = rows(number_rows(events_df, "id", "n", cluster_by="person"))
    monkeypatch.setattr(sizing, "SORT_BYTES", 20_000)
    numbered_df = number_rows(events_df, "id", "n", cluster_by="person")
    assert rows(numbered_df) == expected
    assert (
        max(
            count
            for _, count in numbered_df.filter("n > 0")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 400
    )


def test_read_since_treats_all_rows_as_changed_after_compaction(spark, warehouse):
    table = warehouse.omop.table("t")
    schema = "key int, value string"
    table.replace(literal_table(spark, [(1, "a"), (2, "b")], schema))
    version = table.version()
    table.upsert(literal_table(spark, [(2, "c")], schema), ["key"])
    assert list(map(rows, table.read_since(version))) == [[(1, "a")], [(2, "c")]]
    table.compact()
    assert list(map(rows, table.read_since(version))) == [[], [(1, "a"), (2, "c")]]


def test_compaction_uses_bloom_filter_join_for_large_changes(
    spark, warehouse, monkeypatch, written_plans
):
    monkeypatch.setattr(tables, "SMALL_CHANGES_BYTES", 0)
    table = warehouse.raw.table("t")
    table.replace(spark.range(100).selectExpr("id", "'old' AS value"))
    table.upsert(
        spark.range(90, 200).selectExpr("id", "'new' AS value"),
        ["id"],
        delete_where=col("id") == 95,
    )
    assert has_bloom_filter_on(written_plans[table.compact()], "id")
    expected = [
        (row_id, "old" if row_id < 90 else "new")
        for row_id in range(200)
        if row_id != 95
    ]
    assert sorted(map(tuple, table.read().collect())) == expected
